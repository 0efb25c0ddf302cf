"""Helpers for building test rows. Omitted columns default to null."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gaugehouse.schemas import TableSpec

NOW = datetime(2025, 1, 15, 12)


def time_at(**offset) -> datetime:
    return NOW + timedelta(**offset)


def make_df(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spec.schema)), spec.schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def reading(
    reading_id: int, time: datetime | None, value="1", node: str = "i=1", **overrides
) -> dict:
    return {
        "id": reading_id,
        "node_id": node,
        "timestamp": time,
        "value": str(value),
        "data_type": "Double",
    } | overrides


def make_incoming_reading(
    row_id: int, time: datetime | None, node: str | None = "i=1", **overrides
) -> dict:
    return {
        "row_id": row_id,
        "batch_id": 1,
        "sent_ts": NOW,
        "node_id": node,
        "timestamp": time,
    } | overrides


def sample(sample_id: int, time: datetime, node: str = "i=1", **overrides) -> dict:
    defaults = {"type_id": 11, "v_double": 1.5, "status_code": 0}
    return (
        {"sample_id": sample_id, "server_id": 1, "node_id": node, "received_ts": time}
        | defaults
        | overrides
    )


def make_browse_ref(
    parent_id: str,
    ordinal: int,
    child_id: str,
    node_class: str = "Variable",
    **overrides,
) -> dict:
    row = {
        "server_id": 1,
        "parent_id": parent_id,
        "ordinal": ordinal,
        "child_id": child_id,
        "display_name": child_id,
    }
    return row | {"node_class": node_class} | overrides


def make_server(server_id: int, **overrides) -> dict:
    return {
        "id": server_id,
        "server_name": "Works",
        "endpoint_url": f"tcp://{server_id}.example",
    } | overrides


def make_alarm(
    alarm_id: int, time: datetime | None, node: str = "i=1", **overrides
) -> dict:
    defaults = {
        "condition_name": "High",
        "active_state": True,
        "acknowledged": False,
        "severity": 500,
    }
    return (
        {"id": alarm_id, "server_id": 1, "source_node": node, "event_time": time}
        | defaults
        | overrides
    )
