"""Views and lookups over stored readings."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.clock import (
    HOUR,
    iso_seconds,
    timestamp_ntz_lit,
    in_time_range,
)
from gaugehouse.functions.values import parse_typed_columns
from gaugehouse.operators.keyed import all_not_null, join_lookup, last_per_key
from gaugehouse.operators.numbering import add_row_numbers

_LATEST_VALUE_COLUMNS = (
    "display_name",
    "value",
    "data_type",
    "timestamp",
    "quality",
    "server_timestamp",
)


def get_latest_values(live: DataFrame, keys: Sequence[str] = ("node_id",)) -> DataFrame:
    """Return the latest reading for each node, regardless of quality. Supports batch and streaming input.

    A null timestamp is treated as the latest, and ties are broken by the highest id.
    """
    readings = live.select(*keys, *_LATEST_VALUE_COLUMNS, "id")
    return last_per_key(
        readings, keys, F.col("timestamp").isNull(), "timestamp", "id"
    ).drop("id")


def get_recent_readings(live: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` rows of the table, numbered by ``position``."""
    latest = live.orderBy(*_newest_first_order()).limit(limit)
    return latest.withColumn(
        "position", F.row_number().over(Window.orderBy(*_newest_first_order()))
    )


def summarise_table(live: DataFrame) -> DataFrame:
    """Return a single row with the table's row count and timestamp range."""
    return live.agg(
        F.count("*").alias("total_records"),
        F.max("timestamp").alias("latest_data"),
        F.min("timestamp").alias("oldest_data"),
    )


def filter_recent(
    live: DataFrame, now: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Keep rows with a timestamp strictly after ``now - lookback``, including future timestamps."""
    return live.filter(F.col("timestamp") > timestamp_ntz_lit(now - lookback))


def rank_top_producers(
    live: DataFrame, now: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Rank display names by their recent ``record_count``. Ties share the same ``position``.

    The window runs over distinct counts rather than names: N readings have fewer than sqrt(2N) distinct counts.
    """
    counts = (
        filter_recent(live, now, lookback)
        .groupBy("display_name")
        .agg(F.count("*").alias("record_count"))
    )
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("record_count")))
    ranks = (
        counts.groupBy("record_count")
        .count()
        .withColumn("position", cumulative_count - F.col("count") + 1)
    )
    return join_lookup(counts, ranks, ["record_count"], "inner").select(
        "display_name", "record_count", "position"
    )


def lookup_series(
    live: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    **filters: str
) -> DataFrame:
    """Return the readings in [start, end) that match the equality ``filters``, newest first."""
    return live.filter(
        in_time_range("timestamp", start, end) & _build_equality_filter(filters)
    ).orderBy(*_newest_first_order())


def batch_lookup_series(
    live: DataFrame,
    start: datetime | None,
    end: datetime | None,
    lookups: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Run several named `lookup_series` queries in one scan, adding each match's ``lookup`` name and ``position``."""
    labels = [
        F.when(_build_equality_filter(filters), name)
        for name, filters in lookups.items()
    ]
    matches_any = F.lit(False)
    for filters in lookups.values():
        matches_any |= _build_equality_filter(filters)
    matched = live.filter(
        in_time_range("timestamp", start, end) & matches_any
    ).withColumn("lookup", F.explode(F.array(*labels)))
    numbered = add_row_numbers(
        matched.filter(all_not_null("lookup")),
        _newest_first_order(),
        "position",
        within=["lookup"],
    )
    return numbered.select("lookup", "position", *live.columns)


def parse_typed_values(live: DataFrame) -> DataFrame:
    """Parse each value into the typed column for its data type, and add a ``parsed`` success flag."""
    typed_cols = parse_typed_columns()
    return live.withColumns(typed_cols).withColumn(
        "parsed", F.greatest(*(F.col(name).isNotNull() for name in typed_cols))
    )


def format_report_lines(live: DataFrame) -> DataFrame:
    """Format each reading as ``name: value @ time`` in ``line``. Nulls are left empty and line breaks become spaces."""
    parts = [
        F.col("display_name"),
        F.lit(": "),
        F.col("value"),
        F.lit(" @ "),
        iso_seconds("timestamp"),
    ]
    return live.select(
        F.regexp_replace(F.concat_ws("", *parts), r"[\r\n]", " ").alias("line")
    )


def merge_live_and_archive(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Union both tables and deduplicate by node and timestamp, dropping null timestamps.

    Archive rows take precedence, then the lowest id. ``place`` is the source table of the retained row and
    ``copies`` is the row count before deduplication.
    """
    columns = (
        "id",
        "node_id",
        "display_name",
        "value",
        "data_type",
        "timestamp",
        "quality",
    )
    archived = archive.select(*columns, F.lit("archive").alias("place"))
    combined = archived.unionByName(live.select(*columns, F.lit("live").alias("place")))
    payload = F.struct("display_name", "value", "data_type", "quality", "place")
    return (
        combined.filter(all_not_null("timestamp"))
        .groupBy("node_id", "timestamp")
        .agg(
            F.min_by(payload, F.struct(F.col("place") == "live", "id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("node_id", "timestamp", "first.*", "copies")
        .select(*columns[1:], "place", "copies")
    )


def _newest_first_order() -> list[Column]:
    return [F.desc_nulls_first("timestamp"), F.desc("id")]


def _build_equality_filter(filters: Mapping[str, str]) -> Column:
    condition = F.lit(True)
    for column, value in filters.items():
        condition &= F.col(column) == value
    return condition
