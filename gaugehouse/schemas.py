"""Table definitions: columns, length limits, defaults, unique keys and partition layouts.

Schemas are never inferred. Declared columns missing from a file are read as null, which keeps the seven-column
live files from older writers compatible with the thirteen-column table.
"""

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()

# Sentinel default that resolves to the current time of the job writing the row.
CURRENT_TIME_DEFAULT = object()


@dataclass(frozen=True)
class Field:
    """A column definition. ``length`` is in code points; ``default`` applies only when the column is omitted."""

    name: str
    type: DataType
    length: int | None = None
    required: bool = False
    default: object = None


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning with one folder per ``period`` of ``column`` and files sorted by ``order``.

    ``partition`` names the derived partition column. A period is either a time interval or an id bucket.
    """

    partition: str
    period: Literal["day", "month", "year", "bucket"]
    column: str
    order: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, constraints and layout. If ``fields`` is empty, no schema is enforced."""

    name: str
    fields: tuple[Field, ...] = ()
    unique: tuple[str, ...] = ()
    layout: PartitionLayout | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return _to_struct_type(self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _to_struct_type(fields: tuple[Field, ...]) -> StructType:
    return StructType([StructField(field.name, field.type) for field in fields])


_READING_FIELDS = (
    Field("node_id", TEXT, 200, required=True),
    Field("display_name", TEXT, 200),
    Field("value", TEXT),
    Field("data_type", TEXT, 50),
    Field("timestamp", TIME, default=CURRENT_TIME_DEFAULT),
    Field("quality", TEXT, 50),
    Field("server_timestamp", TIME),
)
_SENSOR_TEXT_FIELDS = (
    Field("namespace_uri", TEXT, 500),
    Field("browse_name", TEXT, 200),
    Field("unit_of_measure", TEXT, 50),
)
_SENSOR_RANGE_FIELDS = (
    Field("min_value", DecimalType(15, 6)),
    Field("max_value", DecimalType(15, 6)),
)
_READ_RESULT_FIELDS = (
    Field("type_id", INT),
    Field("is_array", BOOLEAN),
    Field("v_bool", BOOLEAN),
    Field("v_int", BIGINT),
    Field("v_double", DOUBLE),
    Field("v_text", TEXT),
    Field("v_time", TIME),
    Field("status_code", BIGINT),
    Field("source_ts", TIME),
    Field("server_ts", TIME),
)

# The five stored tables.

LIVE = TableSpec(
    "live_data",
    (
        Field("id", BIGINT),
        *_READING_FIELDS,
        *_SENSOR_TEXT_FIELDS,
        *_SENSOR_RANGE_FIELDS,
    ),
    unique=("node_id", "timestamp"),
    layout=PartitionLayout(
        "day", "day", "timestamp", order=("node_id", "timestamp", "id")
    ),
)
ARCHIVE = TableSpec(
    "historical_data",
    (Field("id", BIGINT), *_READING_FIELDS, Field("archive_date", DATE, required=True)),
    layout=PartitionLayout(
        "archive_year",
        "year",
        "timestamp",
        order=("archive_date", "node_id", "timestamp", "id"),
    ),
)
SERVERS = TableSpec(
    "plant_servers",
    (
        Field("id", BIGINT),
        Field("server_name", TEXT, 200, required=True),
        Field("endpoint_url", TEXT, 500, required=True),
        Field("server_uri", TEXT, 500),
        Field("product_name", TEXT, 200),
        Field("product_version", TEXT, 100),
        Field("last_connected", TIME, default=CURRENT_TIME_DEFAULT),
        Field("is_active", BOOLEAN, default=True),
        Field("connection_status", TEXT, 50, default="Unknown"),
        Field("certificate_thumbprint", TEXT, 100),
    ),
    unique=("endpoint_url",),
)
NODES = TableSpec(
    "node_registry",
    (
        Field("id", BIGINT),
        Field("server_id", BIGINT),
        Field("node_id", TEXT, 200, required=True),
        Field("display_name", TEXT, 200),
        Field("browse_name", TEXT, 200),
        Field("node_class", TEXT, 50),
        Field("data_type", TEXT, 100),
        Field("access_level", INT),
        Field("user_access_level", INT),
        Field("namespace_index", INT),
        Field("namespace_uri", TEXT, 500),
        Field("description", TEXT),
        Field("is_monitored", BOOLEAN, default=False),
        Field("sampling_interval", INT, default=1000),
        Field("created_at", TIME, default=CURRENT_TIME_DEFAULT),
        Field("updated_at", TIME, default=CURRENT_TIME_DEFAULT),
    ),
    unique=("server_id", "node_id"),
    layout=PartitionLayout("bucket", "bucket", "id"),
)
ALARMS = TableSpec(
    "alarm_log",
    (
        Field("id", BIGINT),
        Field("server_id", BIGINT),
        Field("source_node", TEXT, 200),
        Field("alarm_type", TEXT, 100),
        Field("severity", INT),
        Field("message", TEXT),
        Field("condition_name", TEXT, 200),
        Field("active_state", BOOLEAN),
        Field("acknowledged", BOOLEAN, default=False),
        Field("event_time", TIME),
        Field("receive_time", TIME, default=CURRENT_TIME_DEFAULT),
        Field("retain", BOOLEAN, default=False),
    ),
)
STORED_TABLES = (SERVERS, NODES, ALARMS, LIVE, ARCHIVE)

# Landing tables, written by collectors and editors and ingested by the jobs.

SERVER_OFFERS = TableSpec(
    "server_offers",
    (
        Field("offer_id", BIGINT),
        Field("server_name", TEXT),
        Field("endpoint_url", TEXT),
        Field("server_uri", TEXT),
        Field("product_name", TEXT),
        Field("is_active", BOOLEAN),
    ),
)
NAMESPACES = TableSpec(
    "server_namespaces",
    (
        Field("server_id", BIGINT),
        Field("namespace_index", INT),
        Field("namespace_uri", TEXT),
    ),
)
BROWSE_REFS = TableSpec(
    "browse_refs",
    (
        Field("server_id", BIGINT),
        Field("parent_id", TEXT),
        Field("ordinal", INT),
        Field("child_id", TEXT),
        Field("display_name", TEXT),
        Field("node_class", TEXT),
        Field("namespace_uri", TEXT),
    ),
)
NODE_CHANGES = TableSpec(
    "node_changes",
    (
        Field("change_id", BIGINT),
        Field("registry_id", BIGINT),
        Field("changed_at", TIME),
        Field("display_name", TEXT),
        Field("description", TEXT),
        Field("is_monitored", BOOLEAN),
        Field("sampling_interval", INT),
        Field("updated_at", TIME),
    ),
)
SAMPLES = TableSpec(
    "raw_samples",
    (
        Field("sample_id", BIGINT),
        Field("server_id", BIGINT),
        Field("node_id", TEXT),
        *_READ_RESULT_FIELDS,
        Field("received_ts", TIME),
    ),
)
POLLS = TableSpec(
    "read_batches",
    (
        Field("poll_id", BIGINT),
        Field("server_id", BIGINT),
        Field("received_ts", TIME),
        Field("node_ids", ArrayType(TEXT)),
        Field("results", ArrayType(_to_struct_type(_READ_RESULT_FIELDS))),
    ),
)
INCOMING_READINGS = TableSpec(
    "incoming_readings",
    (
        Field("row_id", BIGINT),
        Field("batch_id", BIGINT),
        Field("sent_ts", TIME),
        *_READING_FIELDS,
        *_SENSOR_TEXT_FIELDS,
        *(replace(field, type=DecimalType(20, 6)) for field in _SENSOR_RANGE_FIELDS),
    ),
)

# Summary tables maintained by the jobs.

DAILY_ROLLUP = TableSpec(
    "daily_rollup",
    (
        Field("node_id", TEXT),
        Field("day", DATE),
        Field("row_count", BIGINT),
        Field("numbers", BIGINT),
        Field("lowest", DOUBLE),
        Field("highest", DOUBLE),
        Field("total", DOUBLE),
    ),
    unique=("node_id", "day"),
    layout=PartitionLayout("month", "month", "day", order=("day", "node_id")),
)
NODE_HISTORY = TableSpec(
    "node_settings_history",
    (
        Field("registry_id", BIGINT),
        Field("version", BIGINT),
        *map(
            NODES.field,
            (
                "server_id",
                "node_id",
                "display_name",
                "description",
                "is_monitored",
                "sampling_interval",
            ),
        ),
        Field("valid_from", TIME),
        Field("valid_to", TIME),
    ),
    unique=("registry_id", "version"),
    layout=PartitionLayout("bucket", "bucket", "registry_id"),
)
