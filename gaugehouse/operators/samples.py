"""Transformations from typed server samples to live table rows."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.clock import timestamp_ntz_lit
from gaugehouse.functions.status import STATUS_NAMES, is_good, severity, status_name
from gaugehouse.functions.values import type_name, format_value
from gaugehouse.operators.discovery import display_name_or_unknown
from gaugehouse.operators.keyed import SERVER_NODE_KEYS, join_lookup, last_per_key

# Sample columns needed to build a stored reading, in addition to the node and timestamp.
VALUE_COLUMNS = (
    "status_code",
    "type_id",
    "is_array",
    "v_bool",
    "v_int",
    "v_double",
    "v_text",
    "v_time",
)
READING_COLUMNS = (
    "node_id",
    "display_name",
    "value",
    "data_type",
    "timestamp",
    "quality",
)


def deduplicate_samples(samples: DataFrame, *columns) -> DataFrame:
    """Select ``sample_id`` and ``columns``, dropping duplicate deliveries. Only these columns are shuffled."""
    return samples.select("sample_id", *columns).distinct()


def split_by_quality(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split samples into those with a Good status and all others."""
    return samples.filter(is_good()), samples.filter(~is_good())


def label_quality(
    samples: DataFrame, status_names: Mapping[int, str] = STATUS_NAMES
) -> DataFrame:
    """Add each sample's ``severity``, its status name as ``quality``, and whether it is ``accepted`` for storage."""
    return samples.withColumns(
        {
            "severity": severity(),
            "quality": status_name(status_names),
            "accepted": is_good(),
        }
    )


def render_values(samples: DataFrame) -> DataFrame:
    """Add ``value``, the string representation stored for each sample."""
    return samples.withColumn("value", format_value())


def with_data_type(samples: DataFrame) -> DataFrame:
    """Add ``data_type``, the type name used to parse the stored string."""
    return samples.withColumn("data_type", type_name())


def to_live_rows(named_samples: DataFrame, *passthrough_cols) -> DataFrame:
    """Convert named samples to readings timestamped by ``received_ts``, with ``passthrough_cols`` first."""
    rendered = label_quality(with_data_type(render_values(named_samples)))
    return rendered.withColumn("timestamp", F.col("received_ts")).select(
        *passthrough_cols, *READING_COLUMNS
    )


def get_latest_display_names(nodes: DataFrame, order_by: str) -> DataFrame:
    """Return the latest display name for each server and node, according to ``order_by``."""
    return nodes.groupBy(*SERVER_NODE_KEYS).agg(
        F.max_by("display_name", order_by).alias("display_name")
    )


def attach_display_names(
    samples: DataFrame, nodes: DataFrame, order_by: str = "id"
) -> DataFrame:
    """Join each sample to its node's latest display name, defaulting to 'Unknown' if the node or name is missing."""
    return join_lookup(
        samples, get_latest_display_names(nodes, order_by), SERVER_NODE_KEYS
    ).select(*samples.columns, display_name_or_unknown())


def read_snapshot(samples: DataFrame, nodes: DataFrame, as_of: datetime) -> DataFrame:
    """Join each node to its latest sample received by ``as_of``, regardless of status. Unmatched nodes get nulls."""
    received = samples.filter(F.col("received_ts") <= timestamp_ntz_lit(as_of))
    projected = received.select(
        *SERVER_NODE_KEYS, "sample_id", "received_ts", *VALUE_COLUMNS
    )
    requested = join_lookup(
        projected, nodes.select(*SERVER_NODE_KEYS), SERVER_NODE_KEYS, "left_semi"
    )
    return join_lookup(
        nodes,
        last_per_key(requested, SERVER_NODE_KEYS, "received_ts", "sample_id"),
        SERVER_NODE_KEYS,
    )


def explode_poll_results(polls: DataFrame) -> DataFrame:
    """Explode deduplicated polls into samples by zipping node ids with results, truncated to the shorter array."""
    pair_count = F.least(F.array_size("node_ids"), F.array_size("results"))
    pairs = F.slice(F.arrays_zip("node_ids", "results"), 1, pair_count)
    return (
        polls.dropDuplicates(["poll_id"])
        .select(
            "poll_id",
            "server_id",
            "received_ts",
            F.posexplode(pairs).alias("index", "pair"),
        )
        .select(
            "poll_id",
            (F.col("index") + 1).alias("position"),
            "server_id",
            F.col("pair.node_ids").alias("node_id"),
            "pair.results.*",
            "received_ts",
        )
    )
