"""Node registry updates, and reconciliation of the registry against server browse results."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.clock import timestamp_ntz_lit
from gaugehouse.functions.node_ids import ROOT_NODE_ID, build_node_id, parse_node_id
from gaugehouse.operators.constraints import truncate_to_max_length, is_valid
from gaugehouse.operators.discovery import filter_resolved
from gaugehouse.operators.hierarchy import compute_address_space_paths
from gaugehouse.operators.keyed import (
    SERVER_NODE_KEYS,
    first_per_key,
    join_lookup,
    last_per_key,
)
from gaugehouse.operators.numbering import add_row_numbers
from gaugehouse.operators.slices import with_next, with_previous
from gaugehouse.schemas import LIVE, NODES
from gaugehouse.sources.scratch import stage

SETTINGS_COLUMNS = ("display_name", "description", "is_monitored", "sampling_interval")
# Node metadata columns on stored readings that the collector does not populate.
METADATA_COLUMNS = ("namespace_uri", "browse_name")


def get_latest_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the settings from the latest valid change per registry ``id``. Supports batch and streaming input."""
    valid_changes = truncate_to_max_length(
        changes.filter(is_valid(changes, NODES)), NODES
    )
    updates = valid_changes.select(
        F.col("registry_id").alias("id"), "changed_at", "change_id", *SETTINGS_COLUMNS
    )
    return last_per_key(updates, ["id"], "changed_at", "change_id").select(
        "id", *SETTINGS_COLUMNS
    )


def with_updated_at(updates: DataFrame, now: datetime) -> DataFrame:
    """Set ``updated_at`` to ``now`` on every update, even if no other value changes."""
    return updates.withColumn("updated_at", timestamp_ntz_lit(now))


def apply_updates(
    nodes: DataFrame, updates: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Overwrite nodes matched on ``keys`` with the update's values, including nulls, and add ``is_updated``."""
    update_cols = [column for column in updates.columns if column not in keys]
    joined = join_lookup(
        nodes, updates.select(*keys, F.struct(*update_cols).alias("_update")), keys
    )
    is_updated = F.col("_update").isNotNull()
    values = {
        name: F.when(is_updated, F.col(f"_update.{name}")).otherwise(F.col(name))
        for name in update_cols
    }
    return joined.withColumns(values).select(
        *nodes.columns, is_updated.alias("is_updated")
    )


def build_settings_history(changes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of registered nodes' settings, with ``version``, ``valid_from`` and ``valid_to``.

    Consecutive valid changes with identical settings form one version. Timestamp ties go to the highest change id.
    """
    keys = ["registry_id"]
    valid_changes = truncate_to_max_length(
        changes.filter(is_valid(changes, NODES)), NODES
    )
    updates = valid_changes.select(
        *keys,
        F.col("changed_at").alias("valid_from"),
        "change_id",
        F.struct(*SETTINGS_COLUMNS).alias("now"),
    )
    lagged = with_previous(
        last_per_key(updates, [*keys, "valid_from"], "change_id"),
        keys,
        "valid_from",
        "now",
    )
    versions = stage(
        lagged.filter(~F.col("now").eqNullSafe(F.col("previous.now"))).select(
            *keys, "valid_from", "now.*"
        )
    )
    periods = with_next(versions, keys, "valid_from").select(
        *versions.columns, F.col("next.valid_from").alias("valid_to")
    )
    registered = join_lookup(
        periods,
        nodes.select(F.col("id").alias("registry_id"), *SERVER_NODE_KEYS),
        keys,
        "inner",
    )
    return add_row_numbers(registered, ["valid_from"], "version", within=keys)


def get_unambiguous_metadata(nodes: DataFrame) -> DataFrame:
    """Return the `METADATA_COLUMNS` values per ``node_id`` that agree across servers and fit the live table schema."""
    unique_values = (
        F.when(F.min(column) == F.max(column), F.min(column)).alias(column)
        for column in METADATA_COLUMNS
    )
    metadata = nodes.groupBy("node_id").agg(*unique_values)
    valid_values = {
        column: F.when(is_valid(metadata.select(column), LIVE), F.col(column))
        for column in METADATA_COLUMNS
    }
    return truncate_to_max_length(metadata.withColumns(valid_values), LIVE).dropna(
        "all", subset=METADATA_COLUMNS
    )


def fill_metadata(live: DataFrame, metadata: DataFrame) -> DataFrame:
    """Backfill null `METADATA_COLUMNS` from `get_unambiguous_metadata`, counting the columns set in ``filled``."""
    joined = join_lookup(
        live,
        metadata.select("node_id", F.struct(*METADATA_COLUMNS).alias("_known")),
        ["node_id"],
    )
    filled_count = sum(
        (F.isnull(column) & F.isnotnull(f"_known.{column}")).cast("int")
        for column in METADATA_COLUMNS
    )
    values = {
        column: F.coalesce(column, f"_known.{column}") for column in METADATA_COLUMNS
    }
    return (
        joined.withColumn("filled", filled_count)
        .withColumns(values)
        .select(*live.columns, "filled")
    )


def get_browsed_nodes(refs: DataFrame) -> DataFrame:
    """Return one row per browsed node, with the display name and class from its first parent's reference."""
    first_refs = first_per_key(
        filter_resolved(refs), SERVER_NODE_KEYS, "parent_id", "ordinal"
    )
    return first_refs.select(*SERVER_NODE_KEYS, "display_name", "node_class")


def normalize_node_ids(nodes: DataFrame) -> DataFrame:
    """Parse each registry row's node id into a ``valid`` flag, its three components and its canonical form."""
    parts = F.col("parts")
    return nodes.select("id", parse_node_id(F.col("node_id")).alias("parts")).select(
        "id",
        parts.isNotNull().alias("valid"),
        "parts.*",
        build_node_id(parts.namespace_index, parts.id_type, parts.identifier).alias(
            "canonical_id"
        ),
    )


def detect_registry_drift(refs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Find nodes on browsed servers that are reachable but 'unregistered', or registered but 'unreachable'."""
    browsed_servers = refs.select("server_id").distinct()
    registered = join_lookup(
        nodes.filter(F.col("node_id") != ROOT_NODE_ID),
        browsed_servers,
        ["server_id"],
        "left_semi",
    )
    reachable = compute_address_space_paths(refs).select(
        *SERVER_NODE_KEYS, F.lit(True).alias("is_reached")
    )
    return (
        reachable.unionByName(
            registered.select(*SERVER_NODE_KEYS, F.lit(False).alias("is_reached"))
        )
        .groupBy(*SERVER_NODE_KEYS)
        .agg(
            F.bool_or("is_reached").alias("reachable"),
            F.bool_or(~F.col("is_reached")).alias("registered"),
        )
        .filter(F.col("reachable") != F.col("registered"))
        .select(
            *SERVER_NODE_KEYS,
            F.when(F.col("reachable"), "unregistered")
            .otherwise("unreachable")
            .alias("finding"),
        )
    )
