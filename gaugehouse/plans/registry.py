"""Plans that maintain and validate the server and node registries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.jobs import registry as jobs
from gaugehouse.operators import registry
from gaugehouse.operators.keyed import SERVER_NODE_KEYS
from gaugehouse.plans.context import (
    AS_OF,
    load_resolved_references,
    create_scratch_store,
    table,
)
from gaugehouse.schemas import (
    BROWSE_REFS,
    NAMESPACES,
    NODE_CHANGES,
    NODE_HISTORY,
    NODES,
    SAMPLES,
    SERVER_OFFERS,
    SERVERS,
)


def register_servers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load the server registry into a scratch store and return it."""
    store = create_scratch_store(spark, data_dir, SERVERS)
    return store.table(SERVERS).read()


def refresh_server_status(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Update each server's last-seen time and connection status, and return the updated registry."""
    store = create_scratch_store(spark, data_dir, SERVERS)
    jobs.refresh_server_status(store, table(spark, data_dir, SAMPLES), now)
    return store.table(SERVERS).read()


def node_settings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record node settings changes as SCD Type 2 history and return each version with its validity period."""
    store = create_scratch_store(spark, data_dir, NODES)
    jobs.record_settings_history(store, table(spark, data_dir, NODE_CHANGES))
    return store.table(NODE_HISTORY).read()


def split_node_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each registered node ID into its components and canonical form, flagging malformed IDs."""
    return registry.normalize_node_ids(table(spark, data_dir, NODES))


def registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reachable nodes missing from the registry and registered nodes that are no longer reachable."""
    return registry.detect_registry_drift(
        load_resolved_references(spark, data_dir), table(spark, data_dir, NODES)
    )
