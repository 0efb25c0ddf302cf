"""Plans that run a streaming job over all available landing files and return its stored output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators.registry import SETTINGS_COLUMNS
from gaugehouse.operators.samples import READING_COLUMNS
from gaugehouse.plans.address_space import discover_variables
from gaugehouse.plans.context import AS_OF, create_scratch_store, table
from gaugehouse.schemas import (
    ALARMS,
    LIVE,
    NODE_CHANGES,
    NODES,
    INCOMING_READINGS,
    SAMPLES,
    SERVERS,
)
from gaugehouse.sources.landed import landing
from gaugehouse.streaming import jobs
from gaugehouse.streaming.sinks import AVAILABLE_NOW


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sample stream and return one reading per Good-quality sample of a discovered variable."""
    store = create_scratch_store(spark, data_dir)
    variables_df = discover_variables(spark, data_dir)
    jobs.stream_ingest(
        store, landing(spark, data_dir, SAMPLES), variables_df, AVAILABLE_NOW
    ).awaitTermination()
    return jobs.COLLECTED_READINGS.read(store)


def stream_load_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream samples into the live table, enforcing all its constraints, and return the inserted readings."""
    store = create_scratch_store(spark, data_dir, LIVE, NODES)
    previous_max_id = store.table(LIVE).highest_id
    jobs.stream_load_live(
        store, landing(spark, data_dir, SAMPLES), AVAILABLE_NOW
    ).awaitTermination()
    return (
        store.table(LIVE)
        .read()
        .filter(F.col("id") > previous_max_id)
        .select(*READING_COLUMNS)
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming readings by node and timestamp, keeping the first to arrive."""
    store = create_scratch_store(spark, data_dir)
    jobs.stream_dedup(
        store, landing(spark, data_dir, INCOMING_READINGS), AVAILABLE_NOW
    ).awaitTermination()
    deduplicated_df = jobs.UNIQUE_READINGS.read(store)
    return deduplicated_df.select(
        "node_id",
        "timestamp",
        "row_id",
        "display_name",
        "value",
        "data_type",
        "quality",
    )


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each node from a stream that may include late-arriving readings."""
    store = create_scratch_store(spark, data_dir)
    jobs.stream_latest_values(
        store, landing(spark, data_dir, LIVE), AVAILABLE_NOW
    ).awaitTermination()
    return jobs.CURRENT_VALUES.read(store)


def stream_top_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per display name in one-hour windows that slide every ten minutes."""
    store = create_scratch_store(spark, data_dir)
    jobs.stream_top_producers(
        store, landing(spark, data_dir, LIVE), AVAILABLE_NOW
    ).awaitTermination()
    return jobs.PRODUCER_WINDOWS.read(store)


def stream_active_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alarms that were open on arrival, joined to their servers."""
    store = create_scratch_store(spark, data_dir)
    servers_df = table(spark, data_dir, SERVERS)
    jobs.stream_active_alarms(
        store, landing(spark, data_dir, ALARMS), servers_df, AVAILABLE_NOW
    ).awaitTermination()
    return jobs.OPEN_ALARMS.read(store)


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count good and rejected samples per server and minute."""
    store = create_scratch_store(spark, data_dir)
    jobs.stream_ingest_metrics(
        store, landing(spark, data_dir, SAMPLES), AVAILABLE_NOW
    ).awaitTermination()
    return jobs.SERVER_MINUTES.read(store).select(
        "server_id", "minute_start", "good", "rejected"
    )


def stream_server_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each server's samples, ending a session after more than one minute of inactivity."""
    store = create_scratch_store(spark, data_dir)
    jobs.stream_ingest_metrics(
        store, landing(spark, data_dir, SAMPLES), AVAILABLE_NOW
    ).awaitTermination()
    return jobs.read_current_sessions(store)


def stream_node_updates(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each node's settings after applying a change stream with late and duplicate events."""
    store = create_scratch_store(spark, data_dir, NODES)
    changes_df = landing(spark, data_dir, NODE_CHANGES)
    jobs.stream_node_updates(
        store, changes_df, AVAILABLE_NOW, clock=lambda: now
    ).awaitTermination()
    return store.table(NODES).read().select("id", *SETTINGS_COLUMNS, "updated_at")
