"""Plans that ingest samples, readings and alarms."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.jobs import collect, ingest
from gaugehouse.operators import constraints, numbering, samples
from gaugehouse.operators.keyed import SERVER_NODE_KEYS
from gaugehouse.operators.samples import READING_COLUMNS, deduplicate_samples
from gaugehouse.plans.context import AS_OF, create_scratch_store, table
from gaugehouse.schemas import (
    ALARMS,
    BROWSE_REFS,
    LIVE,
    NAMESPACES,
    NODES,
    INCOMING_READINGS,
    POLLS,
    SAMPLES,
    SERVERS,
)


def render_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string value and type tag that would be stored for each sample."""
    rendered_df = samples.with_data_type(
        samples.render_values(table(spark, data_dir, SAMPLES))
    )
    return deduplicate_samples(rendered_df, "value", "data_type")


def label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sample with its severity, status name and whether its quality is acceptable for storage."""
    return samples.label_quality(
        deduplicate_samples(table(spark, data_dir, SAMPLES), "status_code")
    ).drop("status_code")


def read_snapshot(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2025, 1, 14, 18)
) -> DataFrame:
    """Return the value and status of every monitored node as of ``at``."""
    monitored_df = (
        table(spark, data_dir, NODES)
        .filter("is_monitored")
        .select("id", *SERVER_NODE_KEYS)
    )
    snapshot_df = samples.read_snapshot(
        table(spark, data_dir, SAMPLES), monitored_df, at
    )
    return snapshot_df.select("id", *snapshot_df.drop("id", "is_array").columns)


def collect_snapshot(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the collector over all servers and return the stored readings."""
    inputs = (
        table(spark, data_dir, spec) for spec in (BROWSE_REFS, NAMESPACES, SAMPLES)
    )
    result = collect.collect_snapshot(
        create_scratch_store(spark, data_dir, LIVE), *inputs, now
    )
    return result.stored.select("id", *READING_COLUMNS)


def collect_run_report(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Dry-run the collector and return the discovered, requested, skipped, failed and stored counts per server."""
    inputs = (
        table(spark, data_dir, spec) for spec in (BROWSE_REFS, NAMESPACES, SAMPLES)
    )
    return collect.collect_dry_run(
        create_scratch_store(spark, data_dir, LIVE, SERVERS), *inputs, now
    )


def ingest_sample_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full sample log into the live table and return the newly stored readings."""
    result = ingest.ingest_sample_log(
        create_scratch_store(spark, data_dir, LIVE, NODES),
        table(spark, data_dir, SAMPLES),
    )
    return result.stored.select("sample_id", *READING_COLUMNS)


def ingest_read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load poll batches into a new live table and return each answered request with its outcome."""
    result = ingest.ingest_read_batches(
        create_scratch_store(spark, data_dir, NODES), table(spark, data_dir, POLLS)
    )
    return result.outcomes.select("poll_id", "position", *READING_COLUMNS, "outcome")


def append_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming readings, accepting or rejecting each individually, and return each row's outcome and new id."""
    result = ingest.append_readings(
        create_scratch_store(spark, data_dir, LIVE),
        table(spark, data_dir, INCOMING_READINGS),
    )
    return result.outcomes.select("row_id", "outcome", "id")


def append_batches_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch of incoming readings atomically and return its outcome."""
    return ingest.append_batches(
        create_scratch_store(spark, data_dir, LIVE),
        table(spark, data_dir, INCOMING_READINGS),
    )


def load_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming alarms into an empty alarm table and return each alarm's outcome."""
    outcomes_df = ingest.load_alarms(
        create_scratch_store(spark, data_dir, SERVERS), table(spark, data_dir, ALARMS)
    )
    return outcomes_df.select("id", "outcome")


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the live table's column constraints in the incoming readings, without loading them."""
    return constraints.validate_columns(
        table(spark, data_dir, INCOMING_READINGS), LIVE, "row_id"
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to incoming readings in timestamp order, starting after the live table's maximum id."""
    max_id = table(spark, data_dir, LIVE).agg(F.max("id")).first()[0] or 0
    incoming_df = table(spark, data_dir, INCOMING_READINGS).select(
        "row_id", "timestamp"
    )
    return numbering.assign_ids(
        incoming_df, [F.asc_nulls_last("timestamp"), "row_id"], max_id
    ).select("row_id", "id")
