"""Plans for table setup, partitioning, retention, constraint checks and JDBC export."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.clock import HOUR, day_of
from gaugehouse.jobs import ingest, maintenance, setup
from gaugehouse.operators import constraints, retention
from gaugehouse.operators.retention import DAYS_LIVE
from gaugehouse.operators.rollups import with_mean
from gaugehouse.operators.samples import READING_COLUMNS
from gaugehouse.plans.context import AS_OF, create_scratch_store, table
from gaugehouse.schemas import (
    ALARMS,
    ARCHIVE,
    DAILY_ROLLUP,
    LIVE,
    NODES,
    INCOMING_READINGS,
    SERVERS,
    STORED_TABLES,
)
from gaugehouse.sources.relational import Database, jdbc_transfer, private_database
from gaugehouse.sources.scratch import checkpoint, stage
from gaugehouse.sources.store import Store


def setup_database(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load the five tables into a new database, run setup twice, and return row counts for its tables and views."""
    store = create_scratch_store(spark, data_dir)
    database = f"telemetry_{uuid4().hex}"
    for spec in STORED_TABLES:
        store.table(spec).append(table(spark, data_dir, spec))
    for _ in range(2):
        setup.setup_database(store, database, now)
    return setup.count_objects(store, database)


def views_after_writes(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Snapshot both dashboard views before and after a day's ingestion and cleanup, without rerunning setup."""
    store = create_scratch_store(spark, data_dir)
    database = f"telemetry_{uuid4().hex}"
    for spec in (SERVERS, NODES, LIVE, ARCHIVE):
        store.table(spec).append(table(spark, data_dir, spec))
    setup.setup_database(store, database, now)

    def read_views(stage_name: str) -> DataFrame:
        def read_view(view: str, *columns: str) -> DataFrame:
            return spark.table(f"{database}.{view}").selectExpr(
                f"'{stage_name}' stage", f"'{view}' view_name", *columns
            )

        alarms_df = read_view("active_alarms", "id AS alarm_id", "server_name")
        return read_view("latest_values", "*").unionByName(
            alarms_df, allowMissingColumns=True
        )

    before_df = stage(read_views("before"))
    ingest.append_readings(store, table(spark, data_dir, INCOMING_READINGS), now)
    ingest.load_alarms(store, table(spark, data_dir, ALARMS), now)
    maintenance.clean_old_data(store, now)
    return before_df.union(read_views("after"))


def retention_preview(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return per-day counts of the rows and bytes that daily maintenance would delete, archive and keep."""
    return retention.retention_preview(table(spark, data_dir, LIVE), now)


def clean_old_data(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Delete readings older than 30 days and return the live table, including the cleanup audit row."""
    store = create_scratch_store(spark, data_dir, LIVE)
    maintenance.clean_old_data(store, now)
    return store.table(LIVE).read()


def archive_old_data(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Archive readings older than 7 days and return the archive, with the added rows flagged by ``is_new``."""
    store = create_scratch_store(spark, data_dir, LIVE, ARCHIVE)
    previous_max_id = store.table(ARCHIVE).highest_id
    maintenance.archive_old_data(store, now)
    return (
        store.table(ARCHIVE).read().withColumn("is_new", F.col("id") > previous_max_id)
    )


def daily_maintenance(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run cleanup, then archiving, and return the remaining readings labelled as live or archived."""
    store = create_scratch_store(spark, data_dir, LIVE, ARCHIVE)
    maintenance.daily_maintenance(store, now)
    return _union_live_and_archive(store).drop("id")


def maintenance_during_appends(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Simulate concurrent appends during cleanup and archiving, and return the live and archived readings.

    Readings sent before noon are appended midway through cleanup, and the rest midway through archiving.
    """
    store = create_scratch_store(spark, data_dir, LIVE, ARCHIVE)
    incoming_df = table(spark, data_dir, INCOMING_READINGS)
    sent_before_noon = day_of(F.col("sent_ts") + F.lit(12 * HOUR)) == day_of("sent_ts")
    complete_cleanup = maintenance.prepare_cleanup(store, now)
    ingest.append_readings(store, incoming_df.filter(sent_before_noon), now)
    complete_cleanup()
    maintenance.copy_to_archive(store, now)
    ingest.append_readings(store, incoming_df.filter(~sent_before_noon), now)
    maintenance.drop_archived(store)
    return _union_live_and_archive(store)


def backfill_live_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null namespaces and browse names from the registry and return live rows with a ``filled`` count."""
    store = create_scratch_store(spark, data_dir, LIVE, NODES)
    fill_counts_df = maintenance.backfill_live_metadata(store)
    return (
        store.table(LIVE)
        .read()
        .join(fill_counts_df, "id", "left")
        .fillna(0, ["filled"])
    )


def archive_after_restart(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Simulate a crash between the archive copy and delete, rerun twice, and return daily counts for both tables."""
    store = create_scratch_store(spark, data_dir, LIVE, ARCHIVE)
    maintenance.copy_to_archive(store, now)
    for _ in range(2):
        maintenance.archive_old_data(Store(spark, store.location), now)
    return (
        _union_live_and_archive(store)
        .groupBy("place", day_of("timestamp").alias("day"))
        .agg(*_count_rows_and_nodes())
    )


def write_history_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive partitioned by year and return summary statistics for each partition."""
    store = create_scratch_store(spark, data_dir)
    maintenance.write_history(store, table(spark, data_dir, ARCHIVE))
    grouped_by_year = (
        store.table(ARCHIVE)
        .read()
        .groupBy(F.year("archive_date").alias("archive_year"))
    )
    return grouped_by_year.agg(
        *_count_rows_and_nodes(),
        F.min("archive_date").alias("first_date"),
        F.max("archive_date").alias("last_date"),
    )


def write_live_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live table partitioned by day and sorted by node and time, and return per-partition statistics."""
    store = create_scratch_store(spark, data_dir)
    maintenance.write_clustered(store, table(spark, data_dir, LIVE))
    grouped_by_day = store.table(LIVE).read().groupBy(day_of("timestamp").alias("day"))
    return grouped_by_day.agg(
        *_count_rows_and_nodes(),
        F.min("timestamp").alias("oldest"),
        F.max("timestamp").alias("latest"),
    )


def refresh_daily_rollup(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Aggregate the archive by node and day, merge in the readings due for archiving, and return the rollup."""
    store = create_scratch_store(spark, data_dir)
    to_archive_df, _ = retention.split_by_age(
        table(spark, data_dir, LIVE), DAYS_LIVE, now
    )
    maintenance.refresh_daily_rollup(store, table(spark, data_dir, ARCHIVE), "archive")
    maintenance.refresh_daily_rollup(store, to_archive_df, f"due at {now.isoformat()}")
    return with_mean(store.table(DAILY_ROLLUP).read())


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rows that violate the server foreign key or a unique key."""
    return constraints.check_keys(
        *(table(spark, data_dir, spec) for spec in (SERVERS, NODES, ALARMS, LIVE))
    )


def database_round_trip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the live table over JDBC and read it back, using an embedded database by default."""
    live_df = table(spark, data_dir, LIVE)
    if database is not None:
        return jdbc_transfer(live_df, database, LIVE.name)
    with private_database(spark) as embedded_db:
        return checkpoint(jdbc_transfer(live_df, embedded_db, LIVE.name))


def _union_live_and_archive(store: Store) -> DataFrame:
    live_df, archive_df = (
        store.table(spec)
        .read()
        .select(F.lit(tier).alias("place"), "id", *READING_COLUMNS, "server_timestamp")
        for tier, spec in (("live", LIVE), ("archive", ARCHIVE))
    )
    return live_df.unionByName(archive_df)


def _count_rows_and_nodes() -> list[Column]:
    return [F.count("*").alias("row_count"), F.count_distinct("node_id").alias("nodes")]
