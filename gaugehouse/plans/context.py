"""Shared plan helpers: input loaders, a default as-of time, and scratch stores for running jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.discovery import resolve_node_ids
from gaugehouse.operators.samples import READING_COLUMNS
from gaugehouse.schemas import ARCHIVE, BROWSE_REFS, LIVE, NAMESPACES, TableSpec
from gaugehouse.sources.landed import read_landing_table, landing_path
from gaugehouse.sources.scratch import new_scratch_path
from gaugehouse.sources.store import Store

# Time-dependent plans take a ``now`` parameter. This fixed default makes their results reproducible.
AS_OF = datetime(2025, 1, 15, 12)


def table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read a table from the store in ``data_dir``, falling back to its landing files.

    Pass ``start`` and ``end`` to prune stored partitions that lie outside that time range.
    """
    stored_table = Store(spark, data_dir).table(spec)
    return (
        stored_table.read(stored_table.folders(start, end))
        if stored_table.exists
        else read_landing_table(spark, data_dir, spec)
    )


def create_scratch_store(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Store:
    """Create a store in the shared scratch directory, seeding the tables in ``specs`` from ``data_dir``."""
    store = Store(spark, new_scratch_path(spark, "store"))
    for spec in specs:
        source_table = Store(spark, data_dir).table(spec)
        if source_table.exists:
            store.table(spec).start_from(source_table)
        else:
            store.table(spec).adopt(landing_path(data_dir, spec))
    return store


def load_resolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated browse references with each child's node id, name and class."""
    return resolve_node_ids(
        table(spark, data_dir, BROWSE_REFS), table(spark, data_dir, NAMESPACES)
    )


def load_all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of the live and archived readings."""
    live_df, archive_df = (
        table(spark, data_dir, spec).select(*READING_COLUMNS)
        for spec in (LIVE, ARCHIVE)
    )
    return live_df.unionByName(archive_df)
