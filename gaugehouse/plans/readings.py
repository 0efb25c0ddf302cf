"""Plans that query, summarise and export stored readings."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.clock import HOUR
from gaugehouse.operators import readings, sketches
from gaugehouse.operators.samples import READING_COLUMNS
from gaugehouse.plans.context import AS_OF, load_all_readings, table
from gaugehouse.schemas import ARCHIVE, LIVE
from gaugehouse.sources.scratch import new_scratch_path
from gaugehouse.sources.text import read_lines, write_lines

# One lookup for each commonly filtered column.
DEFAULT_LOOKUPS = {
    "node_id": "ns=2;s=Velmora1.Mill1.Vibration",
    "display_name": "OilPress",
    "data_type": "Boolean",
    "quality": "GoodClamped",
}


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each node."""
    return readings.get_latest_values(table(spark, data_dir, LIVE))


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows in the live table."""
    return readings.get_recent_readings(table(spark, data_dir, LIVE))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of the live table."""
    return readings.summarise_table(table(spark, data_dir, LIVE))


def top_producers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Rank display names by reading count over the last hour."""
    return readings.rank_top_producers(
        table(spark, data_dir, LIVE, start=now - HOUR), now, HOUR
    )


def lookup_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 12, 20),
    end: datetime = datetime(2025, 1, 10),
    values: Mapping[str, str] = DEFAULT_LOOKUPS,
) -> DataFrame:
    """For each column-value pair in ``values``, return the matching readings in the time range, newest first."""
    live_df = table(spark, data_dir, LIVE, start, end).select("id", *READING_COLUMNS)
    return readings.batch_lookup_series(
        live_df,
        start,
        end,
        {column: {column: value} for column, value in values.items()},
    )


def typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored value into the column for its data type."""
    raw_values_df = table(spark, data_dir, LIVE).select("id", "value", "data_type")
    return readings.parse_typed_values(raw_values_df).drop("value", "data_type")


def export_report_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one formatted line per reading to text files and read the lines back."""
    target = target or new_scratch_path(spark, "report")
    write_lines(readings.format_report_lines(table(spark, data_dir, LIVE)), target)
    return read_lines(spark, target)


def series_across_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge live and archived readings into one deduplicated time series per node."""
    return readings.merge_live_and_archive(
        table(spark, data_dir, LIVE), table(spark, data_dir, ARCHIVE)
    )


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate value percentiles over each sensor's full history."""
    return sketches.approx_value_percentiles(load_all_readings(spark, data_dir))


def approx_reporting_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting nodes per day and over a trailing 30-day window."""
    return sketches.approx_reporting_nodes(load_all_readings(spark, data_dir))


def approx_top_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent display names across all stored readings."""
    return sketches.approx_top_producers(load_all_readings(spark, data_dir))
