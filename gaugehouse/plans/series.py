"""Plans that treat the live table as one time series per node."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators import deadband, series
from gaugehouse.plans.context import table
from gaugehouse.schemas import LIVE


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly first, last, min, max and mean values for dashboards."""
    return series.compute_hourly_rollup(table(spark, data_dir, LIVE))


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly averages weighted by each value's duration, so bursts of readings do not dominate."""
    return series.compute_time_weighted_average(table(spark, data_dir, LIVE))


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics over a trailing ten-minute window for each measurement."""
    return series.compute_rolling_statistics(table(spark, data_dir, LIVE))


def resample_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to ten-second intervals, forward-filling values for up to one minute."""
    return series.resample_forward_fill(table(spark, data_dir, LIVE))


def value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive identical values for each node."""
    return series.value_runs(table(spark, data_dir, LIVE))


def frozen_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where an analogue sensor reported the same value at least 20 times over at least five minutes."""
    return series.find_frozen_sensors(table(spark, data_dir, LIVE))


def deadband_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain measurements that differ from the last retained value by more than 1 percent of the sensor's range."""
    return deadband.deadband_compression(table(spark, data_dir, LIVE))


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily increase of cumulative counters, accounting for resets."""
    return series.compute_counter_increase(table(spark, data_dir, LIVE))


def on_time_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily running time and start counts from on/off signals."""
    return series.compute_daily_on_time(table(spark, data_dir, LIVE))


def range_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a sensor stayed outside its normal range."""
    return series.find_range_excursions(table(spark, data_dir, LIVE))
