"""Daily per-node rollups that can be updated incrementally without rescanning the source readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.clock import day_of
from gaugehouse.functions.values import is_finite_float_reading


def summarise_by_day(readings: DataFrame) -> DataFrame:
    """Compute the row count and the count, min, max and sum of finite float values per node and day."""
    numeric_value = F.col("number")
    return (
        readings.withColumn(
            "number",
            F.when(is_finite_float_reading(), F.col("value").try_cast("double")),
        )
        .groupBy("node_id", day_of("timestamp").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count(numeric_value).alias("numbers"),
            F.min(numeric_value).alias("lowest"),
            F.max(numeric_value).alias("highest"),
            F.sum(numeric_value).alias("total"),
        )
    )


def merge_summaries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two daily summaries by re-aggregating per node and day."""
    return (
        existing.unionByName(incoming)
        .groupBy("node_id", "day")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("numbers").alias("numbers"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.sum("total").alias("total"),
        )
    )


def with_mean(summary: DataFrame) -> DataFrame:
    """Replace a summary's ``total`` with its ``mean`` for display."""
    return summary.withColumn("mean", F.try_divide("total", "numbers")).drop("total")
