"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.operators.keyed import all_not_null, join_lookup


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    *extra_aggs: Column,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return each group's ``size`` n, ``extra_aggs`` and ``median``, the ceil(n/2)-th smallest value of ``column``.

    Spark's built-in exact percentile loads a whole group into one task's memory. Instead, a quantile sketch first
    bounds the median, with a margin of a few times its guaranteed error. A second pass only counts the values below
    the lower bound, so just the distinct values within the bounds, about 6 / ``accuracy`` of the group, are sorted.
    Rows with a null key or value are excluded.
    """
    df = df.filter(all_not_null(*keys, column))
    margin = min(0.5, 3 / accuracy)
    value = F.col(column).cast("double")
    summary = df.groupBy(*keys).agg(
        F.count("*").alias("size"),
        *extra_aggs,
        F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        ),
    )
    bounds = summary.select(
        *keys, "_bracket", F.struct(*summary.drop("_bracket").columns).alias("_group")
    )
    value_counts = (
        join_lookup(df.select(*keys, column), bounds, keys, "inner")
        .filter(value <= F.col("_bracket")[1])
        .groupBy(
            "_group",
            F.when(value >= F.col("_bracket")[0], F.col(column)).alias("median"),
        )
        .count()
    )
    value_window = Window.partitionBy("_group").orderBy(F.asc_nulls_first("median"))
    cumulative_count = F.col("_reached")
    group_size = F.col("_group.size")
    return (
        value_counts.withColumn(
            "_reached",
            F.sum("count").over(value_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter(
            (2 * cumulative_count >= group_size)
            & (2 * (cumulative_count - F.col("count")) < group_size)
        )
        .select("_group.*", "median")
    )
