"""Single-pass approximate aggregations that shuffle mergeable sketches instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.clock import HOUR, day_of, elapsed_micros, floor_time
from gaugehouse.operators.keyed import all_not_null
from gaugehouse.operators.samples import deduplicate_samples
from gaugehouse.operators.series import numbers

# Rank error is at most 0.1%.
_VALUE_ACCURACY = 1000
# Rank error is below 0.04% with 99% confidence.
_DELAY_SKETCH_SIZE = 8192
# Counts are exact up to 2^15 nodes; beyond that the standard error is 0.55%.
_NODE_SKETCH_LG_K = 15
# Count error is below 0.4% of the rows with infrequent names in the same sketch, or about 0.005% of all rows.
_NUM_NAME_SKETCHES = 64


def approx_value_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each sensor's finite float values."""
    percentiles = F.percentile_approx("number", [0.05, 0.5, 0.95], _VALUE_ACCURACY)
    per_node = (
        numbers(readings)
        .groupBy("node_id")
        .agg(F.count("*").alias("readings"), percentiles.alias("band"))
    )
    return per_node.select(
        "node_id",
        "readings",
        *(
            F.col("band")[index].alias(name)
            for index, name in enumerate(("p05", "p50", "p95"))
        ),
    )


def approx_delay_percentiles(samples: DataFrame) -> DataFrame:
    """Estimate the 50th, 95th and 99th percentiles of source-to-arrival latency per clock hour, in microseconds.

    An integer sketch avoids precision loss, even when a source clock is off by centuries.
    """
    delays = deduplicate_samples(
        samples.filter(all_not_null("source_ts")),
        floor_time("received_ts", HOUR).alias("hour_start"),
        elapsed_micros("source_ts", "received_ts").alias("delay"),
    )
    hourly_sketches = delays.groupBy("hour_start").agg(
        F.count("*").alias("samples"),
        F.kll_sketch_agg_bigint("delay", _DELAY_SKETCH_SIZE).alias("sketch"),
    )
    percentiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100)).alias(
            f"p{percent}_us"
        )
        for percent in (50, 95, 99)
    )
    return hourly_sketches.select("hour_start", "samples", *percentiles)


def approx_reporting_nodes(readings: DataFrame) -> DataFrame:
    """Count readings per day, and estimate distinct reporting nodes for that day and the 30-day window ending on it.

    Each day is sketched once and the sketches are merged. A theta sketch depends only on the set of nodes, so
    row order and duplicates do not affect the estimate.
    """
    # Hash the node ids because sketches ignore empty strings, which must count like any other id.
    node_sketch = F.theta_sketch_agg(F.xxhash64("node_id"), _NODE_SKETCH_LG_K)
    daily_sketches = (
        readings.filter(all_not_null("timestamp"))
        .groupBy(day_of("timestamp").alias("reported"))
        .agg(F.count("*").alias("readings"), node_sketch.alias("nodes"))
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(29)))
        )
        .groupBy(F.date_add("reported", F.col("days_later")).alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("readings"))).alias("readings"),
            F.max(F.when(is_same_day, F.theta_sketch_estimate("nodes"))).alias(
                "nodes_day"
            ),
            F.theta_sketch_estimate(
                F.theta_union_agg("nodes", _NODE_SKETCH_LG_K)
            ).alias("nodes_30d"),
        )
        .filter(all_not_null("readings"))
    )


def approx_top_producers(readings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find display names with at least ``min_share`` of all named readings. Names just below it may be included.

    Names are hash-partitioned across several sketches so that no single task has to merge every partial sketch.
    """
    threshold = 0.9 * min_share
    k = int(1 / threshold) + 1
    top_k = F.call_function(
        "approx_top_k", F.col("display_name"), F.lit(k), F.lit(2 * k)
    )
    return (
        readings.filter(all_not_null("display_name"))
        .groupBy(F.pmod(F.hash("display_name"), F.lit(_NUM_NAME_SKETCHES)))
        .agg(top_k.alias("heaviest"), F.count("*").alias("rows"))
        .agg(
            F.flatten(F.collect_list("heaviest")).alias("heaviest"),
            F.sum("rows").alias("total_records"),
        )
        .select(
            F.inline("heaviest").alias("display_name", "record_count"), "total_records"
        )
        .filter(F.col("record_count") >= threshold * F.col("total_records"))
    )
