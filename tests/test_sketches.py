"""Compare sketch estimates with exact results, using inputs large enough to make the sketches lossy."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gaugehouse.functions.clock import timestamp_ntz_lit
from gaugehouse.operators import sketches
from gaugehouse.operators.medians import compute_exact_medians
from gaugehouse.operators.series import numbers
from gaugehouse.plans import health, readings
from gaugehouse.plans.context import load_all_readings, table
from gaugehouse.schemas import SAMPLES
from tests.comparing import assert_same_rows
from tests.rows import NOW, values


def group_values_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: sorted(group) for key, group in groups.items()}


def assert_quantiles(
    estimates_df, groups: dict, quantiles: tuple, rank_error: float
) -> None:
    rows = estimates_df.collect()
    assert {key: size for key, size, *_ in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for key, size, *estimates in rows:
        for quantile, value in zip(quantiles, estimates):
            lower_rank = bisect_left(groups[key], value)
            upper_rank = bisect_right(groups[key], value)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + rank_error) * size
                and upper_rank >= (quantile - rank_error) * size
            )


def assert_value_percentiles(estimates_df, readings_df) -> None:
    assert_quantiles(
        estimates_df,
        group_values_by_key(numbers(readings_df).select("node_id", "number").collect()),
        (0.05, 0.5, 0.95),
        0.01,
    )


def assert_delay_percentiles(estimates_df, samples_df) -> None:
    delays = group_values_by_key(
        (
            received_ts.replace(minute=0, second=0, microsecond=0),
            (received_ts - source_ts) // timedelta(microseconds=1),
        )
        for _, received_ts, source_ts in set(
            samples_df.select("sample_id", "received_ts", "source_ts")
            .dropna()
            .collect()
        )
    )
    assert_quantiles(estimates_df, delays, (0.5, 0.95, 0.99), 0.002)


def assert_reporting_nodes(estimates_df, readings_df) -> None:
    nodes_by_day = group_values_by_key(
        (ts.date(), node)
        for ts, node in readings_df.select("timestamp", "node_id").dropna().collect()
    )
    rows = estimates_df.collect()
    assert {row.day: row.readings for row in rows} == {
        day: len(group) for day, group in nodes_by_day.items()
    }
    for row in rows:
        for estimate, window_days in ((row.nodes_day, 1), (row.nodes_30d, 30)):
            exact = len(
                set().union(
                    *(
                        group
                        for day, group in nodes_by_day.items()
                        if 0 <= (row.day - day).days < window_days
                    )
                )
            )
            assert abs(estimate - exact) <= 0.03 * exact


def assert_top_producers(estimates_df, readings_df) -> None:
    counts = Counter(
        name for name, in readings_df.select("display_name").dropna().collect()
    )
    rows = estimates_df.collect()
    total = counts.total()
    assert {name for name, count in counts.items() if count >= 0.005 * total} <= {
        row.display_name for row in rows
    }
    for name, estimate, total_records in rows:
        assert (
            counts[name] >= 0.004 * total
            and abs(estimate - counts[name]) <= 0.001 * total
        )
        assert total_records == total


@pytest.mark.parametrize("folder", ["fleet", "awkward_fleet", "empty_fleet"])
def test_approximate_plans_stay_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings_df = load_all_readings(spark, data_dir)
    assert_value_percentiles(
        readings.approx_value_percentiles(spark, data_dir), readings_df
    )
    assert_reporting_nodes(
        readings.approx_reporting_nodes(spark, data_dir), readings_df
    )
    assert_top_producers(readings.approx_top_producers(spark, data_dir), readings_df)
    assert_delay_percentiles(
        health.approx_delay_percentiles(spark, data_dir),
        table(spark, data_dir, SAMPLES),
    )


@pytest.fixture(scope="module")
def many(spark):
    """Return skewed rows: a third share one node ID and half share a few display names. Other IDs and names are unique."""
    row_id = F.col("id")
    hashed_id = F.pmod(F.xxhash64("id"), F.lit(10**6))
    return spark.range(200_000, numPartitions=8).select(
        row_id.alias("sample_id"),
        F.when(row_id % 3 == 0, "hot")
        .otherwise(row_id.cast("string"))
        .alias("node_id"),
        F.when(row_id % 2 == 0, -F.floor(F.sqrt(hashed_id) / 8))
        .otherwise(row_id)
        .cast("string")
        .alias("display_name"),
        (hashed_id * hashed_id).cast("string").alias("value"),
        F.lit("Double").alias("data_type"),
        (
            timestamp_ntz_lit(NOW) + F.make_dt_interval((row_id % 2 * 29).cast("int"))
        ).alias("timestamp"),
        timestamp_ntz_lit(NOW).alias("received_ts"),
        (timestamp_ntz_lit(NOW) - F.make_dt_interval(secs=hashed_id)).alias(
            "source_ts"
        ),
    )


def test_error_bounds_hold_for_large_groups(many):
    assert_value_percentiles(sketches.approx_value_percentiles(many), many)
    assert_delay_percentiles(sketches.approx_delay_percentiles(many), many)
    assert_reporting_nodes(sketches.approx_reporting_nodes(many), many)
    assert_top_producers(sketches.approx_top_producers(many), many)


def test_distinct_node_estimates_ignore_row_order_and_duplicates(many):
    reordered_df = (
        many.union(many.limit(1000)).repartition(1).sortWithinPartitions("value")
    )
    assert_same_rows(
        *(
            sketches.approx_reporting_nodes(df).drop("readings")
            for df in (many, reordered_df)
        )
    )


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    # Group sizes are powers of two, and the values are too close together to distinguish at double precision.
    value = F.pmod(F.xxhash64("id"), F.lit(5000)) + 2**60
    df = spark.range(1, 150_000, numPartitions=8).select(
        F.floor(F.log2("id")).alias("group"), value.alias("value")
    )
    expected = [
        (key, group[(len(group) - 1) // 2])
        for key, group in sorted(group_values_by_key(df.collect()).items())
    ]
    assert (
        values(
            compute_exact_medians(df, ["group"], "value", accuracy=accuracy),
            "group",
            "median",
        )
        == expected
    )
