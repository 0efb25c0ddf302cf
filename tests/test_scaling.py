"""Tests for the optimizations that keep queries fast on large and skewed data."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugehouse.functions.clock import timestamp_ntz_lit
from gaugehouse.operators import series
from gaugehouse.operators.bloom import apply_bloom_filter
from gaugehouse.operators.deadband import (
    deadband_compression,
    compute_slice_transitions,
    slice_measurements,
)
from gaugehouse.operators.keyed import join_lookup
from gaugehouse.operators.numbering import (
    assign_ids,
    add_row_numbers,
    stage_with_increasing_ids,
)
from gaugehouse.operators.samples import to_live_rows
from gaugehouse.operators.scans import scan_groups
from gaugehouse.operators.slices import SLICE_SECONDS_KEY, with_previous
from gaugehouse.plans import health, readings
from gaugehouse.schemas import SAMPLES
from gaugehouse.sources.landed import read_landing_table
from tests.rows import NOW, values

NUM_ROWS = 120_000
NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 32,
}
LARGE_SCALE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df) -> float:
    sizes = values(
        df.groupBy(F.spark_partition_id()).agg(
            F.count(F.struct(*df.columns)).alias("rows")
        ),
        "rows",
    )
    return max(sizes) / sum(sizes)


@pytest.fixture
def one_sensor(spark):
    """Return a skewed live table with a single sensor and one reading per second."""
    return spark.range(NUM_ROWS).withColumns(
        {
            "node_id": F.lit("hot"),
            "timestamp": timestamp_ntz_lit(NOW) + F.make_dt_interval(secs=F.col("id")),
            "value": F.col("id").cast("string"),
            "data_type": F.lit("Double"),
            "min_value": F.lit(0),
            "max_value": F.lit(100),
        }
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, configure, small_fleet):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(readings.top_producers(spark, small_fleet))
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThan\(timestamp,2025-01-15T11:00\)", plan
    )
    assert "ReadSchema: struct<display_name:string,timestamp:timestamp_ntz>" in plan
    assert "results:array<struct<type_id:int>>" in get_executed_plan(
        health.poll_completeness(spark, small_fleet)
    )


def test_latest_rows_are_selected_before_shuffle(spark, small_fleet):
    assert "partial_max_by" in get_executed_plan(
        readings.latest_values(spark, small_fleet)
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        readings.recent_readings(spark, small_fleet)
    )


def test_rendering_codegen_stays_below_jit_method_size_limit(
    spark, small_fleet, capsys
):
    samples_df = read_landing_table(spark, small_fleet, SAMPLES).withColumn(
        "display_name", F.col("node_id")
    )
    to_live_rows(samples_df).explain("codegen")
    (max_method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert int(max_method_size) < 8000


def test_join_lookup_uses_skew_join_when_not_broadcast(spark, configure):
    configure(LARGE_SCALE_JOIN_CONF)
    skewed_df = spark.range(NUM_ROWS).withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id") % 1000).otherwise(0)
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "SortMergeJoin(skew=true)" in get_executed_plan(
        joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
    )


@pytest.mark.parametrize(
    "size, key_type", [(0, "bigint"), (500, "bigint"), (500, "int")]
)
def test_bloom_filter_has_no_false_negatives(spark, size, key_type):
    lookup_df = spark.range(size).select(F.col("id").cast(key_type))
    assert (
        apply_bloom_filter(spark.range(5000), lookup_df, ["id"])
        .join(lookup_df, "id")
        .count()
        == size
    )


def test_bloom_filter_allows_more_false_positives_at_size_limit(spark, configure):
    configure({"spark.sql.optimizer.runtime.bloomFilter.maxNumBits": 64})
    assert (
        apply_bloom_filter(spark.range(5000), spark.range(2500), ["id"]).count() == 5000
    )


def test_scan_groups_receives_complete_groups_after_skew_join(spark, configure):
    configure(LARGE_SCALE_JOIN_CONF)
    skewed_df = spark.range(NUM_ROWS).withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id") % 1000).otherwise(0)
    )
    small_groups_df = skewed_df.join(
        spark.range(1).toDF("key"), "key", "left_anti"
    ).repartition("key")
    sizes_df = scan_groups(
        small_groups_df, ["key"], [], lambda group: [(len(list(group)),)], "size long"
    )
    assert sorted(map(tuple, sizes_df.collect())) == [
        (key, NUM_ROWS // 1000) for key in range(10, 1000, 10)
    ]


@pytest.mark.parametrize(
    "operation",
    [
        pytest.param(
            lambda df: with_previous(df, ["node_id"], "timestamp").dropna(),
            id="previous row",
        ),
        pytest.param(
            lambda df: series.compute_rolling_statistics(df).filter("mean >= 0"),
            id="rolling statistics",
        ),
        pytest.param(series.value_runs, id="runs"),
        pytest.param(
            lambda df: series.value_runs(
                df.withColumn("timestamp", timestamp_ntz_lit(NOW))
            ),
            id="runs at one time",
        ),
    ],
)
def test_single_sensor_is_distributed_across_partitions(
    configure, one_sensor, operation
):
    configure(NO_COALESCE_CONF)
    assert max_partition_fraction(operation(one_sensor)) < 0.2


def test_burst_within_one_rolling_window_is_distributed_across_partitions(
    configure, one_sensor
):
    configure(NO_COALESCE_CONF | {SLICE_SECONDS_KEY: 1})
    burst_df = one_sensor.withColumn(
        "timestamp",
        timestamp_ntz_lit(NOW) + F.make_dt_interval(secs=F.col("id") / 1000),
    )
    stats_df = series.compute_rolling_statistics(burst_df)
    correct_df = stats_df.filter(
        "readings = id + 1 AND mean = id / 2 AND lowest = 0 AND highest = id"
    )
    assert correct_df.count() == NUM_ROWS and max_partition_fraction(correct_df) < 0.2


def test_slow_drift_within_deadband_yields_one_slice_transition(one_sensor):
    drifting_df = one_sensor.withColumn("max_value", F.lit(100 * NUM_ROWS))
    assert (
        compute_slice_transitions(slice_measurements(drifting_df, 100))
        .agg(F.sum(F.size("places")))
        .first()[0]
        == 1
    )
    assert values(deadband_compression(drifting_df, 1000), "id") == list(
        range(0, NUM_ROWS, NUM_ROWS // 10 + 1)
    )


def test_staged_ids_increase_across_partitions_with_few_gaps(spark, configure):
    configure(NO_COALESCE_CONF)
    numbered_df = stage_with_increasing_ids(
        spark.range(5000).select(F.xxhash64("id").alias("key")).orderBy("key")
    )
    ids = [row_id for _, row_id in values(numbered_df, "key", "id")]
    assert ids == sorted(set(ids)) and ids[0] == 1 and ids[-1] < 2 * 5000


def test_row_numbering_is_distributed_when_first_sort_key_is_constant(
    configure, one_sensor
):
    configure(NO_COALESCE_CONF)
    numbered_df = add_row_numbers(one_sensor, ["node_id", F.desc("id")], "number")
    assert max_partition_fraction(numbered_df) < 0.2
    assert (
        numbered_df.filter(F.col("number") == NUM_ROWS - F.col("id")).count()
        == NUM_ROWS
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, configure):
    configure(NO_COALESCE_CONF)
    numbered_df = add_row_numbers(
        spark.range(5000).repartition(7), [F.xxhash64("id")], "number"
    )
    expected = numbered_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert numbered_df.orderBy("number").collect() == expected


@given(st.lists(st.integers(-(2**63), 2**63 - 1), unique=True), st.integers(1, 9))
def test_assigned_ids_are_independent_of_partitioning(spark, keys, num_partitions):
    df = (
        spark.range(1)
        .select(F.explode(F.lit(keys).cast("array<bigint>")).alias("key"))
        .repartition(num_partitions)
    )
    assert values(assign_ids(df, ["key"], above=10), "id", "key") == list(
        enumerate(sorted(keys), start=11)
    )
