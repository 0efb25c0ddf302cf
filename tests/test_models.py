import math
import random
from collections import Counter
from datetime import datetime, timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugehouse.functions.clock import timestamp_ntz_lit
from gaugehouse.functions.node_ids import ROOT_NODE_ID
from gaugehouse.models.alarm_risk import AlarmRiskModel
from gaugehouse.models.change_points import sensor_change_points
from gaugehouse.models.clusters import SHARE_FEATURES, cluster_sensors
from gaugehouse.models.correlation import assign_to_tiles, sensor_correlation
from gaugehouse.models.forecast import Forecaster
from gaugehouse.models.root_causes import alarm_root_causes
from gaugehouse.models.trends import sensor_drift_trends
from gaugehouse.operators.discovery import resolve_node_ids
from gaugehouse.operators.series import extract_measurements
from gaugehouse.plans import alarms, models, models_sql
from gaugehouse.schemas import ALARMS, BROWSE_REFS, LIVE, NAMESPACES, SAMPLES
from gaugehouse.sources.landed import read_landing_table
from gaugehouse.sources.scratch import stage
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.rows import (
    NOW,
    make_alarm,
    time_at,
    make_df,
    reading,
    make_browse_ref,
    sample,
    values,
)

SPLIT = datetime(2025, 1, 1)
LATER = datetime(2025, 1, 10)


def test_forecast_beats_training_mean_on_holdout_set(spark, fleet):
    win_rate_sql = f"""
        SELECT avg((abs(predicted - result.actual) < abs(training_mean - result.actual))::INT) AS won,
            bool_and(coalesce(isfinite(predicted), false)) AS all_finite
        FROM result JOIN ({models_sql.FORECAST_TARGETS}) USING (id)
    """
    (metrics,) = run_sql(
        win_rate_sql, fleet, result=models.forecast_next_reading(spark, fleet).toArrow()
    ).to_pylist()
    assert metrics["all_finite"] and metrics["won"] > 0.8


def test_forecast_is_deterministic_and_has_no_target_or_future_leakage(
    spark, store, awkward_fleet
):
    series_df = extract_measurements(read_landing_table(spark, awkward_fleet, LIVE))
    at_or_after_cutoff = F.col("timestamp") >= timestamp_ntz_lit(LATER)
    perturbed_df = series_df.withColumn(
        "number", F.when(at_or_after_cutoff, 1e9).otherwise(F.col("number"))
    ).repartition(5)
    model, forecasts = Forecaster(store), []
    for input_df in (series_df, perturbed_df):
        model.train(input_df, before=SPLIT)
        predictions_df = model.predict(input_df, since=SPLIT).where(
            F.col("timestamp") <= timestamp_ntz_lit(LATER)
        )
        forecasts.append(values(predictions_df, "timestamp", "id", "predicted"))
    assert forecasts[0] == forecasts[1] and forecasts[0][-1][0] == LATER


def test_alarm_risk_meets_auc_threshold_on_holdout_set(spark, fleet):
    scored_pdf = models.predict_alarms(spark, fleet).toPandas()
    num_positive = scored_pdf.label.sum()
    num_negative = (~scored_pdf.label).sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.label].sum()
        - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)
    assert scored_pdf.risk.between(0, 1).all() and auc > 0.8


def test_alarm_risk_has_no_future_leakage(spark, store, awkward_fleet):
    live_df = read_landing_table(spark, awkward_fleet, LIVE)
    alarms_df = read_landing_table(spark, awkward_fleet, ALARMS)
    model = AlarmRiskModel(store)
    with pytest.raises(RuntimeError, match="Train one first"):
        model.score(live_df, alarms_df, since=SPLIT)
    model.train(live_df, alarms_df, before=SPLIT)

    up_to_cutoff = F.col("timestamp") <= timestamp_ntz_lit(LATER)
    point_in_time_df = model.score(
        live_df.where(up_to_cutoff),
        alarms_df.where(F.col("event_time") < timestamp_ntz_lit(LATER)),
        since=SPLIT,
    )
    assert_same_rows(
        model.score(live_df, alarms_df, since=SPLIT).where(up_to_cutoff).drop("label"),
        point_in_time_df.drop("label"),
    )


def test_sensors_are_assigned_to_nearest_centroid(spark, fleet):
    sensors_pdf = models.cluster_sensors(spark, fleet).toPandas()
    centroids = sensors_pdf.groupby("cluster")[SHARE_FEATURES].mean()
    distances = np.linalg.norm(
        sensors_pdf[SHARE_FEATURES].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and (distances.argmin(axis=1) == sensors_pdf.cluster).all()
    )


@pytest.mark.parametrize(
    "bad_samples, sizes", [([0, 0], [2]), ([0, 0, 5, 19], [1, 1, 2])]
)
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, bad_samples, sizes):
    rows = [
        sample(node * 20 + i, NOW, f"i={node}", status_code=None if i < num_bad else 0)
        for node, num_bad in enumerate(bad_samples)
        for i in range(20)
    ]
    counts_df = (
        cluster_sensors(make_df(spark, SAMPLES, rows)).groupBy("cluster").count()
    )
    assert (values(counts_df, "cluster"), values(counts_df, "count")) == (
        list(range(len(sizes))),
        sizes,
    )


def test_correlation_is_independent_of_block_size(spark, fleet):
    result_df = sensor_correlation(
        read_landing_table(spark, fleet, SAMPLES), sensors_per_block=2
    )
    assert_matches_sql(result_df, models_sql.SENSOR_CORRELATION, fleet)


def test_correlation_only_pairs_sensors_that_overlap_in_time(spark):
    sensor = F.floor(F.col("id") / 10)
    step = F.col("id") % 10
    columns = {name: F.lit(value) for name, value in sample(0, None).items()} | {
        "sample_id": F.col("id"),
        "is_array": F.lit(False),
        "node_id": sensor.cast("string"),
        "received_ts": timestamp_ntz_lit(NOW)
        + F.make_dt_interval(mins=(F.floor(sensor / 2) * 3 + step).cast("int")),
        "v_double": 1e9 + step * (sensor % 2 - 0.5),
    }
    samples_df = spark.range(30_000).withColumns(columns)
    tile_sizes_df = (
        assign_to_tiles(samples_df, 10, 64).groupBy("day", "left", "right").count()
    )
    total_rows, max_tile_size = tile_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows < 1.5 * 3000 and max_tile_size < 2 * 64
    assert (
        values(sensor_correlation(samples_df, sensors_per_block=64), "correlation")
        == [pytest.approx(-1)] * 1500
    )


def test_daily_rollup_and_totals_use_one_shuffle_and_one_sort(
    spark, small_fleet, capsys
):
    def explain_and_stage(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return stage(df)

    plans = []
    with patch("gaugehouse.models.correlation.stage", explain_and_stage):
        assign_to_tiles(read_landing_table(spark, small_fleet, SAMPLES), 10, 256)
    assert plans[0].count("Exchange") == 2
    rollup_stage, _, scan_stage = plans[0].split("Exchange")
    assert (
        rollup_stage.count("Sort [") == 1
        and "ObjectHashAggregate" not in rollup_stage
        and "partial_max_by" in scan_stage
    )
    assert spark.conf.get("spark.sql.execution.useObjectHashAggregateExec") == "true"


@pytest.mark.parametrize(
    "midnight", [datetime(1, 1, 2), datetime(1970, 1, 1), datetime(9999, 12, 31)]
)
def test_tiles_store_minute_of_day_as_smallint(spark, midnight):
    rows = [
        sample(step, midnight + timedelta(minutes=step, seconds=59))
        for step in range(-2, 3)
    ]
    tiles_df = assign_to_tiles(make_df(spark, SAMPLES, rows), 5, 256)
    assert dict(tiles_df.dtypes)["minute"] == "array<smallint>"
    sorted_minutes_df = tiles_df.withColumn("minute", F.sort_array("minute"))
    assert values(sorted_minutes_df, "minute", "elsewhere") == [
        ([0, 1, 2], 2),
        ([1438, 1439], 3),
    ]


@pytest.mark.parametrize("sensors_per_block", [1, 256])
def test_correlation_handles_null_keys_duplicate_ids_and_empty_input(
    spark, sensors_per_block
):
    def compute_correlations(rows):
        result_df = sensor_correlation(
            make_df(spark, SAMPLES, rows), sensors_per_block=sensors_per_block
        )
        return values(result_df, *result_df.columns)

    valid_rows = [
        sample(step, time_at(hours=5 * step), node, v_double=factor * step)
        for node, factor in (("", 1.0), ("i=1", -2.0))
        for step in range(10)
    ]
    rows_with_nulls = [
        row | {column: None}
        for row in valid_rows
        for column in ("server_id", "received_ts", "sample_id", "v_double")
    ]
    assert compute_correlations(
        [*valid_rows, *valid_rows, *rows_with_nulls, sample(0, NOW, None)]
    ) == [(1, "", "i=1", 10, pytest.approx(-1))]
    assert compute_correlations([]) == []


@pytest.mark.parametrize("minutes_apart", [1, 700])
def test_correlation_handles_extreme_and_constant_values(spark, minutes_apart):
    scale_factors = {"huge": 1e300, "tiny": -1e-300, "zero": 0.0}
    rows = [
        sample(
            step, time_at(minutes=step * minutes_apart), node, v_double=factor * step
        )
        for node, factor in scale_factors.items()
        for step in range(10)
    ]
    assert values(
        sensor_correlation(make_df(spark, SAMPLES, rows)),
        "node_a",
        "node_b",
        "correlation",
    ) == [
        *(
            ("huge", "tiny", pytest.approx(-1)),
            ("huge", "zero", None),
            ("tiny", "zero", None),
        )
    ]


def test_constant_sensor_has_exactly_zero_slope(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    live_df = make_df(
        spark,
        LIVE,
        [reading(step, time_at(minutes=-77 * step), "0.1") for step in range(50)],
    ).repartition(7)
    assert values(sensor_drift_trends(live_df, NOW), "slope_per_day", "level_now") == [
        (0.0, 0.1)
    ]


def test_change_points_detect_persistent_shifts_only(spark):
    rng, change_minute = random.Random(5), 2021
    signals = {
        "recalibrated": lambda minute: (4 if minute >= change_minute else 0, 1),
        "worn": lambda minute: (0, 4 if minute >= change_minute else 1),
        "steady": lambda minute: (0, 1),
        "spiking": lambda minute: (9999 if minute % 97 == 0 else 0, 1),
        "drifting": lambda minute: (minute / 20, 1),
        "cycling": lambda minute: (10 * math.sin(minute / 1440 * math.tau), 1),
        "disturbed": lambda minute: (
            8 if change_minute <= minute < change_minute + 480 else 0,
            1,
        ),
    }
    rows = [
        reading(
            minute,
            time_at(minutes=minute),
            f"{100 + rng.gauss(*mean_and_stddev(minute)):.3f}",
            node,
        )
        for node, mean_and_stddev in signals.items()
        for minute in range(4320)
    ]
    level, noise = (
        sensor_change_points(make_df(spark, LIVE, rows)).orderBy("node_id").collect()
    )
    assert (level.node_id, level.kind, noise.node_id, noise.kind) == (
        "recalibrated",
        "level",
        "worn",
        "noise",
    )
    assert (
        level.after - level.before == pytest.approx(4, abs=0.7)
        and noise.after > 2.5 * noise.before
    )
    assert abs(level.changed_at - time_at(minutes=change_minute)) <= timedelta(
        minutes=2
    )
    assert abs(noise.changed_at - time_at(minutes=change_minute)) <= timedelta(
        minutes=15
    )


def test_change_points_have_high_recall_and_no_false_positive_sensors(spark):
    sensors_per_kind = 50
    readings_per_sensor = 2000
    change_step = 1003
    sensor = F.floor(F.col("id") / readings_per_sensor)
    step = F.col("id") % readings_per_sensor
    injected_kind = F.element_at(
        F.lit(["nothing", "level", "noise"]), (sensor % 3 + 1).cast("int")
    )
    shift = F.when((injected_kind == "level") & (step >= change_step), 2).otherwise(0)
    stddev = F.when((injected_kind == "noise") & (step >= change_step), 4).otherwise(1)
    live_df = spark.range(
        3 * sensors_per_kind * readings_per_sensor, numPartitions=4
    ).select(
        F.concat_ws(" ", injected_kind, sensor).alias("node_id"),
        (timestamp_ntz_lit(NOW) + F.lit(timedelta(minutes=6)) * step).alias(
            "timestamp"
        ),
        (100 + shift + stddev * F.randn(1))
        .cast("decimal(9,3)")
        .cast("string")
        .alias("value"),
        F.lit("Double").alias("data_type"),
    )
    change_points = sensor_change_points(live_df).collect()
    assert all(row.node_id.startswith(row.kind) for row in change_points)
    true_positives = Counter(
        row.kind
        for row in change_points
        if abs(row.changed_at - time_at(minutes=6 * change_step)) <= timedelta(hours=3)
    )
    assert (
        true_positives["level"] == sensors_per_kind
        and true_positives["noise"] >= 0.9 * sensors_per_kind
    )


def test_root_causes_rank_early_upstream_anomalous_node_first(spark):
    parts = [f"part {i}" for i in range(11)]
    refs = [
        make_browse_ref(ROOT_NODE_ID, 1, "office", "Object"),
        make_browse_ref("office", 1, "door"),
        make_browse_ref(ROOT_NODE_ID, 2, "press", "Object"),
    ]
    refs += [
        make_browse_ref("press", 1, "oil"),
        make_browse_ref("press", 2, "tool", "Object"),
    ]
    refs += [
        make_browse_ref("tool", ordinal, part) for ordinal, part in enumerate(parts)
    ]
    alarm_rows = [
        make_alarm(step, time_at(seconds=10 * step), node)
        for step, node in enumerate(["door", "oil", *parts])
    ]
    alarm_rows += [make_alarm(50, time_at(hours=1), "oil")]
    baseline = [
        (node, minute, 50 + minute % 5)
        for node in ("oil", "door")
        for minute in range(1, 200)
    ]
    live_rows = [
        reading(
            i,
            time_at(minutes=-minute),
            90 if node == "oil" and minute < 5 else value,
            node,
        )
        for i, (node, minute, value) in enumerate(baseline)
    ]
    refs_df = resolve_node_ids(
        make_df(spark, BROWSE_REFS, refs), make_df(spark, NAMESPACES, [])
    )
    ranked_df = alarm_root_causes(
        make_df(spark, ALARMS, alarm_rows), make_df(spark, LIVE, live_rows), refs_df
    )
    oil, *others = ranked_df.orderBy("position").collect()
    assert (oil.source_node, oil.flood_start, oil.reach) == (
        "oil",
        NOW,
        pytest.approx(11 / 12),
    )
    (door,) = (row for row in others if row.source_node == "door")
    assert (
        (door.earliness, door.reach) == (1, 0)
        and door.deviation < 0.2
        and oil.deviation > 0.8
    )
    assert [row.source_node for row in others if row != door] == parts


@pytest.mark.parametrize("folder", ["awkward_fleet", "empty_fleet"])
def test_root_causes_and_change_points_handle_edge_case_and_empty_data(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    flood_keys = ("server_id", "flood_start", "flood_end")
    top_candidates_df = models.alarm_root_causes(spark, data_dir).where(
        "position = 1 AND score BETWEEN 0 AND 1"
    )
    assert values(top_candidates_df, *flood_keys) == values(
        alarms.alarm_floods(spark, data_dir), *flood_keys
    )
    assert models.sensor_change_points(spark, data_dir).isEmpty()
