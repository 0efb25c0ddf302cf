"""Time series operators must return the same results regardless of time slice boundaries."""

import random
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gaugehouse.operators.deadband import deadband_compression
from gaugehouse.operators.series import (
    find_frozen_sensors,
    compute_daily_on_time,
    compute_rolling_statistics,
    value_runs,
)
from gaugehouse.operators.slices import SLICE_SECONDS_KEY
from gaugehouse.plans import alarms, alarms_sql, health, health_sql, series, series_sql
from gaugehouse.schemas import LIVE
from tests.comparing import assert_matches_sql
from tests.rows import time_at, make_df, reading, values

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 32,
}


@pytest.mark.parametrize("seconds", [7, 10**9])
@pytest.mark.parametrize(
    "plan, sql",
    [
        pytest.param(
            series.counter_increase, series_sql.COUNTER_INCREASE, id="previous"
        ),
        pytest.param(series.on_time_per_day, series_sql.ON_TIME_PER_DAY, id="next"),
        pytest.param(series.range_excursions, series_sql.RANGE_EXCURSIONS, id="runs"),
        pytest.param(
            alarms.alarm_last_reading, alarms_sql.ALARM_LAST_READING, id="as of"
        ),
        pytest.param(
            series.rolling_statistics, series_sql.ROLLING_STATISTICS, id="trailing span"
        ),
        pytest.param(
            alarms.alarm_window_readings,
            alarms_sql.ALARM_WINDOW_READINGS,
            id="span around",
        ),
    ],
)
def test_results_are_independent_of_slice_width(
    spark, configure, awkward_fleet, plan, sql, seconds
):
    configure({SLICE_SECONDS_KEY: seconds})
    assert_matches_sql(plan(spark, awkward_fleet), sql, awkward_fleet)


def test_runs_span_range_partitions(spark, configure, awkward_fleet):
    configure(MANY_PARTITIONS_CONF)
    assert_matches_sql(
        health.quality_outages(spark, awkward_fleet),
        health_sql.QUALITY_OUTAGES,
        awkward_fleet,
    )


@given(st.lists(st.sampled_from(["a", "a", "a", "b", None]), min_size=40, max_size=120))
def test_value_runs_break_timestamp_ties_by_id(spark, states):
    live_df = make_df(
        spark,
        LIVE,
        [reading(i, time_at()) | {"value": state} for i, state in enumerate(states)],
    )
    actual = [
        row[1:] for row in values(value_runs(live_df), "first_id", "value", "readings")
    ]
    assert actual == [(state, len(list(run))) for state, run in groupby(states)]


@pytest.mark.parametrize("seconds", [1, 13, 200, 10**9])
def test_deadband_compression_matches_sequential_scan(spark, configure, seconds):
    configure({SLICE_SECONDS_KEY: seconds})
    rng, length = random.Random(3), 1500
    signals = {
        "walk": list(accumulate(rng.gauss(0, 0.3) for _ in range(length))),
        "noise": [rng.uniform(-0.7, 0.7) for _ in range(length)],
        "ramp": [step * 0.1 for step in range(length)],
        "frozen": [5.0] * length,
    }
    ranges = {
        "fixed": [100],
        "changing": [10, 100, 100, 300],
        "none or negative": [None, -100],
    }
    rows, expected = [], []
    for signal_name, numbers in signals.items():
        for range_kind, limits in ranges.items():
            last_emitted = None
            for second, text in enumerate(f"{number:.1f}" for number in numbers):
                limit = rng.choice(limits)
                if last_emitted is None or abs(float(text) - last_emitted) > max(
                    (limit or 0) / 100, 0
                ):
                    last_emitted = float(text)
                    expected.append(len(rows))
                normal_range = {
                    "min_value": Decimal(0),
                    "max_value": limit and Decimal(limit),
                }
                rows.append(
                    reading(
                        len(rows),
                        time_at(seconds=second),
                        text,
                        f"{signal_name}, {range_kind}",
                        **normal_range,
                    )
                )
    assert values(deadband_compression(make_df(spark, LIVE, rows)), "id") == expected


def test_rolling_mean_is_unaffected_by_extreme_value_outside_window(spark):
    rows = [
        reading(1, time_at(), "9E+99"),
        reading(2, time_at(minutes=9), "0.25"),
        reading(3, time_at(minutes=10), "0.75"),
    ]
    last_row = (
        compute_rolling_statistics(make_df(spark, LIVE, rows)).filter("id = 3").first()
    )
    assert (last_row.readings, last_row.mean, last_row.lowest, last_row.highest) == (
        2,
        0.5,
        0.25,
        0.75,
    )


def test_state_duration_is_capped_and_split_at_midnight(spark):
    states = [(time_at(), "False"), (time_at(hours=11, minutes=56), "True")]
    rows = [reading(i, *state, data_type="Boolean") for i, state in enumerate(states)]
    minute_us = 60_000_000
    assert values(
        compute_daily_on_time(make_df(spark, LIVE, rows)),
        "day",
        "on_us",
        "off_us",
        "starts",
    ) == [
        (time_at().date(), 4 * minute_us, 10 * minute_us, 1),
        (time_at(days=1).date(), 6 * minute_us, 0, 0),
    ]


def test_frozen_sensor_requires_min_run_length_and_duration(spark):
    rows = [
        reading(step, time_at(minutes=step), "7.0" if step % 2 else "7", "stuck")
        for step in range(25)
    ]
    rows += [reading(25, time_at(minutes=25), "8", "stuck")]
    rows += [
        reading(100 + step, time_at(seconds=step), "7", "brief") for step in range(25)
    ]
    rows += [
        reading(200 + step, time_at(hours=step), "7", "sparse") for step in range(19)
    ]
    frozen_df = find_frozen_sensors(make_df(spark, LIVE, rows))
    assert values(frozen_df, "node_id", "frozen_since", "readings", "moved_at") == [
        ("stuck", time_at(), 25, time_at(minutes=25))
    ]
