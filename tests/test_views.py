from gaugehouse.operators import readings
from gaugehouse.operators.alarms import active_alarms, nuisance_alarms, rank_alarms
from gaugehouse.schemas import ALARMS, LIVE, SERVERS
from tests.rows import NOW, make_alarm, time_at, make_df, reading, make_server, values


def test_latest_values_rank_null_timestamps_first_and_break_ties_by_highest_id(spark):
    rows = [
        reading(1, None, "untimed", "a"),
        reading(2, time_at(days=1), "future", "a"),
    ]
    rows += [
        reading(4, NOW, "higher id", "b"),
        reading(3, NOW, "lower id", "b"),
        reading(5, time_at(days=-1), "late", "b"),
    ]
    result_df = readings.get_latest_values(make_df(spark, LIVE, rows))
    assert values(result_df, "node_id", "value") == [
        ("a", "untimed"),
        ("b", "higher id"),
    ]


def test_filter_recent_uses_exclusive_one_hour_cutoff_with_no_upper_bound(spark):
    timestamps = [
        time_at(hours=-1),
        time_at(hours=-1, microseconds=1),
        time_at(days=1),
        None,
    ]
    live_df = make_df(
        spark,
        LIVE,
        [
            reading(reading_id, timestamp)
            for reading_id, timestamp in enumerate(timestamps)
        ],
    )
    assert values(readings.filter_recent(live_df, NOW), "id") == [1, 2]


def test_lookup_series_applies_all_filters_and_sorts_newest_first(spark):
    rows = [
        reading(minute, time_at(minutes=minute), quality="Good") for minute in range(4)
    ]
    rows += [
        reading(4, time_at(minutes=1), quality="Good"),
        reading(5, time_at(minutes=1), quality="Bad"),
    ]
    live_df = make_df(spark, LIVE, rows)
    result_df = readings.lookup_series(
        live_df, time_at(minutes=1), time_at(minutes=3), node_id="i=1", quality="Good"
    )
    assert [row.id for row in result_df.collect()] == [2, 4, 1]


def test_active_alarms_require_active_unacknowledged_state_and_registered_server(spark):
    rows = [
        make_alarm(1, NOW, acknowledged=None),
        make_alarm(2, NOW, server_id=None),
        make_alarm(3, NOW, server_id=9),
    ]
    rows += [
        make_alarm(4, NOW, server_id=2),
        make_alarm(5, time_at(days=-1), severity=None),
        make_alarm(6, None),
    ]
    servers_df = make_df(
        spark,
        SERVERS,
        [make_server(1, is_active=True), make_server(2, is_active=False)],
    )
    result_df = rank_alarms(active_alarms(make_df(spark, ALARMS, rows), servers_df))
    assert values(result_df, "position", "id") == [(1, 5), (2, 6), (3, 4)]


def test_nuisance_alarms_detects_chattering_and_standing_alarms(spark):
    rows = [
        make_alarm(
            step,
            time_at(seconds=10 * step - 600),
            "chatters",
            active_state=step % 2 == 0,
        )
        for step in range(6)
    ]
    rows += [
        make_alarm(
            10 + step,
            time_at(minutes=5 * step - 50),
            "slow",
            active_state=step % 2 == 0,
        )
        for step in range(7)
    ]
    rows += [
        make_alarm(20, time_at(days=-2), "stands"),
        make_alarm(21, time_at(hours=-1), "stands"),
    ]
    result_df = nuisance_alarms(make_df(spark, ALARMS, rows), NOW)
    assert values(
        result_df, "source_node", "is_chattering", "is_standing", "open_since"
    ) == [
        ("chatters", True, False, None),
        ("stands", False, True, time_at(days=-2)),
    ]
