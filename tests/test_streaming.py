"""Streaming jobs must match the batch result regardless of input order or restarts."""

import shutil
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from gaugehouse.operators.registry import SETTINGS_COLUMNS
from gaugehouse.operators.samples import READING_COLUMNS
from gaugehouse.plans import streams_sql
from gaugehouse.plans.address_space import discover_variables
from gaugehouse.schemas import (
    ALARMS,
    LIVE,
    NODE_CHANGES,
    NODES,
    INCOMING_READINGS,
    SAMPLES,
    SERVERS,
)
from gaugehouse.sources.landed import read_landing_table, landing_path, stream_table
from gaugehouse.streaming import jobs, transforms
from gaugehouse.streaming.sinks import AVAILABLE_NOW, UpsertSink
from tests.awkward import write_table
from tests.comparing import assert_matches_sql
from tests.rows import NOW, time_at, make_incoming_reading, reading, sample, values
from tests.stopping import stopped_at_write


def get_shuffle_exchanges(query) -> list:
    """Return the shuffle exchanges in the query's last micro-batch, ordered from sink to source."""
    plan_nodes = [query._jsq.streamingQuery().lastExecution().executedPlan()]
    for plan_node in plan_nodes:
        plan_nodes.extend(
            plan_node.children().apply(index)
            for index in range(plan_node.children().size())
        )
    return [plan_node for plan_node in plan_nodes if plan_node.nodeName() == "Exchange"]


@pytest.fixture
def in_two_runs(spark, store, awkward_fleet, tmp_path):
    """Return a helper that writes a shuffled table in two halves and runs a streaming job after each.

    The checkpoint's commit log is deleted between runs to simulate a crash just before the first micro-batch commits.
    """

    def run(spec, start_query) -> None:
        source_table = pq.read_table(landing_path(awkward_fleet, spec))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for batch_index, batch in enumerate(
            (
                source_table[: len(source_table) // 2],
                source_table[len(source_table) // 2 :],
            )
        ):
            for commits_dir in Path(store.location).glob("checkpoints/*/commits"):
                shutil.rmtree(commits_dir)
            pq.write_table(batch, input_dir / f"{batch_index}.parquet")
            start_query(stream_table(spark, str(input_dir), spec)).awaitTermination()

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new input file and runs a streaming job on all available data."""

    def run(spec, rows, start_query) -> None:
        input_dir = tmp_path / "inbox"
        write_table(input_dir / f"{len(list(input_dir.glob('*')))}.parquet", spec, rows)
        start_query(stream_table(spark, str(input_dir), spec)).awaitTermination()

    return run


@pytest.mark.parametrize("broadcast_limit", ["10MB", -1])
def test_ingest_resumes_from_checkpoint(
    spark, configure, store, awkward_fleet, in_two_runs, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    variables_df = discover_variables(spark, awkward_fleet)
    in_two_runs(
        SAMPLES,
        lambda samples_df: jobs.stream_ingest(
            store, samples_df, variables_df, AVAILABLE_NOW
        ),
    )
    assert_matches_sql(
        jobs.COLLECTED_READINGS.read(store), streams_sql.STREAM_INGEST, awkward_fleet
    )


def test_ingest_does_not_broadcast_variables_over_threshold_when_uncompressed(
    spark, configure, store, tmp_path, capsys
):
    # The variables take 250 kB uncompressed, but only a few kB compressed on disk.
    configure({"spark.sql.autoBroadcastJoinThreshold": "100kB"})
    name_prefix = "Spindle" * 30
    variables_df = spark.createDataFrame(
        [
            (server, node, f"i={node}", f"{name_prefix}{node}")
            for server in range(100)
            for node in range(10)
        ],
        "server_id bigint, position int, node_id string, display_name string",
    )
    write_table(
        tmp_path / "inbox" / "0.parquet",
        SAMPLES,
        [sample(node, NOW, f"i={node}") for node in range(12)] * 2,
    )
    samples_df = stream_table(spark, str(tmp_path / "inbox"), SAMPLES)
    query = jobs.stream_ingest(store, samples_df, variables_df, AVAILABLE_NOW)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
    collected = values(jobs.COLLECTED_READINGS.read(store), "sample_id", "display_name")
    assert collected == [(node, f"{name_prefix}{node}") for node in range(10)]


def test_ingest_filters_most_undiscovered_node_samples_before_shuffle(
    spark, configure, store, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    variables_df = spark.createDataFrame(
        [(1, node, f"i={node}", "Speed") for node in range(10)],
        "server_id bigint, position int, node_id string, display_name string",
    )
    write_table(
        tmp_path / "inbox" / "0.parquet",
        SAMPLES,
        [sample(node, NOW, f"i={node}") for node in range(5000)],
    )
    query = jobs.stream_ingest(
        store,
        stream_table(spark, str(tmp_path / "inbox"), SAMPLES),
        variables_df,
        AVAILABLE_NOW,
    )
    query.awaitTermination()
    assert (
        max(
            exchange.metrics().apply("shuffleRecordsWritten").value()
            for exchange in get_shuffle_exchanges(query)
        )
        < 500
    )
    assert values(jobs.COLLECTED_READINGS.read(store), "sample_id") == list(range(10))


@pytest.mark.parametrize("broadcast_limit", ["10MB", -1])
def test_ingest_handles_null_keys_and_duplicate_ids(
    spark, configure, store, deliver, broadcast_limit
):
    def start_query(samples_df):
        return jobs.stream_ingest(store, samples_df, variables_df, AVAILABLE_NOW)

    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    variables_df = spark.createDataFrame(
        [
            (1, 1, "i=1", "Speed"),
            (1, 2, "", None),
            (1, 3, None, "No node"),
            (None, 1, "i=1", "No server"),
        ],
        "server_id bigint, position int, node_id string, display_name string",
    )
    matched_rows = [
        sample(None, NOW),
        sample(-(2**63), datetime.min),
        sample(1, None, ""),
        sample(2**63 - 1, datetime.max),
    ]
    unmatched_rows = [sample(2, NOW, None), sample(3, NOW, server_id=None)]
    for rows in (
        [],
        matched_rows * 2 + unmatched_rows,
        [*matched_rows[:2], sample(1, NOW)],
    ):
        deliver(SAMPLES, rows, start_query)
    collected_df = jobs.COLLECTED_READINGS.read(store).withColumn(
        "timestamp", F.col("timestamp").cast("string")
    )
    assert values(collected_df, "sample_id", "timestamp", "display_name") == [
        (None, str(NOW), "Speed"),
        (-(2**63), str(datetime.min), "Speed"),
        (1, None, None),
        (1, str(NOW), "Speed"),
        (2**63 - 1, str(datetime.max), "Speed"),
    ]


def test_deduplication_resumes_from_checkpoint_and_preserves_full_rows(
    spark, store, awkward_fleet, in_two_runs
):
    in_two_runs(
        INCOMING_READINGS,
        lambda readings_df: jobs.stream_dedup(store, readings_df, AVAILABLE_NOW),
    )
    deduplicated_df = jobs.UNIQUE_READINGS.read(store)
    assert_matches_sql(
        deduplicated_df.select("node_id", "timestamp"),
        streams_sql.UNIQUE_READING_KEYS,
        awkward_fleet,
    )
    assert deduplicated_df.exceptAll(
        read_landing_table(spark, awkward_fleet, INCOMING_READINGS)
    ).isEmpty()


def test_active_alarms_resume_from_checkpoint(spark, store, awkward_fleet, in_two_runs):
    servers_df = read_landing_table(spark, awkward_fleet, SERVERS)
    in_two_runs(
        ALARMS,
        lambda alarms_df: jobs.stream_active_alarms(
            store, alarms_df, servers_df, AVAILABLE_NOW
        ),
    )
    assert_matches_sql(
        jobs.OPEN_ALARMS.read(store), streams_sql.STREAM_ACTIVE_ALARMS, awkward_fleet
    )


def test_current_values_resume_from_checkpoint(store, awkward_fleet, in_two_runs):
    in_two_runs(
        LIVE, lambda live_df: jobs.stream_latest_values(store, live_df, AVAILABLE_NOW)
    )
    assert_matches_sql(
        jobs.CURRENT_VALUES.read(store), streams_sql.STREAM_LATEST_VALUES, awkward_fleet
    )


def test_producer_windows_resume_from_checkpoint(store, awkward_fleet, in_two_runs):
    in_two_runs(
        LIVE, lambda live_df: jobs.stream_top_producers(store, live_df, AVAILABLE_NOW)
    )
    assert_matches_sql(
        jobs.PRODUCER_WINDOWS.read(store),
        streams_sql.STREAM_TOP_PRODUCERS,
        awkward_fleet,
    )


def test_metrics_and_sessions_resume_from_checkpoint(store, awkward_fleet, in_two_runs):
    in_two_runs(
        SAMPLES,
        lambda samples_df: jobs.stream_ingest_metrics(store, samples_df, AVAILABLE_NOW),
    )
    counts_df = jobs.SERVER_MINUTES.read(store).drop("first_received", "last_received")
    assert_matches_sql(counts_df, streams_sql.STREAM_INGEST_METRICS, awkward_fleet)
    assert_matches_sql(
        jobs.read_current_sessions(store),
        streams_sql.STREAM_SERVER_SESSIONS,
        awkward_fleet,
    )


def test_metrics_first_shuffle_has_one_timestamp_column(spark, store, tmp_path):
    write_table(tmp_path / "inbox" / "0.parquet", SAMPLES, [sample(1, NOW)])
    query = jobs.stream_ingest_metrics(
        store, stream_table(spark, str(tmp_path / "inbox"), SAMPLES), AVAILABLE_NOW
    )
    query.awaitTermination()
    assert (
        get_shuffle_exchanges(query)[-1].schema().simpleString().count("timestamp") == 1
    )


def test_sessions_handle_null_keys_duplicate_ids_and_edge_case_timestamps(
    store, deliver
):
    def start_query(samples_df):
        return jobs.stream_ingest_metrics(store, samples_df, AVAILABLE_NOW)

    # The first timestamp falls in the Julian-to-Gregorian cutover gap, and the second in a daylight saving gap.
    edge_timestamps = [
        datetime(1582, 10, 10, 0, 0, 59, 999999),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(9999, 12, 31),
    ]
    rows = [
        sample(None, NOW, server_id=None),
        sample(2, None),
        *(sample(1, timestamp) for timestamp in edge_timestamps),
    ]
    deliver(SAMPLES, [], start_query)
    assert jobs.read_current_sessions(store).isEmpty()
    deliver(SAMPLES, rows * 2, start_query)
    deliver(
        SAMPLES,
        [*rows, sample(3, time_at(seconds=1), server_id=None, status_code=None)],
        start_query,
    )
    sessions = (
        jobs.read_current_sessions(store)
        .orderBy("server_id", "session_start")
        .toArrow()
        .to_pylist()
    )
    assert [tuple(session.values()) for session in sessions] == [
        (None, NOW, time_at(seconds=1), 2),
        *((1, timestamp, timestamp, 1) for timestamp in edge_timestamps),
    ]


def test_node_updates_resume_from_checkpoint(store, awkward_fleet, in_two_runs):
    store.table(NODES).adopt(landing_path(awkward_fleet, NODES))
    in_two_runs(
        NODE_CHANGES,
        lambda changes_df: jobs.stream_node_updates(
            store, changes_df, AVAILABLE_NOW, lambda: NOW
        ),
    )
    registry_df = store.table(NODES).read()
    assert_matches_sql(
        registry_df.select("id", *SETTINGS_COLUMNS, "updated_at"),
        streams_sql.STREAM_NODE_UPDATES,
        awkward_fleet,
    )


def test_live_table_load_recovers_from_failure_between_writes(store, deliver):
    def start_query(samples_df):
        return jobs.stream_load_live(store, samples_df, AVAILABLE_NOW)

    with stopped_at_write(2):
        deliver(
            SAMPLES,
            [sample(1, NOW), sample(2, time_at(seconds=1), status_code=None)],
            start_query,
        )
    deliver(
        SAMPLES,
        [sample(0, NOW, v_double=9.0), sample(1, NOW), sample(3, time_at(seconds=2))],
        start_query,
    )
    assert values(store.table(LIVE).read(), *READING_COLUMNS) == [
        ("i=1", "Unknown", "1.5", "Double", timestamp, "Good")
        for timestamp in (NOW, time_at(seconds=2))
    ]
    assert values(store.quarantine("samples").read(), "sample_id", "outcome") == [
        (0, "conflict"),
        (2, "not_good"),
    ]


def test_late_sample_merges_adjacent_sessions(store, deliver):
    def start_query(samples_df):
        return jobs.stream_ingest_metrics(store, samples_df, AVAILABLE_NOW)

    deliver(
        SAMPLES,
        [
            sample(1, NOW),
            sample(2, time_at(seconds=120)),
            sample(3, time_at(seconds=180, microseconds=1)),
        ],
        start_query,
    )
    assert jobs.read_current_sessions(store).count() == 3
    deliver(SAMPLES, [sample(4, time_at(seconds=60)), sample(1, NOW)], start_query)
    sessions = values(jobs.read_current_sessions(store), "session_start", "samples")
    assert sessions == [(NOW, 3), (time_at(seconds=180, microseconds=1), 1)]


def test_deduplication_drops_rows_older_than_watermark(store, deliver):
    def start_query(readings_df):
        return jobs.stream_dedup(
            store, readings_df, AVAILABLE_NOW, lateness=timedelta(hours=1)
        )

    deliver(INCOMING_READINGS, [make_incoming_reading(1, NOW)], start_query)
    deliver(
        INCOMING_READINGS,
        [
            make_incoming_reading(2, NOW),
            make_incoming_reading(3, time_at(minutes=-59)),
            make_incoming_reading(4, time_at(hours=-2)),
            make_incoming_reading(5, None),
        ],
        start_query,
    )
    assert values(jobs.UNIQUE_READINGS.read(store), "row_id") == [1, 3, 5]


def test_watermark_closes_old_minute_windows_and_preserves_counts(store, deliver):
    def start_query(samples_df):
        return jobs.stream_ingest_metrics(
            store, samples_df, AVAILABLE_NOW, lateness=timedelta(hours=1)
        )

    deliver(SAMPLES, [sample(1, time_at(hours=-2)), sample(2, NOW)], start_query)
    deliver(SAMPLES, [sample(3, time_at(hours=-2)), sample(4, NOW)], start_query)
    assert values(jobs.SERVER_MINUTES.read(store), "minute_start", "good") == [
        (time_at(hours=-2), 1),
        (NOW, 2),
    ]


def test_upsert_sink_compacts_only_frequently_written_day_partitions(store, deliver):
    windows_sink = jobs.PRODUCER_WINDOWS
    sink = UpsertSink(
        "hours",
        windows_sink.keys,
        windows_sink.values,
        windows_sink.split_by_day_of,
        merge_after=2,
    )

    def start_query(live_df):
        return sink.start(
            transforms.count_readings_per_window(live_df, slide=timedelta(hours=1)),
            store,
            AVAILABLE_NOW,
        )

    for rows in (
        [reading(1, time_at(days=-1)), reading(2, NOW)],
        [reading(3, NOW)],
        [reading(4, NOW)],
    ):
        deliver(LIVE, rows, start_query)
    assert values(sink.read(store), "window_start", "record_count") == [
        (time_at(days=-1), 1),
        (NOW, 3),
    ]
    assert store.table(sink.spec).read().count() == 2


def test_running_query_processes_new_input_files(spark, store, tmp_path):
    write_table(tmp_path / "inbox" / "0.parquet", LIVE, [reading(1, NOW, "first")])
    query = jobs.stream_latest_values(
        store,
        stream_table(spark, str(tmp_path / "inbox"), LIVE),
        timedelta(seconds=0.1),
    )
    try:
        query.processAllAvailable()
        write_table(
            tmp_path / "next.parquet", LIVE, [reading(2, time_at(seconds=1), "second")]
        )
        (tmp_path / "next.parquet").rename(tmp_path / "inbox" / "1.parquet")
        deadline = time.monotonic() + 60
        while values(jobs.CURRENT_VALUES.read(store), "value") != ["second"]:
            assert query.isActive and time.monotonic() < deadline
    finally:
        query.stop()
