"""End-to-end tests for the load and stream CLI commands."""

import pytest
from pyspark.sql import functions as F

from gaugehouse.cli import main
from gaugehouse.functions.clock import timestamp_ntz_lit
from gaugehouse.operators.readings import get_latest_values
from gaugehouse.schemas import ARCHIVE, LIVE, NODES, SERVERS
from gaugehouse.sources.landed import landing_path
from gaugehouse.streaming import jobs as streams
from tests.comparing import assert_same_rows
from tests.rows import NOW


@pytest.fixture
def run(store, capsys):
    def run_command(command: str, *args) -> str:
        main([command, store.location, *map(str, args)])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    "kind",
    ["samples", "polls", "readings", "batches", "alarms", "servers", "node-changes"],
)
def test_load_supports_every_record_type(run, small_fleet, kind):
    assert ("unknown_id" if kind == "node-changes" else "stored") in run(
        "load", kind, "--landing", small_fleet
    )


STREAM_RESULT_READERS = {
    "ingest": streams.COLLECTED_READINGS.read,
    "load-live": lambda store: store.table(LIVE).read(),
    "metrics": streams.SERVER_MINUTES.read,
    "dedup": streams.UNIQUE_READINGS.read,
    "latest-values": streams.CURRENT_VALUES.read,
    "top-producers": streams.PRODUCER_WINDOWS.read,
    "active-alarms": streams.OPEN_ALARMS.read,
    "node-updates": lambda store: store.table(NODES)
    .read()
    .filter(F.col("updated_at") > timestamp_ntz_lit(NOW)),
}


@pytest.mark.parametrize("job", STREAM_RESULT_READERS)
def test_every_streaming_job_produces_output_with_once_flag(
    store, run, small_fleet, job
):
    for spec in (SERVERS, NODES):
        store.table(spec).adopt(landing_path(small_fleet, spec))
    run("stream", job, "--landing", small_fleet, "--once")
    assert not STREAM_RESULT_READERS[job](store).isEmpty()


def test_follow_ingest_consumes_ingest_stream_output(store, run, small_fleet):
    run("stream", "ingest", "--landing", small_fleet, "--once", "--lateness", 3600)
    run("stream", "latest-values", "--follow-ingest", "--once")
    latest_df = (
        streams.COLLECTED_READINGS.read(store)
        .groupBy("node_id")
        .agg(F.max("timestamp").alias("timestamp"))
    )
    assert not latest_df.isEmpty()
    assert_same_rows(
        streams.CURRENT_VALUES.read(store).select("node_id", "timestamp"), latest_df
    )
    with pytest.raises(SystemExit, match="takes no --lateness"):
        run("stream", "latest-values", "--lateness", 60)
