from gaugehouse.jobs import registry
from gaugehouse.plans.context import create_scratch_store
from gaugehouse.schemas import (
    BROWSE_REFS,
    NAMESPACES,
    NODE_CHANGES,
    NODES,
    SAMPLES,
    SERVER_OFFERS,
    SERVERS,
)
from gaugehouse.sources.landed import read_landing_table
from tests.comparing import assert_same_rows
from tests.rows import NOW, time_at, make_df, sample, make_server, values


def make_incoming_server(
    offer_id: int, endpoint: str, name: str | None = "Offered"
) -> dict:
    return {"offer_id": offer_id, "server_name": name, "endpoint_url": endpoint}


def test_server_is_connected_when_last_sample_is_within_timeout(spark, store):
    last_connected = {1: None, 2: time_at(days=-1), 3: time_at(seconds=-5), 4: None}
    servers = [
        make_server(server_id, last_connected=ts, connection_status="Unknown")
        for server_id, ts in last_connected.items()
    ]
    store.table(SERVERS).append(make_df(spark, SERVERS, servers))
    sample_times = {
        1: time_at(seconds=-60),
        2: time_at(seconds=-61),
        3: time_at(hours=-1),
        4: time_at(seconds=1),
    }
    samples = [
        sample(server_id, ts, server_id=server_id)
        for server_id, ts in sample_times.items()
    ]
    registry.refresh_server_status(store, make_df(spark, SAMPLES, samples), NOW)
    assert values(
        store.table(SERVERS).read(), "id", "connection_status", "last_connected"
    ) == [
        *(
            (1, "Connected", sample_times[1]),
            (2, "Disconnected", sample_times[2]),
            (3, "Unknown", last_connected[3]),
            (4, "Unknown", None),
        )
    ]
