import pytest

from gaugehouse.jobs import collect
from gaugehouse.operators.batches import resolve_batch_outcomes, assign_batch_timestamps
from gaugehouse.operators.discovery import DiscoveryLimits
from gaugehouse.operators.readings import get_recent_readings
from gaugehouse.operators.scans import MAX_ROWS_PER_TASK
from gaugehouse.schemas import (
    ALARMS,
    BROWSE_REFS,
    LIVE,
    NAMESPACES,
    NODES,
    INCOMING_READINGS,
    POLLS,
    SAMPLES,
    SERVER_OFFERS,
    SERVERS,
)
from gaugehouse.sources.landed import read_landing_table
from tests.comparing import assert_same_rows
from tests.rows import (
    NOW,
    time_at,
    make_df,
    make_incoming_reading,
    reading,
    sample,
    values,
)


def test_collect_snapshot_creates_table_reconciles_counts_and_is_idempotent(
    spark, store, small_fleet
):
    input_dfs = [
        read_landing_table(spark, small_fleet, spec)
        for spec in (BROWSE_REFS, NAMESPACES, SAMPLES)
    ]
    limits = DiscoveryLimits(nodes=12)
    result = collect.collect_snapshot(store, *input_dfs, NOW, limits)
    live_df = store.table(LIVE).read()
    assert_same_rows(live_df, result.stored.select(*LIVE.columns))
    assert max(values(result.outcomes, "position")) == 12
    assert (
        live_df.count() + store.quarantine("requests").read().count()
        == result.outcomes.count()
    )
    assert (
        result.newest == get_recent_readings(live_df).collect()
        and len(result.newest) == 10
    )

    assert collect.collect_snapshot(store, *input_dfs, NOW, limits).stored.isEmpty()
    assert_same_rows(store.table(LIVE).read(), live_df)


@pytest.mark.parametrize(
    "batches, task_limit", [(3000, MAX_ROWS_PER_TASK), (6, 0), (9, 8)]
)
def test_chained_key_conflicts_store_alternate_batches(spark, batches, task_limit):
    incoming_rows = [
        make_incoming_reading(i, None, f"i={(i + 1) // 2}", batch_id=i // 2)
        for i in range(2 * batches)
    ]
    outcomes_df = resolve_batch_outcomes(
        assign_batch_timestamps(make_df(spark, INCOMING_READINGS, incoming_rows)),
        make_df(spark, LIVE, []),
        task_limit,
    )
    assert values(outcomes_df.filter("outcome = 'stored'"), "batch_id") == list(
        range(0, batches, 2)
    )
