"""Snapshot collection across all servers: discover variables, read them once, and store the Good readings."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gaugehouse.functions.clock import HOUR, timestamp_ntz_lit
from gaugehouse.functions.node_ids import ROOT_NODE_ID
from gaugehouse.jobs.ingest import NOT_GOOD, quality_gate
from gaugehouse.jobs.loading import Load, offer_rows, possible_rivals
from gaugehouse.operators.constraints import (
    CONFLICT,
    INVALID,
    STORED,
    enforce_unique,
    mark_invalid,
)
from gaugehouse.operators.discovery import (
    DiscoveryLimits,
    discover_variables,
    resolve_node_ids,
)
from gaugehouse.operators.readings import get_recent_readings
from gaugehouse.operators.samples import read_snapshot, to_live_rows
from gaugehouse.schemas import LIVE, SERVERS
from gaugehouse.sources.scratch import stage
from gaugehouse.sources.store import Store, Table

_REQUEST_KEY = ("server_id", "position")
_READBACK_ROWS = 10


@dataclass(frozen=True)
class CollectionResult(Load):
    """A `Load` result for read requests. ``newest`` holds the ten latest rows of the live table after the run."""

    newest: list[Row]


def collect_snapshot(
    store: Store,
    refs: DataFrame,
    namespaces: DataFrame,
    samples: DataFrame,
    now: datetime,
    limits: DiscoveryLimits = DiscoveryLimits(),
) -> CollectionResult:
    """Store the latest sample of every discovered variable if it is Good. Other requests are quarantined."""
    requests = _read_variables(resolve_node_ids(refs, namespaces), samples, now, limits)
    live_table = store.table(LIVE)
    result = offer_rows(live_table, store.quarantine("requests"), requests, now=now)
    return CollectionResult(
        result.outcomes, result.stored, _get_latest_rows(live_table, now)
    )


def collect_dry_run(
    store: Store,
    refs: DataFrame,
    namespaces: DataFrame,
    samples: DataFrame,
    now: datetime,
    limits: DiscoveryLimits = DiscoveryLimits(),
) -> DataFrame:
    """Return the `ingest_report` that `collect_snapshot` would produce, without modifying the store."""
    requests = stage(
        _read_variables(resolve_node_ids(refs, namespaces), samples, now, limits)
    )
    conflict_candidates = possible_rivals(store.table(LIVE), requests)
    outcomes = enforce_unique(
        conflict_candidates, mark_invalid(requests, LIVE), LIVE, _REQUEST_KEY
    )
    return ingest_report(store.table(SERVERS).read(), refs, outcomes)


def ingest_report(
    servers: DataFrame, refs: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count top-level objects and a run's request outcomes for each registered or browsed server."""
    root_ordinals = refs.select(
        "server_id",
        F.when(F.col("parent_id") == ROOT_NODE_ID, F.col("ordinal")).alias("root_slot"),
    )
    outcome = F.col("outcome")
    return (
        servers.select(F.col("id").alias("server_id"))
        .unionByName(root_ordinals.distinct(), allowMissingColumns=True)
        .unionByName(outcomes.select("server_id", "outcome"), allowMissingColumns=True)
        .groupBy("server_id")
        .agg(
            F.count("root_slot").alias("root_objects"),
            F.count(outcome).alias("requested"),
            F.count_if(outcome == NOT_GOOD).alias("not_good"),
            F.count_if(outcome.isin(INVALID, CONFLICT)).alias("failed"),
            F.count_if(outcome == STORED).alias("stored"),
        )
    )


def _read_variables(
    refs: DataFrame, samples: DataFrame, now: datetime, limits: DiscoveryLimits
) -> DataFrame:
    snapshot = read_snapshot(samples, stage(discover_variables(refs, limits)), now)
    return to_live_rows(snapshot.orderBy(*_REQUEST_KEY), *_REQUEST_KEY, quality_gate())


def _get_latest_rows(live_table: Table, now: datetime) -> list[Row]:
    """Return the latest rows, falling back to a full scan in the rare case that the last hour has too few."""
    cutoff, ts = now - HOUR, F.col("timestamp")
    recent_df = live_table.read(
        live_table.folders(start=cutoff) + live_table.undated_folders()
    )
    rows = get_recent_readings(
        recent_df.filter(ts.isNull() | (ts >= timestamp_ntz_lit(cutoff))),
        _READBACK_ROWS,
    ).collect()
    return (
        rows
        if len(rows) == _READBACK_ROWS
        else get_recent_readings(live_table.read(), _READBACK_ROWS).collect()
    )
