"""Validation and conflict resolution for atomic batch inserts into the live table."""

import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.clock import to_micros
from gaugehouse.operators.constraints import (
    CONFLICT,
    INVALID,
    STORED,
    truncate_to_max_length,
    is_valid,
)
from gaugehouse.operators.keyed import join_lookup
from gaugehouse.operators.samples import READING_COLUMNS
from gaugehouse.operators.scans import (
    MAX_ROWS_PER_TASK,
    StepResult,
    solve_groups_iteratively,
)
from gaugehouse.schemas import LIVE
from gaugehouse.sources.scratch import checkpoint, stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DUPLICATE_NODE = "repeated_node"

_BATCH_KEY = ["batch_id"]
_CLAIM_COLUMNS = ("at", "batch_id", "node_id")
_UNIQUE_KEY = ("at", "node_id")


def assign_batch_timestamps(incoming: DataFrame) -> DataFrame:
    """Select the batch input columns, setting each row's timestamp to the earliest ``sent_ts`` in its batch."""
    batch_timestamps = incoming.groupBy(*_BATCH_KEY).agg(
        F.min("sent_ts").alias("timestamp")
    )
    return join_lookup(incoming.drop("timestamp"), batch_timestamps, _BATCH_KEY).select(
        "batch_id", "row_id", *READING_COLUMNS
    )


def resolve_batch_outcomes(
    incoming: DataFrame, existing: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return each batch's ``timestamp``, row count (``offered``) and ``outcome``, as if inserted in ``batch_id`` order.

    The whole batch is rejected if it has an invalid row ('invalid'), a duplicate node ('repeated_node'), or a key
    already in the table or in an earlier batch that was itself stored ('conflict').
    """
    validated = truncate_to_max_length(
        incoming.withColumn("is_valid", is_valid(incoming, LIVE)), LIVE
    )
    claims = validated.groupBy(*_BATCH_KEY, *LIVE.unique).agg(
        F.count("*").alias("rows"), F.min("is_valid").alias("is_valid")
    )
    existing_keys = (
        existing.select(*LIVE.unique).distinct().withColumn("is_held", F.lit(True))
    )
    initial_outcome = (
        F.when(~F.min("is_valid"), INVALID)
        .when(F.max("rows") > 1, DUPLICATE_NODE)
        .when(F.max("is_held"), CONFLICT)
    )
    batches = checkpoint(
        join_lookup(claims, existing_keys, LIVE.unique)
        .groupBy(*_BATCH_KEY, "timestamp")
        .agg(F.sum("rows").alias("offered"), initial_outcome.alias("outcome"))
    )
    pending = validated.join(
        batches.filter(F.col("outcome").isNull()), _BATCH_KEY, "left_semi"
    )
    # Batches can conflict only if they have the same timestamp, and only on the nodes they share.
    conflicts = _filter_conflicting_claims(
        pending.select(to_micros("timestamp").alias("at"), "batch_id", "node_id")
    )
    rejected = solve_groups_iteratively(
        conflicts,
        "at",
        max_rows_per_task,
        _resolve_conflicts_sequentially,
        _resolve_conflicts_step,
        "batch_id long",
    )

    outcome = F.coalesce("outcome", "loss", F.lit(STORED)).alias("outcome")
    resolved = batches.join(
        rejected.withColumn("loss", F.lit(CONFLICT)), _BATCH_KEY, "left"
    )
    return resolved.select(*_BATCH_KEY, "timestamp", outcome, "offered")


def _filter_conflicting_claims(claims: DataFrame) -> DataFrame:
    duplicate_keys = claims.groupBy(*_UNIQUE_KEY).count().filter(F.col("count") > 1)
    return join_lookup(claims, duplicate_keys, _UNIQUE_KEY, "left_semi").select(
        *_CLAIM_COLUMNS
    )


def _resolve_conflicts_sequentially(claims: Iterator[tuple]) -> Iterator[tuple]:
    """For a single timestamp, yield the batches that share a node with an earlier accepted batch."""
    accepted_nodes = set()
    for batch_id, batch_claims in groupby(sorted(claims), key=itemgetter(0)):
        nodes = {node for _, node in batch_claims}
        if accepted_nodes.isdisjoint(nodes):
            accepted_nodes |= nodes
        else:
            yield (batch_id,)


def _resolve_conflicts_step(claims: DataFrame) -> StepResult:
    """Reject batches that conflict with one that is first on all its keys, releasing their other keys for the next step."""
    first_batches = claims.groupBy(*_UNIQUE_KEY).agg(F.min("batch_id").alias("leader"))
    blocked_claims = join_lookup(claims, first_batches, _UNIQUE_KEY).filter(
        F.col("batch_id") != F.col("leader")
    )
    blocked_batches = blocked_claims.select(
        F.col("batch_id").alias("leader")
    ).distinct()
    rejected = stage(
        join_lookup(blocked_claims, blocked_batches, ["leader"], "left_anti")
        .select("at", "batch_id")
        .distinct()
    )
    return StepResult(
        rejected,
        _filter_conflicting_claims(claims.join(rejected, _BATCH_KEY, "left_anti")),
    )
