"""Graph queries over whole address spaces of any depth: paths, cycles and subtree totals.

References never cross servers, and most servers have only a few thousand, so they are first counted per server. A
server with at most ``max_rows_per_task`` references is processed in a single task, which covers most of a fleet in one
shuffle. Larger servers are reduced by distributed joins until the remainder fits in a task too. The number of joins
grows with the logarithm of the graph's depth, and with the maximum number of multi-parent nodes on one path.

All functions expect references as returned by `resolve_node_ids`. Results never depend on ``max_rows_per_task``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.node_ids import ROOT_NODE_ID
from gaugehouse.operators import graph_joins, graph_walks
from gaugehouse.operators.discovery import display_name_or_unknown, filter_resolved
from gaugehouse.operators.keyed import SERVER_NODE_KEYS, join_lookup
from gaugehouse.operators.samples import deduplicate_samples
from gaugehouse.operators.scans import (
    MAX_ROWS_PER_TASK,
    StepResult,
    solve_groups_iteratively,
)


def compute_address_space_paths(
    refs: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return the ``depth``, ``parent_id`` and display name ``path`` of every node reachable from its server's root.

    Each node's shortest path is used, with ties broken by browse order.
    """
    hop_columns = {
        "top": F.col("parent_id"),
        "depth": F.lit(1),
        "path": display_name_or_unknown(),
        "route": F.array("ordinal"),
    }
    hops = (
        refs.filter(F.col("node_id") != ROOT_NODE_ID)
        .withColumns(hop_columns)
        .select(*graph_joins.HOP_COLUMNS)
    )

    def find_paths(
        graph: DataFrame,
        step: Callable[[DataFrame], StepResult] = graph_joins.shortest_paths,
    ) -> DataFrame:
        schema = "node_id string, depth int, parent_id string, path string"
        return solve_groups_iteratively(
            graph, "server_id", max_rows_per_task, graph_walks.paths, step, schema
        )

    return find_paths(
        hops,
        lambda large_graphs: StepResult(
            answers=graph_joins.compute_shortest_paths(large_graphs, find_paths)
        ),
    )


def find_reference_cycles(
    refs: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return every node in a cycle. Its ``group_id`` is the minimum node id of its strongly connected component."""
    edges = filter_resolved(refs).select(*graph_joins.EDGE_COLUMNS)
    schema = "node_id string, group_id string, group_size bigint"
    return solve_groups_iteratively(
        edges,
        "server_id",
        max_rows_per_task,
        graph_walks.loops,
        graph_joins.next_loops,
        schema,
    )


def count_subtree_readings(
    refs: DataFrame, samples: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Count each parent's distinct ``descendants``, how many of them are ``reporting``, and their ``samples``."""
    sample_counts = (
        deduplicate_samples(samples, *SERVER_NODE_KEYS)
        .groupBy(*SERVER_NODE_KEYS)
        .agg(F.count("*").alias("samples"))
    )
    refs_with_counts = join_lookup(
        filter_resolved(refs), sample_counts, SERVER_NODE_KEYS
    ).fillna(0, ["samples"])
    edges = refs_with_counts.select(*graph_joins.EDGE_COLUMNS, "samples")

    def aggregate_with_joins(large_graphs: DataFrame) -> StepResult:
        return StepResult(
            answers=graph_joins.aggregate_subtrees(
                large_graphs, find_reference_cycles(large_graphs, max_rows_per_task)
            )
        )

    schema = "parent_id string, descendants bigint, reporting bigint, samples bigint"
    return solve_groups_iteratively(
        edges,
        "server_id",
        max_rows_per_task,
        graph_walks.subtrees,
        aggregate_with_joins,
        schema,
    )
