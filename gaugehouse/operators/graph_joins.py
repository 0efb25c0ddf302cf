"""Distributed, join-based graph algorithms for servers of any size. See `hierarchy`.

Intermediate results of each iteration are staged in the shared directory, which truncates query plans and limits
recomputation after an executor failure to one step.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.node_ids import ROOT_NODE_ID
from gaugehouse.operators.keyed import (
    SERVER_NODE_KEYS,
    all_not_null,
    first_per_key,
    join_lookup,
)
from gaugehouse.operators.scans import StepResult
from gaugehouse.sources.scratch import stage

EDGE_COLUMNS = ("server_id", "parent_id", "node_id")
# A hop is a path from ``top`` to a node, with its length, last parent, display names and ordinals (``route``).
HOP_COLUMNS = ("server_id", "top", "node_id", "depth", "parent_id", "path", "route")

_PATH_COLUMNS = ("server_id", "node_id", "depth", "parent_id", "path")
_COUNT_COLUMNS = ("descendants", "reporting", "samples")
_SERVER_PARENT_KEYS = ["server_id", "parent_id"]
_SERVER_NODE_KEYS = list(SERVER_NODE_KEYS)
_VIA_KEYS = ["server_id", "via"]
# Pruning is far cheaper than label propagation, so it repeats while it leaves at most this fraction of the edges.
_PRUNE_THRESHOLD = 0.8


def compute_shortest_paths(
    hops: DataFrame, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute shortest paths by contracting single-parent chains and running ``search`` on shared nodes only.

    Each hop is extended upwards until it starts at the root or at a shared (multi-parent) node. Each iteration
    prepends the hop that ends at its ``top``, doubling its length. Routes keep ordinals only at branching nodes,
    since they cannot diverge elsewhere.
    """
    hops = stage(first_per_key(hops, EDGE_COLUMNS, "route"))
    shared_flags = hops.groupBy(*SERVER_NODE_KEYS).agg(
        (F.count("*") > 1).alias("is_shared")
    )
    fork_flags = hops.groupBy(*_SERVER_PARENT_KEYS).agg(
        (F.count("*") > 1).alias("is_fork")
    )
    parent_flags = fork_flags.join(
        _rename_node_to_parent(shared_flags).withColumnRenamed(
            "is_shared", "from_shared"
        ),
        _SERVER_PARENT_KEYS,
        "left",
    )
    current_hops = (
        join_lookup(
            join_lookup(hops, shared_flags, SERVER_NODE_KEYS),
            parent_flags,
            _SERVER_PARENT_KEYS,
        )
        .withColumn(
            "route", F.when(F.col("is_fork"), F.col("route")).otherwise(F.array())
        )
        .withColumn("is_open", F.col("from_shared").eqNullSafe(False))
    )

    completed_hops = []
    while True:
        current_hops = stage(current_hops.select(*HOP_COLUMNS, "is_shared", "is_open"))
        completed_hops.append(current_hops.filter(~F.col("is_open")))
        # If no hop was completed, the open hops trace back to cycles that are unreachable from the root.
        if current_hops.select("is_open").distinct().count() < 2:
            break
        prefixes = reduce(DataFrame.union, completed_hops[:-1], current_hops).filter(
            ~F.col("is_shared")
        )
        current_hops = _extend_hops(
            prefixes, current_hops.filter("is_open"), "top", "is_open"
        )

    contracted = reduce(DataFrame.union, completed_hops)
    shared_paths = stage(search(contracted.filter("is_shared").select(*HOP_COLUMNS)))
    unshared_hops = contracted.filter(~F.col("is_shared")).drop("route")
    return shared_paths.union(
        unshared_hops.filter(F.col("top") == ROOT_NODE_ID).select(*_PATH_COLUMNS)
    ).union(_extend_hops(shared_paths, unshared_hops).select(*_PATH_COLUMNS))


def shortest_paths(hops: DataFrame) -> StepResult:
    """Relax paths from the root until convergence, expanding only the nodes improved by the previous iteration."""
    frontiers = [
        stage(
            first_per_key(
                hops.filter(F.col("top") == ROOT_NODE_ID),
                SERVER_NODE_KEYS,
                "depth",
                "route",
            )
        )
    ]
    while not frontiers[-1].isEmpty():
        known_paths = reduce(DataFrame.union, frontiers).select(
            *SERVER_NODE_KEYS, "depth", "route", F.lit(False).alias("is_new")
        )
        candidates = (
            _extend_hops(frontiers[-1], hops)
            .withColumn("is_new", F.lit(True))
            .unionByName(known_paths, True)
        )
        frontiers.append(
            stage(
                first_per_key(candidates, SERVER_NODE_KEYS, "depth", "route", "is_new")
                .filter("is_new")
                .select(*HOP_COLUMNS)
            )
        )
    return StepResult(
        first_per_key(
            reduce(DataFrame.union, frontiers), SERVER_NODE_KEYS, "depth", "route"
        ).select(*_PATH_COLUMNS)
    )


def _extend_hops(
    prefixes: DataFrame, hops: DataFrame, *inherited_cols: str
) -> DataFrame:
    """Prepend to each hop the prefix that ends at its ``top``, copying ``inherited_cols`` from that prefix."""
    prefix_lookup = prefixes.select(
        "server_id", F.col("node_id").alias("top"), F.struct("*").alias("above")
    )
    updates = {
        "depth": F.col("above.depth") + F.col("depth"),
        "path": F.concat_ws("/", "above.path", "path"),
    }
    if "route" in hops.columns:
        updates["route"] = F.concat("above.route", "route")
    updates |= {column: F.col("above")[column] for column in inherited_cols}
    return (
        join_lookup(hops, prefix_lookup, ["server_id", "top"], "inner")
        .withColumns(updates)
        .select(*hops.columns)
    )


def next_loops(edges: DataFrame) -> StepResult:
    """Run one round of strongly connected component detection, propagating minimum labels in both directions.

    A node whose two labels match is assigned to the component of the node that the label identifies. An edge whose
    endpoints differ in either label cannot be part of a cycle and is dropped.
    """
    pruned_edges = _prune_acyclic_edges(edges)
    if pruned_edges.count() <= _PRUNE_THRESHOLD * edges.count():
        return StepResult(rest=pruned_edges)
    labels = _propagate_min_labels(pruned_edges)
    same_label_edges = stage(
        pruned_edges.join(labels, _SERVER_NODE_KEYS).join(
            _rename_node_to_parent(labels), [*_SERVER_PARENT_KEYS, "above", "below"]
        )
    )
    is_assigned = F.col("above") == F.col("below")

    members = (
        same_label_edges.filter(is_assigned)
        .select(*SERVER_NODE_KEYS, "above")
        .distinct()
    )
    components = members.groupBy("server_id", "above").agg(
        F.min("node_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return StepResult(
        join_lookup(members, components, ["server_id", "above"]).drop("above"),
        same_label_edges.filter(~is_assigned).select(*EDGE_COLUMNS),
    )


def _prune_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Drop edges to leaves and edges of trees rooted at a source node. These are most edges, and none is in a cycle.

    Each node points to its only parent, or to itself if it has several. Pointer doubling then drops the nodes whose
    pointers reach a source node.
    """
    parent_pointer = F.when(
        F.min("parent_id") == F.max("parent_id"), F.min("parent_id")
    ).otherwise(F.col("node_id"))
    ancestors = stage(edges.groupBy(*SERVER_NODE_KEYS).agg(parent_pointer.alias("up")))
    row_count = None
    while row_count != (row_count := ancestors.count()):
        ancestors = _double_ancestor_pointers(ancestors)
    parents = edges.select("server_id", F.col("parent_id").alias("node_id")).distinct()
    non_leaf_edges = join_lookup(edges, parents, SERVER_NODE_KEYS, "left_semi")
    return stage(
        join_lookup(
            non_leaf_edges,
            _rename_node_to_parent(ancestors),
            _SERVER_PARENT_KEYS,
            "left_semi",
        )
    )


def _double_ancestor_pointers(ancestors: DataFrame) -> DataFrame:
    """Replace each node's ``up`` pointer with that of its ancestor. Drop nodes whose ancestor has no pointer."""
    joined = join_lookup(
        ancestors,
        ancestors.toDF("server_id", "up", "further"),
        ["server_id", "up"],
        "inner",
    )
    return stage(joined.select(*SERVER_NODE_KEYS, F.col("further").alias("up")))


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each node with its minimum ancestor (``above``) and minimum descendant (``below``), including itself.

    A node receives labels from its neighbours and from the node that its current label identifies, so labels propagate
    further with each iteration. Nodes are ranked by hash, since sequential ids along a chain would defeat this speedup.
    """
    forward_edges = edges.select("server_id", F.lit(True), "parent_id", "node_id")
    reverse_edges = edges.select("server_id", F.lit(False), "node_id", "parent_id")
    all_edges = forward_edges.union(reverse_edges).toDF(
        "server_id", "downwards", "source", "node_id"
    )
    keys = ["server_id", "downwards", "node_id"]
    labels = stage(
        all_edges.select(
            "server_id",
            "downwards",
            F.explode(F.array("source", "node_id")).alias("node_id"),
        )
        .distinct()
        .withColumns({"label": F.col("node_id"), "changed": F.lit(True)})
    )
    while not labels.filter("changed").isEmpty():
        sources = all_edges.unionByName(
            labels.select(*keys, F.col("label").alias("source"))
        )
        messages = sources.join(
            labels.withColumnRenamed("node_id", "source"),
            ["server_id", "downwards", "source"],
        )
        candidates = labels.withColumn("before", F.col("label")).unionByName(
            messages, allowMissingColumns=True
        )
        min_label = F.min_by("label", F.struct(F.xxhash64("label"), "label"))
        labels = stage(
            candidates.groupBy(*keys).agg(
                min_label.alias("label"),
                (min_label != F.max("before")).alias("changed"),
            )
        )
    return stage(
        labels.groupBy(*SERVER_NODE_KEYS).agg(
            F.max_by("label", "downwards").alias("above"),
            F.min_by("label", "downwards").alias("below"),
        )
    )


def aggregate_subtrees(edges: DataFrame, cycles: DataFrame) -> DataFrame:
    """Sum the counts of each parent's descendants, after contracting nodes that are always reached together into units.

    Each strongly connected component is one unit, which avoids enumerating pairs of its members. Single-parent leaves,
    which are most nodes, are merged into their parent's unit. A unit's tree consists of the unit and the trees of its
    single-parent children. Its total is that tree plus the trees of its shared descendants, so only shared units are
    needed as targets in the transitive closure.
    """
    child_rows = edges.select(*SERVER_NODE_KEYS, "parent_id", "samples")
    parent_rows = edges.select(
        "server_id", F.col("parent_id").alias("node_id"), F.lit(True).alias("is_parent")
    )
    is_single_parent_leaf = F.max("is_parent").isNull() & (
        F.min("parent_id") == F.max("parent_id")
    )
    nodes = (
        child_rows.unionByName(parent_rows, allowMissingColumns=True)
        .groupBy(*SERVER_NODE_KEYS)
        .agg(
            F.max("is_parent").alias("is_parent"),
            F.when(is_single_parent_leaf, F.min("parent_id"))
            .otherwise(F.col("node_id"))
            .alias("holder"),
            F.lit(1).alias("descendants"),
            (F.max("samples") > 0).eqNullSafe(True).cast("int").alias("reporting"),
            F.coalesce(F.max("samples"), F.lit(0)).alias("samples"),
        )
        .join(
            cycles.withColumnRenamed("node_id", "holder"),
            ["server_id", "holder"],
            "left",
        )
    )
    nodes = stage(nodes.withColumn("unit", F.coalesce("group_id", "holder")))

    units = nodes.select(*SERVER_NODE_KEYS, "unit")
    unit_edges = (
        edges.join(units, _SERVER_NODE_KEYS)
        .join(
            _rename_node_to_parent(units).withColumnRenamed("unit", "parent_unit"),
            _SERVER_PARENT_KEYS,
        )
        .select(
            "server_id",
            F.col("parent_unit").alias("parent_id"),
            F.col("unit").alias("node_id"),
        )
        .filter(F.col("parent_id") != F.col("node_id"))
    )
    unit_counts = nodes.groupBy("server_id", F.col("unit").alias("node_id")).agg(
        *_sum_count_columns()
    )
    tree_counts, exit_edges = _sum_tree_counts(
        unit_counts, stage(unit_edges.distinct())
    )
    shared_counts = join_lookup(
        _compute_transitive_closure(exit_edges), tree_counts, SERVER_NODE_KEYS
    ).select("server_id", "parent_id", *_COUNT_COLUMNS)
    by_unit = tree_counts.union(shared_counts).groupBy(
        "server_id", F.col("node_id").alias("unit")
    )
    totals = by_unit.agg(F.struct(*_sum_count_columns()).alias("total"))
    descendant_counts = [
        (F.col(f"total.{name}") - F.col(name)).alias(name) for name in _COUNT_COLUMNS
    ]
    return join_lookup(nodes.filter("is_parent"), totals, ["server_id", "unit"]).select(
        "server_id", F.col("node_id").alias("parent_id"), *descendant_counts
    )


def _sum_tree_counts(
    unit_counts: DataFrame, unit_edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the counts of each unit's tree, and edges from the unit to the shared units that its tree references.

    In iteration k, each unit sends its partial sums to the ancestor 2^k levels up, following single-parent edges only.
    """
    parents = stage(
        unit_edges.groupBy(*SERVER_NODE_KEYS).agg(
            F.when(F.count("*") == 1, F.min("parent_id")).alias("up")
        )
    )
    edges_to_shared = join_lookup(
        unit_edges, parents.filter(F.col("up").isNull()), SERVER_NODE_KEYS, "left_semi"
    )
    exit_edges = edges_to_shared.select(
        "server_id", F.col("parent_id").alias("node_id"), F.col("node_id").alias("exit")
    )
    partial_sums = stage(unit_counts.unionByName(exit_edges, allowMissingColumns=True))
    ancestors = parents.filter(all_not_null("up"))
    while not ancestors.isEmpty():
        messages = join_lookup(
            partial_sums, ancestors, SERVER_NODE_KEYS, "inner"
        ).select("server_id", "up", *partial_sums.columns[2:])
        partial_sums = stage(
            partial_sums.union(messages)
            .groupBy(*SERVER_NODE_KEYS, "exit")
            .agg(*_sum_count_columns())
        )
        ancestors = _double_ancestor_pointers(ancestors)
    tree_counts = partial_sums.filter(F.col("exit").isNull()).select(
        *SERVER_NODE_KEYS, *_COUNT_COLUMNS
    )
    return tree_counts, partial_sums.filter(all_not_null("exit")).select(
        *SERVER_NODE_KEYS, "exit"
    ).toDF(*EDGE_COLUMNS)


def _compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Return an edge from each parent to every node reachable from it. Each pair is emitted and expanded once."""
    frontiers = [edges]
    while not frontiers[-1].isEmpty():
        extended = (
            frontiers[-1]
            .toDF("server_id", "parent_id", "via")
            .join(edges.toDF("server_id", "via", "node_id"), _VIA_KEYS)
        )
        frontiers.append(
            stage(
                extended.select(*EDGE_COLUMNS).subtract(
                    reduce(DataFrame.union, frontiers)
                )
            )
        )
    return reduce(DataFrame.union, frontiers)


def _sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _rename_node_to_parent(nodes: DataFrame) -> DataFrame:
    return nodes.withColumnRenamed("node_id", "parent_id")
