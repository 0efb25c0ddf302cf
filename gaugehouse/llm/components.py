"""Connected components of an edge list, for components of any size and shape."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.keyed import join_lookup
from gaugehouse.sources.scratch import stage

# Stars and cliques contract immediately when nodes merge into their smallest neighbour. Long chains need random order.
_ORDERED_STEPS = 2


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node in a two-column edge list. A component's id is one of its nodes.

    Each iteration merges every node into its lowest-ranked neighbour and relabels the edges. With a random ranking,
    a constant fraction of the nodes is eliminated per iteration (Bögeholz, Brand and Todor, 2020).
    """
    edges = _distinct_edges(edge_list.toDF("a", "b"))
    mappings = []
    while not edges.isEmpty():

        def rank(node_col: str) -> Column:
            return (
                F.col(node_col)
                if len(mappings) < _ORDERED_STEPS
                else F.xxhash64(F.lit(len(mappings)), node_col)
            )

        min_endpoint = (
            F.when(rank("a") < rank("b"), F.col("a"))
            .otherwise(F.col("b"))
            .alias("first")
        )
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint
        )
        mapping = stage(
            candidates.groupBy("node").agg(
                F.min_by("first", rank("first")).alias("component")
            )
        )
        mappings.append(mapping)
        edges = _distinct_edges(relabel(relabel(edges, "a", mapping), "b", mapping))

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        components = stage(relabel(mappings.pop(), "component", components))
    return components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Isolated nodes keep their own id."""
    joined = join_lookup(df, components.toDF(column, "_component"), [column])
    return joined.withColumn(column, F.coalesce("_component", column)).select(
        *df.columns
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's component, for an in-memory graph of ``n_nodes`` nodes.

    The node-to-root edges preserve the connectivity of the full edge list with at most one row per node.
    """
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _distinct_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return stage(ordered.filter(F.col("a") != F.col("b")).distinct())
