"""Discover the variables to read in each server's address space.

An address space is a directed graph whose edges, the browse references, link a parent to its children in a fixed
order. Apart from `resolve_node_ids` itself, the functions here expect references as returned by that function.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.node_ids import ROOT_NODE_ID, replace_namespace
from gaugehouse.functions.values import UNKNOWN
from gaugehouse.operators.keyed import (
    SERVER_NODE_KEYS,
    all_not_null,
    first_per_key,
    join_lookup,
)
from gaugehouse.operators.numbering import add_row_numbers
from gaugehouse.sources.scratch import stage

VARIABLE_CLASSES = ("Variable",)


@dataclass(frozen=True)
class DiscoveryLimits:
    """Per-server limits for a collector run: top-level objects, children per object and total variables."""

    roots: int = 5
    children: int = 10
    nodes: int = 15


def resolve_node_ids(refs: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Deduplicate references and resolve each child to its server-local ``node_id``.

    A namespace URI resolves to its lowest index in the server's namespace table. If the server does not list the
    URI, ``node_id`` is null.
    """
    join_keys = ("server_id", "namespace_uri")
    namespace_lookup = namespaces.groupBy(*join_keys).agg(
        F.min("namespace_index").alias("namespace_index")
    )
    child_id = F.col("child_id")
    has_uri = F.col("namespace_uri").isNotNull()

    def with_node_id(df: DataFrame, node_id: Column) -> DataFrame:
        return df.select(
            "server_id",
            "parent_id",
            "ordinal",
            node_id.alias("node_id"),
            "display_name",
            "node_class",
        )

    # Most references have no URI and can skip the join.
    uri_refs = join_lookup(refs.filter(has_uri).distinct(), namespace_lookup, join_keys)
    resolved = with_node_id(
        uri_refs, replace_namespace(child_id, F.col("namespace_index"))
    )
    return with_node_id(refs.filter(~has_uri).distinct(), child_id).unionByName(
        resolved
    )


def filter_resolved(refs: DataFrame) -> DataFrame:
    return refs.filter(all_not_null("node_id"))


def display_name_or_unknown() -> Column:
    """Return the display name, defaulting to ``UNKNOWN`` if it is null. Empty strings are preserved."""
    return F.coalesce("display_name", F.lit(UNKNOWN)).alias("display_name")


def filter_node_class(
    refs: DataFrame, classes: Sequence[str] = VARIABLE_CLASSES
) -> DataFrame:
    return refs.filter(F.col("node_class").isin(*classes))


def browse_children(refs: DataFrame, parents: DataFrame | None = None) -> DataFrame:
    """Return the child references of ``parents``, keyed by server and parent id. Defaults to each server's root."""
    if parents is None:
        return refs.filter(F.col("parent_id") == ROOT_NODE_ID)
    return refs.join(parents, ["server_id", "parent_id"], "left_semi")


def get_root_children(refs: DataFrame) -> DataFrame:
    """Return each server's top-level equipment, with its ``position`` in browse order."""
    numbered = add_row_numbers(
        browse_children(refs), ["ordinal"], "position", within=["server_id"]
    )
    return numbered.select(
        "server_id",
        F.col("position").cast("int"),
        "node_id",
        "display_name",
        "node_class",
    )


def limit_children_per_parent(
    refs: DataFrame, limit: int, parent_col: str = "parent_id"
) -> DataFrame:
    """Return the first ``limit`` references of each parent. Spark also applies this limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("server_id", parent_col).orderBy("ordinal")
    )
    return (
        refs.withColumn("_slot", row_number)
        .filter(F.col("_slot") <= limit)
        .drop("_slot")
    )


def limit_nodes_per_server(
    candidates: DataFrame, limit: int, *order_by: str
) -> DataFrame:
    """Return each server's first ``limit`` candidates, with their ``position``."""
    position = F.row_number().over(Window.partitionBy("server_id").orderBy(*order_by))
    return candidates.withColumn("position", position).filter(
        F.col("position") <= limit
    )


def discover_variables(
    refs: DataFrame, limits: DiscoveryLimits = DiscoveryLimits()
) -> DataFrame:
    """Return the variables that a collector run reads: those exactly two levels below the root, within ``limits``.

    Every reference counts towards its level's limit, whatever its class and even if it is unresolved. A variable
    that is reached twice appears twice, both times with the display name of its last occurrence.
    """
    equipment = limit_children_per_parent(browse_children(refs), limits.roots).select(
        "server_id",
        F.col("node_id").alias("parent_id"),
        F.col("ordinal").alias("root_ordinal"),
    )
    children = limit_children_per_parent(
        refs.join(equipment, ["server_id", "parent_id"]),
        limits.children,
        "root_ordinal",
    )
    candidates = filter_node_class(filter_resolved(children))
    last_display_name = F.max_by(display_name_or_unknown(), "position").over(
        Window.partitionBy(*SERVER_NODE_KEYS)
    )
    return limit_nodes_per_server(
        candidates, limits.nodes, "root_ordinal", "ordinal"
    ).select(
        "server_id", "position", "node_id", last_display_name.alias("display_name")
    )


def browse_to_depth(
    refs: DataFrame,
    max_depth: int = 3,
    max_nodes: int = 50,
    classes: Sequence[str] = VARIABLE_CLASSES,
) -> DataFrame:
    """Return each server's first ``max_nodes`` nodes of the given classes, by depth and then in browse order.

    Each level expands only the best route to a node, so shared nodes and cycles cannot cause a path explosion.
    """
    refs = stage(filter_resolved(refs))
    levels = [browse_children(refs).withColumn("route", F.array("ordinal"))]
    while len(levels) < max_depth:
        if len(levels) > 1:
            levels[-1] = stage(levels[-1])
        frontier = levels[-1].groupBy("server_id", F.col("node_id").alias("parent_id"))
        children = join_lookup(
            refs,
            frontier.agg(F.min("route").alias("route")),
            ["server_id", "parent_id"],
            "inner",
        )
        levels.append(
            children.withColumn("route", F.array_append("route", F.col("ordinal")))
        )
    candidates = filter_node_class(
        reduce(DataFrame.unionByName, levels), classes
    ).select(
        *SERVER_NODE_KEYS,
        display_name_or_unknown(),
        F.size("route").alias("depth"),
        "route"
    )
    deduplicated = first_per_key(candidates, SERVER_NODE_KEYS, "depth", "route")
    return limit_nodes_per_server(deduplicated, max_nodes, "depth", "route").select(
        "server_id", "position", "node_id", "depth", "display_name"
    )
