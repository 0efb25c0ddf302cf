"""In-memory graph algorithms for a server that is small enough for a single task. See `hierarchy`.

An edge is a tuple of the parent, the child and any additional columns that the algorithm needs.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
from pyspark import cloudpickle

from gaugehouse.functions.node_ids import ROOT_NODE_ID

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def paths(hops: Iterable[tuple]) -> Iterator[tuple]:
    """Yield shortest paths over `graph_joins.HOP_COLUMNS` rows using Dijkstra's algorithm. Browse order breaks ties."""
    outgoing = defaultdict(list)
    queue = []
    visited = set()
    for source, node, depth, parent, path, route in hops:
        (queue if source == ROOT_NODE_ID else outgoing[source]).append(
            (depth, route.tolist(), node, parent, path)
        )
    queue.sort()
    while queue:
        depth, route, node, parent, path = heappop(queue)
        if node not in visited:
            visited.add(node)
            yield node, depth, parent, path
            for hop_length, hop_route, target, target_parent, hop_path in outgoing[
                node
            ]:
                heappush(
                    queue,
                    (
                        depth + hop_length,
                        route + hop_route,
                        target,
                        target_parent,
                        f"{path}/{hop_path}",
                    ),
                )


def loops(edges: Iterable[tuple]) -> Iterator[tuple]:
    edge_set = set(edges)
    for component in _find_strongly_connected_components(edge_set):
        min_node = min(component)
        if len(component) > 1 or (min_node, min_node) in edge_set:
            yield from ((node, min_node, len(component)) for node in component)


def subtrees(edges: Iterable[tuple]) -> Iterator[tuple]:
    """Aggregate subtree counts bottom-up, treating each strongly connected component as one unit.

    A single-parent unit is rolled up into its parent's tree. Each unit tracks its shared descendants in a bitset, so
    that their trees are counted once per ancestor.
    """
    edge_set, sample_counts = set(), Counter()
    for parent, node, count in edges:
        edge_set.add((parent, node))
        sample_counts[node] = count
    units = list(_find_strongly_connected_components(edge_set))
    unit_by_node = {node: unit for unit, nodes in enumerate(units) for node in nodes}
    unit_edges = {
        (unit_by_node[parent], unit_by_node[node])
        for parent, node in edge_set
        if unit_by_node[parent] != unit_by_node[node]
    }
    shared_units = np.array(
        [
            unit
            for unit, in_degree in Counter(child for _, child in unit_edges).items()
            if in_degree > 1
        ],
        int,
    )
    mask_by_unit = {
        unit: 1 << index for index, unit in enumerate(shared_units.tolist())
    }

    children = _build_adjacency_list(unit_edges)
    reachable = [0] * len(units)
    tree_counts = np.zeros((len(units), 3), np.int64)
    np.add.at(
        tree_counts,
        list(unit_by_node.values()),
        [(1, sample_counts[node] > 0, sample_counts[node]) for node in unit_by_node],
    )
    parents = {parent for parent, _ in edge_set}
    for unit in sorted({unit_by_node[parent] for parent in parents}, reverse=True):
        for child in children[unit]:
            reachable[unit] |= reachable[child] | mask_by_unit.get(child, 0)
        tree_counts[unit] += tree_counts[
            [child for child in children[unit] if child not in mask_by_unit]
        ].sum(axis=0)
        bits = np.frombuffer(
            reachable[unit].to_bytes(len(shared_units) // 8 + 1, "little"), np.uint8
        )
        shared_descendants = shared_units[
            np.flatnonzero(np.unpackbits(bits, bitorder="little"))
        ]
        node_count, reporting_count, total_samples = (
            tree_counts[unit] + tree_counts[shared_descendants].sum(axis=0)
        ).tolist()
        for node in units[unit]:
            yield node, node_count - 1, reporting_count - (
                sample_counts[node] > 0
            ), total_samples - sample_counts[node]


def _find_strongly_connected_components(
    edges: set[tuple[str, str]],
) -> Iterator[list[str]]:
    """Return the strongly connected components in topological order, using Kosaraju's algorithm."""
    children = _build_adjacency_list(edges)
    parents = _build_adjacency_list((child, parent) for parent, child in edges)
    visited, assigned = set(), set()
    postorder = [
        node for start, _ in edges for node in _dfs_postorder(start, children, visited)
    ]
    return (
        list(_dfs_postorder(node, parents, assigned))
        for node in reversed(postorder)
        if node not in assigned
    )


def _dfs_postorder(
    start: str, neighbours: dict[str, list], visited: set[str]
) -> Iterator[str]:
    """Yield the unvisited nodes reachable from ``start`` in postorder. Iterative, to avoid the recursion limit."""
    stack = [] if start in visited else [(start, iter(neighbours[start]))]
    visited.add(start)
    while stack:
        next_node = next((node for node in stack[-1][1] if node not in visited), None)
        if next_node is None:
            yield stack.pop()[0]
        else:
            visited.add(next_node)
            stack.append((next_node, iter(neighbours[next_node])))


def _build_adjacency_list(edges: Iterable[tuple]) -> dict[str, list]:
    neighbours = defaultdict(list)
    for source, target in edges:
        neighbours[source].append(target)
    return neighbours
