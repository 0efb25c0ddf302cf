"""Single-task traversal (small servers) and join-based traversal (large servers) must return the same rows."""

import random

import pytest
from pyspark.sql import functions as F

from gaugehouse.functions.node_ids import ROOT_NODE_ID
from gaugehouse.operators import hierarchy
from gaugehouse.operators.discovery import resolve_node_ids
from gaugehouse.plans import address_space_sql
from gaugehouse.plans.context import load_resolved_references, table
from gaugehouse.schemas import BROWSE_REFS, NAMESPACES, SAMPLES
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import NOW, make_df, make_browse_ref, sample, values


def make_graph_df(spark, edges):
    refs = [
        make_browse_ref(parent, ordinal, child)
        for ordinal, (parent, child) in enumerate(edges)
    ]
    return resolve_node_ids(
        make_df(spark, BROWSE_REFS, refs), make_df(spark, NAMESPACES, [])
    )


def make_cycle_edges(prefix: str, size: int) -> list[tuple[str, str]]:
    return [(f"{prefix}{i:04}", f"{prefix}{(i + 1) % size:04}") for i in range(size)]


@pytest.fixture(scope="module")
def refs(spark, awkward_fleet):
    return load_resolved_references(spark, awkward_fleet)


@pytest.fixture(scope="module", params=["only joins", "joins, then walks"])
def low_limit(refs, request):
    min_refs_per_server = min(
        values(refs.dropna(subset="node_id").groupBy("server_id").count(), "count")
    )
    return 0 if request.param == "only joins" else min_refs_per_server


def test_join_based_paths_match_sql(refs, low_limit, awkward_fleet):
    result_df = hierarchy.compute_address_space_paths(refs, low_limit)
    assert_matches_sql(result_df, address_space_sql.ADDRESS_SPACE_PATHS, awkward_fleet)


def test_join_based_cycles_match_sql(refs, low_limit, awkward_fleet):
    result_df = hierarchy.find_reference_cycles(refs, low_limit)
    assert_matches_sql(result_df, address_space_sql.REFERENCE_CYCLES, awkward_fleet)


def test_join_based_subtree_counts_match_sql(spark, refs, low_limit, awkward_fleet):
    result_df = hierarchy.count_subtree_readings(
        refs, table(spark, awkward_fleet, SAMPLES), low_limit
    )
    assert_matches_sql(
        result_df, address_space_sql.SUBTREE_READING_COUNTS, awkward_fleet
    )


@pytest.mark.parametrize("task_limit", [hierarchy.MAX_ROWS_PER_TASK, 0])
def test_cycle_detection_excludes_bridge_node(spark, task_limit):
    edges = [
        *make_cycle_edges("a", 200),
        ("a0007", "bridge"),
        ("bridge", "b0001"),
        *make_cycle_edges("b", 3),
        ("b0002", "c"),
        ("c", "c"),
    ]
    groups_df = (
        hierarchy.find_reference_cycles(make_graph_df(spark, edges), task_limit)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert values(groups_df, "group_id", "group_size", "count") == [
        ("a0000", 200, 200),
        ("b0000", 3, 3),
        ("c", 1, 1),
    ]


def test_traversal_has_no_depth_limit(spark):
    refs_df = make_graph_df(
        spark, [(ROOT_NODE_ID, "n0000"), *make_cycle_edges("n", 3000)]
    )
    deepest = (
        hierarchy.compute_address_space_paths(refs_df)
        .filter("node_id = 'n2999'")
        .first()
    )
    assert (deepest.depth, deepest.parent_id, deepest.path.count("/")) == (
        3000,
        "n2998",
        2999,
    )
    totals_df = hierarchy.count_subtree_readings(
        refs_df, make_df(spark, SAMPLES, [sample(1, NOW, "n0000")] * 2)
    )
    assert values(totals_df, "parent_id", "descendants", "samples")[:3] == [
        *((ROOT_NODE_ID, 3000, 1), ("n0000", 2999, 0), ("n0001", 2999, 1))
    ]


@pytest.mark.parametrize(
    "length, task_limit", [(15_000, hierarchy.MAX_ROWS_PER_TASK), (70, 60)]
)
def test_subtree_aggregation_scales_to_long_chains(spark, length, task_limit):
    refs_df = make_graph_df(spark, make_cycle_edges("n", length + 1)[:-1])
    totals_df = hierarchy.count_subtree_readings(
        refs_df, make_df(spark, SAMPLES, [sample(1, NOW, "n0009")]), task_limit
    )
    expected = [(f"n{i:04}", length - i, int(i < 9)) for i in range(length)]
    assert values(totals_df, "parent_id", "descendants", "samples") == sorted(expected)


def test_chain_contraction_preserves_paths(spark):
    rng = random.Random(2)
    chain = make_cycle_edges("n", 2000)
    shortcuts = [(rng.choice(chain)[0], rng.choice(chain)[0]) for _ in range(12)]
    parallel_path_edges = [("n0005", "twin"), ("twin", "n0007"), ("n0005", "n0006")]
    edges = [
        (ROOT_NODE_ID, "n0000"),
        *chain,
        *shortcuts,
        *parallel_path_edges,
        *make_cycle_edges("cut off", 5),
        ("cut off0001", "n1000"),
    ]
    refs_df = make_graph_df(spark, rng.sample(edges, len(edges)))
    join_based_df = hierarchy.compute_address_space_paths(refs_df, 100)
    assert_same_rows(join_based_df, hierarchy.compute_address_space_paths(refs_df))
    assert (
        join_based_df.count() == 2001
        and join_based_df.agg(F.max("depth")).first()[0] > 200
    )
