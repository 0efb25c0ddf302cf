import pytest

from gaugehouse.functions.node_ids import ROOT_NODE_ID
from gaugehouse.operators.discovery import (
    DiscoveryLimits,
    browse_children,
    browse_to_depth,
    discover_variables,
    resolve_node_ids,
)
from gaugehouse.operators.samples import explode_poll_results
from gaugehouse.schemas import BROWSE_REFS, NAMESPACES, POLLS
from tests.rows import make_df, make_browse_ref, values


@pytest.fixture
def browsed(spark):
    entries = [(0, "urn:base"), (2, "urn:line"), (5, "urn:line")]
    namespaces = [
        {"server_id": 1, "namespace_index": index, "namespace_uri": uri}
        for index, uri in entries
    ]
    return lambda refs: resolve_node_ids(
        make_df(spark, BROWSE_REFS, refs), make_df(spark, NAMESPACES, namespaces)
    )


def test_namespace_uri_resolves_to_lowest_matching_index(browsed):
    uris = ["urn:line", "urn:base", "urn:LINE", None]
    refs = browsed(
        [
            make_browse_ref(ROOT_NODE_ID, ordinal, "ns=9;s=ns=1;a", namespace_uri=uri)
            for ordinal, uri in enumerate(uris)
        ]
        * 2
    )
    assert values(refs, "ordinal", "node_id") == list(
        enumerate(["ns=2;s=ns=1;a", "s=ns=1;a", None, "ns=9;s=ns=1;a"])
    )


def test_references_of_any_node_class_count_towards_limits(browsed):
    refs = [
        make_browse_ref(ROOT_NODE_ID, 0, "top-level variable"),
        make_browse_ref(ROOT_NODE_ID, 1, "unresolved", namespace_uri="urn:other"),
    ]
    refs += [
        make_browse_ref(ROOT_NODE_ID, ordinal, f"machine {ordinal}", "Object")
        for ordinal in range(2, 6)
    ]
    refs += [
        make_browse_ref("machine 2", ordinal, f"method {ordinal}", "Method")
        for ordinal in range(10)
    ]
    refs += [
        make_browse_ref("machine 2", 10, "eleventh child"),
        make_browse_ref("machine 4", 0, "found"),
        make_browse_ref("machine 5", 0, "sixth root"),
    ]
    assert values(discover_variables(browsed(refs)), "node_id") == ["found"]
    higher_limits_df = discover_variables(
        browsed(refs), DiscoveryLimits(roots=6, children=11)
    )
    assert values(higher_limits_df, "position", "node_id") == [
        (1, "eleventh child"),
        (2, "found"),
        (3, "sixth root"),
    ]


def test_discovery_stops_at_fifteen_variables(browsed):
    refs = [
        make_browse_ref(ROOT_NODE_ID, 1, "a", "Object"),
        make_browse_ref(ROOT_NODE_ID, 2, "b", "Object"),
    ]
    refs += [
        make_browse_ref(parent, ordinal, f"{parent}{ordinal}")
        for parent in "ab"
        for ordinal in range(10)
    ]
    expected = [f"a{ordinal}" for ordinal in range(10)] + [
        f"b{ordinal}" for ordinal in range(5)
    ]
    assert values(discover_variables(browsed(refs)), "position", "node_id") == list(
        enumerate(expected, start=1)
    )


def test_duplicate_variable_uses_last_display_name_for_both_rows(browsed):
    refs = [
        make_browse_ref(ROOT_NODE_ID, 1, "a", "Object"),
        make_browse_ref(ROOT_NODE_ID, 2, "b", "Object"),
    ]
    refs += [
        make_browse_ref("a", 1, "shared", display_name="First"),
        make_browse_ref("b", 1, "shared", display_name=None),
    ]
    assert values(discover_variables(browsed(refs)), "position", "display_name") == [
        (1, "Unknown"),
        (2, "Unknown"),
    ]


def test_browse_to_depth_returns_each_node_once_at_minimum_depth(browsed):
    refs = [
        make_browse_ref(ROOT_NODE_ID, 1, "a", "Object"),
        make_browse_ref("a", 1, "b", "Object"),
        make_browse_ref("b", 1, "a", "Object"),
        make_browse_ref("b", 2, "x"),
    ]
    refs += [
        make_browse_ref("a", 10, "x"),
        make_browse_ref("a", 9, "y"),
        make_browse_ref("b", 3, "z"),
        make_browse_ref("z", 1, "too deep"),
    ]
    nodes_df = browse_to_depth(browsed(refs))
    assert values(nodes_df, "position", "node_id", "depth") == [
        (1, "y", 2),
        (2, "x", 2),
        (3, "z", 3),
    ]


def test_browse_children_filters_by_given_parents(browsed):
    refs = browsed(
        [
            make_browse_ref(ROOT_NODE_ID, 1, "a"),
            make_browse_ref("a", 1, "x"),
            make_browse_ref("a", 2, "y"),
            make_browse_ref("a", 1, "z", server_id=2),
        ]
    )
    parents = browse_children(refs).selectExpr("server_id", "node_id AS parent_id")
    assert values(browse_children(refs, parents), "node_id") == ["x", "y"]


def test_poll_requests_and_results_are_zipped_to_shorter_list(spark):
    results = [{"v_int": value} for value in (10, 20, 30)]
    polls = [
        {"poll_id": 1, "node_ids": ["a", "b", "c"], "results": results[:2]},
        {"poll_id": 2, "node_ids": ["d"], "results": results},
        {"poll_id": 3, "node_ids": ["e"], "results": None},
    ]
    pairs = values(
        explode_poll_results(make_df(spark, POLLS, polls * 2)),
        "poll_id",
        "position",
        "node_id",
        "v_int",
    )
    assert pairs == [(1, 1, "a", 10), (1, 2, "b", 20), (2, 1, "d", 10)]
