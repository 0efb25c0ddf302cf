from collections import Counter, defaultdict

import pytest

from gaugehouse.llm.mixing import (
    allocate_targets,
    cyclic_weights,
    fixed_weights,
    mix_sources,
    plan_mix,
)
from gaugehouse.llm.queries import read_corpus_table, source_mix
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    rows_of,
    split_words,
    with_conflicting_columns,
)


def reference_targets(
    sizes: dict, weights: dict, scale: float, max_repeats: int
) -> dict:
    targets, budget, uncapped = {}, scale * sum(sizes.values()), set(sizes)
    while True:
        shares = {
            name: budget * weights[name] / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        capped = {
            name: max_repeats * sizes[name]
            for name in shares
            if shares[name] > max_repeats * sizes[name]
        }
        if not capped:
            return targets | shares
        targets, budget, uncapped = (
            targets | capped,
            budget - sum(capped.values()),
            uncapped - set(capped),
        )


def test_each_source_is_within_one_document_of_target_size(spark, fleet):
    docs = read_corpus_table(spark, fleet, "documents")
    by_source = defaultdict(list)
    for row, doc in zip(rows_of(source_mix(spark, fleet)), rows_of(docs), strict=True):
        assert row["size"] == len(split_words(doc["text"])) and row["taken"] in (
            0,
            row["size"],
            2 * row["size"],
        )
        by_source[doc["source"]].append(row)
    sizes = {name: sum(row["size"] for row in rows) for name, rows in by_source.items()}
    targets = reference_targets(
        sizes,
        {name: (3, 1, 2)[rank % 3] for rank, name in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    for name, rows in by_source.items():
        assert all(
            (row["source_size"], row["target"])
            == (sizes[name], pytest.approx(targets[name]))
            for row in rows
        )
        assert abs(sum(row["taken"] for row in rows) - targets[name]) < max(
            row["size"] for row in rows
        )


@pytest.mark.parametrize(
    "scale, expected", [(1.5, [20, 200, 0, 1520, 0]), (9.0, [20, 200, 0, 2000, 0])]
)
def test_excess_budget_of_capped_sources_is_redistributed(spark, scale, expected):
    rows = [
        ("a", 10, 3.0),
        ("b", 100, 0.2),
        ("c", 0, 2.0),
        ("d", 1000, 1.0),
        ("e", 50, None),
    ]
    sources = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    assert [
        row["target"] for row in rows_of(allocate_targets(sources, scale, 2), "source")
    ] == pytest.approx(expected)


def test_deep_sampling_tree_preserves_probabilities_and_total_regardless_of_partitioning(
    spark,
):
    docs = spark.range(9000).selectExpr(
        "id doc_id", "'hot' source", "repeat('w ', array(1, 4, 30)[id % 3]) text"
    )
    plans = (
        plan_mix(docs.repartition(n_partitions), cyclic_weights([1]), 1.3, fan_in=24)
        for n_partitions in (1, 7)
    )
    first, second = map(rows_of, plans)
    assert first == second
    assert abs(sum(row["size"] * row["copies"] for row in first) - 1.3 * 35 * 3000) < 30
    for n_words in (1, 4, 30):
        copies = Counter(row["copies"] for row in first if row["size"] == n_words)
        assert set(copies) == {1, 2} and copies[2] / 3000 == pytest.approx(
            0.3, abs=0.03
        )


def test_mix_replicates_edge_case_rows_according_to_plan(spark):
    duplicate_row = {"doc_id": 7, "source": "b", "text": "one two"}
    rows = [
        None,
        "",
        {"source": None, "text": generate_text(1, 200_000)},
        {"source": "unwanted", "text": "x"},
        duplicate_row,
        duplicate_row,
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*rows, {"doc_id": None, "source": "b", "text": "three"}]
        )
    )
    weight_fn = fixed_weights({None: 1, "b": 1, "web": 1})
    plan = [
        (row["size"], row["copies"])
        for row in rows_of(plan_mix(docs, weight_fn, scale=5.0))
    ]
    assert plan == [(0, 0), (0, 0), (200_000, 2), (1, 0), (2, 2), (2, 2), (1, 2)]
    mixed_df = mix_sources(docs, weight_fn, scale=5.0)
    assert mixed_df.columns == docs.columns
    assert [row["doc_id"] for row in rows_of(mixed_df)] == [
        2,
        2,
        7,
        7,
        7,
        7,
        None,
        None,
    ]


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = make_documents_df(
        spark, [{"source": name} for name in ("😀", None, "a", "\uffff", "Z")]
    )
    assert [row["weight"] for row in rows_of(cyclic_weights((3, 1, 2))(sources))] == [
        3,
        1,
        1,
        2,
        3,
    ]


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(
        make_documents_df(spark, []), cyclic_weights((3, 1, 2))
    ).isEmpty()
