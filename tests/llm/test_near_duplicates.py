import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugehouse.llm.bags import (
    ShingleBag,
    weighted_minhash,
    build_shingle_bags,
    similarity_matrix,
    similarity,
)
from gaugehouse.llm.components import connected_components
from gaugehouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_clusters,
)
from gaugehouse.llm.queries import read_corpus_table, duplicate_classes
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    rows_of,
    split_words,
    with_conflicting_columns,
    generate_words,
)


def reference_shingle_counts(text: str | None) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def reference_jaccard_similarity(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (left.total() + right.total() - intersection)


def reference_cluster_ids(texts: list[str | None]) -> list[int]:
    """Return the lowest index in each text's cluster, comparing all pairs that pass the size filter."""
    bags = [
        Counter(
            {
                hash(shingle): count
                for shingle, count in reference_shingle_counts(text).items()
            }
        )
        for text in texts
    ]
    sizes, cluster_ids = [bag.total() for bag in bags], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        is_candidate = (
            cluster_ids[a] != cluster_ids[b] and 0.8 <= sizes[a] / sizes[b] <= 1.25
        )
        if is_candidate and reference_jaccard_similarity(bags[a], bags[b]) >= 0.8:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return cluster_ids


def test_corpus_clusters_match_brute_force(spark, fleet):
    docs = rows_of(read_corpus_table(spark, fleet, "documents"))
    rows = rows_of(duplicate_classes(spark, fleet))
    expected = [
        docs[index]["doc_id"]
        for index in reference_cluster_ids([doc["text"] for doc in docs])
    ]
    assert [row["class_id"] for row in rows] == expected
    assert (
        len(set(expected))
        == sum(row["kept"] for row in rows)
        < len({doc["text"] for doc in docs})
    )


def test_finds_all_links_in_large_lsh_buckets(spark, configure):
    """With a band size of 1, nearly every bucket is large and its pivot is dissimilar to most of its members."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    prefix, texts = generate_words("passage", 100), []
    for seed in range(60):
        suffix = generate_words(seed, 22)
        texts += [prefix + suffix, prefix + suffix[:-1] + ["changed"]][: 1 + seed % 2]
    texts += [prefix + generate_words("group", 30) + [str(i)] for i in range(80)]
    texts += [
        generate_words("chain", 400)[start : start + 100] for start in range(0, 300, 10)
    ]
    texts = [" ".join(text) for text in random.Random(0).sample(texts, len(texts))]
    rows = rows_of(
        near_duplicate_clusters(
            make_documents_df(spark, texts),
            SimilarityConfig(bands=8, band_size=1, tile_texts=16),
        )
    )
    assert [row["class_id"] for row in rows] == reference_cluster_ids(texts)
    assert Counter(row["class_size"] for row in rows if row["kept"]) == {
        1: 30,
        2: 30,
        80: 1,
        30: 1,
    }


def test_keeps_one_row_per_edge_case_cluster(spark):
    base = generate_words(1, 104)
    phrase = " ".join(generate_words(2, 30))
    long_text = generate_text(3, 200_000)
    clusters = [
        [None, "", " \n"],
        ["too short", "too\tshort "],
        ["too short too"],
        [" ".join(base), " ".join(base[:84])],
        [" ".join(base[21:])],
        [f"{phrase} " * 2],
        [f"{phrase} " * 9, f"{phrase} " * 10],
        [long_text, "Preface. " + long_text],
        [long_text[:600_000] + generate_text(4, 90_000)],
    ]
    texts_with_ids = (
        enumerate(texts, start=10 * cluster_index)
        for cluster_index, texts in enumerate(clusters)
    )
    rows = [
        {"doc_id": doc_id, "text": text}
        for texts in texts_with_ids
        for doc_id, text in texts
    ]
    rows += [
        rows[0],
        rows[5],
        {"doc_id": None, "text": "too short"},
        *[{"doc_id": None, "text": "nameless"}] * 2,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row["doc_id"] for row in rows_of(deduplicated_df)] == [
        *range(0, 10 * len(clusters), 10),
        None,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_clusters(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "one, other",
    [
        ([1], [3]),
        ([5, 1, 0], [7, 0, 2]),
        ([1000, 3], [600, 300]),
        ([1] * 900 + [0] * 100, [0] * 100 + [1] * 900),
    ],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(one, other):
    shingles = (
        np.random.default_rng(0).integers(2**63, size=(60, len(one))).astype(np.uint64)
    )
    one, other = np.array(one), np.array(other)
    bags = [
        [ShingleBag(row[weights > 0], weights[weights > 0]) for row in shingles]
        for weights in (one, other)
    ]
    collision_rate = np.mean(
        weighted_minhash(bags[0], 125) == weighted_minhash(bags[1], 125)
    )
    assert collision_rate == pytest.approx(
        np.minimum(one, other).sum() / np.maximum(one, other).sum(), abs=0.02
    )


def test_signatures_and_similarities_are_independent_of_batching():
    texts = [
        "",
        "one",
        "a " * 500,
        "a " * 300 + generate_text(1),
        generate_text(1),
        generate_text(1, 5000),
    ]
    bags = build_shingle_bags(pa.array(texts), 5)
    unbatched_signatures = [
        weighted_minhash(build_shingle_bags(pa.array([text]), 5), 125)[0]
        for text in texts
    ]
    assert np.array_equal(weighted_minhash(bags, 125), unbatched_signatures)
    expected = [
        [
            reference_jaccard_similarity(
                reference_shingle_counts(left), reference_shingle_counts(right)
            )
            for right in texts
        ]
        for left in texts
    ]
    assert (
        similarity_matrix(bags).tolist()
        == [[similarity(left, right) for right in bags] for left in bags]
        == expected
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = spark.range(40).select("id", F.col("id") + 1)
    star = spark.range(1000, 6000).select("id", F.lit(999))
    sizes = (
        connected_components(chain.union(star))
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert sorted(row[1:] for row in sizes.collect()) == [(0, 41), (999, 5001)]
