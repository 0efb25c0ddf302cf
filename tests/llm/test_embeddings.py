import math

import numpy as np
import pyarrow as pa
import pytest

from gaugehouse.llm.embeddings import VectorSearchConfig, near_duplicate_vectors
from gaugehouse.llm.quantiser import fit_quantiser, pad_or_truncate, l2_normalise
from gaugehouse.llm.queries import read_corpus_table, embedding_components
from tests.llm.corpus import rows_of, with_conflicting_columns


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table(
            {
                "vec_id": ids,
                "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
            }
        )
    )


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalise(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_corpus_link_counts_match_brute_force(spark, fleet):
    vectors = np.array(
        [
            row["embedding"]
            for row in rows_of(read_corpus_table(spark, fleet, "embeddings"), "vec_id")
        ]
    )
    rows = rows_of(embedding_components(spark, fleet), "vec_id")
    assert [row["n_links"] for row in rows] == reference_adjacency_matrix(vectors).sum(
        axis=1
    ).tolist()


def test_high_recall_and_no_false_positives_near_threshold_with_many_lists(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalise(rng.normal(size=(2000, 64)))
    dense_cluster = rotate_vectors(
        np.repeat(base_vectors[-1:], 700, axis=0), 0.999, rng
    )
    above = rotate_vectors(base_vectors[:1000], 0.9501, rng)
    below = rotate_vectors(base_vectors[1000:1900], 0.9499, rng)
    vectors = np.concatenate([base_vectors, 9 * above, below / 7, dense_cluster])
    config = VectorSearchConfig(list_size=16, tile_values=64 * 200)
    rows = rows_of(
        near_duplicate_vectors(make_embeddings_df(spark, vectors), config), "vec_id"
    )

    n_links = np.array([row["n_links"] for row in rows])
    adjacency = reference_adjacency_matrix(vectors)
    assert (n_links <= adjacency.sum(axis=1)).all() and n_links[:1000].mean() >= 0.95
    assert n_links[:1000].tolist() == n_links[2000:3000].tolist() and set(
        n_links[-700:]
    ) == {700}
    expected_ids = np.where(
        n_links > 0,
        (adjacency | np.eye(len(adjacency), dtype=bool)).argmax(axis=1),
        np.arange(len(adjacency)),
    )
    assert [row["component_id"] for row in rows] == expected_ids.tolist()
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in rows)


def test_finds_all_links_when_one_cluster_dominates_corpus(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalise(rng.normal(size=(1500, 64)))
    vectors = np.concatenate(
        [
            base_vectors,
            rotate_vectors(np.repeat(base_vectors[:1], 4500, axis=0), 0.995, rng),
        ]
    )
    rows = rows_of(
        near_duplicate_vectors(
            make_embeddings_df(spark, vectors), VectorSearchConfig(list_size=8)
        ),
        "vec_id",
    )
    assert [row["n_links"] for row in rows] == reference_adjacency_matrix(vectors).sum(
        axis=1
    ).tolist()
    assert [row["vec_id"] for row in rows if row["kept"]] == list(range(1500))


def test_invalid_vectors_are_isolated_and_components_are_transitive(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]] * 2
    chain = [[math.cos(0.3 * step), math.sin(0.3 * step)] for step in range(4)]
    vectors = [
        *invalid,
        *chain,
        [1e300, 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
        [-1.0, 0.0],
        [-1e-300, 0.0],
    ]
    rows = rows_of(
        near_duplicate_vectors(
            with_conflicting_columns(
                make_embeddings_df(spark, vectors, [*range(19), 18, None])
            )
        ),
        "vec_id",
    )
    assert [tuple(row.values()) for row in rows] == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *(
            (12, 2, 12, True),
            (13, 3, 12, False),
            (14, 2, 12, False),
            (15, 1, 12, False),
            (16, 2, 12, False),
        ),
        *(
            (17, 0, 17, True),
            (18, 2, 18, True),
            (18, 2, 18, True),
            (None, 2, 18, False),
        ),
    ]


def test_exact_duplicates_count_as_links_regardless_of_signed_zeros(spark):
    vectors = [*[[1.0, 0.0]] * 3, *[[1.0, -0.0]] * 2, [0.0, 1.0], [-0.0, 1.0]]
    rows = rows_of(near_duplicate_vectors(make_embeddings_df(spark, vectors)), "vec_id")
    assert [(row["n_links"], row["component_id"]) for row in rows] == [(4, 0)] * 5 + [
        (1, 5)
    ] * 2


@pytest.mark.parametrize("values", [[], [[5.0]], [None, [0.0]]])
def test_no_links_with_fewer_than_two_valid_vectors(spark, values):
    assert [
        row.n_links
        for row in near_duplicate_vectors(make_embeddings_df(spark, values)).collect()
    ] == [0] * len(values)


def test_lookup_distance_error_is_bounded_by_quantisation_error():
    unit_vectors = l2_normalise(np.random.default_rng(0).normal(size=(1500, 20)))
    quantiser = fit_quantiser(
        unit_vectors, n_lists=16, threshold=0.95, recall=0.9, seed=0
    )
    residuals = quantiser.residuals(pad_or_truncate(unit_vectors, quantiser.width), 5)
    codes, errors = quantiser.encode(residuals)
    exact = np.linalg.norm(unit_vectors[:, None] - unit_vectors[:50], axis=2)
    assert (
        np.abs(np.sqrt(quantiser.code_distances(residuals[:50], codes)) - exact)
        <= errors[:, None] + 1e-4
    ).all()
    probe_counts = [
        len(lists)
        for lists in quantiser.probed_lists(
            pad_or_truncate(unit_vectors, quantiser.width)
        )
    ]
    assert 1 < np.mean(probe_counts) < 16 and errors.mean() < 0.7
