"""Near-duplicate vector detection by product quantisation, with an exact cosine check of every candidate.

Identical vectors are deduplicated into one node. Each node belongs to one inverted list and queries the lists it probes.
Lists are searched in tiles of bounded size, which emit a count and one spanning edge per node instead of all pairs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import to_list_array
from gaugehouse.llm.components import (
    connected_components,
    relabel,
    local_connected_components,
)
from gaugehouse.llm.frames import digest, split_by_bitmap, uniform
from gaugehouse.llm.quantiser import (
    Quantiser,
    fit_quantiser,
    pad_or_truncate,
    l2_normalise,
    max_training_samples,
)
from gaugehouse.operators.keyed import join_lookup
from gaugehouse.sources.scratch import stage

_ROWS_PER_BLOCK = 256
# Allows for rounding error in single-precision table lookups.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class VectorSearchConfig:
    """Similarity threshold and index settings for near-duplicate search.

    The index is fitted on a sample of at most ``sample_values`` scalars, with one inverted list per ``list_size``
    vectors. Queries probe enough lists to achieve ``recall`` for pairs exactly at the threshold, and higher recall for
    closer pairs. A tile holds about ``tile_values`` scalars each for its queries and its members.
    """

    threshold: float = 0.95
    recall: float = 0.995
    list_size: int = 1024
    sample_values: int = 1 << 22
    tile_values: int = 1 << 20
    seed: int = 0


def near_duplicate_vectors(
    df: DataFrame,
    config: VectorSearchConfig = VectorSearchConfig(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``vec_id, n_links, component_id, kept`` for every row.

    Two vectors are linked if the search retrieves them and their double-precision cosine similarity is at least the
    threshold. ``n_links`` counts a row's direct neighbours. ``component_id`` is the smallest id in the row's connected
    component, including its own, and ``kept`` is true for the row with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Neither are
    vectors of different lengths. Duplicate rows link to each other. Null ids sort last. Empty input produces empty
    output.
    """
    values = F.col(vector)
    is_valid = F.forall(values, lambda value: F.abs(value) < math.inf) & F.exists(
        values, lambda value: value != 0
    )
    cleaned = df.select(
        F.col(vec_id).alias("vec_id"), F.when(is_valid, values).alias("vector")
    )
    keyed = cleaned.withColumn(
        "digest", F.when(F.col("vector").isNotNull(), digest(F.col("vector")))
    )
    vectors = keyed.filter(F.col("vector").isNotNull()).withColumn(
        "length", F.size("vector")
    )
    digest_counts = stage(vectors.groupBy("digest", "length").count())
    quantiser = _fit_index(vectors, digest_counts, config)
    if quantiser is None:
        own_id = F.col("vec_id").alias("component_id")
        return cleaned.select(
            "vec_id",
            F.lit(0).cast("bigint").alias("n_links"),
            own_id,
            F.lit(True).alias("kept"),
        )
    index_cols = {
        "node": F.monotonically_increasing_id(),
        "entry": _index_entry(F.col("vector"), quantiser),
    }
    nodes = stage(_deduplicate_vectors(vectors, digest_counts).withColumns(index_cols))

    matches = stage(_search(nodes, quantiser, config))
    components = connected_components(matches.select("node", "root"))
    link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_stats = nodes.select("node", "digest", "first_id", "copies").join(
        link_counts, "node", "left"
    )
    labelled = stage(
        relabel(
            node_stats.withColumnRenamed("node", "component"), "component", components
        )
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    results = join_lookup(labelled, component_ids, ["component"], "inner")

    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(keyed.drop("vector"), results, ["digest"]).select(
        "vec_id",
        (
            F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _fit_index(
    vectors: DataFrame, digest_counts: DataFrame, config: VectorSearchConfig
) -> Quantiser | None:
    """Fit a quantiser on a sample of distinct vectors of the most common length. Return None for empty input."""
    mode_row = (
        digest_counts.groupBy("length")
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if mode_row is None:
        return None
    length = mode_row["length"]
    n_lists = mode_row["count"] / config.list_size
    limit = min(max_training_samples(n_lists), max(config.sample_values // length, 64))
    priority = uniform(F.col("vector"))
    sample = vectors.filter(
        (F.col("length") == length) & (priority * mode_row["count"] < limit)
    ).select("vector")
    unit_vectors = l2_normalise(
        _to_matrix(sample.distinct().orderBy(priority).limit(limit).toArrow()["vector"])
    )
    return fit_quantiser(
        unit_vectors, n_lists, config.threshold, config.recall, config.seed
    )


def _deduplicate_vectors(vectors: DataFrame, digest_counts: DataFrame) -> DataFrame:
    """Return distinct vectors with their ``first_id`` and ``copies`` count, shuffling only possible duplicates."""
    candidates, unique = split_by_bitmap(
        vectors,
        F.col("digest"),
        digest_counts.filter(F.col("count") > 1).select("digest"),
    )
    key_cols = "digest", "length", "vector"
    deduplicated = candidates.groupBy(*key_cols).agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    return deduplicated.union(unique.select(*key_cols, "vec_id", F.lit(1)))


def _search(
    nodes: DataFrame, quantiser: Quantiser, config: VectorSearchConfig
) -> DataFrame:
    """Search every tile and return one ``node, root, n_links`` row per linked node per tile."""
    tiles = _assign_to_tiles(
        nodes.select("node", "vector", "copies", "length", "entry.*"),
        config.tile_values,
    )
    return tiles.groupBy("length", "list", "query_block", "member_block").applyInArrow(
        lambda tile: _search_tile(tile, quantiser, config.threshold),
        "node bigint, root bigint, n_links bigint",
    )


def _index_entry(vector: Column, quantiser: Quantiser) -> Column:
    @F.arrow_udf("lists array<int>, code array<tinyint>, error float")
    def index_vectors(vectors: pa.Array) -> pa.Array:
        lists, codes, errors = [], [], []
        for start in range(0, len(vectors), _ROWS_PER_BLOCK):
            block = vectors[start : start + _ROWS_PER_BLOCK]
            lengths = pc.list_value_length(block).to_numpy()
            points = np.empty((len(block), quantiser.width), np.float32)
            for length in np.unique(lengths):
                mask = lengths == length
                points[mask] = pad_or_truncate(
                    l2_normalise(_to_matrix(block.filter(mask))), quantiser.width
                )
            probed = quantiser.probed_lists(points)
            code, error = quantiser.encode(
                quantiser.residuals(
                    points, np.array([list_ids[0] for list_ids in probed])
                )
            )
            lists.extend(probed)
            codes.extend(code)
            errors.append(error)
        columns = (
            to_list_array(lists, np.int32),
            to_list_array(codes, np.int8),
            np.concatenate(errors),
        )
        return pa.StructArray.from_arrays(columns, ["lists", "code", "error"])

    return index_vectors(vector)


def _assign_to_tiles(indexed: DataFrame, tile_values: int) -> DataFrame:
    """Split each inverted list's queries and members into blocks, with one tile per query/member block pair."""
    probes = indexed.select("*", F.posexplode("lists").alias("rank", "list"))
    is_primary = F.col("rank") == 0
    block_counts = probes.groupBy("length", "list").agg(
        F.ceil(F.count("*") * F.col("length") / tile_values).alias("query_blocks"),
        F.ceil(F.count_if(is_primary) * F.col("length") / tile_values).alias(
            "member_blocks"
        ),
    )
    joined = join_lookup(
        probes,
        stage(block_counts.filter(F.col("member_blocks") > 0)),
        ["length", "list"],
        "inner",
    )
    query_bucket, member_bucket = (
        F.pmod(F.xxhash64("node"), F.col(name))
        for name in ("query_blocks", "member_blocks")
    )

    def tile_key(query_block: Column, member_block: Column) -> Column:
        return F.struct(
            query_block.alias("query_block"), member_block.alias("member_block")
        )

    query_tiles = F.transform(
        F.sequence(F.lit(0), F.col("member_blocks") - 1),
        lambda i: tile_key(query_bucket, i),
    )
    member_tiles = F.transform(
        F.sequence(F.lit(0), F.col("query_blocks") - 1),
        lambda i: tile_key(i, member_bucket),
    )
    tiled = joined.select(
        "*",
        F.inline(
            F.when(is_primary, F.array_union(query_tiles, member_tiles)).otherwise(
                query_tiles
            )
        ),
    )
    roles = {
        "is_query": F.col("query_block") == query_bucket,
        "is_member": is_primary & (F.col("member_block") == member_bucket),
    }
    member_cols = {
        name: F.when(roles["is_member"], F.col(name))
        for name in ("lists", "code", "error")
    }
    pruned = tiled.withColumns({**roles, **member_cols, "home": F.col("lists")[0]})
    return pruned.drop("rank", "query_blocks", "member_blocks")


def _search_tile(tile: pa.Table, quantiser: Quantiser, threshold: float) -> pa.Table:
    nodes, copies, primary_lists = (
        tile[name].to_numpy() for name in ("node", "copies", "home")
    )
    unit_vectors = l2_normalise(_to_matrix(tile["vector"]))
    residuals = quantiser.residuals(
        pad_or_truncate(unit_vectors, quantiser.width), tile["list"][0].as_py()
    )
    queries, members = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_query", "is_member")
    )
    entries = tile.select(["lists", "code", "error"]).take(members)
    codes = (
        pc.list_flatten(entries["code"])
        .to_numpy()
        .view(np.uint8)
        .reshape(len(members), len(quantiser.fine))
    )
    # The triangle inequality bounds the distance from a member's code to any match, so pruning has no false negatives.
    max_sq_dist = (
        math.sqrt(2 - 2 * threshold) + entries["error"].to_numpy()[:, None]
    ) ** 2 + _TOLERANCE

    indices = np.arange(len(tile))
    roots = indices
    n_links = np.zeros(len(tile), np.int64)
    for start in range(0, len(queries), _ROWS_PER_BLOCK):
        block = queries[start : start + _ROWS_PER_BLOCK]
        is_candidate = (
            quantiser.code_distances(residuals[block], codes) <= max_sq_dist
        ) & (members[:, None] != block)
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        cosines = unit_vectors[members[rows]] @ unit_vectors[block[columns]].T
        row, column = np.nonzero(
            is_candidate[np.ix_(rows, columns)] & (cosines >= threshold)
        )
        member = members[rows][row]
        query = block[columns][column]
        np.add.at(n_links, query, copies[member])
        # A member that does not probe the query's primary list will miss the reverse link, so count it here.
        is_one_way = ~_probe_mask(entries["lists"], primary_lists[block[columns]])[
            rows
        ][row, column]
        np.add.at(n_links, member[is_one_way], copies[query[is_one_way]])
        roots = local_connected_components(roots[member], roots[query], len(tile))[
            roots
        ]
    has_links = (n_links > 0) | (roots != indices)
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        has_links
    )


def _probe_mask(probed: pa.ChunkedArray, list_ids: np.ndarray) -> np.ndarray:
    """Return a boolean matrix indicating which of ``list_ids`` each row of ``probed`` contains."""
    row = pc.list_parent_indices(probed).to_numpy()
    probed_ids = pc.list_flatten(probed).to_numpy()
    unique_ids, column = np.unique(list_ids, return_inverse=True)
    is_requested = np.isin(probed_ids, unique_ids)
    mask = np.zeros((len(probed), len(unique_ids)), bool)
    mask[row[is_requested], np.searchsorted(unique_ids, probed_ids[is_requested])] = (
        True
    )
    return mask[:, column]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
