"""Near-duplicate detection with BagMinHash signatures, LSH banding, exact verification and connected components.

Any two texts that share a bucket are either compared exactly or already known to be in the same cluster, without
enumerating all pairs in a bucket:

1. Deduplicate identical texts into one node.
2. Compare each node with the pivot of each of its buckets: the member with the most bucket collisions, and therefore
   the most central. This resolves a group of near duplicates of any size.
3. In buckets that still contain several clusters, prune nodes whose cluster shares too few shingles with other
   clusters for them to reach the threshold. This resolves large groups of texts that only share a passage.
4. Compare the remaining nodes in tiles of bounded size, skipping pairs within a bucket's largest cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import apply_in_chunks, to_list_array
from gaugehouse.llm.bags import (
    weighted_minhash,
    build_shingle_bags,
    similarity_matrix,
    similarity,
)
from gaugehouse.llm.components import (
    connected_components,
    relabel,
    local_connected_components,
)
from gaugehouse.llm.frames import (
    with_lookup_struct,
    digest,
    split_by_bitmap,
    unique_column_names,
    use_small_batches,
)
from gaugehouse.operators.keyed import join_lookup
from gaugehouse.sources.scratch import stage


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH and tiling settings for near-duplicate detection.

    With the defaults, the LSH false negative rate is 1 in 20,000 at the threshold and 1 in 2 million at similarity
    0.85. Each side of a tile holds about ``tile_texts`` texts, or fewer if they exceed ``tile_text_bytes`` each.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    tile_texts: int = 256
    tile_text_bytes: int = 8192


def near_duplicate_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, class_id, class_size, kept`` for every row.

    Texts are linked if the weighted Jaccard similarity of their word shingles is at least the threshold. Each cluster
    is a connected component, identified by its smallest id, which is the one marked ``kept``.

    Words are not normalised. A text shorter than a shingle matches only texts with the same words, so null and empty
    texts form one cluster. Texts are never truncated. Duplicate rows get the same result and each counts towards
    ``class_size``. Null ids sort last. Empty input gives empty output.
    """
    df = docs.select(F.col(doc_id).alias("doc_id"), _text_digest(text).alias("digest"))
    clustered = join_lookup(
        df, _cluster_texts(docs, config, doc_id, text), ["digest"], "inner"
    )
    is_canonical = F.col("holds_first") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    return clustered.select(
        "doc_id", "class_id", "class_size", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_clusters` cluster, even if it is duplicated. Preserves the schema."""
    duplicates = stage(
        _cluster_texts(docs, config, doc_id, text).filter(F.col("class_size") > 1)
    )
    candidates, singletons = split_by_bitmap(
        docs, _text_digest(text), duplicates.select("digest")
    )
    cluster_col, key = unique_column_names(docs, "class", "digest")
    clustered = with_lookup_struct(
        candidates.withColumn(key, _text_digest(text)),
        [F.col(key)],
        duplicates,
        cluster_col,
    )
    is_canonical = F.col(cluster_col)["holds_first"] & F.col(doc_id).eqNullSafe(
        F.col(cluster_col)["class_id"]
    )
    deduplicated = (
        clustered.filter(F.col(cluster_col).isNull() | is_canonical)
        .drop(cluster_col)
        .dropDuplicates([key])
        .drop(key)
    )
    return singletons.union(deduplicated)


def _text_digest(text: str) -> Column:
    return digest(F.coalesce(F.col(text), F.lit("")))


def _cluster_texts(
    docs: DataFrame, config: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    """Return ``digest, class_id, class_size, holds_first`` for each distinct text."""
    use_small_batches(docs.sparkSession)
    df = docs.select(
        F.col(doc_id).alias("id"),
        F.col(text).alias("text"),
        _text_digest(text).alias("digest"),
    )
    signatures = df.select(
        "id", "digest", _minhash_signature(F.col("text"), config).alias("signature")
    )
    size = config.band_size
    minhashes = F.col("signature.values")
    band_hashes = (
        F.xxhash64(F.lit(band), F.slice(minhashes, band * size + 1, size))
        for band in range(config.bands)
    )
    grouped = signatures.groupBy(
        "digest", "signature.n_shingles", F.array(*band_hashes).alias("buckets")
    )
    counted = grouped.agg(F.min("id").alias("id"), F.count("*").alias("n_rows"))
    nodes = stage(counted.withColumn("node", F.monotonically_increasing_id()))

    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = stage(
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = stage(join_lookup(node_buckets, shared_buckets, ["bucket"], "inner"))
    collision_counts = members.groupBy("node").agg(F.sum("size").alias("company"))
    candidates = stage(
        nodes.select("node", "digest", "n_shingles").join(collision_counts, "node")
    )
    prefiltered, _ = split_by_bitmap(
        df.select("digest", "text"), F.col("digest"), candidates.select("digest")
    )
    texts = stage(
        prefiltered.dropDuplicates(["digest"])
        .join(candidates, "digest")
        .select("node", "text", "n_shingles")
    )

    pivot = F.max(F.struct("company", "node"))["node"].alias("pivot")
    members = join_lookup(
        members,
        stage(members.join(candidates, "node").groupBy("bucket").agg(pivot)),
        ["bucket"],
    )
    pivot_components = connected_components(_link_to_pivots(members, texts, config))
    non_pivots = members.filter((F.col("size") > 2) & (F.col("node") != F.col("pivot")))
    labelled = relabel(
        non_pivots.select("bucket", "node", F.col("node").alias("label")),
        "label",
        pivot_components,
    )
    tile_components = connected_components(_link_remaining(labelled, texts, config))

    clustered = nodes.select("digest", "id", "n_rows", F.col("node").alias("label"))
    clustered = stage(
        relabel(relabel(clustered, "label", pivot_components), "label", tile_components)
    )
    canonical = F.min(F.struct(F.isnull("id"), "id", "digest")).alias("first")
    clusters = clustered.groupBy("label").agg(
        canonical, F.sum("n_rows").alias("class_size")
    )
    is_canonical_text = (F.col("digest") == F.col("first.digest")).alias("holds_first")
    joined = join_lookup(clustered, clusters, ["label"], "inner")
    return joined.select(
        "digest", F.col("first.id").alias("class_id"), "class_size", is_canonical_text
    )


def _minhash_signature(text: Column, config: SimilarityConfig) -> Column:
    def minhash_chunk(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, config.shingle_words)
        minhashes = to_list_array(
            list(weighted_minhash(bags, config.bands * config.band_size)), np.int32
        )
        return pa.StructArray.from_arrays(
            [minhashes, [bag.weights.sum() for bag in bags]], ["values", "n_shingles"]
        )

    @F.arrow_udf("values array<int>, n_shingles bigint")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(minhash_chunk, texts)

    return compute_signatures(text)


def _link_to_pivots(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges between nodes and their bucket pivots, at most one per node and band."""

    @F.arrow_udf("double")
    def compare(node_texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        def compare_chunk(*sides: pa.Array) -> pa.Array:
            bags = (build_shingle_bags(side, config.shingle_words) for side in sides)
            return pa.array(map(similarity, *bags), pa.float64())

        return apply_in_chunks(compare_chunk, node_texts, pivot_texts)

    pairs = (
        members.filter(F.col("node") != F.col("pivot"))
        .select("node", "pivot")
        .distinct()
    )
    pivots = texts.select(F.col("node").alias("pivot"), F.col("text").alias("other"))
    text_pairs = join_lookup(
        join_lookup(pairs, texts, ["node"], "inner"), pivots, ["pivot"], "inner"
    )
    return text_pairs.filter(compare("text", "other") >= config.threshold).select(
        "node", "pivot"
    )


def _link_remaining(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between the labels of ``bucket, node, label`` rows that share a bucket and are near duplicates."""
    unresolved = stage(_filter_mixed_buckets(members))
    if unresolved.isEmpty():
        return unresolved.select("node", "label")
    unresolved_texts = texts.join(unresolved.select("node", "label").distinct(), "node")
    candidates = stage(_filter_by_shingle_overlap(stage(unresolved_texts), config))
    weight = F.greatest(
        F.ceil(F.octet_length("text") / config.tile_text_bytes), F.lit(1)
    ).alias("weight")
    tiled = _assign_to_tiles(
        stage(unresolved.join(candidates.select("node", weight), "node")),
        config.tile_texts,
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        bags = build_shingle_bags(tile["text"].combine_chunks(), config.shingle_words)
        labels, label_indices = np.unique(tile["label"].to_numpy(), return_inverse=True)
        src, dst = np.nonzero(similarity_matrix(bags) >= config.threshold)
        roots = labels[
            local_connected_components(
                label_indices[src], label_indices[dst], len(labels)
            )
        ]
        return pa.table({"label": labels, "root": roots}).filter(labels != roots)

    tiled_texts = join_lookup(tiled, candidates, ["node"], "inner")
    return tiled_texts.groupBy("largest", "low", "high").applyInArrow(
        link_tile, "label bigint, root bigint"
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    buckets = members.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("mixed")
    )
    return join_lookup(members, buckets.filter("mixed"), ["bucket"], "left_semi")


def _filter_by_shingle_overlap(
    candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep candidates whose cluster shares enough shingles with other clusters for them to reach the threshold."""

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                bag.occurrences()
                for bag in build_shingle_bags(batch["text"], config.shingle_words)
            ]
            labels = np.repeat(batch["label"].to_numpy(), list(map(len, shingle_sets)))
            pairs = pa.table({"label": labels, "shingle": np.concatenate(shingle_sets)})
            yield from pairs.group_by(pairs.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    shingles = stage(
        candidates.select("label", "text")
        .mapInArrow(emit_shingles, "label bigint, shingle bigint")
        .distinct()
    )
    shared_shingles = shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    overlap_counts = (
        join_lookup(shingles, shared_shingles, ["shingle"], "inner")
        .groupBy("label")
        .count()
    )
    joined = join_lookup(candidates, overlap_counts, ["label"], "inner")
    return joined.filter(
        F.col("count") / F.col("n_shingles") >= config.threshold
    ).select("node", "label", "text")


def _assign_to_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign bucket members to tiles for pairwise comparison, returning ``largest, low, high, node``.

    Buckets with the same ``largest`` cluster are merged, so that cluster is shuffled once rather than once per band.
    Each merged group is split into blocks: first those of the minority clusters, then those of the largest. A tile
    pairs a minority block (``low``) with itself or with a later block (``high``).
    """
    clusters = members.groupBy("bucket", "label").count().groupBy("bucket")
    buckets = clusters.agg(
        F.max(F.struct("count", "label"))["label"].alias("largest"),
        F.count("*").alias("classes"),
    )
    mixed_members = join_lookup(
        members, buckets.filter(F.col("classes") > 1), ["bucket"], "inner"
    )
    merged = stage(
        mixed_members.select("largest", "node", "label", "weight").distinct()
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight"))) / block_size)

    is_minority = F.col("label") != F.col("largest")
    n_minority = F.col("stray_blocks")
    n_main = F.col("main_blocks")
    block_counts = merged.groupBy("largest").agg(
        count_blocks(is_minority), count_blocks(~is_minority)
    )
    joined = join_lookup(
        merged,
        block_counts.toDF("largest", "stray_blocks", "main_blocks"),
        ["largest"],
        "inner",
    )
    block = F.when(is_minority, F.pmod(F.xxhash64("node"), n_minority)).otherwise(
        n_minority + F.pmod(F.xxhash64("node"), n_main)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_minority, n_minority + n_main).otherwise(n_minority) - 1
    )
    paired = joined.select(
        "largest",
        "node",
        block.alias("block"),
        F.explode(paired_blocks).alias("partner"),
    )
    tile_keys = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    return paired.select("largest", *tile_keys, "node")
