"""URL filtering: explicit rules first, and gradient-boosted trees on lexical features for all other URLs."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.frames import (
    with_lookup_struct,
    bounded_sample,
    unique_column_names,
    with_struct_fields,
)
from gaugehouse.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

# Words that mark a host name as advertising, gambling, adult content or spam.
SUSPICIOUS_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# Hashing suffixes into a fixed number of buckets bounds the size of the broadcast statistics table.
_SUFFIX_HASH_BUCKETS = 1 << 20
# Pseudo-count for smoothing a suffix's block rate towards the global rate. Suffixes with fewer URLs than this get
# no statistics, since those would leak an example's own label to the model.
_PRIOR_URLS = 20
_TRAINING_ROWS_PER_TASK = 50_000


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """URL classifier. If trained on fewer than two classes, ``trees`` is None and every URL scores ``block_rate``."""

    suffixes: DataFrame
    block_rate: float
    trees: GBTClassificationModel | None


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    raw_host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(raw_host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*+([^?#]*+)", 1)


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and its ``verdict`` (both null if no rule matches).

    The longest match takes precedence. Ties go to the rule with the longer host, then to a block rule.
    """
    parsed = with_struct_fields(
        pages,
        F.struct(
            url_host(F.col(url_col)).alias("host"),
            url_path(F.col(url_col)).alias("path"),
        ),
    )
    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    matches = (
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in ranked
    )
    best_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def label_by_lists(
    pages: DataFrame,
    rules: Sequence[Rule],
    suspicious_words: Sequence[str] = SUSPICIOUS_WORDS,
    url_col: str = "url",
) -> DataFrame:
    """Generate weak labels ``url, blocked`` for an unlabelled crawl from rules, falling back to host keywords."""
    with_rules = apply_rules(pages.select(F.col(url_col).alias("url")), rules).filter(
        F.col("host") != ""
    )
    is_suspicious = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(suspicious_words)).cast("array<string>")
    )
    return with_rules.select(
        "url", F.coalesce(F.col("verdict") == BLOCK, is_suspicious).alias("blocked")
    )


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 200_000,
    n_trees: int = 16,
    max_depth: int = 4,
    url_col: str = "url",
    label_col: str = "blocked",
) -> UrlModel:
    """Compute suffix statistics over all labelled URLs, and fit a GBT model on at most ``max_examples`` of them.

    Rows with a null label are ignored, and null URLs are treated as empty strings.
    """
    label = F.col(label_col).cast("boolean").cast("double").alias("label")
    valid_df = stage(
        labelled.select(F.col(url_col).alias("url"), label).filter(
            F.col("label").isNotNull()
        )
    )
    n_rows, block_rate = valid_df.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()
    buckets = valid_df.select(
        F.explode(_suffix_buckets(F.col("url"))).alias("slot"), "label"
    )
    smoothed_rate = (F.sum("label") + _PRIOR_URLS * block_rate) / (
        F.count("*") + _PRIOR_URLS
    )
    bucket_stats = buckets.groupBy("slot").agg(
        smoothed_rate.alias("rate"), F.count("*").alias("urls")
    )
    suffix_stats = stage(
        bucket_stats.filter(F.col("urls") >= _PRIOR_URLS).withColumn(
            "share", F.col("urls") / n_rows
        )
    )
    if block_rate in (0, 1):
        return UrlModel(suffix_stats, block_rate, None)

    sample = bounded_sample(valid_df, F.struct("url", "label"), max_examples)
    n_partitions = -(-min(n_rows, max_examples) // _TRAINING_ROWS_PER_TASK)
    repartitioned = sample.repartition(n_partitions).sortWithinPartitions(
        "url", "label"
    )
    examples = (
        _with_features(repartitioned, "url", suffix_stats, block_rate, "features")
        .select("label", "features")
        .persist()
    )
    try:
        gbt_model = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=0
        ).fit(examples)
    finally:
        examples.unpersist()
    return UrlModel(suffix_stats, block_rate, gbt_model)


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add the columns of `apply_rules` and the model's ``block_score``, without a shuffle.

    If no rule matches, ``verdict`` is ``block`` for scores at or above ``threshold`` and ``allow`` otherwise. URLs
    that are null or lack ``://`` get an empty host and path, and fall back to the model. URLs are never truncated.
    Rows are scored independently, and empty input gives empty output.
    """
    with_rules = apply_rules(pages, rules, url_col)
    if model.trees is None:
        scored = with_rules.withColumn("block_score", F.lit(model.block_rate))
    else:
        features_col, prob_col = unique_column_names(with_rules, "features", "chances")
        gbt_model = (
            model.trees.copy().setFeaturesCol(features_col).setProbabilityCol(prob_col)
        )
        gbt_model.setPredictionCol("").setRawPredictionCol("")
        predictions = gbt_model.transform(
            _with_features(
                with_rules, url_col, model.suffixes, model.block_rate, features_col
            )
        )
        scored = predictions.withColumn(
            "block_score", vector_to_array(F.col(prob_col))[1]
        ).drop(features_col, prob_col)
    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string, in bits."""
    alphabet = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    probabilities = F.transform(
        alphabet, lambda char: 1 - F.length(F.replace(text, char)) / F.length(text)
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    query = F.regexp_extract(url, r"^[^?#]*+\?([^#]*+)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count_matches(host, r"[^.]++"),
        "path_depth": count_matches(path, "[^/]++"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": count_matches(url, "[0-9]")
        / F.greatest(F.length(url), F.lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / F.greatest(F.length(host), F.lit(1)),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "n_parameters": count_matches(query, "[^&]++"),
        "query_length": F.length(query),
        "n_escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


def _suffix_buckets(url: Column) -> Column:
    """Return the hash buckets for the host's last one, two and three labels, and for the path's file extension."""
    host_suffixes = (
        F.substring_index(url_host(url), ".", -n_labels) for n_labels in (1, 2, 3)
    )
    suffixes = [*host_suffixes, F.regexp_extract(url_path(url), r"\.(\w{1,8})$", 1)]
    return F.array(
        *(
            F.pmod(F.xxhash64(F.lit(i), suffix), F.lit(_SUFFIX_HASH_BUCKETS))
            for i, suffix in enumerate(suffixes)
        )
    )


def _with_features(
    df: DataFrame,
    url_col: str,
    suffix_stats: DataFrame,
    block_rate: float,
    output_col: str,
) -> DataFrame:
    full_url_col, host_col, path_col, buckets_col = unique_column_names(
        df, "url", "host", "path", "slots"
    )
    stats_cols = unique_column_names(df, "tld", "domain", "site", "extension")
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = (
        url.alias(full_url_col),
        url_host(url).alias(host_col),
        url_path(url).alias(path_col),
    )
    df = with_struct_fields(
        df, F.struct(*parts, _suffix_buckets(url).alias(buckets_col))
    )
    features = list(
        lexical_features(F.col(full_url_col), F.col(host_col), F.col(path_col)).values()
    )
    for i, stats_col in enumerate(stats_cols):
        df = with_lookup_struct(
            df, [F.col(buckets_col)[i]], F.broadcast(suffix_stats), stats_col
        )
        features += F.coalesce(F.col(stats_col)["rate"], F.lit(block_rate)), F.coalesce(
            F.col(stats_col)["share"], F.lit(0.0)
        )
    return df.withColumn(output_col, array_to_vector(F.array(*features))).drop(
        full_url_col, host_col, path_col, buckets_col, *stats_cols
    )
