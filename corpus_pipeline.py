"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory. All stages except the
last preserve the input columns and recompute ``n_chars`` where the text changed. See each operator for its handling
of nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.llm.boilerplate import strip_boilerplate
from gaugehouse.llm.mixing import mix_sources
from gaugehouse.llm.near_duplicates import drop_near_duplicates
from gaugehouse.llm.quality import filter_clean_documents
from gaugehouse.llm.queries import MIX_CONFIG, read_corpus_table, tokenise_with_digests
from gaugehouse.sources.scratch import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are null, too short, repetitive or lose too much text."""
    return _update_char_count(filter_clean_documents(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines. All rows are kept, even if their text becomes empty."""
    return _update_char_count(strip_boilerplate(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their targets, using each document at most twice and keeping its id. Drop empty texts."""
    return mix_sources(docs, **MIX_CONFIG)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with token ids, a token count, and digests of the ids and the decoded text."""
    return tokenise_with_digests(docs).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
