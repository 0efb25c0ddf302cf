"""Queries that run each operator on a full table in a corpus directory, using production settings."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gaugehouse.llm.boilerplate import strip_boilerplate
from gaugehouse.llm.bpe import Vocabulary, decode_tokens, iter_token_ids, encode_texts
from gaugehouse.llm.chat import (
    iter_rows,
    events_from_turns,
    format_conversations_sorted,
    parse_turns,
    unescape,
)
from gaugehouse.llm.embeddings import near_duplicate_vectors
from gaugehouse.llm.language import identify_languages, train_language_network
from gaugehouse.llm.mixing import cyclic_weights, plan_mix
from gaugehouse.llm.near_duplicates import near_duplicate_clusters
from gaugehouse.llm.quality import clean_documents
from gaugehouse.llm.toxicity import score_toxicity, train_toxicity_model
from gaugehouse.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    label_by_lists,
    train_url_model,
)

MIX_CONFIG = {"weigh": cyclic_weights((3, 1, 2)), "scale": 1.5, "max_repeats": 2}
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

_CHAT_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the corpus size."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), **MIX_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels in the ``held_out`` fold (one of three) are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(3, 1)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter after line-level cleaning."""
    cleaned = clean_documents(read_corpus_table(spark, data_dir, "documents"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return cleaned.select("doc_id", *metric_cols, "base_failed", "kept", "lost_share")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a GBT model trained on the crawl's weak labels."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified = filter_urls(
        pages, train_url_model(label_by_lists(pages, URL_RULES)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    tokenised = tokenise_with_digests(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return tokenised.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate from each document: lines that occur frequently within its source."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return strip_boilerplate(docs, count_as="n_removed_lines")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return near_duplicate_clusters(read_corpus_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. The ``held_out`` fold (one of four) is excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_network(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def tokenise_with_digests(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and SHA-256 digests of the ids (little-endian uint32) and the decoded text."""

    @F.arrow_udf("string")
    def hash_ids(batch: pa.Array) -> pa.Array:
        return pa.array(
            (
                hashlib.sha256(ids.astype("<u4")).hexdigest()
                for ids in iter_token_ids(batch)
            ),
            pa.string(),
        )

    vocabulary = Vocabulary(tokenizer_file)
    ids = F.col("token_ids")
    digests = {
        "ids_sha256": hash_ids(ids),
        "decoded_sha256": F.sha2(decode_tokens(ids, vocabulary), 256),
    }
    return encode_texts(docs, vocabulary).withColumns(
        {"n_tokens": F.size(ids).cast("bigint"), **digests}
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format turns as conversations, then hash the content parsed back from each one's text and loss mask.

    SHA-256 is sequential, so a single task streams all parts of a conversation, holding one in memory at a time.
    """

    def hash_conversation(conv_id: int | None, parts: Iterator[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for *_, formatted, spans in parts:
            formatted_chars += len(formatted)
            for role, text in parse_turns(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in spans:
                text = unescape(formatted[span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = (
            hash_conversation(*conversation)
            for conversation in groupby(iter_rows(batches), itemgetter(0))
        )
        for rows in batched(digests, 10_000):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=_CHAT_DIGESTS_SCHEMA
            )

    return format_conversations_sorted(events_from_turns(turns)).mapInArrow(
        hash_partition, from_arrow_schema(_CHAT_DIGESTS_SCHEMA)
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether a document is in ``fold``, based on the CRC32 of its id. A null id is in every fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )
