"""Quality filtering: remove lines that violate a rule, then reject documents with too much text removed."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import (
    hash_windows,
    hash_words,
    apply_in_chunks,
    is_space,
    mix64,
    to_utf8_buffer,
)
from gaugehouse.llm.frames import WORD_PATTERN, with_struct_fields

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Link and button labels that indicate navigation when they appear alone on a line.
NAVIGATION_PHRASES = (
    "back to top",
    "home",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "skip to content",
    "skip to main content",
)
# Phrases that mark a short line as site boilerplate rather than content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？؟।]|[:;]\s*+$"""
_MAX_NOTICE_LENGTH = 300
_MAX_MENU_ITEM_LENGTH = 30


def breaks_punctuation(line: Column) -> Column:
    """Check whether the line has no sentence terminator, over 10% symbols, or too many runs of ``!`` or ``?``."""
    n_symbols = F.regexp_count(line, F.lit(f"[{SYMBOLS}]"))
    n_punct_runs = F.regexp_count(line, F.lit("[!?]{2,}"))
    return (
        ~line.rlike(_SENTENCE_END)
        | (10 * n_symbols > F.length(line))
        | (40 * (n_punct_runs - 1) > F.length(line))
    )


def is_navigation(line: Column) -> Column:
    """Check whether the line is a menu or breadcrumb of at least three short items, or just a link label."""
    n_items = F.regexp_count(line, F.lit(" [|>»›·•] ")) + 1
    is_link_label = line.rlike(
        rf"(?i)^\W*+(?:{'|'.join(NAVIGATION_PHRASES)})[^\p{{L}}]*+$"
    )
    return (
        n_items >= F.greatest(F.lit(3), F.length(line) / _MAX_MENU_ITEM_LENGTH)
    ) | is_link_label


def is_boilerplate(line: Column) -> Column:
    """Check whether the line is short and contains a legal or technical boilerplate phrase."""
    return (F.length(line) <= _MAX_NOTICE_LENGTH) & line.rlike(
        rf"(?i)(?<![a-z])(?:{'|'.join(BOILERPLATE_PHRASES)})"
    )


LINE_RULES = (breaks_punctuation, is_navigation, is_boilerplate)


def clean_documents(
    docs: DataFrame,
    max_loss: float = 0.3,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    rules: Sequence[Callable[[Column], Column]] = LINE_RULES,
    text: str = "text",
) -> DataFrame:
    """Clean each document and add quality metrics, without a shuffle. Words are separated by ASCII whitespace.

    Columns computed from the original text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in a repeated 8-gram)
    and ``base_failed`` (too few words, or too many repeated words).

    Columns added by cleaning: ``clean_text`` (the text without lines matching any of ``rules``), ``lost_share``
    (fraction of characters removed) and ``kept`` (the base checks pass and ``lost_share`` is at most ``max_loss``).

    Blank lines are preserved. Null text is treated as empty: all counts are 0 and it is rejected. Texts are never
    truncated. Rows are evaluated independently, so duplicates get the same result and empty input gives empty output.
    """
    raw_text = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(raw_text, "\n")

    def is_valid_line(line: Column) -> Column:
        failed = F.lit(False)
        for rule in rules:
            failed |= rule(line)
        return ~(line.rlike(WORD_PATTERN) & failed)

    non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    line_fields = F.struct(
        (F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines)))
        .cast("bigint")
        .alias("n_dup_lines"),
        F.array_join(F.filter(lines, is_valid_line), "\n").alias("clean_text"),
    )

    @F.arrow_udf(
        "n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint"
    )
    def compute_stats(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(_compute_word_stats, texts)

    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    loss_ratio = (F.length(raw_text) - F.length("clean_text")) / F.greatest(
        F.length(raw_text), F.lit(1)
    )
    quality_cols = {
        "base_failed": base_failed,
        "lost_share": loss_ratio,
        "kept": ~base_failed & (loss_ratio <= max_loss),
    }
    return with_struct_fields(
        with_struct_fields(docs, compute_stats(raw_text)), line_fields
    ).withColumns(quality_cols)


def filter_clean_documents(docs: DataFrame, text: str = "text", **kwargs) -> DataFrame:
    """Return the rows that pass `clean_documents`, with the input schema and cleaned text replacing the original."""
    cleaned = clean_documents(
        docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), **kwargs
    )
    return (
        cleaned.filter("kept")
        .select(F.col("row").withField(text, F.col("clean_text")).alias("row"))
        .select("row.*")
    )


def _compute_word_stats(texts: pa.Array) -> pa.StructArray:
    data, starts = to_utf8_buffer(texts)
    word_hashes, offsets = hash_words(data, starts)
    is_word_char = ~is_space(data) & (data & 0xC0 != 0x80)
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS.encode()])
    counts = [
        np.add.reduceat(mask, starts, dtype=np.int64)
        for mask in (is_word_char, is_symbol)
    ]
    names = ["n_words", "word_chars", "n_symbols", "n_repeat_words"]
    return pa.StructArray.from_arrays(
        [np.diff(offsets), *counts, _count_repeated_words(word_hashes, offsets)], names
    )


def _count_repeated_words(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, count the words covered by an n-gram that occurs more than once in that text."""
    text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    ngram_hashes = hash_windows(word_hashes, REPEAT_WINDOW)
    valid_starts = np.flatnonzero(
        text_ids[: len(ngram_hashes)] == text_ids[REPEAT_WINDOW - 1 :]
    )
    keys = mix64(ngram_hashes[valid_starts]) + text_ids[valid_starts].astype(np.uint64)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    covered = np.zeros(len(word_hashes), bool)
    covered[
        valid_starts[order[np.concatenate([duplicates, duplicates + 1])], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return np.bincount(text_ids[covered], minlength=len(offsets) - 1)
