"""Deobfuscate leetspeak, letter spacing and repeated letters with a noisy channel model.

A character n-gram model scores spellings, and a channel model lists the candidates for each observed character. The
Viterbi algorithm finds the best path through the resulting lattice.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.frames import (
    with_lookup_struct,
    digest,
    split_by_bitmap,
    unique_column_names,
)
from gaugehouse.sources.scratch import stage

NGRAM_ORDER = 4

# The letters that each character commonly replaces. An asterisk masks a vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Channel model costs, as negative log probabilities (natural log).
_SUBSTITUTION_COST = 2.0
_REPETITION_COST = 2.0
_INSERTION_COST = 3.0
_SPACING_COST = 0.5
_PUNCTUATION_COST = 2.0
_NUMBER_COST = 5.0

_SEPARATORS = " ._*-"
_LETTER = r"[^\W\d_]"
_GLYPH = r"(?:[^\W_]|[!$+@|€])"
_SPACED_WORD = rf"{_GLYPH}(?:[{_SEPARATORS}]{_GLYPH}(?![^\W_])){{2,}}+"
_OBFUSCATION_MARKER = rf"[0-9$@€]|[!+|._*-]{_LETTER}|({_LETTER})\1"
_MARKED_WORD = (
    rf"(?={_LETTER}*?(?:{_OBFUSCATION_MARKER})){_GLYPH}++(?:[._*-]{_GLYPH}++)*+"
)
# Matches three or more separated single characters, or a word containing an obfuscation marker.
_CANDIDATE_SPAN_RE = re.compile(rf"(?<![\w!$+@|€])(?:{_SPACED_WORD}|{_MARKED_WORD})")
_MAX_CACHED_SPAN_LENGTH = 40
_COUNTED_CHARS = 1 << 21


@dataclass(frozen=True)
class NgramTable:
    """N-gram counts too large for task memory. Each n-gram and prefix is in either ``common`` or ``rare``."""

    common: Mapping[str, int]
    rare: DataFrame


NgramCounts = Mapping[str, int] | NgramTable


def count_character_ngrams(
    docs: DataFrame, max_grams: int = 200_000, text: str = "text"
) -> NgramCounts:
    """Count the character n-grams of length `NGRAM_ORDER` across all texts.

    Text is lowercased, and each run of non-letters is collapsed to one space. No n-grams are pruned: up to
    ``max_grams`` distinct n-grams are returned as a dictionary, and more as an `NgramTable`, which decodes identically.
    Texts are deduplicated first, so duplicate documents cannot bias the model towards their obfuscated spellings.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code_units = np.arange(1 << 16, dtype=np.uint32)
        char_map = np.where(
            np.char.isalpha(code_units.view("U1")), code_units, ord(" ")
        ).astype("<u2")
        for batch in batches:
            partial_counts, buffer, size = [], [], 0
            for row_number, value in enumerate(batch.column(0), 1):
                buffer.append(_pack_ngrams(value.as_py() or "", char_map))
                if (
                    size := size + len(buffer[-1])
                ) >= _COUNTED_CHARS or row_number == len(batch):
                    grams, counts = np.unique(
                        np.concatenate(buffer), return_counts=True
                    )
                    partial_counts.append(pa.table({"gram": grams, "count": counts}))
                    buffer, size = [], 0
            total = (
                pa.concat_tables(partial_counts)
                .group_by("gram", use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield from total.rename_columns(["gram", "count"]).to_batches()

    packed = _deduplicate_texts(docs, text).mapInArrow(
        count_ngrams, "gram bigint, count bigint"
    )
    gram_text = F.reverse(
        F.decode(F.unhex(F.lpad(F.hex("gram"), 4 * NGRAM_ORDER, "0")), "UTF-16BE")
    )
    totals = stage(
        packed.groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("gram", gram_text)
    )
    return (
        _collect_counts(totals)
        if totals.count() <= max_grams
        else _build_ngram_table(totals, max_grams)
    )


def with_deobfuscated_text(
    docs: DataFrame, grams: NgramCounts, output_col: str, text: str = "text"
) -> DataFrame:
    """Add ``output_col`` with the lowercased text, replacing each obfuscated word with its most likely spelling.

    Null text is treated as empty. A dictionary of counts is sent to every task and needs no shuffle. An `NgramTable`
    is joined eagerly to the words in ``docs``.
    """

    @F.arrow_udf("string")
    def deobfuscate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(grams)
        for texts in batches:
            yield pa.array(
                (decoder.restore(value.as_py()) for value in texts), pa.string()
            )

    if isinstance(grams, NgramTable):
        return _deobfuscate_with_joins(docs, grams, output_col, text)
    return docs.withColumn(output_col, deobfuscate(F.col(text)))


class Decoder:
    """Deobfuscates text using the counts from `count_character_ngrams`. Each task reuses one instance for all rows.

    A prefix's count is the sum over all ``grams`` that start with it, unless the prefix has its own entry.
    """

    def __init__(self, grams: Mapping[str, int]):
        prefix_counts = Counter()
        for gram, count in grams.items():
            for size in range(len(gram)):
                prefix_counts[gram[:size]] += count
        self._counts = {**prefix_counts, **grams}
        self._rare = {}
        alphabet = sorted(
            gram for gram in self._counts if len(gram) == 1 and gram != " "
        )
        self._readings = {
            symbol: sorted(
                {
                    *letters,
                    *(
                        char
                        for char in alphabet
                        if unicodedata.normalize("NFD", char)[0] in letters
                    ),
                }
            )
            for symbol, letters in LOOKALIKES.items()
        }
        self._cost = lru_cache(1 << 16)(self._surprise)
        self._decode_short = lru_cache(1 << 16)(self.decode)

    def restore(self, text: str | None) -> str:
        """Lowercase and deobfuscate a text. Unobfuscated words have only one possible decoding and are skipped."""

        def decode_match(match: re.Match) -> str:
            return (
                self._decode_short
                if len(match[0]) <= _MAX_CACHED_SPAN_LENGTH
                else self.decode
            )(match[0])

        return _CANDIDATE_SPAN_RE.sub(decode_match, (text or "").lower())

    def decode(self, span: str, rare_counts: Iterable[tuple[str, int]] = ()) -> str:
        """Return the most likely spelling of a span, given any corpus counts for its `unlisted_grams`."""
        self._rare = dict(rare_counts)
        return self._search(span, self._cost)

    def unlisted_grams(self, span: str) -> list[str]:
        """Return the n-grams and histories needed to score a span's decodings but missing from this decoder."""
        requested = set()

        def record_gram(gram: str) -> float:
            requested.add(gram)
            return 0.0

        self._search(span, record_gram)
        parts = {
            part
            for gram in requested
            for start in range(len(gram))
            for part in (gram[start:], gram[start:-1])
        }
        return [part for part in parts if part not in self._counts]

    def _count(self, gram: str) -> int:
        return self._counts.get(gram) or self._rare.get(gram, 0)

    def _surprise(self, gram: str) -> float:
        """Return the surprisal of an n-gram's last character given its history, smoothed with shorter histories."""
        probability = 0.01
        for start in range(len(gram) - 1, -1, -1):
            probability = (self._count(gram[start:]) + 4 * probability) / (
                self._count(gram[start:-1]) + 4
            )
        return -math.log(probability)

    def _arcs(
        self, char: str, prev_char: str, is_spaced: bool
    ) -> list[tuple[str, float]]:
        """Return a character's ``(output, cost)`` arcs. The output is a letter, a word boundary or empty."""
        if char.isalpha():
            return (
                [(char, 0.0), ("", _REPETITION_COST)]
                if char == prev_char
                else [(char, 0.0)]
            )
        arcs = [(letter, _SUBSTITUTION_COST) for letter in self._readings.get(char, ())]
        arcs.append((" ", _NUMBER_COST if char.isdigit() else _PUNCTUATION_COST))
        if char in _SEPARATORS:
            arcs.append(("", _SPACING_COST if is_spaced else _INSERTION_COST))
        elif char == prev_char:
            arcs.append(("", _REPETITION_COST))
        return arcs

    def _search(self, span: str, cost_fn: Callable[[str], float]) -> str:
        """Run Viterbi search. Each state is an n-gram history and stores its lowest-cost path as a linked list."""
        if not any(map(str.isalpha, span)):
            return span
        is_spaced = len(span) > 4 and all(char in _SEPARATORS for char in span[1::2])
        states = {" ": (0.0, None)}
        lattice = (
            self._arcs(char, prev_char, is_spaced)
            for char, prev_char in zip(span, " " + span)
        )
        for arcs in (*lattice, [(" ", 0.0)]):
            next_states = {}
            for history, (path_cost, path) in states.items():
                for output, cost in arcs:
                    state, new_path = history, path
                    if output and not output == history[-1] == " ":
                        cost += cost_fn(history + output)
                        state = (
                            " "
                            if output == " "
                            else (history + output)[1 - NGRAM_ORDER :]
                        )
                        new_path = (output, path)
                    if (
                        state not in next_states
                        or path_cost + cost < next_states[state][0]
                    ):
                        next_states[state] = path_cost + cost, new_path
            states = next_states
        letters, path = [], states[" "][1]
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters)).strip()


def _deobfuscate_with_joins(
    docs: DataFrame, grams: NgramTable, output_col: str, text: str
) -> DataFrame:
    """Decode each distinct candidate span once, then join the corrections back to the texts and apply them."""

    @F.arrow_udf("array<string>")
    def extract_spans(texts: pa.Array) -> pa.Array:
        spans = (
            {
                match[0]
                for match in _CANDIDATE_SPAN_RE.finditer((value.as_py() or "").lower())
            }
            for value in texts
        )
        return pa.array(map(sorted, spans), pa.list_(pa.string()))

    @F.arrow_udf("string")
    def apply_corrections(texts: pa.Array, corrections: pa.Array) -> pa.Array:
        def correct_text(value: pa.Scalar, pairs: pa.Scalar) -> str:
            lower = (value.as_py() or "").lower()
            mapping = dict(pairs.as_py() or ())
            return (
                _CANDIDATE_SPAN_RE.sub(
                    lambda match: mapping.get(match[0], match[0]), lower
                )
                if mapping
                else lower
            )

        return pa.array(map(correct_text, texts, corrections), pa.string())

    key = digest(F.col(text))
    doc_spans = stage(
        docs.select(key.alias("key"), extract_spans(F.col(text)).alias("spans"))
    )
    occurrences = doc_spans.select("key", F.explode("spans").alias("span"))
    changed = occurrences.join(
        stage(_find_spelling_corrections(occurrences.select("span").distinct(), grams)),
        "span",
    )
    by_text = changed.groupBy("key").agg(
        F.map_from_entries(F.collect_set(F.struct("span", "meant"))).alias("changes")
    )
    (lookup_col,) = unique_column_names(docs, f"{output_col}_changes")
    return (
        with_lookup_struct(docs, [key], stage(by_text), lookup_col)
        .withColumn(output_col, apply_corrections(text, F.col(lookup_col)["changes"]))
        .drop(lookup_col)
    )


def _find_spelling_corrections(spans: DataFrame, grams: NgramTable) -> DataFrame:
    """Return each ``span`` that differs from its most likely spelling, with the correction in ``meant``."""
    common_counts = grams.common

    @F.arrow_udf("array<string>")
    def find_missing_grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(common_counts)
        for batch in batches:
            yield pa.array(
                (decoder.unlisted_grams(span.as_py()) for span in batch),
                pa.list_(pa.string()),
            )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(common_counts)
        for batch in batches:
            spellings = (
                decoder.decode(span.as_py(), rare.as_py() or ())
                for span, rare in zip(*batch.columns)
            )
            yield pa.record_batch(
                {"span": batch["span"], "meant": pa.array(spellings, pa.string())}
            )

    # Spans are small but expensive to decode, so set the partition count explicitly. Key by digest to avoid
    # repeating a long span on each of its n-gram rows.
    n_partitions = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = (
        stage(spans)
        .withColumn("key", digest(F.col("span")))
        .repartition(n_partitions, "key")
    )
    rare_df = keyed.select(
        "key", F.explode(find_missing_grams("span")).alias("gram")
    ).join(grams.rare, "gram")
    counts = rare_df.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("gram", "count"))).alias("rare")
    )
    decoded = (
        keyed.join(counts, "key", "left")
        .select("span", "rare")
        .mapInArrow(decode, "span string, meant string")
    )
    return decoded.filter(F.col("meant") != F.col("span"))


def _build_ngram_table(totals: DataFrame, max_grams: int) -> NgramTable:
    """Split n-gram and prefix counts into common and rare sets.

    The common set holds the alphabet and up to ``max_grams`` of the most frequent other entries, and therefore all
    their prefixes.
    """
    prefix = F.explode(
        F.array(*(F.substring("gram", 1, size) for size in range(NGRAM_ORDER + 1)))
    )
    counts = stage(
        totals.withColumn("gram", prefix)
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )
    max_rare_count = (
        counts.orderBy(F.desc("count"))
        .limit(max_grams + 1)
        .agg(F.min("count"))
        .first()[0]
    )
    is_common = (F.length("gram") <= 1) | (F.col("count") > max_rare_count)
    return NgramTable(
        _collect_counts(counts.filter(is_common)), counts.filter(~is_common)
    )


def _collect_counts(counts: DataFrame) -> dict[str, int]:
    columns = counts.toArrow().to_pydict()
    return dict(zip(columns["gram"], columns["count"]))


def _deduplicate_texts(docs: DataFrame, text: str) -> DataFrame:
    """Return the distinct texts, shuffling and comparing only those whose hashes indicate a possible duplicate."""
    texts = docs.select(F.col(text).alias("text"))
    key = F.xxhash64("text")
    duplicate_keys = stage(
        texts.groupBy(key.alias("key")).count().filter(F.col("count") > 1).select("key")
    )
    possible_duplicates, unique_texts = split_by_bitmap(texts, key, duplicate_keys)
    return unique_texts.union(possible_duplicates.distinct())


def _pack_ngrams(text: str, char_map: np.ndarray) -> np.ndarray:
    """Pack the four UTF-16 code units of each n-gram in a text into a 64-bit integer."""
    code_units = char_map[np.frombuffer(f" {text.lower()} ".encode("utf-16-le"), "<u2")]
    code_units = code_units[
        np.append(True, (code_units[1:] != ord(" ")) | (code_units[:-1] != ord(" ")))
    ]
    return np.ndarray(
        max(len(code_units) - NGRAM_ORDER + 1, 0), "<i8", code_units, strides=(2,)
    )
