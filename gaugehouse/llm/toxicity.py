"""Toxicity scoring on deobfuscated text.

The model is a logistic regression over cues: words and word prefixes that are strongly overrepresented in toxic
documents. A document is scored by its most toxic passage, so surrounding clean text cannot dilute abusive content.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Interaction
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.deobfuscation import (
    NgramCounts,
    count_character_ngrams,
    with_deobfuscated_text,
)
from gaugehouse.llm.frames import (
    bounded_sample,
    unique_column_names,
    use_small_batches,
    with_struct_fields,
)
from gaugehouse.sources.scratch import stage

_PASSAGE_CHARS = 1500
_PREFIX_LENGTHS = (3, 4, 5, 6, 8)
_MAX_CUES = 4096
# Minimum lift (frequency in toxic vs. clean text) for a cue, and minimum log-likelihood ratio for significance.
_MIN_LIFT = 5
_MIN_EVIDENCE = 7
# Minimum support as a fraction of toxic examples. Rarer cues tend to come from one heavily duplicated document.
_MIN_SUPPORT = 0.005


@dataclass(frozen=True)
class ToxicityModel:
    """Trained toxicity model. Cues with a trailing space match whole words; all others match word prefixes."""

    grams: NgramCounts
    weights: Mapping[str, float]
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Count character n-grams over all ``docs`` and fit cue weights on at most ``max_examples`` rows of ``labels``.

    Class weights are balanced. Labels with a null value, a null id or no matching document are ignored. Identical
    texts are deduplicated and treated as toxic if any of their labels is toxic. If either class has no examples, the
    model has no cues and scores every text at the smoothed fraction of toxic examples.
    """
    use_small_batches(docs.sparkSession)
    ngrams = count_character_ngrams(docs, text=text_col)
    valid_labels = labels.select(
        F.col(id_col).alias("id"),
        F.col(label_col).cast("boolean").cast("int").alias("label"),
    ).dropna()
    sample = bounded_sample(
        valid_labels, F.struct("id", "label"), max_examples, F.col("label")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample), "id"
    )
    deduplicated = texts.groupBy("text").agg(F.max("label").alias("label"))
    examples = stage(with_deobfuscated_text(deduplicated, ngrams, "text"))
    n_clean, n_toxic = examples.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    cues = _find_cues(examples, n_toxic) if n_clean and n_toxic else []
    if not cues:
        return ToxicityModel(ngrams, {}, math.log((n_toxic + 1) / (n_clean + 1)))

    class_weight = (
        F.when(F.col("label") == 1, 1 / n_toxic).otherwise(1 / n_clean).alias("balance")
    )
    passage_cues = _most_toxic_passage(F.col("text"), dict.fromkeys(cues, 1.0))[
        "cues"
    ].alias("cues")
    training = stage(
        examples.select(
            "label",
            class_weight,
            passage_cues,
            _length_weight(F.col("text")).alias("emphasis"),
        )
    )
    # Sort the bounded sample in a single partition so the summation order, and thus the model, is deterministic.
    ordered = training.coalesce(1).sortWithinPartitions(*training.columns)
    vectorized = CountVectorizerModel.from_vocabulary(cues, "cues", "counts").transform(
        ordered
    )
    features = Interaction(
        inputCols=["counts", "emphasis"], outputCol="features"
    ).transform(vectorized)
    lower_bounds = Matrices.dense(1, len(cues), [0.0] * len(cues))
    lr_model = LogisticRegression(
        weightCol="balance",
        regParam=0.001,
        standardization=False,
        maxIter=40,
        lowerBoundsOnCoefficients=lower_bounds,
    ).fit(features)
    weights = {
        cue: float(weight)
        for cue, weight in zip(cues, lr_model.coefficients.toArray())
        if weight > 0
    }
    return ToxicityModel(ngrams, weights, lr_model.intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and the ``cues`` of the highest-scoring passage.

    Texts are never truncated, and ties go to the first passage. Null or empty texts get the minimum score, as do
    texts with no cues. Rows are scored independently, and empty input gives empty output. No shuffle is needed
    unless the model's n-grams are too large for a single task; see `with_deobfuscated_text`.
    """
    (plain_col,) = unique_column_names(docs, "plain")
    deobfuscated = with_deobfuscated_text(docs, model.grams, plain_col, text_col)
    scored = with_struct_fields(
        deobfuscated, _most_toxic_passage(F.col(plain_col), model.weights)
    ).drop(plain_col)
    return scored.withColumn(
        "score",
        1 / (1 + F.exp(-model.bias - F.col("score") * _length_weight(F.col(text_col)))),
    )


def _length_weight(text: Column) -> Column:
    """Return a multiplier that upweights cues in texts shorter than a passage, where chance matches are rarer."""
    length_ratio = F.coalesce(F.length(text), F.lit(0)) / _PASSAGE_CHARS
    return F.least(F.greatest(length_ratio, F.lit(0.1)), F.lit(1.0)) ** -0.25


def _find_cues(examples: DataFrame, n_toxic: int) -> list[str]:
    """Select the top cues by log-likelihood ratio. Words count once per text so that no single document dominates."""
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}++"), 0))
    doc_words = examples.select("label", F.explode(words).alias("word"))
    vocabulary = stage(
        doc_words.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.count("*").alias("all")
        )
    )
    toxic_rate = vocabulary.agg(F.try_divide(F.sum("toxic"), F.sum("all"))).first()[0]
    if not toxic_rate or toxic_rate == 1:
        return []

    whole_word = F.concat("word", F.lit(" "))
    candidates = F.array_distinct(
        F.array(whole_word, *(F.substring(whole_word, 1, n) for n in _PREFIX_LENGTHS))
    )
    by_cue = vocabulary.withColumn("cue", F.explode(candidates)).groupBy("cue")
    cue_counts = by_cue.agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
    toxic_count = F.col("toxic")
    clean_count = F.col("all") - F.col("toxic")

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (F.col("all") * expected_rate))
        ).otherwise(0.0)

    llr = llr_term(toxic_count, toxic_rate) + llr_term(clean_count, 1 - toxic_rate)
    has_min_lift = toxic_count / toxic_rate >= _MIN_LIFT * clean_count / (
        1 - toxic_rate
    )
    selected = cue_counts.filter(
        has_min_lift & (llr >= _MIN_EVIDENCE) & (toxic_count >= _MIN_SUPPORT * n_toxic)
    )
    return [
        row.cue
        for row in selected.orderBy(llr.desc(), "cue").limit(_MAX_CUES).collect()
    ]


def _most_toxic_passage(
    deobfuscated_text: Column, weights: Mapping[str, float]
) -> Column:
    """Find the passage with the highest total cue weight, and return its ``cues`` and that total as ``score``."""

    def find_top_passage(text: str, automaton: ahocorasick.Automaton) -> dict:
        matches = [
            (end, cue)
            for end, pattern in (automaton.iter(text) if weights else ())
            if end < len(pattern) or not text[end - len(pattern)].isalpha()
            for cue in (
                [pattern]
                if text[end + 1 : end + 2].isalpha()
                else [pattern, pattern + " "]
            )
            if cue in weights
        ]
        if not matches:
            return {"score": 0.0, "cues": []}
        offsets, cues = zip(*matches)
        prefix_sums = np.cumsum([0.0, *(weights[cue] for cue in cues)])
        stops = np.searchsorted(offsets, np.add(offsets, _PASSAGE_CHARS))
        start = np.argmax(np.round(prefix_sums[stops] - prefix_sums[:-1], 9))
        return {
            "score": prefix_sums[stops[start]] - prefix_sums[start],
            "cues": cues[start : stops[start]],
        }

    @F.arrow_udf("score double, cues array<string>")
    def top_passage_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for cue in weights:
            automaton.add_word(cue.rstrip(), cue.rstrip())
        automaton.make_automaton()
        result_type = pa.struct({"score": pa.float64(), "cues": pa.list_(pa.string())})
        for texts in batches:
            yield pa.array(
                [find_top_passage(text.as_py(), automaton) for text in texts],
                result_type,
            )

    return top_passage_udf(deobfuscated_text)
