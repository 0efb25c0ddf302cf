"""The insults and their obfuscated variants are synthetic test data."""

import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import pytest

from gaugehouse.llm.deobfuscation import (
    Decoder,
    count_character_ngrams,
    with_deobfuscated_text,
)
from gaugehouse.llm.queries import read_corpus_table, toxicity_scores
from gaugehouse.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    rows_of,
    with_conflicting_columns,
    generate_words,
)

INSULTS = ("idiot", "stupid", "loser", "fool")
LABELS_SCHEMA = "doc_id long, toxic int"


def make_labeled_examples() -> tuple[list[str], list[tuple]]:
    rng, texts = random.Random(0), []
    for doc_id in range(300):
        words = generate_words(doc_id, 60) + rng.sample(INSULTS, 2) * (doc_id % 4 == 0)
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labeled_examples()
    labels += [(None, 1), (1, None), (0, 1), (999, 1), (300, 0)]
    docs = with_conflicting_columns(make_documents_df(spark, [*texts, None, ""]))
    return train_toxicity_model(
        docs, with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark, fleet):
    scores = toxicity_scores(spark, fleet)
    rows = rows_of(
        scores.join(read_corpus_table(spark, fleet, "labels"), "doc_id", "left")
    )
    assert len(rows) == read_corpus_table(spark, fleet, "documents").count()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    confusion_matrix = Counter(
        (row["toxic"], row["predicted"]) for row in rows if row["held_out"]
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


@pytest.mark.parametrize(
    "written, meant",
    [
        ("1d10t", "idiot"),
        ("$TUP!D", "stupid"),
        ("10$3r", "loser"),
        ("st*pid", "stupid"),
        ("s t u p i d", "stupid"),
        ("i.d.i.0.t", "idiot"),
        ("lo-ser", "loser"),
        ("stuuuuupid", "stupid"),
        ("idiiot", "idiot"),
        ("stupidd", "stupid"),
        ("foooooool", "fool"),
        ("s t u p i d f o o l", "stupid fool"),
        ("Ba, den! 1984 fool.", "ba, den! 1984 fool."),
    ],
)
def test_decoder_restores_obfuscated_words(model, written, meant):
    assert Decoder(model.grams).restore(f"mo {written} ta") == f"mo {meant} ta"


@pytest.mark.parametrize("copies", [1, 50, 1000])
def test_elongated_insult_is_detected_regardless_of_duplicate_count(spark, copies):
    # The elongated insult is synthetic test data.
    (texts, labels), elongated = (
        make_labeled_examples(),
        f"{generate_text(2)} sstupid iddiot",
    )
    docs = make_documents_df(spark, texts + [elongated] * copies)
    model = train_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        row["score"] > 0.7 for row in rows_of(score_toxicity(docs, model))[len(texts) :]
    ] == [True] * copies
    assert Decoder(model.grams).restore(elongated) == f"{generate_text(2)} stupid idiot"


def test_texts_are_deduplicated_before_counting_ngrams(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["abc"] * 50 + ["abc d", None, None])
    ).repartition(5)
    ngram_counts = count_character_ngrams(
        docs.withColumnRenamed("text", "body"), text="body"
    )
    assert ngram_counts == {" abc": 2, "abc ": 2, "bc d": 1, "c d ": 1}


def test_edge_case_long_and_obfuscated_texts_are_scored_in_full(spark, model):
    clean = [None, "", "!!! 123 😀 İ", generate_text(1, 100_000), "f00" * 30_000]
    duplicate_row = {"doc_id": None, "text": f"{generate_text(2)} you 5tup1d l o s e r"}
    toxic = [f"{generate_text(1, 100_000)} stupid idiot", duplicate_row, duplicate_row]
    rows = rows_of(
        score_toxicity(
            with_conflicting_columns(make_documents_df(spark, clean + toxic)), model
        )
    )
    assert (
        len({row["score"] for row in rows[: len(clean)]}) == 1
        and rows[0]["score"] < 0.1
    )
    assert [row["score"] > 0.7 for row in rows[len(clean) :]] == [
        True
    ] * 3 and "stupid " in rows[-1]["cues"]
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_ngram_counts_cover_full_text_of_every_document(spark):
    texts = [None, "", "a", "Été, 12 été!", generate_text(1, 400_000)]
    normalised = [
        re.sub(r"[\W\d]+", " ", f" {(text or '').lower()} ") for text in texts
    ]
    expected = Counter(
        text[start : start + 4] for text in normalised for start in range(len(text) - 3)
    )
    assert count_character_ngrams(make_documents_df(spark, texts)) == expected


@pytest.mark.parametrize("max_grams", [3, 150])
def test_ngrams_beyond_in_memory_limit_keep_exact_counts(spark, max_grams):
    text = " ".join([*generate_words(1, 2000), "été", "ｚｚｚｚ", *INSULTS * 50])
    ngrams = [f" {text} "[start : start + 4] for start in range(len(text) - 1)]
    counts = count_character_ngrams(make_documents_df(spark, [text]), max_grams)
    assert counts.common | dict(counts.rare.collect()) == Counter(
        ngram[:size] for ngram in ngrams for size in range(5)
    )
    assert (
        counts.common[""] == len(text) - 1
        and sum(len(ngram) > 1 for ngram in counts.common) <= max_grams
    )

    # The obfuscated texts are synthetic test data.
    leet = generate_text(3, 300).translate(str.maketrans("aeiost", "*31057"))
    obfuscated_texts = [
        "5tup1d l o s e r",
        None,
        "",
        "mo",
        "3t3 ｚｚｚｚｚ İ 😀 1984",
        "f00" * 3000,
        leet,
        leet,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, obfuscated_texts))
    restored_df = with_deobfuscated_text(docs, counts, "plain")
    reference_decoder = Decoder(Counter(ngrams))
    actual = [row["plain"] for row in rows_of(restored_df)]
    assert (
        actual == [reference_decoder.restore(raw) for raw in obfuscated_texts]
        and actual[0] == "stupid loser"
    )
    assert restored_df.columns == [*docs.columns, "plain"]


def test_rare_insult_is_restored_with_large_ngram_vocabulary(spark, model):
    # The ideographs are random test data. Each of their n-grams is more frequent than those of the insults.
    noise = (
        "".join(
            random.Random(0).choices(
                [chr(0x4E00 + offset) for offset in range(3000)], k=220_000
            )
        )
        * 2
    )
    ngram_counts = count_character_ngrams(
        make_documents_df(spark, [noise, "stupid idiot duped moped"])
    )
    rows = rows_of(
        score_toxicity(
            make_documents_df(spark, ["stup*d 1d10t", "stupid idiot"]),
            replace(model, grams=ngram_counts),
        )
    )
    assert rows[0]["cues"] == rows[1]["cues"] and rows[0]["score"] > 0.7


@pytest.mark.parametrize(
    "texts, labels, score", [([], [], 0.5), (["one", "two"], [(0, 0), (1, 0)], 0.25)]
)
def test_score_falls_back_to_prior_without_both_classes(spark, texts, labels, score):
    model = train_toxicity_model(
        make_documents_df(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert score_toxicity(
        make_documents_df(spark, ["1d10t"]), model
    ).first().score == pytest.approx(score)
