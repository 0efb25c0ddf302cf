import zlib

import numpy as np
import pytest

from gaugehouse.llm.language import (
    LanguageNetwork,
    compute_gradients,
    identify_languages,
    train_language_network,
)
from gaugehouse.llm.queries import read_corpus_table, language_predictions
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    rows_of,
    split_words,
    with_conflicting_columns,
)

LATIN_TO_GREEK = str.maketrans("abdefghiklmnoprstuvw", "αβδεφγηικλμνοπρστυψω")


def test_identifies_language_of_held_out_documents(spark, fleet):
    rows = rows_of(
        language_predictions(spark, fleet).join(
            read_corpus_table(spark, fleet, "documents"), "doc_id", "full"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    correct = [
        row["lang_pred"] == row["lang"]
        for row in rows
        if row["held_out"] and len(split_words(row["text"])) >= 10
    ]
    assert sum(correct) >= 0.99 * len(correct) > 100


def test_edge_case_rows_are_classified_on_full_text(spark):
    examples = [{"lang": "latin", "text": generate_text(seed)} for seed in range(300)]
    examples += [
        {"lang": "greek", "text": generate_text(seed).translate(LATIN_TO_GREEK)}
        for seed in range(10)
    ]
    examples += [
        {"lang": None, "text": "unlabelled"},
        {"lang": "digits", "text": "123"},
        {"lang": "no text"},
    ]
    network = train_language_network(
        with_conflicting_columns(make_documents_df(spark, examples)),
        max_examples=100,
        steps=100,
    )
    assert network.languages == ["greek", "latin"]

    mostly_greek = generate_text(1, 30_000) + generate_text(2, 100_000).translate(
        LATIN_TO_GREEK
    )
    duplicate_row = {"doc_id": None, "text": generate_text(3).upper()}
    docs = make_documents_df(
        spark,
        [None, "", "12 + 3 = 15!", "φιλαν", mostly_greek, duplicate_row, duplicate_row],
    )
    rows = rows_of(identify_languages(with_conflicting_columns(docs), network))
    assert [row["lang_pred"] for row in rows] == [
        "und",
        "und",
        "und",
        "greek",
        "greek",
        "latin",
        "latin",
    ]
    assert [row["score"] for row in rows[:3]] == [0, 0, 0] and 0.7 < rows[4][
        "score"
    ] < 0.95
    assert identify_languages(make_documents_df(spark, []), network).isEmpty()


@pytest.mark.parametrize(
    "examples, expected", [([], "und"), (["only one language"], "en")]
)
def test_handles_empty_or_single_language_training_set(spark, examples, expected):
    network = train_language_network(make_documents_df(spark, examples))
    assert (
        identify_languages(make_documents_df(spark, ["some text"]), network)
        .first()
        .lang_pred
        == expected
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [rng.normal(0, 0.3, shape) for shape in ((256, 8), (6, 32), 6, (6, 3), 3)]
    network = LanguageNetwork(["a", "b", "c"], *weights)
    windows = rng.integers(256, size=(5, 128), dtype=np.uint8)
    labels = rng.integers(3, size=5)

    def compute_loss() -> float:
        return -np.log(
            network.classify(network.convolve(windows)[1])[1][np.arange(5), labels]
        ).mean()

    for weight, gradient in zip(weights, compute_gradients(network, windows, labels)):
        loss_before = compute_loss()
        delta = rng.normal(0, 1e-7, weight.shape)
        weight += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
