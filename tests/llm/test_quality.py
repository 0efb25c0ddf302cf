from collections import Counter

import pytest

from gaugehouse.llm.quality import clean_documents, filter_clean_documents
from gaugehouse.llm.queries import read_corpus_table, quality_verdicts
from tests.llm.corpus import (
    make_documents_df,
    get_executed_plan,
    generate_text,
    rows_of,
    split_words,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "a " * 8,
    "a " * 9,
    "no\u00a0break \u2003 wide\x1c 😀😀 é\x00 #*$%&|<>",
    "same\nsame\n\n\n \n \nsame \nsame\r\nsame",
    f"{generate_text(1, 8)} x {generate_text(1, 8)}\n{generate_text(2, 30)}",
    "abcdefgh abcdefghi abcdefgh\x00 " * 4 + "q" * 100_000,
    "\n".join(generate_text(line % 900, 120) for line in range(1000)),
]


def reference_quality_metrics(text: str | None) -> dict:
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_edge_case_metrics_match_reference(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    rows = rows_of(clean_documents(with_conflicting_columns(docs.union(docs))))
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and rows[::2] == rows[1::2]
    for row in rows:
        assert reference_quality_metrics(row["text"]).items() <= row.items()
        assert not (row["kept"] and row["base_failed"]) and row["_fields"] == "mine"


def test_drops_low_quality_and_keeps_high_quality_documents(spark, fleet):
    docs, labels = (
        read_corpus_table(spark, fleet, name) for name in ("documents", "labels")
    )
    rows = rows_of(
        quality_verdicts(spark, fleet)
        .join(docs, "doc_id")
        .join(labels, "doc_id", "left")
    )
    assert len(rows) == docs.count() and all(
        reference_quality_metrics(row["text"]).items() <= row.items() for row in rows
    )
    assert all(
        row["kept"] for row in rows if row["quality"] == 1 and not row["base_failed"]
    )
    low_quality_kept = [row["kept"] for row in rows if row["quality"] == 0]
    assert sum(low_quality_kept) <= 0.03 * len(low_quality_kept)


def test_line_rules_remove_only_matching_lines(spark):
    bad_lines = [
        "words with no end",
        "buy$$$ now### cheap%%% pills.",
        "WOW!! LOOK!! HERE!!",
        "Home. | News | Sport | Contact",
        "» Read more...",
        "This site uses cookies.",
        "© 2020 Works. All Rights Reserved.",
    ]
    good_lines = [
        "",
        'She said "go."',
        "If a > b, stop.",
        "これは文です。",
        "The list:",
        generate_text(3, 90) + " See our privacy policy.",
    ]
    (row,) = rows_of(
        clean_documents(
            make_documents_df(
                spark, ["\n".join([*good_lines[:3], *bad_lines, *good_lines[3:]])]
            )
        )
    )
    assert row["clean_text"] == "\n".join(good_lines) and row["kept"]


@pytest.mark.parametrize("lost, kept", [(90, True), (91, False)])
def test_removed_fraction_threshold_is_inclusive(spark, lost, kept):
    sentence = generate_text(4, 60)[: 299 - lost] + "."
    (row,) = rows_of(
        clean_documents(make_documents_df(spark, [f"{sentence}\n{'x' * (lost - 1)}"]))
    )
    assert (row["base_failed"], row["lost_share"], row["kept"]) == (
        False,
        lost / 300,
        kept,
    )


def test_filter_cleans_text_preserves_columns_and_evaluates_udf_once(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [f"{generate_text(5)}\nback to top", None, "too short."]
        ).repartition(2)
    )
    cleaned_df = filter_clean_documents(docs)
    assert (
        cleaned_df.columns == docs.columns
        and get_executed_plan(cleaned_df).count("ArrowEvalPython") == 1
    )
    assert [(row["text"], row["kept"]) for row in rows_of(cleaned_df)] == [
        (generate_text(5), "mine")
    ]
    assert clean_documents(make_documents_df(spark, [])).isEmpty()
