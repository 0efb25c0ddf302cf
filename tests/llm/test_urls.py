"""All URLs in this module are synthetic test data."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugehouse.llm.queries import URL_RULES, read_corpus_table, url_verdicts
from gaugehouse.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    entropy,
    filter_urls,
    train_url_model,
)
from tests.llm.corpus import rows_of, with_conflicting_columns, generate_words

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org",
    "http://org/",
    "HTTP://WWW.Éxample.ORG/es/x",
    "http://notexample.org/es/x",
    "http://a.example.org/en/12?x#y",
    "http://example.org/ES/",
    "http://example.org:80/es/",
    "http://example.org?/es/",
    "http://a.com#/de/",
    "x://b.com/de/?u=http://example.org/es/",
    "http://a.com/fr/\nsecond line",
    "http://a.net/" + "long/" * 100_000,
]


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def reference_rule_match(url: str | None) -> dict:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    if not matching_rules:
        return {"host": host, "path": path, "rule": None}
    longest = max(matching_rules, key=lambda rule: len(rule.host + rule.path))
    return {
        "host": host,
        "path": path,
        "rule": longest.host + longest.path,
        "verdict": longest.verdict,
    }


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(0), []
    for page_id in range(1200):
        domain, *segments = generate_words(page_id, 3)
        spam_urls = (
            f"http://{rng.randbytes(9).hex()}.net/{segments[0]}",
            f"https://{domain}.com/{segments[0]}?"
            + "&".join(f"p{key}={rng.randrange(99)}" for key in range(6)),
            f"https://{domain}.click/{'/'.join(segments)}",
        )
        benign_url = f"https://{domain}.{rng.choice(['com', 'net', 'world'])}/{'/'.join(segments)}"
        rows.append(
            (
                page_id,
                spam_urls[page_id % 3] if page_id % 2 else benign_url,
                bool(page_id % 2),
            )
        )
    rows += [(-1, None, True), (-2, "x", None)]
    return spark.createDataFrame(rows, "page_id long, url string, blocked boolean")


@pytest.fixture(scope="module")
def model(labelled):
    return train_url_model(
        with_conflicting_columns(labelled.filter("page_id < 800")),
        max_examples=600,
        n_trees=4,
    )


def test_every_page_gets_rule_or_model_verdict(spark, fleet):
    rows = rows_of(
        url_verdicts(spark, fleet).join(
            read_corpus_table(spark, fleet, "pages"), "page_id", "full"
        ),
        "page_id",
    )
    assert all(reference_rule_match(row["url"]).items() <= row.items() for row in rows)
    assert {row["verdict"] for row in rows if row["rule"] is None} == {ALLOW, BLOCK}


def test_classifies_held_out_urls_by_structure_and_tld(labelled, model):
    rows = rows_of(filter_urls(labelled.filter("page_id >= 800"), model), "page_id")
    assert (
        sum(row["blocked"] == (row["verdict"] == BLOCK) for row in rows) >= 0.98 * 400
    )


def test_edge_case_urls_get_a_verdict(spark, model):
    pages = make_pages_df(spark, EDGE_CASE_URLS)
    rows = rows_of(
        filter_urls(with_conflicting_columns(pages.union(pages)), model, URL_RULES),
        "page_id",
    )
    assert len(rows) == 2 * len(EDGE_CASE_URLS) and rows[::2] == rows[1::2]
    for row in rows:
        assert reference_rule_match(row["url"]).items() <= row.items()
        assert (
            row["verdict"] in (ALLOW, BLOCK)
            and 0 <= row["block_score"] <= 1
            and row["features"] == "mine"
        )
    assert filter_urls(make_pages_df(spark, []), model).isEmpty()


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        Rule(ALLOW, "org", "/ab"),
        Rule(BLOCK, "org", "/ab"),
        Rule(ALLOW, "x.org", "/"),
    ]
    rows = rows_of(
        apply_rules(make_pages_df(spark, ["s://x.org/ab", "s://y.org/ab"]), rules),
        "page_id",
    )
    assert [(row["rule"], row["verdict"]) for row in rows] == [
        ("x.org/", ALLOW),
        ("org/ab", BLOCK),
    ]


@pytest.mark.parametrize("condition, verdict", [("false", ALLOW), ("blocked", BLOCK)])
def test_verdict_is_constant_when_trained_without_both_classes(
    spark, labelled, condition, verdict
):
    model = train_url_model(labelled.filter(condition))
    assert (
        filter_urls(make_pages_df(spark, ["s://a.b/"]), model).first().verdict
        == verdict
    )


def test_entropy_matches_character_level_shannon_entropy(spark):
    for row in (
        make_pages_df(spark, ["", "aaaa", "ab😀😀.*\n"])
        .withColumn("bits", entropy(F.col("url")))
        .collect()
    ):
        probabilities = [count / len(row.url) for count in Counter(row.url).values()]
        assert row.bits == pytest.approx(-sum(p * math.log2(p) for p in probabilities))
