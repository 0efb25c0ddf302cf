import hashlib
from collections import Counter

import corpus_pipeline
from gaugehouse.sources.scratch import stage
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    rows_of,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_stage_output(spark):
    bodies = [generate_text(seed, 150) for seed in range(30)]
    rows = [
        {"text": f"{body}\nA footer.", "source": "ab"[i % 2]}
        for i, body in enumerate(bodies)
    ]
    rows += [
        {"text": f"{bodies[0]} Indeed.\nsign in", "source": None, "lang": None},
        *[{"doc_id": None, "text": bodies[1], "source": "c"}] * 2,
        *(None, "", "spam " * 50, "one | two | three | " * 20),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    results = {}
    columns = docs.columns
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(apply_stage(spark, docs, "unused"))
        results[name] = rows_of(docs)

    assert [row["doc_id"] for row in results["quality_rules"]] == [
        *range(31),
        None,
        None,
    ]
    assert [row["text"] for row in results["line_dedup"]] == [
        *bodies,
        f"{bodies[0]} Indeed.",
        bodies[1],
        bodies[1],
    ]
    assert [(row["text"], row["n_chars"]) for row in results["near_dedup"]] == [
        (body, len(body)) for body in bodies
    ]
    assert Counter(row["source"] for row in results["mix_sources"]) == {
        "a": 30,
        "b": 15,
    }
    for mixed, tokenised in zip(
        results["mix_sources"], results["bpe_encoding"], strict=True
    ):
        assert (
            tokenised["decoded_sha256"]
            == hashlib.sha256(mixed["text"].encode()).hexdigest()
        )
        assert tokenised["n_tokens"] == len(tokenised["token_ids"]) > 150


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
