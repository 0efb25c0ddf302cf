import hashlib
import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugehouse.llm.bpe import Vocabulary, decode_tokens, encode_texts
from gaugehouse.llm.queries import read_corpus_table, token_round_trip
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    rows_of,
    with_conflicting_columns,
)

# Fragments whose tokenization depends on the surrounding text.
FRAGMENTS = (
    "a",
    "the",
    " ",
    "\n",
    "'",
    "s",
    "'ll",
    "!",
    "0",
    "é",
    "語",
    "😀",
    "\u00a0",
    "<|endoftext|>",
    "<|",
    "=",
)
REPEATED_FRAGMENTS_STRATEGY = st.tuples(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1), st.integers(1, 150)
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


def test_corpus_encoding_matches_reference_tokenizer_and_round_trips(
    spark, fleet, library
):
    docs = rows_of(read_corpus_table(spark, fleet, "documents"))
    encodings = library.encode_batch(
        [doc["text"] for doc in docs], add_special_tokens=False
    )
    for row, doc, encoding in zip(
        rows_of(token_round_trip(spark, fleet)), docs, encodings, strict=True
    ):
        assert row["n_tokens"] == len(encoding)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(
                struct.pack(f"<{len(encoding)}I", *encoding.ids)
            ).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()


@settings(max_examples=300)
@given(st.lists(REPEATED_FRAGMENTS_STRATEGY, min_size=1), st.integers(23, 700))
def test_chunked_encoding_matches_full_text_encoding(
    vocabulary, library, runs, chunk_size
):
    text = "".join("".join(fragments) * repeats for fragments, repeats in runs)
    encoded_chunks = [
        vocabulary.encode(text[start : start + chunk_size])
        for start in range(0, len(text), chunk_size)
    ]
    assert (
        vocabulary.concatenate(encoded_chunks).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_encodes_edge_case_and_long_texts_without_truncation(
    spark, vocabulary, library
):
    duplicate = {"doc_id": None, "text": generate_text(1, 3000)}
    texts = [
        None,
        "",
        " ",
        "x" * 1001,
        "a" * 300_001,
        "é😀語\n" * 2000,
        "<|endoftext|>" * 200,
        duplicate,
        duplicate,
    ]
    encoded = encode_texts(
        with_conflicting_columns(make_documents_df(spark, texts)),
        vocabulary,
        leaf_chars=1001,
    )
    rows = rows_of(
        encoded.withColumn("decoded", decode_tokens(F.col("token_ids"), vocabulary))
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row["token_ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "") and row["_tree"] == "mine"
    assert encode_texts(make_documents_df(spark, []), vocabulary).isEmpty()


def test_decoding_partial_utf8_matches_reference_tokenizer(spark, vocabulary, library):
    truncated_ids = library.encode("語😀").ids[1:-1]
    ids_df = spark.createDataFrame(
        [(0, truncated_ids), (1, None), (2, [None, 64])], "doc_id int, ids array<int>"
    )
    decoded = rows_of(
        ids_df.withColumn("text", decode_tokens(F.col("ids"), vocabulary))
    )
    assert [row["text"] for row in decoded] == [library.decode(truncated_ids), "", "a"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
