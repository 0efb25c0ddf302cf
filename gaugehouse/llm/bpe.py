"""Byte-level BPE encoding and decoding, with long texts encoded in parallel by tree concatenation."""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugehouse.llm.arrays import apply_in_chunks, to_list_array
from gaugehouse.llm.frames import with_lookup_struct, digest, unique_column_names

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Tokens re-encoded on each side of a boundary. Half must match, which spans more than any contraction or special token.
_INITIAL_WINDOW_SIZE = 64
# tiktoken's regex engine can overflow its stack on longer texts.
_MAX_FAST_PATH_LENGTH = 200_000


class Vocabulary:
    """A byte-level BPE tokenizer that loads the tokenizers library's JSON format and reproduces its output.

    The file is read once on the driver and serialised with the tasks. Merges are applied by tiktoken, which is five
    times as fast. The two libraries match if ids follow merge order and every token encodes to itself, so a
    vocabulary without these properties is rejected.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        if not _is_plain_byte_level(config, Tokenizer.from_str(self.definition)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        char_to_byte = _byte_alphabet()
        regular_tokens = (
            item
            for item in config["model"]["vocab"].items()
            if item[0] not in self.special
        )
        self.ranks = {
            token.translate(char_to_byte).encode("latin-1"): rank
            for token, rank in regular_tokens
        }

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )

    @cached_property
    def _sturdy(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if len(text) > _MAX_FAST_PATH_LENGTH:
            return np.array(
                self._sturdy.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._fast.encode_to_numpy(text, allowed_special="all")

    def decode(self, ids: np.ndarray) -> str:
        return self._fast.decode(ids.tolist(), errors="replace")

    def concatenate(self, leaves: list[np.ndarray]) -> np.ndarray:
        """Recursively merge the encodings of consecutive chunks into the encoding of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two encodings by re-encoding a growing window around the boundary until both ends are unchanged.

        A token sequence is a text's encoding if and only if each adjacent pair is the encoding of its own bytes, so
        tokens beyond the unchanged margins cannot change.
        """
        window_size = max(
            [_INITIAL_WINDOW_SIZE, *(4 * len(token.encode()) for token in self.special)]
        )
        while True:
            start = max(len(left) - window_size, 0)
            stop = min(window_size, len(right))
            margin = window_size // 2
            while start > 0 and self._starts_inside_character(left[start]):
                start -= 1
            while stop < len(right) and self._starts_inside_character(right[stop]):
                stop += 1
            window = self.encode(
                self.decode(np.concatenate([left[start:], right[:stop]]))
            )
            left_matches = start == 0 or np.array_equal(
                window[:margin], left[start : start + margin]
            )
            right_matches = stop == len(right) or np.array_equal(
                window[-margin:], right[stop - margin : stop]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], window, right[stop:]])
            window_size *= 4

    def _starts_inside_character(self, token: int) -> bool:
        return self._fast.decode_single_token_bytes(int(token))[0] & 0xC0 == 0x80


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = 32_768,
    text: str = "text",
) -> DataFrame:
    """Add a ``token_ids`` column encoding the full text. Special tokens are recognised but never added.

    Texts longer than ``leaf_chars`` are split into fixed-length chunks (leaves), since they may have no whitespace to
    split on. The leaves are encoded in parallel across the cluster and merged by `Vocabulary.concatenate`. Duplicate
    long texts are encoded once. Shorter texts are encoded as a single leaf, without a shuffle.

    Null or empty text has no tokens. Every row is returned, including duplicates. Empty input produces empty output.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        def encode_chunk(chunk: pa.Array) -> pa.Array:
            return to_list_array(
                [vocabulary.encode(value or "") for value in chunk.to_pylist()],
                np.int32,
            )

        return apply_in_chunks(encode_chunk, texts)

    @F.arrow_udf("array<int>")
    def concatenate(trees: pa.Array) -> pa.Array:
        return to_list_array(
            [
                vocabulary.concatenate(list(iter_token_ids(tree.values)))
                for tree in trees
            ],
            np.int32,
        )

    is_long = F.coalesce(F.length(text) > leaf_chars, F.lit(False))
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{leaf_chars}}}+"), 0)
    leaves = docs.filter(is_long).select(
        digest(F.col(text)).alias("digest"), F.posexplode(chunks).alias("place", "leaf")
    )
    encoded = leaves.distinct().select(
        "digest", F.struct("place", encode("leaf").alias("ids")).alias("leaf")
    )
    trees = encoded.groupBy("digest").agg(
        F.sort_array(F.collect_list("leaf"))["ids"].alias("leaves")
    )
    (tree_col,) = unique_column_names(docs, "tree")
    long_docs = with_lookup_struct(
        docs.filter(is_long), [digest(F.col(text))], trees, tree_col
    )
    encoded_long_docs = long_docs.withColumn(
        "token_ids", concatenate(F.col(tree_col)["leaves"])
    ).drop(tree_col)
    return (
        docs.filter(~is_long)
        .withColumn("token_ids", encode(text))
        .union(encoded_long_docs)
    )


def decode_tokens(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode ids to text, including special tokens. Invalid UTF-8 becomes U+FFFD, and null becomes an empty string."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            (vocabulary.decode(ids).encode() for ids in iter_token_ids(id_lists)),
            pa.string(),
        )

    return decode(token_ids)


def iter_token_ids(id_lists: pa.Array) -> Iterator[np.ndarray]:
    """Yield each id list in an Arrow column as a NumPy array. Null lists become empty and null ids are skipped."""
    for ids in id_lists:
        yield (
            ids.values.drop_null().to_numpy() if ids.is_valid else np.empty(0, np.int32)
        )


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points above U+00FF to the bytes they represent. Visible bytes represent themselves."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(remapped_bytes)}


def _is_plain_byte_level(config: dict, tokenizer: Tokenizer) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or model["dropout"]
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        return False
    if any(
        token["single_word"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    ):
        return False
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ranks = [model["vocab"][token] for token in merged_tokens]
    tokenize = tokenizer.model.tokenize
    in_order = ranks == sorted(set(ranks)) and len(model["vocab"]) <= 256 + len(
        ranks
    ) + len(config["added_tokens"])
    return in_order and all(len(tokenize(token)) == 1 for token in merged_tokens)
