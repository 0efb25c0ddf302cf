"""Vectorised executor-side helpers for word hashing and memory-efficient batch processing."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_CHUNK_BYTES = 1 << 19
_ROW_BYTES = 128


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within that group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def apply_in_chunks(func: Callable[..., pa.Array], *texts: pa.Array) -> pa.Array:
    """Apply ``func`` to chunks of whole rows sized for the CPU cache, regardless of the batch size."""
    row_sizes = (
        sum(
            pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
            for column in texts
        )
        + _ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes) // _CHUNK_BYTES, prepend=-1)
    ).tolist() or [0]
    chunks = map(slice, starts, [*starts[1:], len(row_sizes)])
    return pa.concat_arrays(
        [func(*(column[chunk] for column in texts)) for chunk in chunks]
    )


def to_list_array(rows: list[np.ndarray], dtype: type) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(rows or [[]], dtype=dtype, casting="unsafe")
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a UTF-8 buffer of whitespace-terminated texts and their start offsets. Nulls are treated as empty."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])[:-1]
    return np.frombuffer(b"\n".join([*encoded, b" " * 8]), np.uint8), offsets


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_words(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word in the output of `to_utf8_buffer`, and the offsets delimiting each text's words."""
    boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    n_blocks = (lengths + 7) >> 3
    word_idx, block_idx = expand_counts(n_blocks)
    remaining = lengths[word_idx] - 8 * block_idx
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    blocks = (
        uint64_view[starts[word_idx] + 8 * block_idx]
        & _BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes = np.add.reduceat(
        mix64(blocks + remaining.astype(np.uint64) * GOLDEN_RATIO_64),
        np.cumsum(n_blocks) - n_blocks,
    )
    return hashes, np.append(np.searchsorted(starts, text_offsets), len(starts))


def hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive word hashes."""
    window_hashes = np.zeros(max(len(word_hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += word_hashes[offset : offset + len(window_hashes)]
    return window_hashes
