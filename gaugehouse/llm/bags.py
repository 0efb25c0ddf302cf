"""BagMinHash signatures (Ertl, 2018) and exact weighted Jaccard similarity for multisets of word shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gaugehouse.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_counts,
    hash_windows,
    hash_words,
    mix64,
    to_utf8_buffer,
)

_POINTS_PER_DRAW = 1 << 13
_CELLS_PER_PRODUCT = 1 << 21


class ShingleBag(NamedTuple):
    """The distinct shingle hashes of a text and their occurrence counts."""

    shingles: np.ndarray
    weights: np.ndarray

    def occurrences(self) -> np.ndarray:
        """Hash each shingle occurrence separately, so that multiset intersection reduces to set intersection."""
        shingle_idx, occurrence_idx = expand_counts(self.weights)
        return (
            mix64(self.shingles)[shingle_idx] + occurrence_idx.astype(np.uint64)
        ).view(np.int64)


def build_shingle_bags(texts: pa.Array, width: int) -> list[ShingleBag]:
    """Build a bag of ``width``-word shingles per text. A shorter or empty text is treated as a single shingle."""
    word_hashes, offsets = hash_words(*to_utf8_buffer(texts))
    window_hashes = hash_windows(word_hashes, width)
    shingles_per_text = (
        (
            window_hashes[start : stop - width + 1]
            if stop - start >= width
            else hash_windows(word_hashes[start:stop], stop - start)
        )
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    )
    return [
        ShingleBag(*np.unique(shingles, return_counts=True))
        for shingles in shingles_per_text
    ]


def weighted_minhash(bags: list[ShingleBag], n_hashes: int) -> np.ndarray:
    """Compute a signature of ``n_hashes`` slots per bag.

    Two signatures match in each slot with probability equal to the weighted Jaccard similarity of their bags.

    Each shingle has one Poisson process per unit of weight. Each point is assigned to a random slot, and each slot
    keeps its earliest point. The weight units are the leaves of a binary tree, and only the merged processes of the
    subtrees 1, 2, 3-4, 5-8, ... are simulated. Random bits map each point to a leaf, and the point is accepted if that
    leaf is within the shingle's weight. The cost is therefore logarithmic in the weight, and bags generate the same
    points for their shared weight. A process stops once its time exceeds that of every slot in its bag's signature,
    which for a long text happens at its first point.
    """
    shingles, weights = (np.concatenate(column) for column in zip(*bags))
    shingle_idx, subtree = expand_counts(np.frexp(weights - 1)[1] + 1)
    bag_idx = np.repeat(np.arange(len(bags)), [len(bag.weights) for bag in bags])[
        shingle_idx
    ]
    leaf_offset = (1 << subtree) >> 1
    rate = np.maximum(leaf_offset, 1).astype(np.uint64)
    remaining_weight = (weights[shingle_idx] - leaf_offset).astype(np.uint64)
    rng_state = mix64(mix64(shingles[shingle_idx]) + subtree.astype(np.uint64))
    last_time = np.zeros(len(shingle_idx))

    # Pack each point as the float32 bits of its time, which preserve sort order, followed by a random 32-bit id.
    sentinel = np.iinfo(np.uint64).max
    min_points = np.full((len(bags), n_hashes), sentinel)
    while len(bag_idx):
        rng_states = (
            rng_state
            + GOLDEN_RATIO_64
            * np.arange(
                1, min(_POINTS_PER_DRAW // len(bag_idx), n_hashes) + 2, dtype=np.uint64
            )[:, None]
        )
        random_bits = mix64(rng_states)
        mark_bits = mix64(random_bits)
        times = -np.log(((random_bits >> 24) + 0.5) / (1 << 40)) / rate
        times[0] += last_time
        if len(times) > 1:
            np.cumsum(times, axis=0, out=times)
        time_bits = times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
        points = np.where(
            ((mark_bits >> 32) * rate) >> 32 < remaining_weight,
            time_bits | (mark_bits & 0xFFFFFFFF),
            sentinel,
        )
        slots = bag_idx * n_hashes + (
            ((random_bits & 0xFFFFFF) * np.uint64(n_hashes)) >> 24
        ).view(np.int64)
        np.minimum.at(min_points.reshape(-1), slots.ravel(), points.ravel())
        active = np.flatnonzero(time_bits[-1] <= min_points.max(axis=1)[bag_idx])
        bag_idx = bag_idx[active]
        rate = rate[active]
        remaining_weight = remaining_weight[active]
        rng_state = rng_states[-1][active]
        last_time = times[-1][active]
    return min_points.astype(np.uint32).view(np.int32)


def similarity(one: ShingleBag, other: ShingleBag) -> float:
    """Compute weighted Jaccard similarity: the sum of minimum weights divided by the sum of maximum weights."""
    _, left_idx, right_idx = np.intersect1d(
        one.shingles, other.shingles, assume_unique=True, return_indices=True
    )
    intersection = np.minimum(one.weights[left_idx], other.weights[right_idx]).sum()
    return intersection / (one.weights.sum() + other.weights.sum() - intersection)


def similarity_matrix(bags: list[ShingleBag]) -> np.ndarray:
    """Compute pairwise `similarity` for a few hundred bags, using matrix products over shared shingle occurrences."""
    occurrence_sets = [bag.occurrences() for bag in bags]
    sizes = np.array([len(hashes) for hashes in occurrence_sets])
    _, inverse, doc_freq = np.unique(
        np.concatenate(occurrence_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[inverse] > 1
    rows = expand_counts(sizes)[0][is_shared]
    columns = (np.cumsum(doc_freq > 1) - 1)[inverse[is_shared]]
    n_columns = np.count_nonzero(doc_freq > 1)
    block_width = _CELLS_PER_PRODUCT // len(bags) + 1
    intersection = np.zeros((len(bags), len(bags)))
    for start in range(0, n_columns, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        incidence = np.zeros(
            (len(bags), min(block_width, n_columns - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersection += incidence @ incidence.T
    np.fill_diagonal(intersection, sizes)
    return intersection / (sizes[:, None] + sizes - intersection)
