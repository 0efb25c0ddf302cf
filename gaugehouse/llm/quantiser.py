"""Product quantisation of unit vectors, with coarse inverted lists and subspace codes for the residuals.

The lists form an inverted multi-index (Babenko and Lempitsky, 2012): each is a pair of centroids, one per half of the
vector. A million lists need only two thousand centroids, so list assignment stays cheap at any corpus size.
"""

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_SIZE = 8

_CODEWORDS = 256
_POINTS_PER_CENTROID = 32
_K_MEANS_STEPS = 8
_CALIBRATION_PAIRS = 2000
_POINTS_PER_BLOCK = 256


@dataclass(frozen=True)
class Quantiser:
    """A product quantiser whose ``coarse`` and ``fine`` codebooks hold centroids by subspace.

    A query probes every list whose centroid is within ``margin`` of the smallest squared distance to the query. It
    therefore probes one list near the centre of a cell, and all adjacent lists near a cell boundary.
    """

    coarse: np.ndarray
    fine: np.ndarray
    margin: float

    @property
    def width(self) -> int:
        return len(self.fine) * SUBSPACE_SIZE

    def probed_lists(self, points: np.ndarray) -> list[np.ndarray]:
        """Return the inverted lists to probe for each point, nearest first. The first is its assigned list."""
        first_margins, second_margins = _distance_margins(points, self.coarse)
        point, first = np.nonzero(first_margins <= self.margin)
        margins = first_margins[point, first, None] + second_margins[point]
        pair, second = np.nonzero(margins <= self.margin)
        list_ids = (first[pair] * self.coarse.shape[1] + second)[
            np.lexsort((margins[pair, second], point[pair]))
        ]
        return np.split(list_ids, np.cumsum(np.bincount(point[pair]))[:-1])

    def residuals(self, points: np.ndarray, list_ids: np.ndarray | int) -> np.ndarray:
        first, second = np.divmod(list_ids, self.coarse.shape[1])
        return points - np.concatenate(
            [self.coarse[0][first], self.coarse[1][second]], axis=-1
        )

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's code (one byte per subspace) and L2 reconstruction error."""
        distances = _squared_distances(residuals, self.fine)
        return distances.argmin(axis=2).T.astype(np.uint8), np.sqrt(
            distances.min(axis=2).clip(0).sum(axis=0)
        )

    def code_distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return squared distances (code, query) from exact queries to codes, using one table lookup per subspace."""
        tables = np.ascontiguousarray(
            _squared_distances(residuals, self.fine).transpose(0, 2, 1)
        )
        distances = np.zeros((len(codes), len(residuals)), np.float32)
        for table, subspace_codes in zip(tables, codes.T):
            distances += table[subspace_codes]
        return distances


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Normalise vectors to unit length in double precision, avoiding overflow on very large components."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``width`` dimensions. Neither increases pairwise distances."""
    return np.pad(
        vectors[:, :width], [(0, 0), (0, max(width - vectors.shape[1], 0))]
    ).astype(np.float32)


def max_training_samples(n_lists: float) -> int:
    """Return the sample size beyond which more vectors would not improve the centroids."""
    return _POINTS_PER_CENTROID * max(math.ceil(math.sqrt(n_lists)), _CODEWORDS)


def fit_quantiser(
    sample: np.ndarray, n_lists: float, threshold: float, recall: float, seed: int
) -> Quantiser:
    """Train the codebooks on unit vectors and calibrate the margin to reach ``recall`` at similarity ``threshold``."""
    rng = np.random.default_rng(seed)
    sample = _drop_near_duplicates(sample, threshold)
    width = SUBSPACE_SIZE * math.ceil(sample.shape[1] / SUBSPACE_SIZE)
    points = pad_or_truncate(sample, width)
    coarse = _k_means(
        points,
        2,
        min(math.ceil(math.sqrt(n_lists)), len(points) // _POINTS_PER_CENTROID + 1),
        rng,
    )
    coarse_quantiser = Quantiser(coarse, np.empty(0), 0.0)
    residuals = coarse_quantiser.residuals(
        points, _assign_inverted_lists(coarse_quantiser, points)
    )
    fine = _k_means(
        residuals, width // SUBSPACE_SIZE, min(_CODEWORDS, len(points)), rng
    )

    # Pair each anchor with a copy rotated by the threshold angle in a random direction. Either may retrieve the other.
    anchors = sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]
    orthogonal = rng.normal(size=anchors.shape)
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True) + 1e-12
    pairs = anchors, threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
    margins = np.stack(
        [_distance_margins(pad_or_truncate(side, width), coarse) for side in pairs]
    )
    required_margins = np.take_along_axis(
        margins, margins.argmin(axis=3, keepdims=True)[::-1], axis=3
    ).sum(axis=1)
    return Quantiser(
        coarse,
        fine,
        float(np.quantile(required_margins.min(axis=0), recall, method="higher")),
    )


def _drop_near_duplicates(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near duplicates of earlier vectors, so that centroids do not split a duplicate cluster across lists."""
    points = unit_vectors.astype(np.float32)
    is_first = []
    for start in range(0, len(points), _POINTS_PER_BLOCK):
        stop = start + _POINTS_PER_BLOCK
        is_first.append(
            ~np.tril(points[start:stop] @ points[:stop].T >= threshold, start - 1).any(
                axis=1
            )
        )
    return unit_vectors[np.concatenate(is_first)]


def _assign_inverted_lists(quantiser: Quantiser, points: np.ndarray) -> np.ndarray:
    first, second = _nearest_centroids(points, quantiser.coarse)
    return first * quantiser.coarse.shape[1] + second


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances with shape (subspace, point, centroid)."""
    subvectors = points.reshape(len(points), len(centroids), -1).transpose(1, 0, 2)
    distances = subvectors @ (-2 * centroids.transpose(0, 2, 1))
    distances += (subvectors**2).sum(axis=2)[:, :, None]
    distances += (centroids**2).sum(axis=2)[:, None, :]
    return distances


def _distance_margins(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return `_squared_distances` minus the squared distance to the nearest centroid."""
    distances = _squared_distances(points, centroids)
    return distances - distances.min(axis=2, keepdims=True)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = (
        points[start : start + _POINTS_PER_BLOCK]
        for start in range(0, len(points), _POINTS_PER_BLOCK)
    )
    return np.concatenate(
        [_squared_distances(block, centroids).argmin(axis=2) for block in blocks],
        axis=1,
    )


def _k_means(
    points: np.ndarray, n_subspaces: int, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm in each subspace. Centroids of empty clusters are left unchanged."""
    points = rng.permutation(points)
    subspaces = points.reshape(len(points), n_subspaces, -1).transpose(1, 0, 2)
    centroids = subspaces[:, :n_centroids].copy()
    for _ in range(_K_MEANS_STEPS):
        for codebook, subvectors, assignments in zip(
            centroids, subspaces, _nearest_centroids(points, centroids)
        ):
            counts = np.bincount(assignments, minlength=n_centroids)
            sums = np.stack(
                [
                    np.bincount(assignments, column, n_centroids)
                    for column in subvectors.T
                ],
                axis=1,
            )
            codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
