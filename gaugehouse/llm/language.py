"""Language identification with a byte-level convolutional neural network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.arrays import apply_in_chunks
from gaugehouse.llm.frames import bounded_sample, uniform, with_struct_fields

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WIDTHS = (2, 3, 4)
_SPAN = max(_WIDTHS)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_WINDOW = 128
# Windows overlap just enough for every filter to be applied to every byte n-gram.
_STRIDE = _WINDOW - _SPAN + 1
_WINDOWS_PER_BATCH = 64
_EXCERPT_CHARS = 1024


@dataclass
class LanguageNetwork:
    """A CNN with byte embeddings, filters of several widths, max pooling per window, and a softmax layer.

    All filters are stored in one matrix, with the narrower ones zero-padded at the end.
    """

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches (window, position, value) and feature maps (filter, window, position)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, self.filters.shape[1], axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        feature_maps = self.filters @ patches.reshape(-1, self.filters.shape[1]).T
        return patches, feature_maps.reshape(len(self.filters), len(windows), -1)

    def classify(self, feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled features and language probabilities for each window."""
        features = np.maximum(feature_maps.max(axis=2).T + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language by averaging its window probabilities, weighted by letter count."""
        padded = [
            b" " * _SPAN + text + b" " * (-(len(text) + _SPAN) % _STRIDE)
            for text in _lower_bytes(texts)
        ]
        data = np.frombuffer(b"".join([*padded, b" " * _SPAN]), np.uint8)
        windows = sliding_window_view(data, _WINDOW)[::_STRIDE]
        batches = (
            windows[start : start + _WINDOWS_PER_BATCH]
            for start in range(0, len(windows), _WINDOWS_PER_BATCH)
        )
        probs = np.concatenate(
            [self.classify(self.convolve(batch)[1])[1] for batch in batches]
        )
        weights = np.count_nonzero(windows >= ord("a"), axis=1) + 1e-3
        window_offsets = np.cumsum([0, *map(len, padded[:-1])]) // _STRIDE
        weighted_sums = np.add.reduceat(probs * weights[:, None], window_offsets)
        predictions = pa.array(self.languages).take(weighted_sums.argmax(axis=1))
        scores = weighted_sums.max(axis=1) / weighted_sums.sum(axis=1)
        return pa.StructArray.from_arrays(
            [predictions, scores], ["lang_pred", "score"], mask=texts.is_null()
        )


def train_language_network(
    labelled: DataFrame,
    max_examples: int = 8_000,
    steps: int = 600,
    seed: int = 0,
    text: str = "text",
    lang: str = "lang",
) -> LanguageNetwork:
    """Train the network on one excerpt from each of at most ``max_examples`` rows, roughly balanced by language.

    Rows with a null language or no letters are ignored. If no rows remain, the network's language list is empty.
    """
    df = labelled.select(
        F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")
    )
    start = uniform(F.lit(seed), F.col("text")) * F.greatest(
        F.length("text") - _EXCERPT_CHARS, F.lit(0)
    )
    excerpt = F.substring("text", start.cast("int") + 1, _EXCERPT_CHARS).alias(
        "excerpt"
    )
    excerpts = df.filter(F.col("lang").isNotNull()).select(
        "lang", excerpt, F.xxhash64("text", "lang").alias("key")
    )
    sample = bounded_sample(
        excerpts, F.col("key"), max_examples, F.col("lang")
    ).toArrow()
    sample = sample.filter(pc.match_substring_regex(sample["excerpt"], _LETTER))
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    return _fit(
        _lower_bytes(sample["excerpt"]),
        labels,
        languages.tolist(),
        steps,
        np.random.default_rng(seed),
    )


def identify_languages(
    docs: DataFrame, network: LanguageNetwork, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, computed from the full text without a shuffle.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the network has no languages.
    Ties go to the first language by name. Rows are classified independently, and empty input gives empty output.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(network.predict, texts)

    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not network.languages:
        return with_struct_fields(docs, undetermined)
    return with_struct_fields(
        docs,
        F.coalesce(
            predict(F.when(F.col(text).rlike(_LETTER), F.col(text))), undetermined
        ),
    )


def _lower_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()


def _fit(
    excerpts: list[bytes],
    labels: np.ndarray,
    languages: list[str],
    steps: int,
    rng: np.random.Generator,
) -> LanguageNetwork:
    """Minimise cross-entropy with Adam on random windows, often truncated to simulate the end of a text."""
    mask = (
        np.arange(_SPAN * _EMBEDDING_SIZE)
        < np.repeat(_WIDTHS, _FILTERS_PER_WIDTH)[:, None] * _EMBEDDING_SIZE
    )
    shapes = (
        (256, _EMBEDDING_SIZE),
        mask.shape,
        len(mask),
        (len(mask), len(languages)),
        len(languages),
    )
    weights = [rng.normal(0, 0.15, shape).astype(np.float32) for shape in shapes]
    network = LanguageNetwork(languages, *weights)
    network.filters *= mask
    moments1, moments2 = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )

    def crop_window(excerpt: bytes, relative_offset: float, size: int) -> bytes:
        start = int(relative_offset * max(len(excerpt) - size, 0))
        return (b" " + excerpt[start : start + size])[:_WINDOW].ljust(_WINDOW)

    for step in range(1, steps + 1 if len(languages) > 1 else 0):
        indices = rng.integers(len(excerpts), size=_WINDOWS_PER_BATCH)
        sizes = np.minimum(
            rng.integers(8, 2 * _WINDOW, size=len(indices)), _WINDOW
        ).tolist()
        crops = map(
            crop_window,
            (excerpts[index] for index in indices),
            rng.random(len(indices)),
            sizes,
        )
        windows = np.frombuffer(b"".join(crops), np.uint8).reshape(-1, _WINDOW)
        learning_rate = 0.02 * (1 - step / (steps + 1))
        for weight, m, v, grad in zip(
            weights,
            moments1,
            moments2,
            compute_gradients(network, windows, labels[indices]),
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weight -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
        network.filters *= mask
    return network


def compute_gradients(
    network: LanguageNetwork, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the mean cross-entropy gradient for each parameter. Max pooling routes it only to the argmax patch."""
    patches, feature_maps = network.convolve(windows)
    features, probs = network.classify(feature_maps)
    grad_logits = (
        probs - np.eye(len(network.languages), dtype=probs.dtype)[labels]
    ) / len(windows)
    grad_features = grad_logits @ network.output.T * (features > 0)
    window_indices = np.arange(len(windows))[:, None]
    max_positions = feature_maps.argmax(axis=2).T
    grad_filters = np.einsum(
        "wf,wfv->fv", grad_features, patches[window_indices, max_positions]
    )
    patch_bytes = windows[
        window_indices[:, :, None], max_positions[:, :, None] + np.arange(_SPAN)
    ].ravel()
    grad_patches = (grad_features[:, :, None] * network.filters).reshape(
        -1, _EMBEDDING_SIZE
    )
    grad_embedding = np.stack(
        [np.bincount(patch_bytes, column, 256) for column in grad_patches.T], axis=1
    )
    return [
        grad_embedding,
        grad_filters,
        grad_features.sum(axis=0),
        features.T @ grad_logits,
        grad_logits.sum(axis=0),
    ]
