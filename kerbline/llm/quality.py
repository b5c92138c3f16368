"""Document quality classifier based on a small byte-level convolutional network.

The full text is split into overlapping chunks. Bytes are embedded, convolved with learned filters
and max-pooled within each chunk. Mean and max pooling across chunks then capture how widespread
and how strong each pattern is, and a logistic output layer converts these features into a
probability.

A filter spans only a few bytes, too few to detect repeated words or lines. To expose repetition,
a byte that ends an n-gram already seen in its chunk is replaced by a repeat marker (``_ECHO``).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.texts import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    unpack_binary,
)
from kerbline.llm.training import SampleLimits, sample_labelled_documents

QUALITY_THRESHOLD = 0.3

_CHUNK, _OVERLAP = 128, 8
_WIDTH, _DIMENSIONS, _FILTERS = 5, 8, 32
# Special symbols in addition to the 256 byte values: the repeat marker and padding.
_ECHO, _PADDING = 256, 257
_REPEAT_NGRAM_BYTES = 8
# Only windows selected by max pooling get gradients, so scale up the marker's initial embedding.
_REPEAT_WEIGHT = 10
# Number of chunks convolved at a time, chosen to fit in the CPU cache.
_BLOCK_SIZE = 64
_BATCH, _LEARNING_RATE = 32, 0.02


class QualityModel(NamedTuple):
    """The network's weights."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    limits: SampleLimits = SampleLimits(),
    steps: int = 600,
) -> QualityModel:
    """Train the classifier on a bounded sample of texts, with label 1 as the positive class.

    Null labels and labels with no matching document are ignored. Without training data, the model
    scores every text 0.5. Training is deterministic for the same input rows.
    """
    sample = sample_labelled_documents(
        docs, labels.select("doc_id", F.col(label_col).alias("label")), limits
    )
    rng = np.random.default_rng(0)
    model = QualityModel(
        rng.normal(0, 0.3, (_PADDING + 1, _DIMENSIONS)).astype(np.float32),
        rng.normal(0, 0.2, (_FILTERS, _WIDTH * _DIMENSIONS)).astype(np.float32),
        np.zeros(_FILTERS, np.float32),
        np.zeros(2 * _FILTERS, np.float32),
        np.zeros(1, np.float32),
    )
    model.embeddings[_ECHO] *= _REPEAT_WEIGHT
    if len(sample):
        _train(model, sample["text"], sample["label"].to_numpy() == 1, steps, rng)
    return model


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = QUALITY_THRESHOLD,
    text_col: Column | str = "text",
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    Texts are never truncated. A null text is scored like an empty one, as a single chunk of
    padding. All rows are preserved, and existing columns with these names are overwritten. Does not
    shuffle.
    """
    scored = docs.withColumn("score", _score_column(model, text_col))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, with the schema unchanged."""
    return docs.where(_score_column(model, "text") >= threshold)


def predict_proba(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """Return the predicted probability of good quality for each text."""
    chunks, offsets = _chunk_texts(texts)
    blocks = np.split(chunks, range(_BLOCK_SIZE, len(chunks), _BLOCK_SIZE))
    chunk_maxima = np.concatenate(
        [_convolve(model, block).max(axis=1) for block in blocks]
    )
    return _pool_and_classify(
        model, np.maximum(chunk_maxima + model.filter_bias, 0), offsets
    )[1]


def compute_gradients(
    model: QualityModel, texts: pa.Array, labels: np.ndarray
) -> QualityModel:
    """Compute the gradients of the mean cross-entropy loss.

    Gradients flow only through the windows selected by max pooling in each chunk.
    """
    chunks, offsets = _chunk_texts(texts)
    blocks = np.split(chunks, range(_BLOCK_SIZE, len(chunks), _BLOCK_SIZE))
    max_positions = np.concatenate(
        [_convolve(model, block).argmax(axis=1) for block in blocks]
    )
    max_indices = np.arange(len(chunks))[:, None], max_positions
    windows = sliding_window_view(chunks, _WIDTH, axis=1)[max_indices]
    inputs = model.embeddings.take(windows, axis=0).reshape(len(chunks), _FILTERS, -1)
    activations = np.maximum(
        np.einsum("cfi,fi->cf", inputs, model.filters) + model.filter_bias, 0
    )
    pooled, probabilities = _pool_and_classify(model, activations, offsets)

    grad_logits = ((probabilities - labels) / len(labels)).astype(np.float32)
    chunk_counts = np.diff(offsets)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    is_max = activations == pooled[doc_indices, _FILTERS:]
    max_share = (
        is_max / np.add.reduceat(is_max, offsets[:-1], dtype=np.float32)[doc_indices]
    )
    mean_weights, max_weights = np.split(model.output, 2)
    grad_pooling = (
        mean_weights / chunk_counts[doc_indices, None] + max_weights * max_share
    )
    grad_conv = (
        grad_logits[doc_indices, None] * grad_pooling * (activations > 0)
    ).astype(np.float32)
    # Accumulate the gradient for each symbol at each tap of each filter.
    taps = np.arange(_FILTERS * _WIDTH).reshape(_FILTERS, _WIDTH)
    flat_indices = (windows.astype(np.int64) * taps.size + taps).ravel()
    grad_taps = np.bincount(
        flat_indices, grad_conv.repeat(_WIDTH), (_PADDING + 1) * taps.size
    )
    return QualityModel(
        grad_taps.reshape(-1, taps.size)
        @ model.filters.reshape(taps.size, _DIMENSIONS),
        np.einsum("cf,cfi->fi", grad_conv, inputs),
        grad_conv.sum(axis=0),
        grad_logits @ pooled,
        grad_logits.sum(keepdims=True),
    )


def _score_column(model: QualityModel, text_col: Column | str) -> Column:
    return apply_text_udf(
        lambda texts: pa.array(predict_proba(model, texts)), "double", text_col
    )


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one right-padded row of symbols per chunk, and the chunk offsets of each text."""
    data, offsets = unpack_binary(texts)
    stride = _CHUNK - _OVERLAP
    chunk_counts = np.maximum(-((_OVERLAP - np.diff(offsets)) // stride), 1)
    starts = np.repeat(offsets[:-1], chunk_counts) + stride * concat_ranges(
        0, chunk_counts
    )
    chunks = _mark_repeats(
        sliding_window_view(np.pad(data, (0, _CHUNK)), _CHUNK)[starts]
    )
    remaining_bytes = np.repeat(offsets[1:], chunk_counts) - starts
    chunks[np.arange(_CHUNK) >= remaining_bytes[:, None]] = _PADDING
    return chunks, lengths_to_offsets(chunk_counts)


def _mark_repeats(chunks: np.ndarray) -> np.ndarray:
    """Convert bytes to symbols, using ``_ECHO`` where a byte ends an 8-gram already seen in its chunk."""
    ngrams = sliding_window_view(chunks, _REPEAT_NGRAM_BYTES, axis=1).view(np.uint64)[
        :, :, 0
    ]
    # Pack the position into the hash's low bits so one sort groups equal n-grams in position order.
    keys = (ngrams * GOLDEN_RATIO_64 >> np.uint64(39)).astype(np.uint32) * _CHUNK
    keys += np.arange(keys.shape[1], dtype=np.uint32)
    keys.sort(axis=1)
    rows, ranks = np.nonzero(keys[:, 1:] ^ keys[:, :-1] < _CHUNK)
    symbols = chunks.astype(np.int16)
    symbols[rows, keys[rows, ranks + 1] % _CHUNK + _REPEAT_NGRAM_BYTES - 1] = _ECHO
    return symbols


def _convolve(model: QualityModel, chunks: np.ndarray) -> np.ndarray:
    """Return the convolution output with shape (chunks, positions, filters)."""
    embedded = model.embeddings.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, _WIDTH * _DIMENSIONS, axis=1)[
        :, ::_DIMENSIONS
    ]
    return np.ascontiguousarray(windows) @ model.filters.T


def _pool_and_classify(
    model: QualityModel, activations: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean- and max-pooled activations and its predicted probability."""
    means = (
        np.add.reduceat(activations, offsets[:-1], dtype=np.float64)
        / np.diff(offsets)[:, None]
    )
    pooled = np.hstack([means, np.maximum.reduceat(activations, offsets[:-1])])
    logits = (pooled * model.output).sum(axis=1) + model.output_bias
    return pooled, np.exp(-np.logaddexp(0, -logits))


def _train(
    model: QualityModel,
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train in place with Adam on random mini-batches, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(weights) for weights in model]
    second_moments = [np.zeros_like(weights) for weights in model]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH)
        grads = compute_gradients(
            model, texts.take(batch_indices), labels[batch_indices]
        )
        bias_correction = np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        step_size = _LEARNING_RATE * (1 - step / (steps + 1)) * bias_correction
        for weights, grad, m, v in zip(model, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
