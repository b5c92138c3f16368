"""Language identification using averaged subword embeddings and a linear softmax classifier.

Subwords are the byte 2- to 4-grams of each word, including word boundary markers, hashed into a
fixed-size table (Joulin, Grave, Bojanowski and Mikolov, 2017). A fifth of the sample is held out
from gradient descent to calibrate rejection: temperature scaling calibrates the probabilities, and
the held-out texts set the minimum subword coverage expected of a known language.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.texts import (
    SPACE,
    lengths_to_offsets,
    build_normalization_table,
    apply_text_udf,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from kerbline.llm.training import SampleLimits, sample_labelled_documents

UNDETERMINED = "und"

_NORMALIZATION_TABLE = build_normalization_table(
    lambda character: not character.isalpha()
)
_BUCKET_BITS, _DIMENSIONS = 17, 16
_MAX_SUBWORD_LENGTH = 4
# Padding bucket for n-grams that would cross a word boundary; its embedding stays zero.
_NO_SUBWORD = 0
_BLOCK_SIZE = 2**14
_PASSAGE_BATCH_SIZE = 500
_LEARNING_RATE = 0.1
_TEMPERATURES = np.geomspace(0.25, 16, 25)
_PREDICTION_SCHEMA = "lang_pred string, score double, accepted boolean"


class LanguageModel(NamedTuple):
    """Model weights, a mask of buckets seen in training (``familiar``), and acceptance thresholds."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    familiar: np.ndarray
    least_score: float
    least_familiar: float


def fit_language_model(
    docs: DataFrame,
    label: str = "lang",
    limits: SampleLimits = SampleLimits(per_label=1000),
    num_steps: int = 20_000,
    error_rate: float = 0.005,
    max_score_threshold: float = 0.65,
) -> LanguageModel:
    """Fit a classifier for the non-null values of ``label`` on a bounded sample of documents.

    Thresholds are calibrated to reject at most about ``error_rate`` of correctly classified texts.
    The score threshold is capped at ``max_score_threshold`` to avoid rejecting texts that quote a
    second language. Without training data, every text is undetermined. Training is deterministic
    for the same input rows.
    """
    labels = docs.select("doc_id", F.col(label).cast("string").alias("label"))
    sample = sample_labelled_documents(docs.where(_has_letter("text")), labels, limits)
    languages, targets = np.unique(sample["label"].to_numpy(), return_inverse=True)
    is_held_out = np.arange(len(sample)) % 5 == 4
    model = _train(
        languages.tolist() or [UNDETERMINED],
        sample["text"].filter(~is_held_out),
        targets[~is_held_out],
        num_steps if len(sample) else 0,
    )
    if not is_held_out.any():
        return model
    model = _calibrate(
        model, sample["text"].filter(is_held_out), targets[is_held_out], error_rate
    )
    return model._replace(least_score=min(model.least_score, max_score_threshold))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: Column | str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated probability ``score``, and ``accepted``.

    ``accepted`` is false if the prediction is ambiguous or the text resembles no known language.
    Text that is null or has no letters gets ``und`` with score 0 and is not accepted. Text is never
    truncated, and ties go to the first language alphabetically. All rows are preserved, and
    existing columns with these names are overwritten. Does not shuffle.
    """
    prediction = _predict_language(model, text)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "accepted")}
    )


def filter_identified_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows that :func:`identify_languages` accepts, without adding columns."""
    return docs.where(_predict_language(model, "text")["accepted"])


def _has_letter(text: Column | str) -> Column:
    return F.rlike(text, F.lit(r"\p{L}"))


def _predict_language(model: LanguageModel, text: Column | str) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        logits, coverage = _compute_logits_and_coverage(model, texts)
        scores = _softmax(logits).max(axis=1)
        labels = np.array(model.languages, object)[logits.argmax(axis=1)]
        labels[np.diff(unpack_binary(texts)[1]) == 0] = UNDETERMINED
        scores[labels == UNDETERMINED] = 0
        accepted = (scores >= model.least_score) & (coverage >= model.least_familiar)
        columns = [pa.array(labels, pa.string()), scores, accepted]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "accepted"])

    return apply_text_udf(
        predict, _PREDICTION_SCHEMA, F.when(_has_letter(text), F.concat(text))
    )


def _hash_subwords(texts: pa.Array) -> list[np.ndarray]:
    """Return the hash bucket of every subword in each text."""
    data, offsets = unpack_binary(texts)
    # Spaces mark word boundaries, and two spaces separate adjacent texts.
    data = np.insert(_NORMALIZATION_TABLE[data], offsets.repeat(2), SPACE)
    count = len(data) - 1
    data = np.pad(data, (0, _MAX_SUBWORD_LENGTH), constant_values=SPACE)
    in_word = data != SPACE
    buckets = np.empty((count, _MAX_SUBWORD_LENGTH - 1), np.int32)
    ngrams = data[:count].astype(np.uint32)
    is_valid = in_word[:count] | in_word[1 : count + 1]
    for shift in range(1, _MAX_SUBWORD_LENGTH):
        ngrams = ngrams << 8 | data[shift : count + shift]
        buckets[:, shift - 1] = (
            ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
        ) * is_valid
        is_valid &= in_word[shift : count + shift]
    padded_offsets = offsets + 2 * np.arange(len(offsets)) + 1
    return [
        buckets[start:end].ravel() for start, end in pairwise(padded_offsets.tolist())
    ]


def _compute_logits_and_coverage(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's logits and the fraction of its subwords seen in training."""
    sums = np.zeros((len(texts), _DIMENSIONS))
    counts = np.zeros(len(texts))
    seen_counts = np.zeros(len(texts))
    for row, subwords in enumerate(_hash_subwords(texts)):
        for start in range(0, len(subwords), _BLOCK_SIZE):
            block = subwords[start : start + _BLOCK_SIZE].astype(np.intp)
            sums[row] += np.ones(len(block), np.float32) @ model.embeddings.take(
                block, axis=0
            )
            seen_counts[row] += np.count_nonzero(model.familiar.take(block))
        counts[row] = max(np.count_nonzero(subwords != _NO_SUBWORD), 1)
    return sums / counts[:, None] @ model.output, seen_counts / counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train(
    languages: list[str], texts: pa.Array, targets: np.ndarray, num_steps: int
) -> LanguageModel:
    """Train with one SGD step per random passage. Lengths vary so the model handles short texts."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    output_weights = rng.normal(0, 0.3, (_DIMENSIONS, len(languages))).astype(
        np.float32
    )
    seen_buckets = np.zeros(2**_BUCKET_BITS, bool)
    for step, (row, subwords) in enumerate(_sample_passages(texts, num_steps, rng)):
        buckets, counts = np.unique(
            subwords[subwords != _NO_SUBWORD], return_counts=True
        )
        if not len(buckets):
            continue
        seen_buckets[buckets] = True
        freqs = (counts / counts.sum()).astype(np.float32)
        bucket_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = freqs @ bucket_embeddings
        errors = _softmax(mean_embedding @ output_weights)
        errors[targets[row]] -= 1
        errors *= _LEARNING_RATE * (1 - step / num_steps)
        # Scale the update so the mean embedding's step size is independent of passage length.
        embeddings[buckets] = bucket_embeddings - np.outer(
            freqs / (freqs @ freqs), output_weights @ errors
        )
        output_weights -= np.outer(mean_embedding, errors)
    return LanguageModel(languages, embeddings, output_weights, seen_buckets, 0.5, 0.0)


def _sample_passages(
    texts: pa.Array, count: int, rng: np.random.Generator
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row index, subwords) for random passages of 64 to 2048 bytes, cycling through texts."""
    data, offsets = unpack_binary(texts)
    for batch_start in range(0, count, _PASSAGE_BATCH_SIZE):
        rows = np.arange(
            batch_start, min(batch_start + _PASSAGE_BATCH_SIZE, count)
        ) % len(texts)
        text_lengths = np.diff(offsets)[rows]
        lengths = np.minimum(2 ** rng.integers(6, 12, len(rows)), text_lengths)
        starts = offsets[rows] + rng.integers(text_lengths - lengths + 1)
        yield from zip(
            rows,
            _hash_subwords(
                pack_binary(
                    data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
                )
            ),
        )


def _calibrate(
    model: LanguageModel, texts: pa.Array, targets: np.ndarray, error_rate: float
) -> LanguageModel:
    logits, coverage = _compute_logits_and_coverage(model, texts)

    def compute_log_loss(temperature: float) -> float:
        target_probs = _softmax(logits / temperature)[np.arange(len(targets)), targets]
        return -np.log(target_probs + 1e-12).mean()

    temperature = min(_TEMPERATURES, key=compute_log_loss)
    is_correct = logits.argmax(axis=1) == targets
    if not is_correct.any():
        return model
    scores = _softmax(logits[is_correct] / temperature).max(axis=1)
    return model._replace(
        output=model.output / temperature,
        least_score=np.quantile(scores, error_rate),
        # Leave a margin: on an easy sample this quantile is near 1 and would reject valid texts.
        least_familiar=0.8 * np.quantile(coverage[is_correct], error_rate),
    )
