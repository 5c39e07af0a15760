"""Quality scoring with attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages, and only the bag is labelled. A learned layer encodes each passage,
gated attention weights it, and a logistic head scores the weighted mean of the encodings. The model
thus learns which passages matter, and one bad passage is not averaged out by a long, good text.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, lit, regexp_count

from navloom.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    is_duplicated,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    take_segments,
    to_list_array,
)
from navloom.llm.texts import TextBuffer, flag_repeated_ngrams, map_texts, salt_hashes
from navloom.llm.training import (
    Weights,
    minimise_with_adam,
    labelled_sample,
    sigmoid,
    within_budget,
)
from navloom.scratch import cached

PASSAGE_WORDS = 64

# Passage features: normalized histograms of these character classes (plus one for all other bytes),
# of word lengths and of hashed words, followed by three repetition ratios and the passage length.
_CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " ", "\n", *punctuation)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(value) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for value in range(256)
)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 64
N_FEATURES = len(_CHAR_CLASSES) + 1 + _WORD_LENGTH_BINS + _WORD_BUCKETS + 4

# Magnitude of the constant logit used when the training sample has fewer than two classes.
_SATURATED_LOGIT = 10.0


class _Activations(NamedTuple):
    """Forward-pass outputs: ``pooled`` and ``logits`` are per document, the rest per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the feature means of the training passages and the network weights."""

    centre: np.ndarray
    weights: Weights

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text as a whole is of good quality.

        Long texts are not truncated. A text that is null or has no words scores 0, and identical
        texts get the same score. No other column or row is used, so empty input stays empty.
        """

        def score_batch(texts: list[bytes]) -> pa.Array:
            activations, offsets = self._read(texts)
            scores = np.zeros(len(texts))
            scores[np.diff(offsets) > 0] = sigmoid(activations.logits)
            # Round because the last digits of a matrix product depend on the rest of the batch.
            return pa.array(scores.round(9))

        return map_texts(score_batch, text, "double")

    def attention(self, text: Column | str = "text") -> Column:
        """Return each passage's attention weight. They sum to 1 unless the text has no words."""

        def compute_attention(texts: list[bytes]) -> pa.Array:
            activations, offsets = self._read(texts)
            return to_list_array(activations.attention, offsets)

        return map_texts(compute_attention, text, "array<double>")

    def _read(self, texts: list[bytes]) -> tuple[_Activations, np.ndarray]:
        features, offsets = _passage_features(texts)
        return (
            _forward(self.weights, features - self.centre, np.unique(offsets)),
            offsets,
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = 6000,
    max_passages: int = 60_000,
    width: int = 24,
    decay: float = 1e-3,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on a :func:`labelled_sample` of at most ``max_examples`` full texts.

    The sample is further limited to ``max_passages`` passages in total, which bounds training
    memory at about 500 bytes per passage. ``width`` is the dimension of a passage's encoding. If the
    sample has a single class, every text with words gets that label; if it is empty, they all pass.
    """
    with cached(labelled_sample(documents, labels, label, max_examples)) as sample:
        features_col = map_texts(_flat_features, "text", "array<float>").alias(
            "features"
        )
        n_passages = ceil(regexp_count("text", lit(r"\S+")) / PASSAGE_WORDS)
        examples = sample.filter(within_budget(sample, n_passages, max_passages))
        examples = (
            examples.select("example", "label", features_col)
            .toArrow()
            .sort_by("example")
        )

    targets = examples["label"].to_numpy().astype(np.float32)
    init_weights = _initial_weights(width, seed)
    if len(set(targets)) < 2:
        bias = np.array([_SATURATED_LOGIT if targets.all() else -_SATURATED_LOGIT])
        return QualityModel(
            np.zeros(N_FEATURES), init_weights | {"head": np.zeros(width), "bias": bias}
        )

    values, offsets = from_list_array(examples["features"])
    features, offsets = values.reshape(-1, N_FEATURES), offsets // N_FEATURES
    feature_means = features.mean(axis=0)

    def compute_gradients(weights: Weights, batch: np.ndarray) -> Weights:
        batch_features, batch_offsets = take_segments(features, offsets, batch)
        grads = _loss_gradients(
            weights, batch_features - feature_means, batch_offsets, targets[batch]
        )
        return {name: grad + decay * weights[name] for name, grad in grads.items()}

    fitted_weights = minimise_with_adam(
        init_weights,
        compute_gradients,
        len(targets),
        steps=steps,
        batch_size=128,
        rate=0.02,
        seed=seed,
    )
    return QualityModel(feature_means, fitted_weights)


def _passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Each text is split evenly into the fewest passages of at most ``PASSAGE_WORDS`` words.
    """
    buffer = TextBuffer(texts)
    words = buffer.words()
    n_words = words.counts()
    text_ids = words.owners()
    hashes = words.hashes()
    n_passages = -(-n_words // PASSAGE_WORDS)
    offsets = sizes_to_offsets(n_passages)
    passage_ids = (
        offsets[text_ids]
        + concat_ranges(0, n_words) * n_passages[text_ids] // n_words[text_ids]
    )
    word_offsets = np.searchsorted(passage_ids, np.arange(offsets[-1] + 1))
    passage_lengths = np.diff(word_offsets)

    def normalized_histogram(
        row_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(row_ids * n_bins + bin_ids, minlength=offsets[-1] * n_bins)
        counts = counts.reshape(-1, n_bins)
        return counts / counts.sum(axis=1, keepdims=True)

    byte_starts = words.starts[word_offsets[:-1]]
    n_bytes = (words.starts + words.lengths)[word_offsets[1:] - 1] - byte_starts
    char_classes = buffer.translated(_BYTE_TO_CHAR_CLASS)[
        concat_ranges(byte_starts, n_bytes)
    ]

    salted_hashes = salt_hashes(hashes, passage_ids)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = salted_hashes[1:] == salted_hashes[:-1]
    repetition_flags = (
        repeats_previous,
        is_duplicated(salted_hashes, count_first=False),
        flag_repeated_ngrams(hashes, text_ids, 3),
    )
    columns = [
        normalized_histogram(
            offsets_to_segment_ids(sizes_to_offsets(n_bytes)),
            char_classes,
            len(_CHAR_CLASSES) + 1,
        ),
        normalized_histogram(
            passage_ids,
            np.minimum(words.lengths, _WORD_LENGTH_BINS) - 1,
            _WORD_LENGTH_BINS,
        ),
        normalized_histogram(
            passage_ids, hashes.view(np.int64) % _WORD_BUCKETS, _WORD_BUCKETS
        ),
        *(
            segment_sums(flags, word_offsets) / passage_lengths
            for flags in repetition_flags
        ),
        passage_lengths / PASSAGE_WORDS,
    ]
    # The square root stabilizes the variance, so rare and common bins have similar noise.
    return np.sqrt(np.column_stack(columns)), offsets


def _flat_features(texts: list[bytes]) -> pa.Array:
    features, offsets = _passage_features(texts)
    return to_list_array(features.astype(np.float32).ravel(), offsets * N_FEATURES)


def _initial_weights(width: int, seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {
        "encoder": (N_FEATURES, width),
        "content": (width, width),
        "gate": (width, width),
        "attention": (width,),
        "head": (width,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {"encoder_bias": np.zeros(width), "bias": np.zeros(1)}


def _forward(
    weights: Weights, features: np.ndarray, offsets: np.ndarray
) -> _Activations:
    """Run the forward pass on bags of passages. Every bag must be non-empty."""
    bag_ids = offsets_to_segment_ids(offsets)
    encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    energy = (content * gate) @ weights["attention"]
    exp_energy = np.exp(energy - np.maximum.reduceat(energy, offsets[:-1])[bag_ids])
    attention = exp_energy / segment_sums(exp_energy, offsets)[bag_ids]
    pooled = segment_sums(attention[:, None] * encoded, offsets)
    logits = pooled @ weights["head"] + weights["bias"]
    return _Activations(encoded, content, gate, attention, pooled, logits)


def _loss_gradients(
    weights: Weights, features: np.ndarray, offsets: np.ndarray, targets: np.ndarray
) -> Weights:
    """Return the gradients of the mean logistic loss. ``grad_x_in`` is taken at the input of ``x``."""
    encoded, content, gate, attention, pooled, logits = _forward(
        weights, features, offsets
    )
    bag_ids = offsets_to_segment_ids(offsets)
    errors = (sigmoid(logits) - targets) / len(targets)
    weighted_errors = errors[bag_ids] * attention
    grad_softmax_in = weighted_errors * ((encoded - pooled[bag_ids]) @ weights["head"])
    grad_energy_in = np.outer(grad_softmax_in, weights["attention"])
    grad_content_in = grad_energy_in * gate * (1 - content**2)
    grad_gate_in = grad_energy_in * content * gate * (1 - gate)
    grad_via_attention = (
        grad_content_in @ weights["content"].T + grad_gate_in @ weights["gate"].T
    )
    grad_encoder_in = (
        np.outer(weighted_errors, weights["head"]) + grad_via_attention
    ) * (1 - encoded**2)
    return {
        "encoder": features.T @ grad_encoder_in,
        "encoder_bias": grad_encoder_in.sum(axis=0),
        "content": encoded.T @ grad_content_in,
        "gate": encoded.T @ grad_gate_in,
        "attention": (content * gate).T @ grad_softmax_in,
        "head": pooled.T @ errors,
        "bias": errors.sum(keepdims=True),
    }
