"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector. The logit of a window of words is the sum of a
bias, the weights of its distinct terms, and the pairwise inner products of their vectors. Two terms
that are harmless alone, such as an insult and a group name, can therefore be toxic together. The
pairwise sum takes linear time: it is half of the vectors' squared sum minus their sum of squares.

Each text is covered by overlapping windows whose logits are max-pooled, in both training and
scoring. Weak signals thus do not accumulate over a long text, nor do harmless words dilute abuse.

The most informative terms each get a dedicated feature slot (a weight and a vector). All others
share a fixed number of hash buckets, so every term contributes regardless of vocabulary size.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, octet_length, when

from navloom.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    sorted_distinct,
    take_segments,
    to_list_array,
)
from navloom.llm.texts import TextBuffer, build_byte_table, map_texts
from navloom.llm.training import (
    Weights,
    minimise_with_adam,
    labelled_sample,
    sigmoid,
    within_budget,
)
from navloom.scratch import cached

# Word prefixes of these byte lengths are also terms, so the model generalises to inflected forms.
STEM_BYTES = (4, 6)

# Adjacent windows overlap by at least OVERLAP_WORDS, so nearby terms always share a window.
WINDOW_WORDS, OVERLAP_WORDS = 256, 64

_TERM_BYTES = build_byte_table(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)

# Non-ASCII spaces and punctuation from the Latin-1, General Punctuation and CJK blocks.
_WIDE_PUNCTUATION = re.compile(r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")

# Additive smoothing of per-class term counts, so a few chance occurrences have little effect.
_SMOOTHING_COUNT = 16

# Magnitude of the bias when the training sample contains only one class.
_SATURATED_LOGIT = 10.0


class _WindowFeatures(NamedTuple):
    """Each window's distinct feature slots, with per-window and per-text offsets."""

    slots: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    def of_texts(self, text_ids: np.ndarray) -> _WindowFeatures:
        """Select the windows of the given texts."""
        counts = self.text_bounds[text_ids + 1] - self.text_bounds[text_ids]
        window_ids = concat_ranges(self.text_bounds[text_ids], counts)
        return _WindowFeatures(
            *take_segments(self.slots, self.bounds, window_ids),
            sizes_to_offsets(counts),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The vocabulary's term hashes, and the weights of those terms followed by the hash buckets."""

    terms: np.ndarray
    weights: Weights

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic, as the maximum score over its windows.

        Identical texts get identical scores. Text that is null, empty or has no words is scored
        from the bias alone. Scores depend on no other column or row, so empty input stays empty.
        """
        n_buckets = len(self.weights["linear"]) - len(self.terms)

        def score_batch(texts: list[bytes]) -> pa.Array:
            _, logits = _max_logit_windows(
                self.weights, _featurize_windows(texts, self.terms, n_buckets)
            )
            return pa.array(sigmoid(logits.astype(np.float64)))

        return map_texts(score_batch, text, "double")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_examples: int = 16_000,
    max_bytes: int = 32 * 2**20,
    max_terms: int = 4096,
    n_buckets: int = 4096,
    rank: int = 8,
    penalty: float = 0.3,
    steps: int = 300,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a :func:`labelled_sample` of at most ``max_examples`` whole texts.

    To bound memory use, the sample is capped at ``max_bytes``, half per class. Spark counts its
    terms and selects a vocabulary of ``max_terms``; all other terms share ``n_buckets`` hash
    buckets. ``penalty`` is the regularisation strength for the weights and vectors. Linear weights
    are non-negative, so padding a text cannot mask abuse. If the sample has only one class, the
    model always predicts that class; if it is empty, the model always predicts non-toxic.
    """
    if n_buckets < 1:
        raise ValueError("n_buckets must be at least 1")
    with cached(
        labelled_sample(documents, labels, label_col, max_examples)
    ) as candidates:
        sizes = (
            when(col("label") == value, octet_length("text") + 1) for value in (0, 1)
        )
        non_toxic_filter, toxic_filter = (
            within_budget(candidates, size, max_bytes // 2) for size in sizes
        )
        sample = candidates.filter(non_toxic_filter | toxic_filter)
        n_examples, n_toxic = sample.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if n_toxic in (0, n_examples):
            bias = _SATURATED_LOGIT if n_toxic else -_SATURATED_LOGIT
            return ToxicityModel(
                np.zeros(0, np.int64), _init_linear_weights(n_buckets, bias)
            )
        vocabulary = (
            _select_informative_terms(sample, n_examples, n_toxic, max_terms)
            .toArrow()
            .sort_by("term")
        )
        terms = vocabulary["term"].to_numpy()

        def featurize_batch(texts: list[bytes]) -> pa.Array:
            slots, bounds, text_bounds = _featurize_windows(texts, terms, n_buckets)
            return to_list_array(to_list_array(slots, bounds), text_bounds)

        slot_type = "smallint" if len(terms) + n_buckets <= 2**15 else "int"
        features = map_texts(featurize_batch, "text", "array<array<int>>").cast(
            f"array<array<{slot_type}>>"
        )
        examples = sample.select(
            "example", "label", features.alias("windows")
        ).toArrow()

    examples = examples.sort_by("example")
    window_lists = examples["windows"].combine_chunks()
    windows = _WindowFeatures(
        *from_list_array(window_lists.flatten()),
        sizes_to_offsets(window_lists.value_lengths().to_numpy()),
    )
    targets = examples["label"].to_numpy().astype(np.float32)
    log_ratios = _log_count_ratios(windows, targets, len(terms) + n_buckets)
    # As in the adaptive lasso, features more associated with toxic texts are penalised less.
    linear_penalties = penalty / np.maximum(log_ratios, 0.3) ** 3
    return ToxicityModel(
        terms,
        _fit_weights(windows, targets, linear_penalties, penalty, rank, steps, seed),
    )


def _hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each case-folded word and its stems, with per-text offsets."""
    normalised = [
        _WIDE_PUNCTUATION.sub(" ", text.decode(errors="replace")).casefold().encode()
        for text in texts
    ]
    words = TextBuffer(normalised).words(_TERM_BYTES)
    stems = [
        replace(words, lengths=np.minimum(words.lengths, max_length))
        for max_length in STEM_BYTES
    ]
    hashes = np.column_stack([words.hashes(), *(~stem.hashes() for stem in stems)])
    return hashes.ravel().view(np.int64), hashes.shape[1] * words.bounds


def _distinct_terms(texts: list[bytes]) -> pa.Array:
    hashes, bounds = _hash_terms(texts)
    return pa.array(
        map(sorted_distinct, np.split(hashes, bounds[1:-1])), pa.list_(pa.int64())
    )


def _featurize_windows(
    texts: list[bytes], terms: np.ndarray, n_buckets: int
) -> _WindowFeatures:
    """Featurize each text as one or more windows, the last aligned with the end of the text.

    A slot is either an index into ``terms`` or a hash bucket offset by ``len(terms)``.
    """
    hashes, bounds = _hash_terms(texts)
    term_ids = pc.index_in(hashes, value_set=pa.array(terms)).fill_null(-1).to_numpy()
    slots = np.where(term_ids >= 0, term_ids, len(terms) + hashes % n_buckets)

    terms_per_word = 1 + len(STEM_BYTES)
    stride = terms_per_word * (WINDOW_WORDS - OVERLAP_WORDS)
    widths = np.minimum(np.diff(bounds), terms_per_word * WINDOW_WORDS)
    last_starts = np.diff(bounds) - widths
    text_bounds = sizes_to_offsets(-(-last_starts // stride) + 1)
    text_ids = offsets_to_segment_ids(text_bounds)
    starts = bounds[text_ids] + np.minimum(
        stride * concat_ranges(0, np.diff(text_bounds)), last_starts[text_ids]
    )
    window_ids = offsets_to_segment_ids(sizes_to_offsets(widths[text_ids]))
    packed_keys = sorted_distinct(
        window_ids << 32 | slots[concat_ranges(starts, widths[text_ids])]
    )
    window_bounds = np.searchsorted(packed_keys >> 32, np.arange(len(text_ids) + 1))
    return _WindowFeatures(packed_keys.astype(np.int32), window_bounds, text_bounds)


def _select_informative_terms(
    sample: DataFrame, n_examples: int, n_toxic: int, limit: int
) -> DataFrame:
    """Select terms by chi-square plus frequency, as common terms may matter only in interactions."""
    terms = map_texts(_distinct_terms, "text", "array<long>")
    counts = sample.select("label", explode(terms).alias("term")).groupBy("term")
    counts = counts.agg(count("*").alias("n"), F.sum("label").alias("n_toxic")).filter(
        "n > 1"
    )

    doc_freq = col("n")
    toxic_freq = col("n_toxic")
    toxic_rate = n_toxic / n_examples
    chi_square = (toxic_freq - doc_freq * toxic_rate) ** 2 / (
        doc_freq * toxic_rate * (1 - toxic_rate)
    )
    # A term found in 10% of texts ranks about as high as one that is significant at p = 0.001.
    score = chi_square + 100 * doc_freq / n_examples
    return counts.orderBy(score.desc(), "term").limit(limit).select("term")


def _log_count_ratios(
    windows: _WindowFeatures, targets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return each slot's smoothed log ratio of toxic to non-toxic document frequency."""
    counts = np.zeros((2, n_slots))
    toxic_rate = targets.mean()
    slots_by_text = np.split(windows.slots, windows.bounds[windows.text_bounds[1:-1]])
    for target, slots in zip(targets, slots_by_text, strict=True):
        counts[int(target), sorted_distinct(slots)] += 1
    return np.log(
        (counts[1] / toxic_rate + _SMOOTHING_COUNT)
        / (counts[0] / (1 - toxic_rate) + _SMOOTHING_COUNT)
    )


def _fit_weights(
    windows: _WindowFeatures,
    targets: np.ndarray,
    linear_penalties: np.ndarray,
    vector_penalty: float,
    rank: int,
    steps: int,
    seed: int,
) -> Weights:
    """Fit a linear model, then the full model, so that interactions explain only the residual."""
    n_examples = len(targets)
    n_slots = len(linear_penalties)

    def compute_gradients(weights: Weights, batch_ids: np.ndarray) -> Weights:
        batch = windows.of_texts(batch_ids)
        top_windows = take_segments(
            batch.slots, batch.bounds, _max_logit_windows(weights, batch)[0]
        )
        gradients = _loss_gradients(weights, *top_windows, targets[batch_ids])
        gradients["linear"] += linear_penalties / n_examples * (0.5 + weights["linear"])
        norms = np.linalg.norm(weights["vectors"], axis=1, keepdims=True)
        gradients["vectors"] += (
            vector_penalty / n_examples**0.5 * weights["vectors"] / (norms + 0.1)
        )
        return gradients

    adam_options = {
        "steps": steps,
        "batch_size": 256,
        "seed": seed,
        "non_negative": ["linear"],
    }
    initial_weights = _init_linear_weights(
        n_slots, np.log(targets.mean() / (1 - targets.mean()))
    )
    linear_weights = minimise_with_adam(
        initial_weights, compute_gradients, n_examples, rate=0.1, **adam_options
    )
    vectors = np.random.default_rng(seed).normal(0, 0.01, (n_slots, rank))
    return minimise_with_adam(
        linear_weights | {"vectors": vectors},
        compute_gradients,
        n_examples,
        rate=0.02,
        **adam_options,
    )


def _init_linear_weights(n_slots: int, bias: float) -> Weights:
    linear = np.zeros(n_slots)
    vectors = np.zeros((n_slots, 1))
    return {"bias": np.array([bias]), "linear": linear, "vectors": vectors}


def _max_logit_windows(
    weights: Weights, windows: _WindowFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and logit of each text's highest-scoring window."""
    logits, _ = _forward(weights, windows.slots, windows.bounds)
    top_window_ids = np.lexsort((logits, offsets_to_segment_ids(windows.text_bounds)))[
        windows.text_bounds[1:] - 1
    ]
    return top_window_ids, logits[top_window_ids]


def _forward(
    weights: Weights, slots: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's logit and the sum of its latent vectors."""
    vectors = weights["vectors"]
    adjusted_linear = weights["linear"] - (vectors**2).sum(axis=1) / 2
    vector_sums = segment_sums(vectors.take(slots, axis=0), bounds)
    logits = (
        weights["bias"]
        + segment_sums(adjusted_linear[slots], bounds)
        + (vector_sums**2).sum(axis=1) / 2
    )
    return logits, vector_sums


def _loss_gradients(
    weights: Weights, slots: np.ndarray, bounds: np.ndarray, targets: np.ndarray
) -> Weights:
    """Compute the gradients of the mean logistic loss."""
    logits, vector_sums = _forward(weights, slots, bounds)
    errors = (sigmoid(logits) - targets) / len(targets)
    window_ids = offsets_to_segment_ids(bounds)

    def sum_by_slot(values: np.ndarray) -> np.ndarray:
        return np.bincount(slots, values[window_ids], len(weights["linear"])).astype(
            np.float64
        )

    linear_grad = sum_by_slot(errors)
    weighted_sums = np.column_stack(
        [sum_by_slot(errors * factor_sum) for factor_sum in vector_sums.T]
    )
    vector_grad = weighted_sums - linear_grad[:, None] * weights["vectors"]
    return {
        "bias": errors.sum(keepdims=True),
        "linear": linear_grad,
        "vectors": vector_grad,
    }
