"""Shared classifier training utilities: bounded sampling of labelled texts and gradient descent."""

from __future__ import annotations

from collections.abc import Callable, Collection

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from navloom.operators.frames import union_all

Weights = dict[str, np.ndarray]

# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.5

_UNIFORM_RESOLUTION = 2**53


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across runs and retries."""
    return pmod(xxhash64(*keys), lit(_UNIFORM_RESOLUTION)) / _UNIFORM_RESOLUTION


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``text`` and ``label``, at most half from each class.

    Rows with a null id, a null text or a label other than 0 or 1 are dropped. Texts are
    deduplicated, keeping the maximum label. ``example`` is a hash of the text, used as a sort key.
    """
    valid_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    ).distinct()
    class_counts = dict(valid_labels.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        # Downsample first so that the task applying the limit receives few rows.
        is_sampled = hash_uniform("doc_id") * class_counts.get(label, 0) < max_examples
        downsampled = valid_labels.filter((col("label") == label) & is_sampled)
        return downsampled.orderBy(hash_uniform("doc_id"), "doc_id").limit(
            max_examples // 2
        )

    texts = documents.select("doc_id", "text").filter(col("text").isNotNull())
    sample = texts.join(broadcast(union_all(map(sample_class, (0, 1)))), "doc_id")
    deduplicated = sample.groupBy("text").agg(F.max("label").alias("label"))
    return deduplicated.withColumn("example", xxhash64("text"))


def within_budget(sample: DataFrame, size: Column, budget: int) -> Column:
    """Return a predicate for the first rows, by ``example``, whose total size fits ``budget``.

    Rows whose own size is not between 1 and ``budget`` are excluded.
    """
    is_eligible = size.between(1, budget)
    sizes = (
        sample.filter(is_eligible)
        .select("example", size.alias("n"))
        .toArrow()
        .sort_by("example")
    )
    n_within_budget = sizes["n"].to_numpy().cumsum().searchsorted(budget, "right")
    if n_within_budget == len(sizes):
        return is_eligible
    return is_eligible & (col("example") < sizes["example"][n_within_budget].as_py())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_with_adam(
    weights: Weights,
    gradient_fn: Callable[[Weights, np.ndarray], Weights],
    n_examples: int,
    *,
    steps: int,
    batch_size: int,
    rate: float,
    seed: int,
    non_negative: Collection[str] = (),
) -> Weights:
    """Minimise a loss with Adam, decaying the learning rate linearly to zero.

    ``gradient_fn`` receives the weights and the example indices of a mini-batch. The weights named
    in ``non_negative`` are clipped at zero after each step.
    """
    rng = np.random.default_rng(seed)
    weights = {name: value.astype(np.float32) for name, value in weights.items()}
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        batch_ids = rng.choice(n_examples, min(batch_size, n_examples), replace=False)
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(weights, batch_ids).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
            if name in non_negative:
                weights[name] = np.maximum(weights[name], 0)
    return weights
