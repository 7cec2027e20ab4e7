"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) derives each weight from two accumulators,
``z`` and ``n``, which yields a sparse model. Shards of the training set are trained in parallel
from the same initial state, and Spark averages their states after every epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmast.kernels.worker import warm_up
from lexmast.llm.arrays import (
    Ragged,
    Words,
    run_offsets,
    text_slices,
    to_numpy,
    window_hashes,
)
from lexmast.llm.columns import map_texts, text_of
from lexmast.session import materialize

_PUNCTUATION_RUN = r"([^\pL\pN\pM]+)"
_REPEAT_MARKER = "〃"


@dataclass(frozen=True)
class NgramFeatures:
    """Feature hashing for the 1- to ``longest``-grams of a text's words and punctuation runs.

    Consecutive repeats of a word are replaced with a marker, so repetition produces the same
    features for any word. N-gram counts are normalised by the text's token count, so length alone
    does not affect the score. Feature index ``2 ** bits`` is the intercept.
    """

    bits: int = 18
    longest: int = 2

    def slots(self, texts: pa.Array) -> list[Ragged]:
        """Return the hashed feature indices of every text, one ``Ragged`` per n-gram length."""
        codes, vocabulary = Words.of(texts)
        spaced = pc.replace_substring_regex(vocabulary, _PUNCTUATION_RUN, r" \1 ")
        subtokens = Words.of(
            pa.concat_arrays([spaced, pa.array([_REPEAT_MARKER], spaced.type)])
        )
        marked = np.full_like(codes.values, len(vocabulary))
        run_starts = run_offsets(codes)[:-1]
        marked[run_starts] = codes.values[run_starts]
        tokens = Ragged(marked, codes.offsets).flat_map(subtokens.hashes())
        ngrams = (window_hashes(tokens, n) for n in range(1, self.longest + 1))
        shift = np.uint64(64 - self.bits)
        return [
            Ragged((hashes >> shift).view(np.int64), offsets)
            for hashes, offsets in ngrams
        ]

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's sparse feature vector as unique indices and their values."""
        for ngrams in zip(*(indices.lists() for indices in self.slots(texts))):
            indices, counts = np.unique(np.concatenate(ngrams), return_counts=True)
            yield np.append(indices, 1 << self.bits), np.append(
                counts / max(len(ngrams[0]), 1), 1.0
            )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with L1 and L2 regularisation.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 1.0
    beta: float = 0.005
    l1: float = 0.002
    l2: float = 0.002

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        z, n = state.T
        shrunk_z = np.maximum(np.abs(z) - self.l1, 0)
        return np.copysign(shrunk_z, -z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update a state of shape (n_features, 2) in place from one training example."""
        active_state = state.take(indices, axis=0)
        weights = self.weights(active_state)
        grad = (_sigmoid(weights @ values) - label) * values
        n = active_state[:, 1] + grad**2
        active_state[:, 0] += (
            grad - weights * (np.sqrt(n) - np.sqrt(active_state[:, 1])) / self.alpha
        )
        active_state[:, 1] = n
        state[indices] = active_state


@dataclass(frozen=True)
class QualityClassifier:
    features: NgramFeatures
    weights: np.ndarray


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
    epochs: int = 3,
    examples_per_shard: int = 5_000,
    features: NgramFeatures = NgramFeatures(),
    ftrl: Ftrl = Ftrl(),
    seed: int = 0,
) -> QualityClassifier:
    """Train on the texts in ``docs`` and the binary labels in ``labels``, joined on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by a seeded hash of their ids. This
    bounds the number of ids broadcast and texts shuffled. The result depends on the rows and the
    seed, not on the input partitioning.

    Labels that are null, not 0 or 1, or missing an id are ignored. Duplicate ids resolve to the
    majority label (0 on a tie) and the lexicographically smallest text. With no training examples,
    every score is 0.5. Other columns are ignored.
    """
    sampled_labels = materialize(
        labels.select("doc_id", F.col(label_col).cast("long").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.avg("label") > 0.5).cast("int").alias("label"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_examples)
    )
    n_shards = max(math.ceil(sampled_labels.count() / examples_per_shard), 1)
    examples = (
        docs.select("doc_id", text_of("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .repartitionById(n_shards, F.hash("doc_id"))
        .persist()
    )
    state = np.zeros(((1 << features.bits) + 1, 2))
    try:
        for epoch in range(epochs):
            ordered = examples.sortWithinPartitions(
                F.xxhash64(F.lit(seed), F.lit(epoch), "doc_id")
            )
            sums = _compute_state_deltas(ordered, state, features, ftrl).toArrow()
            deltas = np.column_stack(
                [sums["pull"].to_numpy(), sums["squares"].to_numpy()]
            )
            state[sums["slot"].to_numpy()] += deltas / n_shards
    finally:
        examples.unpersist()
    return QualityClassifier(features, ftrl.weights(state).astype(np.float32))


def score_quality(
    docs: DataFrame,
    model: QualityClassifier,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add the predicted probability of label 1, using a sparse dot product and no shuffle.

    Null, empty and blank texts are scored by the intercept alone. Long texts are not truncated,
    and duplicate rows get identical scores. An existing ``output_col`` column is overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        ngrams = model.features.slots(texts)
        products = sum(indices.map(model.weights).sums() for indices in ngrams)
        return pa.array(
            _sigmoid(model.weights[-1] + products / np.maximum(ngrams[0].lengths, 1))
        )

    return docs.withColumn(output_col, map_texts(score_batch, "double", text_col))


def _compute_state_deltas(
    examples: DataFrame, state: np.ndarray, features: NgramFeatures, ftrl: Ftrl
) -> DataFrame:
    """Train each partition from ``state`` and sum the deltas, with at most one row per feature."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        warm_up()
        local_state = state.copy()
        for batch in batches:
            for rows in text_slices(batch["text"]):
                vectors = features.vectors(batch["text"][rows])
                for (indices, values), label in zip(
                    vectors, to_numpy(batch["label"][rows])
                ):
                    ftrl.learn(local_state, indices, values, label)
        updated_indices = np.flatnonzero((local_state != state).any(axis=1))
        z_delta, n_delta = (local_state[updated_indices] - state[updated_indices]).T
        yield pa.record_batch(
            {"slot": updated_indices, "pull": z_delta, "squares": n_delta}
        )

    deltas = examples.mapInArrow(
        train_partition, "slot long, pull double, squares double"
    )
    return deltas.groupBy("slot").agg(
        *(F.sum(name).alias(name) for name in ("pull", "squares"))
    )


def _sigmoid(log_odds):
    return 1 / (1 + np.exp(-np.clip(log_odds, -35, 35)))
