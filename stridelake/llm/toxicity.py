"""Toxicity classifier: logistic regression on hashed word features, trained with FTRL-Proximal (McMahan et al., 2013).

Features indicate the presence of unigrams, bigrams and skip-grams. Per-coordinate learning rates let the model learn
rare toxic terms from few examples, and L1 regularization keeps nearly all other weights at exactly zero, so the
model is small enough to broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm import batches
from stridelake.llm.expressions import coalesce_empty
from stridelake.llm.steps import broadcast_object, stored, texts

_WORD_BYTES = batches.byte_class_table(rb"[A-Za-z0-9\x80-\xFF]")


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings. Words and word pairs each get ``2 ** bits`` indices; the last index is the intercept.

    In `pair_distances`, 1 produces bigrams and larger values produce skip-grams. Pairs are numerous and mostly noise,
    so their feature value is `pair_value` instead of 1, and they need more evidence to get a nonzero weight.
    """

    bits: int = 20
    pair_distances: tuple[int, ...] = (1, 2)
    pair_value: float = 0.2

    @property
    def size(self) -> int:
        """Dimension of the feature vector, an upper bound on the model size."""
        return (2 << self.bits) + 1

    def of(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature indices and their values. Words are lowercased alphanumeric sequences."""
        words = batches.word_hashes(
            batches.to_utf8_bytes(column), _WORD_BYTES, fold_case=True
        )
        hashes, pair_offset = words.values, 1 << self.bits
        indices_by_distance = {0: self._slots(hashes)}
        for distance in self.pair_distances:
            pair_hashes = batches.mix_hash(
                hashes[:-distance] * np.uint64(2 * distance + 1) + hashes[distance:]
            )
            indices_by_distance[distance] = self._slots(pair_hashes) + pair_offset
        intercept_index = np.array([self.size - 1], np.int32)
        for start, end in pairwise(words.bounds.tolist()):
            index_slices = [
                indices[start : max(start, end - distance)]
                for distance, indices in indices_by_distance.items()
            ]
            indices = batches.distinct(
                np.concatenate([*index_slices, intercept_index])
            ).astype(np.intp)
            values = np.ones(len(indices), np.float32)
            values[np.searchsorted(indices, pair_offset) : -1] = self.pair_value
            yield indices, values

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int32)


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    Examples are not sampled. They are split into shards of about `shard_examples`, and one task trains on each
    shard for `epochs` passes.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.01
    epochs: int = 4
    shard_examples: int = 16_000


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model that stores the nonzero `weights` and their feature indices (`slots`)."""

    features: FeatureConfig
    slots: np.ndarray
    weights: np.ndarray

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (0 to 1) per input row. Null or empty text is scored on the intercept alone."""
        broadcast_model = broadcast_object(documents_df.sparkSession, self)

        def score_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            features = broadcast_model.value.features
            weights = np.zeros(features.size, np.float32)
            weights[broadcast_model.value.slots] = broadcast_model.value.weights
            for batch in batches.slices(record_batches):
                scores = [
                    _sigmoid(weights[indices] @ values)
                    for indices, values in features.of(batch["text"])
                ]
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return texts(documents_df).mapInArrow(
            score_partition, "doc_id long, score double"
        )


class FtrlLearner:
    """FTRL-Proximal optimizer that tracks each feature's adjusted gradient sum and gradient norm."""

    def __init__(self, num_features: int, training: TrainingConfig):
        self._training = training
        self._sums = np.zeros(num_features, np.float32)
        self._norms = np.zeros(num_features, np.float32)

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Apply one update step for a single example."""
        sums = self._sums[indices]
        norms = self._norms[indices]
        weights = self._weights(sums, norms)
        gradients = (_sigmoid(weights @ values) - label) * values
        updated_norms = np.sqrt(norms * norms + gradients * gradients)
        self._sums[indices] = (
            sums + gradients - (updated_norms - norms) / self._training.alpha * weights
        )
        self._norms[indices] = updated_norms

    def nonzero_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and weights of the features that exceed the L1 threshold."""
        indices = np.flatnonzero(np.abs(self._sums) > self._training.l1)
        return indices, self._weights(self._sums[indices], self._norms[indices])

    def _weights(self, sums: np.ndarray, norms: np.ndarray) -> np.ndarray:
        config = self._training
        return (np.clip(sums, -config.l1, config.l1) - sums) / (
            (config.beta + norms) / config.alpha + config.l2
        )


def fit_toxicity(
    examples_df: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train one model per shard of `examples_df` (``text``, and ``toxic`` as 0 or 1) and average the weights.

    Examples with a null or invalid label are dropped and duplicates are removed. Examples are ordered by text
    hash, so training is deterministic. With no examples, every score is 0.5.
    """
    labeled_df = examples_df.select(
        coalesce_empty("text").alias("text"), F.col("toxic").cast("int").alias("toxic")
    )
    labeled_df = stored(labeled_df.where("toxic IN (0, 1)").distinct())
    num_shards = max(1, -(-labeled_df.count() // training.shard_examples))

    def train_shards(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        examples = (
            example
            for batch in batches.slices(record_batches)
            for example in zip(
                batch["shard"].to_pylist(),
                features.of(batch["text"]),
                batch["toxic"].to_pylist(),
            )
        )
        for _, shard in groupby(examples, key=lambda example: example[0]):
            learner = FtrlLearner(features.size, training)
            for _, (indices, values), label in shard:
                learner.learn(indices, values, label)
            yield pa.record_batch(
                list(learner.nonzero_weights()), names=["slot", "weight"]
            )

    sharded_df = labeled_df.withColumn(
        "shard", F.pmod(F.xxhash64("text"), F.lit(num_shards)).cast("int")
    )
    epochs = F.sequence(F.lit(1), F.lit(training.epochs))
    epoch_examples_df = sharded_df.repartitionById(num_shards, "shard").withColumn(
        "epoch", F.explode(epochs)
    )
    sorted_df = epoch_examples_df.sortWithinPartitions(
        "shard", "epoch", F.xxhash64("epoch", "text", "toxic")
    )
    shard_weights_df = sorted_df.mapInArrow(train_shards, "slot long, weight float")
    avg_weights = (
        shard_weights_df.groupBy("slot")
        .agg((F.sum("weight") / num_shards).cast("float").alias("weight"))
        .toArrow()
    )
    return ToxicityModel(
        features, avg_weights["slot"].to_numpy(), avg_weights["weight"].to_numpy()
    )


def _sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, float(margin)))))
