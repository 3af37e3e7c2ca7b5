"""Logistic regression with FTRL-Proximal (McMahan et al., 2013), trained on shards in parallel.

Per-coordinate learning rates let rare features learn quickly, and L1 regularization keeps most weights exactly
zero. In every epoch, each shard runs the online algorithm starting from the shared state. Spark then averages the
shards per coordinate, weighting each by its accumulated squared gradients (Agarwal et al., 2014). Shard assignment
and example order are derived from example hashes, so the model does not depend on the input's physical layout.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod

from flintwork.storage import persisted

# A coordinate is added to the shared state once its |z| reaches this fraction of the L1 threshold in a shard. Most
# features occur only once and never qualify, which keeps the state exchanged between shards small.
ADMISSION_THRESHOLD = 0.25


@dataclass(frozen=True)
class FeatureSpace:
    """A space of ``size`` features. ``slots`` maps text to distinct indices, and ``values`` maps indices to values."""

    size: int
    slots: Callable[[str], np.ndarray]
    values: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SparseVector:
    """A vector stored as the indices and values of its nonzero entries."""

    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vector: np.ndarray) -> "SparseVector":
        slots = np.flatnonzero(vector).astype(np.int32)
        return cls(slots, vector[slots])

    def dense(self, size: int) -> np.ndarray:
        vector = np.zeros(size, np.float32)
        vector[self.slots] = self.values
        return vector


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. A coordinate with squared gradient sum n has learning rate alpha / (beta + sqrt(n))."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0

    def stiffness(self, n: np.ndarray) -> np.ndarray:
        return (self.beta + np.sqrt(n)) / self.alpha + self.l2

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights from the optimizer state. Weights are zero wherever ``|z| <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / self.stiffness(n)

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        slots: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update the state in place with one example. ``slots`` must be distinct."""
        prev_z, prev_n = z[slots], n[slots]
        weights = self.weights(prev_z, prev_n)
        gradient = (probability(weights, values) - label) * values
        new_n = prev_n + gradient**2
        z[slots] = (
            prev_z
            + gradient
            - (np.sqrt(new_n) - np.sqrt(prev_n)) / self.alpha * weights
        )
        n[slots] = new_n


def probability(weights: np.ndarray, values: np.ndarray) -> float:
    return 0.5 + 0.5 * math.tanh(float(weights @ values) / 2)


def train(
    examples: DataFrame,
    shards: int,
    space: FeatureSpace,
    settings: FtrlConfig = FtrlConfig(),
    epochs: int = 5,
) -> SparseVector:
    """Fit weights on distinct rows of ``text``, ``label`` and ``turn``, a hash that determines shard and order.

    Each task streams one shard's features from the disk cache, and lost partitions are recomputed. Tasks and the
    driver hold only the state for ``space.size`` slots in memory.
    """
    sharded = examples.withColumn(
        "shard", pmod("turn", lit(shards)).cast("int")
    ).repartitionById(shards, "shard")
    ordered = sharded.sortWithinPartitions("turn").select(
        "turn", "label", _extract_feature_slots(col("text"), space)
    )
    z, n = np.zeros((2, space.size), np.float32)
    with persisted(ordered, StorageLevel.DISK_ONLY) as features:
        for _ in range(epochs):
            state = examples.sparkSession.sparkContext.broadcast(
                [astuple(SparseVector.of(part)) for part in (z, n)]
            )
            train_partition = partial(_train_shard, state, space, settings)
            updates = features.mapInArrow(
                train_partition, "slot int, position float, added float"
            )
            weighted_sum = F.sum(col("position").cast("double") * col("added")).alias(
                "pull"
            )
            merged = (
                updates.groupBy("slot")
                .agg(weighted_sum, F.sum("added").alias("added"))
                .toArrow()
            )
            state.unpersist()
            slots, weighted_sum, delta_n = (
                column.to_numpy() for column in merged.columns
            )
            n[slots] += delta_n
            z[slots] = weighted_sum / delta_n * settings.stiffness(n[slots])
    return SparseVector.of(settings.weights(z, n))


def _extract_feature_slots(text: Column, space: FeatureSpace) -> Column:
    @arrow_udf("binary")
    def pack_slots(texts: pa.Array) -> pa.Array:
        return pa.array(
            (space.slots(scalar.as_py()).tobytes() for scalar in texts),
            pa.binary(),
            size=len(texts),
        )

    return pack_slots(text).alias("slots")


def _train_shard(
    state: Broadcast,
    space: FeatureSpace,
    settings: FtrlConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a shard for one epoch, yielding scaled ``z`` and the increase in ``n`` per updated, admitted slot."""
    z, initial_n = (SparseVector(*part).dense(space.size) for part in state.value)
    n = initial_n.copy()
    rows = (
        [cell.as_py() for cell in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for _, duplicates in groupby(rows, itemgetter(0)):
        _, label, packed_slots = next(duplicates)
        slots = np.frombuffer(packed_slots, np.int32)
        settings.learn(z, n, slots, space.values(slots), label)
    updated = np.flatnonzero(n > initial_n).astype(np.int32)
    admitted = updated[
        (initial_n[updated] > 0)
        | (np.abs(z[updated]) >= ADMISSION_THRESHOLD * settings.l1)
    ]
    scaled_z = z[admitted] / settings.stiffness(n[admitted])
    yield pa.record_batch(
        {
            "slot": admitted,
            "position": scaled_z,
            "added": n[admitted] - initial_n[admitted],
        }
    )
