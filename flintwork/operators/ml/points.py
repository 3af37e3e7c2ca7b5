"""An in-memory batch of sparse or dense Spark ML vectors, used within a task to compute distances to centres."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Cap on squared distances, low enough that summing them cannot overflow.
SENTINEL_DISTANCE = 1e280


@dataclass(frozen=True)
class Points:
    """A batch of ``count`` vectors in coordinate (COO) format: ``values`` at (``rows``, ``positions``), row-major."""

    count: int
    size: int
    rows: np.ndarray
    positions: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> "Points":
        """Build a batch from the vector structs produced by ``unwrap_udt``."""
        _, sizes, indices, values = vectors.flatten()
        lengths = values.value_lengths().to_numpy()
        rows = np.repeat(np.arange(len(vectors)), lengths)
        positions = np.arange(len(rows)) - (lengths.cumsum() - lengths)[rows]
        positions[np.repeat(np.asarray(indices.is_valid()), lengths)] = (
            indices.flatten().to_numpy()
        )
        return cls(
            len(vectors),
            sizes[0].as_py() or int(lengths[0]),
            rows,
            positions,
            values.flatten().to_numpy(),
        )

    def row(self, index: int) -> np.ndarray:
        mask = self.rows == index
        return np.bincount(self.positions[mask], self.values[mask], self.size).astype(
            float
        )

    def sums(
        self, groups: np.ndarray, n_groups: int, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the sum of the vectors in each group, optionally weighted."""
        values = self.values if weights is None else self.values * weights[self.rows]
        flat_indices = groups[self.rows] * self.size + self.positions
        return np.bincount(flat_indices, values, n_groups * self.size).reshape(
            n_groups, self.size
        )

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return squared Euclidean distances, with one row per centre.

        Squared differences are summed directly to avoid losing precision on large coordinates.
        """
        with np.errstate(over="ignore"):
            return np.minimum(
                [self._squared_distance(centre) for centre in centres],
                SENTINEL_DISTANCE,
            )

    def _squared_distance(self, centre: np.ndarray) -> np.ndarray:
        if len(self.values) == self.count * self.size:
            diffs = self.values.reshape(self.count, self.size) - centre
            return np.einsum("ij,ij->i", diffs, diffs)
        total = self._per_row((self.values - centre[self.positions]) ** 2)
        # Implicit zeros contribute the centre's sum of squares minus its squares at the stored positions. Split the
        # squares into quantized parts whose sums are exact, since cancellation would otherwise lose the small terms.
        squares = np.minimum(centre**2, SENTINEL_DISTANCE)
        while squares.any():
            step = np.spacing(2 * squares.sum())
            quantized = np.floor(squares / step) * step
            total += quantized.sum() - self._per_row(quantized[self.positions])
            squares = squares - quantized
        return total

    def _per_row(self, entries: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, entries, self.count).astype(float, copy=False)
