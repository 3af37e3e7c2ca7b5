"""Sparse feature reindexing, so that model size depends on the number of features in use, not the maximum index."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
)

from flintwork.storage import Folder

# Up to this index, keeping unused positions is cheaper than finding them. Their weight is zero either way.
SMALL_INDEX_THRESHOLD = 2**16


@dataclass(frozen=True)
class FeatureIndex:
    """A mapping from model positions to the original one-based feature indices, in ascending order."""

    indices: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame, max_index: int) -> "FeatureIndex":
        """Build an index from the ``indices`` array column of ``examples``, whose maximum is ``max_index``."""
        if max_index <= SMALL_INDEX_THRESHOLD:
            return cls(np.arange(1, max_index + 1, dtype=np.int32))
        return cls(
            np.sort(
                examples.select(explode("indices")).distinct().toArrow()[0].to_numpy()
            )
        )

    @classmethod
    def load(cls, folder: Folder) -> "FeatureIndex":
        return cls(
            np.sort(
                folder.spark.read.schema("index int")
                .parquet(folder.path)
                .toArrow()[0]
                .to_numpy()
            )
        )

    def save(self, folder: Folder) -> None:
        folder.write(
            folder.spark.createDataFrame(pa.table({"index": self.indices})).write
        )

    def __len__(self) -> int:
        return len(self.indices)

    def renumber(self, examples: DataFrame) -> DataFrame:
        """Remap ``indices`` in a batch or streaming DataFrame. Unknown indices are dropped or left out of range."""
        known_indices = self.indices
        if not len(known_indices) or known_indices[-1] == len(known_indices):
            return examples

        @arrow_udf("array<int>")
        def remap_indices(index_lists: pa.Array) -> pa.Array:
            raw_indices = index_lists.flatten().to_numpy()
            positions = np.searchsorted(known_indices, raw_indices).astype(np.int32)
            new_indices = pa.array(
                positions + 1,
                mask=known_indices.take(positions, mode="clip") != raw_indices,
            )
            return pa.ListArray.from_arrays(
                np.append(0, np.cumsum(index_lists.value_lengths())).astype(np.int32),
                new_indices,
            )

        values = F.filter("values", lambda _, i: col("indices")[i].isNotNull())
        reindexed = examples.withColumn("indices", remap_indices("indices"))
        # Keep these projections separate: in a single one, the lambda would see the compacted indices.
        return reindexed.withColumn("values", values).withColumn(
            "indices", array_compact("indices")
        )

    def all_positions(self, spark: SparkSession, vectors: np.ndarray) -> DataFrame:
        """Expand model vectors to one row of ``values`` per original zero-based ``position``, up to the last index.

        Unused positions are generated on the executors and filled with zeros.
        """
        columns = pa.FixedSizeListArray.from_arrays(
            vectors[:, : len(self)].T.ravel(), len(vectors)
        )
        used_positions = pa.table(
            {
                "position": self.indices - 1,
                "values": columns.cast(pa.list_(pa.float64())),
            }
        )
        positions = spark.range(int(self.indices.max(initial=0))).select(
            col("id").cast("int").alias("position")
        )
        joined = positions.join(
            spark.createDataFrame(used_positions), "position", "left"
        )
        return joined.withColumn(
            "values", coalesce("values", array_repeat(lit(0.0), len(vectors)))
        )
