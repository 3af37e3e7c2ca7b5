"""Block-partitioned vectors with one value per vertex, stored as compressed arrays.

A vector is a DataFrame of partial sums, called parts. Each part has ``values`` for some ``positions`` of one
``block``, or for the whole block if ``positions`` is null. The union of two vectors is therefore their sum.
Every block has at least one part.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

BLOCK_PART_SCHEMA = "block int, positions binary, values binary, offset double"
FRACTION_BITS = np.finfo(np.float64).nmant


@dataclass(frozen=True)
class BlockLayout:
    """Round-robin partitioning of vertex indices into ``count`` blocks of ``length`` positions.

    Trailing positions may be padding. Values are quantized to ``resolution``, or kept at full precision if it is 0.
    """

    count: int
    length: int
    resolution: float = 0.0

    def block(self, index_col: str) -> Column:
        return (col(index_col) % self.count).cast("int")

    def position(self, index_col: str) -> Column:
        return expr(f"{index_col} div {self.count}").cast("int")

    def constant(self, spark: SparkSession, value: float) -> DataFrame:
        """Create a vector with ``value`` at every position."""
        return spark.range(self.count).select(
            col("id").cast("int").alias("block"),
            lit(None).cast("binary").alias("positions"),
            lit(pack(np.full(self.length, value))).alias("values"),
            lit(0.0).alias("offset"),
        )

    def combine(
        self,
        func: Callable[..., dict],
        *vectors: DataFrame,
        figures: tuple[str, ...] = (),
    ) -> DataFrame:
        """Apply ``func`` to the corresponding block arrays of ``vectors``, returning a vector with one part per block.

        ``func`` returns a dict with the new array under ``values`` and a scalar for each metric column in ``figures``.
        """
        n_vectors = len(vectors)

        def combine_block(parts: pa.Table) -> pa.Table:
            vector_ids = parts["origin"].to_numpy()
            result = func(
                *(self.add_up(parts.filter(vector_ids == i)) for i in range(n_vectors))
            )
            part = self.as_parts([(parts["block"][0].as_py(), None, result["values"])])
            for name in figures:
                part = part.append_column(name, [[float(result[name])]])
            return part

        parts = reduce(
            DataFrame.union,
            [vector.withColumn("origin", lit(i)) for i, vector in enumerate(vectors)],
        )
        schema = ", ".join([BLOCK_PART_SCHEMA, *(f"{name} double" for name in figures)])
        return parts.groupBy("block").applyInArrow(combine_block, schema)

    def entries(self, vector: DataFrame) -> DataFrame:
        """Expand ``vector`` to one row per position, with its vertex index (``number``) and ``value``."""

        def expand_block(parts: pa.Table) -> pa.Table:
            indices = (
                np.arange(self.length, dtype=np.int64) * self.count
                + parts["block"][0].as_py()
            )
            return pa.table({"number": indices, "value": self.add_up(parts)})

        return vector.groupBy("block").applyInArrow(
            expand_block, "number long, value double"
        )

    def add_up(self, parts: pa.Table) -> np.ndarray:
        """Sum the parts of one block into a dense double-precision array."""
        totals = np.zeros(self.length)
        for part in parts.to_pylist():
            positions = (
                slice(None)
                if part["positions"] is None
                else unpack_deltas(part["positions"])
            )
            totals[positions] += unpack(part["values"]) - part["offset"]
        return totals

    def as_parts(self, parts: list[tuple[int, bytes | None, np.ndarray]]) -> pa.Table:
        """Encode (block, packed positions, values) tuples as vector rows.

        Adding a large ``offset`` quantizes the values to the resolution and gives small values identical leading bytes,
        which compress well. The bits of 4/3 alternate, which limits borrow propagation for negative values.
        """
        offset = (
            math.ldexp(4 / 3, math.floor(math.log2(self.resolution)) + FRACTION_BITS)
            if self.resolution
            else 0.0
        )
        blocks, positions, arrays = zip(*parts)
        return pa.table(
            {
                "block": pa.array(blocks, pa.int32()),
                "positions": pa.array(positions, pa.binary()),
                "values": [pack(values + offset) for values in arrays],
                "offset": [offset] * len(parts),
            }
        )


def pack(values: np.ndarray) -> bytes:
    """Compress an array losslessly. Bytes are first grouped by significance (byte shuffle) to improve compression."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return (
        values.dtype.char.encode()
        + len(byte_planes).to_bytes(4)
        + pa.compress(byte_planes, "zstd", asbytes=True)
    )


def unpack(packed: bytes) -> np.ndarray:
    dtype = np.dtype(chr(packed[0]))
    size = int.from_bytes(packed[1:5])
    byte_planes = np.frombuffer(pa.decompress(packed[5:], size, "zstd"), np.uint8)
    return np.stack(np.split(byte_planes, dtype.itemsize), axis=1).ravel().view(dtype)


def pack_deltas(positions: np.ndarray) -> bytes:
    """Delta-encode ``positions`` and compress the small deltas with ``pack``."""
    return pack(np.diff(positions, prepend=0).astype(np.int32))


def unpack_deltas(packed: bytes) -> np.ndarray:
    return unpack(packed).cumsum()
