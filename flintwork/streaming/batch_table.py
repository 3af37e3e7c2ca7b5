"""A Parquet table that supports idempotent appends, upserts and overwrites from ``foreachBatch``.

Each batch writes a partition named after its ID, so a retry overwrites only its own output, and readers see only
committed partitions. To limit the partition count, every 100 batches are compacted into one partition, every 100
of those into another, and so on. Each row is therefore rewritten once per tier rather than on every compaction.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by
from pyspark.sql.types import LongType, StructType

from flintwork.storage import Folder

BATCH_ID_COLUMN = "batch_id"
COMPACTION_TIERS = ("changes", "packed-1", "packed-2", "packed-3")

# Merges consecutive batches into one table. Takes their rows (including ``BATCH_ID_COLUMN``) and the last batch ID.
MergeFunction = Callable[[DataFrame, int], DataFrame]


def keep_all(rows: DataFrame, last: int) -> DataFrame:
    """Merge append-only batches by keeping every row."""
    return rows.drop(BATCH_ID_COLUMN)


def keep_latest(keys: Sequence[str]) -> MergeFunction:
    """Return an upsert merge function that keeps the latest row per key. Keys must be unique within a batch."""

    def merge(rows: DataFrame, last: int) -> DataFrame:
        value_columns = rows.drop(*keys, BATCH_ID_COLUMN).columns
        return rows.groupBy(*keys).agg(
            *[max_by(name, BATCH_ID_COLUMN).alias(name) for name in value_columns]
        )

    return merge


class BatchTable:
    """A table written either as changes (``append``, combined by ``merge``) or as snapshots (``replace``), never both.

    Superseded partitions are retained for one generation to support in-flight reads and batch retries. Only
    partitions written by this instance are deleted; those from earlier runs are left in place.
    """

    def __init__(
        self, folder: Folder, merge: MergeFunction = keep_all, pack_every: int = 100
    ):
        self.tiers = [folder / name for name in COMPACTION_TIERS]
        self.snapshots = folder / "snapshots"
        self.merge = merge
        self.pack_every = pack_every
        self._schema: StructType | None = None
        self._written: dict[str, Folder] = {}
        self._superseded: list[str] = []

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's changes, run compaction if it is due, and return the written rows."""
        written_df = self._write(rows, self.tiers[0], batch_id)
        tier = max(
            tier
            for tier in range(len(COMPACTION_TIERS))
            if (batch_id + 1) % self.pack_every**tier == 0
        )
        if tier and (
            parts := [
                part for part in self._parts(None) if part[0] in self.tiers[:tier]
            ]
        ):
            self._write(self._merged(parts), self.tiers[tier], batch_id)
            self._supersede(parts)
        return written_df

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Replace the table with a snapshot of ``rows`` and return the written rows."""
        written_df = self._write(rows, self.snapshots, batch_id)
        self._supersede(self._parts(before=batch_id))
        return written_df

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the table, or return ``None`` if there are no committed batches to read.

        Pass the latest batch ID as ``before`` to read the previous version.
        """
        parts = self._parts(before)
        return self._merged(parts) if parts else None

    def appended(self, batch_id: int) -> DataFrame:
        """Return the changes appended by a single recent batch."""
        return self._read(self.tiers[0], [batch_id]).drop(BATCH_ID_COLUMN)

    def _parts(self, before: int | None) -> list[tuple[Folder, list[int]]]:
        """Return the (directory, batch IDs) pairs that cover every batch exactly once, oldest first.

        A compacted partition uses the ID of its last batch.
        """
        if snapshot_ids := self._batch_ids(self.snapshots, before):
            return [(self.snapshots, snapshot_ids[-1:])]
        parts, last_covered_id = [], -1
        for tier in reversed(self.tiers):
            if batch_ids := [
                batch_id
                for batch_id in self._batch_ids(tier, before)
                if batch_id > last_covered_id
            ]:
                parts.append((tier, batch_ids))
                last_covered_id = batch_ids[-1]
        return parts

    def _merged(self, parts: Sequence[tuple[Folder, list[int]]]) -> DataFrame:
        union_df = reduce(
            lambda acc, df: acc.unionByName(df), [self._read(*part) for part in parts]
        )
        batch_ids = [
            batch_id for _, tier_batch_ids in parts for batch_id in tier_batch_ids
        ]
        return (
            self.merge(union_df, batch_ids[-1])
            if len(batch_ids) > 1
            else union_df.drop(BATCH_ID_COLUMN)
        )

    def _supersede(self, parts: Sequence[tuple[Folder, list[int]]]) -> None:
        paths = [path for part in parts for path in self._paths(*part)]
        for path in (self._written.keys() & self._superseded) - set(paths):
            self._written.pop(path).remove()
        self._superseded = paths

    def _write(self, rows: DataFrame, parent: Folder, batch_id: int) -> DataFrame:
        folder = parent / f"{BATCH_ID_COLUMN}={batch_id}"
        folder.write(rows.write.mode("overwrite"))
        self._written[folder.path] = folder
        self._schema = StructType(list(rows.schema)).add(BATCH_ID_COLUMN, LongType())
        return self._read(parent, [batch_id]).drop(BATCH_ID_COLUMN)

    def _read(self, parent: Folder, batch_ids: Sequence[int]) -> DataFrame:
        return parent.spark.read.load(
            self._paths(parent, batch_ids),
            "parquet",
            self._schema,
            basePath=parent.path,
        )

    @staticmethod
    def _paths(parent: Folder, batch_ids: Sequence[int]) -> list[str]:
        return [f"{parent.path}/{BATCH_ID_COLUMN}={batch_id}" for batch_id in batch_ids]

    @staticmethod
    def _batch_ids(parent: Folder, before: int | None) -> list[int]:
        """Return committed batch IDs in ascending order. Writes are sequential, so only the last can be incomplete."""
        names = [
            name
            for name in parent.subfolders()
            if name.startswith(f"{BATCH_ID_COLUMN}=")
        ]
        ids = sorted(int(name.partition("=")[2]) for name in names)
        ids = [batch_id for batch_id in ids if before is None or batch_id < before]
        return (
            ids
            if not ids or (parent / f"{BATCH_ID_COLUMN}={ids[-1]}").is_written()
            else ids[:-1]
        )
