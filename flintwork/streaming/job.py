"""Base classes for streaming jobs: query lifecycle, checkpoint recovery, console output and sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flintwork.session import (
    SHUFFLE_PARTITIONS_KEY,
    default_settings,
    get_shuffle_partitions,
)
from flintwork.sources.parquet import overwrite_parquet
from flintwork.storage import Folder, scratch_scope
from flintwork.streaming.batch_table import BatchTable, MergeFunction, keep_all

# RocksDB keeps state on executor disks instead of the heap. Changelog checkpointing uploads only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local file system, the default manager spawns several processes for every checkpoint file.
CHECKPOINT_FILE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its ``checkpoint`` and ``output`` directories under ``folder``.

    When restarted with the same folder and source, it resumes from the checkpoint.
    """

    spark: SparkSession
    folder: str

    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally."""
        return stream_df

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far. It can be read while the job is running and from other sessions."""

    def start(
        self, stream_df: DataFrame, interval: str | None = "1 second"
    ) -> StreamingQuery:
        """Start the query with the given trigger ``interval``. If ``None``, process the available data and stop."""
        checkpoint_dir = self._subfolder("checkpoint")
        output_dir = self._subfolder("output")
        if output_dir.exists() and not checkpoint_dir.exists():
            raise FileExistsError(
                f"{output_dir.path} has no checkpoint, so new batches would be mixed into old ones"
            )
        writer = self._writer(self.transform(stream_df)).outputMode(self.output_mode)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        settings = {
            SHUFFLE_PARTITIONS_KEY: get_shuffle_partitions(self.spark),
            **STATE_STORE_SETTINGS,
            **self.settings,
        }
        if checkpoint_dir.scheme == "file":
            settings |= CHECKPOINT_FILE_SETTINGS
        with default_settings(self.spark, settings):
            return writer.option("checkpointLocation", checkpoint_dir.path).start()

    def run(
        self,
        stream_df: DataFrame,
        interval: str | None = "1 second",
        seconds: int | None = None,
    ) -> None:
        """Start the query and block until it finishes or fails, stopping it after ``seconds`` if set."""
        query = self.start(stream_df, interval)
        try:
            query.awaitTermination(seconds)
        finally:
            query.stop()

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.run(stream_df, interval=None)

    @contextmanager
    def running(self, stream_df: DataFrame) -> Iterator[Callable[[], None]]:
        """Run the query within a context, yielding a function that blocks until all available data is written."""
        query = self.start(stream_df, "0 seconds")

        def process_available() -> None:
            # The first call may return because of a source poll that started before the latest data arrived.
            query.processAllAvailable()
            query.processAllAvailable()

        try:
            yield process_available
        finally:
            query.stop()

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with the job's sink."""

    def _subfolder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.folder}/{name}")


@dataclass
class FileSinkJob(StreamJob):
    """Appends finalized rows to Parquet using Spark's file sink, whose metadata log hides uncommitted batches.

    Can be used directly for any stream that supports append mode. Declare a ``schema`` to make empty output readable.
    """

    partition_by: ClassVar[Sequence[str]] = ()
    schema: ClassVar[str | None] = None

    def result(self) -> DataFrame:
        output_df = self.spark.read.load(
            self._subfolder("output").path, "parquet", self.schema
        )
        return (
            output_df
            if self.schema is None
            else output_df.select(*StructType.fromDDL(self.schema).names)
        )

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.format("parquet").option(
            "path", self._subfolder("output").path
        )
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer


@dataclass
class TableJob(StreamJob):
    """Writes each batch to a ``BatchTable`` and prints its first ``preview_rows`` rows."""

    _: KW_ONLY
    preview_rows: int = 0

    @property
    def merge(self) -> MergeFunction:
        """The function used to merge rows across batches."""
        return keep_all

    @cached_property
    def table(self) -> BatchTable:
        return BatchTable(self._subfolder("output"), self.merge)

    def save(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return the written rows. Implementations must be idempotent."""
        write = (
            self.table.replace if self.output_mode == "complete" else self.table.append
        )
        return write(batch_df, batch_id)

    def result(self) -> DataFrame:
        output_df = self.table.read()
        if output_df is None:
            raise FileNotFoundError(f"no batch has been saved under {self.folder} yet")
        return output_df

    def publish(self) -> DataFrame:
        """Export the result as plain Parquet to the job's ``current`` directory, for consumers without this library."""
        return overwrite_parquet(self.result(), self._subfolder("current").path)

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self._handle)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            written_df = self.save(batch_df, batch_id)
        if self.preview_rows:
            print(f"Batch {batch_id}")
            written_df.show(self.preview_rows)


def print_stream(
    stream_df: DataFrame, output_mode: str = "append", num_rows: int = 20
) -> StreamingQuery:
    """Print the first ``num_rows`` rows of each batch to the console without saving any output."""
    checkpoint_dir = Folder.scratch(stream_df.sparkSession, "console")
    writer = stream_df.writeStream.format("console").outputMode(output_mode)
    return writer.options(
        numRows=num_rows, checkpointLocation=checkpoint_dir.path
    ).start()
