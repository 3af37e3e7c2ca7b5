"""Utilities for directories and intermediate results on the cluster's shared file system.

Data that must survive executor loss is stored under the directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from flintwork.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list["Folder"]] = ContextVar("made_in_scope")


class Folder:
    """A path on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made_here = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def scheme(self) -> str:
        return self._file_system.getUri().getScheme()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._location)
        return self

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories, or an empty list if the path does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def write(self, writer: DataFrameWriter) -> None:
        """Write Parquet with the ``_SUCCESS`` marker that ``is_written`` needs, even if the cluster disables it."""
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            "partitionOverwriteMode": "static",
        }
        writer.options(**options).parquet(self.path)
        self._made_here = True

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, overwriting any existing file."""
        with closing(self._file_system.create(self._location, True)) as file:
            file.write(text.encode())

    def read_text(self) -> str:
        with closing(self._file_system.open(self._location)) as file:
            return file.readAllBytes().decode()

    def is_written(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a committed write."""
        return (self / "_SUCCESS").exists()

    def remove(self) -> None:
        """Delete the directory. Only allowed if this instance created it, as scratch space or through ``write``."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made in this run")
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def move_to(self, target: "Folder") -> None:
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Folder":
        """Create a temporary directory in shared storage, deleted when its ``scratch_scope`` or the application ends."""
        folder = cls(
            spark, f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
        ).create()
        folder._remove_on_exit()
        _scoped_folders.get([]).append(folder)
        return folder

    def _remove_on_exit(self) -> None:
        """Take ownership of a newly created directory and register it for deletion on exit."""
        self._made_here = True
        self._file_system.deleteOnExit(self._location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch directories created within the context and delete them on exit."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="flintwork-")
        Folder(spark, root)._remove_on_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def resolve_output_path(spark: SparkSession, path: str | None, prefix: str) -> str:
    """Return ``path`` if provided, otherwise an unused path in a new scratch directory."""
    return path if path is not None else f"{Folder.scratch(spark, prefix).path}/output"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so downstream plans get accurate size statistics and column pruning."""
    path = resolve_output_path(rows.sparkSession, None, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(read_as or rows.schema).parquet(path)


@contextmanager
def persisted(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed from their lineage."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
