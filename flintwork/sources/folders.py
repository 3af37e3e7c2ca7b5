"""Read whole text files from a root folder with one subfolder per library."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from flintwork.operators.user_functions import flat_map
from flintwork.session import get_shuffle_partitions
from flintwork.sources.literals import empty_table, from_values

FILES_PER_BATCH = 100


def read_library_folders(
    spark: SparkSession, root: str, suffix: str = ".py"
) -> DataFrame:
    """Read the files ending in ``suffix`` from each folder under ``root``, non-recursively, one row per file.

    Returns ``library_id`` (the folder's name), ``file_name`` and ``content``, decoded as UTF-8. ``root`` is a
    shared path or any URI that Arrow can open.

    Spark's built-in file sources skip names that start with an underscore or a dot, such as ``__init__.py``,
    so this uses Arrow instead. The driver lists only the folders; executors list and read the files.
    """
    file_system, base_path = pyarrow.fs.FileSystem.from_uri(
        root if "://" in root else Path(root).absolute()
    )

    def list_entries(folder: str, file_type: pyarrow.fs.FileType) -> list[str]:
        entries = file_system.get_file_info(pyarrow.fs.FileSelector(folder))
        return [entry.base_name for entry in entries if entry.type == file_type]

    def list_files(library: str) -> list[str]:
        return [
            name
            for name in list_entries(f"{base_path}/{library}", pyarrow.fs.FileType.File)
            if name.endswith(suffix)
        ]

    def read_file(library: str, file_name: str) -> Iterator[str]:
        with file_system.open_input_stream(
            f"{base_path}/{library}/{file_name}"
        ) as stream:
            yield stream.read().decode("utf-8", errors="replace")

    libraries = list_entries(base_path, pyarrow.fs.FileType.Directory)
    if not libraries:
        return empty_table(spark, "library_id string, file_name string, content string")
    num_partitions = get_shuffle_partitions(spark)
    key_cols = ["library_id", "file_name"]
    folders_df = from_values(spark, libraries, "library_id").repartition(
        num_partitions, "library_id"
    )
    files_df = flat_map(
        folders_df, list_files, ["library_id"], "file_name string", keep=["library_id"]
    )
    return flat_map(
        files_df.repartition(num_partitions, *key_cols),
        read_file,
        key_cols,
        "content string",
        key_cols,
        FILES_PER_BATCH,
    )
