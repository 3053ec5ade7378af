"""Distributed directory listing and file reading on the executors.

Spark's ``binaryFile`` source keeps the full listing on the driver, and skips empty files and names that start with a
dot or an underscore. For jobs that must account for every file, this module traverses the directory breadth-first
using PyArrow's file systems: local or mounted, HDFS, S3, GCS and Azure.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, xxhash64

from fitloom.operators.columns import union_tables
from fitloom.session import (
    constant_table,
    materialize_with_metric,
    get_shuffle_task_count,
)
from fitloom.sources import filesystem

_TASK_BYTES = 64 * 2**20
_BATCH_BYTES = 8 * 2**20
# Opening a file costs about as much as reading this many bytes.
_FILE_OPEN_COST_BYTES = 2**16
_LISTING_SCHEMA = pa.schema({"file_path": pa.string(), "n_bytes": pa.int64()})


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the relative ``file_path`` and ``n_bytes`` of every file under ``folder``."""
    qualified_path = filesystem.qualify_path(spark, folder)

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = open_folder(qualified_path)
        for subfolder in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            entries = arrow_fs.get_file_info(fs.FileSelector(root + subfolder))
            entries = [
                entry
                for entry in entries
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            yield pa.record_batch(
                [
                    [e.path.removeprefix(root) for e in entries],
                    [e.size for e in entries],
                ],
                _LISTING_SCHEMA,
            )

    listings = []
    subfolders = constant_table(spark, [("",)], "file_path string")
    n_subfolders = 1
    while n_subfolders:
        repartitioned = subfolders.repartition(
            min(n_subfolders, get_shuffle_task_count(spark)), "file_path"
        )
        listing = repartitioned.mapInArrow(
            list_entries, "file_path string, n_bytes bigint"
        )
        listing, n_subfolders = materialize_with_metric(
            listing, count_if(isnull("n_bytes"))
        )
        listings.append(listing.dropna())
        subfolders = listing.where(isnull("n_bytes"))
    return union_tables(*listings)


def read_listed_files(listing: DataFrame, folder: str) -> DataFrame:
    """Read the files in a ``list_folder`` result as ``file_id`` (a path hash), ``file_path`` and ``file_bytes``."""
    qualified_path = filesystem.qualify_path(listing.sparkSession, folder)

    def read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = open_folder(qualified_path)
        for batch in batches:
            rows, n_bytes = [], 0
            for file_no, path in enumerate(batch["file_path"].to_pylist(), 1):
                with arrow_fs.open_input_file(root + path) as file:
                    rows.append({"file_path": path, "file_bytes": file.readall()})
                    n_bytes += file.size()
                if n_bytes >= _BATCH_BYTES or file_no == len(batch):
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, n_bytes = [], 0

    total_cost_bytes = (
        listing.agg(F.sum(col("n_bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    n_tasks = max(
        math.ceil(total_cost_bytes / _TASK_BYTES),
        listing.sparkSession.sparkContext.defaultParallelism,
    )
    files = listing.repartition(n_tasks, "file_path").mapInArrow(
        read_contents, "file_path string, file_bytes binary"
    )
    return files.select(xxhash64("file_path").alias("file_id"), "*")


def open_folder(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Convert a qualified Hadoop path to a PyArrow file system and a directory path with a trailing slash."""
    if qualified_path.startswith("file:"):
        arrow_fs = fs.LocalFileSystem()
        path = qualified_path.removeprefix("file:")
    else:
        arrow_fs, path = fs.FileSystem.from_uri(
            qualified_path.replace("s3a://", "s3://", 1)
        )
    return arrow_fs, path.rstrip("/") + "/"
