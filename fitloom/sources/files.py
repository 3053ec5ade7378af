"""Reading raw files as rows of ``file_id``, ``file_path`` and ``file_bytes``."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.sources import filesystem
from fitloom.sources.folders import list_folder, read_listed_files
from fitloom.sources.tables import read_table

_WILDCARDS = {"**": ".*", "*": "[^/]*"}


def path_matches(pattern: str) -> Column:
    """Match ``file_path`` against a case-sensitive glob. ``*`` matches within one directory; ``**`` is recursive."""
    tokens = re.split(r"(\*\*?)", pattern)
    regex = "".join(_WILDCARDS.get(token) or re.escape(token) for token in tokens)
    path = col("file_path")
    # The prefix filter is pushed down to the Parquet scan, where it skips entire row groups.
    return path.startswith(tokens[0]) & path.rlike(rf"(?s)\A{regex}\z")


def read_files(spark: SparkSession, data_dir: str, pattern: str) -> DataFrame:
    """Read files matching ``pattern`` from the ``data_files`` table if it exists, else directly from ``data_dir``."""
    if filesystem.exists(spark, f"{data_dir}/data_files.parquet"):
        return read_table(spark, data_dir, "data_files").where(path_matches(pattern))
    return read_listed_files(
        list_folder(spark, data_dir).where(path_matches(pattern)), data_dir
    )
