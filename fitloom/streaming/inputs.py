"""Streaming reads and deduplication for the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.batches import deduplicate_locally
from fitloom.sources.tables import SCHEMAS


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` as a file stream, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A plain path must be a directory, so use a glob to also support a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late the duplicates arrive."""
    return deduplicate_locally(stream_df, key).dropDuplicates(list(key))
