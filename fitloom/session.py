"""Spark session defaults, shared scratch storage, and materialization and partitioning helpers."""

import math
import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.sources import filesystem

_COSTLY_ROWS_PER_TASK = 4096
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running with ``spark-submit``."""
    builder = SparkSession.builder.appName("fitloom").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in single_machine_settings(spark).items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def single_machine_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode overrides: one shuffle partition per core instead of Spark's 200. Empty on a cluster."""
    n_cores = spark.sparkContext.defaultParallelism
    return (
        {"spark.sql.shuffle.partitions": str(n_cores)}
        if is_single_machine(spark)
        else {}
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session that names none falls back on a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fitloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/fitloom/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in the shared directory and read it back.

    The table survives executor loss, and later reads benefit from column pruning.
    It is deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "scratch")
    df.write.options(**options or {}).parquet(
        scratch_path, mode="errorifexists", partitionBy=list(partition_by)
    )
    filesystem.delete_on_exit(spark, scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the value of an aggregate computed in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, metric.alias("measure"))),
        observation.get["measure"],
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    return materialize_with_metric(df, count("*"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``: a row-based alternative to ``materialize`` for rows too large for batched Parquet reads."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows that can be scanned without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the number of tasks a shuffle stage needs to fully utilize the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_scan_task_count(df: DataFrame) -> int:
    """Return the task count for expensive per-row work on a scan: one per partition, and at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work.

    The shuffle only happens if ``df`` has fewer partitions than there are cores.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *key_cols)
        if df.rdd.getNumPartitions() < n_cores
        else df
    )


def repartition_by_row_count(
    df: DataFrame, *key_cols: str, rows_per_task: int = _COSTLY_ROWS_PER_TASK
) -> DataFrame:
    """Repartition evenly, up to about ``rows_per_task`` rows per task, before work that costs more than a shuffle.

    Scan partitions are balanced by bytes, but a filter can leave all remaining rows in a single partition.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        n_cores * max(1, math.ceil(df.count() / rows_per_task / n_cores)), *key_cols
    )
