"""Run streaming queries with exactly-once writes to stored tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fitloom.session import single_machine_settings
from fitloom.sources.store import StoredTable, Workspace

# Use RocksDB because, without a watermark, state is never evicted and would outgrow the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """The maximum number of files per micro-batch and an optional trigger interval, such as ``"1 minute"``."""

    files_per_batch: int = 1000
    every: str | None = None


def run_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    process_batch: Callable[[DataFrame, int], None],
    pace: TriggerConfig,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing offsets and state in the workspace.

    After an interruption, Spark replays the last micro-batch with the same batch ID. Using it as the
    delivery ID of every write therefore gives exactly-once semantics.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _apply_default_settings(
        stream_df.sparkSession,
        _STATE_STORE_DEFAULTS | single_machine_settings(stream_df.sparkSession),
    ):
        query = writer.start(checkpointLocation=workspace.path("stream_state"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def store_stateful_batch(table: StoredTable, batch: DataFrame, batch_no: int) -> None:
    """Write a stateful micro-batch idempotently. An already stored batch must still run to commit its state."""
    if table.has_delivery(batch_no):
        batch.write.format("noop").mode("append").save()
    else:
        table.append(batch, batch_no)


def read_or_empty(table: StoredTable, template_df: DataFrame) -> DataFrame:
    """Read the table, or return an empty DataFrame with the schema of ``template_df`` if it has no commits."""
    return (
        table.read()
        if table.exists()
        else table.spark.createDataFrame([], template_df.schema)
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query keeps the values it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
