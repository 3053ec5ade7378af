"""Streaming jobs that monitor training runs through the batch log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from fitloom.functions.times import truncate_to_hour
from fitloom.operators.curves import (
    TRAIN,
    VALIDATION,
    replay_early_stopping,
    aggregate_batch_metrics,
    aggregate_validation_metrics,
)
from fitloom.sources.store import Workspace
from fitloom.sources.tables import RECORD_KEYS, read_table
from fitloom.streaming.inputs import deduplicate_stream, stream_table
from fitloom.streaming.runner import (
    TriggerConfig,
    read_or_empty,
    run_stream,
    store_stateful_batch,
)

# Run IDs increase monotonically, so active runs fall into only a few key ranges of this size.
RUNS_PER_RANGE = 1024

_SECONDS_PER_HOUR = 3600


def stream_epoch_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Incrementally update loss and accuracy per run, epoch and phase as batch records arrive.

    Records are deduplicated, and late records update their epoch. Only changed epochs are
    upserted into ``epochs``.
    """
    workspace = Workspace(spark, out_dir, "stream_epoch_metrics")
    key = ["run_id", "epoch_no", "phase"]
    updates_df = aggregate_batch_metrics(
        _stream_batch_records(
            spark, data_dir, pace, ["n_samples", "loss", "n_correct"]
        ),
        key,
    )
    epochs_table = workspace.table("epochs", key=key, range_size=RUNS_PER_RANGE)
    run_stream(updates_df, workspace, partial(store_stateful_batch, epochs_table), pace)
    return read_or_empty(epochs_table, updates_df)


def stream_early_stopping(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Upsert each run's best epoch and early stopping decision into ``decisions``.

    A late batch can change an earlier validation result and every decision after it, so ``checks``
    keeps the full validation history and early stopping is replayed for each run whose results changed.
    """
    workspace = Workspace(spark, out_dir, "stream_early_stopping")
    batch_log_df = _stream_batch_records(spark, data_dir, pace, ["loss"], VALIDATION)
    updates_df = aggregate_validation_metrics(batch_log_df)
    validations_table = workspace.table(
        "checks", key=["run_id", "epoch_no"], range_size=RUNS_PER_RANGE
    )
    decisions_table = workspace.table(
        "decisions", key=["run_id"], range_size=RUNS_PER_RANGE
    )

    def compute_decisions(validations_df: DataFrame) -> DataFrame:
        return replay_early_stopping(
            validations_df, read_table(spark, data_dir, "training_runs")
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        store_stateful_batch(validations_table, batch_df, batch_no)
        updated_runs_df = (
            validations_table.read_delivery(batch_no).select("run_id").distinct()
        )
        affected_ranges_df = validations_table.read_ranges(
            validations_table.ranges_of(batch_no)
        )
        decisions_table.append(
            compute_decisions(
                affected_ranges_df.join(updated_runs_df, "run_id", "left_semi")
            ),
            batch_no,
        )

    run_stream(updates_df, workspace, process_batch, pace)
    return (
        decisions_table.read()
        if decisions_table.exists()
        else compute_decisions(read_or_empty(validations_table, updates_df))
    )


def stream_training_speed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Compute training throughput per project and hour.

    Streaming queries do not support distinct counts, so the report is aggregated from ``epoch_hours``,
    which stores one row per run, epoch and hour. Runs registered late are still joined to their project.
    """
    workspace = Workspace(spark, out_dir, "stream_training_speed")
    batch_log_df = _stream_batch_records(
        spark, data_dir, pace, ["n_samples", "logged_at"], TRAIN
    )
    updates_df = batch_log_df.groupBy(
        "run_id", "epoch_no", truncate_to_hour("logged_at").alias("hour_start")
    ).agg(count("*").alias("n_batches"), F.sum("n_samples").alias("n_samples"))
    epoch_hours_table = workspace.table(
        "epoch_hours",
        key=["run_id", "epoch_no", "hour_start"],
        range_size=RUNS_PER_RANGE,
    )
    run_stream(
        updates_df, workspace, partial(store_stateful_batch, epoch_hours_table), pace
    )

    run_hours_df = (
        read_or_empty(epoch_hours_table, updates_df)
        .groupBy("run_id", "hour_start")
        .agg(
            count("*").alias("n_epochs"),
            *(F.sum(name).alias(name) for name in ("n_batches", "n_samples"))
        )
    )
    return (
        run_hours_df.join(
            read_table(spark, data_dir, "training_runs"), "run_id", "left"
        )
        .groupBy(coalesce("project", lit("unknown")).alias("project"), "hour_start")
        .agg(
            count("*").alias("n_runs"),
            F.sum("n_epochs").alias("n_epochs"),
            F.sum("n_batches").alias("n_batches"),
            (F.sum("n_samples") / _SECONDS_PER_HOUR).alias("samples_per_second"),
        )
    )


def _stream_batch_records(
    spark: SparkSession,
    data_dir: str,
    pace: TriggerConfig,
    columns: Sequence[str],
    phase: str | None = None,
) -> DataFrame:
    """Stream deduplicated batch log records. Filtering by phase first keeps other phases out of the state store."""
    key = RECORD_KEYS["batch_log"]
    stream_df = stream_table(spark, data_dir, "batch_log", pace.files_per_batch).select(
        *key, *columns
    )
    return deduplicate_stream(
        stream_df.where(col("phase") == phase) if phase else stream_df, key
    )
