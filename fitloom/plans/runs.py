"""Training run history: logs, reports, comparisons and checkpoints."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from fitloom.functions.numeric import finite_or_null, is_finite
from fitloom.functions.times import (
    format_duration,
    epoch_seconds,
    seconds_between,
    format_timestamp_label,
)
from fitloom.operators.curves import (
    DEFAULT_VALIDATION_INTERVAL,
    TRAIN,
    VALIDATION,
    mean_loss,
    pooled_accuracy,
    replay_early_stopping,
    setting_or_default,
    aggregate_validation_metrics,
)
from fitloom.operators.ranking import POSITION
from fitloom.operators.selection import take_rows
from fitloom.sources.registry import ModelRegistry
from fitloom.sources.run_store import RunStore
from fitloom.sources.store import Workspace
from fitloom.sources.tables import RECORD_KEYS, read_records, read_table


def format_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each run with its optimizer and start time, and format its duration.

    ``elapsed`` is null for runs with no end time.
    """
    return read_table(spark, data_dir, "training_runs").select(
        "run_id",
        concat_ws("_", "optimizer", format_timestamp_label("started_at")).alias(
            "run_label"
        ),
        format_duration("started_at", "ended_at").alias("elapsed"),
    )


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the batch log into per-epoch metrics for each run.

    Returns one row for epoch 1 and for each multiple of the run's validation interval, with training
    and validation loss and accuracy, and the epochs per second since the run started.
    """
    batches = read_records(spark, data_dir, "batch_log").where(
        col("phase").isin(TRAIN, VALIDATION)
    )
    metrics = {
        f"{phase}_{name}": metric_fn(phase)
        for phase in (TRAIN, VALIDATION)
        for name, metric_fn in {"loss": mean_loss, "accuracy": pooled_accuracy}.items()
    }
    epochs = batches.groupBy("run_id", "epoch_no").agg(
        F.max("logged_at").alias("finished_at"),
        *(expr.alias(name) for name, expr in metrics.items()),
    )

    epoch = col("epoch_no")
    interval = setting_or_default("validation_interval", DEFAULT_VALIDATION_INTERVAL)
    with_runs = epochs.join(read_table(spark, data_dir, "training_runs"), "run_id")
    elapsed_seconds = seconds_between("started_at", "finished_at")
    throughput = when(elapsed_seconds > 0, epoch / elapsed_seconds).alias(
        "epochs_per_second"
    )
    return with_runs.where((epoch == 1) | (epoch % interval == 0)).select(
        "run_id", epoch, *metrics, throughput
    )


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping on each run's validation losses to find its best epoch and stopping epoch.

    This identifies runs that trained longer than necessary. See ``replay_early_stopping`` for the
    stopping criterion.
    """
    validation_metrics = aggregate_validation_metrics(
        read_records(spark, data_dir, "batch_log", ["loss"])
    )
    return replay_early_stopping(
        validation_metrics, read_table(spark, data_dir, "training_runs")
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best validation result per project, technique and setting.

    The techniques are optimizer, weight decay, dropout and normalization. A run is included for each
    technique it has a recorded setting for. Validation results with a diverged loss are ignored.
    """
    batches = read_records(
        spark, data_dir, "batch_log", ["n_samples", "loss", "n_correct"]
    )
    validation_metrics = aggregate_validation_metrics(
        batches, pooled_accuracy().alias("accuracy")
    ).where(isnotnull("loss"))
    # Structs compare in field order: lowest loss first, with ties broken by lowest run id, then earliest epoch.
    best_per_run = validation_metrics.groupBy("run_id").agg(
        F.min(struct("loss", "run_id", "epoch_no", "accuracy")).alias("best")
    )
    settings = {
        "optimizer": col("optimizer"),
        "normalization": col("normalization"),
        "dropout": when(col("dropout"), "Dropout").when(~col("dropout"), "No-Dropout"),
        "weight_decay": when(
            is_finite("weight_decay"), format_string("%.3f", "weight_decay")
        ),
    }
    runs = best_per_run.join(
        read_table(spark, data_dir, "training_runs"), "run_id"
    ).withColumns(settings)
    unpivoted = runs.unpivot(
        ["project", "best"], list(settings), "technique", "setting"
    ).where(isnotnull("setting"))
    best = F.min("best")
    return unpivoted.groupBy("project", "technique", "setting").agg(
        F.count("*").alias("n_runs"),
        best["run_id"].alias("best_run_id"),
        best["epoch_no"].alias("best_epoch"),
        best["loss"].alias("best_loss"),
        best["accuracy"].alias("best_accuracy"),
    )


def take_row_range(
    spark: SparkSession, data_dir: str, *, offset: int | None = None, count: int = 2048
) -> DataFrame:
    """Return one page of the batch log in timestamp order, without a global sort.

    The page starts at ``offset``, which defaults to the middle of the log.
    """
    batches = read_records(spark, data_dir, "batch_log", ["loss", "logged_at"])
    start = (lambda n_rows: n_rows // 2) if offset is None else offset
    page = take_rows(
        batches,
        ["logged_at", *RECORD_KEYS["batch_log"]],
        start,
        count,
        epoch_seconds("logged_at"),
    )
    return page.select(col(POSITION).alias("row_no"), *batches.columns)


def log_run_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, periods: int = 2
) -> DataFrame:
    """Backfill a run store from the batch log, one period at a time, and summarize each stored run.

    Appends are idempotent, so the job can safely be rerun after an interruption.
    Use ``RunStore.read_run`` to read a single run's batches and settings.
    """
    store = RunStore(Workspace(spark, out_dir, "log_run_metrics"))
    store.record_settings(read_table(spark, data_dir, "training_runs"))
    for period_df in _split_by_period(
        read_table(spark, data_dir, "batch_log"), "logged_at", periods
    ):
        store.append(period_df)

    metrics = {
        "n_records": F.count("*"),
        "n_bad_loss": count_if(isnull(finite_or_null("loss"))),
        "last_epoch": F.max("epoch_no"),
        "last_logged_at": F.max("logged_at"),
    }
    run_summaries = (
        store.batches()
        .groupBy("run_id")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    with_settings = run_summaries.join(store.settings(), "run_id", "left")
    return with_settings.select(
        "run_id", "project", "optimizer", "learning_rate", "batch_size", *metrics
    )


def publish_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, periods: int = 2
) -> DataFrame:
    """Publish all saved checkpoints to the ``models`` registry, one period at a time, and return its summary.

    The summary has one row per run, for its latest checkpoint. ``is_latest`` flags the latest in each
    project, and ``n_params`` and ``abs_sum`` fingerprint the stored parameters.
    """
    registry = ModelRegistry(
        spark, Workspace(spark, out_dir, "publish_models").path("models")
    )
    for period_df in _split_by_period(
        read_table(spark, data_dir, "saved_models"), "saved_at", periods
    ):
        registry.publish(period_df)
    return registry.summary()


def _split_by_period(
    df: DataFrame, timestamp_column: str, periods: int
) -> Iterator[DataFrame]:
    """Split rows into consecutive, equal-length periods, so an interrupted backfill loses at most one period."""
    if periods < 1:
        raise ValueError(f"periods must be positive, not {periods}")
    min_timestamp = F.min(timestamp_column)
    span = (
        F.max(timestamp_column) - F.min(timestamp_column) + F.expr("INTERVAL 1 SECOND")
    )
    # Collect the bounds as strings to avoid time zone conversion.
    bounds = df.agg(
        *(
            (min_timestamp + span * step / periods).cast("string")
            for step in range(periods + 1)
        )
    ).first()
    for start, end in pairwise(lit(bound).cast("timestamp_ntz") for bound in bounds):
        yield df.where((col(timestamp_column) >= start) & (col(timestamp_column) < end))
