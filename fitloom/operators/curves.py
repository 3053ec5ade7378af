"""Training curves: aggregating batch records by epoch and replaying early stopping over them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
)

from fitloom.functions.numeric import finite_or_null, percent
from fitloom.session import checkpoint

# Early stopping: the loss improvement threshold, and the defaults for runs that do not specify settings.
MIN_IMPROVEMENT = 1e-4
DEFAULT_PATIENCE = 10
DEFAULT_VALIDATION_INTERVAL = 10

TRAIN, VALIDATION = "train", "validation"

_SPAN_BITS = 16
_EARLY_STOPPING_STATE_TYPE = "struct<best_epoch: int, best_loss: double, stop_epoch: int, n_checks: int, misses: int>"


def mean_loss(phase: str | None = None) -> Column:
    """Return an aggregate for the unweighted mean batch loss, as trainers report it, optionally for one phase.

    Null losses are ignored. The mean is null if any batch has diverged to NaN or infinity.
    """
    return finite_or_null(avg(_column_for_phase(phase, "loss")))


def pooled_accuracy(phase: str | None = None) -> Column:
    """Return an aggregate for the percentage of correct samples across batches with a non-null ``n_correct``."""
    n_correct = _column_for_phase(phase, "n_correct")
    return percent(
        F.sum(n_correct), F.sum(when(n_correct.isNotNull(), col("n_samples")))
    )


def _column_for_phase(phase: str | None, column: str) -> Column:
    return when(col("phase") == phase, col(column)) if phase else col(column)


def aggregate_batch_metrics(batches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, losses and accuracy per group of distinct batches. ``sample_loss`` is weighted by batch size."""
    loss = col("loss").cast("double")
    size = col("n_samples")
    return batches.groupBy(*by).agg(
        count("*").alias("n_batches"),
        F.sum(size).alias("n_samples"),
        mean_loss().alias("loss"),
        finite_or_null(
            try_divide(F.sum(loss * size), F.sum(when(loss.isNotNull(), size)))
        ).alias("sample_loss"),
        pooled_accuracy().alias("accuracy"),
    )


def aggregate_validation_metrics(batches: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per run and validation epoch, with its ``loss`` and any ``extra_aggs``."""
    validation_batches = batches.where(col("phase") == VALIDATION)
    return validation_batches.groupBy("run_id", "epoch_no").agg(
        mean_loss().alias("loss"), *extra_aggs
    )


def setting_or_default(setting: str, default: int) -> Column:
    """Return a run's integer setting, or ``default`` if it is null or less than 1."""
    return when(col(setting) >= 1, col(setting)).otherwise(default)


def replay_early_stopping(
    checks: DataFrame, runs: DataFrame, min_improvement: float = MIN_IMPROVEMENT
) -> DataFrame:
    """Compute each run's ``best_epoch``, ``best_loss``, ``stop_epoch`` and ``n_checks`` given its ``patience``.

    The first validation check sets the best loss, and only an improvement above ``min_improvement`` updates it.
    A run stops after ``patience`` consecutive checks without an update. A running minimum would wrongly
    count smaller improvements too, so the checks are reduced sequentially in epoch order.

    Checks are collected into spans covering a bounded number of epochs. Nearly every run fits in one span;
    longer runs carry their early stopping state over to the next span.
    """
    span = shiftright("epoch_no", _SPAN_BITS).alias("span")
    curve = sort_array(collect_list(struct("epoch_no", "loss"))).alias("curve")
    span_rank = row_number().over(Window.partitionBy("run_id").orderBy("span"))
    spans = checkpoint(
        checks.groupBy("run_id", span).agg(curve).withColumn("turn", span_rank)
    )

    def get_span_curves(rank: int) -> DataFrame:
        return spans.where(col("turn") == rank).select("run_id", "curve")

    next_state = coalesce(
        aggregate("curve", "decision", _make_early_stopping_reducer(min_improvement)),
        "decision",
    )
    first_spans = get_span_curves(1).join(
        runs.select("run_id", "patience"), "run_id", "left"
    )
    states = first_spans.withColumn(
        "decision", _early_stopping_state(None, None, None, 0, 0)
    ).withColumn("decision", next_state)
    for rank in range(2, 1 + (spans.agg(F.max("turn")).first()[0] or 0)):
        next_spans = states.drop("curve").join(get_span_curves(rank), "run_id", "left")
        states = checkpoint(next_spans.withColumn("decision", next_state))
    return states.select("run_id", "decision.*").drop("misses")


def _make_early_stopping_reducer(
    min_improvement: float,
) -> Callable[[Column, Column], Column]:
    def update_state(state: Column, check: Column) -> Column:
        epoch = check["epoch_no"]
        n_checks = state["n_checks"] + 1
        n_misses = state["misses"] + 1
        is_best = (n_checks == 1) | (
            check["loss"] < state["best_loss"] - min_improvement
        )
        stop_epoch = when(
            n_misses >= setting_or_default("patience", DEFAULT_PATIENCE), epoch
        )
        return (
            when(state["stop_epoch"].isNotNull(), state)
            .when(
                is_best, _early_stopping_state(epoch, check["loss"], None, n_checks, 0)
            )
            .otherwise(
                _early_stopping_state(
                    state["best_epoch"],
                    state["best_loss"],
                    stop_epoch,
                    n_checks,
                    n_misses,
                )
            )
        )

    return update_state


def _early_stopping_state(*fields: Column | int | None) -> Column:
    return struct(*map(lit, fields)).cast(_EARLY_STOPPING_STATE_TYPE)
