"""Group-wise imputation of missing values.

Fitting and applying are separate steps. Fitting computes the fill values once, as a table of the
grouping columns and ``fill_value``, which can be persisted and applied to new data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, percentile_approx, rint

from fitloom.functions.numeric import finite_or_null
from fitloom.operators.joins import join_lookup
from fitloom.operators.statistics import compute_group_stats
from fitloom.session import checkpoint

FILL_VALUE = "fill_value"


def fit_group_means(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the mean of each group, excluding rows with a null grouping key."""
    return checkpoint(
        df.dropna(subset=list(by))
        .groupBy(*by)
        .agg(avg(finite_or_null(column)).alias(FILL_VALUE))
    )


def fit_group_medians(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the exact median of each group, rounded half to even."""
    return checkpoint(
        compute_group_stats(df, by, [column]).select(
            *by, rint(f"{column}_median").alias(FILL_VALUE)
        )
    )


def fit_approximate_medians(
    df: DataFrame, column: str, by: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Approximate each group's median to within ``rank_error``, in one pass with a small quantile sketch.

    The sketch's result depends on merge order, so it is checkpointed before use:
    a retried task must see the same median as the other tasks.
    """
    median = percentile_approx(finite_or_null(column), 0.5, round(1 / rank_error))
    return checkpoint(
        df.dropna(subset=list(by)).groupBy(*by).agg(median.alias(FILL_VALUE))
    )


def fill_from_groups(
    df: DataFrame, column: str, fill_values: DataFrame, keep_as: str | None = None
) -> DataFrame:
    """Replace null, NaN and infinite values with their group's fill value, or null if it has none.

    If ``keep_as`` is set, the fill value is also returned in a column with that name.
    """
    by = [name for name in fill_values.columns if name != FILL_VALUE]
    imputed = join_lookup(df, fill_values, by).withColumn(
        column, coalesce(finite_or_null(column), FILL_VALUE)
    )
    return (
        imputed.withColumnRenamed(FILL_VALUE, keep_as)
        if keep_as
        else imputed.drop(FILL_VALUE)
    )
