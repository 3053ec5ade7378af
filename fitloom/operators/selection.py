"""Row selection by position in a sort order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, percentile_approx, struct

from fitloom.operators.ranking import POSITION, add_row_index
from fitloom.session import materialize_with_count

_SKETCH_ACCURACY = 10_000


def get_first_per_group(df: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` in each group. Each task shuffles only one row per group."""
    value_cols = [name for name in df.columns if name not in by]
    return (
        df.groupBy(*by)
        .agg(min_by(struct(*value_cols), order_by).alias("_first"))
        .select(*by, "_first.*")
    )


def take_rows(
    df: DataFrame,
    order_by: Sequence[str],
    offset: int | Callable[[int], int],
    limit: int,
    sort_value: Column | None = None,
) -> DataFrame:
    """Return up to ``limit`` rows starting at ``offset``, each with its ``position``.

    ``order_by`` must uniquely identify each row. ``offset`` may be a function of the row count.
    ``sort_value`` must be numeric, finite, non-null and non-decreasing in sort order; it defaults to the
    first ``order_by`` column. Its approximate quantiles bound the requested rows, and only that range
    is sorted, whereas ``orderBy().offset()`` would collect all skipped rows in a single task.
    """
    sort_value = (col(order_by[0]) if sort_value is None else sort_value).cast("double")
    df, n_rows = materialize_with_count(df)
    start = offset(n_rows) if callable(offset) else offset
    margin = 2 + 2 * n_rows / _SKETCH_ACCURACY
    probabilities = [
        min(max(rank / max(n_rows, 1), 0.0), 1.0)
        for rank in (start - margin, start + limit + margin)
    ]
    low, high = df.agg(
        percentile_approx(sort_value, probabilities, _SKETCH_ACCURACY)
    ).first()[0] or (0.0, 0.0)
    indexed_df = add_row_index(
        df.where(sort_value.between(low, high)),
        order_by,
        df.where(sort_value < low).count(),
    )
    return indexed_df.where(col(POSITION).between(start, start + limit - 1))
