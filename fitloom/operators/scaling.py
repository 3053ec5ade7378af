"""Z-score standardization per table, per group or per row."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from fitloom.operators.batches import map_columns
from fitloom.operators.joins import join_lookup
from fitloom.operators.statistics import compute_column_moments
from fitloom.session import checkpoint

POPULATION, SAMPLE = 0, 1

_LONG_ARRAYS_PER_CALL = 32


def standardize(
    df: DataFrame,
    columns: Sequence[str],
    ddof: int,
    moments: DataFrame | None = None,
    if_constant: float | None = None,
) -> DataFrame:
    """Replace columns with their z-scores, using the ``POPULATION`` or ``SAMPLE`` standard deviation.

    ``moments`` is the output of ``compute_column_moments`` and is computed from ``df`` by default. If a
    column's standard deviation is zero or undefined, its non-null values become ``if_constant``.
    """
    moments = (
        compute_column_moments(df, columns)
        if moments is None
        else moments.where(col("column_name").isin(*columns))
    )
    stats_by_column = {row.column_name: row for row in moments.collect()}
    if missing_cols := [name for name in columns if name not in stats_by_column]:
        raise ValueError(f"no moments were fitted for {', '.join(missing_cols)}")

    def z_score(name: str, stats: Row) -> Column:
        variance = stats.var_sample if ddof == SAMPLE else stats.var_population
        if not variance:
            return when(isnotnull(name), if_constant).cast("double")
        return (col(name) - stats.mean_value) / math.sqrt(variance)

    return df.withColumns(
        {name: z_score(name, stats_by_column[name]) for name in columns}
    )


def standardize_within(
    df: DataFrame,
    vector_col: str,
    vector_size: int,
    by: Sequence[str],
    ddof: int,
    epsilon: float = 0.0,
) -> DataFrame:
    """Standardize each element of a vector column within its group, adding ``epsilon`` to the variance.

    The moments are aggregated and joined back, because a window would process an entire group in one task.
    """
    variance_fn = "var_samp" if ddof == SAMPLE else "var_pop"
    elements = [f"`{vector_col}`[{i}]" for i in range(vector_size)]
    moment_exprs = (
        expr(f"struct(avg({x}) AS mean, {variance_fn}({x}) AS variance)")
        for x in elements
    )
    group_stats = checkpoint(
        df.groupBy(*by).agg(
            array(*moment_exprs).alias("_moments"), count("*").alias("count")
        )
    )
    z_scores = zip_with(
        vector_col,
        "_moments",
        lambda x, m: try_divide(x - m["mean"], sqrt(m["variance"] + epsilon)),
    )
    return (
        join_lookup(df, group_stats.drop("count"), by, group_stats)
        .withColumn(vector_col, z_scores)
        .drop("_moments")
    )


def standardize_rows(df: DataFrame, column: str, ddof: int) -> DataFrame:
    """Replace a column of long, non-empty arrays with each array's ``mean``, ``deviation`` and ``z_scores``.

    The z-scores are null where the standard deviation is zero or undefined.
    """

    def standardize_batch(arrays: pa.ListArray):
        lengths = arrays.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        values = arrays.flatten().to_numpy().astype(np.float64)
        means = np.add.reduceat(values, offsets[:-1]) / lengths
        values -= np.repeat(means, lengths)
        stddevs = np.sqrt(
            np.add.reduceat(values * values, offsets[:-1])
            / np.maximum(lengths - ddof, 1)
        )
        values /= np.repeat(np.where(stddevs > 0, stddevs, 1), lengths)
        return {
            "mean": means,
            "deviation": pa.array(stddevs, mask=lengths <= ddof),
            "z_scores": pa.ListArray.from_arrays(
                offsets, values.astype(np.float32), mask=pa.array(stddevs == 0)
            ),
        }

    output_schema = "mean double, deviation double, z_scores array<float>"
    return map_columns(
        df,
        [column],
        output_schema,
        standardize_batch,
        rows_per_call=_LONG_ARRAYS_PER_CALL,
    )
