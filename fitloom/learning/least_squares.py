"""Linear and polynomial least squares in one pass over the data.

Uses tall-skinny QR (Demmel et al., 2012): each task reduces its partition to an R factor, and the
factors are merged the same way. Unlike the normal equations, this does not square the condition
number. It also handles collinear features and yields the residual without a second pass.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, spark_partition_id

from fitloom.functions import ColumnOrName
from fitloom.operators.batches import slice_batches, to_arrow, to_matrix
from fitloom.session import get_shuffle_task_count

_QR_BLOCK_ROWS = 4096
_RANK_TOLERANCE = 1e-12


class LinearFit(NamedTuple):
    """A least-squares result: row count, coefficients (intercept first) and sum of squared errors."""

    n_rows: int
    coefficients: list[float] | None
    sse: float | None


def fit_linear(
    df: DataFrame, features: Sequence[ColumnOrName], label_col: str
) -> LinearFit:
    """Regress ``label_col`` on finite features. If the solution is not unique, return one of the minimizers."""
    augmented_row = array(lit(1.0), *features, label_col).cast("array<double>")
    rows_df = df.select(
        augmented_row.alias("row"), lit(1).cast("bigint").alias("n_rows")
    )
    # Keep each factor's rows in one partition: a retried task produces an equivalent factor, not an identical one.
    task_factors_df = rows_df.mapInArrow(_qr_reduce, rows_df.schema).withColumn(
        "task", spark_partition_id()
    )
    repartitioned_df = task_factors_df.repartition(
        math.isqrt(get_shuffle_task_count(df.sparkSession)), "task"
    )
    factors_df = repartitioned_df.mapInArrow(_qr_reduce, rows_df.schema)
    merged = next(_qr_reduce(factors_df.toArrow().to_batches()), None)
    if merged is None:
        return LinearFit(0, None, None)

    r_factor = to_matrix(merged["row"])
    inputs, target = r_factor[:, :-1], r_factor[:, -1]
    scales = np.linalg.norm(inputs, axis=0)
    scales[scales == 0] = 1
    coefficients = (
        np.linalg.lstsq(inputs / scales, target, rcond=_RANK_TOLERANCE)[0] / scales
    )
    sse = float(np.sum((inputs @ coefficients - target) ** 2))
    return LinearFit(merged["n_rows"].sum().as_py(), coefficients.tolist(), sse)


def fit_polynomial(df: DataFrame, x_col: str, y_col: str, degree: int) -> LinearFit:
    """Fit a polynomial, constant term first. Coefficients and SSE are None if ``x_col`` has too few distinct values."""
    fit = fit_linear(df, [col(x_col) ** power for power in range(1, degree + 1)], y_col)
    is_determined = df.select(x_col).distinct().limit(degree + 1).count() > degree
    return fit if is_determined else LinearFit(fit.n_rows, None, None)


def _qr_reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce the input rows to an R factor that defines the same least-squares problem."""
    r_factors, n_rows = [], 0
    for batch in slice_batches(batches, _QR_BLOCK_ROWS):
        r_factors = [
            np.linalg.qr(np.vstack([*r_factors, to_matrix(batch["row"])]), mode="r")
        ]
        n_rows += batch["n_rows"].sum().as_py()
    for r_factor in r_factors:
        counts = [n_rows] + [0] * (len(r_factor) - 1)
        yield pa.record_batch(
            {"row": to_arrow(r_factor, pa.list_(pa.float64())), "n_rows": counts}
        )
