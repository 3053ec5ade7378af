"""Distributed matrix products whose inner dimension is the rows of a DataFrame."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr

from fitloom.operators.batches import slice_batches, to_matrix

_ROWS_PER_PRODUCT = 2048


def sum_vectors(column: str, width: int) -> Column:
    """Return an aggregate for the element-wise sum of a vector column."""
    return expr(f"array({', '.join(f'sum(`{column}`[{i}])' for i in range(width))})")


def transposed_product(df: DataFrame, left: str, right: str) -> DataFrame:
    """Compute ``L.T @ R`` as (``i``, ``j``, ``product``) entries, where each input row holds a row of L and of R.

    Matrix rows are numeric arrays or binary values read as unsigned bytes. Each task multiplies its own partition,
    so only one small partial matrix per task is shuffled.
    """

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = 0.0
        for batch in slice_batches(batches, _ROWS_PER_PRODUCT):
            left_rows, right_rows = (
                to_matrix(column).astype(np.float64) for column in batch.columns
            )
            partial = partial + left_rows.T @ right_rows
        if np.ndim(partial):
            i, j = np.indices(partial.shape, np.int32)
            yield pa.record_batch(
                {"i": i.ravel(), "j": j.ravel(), "product": partial.ravel()}
            )

    partials = (
        df.select(left, right)
        .toDF("left", "right")
        .mapInArrow(multiply, "i int, j int, product double")
    )
    return partials.groupBy("i", "j").agg(F.sum("product").alias("product"))


def grouped_transposed_product(
    df: DataFrame, by: Sequence[str], left: str, right: str, shape: tuple[int, int]
) -> DataFrame:
    """Compute ``n_rows`` and ``product`` (``L.T @ R``, a small nested array) per group in one partial aggregation."""
    rows = (
        ", ".join(
            f"sum(double(`{left}`[{i}]) * `{right}`[{j}])" for j in range(shape[1])
        )
        for i in range(shape[0])
    )
    product = array(*(expr(f"array({row})") for row in rows))
    return df.groupBy(*by).agg(count("*").alias("n_rows"), product.alias("product"))
