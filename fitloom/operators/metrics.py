"""Evaluation metrics that compare predictions with labels, overall or per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from fitloom.functions import ColumnOrName, as_column
from fitloom.functions.numeric import percent
from fitloom.functions.scores import cross_entropy


def accuracy(
    df: DataFrame, prediction: ColumnOrName, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_correct`` and ``accuracy`` (a percentage). All rows are weighted equally."""
    n_rows = count("*")
    n_correct = count_if(as_column(prediction) == col(label))
    return df.groupBy(*by).agg(
        n_rows.alias("n_rows"),
        n_correct.alias("n_correct"),
        percent(n_correct, n_rows).alias("accuracy"),
    )


def compute_squared_error(
    df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, the sum of squared errors (``sse``) and the mean squared error (``mse``)."""
    error = (col(prediction) - col(label)) ** 2
    return df.groupBy(*by).agg(
        count(error).alias("n_rows"), F.sum(error).alias("sse"), avg(error).alias("mse")
    )


def compute_multi_head_loss(
    df: DataFrame,
    main_head: str,
    aux_weights: Mapping[str, float],
    label: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean cross-entropy of the main head, with and without the weighted auxiliary losses.

    ``n_rows`` and ``main_loss`` cover all rows; ``n_with_aux`` and ``combined_loss`` cover only
    rows where no auxiliary head is null.
    """
    aux_loss = sum(
        (weight * cross_entropy(head, label) for head, weight in aux_weights.items()),
        lit(0.0),
    )
    losses = df.select(
        *by, cross_entropy(main_head, label).alias("main"), aux_loss.alias("extra")
    )
    return losses.groupBy(*by).agg(
        count("*").alias("n_rows"),
        avg("main").alias("main_loss"),
        count("extra").alias("n_with_aux"),
        avg(col("main") + col("extra")).alias("combined_loss"),
    )
