"""Aggregation of ordered rows into bounded-length arrays: sequences, clips and batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from fitloom.functions.numeric import integer_divide
from fitloom.functions.validation import REASON_COLUMN, first_failure_reason
from fitloom.operators.ranking import GROUP_SIZE, POSITION, rank_by_counter

SEQUENCE = "seq_no"


def assign_sequences(
    df: DataFrame,
    by: Sequence[str],
    counter_col: str,
    length: int,
    distinct: bool = False,
) -> DataFrame:
    """Add ``position``, ``group_size`` and ``seq_no``, chunking each group by row count regardless of counter gaps.

    With ``distinct``, rows are deduplicated first, without an extra shuffle.
    """
    if length < 1:
        raise ValueError(f"length must be positive, not {length}")
    return rank_by_counter(df, by, counter_col, distinct).withColumn(
        SEQUENCE, integer_divide(col(POSITION), length)
    )


def flag_remainder(assigned_df: DataFrame, length: int) -> DataFrame:
    """Set a rejection ``reason`` on rows from ``assign_sequences`` that belong to an incomplete final sequence."""
    is_complete = col(SEQUENCE) < integer_divide(col(GROUP_SIZE), length)
    return assigned_df.withColumn(
        REASON_COLUMN, first_failure_reason({"incomplete last sequence": is_complete})
    )


def collect_ordered_arrays(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], order_by: str = POSITION
) -> DataFrame:
    """Return one row per group, with each column collected into an array sorted by ``order_by``. Nulls are preserved.

    Each group must be small enough to fit in a single row, as when grouping by ``seq_no`` or ``batch_no``.
    """
    sorted_structs = sort_array(
        collect_list(struct(col(order_by).alias("_order"), *columns))
    )
    aggregated_df = df.groupBy(*by).agg(sorted_structs.alias("_steps"))
    return aggregated_df.select(*by, *(f"_steps.{name}" for name in columns))


def to_sequences(
    df: DataFrame, by: Sequence[str], counter_col: str, length: int
) -> DataFrame:
    """Return one row per group and ``seq_no``, with all other columns as arrays. The last sequence may be shorter."""
    value_cols = [name for name in df.columns if name not in by]
    return collect_ordered_arrays(
        assign_sequences(df, by, counter_col, length), [*by, SEQUENCE], value_cols
    )
