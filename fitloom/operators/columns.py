"""Row-wise transformations: unioning tables and deriving, filling, casting and assembling columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    transform,
    try_add,
    when,
)
from pyspark.sql.types import ArrayType

from fitloom.functions.numeric import finite_or_null, safe_cast
from fitloom.functions.text import split_and_strip


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def split_labeled(df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into labeled and unlabeled rows."""
    return df.where(isnotnull(label)), df.where(isnull(label))


def add_sum_column(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    """Add the row-wise sum of ``columns``. The sum is null if any input is null or it overflows."""
    return df.withColumn(output_col, reduce(try_add, map(col, columns)))


def set_where(
    df: DataFrame, column: str, condition: Column, value: object, default: object = None
) -> DataFrame:
    """Set a column where the condition is true. Other rows keep their value, or get ``default`` in a new column."""
    return df.withColumn(
        column,
        when(condition, value).otherwise(
            df[column] if column in df.columns else default
        ),
    )


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinity with null, the only missing-value marker that Spark's aggregates ignore."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Downcast floating-point columns, or the elements of array columns, to the given numeric types."""

    def cast_column(name: str, data_type: str) -> Column:
        if isinstance(df.schema[name].dataType, ArrayType):
            return transform(name, lambda element: safe_cast(element, data_type))
        return safe_cast(name, data_type)

    return df.withColumns(
        {name: cast_column(name, data_type) for name, data_type in types.items()}
    )


def split_to_columns(
    df: DataFrame, column: str, separators: str, output_cols: Sequence[str]
) -> DataFrame:
    """Split a string column on the separator characters and store the stripped parts in ``output_cols``."""
    return df.withColumns(
        dict(zip(output_cols, split_and_strip(column, separators, len(output_cols))))
    )


def assemble_features(
    df: DataFrame, columns: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Replace numeric columns with a single array of doubles, in the given order."""
    return df.withColumn(output_col, array(*columns).cast("array<double>")).drop(
        *(set(columns) - {output_col})
    )
