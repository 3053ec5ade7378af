"""Column moments and exact group statistics. Null, NaN and infinite values are skipped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    percentile,
    posexplode,
    spark_partition_id,
    try_divide,
    when,
)

from fitloom.functions.numeric import finite_or_null, integer_divide
from fitloom.operators.ranking import (
    GROUP_SIZE,
    MAX_SINGLE_TASK_ROWS,
    POSITION,
    rank_in_blocks,
)
from fitloom.session import materialize, materialize_with_count

MEDIAN_WEIGHT = "_votes"


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, min, max, mean, and population and sample variance, in one scan."""
    finite_df = df.select(
        *(
            finite_or_null(name).cast("double").alias(f"c{i}")
            for i, name in enumerate(columns)
        )
    )
    summary_exprs = (
        expr(
            f"struct(count({c}) AS n_values, min({c}) AS min_value, max({c}) AS max_value,"
            f" avg({c}) AS mean_value, var_pop({c}) AS var_population)"
        )
        for c in finite_df.columns
    )
    summary_map = map_from_arrays(lit(list(columns)), array(*summary_exprs))
    summary_df = finite_df.agg(summary_map.alias("summaries")).select(
        explode("summaries").alias("column_name", "summary")
    )
    return _with_variances(
        summary_df.select("column_name", "summary.*"), col("var_population")
    )


def merge_moments(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the ``compute_column_moments`` results of two disjoint datasets into the moments of their union."""
    partial_moments = left.unionByName(right)
    count = col("n_values")
    mean = col("mean_value")
    window = Window.partitionBy("column_name")
    partial_moments = partial_moments.withColumn(
        "_mean", try_divide(F.sum(count * mean).over(window), F.sum(count).over(window))
    )
    merged_df = partial_moments.groupBy("column_name").agg(
        F.sum(count).alias("n_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.max("_mean").alias("mean_value"),
        F.sum(count * (col("var_population") + (mean - col("_mean")) ** 2)).alias(
            "_squares"
        ),
    )
    return _with_variances(merged_df, try_divide("_squares", count)).drop("_squares")


def _with_variances(moments: DataFrame, var_population: Column) -> DataFrame:
    # Rounding error can give a constant column a tiny nonzero variance, which would inflate its z-scores.
    var_population = when(col("min_value") == col("max_value"), 0.0).otherwise(
        var_population
    )
    count = col("n_values")
    var_sample = when(count > 1, var_population * count / (count - 1))
    return moments.withColumns(
        {"var_population": var_population, "var_sample": var_sample}
    )


def compute_group_stats(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    max_task_rows: int = MAX_SINGLE_TASK_ROWS,
) -> DataFrame:
    """Compute ``n_rows`` and each column's ``_mean`` and exact ``_median`` per group, dropping rows with null keys.

    Rows are first aggregated to a count per distinct value. A small result goes directly to Spark's exact
    percentile. Otherwise a distributed sort finds each group's middle values first, so that even a
    high-cardinality group is never collected in a single task.
    """
    unpivoted_values = posexplode(
        array(*(finite_or_null(name).cast("double") for name in columns))
    ).alias("_column", "_value")
    value_counts = (
        df.dropna(subset=list(by))
        .select(*by, unpivoted_values)
        .groupBy(*by, "_column", "_value")
        .count()
    )
    value_counts, n_distinct = materialize_with_count(value_counts)
    value_counts = with_median_weights(
        value_counts, [*by, "_column"], n_distinct, max_task_rows
    )

    count = col("count")
    agg_exprs = [F.sum(when(col("_column") == 0, count)).alias("n_rows")]
    for i, name in enumerate(columns):
        value = when(col("_column") == i, col("_value"))
        agg_exprs.append(
            (F.sum(value * count) / F.sum(when(value.isNotNull(), count))).alias(
                f"{name}_mean"
            )
        )
        agg_exprs.append(
            percentile(value, 0.5, col(MEDIAN_WEIGHT)).alias(f"{name}_median")
        )
    return value_counts.groupBy(*by).agg(*agg_exprs)


def with_median_weights(
    value_counts: DataFrame,
    by: list[str],
    n_distinct: int,
    max_task_rows: int = MAX_SINGLE_TASK_ROWS,
) -> DataFrame:
    """Add a weight for each ``_value`` in ``value_counts`` so that a weighted percentile gives its group's median.

    Up to ``max_task_rows`` rows, the weight is ``count``. Above that, it is zero except for the one or two middle values.
    """
    if n_distinct <= max_task_rows:
        return value_counts.withColumn(MEDIAN_WEIGHT, col("count"))
    partitioned_df = materialize(
        value_counts.repartitionByRange(*by, "_value").withColumn(
            "_block", spark_partition_id()
        )
    )
    non_null_count = when(isnull("_value"), 0).otherwise(col("count"))
    start = col(POSITION)
    group_size = col(GROUP_SIZE)
    is_middle = (start + non_null_count > integer_divide(group_size - 1, 2)) & (
        start <= integer_divide(group_size, 2)
    )
    ranked_df = rank_in_blocks(
        partitioned_df, by, col("_block"), ["_value"], non_null_count
    )
    return ranked_df.withColumn(MEDIAN_WEIGHT, is_middle.cast("bigint"))
