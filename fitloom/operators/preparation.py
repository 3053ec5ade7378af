"""Preprocessing parameters, fitted in a single scan and stored in one table for reuse on new data."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    percentile,
    rint,
    struct,
)

from fitloom.functions.numeric import finite_or_null
from fitloom.operators.columns import union_tables
from fitloom.operators.encoding import assign_codes
from fitloom.operators.joins import join_lookup, estimate_broadcast_bytes
from fitloom.operators.statistics import MEDIAN_WEIGHT, with_median_weights
from fitloom.session import materialize_with_count, materialize_with_metric

_ENTRY_KEY = ["column_name", "value"]


class Preparation(NamedTuple):
    """A lookup table of ``fitted`` and ``count`` by ``column_name`` and ``value``, with its estimated size in bytes."""

    entries: DataFrame
    n_bytes: int

    @classmethod
    def load(cls, entries: DataFrame) -> "Preparation":
        """Create a ``Preparation`` from previously saved entries."""
        return cls(entries, entries.agg(estimate_broadcast_bytes("value")).first()[0])

    def look_up(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Map ``column`` to its fitted values in ``output_col``. Null and unseen values map to null."""
        lookup = self.entries.where(col("column_name") == column)
        lookup = lookup.select(
            col("value").alias("_value"), "count", col("fitted").alias("_fitted")
        )
        keyed = df.withColumn("_value", col(column).cast("string"))
        joined = join_lookup(
            keyed, lookup.drop("count"), ["_value"], lookup, self.n_bytes
        )
        return joined.withColumn(output_col, col("_fitted")).drop("_value", "_fitted")


def fit_preparation(
    df: DataFrame,
    means: Mapping[str, str],
    medians: Mapping[str, str],
    categories: Sequence[str],
) -> Preparation:
    """Fit group means, exact group medians rounded half to even, and category codes in a single scan.

    ``means`` and ``medians`` map a grouping column to the column to aggregate. Each column may have only one role.
    """

    def to_struct(name: str) -> Column:
        mean_input, median_input = (
            finite_or_null(spec[name]) if name in spec else lit(None)
            for spec in (means, medians)
        )
        entry = struct(lit(name), col(name), mean_input, median_input)
        return entry.cast(
            "struct<column_name: string, value: string, averaged: double, _value: double>"
        )

    unpivoted = df.select(
        inline(array(*map(to_struct, [*means, *medians, *categories])))
    ).dropna(subset="value")
    counts = unpivoted.groupBy(*_ENTRY_KEY, "_value").agg(
        count("*").alias("count"), avg("averaged").alias("fitted")
    )
    counts, n_counts = materialize_with_count(counts)

    def filter_counts(columns: Sequence[str]) -> DataFrame:
        return counts.where(col("column_name").isin(*columns))

    median = rint(percentile("_value", 0.5, col(MEDIAN_WEIGHT))).alias("fitted")
    fitted = union_tables(
        filter_counts(means),
        with_median_weights(filter_counts(medians), _ENTRY_KEY, n_counts)
        .groupBy(*_ENTRY_KEY)
        .agg(F.sum("count").alias("count"), median),
        assign_codes(filter_counts(categories), n_counts).withColumn(
            "fitted", col("code").cast("double")
        ),
    )
    return Preparation(
        *materialize_with_metric(
            fitted.select(*_ENTRY_KEY, "count", "fitted"),
            estimate_broadcast_bytes("value"),
        )
    )
