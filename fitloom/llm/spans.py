"""Where a pattern matches, and texts rebuilt around the matches, from built-in functions alone."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat_ws,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from fitloom.functions.vectors import let


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """The running totals of an array, by doubling strides. Appending to a folded array would take quadratic time."""

    def widen(totals: Column, stride: Column) -> Column:
        return transform(
            totals,
            lambda own, i: when(
                i >= stride, combine(own, totals[i - stride])
            ).otherwise(own),
        )

    def scan(items: Column) -> Column:
        exponents = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            items,
            widen,
        )

    return let(values, scan)


def compute_spans(gaps: Column, values: Column) -> Column:
    """The ``start``, ``end`` and ``value`` of each value in a text that alternates gaps and values, in code points."""
    steps = zip_with(
        F.slice(gaps, 1, size(values)),
        values,
        lambda gap, value: length(gap) + length(value),
    )

    def span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    return zip_with(values, prefix_scan(steps), span)


def find_match_spans(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that cannot match nothing, as ``placed`` gives them."""

    def located(values: Column) -> Column:
        return when(
            size(values) > 0, compute_spans(split(text, pattern), values)
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), located)


def interleave_text(gaps: Column, values: Column) -> Column:
    """The text that alternates gaps and values. What is left of the longer list comes last."""
    return array_join(
        zip_with(gaps, values, lambda gap, value: concat_ws("", gap, value)), ""
    )
