"""Row-wise arithmetic, reductions and normalization for feature vector columns."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    forall,
    get,
    lit,
    raise_error,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from fitloom.functions import ColumnOrName, as_column
from fitloom.functions.draws import DEFAULT_SEED, random_uniform
from fitloom.functions.numeric import is_finite

NORMALIZATION_EPSILON = 1e-5

_OPERATIONS = {
    "add": operator.add,
    "subtract": operator.sub,
    "multiply": operator.mul,
    "divide": try_divide,
    "power": F.pow,
}


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``; inside a lambda, Spark would recompute it per element."""
    return get(transform(array(value), func), 0)


def sound(vector: ColumnOrName, size: int) -> Column:
    """Cast the vector to doubles if it contains exactly ``size`` finite numbers; otherwise return null."""
    return when(is_valid_vector(vector, size), as_column(vector).cast("array<double>"))


def is_valid_vector(vector: ColumnOrName, size: int) -> Column:
    """Return true only if the vector contains exactly ``size`` finite numbers."""
    return (F.size(vector) == size) & forall(vector, is_finite)


def elementwise(
    vector: ColumnOrName, operation: str, other: ColumnOrName | float | Sequence[float]
) -> Column:
    """Apply an element-wise operation between a vector and a scalar, a constant vector or another column.

    ``operation`` is add, subtract, multiply, divide or power. Division by zero produces a null
    element, a null vector returns null, and a length mismatch fails the job.
    """
    if operation not in _OPERATIONS:
        raise ValueError(
            f"unknown operation {operation!r}; choose from {', '.join(_OPERATIONS)}"
        )
    op = _OPERATIONS[operation]
    if isinstance(other, int | float):
        return transform(vector, lambda x: op(x, lit(other)))
    if not isinstance(other, ColumnOrName):
        other = lit(list(other))
    length_error = raise_error(f"cannot {operation} vectors of different lengths")
    result = zip_with(vector, other, lambda x, y: op(x, y))
    return when(array_size(vector) != array_size(other), length_error).otherwise(result)


def total(vector: ColumnOrName) -> Column:
    """Return the sum of the elements as a double."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def mean(vector: ColumnOrName) -> Column:
    """Return the mean of the elements, or null for an empty vector."""
    return try_divide(total(vector), F.size(vector))


def variance(
    vector: ColumnOrName, ddof: int, precomputed_mean: Column | None = None
) -> Column:
    """Return the sample (``ddof=1``) or population (``ddof=0``) variance, reusing ``precomputed_mean`` if given."""
    sum_of_squares = let(
        mean(vector) if precomputed_mean is None else precomputed_mean,
        lambda avg: aggregate(
            vector, lit(0.0), lambda acc, x: acc + (x - avg) * (x - avg)
        ),
    )
    return when(F.size(vector) > ddof, sum_of_squares / (F.size(vector) - ddof))


def dot(left: ColumnOrName, right: ColumnOrName | Sequence[float]) -> Column:
    """Return the dot product with another column or a constant vector."""
    return total(elementwise(left, "multiply", right))


def layer_normalize(
    vector: ColumnOrName, epsilon: float = NORMALIZATION_EPSILON
) -> Column:
    """Z-score a vector using the mean and population variance of its own elements."""

    def standardize(avg: Column) -> Column:
        stddev = sqrt(variance(vector, 0, avg) + epsilon)
        return let(stddev, lambda scale: transform(vector, lambda x: (x - avg) / scale))

    return let(mean(vector), standardize)


def one_hot(value: ColumnOrName, depth: int, base: int = 0) -> Column:
    """One-hot encode a value over ``depth`` levels starting at ``base``. Out-of-range values give an all-null array."""
    value = as_column(value)
    valid_value = when(value.between(base, base + depth - 1), value)
    return array(*(valid_value == level for level in range(base, base + depth))).cast(
        "array<int>"
    )


def dropout_mask(
    vector: ColumnOrName, key_cols: Sequence[str], rate: float, seed: int = DEFAULT_SEED
) -> Column:
    """Build a mask whose elements are false with probability ``rate``, seeded by the row key and element index."""
    if not 0 <= rate < 1:
        raise ValueError(f"a dropout rate must lie in [0, 1), not {rate}")
    return transform(
        vector, lambda _, index: random_uniform(seed, *key_cols, index) >= rate
    )


def apply_dropout(vector: ColumnOrName, mask: ColumnOrName, rate: float) -> Column:
    """Apply inverted dropout: zero the dropped elements and rescale the rest to preserve the expected value."""
    return zip_with(
        vector, mask, lambda x, keep: when(keep, x / (1 - rate)).otherwise(0.0)
    )
