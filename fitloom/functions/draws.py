"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand``, results are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from fitloom.functions import ColumnOrName

DEFAULT_SEED = 0


def random_int64(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(lit(seed), *key_cols)


def random_uniform(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_int64(seed, *key_cols), 11) / float(2**53)
