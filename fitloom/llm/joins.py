"""Skew-aware join of rows to their groups, where a single key may account for a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    struct,
    when,
    xxhash64,
)

MAX_HOT_KEYS = 10_000


def skew_join_groups(
    df: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    size_col: str,
    total_size: int,
) -> DataFrame:
    """Left-join group attributes onto each row, handling skewed keys.

    ``groups`` has one row per key, and its ``size_col`` sums to at most ``total_size``. Fewer than MAX_HOT_KEYS groups
    can therefore each exceed 1/MAX_HOT_KEYS of the total. These hot groups are broadcast, and their rows are salted to
    spread them evenly across the shuffle join used for all other groups.
    """
    attributes = struct(*(name for name in groups.columns if name not in join_keys))
    is_hot = col(size_col) > total_size / MAX_HOT_KEYS
    hot_groups = groups.where(is_hot).select(*join_keys, attributes.alias("_hot"))
    # With a literal 0, constant folding would remove the salt from the join keys.
    shuffle_groups = groups.select(
        *join_keys, is_hot.cast("long").alias("_salt"), attributes.alias("_other")
    )
    salt = when(isnull("_hot"), 0).otherwise(xxhash64(*df.columns))
    salted = df.join(broadcast(hot_groups), list(join_keys), "left").withColumn(
        "_salt", salt
    )
    joined = salted.join(shuffle_groups, [*join_keys, "_salt"], "left")
    return joined.withColumn("_facts", coalesce("_hot", "_other")).select(
        *df.columns, "_facts.*"
    )
