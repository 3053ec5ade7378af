"""Joins that handle skewed keys."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
)

from fitloom.session import get_shuffle_task_count

BROADCAST_MAX_BYTES = 16 * 2**20
BROADCAST_MAX_ROWS = 250_000

_HASH_ROW_OVERHEAD_BYTES = 48
_SALTS_PER_TASK = 4


def estimate_broadcast_bytes(*columns: str) -> Column:
    """Return an aggregate that estimates the in-memory size of these columns as a broadcast hash table."""
    row_bytes = octet_length(struct(*columns).cast("string")) + _HASH_ROW_OVERHEAD_BYTES
    return coalesce(F.sum(row_bytes), lit(0))


def hint_build_side(keys: DataFrame, n_rows: int) -> DataFrame:
    """Hint a narrow table of ``n_rows`` rows as the build side of a hash join with a wide table.

    A small table is broadcast to avoid shuffling the wide rows. Otherwise, a shuffle hash join avoids sorting them.
    """
    return (
        broadcast(keys) if n_rows <= BROADCAST_MAX_ROWS else keys.hint("shuffle_hash")
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    key_counts: DataFrame | None = None,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left-join a lookup table with one or a few rows per join key. Null keys never match.

    Unless ``lookup_bytes`` is given, the lookup is scanned to estimate its size, so persist it if it is expensive
    to compute. A small lookup is broadcast to avoid shuffling ``df``. A large one uses a salted join;
    pass ``key_counts`` (the key columns and ``count``) to avoid counting the keys of ``df``.
    """
    if lookup_bytes is None:
        lookup_bytes = lookup.agg(estimate_broadcast_bytes(*lookup.columns)).first()[0]
    if lookup_bytes <= BROADCAST_MAX_BYTES:
        joined = df.join(broadcast(lookup), list(on), "left")
    else:
        joined = _salted_join(
            df,
            lookup,
            list(on),
            df.groupBy(*on).count() if key_counts is None else key_counts,
        )
    return joined.select(
        *df.columns, *(name for name in lookup.columns if name not in on)
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: list[str], key_counts: DataFrame
) -> DataFrame:
    """Left-join with salting to distribute hot keys and null keys across tasks.

    The k-th most frequent key has at most 1/k of the rows and gets n/k salts, so no salted key has
    more than 1/n of the rows, and only n keys need to be broadcast.
    """
    max_salts = _SALTS_PER_TASK * get_shuffle_task_count(df.sparkSession)
    top_keys = key_counts.orderBy(desc("count")).limit(max_salts).select(*on).toArrow()
    salt_counts = [
        math.ceil(max_salts / rank) for rank in range(1, top_keys.num_rows + 1)
    ]
    hot_keys = broadcast(
        df.sparkSession.createDataFrame(
            top_keys.append_column("_salts", pa.array(salt_counts, pa.int32()))
        )
    )

    has_null_key = array_contains(array(*map(isnull, on)), True)
    n_salts = when(has_null_key, max_salts).otherwise(coalesce("_salts", lit(1)))
    salted_df = df.join(hot_keys, on, "left").withColumn(
        "_salt", pmod(F.hash(*df.columns), n_salts)
    )
    exploded_salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
    salted_lookup = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", exploded_salts
    )
    # The merge hint prevents the planner from auto-broadcasting the lookup based on its small file size.
    return salted_df.drop("_salts").join(
        salted_lookup.drop("_salts").hint("merge"), [*on, "_salt"], "left"
    )


def align_columns(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    labels: tuple[str, str] = ("left_only", "right_only"),
) -> DataFrame:
    """Full outer join two tables with unique keys, adding ``match_status`` to flag unmatched rows."""
    joined = left.withColumn("_left", lit(True)).join(
        right.withColumn("_right", lit(True)), list(on), "full"
    )
    status = (
        when(isnull("_right"), labels[0])
        .when(isnull("_left"), labels[1])
        .otherwise("both")
    )
    return joined.withColumn("match_status", status).drop("_left", "_right")
