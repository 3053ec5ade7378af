"""Consecutive row numbering without sorting an entire table or group in a single task.

Rows are divided into ordered blocks. A row's number is its rank within its block plus the total size
of the preceding blocks, so only the small table of block sizes needs a cumulative sum across blocks.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from fitloom.functions import ColumnOrName
from fitloom.functions.draws import random_int64
from fitloom.session import constant_table, materialize, get_shuffle_task_count

POSITION = "position"
GROUP_SIZE = "group_size"

# A table known to have at most this many rows may be sorted in a single task.
MAX_SINGLE_TASK_ROWS = 100_000

_SPAN_BITS_PER_TASK = 7
_MAX_SPAN_BITS = 20

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_PARTITION_SHIFT = 33


def rank_by_counter(
    df: DataFrame, by: Sequence[str], counter_col: str, distinct: bool = False
) -> DataFrame:
    """Add ``position`` and ``group_size``, ordering each group by an integer such as a frame number.

    The counter must be unique within its group, so that a block's span limits its row count. The span
    scales with cluster size, from a few thousand to a million. A sparse 64-bit counter could put
    every row in its own block, so such counters use a second level of blocks.
    With ``distinct``, exact duplicate rows are allowed in the input and are deduplicated.
    """
    span_bits = min(
        _MAX_SPAN_BITS,
        _SPAN_BITS_PER_TASK + get_shuffle_task_count(df.sparkSession).bit_length(),
    )
    nest_bits = (
        (64 - span_bits) // 2 if dict(df.dtypes)[counter_col] == "bigint" else None
    )
    return rank_in_blocks(
        df,
        by,
        shiftright(counter_col, span_bits),
        [counter_col],
        nest_bits=nest_bits,
        distinct=distinct,
    )


def rank_randomly(
    df: DataFrame, key_cols: Sequence[str], seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position`` and ``group_size``, ordering each group by a seeded hash of a unique key."""
    key_hash = random_int64(seed, *key_cols)
    return rank_in_blocks(
        df, by, random_block_id(df.sparkSession, key_hash), [key_hash, *key_cols]
    )


def random_block_id(spark: SparkSession, key_hash: Column) -> Column:
    """Bucket a hash by its leading bits into ordered blocks of equal expected size, a few per task."""
    return shiftright(key_hash, 64 - (4 * get_shuffle_task_count(spark)).bit_length())


def rank_in_blocks(
    df: DataFrame,
    by: Sequence[str],
    block_id: Column,
    order_by: Sequence[ColumnOrName],
    weight: Column | None = None,
    nest_bits: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``position`` and ``group_size``, given a ``block_id`` that is non-decreasing in sort order.

    With ``weight``, each row counts as that many rows and gets the position of the first one.
    With ``nest_bits``, a group's block sizes are summed in parent blocks of ``2**nest_bits`` blocks each.
    With ``distinct``, rows are deduplicated in the same shuffle that partitions them by block.
    """
    weight = lit(1) if weight is None else weight
    # Use one struct as both join key and window key: its fields are null-safe, and both steps share a shuffle.
    keyed_df = df.withColumn(
        "_cell", struct(struct(*by).alias("group"), block_id.alias("block"))
    )
    if distinct:
        keyed_df = keyed_df.repartition("_cell").distinct()
    block_sizes = keyed_df.groupBy(col("_cell").alias("_sized")).agg(
        F.sum(weight).alias("_size")
    )
    block_size = col("_size")
    if nest_bits:
        parent_block_id = shiftright("_sized.block", nest_bits)
        ranked_blocks = rank_in_blocks(
            block_sizes, ["_sized.group"], parent_block_id, ["_sized.block"], block_size
        )
    else:
        group_window = Window.partitionBy("_sized.group")
        block_offset = _exclusive_cumsum(
            block_size, group_window.orderBy("_sized.block")
        )
        ranked_blocks = block_sizes.withColumns(
            {POSITION: block_offset, GROUP_SIZE: F.sum(block_size).over(group_window)}
        )
    offsets_df = ranked_blocks.select(
        col("_sized").alias("_cell"), col(POSITION).alias("_offset"), GROUP_SIZE
    )
    position_in_block = _exclusive_cumsum(
        weight, Window.partitionBy("_cell").orderBy(*order_by)
    )
    ranked_df = keyed_df.join(offsets_df, "_cell", "left").withColumn(
        POSITION, col("_offset") + position_in_block
    )
    return ranked_df.drop("_cell", "_offset")


def _exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )


def add_row_index(
    df: DataFrame, order_by: Sequence[str], start: int = 0, output_col: str = POSITION
) -> DataFrame:
    """Add a consecutive index from ``start``, ordered by columns that uniquely identify each row.

    Spark's range partitions serve as the blocks. Their boundaries are sampled, so the sorted rows
    are materialized once and both the partition sizes and the result are read from that copy.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_id = col("_place")
    with_ids_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    with_ids_df = with_ids_df.withColumn("_block", shiftright(row_id, _PARTITION_SHIFT))
    block_sizes = sorted(with_ids_df.groupBy("_block").count().collect())
    offsets = zip(
        (block_id for block_id, _ in block_sizes),
        accumulate((size for _, size in block_sizes), initial=start),
    )
    offsets_df = broadcast(
        constant_table(df.sparkSession, offsets, "_block bigint, _offset bigint")
    )
    joined_df = with_ids_df.join(offsets_df, "_block")
    return joined_df.select(
        *df.columns, (col("_offset") + row_id % 2**_PARTITION_SHIFT).alias(output_col)
    )
