"""Reproducible splits, shuffles and mini-batches.

Randomness comes from a seeded hash of each row's unique key, so results do not depend on
row order, partitioning or cluster size. Given the same key, sizes and seed, ``split_exactly`` and
``split_into_batches`` assign every row to the same split.
"""

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    raise_error,
    row_number,
    sequence,
    struct,
    when,
)

from fitloom.functions.draws import DEFAULT_SEED, random_int64, random_uniform
from fitloom.functions.numeric import integer_divide
from fitloom.operators.ranking import (
    GROUP_SIZE,
    POSITION,
    random_block_id,
    rank_randomly,
)

SPLIT = "split_name"
BATCH = "batch_no"

Count = int | Column
SizeRule = Callable[[Count], Mapping[str, Count]]


def by_fractions(fractions: Mapping[str, float]) -> SizeRule:
    """Build a size rule that rounds each split down and gives leftover rows to the first splits, one each."""
    exact_fractions = _to_exact_fractions(fractions)

    def compute_sizes(n_rows: Count) -> dict[str, Count]:
        base_sizes = [
            integer_divide(n_rows * frac.numerator, frac.denominator)
            for frac in exact_fractions.values()
        ]
        remainder = n_rows - sum(base_sizes)
        n_splits = len(base_sizes)
        extras = [
            integer_divide(remainder + (n_splits - 1 - i), n_splits)
            for i in range(n_splits)
        ]
        return {
            name: base_size + extra
            for name, base_size, extra in zip(exact_fractions, base_sizes, extras)
        }

    return compute_sizes


def by_holdout(
    fraction: float, names: tuple[str, str] = ("train", "validation")
) -> SizeRule:
    """Build a size rule that gives ``fraction`` of the rows, rounded up, to the second split and the rest to the first."""
    train_fraction = _to_exact_fractions({names[0]: 1 - fraction, names[1]: fraction})[
        names[0]
    ]

    def compute_sizes(n_rows: Count) -> dict[str, Count]:
        train_size = integer_divide(
            n_rows * train_fraction.numerator, train_fraction.denominator
        )
        return {names[0]: train_size, names[1]: n_rows - train_size}

    return compute_sizes


def by_counts(counts: Mapping[str, int]) -> SizeRule:
    """Build a size rule with fixed split sizes, which must sum to the row count."""
    return lambda _: counts


def _to_exact_fractions(fractions: Mapping[str, float]) -> dict[str, Fraction]:
    """Convert floats to exact fractions. In floating point, 0.7 * 90 would round down to 62."""
    exact_fractions = {
        name: Fraction(value).limit_denominator(10**6)
        for name, value in fractions.items()
    }
    if sum(exact_fractions.values()) != 1 or min(exact_fractions.values()) < 0:
        raise ValueError(
            f"fractions must be non-negative and add up to 1, not {dict(fractions)}"
        )
    return exact_fractions


# Standard split ratios.
TRAIN_VAL_TEST_FRACTIONS = {"train": 0.7, "validation": 0.2, "test": 0.1}
TRAIN_VAL_TEST_RULE = by_fractions(TRAIN_VAL_TEST_FRACTIONS)
TRAIN_VAL_RULE = by_fractions({"train": 0.8, "validation": 0.2})


def fit_split(
    df: DataFrame,
    key_cols: Sequence[str],
    size_rule: SizeRule,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return an expression that maps each row's key to a split name, with exact sizes from ``size_rule``.

    Each split is a contiguous range in hash order, so only its upper bound is needed. One scan
    of the keys counts the rows per block, and a second ranks only the blocks that contain a
    split boundary. The table itself is neither shuffled nor sorted.
    """
    key_hash = random_int64(seed, *key_cols)
    sort_key = struct(key_hash.alias("_lot"), *key_cols)
    keys_df = df.select(
        sort_key.alias("place"),
        random_block_id(df.sparkSession, key_hash).alias("block"),
    )
    block_sizes = sorted(keys_df.groupBy("block").count().collect())
    offsets = list(accumulate((count for _, count in block_sizes), initial=0))
    split_sizes = size_rule(offsets[-1])
    if sum(split_sizes.values()) != offsets[-1] or min(split_sizes.values()) < 0:
        raise ValueError(
            f"the sizes {dict(split_sizes)} do not add up to the {offsets[-1]} samples"
        )

    *leading_splits, last_split = [
        name for name, size in split_sizes.items() if size
    ] or list(split_sizes)[-1:]
    boundaries = {}
    for name, end in zip(
        leading_splits, accumulate(split_sizes[name] for name in leading_splits)
    ):
        block_index = bisect_left(offsets, end) - 1
        boundaries[name] = (block_sizes[block_index].block, end - offsets[block_index])
    boundary_keys = (
        _lookup_block_ranks(keys_df, list(boundaries.values())) if boundaries else {}
    )
    sort_key_type = keys_df.schema["place"].dataType
    split_cases = (
        when(
            sort_key <= struct(*map(lit, boundary_keys[boundary])).cast(sort_key_type),
            name,
        )
        for name, boundary in boundaries.items()
    )
    return coalesce(*split_cases, lit(last_split))


def _lookup_block_ranks(
    keys_df: DataFrame, block_ranks: list[tuple[int, int]]
) -> dict[tuple[int, int], tuple]:
    """Look up the sort keys for a small number of (block, rank within block) pairs."""
    block_ids, ranks = zip(*block_ranks)
    rank = row_number().over(Window.partitionBy("block").orderBy("place"))
    matched_df = (
        keys_df.where(col("block").isin(*block_ids))
        .withColumn("rank", rank)
        .where(col("rank").isin(*ranks))
    )
    return {(row.block, row.rank): row.place for row in matched_df.collect()}


def split_exactly(
    df: DataFrame,
    key_cols: Sequence[str],
    size_rule: SizeRule,
    seed: int = DEFAULT_SEED,
    out: str = SPLIT,
) -> DataFrame:
    """Randomly assign rows to disjoint splits with the exact sizes given by ``size_rule``."""
    return df.withColumn(out, fit_split(df, key_cols, size_rule, seed))


def split_approximately(
    df: DataFrame,
    key_cols: Sequence[str],
    fractions: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row to a split independently. Sizes are approximate, but assignments are stable as rows are added."""
    exact_fractions = _to_exact_fractions(fractions)
    random_value = random_uniform(seed, *key_cols)
    split_cases = (
        when(random_value < float(bound), name)
        for name, bound in zip(exact_fractions, accumulate(exact_fractions.values()))
    )
    return df.withColumn(SPLIT, coalesce(*split_cases))


def split_into_batches(
    df: DataFrame,
    key_cols: Sequence[str],
    size_rule: SizeRule,
    batch_size: int,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
    drop_last: bool = False,
    out: str = SPLIT,
) -> DataFrame:
    """Divide each group into exact-size splits and each split into random batches, in a single shuffle.

    Adds the split name, the row's ``position`` within its split and ``batch_no``. With ``drop_last``,
    rows in an incomplete final batch get a null ``batch_no``.
    """
    split_sizes = size_rule(col(GROUP_SIZE))
    size_cols = [f"_size_{i}" for i in range(len(split_sizes))]
    ranked_df = rank_randomly(df, key_cols, seed, by).withColumns(
        dict(zip(size_cols, map(lit, split_sizes.values())))
    )

    position = col(POSITION)
    start = lit(0)
    split_cases = []
    for name, size in zip(split_sizes, map(col, size_cols)):
        split_info = struct(
            lit(name).alias("name"), start.alias("start"), size.alias("size")
        )
        start = start + size
        split_cases.append(when(position < start, split_info))
    size_check = when(
        start != col(GROUP_SIZE),
        raise_error("the sizes do not add up to the number of samples"),
    )
    assigned_df = ranked_df.withColumn("_set", coalesce(size_check, *split_cases))

    position_in_split = position - col("_set.start")
    batch_no = _batch_number(position_in_split, col("_set.size"), batch_size, drop_last)
    batched_df = assigned_df.withColumns(
        {out: col("_set.name"), POSITION: position_in_split, BATCH: batch_no}
    )
    return batched_df.drop("_set", GROUP_SIZE, *size_cols)


def keep_train_batches(batched_df: DataFrame) -> DataFrame:
    """Set ``batch_no`` to null for non-training rows of ``split_into_batches`` output and drop ``position``."""
    return batched_df.withColumn(BATCH, when(col(SPLIT) == "train", col(BATCH))).drop(
        POSITION
    )


def shuffle_per_epoch(
    df: DataFrame,
    key_cols: Sequence[str],
    epochs: int,
    batch_size: int,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Repeat the rows for each 1-based ``epoch_no``, reshuffling ``position`` and ``batch_no`` within each group."""
    if epochs < 1:
        raise ValueError(f"epochs must be positive, not {epochs}")
    exploded_df = df.withColumn("epoch_no", explode(sequence(lit(1), lit(epochs))))
    ranked_df = rank_randomly(
        exploded_df, ["epoch_no", *key_cols], seed, ["epoch_no", *by]
    )
    batch_no = _batch_number(
        col(POSITION), col(GROUP_SIZE), batch_size, drop_last=False
    )
    return ranked_df.withColumn(BATCH, batch_no).drop(GROUP_SIZE)


def _batch_number(
    position: Column, n_rows: Column, batch_size: int, drop_last: bool
) -> Column:
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, not {batch_size}")
    batch_no = integer_divide(position, batch_size)
    return (
        when(batch_no < integer_divide(n_rows, batch_size), batch_no)
        if drop_last
        else batch_no
    )
