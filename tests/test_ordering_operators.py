"""Tests for the row numbering, splitting, batching and sequence operators."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, count_if, spark_partition_id

from fitloom.operators.ranking import rank_by_counter, add_row_index
from fitloom.operators.sampling import (
    by_counts,
    by_fractions,
    by_holdout,
    split_approximately,
    split_exactly,
    split_into_batches,
)
from fitloom.operators.selection import take_rows
from fitloom.operators.sequences import to_sequences
from tests.helpers import assert_same_rows, collect_column, physical_plan

SPLIT_FRACTIONS = {"train": 0.7, "validation": 0.2, "test": 0.1}


@pytest.mark.parametrize(
    ("n", "rule", "sizes"),
    [
        (4898, by_fractions(SPLIT_FRACTIONS), [3429, 980, 489]),
        (90, by_fractions(SPLIT_FRACTIONS), [63, 18, 9]),
        (2, by_fractions(SPLIT_FRACTIONS), [2, 0, 0]),
        (0, by_fractions(SPLIT_FRACTIONS), [0, 0, 0]),
        (11, by_fractions({"train": 0.8, "validation": 0.2}), [9, 2]),
        (11, by_holdout(0.2), [8, 3]),
        (1, by_holdout(0.2), [0, 1]),
        (700, by_counts({"train": 699, "validation": 0, "test": 1}), [699, 0, 1]),
    ],
)
def test_splits_have_exact_sizes_with_or_without_batches(spark, n, rule, sizes):
    split_df = split_exactly(spark.range(n), ["id"], rule)
    assert Counter(collect_column(split_df, "split_name")) == Counter(
        dict(zip(SPLIT_FRACTIONS, sizes))
    )
    assert_same_rows(
        split_into_batches(spark.range(n), ["id"], rule, 4).select("id", "split_name"),
        split_df,
    )


def test_exact_split_depends_only_on_seed_and_avoids_shuffle(spark, settings):
    def make_split(n_partitions, seed):
        df = spark.range(0, 3000, 1, n_partitions).selectExpr(
            "concat('k', id % 7) AS name", "id DIV 7 AS number"
        )
        return split_exactly(
            df, ["name", "number"], by_fractions(SPLIT_FRACTIONS), seed
        )

    baseline = make_split(1, seed=5)
    assert "Exchange" not in physical_plan(baseline)
    settings({"spark.sql.shuffle.partitions": "100"})
    assert_same_rows(make_split(13, seed=5), baseline)
    assert make_split(1, seed=6).exceptAll(baseline).count() > 1000


def test_rejects_split_sizes_with_wrong_total(spark):
    undersized_rule = by_counts({"train": 5, "validation": 4})
    with pytest.raises(ValueError, match="do not add up to the 10 samples"):
        split_exactly(spark.range(10), ["id"], undersized_rule)
    with pytest.raises(SparkRuntimeException, match="do not add up"):
        split_into_batches(spark.range(10), ["id"], undersized_rule, 2).collect()
    with pytest.raises(ValueError, match="add up to 1"):
        by_fractions({"train": 0.7, "validation": 0.2})


def test_approximate_split_is_stable_when_rows_are_added(spark):
    before, after = (
        split_approximately(spark.range(n), ["id"], SPLIT_FRACTIONS)
        for n in (500, 5000)
    )
    assert_same_rows(after.where("id < 500"), before)


@pytest.mark.parametrize(("drop_last", "last"), [(False, 2), (True, None)])
def test_only_last_batch_is_partial(spark, drop_last, last):
    batched = split_into_batches(
        spark.range(70), ["id"], by_counts({"train": 70}), 32, drop_last=drop_last
    )
    batch_nos = collect_column(batched, "batch_no", "id")
    unshuffled_batch_nos = [0] * 32 + [1] * 32 + [last] * 6
    assert Counter(batch_nos) == Counter(unshuffled_batch_nos)
    assert batch_nos != unshuffled_batch_nos


def test_row_index_is_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    indexed = add_row_index(
        spark.range(2000).selectExpr("md5(string(id)) AS name"), ["name"], start=892
    )
    assert collect_column(indexed, "position", "name") == list(range(892, 2892))


@pytest.mark.parametrize(
    "counter", ["int(id * 100)", "id * 100", "shiftleft(id, 33)", "shiftleft(id, 54)"]
)
def test_ranks_are_contiguous_across_blocks_including_null_group(spark, counter):
    df = spark.range(-300, 300).selectExpr(
        "nullif(pmod(id, 3), 0) AS g", f"{counter} AS counter"
    )
    ranked = rank_by_counter(df, ["g"], "counter")
    assert collect_column(ranked, "position", "counter") == [i // 3 for i in range(600)]
    assert set(collect_column(ranked, "group_size")) == {200}


def test_distinct_ranking_deduplicates_rows(spark):
    df = spark.range(900).selectExpr(
        "nullif(id % 2, 0) AS g", "id % 300 * 100 AS counter", "double('NaN') AS x"
    )
    ranked = rank_by_counter(df, ["g"], "counter", distinct=True)
    assert collect_column(ranked, "position", "counter") == [i // 2 for i in range(300)]
    assert set(collect_column(ranked, "group_size")) == {150}


def test_ranking_distributes_large_group_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked = rank_by_counter(
        spark.range(200_000).selectExpr("1 AS g", "id"), ["g"], "id"
    )
    partition_counts = (
        ranked.groupBy(spark_partition_id())
        .agg(count_if(col("position") == col("id")))
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 200_000
    assert max(count for _, count in partition_counts) < 50_000


def test_sequences_ignore_step_gaps_and_preserve_nulls(spark):
    df = spark.createDataFrame(
        [(1, 9, "c"), (1, 2, None), (1, 1, "a")], "g int, step int, x string"
    )
    sequences = to_sequences(df, ["g"], "step", 2).orderBy("seq_no").collect()
    assert sequences == [(1, 0, [1, 2], ["a", None]), (1, 1, [9], ["c"])]


@pytest.mark.parametrize("leading", ["id DIV 10", "0", "IF(id = 999, 1e300, id)"])
@pytest.mark.parametrize("offset", [0, 985, 1000])
def test_pagination_handles_ties_and_outliers(spark, leading, offset):
    page = take_rows(
        spark.range(1000).selectExpr(f"{leading} AS x", "id"), ["x", "id"], offset, 25
    )
    assert sorted(page.select("position", "id").collect()) == [
        (n, n) for n in range(offset, min(offset + 25, 1000))
    ]
