import pytest
from pyspark.sql.functions import col, count_if

from fitloom.llm.documents import join_on_row_key, might_contain_doc_id, row_key_columns
from fitloom.llm.near_dedup import drop_near_duplicates
from fitloom.session import materialize_with_count
from tests.helpers import physical_plan
from tests.llm.helpers import documents, random_words, collect_tuples


@pytest.mark.parametrize(
    ("broadcast_rows", "capacity", "is_filtered"),
    [(9, 9, False), (0, 9, True), (0, 0, False)],
)
def test_all_join_strategies_return_same_rows(
    spark, monkeypatch, broadcast_rows, capacity, is_filtered
):
    monkeypatch.setattr("fitloom.operators.joins.BROADCAST_MAX_ROWS", broadcast_rows)
    monkeypatch.setattr("fitloom.llm.bloom.CAPACITY", capacity)
    matched = [(None, "a"), (-1, None), (2, "b"), (2, "b")]
    unmatched = [(None, "b"), (2, "c"), (3, None), (4, ""), (4, "")]
    docs = documents(spark, matched + unmatched)
    keys_and_count = materialize_with_count(
        documents(spark, matched).select(*row_key_columns())
    )
    semi_df, anti_df = (
        join_on_row_key(docs, *keys_and_count, how) for how in ("semi", "anti")
    )
    assert (
        collect_tuples(semi_df, "doc_id", "text"),
        collect_tuples(anti_df, "doc_id", "text"),
    ) == (matched, unmatched)
    assert semi_df.columns == anti_df.columns == docs.columns
    assert (
        ("ArrowEvalPython" in physical_plan(anti_df))
        == ("Union" in physical_plan(anti_df))
        == is_filtered
    )


def test_bloom_filter_has_few_false_positives_when_ids_exceed_broadcast_limit(spark):
    docs = spark.range(1_200_000).toDF("doc_id")
    is_member = col("doc_id") % 4 == 0
    candidates = docs.where(might_contain_doc_id(docs.where(is_member), 300_000))
    n_true_positives, n_false_positives = candidates.agg(
        count_if(is_member), count_if(~is_member)
    ).first()
    assert n_true_positives == 300_000 and n_false_positives < 1000


def test_drops_near_duplicates_without_broadcasting_ids(spark, monkeypatch):
    monkeypatch.setattr("fitloom.operators.joins.BROADCAST_MAX_ROWS", 0)
    rows = [(n, " ".join([*random_words(n % 5, 100), str(n)])) for n in range(12)]
    assert (
        collect_tuples(drop_near_duplicates(documents(spark, rows)), "doc_id", "text")
        == rows[:5]
    )
