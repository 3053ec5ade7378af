import hashlib
import random
from collections import defaultdict

import pytest

from fitloom.llm import jobs
from fitloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_digest_runs,
)
from fitloom.session import constant_table, materialize
from tests.helpers import assert_same_rows, assert_scalable_plan, physical_plan
from tests.llm.helpers import documents, run_equivalent_sql, collect_tuples

DIGEST_SCHEMA = (
    "doc_id long, text_hash long, n_chars int, digest binary, witness long, n_bytes int"
)
LONG_TEXT = "word " * 300_000
EDGE_CASE_ROWS = [
    *[(1, None), (2, ""), (3, " \t\n\x0b\x0c\r")],
    *[(5, "a b"), (-4, "ab "), (6, "ab"), (7, "a\xa0b"), (8, "A b")],
    *[(9, LONG_TEXT + "x"), (10, LONG_TEXT + "y"), (11, LONG_TEXT + " x")],
    *[(12, "twice"), (12, "twice"), (12, "another text")],
    *[(None, "t w i c e"), (None, "nameless"), (None, "name less")],
]


def test_job_matches_reference_sql(spark, small):
    result = jobs.exact_dedup(spark, small)
    assert_scalable_plan(result)
    assert_same_rows(result, run_equivalent_sql(small, "exact_duplicate_groups"))


def test_assigns_edge_case_rows_to_expected_groups(spark):
    assert collect_tuples(
        find_exact_duplicates(documents(spark, EDGE_CASE_ROWS)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        *[
            (None, None, 2, False),
            (None, None, 2, True),
            (None, 12, 3, False),
            (-4, -4, 3, True),
        ],
        *[
            (1, 3, 3, False),
            (2, 3, 3, False),
            (3, 3, 3, True),
            (5, -4, 3, False),
            (6, -4, 3, False),
        ],
        *[
            (7, 7, 1, True),
            (8, 8, 1, True),
            (9, 11, 2, False),
            (10, 10, 1, True),
            (11, 11, 2, True),
        ],
        *[(12, 12, 1, True), (12, 12, 3, True), (12, 12, 3, True)],
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_dedup_keeps_one_row_per_group_and_preserves_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("fitloom.operators.joins.BROADCAST_MAX_ROWS", broadcast_rows)
    docs = documents(spark, EDGE_CASE_ROWS)
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_tuples(deduped, "doc_id")] == [
        None,
        -4,
        3,
        7,
        8,
        10,
        11,
        12,
        12,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("fan_in", "n_levels"), [(2, 4), (4, 2), (16, 1)])
def test_tree_merge_returns_same_groups_for_any_fan_in(spark, fan_in, n_levels):
    rng = random.Random(1)
    rows = [
        (n, -n, rng.randrange(3), rng.randrange(400) if n % 3 else 0)
        for n in range(-500, 1500)
    ]
    groups = defaultdict(list)
    for doc_id, _, n_chars, text in rows:
        groups[text].append((-n_chars, doc_id))
    digests = [
        (*row[:3], hashlib.sha256(b"%d" % row[3]).digest(), 0, 0) for row in rows
    ]
    merged = merge_digest_runs(
        constant_table(spark, digests, DIGEST_SCHEMA).repartition(13), fan_in
    )
    assert physical_plan(merged).count(") FlatMapGroupsInArrow") == n_levels
    expected = sorted(
        (min(group)[1], len(group)) for group in groups.values() if len(group) > 1
    )
    assert collect_tuples(merged, "keep_id", "group_size") == expected


def test_groups_are_not_split_when_scan_partitions_increase_after_planning(
    spark, settings
):
    rows = [
        (n, 0, 1, hashlib.sha256(b"%d" % (n % 3)).digest(), 0, 0) for n in range(300)
    ]
    digests = materialize(constant_table(spark, rows, DIGEST_SCHEMA).repartition(12))
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1g",
            "spark.sql.files.openCostInBytes": "4m",
        }
    )
    merged = merge_digest_runs(digests, fan_in=2)
    settings({"spark.sql.files.maxPartitionBytes": "1k"})
    assert collect_tuples(merged, "keep_id", "group_size") == [
        (0, 100),
        (1, 100),
        (2, 100),
    ]


def test_digest_collisions_do_not_merge_distinct_texts(spark):
    rows = [(n, 0, 1, bytes(32), n % 2, n // 4) for n in range(8)]
    merged = merge_digest_runs(
        constant_table(spark, rows, DIGEST_SCHEMA).repartition(4), fan_in=2
    )
    assert collect_tuples(merged, "keep_id", "group_size") == [
        (0, 2),
        (1, 2),
        (4, 2),
        (5, 2),
    ]
