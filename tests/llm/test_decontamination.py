import re
from collections import defaultdict
from itertools import combinations

import pytest

from fitloom.llm import jobs
from fitloom.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from fitloom.session import constant_table
from tests.helpers import assert_scalable_plan, read_table_rows
from tests.llm.helpers import documents, random_words, collect_tuples


def make_benchmark_df(spark, rows):
    return constant_table(spark, rows, "item_id long, text string")


def test_job_matches_brute_force_alignment(spark, tiny):
    inverted_index = defaultdict(list)
    for item in read_table_rows(tiny, "benchmark"):
        for item_pos, word in enumerate(re.findall(r"[^\W_]+", item["text"].lower())):
            inverted_index[word].append((item["item_id"], item_pos))
    expected = {}
    for row in read_table_rows(tiny, "documents"):
        matches = defaultdict(list)
        for doc_pos, word in enumerate(re.findall(r"[^\W_]+", row["text"].lower())):
            for item_id, item_pos in inverted_index[word]:
                matches[item_id, doc_pos - item_pos].append(doc_pos)
        item_ids = {
            item_id
            for (item_id, _), hits in matches.items()
            if any(b - a < 13 for a, b in zip(hits, hits[10:]))
        }
        expected[row["doc_id"]] = len(item_ids)
    result = jobs.decontamination(spark, tiny)
    assert_scalable_plan(result)
    assert dict(collect_tuples(result, "doc_id", "n_items")) == expected and any(
        expected.values()
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_window_matches_with_two_substitutions_but_not_three(
    spark, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr("fitloom.llm.bloom._MAX_INDEX_BITS", 1)
        monkeypatch.setattr("fitloom.operators.joins.BROADCAST_MAX_BYTES", 0)
    item = random_words(0, 40)
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    windows = [
        ["other" if pos in edit else word for pos, word in enumerate(item[9:22])]
        for edit in edits
    ]
    docs = documents(
        spark,
        [
            (n, " ".join(random_words(n + 1, n % 5) + window))
            for n, window in enumerate(windows)
        ],
    )
    flags = collect_tuples(
        flag_contaminated(docs, make_benchmark_df(spark, [(1, " ".join(item))])),
        "doc_id",
        "contaminated",
    )
    assert flags == [(n, len(edit) == 2) for n, edit in enumerate(edits)]


def test_finds_full_overlap_spans_ignoring_case_and_punctuation(spark):
    item = random_words(0, 60)
    passage = ",\n".join(
        "swap" if pos % 6 == 3 else word.upper() for pos, word in enumerate(item)
    )
    chinese = "天气很暖和他们带着孩子在城里散步"
    benchmark = make_benchmark_df(spark, [(1, " ".join(item)), (2, chinese)])
    overlaps = find_overlaps(
        documents(spark, [(5, f"😀 é {passage} more"), (6, f"前言{chinese}。")]),
        benchmark,
    )
    assert collect_tuples(
        overlaps, "doc_id", "item_id", "start", "end", "n_words", "n_replaced"
    ) == [
        (5, 1, 4, 4 + len(passage), 60, 10),
        (6, 2, 2, 2 + len(chinese), len(chinese), 0),
    ]


def test_handles_edge_case_rows_and_short_benchmark_items(spark):
    item = " ".join(random_words(0, 20))
    short = " ".join(random_words(1, 9))
    too_short = " ".join(random_words(2, 4))
    benchmark = make_benchmark_df(
        spark,
        [
            (2, item),
            (1, item),
            (1, item),
            (None, short),
            (3, too_short),
            (4, None),
            (5, ""),
        ],
    )
    long_text = " ".join(random_words(3, 200_000))
    rows = [
        (None, item),
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, f"a {short} b"),
        (4, f"{short[:-1]} a b c d"),
    ]
    docs = documents(
        spark,
        [
            *rows,
            (5, too_short),
            (6, f"{long_text} {item}"),
            (7, long_text),
            (8, item),
            (8, item),
        ],
    )
    assert collect_tuples(
        flag_contaminated(docs, benchmark), "doc_id", "n_items", "item_id"
    ) == [
        *[
            (None, 0, None),
            (None, 2, 1),
            (1, 0, None),
            (2, 0, None),
            (3, 1, None),
            (4, 0, None),
            (5, 0, None),
        ],
        *[(6, 2, 1), (7, 0, None), (8, 2, 1), (8, 2, 1)],
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and collect_tuples(
        clean_docs, "doc_id"
    ) == [(None,), (1,), (2,), (4,), (5,), (7,)]


def test_handles_empty_tables(spark):
    text = " ".join(random_words(0, 20))
    assert collect_tuples(
        flag_contaminated(documents(spark, [(1, text)]), make_benchmark_df(spark, [])),
        "n_items",
    ) == [(0,)]
    assert (
        flag_contaminated(
            documents(spark, []), make_benchmark_df(spark, [(1, text)])
        ).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask"):
        OverlapRule(masks=("1111111",))
