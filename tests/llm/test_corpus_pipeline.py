import pytest

import corpus_pipeline
from fitloom.llm.tables import SCHEMAS
from fitloom.session import constant_table, materialize
from tests.helpers import collect_rows, read_table_rows
from tests.llm.helpers import random_words, collect_tuples, with_conflicting_columns

PASSAGE = " ".join(random_words(0, 30))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("texts")
    constant_table(spark, [(1, PASSAGE)], SCHEMAS["benchmark"]).write.parquet(
        str(path / "benchmark.parquet")
    )
    constant_table(spark, [], SCHEMAS["documents"]).write.parquet(
        str(path / "documents.parquet")
    )
    return str(path)


def test_each_stage_drops_only_expected_rows(spark, folder):
    words = random_words(1, 100)
    long_text = " ".join(random_words(2, 60_000))
    texts = [
        (1, None),
        (2, ""),
        (3, "123 !!"),
        (4, " ".join(words)),
        (5, "  ".join(words)),
        (6, " ".join(words[:85])),
    ]
    texts += [
        (7, f"some {PASSAGE} text"),
        (8, long_text),
        (9, "twice"),
        (9, "twice"),
        (None, "nameless"),
    ]
    rows = [
        (doc_id, text, None if doc_id == 9 else "en", None, None)
        for doc_id, text in texts
    ]
    docs = with_conflicting_columns(constant_table(spark, rows, SCHEMAS["documents"]))
    input_rows = set(collect_tuples(docs, *docs.columns))
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert set(collect_tuples(docs, *docs.columns)) <= input_rows
        docs = materialize(stage(spark, docs, folder))
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_tuples(docs, "doc_id")
        ]
    assert doc_ids_by_stage == {
        "language_id": [None, 4, 5, 6, 7, 8, 9, 9],
        "exact_dedup": [None, 5, 6, 7, 8, 9],
        "near_dedup": [None, 5, 7, 8, 9],
        "decontamination": [None, 5, 8, 9],
        "bpe_encoding": [None, 5, 8, 9],
    }


def test_empty_input_returns_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_pipeline_removes_duplicate_and_contaminated_documents(spark, small):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(small, "documents")}
    rows = collect_rows(corpus_pipeline.run(spark, small))
    output_texts = [texts[row["doc_id"]] for row in rows]
    assert (
        0.75 * len(texts)
        < len(output_texts)
        == len({"".join(text.split()) for text in output_texts})
    )
    assert not any(
        item["text"] in text
        for item in read_table_rows(small, "benchmark")
        for text in output_texts
    )
    assert all(row["n_tokens"] == len(row["token_ids"]) > 0 for row in rows)
