import math
import zlib

import pytest

from fitloom.llm import jobs
from fitloom.llm.toxicity import fit_toxicity, log_count_ratios, score_toxicity
from fitloom.session import constant_table
from tests.helpers import collect_rows, read_table_rows
from tests.llm.helpers import documents, random_words, collect_tuples


def make_labels_df(spark, rows):
    return constant_table(spark, rows, "doc_id long, toxic int")


def test_classifies_held_out_documents_accurately(spark, small):
    labels = {row["doc_id"]: row["toxic"] for row in read_table_rows(small, "labels")}
    rows = collect_rows(jobs.toxicity(spark, small))
    assert len(rows) == len(read_table_rows(small, "documents"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    labelled_rows = [row for row in rows if row["doc_id"] in labels]
    held_out = [
        (labels[row["doc_id"]], row["predicted"])
        for row in labelled_rows
        if row["held_out"]
    ]
    assert sum(label == predicted for label, predicted in held_out) >= 0.94 * len(
        held_out
    )
    assert held_out.count((1, 1)) > held_out.count((1, 0))


def test_model_generalizes_to_word_variants_and_handles_edge_case_rows(spark):
    # The toxic terms are synthetic.
    rows = [
        (
            doc_id,
            " ".join(random_words(doc_id, 30))
            + (" snarglepuff" if doc_id % 4 == 0 else ""),
        )
        for doc_id in range(400)
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (4, 1),
        (400, 0),
        (999, 1),
    ]
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + edge_case_labels,
    )
    model = fit_toxicity(
        documents(spark, [*rows, (400, None), (None, "x"), rows[0]]),
        labels_df,
        max_training_rows=300,
    )
    long_text = "calm words " * 100_000
    texts = [(None, "SNARGLEPUFFS!"), (1, None), (2, ""), (3, "hello"), (3, "hello")]
    texts += [(4, long_text), (5, long_text + "snarglepuff")]
    scored_rows = collect_tuples(
        score_toxicity(documents(spark, texts), model), "doc_id", "predicted", "score"
    )
    assert [row[:2] for row in scored_rows] == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 0),
        (4, 0),
        (5, 1),
    ]
    assert (
        scored_rows[1][2]
        == scored_rows[2][2]
        == pytest.approx(1 / (1 + math.exp(-model.bias)))
    )
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_log_count_ratios_count_each_word_once_per_document(spark):
    examples_df = constant_table(
        spark, [(1, "a a a b"), (1, "A"), (0, "b")], "toxic int, text string"
    )
    _, ratios = log_count_ratios(examples_df, min_evidence=0)
    assert sorted(ratios) == pytest.approx(
        [math.log((1 / 0.75 + 1) / (1 / 0.25 + 1)), math.log(2 / 0.75 + 1)]
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0), ([(1, 1), (2, 0)], 0.5)],
)
def test_score_falls_back_to_class_prior_without_informative_features(
    spark, labels, score
):
    docs_df = documents(spark, [(1, "same"), (2, "same")])
    model = fit_toxicity(docs_df, make_labels_df(spark, labels))
    assert (
        collect_tuples(score_toxicity(docs_df, model), "score", "predicted")
        == [(score, int(score >= 0.5))] * 2
    )
