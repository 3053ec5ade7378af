from itertools import pairwise, product

import numpy as np
import pytest

from fitloom.llm import jobs
from fitloom.llm.language_id import drop_unidentified, fit_languages, identify_languages
from fitloom.llm.ragged import Ragged
from fitloom.llm.viterbi import find_best_paths
from fitloom.session import constant_table
from tests.helpers import collect_rows, read_table_rows
from tests.llm.helpers import documents, collect_tuples

# Synthetic sentences written for these tests.
SAMPLES = {
    "en": "the weather was warm and they walked through the town with their children",
    "de": "das wetter war schön und sie gingen mit ihren kindern durch die straßen",
    "ru": "погода была тёплой и они гуляли по городу со своими детьми",
    "ja": "天気が暖かかったので子供たちと町を歩きました",
    "zh": "天气很暖和他们带着孩子在城里散步",
}
LABELED_SCHEMA = "doc_id long, lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "unlabelled"),
        (None, "xx", None),
        (None, "yy", "123"),
    ]
    return fit_languages(
        constant_table(
            spark,
            [*((1, *sample) for sample in SAMPLES.items()), *edge_case_rows],
            LABELED_SCHEMA,
        )
    )


def test_predicts_language_of_held_out_documents(spark, small):
    labels = {row["doc_id"]: row["lang"] for row in read_table_rows(small, "documents")}
    rows = collect_rows(jobs.language_id(spark, small))
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_viterbi_path_scores_match_brute_force_optimum():
    rng = np.random.default_rng(0)
    scores = rng.integers(-6, 1, (3, 40)).astype(np.float32)
    scores[0, :8] = -np.inf
    lengths = rng.integers(0, 7, 150)
    texts = Ragged.from_lengths(rng.integers(0, 40, lengths.sum()), lengths)

    def score_path(words, path):
        return scores[list(path), words].sum() - 3 * sum(
            a != b for a, b in pairwise(path)
        )

    for words, path in zip(texts, texts.holding(find_best_paths(scores, texts, 3.0))):
        assert score_path(words, path) == max(
            score_path(words, other) for other in product(range(3), repeat=len(words))
        )


def test_splits_mixed_language_text_into_spans(spark, model):
    parts = [
        ("de", SAMPLES["de"].upper()),
        ("ru", "Погода"),
        ("en", f"{SAMPLES['en']} {SAMPLES['en']}"),
    ]
    text = "😀 " + ", 12 ".join(part for _, part in parts) + "."
    (row,) = collect_rows(identify_languages(documents(spark, [(1, text)]), model))
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in row["spans"]
    ] == parts
    assert row["lang_pred"] == "en" and 0.55 < row["score"] < 0.75


def test_filters_candidates_by_script_and_handles_edge_case_rows(spark, model):
    long_text = "the town " * 20_000 + "die kinder " * 30_000
    rows = [
        (None, "щжэ"),
        (1, None),
        (2, ""),
        (3, "12 !? \u0301"),
        (4, "ヌヲ"),
        (4, "ヌヲ"),
        (5, "αβγ"),
        (6, long_text),
    ]
    docs = documents(spark, rows)
    predictions = collect_tuples(
        identify_languages(docs, model), "doc_id", "lang_pred", "score", "spans"
    )
    assert model.languages == sorted(SAMPLES)
    assert [row[1] for row in predictions] == [
        "ru",
        "und",
        "und",
        "und",
        "ja",
        "ja",
        "de",
        "de",
    ]
    assert [row[2] for row in predictions[:-1]] == [1, 0, 0, 0, 1, 1, 0]
    assert [len(row[3]) for row in predictions] == [1, 0, 0, 0, 1, 1, 1, 2]
    identified = drop_unidentified(docs, model)
    assert identified.columns == docs.columns and collect_tuples(
        identified, "doc_id"
    ) == [(None,), (4,), (4,), (6,)]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_breaks_ties_by_language_sort_order(spark):
    tied_model = fit_languages(
        constant_table(
            spark, [(1, "b", "same words"), (2, "a", "same words")], LABELED_SCHEMA
        )
    )
    predictions = identify_languages(documents(spark, [(1, "same")]), tied_model)
    assert collect_tuples(predictions, "lang_pred", "score") == [
        ("a", pytest.approx(0.5))
    ]


def test_empty_model_predicts_undetermined_and_keeps_documents_with_words(spark):
    empty_model = fit_languages(constant_table(spark, [], LABELED_SCHEMA))
    docs = documents(spark, [(1, "words"), (2, "123")])
    assert (
        collect_tuples(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_tuples(drop_unidentified(docs, empty_model), "doc_id") == [(1,)]
