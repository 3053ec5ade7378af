"""Test report and vector jobs against hand-calculated expected values."""

import math
from datetime import datetime, timedelta

import pytest

from fitloom.plans import runs, scores
from tests.helpers import INF, NAN, collect_rows, write_tables

START_TIME = datetime(2025, 3, 9, 1, 59, 58)
END_TIME = START_TIME + timedelta(days=1, hours=2, minutes=3, seconds=4.9)


def pad_with_zeros(*values: float) -> list[float]:
    return [*values, *[0.0] * (10 - len(values))]


def make_batch_log_row(
    run_id, epoch_no, phase, batch_no, n_samples, loss, n_correct, offset_seconds
):
    base_row = {
        "run_id": run_id,
        "epoch_no": epoch_no,
        "phase": phase,
        "batch_no": batch_no,
        "n_samples": n_samples,
    }
    return base_row | {
        "loss": loss,
        "n_correct": n_correct,
        "logged_at": START_TIME + timedelta(0, offset_seconds),
    }


def make_score_row(run_id, image_id, batch_no, main_scores, aux_scores=None):
    return {
        "run_id": run_id,
        "image_id": image_id,
        "batch_no": batch_no,
        "main_scores": main_scores,
        "aux1_scores": aux_scores,
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    run_defaults = {"project": "p", "started_at": START_TIME, "validation_interval": 2}
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        training_runs=[
            run_defaults
            | {
                "run_id": 1,
                "optimizer": "Adam",
                "weight_decay": 0.002,
                "ended_at": END_TIME,
            },
            run_defaults
            | {
                "run_id": 2,
                "optimizer": "Adam",
                "dropout": False,
                "ended_at": START_TIME - timedelta(0, 61),
            },
            run_defaults | {"run_id": 3, "normalization": "batch_norm"},
        ],
        batch_log=[
            *[make_batch_log_row(1, 1, "train", 0, 30, 2.0, 15, 1)] * 2,
            make_batch_log_row(1, 1, "train", 1, 10, 1.0, 10, 2),
            make_batch_log_row(1, 1, "validation", 0, 8, 0.5, 2, 4),
            make_batch_log_row(1, 2, "train", 0, 30, INF, None, 5),
            make_batch_log_row(1, 2, "validation", 0, 8, 0.5, 6, 10),
            make_batch_log_row(1, 3, "train", 0, 30, 1.0, 3, 11),
            make_batch_log_row(2, 1, "validation", 0, 6, 0.25, 6, 0),
            make_batch_log_row(2, 1, "validation", 1, 2, 0.75, 1, 0),
            make_batch_log_row(3, 1, "validation", 0, 4, 0.125, 4, 1),
            make_batch_log_row(3, 1, "validation", 1, 4, NAN, 0, 2),
        ],
        corpus_images=[
            {
                "image_id": 1,
                "corpus": "digits",
                "class_no": 0,
                "pixels": bytes([255, 51]).ljust(784, b"\0"),
            },
            {
                "image_id": 2,
                "corpus": "digits",
                "class_no": 1,
                "pixels": bytes([0, 102]).ljust(784, b"\0"),
            },
        ],
        class_names=[{"corpus": "digits", "class_no": 0, "class_name": "zero"}],
        head_scores=[
            *[make_score_row(1, 1, 0, pad_with_zeros(2, 2), pad_with_zeros(1, -1))] * 2,
            make_score_row(1, 2, 0, pad_with_zeros(4, 4), pad_with_zeros(0.5, 3)),
            make_score_row(2, 1, 0, pad_with_zeros(-1000, 1000, -1)),
            make_score_row(2, 2, 0, pad_with_zeros(NAN)),
        ],
    )


def values(df, *order_by):
    return [tuple(row.values()) for row in collect_rows(df, *order_by)]


def test_epoch_loss_is_unweighted_and_accuracy_is_weighted_by_batch_size(spark, folder):
    assert values(runs.epoch_metrics(spark, folder), "run_id", "epoch_no") == [
        (1, 1, 1.5, 62.5, 0.5, 25.0, 0.25),
        (1, 2, None, None, 0.5, 75.0, 0.2),
        (2, 1, None, None, 0.5, 87.5, None),
        (3, 1, None, None, None, 50.0, 0.5),
    ]


def test_compare_runs_breaks_ties_by_first_run_and_epoch_and_excludes_diverged_epochs(
    spark, folder
):
    assert values(runs.compare_runs(spark, folder), "technique") == [
        ("p", "dropout", "No-Dropout", 1, 2, 1, 0.5, 87.5),
        ("p", "optimizer", "Adam", 2, 1, 1, 0.5, 25.0),
        ("p", "weight_decay", "0.002", 1, 1, 1, 0.5, 25.0),
    ]


def test_run_times_truncate_fractional_seconds_and_preserve_sign(spark, folder):
    assert values(runs.format_run_times(spark, folder), "run_id") == [
        (1, "Adam_2025-03-09_01-59-58", "+1 02:03:04"),
        (2, "Adam_2025-03-09_01-59-58", "-0 00:01:01"),
        (3, "2025-03-09_01-59-58", None),
    ]


def test_tied_scores_predict_lowest_class_index(spark, folder):
    assert values(scores.class_accuracy_report(spark, folder), "class_no") == [
        ("p", "digits", 0, "zero", 2, 2, 50.0),
        ("p", "digits", 1, None, 1, 1, 0.0),
    ]


def test_batch_normalize_excludes_duplicate_and_invalid_rows(spark, folder):
    z = 1 / math.sqrt(1.00001)
    normalized = [
        row["normalized"]
        for row in collect_rows(
            scores.batch_normalize(spark, folder), "run_id", "image_id"
        )
    ]
    assert normalized == [
        pytest.approx(pad_with_zeros(-z, -z)),
        pytest.approx(pad_with_zeros(z, z)),
        pad_with_zeros(),
    ]


def test_activations_stay_finite(spark, folder):
    row = collect_rows(scores.activate_features(spark, folder), "run_id")[-1]
    expected = {
        "tanh_values": [-1, 1, -0.761594156, 0],
        "sigmoid": [0, 1, 0.268941421, 0.5],
        "softplus": [0, 1000, 0.313261688, 0.693147181],
        "relu": [0, 1000, 0, 0],
        "relu6": [0, 6, 0, 0],
        "elu": [-1, 1000, -0.632120559, 0],
        "leaky_relu": [-100, 1000, -0.1, 0],
        "rrelu": [-229.166666667, 1000, -0.229166667, 0],
    }
    for name, expected_values in expected.items():
        assert row[name][:4] == pytest.approx(expected_values, abs=1e-8), name


def test_matrix_products(spark, folder):
    entries = {
        (i, j): product
        for i, j, product in values(scores.matrix_product(spark, folder))
    }
    expected = {
        (0, 0): -998,
        (0, 1): -198,
        (1, 0): 1002,
        (1, 1): 202,
        (2, 0): -1,
        (2, 1): -0.2,
    }
    assert len(entries) == 7840 and {
        index: value for index, value in entries.items() if value
    } == pytest.approx(expected)
    assert values(scores.batched_matrix_product(spark, folder)) == [
        (1, 0, 2, [pad_with_zeros(4, 10)] * 2 + [pad_with_zeros()] * 8)
    ]
