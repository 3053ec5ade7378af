import numpy as np
import pytest

from fitloom import plans
from fitloom.catalog import load_reference_sql
from fitloom.plans import scores
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    run_sql,
    read_table_rows,
)


def test_dropout_is_independent_scaled_and_deterministic(spark, data_dir):
    valid_scores = {
        (row["run_id"], row["image_id"]): row["main_scores"]
        for row in read_table_rows(data_dir, "head_scores")
        if np.isfinite(np.array(row["main_scores"] or [], float)).tolist()
        == [True] * 10
    }
    result = scores.dropout_features(spark, data_dir)
    rows = collect_rows(result, "run_id", "image_id")
    keep_mask, masked = (
        np.array([row[name] for row in rows]) for name in ("kept", "masked")
    )
    np.testing.assert_allclose(
        masked,
        keep_mask * np.array([valid_scores[key] for key in sorted(valid_scores)]) / 0.7,
    )

    joint_drop_rates = (1 - keep_mask).T @ (1 - keep_mask) / len(rows)
    assert np.abs(
        joint_drop_rates - np.where(np.eye(10), 0.3, 0.09)
    ).max() < 2 / np.sqrt(len(rows))
    assert_same_rows(scores.dropout_features(spark, data_dir), result)


@pytest.mark.parametrize(
    "job",
    [scores.run_accuracy, scores.class_accuracy_report, scores.cross_entropy_loss],
)
def test_uses_salted_join_when_labels_exceed_broadcast_threshold(
    spark, awkward, monkeypatch, job
):
    monkeypatch.setattr("fitloom.operators.joins.BROADCAST_MAX_BYTES", 0)
    result = job(spark, awkward)
    assert "_salt" in physical_plan(result)
    assert_same_rows(result, run_sql(awkward, load_reference_sql(plans, job.__name__)))
