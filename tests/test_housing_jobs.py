from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from fitloom.learning.model import CheckpointError
from fitloom.plans import housing
from fitloom.plans.housing import FEATURES, TARGET
from fitloom.sources.registry import ModelRegistry
from fitloom.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    read_output_table,
    read_table_rows,
)


def load_complete_blocks(data_dir):
    """Return IDs, raw features, z-scores (0 for a constant feature) and targets for rows with only finite values."""
    columns = ["block_id", *FEATURES, TARGET]
    table = np.array(
        [
            [row[name] for name in columns]
            for row in read_table_rows(data_dir, "housing_blocks")
        ],
        float,
    )
    table = table[np.isfinite(table).all(axis=1)]
    raw_features = table[:, 1:-1]
    z = (raw_features - raw_features.mean(axis=0)) / np.where(
        np.ptp(raw_features, axis=0) > 0, raw_features.std(axis=0), np.inf
    )
    return table[:, 0].astype(int), raw_features, z, table[:, -1]


def least_squares_mse(features, targets):
    design_matrix = np.column_stack([np.ones(len(features)), features])
    return np.mean(
        (design_matrix @ np.linalg.lstsq(design_matrix, targets)[0] - targets) ** 2
    )


def test_prepared_blocks_are_scaled_split_and_batched(spark, data_dir, out_dir):
    ids, _, z, targets = load_complete_blocks(data_dir)
    result_df = housing.prepare_housing(spark, data_dir, out_dir)
    features = np.where(z.any(axis=0), z, None).tolist()
    expected = [
        {"block_id": i, "features": x, TARGET: y}
        for i, x, y in zip(ids, features, targets)
    ]
    assert_same_rows(result_df.select("block_id", "features", TARGET), expected)

    n, rows = len(ids), collect_rows(result_df)
    remainder = n - n * 7 // 10 - n // 5 - n // 10
    split_sizes = {
        "train": n * 7 // 10 + (remainder > 0),
        "validation": n // 5 + (remainder > 1),
        "test": n // 10,
    }
    assert Counter(row["split_name"] for row in rows) == split_sizes
    batch_sizes = Counter(
        (row["split_name"], row["batch_no"])
        for row in rows
        if row["batch_no"] is not None
    )
    assert batch_sizes == {
        ("train", batch_no): 32 for batch_no in range(split_sizes["train"] // 32)
    }
    assert (
        read_output_table(spark, out_dir, "incomplete_blocks").count()
        == len(read_table_rows(data_dir, "housing_blocks")) - n
    )


def test_linear_model_minimizes_mse(spark, data_dir):
    _, raw_features, _, targets = load_complete_blocks(data_dir)
    terms = {
        row["term"]: row
        for row in collect_rows(housing.fit_linear_model(spark, data_dir))
    }
    predictions = terms["intercept"]["coefficient"] + raw_features @ [
        terms[name]["coefficient"] for name in FEATURES
    ]
    expected_mse = pytest.approx(least_squares_mse(raw_features, targets), rel=1e-10)
    assert np.mean((predictions - targets) ** 2) == expected_mse
    assert all(
        (row["n_rows"], row["mse"]) == (len(raw_features), expected_mse)
        for row in terms.values()
    )


def test_regression_error_is_computed_per_checkpoint(spark, data_dir):
    _, _, z, targets = load_complete_blocks(data_dir)
    expected = []
    for checkpoint_id, layers in brute_force.load_checkpoints(
        data_dir, "housing_dense"
    ).items():
        sse = sum(
            (brute_force.dense(layers, x)[0] - y) ** 2 for x, y in zip(z, targets)
        )
        expected.append(
            {
                "checkpoint_id": checkpoint_id,
                "n_rows": len(z),
                "sse": sse,
                "mse": sse / len(z),
            }
        )
    assert_same_rows(housing.regression_error(spark, data_dir), expected)


def reference_optimizer_update(optimizer, grad, m, v, step):
    if optimizer == "Momentum":
        return 0.9 * m + grad, 0.9 * m + grad, v
    if optimizer == "RMSProp":
        v = 0.99 * v + 0.01 * grad**2
        return grad / (np.sqrt(v) + 1e-8), m, v
    if optimizer == "Adam":
        m = 0.9 * m + 0.1 * grad
        v = 0.999 * v + 0.001 * grad**2
        return (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8), m, v
    return grad, m, v


def test_optimizer_trajectories_match_reference_update_rules(spark, data_dir):
    _, _, z, targets = load_complete_blocks(data_dir)
    targets, expected = targets[:, None], []
    for optimizer in ("SGD", "Momentum", "RMSProp", "Adam"):
        layers = brute_force.load_latest_layers(data_dir, "housing_dense")
        optimizer_state = defaultdict(lambda: (0, 0))
        for step in range(21):
            outputs, gradients = brute_force.dense_gradients(
                layers, z, lambda predictions: 2 * (predictions - targets) / len(z)
            )
            expected.append(
                {
                    "optimizer": optimizer,
                    "step_no": step,
                    "mse": np.mean((outputs - targets) ** 2),
                }
            )
            for layer_index, param in (
                (layer_index, param)
                for layer_index in range(3)
                for param in ("weight", "bias")
            ):
                grad = (
                    gradients[layer_index][param] + 0.002 * layers[layer_index][param]
                )
                update, *optimizer_state[layer_index, param] = (
                    reference_optimizer_update(
                        optimizer, grad, *optimizer_state[layer_index, param], step + 1
                    )
                )
                layers[layer_index][param] -= 0.001 * update
    assert_same_rows(housing.optimizer_trajectories(spark, data_dir), expected)


def test_regressor_outperforms_linear_baseline(spark, small):
    ids, raw_features, _, targets = load_complete_blocks(small)
    result_pdf = (
        housing.train_housing_regressor(spark, small)
        .toPandas()
        .set_index("block_id")
        .loc[ids]
    )
    squared_errors = (result_pdf.prediction.to_numpy() - targets) ** 2
    is_validation = (result_pdf.split_name == "validation").to_numpy()
    assert is_validation.sum() == len(ids) // 5
    assert squared_errors[is_validation].mean() <= 0.4 * targets[is_validation].var()
    assert squared_errors[~is_validation].mean() < least_squares_mse(
        raw_features[~is_validation], targets[~is_validation]
    )


def test_raw_blocks_are_scored_with_published_model_and_scaler(
    spark, data_dir, out_dir
):
    ids, raw_features, _, _ = load_complete_blocks(data_dir)
    predictions_df = housing.train_and_value_new_blocks(
        spark, data_dir, out_dir, schedule=replace(housing.SCHEDULE, epochs=2)
    )
    registry = ModelRegistry(spark, f"{out_dir}/models")
    expected = []
    layers = [block._asdict() for block in registry.latest("housing_dense").blocks()]
    for row in read_table_rows(data_dir, "housing_blocks"):
        x = np.array([row[name] for name in FEATURES], float)
        expected_fields = {"features": None, "prediction": None}
        if np.isfinite(x).all():
            z = (x - raw_features.mean(axis=0)) / np.where(
                np.ptp(raw_features, axis=0) > 0, raw_features.std(axis=0), np.inf
            )
            expected_fields = {
                "features": z,
                "prediction": brute_force.dense(layers, z)[0],
            }
        expected.append({"block_id": row["block_id"], **expected_fields})
    assert_same_rows(predictions_df.drop("split_name", TARGET), expected)
    split_sizes = {
        "train": len(ids) - len(ids) // 5,
        "validation": len(ids) // 5,
        "new": len(expected) - len(ids),
    }
    assert dict(predictions_df.groupBy("split_name").count().collect()) == split_sizes

    single_block_df = (
        read_table(spark, data_dir, "housing_blocks")
        .where(f"block_id = {expected[0]['block_id']}")
        .drop(TARGET)
    )
    assert_same_rows(
        housing.predict_house_values(single_block_df, registry), expected[:1]
    )
    assert (
        housing.regression_error(spark, data_dir, registry=registry.path).count() == 1
    )


def test_model_without_scaler_raises_checkpoint_error(spark, tiny, out_dir):
    registry = ModelRegistry(spark, out_dir)
    registry.publish(
        read_table(spark, tiny, "saved_models").where("project = 'housing_dense'")
    )
    with pytest.raises(CheckpointError, match="without the scaling"):
        housing.predict_house_values(
            read_table(spark, tiny, "housing_blocks"), registry
        )
