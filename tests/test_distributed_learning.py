"""Test that fitting and scoring results are independent of input partitioning."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from fitloom.learning.architectures import build_dense_network
from fitloom.learning.least_squares import fit_linear, fit_polynomial
from fitloom.learning.recurrence import RecurrentCell, encode_sequences
from fitloom.learning.scoring import OwnModel, score_with_external_model
from fitloom.learning.sigmoid_unit import fit_sigmoid
from tests.helpers import assert_same_rows, collect_column, collect_rows

NETWORK = build_dense_network(2, [16], 2)


def test_least_squares_handles_collinear_and_poorly_scaled_features(spark):
    df = spark.range(0, 50_000, 1, 9).selectExpr(
        "273 + sin(id) AS x", "2 - sin(id) + 3 * pow(sin(id), 3) AS y"
    )
    cubic_fit = fit_polynomial(df, "x", "y", 3)
    assert (cubic_fit.n_rows, cubic_fit.coefficients[3]) == (
        50_000,
        pytest.approx(3),
    ) and cubic_fit.sse < 1e-6
    assert fit_linear(df, ["x", col("x") * 2, lit(0)], "y").sse == pytest.approx(
        fit_linear(df, ["x"], "y").sse
    )


def test_sigmoid_unit_is_exact_with_large_gradient_steps(spark):
    df = spark.range(40).selectExpr("id - 20d AS x", "id / 40 AS y")
    x = np.array([np.arange(40) - 20, np.ones(40)])
    y = np.arange(40) / 40
    parameters = np.array([1.0, 0.0])
    for epoch_result in fit_sigmoid(
        df, ["x"], "y", learning_rate=0.5, epochs=12, report_every=1
    ):
        output = 1 / (1 + np.exp(-parameters @ x))
        assert [epoch_result.loss, *epoch_result.parameters] == pytest.approx(
            [np.mean((output - y) ** 2), *parameters], abs=1e-12
        )
        parameters = (
            parameters - 0.5 * x @ (2 * (output - y) * output * (1 - output)) / 40
        )


@pytest.mark.parametrize(("memory", "n_steps"), [(0.3, 600), (3.0, 150)])
def test_chunked_recurrence_is_exact_even_when_state_does_not_decay(
    spark, memory, n_steps
):
    cell = RecurrentCell(
        np.array([[0.2], [-0.1]]), memory * np.eye(2), np.array([0.0, 0.01])
    )
    df = spark.range(n_steps).selectExpr(
        "nullif(id < 9, true) AS g", "3 * id AS t", "array(sin(id)) AS x"
    )
    states, expected = {}, []
    for row in collect_rows(df, "t"):
        previous_state = states.get(row["g"], np.array([0.01, 0.0]))
        states[row["g"]] = np.tanh(
            cell.input_weight @ row["x"] + memory * previous_state + cell.bias
        )
        expected.append({"g": row["g"], "t": row["t"], "hidden": states[row["g"]]})
    assert_same_rows(
        encode_sequences(df, ["g"], "t", "x", cell, [0.01, 0], chunk_steps=40),
        expected,
        1e-11,
    )


def test_external_model_scores_dataframe(spark):
    df = spark.sql("SELECT 1 AS id, X'0102' AS pixels UNION ALL SELECT 2, X'FF00'")
    scored_df = score_with_external_model(
        df,
        "pixels",
        OwnModel(lambda: lambda images: {"sum": images.sum(axis=1)}, (2, 1)),
        "sum",
        1,
    )
    assert collect_column(scored_df, "outputs", "id") == [[3], [255]]
