"""Model inference over DataFrames. Scoring never shuffles."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.scores import predicted_class, softmax
from fitloom.learning.model import MAX_MODEL_VALUES, Model
from fitloom.learning.network import Network
from fitloom.operators.batches import apply_by_kind, expand_rows, map_columns, to_matrix

OUTPUTS_COLUMN = "outputs"

_CALLS_PER_BATCH = 16


class Scorer(NamedTuple):
    """A network paired with compatible model parameters."""

    network: Network
    model: Model

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the network outputs for ``inputs``, with one sample per row.

        Inputs are padded to a fixed batch size. Matrix kernels round differently at different sizes,
        so a sample's least significant digits would otherwise depend on how it was batched.
        """
        layer_params = self.model.blocks()
        batch_size = self.network.rows_per_call
        padded = np.pad(inputs, ((0, -len(inputs) % batch_size), (0, 0)))
        outputs = [
            self.network.predict(layer_params, padded[start : start + batch_size])
            for start in range(0, len(padded), batch_size)
        ]
        return np.concatenate(outputs)[: len(inputs)]


def score(df: DataFrame, input_col: str, scorer: Scorer) -> DataFrame:
    """Replace ``input_col`` with the network's raw ``outputs``."""
    return score_with_models(df, input_col, [scorer]).drop("scorer_no")


def score_with_models(
    df: DataFrame, input_col: str, scorers: Sequence[Scorer]
) -> DataFrame:
    """Score with several models in one pass, returning one row per input row and ``scorer_no``."""
    get_scorers = _broadcast_scorers(df.sparkSession, scorers)

    def score_batch(column: pa.Array):
        samples = to_matrix(column)
        for scorer_no, scorer in enumerate(get_scorers()):
            yield None, {
                "scorer_no": np.full(len(samples), scorer_no),
                OUTPUTS_COLUMN: scorer.predict(samples),
            }

    return expand_rows(
        df,
        [input_col],
        f"scorer_no int, {OUTPUTS_COLUMN} array<double>",
        score_batch,
        None,
        _get_batch_size(scorers),
    )


def make_keyed_scoring_transform(
    spark: SparkSession, key_col: str, input_col: str, scorers: Mapping[str, Scorer]
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that scores each row with the model named in ``key_col``. Unmatched rows get null outputs.

    The models are broadcast once and reused for every DataFrame or micro-batch the transform is applied to.
    """
    names = list(scorers)
    get_scorers = _broadcast_scorers(spark, list(scorers.values()))

    def score_batch(keys: pa.Array, column: pa.Array):
        return {
            OUTPUTS_COLUMN: apply_by_kind(
                keys,
                column,
                {name: scorer.predict for name, scorer in zip(names, get_scorers())},
            )
        }

    def transform(df: DataFrame) -> DataFrame:
        passthrough_cols = [name for name in df.columns if name != input_col]
        return map_columns(
            df,
            [key_col, input_col],
            f"{OUTPUTS_COLUMN} array<double>",
            score_batch,
            passthrough_cols,
            _get_batch_size(scorers.values()),
        )

    return transform


def _broadcast_scorers(
    spark: SparkSession, scorers: Sequence[Scorer]
) -> Callable[[], list[Scorer]]:
    """Validate the models, broadcast their parameters, and return a function that rebuilds the scorers in a task."""
    architectures = [
        (network, network.check(model).layout) for network, model in scorers
    ]
    if sum(len(model.values) for _, model in scorers) > MAX_MODEL_VALUES:
        raise ValueError(
            f"together the models have more than {MAX_MODEL_VALUES} values; score them in smaller groups"
        )
    broadcast_params = spark.sparkContext.broadcast(
        [model.values for _, model in scorers]
    )
    return lambda: [
        Scorer(net, Model(layout, values))
        for (net, layout), values in zip(architectures, broadcast_params.value)
    ]


def _get_batch_size(scorers: Iterable[Scorer]) -> int:
    return _CALLS_PER_BATCH * max(network.rows_per_call for network, _ in scorers)


class OwnModel(NamedTuple):
    """A model from another runtime, such as an ONNX session.

    ``load`` runs once per task. It returns a function that maps a batch of samples, each of ``input_shape``, to the
    model's named outputs.
    """

    load: Callable[[], Callable[[np.ndarray], Mapping[str, np.ndarray]]]
    input_shape: tuple[int, ...]

    def predictor(
        self, output_name: str, output_size: int
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Load the model and return a function mapping each flat sample to ``output_size`` values of ``output_name``."""
        run_model = self.load()

        def predict(samples: np.ndarray) -> np.ndarray:
            if samples.shape[1] != math.prod(self.input_shape):
                raise ValueError(
                    f"{samples.shape[1]} values do not fit the model's input shape {self.input_shape}"
                )
            outputs = run_model(samples.reshape(len(samples), *self.input_shape))
            if output_name not in outputs:
                raise ValueError(
                    f"the model has no output {output_name!r}, only {', '.join(map(repr, outputs))}"
                )
            if np.shape(outputs[output_name]) != (len(samples), output_size):
                raise ValueError(
                    f"output {output_name!r} has shape {np.shape(outputs[output_name])}, not {len(samples), output_size}"
                )
            return np.asarray(outputs[output_name])

        return predict


def score_with_external_model(
    df: DataFrame,
    input_col: str,
    model: OwnModel,
    output_name: str,
    output_size: int,
    preprocess: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Replace ``input_col`` with an external model's ``outputs``, applying ``preprocess`` to each batch first."""
    predictor_cache = []

    def score_batch(column: pa.Array):
        if not predictor_cache:
            predictor_cache.append(model.predictor(output_name, output_size))
        return {OUTPUTS_COLUMN: predictor_cache[0](preprocess(to_matrix(column)))}

    return map_columns(df, [input_col], f"{OUTPUTS_COLUMN} array<double>", score_batch)


def classify(scored_df: DataFrame) -> DataFrame:
    """Replace a classifier's raw ``outputs`` with ``predicted`` and ``probabilities``."""
    return scored_df.withColumns(
        {
            "predicted": predicted_class(OUTPUTS_COLUMN),
            "probabilities": softmax(OUTPUTS_COLUMN),
        }
    ).drop(OUTPUTS_COLUMN)
