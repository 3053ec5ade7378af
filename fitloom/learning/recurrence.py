"""Distributed RNN inference over sequences of any length."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, lit, struct, when, zip_with

from fitloom.learning.model import CheckpointError, Model
from fitloom.operators.batches import expand_rows, map_columns, to_matrix
from fitloom.operators.sequences import SEQUENCE, collect_ordered_arrays, to_sequences
from fitloom.session import checkpoint, materialize

CHUNK_STEPS = 32_768

_CONVERGENCE_TOLERANCE = 1e-13
_CHUNKS_PER_CALL = 64


@dataclass(frozen=True)
class RecurrentCell:
    """An Elman RNN cell: ``state = tanh(input_weight @ x + state_weight @ state + bias)``."""

    input_weight: np.ndarray
    state_weight: np.ndarray
    bias: np.ndarray

    @classmethod
    def from_model(
        cls, model: Model, n_inputs: int, hidden_size: int
    ) -> "RecurrentCell":
        """Build a cell from a checkpoint containing the input layer followed by the state layer."""
        expected_layout = ("dense", (hidden_size, n_inputs)), (
            "dense",
            (hidden_size, hidden_size),
        )
        if model.layout != expected_layout:
            raise CheckpointError(
                f"{model.name} does not fit the cell: it has {model.layout}, not {expected_layout}"
            )
        input_params, state_params = model.blocks()
        return cls(
            input_params.weight,
            state_params.weight,
            input_params.bias + state_params.bias,
        )

    def run(self, sequences: pa.ListArray, start_states: pa.Array) -> np.ndarray:
        """Return the hidden state after every step, vectorized across a batch of sequences."""
        lengths = sequences.value_lengths().to_numpy()
        longest_first = np.argsort(-lengths)
        offsets = (np.cumsum(lengths) - lengths)[longest_first]
        state = to_matrix(start_states)[longest_first]
        states = to_matrix(sequences.flatten()) @ self.input_weight.T + self.bias
        for step, n_active in enumerate(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            indices = offsets[:n_active] + step
            states[indices] = state = np.tanh(
                states[indices] + state[:n_active] @ self.state_weight.T
            )
        return states


def encode_sequences(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    input_col: str,
    cell: RecurrentCell,
    initial_state: Sequence[float] | None = None,
    chunk_steps: int = CHUNK_STEPS,
) -> DataFrame:
    """Compute the ``hidden`` state after each row, ordered by ``order_col``, an integer unique within each group.

    A task processes at most ``chunk_steps`` steps of one group at a time. Longer groups are split into
    chunks, whose start states are computed by ``_solve_chunk_start_states``.
    """
    steps_df = df.select(struct(*group_cols).alias("_group"), order_col, input_col)
    initial_state_expr = lit(
        [
            float(value)
            for value in (
                np.zeros(len(cell.bias)) if initial_state is None else initial_state
            )
        ]
    )
    # The range of order_col bounds a group's length and can be computed without shuffling the input rows.
    span = (F.max(order_col).cast("decimal(20, 0)") - F.min(order_col)).alias("span")
    if steps_df.groupBy("_group").agg(span).where(col("span") >= chunk_steps).isEmpty():
        chunks_df = collect_ordered_arrays(
            steps_df, ["_group"], [order_col, input_col], order_col
        ).withColumn("_start", initial_state_expr)
    else:
        chunks_df = checkpoint(
            to_sequences(steps_df, ["_group"], order_col, chunk_steps)
        )
        chunks_df = chunks_df.join(
            _solve_chunk_start_states(chunks_df, input_col, cell, initial_state_expr),
            ["_group", SEQUENCE],
        )

    def compute_hidden_states(
        order_values: pa.ListArray, sequences: pa.ListArray, start_states: pa.Array
    ):
        source_indices = np.repeat(
            np.arange(len(order_values)), order_values.value_lengths()
        )
        yield source_indices, {
            order_col: order_values.flatten(),
            "hidden": cell.run(sequences, start_states),
        }

    output_schema = f"{order_col} {dict(df.dtypes)[order_col]}, hidden array<double>"
    states_df = expand_rows(
        chunks_df,
        [order_col, input_col, "_start"],
        output_schema,
        compute_hidden_states,
        ["_group"],
        _CHUNKS_PER_CALL,
    )
    return states_df.select("_group.*", order_col, "hidden")


def _solve_chunk_start_states(
    chunks_df: DataFrame,
    input_col: str,
    cell: RecurrentCell,
    initial_state_expr: Column,
) -> DataFrame:
    """Compute each chunk's ``_start`` state by fixed-point iteration instead of running the chunks sequentially.

    All chunks run in parallel from an initial guess and propagate their final state to the next chunk. Chunks whose
    start state changed are rerun until convergence. The effect of the start state typically decays well before a chunk
    ends, so two passes usually suffice. Even without decay, at least one more chunk converges in every pass.
    """

    def compute_final_states(sequences: pa.ListArray, start_states: pa.Array):
        return {
            "_handed": cell.run(sequences, start_states)[
                np.cumsum(sequences.value_lengths()) - 1
            ]
        }

    join_keys = ["_group", SEQUENCE]
    deltas = zip_with(
        "_handed", "_start", lambda new, old: when(new != old, F.abs(new - old))
    )
    has_changed = coalesce(array_max(deltas) > _CONVERGENCE_TOLERANCE, lit(False))
    start_states_df = materialize(
        chunks_df.select(
            *join_keys, initial_state_expr.alias("_start"), lit(True).alias("_moved")
        )
    )
    while not start_states_df.where("_moved").isEmpty():
        stale_df = chunks_df.join(start_states_df.where("_moved"), join_keys)
        final_states_df = map_columns(
            stale_df,
            [input_col, "_start"],
            "_handed array<double>",
            compute_final_states,
            join_keys,
            _CHUNKS_PER_CALL,
        )
        propagated_df = start_states_df.join(
            final_states_df.withColumn(SEQUENCE, col(SEQUENCE) + 1), join_keys, "left"
        )
        updated_start = when(has_changed, col("_handed")).otherwise(col("_start"))
        start_states_df = materialize(
            propagated_df.select(
                *join_keys, updated_start.alias("_start"), has_changed.alias("_moved")
            )
        )
    return start_states_df.drop("_moved")
