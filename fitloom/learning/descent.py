"""Full-batch gradient descent: every step uses the exact gradient over all samples."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from fitloom.learning.model import Model
from fitloom.learning.network import Network
from fitloom.learning.optimizers import Optimizer
from fitloom.learning.shards import Output, Shard, ShardedSamples


class OptimizerStep(NamedTuple):
    """Model and metrics for one optimizer after ``step_no`` steps."""

    optimizer: Optimizer
    step_no: int
    model: Model
    loss: float
    accuracy: float


def run_gradient_descent(
    samples: ShardedSamples,
    network: Network,
    initial_model: Model,
    optimizers: Sequence[Optimizer],
    n_steps: int,
) -> Iterator[OptimizerStep]:
    """Run each optimizer from the same initial model in double precision, yielding steps 0 through ``n_steps``.

    All optimizers share a single pass over the samples per step. Yields nothing if there are no training samples.
    """
    layout = initial_model.layout
    trainable = initial_model.trainable()
    n_train = samples.n_train

    def compute_shard_gradients(
        shard: Shard, param_vectors: list[np.ndarray]
    ) -> Iterator[Output]:
        for index, params in enumerate(param_vectors):
            gradient = np.zeros_like(params)
            sums = np.zeros(2 + len(params))
            param_blocks = Model(layout, params).blocks()
            gradient_blocks = Model(layout, gradient).blocks()
            for batch in shard.train.chunks(network.rows_per_call):
                sums[:2] += network.measure(param_blocks, *batch, gradient_blocks)
                sums[2:] += gradient
            yield Output(str(index), sums)

    states = [optimizer.start(initial_model.values) for optimizer in optimizers]
    for step_no in range(n_steps + 1 if n_train else 0):
        totals = samples.total(
            compute_shard_gradients,
            [state[0] for state in states],
            len(states) * initial_model.values.nbytes,
        )
        for index, (optimizer, state) in enumerate(zip(optimizers, states)):
            means = totals[str(index)] / n_train
            yield OptimizerStep(
                optimizer,
                step_no,
                initial_model.with_values(state[0].copy()),
                float(means[0]),
                float(100 * means[1]),
            )
            optimizer.step(state, means[2:], step_no + 1, trainable)
