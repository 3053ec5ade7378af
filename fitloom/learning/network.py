"""Network definition (layers, loss, input and output sizes) and loss functions."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np

from fitloom.learning.layers import LayerContext, Layer
from fitloom.learning.model import LayerParams, CheckpointError, Model, field_sizes

Loss = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]


def cross_entropy(scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed softmax cross-entropy loss and its gradient."""
    label_indices = labels.astype(np.intp), np.arange(len(labels))
    shifted = scores - np.maximum.reduce(scores)
    grad = np.exp(shifted)
    exp_sums = np.add.reduce(grad)
    grad /= exp_sums
    grad[label_indices] -= 1
    return float(np.add.reduce(np.log(exp_sums) - shifted[label_indices])), grad


def squared_error(outputs: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed squared error of a single output, and its gradient."""
    errors = outputs - targets.astype(outputs.dtype)
    return float(np.sum(errors * errors)), 2 * errors


@dataclass(frozen=True)
class Network:
    """An architecture without parameters. Inputs and outputs hold one sample per row.

    Outside training, samples are evaluated in batches of ``rows_per_call``. If ``n_outputs`` is None, a
    checkpoint may have any number of outputs.
    """

    body: Layer
    n_inputs: int
    n_outputs: int | None
    loss: Loss = cross_entropy
    rows_per_call: int = 512

    def initialize(self, seed: int) -> Model:
        """Create a model with fan-in scaled random weights (He et al., 2015), normalization scales of 1 and biases of 0."""
        rng = np.random.default_rng(seed)
        layer_params = []

        def init_layer(kind: str, dims: tuple[int, ...]):
            _, n_biases, n_running_stats, _ = field_sizes(kind, dims)
            weight = (
                rng.normal(0, math.sqrt(2 / math.prod(dims[1:])), dims)
                if len(dims) > 1
                else np.ones(dims)
            )
            layer_params.append(
                LayerParams(
                    kind,
                    weight,
                    np.zeros(n_biases),
                    np.zeros(n_running_stats),
                    np.ones(n_running_stats),
                )
            )
            return layer_params[-1], None

        self.body(np.zeros((self.n_inputs, 1)), LayerContext(init_layer))
        layout = tuple((params.kind, params.weight.shape) for params in layer_params)
        return Model(
            layout,
            np.concatenate(
                [array.ravel() for params in layer_params for array in params[1:]]
            ),
        )

    def check(self, model: Model) -> Model:
        """Return the model if it matches this network; otherwise raise ``CheckpointError`` describing the mismatch."""
        remaining_layers = iter(enumerate(model.blocks(), 1))

        def validate_layer(kind: str, dims: tuple[int, ...]):
            layer_no, params = next(remaining_layers, (None, None))
            if params is None:
                raise ValueError(f"it has only {len(model.layout)} layers")
            input_axis = min(1, len(dims) - 1)
            shape = params.weight.shape
            if (
                params.kind != kind
                or len(shape) != len(dims)
                or shape[input_axis] != dims[input_axis]
            ):
                raise ValueError(
                    f"layer {layer_no} is {params.kind} {shape}, not {kind} over {dims[input_axis]} inputs"
                )
            return params, None

        try:
            outputs, _ = self.body(
                np.zeros((self.n_inputs, 1)), LayerContext(validate_layer)
            )
            if next(remaining_layers, None):
                raise ValueError("it has more layers than the network uses")
            if outputs.shape != (self.n_outputs or outputs.size, 1):
                raise ValueError(
                    f"it gives {outputs.size} outputs, not {self.n_outputs}"
                )
        except ValueError as error:
            raise CheckpointError(
                f"{model.name} does not fit the network: {error}"
            ) from None
        return model

    def predict(
        self, layer_params: Sequence[LayerParams], inputs: np.ndarray
    ) -> np.ndarray:
        """Return the raw outputs in evaluation mode, where samples are processed independently."""
        return self._run(layer_params, inputs)[0].T

    def measure(
        self,
        layer_params: Sequence[LayerParams],
        inputs: np.ndarray,
        targets: np.ndarray,
        gradients: Sequence[LayerParams] = (),
        rng: np.random.Generator | None = None,
    ) -> tuple[float, int]:
        """Return the summed loss and the number of samples whose argmax prediction matches the target.

        The loss gradient is written into ``gradients``, if given. Passing ``rng`` runs the network
        in training mode.
        """
        outputs, backward = self._run(layer_params, inputs, gradients, random=rng)
        loss, grad_outputs = self.loss(outputs, targets)
        if gradients:
            backward(grad_outputs)
        return loss, int(np.count_nonzero(outputs.argmax(axis=0) == targets))

    def _run(
        self,
        layer_params: Sequence[LayerParams],
        inputs: np.ndarray,
        gradients: Sequence[LayerParams] = (),
        **context_kwargs,
    ):
        params_and_grads = zip_longest(layer_params, gradients)
        context = LayerContext(
            lambda *_: next(params_and_grads), bool(gradients), **context_kwargs
        )
        return self.body(
            inputs.T.astype(layer_params[0].weight.dtype, order="C"), context
        )
