"""Model parameters and their serialization in checkpoint tables."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Maximum number of values in a model (1 GiB as doubles). This caps the size of every broadcast.
MAX_MODEL_VALUES = 2**27

VALUE_FIELDS = ("weight", "bias", "running_mean", "running_var")
LAYERS_TYPE = pa.list_(
    pa.struct(
        [("kind", pa.string()), ("dims", pa.list_(pa.int32()))]
        + [(name, pa.list_(pa.float32())) for name in VALUE_FIELDS]
    )
)

Layout = tuple[tuple[str, tuple[int, ...]], ...]


class CheckpointError(ValueError):
    """Raised when a checkpoint is missing, corrupt, or incompatible with the network."""


class LayerParams(NamedTuple):
    """The parameters of one layer. Only batch normalization has running statistics."""

    kind: str
    weight: np.ndarray
    bias: np.ndarray
    running_mean: np.ndarray
    running_var: np.ndarray


def field_sizes(kind: str, dims: tuple[int, ...]) -> tuple[int, int, int, int]:
    """Return the number of weights, biases, running means and running variances in a layer."""
    n_running_stats = dims[0] if kind == "batch_norm" else 0
    return math.prod(dims), dims[0], n_running_stats, n_running_stats


@dataclass(frozen=True)
class Model:
    """A flat parameter vector with a layout that records each layer's kind and weight shape.

    The flat vector lets Spark broadcast and sum, and an optimizer update, all parameters as a single array.
    """

    layout: Layout
    values: np.ndarray
    name: str = "the model"

    def __post_init__(self):
        if len(self.values) > MAX_MODEL_VALUES:
            raise CheckpointError(
                f"{self.name} has more than {MAX_MODEL_VALUES} values and cannot be broadcast"
            )

    def with_values(self, values: np.ndarray) -> "Model":
        """Return a model with the same layout and the given parameter vector."""
        return Model(self.layout, values, self.name)

    def first_layers(self, n_layers: int) -> "Model":
        """Return the model truncated to its first ``n_layers`` layers."""
        layout = self.layout[:n_layers]
        return Model(
            layout,
            self.values[: sum(sum(field_sizes(*layer)) for layer in layout)],
            self.name,
        )

    def blocks(self) -> list[LayerParams]:
        """Return each layer's parameters as views into the parameter vector."""
        layer_params, offset = [], 0
        for kind, dims in self.layout:
            arrays = []
            for size in field_sizes(kind, dims):
                arrays.append(self.values[offset : offset + size])
                offset += size
            layer_params.append(LayerParams(kind, arrays[0].reshape(dims), *arrays[1:]))
        return layer_params

    def trainable(self) -> np.ndarray:
        """Return a boolean mask that selects the weights and biases in the parameter vector."""
        sizes = [size for kind, dims in self.layout for size in field_sizes(kind, dims)]
        return np.repeat([True, True, False, False] * len(self.layout), sizes)

    def norm(self) -> float:
        """Return the L2 norm of all weights and biases."""
        return float(np.linalg.norm(self.values[self.trainable()].astype(np.float64)))

    def to_layers(self) -> list[dict]:
        """Serialize the model for a checkpoint's ``layers`` column."""
        return [
            {
                "kind": params.kind,
                "dims": params.weight.shape,
                **{
                    name: array.ravel() if array.size else None
                    for name, array in zip(VALUE_FIELDS, params[1:])
                },
            }
            for params in self.with_values(self.values.astype(np.float32)).blocks()
        ]

    @classmethod
    def from_layers(cls, layers: pa.ListScalar, name: str) -> "Model":
        """Deserialize a checkpoint's ``layers``, validating each layer's values against its shape."""
        layout, arrays = [], [np.empty(0)]
        for layer_no, layer in enumerate(layers, 1):
            dims = tuple(layer["dims"].as_py() or ()) if layer.is_valid else ()
            if not dims or not all(size and size > 0 for size in dims):
                raise CheckpointError(f"layer {layer_no} of {name} has no valid shape")
            layout.append((layer["kind"].as_py(), dims))
            for field, size in zip(VALUE_FIELDS, field_sizes(*layout[-1])):
                values = layer[field].values
                if size and (
                    values is None or len(values) != size or values.null_count
                ):
                    raise CheckpointError(
                        f"layer {layer_no} of {name} needs {size} {field} values for its shape {dims}"
                    )
                arrays.append(values.to_numpy() if size else np.empty(0))
        return cls(tuple(layout), np.concatenate(arrays), name)
