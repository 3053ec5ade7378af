"""Activation functions for vector columns. Finite inputs always produce finite outputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    tanh,
    transform,
    when,
)

from fitloom.functions import ColumnOrName

# Slopes for negative inputs. Randomized ReLU uses the midpoint of its range, [1/8, 1/3].
LEAKY_RELU_SLOPE = 0.1
RRELU_SLOPE = 11 / 48


def _relu(x: Column) -> Column:
    return greatest(x, lit(0.0))


ACTIVATIONS = {
    "tanh": lambda x: tanh(x),
    "sigmoid": lambda x: 1.0 / (1.0 + exp(-x)),
    "softplus": lambda x: _relu(x) + log1p(exp(-F.abs(x))),
    "relu": _relu,
    "relu6": lambda x: least(_relu(x), lit(6.0)),
    "elu": lambda x: when(x > 0, x).otherwise(expm1(x)),
    "leaky_relu": lambda x: when(x > 0, x).otherwise(x * LEAKY_RELU_SLOPE),
    "rrelu": lambda x: when(x > 0, x).otherwise(x * RRELU_SLOPE),
}


def apply_activation(vector: ColumnOrName, activation: str) -> Column:
    """Apply one of ``ACTIVATIONS`` element-wise."""
    if activation not in ACTIVATIONS:
        raise ValueError(
            f"unknown activation {activation!r}; choose from {', '.join(ACTIVATIONS)}"
        )
    return transform(vector, ACTIVATIONS[activation])
