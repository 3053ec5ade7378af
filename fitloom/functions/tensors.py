"""Transpose and concatenate tensors stored as flat, row-major arrays.

All rows of a column have the same shape, so each operation is a gather with fixed indices.
The indices are computed once when the plan is built and applied to each row in the JVM.
Reshape, flatten, squeeze and unsqueeze leave the flat array unchanged, so they need no helpers.
"""

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    lit,
    raise_error,
    sequence,
    transform,
    when,
)

from fitloom.functions import ColumnOrName, as_column
from fitloom.functions.vectors import let

Shape = Sequence[int]


def permute_axes(tensor: ColumnOrName, shape: Shape, axes: Sequence[int]) -> Column:
    """Reorder the axes. For example, ``(2, 0, 1)`` converts HWC layout to CHW."""
    return _gather(_assert_shape(tensor, shape), _index_array(shape).transpose(axes))


def concatenate(
    tensors: Sequence[ColumnOrName], shapes: Sequence[Shape], axis: int = 0
) -> Column:
    """Concatenate tensors along an existing axis."""
    offsets = np.cumsum([0, *(math.prod(shape) for shape in shapes[:-1])])
    indices = np.concatenate(
        [offset + _index_array(shape) for offset, shape in zip(offsets, shapes)], axis
    )
    concatenated = concat(
        *(
            _assert_shape(tensor, shape)
            for tensor, shape in zip(tensors, shapes, strict=True)
        )
    )
    return concatenated if axis == 0 else _gather(concatenated, indices)


def stack(tensors: Sequence[ColumnOrName], shape: Shape, axis: int = 0) -> Column:
    """Stack tensors of the same shape along a new axis."""
    expanded_shape = np.expand_dims(_index_array(shape), axis).shape
    return concatenate(tensors, [expanded_shape] * len(tensors), axis)


def as_matrix(tensor: ColumnOrName, n_rows: int, n_cols: int) -> Column:
    """Reshape a flat array into a nested array with one inner array per matrix row."""
    row_starts = sequence(lit(1), lit(n_rows * n_cols), lit(n_cols))
    return let(
        _assert_shape(tensor, (n_rows, n_cols)),
        lambda flat: when(
            flat.isNotNull(),
            transform(row_starts, lambda start: F.slice(flat, start, n_cols)),
        ),
    )


def _index_array(shape: Shape) -> np.ndarray:
    return np.arange(math.prod(shape)).reshape(shape)


def _assert_shape(tensor: ColumnOrName, shape: Shape) -> Column:
    """Return the tensor unchanged. A length that does not match ``shape`` fails the job to avoid misreading data."""
    shape_error = raise_error(f"an array does not have the shape {tuple(shape)}")
    return when(array_size(tensor) != math.prod(shape), shape_error).otherwise(
        as_column(tensor)
    )


def _gather(tensor: Column, indices: np.ndarray) -> Column:
    # A single JSON literal is constant-folded into an array, regardless of the number of indices.
    indices_col = from_json(lit(json.dumps(np.ravel(indices).tolist())), "array<int>")
    return let(
        tensor,
        lambda flat: when(
            flat.isNotNull(), transform(indices_col, lambda i: get(flat, i))
        ),
    )
