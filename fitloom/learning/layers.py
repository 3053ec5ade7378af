"""The arithmetic that one task applies to one mini-batch.

A layer maps values to a result and to a function that carries the result's gradient back, writing
the layer's own parameter gradients on the way. Samples run along the last axis, so images are
channel x row x column x sample and every window is a contiguous copy. Widths and kernel sizes only
shape new models; a loaded checkpoint brings its own. Layers that only saved models use have no gradient.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fitloom.functions.vectors import NORMALIZATION_EPSILON
from fitloom.learning.model import LayerParams
from fitloom.operators.images import MAX_PIXEL_VALUE, PixelScaling

_RUNNING_MOMENTUM = 0.1

# A pooled convolution takes this many samples at a time, so that their unpooled maps stay in cache.
_CACHE_BLOCK_SAMPLES = 32
_VECTOR_LANES = 16

# Local response normalization divides by (OFFSET + SCALE * mean square of nearby channels) ** POWER.
_LRN_K = 2.0
_LRN_ALPHA = 0.0001
_LRN_BETA = 0.75


@dataclass
class LayerContext:
    """What the layers share while one mini-batch goes through a network.

    ``take`` hands out the next layer's parameters and their gradient. ``random`` is set only in training.
    """

    take: Callable[[str, tuple[int, ...]], tuple[LayerParams, LayerParams | None]]
    wants_gradient: bool = False
    random: np.random.Generator | None = None
    n_taken: int = 0

    def parameters(
        self, kind: str, dims: tuple[int, ...]
    ) -> tuple[LayerParams, LayerParams | None, bool]:
        """The next layer's parameters, their gradient, and whether any layer before it has parameters."""
        self.n_taken += 1
        return *self.take(kind, dims), self.n_taken > 1


BackwardFn = Callable[[np.ndarray], np.ndarray | None]
Layer = Callable[[np.ndarray, LayerContext], tuple[np.ndarray, BackwardFn | None]]


def chain(*layers: Layer) -> Layer:
    """Layers applied one after the other."""

    def forward(x, context):
        backwards = []
        for layer in layers:
            x, backward = layer(x, context)
            if context.wants_gradient:
                backwards.append(backward)

        def backward(d):
            while backwards and d is not None:
                d = backwards.pop()(d)
            return d

        return x, backward

    return forward


def branches(*paths: Layer, add: bool) -> Layer:
    """Layers applied to the same input, with their results added or set side by side as channels."""

    def forward(x, context):
        results = [path(x, context)[0] for path in paths]
        return sum(results) if add else np.concatenate(results), None

    return forward


def image_input(scaling: PixelScaling) -> Layer:
    """Turn pixel bytes into normalized channels, so that samples can be stored as bytes."""
    gain = 1 / (MAX_PIXEL_VALUE * np.reshape(scaling.deviations, (-1, 1, 1, 1)))
    shift = np.reshape(np.divide(scaling.means, scaling.deviations), (-1, 1, 1, 1))

    def forward(x, _):
        planes = np.multiply(
            x.reshape(*scaling.shape, -1).transpose(2, 0, 1, 3),
            gain.astype(x.dtype),
            order="C",
        )
        planes -= shift.astype(x.dtype)
        return planes, lambda _: None

    return forward


def dense(width: int) -> Layer:
    """A fully connected layer over all of a sample's values."""

    def forward(x, context):
        flat = x.reshape(-1, x.shape[-1])
        block, gradient, inner = context.parameters("dense", (width, len(flat)))

        def backward(d):
            np.matmul(d, flat.T, out=gradient.weight)
            d.sum(axis=1, out=gradient.bias)
            return (block.weight.T @ d).reshape(x.shape) if inner else None

        return block.weight @ flat + block.bias[:, None], backward

    return forward


def conv(width: int, kernel: int, stride: int = 1, padding: int = 0) -> Layer:
    """A zero-padded convolution, as one matrix product per output row.

    With so few filters, products that fit in cache are several times faster than a single large one.
    """

    def forward(x, context):
        block, gradient, inner = context.parameters(
            "conv", (width, len(x), kernel, kernel)
        )
        padded = _pad(x, padding, 0.0)
        window = block.weight.shape[2:]
        patches = sliding_window_view(padded, window, axis=(1, 2))[
            :, ::stride, ::stride
        ].transpose(1, 0, 4, 5, 2, 3)
        filters = block.weight.reshape(len(block.weight), -1)
        y = np.empty(
            (len(filters), len(patches), math.prod(patches.shape[-2:])), x.dtype
        )
        for row, windows in enumerate(patches):
            np.matmul(filters, windows.reshape(-1, y.shape[2]), out=y[:, row])
        y += block.bias[:, None, None]

        def backward(d):
            d = d.reshape(y.shape)
            d_filters = sum(
                d[:, row] @ windows.reshape(-1, y.shape[2]).T
                for row, windows in enumerate(patches)
            )
            gradient.weight[...] = d_filters.reshape(block.weight.shape)
            d.sum(axis=(1, 2), out=gradient.bias)
            if not inner:
                return None
            d_patches = (
                (filters.T @ d.swapaxes(0, 1)).reshape(patches.shape).swapaxes(0, 1)
            )
            d_padded = np.zeros_like(padded)
            for offset, cells in _window_views(d_padded, window, stride).items():
                cells += d_patches[:, :, *offset]
            return _unpad(d_padded, padding)

        return y.reshape(*y.shape[:2], *patches.shape[-2:]), backward

    return forward


def max_pool(size: int, stride: int, padding: int = 0) -> Layer:
    """The largest value of each whole window. On a tie the first one takes the gradient."""

    def forward(x, _):
        padded = _pad(x, padding, -np.inf)
        first, *others = _window_views(padded, (size, size), stride).values()
        y = first.copy()
        for cells in others:
            np.maximum(y, cells, out=y)

        def backward(d):
            d_padded = np.zeros_like(padded)
            unclaimed = d.copy()
            for cells, d_cells in zip(
                [first, *others], _window_views(d_padded, (size, size), stride).values()
            ):
                share = unclaimed * (cells == y)
                d_cells += share
                unclaimed -= share
            return _unpad(d_padded, padding)

        return y, backward

    return forward


def fused_conv_pool(width: int, kernel: int) -> Layer:
    """``conv(width, kernel)`` and then ``max_pool(2, 2)``, without storing the maps between them.

    The filters are stacked twice, one column apart, so one product gives both columns of the pooling windows. Only
    columns are unfolded: the input rows under an output row then lie next to each other and need no copy.
    """

    def forward(x, context):
        block, gradient, inner = context.parameters(
            "conv", (width, len(x), kernel, kernel)
        )
        n_filters, n_channels, high, wide = block.weight.shape
        rows = (x.shape[1] - high + 1) // 2
        columns = (x.shape[2] - wide + 1) // 2
        if min(rows, columns) < 1:
            raise ValueError(
                f"a pooled {high}x{wide} window does not fit a {x.shape[1]}x{x.shape[2]} map"
            )
        stacked = np.zeros((2, n_filters, high, n_channels, wide + 1), x.dtype)
        stacked[0, ..., :-1] = stacked[1, ..., 1:] = block.weight.swapaxes(1, 2)
        filters = stacked.reshape(2 * n_filters, -1)
        parts = [
            np.s_[..., start : start + _CACHE_BLOCK_SAMPLES]
            for start in range(0, x.shape[3], _CACHE_BLOCK_SAMPLES)
        ]

        @lru_cache(maxsize=1)
        def patches(no: int) -> np.ndarray:
            strips = (
                x[parts[no]]
                .reshape(math.prod(x.shape[:3]), -1)
                .take(_strip_indices(x.shape[:3], wide + 1), axis=0)
            )
            return _stack_consecutive_matrices(
                strips.reshape(*strips.shape[:2], -1), high
            )[: 2 * rows]

        y = np.empty((n_filters, rows, columns, x.shape[3]), x.dtype)
        winners = []
        for no, part in enumerate(parts):
            cells = (filters @ patches(no)).reshape(rows, 4, n_filters, -1)
            largest = cells.max(axis=1)
            y[part] = largest.reshape(rows, n_filters, columns, -1).swapaxes(0, 1)
            if context.wants_gradient:
                winners.append(_keep_first_true(cells == largest[:, None]))
        y += block.bias[:, None, None, None]

        def input_gradient(d_cells: np.ndarray) -> np.ndarray:
            padded = np.zeros((x.shape[1] + high - 1, *d_cells.shape[1:]), x.dtype)
            padded[high - 1 : high - 1 + len(d_cells)] = d_cells
            upside_down = (
                stacked[:, :, ::-1]
                .transpose(3, 4, 2, 0, 1)
                .reshape(n_channels * (wide + 1), -1)
            )
            origins = _strip_indices((1, 1, x.shape[2]), wide + 1).ravel()
            d_strips = (
                upside_down @ _stack_consecutive_matrices(padded, high)
            ).reshape(x.shape[1], n_channels, len(origins), -1)
            return (
                np.eye(x.shape[2], dtype=x.dtype).take(origins, axis=1) @ d_strips
            ).swapaxes(0, 1)

        def backward(d):
            d_stacked = np.zeros_like(stacked)
            d_x = np.empty_like(x) if inner else None
            for no, part in reversed(list(enumerate(parts))):
                d_cells = winners[no].astype(x.dtype)
                d_cells *= d[part].swapaxes(0, 1).reshape(rows, 1, n_filters, -1)
                d_cells = d_cells.reshape(2 * rows, len(filters), -1)
                d_stacked += _sum_matrix_products(d_cells, patches(no)).reshape(
                    stacked.shape
                )
                if inner:
                    d_x[part] = input_gradient(d_cells)
            gradient.weight[...] = (
                d_stacked[0, ..., :-1] + d_stacked[1, ..., 1:]
            ).swapaxes(1, 2)
            d.reshape(n_filters, -1).sum(axis=1, out=gradient.bias)
            return d_x

        return y, backward

    return forward


def channel_means(x, _):
    """The mean of each channel over rows and columns."""
    return x.mean(axis=(1, 2)), None


def relu(x, _):
    """``max(x, 0)``, with slope 0 at zero."""
    return np.maximum(x, 0), lambda d: d * (x > 0)


def sigmoid(x, _):
    """The logistic function, in a form that cannot overflow."""
    y = 0.5 + 0.5 * np.tanh(0.5 * x)
    return y, lambda d: d * y * (1 - y)


def dropout(rate: float = 0.5) -> Layer:
    """In training, zero each value with probability ``rate`` and scale the others up."""

    def forward(x, context):
        if context.random is None:
            return x, lambda d: d
        mask = (context.random.random(x.shape, np.float32) >= rate) * x.dtype.type(
            1 / (1 - rate)
        )
        return x * mask, lambda d: d * mask

    return forward


def local_response_norm(size: int) -> Layer:
    """Damp each value by the squares at its pixel in the ``size`` channels around it."""

    def forward(x, _):
        channels = np.arange(len(x))
        nearby = (np.abs(channels[:, None] - channels) <= size // 2) * x.dtype.type(
            _LRN_ALPHA / size
        )
        base = _LRN_K + np.tensordot(nearby, x * x, 1)
        return x * base**-_LRN_BETA, None

    return forward


def batch_norm(x, context):
    """Z-score each channel over the mini-batch in training, and by its running statistics otherwise."""
    block, gradient, _ = context.parameters("batch_norm", (len(x),))
    flat = x.reshape(len(x), -1)
    if context.random is None:
        return _normalize(
            x,
            flat - block.running_mean[:, None],
            block.running_var[:, None],
            block,
            gradient,
            None,
        )
    mean, count = flat.mean(axis=1), flat.shape[1]
    centered = flat - mean[:, None]
    variance = _dot_along_axis(centered, centered, 1) / count
    block.running_mean[...] += _RUNNING_MOMENTUM * (mean - block.running_mean)
    if count > 1:
        block.running_var[...] += _RUNNING_MOMENTUM * (
            variance[:, 0] * (count / (count - 1)) - block.running_var
        )
    return _normalize(x, centered, variance, block, gradient, 1)


def layer_norm(x, context):
    """Z-score each sample over all of its values."""
    flat = x.reshape(-1, x.shape[-1])
    block, gradient, _ = context.parameters("layer_norm", (len(flat),))
    centered = flat - flat.mean(axis=0)
    return _normalize(
        x,
        centered,
        _dot_along_axis(centered, centered, 0) / len(flat),
        block,
        gradient,
        0,
    )


def _normalize(
    x,
    centered,
    variance,
    block: LayerParams,
    gradient: LayerParams,
    fitted_axis: int | None,
):
    """Z-score in place, then apply a gain and shift. The moments were taken along ``fitted_axis``, if from ``x``."""
    scale = 1 / np.sqrt(variance + NORMALIZATION_EPSILON)
    gain = block.weight[:, None]
    z = np.multiply(centered, scale, out=centered)
    y = z * gain
    y += block.bias[:, None]

    def backward(d):
        d = d.reshape(z.shape)
        gradient.weight[...], gradient.bias[...] = np.vecdot(d, z), d.sum(axis=1)
        d = d * gain
        if fitted_axis is not None:
            d -= d.mean(axis=fitted_axis, keepdims=True)
            # This is the last use of z.
            d -= np.multiply(
                z, _dot_along_axis(d, z, fitted_axis) / z.shape[fitted_axis], out=z
            )
        d *= scale
        return d.reshape(x.shape)

    return y.reshape(x.shape), backward


def _dot_along_axis(a: np.ndarray, b: np.ndarray, axis: int) -> np.ndarray:
    """``(a * b).sum(axis, keepdims=True)`` for two matrices, without storing the products."""
    return np.vecdot(a, b)[:, None] if axis else np.einsum("ij,ij->j", a, b)[None]


def _window_views(
    x: np.ndarray, window: tuple[int, int], stride: int
) -> dict[tuple[int, int], np.ndarray]:
    """For each cell of the window, a view of that cell in all whole windows."""
    rows = x.shape[1] - window[0] + 1
    columns = x.shape[2] - window[1] + 1
    if min(rows, columns) < 1:
        raise ValueError(
            f"a {window[0]}x{window[1]} window does not fit a {x.shape[1]}x{x.shape[2]} map"
        )
    return {
        (row, column): x[
            :, row : row + rows : stride, column : column + columns : stride
        ]
        for row in range(window[0])
        for column in range(window[1])
    }


@cache
def _strip_indices(shape: tuple[int, int, int], length: int) -> np.ndarray:
    """A map's cell numbers for strips that start at every second column: row x (channel, place in strip) x strip."""
    strips = sliding_window_view(
        np.arange(math.prod(shape)).reshape(shape), length, axis=2
    )[:, :, ::2]
    return np.ascontiguousarray(strips.transpose(1, 0, 3, 2)).reshape(
        shape[1], shape[0] * length, -1
    )


def _stack_consecutive_matrices(matrices: np.ndarray, count: int) -> np.ndarray:
    """Every ``count`` consecutive matrices of a contiguous array as one tall matrix, without copying."""
    n_matrices, height, width = matrices.shape
    strides = np.multiply((height * width, width, 1), matrices.itemsize)
    return np.ndarray(
        (n_matrices - count + 1, count * height, width),
        matrices.dtype,
        matrices,
        0,
        strides,
    )


def _sum_matrix_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sum of ``a @ b.T`` over two stacks of matrices. Transposing first pays once ``a`` fills a vector register."""
    if left.shape[1] < _VECTOR_LANES:
        return (left @ right.mT).sum(axis=0)
    return (right @ np.ascontiguousarray(left.mT)).sum(axis=0).T


def _keep_first_true(marks: np.ndarray) -> np.ndarray:
    """Clear all but the first mark along the second axis, in place."""
    taken = marks[:, 0].copy()
    for later in marks.swapaxes(0, 1)[1:]:
        np.greater(later, taken, out=later)
        taken |= later
    return marks


def _pad(x: np.ndarray, padding: int, value: float) -> np.ndarray:
    if not padding:
        return x
    padded = np.full(
        (len(x), x.shape[1] + 2 * padding, x.shape[2] + 2 * padding, x.shape[3]),
        value,
        x.dtype,
    )
    _unpad(padded, padding)[...] = x
    return padded


def _unpad(x: np.ndarray, padding: int) -> np.ndarray:
    return x[:, padding:-padding, padding:-padding] if padding else x
