"""Tests for the neural network computations that run inside a task. These do not need Spark."""

import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fitloom.learning import architectures
from fitloom.learning.layers import (
    LayerContext,
    chain,
    conv,
    dropout,
    max_pool,
    fused_conv_pool,
    sigmoid,
)
from fitloom.learning.model import LAYERS_TYPE, CheckpointError, Model, field_sizes
from fitloom.learning.network import squared_error
from fitloom.learning.scoring import Scorer
from fitloom.operators.images import PixelScaling

IMAGES = PixelScaling((32, 32, 3), (0.5, 0.4, 0.3), (0.2, 0.3, 0.4))
NETWORKS = {
    "regressor": architectures.build_dense_network(8, [5, 5], 1, loss=squared_error),
    "sigmoid": architectures.build_dense_network(IMAGES, [5], 10, activation=sigmoid),
    **{
        name: architectures.small_cnn(IMAGES, 10, 0.5, name)
        for name in architectures.NORMALIZATIONS
    },
}


def make_random_model_and_samples(network, n_samples):
    """Return a random model, inputs and targets. Noise keeps parameters off zero, where ReLU is not differentiable."""
    rng = np.random.default_rng(3)
    initial_model = network.initialize(seed=1)
    model = initial_model.with_values(
        initial_model.values + rng.normal(0, 0.02, len(initial_model.values))
    )
    return (
        model,
        rng.integers(0, 256, (n_samples, network.n_inputs), np.uint8),
        rng.integers(0, 10, n_samples),
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def run_forward_backward(layer, model, x):
    """Return a hidden layer's training-mode output y and the input and parameter gradients of sum(y**2) / 2."""
    gradient = model.with_values(np.zeros_like(model.values))
    y, backward = layer(
        x,
        LayerContext(
            lambda *_: (*model.blocks(), *gradient.blocks()),
            True,
            np.random.default_rng(0),
            1,
        ),
    )
    return y, backward(y), gradient.values


@pytest.mark.parametrize("name", NETWORKS)
def test_layer_gradients_match_finite_differences(name):
    network = NETWORKS[name]
    model, inputs, targets = make_random_model_and_samples(network, 3)

    def compute_loss(values, gradients=()):
        blocks = model.with_values(values.copy()).blocks()
        return network.measure(
            blocks, inputs, targets, gradients, np.random.default_rng(0)
        )[0]

    gradient = np.zeros_like(model.values)
    rng = np.random.default_rng(4)
    step = 1e-8
    base_loss = compute_loss(model.values, model.with_values(gradient).blocks())
    for layer_index in range(len(model.layout)):
        direction = np.zeros_like(gradient)
        block = model.with_values(direction).blocks()[layer_index]
        for param in (block.weight, block.bias):
            param[...] = rng.normal(size=param.shape)
        slope = (
            compute_loss(model.values + step * direction)
            - compute_loss(model.values - step * direction)
        ) / (2 * step)
        assert gradient @ direction == pytest.approx(
            slope, rel=1e-5, abs=1e-7 * base_loss
        ), model.layout[layer_index]


@pytest.mark.parametrize("name", ["regressor", "batch_norm", "layer_norm", "sigmoid"])
def test_predictions_are_independent_of_batch_composition(name):
    model, inputs, _ = make_random_model_and_samples(NETWORKS[name], 45)
    scorer = Scorer(NETWORKS[name], model)
    batch_outputs = scorer.predict(inputs)
    assert (scorer.predict(inputs[::-1]) == batch_outputs[::-1]).all()
    assert (scorer.predict(inputs[7:8]) == batch_outputs[7]).all()


@pytest.mark.parametrize(
    ("shape", "dims"),
    [
        ((3, 32, 32, 70), (6, 3, 5, 5)),
        ((6, 13, 10, 33), (16, 6, 3, 4)),
        ((1, 2, 2, 1), (1, 1, 1, 1)),
    ],
)
def test_fused_conv_pool_matches_separate_layers_including_ties(shape, dims):
    rng = np.random.default_rng(5)
    x = rng.integers(-1, 2, shape).astype(float)
    model = Model(
        (("conv", dims),), rng.integers(-1, 2, np.prod(dims) + dims[0]).astype(float)
    )
    expected = run_forward_backward(chain(conv(0, 5), max_pool(2, 2)), model, x)
    for fused, separate in zip(
        run_forward_backward(fused_conv_pool(0, 5), model, x), expected
    ):
        np.testing.assert_array_equal(fused, separate, strict=True)


def test_training_step_does_not_store_unpooled_feature_maps_for_full_batch():
    network = NETWORKS["no_normalization"]
    model, inputs, targets = make_random_model_and_samples(network, 512)
    gradients = model.with_values(np.zeros_like(model.values)).blocks()
    assert (
        measure_peak_memory(
            lambda: network.measure(model.blocks(), inputs, targets, gradients)
        )
        < 5 * 8 * inputs.size
    )


@pytest.mark.parametrize(
    ("kind", "size"), [("batch_norm", 6), ("layer_norm", 6 * 14 * 14)]
)
def test_normalization_peak_memory_is_limited_to_z_scores_output_and_gradient(
    kind, size
):
    x = np.random.default_rng(0).normal(size=(6, 14, 14, 256))
    model = Model(((kind, (size,)),), np.ones(sum(field_sizes(kind, (size,)))))
    assert (
        measure_peak_memory(
            lambda: run_forward_backward(architectures.NORMALIZATIONS[kind], model, x)
        )
        < 3.5 * x.nbytes
    )


def test_dropout_applies_only_in_training_and_preserves_mean():
    ones = np.ones((100, 1000))
    masked, _ = dropout(0.3)(ones, LayerContext(None, random=np.random.default_rng(0)))
    assert (np.mean(masked == 0), masked.mean()) == pytest.approx((0.3, 1), abs=0.01)
    assert (dropout(0.3)(ones, LayerContext(None))[0] == 1).all()


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda layers: layers.pop(), "only 2 layers"),
        (lambda layers: layers.append(layers[1]), "more layers"),
        (
            lambda layers: layers[0].update(kind="conv"),
            r"layer 1 is conv \(5, 8\), not dense over 8 inputs",
        ),
        (
            lambda layers: layers[1].update(layers[0]),
            "layer 2 is dense .* over 5 inputs",
        ),
        (lambda layers: layers[2].update(layers[1]), "5 outputs, not 1"),
        (lambda layers: layers[0].update(weight=[1.0]), "needs 40 weight values"),
        (lambda layers: layers[2].update(bias=[None]), "needs 1 bias values"),
        (lambda layers: layers[0].update(dims=None), "no valid shape"),
    ],
)
def test_incompatible_checkpoint_raises_descriptive_error(damage, message):
    network = NETWORKS["regressor"]
    layers = network.initialize(0).to_layers()
    damage(layers)
    with pytest.raises(CheckpointError, match=message):
        network.check(Model.from_layers(pa.scalar(layers, LAYERS_TYPE), "checkpoint 1"))
