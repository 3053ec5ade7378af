"""Supported network architectures.

The dense network and the small CNN are trainable. The deep image networks are inference-only and
take their layer widths from saved checkpoints.
"""

from collections.abc import Sequence

from fitloom.learning.layers import (
    Layer,
    batch_norm,
    branches,
    chain,
    channel_means,
    conv,
    dense,
    dropout,
    image_input,
    layer_norm,
    max_pool,
    fused_conv_pool,
    relu,
    local_response_norm,
)
from fitloom.learning.network import Loss, Network, cross_entropy
from fitloom.operators.images import PixelScaling

# Dense layers benefit from large batches per matmul; convolutions need small ones to keep feature maps in cache.
_DENSE_IMAGE_BATCH_SIZE = 128
_CONV_IMAGE_BATCH_SIZE = 16

NORMALIZATIONS = {
    "no_normalization": chain(),
    "batch_norm": batch_norm,
    "layer_norm": layer_norm,
}

# Placeholder for a layer width that is determined by the checkpoint.
_WIDTH_FROM_CHECKPOINT = 0


def build_dense_network(
    inputs: int | PixelScaling,
    hidden_sizes: Sequence[int],
    n_outputs: int,
    activation: Layer = relu,
    loss: Loss = cross_entropy,
) -> Network:
    """Build a fully connected network for feature vectors of the given length, or for images."""
    layers = [
        *(chain(dense(units), activation) for units in hidden_sizes),
        dense(n_outputs),
    ]
    if isinstance(inputs, PixelScaling):
        return Network(
            chain(image_input(inputs), *layers),
            inputs.n_bytes,
            n_outputs,
            loss,
            _DENSE_IMAGE_BATCH_SIZE,
        )
    return Network(chain(*layers), inputs, n_outputs, loss)


def small_cnn(
    images: PixelScaling,
    n_classes: int,
    dropout_rate: float = 0.0,
    normalization: str = "no_normalization",
) -> Network:
    """Build a CNN with two conv-pool stages, two dense layers, and optional dropout and normalization."""
    if normalization not in NORMALIZATIONS:
        raise ValueError(
            f"unknown normalization {normalization!r}; choose from {', '.join(NORMALIZATIONS)}"
        )
    norm_relu = chain(NORMALIZATIONS[normalization], relu)
    drop = dropout(dropout_rate) if dropout_rate else chain()
    stages = (chain(fused_conv_pool(channels, 5), norm_relu) for channels in (6, 16))
    return _build_image_network(
        images, n_classes, *stages, drop, dense(128), norm_relu, drop, dense(n_classes)
    )


def alexnet(images: PixelScaling, n_classes: int) -> Network:
    """Build AlexNet for 32x32 images: five convolutions with local response normalization (Krizhevsky et al., 2012)."""
    return _build_image_network(
        images,
        n_classes,
        chain(_conv_relu(3), local_response_norm(3), max_pool(2, 2)),
        chain(_conv_relu(3, padding=1), local_response_norm(3), max_pool(3, 2)),
        *[_conv_relu(3, padding=1)] * 2,
        chain(_conv_relu(2), max_pool(2, 2)),
        *[chain(dense(_WIDTH_FROM_CHECKPOINT), relu)] * 2,
        dense(n_classes),
    )


def vgg(images: PixelScaling, n_classes: int) -> Network:
    """Build VGG: five pooled blocks of 3x3 convolutions, then three dense layers (Simonyan and Zisserman, 2015)."""
    blocks = (
        chain(*[_conv_relu(3, padding=1)] * depth, max_pool(2, 2))
        for depth in (1, 1, 2, 2, 2)
    )
    return _build_image_network(
        images,
        n_classes,
        *blocks,
        *[chain(dense(_WIDTH_FROM_CHECKPOINT), relu)] * 2,
        dense(n_classes),
    )


def nin(images: PixelScaling, n_classes: int) -> Network:
    """Build Network in Network: four blocks of one 3x3 and two 1x1 convolutions (Lin et al., 2014).

    The last block outputs one channel per class.
    """
    block = chain(_conv_relu(3, padding=1), _conv_relu(1), _conv_relu(1))
    return _build_image_network(
        images, n_classes, *[chain(block, max_pool(3, 2))] * 3, block, channel_means
    )


def resnet(images: PixelScaling, n_classes: int) -> Network:
    """Build ResNet: four stages of two residual blocks (He et al., 2016).

    Each stage after the first halves the resolution.
    """

    def build_residual_block(stride: int) -> Layer:
        residual = chain(
            conv(_WIDTH_FROM_CHECKPOINT, 3, stride, 1),
            batch_norm,
            relu,
            conv(_WIDTH_FROM_CHECKPOINT, 3, padding=1),
            batch_norm,
        )
        shortcut = conv(_WIDTH_FROM_CHECKPOINT, 1, stride) if stride > 1 else chain()
        return chain(branches(residual, shortcut, add=True), relu)

    stem = chain(
        conv(_WIDTH_FROM_CHECKPOINT, 7, stride=2, padding=3),
        batch_norm,
        relu,
        max_pool(3, 2, padding=1),
    )
    stages = (
        chain(build_residual_block(stride), build_residual_block(1))
        for stride in (1, 2, 2, 2)
    )
    return _build_image_network(
        images, n_classes, stem, *stages, channel_means, dense(n_classes)
    )


def googlenet(images: PixelScaling) -> Network:
    """Build the GoogLeNet backbone: nine Inception modules, then global average pooling (Szegedy et al., 2015)."""
    inception = branches(
        _conv_relu(1),
        chain(_conv_relu(1), _conv_relu(3, padding=1)),
        chain(_conv_relu(1), _conv_relu(5, padding=2)),
        chain(max_pool(3, 1, padding=1), _conv_relu(1)),
        add=False,
    )
    downsample = max_pool(3, 2, padding=1)
    stem = chain(
        _conv_relu(7, stride=2, padding=3),
        downsample,
        _conv_relu(1),
        _conv_relu(3, padding=1),
    )
    return _build_image_network(
        images,
        None,
        stem,
        *(chain(downsample, *[inception] * depth) for depth in (2, 5, 2)),
        channel_means,
    )


def _build_image_network(
    images: PixelScaling, n_outputs: int | None, *layers: Layer
) -> Network:
    body = chain(image_input(images), *layers)
    return Network(
        body, images.n_bytes, n_outputs, rows_per_call=_CONV_IMAGE_BATCH_SIZE
    )


def _conv_relu(kernel_size: int, stride: int = 1, padding: int = 0) -> Layer:
    return chain(conv(_WIDTH_FROM_CHECKPOINT, kernel_size, stride, padding), relu)
