"""Naive per-sample reference implementations of the networks that share no code with the library."""

import numpy as np

from tests.helpers import read_table_rows

SHAPES = {"digits": (28, 28, 1), "objects": (32, 32, 3)}
MEANS = {"digits": [0.1307], "objects": [0.4915, 0.4823, 0.4468]}
DEVIATIONS = {"digits": [0.3081], "objects": [0.2470, 0.2435, 0.2616]}


def read_complete_images(data_dir: str) -> list[dict]:
    images = read_table_rows(data_dir, "corpus_images")
    return [
        row
        for row in images
        if len(row["pixels"] or b"") == np.prod(SHAPES.get(row["corpus"], -1))
    ]


def compute_image_features(row: dict) -> np.ndarray:
    corpus = row["corpus"]
    pixels = np.frombuffer(row["pixels"], np.uint8).reshape(SHAPES[corpus]) / 255
    return ((pixels - MEANS[corpus]) / DEVIATIONS[corpus]).transpose(2, 0, 1)


def load_checkpoints(data_dir: str, project: str) -> dict[int, list[dict]]:
    """Return a project's layers keyed by checkpoint ID, oldest first."""
    table = "inception_models" if project.endswith("googlenet") else "saved_models"
    checkpoints = read_table_rows(data_dir, table, [("project", "=", project)])
    for layer in (
        layer for checkpoint in checkpoints for layer in checkpoint["layers"]
    ):
        layer["weight"], layer["bias"] = np.reshape(
            layer["weight"], layer["dims"]
        ), np.array(layer["bias"])
    checkpoints.sort(key=lambda row: (row["saved_at"], row["checkpoint_id"]))
    return {row["checkpoint_id"]: row["layers"] for row in checkpoints}


def load_latest_layers(data_dir: str, project: str) -> list[dict]:
    return list(load_checkpoints(data_dir, project).values())[-1]


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def relu(x):
    return np.maximum(x, 0)


def dense(layers, x):
    for i, layer in enumerate(layers):
        x = layer["weight"] @ (relu(x) if i else x.ravel()) + layer["bias"]
    return x


def dense_gradients(layers, inputs, output_grad_fn):
    """Return outputs (one sample per row) and per-layer gradients, backpropagating ``output_grad_fn(outputs)``."""
    activations = [inputs]
    for layer in layers:
        outputs = activations[-1] @ layer["weight"].T + layer["bias"]
        activations.append(relu(outputs))
    delta, gradients = output_grad_fn(outputs), []
    for layer, layer_input in reversed(list(zip(layers, activations))):
        gradients.insert(
            0, {"weight": delta.T @ layer_input, "bias": delta.sum(axis=0)}
        )
        delta = (delta @ layer["weight"]) * (layer_input > 0)
    return outputs, gradients


def _reduce_sliding_windows(x, size, stride, padding, pad_value, reduce_fn):
    x = np.pad(
        x, ((0, 0), (padding, padding), (padding, padding)), constant_values=pad_value
    )
    starts = range(0, x.shape[1] - size + 1, stride)
    return np.array(
        [[reduce_fn(x[:, r : r + size, c : c + size]) for c in starts] for r in starts]
    ).transpose(2, 0, 1)


def conv(layer, x, stride=1, padding=0):
    def apply_kernel(window):
        return np.tensordot(layer["weight"], window, 3) + layer["bias"]

    return _reduce_sliding_windows(
        x, layer["dims"][-1], stride, padding, 0, apply_kernel
    )


def pool(x, size, padding=0):
    return _reduce_sliding_windows(
        x, size, 2, padding, -np.inf, lambda window: window.max(axis=(1, 2))
    )


def batch_norm(layer, x):
    z = (x.T - layer["running_mean"]) / np.sqrt(np.add(layer["running_var"], 1e-5))
    return (z * layer["weight"] + layer["bias"]).T


def cnn(layers, x):
    for layer in layers[:2]:
        x = relu(pool(conv(layer, x), 2))
    return dense(layers[2:], x)


def alexnet(layers, x):
    for stage, (padding, pool_size) in enumerate(
        [(0, 2), (1, 3), (1, None), (1, None), (0, 2)]
    ):
        x = relu(conv(layers[stage], x, padding=padding))
        if stage < 2:
            sum_squares = np.array(
                [(x[max(c - 1, 0) : c + 2] ** 2).sum(axis=0) for c in range(len(x))]
            )
            x = x / (2 + 0.0001 * sum_squares / 3) ** 0.75
        x = pool(x, pool_size) if pool_size else x
    return dense(layers[5:], x)


def vgg(layers, x):
    for layer_num, layer in enumerate(layers[:8], 1):
        x = relu(conv(layer, x, padding=1))
        x = pool(x, 2) if layer_num in (1, 2, 4, 6, 8) else x
    return dense(layers[8:], x)


def nin(layers, x):
    for layer_num, layer in enumerate(layers, 1):
        x = relu(conv(layer, x, padding=int(layer_num % 3 == 1)))
        x = pool(x, 3) if layer_num in (3, 6, 9) else x
    return x.mean(axis=(1, 2))


def resnet(layers, x):
    layer_iter = iter(layers)
    x = conv(next(layer_iter), x, 2, 3)
    x = pool(relu(batch_norm(next(layer_iter), x)), 3, padding=1)
    for stride in (1, 1, 2, 1, 2, 1, 2, 1):
        y = conv(next(layer_iter), x, stride, 1)
        y = relu(batch_norm(next(layer_iter), y))
        y = conv(next(layer_iter), y, 1, 1)
        y = batch_norm(next(layer_iter), y)
        x = relu(y + (conv(next(layer_iter), x, 2) if stride == 2 else x))
    return dense(list(layer_iter), x.mean(axis=(1, 2)))


def googlenet(layers, x):
    layer_iter = iter(layers)

    def conv_relu(x, stride=1):
        layer = next(layer_iter)
        return relu(conv(layer, x, stride, layer["dims"][-1] // 2))

    x = conv_relu(conv_relu(pool(conv_relu(x, 2), 3, padding=1)))
    for block_idx in range(9):
        x = pool(x, 3, padding=1) if block_idx in (0, 2, 7) else x
        max_pooled = _reduce_sliding_windows(
            x, 3, 1, 1, -np.inf, lambda window: window.max(axis=(1, 2))
        )
        x = np.concatenate(
            [
                conv_relu(x),
                conv_relu(conv_relu(x)),
                conv_relu(conv_relu(x)),
                conv_relu(max_pooled),
            ]
        )
    return x.mean(axis=(1, 2))
