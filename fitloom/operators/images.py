"""Statistics, normalization, slicing and resizing of decoded images.

Input images are stored in ``pixels`` as unsigned bytes in channels-last (HWC) order. Models expect
channels-first (CHW) order.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, posexplode, sqrt, try_divide

from fitloom.operators.batches import apply_by_kind, map_columns, to_matrix

Region = int | slice | tuple[int | slice, ...]

MAX_PIXEL_VALUE = 255
TENSOR_DTYPE = np.dtype("<f4")

_PHOTOS_PER_CALL = 4
_BAND_ROWS = 32


@dataclass(frozen=True)
class PixelScaling:
    """Image shape (height, width, channels) and per-channel mean and standard deviation on a 0-1 scale."""

    shape: tuple[int, int, int]
    means: Sequence[float] = (0.0,)
    deviations: Sequence[float] = (1.0,)

    @property
    def n_bytes(self) -> int:
        """The size of one image's ``pixels`` in bytes."""
        return math.prod(self.shape)

    def apply(self, pixels: np.ndarray) -> np.ndarray:
        """Convert a byte matrix with one image per row to normalized, channels-first float32 rows."""
        planes = (
            pixels.reshape(len(pixels), -1, self.shape[2])
            .transpose(0, 2, 1)
            .astype(np.float64, order="C")
        )
        planes -= MAX_PIXEL_VALUE * np.array(self.means)[:, None]
        planes *= 1 / (MAX_PIXEL_VALUE * np.array(self.deviations)[:, None])
        return planes.astype(np.float32).reshape(len(pixels), -1)


def normalize_images(
    df: DataFrame, by: str, scalings: Mapping[str, PixelScaling]
) -> DataFrame:
    """Replace ``pixels`` with ``features``, using the scaling keyed by column ``by``, or null if none matches."""

    def normalize(kinds: pa.Array, pixels: pa.Array):
        return {
            "features": apply_by_kind(
                kinds,
                pixels,
                {kind: scaling.apply for kind, scaling in scalings.items()},
            )
        }

    keep_cols = [name for name in df.columns if name != "pixels"]
    return map_columns(
        df, [by, "pixels"], "features array<float>", normalize, keep_cols
    )


def compute_channel_sums(df: DataFrame) -> DataFrame:
    """Replace ``pixels`` with ``n_pixels`` and the exact per-channel ``sums`` and sums of ``squares``."""

    def sum_channels(channels: pa.Array, pixels: pa.Array):
        counts, sums, squares = [], [], []
        for n_channels, image in zip(channels.to_pylist(), pixels.to_pylist()):
            planes = (
                np.frombuffer(image or b"", np.uint8)
                .reshape(-1, n_channels or 1)
                .T.astype(np.int64, order="C")
            )
            counts.append(planes.shape[1])
            sums.append(planes.sum(axis=1))
            squares.append(np.vecdot(planes, planes))
        return {"n_pixels": counts, "sums": sums, "squares": squares}

    output_ddl = "n_pixels bigint, sums array<bigint>, squares array<bigint>"
    return map_columns(
        df,
        ["channels", "pixels"],
        output_ddl,
        sum_channels,
        [name for name in df.columns if name != "pixels"],
    )


def channel_stats(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``compute_channel_sums`` output into per-channel pixel mean and sample standard deviation (0-1 scale).

    The sums remain exact integers, so a constant channel has a standard deviation of exactly zero.
    """
    per_channel = sums.select(
        *by,
        "n_pixels",
        posexplode(arrays_zip("sums", "squares")).alias("channel_no", "of"),
    )
    count, total, squares = (
        F.sum(col(name).cast("decimal(28, 0)"))
        for name in ("n_pixels", "of.sums", "of.squares")
    )
    variance = try_divide(
        (count * squares - total * total).cast("double"),
        (count * (count - 1)).cast("double"),
    )
    return per_channel.groupBy(*by, "channel_no").agg(
        count.cast("bigint").alias("n_values"),
        (
            try_divide(total.cast("double"), count.cast("double")) / MAX_PIXEL_VALUE
        ).alias("pixel_mean"),
        (sqrt(variance) / MAX_PIXEL_VALUE).alias("pixel_std"),
    )


def compute_pixel_ranges(df: DataFrame) -> DataFrame:
    """Replace ``pixels`` with ``min_value`` and ``max_value``, which are null for null or empty images."""

    def compute_min_max(pixels: pa.Array):
        images = [image or b"" for image in pixels.to_pylist()]
        lengths = np.array([len(image) for image in images])
        values = np.frombuffer(b"".join(images), np.uint8)
        starts = (np.cumsum(lengths) - lengths)[lengths > 0]
        result_indices = pa.array(np.cumsum(lengths > 0) - 1, mask=lengths == 0)
        return {
            "min_value": pa.array(np.minimum.reduceat(values, starts)).take(
                result_indices
            ),
            "max_value": pa.array(np.maximum.reduceat(values, starts)).take(
                result_indices
            ),
        }

    return map_columns(df, ["pixels"], "min_value int, max_value int", compute_min_max)


def extract_regions(
    df: DataFrame,
    shape: Sequence[int],
    select: Mapping[str, Region],
    blank: Mapping[str, Region],
) -> DataFrame:
    """Replace ``pixels`` with flat arrays: crops of ``select`` regions, and images with a ``blank`` region zeroed."""

    def crop_and_mask(pixels: pa.Array):
        images = to_matrix(pixels).reshape(len(pixels), *shape)
        results = {
            name: images[:, *np.index_exp[region]].reshape(len(images), -1)
            for name, region in select.items()
        }
        for name, region in blank.items():
            results[name] = images.copy()
            results[name][:, *np.index_exp[region]] = 0
        return results

    return map_columns(
        df,
        ["pixels"],
        ", ".join(f"{name} array<smallint>" for name in [*select, *blank]),
        crop_and_mask,
    )


def photos_to_tensors(df: DataFrame, scaling: PixelScaling) -> DataFrame:
    """Resize and normalize decoded photos into RGB tensors, with summary columns for each.

    ``tensor`` holds little-endian float32 values in CHW order as binary, which Parquet writes
    much faster than an array of that length. ``channel_means`` and ``diagonal`` (the pixels on
    the main diagonal) allow spot checks without reading the tensor. A channel with zero standard
    deviation is NaN in the tensor and null in the summary columns.
    """
    mean = MAX_PIXEL_VALUE * np.reshape(scaling.means, (-1, 1, 1))
    inv_std = 1 / (
        MAX_PIXEL_VALUE
        * np.reshape([std or np.nan for std in scaling.deviations], (-1, 1, 1))
    )

    def to_tensor(tensor: np.ndarray) -> dict:
        tensor -= mean
        tensor *= inv_std
        return {
            "tensor": tensor.astype(TENSOR_DTYPE).tobytes(),
            "channel_means": _nan_to_null(tensor.mean(axis=(1, 2))),
            "diagonal": _nan_to_null(tensor.diagonal(axis1=1, axis2=2).ravel()),
        }

    output_ddl = "tensor binary, channel_means array<double>, diagonal array<float>"
    return _map_resized(df, *scaling.shape[:2], output_ddl, to_tensor)


def _nan_to_null(values: np.ndarray) -> list[float | None]:
    return np.where(np.isnan(values), None, values).tolist()


def _map_resized(
    df: DataFrame,
    height: int,
    width: int,
    output_ddl: str,
    postprocess: Callable[[np.ndarray], dict],
) -> DataFrame:
    """Apply ``postprocess`` to each photo's resized RGB planes. Alpha is dropped and grayscale is expanded to RGB."""

    def resize_batch(*columns: pa.Array):
        results = []
        for src_height, src_width, n_channels, pixels in zip(
            *(column.to_pylist() for column in columns)
        ):
            planes = (
                np.frombuffer(pixels, np.uint8)
                .reshape(src_height, src_width, n_channels)
                .transpose(2, 0, 1)
            )
            planes = planes[[0, 1, 2] if n_channels >= 3 else [0, 0, 0]].astype(
                np.float64, order="C"
            )
            results.append(
                postprocess(_resample(_resample(planes, height).mT, width).mT)
            )
        return {name: [result[name] for result in results] for name in results[0]}

    input_cols = ["height", "width", "channels", "pixels"]
    return map_columns(
        df, input_cols, output_ddl, resize_batch, rows_per_call=_PHOTOS_PER_CALL
    )


def _resample(planes: np.ndarray, dst_rows: int) -> np.ndarray:
    """Resample bilinearly to ``dst_rows`` rows, widening the filter for antialiasing when downsampling."""
    src_rows = planes.shape[1]
    if src_rows == dst_rows:
        return planes
    radius, bands = max(src_rows / dst_rows, 1.0), []
    # Each band of output rows depends on only a band of input rows, which keeps the matrix products small.
    for centers in np.array_split(
        (np.arange(dst_rows) + 0.5) * src_rows / dst_rows,
        math.ceil(dst_rows / _BAND_ROWS),
    ):
        start = max(0, int(centers[0] - radius))
        end = min(src_rows, math.ceil(centers[-1] + radius))
        weights = np.maximum(
            0.0, 1.0 - np.abs(np.arange(start, end) + 0.5 - centers[:, None]) / radius
        )
        bands.append(
            (weights / weights.sum(axis=1, keepdims=True)) @ planes[:, start:end]
        )
    return np.concatenate(bands, axis=1)
