"""Photo pipelines: image decoding and conversion to training tensors.

A decoded JPEG is many times larger than its file. Jobs that need a shuffle therefore identify the decodable
files first, shuffle only the compressed bytes, and decode them again just before the final write.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.validation import REASON_COLUMN, first_failure_reason
from fitloom.operators.images import (
    PixelScaling,
    channel_stats,
    compute_channel_sums,
    photos_to_tensors,
)
from fitloom.operators.sampling import (
    BATCH,
    SPLIT,
    by_fractions,
    keep_train_batches,
    split_into_batches,
)
from fitloom.session import (
    checkpoint,
    materialize,
    repartition_if_small,
    get_scan_task_count,
)
from fitloom.sources.files import path_matches, read_files
from fitloom.sources.images import decode_images, decode_failure_reason
from fitloom.sources.store import WIDE_ROW_OPTIONS, Workspace

KEY = ["file_id"]

# Pet image directories, ordered by class index.
PET_FOLDERS = ["pets/dog", "pets/cat"]
PHOTO_SHAPE = (256, 256, 3)

_TRAIN_FRACTION = 0.7


def read_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every PNG file under ``pets/`` into its dimensions and raw pixel data.

    Invalid or truncated PNG files are returned with ``decoded`` set to false and never fail the job.
    Images whose pixel data exceeds Spark's 2 GB value limit have dimensions but no pixels.
    """
    images = decode_images(
        repartition_if_small(read_files(spark, data_dir, "pets/**.png"), *KEY)
    )
    is_decoded = col("image_format").eqNullSafe("png")
    image_columns = (
        when(is_decoded, col(name)).alias(name)
        for name in ("height", "width", "channels", "pixels")
    )
    return images.select(*KEY, "file_path", is_decoded.alias("decoded"), *image_columns)


def normalize_cat_photos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize each color channel across all 256x256 color cat images.

    Writes the full ``tensors`` and returns the channel means and diagonal of each one.
    Grayscale, incorrectly sized and corrupt files are recorded in ``unusable_files``.
    """
    workspace = Workspace(spark, out_dir, "normalize_cat_photos")
    files = read_files(spark, data_dir, "pets/cat/*.png")
    shape_failure_reason = first_failure_reason(
        {
            "wrong size": (col("height") == PHOTO_SHAPE[0])
            & (col("width") == PHOTO_SHAPE[1]),
            "not in color": col("channels") >= PHOTO_SHAPE[2],
        }
    )
    decoded = decode_images(repartition_if_small(files, *KEY)).withColumn(
        REASON_COLUMN, coalesce(decode_failure_reason(), shape_failure_reason)
    )
    decoded = checkpoint(
        decoded.withColumn("pixels", when(isnull(REASON_COLUMN), col("pixels")))
    )
    valid_images = workspace.set_aside(
        "unusable_files", decoded, [*KEY, "file_path"]
    ).drop("file_path", "image_format")
    color_stats = sorted(
        channel_stats(compute_channel_sums(valid_images))
        .where(col("channel_no") < PHOTO_SHAPE[2])
        .collect()
    )
    scaling = PixelScaling(
        PHOTO_SHAPE,
        [row.pixel_mean for row in color_stats],
        [row.pixel_std for row in color_stats],
    )
    return workspace.deliver(
        "tensors", photos_to_tensors(valid_images, scaling), options=WIDE_ROW_OPTIONS
    ).drop("tensor")


def prepare_pet_photos(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Convert dog and cat photos to labeled 256x256 tensors, split 70/30, with shuffled training batches.

    Labels come from each photo's directory, and pixel values are scaled to [0, 1]. Writes the full
    ``tensors`` partitioned by split and returns the channel means and diagonal of each one. Corrupt
    files are recorded in ``undecodable_files``.
    """
    workspace = Workspace(spark, out_dir, "prepare_pet_photos")
    files = _read_pet_files(spark, data_dir)
    split_rule = by_fractions({"train": _TRAIN_FRACTION, "test": 1 - _TRAIN_FRACTION})
    batched = split_into_batches(
        _filter_decodable_files(files, workspace), KEY, split_rule, batch_size, seed
    )
    manifest = keep_train_batches(batched).select(*KEY, _pet_class(), SPLIT, BATCH)
    tensors = photos_to_tensors(
        _decode_listed_files(files, manifest), PixelScaling(PHOTO_SHAPE)
    )
    return workspace.deliver(
        "tensors", tensors, partition_by=[SPLIT], options=WIDE_ROW_OPTIONS
    ).drop("tensor")


def is_photo() -> Column:
    """Return whether the file path has a ``.png`` or ``.jpg`` extension."""
    return path_matches("**.png") | path_matches("**.jpg")


def _pet_class() -> Column:
    class_exprs = (
        when(path_matches(f"{folder}/**"), class_index)
        for class_index, folder in enumerate(PET_FOLDERS)
    )
    return coalesce(*class_exprs).alias("class_no")


def _read_pet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(spark, data_dir, "pets/**").where(
        is_photo() & _pet_class().isNotNull()
    )


def _filter_decodable_files(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the id and path of each decodable file, and record the rest in ``undecodable_files``."""
    reason = decode_failure_reason().alias(REASON_COLUMN)
    decode_results = materialize(
        decode_images(repartition_if_small(files, *KEY)).select(
            *KEY, "file_path", reason
        )
    )
    return workspace.set_aside("undecodable_files", decode_results)


def _decode_listed_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Decode the files in ``manifest``. File size is a poor proxy for decoding cost, so the partition count is fixed."""
    repartitioned = files.select(*KEY, "file_bytes").repartition(
        get_scan_task_count(files), *KEY
    )
    return decode_images(repartitioned.join(manifest.hint("shuffle_hash"), KEY)).drop(
        "image_format"
    )
