"""Stacking decoded frames into clips."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, isnull, min_by, size, struct

from fitloom.functions.validation import REASON_COLUMN, first_failure_reason
from fitloom.operators.batches import map_columns, deduplicate_locally
from fitloom.operators.joins import hint_build_side, join_lookup
from fitloom.operators.sequences import (
    SEQUENCE,
    assign_sequences,
    collect_ordered_arrays,
)
from fitloom.session import checkpoint, materialize_with_count, get_scan_task_count

FRAME_KEY = ["video_id", "frame_no"]
CLIP_AXES = ("channel", "frame", "column", "row")

_STORED_AXES = ("frame", "row", "column", "channel")
_CHANNELS = 3
_CLIPS_PER_CALL = 8


def validate_frames(frames: DataFrame) -> DataFrame:
    """Return deduplicated frame metadata, without pixels, with a rejection ``reason`` for invalid frames.

    A valid frame has complete pixel data and the same dimensions as its video's first complete frame.
    """
    height, width = col("height"), col("width")
    corruption_reason = first_failure_reason(
        {
            "size is not positive": (height > 0) & (width > 0),
            "pixels are missing or of the wrong length": F.length("pixels")
            == height * float(_CHANNELS) * width,
        }
    )
    metadata_df = checkpoint(
        frames.select(
            *FRAME_KEY, height, width, corruption_reason.alias(REASON_COLUMN)
        ).distinct()
    )
    frame_size = struct(height, width)
    expected_sizes = (
        metadata_df.where(isnull(REASON_COLUMN))
        .groupBy("video_id")
        .agg(min_by(frame_size, "frame_no").alias("_size"))
    )
    mismatch_reason = first_failure_reason(
        {"size differs from the video's first frame": frame_size == col("_size")}
    )
    joined_df = join_lookup(metadata_df, expected_sizes, ["video_id"])
    return checkpoint(
        joined_df.withColumn(
            REASON_COLUMN, coalesce(REASON_COLUMN, mismatch_reason)
        ).drop("_size")
    )


def assemble_clips(
    frames: DataFrame,
    valid_frames: DataFrame,
    length: int,
    axes: Sequence[str] = CLIP_AXES,
) -> DataFrame:
    """Group each video's ``valid_frames``, as identified by ``validate_frames``, into clips of ``length`` frames.

    Clip numbers are computed from metadata alone, and no task holds more than a few clips at a time.
    """
    if sorted(axes) != sorted(_STORED_AXES):
        raise ValueError(
            f"axes must be an ordering of {_STORED_AXES}, not {tuple(axes)}"
        )
    axis_order = [_STORED_AXES.index(axis) for axis in axes]

    def stack_frames(heights: pa.Array, widths: pa.Array, pixels: pa.Array):
        clips = []
        for height, width, buffers in zip(
            heights.to_pylist(), widths.to_pylist(), pixels.to_pylist()
        ):
            clip = np.frombuffer(b"".join(buffers), np.uint8).reshape(
                len(buffers), height, width, _CHANNELS
            )
            clips.append(
                clip.transpose(axis_order).astype(np.float32, order="C").ravel()
            )
        return {"clip": clips}

    assignments_with_count = materialize_with_count(
        assign_sequences(valid_frames, ["video_id"], "frame_no", length)
    )
    joined_df = deduplicate_locally(
        frames.select(*FRAME_KEY, "pixels"), FRAME_KEY
    ).join(hint_build_side(*assignments_with_count), FRAME_KEY)
    # Frames are much larger in memory than on disk, so size-based partitioning would use too few tasks.
    repartitioned_df = joined_df.repartition(
        get_scan_task_count(frames), "video_id", SEQUENCE
    ).dropDuplicates([*FRAME_KEY, SEQUENCE])
    clips = collect_ordered_arrays(
        repartitioned_df,
        ["video_id", SEQUENCE, "height", "width"],
        ["frame_no", "pixels"],
    ).select(
        "video_id",
        col(SEQUENCE).cast("int").alias("clip_no"),
        get("frame_no", 0).alias("first_frame_no"),
        size("frame_no").alias("n_frames"),
        "height",
        "width",
        "pixels",
    )
    input_cols = ["height", "width", "pixels"]
    return map_columns(
        clips,
        input_cols,
        "clip array<float>",
        stack_frames,
        clips.columns[:-1],
        _CLIPS_PER_CALL,
    )
