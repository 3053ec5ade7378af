"""Preprocessing jobs for audio files, scan volumes and video."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, forall, isnotnull, isnull, lit, size

from fitloom.functions.validation import REASON_COLUMN, first_failure_reason
from fitloom.operators.audio import FRAME_LENGTH, spectrogram, to_waveforms
from fitloom.operators.scaling import SAMPLE, standardize_rows
from fitloom.operators.sequences import SEQUENCE, to_sequences
from fitloom.operators.video import CLIP_AXES, assemble_clips, validate_frames
from fitloom.session import checkpoint, repartition_if_small
from fitloom.sources.audio import decode_wav
from fitloom.sources.files import read_files
from fitloom.sources.store import Workspace
from fitloom.sources.tables import RECORD_KEYS, read_table

SOUND_FILES = "sounds/*.wav"

_FILE_COLUMNS = ["file_id", "file_path"]


def read_audio_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the 16-bit PCM WAV files into a sample rate and an unscaled waveform per channel.

    Unsupported and truncated files are listed in ``unreadable_files``.
    """
    workspace = Workspace(spark, out_dir, "read_audio_files")
    channels = workspace.set_aside(
        "unreadable_files", _load_decoded_sounds(spark, data_dir), _FILE_COLUMNS
    )
    return to_waveforms(
        channels.select("file_id", "channel_no", "rate", "n_samples", "pcm")
    )


def audio_spectrograms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the mono WAV files to power spectrograms, the standard input for an audio classifier.

    Returns one row per 256-sample frame, with its center time and 129 power spectral density values. Corrupt
    clips, multi-channel clips and clips shorter than one frame are listed in ``unusable_clips``.
    """
    reason = first_failure_reason(
        {
            "more than one channel": col("n_channels") == 1,
            "shorter than one frame": col("n_samples") >= FRAME_LENGTH,
        }
    )
    clips = _load_decoded_sounds(spark, data_dir).where(
        coalesce("channel_no", lit(0)) == 0
    )
    workspace = Workspace(spark, out_dir, "audio_spectrograms")
    valid_clips = workspace.set_aside(
        "unusable_clips",
        clips.withColumn(REASON_COLUMN, coalesce(REASON_COLUMN, reason)),
        _FILE_COLUMNS,
    )
    frames = spectrogram(valid_clips.select("file_id", "rate", "pcm"))
    return frames.select("file_id", "frame_no", "rate", "time_s", "density")


def standardize_scan_slices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize each scan slice by its own mean and sample standard deviation to normalize exposure.

    A constant slice has no z-scores. Slices with invalid dimensions, null voxels or a mismatched voxel count
    are listed in ``unusable_slices``.
    """
    key = RECORD_KEYS["scan_slices"]
    height = col("height")
    width = col("width")
    reason = first_failure_reason(
        {
            "size is not positive": (height > 0) & (width > 0),
            "voxels are missing or of the wrong length": size("voxels")
            == height.cast("bigint") * width,
            "some voxels are null": forall("voxels", lambda voxel: voxel.isNotNull()),
        }
    )
    slices = read_table(spark, data_dir, "scan_slices").withColumn(
        REASON_COLUMN, reason
    )
    invalid_slices = slices.where(isnotnull(REASON_COLUMN)).drop("voxels").distinct()
    Workspace(spark, out_dir, "standardize_scan_slices").table(
        "unusable_slices"
    ).replace(invalid_slices)
    valid_slices = (
        slices.where(isnull(REASON_COLUMN)).drop(REASON_COLUMN).dropDuplicates(key)
    )
    standardized = standardize_rows(valid_slices, "voxels", SAMPLE)
    return standardized.withColumnsRenamed(
        {"mean": "slice_mean", "deviation": "slice_std", "z_scores": "z_voxels"}
    )


def assemble_scan_volumes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, depth: int = 16
) -> DataFrame:
    """Group standardized slices by scan and dimensions, and stack them in order into slabs of up to ``depth`` slices.

    A full volume would be too large for a single row. Constant slices are kept as null placeholders.
    """
    slices = standardize_scan_slices(spark, data_dir, out_dir).drop(
        "slice_mean", "slice_std"
    )
    slabs = to_sequences(
        checkpoint(slices), ["volume_id", "height", "width"], "slice_no", depth
    )
    return slabs.withColumnsRenamed({SEQUENCE: "slab_no", "slice_no": "slice_nos"})


def assemble_video_clips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    length: int = 16,
    axes: Sequence[str] = CLIP_AXES
) -> DataFrame:
    """Stack each video's frames in order into clips for a video model, ignoring gaps in the frame sequence.

    Each clip is an array of unscaled values flattened in ``axes`` order; a video's last clip may be shorter. Frames
    that are corrupt or have inconsistent dimensions are listed in ``unusable_frames``.
    """
    frames = read_table(spark, data_dir, "video_frames")
    valid_frames = Workspace(spark, out_dir, "assemble_video_clips").set_aside(
        "unusable_frames", validate_frames(frames)
    )
    return assemble_clips(frames, valid_frames, length, axes)


def _load_decoded_sounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the WAV files and checkpoint the result.

    Decoded samples are no larger than their source files, so they are stored rather than decoded for each use.
    """
    return checkpoint(
        decode_wav(
            repartition_if_small(read_files(spark, data_dir, SOUND_FILES), "file_id")
        )
    )
