"""Waveforms and spectrograms of decoded audio channels."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitloom.operators.batches import expand_rows, map_columns
from fitloom.sources.audio import PCM_SAMPLE

# Spectrogram defaults: frame length and hop length in samples, and the tapered fraction of the window.
FRAME_LENGTH = 256
FRAME_STEP = 224
TAPER = 0.25

_CLIPS_PER_CALL = 32
_FRAMES_PER_BATCH = 4096


def to_waveforms(channels: DataFrame) -> DataFrame:
    """Replace ``pcm`` with ``waveform``, the signed samples cast to floats without rescaling."""

    def decode_pcm(clips: pa.Array):
        return {
            "waveform": [
                np.frombuffer(clip, PCM_SAMPLE).astype(np.float32)
                for clip in clips.to_pylist()
            ]
        }

    return map_columns(
        channels,
        ["pcm"],
        "waveform array<float>",
        decode_pcm,
        rows_per_call=_CLIPS_PER_CALL,
    )


def spectrogram(
    channels: DataFrame,
    length: int = FRAME_LENGTH,
    step: int = FRAME_STEP,
    taper: float = TAPER,
) -> DataFrame:
    """Expand ``pcm`` into one row per complete frame, with ``frame_no``, ``time_s`` and ``density``.

    ``density`` is the one-sided power spectral density of the mean-centered frame, using a Tukey window.
    """
    window = tukey_window(length, taper)
    # Double every bin except DC and Nyquist to account for the negative frequencies.
    scale = np.where(np.arange(length // 2 + 1) * 2 % length == 0, 1.0, 2.0) / np.sum(
        window**2
    )

    def compute_psd(clips: pa.Array, rates: pa.Array):
        for row_index, (clip, rate) in enumerate(
            zip(clips.to_pylist(), rates.to_pylist())
        ):
            samples = np.frombuffer(clip, PCM_SAMPLE)
            if len(samples) < length:
                continue
            all_frames = sliding_window_view(samples, length)[::step]
            for start in range(0, len(all_frames), _FRAMES_PER_BATCH):
                frames = all_frames[start : start + _FRAMES_PER_BATCH]
                spectrum = np.fft.rfft(
                    (frames - frames.mean(axis=1, keepdims=True)) * window
                )
                density = (spectrum.real**2 + spectrum.imag**2) * (scale / rate)
                yield np.full(len(frames), row_index), {
                    "frame_no": start + np.arange(len(frames)),
                    "density": density,
                }

    keep_cols = [name for name in channels.columns if name != "pcm"]
    frames = expand_rows(
        channels,
        ["pcm", "rate"],
        "frame_no int, density array<double>",
        compute_psd,
        keep_cols,
        _CLIPS_PER_CALL,
    )
    return frames.withColumn(
        "time_s", (col("frame_no") * float(step) + length / 2) / col("rate")
    )


def tukey_window(length: int, taper: float) -> np.ndarray:
    """Return a periodic Tukey window whose cosine tapers cover the ``taper`` fraction of its length."""
    if taper == 0:
        return np.ones(length)
    edge_distance = np.minimum(np.arange(length), length - np.arange(length)) / length
    return 0.5 - 0.5 * np.cos(np.pi * np.minimum(2 * edge_distance / taper, 1.0))
