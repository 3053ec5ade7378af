"""Decoding of raw WAV files."""

import io
import wave

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.functions.validation import REASON_COLUMN
from fitloom.operators.batches import expand_rows

PCM_SAMPLE = np.dtype("<i2")

_OUTPUT_SCHEMA = f"channel_no int, n_channels int, rate int, n_samples int, pcm binary, {REASON_COLUMN} string"
_FILES_PER_CALL = 32


def decode_wav(files: DataFrame) -> DataFrame:
    """Decode each WAV file into one row per channel, with little-endian 16-bit samples in ``pcm``.

    An unreadable file produces a single row with a rejection ``reason`` and null audio columns.
    """

    def decode_batch(contents: pa.Array):
        decoded = [
            (index, row)
            for index, content in enumerate(contents.to_pylist())
            for row in _decode_channels(content)
        ]
        source_indices, rows = zip(*decoded)
        column_names = [
            "channel_no",
            "n_channels",
            "rate",
            "n_samples",
            "pcm",
            REASON_COLUMN,
        ]
        yield np.array(source_indices), {
            name: [row.get(name) for row in rows] for name in column_names
        }

    return expand_rows(
        files,
        ["file_bytes"],
        _OUTPUT_SCHEMA,
        decode_batch,
        rows_per_call=_FILES_PER_CALL,
    )


def _decode_channels(content: bytes) -> list[dict]:
    try:
        with wave.open(io.BytesIO(content)) as reader:
            n_channels, sample_width, rate, n_samples = reader.getparams()[:4]
            data = reader.readframes(n_samples)
    except (wave.Error, EOFError, RuntimeError):
        # The wave module raises a bare RuntimeError when a chunk's declared size extends past the end of the file.
        return [{REASON_COLUMN: "not a PCM WAV file"}]
    if sample_width != PCM_SAMPLE.itemsize:
        return [{REASON_COLUMN: "samples are not 16 bits wide"}]
    if not 0 < rate < 2**31:
        return [{REASON_COLUMN: "invalid sample rate"}]
    if len(data) < n_samples * n_channels * sample_width:
        return [{REASON_COLUMN: "data is shorter than declared"}]
    samples = (
        np.frombuffer(data, np.int16)
        .astype(PCM_SAMPLE, copy=False)
        .reshape(n_samples, n_channels)
    )
    metadata = {"n_channels": n_channels, "rate": rate, "n_samples": n_samples}
    return [
        {**metadata, "channel_no": channel, "pcm": samples[:, channel].tobytes()}
        for channel in range(n_channels)
    ]
