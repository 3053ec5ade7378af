import re
import struct
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pytest

from fitloom import plans
from fitloom.catalog import load_reference_sql
from fitloom.plans import media
from tests.awkward_tables import SOUNDS
from tests.helpers import (
    assert_same_rows,
    collect_column,
    make_data_file_rows,
    run_sql,
    read_output_table,
    read_table_rows,
    wav_file,
    write_tables,
)


def load_wav_files(data_dir):
    files = read_table_rows(data_dir, "data_files")
    return [
        file for file in files if re.fullmatch(r"sounds/[^/]*\.wav", file["file_path"])
    ]


def load_readable_clips(data_dir):
    """Parse the WAV chunks directly and return (sample rate, samples) by file ID for each readable clip."""
    clips = {}
    for file in load_wav_files(data_dir):
        header, _, data = file["file_bytes"].partition(b"data")
        if len(data) >= 4 and len(data) - 4 >= (
            size := int.from_bytes(data[:4], "little")
        ):
            _, channels, rate, _, _, bits = struct.unpack_from("<HHIIHH", header, 20)
            if bits == 16 and rate:
                clips[file["file_id"]] = (
                    rate,
                    np.frombuffer(data[4 : 4 + size], "<i2").reshape(-1, channels).T,
                )
    return clips


def test_decoded_waveforms_match_wav_samples(spark, data_dir, out_dir):
    clips = load_readable_clips(data_dir)
    expected = [
        {
            "file_id": file_id,
            "channel_no": channel_no,
            "rate": rate,
            "n_samples": len(waveform),
            "waveform": waveform.tolist(),
        }
        for file_id, (rate, channels) in clips.items()
        for channel_no, waveform in enumerate(channels)
    ]
    assert_same_rows(media.read_audio_files(spark, data_dir, out_dir), expected)
    unreadable = [
        file["file_path"]
        for file in load_wav_files(data_dir)
        if file["file_id"] not in clips
    ]
    assert sorted(
        collect_column(
            read_output_table(spark, out_dir, "unreadable_files"), "file_path"
        )
    ) == sorted(unreadable)


def test_spectrograms_match_direct_dft(spark, data_dir):
    taper = 0.5 * (1 - np.cos(np.pi * np.arange(32) / 32))
    window = np.concatenate([taper, np.ones(193), taper[::-1]])[:256]
    dft_matrix = np.exp(-2j * np.pi * (np.outer(range(129), range(256)) % 256) / 256)
    expected = []
    for file_id, (rate, channels) in load_readable_clips(data_dir).items():
        for frame_no, start in enumerate(
            range(0, channels.shape[1] - 255, 224) if len(channels) == 1 else []
        ):
            frame = channels[0, start : start + 256]
            power = np.abs(dft_matrix @ ((frame - frame.mean()) * window)) ** 2 * (
                [1] + [2] * 127 + [1]
            )
            frame_metadata = {
                "file_id": file_id,
                "frame_no": frame_no,
                "rate": rate,
                "time_s": (start + 128) / rate,
            }
            expected.append(
                {**frame_metadata, "density": power / (rate * np.sum(window**2))}
            )
    assert_same_rows(media.audio_spectrograms(spark, data_dir), expected)


def test_each_unusable_clip_is_quarantined_once(spark, awkward, out_dir):
    media.audio_spectrograms(spark, awkward, out_dir)
    quarantined = (
        read_output_table(spark, out_dir, "unusable_clips")
        .select("file_path", "reason")
        .collect()
    )
    assert sorted(tuple(row) for row in quarantined if row.file_path in SOUNDS) == [
        ("sounds/no_samples.wav", "shorter than one frame"),
        ("sounds/short.wav", "shorter than one frame"),
        ("sounds/stereo.wav", "more than one channel"),
    ]


@pytest.mark.parametrize(("n_samples", "n_frames"), [(220_500, 984), (2_000_000, 8928)])
def test_long_clips_keep_every_frame(spark, tmp_path, n_samples, n_frames):
    tone = 1000 * np.sin(2 * np.pi * np.arange(n_samples) / 8)[:, None]
    data_dir = write_tables(
        tmp_path,
        data_files=make_data_file_rows(
            {"sounds/tone.wav": wav_file(tone.round(), 44_100)}
        ),
    )
    frames = media.audio_spectrograms(spark, data_dir).toPandas()
    assert sorted(frames.frame_no) == list(range(n_frames))
    assert set(np.stack(frames.density).argmax(axis=1)) == {256 // 8}


def test_video_clips_support_row_major_axis_order(spark, tmp_path, out_dir):
    frames = [
        {
            "video_id": 1,
            "frame_no": frame_no,
            "height": 2,
            "width": 2,
            "pixels": bytes(range(frame_no, frame_no + length)),
        }
        for frame_no, length in [(0, 12), (20, 11), (100, 12)]
    ]
    axes = ["channel", "frame", "row", "column"]
    clips = media.assemble_video_clips(
        spark, write_tables(tmp_path, video_frames=frames), out_dir, axes=axes
    )
    assert clips.first().clip[:9] == [0, 3, 6, 9, 100, 103, 106, 109, 1]
    assert collect_column(
        read_output_table(spark, out_dir, "unusable_frames"), "frame_no"
    ) == [20]


def test_slabs_preserve_slice_order_within_each_volume(spark, data_dir):
    slices = (
        run_sql(data_dir, load_reference_sql(plans, "standardize_scan_slices"))
        .sort_by("slice_no")
        .to_pylist()
    )
    volume_key = itemgetter("volume_id", "height", "width")
    expected = []
    for (volume_id, height, width), volume_slices in groupby(
        sorted(slices, key=volume_key), volume_key
    ):
        for slab_no, slab in enumerate(batched(volume_slices, 2)):
            stacked = {
                "slice_nos": [row["slice_no"] for row in slab],
                "z_voxels": [row["z_voxels"] for row in slab],
            }
            expected.append(
                {
                    "volume_id": volume_id,
                    "height": height,
                    "width": width,
                    "slab_no": slab_no,
                    **stacked,
                }
            )
    assert_same_rows(media.assemble_scan_volumes(spark, data_dir, depth=2), expected)


def test_corrupt_wav_files_do_not_fail_job(spark, tmp_path, out_dir):
    # Synthetic corruption: truncate a small file at every offset, and set each header byte to 0 and to 255.
    valid_wav = wav_file(np.arange(20).reshape(10, 2))
    corrupted = [valid_wav[:end] for end in range(len(valid_wav))]
    corrupted += [
        valid_wav[:offset] + bytes([value]) + valid_wav[offset + 1 :]
        for offset in range(44)
        for value in (0, 255)
    ]
    files = make_data_file_rows(
        {f"sounds/{i}.wav": content for i, content in enumerate(corrupted)}
    )
    decoded = media.read_audio_files(
        spark, write_tables(tmp_path / "data", data_files=files), out_dir
    )
    readable_ids = set(collect_column(decoded, "file_id"))
    assert min(readable_ids) > len(valid_wav)
    assert len(readable_ids) + read_output_table(
        spark, out_dir, "unreadable_files"
    ).count() == len(files)
