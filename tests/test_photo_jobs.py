import re
import struct
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length

from fitloom.plans import photos
from fitloom.sources.images import decode_images, decode_failure_reason
from fitloom.sources.tables import SCHEMAS
from tests.awkward_tables import PHOTOS
from tests.helpers import (
    assert_same_rows,
    collect_column,
    make_data_file_rows,
    png_chunk,
    png_file,
    collect_rows,
    read_output_table,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def pictures(spark, small, awkward, tmp_path_factory):
    """Return decodable images by data directory and path. Spark's built-in image source decodes the `small` dataset."""
    image_dir = tmp_path_factory.mktemp("loose")
    for path, content in load_pet_files(small, "file_bytes").items():
        (image_dir / path.replace("/", "-")).write_bytes(content)
    reference_images = {}
    for image in collect_rows(
        spark.read.load(str(image_dir), "image", dropInvalid=True).select("image.*")
    ):
        pixels = np.frombuffer(image["data"], np.uint8).reshape(
            image["height"], image["width"], -1
        )
        channel_order = {1: [0], 3: [2, 1, 0], 4: [2, 1, 0, 3]}[image["nChannels"]]
        reference_images[Path(image["origin"]).name.replace("-", "/")] = pixels[
            :, :, channel_order
        ]
    return {small: reference_images, awkward: PHOTOS}


def load_pet_files(data_dir, column, pattern="pets/.*"):
    files = read_table_rows(data_dir, "data_files")
    return {
        file["file_path"]: file[column]
        for file in files
        if re.fullmatch(pattern, file["file_path"])
    }


def summary(tensor):
    return {
        "channel_means": tensor.mean(axis=(0, 1)),
        "diagonal": tensor[range(256), range(256)].T.ravel(),
    }


def resize_rows(values):
    ratio, rows = len(values) / 256, []
    for i in range(256):
        weights = np.maximum(
            0, 1 - abs(np.arange(len(values)) + 0.5 - (i + 0.5) * ratio) / max(ratio, 1)
        )
        rows.append(
            np.average(values[weights > 0], axis=0, weights=weights[weights > 0])
        )
    return np.array(rows)


def assert_tensors_stored(spark, out_dir, expected):
    for row in collect_rows(read_output_table(spark, out_dir, "tensors")):
        tensor = np.frombuffer(row["tensor"], "<f4").reshape(3, 256, 256)
        np.testing.assert_allclose(
            tensor, expected[row["file_id"]].transpose(2, 0, 1), atol=1e-6
        )


def test_decoded_pngs_match_reference_pixels(spark, data_dir, pictures):
    expected = []
    for path, file_id in load_pet_files(data_dir, "file_id", r"pets/.*\.png").items():
        image = pictures[data_dir].get(path)
        values = (
            [None] * 4
            if image is None
            else [*image.shape, image.astype(np.uint8).tobytes()]
        )
        image_fields = dict(zip(["height", "width", "channels", "pixels"], values))
        expected.append(
            {
                "file_id": file_id,
                "file_path": path,
                "decoded": image is not None,
                **image_fields,
            }
        )
    assert_same_rows(photos.read_image_files(spark, data_dir), expected)


def test_decoding_plan_can_execute_on_another_thread(spark, awkward):
    images = photos.read_image_files(spark, awkward)
    with ThreadPoolExecutor() as pool:
        assert pool.submit(lambda: images.where("decoded").count()).result() == len(
            PHOTOS
        )


def test_decoder_handles_uncommon_formats_and_corrupt_files(spark, small):
    # The corruption in these files is synthetic.
    jpeg = max(load_pet_files(small, "file_bytes", r".*\.jpg").values(), key=len)
    rgb_png = png_file(np.full((1, 1, 3), 5), extra_chunks=png_chunk(b"tRNS", bytes(6)))
    files = {
        "palette": png_file(
            np.array([[[1], [0]]]), 3, png_chunk(b"PLTE", bytes([1, 2, 3, 4, 5, 6]))
        ),
        "gray with alpha": png_file(np.array([[[77, 9]]])),
        "one transparent color": rgb_png,
        "wrong checksum": rgb_png[:-13] + bytes([rgb_png[-13] ^ 1]) + rgb_png[-12:],
        "cut inside the scan": jpeg[: len(jpeg) * 3 // 4],
    }
    decoded = decode_images(
        spark.createDataFrame(make_data_file_rows(files), SCHEMAS["data_files"])
    )
    expected = [bytes([4, 5, 6, 1, 2, 3]), bytes([77, 9]), bytes([5, 5, 5]), None, None]
    assert collect_column(decoded, "pixels", "file_id") == expected


def test_truncated_images_are_rejected_and_corrupt_images_do_not_fail_job(spark, small):
    # Synthetic corruption: at every third offset, truncate the file or replace one byte.
    jpeg = min(
        (
            content
            for content in load_pet_files(small, "file_bytes", r".*\.jpg").values()
            if content[100:]
        ),
        key=len,
    )
    files = {}
    for extension, original in {
        "jpg": jpeg,
        "png": png_file(np.arange(48).reshape(4, 4, 3)),
    }.items():
        for offset in range(0, len(original), 3):
            files[f"cut/{offset}.{extension}"] = original[:offset]
            files[f"garbled/{offset}.{extension}"] = (
                original[:offset] + b"\x07" + original[offset + 1 :]
            )
    decoded = (
        decode_images(
            spark.createDataFrame(make_data_file_rows(files), SCHEMAS["data_files"])
        )
        .dropna()
        .drop("pixels")
    )
    assert {
        re.sub(r"\d+", "n", path) for path in collect_column(decoded, "file_path")
    } == {"garbled/n.jpg"}


def test_image_size_is_limited_only_by_max_spark_value_size(spark):
    def make_black_png(side, bit_depth):
        header = png_chunk(
            b"IHDR", struct.pack(">IIBBBBB", side, side, bit_depth, 0, 0, 0, 0)
        )
        compressor = zlib.compressobj(1)
        scanline = bytes(1 + side * bit_depth // 8)
        data = (
            b"".join(compressor.compress(scanline) for _ in range(side))
            + compressor.flush()
        )
        return (
            b"\x89PNG\r\n\x1a\n"
            + header
            + png_chunk(b"IDAT", data)
            + png_chunk(b"IEND", b"")
        )

    files = make_data_file_rows(
        {"large": make_black_png(11_600, 8), "too large": make_black_png(46_400, 1)}
    )
    decoded = decode_images(spark.createDataFrame(files, SCHEMAS["data_files"]))
    assert sorted(
        decoded.select("height", length("pixels"), decode_failure_reason()).collect()
    ) == [
        (11_600, 11_600**2, None),
        (46_400, None, "too large for one Spark value"),
    ]


def test_cat_photos_are_standardized_with_dataset_statistics(
    spark, data_dir, out_dir, pictures
):
    file_ids = load_pet_files(data_dir, "file_id", r"pets/cat/[^/]*\.png")
    valid_images = {
        path: x
        for path, x in pictures[data_dir].items()
        if x[:, :, :3].shape == (256, 256, 3)
    }
    scaled_images = {
        file_ids[path]: valid_images[path][:, :, :3] / 255
        for path in file_ids.keys() & valid_images.keys()
    }
    pixels = np.concatenate(list(scaled_images.values())).reshape(-1, 3).T.copy()
    tensors = {
        file_id: (x - pixels.mean(axis=1)) / pixels.std(axis=1, ddof=1)
        for file_id, x in scaled_images.items()
    }
    expected = [
        {"file_id": file_id, **summary(tensor)} for file_id, tensor in tensors.items()
    ]
    assert_same_rows(photos.normalize_cat_photos(spark, data_dir, out_dir), expected)
    assert_tensors_stored(spark, out_dir, tensors)
    assert (
        set(
            collect_column(
                read_output_table(spark, out_dir, "unusable_files"), "file_path"
            )
        )
        == file_ids.keys() - valid_images.keys()
    )


def test_constant_channel_normalizes_to_null(spark, tmp_path):
    files = {
        f"pets/cat/{red}.png": png_file(np.full((256, 256, 3), [red, 77, red]))
        for red in (0, 200)
    }
    result = photos.normalize_cat_photos(
        spark, write_tables(tmp_path, data_files=make_data_file_rows(files))
    )
    darker_image = collect_rows(result, "file_id")[0]
    expected_z_score = pytest.approx(-1, abs=1e-5)
    assert darker_image["channel_means"] == [expected_z_score, None, expected_z_score]
    assert (
        darker_image["diagonal"]
        == [expected_z_score] * 256 + [None] * 256 + [expected_z_score] * 256
    )


def test_pet_photos_are_resized_split_and_batched(spark, data_dir, out_dir, pictures):
    file_ids = load_pet_files(data_dir, "file_id", r"pets/(dog|cat)/.*\.(png|jpg)")
    tensors, expected = {}, []
    for path in file_ids.keys() & pictures[data_dir].keys():
        rgb = pictures[data_dir][path][:, :, :3] / np.full(3, 255)
        tensors[file_ids[path]] = tensor = resize_rows(
            resize_rows(rgb).swapaxes(0, 1)
        ).swapaxes(0, 1)
        expected.append(
            {
                "file_id": file_ids[path],
                "class_no": int("/cat/" in path),
                **summary(tensor),
            }
        )
    result = photos.prepare_pet_photos(spark, data_dir, out_dir)
    assert_same_rows(result.drop("split_name", "batch_no"), expected)
    assert_tensors_stored(spark, out_dir, tensors)

    n_test = len(expected) * 3 // 10
    batch_sizes = Counter(
        [("test", None)] * n_test
        + [("train", n // 2) for n in range(len(expected) - n_test)]
    )
    assert (
        Counter(map(tuple, result.select("split_name", "batch_no").collect()))
        == batch_sizes
    )
    undecodable = collect_column(
        read_output_table(spark, out_dir, "undecodable_files"), "file_path"
    )
    assert set(undecodable) == file_ids.keys() - pictures[data_dir].keys()
