"""Test that files read from disk yield the same values as their copies in the ``data_files`` table."""

from collections import Counter
from pathlib import Path

import pytest

from fitloom.plans import bikes, media, passengers, photos, wine
from fitloom.plans.landing import ingest_folder, load_numeric_csv
from fitloom.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    collect_column,
    physical_plan,
    collect_rows,
    read_output_table,
    read_table_rows,
)


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def test_folder_ingestion_matches_table_ingestion(spark, awkward, tmp_path, out_dir):
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_table_rows(awkward, "data_files")
    }
    folder = write_files(tmp_path / "in", files)
    report = collect_rows(ingest_folder(spark, folder, out_dir))
    assert {row["file_path"]: row["n_bytes"] for row in report} == {
        path: len(files[path]) for path in files
    }

    def with_file_paths(df):
        return df.join(
            read_table(spark, awkward, "data_files").select("file_id", "file_path"),
            "file_id",
        )

    expected_by_kind = {
        "bikes": with_file_paths(bikes.read_bike_csv(spark, awkward)),
        "passengers": with_file_paths(passengers.read_passenger_csv(spark, awkward)),
        "wine": with_file_paths(wine.prepare_wine_holdout(spark, awkward)).select(
            "file_path", "line_no", "quality"
        ),
        "sound": with_file_paths(media.read_audio_files(spark, awkward)).select(
            "file_path", "channel_no", "n_samples"
        ),
        "photo": photos.read_image_files(spark, awkward)
        .where("decoded")
        .drop("decoded"),
    }
    for kind, expected_df in expected_by_kind.items():
        columns = expected_df.drop("file_id").columns
        assert_same_rows(
            read_output_table(spark, out_dir, kind).select(columns),
            expected_df.select(columns),
        )
        paths = collect_column(expected_df, "file_path")
        accepted_counts = Counter(
            {
                row["file_path"]: row["n_accepted"]
                for row in report
                if row["kind"] == kind
            }
        )
        assert accepted_counts == Counter(set(paths) if kind == "sound" else paths)
    rejected_counts = Counter(
        collect_column(
            read_output_table(spark, out_dir, "rejected_records"), "file_path"
        )
    )
    assert (
        Counter({row["file_path"]: row["n_rejected"] for row in report})
        == rejected_counts
    )
    assert_same_rows(
        bikes.read_bike_csv(spark, folder),
        read_output_table(spark, out_dir, "bikes").drop("file_path"),
    )


def test_report_includes_every_file_and_rerun_overwrites_tables(
    spark, tmp_path, out_dir
):
    line = b";".join([b"1"] * 12)
    files = {
        "wine/_a [1]: 50%.csv": b"header\r\n%s\r\n\r\n%s\n \nbad" % (line, line),
        "wine/empty.csv": b"",
        "wine/deeper/x.csv": line,
        "sounds/.empty.wav": b"",
        "pets/x.PNG": b"",
    }
    assert sorted(
        ingest_folder(spark, write_files(tmp_path / "a b", files), out_dir).collect()
    ) == [
        ("pets/x.PNG", "other", 0, 0, 0),
        ("sounds/.empty.wav", "sound", 0, 0, 1),
        ("wine/_a [1]: 50%.csv", "wine", 64, 2, 2),
        ("wine/deeper/x.csv", "other", 23, 0, 0),
        ("wine/empty.csv", "wine", 0, 0, 0),
    ]
    (tmp_path / "nothing").mkdir()
    assert ingest_folder(spark, str(tmp_path / "nothing"), out_dir).isEmpty()
    assert read_output_table(spark, out_dir, "wine").isEmpty()


@pytest.mark.parametrize("range_bytes", [97, 2**27])
def test_line_numbers_are_independent_of_file_partitioning(
    spark, settings, tmp_path, out_dir, range_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": str(range_bytes)})
    invalid_lines = {
        7: "",
        20: "1;2023-02-29;3",
        21: "1;2024-02-29;1e39",
        50: "1;2024-02-29",
        51: "1\r;2024-02-29;" + "9" * 300,
    }
    lines = [
        "n;day;x",
        *(
            invalid_lines.get(
                line_no,
                f"{line_no};2024-02-{line_no % 29 + 1:02};-0.5" + "\r" * (line_no % 2),
            )
            for line_no in range(2, 101)
        ),
    ]
    (tmp_path / "large.csv").write_bytes("\n".join(lines).encode())
    loaded_df = load_numeric_csv(
        spark, str(tmp_path / "large.csv"), out_dir, separator=";", date_field=1
    )
    expected = [
        {"line_no": line_no, "numbers": [line_no, line_no % 29 + 1, -0.5]}
        for line_no in range(2, 101)
        if line_no not in invalid_lines
    ]
    assert_same_rows(loaded_df, expected)
    assert (
        dict(
            read_output_table(spark, out_dir, "rejected_lines")
            .select("line_no", "line")
            .collect()
        )
        == invalid_lines
    )
    assert "hashpartitioning" not in physical_plan(loaded_df) and (
        len(loaded_df.inputFiles()) > 10
    ) == (range_bytes == 97)
