import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error, rand, when

from fitloom.functions.times import day_of_month
from fitloom.learning.model import CheckpointError
from fitloom.plans.runs import publish_models
from fitloom.session import materialize, get_shared_folder
from fitloom.sources import registry
from fitloom.sources.delimited import extract_csv_records, read_numeric_csv, write_csv
from fitloom.sources.files import read_files
from fitloom.sources.registry import ModelRegistry, load_in_groups, load_latest
from fitloom.sources.run_store import RunStore
from fitloom.sources.store import StoredTable, Workspace
from fitloom.sources.tables import SCHEMAS, read_records, read_table
from tests.helpers import (
    assert_same_rows,
    collect_column,
    make_data_file_rows,
    collect_rows,
)


def parse(text):
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def with_runtime_error(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.where(when(rand() >= 0, raise_error("stopped")).isNull())


def test_readers_see_only_committed_writes(spark, out_dir):
    table = StoredTable(spark, out_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2), delivery="first")
    table.append(spark.range(2), delivery="first")
    snapshot = table.read()
    with pytest.raises(SparkRuntimeException):
        table.replace(with_runtime_error(spark.range(9)))
    table.append(spark.range(5, 6))
    assert collect_column(StoredTable(spark, out_dir).read(), "id", "id") == [0, 1, 5]
    assert collect_column(table.replace(spark.range(7, 8)).read(), "id") == [7]
    assert collect_column(snapshot, "id", "id") == [0, 1]


def test_upserts_keep_latest_row_per_key_after_compaction(spark, out_dir):
    table = StoredTable(spark, out_dir, key=["id"], compact_after=2)
    for version in [0, 1, 2, 3, 1]:
        table.append(
            spark.range(version, version + 2).withColumn("version", lit(version)),
            delivery=version,
        )
    assert collect_column(StoredTable(spark, out_dir).read(), "version", "id") == [
        0,
        1,
        2,
        3,
        3,
    ]
    assert len(table.folders()) == 2


def test_key_ranges_are_compacted_independently(spark, out_dir):
    def open_table():
        return StoredTable(spark, out_dir, key=["id"], compact_after=2, range_size=10)

    for version, ids in enumerate([[1, 2, 15], [], [2], [2, 3], [3]]):
        open_table().append(
            spark.createDataFrame([(n, version) for n in ids], "id long, version int"),
            delivery=version,
        )
    assert sorted(StoredTable(spark, out_dir).read().collect()) == [
        (1, 0),
        (2, 3),
        (3, 4),
        (15, 0),
    ]
    assert (
        len(list(Path(out_dir).glob("*/key_range=1"))) == 1
        and len(open_table().folders()) == 3
    )
    assert open_table().read_ranges(open_table().ranges_of(1)).isEmpty()


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_csv_round_trip_preserves_rows(spark, out_dir):
    schema = "id int, text string, x double"
    df = spark.createDataFrame(
        [(1, 'a, "b"\nc', 0.1), (2, " edge ", None), (3, None, -1e-9)], schema
    )
    assert_same_rows(write_csv(df, out_dir), df)
    with pytest.raises(SparkRuntimeException):
        write_csv(with_runtime_error(df), out_dir)
    assert spark.read.csv(out_dir, header=True, multiLine=True, escape='"').count() == 3


def test_export_refuses_to_overwrite_unrelated_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))


def test_numeric_csv_applies_converters_and_rejects_text(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"day";"mean temp."\n2024-02-29;1.5\n')
    converted = read_numeric_csv(spark, str(tmp_path / "a.csv"), ";", {0: day_of_month})
    assert converted.collect() == [(2, [29.0, 1.5], None, None)]
    assert collect_column(
        read_numeric_csv(spark, str(tmp_path / "a.csv"), ";"), "reason"
    ) == ["invalid field"]


def test_read_files_applies_glob_patterns_to_filesystem_paths(spark, tmp_path):
    (tmp_path / "a b" / "c").mkdir(parents=True)
    for path in ("a b/1.csv", "a b/2.CSV", "a b/3xcsv", "a b/c/4.csv"):
        (tmp_path / path).write_text(path)
    assert collect_column(
        read_files(spark, str(tmp_path), "a b/*.csv"), "file_bytes"
    ) == [b"a b/1.csv"]
    assert sorted(
        collect_column(read_files(spark, str(tmp_path), "**.csv"), "file_path")
    ) == ["a b/1.csv", "a b/c/4.csv"]


def test_run_store_deduplicates_batches(spark, awkward, out_dir):
    batch_log = read_table(spark, awkward, "batch_log")
    store = RunStore(Workspace(spark, out_dir))
    store.record_settings(read_table(spark, awkward, "training_runs"))
    for predicate in ("epoch_no % 3 > 0", "epoch_no % 3 > 0", "epoch_no % 3 < 2"):
        store.append(batch_log.where(predicate))
    records = read_records(spark, awkward, "batch_log")
    assert_same_rows(store.batches(), records)
    assert_same_rows(
        store.read_run(5), records.where("run_id = 5").join(store.settings(), "run_id")
    )


def test_registry_handles_out_of_order_duplicate_and_failed_writes(
    spark, tiny, out_dir
):
    checkpoints = read_table(spark, tiny, "saved_models").where(
        "project = 'housing_dense'"
    )
    model_registry = ModelRegistry(spark, out_dir)
    with pytest.raises(CheckpointError, match="is empty"):
        model_registry.latest("housing_dense")
    model_registry.publish(checkpoints.where("checkpoint_id IN (13, 14, 18)"))
    with pytest.raises(SparkRuntimeException):
        model_registry.publish(with_runtime_error(checkpoints))
    assert model_registry.latest("housing_dense").name.startswith("checkpoint 14 ")
    model_registry.publish(checkpoints)
    model_registry.publish(checkpoints.where("checkpoint_id IN (9, 14, 20)"))
    assert_same_rows(
        model_registry.summary(),
        publish_models(spark, tiny).where("project = 'housing_dense'"),
    )
    assert (
        model_registry.latest("housing_dense").values
        == load_latest(checkpoints, "housing_dense").values
    ).all()
    with pytest.raises(CheckpointError, match="'Housing_dense' has no checkpoint"):
        model_registry.latest("Housing_dense")
    assert not list(Path(out_dir).glob("**/*.draft"))


def test_checkpoint_loading_respects_size_limits(spark, tiny, monkeypatch):
    checkpoints = read_table(spark, tiny, "saved_models")
    assert [
        len(group)
        for group in load_in_groups(checkpoints, "housing_dense", group_size=5)
    ] == [5, 5, 2]
    monkeypatch.setattr(registry, "MAX_MODEL_VALUES", 3000)
    assert [len(group) for group in load_in_groups(checkpoints, "housing_dense")] == [
        4,
        4,
        4,
    ]
    monkeypatch.setattr(registry, "MAX_MODEL_VALUES", 100)
    with pytest.raises(CheckpointError, match="cannot be broadcast"):
        load_latest(checkpoints, "housing_dense")


def test_record_and_field_splitting_matches_stdlib_csv(spark):
    # Fuzz with synthetic text that is dense in quotes, delimiters and line breaks.
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(['"', '"', ",", "\n", "\r\n", "a", "é", " "], k=25))
        for _ in range(500)
    ]
    texts.append('h\n"' + 'long ""quoted"" text,\n' * 5000 + '"')
    records = extract_csv_records(
        spark.createDataFrame(
            make_data_file_rows(dict(zip(map(str, range(501)), texts))),
            SCHEMAS["data_files"],
        )
    )
    actual = [
        (row["file_id"], row["header"], parse(row["record"]))
        for row in collect_rows(records, "file_id", "record_no")
    ]
    assert actual == [
        (file_id, rows[0], [row])
        for file_id, rows in enumerate(map(parse, texts), 1)
        for row in rows[1:]
    ]
