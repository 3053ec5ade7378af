"""Verify that streaming jobs converge to the batch result regardless of arrival order, stops and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fitloom import plans, streaming
from fitloom.catalog import get_all_jobs, load_reference_sql
from fitloom.operators.batches import deduplicate_locally
from fitloom.sources import filesystem
from fitloom.sources.store import Workspace
from fitloom.streaming.runner import TriggerConfig
from fitloom.streaming.runs import RUNS_PER_RANGE, stream_early_stopping
from fitloom.streaming.sequences import stream_bike_sequences
from tests import brute_force
from tests.helpers import arrow_schema, assert_same_rows, run_sql, read_table_rows

# Maps each job to its input table and the reference query for its final result.
STREAMS = {
    "stream_epoch_metrics": (
        "batch_log",
        load_reference_sql(streaming, "running_epoch_metrics"),
    ),
    "stream_early_stopping": ("batch_log", load_reference_sql(plans, "early_stopping")),
    "stream_training_speed": (
        "batch_log",
        load_reference_sql(streaming, "training_speed"),
    ),
    "stream_wine_moments": (
        "data_files",
        load_reference_sql(streaming, "wine_moments"),
    ),
    "stream_bike_sequences": (
        "bike_hours",
        load_reference_sql(streaming, "complete_bike_sequences"),
    ),
    "stream_score_images": ("corpus_images", None),
}


def expected_result(job, data_dir):
    if reference_sql := STREAMS[job][1]:
        return run_sql(data_dir, reference_sql)
    class_names = {
        (row["corpus"], row["class_no"]): row["class_name"]
        for row in read_table_rows(data_dir, "class_names")
    }
    models = {
        corpus: brute_force.load_latest_layers(data_dir, f"{corpus}_dense")
        for corpus in brute_force.SHAPES
    }
    predictions = []
    for row in brute_force.read_complete_images(data_dir):
        probs = brute_force.softmax(
            brute_force.dense(
                models[row["corpus"]], brute_force.compute_image_features(row)
            )
        )
        prediction = {
            "predicted": probs.argmax(),
            "predicted_name": class_names.get((row["corpus"], probs.argmax())),
        }
        predictions.append(
            {
                "image_id": row["image_id"],
                "corpus": row["corpus"],
                "confidence": max(probs),
            }
            | prediction
        )
    return predictions


@pytest.mark.parametrize("job", STREAMS)
def test_single_file_stream_matches_batch_result(spark, small, job):
    assert_same_rows(get_all_jobs()[job](spark, small), expected_result(job, small))


@pytest.mark.parametrize("job", STREAMS)
def test_out_of_order_stream_matches_batch_result_after_crash(
    spark, awkward, tmp_path, out_dir, monkeypatch, job
):
    source = f"{STREAMS[job][0]}.parquet"
    data_dir = shutil.copytree(
        awkward, tmp_path / "data", ignore=shutil.ignore_patterns(source)
    )
    (data_dir / source).mkdir()
    rows = pq.read_table(Path(awkward, source))

    def run_job():
        return get_all_jobs()[job](
            spark, str(data_dir), out_dir, pace=TriggerConfig(files_per_batch=1)
        )

    def write_part_file(part):
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))),
            data_dir / source / f"part-{part}.parquet",
        )

    original_write_bytes = filesystem.write_bytes

    def crash_after_commit(*args):
        original_write_bytes(*args)
        raise InterruptedError

    initial_result = run_job()
    assert initial_result.isEmpty()
    write_part_file(0)
    run_job()
    write_part_file(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filesystem, "write_bytes", crash_after_commit)
        run_job()
    write_part_file(2)
    result = run_job()
    assert result.dtypes == initial_result.dtypes
    assert_same_rows(result, expected_result(job, awkward))


def test_micro_batch_does_not_read_or_rewrite_unaffected_partitions(
    spark, empty, tmp_path, out_dir
):
    data_dir = shutil.copytree(
        empty, tmp_path / "data", ignore=shutil.ignore_patterns("batch_log.parquet")
    )
    (data_dir / "batch_log.parquet").mkdir()

    def ingest_epoch(epoch_no, run_ids):
        validation_row = {
            "epoch_no": epoch_no,
            "phase": "validation",
            "batch_no": 0,
            "loss": 1 / epoch_no,
        }
        rows = pa.Table.from_pylist(
            [validation_row | {"run_id": run_id} for run_id in run_ids],
            arrow_schema("batch_log"),
        )
        pq.write_table(rows, data_dir / "batch_log.parquet" / f"{epoch_no}.parquet")
        return stream_early_stopping(spark, str(data_dir), out_dir)

    ingest_epoch(1, [1, 5 * RUNS_PER_RANGE])
    unaffected_files = set(Path(out_dir).glob("*/*/key_range=5/*.parquet"))
    for path in unaffected_files:
        path.write_bytes(b"made unreadable for the test")
    ingest_epoch(2, [1])
    assert set(Path(out_dir).glob("*/*/key_range=5/*.parquet")) == unaffected_files
    updated_df = Workspace(spark, out_dir).table("decisions").read_ranges([0])
    assert len(unaffected_files) == 2 and updated_df.select(
        "run_id", "best_epoch"
    ).collect() == [(1, 2)]


def test_local_deduplication_reduces_duplicates_before_shuffle(spark):
    df = spark.range(0, 30_000, 1, 1).selectExpr("IF(id % 3 = 0, -1, id) AS record")
    deduplicated = deduplicate_locally(df, ["record"]).toPandas().record
    assert (deduplicated.nunique(), (deduplicated == -1).sum()) == (20_001, 3)


def test_processing_time_trigger_keeps_running_and_picks_up_new_files(
    spark, tmp_path, out_dir
):
    landing_dir = tmp_path / "bike_hours.parquet"
    landing_dir.mkdir()
    sequences = Workspace(spark, out_dir).table("sequences")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_bike_sequences,
            spark,
            str(tmp_path),
            out_dir,
            length=2,
            pace=TriggerConfig(every="1 second"),
        )
        try:
            for batch_no, instant in enumerate([2, 1]):
                hourly_record = pa.table(
                    {
                        "station_id": [1],
                        "instant": [instant],
                        "temperature": [instant / 10],
                    }
                )
                pq.write_table(hourly_record, tmp_path / "arriving")
                (tmp_path / "arriving").rename(landing_dir / f"{instant}.parquet")
                deadline = time.monotonic() + 120
                while not (
                    sequences.has_delivery(batch_no)
                    or future.done()
                    or time.monotonic() > deadline
                ):
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().select("seq_no", "temperatures").collect() == [
        (0, [0.1, 0.2])
    ]
