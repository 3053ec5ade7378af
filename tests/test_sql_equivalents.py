"""Verify that each job with a reference SQL query matches that query's result in DuckDB."""

from datetime import datetime
from importlib import resources

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fitloom import plans
from fitloom.catalog import get_all_jobs, load_reference_sql
from tests.helpers import (
    NAN,
    assert_same_rows,
    assert_scalable_plan,
    run_sql,
    write_tables,
)

# This wall-clock time does not exist in the time zone of the test session.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

JOBS_WITH_SQL = sorted(
    path.name.removesuffix(".sql")
    for path in resources.files(plans).joinpath("sql").iterdir()
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, load_reference_sql(plans, name))
    assert expected.num_rows
    result = get_all_jobs()[name](spark, data_dir)
    assert_scalable_plan(result)
    assert_same_rows(result, expected)


@pytest.mark.parametrize("other", [[1.0, NAN], [1.00001, None], [1.0], None])
def test_assert_same_rows_detects_mismatches(spark, other):
    actual = spark.sql("SELECT 1 AS id, array(1d, null) AS x")
    assert_same_rows(actual, [{"id": 1, "x": [1.0, None]}])
    with pytest.raises(AssertionError):
        assert_same_rows(actual, [{"id": 1, "x": other}])


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM range(9) a, range(9) b",
        "SELECT rank() OVER (ORDER BY id) FROM range(9)",
        "SELECT /*+ BROADCAST(b) */ * FROM range(9) JOIN (SELECT id, string(id) AS pixels FROM range(9)) b USING (id)",
    ],
)
def test_assert_scalable_plan_rejects_unscalable_queries(spark, statement):
    with pytest.raises(AssertionError):
        assert_scalable_plan(spark.sql(statement))


def image(image_id, corpus, split, pixels):
    return {
        "image_id": image_id,
        "corpus": corpus,
        "split_name": split,
        "pixels": pixels,
    }


@pytest.mark.parametrize(
    ("name", "images"),
    [
        (
            "corpus_summary",
            [image(1, "digits", "train", None), image(2, "digits", "test", b"")],
        ),
        (
            "normalize_with_fitted_stats",
            [
                image(1, "digits", "train", bytes([77] * 784)),
                image(2, "digits", "test", bytes(784)),
                image(3, "objects", "test", bytes(3072)),
            ],
        ),
    ],
)
def test_job_matches_reference_sql_with_degenerate_image_statistics(
    spark, tmp_path, name, images
):
    data_dir = write_tables(tmp_path, corpus_images=images)
    assert_same_rows(
        get_all_jobs()[name](spark, data_dir),
        run_sql(data_dir, load_reference_sql(plans, name)),
    )


def test_checkpoints_with_missing_weights_are_published(spark, tiny, tmp_path):
    malformed_layers = [
        [],
        [None],
        [{"kind": "dense"}],
        [{"weight": [None, -2.0], "bias": [0.5]}],
    ]
    checkpoints = [
        {
            "checkpoint_id": index,
            "project": "p",
            "run_name": str(index),
            "saved_at": DST_GAP_TIMESTAMP,
            "layers": layers,
        }
        for index, layers in enumerate(malformed_layers)
    ]
    schema = pq.read_schema(f"{tiny}/saved_models.parquet")
    pq.write_table(
        pa.Table.from_pylist(checkpoints, schema), tmp_path / "saved_models.parquet"
    )
    expected = run_sql(str(tmp_path), load_reference_sql(plans, "publish_models"))
    assert expected.sort_by("checkpoint_id")["abs_sum"].to_pylist() == [0, 0, 0, 2.5]
    assert_same_rows(get_all_jobs()["publish_models"](spark, str(tmp_path)), expected)
