"""Tests that expensive scoring is distributed evenly across tasks, regardless of input partition skew."""

from pyspark.sql.functions import spark_partition_id
from fitloom.plans import evaluation
from fitloom.session import repartition_by_row_count
from fitloom.sources.store import Workspace
from fitloom.sources.tables import read_table


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def make_skewed_images(spark, split_name):
    """Generate blank images with one partition per core and the entire `objects` corpus in the first partition."""
    n_cores = spark.sparkContext.defaultParallelism
    return spark.range(0, 200 * n_cores, 1, n_cores).selectExpr(
        "id AS image_id",
        "if(id < 200, 'objects', 'digits') AS corpus",
        f"'{split_name}' AS split_name",
        "int(id % 10) AS class_no",
        "binary(space(if(id < 200, 3072, 784))) AS pixels",
    )


def test_partition_count_scales_with_row_count(spark):
    n_rows = 1000 * spark.sparkContext.defaultParallelism
    counts = count_rows_per_partition(
        repartition_by_row_count(spark.range(n_rows), "id", rows_per_task=250)
    )
    assert sum(counts) == n_rows and max(counts) < 350


def test_skewed_test_set_is_repartitioned_for_scoring(
    spark, tiny, out_dir, monkeypatch
):
    monkeypatch.setattr(
        evaluation, "deliver_with_accuracy", lambda predictions, _: predictions
    )
    images = make_skewed_images(spark, "test")
    checkpoints = read_table(spark, tiny, "saved_models")
    counts = count_rows_per_partition(
        evaluation.evaluate(
            images, checkpoints, "cnn", ["objects"], Workspace(spark, out_dir)
        )
    )
    assert (
        sum(counts) == 200 and len(counts) > spark.sparkContext.defaultParallelism / 2
    )
