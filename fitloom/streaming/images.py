"""Streaming image classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, isnotnull

from fitloom.functions.validation import REASON_COLUMN, first_failure_reason
from fitloom.learning.scoring import classify, make_keyed_scoring_transform
from fitloom.plans.corpora import CORPORA, KEY, is_complete_image
from fitloom.plans.evaluation import load_classifier
from fitloom.session import repartition_if_small
from fitloom.sources.registry import read_checkpoints
from fitloom.sources.store import Workspace
from fitloom.sources.tables import read_table
from fitloom.streaming.inputs import stream_table
from fitloom.streaming.runner import TriggerConfig, run_stream


def stream_score_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
    registry: str | None = None
) -> DataFrame:
    """Append each new image's predicted class, class name and confidence to ``predictions``.

    Uses the latest fully connected model for each corpus as of job start. Images that cannot
    be scored are quarantined in ``unusable_images``.
    """
    checkpoints = read_checkpoints(spark, data_dir, registry)
    classifiers = {
        corpus: load_classifier(checkpoints, corpus, "dense") for corpus in CORPORA
    }
    scoring_transform = make_keyed_scoring_transform(
        spark, "corpus", "pixels", classifiers
    )
    class_names_df = read_table(spark, data_dir, "class_names").toDF(
        "corpus", "predicted", "predicted_name"
    )
    reason = first_failure_reason(
        {
            "unknown corpus": col("corpus").isin(*CORPORA),
            "pixels are damaged": is_complete_image(),
        }
    )
    workspace = Workspace(spark, out_dir, "stream_score_images")
    predictions_table = workspace.table("predictions")
    rejected_table = workspace.table("unusable_images")

    def predict(images_df: DataFrame) -> DataFrame:
        scored_df = repartition_if_small(
            images_df.where(is_complete_image()).select(*KEY, "corpus", "pixels"), *KEY
        ).transform(scoring_transform)
        predictions_df = classify(scored_df).join(
            class_names_df, ["corpus", "predicted"], "left"
        )
        confidence = array_max("probabilities").alias("confidence")
        return predictions_df.select(
            *KEY, "corpus", "predicted", "predicted_name", confidence
        )

    def process_batch(images_df: DataFrame, batch_no: int) -> None:
        rejected_table.append(
            images_df.withColumn(REASON_COLUMN, reason).where(isnotnull(REASON_COLUMN)),
            batch_no,
        )
        predictions_table.append(predict(images_df), batch_no)

    stream_df = stream_table(spark, data_dir, "corpus_images", pace.files_per_batch)
    run_stream(stream_df, workspace, process_batch, pace)
    return (
        predictions_table.read()
        if predictions_table.exists()
        else predict(spark.createDataFrame([], stream_df.schema))
    )
