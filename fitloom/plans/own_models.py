"""Evaluation of external image models, such as an ONNX session or any other Python callable."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.scores import predicted_class
from fitloom.functions.vectors import one_hot
from fitloom.learning.scoring import OUTPUTS_COLUMN, OwnModel, score_with_external_model
from fitloom.operators.columns import union_tables
from fitloom.operators.matrices import transposed_product
from fitloom.plans.corpora import CORPORA, KEY, N_CLASSES, filter_valid_images
from fitloom.plans.evaluation import deliver_with_accuracy
from fitloom.session import repartition_by_row_count
from fitloom.sources.store import Workspace
from fitloom.sources.tables import read_table


def evaluate_custom_models(
    images: DataFrame, models: Mapping[str, OwnModel], output: str, workspace: Workspace
) -> DataFrame:
    """Score each corpus's test images with its model, using the named ``output`` as the per-class scores.

    Each model receives normalized, channel-first features in its own input shape. Writes the ``predictions`` and
    per-corpus ``accuracy`` (in percent) tables, and returns the predictions.
    """
    scored = []
    for corpus, model in models.items():
        test_set = filter_valid_images(images, [corpus], ["test"]).select(
            *KEY, "corpus", "class_no", "pixels"
        )
        repartitioned = repartition_by_row_count(test_set, *KEY)
        scored.append(
            score_with_external_model(
                repartitioned,
                "pixels",
                model,
                output,
                N_CLASSES,
                CORPORA[corpus].scaling.apply,
            )
        )
    predictions = union_tables(*scored).withColumn(
        "predicted", predicted_class(OUTPUTS_COLUMN)
    )
    return deliver_with_accuracy(
        predictions.withColumnRenamed(OUTPUTS_COLUMN, "scores"), workspace
    )


def score_image_with_custom_model(
    model: OwnModel, output: str, corpus: str, pixels: bytes
) -> list[float]:
    """Return the same scores as ``evaluate_custom_models`` for a single image, without running a Spark job."""
    features = CORPORA[corpus].scaling.apply(np.frombuffer(pixels, np.uint8)[None])
    return model.predictor(output, N_CLASSES)(features)[0].tolist()


def score_with_own_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    output: str = "scores"
) -> DataFrame:
    """Classify the test sets with a nearest-centroid baseline, run through the external model interface."""
    images = read_table(spark, data_dir, "corpus_images")
    models = {corpus: fit_template_model(images, corpus) for corpus in CORPORA}
    return evaluate_custom_models(
        images, models, output, Workspace(spark, out_dir, "score_with_own_model")
    )


def fit_template_model(images: DataFrame, corpus: str) -> OwnModel:
    """Fit a nearest-centroid classifier on the training features. Classes without images get a zero centroid.

    The model outputs an image's mean squared ``distances`` to the centroids, and the negated distances as ``scores``.
    """
    train_set = filter_valid_images(images, [corpus], ["train"])
    scaling = CORPORA[corpus].scaling
    encoded = train_set.withColumn("one_hot", one_hot("class_no", N_CLASSES))
    class_indices, pixel_indices, pixel_sums = (
        transposed_product(encoded, "one_hot", "pixels").toArrow().columns
    )
    centroids = np.zeros((N_CLASSES, scaling.n_bytes))
    centroids[class_indices.to_numpy(), pixel_indices.to_numpy()] = (
        pixel_sums.to_numpy()
    )
    for class_no, n_images in train_set.groupBy("class_no").count().collect():
        centroids[class_no] = scaling.apply(centroids[None, class_no] / n_images)

    def predict(features: np.ndarray) -> dict[str, np.ndarray]:
        distances = np.stack(
            [((features - centroid) ** 2).mean(axis=1) for centroid in centroids],
            axis=1,
        )
        return {"distances": distances, "scores": -distances}

    return OwnModel(lambda: predict, (scaling.n_bytes,))
