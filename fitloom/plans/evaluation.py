"""Evaluation and inference jobs for saved image models.

Each ``evaluate_`` job returns the complete, labeled test images with their ``predicted`` class and
``probabilities``, and writes and logs the accuracy. Every job loads its models from the input tables, or
from the ``registry`` directory written by a training job.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.learning import architectures
from fitloom.learning.network import Network
from fitloom.learning.scoring import (
    OUTPUTS_COLUMN,
    Scorer,
    classify,
    score,
    make_keyed_scoring_transform,
)
from fitloom.operators.metrics import accuracy
from fitloom.plans.corpora import (
    CORPORA,
    KEY,
    N_CLASSES,
    is_complete_image,
    filter_valid_images,
)
from fitloom.session import constant_table, repartition_by_row_count
from fitloom.sources.registry import load_latest, read_checkpoints
from fitloom.sources.store import Workspace
from fitloom.sources.tables import read_table

_logger = logging.getLogger(__name__)

DENSE_UNITS = [256, 256]

# Checkpoints for each corpus and model family are stored under the project name "<corpus>_<family>".
MODEL_FAMILIES = {
    "dense": lambda images, n_classes: architectures.build_dense_network(
        images, DENSE_UNITS, n_classes
    ),
    "cnn": architectures.small_cnn,
    "alexnet": architectures.alexnet,
    "vgg": architectures.vgg,
    "nin": architectures.nin,
    "resnet": architectures.resnet,
    "googlenet": lambda images, _: architectures.googlenet(images),
}


def build_corpus_network(corpus: str, family: str, **options) -> Network:
    """Build the network for the given corpus and model family."""
    if corpus not in CORPORA or family not in MODEL_FAMILIES:
        raise ValueError(
            f"no {family!r} network for corpus {corpus!r}; known: {[*MODEL_FAMILIES]} for {[*CORPORA]}"
        )
    return MODEL_FAMILIES[family](CORPORA[corpus].scaling, N_CLASSES, **options)


def load_classifier(checkpoints: DataFrame, corpus: str, family: str) -> Scorer:
    """Load the latest model for a corpus and model family, and validate it against the network architecture."""
    network = build_corpus_network(corpus, family)
    return Scorer(
        network, network.check(load_latest(checkpoints, f"{corpus}_{family}"))
    )


def classify_pixels(classifier: Scorer, pixels: bytes) -> int:
    """Predict the class of a single image locally, without running a Spark job."""
    return int(
        classifier.predict(
            np.frombuffer(pixels, np.uint8).reshape(1, classifier.network.n_inputs)
        ).argmax()
    )


def evaluate(
    images: DataFrame,
    checkpoints: DataFrame,
    family: str,
    corpora: Sequence[str],
    workspace: Workspace,
) -> DataFrame:
    """Classify each corpus's test images with the family's latest model.

    Writes the ``predictions`` and per-corpus ``accuracy`` (in percent) tables, and returns the predictions.
    """
    classifiers = {
        corpus: load_classifier(checkpoints, corpus, family) for corpus in corpora
    }
    test_sets = filter_valid_images(images, corpora, ["test"]).select(
        *KEY, "corpus", "class_no", "pixels"
    )
    scored = repartition_by_row_count(test_sets, *KEY).transform(
        make_keyed_scoring_transform(workspace.spark, "corpus", "pixels", classifiers)
    )
    return deliver_with_accuracy(classify(scored), workspace)


def deliver_with_accuracy(classified: DataFrame, workspace: Workspace) -> DataFrame:
    """Write and return classified test images as ``predictions``, and write and log their ``accuracy``."""
    predictions = workspace.deliver("predictions", classified)
    report = accuracy(predictions, "predicted", "class_no", ["corpus"]).toArrow()
    workspace.table("accuracy").replace(report)
    for row in report.to_pylist():
        _logger.info(
            "%(corpus)s: %(accuracy).3f%% of %(n_rows)d test images are classified correctly",
            row,
        )
    return predictions


def evaluate_dense_classifiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Classify both test sets with the latest fully connected models."""
    return _evaluate_saved(spark, data_dir, out_dir, registry, "dense", list(CORPORA))


def evaluate_cnn_classifiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Classify both test sets with the latest small CNN models."""
    return _evaluate_saved(spark, data_dir, out_dir, registry, "cnn", list(CORPORA))


def evaluate_alexnet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Classify the object test set with the latest AlexNet model."""
    return _evaluate_saved(
        spark, data_dir, out_dir, registry, "alexnet", ["objects"]
    ).drop("corpus")


def evaluate_vgg(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Classify the object test set with the latest VGG-11 model."""
    return _evaluate_saved(spark, data_dir, out_dir, registry, "vgg", ["objects"]).drop(
        "corpus"
    )


def evaluate_nin(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Classify the object test set with the latest Network in Network (NiN) model."""
    return _evaluate_saved(spark, data_dir, out_dir, registry, "nin", ["objects"]).drop(
        "corpus"
    )


def evaluate_resnet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Classify the object test set with the latest ResNet-18 model."""
    return _evaluate_saved(
        spark, data_dir, out_dir, registry, "resnet", ["objects"]
    ).drop("corpus")


def evaluate_googlenet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Classify the object test set with the main branch of the latest GoogLeNet model in ``inception_models``.

    The branch outputs the channels of its last module, and the first ten represent the classes. The argmax is
    taken over all channels, so a prediction of 10 or more is possible and counts as incorrect.
    """
    return _evaluate_saved(
        spark, data_dir, out_dir, registry, "googlenet", ["objects"]
    ).drop("corpus")


def classify_image(
    spark: SparkSession,
    data_dir: str,
    *,
    image_id: int,
    family: str = "cnn",
    registry: str | None = None,
) -> DataFrame:
    """Classify a single image by ID, with the same saved model used to evaluate its corpus."""
    image_filter = (col("image_id") == image_id) & is_complete_image()
    image = read_table(spark, data_dir, "corpus_images").where(image_filter).first()
    if image is None:
        raise LookupError(f"there is no whole image with id {image_id}")
    classifier = load_classifier(
        read_checkpoints(spark, data_dir, registry, _get_checkpoint_table(family)),
        image.corpus,
        family,
    )
    row = image_id, image.class_no, classify_pixels(classifier, image.pixels)
    return constant_table(spark, [row], "image_id bigint, class_no int, predicted int")


def project_features(
    spark: SparkSession, data_dir: str, *, registry: str | None = None
) -> DataFrame:
    """Embed each complete digit image using the first layer of the latest fully connected model."""
    first_layer = load_latest(
        read_checkpoints(spark, data_dir, registry), "digits_dense"
    ).first_layers(1)
    projection = Scorer(
        architectures.build_dense_network(
            CORPORA["digits"].scaling, [], DENSE_UNITS[0]
        ),
        first_layer,
    )
    images = read_table(spark, data_dir, "corpus_images").where(
        (col("corpus") == "digits") & is_complete_image()
    )
    projected = score(
        repartition_by_row_count(images.select(*KEY, "pixels"), *KEY),
        "pixels",
        projection,
    )
    return projected.withColumnRenamed(OUTPUTS_COLUMN, "projected")


def _get_checkpoint_table(family: str) -> str:
    return "inception_models" if family == "googlenet" else "saved_models"


def _evaluate_saved(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    registry: str | None,
    family: str,
    corpora: Sequence[str],
) -> DataFrame:
    checkpoints = read_checkpoints(
        spark, data_dir, registry, _get_checkpoint_table(family)
    )
    workspace = Workspace(spark, out_dir, f"evaluate_{family}")
    return evaluate(
        read_table(spark, data_dir, "corpus_images"),
        checkpoints,
        family,
        corpora,
        workspace,
    )
