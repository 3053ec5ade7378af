"""Class score pipelines: vector transforms, matrix products and evaluation reports.

Each row holds one run's scores for one image, from a main head and up to two auxiliary heads.
Rows are deduplicated, and most jobs use only valid vectors: those with one finite value per class.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, count, lit, size, sqrt

from fitloom.functions import tensors, vectors
from fitloom.functions.activations import ACTIVATIONS, apply_activation
from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.numeric import percent
from fitloom.functions.scores import predicted_class, softmax
from fitloom.operators.images import MAX_PIXEL_VALUE
from fitloom.operators.joins import align_columns, join_lookup
from fitloom.operators.matrices import (
    grouped_transposed_product,
    sum_vectors,
    transposed_product,
)
from fitloom.operators.metrics import accuracy, compute_multi_head_loss
from fitloom.operators.scaling import POPULATION, SAMPLE, standardize_within
from fitloom.operators.sequences import collect_ordered_arrays
from fitloom.plans.corpora import N_CLASSES, has_valid_label, is_complete_image
from fitloom.sources.tables import RECORD_KEYS, read_records, read_table

KEY = RECORD_KEYS["head_scores"]
MAIN, AUX1, AUX2 = HEADS = ["main_scores", "aux1_scores", "aux2_scores"]
AUXILIARY_LOSS_WEIGHT = 0.3


def feature_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply element-wise arithmetic between the main scores and another head, scalars and a constant vector.

    The four results that use the first auxiliary head are null if that head is invalid.
    """
    operations = {
        "added": ("add", AUX1),
        "subtracted": ("subtract", AUX1),
        "multiplied": ("multiply", AUX1),
        "divided": ("divide", AUX1),
        "squared": ("power", 2),
        "scaled": ("multiply", 0.3),
        "shifted": ("add", range(N_CLASSES)),
    }
    result_columns = (
        vectors.elementwise(MAIN, *args).alias(name)
        for name, args in operations.items()
    )
    return _read_valid_scores(spark, data_dir, AUX1).select(*KEY, *result_columns)


def concat_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the three heads' scores, and stack them along a new first axis and a new last axis.

    Keeps only rows where all three heads have ``N_CLASSES`` elements. Element values are not validated.
    """
    has_expected_length = array(*map(size, HEADS)) == lit([N_CLASSES] * len(HEADS))
    by_head, by_class = (tensors.stack(HEADS, [N_CLASSES], axis) for axis in (0, 1))
    scores = read_records(spark, data_dir, "head_scores", HEADS).where(
        has_expected_length
    )
    return scores.select(
        *KEY,
        concat(*HEADS).alias("concatenated"),
        tensors.as_matrix(by_head, len(HEADS), N_CLASSES).alias("stacked_first"),
        tensors.as_matrix(by_class, N_CLASSES, len(HEADS)).alias("stacked_last"),
    )


def reduce_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score vector's sum, mean, sample standard deviation and dot product with the first auxiliary head."""
    return _read_valid_scores(spark, data_dir, AUX1).select(
        *KEY,
        vectors.total(MAIN).alias("score_sum"),
        vectors.mean(MAIN).alias("score_mean"),
        sqrt(vectors.variance(MAIN, SAMPLE)).alias("score_std"),
        vectors.dot(MAIN, AUX1).alias("dot_aux1"),
    )


def activate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each of the eight activation functions to the main scores."""
    activated = _read_valid_scores(spark, data_dir).select(
        *KEY, *(apply_activation(MAIN, name).alias(name) for name in ACTIVATIONS)
    )
    return activated.withColumnRenamed("tanh", "tanh_values")


def batch_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each class score within its run and batch (batch normalization without affine parameters)."""
    scores = _read_valid_scores(spark, data_dir, "batch_no").withColumnRenamed(
        MAIN, "normalized"
    )
    batch_keys = ["run_id", "batch_no"]
    return standardize_within(
        scores,
        "normalized",
        N_CLASSES,
        batch_keys,
        POPULATION,
        vectors.NORMALIZATION_EPSILON,
    )


def layer_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each score vector across its elements (layer normalization without affine parameters)."""
    return _read_valid_scores(spark, data_dir).select(
        *KEY, vectors.layer_normalize(MAIN).alias("normalized")
    )


def dropout_features(
    spark: SparkSession, data_dir: str, *, rate: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply dropout by randomly zeroing scores and rescaling the rest. ``kept`` holds the dropout mask."""
    with_mask = _read_valid_scores(spark, data_dir).withColumn(
        "kept", vectors.dropout_mask(MAIN, KEY, rate, seed)
    )
    return with_mask.select(
        *KEY, "kept", vectors.apply_dropout(MAIN, "kept", rate).alias("masked")
    )


def predict_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw scores to softmax probabilities and a predicted class."""
    scores = _read_valid_scores(spark, data_dir)
    return scores.select(
        *KEY,
        softmax(MAIN).alias("probabilities"),
        predicted_class(MAIN).alias("predicted"),
    )


def matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply class-by-image scores, summed over runs, by image-by-pixel digits to get a weighted image per class."""
    per_image = (
        _read_valid_scores(spark, data_dir)
        .groupBy("image_id")
        .agg(sum_vectors(MAIN, N_CLASSES).alias("scores"))
    )
    digits = read_table(spark, data_dir, "corpus_images").where(
        (col("corpus") == "digits") & is_complete_image()
    )
    # Force a sort-merge join: pixels compress so well that the planner could underestimate and broadcast them.
    joined = digits.join(per_image.hint("merge"), "image_id")
    return transposed_product(joined, "scores", "pixels").withColumn(
        "product", col("product") / MAX_PIXEL_VALUE
    )


def batched_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the transposed main score matrix by the first auxiliary score matrix for each scoring batch."""
    both_valid = vectors.is_valid_vector(MAIN, N_CLASSES) & vectors.is_valid_vector(
        AUX1, N_CLASSES
    )
    scores = read_records(
        spark, data_dir, "head_scores", ["batch_no", MAIN, AUX1]
    ).where(both_valid)
    products = grouped_transposed_product(
        scores, ["run_id", "batch_no"], MAIN, AUX1, (N_CLASSES, N_CLASSES)
    )
    return products.withColumnRenamed("n_rows", "n_images")


def align_scores_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each image's label to its scores from all runs, flagging unmatched images and scores.

    Returns one row per image, with one array entry per run that scored it after deduplication.
    """
    scores = read_records(spark, data_dir, "head_scores", [MAIN])
    per_image = collect_ordered_arrays(
        scores, ["image_id"], ["run_id", MAIN], order_by="run_id"
    )
    labels = read_table(spark, data_dir, "corpus_images").select("image_id", "class_no")
    return align_columns(
        labels, per_image, ["image_id"], ("image_only", "scores_only")
    ).select(
        "image_id",
        "match_status",
        "class_no",
        coalesce("run_id", array()).alias("run_ids"),
        coalesce(MAIN, array()).alias("scores"),
    )


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, as a percentage, over images with a valid label."""
    per_run = accuracy(
        _predict_with_labels(spark, data_dir), "predicted", "class_no", ["run_id"]
    )
    return per_run.withColumnRenamed("n_rows", "n_images")


def class_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class accuracy for each project across all its runs, with class names attached.

    Predictions are pre-aggregated per run so that large runs do not cause join skew.
    """
    class_keys = ["corpus", "class_no"]
    per_run = accuracy(
        _predict_with_labels(spark, data_dir),
        "predicted",
        "class_no",
        ["run_id", *class_keys],
    )
    per_project = (
        per_run.join(
            read_table(spark, data_dir, "training_runs").select("run_id", "project"),
            "run_id",
        )
        .groupBy("project", *class_keys)
        .agg(
            F.sum("n_rows").alias("n_scored"),
            count("*").alias("n_runs"),
            percent(F.sum("n_correct"), F.sum("n_rows")).alias("accuracy"),
        )
    )
    with_class_names = per_project.join(
        read_table(spark, data_dir, "class_names"), class_keys, "left"
    )
    return with_class_names.select(
        "project", *class_keys, "class_name", "n_scored", "n_runs", "accuracy"
    )


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean cross-entropy for the main head, alone and combined with the weighted auxiliary losses.

    The combined loss includes only images for which all three heads are valid.
    """
    labeled = _with_labels(
        spark, data_dir, _read_valid_scores(spark, data_dir, AUX1, AUX2)
    )
    weights = dict.fromkeys([AUX1, AUX2], AUXILIARY_LOSS_WEIGHT)
    return compute_multi_head_loss(
        labeled, MAIN, weights, "class_no", ["run_id"]
    ).withColumnRenamed("n_rows", "n_images")


def _read_valid_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read records with valid main scores, cast to doubles. Invalid auxiliary heads in ``columns`` become null."""
    scores = read_records(spark, data_dir, "head_scores", [*columns, MAIN]).where(
        vectors.is_valid_vector(MAIN, N_CLASSES)
    )
    auxiliary_columns = {
        head: vectors.sound(head, N_CLASSES) for head in columns if head in HEADS
    }
    return scores.withColumns(
        {MAIN: col(MAIN).cast("array<double>"), **auxiliary_columns}
    )


def _with_labels(spark: SparkSession, data_dir: str, scores: DataFrame) -> DataFrame:
    """Add ``corpus`` and ``class_no`` with a skew-aware join, keeping only scores for images with a valid label."""
    labels = (
        read_table(spark, data_dir, "corpus_images")
        .where(has_valid_label())
        .select("image_id", "corpus", "class_no")
    )
    key_counts = read_table(spark, data_dir, "head_scores").groupBy("image_id").count()
    return join_lookup(scores, labels, ["image_id"], key_counts).dropna(
        subset="class_no"
    )


def _predict_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted classes with their labels, predicting in the scan stage to avoid shuffling score vectors."""
    scores = read_table(spark, data_dir, "head_scores").where(
        vectors.is_valid_vector(MAIN, N_CLASSES)
    )
    predictions = scores.select(
        *KEY, predicted_class(MAIN).alias("predicted")
    ).dropDuplicates(KEY)
    return _with_labels(spark, data_dir, predictions)
