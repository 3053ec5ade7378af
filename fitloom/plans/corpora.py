"""Jobs that store, profile, normalize and batch the labeled digit and object image corpora."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit, when

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.numeric import integer_divide
from fitloom.functions.validation import REASON_COLUMN, first_failure_reason
from fitloom.operators.images import (
    PixelScaling,
    compute_pixel_ranges,
    channel_stats,
    compute_channel_sums,
    extract_regions,
    normalize_images,
)
from fitloom.operators.joins import hint_build_side
from fitloom.operators.ranking import POSITION
from fitloom.operators.sampling import (
    BATCH,
    Count,
    SizeRule,
    fit_split,
    shuffle_per_epoch,
    split_into_batches,
)
from fitloom.operators.selection import get_first_per_group
from fitloom.session import materialize_with_count, repartition_if_small
from fitloom.sources.store import StoredTable, Workspace
from fitloom.sources.tables import read_table

KEY = ["image_id"]
SET = "set_name"
N_CLASSES = 10
BATCH_SIZE = 2048


class Corpus(NamedTuple):
    """Normalization and holdout settings. One in every ``validation_one_in`` training images is held out."""

    scaling: PixelScaling
    validation_one_in: int


# Image shapes, with the conventional per-channel means and standard deviations that the saved models expect.
CORPORA = {
    "digits": Corpus(PixelScaling((28, 28, 1), (0.1307,), (0.3081,)), 12),
    "objects": Corpus(
        PixelScaling((32, 32, 3), (0.4915, 0.4823, 0.4468), (0.2470, 0.2435, 0.2616)),
        10,
    ),
}


def is_complete_image() -> Column:
    """Check that an image belongs to a known corpus and has the expected byte length."""
    return length("pixels") == _corpus_constant(lambda corpus: corpus.scaling.n_bytes)


def has_valid_label() -> Column:
    """Check that an image's label is a valid class index."""
    return col("class_no").between(0, N_CLASSES - 1)


def filter_valid_images(
    images: DataFrame, corpora: Sequence[str], splits: Sequence[str]
) -> DataFrame:
    """Return the complete images with valid labels from the given corpora and source splits."""
    return images.where(
        col("corpus").isin(*corpora)
        & col("split_name").isin(*splits)
        & has_valid_label()
        & is_complete_image()
    )


def with_set_names(images: DataFrame, corpus: str, seed: int) -> DataFrame:
    """Assign a corpus's valid images to the same splits as ``prepare_image_corpora``, without shuffling the images."""
    size_rule = _validation_rule(CORPORA[corpus].validation_one_in)
    train_val_split = fit_split(
        filter_valid_images(images, [corpus], ["train"]), KEY, size_rule, seed
    )
    set_name = when(col("split_name") == "test", "test").otherwise(train_val_split)
    return (
        filter_valid_images(images, [corpus], ["train", "test"])
        .withColumn(SET, set_name)
        .drop("split_name")
    )


def store_corpus_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    corpus: str = "objects",
    split: str = "test",
) -> DataFrame:
    """Write all images to ``splits``, partitioned by corpus and split, and read one partition back.

    Downstream jobs can then read one split without scanning the others. Images are written unchanged,
    including corrupt ones.
    """
    table = Workspace(spark, out_dir, "store_corpus_splits").table(
        "splits", partition_by=["corpus", "split_name"]
    )
    return load_split(
        table.replace(read_table(spark, data_dir, "corpus_images")), corpus, split
    )


def load_split(table: StoredTable, corpus: str, split: str) -> DataFrame:
    """Read one stored split, using partition pruning to skip the others."""
    split_df = table.read().where(
        (col("corpus") == corpus) & (col("split_name") == split)
    )
    return split_df.drop("corpus", "split_name")


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each corpus split: image count, valid label count, and ranges of byte lengths and pixel values.

    Corrupt images are included so that they show up in the byte length range.
    """
    images = read_table(spark, data_dir, "corpus_images")
    with_lengths_df = images.select(
        "corpus", "split_name", "class_no", length("pixels").alias("width"), "pixels"
    )
    return (
        compute_pixel_ranges(with_lengths_df)
        .groupBy("corpus", "split_name")
        .agg(
            count("*").alias("n_images"),
            count_if(has_valid_label()).alias("n_labeled"),
            F.min("width").alias("min_width"),
            F.max("width").alias("max_width"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def first_image_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first training image of each class, with its class name, as a preview of the corpora."""
    images = read_table(spark, data_dir, "corpus_images").where(
        col("split_name") == "train"
    )
    class_key = ["corpus", "class_no"]
    first_images = get_first_per_group(
        images.select(*class_key, *KEY, "pixels").dropna(), class_key, "image_id"
    )
    joined_df = first_images.join(
        read_table(spark, data_dir, "class_names"), class_key, "left"
    )
    return joined_df.select(*class_key, "class_name", *KEY, "pixels")


def corpus_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalization statistics: each channel's mean and standard deviation on a 0-1 scale.

    The statistics are pooled over all pixels of a corpus's complete training images.
    """
    images = read_table(spark, data_dir, "corpus_images").where(
        (col("split_name") == "train") & is_complete_image()
    )
    n_channels = _corpus_constant(lambda corpus: corpus.scaling.shape[2]).alias(
        "channels"
    )
    return channel_stats(
        compute_channel_sums(images.select("corpus", n_channels, "pixels")), ["corpus"]
    )


def normalize_with_fitted_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize the test images using statistics fitted on the training images only.

    The statistics are written to ``channel_stats`` and read back before use. The ``features`` are
    channel-first, and null for a corpus with no training images or with a constant channel.
    """
    workspace = Workspace(spark, out_dir, "normalize_with_fitted_stats")
    stats = sorted(
        workspace.deliver(
            "channel_stats", corpus_channel_stats(spark, data_dir)
        ).collect()
    )
    scalings = {}
    for name, corpus in CORPORA.items():
        mean_std_pairs = [
            (row.pixel_mean, row.pixel_std) for row in stats if row.corpus == name
        ]
        if mean_std_pairs and all(stddev for _, stddev in mean_std_pairs):
            scalings[name] = PixelScaling(corpus.scaling.shape, *zip(*mean_std_pairs))
    images = read_table(spark, data_dir, "corpus_images").where(
        (col("split_name") == "test") & is_complete_image()
    )
    return normalize_images(
        repartition_if_small(images.select(*KEY, "corpus", "pixels"), *KEY),
        "corpus",
        scalings,
    )


def prepare_image_corpora(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out validation splits from the training images, assign shuffled batches and normalize.

    Each test split is a single batch. Writes rejects to ``unusable_images`` and the rest to ``sets``, partitioned
    by corpus and split. Pixels are stored as bytes, a quarter of the size of the floats from ``with_features``.
    """
    workspace = Workspace(spark, out_dir, "prepare_image_corpora")
    reason = first_failure_reason(
        {
            "label is missing or no class": has_valid_label(),
            "unknown split": col("split_name").isin("train", "test"),
            "unknown corpus, or pixels of the wrong length": is_complete_image(),
        }
    )
    images = read_table(spark, data_dir, "corpus_images")
    # Assign splits and batches from metadata alone; the pixels are scanned only once more, for the write.
    valid_df = workspace.sift(
        "unusable_images", images.withColumn(REASON_COLUMN, reason), ["pixels"]
    )
    size_rule = _validation_rule(
        _corpus_constant(lambda corpus: corpus.validation_one_in)
    )
    train_df = valid_df.where(col("split_name") == "train")
    train_val_df = split_into_batches(
        train_df, KEY, size_rule, batch_size, seed, by=["corpus"], out=SET
    ).drop(POSITION)
    test_df = valid_df.where(col("split_name") == "test").withColumns(
        {SET: lit("test"), BATCH: lit(0)}
    )
    assignments_df = hint_build_side(
        *materialize_with_count(train_val_df.unionByName(test_df).drop("split_name"))
    )
    splits_df = workspace.deliver(
        "sets",
        images.select(*KEY, "pixels").join(assignments_df, KEY),
        partition_by=["corpus", SET],
    )
    return with_features(repartition_if_small(splits_df, *KEY)).select(
        *KEY, "corpus", "class_no", "features", SET, BATCH
    )


def with_features(images: DataFrame) -> DataFrame:
    """Replace the ``pixels`` of complete images with normalized, channel-first ``features``."""
    return normalize_images(
        images, "corpus", {name: corpus.scaling for name, corpus in CORPORA.items()}
    )


def shuffle_epochs(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = 3,
    batch_size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reshuffle and batch each corpus's training images for every epoch.

    Returns one row per epoch and image: a trainer-agnostic schedule that is deterministic for a given seed.
    """
    images = (
        read_table(spark, data_dir, "corpus_images")
        .where(col("split_name") == "train")
        .select(*KEY, "corpus")
    )
    shuffled_df = shuffle_per_epoch(
        images, KEY, epochs, batch_size, seed, by=["corpus"]
    )
    return shuffled_df.select(
        "epoch_no", *KEY, "corpus", col(POSITION).alias("sample_no"), BATCH
    )


def slice_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a crop, the red channel's last column and a copy with one patch masked from every color image.

    Each output is a flat array in row, column, channel order.
    """
    images = read_table(spark, data_dir, "corpus_images").where(
        (col("corpus") == "objects") & is_complete_image()
    )
    return extract_regions(
        repartition_if_small(images.select(*KEY, "pixels"), *KEY),
        CORPORA["objects"].scaling.shape,
        select={"cropped": np.s_[4:-4, 8:32], "last_column": np.s_[:, -1, 0]},
        blank={"masked": np.s_[8:24, 4:12]},
    )


def _corpus_constant(getter: Callable[[Corpus], int]) -> Column:
    """Return the value of ``getter`` for each row's corpus, or null if the corpus is unknown."""
    return coalesce(
        *(
            when(col("corpus") == name, getter(corpus))
            for name, corpus in CORPORA.items()
        )
    )


def _validation_rule(divisor: Count) -> SizeRule:
    return lambda n: {
        "train": n - integer_divide(n, divisor),
        "validation": integer_divide(n, divisor),
    }
