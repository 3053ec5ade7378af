"""Wine quality pipelines: semicolon-delimited file ingestion, feature scaling and classifier training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, isnotnull, size

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.numeric import safe_cast
from fitloom.functions.validation import REASON_COLUMN, first_failure_reason
from fitloom.functions.vectors import one_hot
from fitloom.learning.architectures import build_dense_network
from fitloom.learning.layers import sigmoid
from fitloom.learning.optimizers import Optimizer
from fitloom.learning.scoring import classify, score
from fitloom.learning.tracking import TrainingLog
from fitloom.learning.trainer import Schedule, Trial, train
from fitloom.operators.columns import assemble_features
from fitloom.operators.sampling import (
    BATCH,
    SPLIT,
    TRAIN_VAL_TEST_RULE,
    by_holdout,
    split_exactly,
    split_into_batches,
)
from fitloom.operators.scaling import SAMPLE, standardize
from fitloom.operators.sequences import collect_ordered_arrays
from fitloom.operators.statistics import compute_column_moments
from fitloom.session import repartition_if_small
from fitloom.sources.delimited import (
    extract_data_lines,
    read_header_names,
    parse_numeric_lines,
)
from fitloom.sources.files import read_files
from fitloom.sources.store import Workspace

FILES = "wine/*.csv"
KEY = ["file_id", "line_no"]
SEPARATOR = ";"
N_LAB_VALUES = 11
N_GRADES = 10


def parse_wine_lines(lines: DataFrame, feature_names: list[str]) -> DataFrame:
    """Parse each line into the ``feature_names`` columns, an integer ``quality`` and a rejection ``reason``."""
    feature_columns = {
        name: get("numbers", index) for index, name in enumerate(feature_names)
    }
    parsed = parse_numeric_lines(lines, SEPARATOR, N_LAB_VALUES + 1)
    labeled = parsed.withColumns(
        {**feature_columns, "quality": safe_cast(get("numbers", N_LAB_VALUES), "int")}
    )
    range_failure_reason = first_failure_reason(
        {"quality is off the scale": col("quality").between(0, N_GRADES - 1)}
    )
    return labeled.withColumn(
        REASON_COLUMN, coalesce(REASON_COLUMN, range_failure_reason)
    ).drop("numbers")


def build_wine_samples(
    files: DataFrame, workspace: Workspace, if_constant: float | None = None
) -> DataFrame:
    """Return the valid lines with standardized ``features``, ``quality`` and its ``one_hot`` encoding.

    A valid line has eleven finite feature values and a quality that truncates to an integer from 0 to 9.
    Writes invalid lines to ``rejected_lines`` and feature statistics to ``moments``, using names derived
    from the header. Zero-variance features are set to ``if_constant``.
    """
    header = (
        read_header_names(files, SEPARATOR, N_LAB_VALUES + 1) or [""] * N_LAB_VALUES
    )
    # The index prefix keeps column names unique regardless of the header.
    feature_names = [
        f"x{index}_{name}" for index, name in enumerate(header[:N_LAB_VALUES])
    ]
    parsed = parse_wine_lines(
        repartition_if_small(extract_data_lines(files), *KEY), feature_names
    )
    valid_rows = workspace.sift("rejected_lines", parsed, ["file_path", "line"])
    moments = workspace.deliver(
        "moments", compute_column_moments(valid_rows, feature_names)
    )
    scaled = assemble_features(
        standardize(valid_rows, feature_names, SAMPLE, moments, if_constant),
        feature_names,
    )
    return scaled.withColumn("one_hot", one_hot("quality", N_GRADES))


def prepare_wine_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build standardized features and one-hot targets from the wine files, with a 20% holdout split.

    Returns one row per line accepted by ``build_wine_samples``, keyed by file id and line number.
    """
    samples = build_wine_samples(
        read_files(spark, data_dir, FILES),
        Workspace(spark, out_dir, "prepare_wine_holdout"),
    )
    return _split_holdout(samples, seed).select(
        *KEY, SPLIT, "features", "quality", "one_hot"
    )


def batch_wine_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = 32,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the wine samples 70/20/10 and collate the training split into full, shuffled batches.

    Returns one row per batch, with arrays aligned by sample for use in a training step. All samples
    are written to ``sets``, partitioned by split (train, validation and test).
    """
    workspace = Workspace(spark, out_dir, "batch_wine_dataset")
    samples = build_wine_samples(read_files(spark, data_dir, FILES), workspace)
    batched = split_into_batches(
        samples, KEY, TRAIN_VAL_TEST_RULE, batch_size, seed, drop_last=True
    )
    splits = workspace.deliver("sets", batched, partition_by=[SPLIT])
    train_df = splits.where((col(SPLIT) == "train") & isnotnull(BATCH))
    return collect_ordered_arrays(
        train_df, [BATCH], [*KEY, "features", "one_hot"]
    ).select(
        BATCH,
        size("file_id").alias("n_samples"),
        col("file_id").alias("file_ids"),
        col("line_no").alias("line_nos"),
        col("features").alias("inputs"),
        col("one_hot").alias("targets"),
    )


def train_wine_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    schedule: Schedule = Schedule(),
    optimizer: Optimizer = Optimizer("Adam", 0.01),
) -> DataFrame:
    """Train a network with 20 sigmoid hidden units to predict wine quality from lab measurements.

    Uses the same samples and split as ``prepare_wine_holdout``. Returns the selected model's
    ``probabilities`` and ``predicted`` quality for each sample. Saves the run's ``epochs`` and ``models``.
    """
    workspace = Workspace(spark, out_dir, "train_wine_classifier")
    samples = build_wine_samples(
        read_files(spark, data_dir, FILES), workspace, if_constant=0.0
    )
    splits = _split_holdout(samples.drop("one_hot"), schedule.seed)
    trial = Trial(
        "wine_dense",
        build_dense_network(N_LAB_VALUES, [20], N_GRADES, activation=sigmoid),
        optimizer,
    )
    with schedule.shard(
        splits, KEY, "features", "quality", col(SPLIT) == "validation"
    ) as shards:
        (fit_result,) = train(shards, [trial], schedule, TrainingLog(workspace))
    return classify(score(splits, "features", fit_result.scorer)).select(
        *KEY, SPLIT, "quality", "probabilities", "predicted"
    )


def _split_holdout(samples: DataFrame, seed: int) -> DataFrame:
    return split_exactly(samples, KEY, by_holdout(0.2), seed)
