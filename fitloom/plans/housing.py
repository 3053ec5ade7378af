"""Profiling, feature scaling and median house value regression for census blocks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.numeric import all_finite, is_finite
from fitloom.functions.validation import REASON_COLUMN, first_failure_reason
from fitloom.learning.architectures import build_dense_network
from fitloom.learning.descent import run_gradient_descent
from fitloom.learning.least_squares import fit_linear
from fitloom.learning.network import squared_error
from fitloom.learning.optimizers import OPTIMIZERS, Optimizer
from fitloom.learning.scoring import OUTPUTS_COLUMN, Scorer, score, score_with_models
from fitloom.learning.shards import ShardedSamples
from fitloom.learning.tracking import TrainingLog
from fitloom.learning.trainer import Schedule, Trial, train
from fitloom.operators import metrics, statistics
from fitloom.operators.columns import assemble_features, cast_columns, union_tables
from fitloom.operators.sampling import (
    BATCH,
    TRAIN_VAL_RULE,
    SPLIT,
    TRAIN_VAL_TEST_RULE,
    fit_split,
    keep_train_batches,
    split_into_batches,
)
from fitloom.operators.scaling import POPULATION, standardize
from fitloom.session import constant_table, materialize
from fitloom.sources.registry import (
    Checkpoint,
    ModelRegistry,
    load_latest_checkpoint,
    load_in_groups,
    load_latest,
    read_checkpoints,
)
from fitloom.sources.store import Workspace
from fitloom.sources.tables import read_table

KEY = ["block_id"]
FEATURES = [
    "med_inc",
    "house_age",
    "ave_rooms",
    "ave_bedrms",
    "population",
    "ave_occup",
    "latitude",
    "longitude",
]
TARGET = "med_house_val"

PROJECT = "housing_dense"
NETWORK = build_dense_network(len(FEATURES), [20, 20], 1, loss=squared_error)
SCHEDULE = Schedule(batch_size=128, epochs=40, validation_interval=1, patience=None)
OPTIMIZER = Optimizer("Adam", 0.01)


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range, mean, and sample and population variance of each housing column.

    Null and non-finite values are excluded per column, so the counts show each column's
    completeness.
    """
    return statistics.compute_column_moments(
        read_table(spark, data_dir, "housing_blocks"), [*FEATURES, TARGET]
    )


def cast_housing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast five columns to narrower numeric types to save space.

    Integer casts truncate toward zero. Out-of-range values become null rather than wrapping
    around or failing the job.
    """
    types = {
        "med_inc": "float",
        "house_age": "tinyint",
        "population": "smallint",
        "longitude": "int",
        TARGET: "bigint",
    }
    return cast_columns(read_table(spark, data_dir, "housing_blocks"), types).select(
        *KEY, *types
    )


def prepare_housing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = 32,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Standardize the features, split the blocks 70/20/10 and assign training blocks to full, shuffled batches.

    Blocks with a null or non-finite value are quarantined in ``incomplete_blocks``. The rest are written to
    ``sets``, partitioned by split. Constant features are null, as is the ``batch_no`` of any block outside a
    full training batch. The feature ``moments`` are also saved so that new blocks can be scaled the same way.
    """
    workspace = Workspace(spark, out_dir, "prepare_housing")
    reason = first_failure_reason(
        {
            f"{name} is missing or not finite": is_finite(name)
            for name in [*FEATURES, TARGET]
        }
    )
    blocks = read_table(spark, data_dir, "housing_blocks").withColumn(
        REASON_COLUMN, reason
    )
    complete_blocks = workspace.set_aside("incomplete_blocks", blocks)
    moments = workspace.deliver(
        "moments", statistics.compute_column_moments(complete_blocks, FEATURES)
    )
    samples = assemble_features(
        standardize(complete_blocks, FEATURES, POPULATION, moments), FEATURES
    )
    batched = split_into_batches(
        samples, KEY, TRAIN_VAL_TEST_RULE, batch_size, seed, drop_last=True
    )
    splits = keep_train_batches(batched).select(*KEY, "features", TARGET, SPLIT, BATCH)
    return workspace.deliver("sets", splits, partition_by=[SPLIT])


def fit_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of house value on the unscaled features, as a baseline for the networks.

    Returns one row for the intercept and one per feature. Every row includes the number of complete blocks
    and the mean squared error.
    """
    fit = fit_linear(_read_complete_blocks(spark, data_dir), FEATURES, TARGET)
    terms = zip(["intercept", *FEATURES], fit.coefficients or [])
    rows = [
        (term, coefficient, fit.n_rows, fit.sse / fit.n_rows)
        for term, coefficient in terms
    ]
    return constant_table(
        spark, rows, "term string, coefficient double, n_rows bigint, mse double"
    )


def train_housing_regressor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    schedule: Schedule = SCHEDULE,
    optimizer: Optimizer = OPTIMIZER,
) -> DataFrame:
    """Train the 8-20-20-1 network that predicts house values from standardized features.

    Holds out 20% of the complete blocks for validation, and returns the final model's ``prediction`` for both splits.
    Writes per-epoch losses to ``epochs``, and publishes the model and its scaling statistics to the ``models`` registry.
    """
    log = TrainingLog(Workspace(spark, out_dir, "train_housing_regressor"))
    complete_blocks = _read_complete_blocks(spark, data_dir)
    split = _train_and_publish(complete_blocks, schedule, optimizer, log)
    return predict_house_values(complete_blocks, log.models).select(
        *KEY, split.alias(SPLIT), TARGET, "prediction"
    )


def predict_house_values(blocks: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Score each raw block independently, using only the published model and its scaling statistics.

    Scaled ``features`` and a ``prediction`` replace the feature columns. Both are null if any feature is
    null or non-finite.
    """
    checkpoint = load_latest_checkpoint(registry.read(), PROJECT)
    scaled = _build_network_inputs(
        blocks.withColumn("_complete", all_finite(FEATURES)),
        registry.moments_of(checkpoint),
    )
    scored = score(
        scaled.withColumn("_inputs", col("features")),
        "_inputs",
        Scorer(NETWORK, checkpoint.model),
    )
    result_columns = {"features": col("features"), "prediction": get(OUTPUTS_COLUMN, 0)}
    predictions = scored.withColumns(
        {name: when(col("_complete"), value) for name, value in result_columns.items()}
    )
    return predictions.drop("_complete", OUTPUTS_COLUMN)


def train_and_value_new_blocks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    schedule: Schedule = SCHEDULE,
    optimizer: Optimizer = OPTIMIZER,
) -> DataFrame:
    """Train and publish a model as in ``train_housing_regressor``, then score all raw blocks with the registered model.

    Blocks excluded from training, such as those with a missing target, have ``split_name`` set to "new".
    """
    log = TrainingLog(Workspace(spark, out_dir, "train_and_value_new_blocks"))
    complete_blocks = _read_complete_blocks(spark, data_dir)
    split = _train_and_publish(complete_blocks, schedule, optimizer, log)
    blocks = read_table(spark, data_dir, "housing_blocks").where(
        lit(not complete_blocks.isEmpty())
    )
    blocks_with_split = blocks.withColumn(
        SPLIT, when(all_finite([*FEATURES, TARGET]), split).otherwise("new")
    )
    return predict_house_values(blocks_with_split, log.models).select(
        *KEY, SPLIT, TARGET, "features", "prediction"
    )


def regression_error(
    spark: SparkSession, data_dir: str, *, registry: str | None = None
) -> DataFrame:
    """Compute the SSE and MSE of every saved housing model over the complete blocks."""
    blocks = _build_network_inputs(_read_complete_blocks(spark, data_dir)).drop(*KEY)
    reports = [
        constant_table(
            spark, [], "checkpoint_id bigint, n_rows bigint, sse double, mse double"
        )
    ]
    for models in load_in_groups(read_checkpoints(spark, data_dir, registry), PROJECT):
        scored = score_with_models(
            blocks, "features", [Scorer(NETWORK, model) for model in models.values()]
        )
        checkpoint_id = (
            lit(list(models))[col("scorer_no")].cast("bigint").alias("checkpoint_id")
        )
        predictions = scored.select(
            checkpoint_id, TARGET, get(OUTPUTS_COLUMN, 0).alias("prediction")
        )
        # Materialize each group's metrics before loading the next, so only one group's broadcast is held at a time.
        reports.append(
            materialize(
                metrics.compute_squared_error(
                    predictions, "prediction", TARGET, ["checkpoint_id"]
                )
            )
        )
    return union_tables(*reports)


def optimizer_trajectories(
    spark: SparkSession,
    data_dir: str,
    *,
    steps: int = 20,
    learning_rate: float = 0.001,
    weight_decay: float = 0.002,
) -> DataFrame:
    """Compare the four optimizers by their MSE after each step, starting from the latest saved model.

    Every step uses the full-batch gradient over all complete blocks, so the loss curves differ only by optimizer.
    """
    initial_model = NETWORK.check(
        load_latest(read_table(spark, data_dir, "saved_models"), PROJECT)
    )
    optimizers = [Optimizer(name, learning_rate, weight_decay) for name in OPTIMIZERS]
    with ShardedSamples(
        _build_network_inputs(_read_complete_blocks(spark, data_dir)),
        KEY,
        "features",
        TARGET,
    ) as samples:
        trajectory = run_gradient_descent(
            samples, NETWORK, initial_model, optimizers, steps
        )
        rows = [(step.optimizer.name, step.step_no, step.loss) for step in trajectory]
    return constant_table(spark, rows, "optimizer string, step_no int, mse double")


def _train_and_publish(
    complete_blocks: DataFrame,
    schedule: Schedule,
    optimizer: Optimizer,
    log: TrainingLog,
) -> Column:
    """Train on complete blocks, publish the model with its feature moments, and return the split expression."""
    moments = materialize(statistics.compute_column_moments(complete_blocks, FEATURES))
    split = fit_split(complete_blocks, KEY, TRAIN_VAL_RULE, schedule.seed)
    with schedule.shard(
        _build_network_inputs(complete_blocks, moments),
        KEY,
        "features",
        TARGET,
        split == "validation",
    ) as samples:
        (fit,) = train(samples, [Trial(PROJECT, NETWORK, optimizer)], schedule, log)
    log.models.promote(
        Checkpoint(PROJECT, fit.run_name, fit.best_epoch, fit.model), moments
    )
    return split


def _read_complete_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_blocks").where(
        all_finite([*FEATURES, TARGET])
    )


def _build_network_inputs(
    blocks: DataFrame, moments: DataFrame | None = None
) -> DataFrame:
    return assemble_features(
        standardize(blocks, FEATURES, POPULATION, moments, if_constant=0.0), FEATURES
    )
