"""Passenger pipelines: CSV ingestion, feature engineering, survival model training and prediction export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    rint,
    when,
)

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.numeric import finite_or_null
from fitloom.functions.scores import predicted_class, softmax
from fitloom.functions.text import collapse_categories, split_and_strip
from fitloom.functions.vectors import is_valid_vector
from fitloom.learning.architectures import build_dense_network
from fitloom.learning.network import squared_error
from fitloom.learning.optimizers import Optimizer
from fitloom.learning.scoring import OUTPUTS_COLUMN, Scorer, score
from fitloom.learning.tracking import TrainingLog
from fitloom.learning.trainer import Schedule, Trial, train
from fitloom.operators.columns import (
    assemble_features,
    add_sum_column,
    set_where,
    split_labeled,
    split_to_columns,
)
from fitloom.operators.encoding import label_encode
from fitloom.operators.imputation import (
    fill_from_groups,
    fit_approximate_medians,
    fit_group_means,
    fit_group_medians,
)
from fitloom.operators.preparation import Preparation, fit_preparation
from fitloom.operators.ranking import add_row_index
from fitloom.operators.sampling import TRAIN_VAL_RULE, SPLIT, fit_split, split_exactly
from fitloom.operators.scaling import POPULATION, standardize
from fitloom.operators.statistics import compute_column_moments, compute_group_stats
from fitloom.session import materialize, repartition_if_small
from fitloom.sources.delimited import (
    CsvColumn,
    extract_csv_records,
    parse_csv_records,
    write_csv,
)
from fitloom.sources.files import read_files
from fitloom.sources.registry import load_latest, read_checkpoints
from fitloom.sources.store import StoredTable, Workspace
from fitloom.sources.tables import read_table

FILES = "passengers/*.csv"
KEY = ["passenger_id"]
LABEL = "survived"

# Feature columns, in model input order.
FEATURES = "pclass sex age sibsp parch fare embarked fare_mean honorific family_num alone".split()
CATEGORIES = ["sex", "embarked", "honorific"]

# Names have the format "Family, Title. Given". The common titles are frequent enough to be their own categories.
NAME_SEPARATORS = ",."
NAME_PARTS = ["family_name", "title", "given_name"]
COMMON_TITLES = ["Mr", "Miss", "Mrs", "Master"]

CSV_COLUMNS = [
    CsvColumn("PassengerId", "passenger_id", "bigint", required=True),
    CsvColumn("Survived", "survived", "int"),
    CsvColumn("Pclass", "pclass", "int"),
    CsvColumn("Name", "full_name", "string"),
    CsvColumn("Sex", "sex", "string"),
    CsvColumn("Age", "age", "double"),
    CsvColumn("SibSp", "sibsp", "int"),
    CsvColumn("Parch", "parch", "int"),
    CsvColumn("Ticket", "ticket", "string"),
    CsvColumn("Fare", "fare", "double"),
    CsvColumn("Cabin", "cabin", "string"),
    CsvColumn("Embarked", "embarked", "string"),
]

_HIDDEN_UNITS = [30, 30]


def read_passenger_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the labeled and unlabeled passenger CSV files into one typed table.

    Columns are matched by header name, so the label is null for files without that column. Duplicates
    are kept. Records with the wrong field count, a missing id or a malformed number are written to
    ``rejected_records``; valid records are written to ``passengers``.
    """
    workspace = Workspace(spark, out_dir, "read_passenger_csv")
    records = repartition_if_small(
        extract_csv_records(read_files(spark, data_dir, FILES)), "file_id", "record_no"
    )
    valid_records = workspace.sift(
        "rejected_records",
        parse_csv_records(records, CSV_COLUMNS),
        ["file_path", "record"],
    )
    return workspace.deliver("passengers", valid_records.drop("record_no"))


def split_passenger_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each name into family name, title and given name. The title is a proxy for age and social status.

    Names are split on the first two commas or periods. Missing parts are null.
    """
    passengers = read_table(spark, data_dir, "passengers")
    return split_to_columns(
        passengers, "full_name", NAME_SEPARATORS, NAME_PARTS
    ).select(*KEY, *NAME_PARTS)


def encode_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the descriptive text columns as integers for use as model inputs.

    Each code is the value's rank among the column's distinct values, so it is independent of row order.
    Encoding is case- and whitespace-sensitive, and nulls are preserved.
    """
    text_columns = ["full_name", "sex", "ticket", "cabin", "embarked"]
    encoded = label_encode(
        read_table(spark, data_dir, "passengers").select(*KEY, *text_columns)
    )
    return encoded.withColumnsRenamed({name: f"{name}_code" for name in text_columns})


def passenger_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median of fare and age by passenger class and embarkation port.

    Passengers with a missing class or port are excluded.
    """
    return compute_group_stats(
        read_table(spark, data_dir, "passengers"),
        ["pclass", "embarked"],
        ["fare", "age"],
    )


def number_unlabeled_passengers(
    spark: SparkSession, data_dir: str, *, first_number: int = 892
) -> DataFrame:
    """Assign row numbers to unlabeled passengers in id order, for exports that continue an existing sequence."""
    _, unlabeled = split_labeled(read_table(spark, data_dir, "passengers"), LABEL)
    return add_row_index(unlabeled.select(*KEY), KEY, first_number, "row_no")


def impute_from_training_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing fares and ages using only training set statistics, to avoid data leakage.

    Fares use the mean per class, and ages use the median per title in whole years. The fill values
    are written to ``fare_fills`` and ``age_fills``, then read back and applied as in a downstream
    job. ``fare_filled`` and ``age_filled`` flag the imputed values.
    """
    workspace = Workspace(spark, out_dir, "impute_from_training_rows")
    passengers = _with_title(read_table(spark, data_dir, "passengers"))
    train_df = passengers.where(col("source_file") == "train")
    fill_values_by_column = {
        "fare": fit_group_means(train_df, "fare", ["pclass"]),
        "age": fit_group_medians(train_df, "age", ["title"]),
    }
    for name, fill_values in fill_values_by_column.items():
        flagged = passengers.withColumn("_was_missing", isnull(finite_or_null(name)))
        imputed = fill_from_groups(
            flagged, name, workspace.deliver(f"{name}_fills", fill_values)
        )
        passengers = imputed.withColumn(
            f"{name}_filled", col("_was_missing") & isnotnull(name)
        )
    return passengers.select(*KEY, "fare", "age", "fare_filled", "age_filled")


def impute_age_approximately(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Impute missing ages with the approximate median per title, computed in one pass without a sort.

    ``median_age`` holds the estimate for each title. Imputed ages are rounded to whole years.
    """
    passengers = _with_title(read_table(spark, data_dir, "passengers"))
    medians = fit_approximate_medians(passengers, "age", ["title"], rank_error)
    flagged = passengers.withColumn("was_missing", isnull(finite_or_null("age")))
    age = when(col("was_missing"), rint("age")).otherwise(col("age"))
    imputed = fill_from_groups(flagged, "age", medians, keep_as="median_age")
    return imputed.select(*KEY, "title", "was_missing", "median_age", age.alias("age"))


def fit_passenger_preparation(passengers: DataFrame) -> Preparation:
    """Fit the mean fare per class, median age per title and encodings for ``CATEGORIES`` in a single scan."""
    return fit_preparation(
        _with_categories(passengers), {"pclass": "fare"}, {"title": "age"}, CATEGORIES
    )


def build_passenger_features(
    passengers: DataFrame, preparation: Preparation
) -> DataFrame:
    """Build ``FEATURES`` from raw passenger records, keeping the key and the label if present.

    Missing fares are imputed with the class mean, which is also a feature, and missing ages with the median
    per title. ``family_num`` counts relatives, ``honorific`` groups rare titles together, and the three
    categorical columns are label-encoded. Values that cannot be imputed or were unseen during fitting are null.
    """
    df = preparation.look_up(_with_categories(passengers), "pclass", "fare_mean")
    df = preparation.look_up(df, "title", "_age")
    df = df.withColumns(
        {
            "fare": coalesce(finite_or_null("fare"), "fare_mean"),
            "age": coalesce(finite_or_null("age"), "_age"),
        }
    )
    df = add_sum_column(df, ["sibsp", "parch"], "family_num")
    df = set_where(df, "alone", col("family_num") == 0, 1, default=0)
    for name in CATEGORIES:
        df = preparation.look_up(df, name, name).withColumn(name, col(name).cast("int"))
    return df.select(*(name for name in [*KEY, LABEL, *FEATURES] if name in df.columns))


def score_passengers(
    passengers: DataFrame, preparation_table: StoredTable, checkpoints: DataFrame
) -> DataFrame:
    """Apply the saved preprocessing to raw passenger records and score them with the latest checkpoint.

    Returns ``features``, the survival ``probability`` and the ``predicted`` class. The last two are null if any
    feature is null. Each row is scored independently.
    """
    features = assemble_features(
        build_passenger_features(
            passengers, Preparation.load(preparation_table.read())
        ),
        FEATURES,
    )
    scored = _score_complete_rows(
        features.withColumn("_features", col("features")),
        _load_saved_classifier(checkpoints),
    )
    return scored.select(
        *KEY,
        col("_features").alias("features"),
        get(softmax(OUTPUTS_COLUMN), 1).alias("probability"),
        predicted_class(OUTPUTS_COLUMN).alias("predicted"),
    )


def score_new_passengers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Fit and save ``preparation`` on the training set, then use the saved table to score all other passengers."""
    workspace = Workspace(spark, out_dir, "score_new_passengers")
    passengers = read_table(spark, data_dir, "passengers")
    is_training = col("source_file") == "train"
    _fit_and_store(passengers.where(is_training), workspace)
    checkpoints = read_checkpoints(spark, data_dir, registry)
    return score_passengers(
        passengers.where(~is_training), workspace.table("preparation"), checkpoints
    )


def prepare_passengers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build eleven numeric features and split the passengers into train, validation and unlabeled test sets.

    See ``build_passenger_features``. A random 20% of the labeled passengers is held out for validation.
    Rows are written to ``sets``, from which ``load_passenger_set`` reads feature vectors. Preprocessing is
    fitted on all rows and saved as ``preparation``.
    """
    workspace = Workspace(spark, out_dir, "prepare_passengers")
    prepared = _prepare_splits(
        read_table(spark, data_dir, "passengers"), seed, workspace
    )
    with_vectors = prepared.withColumn(
        "features", array(*FEATURES).cast("array<double>")
    )
    return workspace.deliver("sets", with_vectors, partition_by=[SPLIT]).drop(
        "features"
    )


def load_passenger_set(spark: SparkSession, out_dir: str, split_name: str) -> DataFrame:
    """Load the feature vectors for one split written by ``prepare_passengers``. The test split has no label."""
    split_df = (
        Workspace(spark, out_dir).table("sets").read().where(col(SPLIT) == split_name)
    )
    return split_df.select(*KEY, "features", *([] if split_name == "test" else [LABEL]))


def export_passenger_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Predict survival for the unlabeled passengers using the latest checkpoint.

    Passengers with a missing feature get a null prediction. The result is written as plain CSV files to the
    ``submission`` directory, overwriting any previous output, then read back and returned.
    """
    classifier = _load_saved_classifier(read_checkpoints(spark, data_dir, registry))
    passengers = read_table(spark, data_dir, "passengers")
    _, unlabeled = split_labeled(
        build_passenger_features(passengers, fit_passenger_preparation(passengers)),
        LABEL,
    )
    scored = _score_complete_rows(assemble_features(unlabeled, FEATURES), classifier)
    workspace = Workspace(spark, out_dir, "export_passenger_predictions")
    return _write_submission(workspace, scored, predicted_class(OUTPUTS_COLUMN)).toDF(
        *KEY, LABEL
    )


def train_passenger_regressor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    schedule: Schedule = Schedule(
        batch_size=128, epochs=15, validation_interval=1, patience=None
    ),
    optimizer: Optimizer = Optimizer("Adam", 0.01),
) -> DataFrame:
    """Train an 11-30-30-1 regression network on the survival label with squared error loss.

    Uses only labeled passengers with no missing features and holds out 20% for validation. Returns the
    final model's ``prediction`` for each. Writes the losses to ``epochs`` and ``batches``, along with
    the ``models`` and the ``preparation`` and ``moments`` needed to preprocess their inputs.
    """
    workspace = Workspace(spark, out_dir, "train_passenger_regressor")
    passengers = read_table(spark, data_dir, "passengers")
    features = build_passenger_features(
        passengers, _fit_and_store(passengers, workspace)
    )
    complete_rows = materialize(
        features.where(col(LABEL).isin(0, 1)).dropna(subset=FEATURES)
    )
    scaled = _scale_with_train_stats(
        split_exactly(complete_rows, KEY, TRAIN_VAL_RULE, schedule.seed), workspace
    )
    trial = Trial(
        "passenger_regressor",
        build_dense_network(len(FEATURES), _HIDDEN_UNITS, 1, loss=squared_error),
        optimizer,
    )
    with schedule.shard(
        scaled, KEY, "features", LABEL, col(SPLIT) == "validation"
    ) as shards:
        (fit_result,) = train(
            shards, [trial], schedule, TrainingLog(workspace), log_batches=True
        )
    return score(scaled, "features", fit_result.scorer).select(
        *KEY, SPLIT, LABEL, get(OUTPUTS_COLUMN, 0).alias("prediction")
    )


def train_and_submit_passengers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    schedule: Schedule = Schedule(batch_size=128, epochs=400, validation_interval=1),
    optimizer: Optimizer = Optimizer("Adam", 0.01),
) -> DataFrame:
    """Preprocess raw passenger records, train a binary classifier and write the submission in one job.

    Each passenger with no missing features gets a survival ``probability`` and a ``predicted`` class.
    Writes these to ``predictions``, exports the unlabeled rows as plain CSV files to the ``submission``
    directory, and saves the run's ``preparation``, ``moments``, ``epochs`` and ``models``.
    """
    workspace = Workspace(spark, out_dir, "train_and_submit_passengers")
    prepared = materialize(
        _prepare_splits(
            read_table(spark, data_dir, "passengers"), schedule.seed, workspace
        )
    )
    scaled = _scale_with_train_stats(prepared, workspace)
    valid_rows = scaled.where(
        col(LABEL).isin(0, 1) & is_valid_vector("features", len(FEATURES))
    )
    trial = Trial(
        "passenger_classifier",
        build_dense_network(len(FEATURES), _HIDDEN_UNITS, 2),
        optimizer,
    )
    with schedule.shard(
        valid_rows, KEY, "features", LABEL, col(SPLIT) == "validation"
    ) as shards:
        (fit_result,) = train(shards, [trial], schedule, TrainingLog(workspace))

    scored = _score_complete_rows(scaled, fit_result.scorer)
    probabilities = scored.select(
        *KEY, SPLIT, LABEL, get(softmax(OUTPUTS_COLUMN), 1).alias("probability")
    )
    predictions = probabilities.withColumn(
        "predicted", (col("probability") > 0.5).cast("int")
    )
    saved_predictions = workspace.deliver("predictions", predictions)
    _write_submission(
        workspace, saved_predictions.where(col(SPLIT) == "test"), col("predicted")
    )
    return saved_predictions


def _with_title(passengers: DataFrame) -> DataFrame:
    name_parts = dict(
        zip(NAME_PARTS, split_and_strip("full_name", NAME_SEPARATORS, len(NAME_PARTS)))
    )
    return passengers.withColumn("title", name_parts["title"])


def _with_categories(passengers: DataFrame) -> DataFrame:
    honorific = collapse_categories("title", COMMON_TITLES)
    return (
        _with_title(passengers)
        .fillna({"embarked": "missing"})
        .withColumn("honorific", honorific)
    )


def _fit_and_store(passengers: DataFrame, workspace: Workspace) -> Preparation:
    preparation = fit_passenger_preparation(passengers)
    workspace.table("preparation").replace(preparation.entries)
    return preparation


def _prepare_splits(
    passengers: DataFrame, seed: int, workspace: Workspace
) -> DataFrame:
    labeled, _ = split_labeled(passengers, LABEL)
    split = when(isnull(LABEL), "test").otherwise(
        fit_split(labeled, KEY, TRAIN_VAL_RULE, seed)
    )
    features = build_passenger_features(
        passengers, _fit_and_store(passengers, workspace)
    )
    return features.select(*KEY, split.alias(SPLIT), LABEL, *FEATURES)


def _load_saved_classifier(checkpoints: DataFrame) -> Scorer:
    network = build_dense_network(len(FEATURES), _HIDDEN_UNITS, 2)
    return Scorer(network, network.check(load_latest(checkpoints, "passenger_dense")))


def _scale_with_train_stats(df: DataFrame, workspace: Workspace) -> DataFrame:
    """Build feature vectors standardized with training statistics, so age and fare don't dominate other inputs."""
    moments = workspace.deliver(
        "moments", compute_column_moments(df.where(col(SPLIT) == "train"), FEATURES)
    )
    return assemble_features(
        standardize(df, FEATURES, POPULATION, moments, if_constant=0.0), FEATURES
    )


def _score_complete_rows(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Score all rows in one pass; those with a missing feature get null outputs."""
    scored = score(
        df.withColumn("_complete", is_valid_vector("features", len(FEATURES))),
        "features",
        scorer,
    )
    return scored.withColumn(
        OUTPUTS_COLUMN, when(col("_complete"), col(OUTPUTS_COLUMN))
    ).drop("_complete")


def _write_submission(
    workspace: Workspace, df: DataFrame, prediction: Column
) -> DataFrame:
    submission = df.select(*KEY, prediction).toDF("PassengerId", "Survived")
    return write_csv(submission, workspace.path("submission"))
