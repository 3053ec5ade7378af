"""Hourly bike rental jobs: ingestion, sequence preparation, splitting and curve fitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, count, flatten, lit

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.numeric import all_finite, finite_or_null, is_finite
from fitloom.functions.tensors import as_matrix, permute_axes
from fitloom.functions.times import day_of_month
from fitloom.functions.vectors import one_hot
from fitloom.learning.least_squares import fit_polynomial
from fitloom.learning.recurrence import RecurrentCell, encode_sequences
from fitloom.learning.sigmoid_unit import fit_sigmoid
from fitloom.operators.columns import nullify_non_finite
from fitloom.operators.sampling import (
    SPLIT,
    TRAIN_VAL_TEST_FRACTIONS,
    TRAIN_VAL_TEST_RULE,
    by_counts,
    keep_train_batches,
    split_approximately,
    split_exactly,
    split_into_batches,
)
from fitloom.operators.scaling import SAMPLE, standardize
from fitloom.operators.sequences import (
    SEQUENCE,
    assign_sequences,
    collect_ordered_arrays,
    flag_remainder,
)
from fitloom.session import (
    constant_table,
    materialize,
    materialize_with_count,
    repartition_if_small,
)
from fitloom.sources.delimited import extract_data_lines, parse_float_lines
from fitloom.sources.files import read_files
from fitloom.sources.registry import load_latest
from fitloom.sources.store import Workspace
from fitloom.sources.tables import RECORD_KEYS, read_records, read_table

FILES = "bikes/*.csv"
KEY = RECORD_KEYS["bike_hours"]
SEQUENCE_LENGTH = 24
N_WEATHER_CATEGORIES = 4

# Features for each time step, in order. The one-hot weather encoding is appended after them.
CALENDAR_COLUMNS = [
    "day",
    "season",
    "yr",
    "mnth",
    "hr",
    "holiday",
    "weekday",
    "workingday",
]
WEATHER_COLUMNS = ["temperature", "atemp", "hum", "windspeed"]
STEP_FEATURES = ["instant", *CALENDAR_COLUMNS, *WEATHER_COLUMNS, "casual", "registered"]

_CSV_FIELDS = 17
_CSV_DATE_FIELD = 1
_HIDDEN_WIDTH = 4


def read_bike_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the rental files as 17 floats per line, with the date replaced by its day of month.

    Each line must have a valid date and a finite number in every other field. Invalid lines are written
    to ``rejected_lines`` with their file, line number and rejection reason.
    """
    parsed_df = parse_bike_lines(
        repartition_if_small(
            extract_data_lines(read_files(spark, data_dir, FILES)), "file_id", "line_no"
        )
    )
    return Workspace(spark, out_dir, "read_bike_csv").sift(
        "rejected_lines", parsed_df, ["file_path", "line"]
    )


def parse_bike_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV line into ``numbers``, with a rejection ``reason`` for invalid lines."""
    return parse_float_lines(lines, ",", _CSV_FIELDS, {_CSV_DATE_FIELD: day_of_month})


def prepare_bike_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Group each station's hourly records into sequences with 19 features and one rental count per time step.

    Sequences are chunked by row count, so they can span missing hours. Each step contains ``STEP_FEATURES``,
    with only temperature standardized, and four one-hot weather indicators; invalid values are null. Rows
    in an incomplete final sequence are written to ``remainder_rows``, with per-station counts in
    ``remainder_stations``.
    """
    workspace = Workspace(spark, out_dir, "prepare_bike_sequences")
    raw_df = read_table(spark, data_dir, "bike_hours")
    hourly_df = assign_sequences(
        raw_df, ["station_id"], "instant", length, distinct=True
    )
    complete_df = workspace.set_aside(
        "remainder_rows", materialize(flag_remainder(hourly_df, length))
    )
    remainder_counts = (
        workspace.table("remainder_rows")
        .read()
        .groupBy("station_id")
        .agg(count("*").alias("n_rows"))
    )
    workspace.table("remainder_stations").replace(remainder_counts)

    steps_df = standardize(
        nullify_non_finite(complete_df, WEATHER_COLUMNS), ["temperature"], SAMPLE
    )
    steps_df = steps_df.withColumns(
        {"day": day_of_month("dteday"), SEQUENCE: col(SEQUENCE).cast("int")}
    )
    features = concat(
        array(*STEP_FEATURES), one_hot("weathersit", N_WEATHER_CATEGORIES, base=1)
    )
    steps_df = steps_df.withColumns({"features": features, "targets": col("cnt")})
    return collect_ordered_arrays(
        steps_df, ["station_id", SEQUENCE], ["features", "targets"]
    )


def batch_bike_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_size: int = 32,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the prepared sequences 70/20/10, assign full, shuffled training batches and write the result to ``sets``."""
    workspace = Workspace(spark, out_dir, "batch_bike_sequences")
    sequences = prepare_bike_sequences(spark, data_dir, workspace.root)
    batched_df = split_into_batches(
        sequences,
        ["station_id", SEQUENCE],
        TRAIN_VAL_TEST_RULE,
        batch_size,
        seed,
        drop_last=True,
    )
    return workspace.deliver(
        "sets", keep_train_batches(batched_df), partition_by=[SPLIT]
    )


def transpose_bike_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Transpose the prepared sequences to one time series per feature, the layout a temporal convolution expects."""
    n_features = len(STEP_FEATURES) + N_WEATHER_CATEGORIES
    transposed = permute_axes(
        flatten("features"), (SEQUENCE_LENGTH, n_features), (1, 0)
    )
    sequences = prepare_bike_sequences(spark, data_dir, out_dir)
    return sequences.withColumn(
        "features", as_matrix(transposed, n_features, SEQUENCE_LENGTH)
    )


def encode_bike_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each station's weather history at every hour as the hidden state of the latest saved RNN cell.

    The state is initialized to zero for each station and carries over missing hours. Missing readings
    are imputed as 0.
    """
    feature_cols = ["temperature", "hum", "windspeed"]
    model = load_latest(read_table(spark, data_dir, "saved_models"), "bikes_rnn")
    cell = RecurrentCell.from_model(model, len(feature_cols), _HIDDEN_WIDTH)
    inputs = array(*(coalesce(finite_or_null(name), lit(0.0)) for name in feature_cols))
    hourly_df = read_records(spark, data_dir, "bike_hours", feature_cols).withColumn(
        "inputs", inputs
    )
    return encode_sequences(hourly_df, ["station_id"], "instant", "inputs", cell)


def fit_sigmoid_unit(
    spark: SparkSession,
    data_dir: str,
    *,
    learning_rate: float = 0.01,
    epochs: int = 20_000,
    report_every: int = 100,
) -> DataFrame:
    """Train a single sigmoid neuron to predict apparent temperature from temperature and wind speed.

    Uses full-batch gradient descent and returns one row every ``report_every`` epochs with the weights,
    bias and mean squared error.
    """
    feature_cols = ["temperature", "windspeed"]
    label_col = "atemp"
    hourly_df = read_records(
        spark, data_dir, "bike_hours", [*feature_cols, label_col]
    ).where(all_finite([*feature_cols, label_col]))
    history = fit_sigmoid(
        hourly_df, feature_cols, label_col, learning_rate, epochs, report_every
    )
    rows = [(entry.epoch_no, entry.loss, *entry.parameters) for entry in history]
    return constant_table(
        spark, rows, "epoch_no int, loss double, w0 double, w1 double, b double"
    )


def fit_cubic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the least-squares cubic a + bx + cx^2 + dx^3 of rental count against temperature x.

    Returns one row. With fewer than four distinct temperatures the fit is underdetermined, and every
    column except ``n_rows`` is null.
    """
    hourly_df = (
        read_records(spark, data_dir, "bike_hours", ["temperature", "cnt"])
        .where(is_finite("temperature"))
        .dropna()
    )
    fit = fit_polynomial(hourly_df, "temperature", "cnt", degree=3)
    row = (fit.n_rows, *(fit.coefficients or [None] * 4), fit.sse)
    return constant_table(
        spark,
        [row],
        "n_rows bigint, a double, b double, c double, d double, sse double",
    )


def split_by_count(
    spark: SparkSession,
    data_dir: str,
    *,
    validation_size: int = 5000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out a fixed number of hourly records for validation, capped at half of the dataset."""
    hourly_df, n_rows = materialize_with_count(
        read_records(spark, data_dir, "bike_hours", columns=[])
    )
    n_validation = min(validation_size, n_rows // 2)
    return split_exactly(
        hourly_df,
        KEY,
        by_counts({"train": n_rows - n_validation, "validation": n_validation}),
        seed,
    )


def split_by_fraction_approximately(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the hourly records approximately 70/20/10, keeping existing assignments stable as data is added."""
    hourly_df = read_records(spark, data_dir, "bike_hours", columns=[])
    return split_approximately(hourly_df, KEY, TRAIN_VAL_TEST_FRACTIONS, seed)
