"""Incrementally update the scaling statistics for the wine features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from fitloom.functions.validation import REASON_COLUMN
from fitloom.operators.statistics import compute_column_moments, merge_moments
from fitloom.plans.wine import FILES, KEY, N_LAB_VALUES, parse_wine_lines
from fitloom.session import constant_table, repartition_if_small
from fitloom.sources.delimited import extract_data_lines
from fitloom.sources.files import path_matches
from fitloom.sources.store import Workspace
from fitloom.streaming.inputs import stream_table
from fitloom.streaming.runner import TriggerConfig, run_stream


def stream_wine_moments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Compute the count, mean and sample variance of each feature across all ingested wine files.

    Moments from new files are merged into the ``moments`` table, so no file is read twice. Invalid
    lines are quarantined in ``rejected_lines``.
    """
    workspace = Workspace(spark, out_dir, "stream_wine_moments")
    moments_table = workspace.table("moments")
    rejected_table = workspace.table("rejected_lines")
    feature_columns = [str(index) for index in range(N_LAB_VALUES)]

    def process_batch(files_df: DataFrame, batch_no: int) -> None:
        parsed_df = parse_wine_lines(
            repartition_if_small(extract_data_lines(files_df), *KEY), feature_columns
        ).persist()
        try:
            rejected_table.append(
                parsed_df.where(isnotnull(REASON_COLUMN)).drop(*feature_columns),
                batch_no,
            )
            batch_moments_df = compute_column_moments(
                parsed_df.where(isnull(REASON_COLUMN)), feature_columns
            )
            moments_table.replace(
                (
                    merge_moments(batch_moments_df, moments_table.read())
                    if moments_table.exists()
                    else batch_moments_df
                ),
                batch_no,
            )
        finally:
            parsed_df.unpersist()

    stream_df = stream_table(spark, data_dir, "data_files", pace.files_per_batch).where(
        path_matches(FILES)
    )
    run_stream(stream_df, workspace, process_batch, pace)
    if not moments_table.exists():
        return constant_table(
            spark,
            [],
            "feature_no int, n_values bigint, mean_value double, var_sample double",
        )
    moments_df = moments_table.read().where(col("n_values") > 0)
    return moments_df.select(
        col("column_name").cast("int").alias("feature_no"),
        "n_values",
        "mean_value",
        "var_sample",
    )
