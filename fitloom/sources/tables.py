"""Schemas and batch readers for the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_SCHEMA = """
    checkpoint_id bigint, project string, run_name string, epoch_no int, saved_at timestamp_ntz,
    layers array<struct<kind: string, dims: array<int>, weight: array<float>, bias: array<float>,
                        running_mean: array<float>, running_var: array<float>>>"""

SCHEMAS = {
    "passengers": """
        passenger_id bigint, source_file string, survived int, pclass int, full_name string, sex string,
        age double, sibsp int, parch int, ticket string, fare double, cabin string, embarked string""",
    "housing_blocks": """
        block_id bigint, med_inc double, house_age double, ave_rooms double, ave_bedrms double,
        population double, ave_occup double, latitude double, longitude double, med_house_val double""",
    "bike_hours": """
        station_id bigint, instant bigint, dteday string, season int, yr int, mnth int, hr int,
        holiday int, weekday int, workingday int, weathersit int, temperature double, atemp double,
        hum double, windspeed double, casual int, registered int, cnt int""",
    "corpus_images": "image_id bigint, corpus string, split_name string, class_no int, pixels binary",
    "class_names": "corpus string, class_no int, class_name string",
    "data_files": "file_id bigint, file_path string, file_bytes binary",
    "scan_slices": "volume_id bigint, slice_no int, height int, width int, voxels array<smallint>",
    "video_frames": "video_id bigint, frame_no int, height int, width int, pixels binary",
    "saved_models": _CHECKPOINT_SCHEMA,
    "inception_models": _CHECKPOINT_SCHEMA,
    "training_runs": """
        run_id bigint, project string, started_at timestamp_ntz, ended_at timestamp_ntz, optimizer string,
        learning_rate double, weight_decay double, dropout boolean, normalization string, batch_size int,
        validation_interval int, patience int""",
    "batch_log": """
        run_id bigint, epoch_no int, phase string, batch_no int, n_samples int, loss float, n_correct int,
        logged_at timestamp_ntz""",
    "head_scores": """
        run_id bigint, image_id bigint, batch_no int, main_scores array<float>, aux1_scores array<float>,
        aux2_scores array<float>""",
}

# Deduplication keys for tables with at-least-once ingestion: rows with the same key are duplicates.
RECORD_KEYS = {
    "bike_hours": ["station_id", "instant"],
    "scan_slices": ["volume_id", "slice_no"],
    "video_frames": ["video_id", "frame_no"],
    "batch_log": ["run_id", "epoch_no", "phase", "batch_no"],
    "head_scores": ["run_id", "image_id"],
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or a directory, without deduplicating."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_records(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read and deduplicate a table, selecting its key and the given ``columns`` (all by default).

    Duplicates match in every column, so ``distinct`` removes them. Unlike ``dropDuplicates`` on the key,
    it needs no sort for string and array columns and allows downstream filters to be pushed down to the scan.
    """
    df = read_table(spark, data_dir, table_name)
    return (
        df if columns is None else df.select(*RECORD_KEYS[table_name], *columns)
    ).distinct()
