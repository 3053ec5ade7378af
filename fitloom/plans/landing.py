"""Raw file ingestion from a landing folder or a single CSV file of any size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from fitloom.functions.times import day_of_month
from fitloom.functions.validation import REASON_COLUMN
from fitloom.operators.columns import union_tables
from fitloom.plans import bikes, media, passengers, photos, wine
from fitloom.sources.audio import decode_wav
from fitloom.sources.delimited import (
    extract_csv_records,
    extract_data_lines,
    parse_csv_records,
    read_numeric_csv,
)
from fitloom.sources.files import path_matches
from fitloom.sources.folders import list_folder, read_listed_files
from fitloom.sources.images import decode_images, decode_failure_reason
from fitloom.sources.store import WIDE_ROW_OPTIONS, Workspace, materialize_parsed

OTHER_FILE_TYPE = "other"


def ingest_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of CSV, image and audio files into typed tables, and return a per-file audit report.

    File types are inferred from paths. Valid records are written to ``wine``, ``bikes``, ``passengers``, ``sound``
    and ``photo``, and the rest to ``rejected_records`` with their path and rejection reason. The report, written to
    ``files``, lists each file's size and its accepted and rejected counts. An audio or image file counts as one record,
    and a file of unknown type as zero. Each file is read once, and a malformed file never fails the job.
    """
    workspace = Workspace(spark, out_dir, "ingest_folder")
    file_listing = list_folder(spark, data_dir).withColumn("kind", _detect_file_type())

    def read_by_type(file_type: str) -> DataFrame:
        return read_listed_files(file_listing.where(col("kind") == file_type), data_dir)

    lab_columns = [f"x{index}" for index in range(wine.N_LAB_VALUES)]
    parsed = {
        "wine": wine.parse_wine_lines(
            extract_data_lines(read_by_type("wine")), lab_columns
        ),
        "bikes": bikes.parse_bike_lines(extract_data_lines(read_by_type("bikes"))),
        "passengers": parse_csv_records(
            extract_csv_records(read_by_type("passengers")), passengers.CSV_COLUMNS
        ),
        "sound": decode_wav(read_by_type("sound")),
        "photo": decode_images(read_by_type("photo")).withColumn(
            REASON_COLUMN, decode_failure_reason()
        ),
    }
    statuses = union_tables(
        *(
            _store_accepted(file_type, records, workspace)
            for file_type, records in parsed.items()
        )
    )
    workspace.set_aside("rejected_records", statuses)
    record_counts = statuses.groupBy("file_path").agg(
        count_if(isnull(REASON_COLUMN)).alias("n_accepted"),
        count(REASON_COLUMN).alias("n_rejected"),
    )
    report = file_listing.select("file_path", "kind", "n_bytes").join(
        record_counts, "file_path", "left"
    )
    return workspace.deliver("files", report.fillna(0))


def load_numeric_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    separator: str = ",",
    date_field: int | None = None,
) -> DataFrame:
    """Load a numeric CSV file of any size from the path ``data_dir`` as ``line_no`` and 32-bit ``numbers``.

    The field at zero-based index ``date_field`` must be a yyyy-MM-dd date and is converted to its day of month. Lines
    whose field count differs from the header's, or with non-numeric or non-finite values, go to ``rejected_lines``.
    """
    lines = read_numeric_csv(
        spark,
        data_dir,
        separator,
        {} if date_field is None else {date_field: day_of_month},
    )
    accepted = Workspace(spark, out_dir, "load_numeric_csv").set_aside(
        "rejected_lines", lines, ["line_no", "line"]
    )
    return accepted.select("line_no", "numbers")


def _detect_file_type() -> Column:
    rules = {
        "wine": path_matches(wine.FILES),
        "bikes": path_matches(bikes.FILES),
        "passengers": path_matches(passengers.FILES),
        "sound": path_matches(media.SOUND_FILES),
        "photo": path_matches("pets/**") & photos.is_photo(),
    }
    return coalesce(
        *(when(rule, file_type) for file_type, rule in rules.items()),
        lit(OTHER_FILE_TYPE),
    )


def _store_accepted(
    file_type: str, records: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write the valid records of one file type, and return every record's validation status.

    Each status has the file path and rejection reason. Text records also have their record number and,
    if rejected, their raw text.
    """
    options = WIDE_ROW_OPTIONS if file_type in ("sound", "photo") else None
    text_columns = [name for name in ("line", "record") if name in records.columns]
    records = materialize_parsed(records, text_columns, options)
    workspace.table(file_type, options=options).replace(
        records.where(isnull(REASON_COLUMN)).drop(REASON_COLUMN, *text_columns)
    )
    if file_type == "sound":
        records = records.where(coalesce("channel_no", lit(0)) == 0)
    statuses = records.withColumnsRenamed({"line_no": "record_no", "line": "record"})
    if not text_columns:
        return statuses.select("file_path", REASON_COLUMN)
    return statuses.where(~col("record").eqNullSafe("")).select(
        "file_path", "record_no", "record", REASON_COLUMN
    )
