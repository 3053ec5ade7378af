"""Delimited text I/O for files on storage and for raw files stored as table rows.

The raw file parsers run in the JVM and never fail on malformed input. Each line or record is
returned with a rejection ``reason``, which is null if it is valid.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from fitloom.functions.numeric import (
    DECIMAL_PATTERN,
    FLOATING_TYPES,
    is_finite,
    parse_number,
)
from fitloom.functions.validation import REASON_COLUMN, first_failure_reason
from fitloom.session import constant_table
from fitloom.sources import filesystem
from fitloom.sources.store import materialize_parsed

Converter = Callable[[Column], Column]

# Escape quotes inside a field by doubling them; Spark's default escape character is a backslash.
_CSV_DIALECT = {"header": "true", "escape": '"'}
_EXPORT_MARKER = "_EXPORTED"

# A field may start with a quoted part, in which commas, line breaks and doubled quotes are literal text.
_QUOTED_PART = r'"((?:[^"]++|"")*+)"?+'
_FIELD = rf"(?:{_QUOTED_PART})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


class CsvColumn(NamedTuple):
    """Mapping from a CSV header to an output column name and data type."""

    header: str
    name: str
    data_type: str
    required: bool = False


def read_numeric_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    converters: Mapping[int, Converter] | None = None,
) -> DataFrame:
    """Read one CSV file, skipping its header, as ``line_no``, ``numbers``, ``reason`` and, if rejected, ``line``.

    Tasks read byte-range splits and number their lines locally. Global line numbers are derived from a running total
    of the per-split line counts, which avoids shuffling the lines.
    """
    split_start = col("_metadata.file_block_start").alias("_start")
    row_id = monotonically_increasing_id().alias("_place")
    lines = spark.read.text(path, lineSep="\n").select(
        split_start, row_id, make_valid_utf8("value").alias("line")
    )
    header = (
        spark.read.text(path, lineSep="\n")
        .where(col("_metadata.file_block_start") == 0)
        .first()
    )
    n_fields = header.value.count(separator) + 1 if header else 1
    lines = lines.withColumn("line", regexp_replace("line", r"\r\z", ""))
    parsed = materialize_parsed(
        parse_float_lines(lines, separator, n_fields, converters), ["line"]
    )

    splits = sorted(parsed.groupBy("_start").agg(F.min("_place"), count("*")).collect())
    start_lines = accumulate((n_lines for *_, n_lines in splits), initial=1)
    offsets = [
        (start_byte, line_no - min_row_id)
        for (start_byte, min_row_id, _), line_no in zip(splits, start_lines)
    ]
    offset_lookup = broadcast(
        constant_table(spark, offsets, "_start bigint, _shift bigint")
    )
    numbered = parsed.join(offset_lookup, "_start").withColumn(
        "line_no", col("_place") + col("_shift")
    )
    return numbered.where(col("line_no") > 1).select(
        "line_no", "numbers", REASON_COLUMN, "line"
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` to the directory ``path`` as standard CSV files with headers, and read them back.

    Files are written to a staging directory that is renamed once complete. A previous export is renamed with a
    ``.replaced-<id>`` suffix; any other existing path is left untouched and raises ``FileExistsError``.
    """
    spark = df.sparkSession
    attempt_id = uuid.uuid4().hex[:8]
    path_exists = filesystem.exists(spark, path)
    if path_exists and not filesystem.exists(spark, f"{path}/{_EXPORT_MARKER}"):
        raise FileExistsError(f"{path} exists and is not an earlier export")
    staging_path = f"{path}.draft-{attempt_id}"
    df.write.csv(
        staging_path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_DIALECT,
    )
    filesystem.write_bytes(spark, f"{staging_path}/{_EXPORT_MARKER}", b"")
    if path_exists:
        filesystem.rename(spark, path, f"{path}.replaced-{attempt_id}")
    filesystem.rename(spark, staging_path, path)
    return spark.read.csv(
        path, df.schema, multiLine="string" in dict(df.dtypes).values(), **_CSV_DIALECT
    )


def _text() -> Column:
    """Decode ``file_bytes`` as text, replacing invalid UTF-8 and stripping any byte order mark."""
    return regexp_replace(
        make_valid_utf8(col("file_bytes").cast("string")), r"\A\uFEFF", ""
    )


def read_header_names(
    files: DataFrame, separator: str, n_fields: int
) -> list[str] | None:
    """Return snake_case column names from a header with ``n_fields`` fields, or None if no file has one."""
    header = split(substring_index(_text(), "\n", 1), re.escape(separator))
    header_row = (
        files.select(header.alias("names")).where(size("names") == n_fields).first()
    )
    return header_row and [
        re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_") for name in header_row.names
    ]


def extract_data_lines(files: DataFrame) -> DataFrame:
    """Return one row per ``line`` after the header, with its file ID, file path and 1-based ``line_no``."""
    lines = split(regexp_replace(_text(), r"\r?\n\z", ""), r"\r?\n")
    numbered = files.select(
        "file_id", "file_path", posexplode(lines).alias("line_no", "line")
    )
    return numbered.where(col("line_no") > 0).withColumn("line_no", col("line_no") + 1)


def parse_numeric_lines(
    lines: DataFrame,
    separator: str,
    n_fields: int,
    converters: Mapping[int, Converter] | None = None,
) -> DataFrame:
    """Parse each line into ``numbers``, an array of ``n_fields`` doubles, and add a rejection ``reason``.

    ``converters`` maps field indices to functions that override the default cast for those fields.
    """
    converters, sep_regex = converters or {}, re.escape(separator)
    # Matching one regex against the whole line is much cheaper than matching each field.
    pattern = sep_regex.join(
        f"[^{sep_regex}]*+" if i in converters else DECIMAL_PATTERN
        for i in range(n_fields)
    )

    def parse_field(field: Column, index: Column) -> Column:
        number = field.try_cast("double")
        for converter_index, convert in converters.items():
            number = when(index == converter_index, convert(field)).otherwise(number)
        return number

    reason = first_failure_reason(
        {
            "blank line": trim("line") != "",
            "wrong number of fields": size("numbers") == n_fields,
            "invalid field": col("line").rlike(rf"\A{pattern}\z")
            & forall("numbers", is_finite),
        }
    )
    return lines.withColumn(
        "numbers", transform(split("line", sep_regex), parse_field)
    ).withColumn(REASON_COLUMN, reason)


def parse_float_lines(
    lines: DataFrame,
    separator: str,
    n_fields: int,
    converters: Mapping[int, Converter] | None = None,
) -> DataFrame:
    """Apply ``parse_numeric_lines`` and downcast to 32-bit floats, rejecting lines in which a value overflows."""
    parsed = parse_numeric_lines(lines, separator, n_fields, converters)
    downcast = parsed.withColumn("numbers", col("numbers").cast("array<float>"))
    overflow_reason = first_failure_reason(
        {"number too large for a float": forall("numbers", is_finite)}
    )
    return downcast.withColumn(REASON_COLUMN, coalesce(REASON_COLUMN, overflow_reason))


def extract_csv_records(files: DataFrame) -> DataFrame:
    """Return one row per non-blank CSV ``record``, with its ``record_no`` and its file's ``header``."""
    file_records = files.select(
        "file_id",
        "file_path",
        regexp_extract_all(_text(), lit(_RECORD), 1).alias("_records"),
    )
    with_header = file_records.withColumn("header", _fields(get("_records", 0)))
    records = with_header.select(
        "file_id",
        "file_path",
        "header",
        posexplode("_records").alias("record_no", "record"),
    )
    return records.where(col("record_no") > 0)


def parse_csv_records(records: DataFrame, columns: Sequence[CsvColumn]) -> DataFrame:
    """Parse records into the declared columns, matched by header name, and add a rejection ``reason``.

    A value is null if its column is missing from the file, the field is empty, or a floating-point field is ``nan``.
    """
    text_exprs = {}
    value_exprs = {}
    checks = {"wrong number of fields": size("_fields") == size("header")}
    for header, name, data_type, required in columns:
        field = get("_fields", array_position("header", header).cast("int") - 1)
        is_missing = (
            field.rlike(r"(?i)\A(?: *nan *)?\z")
            if data_type in FLOATING_TYPES
            else field == ""
        )
        text_col = f"_{name}_text"
        text_exprs[text_col] = when(~is_missing, field)
        value_exprs[name] = (
            col(text_col)
            if data_type == "string"
            else parse_number(text_col, data_type)
        )
        if required:
            checks[f"missing {header}"] = isnotnull(text_col)
        if data_type != "string":
            checks[f"invalid {header}"] = isnull(text_col) | isnotnull(name)
    parsed = (
        records.withColumn("_fields", _fields(col("record")))
        .withColumns(text_exprs)
        .withColumns(value_exprs)
    )
    return parsed.withColumn(REASON_COLUMN, first_failure_reason(checks)).drop(
        "header", "_fields", *text_exprs
    )


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, rf"\A{_QUOTED_PART}", 1), lit('""'), lit('"')
        )
        suffix = regexp_replace(field, rf"\A{_QUOTED_PART}", "")
        return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1), unquote
    )
