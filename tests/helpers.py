"""Test helpers for building input tables and comparing results."""

import contextlib
import io
import re
import struct
import wave
import zlib
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fitloom.sources.store import Workspace
from fitloom.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")

_MODEL_TABLES = {"saved_models", "inception_models"}
_DUCKDB_TYPE_NAMES = {
    "timestamp_ntz": "timestamp",
    "binary": "blob",
    "array<float>": "float[]",
}


def arrow_schema(table_name: str) -> pa.Schema:
    ddl = SCHEMAS[table_name].replace("array<smallint>", "smallint[]")
    for spark_type, duckdb_type in _DUCKDB_TYPE_NAMES.items():
        ddl = ddl.replace(spark_type, duckdb_type)
    return (
        duckdb.connect().sql(f"CREATE TABLE t ({ddl}); FROM t").to_arrow_table().schema
    )


def write_tables(
    data_dir: Path, models_from: str | None = None, **tables: list[dict]
) -> str:
    """Write the input tables as Parquet. Omitted tables are empty, and columns missing from a row are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS.keys() - _MODEL_TABLES:
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema(name)),
            data_dir / f"{name}.parquet",
        )
    for name in _MODEL_TABLES if models_from else ():
        (data_dir / f"{name}.parquet").write_bytes(
            Path(models_from, f"{name}.parquet").read_bytes()
        )
    return str(data_dir)


def make_data_file_rows(files: dict[str, bytes | str]) -> list[dict]:
    """Build ``data_files`` rows with file IDs starting at 1."""
    return [
        {
            "file_id": file_id,
            "file_path": path,
            "file_bytes": content.encode() if isinstance(content, str) else content,
        }
        for file_id, (path, content) in enumerate(files.items(), 1)
    ]


def read_table_rows(
    data_dir: str, table_name: str, filters: list[tuple] | None = None
) -> list[dict]:
    return pq.read_table(
        f"{data_dir}/{table_name}.parquet", filters=filters
    ).to_pylist()


def read_output_table(spark: SparkSession, out_dir: str, table_name: str) -> DataFrame:
    return Workspace(spark, out_dir).table(table_name).read()


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    return [row[column] for row in collect_rows(df, *order_by)]


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def capture_jobs_and_plans(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, list[str]]:
    """Run ``action`` and return its Spark job count and the final physical plans of its queries."""

    def snapshot_history() -> tuple[set[int], dict]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        queries = store.executionsList(max(store.executionsCount() - 50, 0), 50)
        queries_by_id = {
            query.executionId(): query
            for query in map(queries.apply, range(queries.size()))
        }
        return (
            set(spark.sparkContext.statusTracker().getJobIdsForGroup()),
            queries_by_id,
        )

    jobs_before, queries_before = snapshot_history()
    action()
    jobs, queries = snapshot_history()
    plans = [
        queries[execution_id].physicalPlanDescription()
        for execution_id in queries.keys() - queries_before.keys()
    ]
    return len(jobs - jobs_before), plans


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no cross join, row-at-a-time Python UDF, unpartitioned window or broadcast of media data."""
    plan = physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    )
    assert not re.search(
        r"\) BroadcastExchange\nInput .*\b(pixels|file_bytes|voxels)#", plan
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    connection = duckdb.connect()
    for name in SCHEMAS:
        if Path(data_dir, f"{name}.parquet").is_file():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
    return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame,
    expected: DataFrame | pa.Table | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert rows are equal, ignoring order. Nulls must match exactly, and floats within ``tolerance``."""
    actual = actual.toArrow()
    if isinstance(expected, list):
        assert all(row.keys() == set(actual.column_names) for row in expected)
        expected = pa.Table.from_pylist(expected, actual.schema)
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [field for field in actual.schema if not pa.types.is_nested(field.type)]
    sort_keys.sort(key=lambda field: pa.types.is_floating(field.type))
    actual, expected = (
        table.sort_by([(key.name, "ascending") for key in sort_keys])
        for table in (actual, expected)
    )
    for column in actual.column_names:
        _assert_same_values(
            column,
            actual[column].combine_chunks(),
            expected[column].combine_chunks(),
            tolerance,
        )


def _assert_same_values(
    column: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{column}: nulls differ"
    if pa.types.is_list(actual.type):
        assert (
            actual.value_lengths().to_pylist() == expected.value_lengths().to_pylist()
        ), f"{column}: lengths differ"
        _assert_same_values(column, actual.flatten(), expected.flatten(), tolerance)
        return
    assert actual.type == expected.type, column
    if pa.types.is_floating(actual.type):
        rtol = max(tolerance, 2e-7) if pa.types.is_float32(actual.type) else tolerance
        actual_values, expected_values = (
            values.drop_null().to_numpy() for values in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=rtol, atol=tolerance, err_msg=column
        )
    else:
        assert actual.equals(expected), f"{column}: values differ"


def png_chunk(chunk_type: bytes, content: bytes) -> bytes:
    return (
        struct.pack(">I", len(content))
        + chunk_type
        + content
        + struct.pack(">I", zlib.crc32(chunk_type + content))
    )


def png_file(
    pixels: np.ndarray, color_type: int | None = None, extra_chunks: bytes = b""
) -> bytes:
    """Encode a (height, width, channels) array as an 8-bit PNG without scanline filtering."""
    height, width, channels = pixels.shape
    color_type = (
        {1: 0, 2: 4, 3: 2, 4: 6}[channels] if color_type is None else color_type
    )
    header = png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0)
    )
    data = png_chunk(
        b"IDAT",
        zlib.compress(
            b"".join(b"\0" + row.astype(np.uint8).tobytes() for row in pixels)
        ),
    )
    return b"\x89PNG\r\n\x1a\n" + header + extra_chunks + data + png_chunk(b"IEND", b"")


def wav_file(
    samples: np.ndarray, sample_rate: int = 8000, sample_bytes: int = 2
) -> bytes:
    """Encode a (frames, channels) array of samples as a WAV file."""
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as writer:
        writer.setparams((samples.shape[1], sample_bytes, sample_rate, 0, "NONE", ""))
        writer.writeframes(samples.astype(f"<i{sample_bytes}").tobytes())
    return buffer.getvalue()
