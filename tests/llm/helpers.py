"""Helpers for building small test corpora for the text operators."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitloom import llm
from fitloom.catalog import load_reference_sql
from fitloom.session import constant_table

# Names of the operators' output and intermediate columns.
CONFLICTING_NAMES = """text_hash digest kept keep_id bare score predicted toxic lang_pred spans n_tokens n_bytes token_ids
    signature bands root pivot row_no regions item_id start findings tokens pattern kind entity count part chosen
    n_common _salt""".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns whose names collide with the operators' columns."""
    return with_conflicting_columns(
        constant_table(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_NAMES, lit("other")))


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate random seven-letter words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n_words)
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples, with nulls first."""
    rows = zip(*df.select(*columns).toArrow().to_pydict().values())
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, list)
        ],
    )


def run_equivalent_sql(data_dir: str, query_name: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return connection.sql(load_reference_sql(llm, query_name)).to_arrow_table()
