"""Shared helpers for document operators: sanitizing text, processing it in bounded slices, and dropping rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.llm import bloom
from fitloom.llm.ragged import iter_chunk_ranges
from fitloom.operators import joins
from fitloom.operators.batches import Values, to_arrow
from fitloom.session import materialize_with_count

SLICE_BYTES = 2 * 2**20

# A batch includes the row that crosses this limit, so leave some headroom below two slices.
_BATCH_BYTES = 2 * SLICE_BYTES - 2**18
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def row_key_columns() -> list[Column]:
    """Return the composite key (``doc_id``, ``text_hash``), which distinguishes rows with null or duplicate ids."""
    return [col("doc_id").cast("long"), xxhash64("text").alias("text_hash")]


def might_contain_doc_id(lookup: DataFrame, n_lookup_rows: int) -> Column:
    """Return a predicate that is false only if ``doc_id`` is not in the materialized ``lookup`` table.

    Such rows can skip a shuffle join. Always true if the table can be broadcast or would saturate a Bloom filter.
    """
    if not joins.BROADCAST_MAX_ROWS < n_lookup_rows <= bloom.CAPACITY:
        return lit(True)
    key = xxhash64(col("doc_id").cast("long"))
    return bloom.BloomFilter.of(
        lookup.select(key.alias("key")), "key", n_lookup_rows
    ).admits(key)


def join_on_row_key(
    docs: DataFrame, row_keys: DataFrame, n_keys: int, how: str
) -> DataFrame:
    """Semi- or anti-join documents with a materialized table of row keys, shuffling only candidate matches."""
    is_candidate = might_contain_doc_id(row_keys, n_keys)
    join_condition = docs["doc_id"].eqNullSafe(row_keys["doc_id"]) & (
        xxhash64(docs["text"]) == row_keys["text_hash"]
    )
    joined = docs.where(is_candidate).join(
        joins.hint_build_side(row_keys, n_keys), join_condition, how
    )
    return joined.union(docs.where(~is_candidate)) if how == "anti" else joined


def drop_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose ``row_key_columns`` match a row in ``rejected``, preserving all columns."""
    return join_on_row_key(
        docs, *materialize_with_count(rejected.select("doc_id", "text_hash")), "anti"
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about two slices, unless the session already sets a limit.

    Spark's default of 64 MB is buffered several times off-heap by each task and its Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def get_value_sizes(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or the element count of each list."""
    return (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )(column).to_numpy()


def iter_text_slices(
    texts: pa.Array, slice_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a column into slices of about ``slice_size`` bytes, keeping each text intact."""
    return (
        texts[start:end]
        for start, end in iter_chunk_ranges(get_value_sizes(texts), slice_size)
    )


def map_slices(
    df: DataFrame,
    column: str,
    output_schema: StructType | str,
    func: Callable[[pa.Array], Mapping[str, Values]],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Replace a column of non-null strings or lists with the ``output_schema`` columns that ``func`` computes from it.

    ``func`` receives whole values totalling about ``slice_size`` bytes or elements per call. Task memory therefore
    scales with the slice size and the largest single value, not with the partition size.
    """
    passthrough_fields = [field for field in df.schema if field.name != column]
    added_schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    added_fields = list(to_arrow_schema(added_schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_chunk_ranges(
                get_value_sizes(batch[column]), slice_size
            ):
                results = func(batch[column][start:end])
                added_columns = {
                    field.name: to_arrow(results[field.name], field.type)
                    for field in added_fields
                }
                yield pa.record_batch(
                    {
                        field.name: batch[field.name][start:end]
                        for field in passthrough_fields
                    }
                    | added_columns
                )

    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        process_batches, StructType([*passthrough_fields, *added_schema])
    )
