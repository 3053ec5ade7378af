"""Helpers for transferring wide columns between Spark and NumPy in bounded Arrow batches.

Spark's array functions process one element at a time and cannot index into binary values, so pixel
and matrix operations run in NumPy instead.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_CALL = 256

Values = np.ndarray | pa.Array | list


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty, zero-copy slices of at most ``max_rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays or byte strings to a matrix with one row per value."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        lengths = pc.binary_length(column)
        flat = np.frombuffer(b"".join(column.drop_null().to_pylist()), np.uint8)
    else:
        lengths = column.value_lengths()
        flat = column.flatten().to_numpy(zero_copy_only=False)
    if column.null_count or len(lengths.unique()) != 1:
        raise ValueError("all rows must be present and of the same length")
    return flat.reshape(len(column), -1)


def to_arrow(values: Values, data_type: pa.DataType) -> pa.Array:
    """Convert values to an Arrow array along the first axis. Any remaining axes are flattened into a list."""
    if isinstance(values, pa.Array):
        return values.cast(data_type)
    if not isinstance(values, np.ndarray) or values.ndim == 1:
        return pa.array(values, data_type)
    flat = values.astype(
        data_type.value_type.to_pandas_dtype(), order="C", copy=False
    ).ravel()
    offsets = np.arange(len(values) + 1, dtype=np.int32) * np.prod(
        values.shape[1:], dtype=np.int32
    )
    return pa.ListArray.from_arrays(offsets, pa.array(flat), data_type)


def apply_by_kind(
    kinds: pa.Array,
    column: pa.Array,
    functions: Mapping[str, Callable[[np.ndarray], np.ndarray]],
) -> list[np.ndarray | None]:
    """Group rows by kind and apply the matching function to each group's matrix. Unmatched rows get None."""
    results = [None] * len(column)
    row_kinds = kinds.to_numpy(zero_copy_only=False)
    for kind in functions.keys() & set(row_kinds):
        row_indices = np.flatnonzero(row_kinds == kind)
        for row_index, values in zip(
            row_indices, functions[kind](to_matrix(column.take(row_indices)))
        ):
            results[row_index] = values
    return results


def map_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    func: Callable[..., Mapping[str, Values]],
    keep_cols: Sequence[str] | None = None,
    rows_per_call: int = ROWS_PER_CALL,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by applying ``func`` to the Arrow arrays of ``input_cols``.

    The result contains ``keep_cols`` (by default, all non-input columns) followed by the output columns.
    """

    def map_batch(*columns: pa.Array) -> Iterator[tuple[None, Mapping[str, Values]]]:
        yield None, func(*columns)

    return expand_rows(df, input_cols, output_ddl, map_batch, keep_cols, rows_per_call)


def expand_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    func: Callable[..., Iterable[tuple[np.ndarray | None, Mapping[str, Values]]]],
    keep_cols: Sequence[str] | None = None,
    rows_per_call: int = ROWS_PER_CALL,
) -> DataFrame:
    """Like ``map_columns``, but with any number of output rows per input row.

    ``func`` yields pairs: the input row index of each output row, and the output columns.
    """
    input_cols = list(input_cols)
    keep_cols = (
        [name for name in df.columns if name not in input_cols]
        if keep_cols is None
        else list(keep_cols)
    )
    output_schema = StructType.fromDDL(output_ddl)
    output_fields = list(to_arrow_schema(output_schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, rows_per_call):
            for indices, results in func(*(batch[name] for name in input_cols)):
                retained = {
                    name: batch[name] if indices is None else batch[name].take(indices)
                    for name in keep_cols
                }
                computed = {
                    field.name: to_arrow(results[field.name], field.type)
                    for field in output_fields
                }
                yield pa.record_batch({**retained, **computed})

    input_df = df.select(*dict.fromkeys([*keep_cols, *input_cols]))
    return input_df.mapInArrow(
        process_partition,
        StructType([*(input_df.schema[name] for name in keep_cols), *output_schema]),
    )


def deduplicate_locally(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate rows by key within each Arrow batch, without a shuffle.

    This reduces skew ahead of a shuffle with no partial aggregation, such as a stateful operator's,
    which would otherwise send every copy of a heavily duplicated record to one task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_cols)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_rows = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)
