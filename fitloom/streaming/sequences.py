"""Assemble fixed-length sequences from a stream of out-of-order records."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    getbit,
    isnan,
    isnull,
    lit,
    when,
    zip_with,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from fitloom.functions.numeric import integer_divide
from fitloom.operators.batches import deduplicate_locally
from fitloom.operators.sequences import SEQUENCE
from fitloom.plans.bikes import SEQUENCE_LENGTH
from fitloom.sources.store import Workspace
from fitloom.streaming.inputs import stream_table
from fitloom.streaming.runner import (
    TriggerConfig,
    read_or_empty,
    run_stream,
    store_stateful_batch,
)

# Consecutive sequences per state entry: one for each non-sign bit of the bigint bitmask.
_SEQUENCES_PER_BLOCK = 63


def emit_complete_sequences(
    stream_df: DataFrame, group_columns: Sequence[str], order_column: str, length: int
) -> DataFrame:
    """Emit each group's sequence k once records ``k * length + 1`` to ``(k + 1) * length`` have all arrived.

    The remaining columns must be numeric and are returned as arrays sorted by ``order_column``. The state
    buffers the records of incomplete sequences and keeps one bit per emitted sequence, which is enough to drop
    late duplicates. State is keyed by blocks of sequences, so a large group is distributed across many tasks.
    """
    value_fields = [
        field
        for field in stream_df.schema
        if field.name not in (*group_columns, order_column)
    ]
    block_length = length * _SEQUENCES_PER_BLOCK
    index = col(order_column) - 1
    # pandas cannot distinguish null from NaN, so encode both as zero and track them with two flag bits per column.
    flags = [
        predicate(field.name).cast("bigint")
        for field in value_fields
        for predicate in (isnull, isnan)
    ]
    filled_values = [
        coalesce(when(~isnan(field.name), col(field.name)), lit(0))
        for field in value_fields
    ]
    encoded_df = deduplicate_locally(
        stream_df.where(col(order_column) >= 1), [*group_columns, order_column]
    ).select(
        *group_columns,
        integer_divide(index, block_length).alias("block"),
        (index % block_length).alias("slot"),
        sum(flag * 2**bit for bit, flag in enumerate(flags)).alias("flags"),
        *(
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(filled_values, value_fields)
        ),
    )
    array_fields = [
        StructField(field.name, ArrayType(field.dataType))
        for field in encoded_df.drop(*group_columns, "block").schema
    ]
    array_names = [field.name for field in array_fields]

    def update_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        *group_key, block = key
        emitted_mask, *buffered = state.get if state.exists else [0]
        chunks = (
            [*pdf_iter, dict(zip(array_names, buffered))]
            if any(buffered)
            else list(pdf_iter)
        )
        slots, first_indices = np.unique(
            np.concatenate([chunk["slot"] for chunk in chunks]), return_index=True
        )
        columns = [
            np.concatenate([chunk[name] for chunk in chunks])[first_indices]
            for name in array_names
        ]
        sequence_ids = slots // length
        is_new = emitted_mask >> sequence_ids & 1 == 0
        is_complete = np.bincount(sequence_ids)[sequence_ids] == length
        completed_ids = sequence_ids[is_new & is_complete][::length]
        pending = (column[is_new & ~is_complete].tolist() for column in columns)
        state.update((emitted_mask | int((1 << completed_ids).sum()), *pending))
        if len(completed_ids):
            arrays = (
                list(column[is_new & is_complete].reshape(-1, length))
                for column in columns
            )
            yield pd.DataFrame(
                dict(
                    zip(
                        output_schema.names,
                        [
                            *group_key,
                            block * _SEQUENCES_PER_BLOCK + completed_ids,
                            *arrays,
                        ],
                    )
                )
            )

    def restore_nulls_and_nans(field_index: int, field: StructField) -> Column:
        def decode_value(value: Column, flag_bits: Column) -> Column:
            is_null, is_nan = (
                getbit(flag_bits, lit(2 * field_index + offset)) == 1
                for offset in (0, 1)
            )
            return when(is_nan, lit(math.nan).try_cast(field.dataType)).when(
                ~is_null, value
            )

        return zip_with(field.name, "flags", decode_value).alias(field.name)

    output_schema = StructType(
        [
            *(stream_df.schema[name] for name in group_columns),
            StructField(SEQUENCE, LongType()),
            *array_fields,
        ]
    )
    state_schema = StructType([StructField("emitted", LongType()), *array_fields])
    sequences_df = encoded_df.groupBy(*group_columns, "block").applyInPandasWithState(
        update_state, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
    return sequences_df.select(
        *group_columns,
        SEQUENCE,
        *(restore_nulls_and_nans(i, field) for i, field in enumerate(value_fields)),
    )


def stream_bike_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    length: int = SEQUENCE_LENGTH,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each station's 24-hour sequences to ``sequences`` as they become complete.

    Sequence boundaries are based on the record number, so a missing record blocks only its own sequence.
    """
    workspace = Workspace(spark, out_dir, "stream_bike_sequences")
    column_mapping = {
        "temperature": "temperatures",
        "weathersit": "weather",
        "cnt": "targets",
    }
    hours_df = stream_table(spark, data_dir, "bike_hours", pace.files_per_batch).select(
        "station_id", "instant", *column_mapping
    )
    sequences_df = emit_complete_sequences(
        hours_df, ["station_id"], "instant", length
    ).withColumnsRenamed(column_mapping)
    sequences_table = workspace.table("sequences")
    run_stream(
        sequences_df, workspace, partial(store_stateful_batch, sequences_table), pace
    )
    return read_or_empty(sequences_table, sequences_df)
