"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs. In every shuffle, merge groups of ``fan_in`` partitions (the ``team``
column) exchange and merge runs, as in a binomial reduction. As a group grows, it splits its digest range among its
members, so each range has its own tree and no node, including a root, holds much more than one partition of data. A run
has one entry per distinct text regardless of its duplicate count, and the texts themselves are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    unhex,
    when,
    xxhash64,
)

from fitloom.llm.documents import (
    drop_rows,
    join_on_row_key,
    row_key_columns,
    sanitized_text,
)
from fitloom.llm.joins import skew_join_groups
from fitloom.llm.ragged import Ragged
from fitloom.session import materialize, materialize_with_count, materialize_with_metric

FAN_IN = 4

# Each node merges its digest range in 16 slices, one at a time.
_SLICE_BITS = 4

# Entries are compared as raw bytes: first by text key, then by priority so that the surviving row sorts first.
_TEXT_KEY_DTYPE = np.dtype(
    [("digest", ">u8", 4), ("witness", ">i8"), ("n_bytes", ">i4")]
)
_SURVIVOR_DTYPE = np.dtype(
    [
        ("lacks_id", "?"),
        ("shortness", ">u4"),
        ("ordered_id", ">u8"),
        ("text_hash", ">i8"),
    ]
)
_ENTRY_DTYPE = np.dtype(
    [("text", _TEXT_KEY_DTYPE), ("keeper", _SURVIVOR_DTYPE), ("group_size", ">i8")]
)
_SIGN_BIT = np.uint64(2**63)

_RUNS_SCHEMA = "team long, prefix long, run binary"
_GROUPS_SCHEMA = "digest binary, witness long, n_bytes int, keep_id long, keep_hash long, group_size long"


def find_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace, and select one survivor per group.

    The survivor is the row whose original text has the most code points; ties go to the smallest id. Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text without whitespace) and
    ``text_hash`` for every input row. ``fan_in``, a power of two, is the number of partitions merged per shuffle.

    Null, empty and blank texts form one group, and long texts are hashed in full. A row with a null id survives only if
    all ids in its group are null. Duplicate rows are all counted and get the same result. Empty input returns no rows.
    """
    texts = docs.select(*row_key_columns(), sanitized_text())
    texts = texts.withColumn("bare", regexp_replace("text", r"[\x20\x09-\x0D]+", ""))
    digests, n_rows = materialize_with_count(
        texts.select(
            "doc_id",
            "text_hash",
            length("text").alias("n_chars"),
            unhex(sha2("bare", 256)).alias("digest"),
            xxhash64("bare").alias("witness"),
            octet_length("bare").alias("n_bytes"),
        )
    )
    groups = materialize(merge_digest_runs(digests, fan_in))
    is_unique = isnull("group_size")
    is_survivor = col("doc_id").eqNullSafe(col("keep_id")) & (
        col("text_hash") == col("keep_hash")
    )
    return skew_join_groups(
        digests, groups, _TEXT_KEY_DTYPE.names, "group_size", n_rows
    ).select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | is_survivor).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, preserving all columns.

    Rows that share both id and text are also deduplicated.
    """
    duplicates = find_exact_duplicates(docs, fan_in).where(col("group_size") > 1)
    duplicate_keys = (
        duplicates.groupBy("doc_id", "text_hash", "kept")
        .count()
        .where(~col("kept") | (col("count") > 1))
    )
    duplicate_keys, n_repeated_survivors = materialize_with_metric(
        duplicate_keys, count_if("kept")
    )
    unique_docs = drop_rows(docs, duplicate_keys)
    if not n_repeated_survivors:
        return unique_docs
    return unique_docs.union(
        join_on_row_key(
            docs, duplicate_keys.where("kept"), n_repeated_survivors, "semi"
        ).dropDuplicates(["doc_id", "text"])
    )


def merge_digest_runs(digests: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Reduce a materialized table of digests to the survivor and size of each group of two or more rows.

    To guard against hash collisions, digest matches are verified at every level before an id is discarded: entries
    merge only if the text lengths and a second, independent hash (``witness``) also match.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two, at least 2")
    bits_per_level = fan_in.bit_length() - 1
    n_levels = max(
        1, math.ceil((digests.rdd.getNumPartitions() - 1).bit_length() / bits_per_level)
    )

    def build_leaf_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _partition_run(
                _merge_entries(_rows_to_entries(batch)),
                TaskContext.get().partitionId() // fan_in,
                bits_per_level,
            )

    def make_merge_func(level: int):
        def merge(runs_table: pa.Table) -> pa.Table:
            merge_group = runs_table["team"][0].as_py() // fan_in
            return pa.table(
                _partition_run(
                    _merge_entries(_unpack_runs(runs_table)),
                    merge_group,
                    (level + 1) * bits_per_level,
                )
            )

        return merge

    def merge_root(runs_table: pa.Table) -> pa.Table:
        entries = _merge_entries(_unpack_runs(runs_table))
        return _to_groups_table(entries[entries["group_size"] > 1])

    runs = digests.mapInArrow(build_leaf_runs, _RUNS_SCHEMA)
    for level in range(1, n_levels):
        runs = runs.groupBy("team", "prefix").applyInArrow(
            make_merge_func(level), _RUNS_SCHEMA
        )
    # Scan partitioning can change as executors are added or removed, so the root combines all remaining merge groups.
    return runs.groupBy("prefix").applyInArrow(merge_root, _GROUPS_SCHEMA)


def _rows_to_entries(batch: pa.RecordBatch) -> np.ndarray:
    entries = np.ones(batch.num_rows, _ENTRY_DTYPE)
    text_key = entries["text"]
    survivor = entries["keeper"]
    text_key["digest"] = Ragged.from_bytes(batch["digest"], ">u8").values.reshape(-1, 4)
    text_key["witness"], text_key["n_bytes"] = batch["witness"], batch["n_bytes"]
    survivor["lacks_id"] = batch["doc_id"].is_null()
    survivor["shortness"] = ~batch["n_chars"].to_numpy().view(np.uint32)
    survivor["ordered_id"] = (
        batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ _SIGN_BIT
    )
    survivor["text_hash"] = batch["text_hash"]
    return entries


def _unpack_runs(runs_table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(runs_table["run"].to_pylist()), _ENTRY_DTYPE)


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Return a sorted run with one survivor per text key. The stable sort detects and merges presorted runs."""
    entries = np.sort(entries.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable").view(
        _ENTRY_DTYPE
    )
    is_first = np.ones(len(entries), bool)
    is_first[1:] = entries["text"][1:] != entries["text"][:-1]
    run = entries[is_first]
    run["group_size"] = np.add.reduceat(entries["group_size"], np.flatnonzero(is_first))
    return run


def _partition_run(
    run: np.ndarray, merge_group: int, member_bits: int
) -> pa.RecordBatch:
    """Partition a run by digest prefix into slices for each member of the next merge group."""
    leading_bits = run["text"]["digest"][:, 0] >> np.uint64(
        64 - member_bits - _SLICE_BITS
    )
    prefixes, starts = np.unique(leading_bits, return_index=True)
    slices = pa.array(
        [run[start:end].tobytes() for start, end in pairwise([*starts, len(run)])],
        pa.binary(),
    )
    return pa.record_batch(
        {
            "team": np.full(len(slices), merge_group),
            "prefix": prefixes.astype(np.int64),
            "run": slices,
        }
    )


def _to_groups_table(entries: np.ndarray) -> pa.Table:
    text_key = entries["text"]
    survivor = entries["keeper"]
    return pa.table(
        {
            "digest": pa.array(
                [digest.tobytes() for digest in text_key["digest"]], pa.binary()
            ),
            "witness": text_key["witness"].astype(np.int64),
            "n_bytes": text_key["n_bytes"].astype(np.int32),
            "keep_id": pa.array(
                (survivor["ordered_id"] ^ _SIGN_BIT).view(np.int64),
                mask=survivor["lacks_id"].copy(),
            ),
            "keep_hash": survivor["text_hash"].astype(np.int64),
            "group_size": entries["group_size"].astype(np.int64),
        }
    )
