"""Job output tables with atomic, idempotent writes.

Each write is an ordinary Spark write into a new ``commit=...`` subdirectory, followed by a commit
marker that records its schema and layout. Readers see only committed directories, starting from the
last full replacement. No files are overwritten or deleted, so a failed write cannot corrupt earlier
results. Each table supports only one writer at a time.
"""

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, max_by, struct, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fitloom.functions.numeric import integer_divide
from fitloom.functions.validation import REASON_COLUMN
from fitloom.session import materialize, new_scratch_path
from fitloom.sources import filesystem

_logger = logging.getLogger(__name__)

COMMIT = "commit"
KEY_RANGE = "key_range"
_COMMIT_MARKER = "_COMMITTED"
_FIRST_COMMIT_NUMBER = "0000000001"

# Parquet options that keep row groups small to limit task memory when individual rows are large.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(32 * 2**20),
    "parquet.block.row.count.limit": "64",
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}

DeliveryId = str | int | None


class _Commit(NamedTuple):
    """The components of a commit directory name."""

    number: str
    kind: str
    delivery: str
    attempt: str


class _Layout(NamedTuple):
    """Table layout metadata stored alongside the schema in a commit marker."""

    key: list[str]
    newest_by: list[str]
    range_size: int | None


class StoredTable:
    """A Parquet table stored as a directory of commits.

    Writes accept a DataFrame, or an Arrow table for data that is already on the driver, such as
    model parameters. The optional ``delivery`` ID is an idempotency key: a write is skipped if its
    ID has already been committed, so it is safe to retry after a failure.

    A table with a ``key`` has one current row per key, so appends are upserts. Reads return the row
    with the greatest ``newest_by`` for each key (last write wins by default), and commits are compacted
    once there are more than ``compact_after``. With a ``range_size``, the table is range-partitioned on
    its first key column, which must be an integer. Each range is read and compacted independently, so
    the cost of an upsert depends only on the affected ranges. Only writers need these arguments;
    readers need just the path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        key: Sequence[str] = (),
        newest_by: Sequence[str] = (COMMIT,),
        compact_after: int = 32,
        range_size: int | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = list(partition_by)
        self._options = dict(options or {})
        self._layout = _Layout(list(key), list(newest_by), range_size)
        self._compact_after = compact_after
        self._known_commits: list[_Commit] = []
        self._known_ranges: list[list[int]] = []
        self._commits_of_range: dict[int, list[_Commit]] = defaultdict(list)

    def append(self, data: DataFrame | pa.Table, delivery: DeliveryId = None) -> None:
        """Append rows, or upsert them if the table has a key. Keys must be unique within ``data``."""
        self._commit(data, "add", delivery)
        if self._layout.range_size:
            affected_ranges = self._ranges_by_commit()[-1]
            if ranges_to_compact := [
                n
                for n in affected_ranges
                if len(self._commits_of_range[n]) > self._compact_after
            ]:
                self._commit(self.read_ranges(ranges_to_compact), "fold", None)
        elif (
            self._layout.key
            and len(self._live(self._known_commits)) > self._compact_after
        ):
            self.replace(self.read())

    def replace(
        self, data: DataFrame | pa.Table, delivery: DeliveryId = None
    ) -> "StoredTable":
        """Atomically replace the table's contents with ``data``."""
        self._commit(data, "full", delivery)
        return self

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes do not affect the returned DataFrame."""
        return self._scan(self.folders())

    def read_ranges(self, range_ids: Iterable[int]) -> DataFrame:
        """Return the current rows in the given key ranges, without listing or opening other ranges' files."""
        return self._scan(self._range_folders(range_ids))

    def ranges_of(self, delivery: str | int) -> list[int]:
        """Return the key ranges written under the given delivery ID."""
        return self._ranges_by_commit()[
            [commit.delivery for commit in self._commits()].index(str(delivery))
        ]

    def read_delivery(self, delivery: str | int) -> DataFrame:
        """Return the rows written under the given delivery ID."""
        return self._scan(
            [
                self._folder(commit)
                for commit in self._commits()
                if commit.delivery == str(delivery)
            ]
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._commits())

    def has_delivery(self, delivery: str | int) -> bool:
        """Return whether a write with the given delivery ID has been committed."""
        return any(commit.delivery == str(delivery) for commit in self._commits())

    def folders(self) -> list[str]:
        """Return the directories that contain the current rows, for tools that read the files directly."""
        if self.exists() and self._marker()[1].range_size:
            return self._range_folders(set().union(*self._ranges_by_commit()))
        return [self._folder(commit) for commit in self._live(self._commits())]

    def _commit(
        self, data: DataFrame | pa.Table, kind: str, delivery: DeliveryId
    ) -> None:
        delivery_id = "" if delivery is None else str(delivery)
        if not re.fullmatch(r"\w*", delivery_id, re.ASCII):
            raise ValueError(
                f"a delivery name may hold only letters, digits and underscores, not {delivery_id!r}"
            )
        commits = self._commits()
        if delivery_id and any(commit.delivery == delivery_id for commit in commits):
            return
        commit = _Commit(
            self._next_number or _FIRST_COMMIT_NUMBER,
            kind,
            delivery_id,
            uuid.uuid4().hex[:8],
        )
        commit_dir = self._folder(commit)
        if isinstance(data, pa.Table):
            schema = from_arrow_schema(data.schema, prefer_timestamp_ntz=True)
            buffer = pa.BufferOutputStream()
            pq.write_table(data, buffer, use_dictionary=False)
            filesystem.write_bytes(
                self.spark,
                f"{commit_dir}/part-00000.parquet",
                buffer.getvalue().to_pybytes(),
            )
        else:
            schema = data.schema
            partition_by = self._partition_by
            if self._layout.range_size:
                key_range = integer_divide(
                    col(self._layout.key[0]), self._layout.range_size
                )
                data = data.withColumn(KEY_RANGE, key_range)
                partition_by = [KEY_RANGE, *partition_by]
            data.write.options(**self._options).parquet(
                commit_dir, partitionBy=partition_by
            )
        marker = {"schema": schema.jsonValue(), "layout": self._layout._asdict()}
        filesystem.write_bytes(
            self.spark, f"{commit_dir}/{_COMMIT_MARKER}", json.dumps(marker).encode()
        )
        commits.append(commit)

    def _commits(self) -> list[_Commit]:
        """Return all commits, oldest first. The first call lists them all; later calls check only for new ones."""
        commits = self._known_commits
        while markers := filesystem.glob(
            self.spark,
            f"{self.path}/{COMMIT}={self._next_number or ''}*/{_COMMIT_MARKER}",
        ):
            commits += (
                _Commit(*marker.split("/")[-2].removeprefix(f"{COMMIT}=").split("-"))
                for marker in markers
            )
        return commits

    @property
    def _next_number(self) -> str | None:
        return (
            f"{int(self._known_commits[-1].number) + 1:010d}"
            if self._known_commits
            else None
        )

    def _ranges_by_commit(self) -> list[list[int]]:
        """Return each commit's key ranges, updating the range-to-commits index with any new commits."""
        for commit in self._commits()[len(self._known_ranges) :]:
            range_dirs = filesystem.glob(
                self.spark, f"{self._folder(commit)}/{KEY_RANGE}=*"
            )
            self._known_ranges.append(
                [int(range_dir.rpartition("=")[2]) for range_dir in range_dirs]
            )
            if commit.kind == "full":
                self._commits_of_range.clear()
            for range_id in self._known_ranges[-1]:
                previous_commits = (
                    self._commits_of_range[range_id] if commit.kind == "add" else []
                )
                self._commits_of_range[range_id] = [*previous_commits, commit]
        return self._known_ranges

    def _range_folders(self, range_ids: Iterable[int]) -> list[str]:
        self._ranges_by_commit()
        return [
            f"{self._folder(commit)}/{KEY_RANGE}={n}"
            for n in range_ids
            for commit in self._commits_of_range[n]
        ]

    @staticmethod
    def _live(commits: list[_Commit]) -> list[_Commit]:
        last_full_index = max(
            (index for index, commit in enumerate(commits) if commit.kind == "full"),
            default=0,
        )
        return commits[last_full_index:]

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{COMMIT}={'-'.join(commit)}"

    def _marker(self) -> tuple[StructType, _Layout]:
        """Read the schema and layout from the marker of the latest known commit."""
        marker = json.loads(
            filesystem.read_bytes(
                self.spark, f"{self._folder(self._known_commits[-1])}/{_COMMIT_MARKER}"
            )
        )
        return StructType.fromJson(marker["schema"]), _Layout(
            *map(marker["layout"].get, _Layout._fields)
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not self._known_commits:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        schema, layout = self._marker()
        read_schema = StructType([*schema]).add(COMMIT, "string")
        df = self.spark.read.load(paths, "parquet", read_schema, basePath=self.path)
        if (
            layout.key
            and len({path.partition(f"/{KEY_RANGE}=")[0] for path in paths}) > 1
        ):
            # Aggregate each column separately, rather than as a struct, to preserve column pruning.
            ordering = struct(*layout.newest_by)
            latest_values = (
                max_by(name, ordering).alias(name)
                for name in schema.names
                if name not in layout.key
            )
            df = df.groupBy(*layout.key).agg(*latest_values)
        return df.select(*(f"`{name}`" for name in schema.names))


class Workspace:
    """A job's output directory, containing its named tables.

    Without ``out_dir``, the job gets a new directory under the cluster's shared directory. Reuse the
    same ``out_dir`` to replace a job's results or to resume an interrupted job.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str | None = None, job_name: str = "job"
    ):
        self.spark = spark
        self.root = (out_dir or new_scratch_path(spark, job_name)).rstrip("/")
        _logger.info("tables are kept in %s", self.root)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table(self, name: str, **layout) -> StoredTable:
        """Return the named table, forwarding ``layout`` to ``StoredTable``."""
        return StoredTable(self.spark, self.path(name), **layout)

    def deliver(self, name: str, df: DataFrame, **layout) -> DataFrame:
        """Replace the named table's contents with ``df`` and read them back."""
        return self.table(name, **layout).replace(df).read()

    def set_aside(
        self, name: str, df: DataFrame, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Quarantine rows with a non-null ``reason`` and return the valid rows without that column.

        The named table stores each rejected row's reason and the given ``columns`` (all by default).
        """
        rejected_df = df.where(isnotnull(REASON_COLUMN))
        self.table(name).replace(
            rejected_df.select(*columns, REASON_COLUMN) if columns else rejected_df
        )
        return df.where(isnull(REASON_COLUMN)).drop(REASON_COLUMN)

    def sift(
        self, name: str, parsed_df: DataFrame, debug_columns: Sequence[str]
    ) -> DataFrame:
        """Quarantine rows like ``set_aside``, materializing them first so expensive parsing runs only once.

        The ``debug_columns``, such as the raw text, are kept only for rejected rows.
        """
        return self.set_aside(name, materialize_parsed(parsed_df, debug_columns)).drop(
            *debug_columns
        )


def materialize_parsed(
    parsed_df: DataFrame,
    debug_columns: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize parsed rows, setting ``debug_columns`` to null for rows with no rejection ``reason``."""
    trimmed_df = parsed_df.withColumns(
        {
            column: when(isnotnull(REASON_COLUMN), col(column))
            for column in debug_columns
        }
    )
    return materialize(trimmed_df, options=options)
