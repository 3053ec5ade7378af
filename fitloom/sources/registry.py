"""Model loading from checkpoint tables, and a registry of the latest checkpoint per run.

Checkpoint tables use the ``saved_models`` schema. Recency is determined by ``saved_at``, with ties
broken by the higher ``checkpoint_id``.
"""

import time
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    concat,
    desc,
    flatten,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from fitloom.functions.vectors import total
from fitloom.learning.model import (
    LAYERS_TYPE,
    MAX_MODEL_VALUES,
    VALUE_FIELDS,
    CheckpointError,
    Model,
)
from fitloom.operators.joins import join_lookup
from fitloom.sources.store import WIDE_ROW_OPTIONS, StoredTable
from fitloom.sources.tables import read_table

RUN_KEY = ["project", "run_name"]
RECENCY_COLUMNS = ["saved_at", "checkpoint_id"]

_CHECKPOINT_FIELDS = pa.schema(
    {
        "checkpoint_id": pa.int64(),
        "project": pa.string(),
        "run_name": pa.string(),
        "epoch_no": pa.int32(),
        "saved_at": pa.timestamp("us"),
        "layers": LAYERS_TYPE,
    }
)


class Checkpoint(NamedTuple):
    """A model with the project, run and epoch that produced it."""

    project: str
    run_name: str
    epoch_no: int
    model: Model


def read_checkpoints(
    spark: SparkSession,
    data_dir: str,
    registry: str | None,
    table: str = "saved_models",
) -> DataFrame:
    """Read checkpoints from the ``registry`` directory if given, otherwise from an input table."""
    return (
        ModelRegistry(spark, registry).read()
        if registry
        else read_table(spark, data_dir, table)
    )


def new_run_name() -> str:
    """Generate a run name from the current UTC timestamp, with microsecond precision."""
    return f"{datetime.now(UTC):%Y-%m-%d_%H-%M-%S.%f}"


def load_latest(checkpoints: DataFrame, project: str) -> Model:
    """Load a project's latest model."""
    return load_latest_checkpoint(checkpoints, project).model


def load_latest_checkpoint(checkpoints: DataFrame, project: str) -> Checkpoint:
    """Load a project's latest checkpoint, fetching the model parameters for that row only."""
    project_checkpoints = checkpoints.where(col("project") == project)
    latest = (
        project_checkpoints.drop("layers").orderBy(*map(desc, RECENCY_COLUMNS)).first()
    )
    if latest is None:
        raise CheckpointError(f"project {project!r} has no checkpoint")
    (model,) = _fetch_models(
        project_checkpoints, project, [latest.checkpoint_id]
    ).values()
    return Checkpoint(project, latest.run_name, latest.epoch_no, model)


def load_in_groups(
    checkpoints: DataFrame, project: str, group_size: int = 1024
) -> Iterator[dict[int, Model]]:
    """Yield all of a project's models, keyed by checkpoint ID, in groups small enough to broadcast."""
    project_checkpoints = checkpoints.where(col("project") == project)
    group_ids = []
    n_values = 0
    for checkpoint_id, model_size in project_checkpoints.select(
        "checkpoint_id", _n_values()
    ).toLocalIterator():
        if group_ids and (
            len(group_ids) == group_size or n_values + model_size > MAX_MODEL_VALUES
        ):
            yield _fetch_models(project_checkpoints, project, group_ids)
            group_ids, n_values = [], 0
        group_ids.append(checkpoint_id)
        n_values += model_size
    if group_ids:
        yield _fetch_models(project_checkpoints, project, group_ids)


def _fetch_models(
    checkpoints: DataFrame, project: str, ids: Sequence[int]
) -> dict[int, Model]:
    """Collect models to the driver. Oversized models are nulled out on the executors and raise ``CheckpointError``."""
    layers_within_limit = when(_n_values() <= MAX_MODEL_VALUES, col("layers"))
    selected = checkpoints.where(col("checkpoint_id").isin(*ids)).select(
        "checkpoint_id", layers_within_limit
    )
    models = {}
    for checkpoint_id, layers in zip(*selected.toArrow().columns):
        name = f"checkpoint {checkpoint_id} of project {project!r}"
        if not layers.is_valid:
            raise CheckpointError(
                f"{name} has more than {MAX_MODEL_VALUES} values and cannot be broadcast"
            )
        models[checkpoint_id.as_py()] = Model.from_layers(layers, name)
    return models


def _n_values() -> Column:
    return total(transform(_value_arrays(VALUE_FIELDS), lambda values: size(values)))


def _value_arrays(fields: Sequence[str]) -> Column:
    """Return the non-null arrays in the given fields of a checkpoint's layers."""
    return array_compact(concat(*(f"layers.{field}" for field in fields)))


class ModelRegistry(StoredTable):
    """Registry of the latest checkpoint per run, including its full model parameters.

    Checkpoints are selected by recency, so publishing is idempotent and order-independent.
    An incomplete publish is never visible to readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            key=RUN_KEY,
            newest_by=RECENCY_COLUMNS,
            options=WIDE_ROW_OPTIONS,
        )
        self._moments = StoredTable(
            spark, f"{self.path}/moments", key=[*RUN_KEY, "column_name"]
        )

    def publish(self, checkpoints: DataFrame) -> None:
        """Upsert each run's latest checkpoint, unless the registry already has the same or a newer one."""
        latest = checkpoints.groupBy(*RUN_KEY).agg(
            F.max(struct(*RECENCY_COLUMNS)).alias("offered")
        )
        if self.exists():
            existing = self.read().select(
                *RUN_KEY, struct(*RECENCY_COLUMNS).alias("held")
            )
            latest = latest.join(existing, RUN_KEY, "left").where(
                isnull("held") | (col("offered") > col("held"))
            )
        updates = checkpoints.join(
            latest.select(*RUN_KEY, "offered.*"),
            [*RUN_KEY, *RECENCY_COLUMNS],
            "left_semi",
        )
        self.append(updates.dropDuplicates(RUN_KEY).select(*checkpoints.columns))

    def save(
        self, checkpoints: Sequence[Checkpoint], after: datetime = datetime.min
    ) -> None:
        """Save new checkpoints, setting ``saved_at`` to now or just after ``after``, whichever is later."""
        saved_at = max(
            datetime.now(UTC).replace(tzinfo=None), after + timedelta(microseconds=1)
        )
        rows = [
            {
                **ckpt._asdict(),
                "checkpoint_id": checkpoint_id,
                "saved_at": saved_at,
                "layers": ckpt.model.to_layers(),
            }
            for checkpoint_id, ckpt in enumerate(checkpoints, time.time_ns())
        ]
        self.append(pa.Table.from_pylist(rows, _CHECKPOINT_FIELDS))

    def promote(self, checkpoint: Checkpoint, moments: DataFrame | None = None) -> None:
        """Store any input ``moments``, then save the model as its project's latest regardless of other timestamps."""
        if moments is not None:
            run_cols = {
                "project": lit(checkpoint.project),
                "run_name": lit(checkpoint.run_name),
            }
            self._moments.append(moments.withColumns(run_cols))
        max_saved_at = None
        if self.exists():
            existing = self.read().where(col("project") == checkpoint.project)
            max_saved_at = existing.agg(F.max("saved_at")).toArrow()[0][0].as_py()
        self.save([checkpoint], max_saved_at or datetime.min)

    def moments_of(self, checkpoint: Checkpoint) -> DataFrame:
        """Return the ``compute_column_moments`` statistics used to scale a promoted model's inputs."""
        run_filter = (col("project") == checkpoint.project) & (
            col("run_name") == checkpoint.run_name
        )
        if (
            not self._moments.exists()
            or self._moments.read().where(run_filter).isEmpty()
        ):
            raise CheckpointError(
                f"{checkpoint.model.name} was published without the scaling of its inputs"
            )
        return self._moments.read().where(run_filter)

    def read(self) -> DataFrame:
        """Read the checkpoints, raising ``CheckpointError`` if the registry is empty."""
        if not self.exists():
            raise CheckpointError(
                f"there is no checkpoint: the registry at {self.path} is empty"
            )
        return super().read()

    def latest(self, project: str) -> Model:
        """Load a project's latest model."""
        return load_latest(self.read(), project)

    def summary(self) -> DataFrame:
        """Return each run's checkpoint metadata, parameter statistics and whether it is its project's latest."""
        with_params = self.read().withColumn(
            "_values", array_compact(flatten(_value_arrays(["weight", "bias"])))
        )
        run_stats = with_params.select(
            *RUN_KEY,
            "checkpoint_id",
            "epoch_no",
            "saved_at",
            size("_values").cast("bigint").alias("n_params"),
            aggregate("_values", lit(0.0), lambda acc, x: acc + F.abs(x)).alias(
                "abs_sum"
            ),
        )
        latest_per_project = (
            self.read()
            .groupBy("project")
            .agg(F.max(struct(*RECENCY_COLUMNS)).alias("_newest"))
        )
        is_latest = (struct(*RECENCY_COLUMNS) == col("_newest")).alias("is_latest")
        joined = join_lookup(run_stats, latest_per_project, ["project"])
        return joined.select(
            *RUN_KEY,
            "checkpoint_id",
            "epoch_no",
            "saved_at",
            is_latest,
            "n_params",
            "abs_sum",
        )
