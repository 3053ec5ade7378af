"""Storage for run settings and batch metrics, deduplicated so each batch is stored exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from fitloom.sources.store import DeliveryId, Workspace
from fitloom.sources.tables import RECORD_KEYS

_BATCH_KEY = RECORD_KEYS["batch_log"]
_BUCKET = "run_bucket"
_RUN_BUCKETS = 8


class RunStore:
    """Store for batch records, partitioned by run bucket and sorted by run, plus one settings row per run.

    Files are written after a shuffle on the full batch key, so a very long run is distributed across all
    tasks, while single-run reads still benefit from partition pruning and row group skipping.
    """

    def __init__(self, workspace: Workspace):
        self._batches = workspace.table("batch_metrics", partition_by=[_BUCKET])
        self._settings = workspace.table("run_settings", key=["run_id"])

    def record_settings(self, runs: DataFrame) -> None:
        """Upsert run settings by ``run_id``."""
        self._settings.append(runs)

    def append(self, batches: DataFrame, delivery: DeliveryId = None) -> None:
        """Deduplicate batch records and append those not already stored."""
        new_batches = batches.dropDuplicates(_BATCH_KEY)
        if self._batches.exists():
            # Duplicates share a timestamp, so only stored records within the incoming time range need checking.
            time_range = batches.agg(
                F.min("logged_at").cast("string"), F.max("logged_at").cast("string")
            ).first()
            in_range = col("logged_at").between(
                *(lit(bound).cast("timestamp_ntz") for bound in time_range)
            )
            new_batches = new_batches.join(
                self._batches.read().where(in_range).hint("merge"),
                _BATCH_KEY,
                "left_anti",
            )
        bucketed = new_batches.withColumn(_BUCKET, pmod("run_id", lit(_RUN_BUCKETS)))
        self._batches.append(
            bucketed.sortWithinPartitions(_BUCKET, *_BATCH_KEY), delivery
        )

    def batches(self) -> DataFrame:
        """Return all stored batch records."""
        return self._batches.read().drop(_BUCKET)

    def settings(self) -> DataFrame:
        """Return the current settings of every recorded run."""
        return self._settings.read()

    def read_run(self, run_id: int) -> DataFrame:
        """Return one run's batch records joined with its settings."""
        run_batches = self._batches.read().where(
            (col(_BUCKET) == run_id % _RUN_BUCKETS) & (col("run_id") == run_id)
        )
        return run_batches.drop(_BUCKET).join(self.settings(), "run_id", "left")
