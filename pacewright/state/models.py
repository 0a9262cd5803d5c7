"""Click model state tables, with one snapshot per update."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewright.functions.clock import add_seconds
from pacewright.operators.feedback import DIM, aggregate_batches_with_rejects
from pacewright.operators.linucb import linucb_history, linucb_step
from pacewright.operators.models import MODEL_SCHEMA, export_models, import_models
from pacewright.operators.timeline import filter_at_timestamp, filter_time_range, within
from pacewright.session import run_together, small_arrow_batches
from pacewright.sources.folders import Folder
from pacewright.sources.partitioned import PartitionedTable, SnapshotTable
from pacewright.sources.snapshots import ExpiringSnapshots
from pacewright.sources.tables import SCHEMAS
from pacewright.sources.warehouse import Named, CatalogSnapshotTable

# Reads feedback from a start timestamp (None for the beginning) through an end timestamp.
FeedbackReader = Callable[[str | None, str], DataFrame]


def rejected_schema(log: str = "feedback") -> str:
    return f"{SCHEMAS[log]}, status string, n_copies bigint"


class ModelTable(ExpiringSnapshots):
    """Base class for model snapshot tables. Updates write invalid feedback to ``rejected``."""

    dim: int
    rejected: PartitionedTable | ExpiringSnapshots

    def start_for(self, ts: str) -> tuple[DataFrame, str | None]:
        """Return the snapshot strictly before ``ts`` and its feedback watermark.

        The watermark is the timestamp of the latest feedback batch applied to that snapshot.
        """
        snapshot_df = self.snapshot(self.predecessor(ts))
        row = snapshot_df.selectExpr("feedback_ts", "size(param_b) AS dim").first()
        if row and row.dim != self.dim:
            raise ValueError(
                f"the stored models have dimension {row.dim}, not {self.dim}"
            )
        return snapshot_df, row.feedback_ts if row else None

    def fold_waiting_batches(
        self, catalog_df: DataFrame, read_feedback: FeedbackReader, ts: str
    ) -> None:
        """Apply all feedback batches after the previous snapshot's watermark, through ``ts``."""
        previous_df, watermark = self.start_for(ts)
        self._update(
            catalog_df,
            filter_time_range(read_feedback(watermark, ts), after=watermark),
            ts,
            previous_df,
            watermark,
        )

    def fold_batch(self, catalog_df: DataFrame, batch_df: DataFrame, ts: str) -> None:
        """Apply the given feedback batch regardless of the watermark."""
        self._update(catalog_df, batch_df, ts, *self.start_for(ts))

    def run_versions(
        self,
        catalog_df: DataFrame,
        read_feedback: FeedbackReader,
        versions: Sequence[str],
    ) -> None:
        """Like :meth:`fold_waiting_batches`, for successive catalog versions in a single query."""
        if not versions:
            return
        previous_df, watermark = self.start_for(versions[0])
        pending_df = filter_time_range(
            read_feedback(watermark, versions[-1]), after=watermark
        )
        batches, rejected_df = aggregate_batches_with_rejects(pending_df, self.dim)
        history_df = linucb_history(
            catalog_df, batches, previous_df, versions, watermark, self.dim
        )
        with small_arrow_batches(self.spark):
            run_together(
                self.spark,
                lambda: self.replace(history_df),
                lambda: self.rejected.replace(rejected_df, batches.stamps),
            )

    def rebuild_after(
        self,
        ts: str,
        catalog_df: DataFrame,
        read_feedback: FeedbackReader,
        versions: Sequence[str],
    ) -> None:
        """Invalidate all snapshots after ``ts`` and recompute the subsequent ``versions``.

        Nothing is modified if the models in effect at ``ts`` have expired or have the wrong
        dimension.
        """
        self.start_for(add_seconds(ts, 1))
        self.clear({*within(self.partitions(), after=ts)} - {*versions})
        self.run_versions(catalog_df, read_feedback, versions)

    def _update(
        self,
        catalog_df: DataFrame,
        log: DataFrame,
        ts: str,
        previous_df: DataFrame,
        watermark: str | None,
    ) -> None:
        batches, rejected_df = aggregate_batches_with_rejects(log, self.dim)
        watermark = max(filter(None, [watermark, *batches.stamps]), default=None)
        models_df = linucb_step(
            filter_at_timestamp(catalog_df, ts), batches.sums, previous_df, self.dim
        )
        snapshot_df = models_df.withColumn(
            "feedback_ts", F.lit(watermark).cast("string")
        )
        with small_arrow_batches(self.spark):
            run_together(
                self.spark,
                lambda: self.write_snapshot(snapshot_df, ts),
                lambda: self.rejected.replace(rejected_df, batches.stamps),
            )


class ModelState(SnapshotTable, ModelTable):
    """A model table stored in a state folder, alongside a table of rejected ``log`` rows."""

    def __init__(
        self,
        folder: Folder,
        dim: int = DIM,
        table: str = "linucb_state",
        log: str = "feedback",
    ):
        super().__init__(folder / table, MODEL_SCHEMA)
        self.rejected = PartitionedTable(
            folder / f"rejected_{log}", rejected_schema(log), "ts"
        )
        self.dim = dim


class CatalogModelState(CatalogSnapshotTable, ModelTable):
    """A model table stored in the warehouse, in the text format of the corresponding input table.

    Rejected ``log`` rows are written to a table with the suffix ``_rejected``.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: Named,
        dim: int = DIM,
        schema_name: str = "linucb_state",
        log: str = "feedback",
    ):
        super().__init__(spark, table, SCHEMAS[schema_name])
        self.dim = dim
        self._log = log

    @cached_property
    def rejected(self) -> CatalogSnapshotTable:
        table_name = Named(f"{self.table.name}_rejected")
        return CatalogSnapshotTable(self.spark, table_name, rejected_schema(self._log))

    def _encode(self, df: DataFrame) -> DataFrame:
        return export_models(df)

    def _decode(self, stored_df: DataFrame) -> DataFrame:
        return import_models(stored_df, self.dim)
