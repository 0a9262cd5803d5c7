"""State table of deduplicated delivery reports."""

from pyspark.sql import DataFrame

from pacewright.operators.frames import aggregate
from pacewright.operators.input_checks import IS_VALID_REPORT, merge_reports
from pacewright.session import run_together
from pacewright.sources.folders import Folder
from pacewright.sources.merged import MergedTable
from pacewright.sources.tables import SCHEMAS


class ConsumptionTable(MergedTable):
    """Stores one count per campaign, bucket and slot, merging duplicate and late reports."""

    def __init__(self, folder: Folder):
        super().__init__(
            folder / "consumption", SCHEMAS["consumption"], "ds", merge_reports
        )
        quarantine_schema = f"{SCHEMAS['consumption']}, n_copies bigint"
        self.quarantine = MergedTable(
            folder / "consumption_quarantine",
            quarantine_schema,
            "ds",
            _deduplicate_rejected,
        )

    def load(self, reports_df: DataFrame, load_id: str | int) -> None:
        """Upsert one load, quarantining reports with a missing key or a null or negative count.

        The quarantine table is keyed on all report columns and keeps the maximum ``n_copies`` seen
        in any one load, so it does not grow when reports are replayed in different batches.
        """
        rejected_df = reports_df.filter(f"NOT {IS_VALID_REPORT}")
        rejected_counts_df = aggregate(
            rejected_df, reports_df.columns, "count(*) AS n_copies"
        )
        run_together(
            reports_df.sparkSession,
            lambda: self.upsert(reports_df.filter(IS_VALID_REPORT), load_id),
            lambda: self.quarantine.upsert(rejected_counts_df, load_id),
        )


def _deduplicate_rejected(rejected: DataFrame) -> DataFrame:
    return aggregate(
        rejected, rejected.drop("n_copies").columns, "max(n_copies) AS n_copies"
    )
