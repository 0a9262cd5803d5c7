"""Jobs that load raw inputs into clean tables, or derive inputs from the message log."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from pacewright.functions.clock import (
    TICK_SECONDS,
    timestamp_to_seconds,
    slot_to_seconds,
)
from pacewright.operators import input_checks, reach
from pacewright.operators.feedback import (
    IS_CLICKED,
    find_invalid_features,
    parse_valid_features,
)
from pacewright.operators.frames import aggregate, checksum_expr, row_hash_expr
from pacewright.operators.input_checks import IS_VALID_PLAN_ROW
from pacewright.plans.registry import job
from pacewright.session import run_together
from pacewright.sources.folders import Folder, resolve_state_folder
from pacewright.sources.partitioned import PartitionedTable
from pacewright.sources.tables import (
    SCHEMAS,
    DataDir,
    read_validated,
    list_table_timestamps,
)
from pacewright.state.consumption import ConsumptionTable

_TYPED_FEEDBACK_SCHEMA = SCHEMAS["feedback"].replace(
    "feature string", "f1 double, f2 double"
)
_REJECTED_FEEDBACK_SCHEMA = f"{SCHEMAS['feedback']}, status string"
_PLAN_SLOTS_SCHEMA = f"{SCHEMAS['delivery_plan']}, n_rows bigint, conflict boolean"


@job
def feedback_load(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Load feedback by batch with parsed features, quarantine invalid rows and summarize both."""
    (feedback,) = read_validated(spark, data_dir, "feedback", tracking=True)
    folder = resolve_state_folder(spark, state_dir)
    feedback_table = PartitionedTable(folder / "feedback", _TYPED_FEEDBACK_SCHEMA, "ts")
    quarantine_table = PartitionedTable(
        folder / "feedback_quarantine", _REJECTED_FEEDBACK_SCHEMA, "ts"
    )
    batch_timestamps = list_table_timestamps(spark, data_dir, "feedback")
    run_together(
        spark,
        lambda: feedback_table.replace(
            parse_valid_features(feedback), batch_timestamps, cluster=False
        ),
        lambda: quarantine_table.replace(
            find_invalid_features(feedback), batch_timestamps
        ),
    )
    valid_feedback = feedback_table.read(batch_timestamps).selectExpr(
        "*", "'ok' AS status"
    )
    return aggregate(
        valid_feedback.unionByName(
            quarantine_table.read(batch_timestamps), allowMissingColumns=True
        ),
        ["ts", "status"],
        "count(*) AS n_rows",
        f"count_if({IS_CLICKED}) AS n_clicks",
        "sum(f1) AS f1_sum",
        "sum(f2) AS f2_sum",
    )


@job
def plan_load(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Load the plan by day, deduplicated per campaign and slot, and audit each target curve."""
    (plan,) = read_validated(spark, data_dir, "delivery_plan")
    folder = resolve_state_folder(spark, state_dir)
    plan_table = PartitionedTable(folder / "delivery_plan", _PLAN_SLOTS_SCHEMA, "ds")
    quarantine_table = PartitionedTable(
        folder / "plan_quarantine", SCHEMAS["delivery_plan"], "ds"
    )
    days = list_table_timestamps(spark, data_dir, "delivery_plan")
    run_together(
        spark,
        lambda: plan_table.replace(
            input_checks.aggregate_plan_slots(plan.filter(IS_VALID_PLAN_ROW)), days
        ),
        lambda: quarantine_table.replace(plan.filter(f"NOT {IS_VALID_PLAN_ROW}"), days),
    )
    invalid_slots = input_checks.aggregate_plan_slots(quarantine_table.read(days))
    return input_checks.audit_plan(plan_table.read(days).unionByName(invalid_slots))


@job
def consumption_upsert(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    loads: int = 3,
    state_dir: str | None = None,
) -> DataFrame:
    """Upsert delivery reports into one count per key and slot, in loads ordered by arrival time.

    Each load is identified by a checksum of its rows, so loads already applied are skipped.
    """
    if loads < 1:
        raise ValueError(f"cannot merge in {loads} loads")
    (reports,) = read_validated(spark, data_dir, "consumption", tracking=True)
    table = ConsumptionTable(resolve_state_folder(spark, state_dir))
    # Fall back to the slot time when reported_at is null. Hash rows into buckets so that even a
    # single 15-minute tick can be split across all loads.
    arrival_expr = (
        f"coalesce({timestamp_to_seconds('reported_at')}, {slot_to_seconds()})"
    )
    hash_bucket_expr = f"pmod({row_hash_expr(reports.columns)}, {loads})"
    chunk_id_expr = (
        f"({arrival_expr} div {TICK_SECONDS}) * {loads} + {hash_bucket_expr}"
    )
    checksums = aggregate(
        reports.selectExpr("*", f"{chunk_id_expr} AS piece"),
        ["piece"],
        checksum_expr(reports.columns),
    )
    chunks = sorted(checksums.collect())
    for start, end in pairwise(
        sorted({len(chunks) * n // loads for n in range(loads + 1)})
    ):
        load_df = reports.filter(
            f"{chunk_id_expr} BETWEEN {chunks[start].piece} AND {chunks[end - 1].piece}"
        )
        table.load(
            load_df,
            f"{int(sum(checksum for _, checksum in chunks[start:end])) % 2**64:016x}",
        )
    return table.read()


@job
def reach_rollup(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Derive the controllers' consumption input: cumulative users reached per key and tick."""
    (feedback,) = read_validated(spark, data_dir, "feedback", tracking=True)
    cumulative_reach = reach.compute_cumulative_reach(feedback)
    return _write_partitioned_by_day(
        cumulative_reach, resolve_state_folder(spark, state_dir) / "derived_consumption"
    )


@job
def plan_from_traffic(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Derive each campaign's cumulative target curve from a day's observed traffic."""
    (feedback,) = read_validated(spark, data_dir, "feedback", tracking=True)
    curves = reach.build_target_curves(feedback)
    return _write_partitioned_by_day(
        curves, resolve_state_folder(spark, state_dir) / "derived_plan"
    )


def _write_partitioned_by_day(df: DataFrame, folder: Folder) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    table = PartitionedTable(folder, schema, "ds")
    table.replace(df)
    return table.read()
