"""Read-only reports on the controllers' inputs and delivery performance."""

from pyspark.sql import DataFrame, SparkSession

from pacewright.operators import delivery, input_checks, pacing
from pacewright.operators.knapsack import knapsack_history, knapsack_ticks
from pacewright.operators.pacing import PACING_KEY, SLOT_COLUMNS
from pacewright.operators.pid import pid_history
from pacewright.plans.inputs import PACING_TICK, read_pacing_inputs
from pacewright.plans.registry import job
from pacewright.sources.buckets import read_buckets
from pacewright.sources.tables import DataDir, read_table
from pacewright.state.view import StateView


@job
def bucket_targets(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Split every planned target and budget across the buckets, with each bucket's settings."""
    buckets = read_buckets(read_table(spark, data_dir, "bucket_config"))
    slots = pacing.deduplicate_plan_slots(read_table(spark, data_dir, "delivery_plan"))
    return pacing.expand_buckets(slots, buckets).select(
        "job_id",
        *SLOT_COLUMNS,
        "iscons",
        "target",
        "budget",
        "pid_p",
        "pid_d",
        "dual_tmp",
    )


@job
def pacing_errors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare planned and actual delivery for every tick, campaign and bucket."""
    return _read_pacing_errors(spark, data_dir).select(
        "ts",
        *PACING_KEY,
        "business_day",
        "target",
        "budget",
        "used",
        "shortfall",
        "reported",
        "exhausted",
    )


@job
def consumption_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check the delivery counters for gaps, restatements, decreases and keys that are not paced."""
    return input_checks.audit_consumption(read_pacing_inputs(spark, data_dir))


@job
def tick_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each tick's business time, plan day and input volume to detect missing data."""
    return input_checks.compute_tick_coverage(
        read_table(spark, data_dir, "delivery_plan"),
        read_table(spark, data_dir, "consumption"),
    )


@job
def state_audit(
    spark: SparkSession, data_dir: DataDir, *, state_dir: str | None = None
) -> DataFrame:
    """Audit both controllers' stored snapshots to find the tick to restart from."""
    state = StateView(spark, data_dir, state_dir)
    pid_audit, knapsack_audit = (
        input_checks.audit_snapshots(state.history(name)).selectExpr(
            f"'{name}' state_table", "*"
        )
        for name in ("pid_state", "knapsack_state")
    )
    return pid_audit.unionByName(knapsack_audit)


@job
def delivery_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile the sender's daily counts, which drive pricing, with users in the feedback log."""
    return input_checks.reconcile_delivery(
        read_table(spark, data_dir, "consumption"),
        read_table(spark, data_dir, "feedback"),
    )


@job
def delivery_forecast(
    spark: SparkSession, data_dir: DataDir, *, tick: str = PACING_TICK
) -> DataFrame:
    """Forecast each key's delivery at the end of the business day and budget exhaustion time."""
    inputs = read_pacing_inputs(spark, data_dir)
    plan_day_ticks = inputs.clock.ticks_steered_by(inputs.clock.tick(tick).plan_day)
    return delivery.forecast_delivery(
        pacing.pacing_errors(inputs, plan_day_ticks), tick
    )


@job
def daily_delivery(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report budget utilization and exhaustion time per key and day."""
    return delivery.summarize_daily_delivery(_read_pacing_errors(spark, data_dir))


@job
def shortfall_episodes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find runs of consecutive ticks in which a key was behind plan with budget remaining."""
    return delivery.find_shortfall_episodes(_read_pacing_errors(spark, data_dir))


@job
def shortfall_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute approximate quantiles of campaign shortfall per tick and bucket."""
    return delivery.compute_shortfall_quantiles(_read_pacing_errors(spark, data_dir))


@job
def controller_comparison(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run both controllers on the same delivery data and compare their price changes."""
    inputs = read_pacing_inputs(spark, data_dir)
    return delivery.compare_controllers(
        pid_history(inputs, pacing.planned_ticks(inputs)),
        knapsack_history(inputs, knapsack_ticks(inputs)),
    )


@job
def impression_duals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Look up each impression's PID price to assess whether pacing pressure reduces clicks."""
    inputs = read_pacing_inputs(spark, data_dir)
    ticks = pacing.planned_ticks(inputs)
    return delivery.price_impressions(
        read_table(spark, data_dir, "feedback"),
        pid_history(inputs, ticks),
        [tick.ts for tick in ticks],
    )


def _read_pacing_errors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return pacing.pacing_errors(read_pacing_inputs(spark, data_dir))
