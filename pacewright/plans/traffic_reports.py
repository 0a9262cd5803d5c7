"""Reports computed from the message log only."""

from pyspark.sql import DataFrame, SparkSession

from pacewright.operators import reach, traffic
from pacewright.plans.registry import job
from pacewright.sources.tables import DataDir, read_table


@job
def bucket_click_lift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each experiment bucket's click rate with the other buckets in its campaign."""
    return traffic.compute_bucket_lift(read_table(spark, data_dir, "feedback"))


@job
def approx_reach(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each campaign's approximate distinct user count, per business day and overall."""
    return reach.approximate_reach(read_table(spark, data_dir, "feedback"))


@job
def template_click_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report sends, reach and click rate per arm, main template, sub template and overall."""
    return traffic.rollup_by_template(read_table(spark, data_dir, "feedback"))


@job
def message_fatigue(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report click rate by the number of messages a user had already received that day."""
    return traffic.compute_message_fatigue(read_table(spark, data_dir, "feedback"))


@job
def feature_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Profile the context features in each batch and measure their drift from earlier batches."""
    return traffic.compute_feature_drift(read_table(spark, data_dir, "feedback"))


@job
def feedback_delay_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate per-campaign quantiles of the delay before feedback is available to the models."""
    return traffic.compute_delay_quantiles(read_table(spark, data_dir, "feedback"))
