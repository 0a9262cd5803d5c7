"""Tests that late report repair diffs the old and new history in tasks of bounded size."""

from datetime import datetime

import pytest

from pacewright.plans.pacing import late_report_repair
from pacewright.session import configured
from tests.brute_force import check_result
from tests.comparison import collect_rows
from tests.made_up import write_tables


@pytest.mark.usefixtures("tiny_shards")
def test_partition_size_stays_bounded_with_many_late_campaigns(spark, tmp_path):
    job_ids = range(80 * spark.sparkContext.defaultParallelism)
    data_dir = write_tables(
        tmp_path,
        delivery_plan=[(job_id, 1000, 300, "20241031", 0, 15) for job_id in job_ids],
        consumption=[
            (job_id, 10, "20241102", 15, 15, 5, datetime(2024, 11, 3))
            for job_id in job_ids
        ],
        bucket_config=[("10:0.01:0.005:0.5:10",)],
    )
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        changes_df = late_report_repair(spark, data_dir)
    partition_ids = [
        pid for (pid,) in changes_df.selectExpr("spark_partition_id()").collect()
    ]
    assert len(partition_ids) == len(job_ids)
    assert max(map(partition_ids.count, set(partition_ids))) <= 60
    check_result("late_report_repair", collect_rows(changes_df), data_dir)
