"""Report tests on inputs small enough to verify by hand."""

from datetime import datetime

from pacewright.operators.input_checks import audit_snapshots
from pacewright.operators.traffic import compute_message_fatigue
from pacewright.plans.pacing_reports import delivery_forecast
from tests.made_up import make_df, write_tables


def test_forecast_covers_unreported_exhausted_and_active_keys(spark, tmp_path):
    targets_by_hour = {8: 100, 20: 500, 22: 800, 23: 1000}
    plan = [
        (job_id, 1000, target, "20241031", hh, 0)
        for job_id in (1, 2, 3)
        for hh, target in targets_by_hour.items()
    ]
    data_dir = write_tables(
        tmp_path,
        bucket_config=[("10:0:0:0:10",)],
        delivery_plan=[*plan, (4, 1000, 1000, "20241031", 23, 0)],
        consumption=[
            (2, 10, "20241102", 23, 0, 100, None),
            (2, 10, "20241103", 11, 0, 100, None),
            (3, 10, "20241103", 11, 0, 75, None),
        ],
    )
    forecast_df = delivery_forecast(spark, data_dir).orderBy("job_id")
    assert forecast_df.select("used", "pace", "projected", "runs_out_ts").collect() == [
        (0, 0, 0, None),
        (100, 2, 200, "20241102230000"),
        (75, 1.5, 150, "20241103130000"),
        (0, 1, 100, "20241103140000"),
    ]


def test_fatigue_counts_messages_in_15_minute_window(spark):
    sends = [(1, 1, 1), (1, 2, 0), (1, 2, 0), (1, 20, 1), (2, 2, 0)]
    feedback = [
        {
            "user_id": user_id,
            "sent_at": datetime(2024, 11, 3, 10, minute),
            "is_clicked": clicked,
        }
        for user_id, minute, clicked in sends
    ]
    report_df = compute_message_fatigue(make_df(spark, "feedback", feedback))
    assert sorted(report_df.collect()) == [(0, 2, 1, 0.5), (1, 2, 0, 0), (3, 1, 1, 1)]


def test_audit_flags_rows_differing_only_in_weight_as_conflict(spark):
    rows = [(1, 10, 5, theta, 0.1, 2.0, "1") for theta in (0.5, 0.25)]
    rows += [(2, 10, 5, 1.0, 0.0, None, "1")] * 2
    audit_df = audit_snapshots(make_df(spark, "knapsack_state", rows))
    assert audit_df.select("n_keys", "n_conflicts", "n_unpriced").first() == (2, 1, 1)
