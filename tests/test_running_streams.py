"""Tests for long-running queries as plans, catalogs, reports, feedback and candidates arrive."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime

import pytest

from pacewright.operators.controllers import KNAPSACK, PID
from pacewright.operators.models import entry_columns
from pacewright.plans import streams
from pacewright.sources.arrivals import read_file_stream
from pacewright.sources.buckets import parse_bucket_config
from pacewright.sources.changing import StreamedTable, WatchedTable
from pacewright.sources.partitioned import Journal
from pacewright.sources.tables import read_table
from pacewright.streaming.controllers import PacingStream
from pacewright.streaming.models import ModelStream
from pacewright.streaming.sink import running
from tests.brute_force import check_result
from tests.comparison import collect_rows
from tests.made_up import (
    CONFIG,
    append_input,
    generate_edge_case_tables,
    make_df,
    inbox,
    write_tables,
)
from tests.stops import list_data_files, stop_after


@contextmanager
def staying_up(spark, n_queries, job, *args, **options):
    """Run a streaming job in a background thread, stopping all active queries on exit.

    Yields a function that blocks until the queries have processed all available input, and the
    job's future.
    """

    def wait_until_idle():
        while len(spark.streams.active) < n_queries and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, *args, poll_seconds=0.2, **options)
        try:
            yield wait_until_idle, future
        finally:
            for query in spark.streams.active:
                query.stop()


def test_pacing_stream_handles_added_updated_and_deleted_plan_rows(
    spark, tmp_path, folder
):
    def make_plan_day(ds, target, slots=((0, 15), (0, 30), (23, 45))):
        return [
            (job_id, 1000, target, ds, *slot) for job_id in (1, 2) for slot in slots
        ]

    # The second day has no 00:00 reset, so the PID state carries over from the first day.
    plans = (
        make_plan_day("20241031", 300),
        make_plan_day("20241031", 300) + make_plan_day("20241101", 500),
        make_plan_day("20241031", 700, [(0, 15)]) + make_plan_day("20241101", 500),
    )
    slots = (("20241102", 15, 30), ("20241103", 15, 15), ("20241103", 15, 30))
    reports = [(1, 10, *slot, 5, None) for slot in slots]
    data_dir = write_tables(tmp_path / "data")
    inputs = inbox(data_dir, tmp_path, "consumption")
    append_input(make_df(spark, "consumption", []), inputs, "consumption")
    watched_plan = WatchedTable(inputs, "delivery_plan", folder / "watched")
    stream = PacingStream(
        [PID, KNAPSACK], watched_plan, parse_bucket_config(CONFIG), folder
    )
    consumption_stream = read_file_stream(inputs, "consumption", folder / "followed")
    with running([stream.query(consumption_stream)], 0.1) as (query,):
        for i, plan in enumerate(plans):
            write_tables(
                tmp_path / "data", delivery_plan=plan, consumption=reports[: i + 1]
            )
            append_input(
                make_df(spark, "consumption", [reports[i]]), inputs, "consumption"
            )
            query.processAllAvailable()
            for controller, state in stream.states.items():
                check_result(
                    f"{controller.name}_stream", collect_rows(state.history()), data_dir
                )


def test_model_stream_handles_added_late_and_deleted_catalog_versions(
    spark, tmp_path, folder
):
    tables = generate_edge_case_tables()
    versions = sorted({row[-1] for row in tables["template_catalog"]})
    data_dir = write_tables(tmp_path / "data")
    inputs = inbox(data_dir, tmp_path, "feedback")
    feedback = []
    append_input(make_df(spark, "feedback", []), inputs, "feedback")
    stream = ModelStream(
        WatchedTable(inputs, "template_catalog", folder / "watched"), folder, None
    )
    with running(
        [stream.query(read_file_stream(inputs, "feedback", folder / "followed"))], 0.1
    ) as (query,):
        for i, available_versions in enumerate(
            (versions[1:3], versions[::2], versions)
        ):
            catalog = [
                row
                for row in tables["template_catalog"]
                if row[-1] in available_versions
            ]
            feedback += tables["feedback"][i::3]
            write_tables(tmp_path / "data", template_catalog=catalog, feedback=feedback)
            append_input(
                make_df(spark, "feedback", tables["feedback"][i::3]), inputs, "feedback"
            )
            query.processAllAvailable()
            history_df = stream.state.read().selectExpr(
                "ts", "template_id", *entry_columns()
            )
            check_result("linucb_backfill", collect_rows(history_df), data_dir)


def test_continuous_refresh_handles_late_inputs_and_crash(
    spark, one_day_dir, tmp_path, folder
):
    initial_filters = {
        "delivery_plan": "hh > 3",
        "consumption": "hh < 12",
        "template_catalog": "ts < '20241103110000' OR ts = '20241103110000' AND job_id <=> 1",
        "feedback": "ts < '20241104000000'",
    }
    inputs = inbox(one_day_dir, tmp_path, *initial_filters)

    def append_batch(name, negation=""):
        batch_df = read_table(spark, one_day_dir, name).filter(
            f"{negation} ({initial_filters[name]})"
        )
        append_input(batch_df, inputs, name)

    for name in initial_filters:
        append_batch(name)
    with stop_after(StreamedTable, "add"):
        streams.continuous_refresh(spark, inputs, state_dir=folder.path)
    assert not spark.streams.active
    with staying_up(
        spark, 4, streams.continuous_refresh, inputs, state_dir=folder.path
    ) as run:
        wait_until_idle, future = run
        wait_until_idle()
        for name in ("feedback", "consumption", "template_catalog", "delivery_plan"):
            append_batch(name, "NOT")
            wait_until_idle()
    check_result("continuous_refresh", collect_rows(future.result()), one_day_dir)


@pytest.mark.usefixtures("tiny_shards")
def test_live_allocation_uses_updated_models_prices_and_versions(
    spark, tmp_path, folder
):
    early, middle, late = (datetime(2024, 11, 3, 11, minute) for minute in (14, 20, 50))
    versions = ("20241103090000", "20241103113007")
    catalog = [(job_id, 0, "a,b", "s", versions[0]) for job_id in (1, 2)]
    clicks = [("a:s", 0), ("b:s", 0), ("c:s", 1)] * 9
    first_batch = {
        "consumption": [(2, 10, "20241103", 11, 0, 5, None)],
        "feedback": [],
        "live_candidates": [
            (1, 70, 1, 10, "1,1", None),
            (2, 70, 1, 10, "1,1", early),
            (3, 71, 2, 10, "0,0", middle),
        ],
    }
    second_batch = {
        "consumption": [
            (1, 10, "20241103", 11, 30, 100, datetime(2024, 11, 3, 11, 45, 1)),
            (2, 10, "20241103", 11, 30, 100, datetime(2024, 11, 3, 11, 45)),
        ],
        "feedback": [
            (0, arm, "1,1", clicked, 1, 10, 9, early, versions[1])
            for arm, clicked in clicks
        ],
        "live_candidates": [
            (4, 71, 2, 10, "1,1", middle),
            (5, 72, 1, 10, "1,1", late),
            (6, 73, 2, 10, "1,1", late),
        ],
    }
    late_batch = {"live_candidates": [(7, 71, 2, 10, "9,9", middle)]}
    inputs = inbox(str(tmp_path / "data"), tmp_path, *first_batch)
    plan = [(job_id, 1000, 900, "20241031", 23, 45) for job_id in (1, 2)]
    for batch in (first_batch, second_batch, late_batch):
        write_tables(tmp_path / "data", delivery_plan=plan, template_catalog=catalog)
        for name, rows in batch.items():
            append_input(make_df(spark, name, rows), inputs, name)
        files_before = list_data_files(folder / "decisions")
        if batch is second_batch:
            with stop_after(
                Journal,
                "add",
                when=lambda journal, *_: "decision" in journal.schema.names,
            ):
                streams.live_allocation(spark, inputs, state_dir=folder.path)
        decisions_df = streams.live_allocation(
            spark, inputs, state_dir=folder.path
        ).orderBy("candidate_id")
        assert list_data_files(folder / "decisions") > files_before
        catalog = catalog[:2] + [
            (job_id, 0, "a,b,c", "s", versions[1]) for job_id in (1, 2)
        ]
    assert decisions_df.selectExpr(
        "decision", "template_id", "substr(price_ts, 9, 4)"
    ).collect() == [
        ("unscored", None, None),
        ("ineligible", "a:s", None),
        ("outranked", "a:s", "1100"),
        ("send", "a:s", "1100"),
        ("send", "c:s", "1130"),
        ("ineligible", "c:s", "1130"),
        ("outranked", "a:s", "1100"),
    ]


def test_running_allocation_picks_up_new_plan_day_and_catalog_version(
    spark, tmp_path, folder
):
    streamed_tables = ("delivery_plan", "template_catalog", "live_candidates")
    inputs = inbox(write_tables(tmp_path / "data"), tmp_path, *streamed_tables)

    def append_day(day, plan_day, main_template):
        plan = [(job_id, 1000, 900, plan_day, 23, 45) for job_id in (1, 2)]
        catalog = [(1, 0, main_template, "s", f"202411{day:02d}090000")]
        candidates = [(day, 7, 1, 10, "1,1", datetime(2024, 11, day, 11, 20))]
        for name, rows in zip(
            streamed_tables, (plan, catalog, candidates), strict=True
        ):
            append_input(make_df(spark, name, rows), inputs, name)

    append_day(3, "20241031", "old")
    with staying_up(
        spark, 1, streams.live_allocation, inputs, state_dir=folder.path
    ) as run:
        wait_until_idle, future = run
        wait_until_idle()
        append_day(4, "20241101", "new")
        wait_until_idle()
    decisions_df = future.result().select(
        "decision", "template_id", "model_ts", "price_ts"
    )
    assert sorted(decisions_df.collect()) == [
        ("send", "new:s", "20241104090000", "20241104110000"),
        ("send", "old:s", "20241103090000", "20241103110000"),
    ]
