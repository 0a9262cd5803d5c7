"""Tests that concurrent micro-batches from two queries trigger a single state update."""

from threading import Barrier

from pacewright.operators.controllers import PID
from pacewright.sources.arrivals import read_file_stream
from pacewright.sources.buckets import parse_bucket_config
from pacewright.sources.changing import StreamedTable
from pacewright.sources.partitioned import Journal
from pacewright.streaming.controllers import PacingStream
from pacewright.streaming.sink import await_all, running
from tests.brute_force import check_result
from tests.comparison import collect_rows
from tests.made_up import CONFIG, append_input, make_df, inbox, write_tables


def test_concurrent_plan_and_consumption_batches_share_one_rebuild(
    spark, tmp_path, folder, monkeypatch
):
    tables = {
        "delivery_plan": [(1, 1000, 300, "20241031", 0, minute) for minute in (15, 30)],
        "consumption": [
            (1, 10, "20241102", 15, minute, 5, None) for minute in (15, 30)
        ],
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    inputs = inbox(data_dir, tmp_path, *tables)
    plan = StreamedTable("delivery_plan", folder / "plan")
    stream = PacingStream([PID], plan, parse_bucket_config(CONFIG), folder)
    state = stream.states[PID]
    writes = []
    barrier = Barrier(2, timeout=60)
    original_add = Journal.add
    original_replace = state.replace

    def add_after_barrier(*args, **kwargs):
        barrier.wait()
        return original_add(*args, **kwargs)

    monkeypatch.setattr(Journal, "add", add_after_barrier)
    monkeypatch.setattr(
        state, "replace", lambda df: writes.append(original_replace(df))
    )
    queries = {"delivery_plan": stream.plan_query, "consumption": stream.query}
    for i in range(2):
        for name, rows in tables.items():
            append_input(make_df(spark, name, [rows[i]]), inputs, name)
        writers = (
            query(read_file_stream(inputs, name, folder / name))
            for name, query in queries.items()
        )
        with running(writers, 0) as active_queries:
            await_all(active_queries)
    assert len(writes) == 2
    check_result("pid_stream", collect_rows(state.history()), data_dir)
