"""Providers of the serving state a dispatcher needs: the catalog, models and prices."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from threading import RLock
from typing import NamedTuple

from pacewright.functions.clock import floor_to_tick
from pacewright.operators.controllers import KNAPSACK
from pacewright.session import run_together
from pacewright.sources.changing import TableChanges
from pacewright.sources.snapshots import RollingRetention, ExpiringSnapshots
from pacewright.state.view import StateView
from pacewright.streaming.controllers import PacingStream
from pacewright.streaming.models import ModelStream


class ServingState(NamedTuple):
    """All versions and snapshots in effect at any point in a time range. May include others."""

    catalog: TableChanges
    models: TableChanges
    prices: TableChanges


class StoredStateProvider:
    """Provide read-only state written by other jobs, listing it again for each time range."""

    TABLES = ("template_catalog", "linucb_state", KNAPSACK.state_table)

    def __init__(self, state: StateView):
        self._state = state

    @contextmanager
    def during(self, start_ts: str, end_ts: str) -> Iterator[ServingState]:
        read_tasks = (
            partial(self._state.during, name, start_ts, end_ts) for name in self.TABLES
        )
        yield ServingState(*run_together(self._state.spark, *read_tasks))


class StreamingStateProvider:
    """Provide state from the model and pacing streams, advancing both before each read.

    ``ingest_pending`` must process the feedback and reports that have arrived. If ``keep_days`` is
    set, snapshots expire relative to the time ranges read rather than to those two inputs, so
    backlogged candidates can still read their point-in-time state.
    """

    def __init__(
        self,
        models: ModelStream,
        prices: PacingStream,
        ingest_pending: Callable[[], object],
        keep_days: int = 0,
    ):
        self._tables = (models.state, prices.states[KNAPSACK])
        self._expiry = [RollingRetention(table, keep_days) for table in self._tables]
        self._models = models
        self._prices = prices
        self._take_in = ingest_pending
        self._turn = RLock()

    def take_in(self) -> None:
        """Ingest pending input for the models and prices between reads."""
        with self._turn:
            self._take_in()

    @contextmanager
    def during(self, start_ts: str, end_ts: str) -> Iterator[ServingState]:
        """Lock and yield the state for a time range, applying retention only on successful exit."""

        def read_snapshots(table: ExpiringSnapshots) -> TableChanges:
            timestamps = table.during(start_ts, end_ts)
            return TableChanges(table.read(timestamps), timestamps)

        run_parallel = partial(run_together, self._models.state.spark)
        with self._turn:
            self.take_in()
            catalog, _ = run_parallel(
                lambda: self._models.advance(end_ts),
                lambda: self._prices.advance(floor_to_tick(end_ts)),
            )
            yield ServingState(
                catalog,
                *run_parallel(
                    *(partial(read_snapshots, table) for table in self._tables)
                )
            )
            for retention in self._expiry:
                retention.follow_reader(end_ts)
