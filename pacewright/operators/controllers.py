"""Common interface to the PID and knapsack pacing controllers, for jobs that support both."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pacewright.functions.clock import Tick
from pacewright.operators.knapsack import (
    knapsack_history,
    knapsack_step,
    knapsack_ticks,
)
from pacewright.operators.pacing import PacingInputs, planned_ticks
from pacewright.operators.pid import pid_history, pid_step


@dataclass(frozen=True)
class Controller:
    """A pacing algorithm: its tick schedule and its single-step and multi-step update functions."""

    name: str
    state_table: str
    shortfall_column: str
    ticks: Callable[[PacingInputs], list[Tick]]
    step: Callable[[PacingInputs, Tick, DataFrame | None], DataFrame]
    history: Callable[[PacingInputs, Sequence[Tick], DataFrame | None], DataFrame]


PID = Controller("pid", "pid_state", "p_t", planned_ticks, pid_step, pid_history)
KNAPSACK = Controller(
    "knapsack",
    "knapsack_state",
    "need_sent_cnt",
    knapsack_ticks,
    knapsack_step,
    knapsack_history,
)
