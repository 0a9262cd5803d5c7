"""PID controller that raises a campaign's dual price when behind plan and lowers it when ahead.

``p_t`` is the shortfall against the tick's cumulative target and ``d_t`` is its change. Each tick
adds ``pid_p * p_t + pid_d * d_t`` to the dual price, so the price acts as the integral term. The
price is not clamped. It is 0 while the budget is exhausted. Otherwise it resets to ``dual_tmp`` at
00:00, after a null price, and after the key was missing from a snapshot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pacewright.functions.clock import Tick
from pacewright.operators.pacing import (
    PACING_KEY,
    PacingInputs,
    InitialState,
    join_previous_state,
    pacing_errors,
)

_CARRYOVER_COLUMNS = ("dual", "p_t")
_ERROR_DELTA = (
    "CASE WHEN day_start THEN 0 ELSE shortfall - coalesce(previous_p_t, 0) END"
)
_DUAL = """
    CASE WHEN exhausted THEN 0D
         WHEN day_start THEN dual_tmp + pid_p * shortfall
         ELSE coalesce(previous_dual, dual_tmp) + pid_p * shortfall + pid_d * d_t
    END"""


def pid_step(
    inputs: PacingInputs, tick: Tick, previous: DataFrame | None = None
) -> DataFrame:
    """Compute the state snapshot for one tick from the ``previous`` snapshot."""
    return (
        join_previous_state(
            pacing_errors(inputs, [tick]), previous, *_CARRYOVER_COLUMNS
        )
        .selectExpr("*", f"{_ERROR_DELTA} AS d_t")
        .selectExpr("ts", *PACING_KEY, f"{_DUAL} AS dual", "shortfall AS p_t", "d_t")
    )


def pid_history(
    inputs: PacingInputs, ticks: Sequence[Tick], previous: DataFrame | None = None
) -> DataFrame:
    """Compute the result of applying :func:`pid_step` to each tick in turn, in a single query.

    ``ticks`` must be consecutive ticks with matching plan rows, but may skip to a daily reset.
    The recurrence is a running sum that restarts wherever the price does not depend on the previous
    row. Each window partition covers one key between two resets, so it does not grow with the data.
    """
    window_spec = "PARTITION BY job_id, iscons, period ORDER BY run"
    running_frame = "ROWS UNBOUNDED PRECEDING"
    errors = pacing_errors(
        inputs, ticks, start=InitialState(previous, _CARRYOVER_COLUMNS)
    )
    # Gaps-and-islands ID: increases only after a gap, at an exhausted budget or after a null price.
    segment_id = f"""run - count_if(NOT exhausted AND shortfall IS NOT NULL) OVER ({window_spec} {running_frame})
                      - int(NOT exhausted AND shortfall IS NULL)"""
    lagged = errors.selectExpr(
        "*",
        f"lag(run) OVER ({window_spec}) <=> run - 1 AS follows",
        f"lag(shortfall) OVER ({window_spec}) AS last_shortfall",
        f"lag(exhausted) OVER ({window_spec}) AS last_exhausted",
        f"{segment_id} AS stretch",
    )
    with_deltas = lagged.selectExpr(
        "* EXCEPT (previous_p_t)",
        "CASE WHEN run = 0 THEN previous_p_t WHEN follows THEN last_shortfall END AS previous_p_t",
        "follows AND NOT exhausted AND (last_exhausted OR last_shortfall IS NOT NULL) AS builds_on",
    ).selectExpr("*", f"{_ERROR_DELTA} AS d_t")
    terms = with_deltas.selectExpr(
        "*",
        f"CASE WHEN builds_on THEN pid_p * shortfall + pid_d * d_t ELSE {_DUAL} END AS term",
    )
    segment_window = (
        f"PARTITION BY job_id, iscons, period, stretch ORDER BY run {running_frame}"
    )
    return terms.selectExpr(
        "ts",
        *PACING_KEY,
        f"CASE WHEN term IS NOT NULL THEN sum(term) OVER ({segment_window}) END AS dual",
        "shortfall AS p_t",
        "d_t",
    )
