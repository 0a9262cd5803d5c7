"""Select snapshots, batches and catalog versions by timestamp.

A table has one timestamp per run (typically 96 a day), regardless of its row count. The distinct
timestamps are therefore collected like a partition listing and turned into literal filters, which
prune subsequent scans.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from pacewright.operators.frames import create_local_df, in_predicate


def get_distinct_timestamps(rows: DataFrame, column: str = "ts") -> list[str]:
    """Return the distinct timestamps or dates in ``column``, in ascending order."""
    return sorted(
        value for (value,) in rows.select(column).distinct().collect() if value
    )


def filter_time_range(
    rows: DataFrame, after: str | None = None, through: str | None = None
) -> DataFrame:
    """Return rows with ``after < ts <= through``. Both bounds are optional."""
    if after:
        rows = rows.filter(f"ts > '{after}'")
    if through:
        rows = rows.filter(f"ts <= '{through}'")
    return rows


def within(
    stamps: Iterable[str],
    *,
    after: str | None = None,
    before: str | None = None,
    through: str | None = None,
) -> list[str]:
    """Filter timestamps by ``after`` and ``before`` (exclusive) and ``through`` (inclusive)."""
    candidates = (ts for ts in stamps if not after or ts > after)
    return [
        ts for ts in candidates if (not before or ts < before) and ts <= (through or ts)
    ]


def get_latest_timestamp(
    rows: DataFrame, *, before: str | None = None, through: str | None = None
) -> str | None:
    """Return the latest timestamp, bounded by ``before`` (exclusive) or ``through`` (inclusive)."""
    if before:
        rows = rows.filter(f"ts < '{before}'")
    return max(
        get_distinct_timestamps(filter_time_range(rows, through=through)), default=None
    )


def filter_at_timestamp(rows: DataFrame, ts: str | None) -> DataFrame:
    """Return the rows at ``ts``, or an empty DataFrame if ``ts`` is ``None``."""
    return rows.filter(in_predicate("ts", [ts] if ts else []))


def latest_snapshot(
    rows: DataFrame, *, before: str | None = None, through: str | None = None
) -> DataFrame:
    """Return the rows at the latest timestamp within the bounds, chosen table-wide, not per key."""
    return filter_at_timestamp(
        rows, get_latest_timestamp(rows, before=before, through=through)
    )


def first_at_or_after(stamps: Sequence[str], ts: str) -> str | None:
    index = bisect_left(stamps, ts)
    return stamps[index] if index < len(stamps) else None


def last_before(stamps: Sequence[str], ts: str) -> str | None:
    index = bisect_left(stamps, ts)
    return stamps[index - 1] if index else None


def last_at_or_before(stamps: Sequence[str], ts: str) -> str | None:
    index = bisect_right(stamps, ts)
    return stamps[index - 1] if index else None


def align_timestamps(
    rows: DataFrame,
    source_timestamps: Sequence[str],
    match_fn: Callable[[Sequence[str], str], str | None],
    target_timestamps: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the target timestamp that ``match_fn`` selects for each ``ts``.

    ``source_timestamps`` lists the timestamps in ``rows``. Matching them to ``target_timestamps``
    up front turns an as-of join into an equi-join.
    """
    pairs = [(ts, match_fn(target_timestamps, ts)) for ts in source_timestamps]
    return rows.join(
        create_local_df(rows.sparkSession, pairs, f"ts string, {output_column} string"),
        "ts",
    )
