"""Tick arithmetic and conversion between the source and business time zones.

Logs, reports and snapshots are timestamped in *source* time. Budgets and plans use *business* time,
where a day has 92, 96 or 100 ticks. A *timestamp string* is ``yyyyMMddHHmmss`` in source time, and
a *tick* is a timestamp aligned to a 15-minute boundary.

The SQL expressions use wall-clock seconds since 1970-01-01, so their results do not depend on the
session time zone.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from itertools import accumulate
from zoneinfo import ZoneInfo

TICK_MINUTES = 15
TICK_SECONDS = TICK_MINUTES * 60
DAY_SECONDS = 24 * 3600

# Sentinels that sort before and after every valid timestamp string.
MIN_TIMESTAMP = "0" * 14
MAX_TIMESTAMP = "9" * 14

TICK_ALIGNED_SQL = f"mm % {TICK_MINUTES} = 0"
SLOT_TIMESTAMP_SQL = "concat(ds, lpad(hh, 2, '0'), lpad(mm, 2, '0'), '00')"

_TIMESTAMP_FORMAT = "%Y%m%d%H%M%S"
_DAY_FORMAT = "%Y%m%d"
_EPOCH_OFFSET_SECONDS = int((datetime(1970, 1, 1) - datetime.min).total_seconds())


def parse_timestamp(ts: str) -> datetime:
    """Parse a 14-digit timestamp string, raising ``ValueError`` if it is malformed."""
    if not isinstance(ts, str) or not re.fullmatch(r"[0-9]{14}", ts):
        raise ValueError(f"malformed stamp {ts!r}: expected yyyyMMddHHmmss")
    try:
        return datetime.strptime(ts, _TIMESTAMP_FORMAT)
    except ValueError:
        raise ValueError(f"malformed stamp {ts!r}: not a real date and time") from None


def is_tick_aligned(ts: str) -> bool:
    """Return whether a timestamp is aligned to a 15-minute boundary."""
    parsed = parse_timestamp(ts)
    return parsed.minute % TICK_MINUTES == 0 and parsed.second == 0


def floor_to_tick(ts: str) -> str:
    """Round a timestamp down to the start of its tick."""
    return f"{ts[:10]}{int(ts[10:12]) // TICK_MINUTES * TICK_MINUTES:02d}00"


def subtract_days(ts: str, days: int) -> str:
    """Subtract ``days`` from a timestamp string."""
    return add_seconds(ts, -days * DAY_SECONDS)


def add_seconds(ts: str, seconds: int) -> str:
    """Add ``seconds`` to a timestamp string."""
    return (parse_timestamp(ts) + timedelta(seconds=seconds)).strftime(
        _TIMESTAMP_FORMAT
    )


@dataclass(frozen=True)
class Tick:
    """A 15-minute interval in source and business time, with the plan day that applies to it."""

    source: datetime
    local: datetime
    plan_day: str

    @cached_property
    def ts(self) -> str:
        return self.source.strftime(_TIMESTAMP_FORMAT)

    @property
    def source_day(self) -> str:
        return self.source.strftime(_DAY_FORMAT)

    @property
    def business_day(self) -> str:
        return self.local.strftime(_DAY_FORMAT)

    @property
    def day_start(self) -> bool:
        """Whether the tick is 00:00 in business time, when controllers reset."""
        return self.local.hour == 0 and self.local.minute == 0


@dataclass(frozen=True)
class Clock:
    """Source and business time zones (``Etc/GMT-8`` is UTC+8) and plan schedule settings."""

    source_zone: str = "Etc/GMT-8"
    business_zone: str = "America/Los_Angeles"
    plan_lag_days: int = 2
    closing_slot: tuple[int, int] = (23, 45)

    def tick(self, ts: str) -> Tick:
        """Validate a tick argument and resolve it in both time zones."""
        if not is_tick_aligned(ts):
            raise ValueError(f"malformed tick {ts!r}: not on a quarter hour")
        return self._tick_at(parse_timestamp(ts))

    def tick_after(self, ts: str) -> Tick:
        """Return the next tick after ``ts``."""
        return self._tick_at(self.tick(ts).source + timedelta(seconds=TICK_SECONDS))

    def ticks_steered_by(self, plan_day: str) -> list[Tick]:
        """Return all ticks of the business day that ``plan_day`` applies to, in time order."""
        midnight = datetime.strptime(plan_day, _DAY_FORMAT) + timedelta(
            days=self.plan_lag_days
        )
        start = _convert_timezone(midnight, self.business_zone, self.source_zone)
        end = _convert_timezone(
            midnight + timedelta(days=1), self.business_zone, self.source_zone
        )
        step = timedelta(seconds=TICK_SECONDS)
        return [self._tick_at(start + n * step) for n in range((end - start) // step)]

    def to_business(self, seconds: str) -> str:
        """Build an expression that converts seconds from source time to business time."""
        return _convert_timezone_seconds(seconds, self.source_zone, self.business_zone)

    def to_source(self, seconds: str) -> str:
        """Build an expression that converts seconds from business time to source time."""
        return _convert_timezone_seconds(seconds, self.business_zone, self.source_zone)

    def business_date(self, seconds: str) -> str:
        """Build an expression that converts source-time seconds to a business date."""
        return seconds_to_date(self.to_business(seconds))

    def plan_day(self, business_date: str) -> str:
        """Build an expression for the ``ds`` of the plan that applies to a business date."""
        return format_day(f"date_sub({business_date}, {self.plan_lag_days})")

    def _tick_at(self, source_time: datetime) -> Tick:
        local_time = _convert_timezone(
            source_time, self.source_zone, self.business_zone
        )
        plan_day = local_time - timedelta(days=self.plan_lag_days)
        return Tick(source_time, local_time, plan_day.strftime(_DAY_FORMAT))


DEFAULT_CLOCK = Clock()


def count_resets(ticks: Iterable[Tick]) -> list[int]:
    """Return the running count of daily resets per tick. Controller state never crosses a reset."""
    return list(accumulate(int(tick.day_start) for tick in ticks))


def timestamp_to_seconds(timestamp: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to wall-clock seconds, rounding down."""
    return (
        f"(bigint({timestamp} - TIMESTAMP_NTZ '0001-01-01') - {_EPOCH_OFFSET_SECONDS}L)"
    )


def date_to_seconds(date: str) -> str:
    """Convert a date to wall-clock seconds at midnight."""
    return f"(unix_date({date}) * {DAY_SECONDS}L)"


def slot_to_seconds(ds: str = "ds", hh: str = "hh", mm: str = "mm") -> str:
    """Convert a slot's date key, hour and minute to wall-clock seconds."""
    year, month, day = (
        f"int(substr({ds}, {pos}, {n}))" for pos, n in ((1, 4), (5, 2), (7, 2))
    )
    return f"({date_to_seconds(f'make_date({year}, {month}, {day})')} + {hh} * 3600 + {mm} * 60)"


def timestamp_str_to_seconds(ts: str) -> str:
    """Convert a 14-digit timestamp string to wall-clock seconds."""
    hour, minute, second = (f"int(substr({ts}, {pos}, 2))" for pos in (9, 11, 13))
    return f"({slot_to_seconds(ts, hour, minute)} + {second})"


def floor_to_multiple(seconds: str, step: int) -> str:
    """Round seconds down to a multiple of ``step``."""
    return f"(floor(({seconds}) / {step}) * {step})"


def seconds_to_date(seconds: str) -> str:
    """Convert wall-clock seconds to a date."""
    return f"date_from_unix_date(int(floor(({seconds}) / {DAY_SECONDS})))"


def format_day(date: str) -> str:
    """Format a date as ``yyyyMMdd``."""
    return f"replace(string({date}), '-')"


def format_timestamp(seconds: str) -> str:
    """Format wall-clock seconds as a 14-digit timestamp string."""
    hour, minute = _extract_hour_and_minute(seconds)
    time_of_day = f"{hour} * 10000 + {minute} * 100 + pmod({seconds}, 60)"
    return (
        f"concat({format_day(seconds_to_date(seconds))}, lpad({time_of_day}, 6, '0'))"
    )


def seconds_to_slot_columns(seconds: str) -> list[str]:
    """Split wall-clock seconds into the columns ``ds``, ``hh`` and ``mm``."""
    hour, minute = _extract_hour_and_minute(seconds)
    return [
        f"{format_day(seconds_to_date(seconds))} AS ds",
        f"{hour} AS hh",
        f"{minute} AS mm",
    ]


def _extract_hour_and_minute(seconds: str) -> tuple[str, str]:
    return (
        f"int(pmod({seconds}, {DAY_SECONDS}) div 3600)",
        f"int(pmod({seconds}, 3600) div 60)",
    )


def _convert_timezone(wall_time: datetime, from_zone: str, to_zone: str) -> datetime:
    instant = wall_time.replace(tzinfo=ZoneInfo(from_zone))
    return instant.astimezone(ZoneInfo(to_zone)).replace(tzinfo=None)


def _convert_timezone_seconds(seconds: str, from_zone: str, to_zone: str) -> str:
    # These two functions resolve a constant zone once; convert_timezone does it for every row.
    instant = f"to_utc_timestamp(timestamp_seconds({seconds}), '{from_zone}')"
    return f"unix_seconds(from_utc_timestamp({instant}, '{to_zone}'))"
