"""Wall-clock time expressions on ``timestamp_ntz`` columns.

All arithmetic stays on timestamp_ntz so that results never depend on the
session time zone (``date_trunc`` would round-trip through it).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapledger.model import DAY_START_HOUR, DEFAULT_FIRST_DAY



def _c(col: "Column | str") -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz(value: "dt.datetime | dt.date | str") -> Column:
    """A timestamp_ntz literal."""
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(dt.datetime.combine(value, dt.time())).cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def shift_hours(ts: "Column | str", hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(int(hours)), _c(ts))


def event_day(ts: "Column | str", start_hour: int = DAY_START_HOUR) -> Column:
    """The 06:00-to-06:00 event day: calendar date of ``ts`` minus ``start_hour`` hours."""
    return F.to_date(shift_hours(ts, -start_hour))


def day_number(day: "Column | str", first_day: "dt.date | str" = DEFAULT_FIRST_DAY) -> Column:
    """1 on ``first_day``; 0 or negative before it."""
    return (F.datediff(_c(day), F.lit(str(first_day)).cast("date")) + 1).cast("int")


def hour_of(ts: "Column | str") -> Column:
    """``ts`` truncated to the hour, as timestamp_ntz."""
    c = _c(ts)
    return F.timestamp_add("HOUR", F.hour(c), F.to_date(c).cast("timestamp_ntz"))


def slot_start(ts: "Column | str", width_minutes: int, day_start_hour: int = DAY_START_HOUR) -> Column:
    """Start of the fixed-width slot holding ``ts``; slots start at ``day_start_hour`` each day."""
    c = _c(ts)
    base = F.timestamp_add("HOUR", F.lit(day_start_hour), event_day(c, day_start_hour).cast("timestamp_ntz"))
    offset = F.timestamp_diff("MINUTE", base, c)
    steps = F.floor(offset / F.lit(int(width_minutes))).cast("long")
    return F.timestamp_add("MINUTE", steps * F.lit(int(width_minutes)), base)


def micros_between(start: "Column | str", end: "Column | str") -> Column:
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def minutes_between(start: "Column | str", end: "Column | str") -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(60_000_000.0)


def in_period(ts: "Column | str", period) -> Column:
    """Half-open ``[from, to)`` predicate; a missing bound is unbounded."""
    cond = F.lit(True)
    if period:
        lo, hi = period
        if lo is not None:
            cond = cond & (_c(ts) >= ntz(lo))
        if hi is not None:
            cond = cond & (_c(ts) < ntz(hi))
    return cond


_PRESET = re.compile(r"^\s*(up\s+to\s+)?day\s+(-?\d+)\s*$", re.IGNORECASE)


def preset_period(preset: str | None, first_day: "dt.date | str" = DEFAULT_FIRST_DAY,
                  start_hour: int = DAY_START_HOUR):
    """Translate 'day N', 'up to day N' or 'all' into a ``(from, to)`` period.

    Any unknown preset means the whole history (``None``).
    """
    m = _PRESET.match(preset or "")
    if not m:
        return None
    first = first_day if isinstance(first_day, dt.date) else dt.date.fromisoformat(str(first_day))
    n = int(m.group(2))
    start = dt.datetime.combine(first, dt.time(start_hour)) + dt.timedelta(days=n - 1)
    end = start + dt.timedelta(days=1)
    return (None, end) if m.group(1) else (start, end)
