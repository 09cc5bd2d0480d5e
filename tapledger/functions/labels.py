"""Display labels for report columns, as column expressions.

They run inside Spark on tables of any size (no per-row Python). Halves
round to even (``bround``), as the dashboards that read these labels do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapledger.functions.time import day_number, event_day
from tapledger.model import DEFAULT_FIRST_DAY

EVENT_DAYS = 3


def _c(col: "Column | str") -> Column:
    return F.col(col) if isinstance(col, str) else col


def _grouped(x: Column) -> Column:
    """Whole number with a space as thousands separator."""
    return F.regexp_replace(F.format_number(F.bround(x, 0), 0), ",", " ")


def number(col: "Column | str") -> Column:
    """``12 345``; null gives ``-``."""
    return F.coalesce(_grouped(_c(col).cast("double")), F.lit("-"))


def price(col: "Column | str") -> Column:
    """Minor units as whole CZK: ``2 CZK``; null gives ``0 CZK``."""
    return F.concat(F.coalesce(_grouped(_c(col).cast("double") / 100), F.lit("0")), F.lit(" CZK"))


def _short(x: Column) -> Column:
    def scaled(div: int, unit: str) -> Column:
        v = F.bround(x / div, 1)
        whole = x % div == 0
        return F.concat(F.when(whole, F.floor(v).cast("long").cast("string")).otherwise(F.format_string("%.1f", v)), F.lit(unit))
    a = F.abs(x)
    return (F.when(a >= 1_000_000, scaled(1_000_000, "M")).when(a >= 1_000, scaled(1_000, "K"))
            .otherwise(F.bround(x, 0).cast("long").cast("string")))


def short_number(col: "Column | str") -> Column:
    """``1K``, ``1.2K``, ``3.4M``; null gives ``0``."""
    return F.coalesce(_short(_c(col).cast("double")), F.lit("0"))


def short_price(col: "Column | str") -> Column:
    """Short number of CZK from minor units; null gives ``0 CZK``."""
    return F.concat(F.coalesce(_short(_c(col).cast("double") / 100), F.lit("0")), F.lit(" CZK"))


def volume(col: "Column | str") -> Column:
    """``N liters`` from 1000 ml, else ``N ml``; null gives ``0 liters``."""
    ml = _c(col).cast("double")
    return (F.when(ml.isNull(), F.lit("0 liters"))
            .when(F.abs(ml) >= 1000, F.concat(_grouped(ml / 1000), F.lit(" liters")))
            .otherwise(F.concat(_grouped(ml), F.lit(" ml"))))


def duration(minutes: "Column | str") -> Column:
    """``H h M min``, ``M min S s``, ``M min`` or ``S s`` from fractional minutes, truncating."""
    total_s = F.floor(_c(minutes).cast("double") * 60).cast("long")
    h, m, s = F.floor(total_s / 3600).cast("long"), F.floor(F.pmod(total_s, F.lit(3600)) / 60).cast("long"), F.pmod(total_s, F.lit(60))
    return (F.when(total_s.isNull() | (total_s == 0), F.lit("0 min"))
            .when(h > 0, F.format_string("%d h %d min", h, m))
            .when((m > 0) & (s > 0), F.format_string("%d min %d s", m, s))
            .when(m > 0, F.format_string("%d min", m))
            .otherwise(F.format_string("%d s", s)))


def percent(col: "Column | str") -> Column:
    """One decimal and `` %``; null gives ``0.0%``."""
    return F.coalesce(F.concat(F.format_number(F.bround(_c(col).cast("double"), 1), 1), F.lit(" %")), F.lit("0.0%"))


def date(col: "Column | str", time: bool = False) -> Column:
    """``dd.MM.``, with ``time`` also ``HH:mm``; null stays null."""
    return F.date_format(_c(col), "dd.MM. HH:mm" if time else "dd.MM.")


def event_time(col: "Column | str", first_day: "dt.date | str" = DEFAULT_FIRST_DAY, days: int = EVENT_DAYS) -> Column:
    """``Day N HH:00`` during the event, ``dd.MM. HH:00`` outside it; null stays null."""
    ts = _c(col)
    n = day_number(event_day(ts), first_day)
    clock = F.date_format(ts, "HH:00")
    return F.when(ts.isNull(), F.lit(None)).when(
        (n >= 1) & (n <= days), F.concat(F.lit("Day "), n.cast("string"), F.lit(" "), clock)).otherwise(
        F.concat(F.date_format(ts, "dd.MM."), F.lit(" "), clock))


FORMATS = {
    "number": number, "price": price, "short_number": short_number, "short_price": short_price,
    "volume": volume, "duration": duration, "percent": percent, "event_time": event_time, "date": date,
}
