"""Table-cleaning jobs for exported text columns: timestamps and decimal numbers.

Exports carry times and amounts as text in several layouts. These jobs
convert the named columns in place, keep every row, and list the columns
that held text which did not parse in ``failed_fields``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.text import blank, parse_venue_timestamp, strip_ws


def _flag(df: DataFrame, failures: list[F.Column], name: str) -> DataFrame:
    found = F.filter(F.array(*failures), lambda x: x.isNotNull())
    if name in df.columns:
        return df.withColumn(name, F.concat(F.col(name), found))
    return df.withColumn(name, found)


def normalize_timestamps(df: DataFrame, cols: list[str], failed: str = "failed_fields") -> DataFrame:
    """Parse text columns holding venue times (see ``parse_venue_timestamp``) into ``timestamp_ntz``."""
    parsed = {c: parse_venue_timestamp(c) for c in cols}
    failures = [F.when(~blank(c) & parsed[c].isNull(), F.lit(c)) for c in cols]
    return _flag(df, failures, failed).withColumns(parsed)


def normalize_decimals(df: DataFrame, cols: list[str], scale: int = 2, failed: str = "failed_fields") -> DataFrame:
    """Parse formatted decimal text (``1 234,50``) into exact ``decimal(38, scale)`` values.

    Text with more decimals than ``scale`` counts as failed, as it would lose
    digits or hold a thousands separator.
    """
    def parse(c: str) -> F.Column:
        t = F.regexp_replace(strip_ws(c), "[ \u00a0\u202f]", "")
        ok = t.rlike(rf"^[+-]?\d+([.,]\d{{1,{max(1, int(scale))}}})?$")
        return F.when(ok, F.regexp_replace(t, ",", ".").try_cast(f"decimal(38,{int(scale)})"))
    parsed = {c: parse(c) for c in cols}
    failures = [F.when(~blank(c) & parsed[c].isNull(), F.lit(c)) for c in cols]
    return _flag(df, failures, failed).withColumns(parsed)
