"""Import of the ledger from a text export whose layout is given by parameters."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapledger.functions.text import strip_ws
from tapledger.model import SCHEMAS
from tapledger.sources.csv_io import read_csv
from tapledger.sources.storage import new_output, write_and_read

TIMES, AMOUNTS = ("created_at", "processed_at"), ("amount", "balance_after")
# The export's columns: ids as numbers, times and money as text.
EXPORT_SCHEMA = T.StructType([
    T.StructField(f.name, T.StringType() if f.name in TIMES + AMOUNTS else f.dataType) for f in SCHEMAS["transactions"]])


@dataclass(frozen=True)
class Layout:
    """How an export writes times and numbers. Offsets are hours ahead of UTC; each thousands sign is one character."""

    time_formats: tuple[str, ...] = ("dd.MM.yyyy HH:mm:ss.SSSSSS",)
    export_offset: int = 0
    venue_offset: int = 2
    decimal: str = ","
    thousands: str = " \u00a0\u202f"


def parse_time(text: str, layout: Layout) -> Column:
    """Venue time of a text column by the first format that fits, else null."""
    # Parsed with a stated zone, so that the session's own zone has no say.
    parsed = F.coalesce(*[F.try_to_timestamp(F.concat(strip_ws(text), F.lit(" +00:00")), F.lit(f"{f} XXX")) for f in layout.time_formats])
    since = F.timestamp_add("MICROSECOND", F.unix_micros(parsed), F.lit("1970-01-01").cast("timestamp_ntz"))
    return F.timestamp_add("HOUR", F.lit(layout.venue_offset - layout.export_offset), since)


def parse_money(text: str, layout: Layout) -> Column:
    """Minor units of a text column; null for anything but a number without digits beyond hundredths."""
    mark = re.escape(layout.decimal)
    sign = f"[{re.escape(layout.thousands)}]" if layout.thousands else "(?!)"
    t = strip_ws(text)
    ok = t.rlike(rf"^[+-]?(\d+|\d{{1,3}}({sign}\d{{3}})+)({mark}\d{{1,2}}0*)?$")
    plain = F.regexp_replace(F.regexp_replace(t, sign, ""), mark, ".")
    return F.when(ok, (plain.try_cast("decimal(38,2)") * 100).try_cast("long"))


def typed_ledger(export: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """One row per ``txn_id`` with typed times and money; ``failed_fields`` names the columns whose text did not fit."""
    values = {c: parse_time(c, layout) for c in TIMES} | {c: parse_money(c, layout) for c in AMOUNTS}
    parsed = export.dropDuplicates(["txn_id"]).select("*", *[v.alias(f"{c}_value") for c, v in values.items()])
    order = [c for c in export.columns if c in values]
    failed = F.array(*[F.when(F.col(c).isNotNull() & F.col(f"{c}_value").isNull(), F.lit(c)) for c in order])
    return parsed.select(*[F.col(f"{c}_value").alias(c) if c in values else F.col(c) for c in export.columns],
                         F.filter(failed, lambda c: c.isNotNull()).alias("failed_fields"))


def import_ledger_export(spark: SparkSession, paths: "str | list[str]", layout: Layout = Layout(), out: str | None = None) -> DataFrame:
    """Read an exported ledger with a declared schema, write it as a typed table and return that."""
    return write_and_read(typed_ledger(read_csv(spark, paths, EXPORT_SCHEMA), layout), out or new_output(spark, "imported-ledger"))
