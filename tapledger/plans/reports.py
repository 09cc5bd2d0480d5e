"""Labelled reports: display columns added to results of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.labels import FORMATS
from tapledger.model import tables
from tapledger.operators.profiles import customer_profiles
from tapledger.sources.storage import new_output, write_and_read


def add_labels(df: DataFrame, formats: dict[str, str], suffix: str = "_label") -> DataFrame:
    """Add ``{column}{suffix}`` display columns; ``formats`` maps a column to a format name."""
    unknown = {f for f in formats.values() if f not in FORMATS}
    if unknown:
        raise ValueError(f"unknown label formats {sorted(unknown)}; known: {sorted(FORMATS)}")
    return df.withColumns({f"{c}{suffix}": FORMATS[f](c) for c, f in formats.items()})


# Display formats of the customer profile report.
PROFILE_FORMATS = {
    "actual_balance": "price", "o_total": "short_price", "tu_total": "price", "t_count": "number",
    "hours_active": "number", "first_trx": "event_time", "last_trx": "event_time", "o_mean": "price",
}


def label_report(spark: SparkSession, source, formats: dict[str, str] | None = None) -> DataFrame:
    """The customer profile of every chip with human-readable display columns."""
    profiles = customer_profiles(spark, tables(spark, source))
    labelled = add_labels(profiles, formats or PROFILE_FORMATS)
    hours_in_minutes = F.col("hours_active") * 60
    return labelled.withColumn("hours_active_label", FORMATS["duration"](hours_in_minutes))


def build_customer_profiles(spark: SparkSession, source, out: str | None = None, period=None) -> DataFrame:
    """Write the profile of every chip (balances, activity, spend, refunds, account) and read it back."""
    profiles = customer_profiles(spark, tables(spark, source), period)
    return write_and_read(profiles, out or new_output(spark, "profiles"))
