"""Where the ledger went wrong: balances that stop matching, and places that ran offline.

Both analyses follow rows in the order of time. They first work within one
hour of a chip or place and then carry the hours' results forward, so that
a chip or place with very many rows never has to be followed by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.time import hour_of, micros_between
from tapledger.model import tables
from tapledger.operators.ledger import ledger


def trace_balance_breaks(spark: SparkSession, source) -> DataFrame:
    """The transactions at which a chip's recorded balance departs from its ledger, or returns to it.

    A gap is the ledger's balance less the recorded one; a break is a row
    whose gap differs from the chip's last known gap (0 at first).
    """
    t = tables(spark, source)
    tx = ledger(t, "chip_id", "txn_type", "amount", "balance_after", "created_at", where=F.col("chip_id").isNotNull())
    sign = F.when(F.col("txn_type") == "topup", 1).when(F.col("txn_type") == "order", -1).otherwise(0)
    within = Window.partitionBy("chip_id", "hour").orderBy("created_at", "txn_id")
    upto, before = (within.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))
    rows = tx.withColumns({"hour": hour_of("created_at"), "change": sign * F.col("amount")})
    # Balances and gaps as if the chip had started the hour with nothing.
    rows = rows.withColumn("balance", F.sum("change").over(upto)).withColumn("gap", F.col("balance") - F.col("balance_after"))
    rows = rows.withColumn("last_gap", F.last("gap", ignorenulls=True).over(before))
    latest = F.max_by("gap", F.when(F.col("gap").isNotNull(), F.struct("created_at", "txn_id")))
    hours = rows.groupBy("chip_id", "hour").agg(F.sum("change").alias("change"), latest.alias("gap"))
    earlier = Window.partitionBy("chip_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("opening", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    hours = hours.withColumn("opening_gap", F.coalesce(F.last(F.col("opening") + F.col("gap"), ignorenulls=True).over(earlier), F.lit(0)))
    rows = rows.where("gap is not null").join(hours.select("chip_id", "hour", "opening", "opening_gap"), ["chip_id", "hour"])
    gap = F.col("gap") + F.col("opening")
    rows = rows.withColumn("gap_change", gap - F.coalesce(F.col("last_gap") + F.col("opening"), "opening_gap")).where("gap_change != 0")
    return rows.join(t.chips.select("chip_id", "is_blocked"), "chip_id", "left").select(
        "txn_id", "chip_id", "is_blocked", "created_at", "txn_type", "amount", "balance_after",
        (F.col("balance") + F.col("opening")).alias("ledger_balance"), gap.alias("gap"), "gap_change")


PERIOD_SUMS = ("late_count", "late_sales", "late_topups")


def _merge_periods(periods: DataFrame, *by: str) -> DataFrame:
    """Join periods that overlap or touch, within each group of ``by``, and add up their sums."""
    order = Window.partitionBy(*by).orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("started_at") > reached).cast("int"), F.lit(1))
    numbered = periods.withColumn("starts", starts).withColumn(
        "period", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*by, "period").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        *[F.sum(c).cast("long").alias(c) for c in PERIOD_SUMS]).drop("period")


def offline_periods(spark: SparkSession, source, min_minutes: float = 2) -> DataFrame:
    """Periods in which transactions of a place waited at least ``min_minutes`` to reach the central system."""
    t = tables(spark, source)
    tx = ledger(t, "place_id", "txn_type", "amount", "created_at", "processed_at", where=F.col("processed_at").isNotNull())
    late = tx.where(micros_between("created_at", "processed_at") >= F.lit(round(min_minutes * 60_000_000)))

    def amount(kind: str) -> F.Column:
        return F.when(F.col("txn_type") == kind, F.col("amount")).otherwise(0)

    waits = late.select("place_id", hour_of("created_at").alias("hour"), F.col("created_at").alias("started_at"),
                        F.col("processed_at").alias("ended_at"), F.lit(1).alias("late_count"),
                        amount("order").alias("late_sales"), amount("topup").alias("late_topups"))
    periods = _merge_periods(_merge_periods(waits, "place_id", "hour"), "place_id")
    return periods.join(t.places.select("place_id", F.col("name").alias("place_name")), "place_id", "left").select(
        "place_id", "place_name", "started_at", "ended_at", *PERIOD_SUMS)
