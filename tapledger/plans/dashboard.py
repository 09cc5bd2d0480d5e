"""The dashboard's figures for each period that it offers, computed together and stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.text import volume_from_name
from tapledger.functions.time import day_number, event_day, hour_of
from tapledger.model import BEVERAGE_CATEGORIES, DAY_START_HOUR, DEFAULT_FIRST_DAY, tables
from tapledger.operators.commission import priced_lines
from tapledger.operators.ledger import ledger
from tapledger.operators.running import balance_change
from tapledger.plans.cashflow import TOP_UP_METHODS
from tapledger.plans.common import stack
from tapledger.sources.storage import new_output, write_and_read

# Each selectable period with its first and last event day.
PERIODS = (("1", 1, 1), ("2", 2, 2), ("3", 3, 3), ("up-to-1", 1, 1), ("up-to-2", 1, 2), ("up-to-3", 1, 3), ("all", 1, 3))
DAYS = 3


def _in_periods(df: DataFrame, belongs) -> DataFrame:
    """Each row once for every period to which it ``belongs``, by the period's first and last day; named in ``period``."""
    names = F.array(*[F.when(belongs(F.lit(first), F.lit(last)), F.lit(name)) for name, first, last in PERIODS])
    return df.withColumn("period", F.explode(F.array_compact(names)))


def _sum(condition: str, value: str = "amount") -> Column:
    return F.expr(f"coalesce(sum(CASE WHEN {condition} THEN {value} END), 0)")


def _tall(df: DataFrame) -> DataFrame:
    """A row for each figure of a frame with one row a period."""
    names = [c for c in df.columns if c != "period"]
    return df.select("period", stack([[F.lit(n), F.coalesce(F.col(n), F.lit(0)).cast("long")] for n in names], ["metric", "value"]))


def refresh_dashboard(spark: SparkSession, source, first_day=DEFAULT_FIRST_DAY, out: str | None = None) -> DataFrame:
    """Store sixteen figures for each selectable period, in place of those stored in ``out`` before; return them read back.

    Ledger and order lines are read once for all periods: amounts are added up per event day, transactions per hour, and
    customers are counted by the set of days on which they came. Only these small results are repeated for the periods.
    """
    t = tables(spark, source)
    end = dt.datetime.combine(dt.date.fromisoformat(str(first_day)), dt.time(DAY_START_HOUR)) + dt.timedelta(days=DAYS)
    day = day_number(event_day("created_at"), first_day)
    tx = ledger(t, "chip_id", "txn_type", "payment_method", "amount", "created_at", period=(None, end))
    # All days before the event are one: they only matter for the credit carried over.
    dated = tx.withColumn("day", F.greatest(day, F.lit(0)))

    hours = dated.groupBy("day", F.when(F.col("day") > 0, hour_of("created_at")).alias("hour")).agg(
        *[_sum(f"txn_type = 'topup' AND amount > 0 AND payment_method = '{m}'").alias(f"topups_{m}") for m in TOP_UP_METHODS],
        _sum("txn_type = 'order' AND chip_id IS NULL").alias("direct_sales"), F.count("*").alias("transactions"),
        F.sum(F.when(F.col("chip_id").isNotNull(), balance_change()).otherwise(0)).alias("credit"))
    moved = [f"topups_{m}" for m in TOP_UP_METHODS] + ["direct_sales", "transactions"]
    flows = _in_periods(hours, lambda first, last: F.col("day").between(first, last)).groupBy("period").agg(
        *[F.sum(c).alias(c) for c in moved], F.max("transactions").alias("peak_hour_transactions"))
    credit = _in_periods(hours, lambda first, last: F.col("day") <= last).groupBy("period").agg(F.sum("credit").alias("credit_held"))

    came = dated.where("chip_id is not null and day > 0").groupBy("chip_id").agg(
        *[F.max(F.col("day") == d).alias(f"day_{d}") for d in range(1, DAYS + 1)])
    sets = came.groupBy(*came.columns[1:]).agg(F.count("*").alias("chips"))
    days = F.array(*[F.when(F.col(f"day_{d}"), d) for d in range(1, DAYS + 1)])
    customers = _in_periods(sets, lambda first, last: F.exists(days, lambda d: F.coalesce(d.between(first, last), F.lit(False)))).groupBy(
        "period").agg(F.sum("chips").alias("customers"))

    lines = priced_lines(t, "product_id", "vendor_id", "quantity", "amount", "commission", "created_at", orders=tx)
    products = t.products.select("product_id", "category", F.coalesce("volume_ml", volume_from_name("name")).alias("volume_ml"), "is_returnable")
    lines = lines.join(products, "product_id", "left").join(t.merchants.select("vendor_id", "is_organizer"), "vendor_id", "left")
    drinks = ", ".join(f"'{c}'" for c in BEVERAGE_CATEGORIES)
    sales = lines.withColumn("day", day).where("day > 0").groupBy("day").agg(
        _sum("is_organizer").alias("organizer_sales"), _sum("is_organizer IS NOT TRUE").alias("external_sales"),
        _sum("NOT is_organizer", "commission").alias("commission"), _sum("NOT is_organizer", "amount - commission").alias("payout"),
        _sum(f"category IN ({drinks})", "quantity * CAST(volume_ml AS BIGINT)").alias("consumption_ml"),
        _sum("is_returnable AND quantity > 0", "quantity").alias("cups_issued"),
        _sum("is_returnable AND quantity < 0", "quantity").alias("cups_returned"))
    sold = _in_periods(sales, lambda first, last: F.col("day").between(first, last)).groupBy("period").agg(
        *[F.sum(c).alias(c) for c in sales.columns if c != "day"])

    # Periods without transactions have their zeros too.
    figures = spark.createDataFrame([(name,) for name, *_ in PERIODS], "period string")
    for part in (flows, credit, customers, sold):
        figures = figures.join(part, "period", "left")
    return write_and_read(_tall(figures).coalesce(1), out or new_output(spark, "dashboard"))
