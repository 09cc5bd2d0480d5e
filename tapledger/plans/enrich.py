"""Row-level ledger views: periods, event days, commission, enriched transactions,
the product dimension, program overlap and chip balances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.time import day_number, event_day, hour_of, preset_period
from tapledger.model import DAY_START_HOUR, DEFAULT_FIRST_DAY, SCHEMAS, tables
from tapledger.operators import balances, commission, products
from tapledger.operators.ledger import ledger, lookup
from tapledger.sources.storage import new_output, write_and_read

TRANSACTION_COLUMNS = SCHEMAS["transactions"].fieldNames()


def filter_period(spark: SparkSession, source, preset: str = "all", first_day: "dt.date | str" = DEFAULT_FIRST_DAY,
                  start_hour: int = DAY_START_HOUR) -> DataFrame:
    """Distinct ledger rows of 'day N', 'up to day N' or 'all' (unknown presets mean all).

    The period becomes a ``created_at`` range that reaches the Parquet scan.
    """
    t = tables(spark, source)
    return ledger(t, period=preset_period(preset, first_day, start_hour)).select(*TRANSACTION_COLUMNS)


def business_day(spark: SparkSession, source, start_hour: int = DAY_START_HOUR,
                 first_day: "dt.date | str" = DEFAULT_FIRST_DAY) -> DataFrame:
    """Every distinct transaction with its event day and day number (1 on ``first_day``)."""
    tx = ledger(tables(spark, source), "created_at")
    day = event_day("created_at", start_hour)
    return tx.select("txn_id", "created_at", day.alias("event_day"), day_number(day, first_day).alias("day_number"))


def item_commission(spark: SparkSession, source) -> DataFrame:
    """Commission on every distinct order line from the vendor's deal, without VAT, rounded exactly."""
    return commission.item_commission(tables(spark, source))


def enrich_transactions(spark: SparkSession, source) -> DataFrame:
    """One row per transaction with its kind, chip type, event day and commission."""
    t = tables(spark, source)
    tx = ledger(t, "chip_id", "txn_type", "payment_method", "place_id", "amount", "created_at", keyed=True)
    tx = commission.with_order_commission(t, tx)
    tx = lookup(tx, t.chips.select("chip_id", "chip_type"), "chip_id", large=t.large)
    typ, amt = F.col("txn_type"), F.col("amount")
    kind = (F.when((typ == "topup") & (amt >= 0), "topup").when((typ == "topup") & (amt < 0), "topup_refund")
            .when((typ == "order") & (amt >= 0), "sale").when((typ == "order") & (amt < 0), "sale_refund")
            .when(typ == "chip_register", "registration"))
    comm = F.when(typ == "order", F.coalesce("commission", F.lit(0))).otherwise(F.lit(0)).cast("long")
    return tx.select("txn_id", kind.alias("kind"), "chip_id", "chip_type", "payment_method", "place_id", "amount",
                     comm.alias("commission"), "created_at", event_day("created_at").alias("event_day"))


def enrich_products(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Write the product dimension with volume, returnable flag and brand; return it read back."""
    t = tables(spark, source)
    enriched = products.enriched_products(t)
    return write_and_read(enriched, out or new_output(spark, "products"))


def chip_balances(spark: SparkSession, source, to=None, refunds_until=None) -> DataFrame:
    """Each chip's ledger, last recorded, refunded and actual balance as of ``to``."""
    return balances.chip_balances(tables(spark, source), to=to, refunds_until=refunds_until)


def program_activity(spark: SparkSession, source, stage: str | None = None, period=None) -> DataFrame:
    """Orders, net sales and distinct customers during each lineup entry ``[start, end)``.

    Interval join: each entry is expanded to the hours it touches (a few
    rows per entry), orders are matched on their hour with an equi-join and
    the exact range is checked on the pairs. Overlapping entries each count
    the same order. With a ``period``, only its orders count.
    """
    t = tables(spark, source)
    lineup = t.lineup
    if stage is not None:
        lineup = lineup.where((F.col("stage_name") == stage) | F.col("stage_name").isNull())
    last_hour = hour_of(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end_time")))
    hours = lineup.where(F.col("end_time") > F.col("start_time")).select(
        "entry_id", "start_time", "end_time",
        F.explode(F.sequence(hour_of("start_time"), last_hour, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    orders = ledger(t, "chip_id", "txn_type", "amount", "created_at", period=period, where=F.col("txn_type") == "order").withColumn(
        "hour", hour_of("created_at"))
    matched = orders.join(hours, "hour").where(
        (F.col("created_at") >= F.col("start_time")) & (F.col("created_at") < F.col("end_time")))
    per = matched.groupBy("entry_id").agg(
        F.count("*").alias("order_count"), F.sum("amount").alias("net_amount"),
        F.count_distinct("chip_id").alias("customer_count"))
    return lineup.join(per, "entry_id", "left").select(
        "entry_id", "entry_name", "stage_name", "start_time", "end_time",
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("net_amount", F.lit(0)).cast("long").alias("net_amount"),
        F.coalesce("customer_count", F.lit(0)).cast("long").alias("customer_count"))

