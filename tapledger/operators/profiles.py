"""Per-chip customer profiles (a customer is a wristband chip).

Each profile part reduces its fact table to one row per chip with a single
keyed aggregation (partial aggregation absorbs hot chips) before any join,
so joining the parts never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.text import email_domain
from tapledger.functions.time import event_day, micros_between
from tapledger.model import Tables, tables
from tapledger.operators.balances import chip_balances
from tapledger.operators.ledger import ledger
from tapledger.sources.refunds import parse_refunds


def chip_activity(spark: SparkSession, source, period=None) -> DataFrame:
    """Registration time, first and last transaction, active days and hours, transaction count.

    Activity means non-registration transactions. Active hours sum, over
    event days, the span from the day's first to its last activity.
    """
    t = tables(spark, source)
    tx = ledger(t, "chip_id", "txn_type", "created_at", period=period, where=F.col("chip_id").isNotNull())
    reg = F.col("txn_type") == "chip_register"
    act = F.when(~reg, F.col("created_at"))
    daily = tx.groupBy("chip_id", event_day("created_at").alias("day")).agg(
        F.min(F.when(reg, F.col("created_at"))).alias("reg_at"),
        F.min(act).alias("first"), F.max(act).alias("last"), F.count(act).alias("n"))
    return daily.groupBy("chip_id").agg(
        F.min("reg_at").alias("reg_at"),
        F.min("first").alias("first_trx"),
        F.max("last").alias("last_trx"),
        F.sum("n").cast("long").alias("t_count"),
        F.count(F.when(F.col("n") > 0, F.lit(1))).alias("days_active"),
        F.coalesce(F.sum(micros_between("first", "last") / F.lit(3_600_000_000.0)), F.lit(0.0)).alias("hours_active"),
    )


def chip_spend_stats(spark: SparkSession, source, period=None) -> DataFrame:
    """Count, total, max, mean and mode of a chip's orders and top-ups, and its top-up card brand.

    Modes take the lowest value on ties; ``mode`` keeps a value-to-count map
    per chip, bounded by the chip's distinct amounts.
    """
    t = tables(spark, source)
    tx = ledger(t, "chip_id", "txn_type", "payment_method", "card_brand", "amount", period=period,
                where=F.col("chip_id").isNotNull() & F.col("txn_type").isin("order", "topup"))
    order, topup = F.col("txn_type") == "order", F.col("txn_type") == "topup"
    o = F.when(order, F.col("amount"))
    os_ = F.when(order & (F.col("amount") > 0), F.col("amount"))
    tu = F.when(topup, F.col("amount"))
    brand = F.when(topup & (F.col("payment_method") == "card"), F.col("card_brand"))
    return tx.groupBy("chip_id").agg(
        F.count(o).alias("o_count"), F.coalesce(F.sum(o), F.lit(0)).cast("long").alias("o_total"),
        F.max(o).alias("o_max"), F.avg(o).alias("o_mean"), F.mode(o, True).alias("o_mode"),
        F.avg(os_).alias("os_mean"), F.mode(os_, True).alias("os_mode"),
        F.count(tu).alias("tu_count"), F.coalesce(F.sum(tu), F.lit(0)).cast("long").alias("tu_total"),
        F.max(tu).alias("tu_max"), F.avg(tu).alias("tu_mean"), F.mode(tu, True).alias("tu_mode"),
        F.mode(brand, True).alias("tu_card_brand"),
    )


def chip_refund_profile(spark: SparkSession, source) -> DataFrame:
    """Approved bank-refund amount and the attributes of each chip's latest refund request.

    The latest request has the greatest parsed ``created_ts`` (unparseable
    ranks lowest), ties to the greater ``refund_id``.
    """
    t = tables(spark, source)
    r = parse_refunds(t.credit_refunds)
    latest = F.struct(
        email_domain("email").alias("br_email_domain"), F.col("country").alias("br_country"),
        F.col("request_source").alias("br_source"), F.col("bank_name").alias("br_bank"),
        F.col("created_ts").alias("br_created_at"), F.col("approved_ts").alias("br_approved_at"))
    approved = F.when(F.col("approved_ts").isNotNull(), F.col("amount_minor"))
    agg = r.groupBy("chip_id").agg(
        F.count("*").alias("br_request_count"),
        F.coalesce(F.sum(approved), F.lit(0)).cast("long").alias("br_amount"),
        F.max_by(latest, F.struct("created_ts", "refund_id")).alias("latest"))
    return agg.select("chip_id", "br_request_count", "br_amount", "latest.*")


def chip_account_profile(spark: SparkSession, source) -> DataFrame:
    """Account email domain, country and source; latest online order's method, card and source.

    One row per chip of ``chips`` that has an account or at least one online order.
    """
    t = tables(spark, source)
    accounts = t.accounts.select(
        "account_id", email_domain("email").alias("a_email_domain"), F.col("country").alias("a_country"),
        F.col("request_source").alias("a_source"))
    with_account = t.chips.select("chip_id", "account_id").join(accounts, "account_id").drop("account_id")
    latest = F.struct(F.col("payment_method").alias("eo_method"), F.col("card_brand").alias("eo_card_brand"),
                      F.col("request_source").alias("eo_source"))
    orders = t.online_orders.join(t.chips.select("chip_id"), "chip_id", "left_semi").groupBy("chip_id").agg(
        F.max_by(latest, F.struct("created_at", "order_id")).alias("eo")).select("chip_id", "eo.*")
    return with_account.join(orders, "chip_id", "full").select(
        "chip_id", "a_email_domain", "a_country", "a_source", "eo_method", "eo_card_brand", "eo_source")


PROFILE_COLUMNS = (
    "chip_id", "chip_type", "is_blocked",
    "last_balance", "actual_balance",
    "reg_at", "first_trx", "last_trx", "t_count", "days_active", "hours_active",
    "o_count", "o_total", "o_max", "o_mean", "o_mode", "os_mean", "os_mode",
    "tu_count", "tu_total", "tu_max", "tu_mean", "tu_mode", "tu_card_brand",
    "br_amount", "br_email_domain", "br_country", "br_source", "br_bank", "br_created_at", "br_approved_at",
    "a_email_domain", "a_country", "a_source", "eo_method", "eo_card_brand", "eo_source",
)


def customer_profiles(spark: SparkSession, source, period=None) -> DataFrame:
    """One row per chip of ``chips`` with balances, activity, spend, refund and account profiles.

    Every part is already reduced to one row per chip, so the left joins
    only widen rows. With a period, balances are taken as of its end.
    """
    t: Tables = tables(spark, source)
    to = period[1] if period else None
    base = t.chips.select("chip_id", "chip_type", "is_blocked")
    parts = [
        chip_balances(t, to=to).drop("chip_type"),
        chip_activity(spark, t, period),
        chip_spend_stats(spark, t, period),
        chip_refund_profile(spark, t).drop("br_request_count"),
        chip_account_profile(spark, t),
    ]
    out = base
    for p in parts:
        out = out.join(p, "chip_id", "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("t_count", "days_active", "o_count", "o_total",
                                                                      "tu_count", "tu_total", "br_amount")}
    return out.withColumns(zero).withColumn("hours_active", F.coalesce("hours_active", F.lit(0.0))).select(
        *PROFILE_COLUMNS)
