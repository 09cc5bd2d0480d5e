"""The event's books: credit from day to day, and the closing statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.time import event_day, in_period
from tapledger.model import tables
from tapledger.operators.balances import settled_balances
from tapledger.operators.ledger import ledger, order_lines
from tapledger.plans.cashflow import vendor_settlement
from tapledger.sources.refunds import parse_refunds
from tapledger.sources.storage import new_output, write_and_read

MOVEMENTS = ("topped_up", "spent", "onsite_refunds", "bank_refunds")


def credit_rollforward(spark: SparkSession, source, period=None) -> DataFrame:
    """Credit on chips at the start and end of each event day, and what changed it in between.

    Days run without gaps from the first to the last with a movement in
    ``period``; all movements before it make up the first opening balance.
    """
    t = tables(spark, source)
    start, end = period or (None, None)
    until = (None, end)
    amount, none = F.col("amount"), F.lit(0).cast("long")
    topup = F.col("txn_type") == "topup"
    tx = ledger(t, "chip_id", "txn_type", "amount", "created_at", period=until,
                where=F.col("chip_id").isNotNull() & F.col("txn_type").isin("topup", "order"))
    paid = tx.select(
        F.col("created_at").alias("at"), F.when(topup & (amount > 0), amount).otherwise(none).alias("topped_up"),
        F.when(topup, none).otherwise(amount).alias("spent"),
        F.when(topup & (amount < 0), -amount).otherwise(none).alias("onsite_refunds"), none.alias("bank_refunds"))
    refunded = parse_refunds(t.credit_refunds).where("chip_id is not null and amount_minor is not null and approved_ts is not null").where(
        in_period("approved_ts", until)).select(
        F.col("approved_ts").alias("at"), none.alias("topped_up"), none.alias("spent"), none.alias("onsite_refunds"),
        F.col("amount_minor").alias("bank_refunds"))
    # Movements before the period share one row without a day, which sorts first.
    day = F.when(in_period("at", (start, None)), event_day("at")).alias("day")
    daily = paid.unionByName(refunded).groupBy(day).agg(*[F.sum(c).alias(c) for c in MOVEMENTS])
    spine = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    days = spine.join(daily.where("day is not null"), "day", "left").unionByName(daily.where("day is null"))
    days = days.withColumns({c: F.coalesce(c, none) for c in MOVEMENTS})
    change = F.expr("topped_up - spent - onsite_refunds - bank_refunds")
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("closing", F.sum(change).over(upto)).where("day is not null")
    return days.select("day", (F.col("closing") - change).alias("opening"), *MOVEMENTS, "closing")


SOURCES = ("topups", "direct_sales")
USES = ("vendor_payouts", "vendor_commission", "organizer_sales", "line_differences", "onsite_refunds", "unassigned_topups",
        "bank_refunds", "vip_leftover", "integrity_errors", "unclaimed")


def _sums(df: DataFrame, **amounts: str) -> dict[str, int]:
    return df.agg(*[F.coalesce(F.sum(F.expr(e)), F.lit(0)).cast("long").alias(n) for n, e in amounts.items()]).first().asDict()


def close_event_books(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Store the vendors' settlement, the chips' final balances and a statement of where money came from and went.

    The three tables lie in sub-folders of ``out`` and replace those of an
    earlier run. The statement is only written once its sources equal its
    uses. Order amounts that no line accounts for are an item of their own.
    """
    t = tables(spark, source)
    out = out or new_output(spark, "books")
    settlement = write_and_read(vendor_settlement(spark, t), f"{out}/vendor_settlement")
    balances = write_and_read(settled_balances(t), f"{out}/chip_balances")
    tx = ledger(t, "chip_id", "txn_type", "amount", where=F.col("txn_type").isin("topup", "order"))
    amounts = _sums(
        tx, topups="CASE WHEN txn_type = 'topup' AND amount > 0 THEN amount END",
        direct_sales="CASE WHEN txn_type = 'order' AND chip_id IS NULL THEN amount END",
        orders="CASE WHEN txn_type = 'order' THEN amount END",
        onsite_refunds="CASE WHEN txn_type = 'topup' AND amount < 0 THEN -amount END",
        unassigned_topups="CASE WHEN txn_type = 'topup' AND chip_id IS NULL THEN amount END")
    amounts |= _sums(settlement.where("is_total"), vendor_payouts="payout", vendor_commission="commission")
    own = t.merchants.where("is_organizer").select("vendor_id")
    amounts |= _sums(order_lines(t, "txn_id", "line_no", "vendor_id", "amount").join(own, "vendor_id", "left_semi"), organizer_sales="amount")
    amounts |= _sums(
        balances, bank_refunds="bank_refunded", vip_leftover="CASE WHEN chip_type = 'VIP' THEN actual_balance END",
        integrity_errors="integrity_error", unclaimed="CASE WHEN chip_type IS DISTINCT FROM 'VIP' THEN actual_balance END")
    amounts["line_differences"] = amounts["orders"] - sum(amounts[i] for i in ("vendor_payouts", "vendor_commission", "organizer_sales"))
    had, used = (sum(amounts[i] for i in items) for items in (SOURCES, USES))
    if had != used:
        raise ValueError(f"the books do not balance: sources {had}, uses {used}")
    rows = [(n, "source" if item in SOURCES else "use", item, amounts[item]) for n, item in enumerate(SOURCES + USES, start=1)]
    statement = spark.createDataFrame(rows, "item_no int, side string, item string, amount long")
    return write_and_read(statement.coalesce(1), f"{out}/statement")
