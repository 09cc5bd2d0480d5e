"""Commission owed to the organizer on each order line (rounded exactly)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapledger.functions.money import commission
from tapledger.model import Tables
from tapledger.operators.ledger import distinct_lines, distinct_transactions, lines_in, order_lines


def deal_spans(deals: DataFrame) -> DataFrame:
    """Each vendor's deals as ``[valid_from, valid_to)`` spans.

    A line without a deal takes the vendor's deal in force at its order's
    time, i.e. the one with the latest ``valid_from`` not after it. Turning
    the small deals table into spans makes that an equi-join on vendor with a
    range predicate and exactly one match, instead of a join-then-aggregate
    over the fact table. The window runs over the deals table only.
    """
    w = Window.partitionBy("vendor_id").orderBy("valid_from", "deal_id")
    return deals.select(
        "vendor_id", F.col("deal_id").alias("span_deal_id"), "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"))


def with_commission(lines: DataFrame, deals: DataFrame, ts: str = "created_at") -> DataFrame:
    """Add ``deal_id`` (resolved), ``commission_bp`` and ``commission`` to lines.

    ``lines`` needs ``vendor_id``, ``deal_id``, ``amount``, ``vat_bp`` and
    the order time ``ts``.
    """
    spans = deal_spans(deals)
    cond = (
        (F.col("l.vendor_id") == F.col("s.vendor_id")) & F.col("l.deal_id").isNull()
        & (F.col("s.valid_from") <= F.col(f"l.{ts}"))
        & (F.col("s.valid_to").isNull() | (F.col(f"l.{ts}") < F.col("s.valid_to")))
    )
    resolved = (
        lines.alias("l").join(spans.alias("s"), cond, "left")
        .select("l.*", F.col("s.span_deal_id"))
        .withColumn("deal_id", F.coalesce(F.col("deal_id"), F.col("span_deal_id")))
        .drop("span_deal_id")
    )
    rates = deals.select("deal_id", "commission_bp")
    return (
        resolved.join(rates, "deal_id", "left")
        .withColumn("commission_bp", F.coalesce(F.col("commission_bp"), F.lit(0)))
        .withColumn("commission", commission("amount", "commission_bp", "vat_bp"))
    )


def item_commission(t: Tables) -> DataFrame:
    """Every distinct order line with its deal, rate and commission.

    Lines whose transaction is missing are kept; they can only use their
    own ``deal_id``.
    """
    lines = distinct_lines(t.transaction_items, shares=t.shares)
    times = distinct_transactions(t.transactions, "created_at", shares=t.shares)
    return with_commission(lines.join(times, "txn_id", "left"), t.deals).select(
        "txn_id", "line_no", "vendor_id", "deal_id", "commission_bp", "amount", "commission")


def with_order_commission(t: Tables, tx: DataFrame, period=None) -> DataFrame:
    """``tx``, distinct transactions, with the ``commission`` of all their lines (null without lines).

    The lines join the transactions at hand, and both stay partitioned by ``txn_id``, so the ledger is read and
    shuffled once.
    """
    lines = lines_in(t, "txn_id", "line_no", "vendor_id", "deal_id", "amount", "vat_bp", period=period)
    joined = tx.withColumnRenamed("amount", "txn_amount").join(lines, "txn_id", "left")
    keys = [c if c != "amount" else "txn_amount" for c in tx.columns]
    return with_commission(joined, t.deals).groupBy(*keys).agg(
        F.sum(F.when(F.col("line_no").isNotNull(), F.col("commission"))).alias("commission")).withColumnRenamed("txn_amount", "amount")


def priced_lines(t: Tables, *cols: str, period=None, orders: DataFrame | None = None) -> DataFrame:
    """Distinct order lines of orders in ``period`` with their commission."""
    lines = order_lines(t, period=period, orders=orders)
    out = with_commission(lines, t.deals)
    return out.select(*cols) if cols else out
