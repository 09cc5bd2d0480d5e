"""Where credit goes over time: which top-up paid for what, and each chip's balance at any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.time import hour_of, ntz
from tapledger.model import tables
from tapledger.operators.ledger import ledger
from tapledger.operators.running import balance_change, running_sum
from tapledger.sources.storage import new_output, write_and_read

# A chip's credit is matched in pieces of this much money (minor units), so that no task matches all of a busy chip.
MATCHED_AT_ONCE = 10_000_000


def fund_purchases(spark: SparkSession, source) -> DataFrame:
    """Which credit paid for which use, first in, first out, and the credit that is left.

    Credits and uses each lie end to end on a line of money, in order of time. The line is cut wherever either side has
    an end; each piece then belongs to the credit and to the use that end next on it. Nothing is paired and filtered, so
    the work grows with the transactions alone. Uses beyond all credit have no credit, credit never used has no use.
    """
    tx = ledger(tables(spark, source), "chip_id", "txn_type", "payment_method", "amount", "created_at",
                where=F.col("chip_id").isNotNull() & F.col("txn_type").isin("topup", "order") & (F.col("amount") != 0))
    sides = tx.select("chip_id", "txn_id", "payment_method", "created_at", hour_of("created_at").alias("hour"),
                      F.abs("amount").alias("value"), (balance_change() > 0).alias("is_credit"))
    ends = running_sum(sides, ["chip_id", "is_credit"], "hour", ["created_at", "txn_id"], "value", "end")
    ends = ends.select("chip_id", "txn_id", "end", F.expr(f"(end - 1) div {MATCHED_AT_ONCE}").alias("stretch"),
                       F.when(F.col("is_credit"), F.struct("txn_id", "payment_method")).alias("credit"),
                       F.when(~F.col("is_credit"), F.struct("txn_id")).alias("use"))

    # Backwards, the last credit and use seen are those that end next.
    back = Window.partitionBy("chip_id", "stretch").orderBy(F.desc("end"), F.desc("txn_id"))
    seen = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.select("chip_id", "stretch", "end", F.lead("end").over(back).alias("begin"),
                         *[F.last(c, ignorenulls=True).over(seen).alias(c) for c in ("credit", "use")])
    stretches = ends.groupBy("chip_id", "stretch").agg(
        F.max("end").alias("last_end"), *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("end"))).alias(c) for c in ("credit", "use")])
    across = Window.partitionBy("chip_id").orderBy(F.desc("stretch"))
    later = across.rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("chip_id", "stretch", F.lead("last_end", 1, 0).over(across).alias("opening"),
                                 *[F.last(c, ignorenulls=True).over(later).alias(f"later_{c}") for c in ("credit", "use")])
    pieces = pieces.join(stretches, ["chip_id", "stretch"]).select(
        "chip_id", F.coalesce("credit", "later_credit").alias("credit"), F.coalesce("use", "later_use").alias("use"),
        (F.col("end") - F.coalesce("begin", "opening")).alias("amount"))
    return pieces.where("amount > 0").select(
        "chip_id", F.col("credit.txn_id").alias("credit_txn_id"), F.col("use.txn_id").alias("use_txn_id"),
        F.col("credit.payment_method").alias("credit_method"), "amount")


def balance_history(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Store each chip's balance as periods in which it stays the same, from its first credit on; return them read back."""
    tx = ledger(tables(spark, source), "chip_id", "txn_type", "amount", "created_at", where=F.col("chip_id").isNotNull())
    changes = tx.groupBy("chip_id", "created_at").agg(F.sum(balance_change()).alias("change")).where("change != 0")
    changes = running_sum(changes.withColumn("hour", hour_of("created_at")), ["chip_id"], "hour", ["created_at"], "change", "balance")
    within = Window.partitionBy("chip_id", "hour").orderBy("created_at")
    following = changes.groupBy("chip_id", "hour").agg(F.min("created_at").alias("first")).select(
        "chip_id", "hour", F.lead("first").over(Window.partitionBy("chip_id").orderBy("hour")).alias("next_hour"))
    periods = changes.withColumn("next", F.lead("created_at").over(within)).join(following, ["chip_id", "hour"]).select(
        "chip_id", F.col("created_at").alias("valid_from"), F.coalesce("next", "next_hour").alias("valid_to"), "balance")
    return write_and_read(periods, out or new_output(spark, "balance-history"))


def balances_at(history: DataFrame, moment) -> DataFrame:
    """``chip_id, balance`` at a moment, from a stored :func:`balance_history`; chips that never had credit by then are left out."""
    at = ntz(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("chip_id", "balance")
