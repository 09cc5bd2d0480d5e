"""Per-chip balances reconstructed from the ledger and bank refunds.

The ledger is event-sourced: a chip's balance is the sum of its top-ups
minus the sum of its orders (refunds are negative rows). The payment system
also records ``balance_after`` on each row; where the two disagree (blocked
chips), the difference is an integrity error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.time import in_period, ntz
from tapledger.model import Tables
from tapledger.operators.ledger import ledger
from tapledger.operators.running import balance_change
from tapledger.sources.refunds import parse_refunds


LEDGER_COLUMNS = ("chip_id", "txn_type", "payment_method", "amount", "balance_after", "created_at")


def chip_ledger(t: Tables, to=None, tx: DataFrame | None = None, extra: tuple = (), since=None) -> DataFrame:
    """Per chip: ledger balance, last recorded balance, top-up and order sums.

    One aggregation keyed by chip; its partial step collapses a hot chip
    before the shuffle. ``tx`` may pass a de-duplicated ledger that still
    holds chipless rows: they form one null-chip group whose balance
    columns are zero (every balance aggregate requires a chip), so callers
    can add ``extra`` aggregates over all rows in the same pass.

    With ``since``, the sums count only what happened from then on, the rows
    that ``extra`` finds marked by the column ``counted``; ``opening_ledger``
    and ``opening_last`` are both balances as they stood before it.
    """
    if tx is None:
        tx = ledger(t, "chip_id", "txn_type", "amount", "balance_after", "created_at",
                    period=(None, to) if to is not None else None, where=F.col("chip_id").isNotNull())
    tx = tx.withColumn("counted", in_period("created_at", (since, None)))
    chip = F.col("chip_id").isNotNull()
    is_topup, is_order = (chip & F.col("counted") & (F.col("txn_type") == kind) for kind in ("topup", "order"))
    order_key = F.when(chip & F.col("balance_after").isNotNull(), F.struct("created_at", "txn_id"))
    ledger_balance = F.expr("topped_up - onsite_refunded - spent")
    if since is not None:
        extra = (F.sum(F.when(chip & ~F.col("counted"), balance_change()).otherwise(0)).alias("opening_ledger"),
                 F.max_by("balance_after", F.when(~F.col("counted"), order_key)).alias("opening_last"), *extra)
        ledger_balance = ledger_balance + F.col("opening_ledger")
    return tx.groupBy("chip_id").agg(
        F.sum(F.when(is_topup & (F.col("amount") > 0), F.col("amount")).otherwise(0)).alias("topped_up"),
        F.sum(F.when(is_topup & (F.col("amount") < 0), -F.col("amount")).otherwise(0)).alias("onsite_refunded"),
        F.sum(F.when(is_order, F.col("amount")).otherwise(0)).alias("spent"),
        F.max_by("balance_after", order_key).alias("last_balance"),
        *extra,
    ).withColumn("ledger_balance", ledger_balance)


def chip_bank_refunds(t: Tables, refunds_until=None, since=None) -> DataFrame:
    """Per chip: approved refund amounts (parsed), approved before ``refunds_until`` if given.

    With ``since``, those approved before it are summed apart as ``opening_refunded``.
    """
    r = parse_refunds(t.credit_refunds).where(F.col("amount_minor").isNotNull() & F.col("approved_ts").isNotNull())
    if refunds_until is not None:
        r = r.where(F.col("approved_ts") < ntz(refunds_until))
    if since is None:
        return r.groupBy("chip_id").agg(F.sum("amount_minor").alias("bank_refunded"))
    counted = F.col("approved_ts") >= ntz(since)
    return r.groupBy("chip_id").agg(F.sum(F.when(counted, F.col("amount_minor"))).alias("bank_refunded"),
                                    F.sum(F.when(~counted, F.col("amount_minor"))).alias("opening_refunded"))


def chip_balances(t: Tables, to=None, refunds_until=None) -> DataFrame:
    """One row per chip in ``chips`` as of ``to`` (exclusive; none = no limit).

    ``actual_balance = last_balance - bank_refunded``; negative balances are
    kept and a missing last balance propagates as null.
    """
    until = refunds_until if refunds_until is not None else to
    led = chip_ledger(t, to)
    bank = chip_bank_refunds(t, until)
    out = (
        t.chips.select("chip_id")
        .join(led.select("chip_id", "ledger_balance", "last_balance"), "chip_id", "left")
        .join(bank, "chip_id", "left")
        .select(
            "chip_id",
            F.coalesce("ledger_balance", F.lit(0)).alias("ledger_balance"),
            "last_balance",
            F.coalesce("bank_refunded", F.lit(0)).alias("bank_refunded"),
        )
    )
    return out.select(
        "chip_id", "ledger_balance", "last_balance",
        (F.col("ledger_balance") - F.col("last_balance")).alias("integrity_error"),
        "bank_refunded",
        (F.col("last_balance") - F.col("bank_refunded")).alias("actual_balance"),
    )


def settled_balances(t: Tables, led: DataFrame | None = None, period=None) -> DataFrame:
    """Balances of every chip known to chips, the ledger or refunds, at the end of ``period`` (none = whole history).

    A missing last balance counts as the ledger balance, so that the balance
    funnel adds up: every chip that contributes money to one stage is
    present in all of them. ``chip_type`` is null for chips missing from
    ``chips``. ``led`` may pass a ``chip_ledger`` result computed elsewhere; its
    extra columns are passed through.

    With a period that has a start, money moved and integrity errors are those
    of the period, and ``opening_balance`` is the actual balance before it.
    ``led`` must then be computed with the same ``since``.
    """
    since, until = period or (None, None)
    # Both aggregates are already partitioned by chip, so the first full
    # outer join needs no further shuffle; only chips is shuffled for the second.
    led = chip_ledger(t, until, since=since) if led is None else led
    out = (led.join(chip_bank_refunds(t, until, since), "chip_id", "full")
           .join(t.chips.select("chip_id", "chip_type"), "chip_id", "full"))
    zero = F.lit(0).cast("long")
    ledger_balance = F.coalesce("ledger_balance", zero)
    last = F.coalesce("last_balance", ledger_balance)
    bank_refunded = F.coalesce("bank_refunded", zero)
    known = {"chip_id", "topped_up", "onsite_refunded", "spent", "last_balance", "ledger_balance", "opening_ledger", "opening_last"}
    extra = [c for c in led.columns if c not in known]
    integrity_error, refunded_by_then = ledger_balance - last, bank_refunded
    if since is not None:
        opening_ledger, opening_refunded = F.coalesce("opening_ledger", zero), F.coalesce("opening_refunded", zero)
        opening_last = F.coalesce("opening_last", opening_ledger)
        integrity_error = integrity_error - (opening_ledger - opening_last)
        refunded_by_then = bank_refunded + opening_refunded
        extra = [(opening_last - opening_refunded).alias("opening_balance"), *extra]
    return out.select(
        "chip_id", "chip_type",
        F.coalesce("topped_up", zero).alias("topped_up"),
        F.coalesce("onsite_refunded", zero).alias("onsite_refunded"),
        F.coalesce("spent", zero).alias("spent"),
        ledger_balance.alias("ledger_balance"),
        last.alias("last_balance"),
        integrity_error.alias("integrity_error"),
        bank_refunded.alias("bank_refunded"),
        (last - refunded_by_then).alias("actual_balance"),
        *extra,
    )
