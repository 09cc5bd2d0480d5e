"""Ledger building blocks shared by every analysis.

The raw ledger repeats some rows verbatim (offline terminals resend). A
transaction is identified by ``txn_id`` and an order line by
``(txn_id, line_no)``. Rows are dealt by ``txn_id`` before copies are removed,
so that a task holds the keys of its share of the transactions, not those of
all rows that it read, and joins on ``txn_id`` need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapledger.functions.time import event_day, in_period, ntz
from tapledger.model import DAY_START_HOUR, Tables


def _fixed_width(df: DataFrame, keys: list[str]) -> bool:
    return all(isinstance(f.dataType, (T.NumericType, T.BooleanType, T.DateType, T.TimestampType,
                                       T.TimestampNTZType))
               for f in df.schema.fields if f.name not in keys)


def _dedupe(df: DataFrame, keys: list[str], keyed: bool = False, shares: int | None = None) -> DataFrame:
    """Drop copies, which are identical rows sharing ``keys``.

    The number of partitions is given, by ``shares`` or else the session, since
    adaptive execution would merge them into few tasks that hold many keys each.

    With only fixed-width payload columns, a hash aggregate on the keys is
    enough. String payloads would force a sort-based aggregate there, so those
    rows are de-duplicated on all columns instead, which hash-aggregates
    and gives the same rows because copies are identical. ``keyed`` asks
    for the keys anyway, when a join on them follows, which wants the rows
    sorted.
    """
    df = df.repartition(shares or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "txn_id")
    return df.dropDuplicates(keys) if keyed or _fixed_width(df, keys) else df.distinct()


def distinct_transactions(tx: DataFrame, *cols: str, keyed: bool = False, shares: int | None = None) -> DataFrame:
    """One row per ``txn_id``; optionally only ``cols`` (``txn_id`` is always kept).

    Projecting before the de-duplication keeps the shuffle narrow.
    """
    if cols:
        keep = ["txn_id"] + [c for c in cols if c != "txn_id"]
        tx = tx.select(*keep)
    return _dedupe(tx, ["txn_id"], keyed, shares)


def distinct_lines(items: DataFrame, *cols: str, shares: int | None = None) -> DataFrame:
    """One row per ``(txn_id, line_no)``; optionally only ``cols``."""
    if cols:
        keep = ["txn_id", "line_no"] + [c for c in cols if c not in ("txn_id", "line_no")]
        items = items.select(*keep)
    return _dedupe(items, ["txn_id", "line_no"], shares=shares)


def day_range(period, start_hour: int = DAY_START_HOUR) -> Column:
    """Event days a ``[from, to)`` period can touch, for pruning day partitions."""
    cond = F.lit(True)
    if period:
        lo, hi = period
        if lo is not None:
            cond = cond & (F.col("event_day") >= event_day(ntz(lo), start_hour))
        if hi is not None:
            cond = cond & (F.col("event_day") <= event_day(F.timestamp_add("MICROSECOND", F.lit(-1), ntz(hi)), start_hour))
    return cond


def ledger(t: Tables, *cols: str, period=None, where: Column | None = None, keyed: bool = False) -> DataFrame:
    """Distinct transactions in ``period`` (on ``created_at``), filtered first.

    Filters run before the de-duplication: copies are identical, so the
    result is the same, and the predicates reach the Parquet scan. A ledger
    stored by event day also gets the matching day-partition filter, and a
    ledger known to be free of copies skips the de-duplication.
    """
    tx = t.transactions.where(in_period("created_at", period))
    if period and "event_day" in tx.columns:
        tx = tx.where(day_range(period))
    if where is not None:
        tx = tx.where(where)
    if "event_day" in tx.columns and "event_day" not in cols:
        tx = tx.drop("event_day")
    if t.deduplicated:
        return tx.select("txn_id", *[c for c in cols if c != "txn_id"]) if cols else tx
    return distinct_transactions(tx, *cols, keyed=keyed, shares=t.shares)


def lines_in(t: Tables, *cols: str, period=None) -> DataFrame:
    """Distinct order lines; of those stored by event day, only the days of ``period``."""
    items = t.transaction_items
    if "event_day" in items.columns:
        items = items.where(day_range(period)).drop("event_day") if period else items.drop("event_day")
    if t.deduplicated:
        return items.select(*cols) if cols else items
    return distinct_lines(items, *cols, shares=t.shares)


def order_lines(t: Tables, *line_cols: str, period=None, order_cols=("created_at", "chip_id"),
                orders: DataFrame | None = None) -> DataFrame:
    """Distinct order lines with the ``created_at`` and ``chip_id`` of their order.

    Lines whose order is missing (or outside ``period``) are skipped.
    ``orders`` may pass an already de-duplicated ledger (with ``txn_type``)
    so that several parts of one query share a single scan and shuffle.
    """
    if orders is None:
        orders = ledger(t, "txn_id", *order_cols, period=period, where=F.col("txn_type") == "order")
    else:
        orders = orders.where(F.col("txn_type") == "order").select("txn_id", *order_cols)
    return lines_in(t, *line_cols, period=period).join(orders, "txn_id")


def with_event_day(df: DataFrame, ts: str = "created_at", name: str = "event_day") -> DataFrame:
    return df.withColumn(name, event_day(ts))


# Null join keys are spread over this many shuffle keys (see ``lookup``).
NULL_KEY_SPREAD = 1024


def lookup(fact: DataFrame, dim: DataFrame, key: str, spread_by: str = "txn_id", large: bool = False) -> DataFrame:
    """Left join ``fact`` to ``dim`` on ``key`` without a hot partition for null keys.

    Null keys never match, but a shuffled join hashes them all to one
    partition; with many chipless sales that task would hold a large share
    of the fact table. A second join column, 0 on the dimension and on
    non-null keys and a hash of ``spread_by`` on null keys, spreads those
    rows over many partitions while matches stay exactly the same.

    With a ``large`` fact table, each task keeps its share of ``dim`` in a
    hash table and passes the facts by. It would sort them otherwise, which
    takes memory in proportion to the ledger.
    """
    salt = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(spread_by), F.lit(NULL_KEY_SPREAD))).otherwise(F.lit(0))
    keyed = fact.withColumn("_spread", salt.cast("int"))
    dim = dim.withColumn("_spread", F.lit(0))
    return keyed.join(dim.hint("shuffle_hash") if large else dim, [key, "_spread"], "left").drop("_spread")
