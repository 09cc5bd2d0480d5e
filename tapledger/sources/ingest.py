"""Loading, cleaning and maintaining the stored ledger.

The analysis store keeps the ledger and its lines partitioned by event day,
so period queries prune whole folders and daily rebuilds rewrite only the
days they touch (dynamic partition overwrite).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapledger.functions.time import event_day, hour_of, micros_between, ntz, shift_hours
from tapledger.model import SCHEMAS, TABLE_NAMES, Tables, read_table, tables
from tapledger.operators.ledger import distinct_lines, distinct_transactions
from tapledger.sources.storage import new_output, write_and_read

TRANSACTION_COLUMNS = SCHEMAS["transactions"].fieldNames()
LINE_COLUMNS = SCHEMAS["transaction_items"].fieldNames()
STORED_LEDGER = T.StructType(SCHEMAS["transactions"].fields + [T.StructField("event_day", T.DateType())])
CATALOGUE = ("products", "merchants", "deals", "places", "lineup", "brand_rules")


def load_tables(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Write all twelve source tables with their declared schemas; report rows read back.

    Values and repeated rows are kept as given. The ledger is partitioned by
    event day, order lines by the event day of their transaction (lines
    without one land in the null partition).
    """
    t = tables(spark, source)
    out = out or new_output(spark, "store")
    counts = []
    for name in TABLE_NAMES:
        df = t.get(name)
        if name == "transactions":
            df, parts = df.withColumn("event_day", event_day("created_at")), ["event_day"]
        elif name == "transaction_items":
            days = distinct_transactions(t.transactions, "created_at", shares=t.shares).select(
                "txn_id", event_day("created_at").alias("event_day"))
            df, parts = df.join(days, "txn_id", "left").select(*LINE_COLUMNS, "event_day"), ["event_day"]
        else:
            parts = None
        back = write_and_read(df, f"{out}/{name}", parts)
        counts.append(back.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def validate_ledger(t: Tables, lines: DataFrame) -> DataFrame:
    """The distinct ledger with ``event_day``, ``line_count`` and the ``reason`` why a row fails (null when it passes).

    Checks, first failure wins: unknown ``type``; an order whose ``amount``
    differs from the sum of its distinct ``lines``; a non-order with ``lines``;
    a missing ``chip`` unless paid by card or cash; ``time`` when processed
    before created.
    """
    tx = distinct_transactions(t.transactions, keyed=True, shares=t.shares)
    per_txn = lines.groupBy("txn_id").agg(F.count("*").alias("line_count"), F.sum("amount").alias("line_amount"))
    checked = tx.join(per_txn, "txn_id", "left").withColumns({
        "line_count": F.coalesce("line_count", F.lit(0)).cast("long"),
        "line_amount": F.coalesce("line_amount", F.lit(0)).cast("long"),
    })
    typ = F.col("txn_type")
    reason = (
        F.when(~F.coalesce(typ.isin("order", "topup", "chip_register"), F.lit(False)), "type")
        .when((typ == "order") & (F.col("amount") != F.col("line_amount")), "amount")
        .when((typ != "order") & (F.col("line_count") > 0), "lines")
        .when(F.col("chip_id").isNull() & ~F.coalesce(F.col("payment_method").isin("card", "cash"), F.lit(False)), "chip")
        .when(F.col("processed_at") < F.col("created_at"), "time")
    )
    return checked.select(*TRANSACTION_COLUMNS, "line_count", reason.alias("reason"), event_day("created_at").alias("event_day"))


def _store_checked(df: DataFrame, out: str) -> DataFrame:
    """Write rows by ``status`` (clean or quarantined) and event day, and read them back."""
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
    return write_and_read(df.withColumn("status", status), out, ["status", "event_day"])


def clean_ledger(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Validate and de-duplicate the ledger; store clean and quarantined rows by event day.

    The ledger is validated once and written; order lines take their status
    from the written ledger. Lines of failed transactions are quarantined,
    and so are lines without a transaction or event day (reason ``orphan``).
    Re-running on the same input replaces the stored output.
    """
    t = tables(spark, source)
    out = out or new_output(spark, "clean")
    lines = distinct_lines(t.transaction_items, shares=t.shares)
    checked = _store_checked(validate_ledger(t, lines), f"{out}/transactions")
    placed = lines.join(checked.select("txn_id", "reason", "event_day"), "txn_id", "left")
    orphan = F.when(F.col("event_day").isNull(), "orphan")
    _store_checked(placed.select(*LINE_COLUMNS, F.coalesce("reason", orphan).alias("reason"), "event_day"), f"{out}/transaction_items")
    return checked.where("status = 'clean'").select(*TRANSACTION_COLUMNS, "event_day", "line_count")


def event_subset(spark: SparkSession, source, event_id: int = 41, out: str | None = None) -> DataFrame:
    """Write one event and every related row of the other tables; return its transactions.

    Kept: the event's transactions (distinct), its chips plus any chip those
    transactions or its online orders refer to, the lines of kept
    transactions, refunds of kept chips, the event's online orders, accounts
    of kept chips or orders, and the catalogue tables whole. Semi-joins keep
    every reference resolvable inside the subset.
    """
    t = tables(spark, source)
    out = out or new_output(spark, f"event-{event_id}")
    tx = distinct_transactions(t.transactions.where(F.col("event_id") == event_id))
    orders = t.online_orders.where(F.col("event_id") == event_id)
    chip_refs = (tx.select("chip_id").unionByName(orders.select("chip_id"))
                 .where(F.col("chip_id").isNotNull()).distinct())
    chips = t.chips.where(F.col("event_id") == event_id).unionByName(
        t.chips.join(chip_refs, "chip_id", "left_semi")).distinct()
    lines = t.transaction_items.join(tx.select("txn_id"), "txn_id", "left_semi")
    refunds = t.credit_refunds.join(chips.select("chip_id"), "chip_id", "left_semi")
    account_refs = chips.select("account_id").unionByName(orders.select("account_id")).where(
        F.col("account_id").isNotNull()).distinct()
    accounts = t.accounts.join(account_refs, "account_id", "left_semi")
    for name, df in (("chips", chips), ("transaction_items", lines), ("credit_refunds", refunds),
                     ("online_orders", orders), ("accounts", accounts)):
        df.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    for name in CATALOGUE:
        t.get(name).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    tx.write.mode("overwrite").parquet(f"{out}/transactions.parquet")
    return read_table(spark, out, "transactions")


def hourly_summary(tx: DataFrame) -> DataFrame:
    """Additive per-(hour, txn_type) counts and latency sums of distinct transactions."""
    lat = micros_between("created_at", "processed_at")
    return tx.groupBy(hour_of("created_at").alias("hour"), "txn_type").agg(
        F.count("*").alias("txn_count"), F.count(lat).alias("processed_count"),
        F.coalesce(F.sum(lat), F.lit(0)).cast("long").alias("processing_us_sum"),
    ).withColumn("event_day", event_day("hour")).select(
        "event_day", "hour", "txn_type", "txn_count", "processed_count", "processing_us_sum")


def materialize_hourly_summary(spark: SparkSession, source, out: str | None = None, days=None) -> DataFrame:
    """Rebuild the stored hourly summary for ``days`` (all when none) and return the whole store.

    Only the partitions of the requested event days are replaced, also where
    a day has no rows any more; the days' ``created_at`` ranges reach the scan.
    Rebuilding from the same input is idempotent, so a stopped run can
    simply be repeated.
    """
    t = tables(spark, source)
    out = out or new_output(spark, "hourly")
    tx = t.transactions.select("txn_id", "txn_type", "created_at", "processed_at")
    if days is not None:
        ds = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days})
        if not ds:
            return _read_store(spark, out, hourly_summary(tx.limit(0)))
        cond = F.lit(False)
        for d in ds:
            start = shift_hours(ntz(d), 6)
            cond = cond | ((F.col("created_at") >= start) & (F.col("created_at") < F.timestamp_add("DAY", F.lit(1), start)))
        tx = tx.where(cond)
    summary = hourly_summary(distinct_transactions(tx))
    (summary.write.mode("overwrite").option("partitionOverwriteMode", "static" if days is None else "dynamic")
     .partitionBy("event_day").parquet(out))
    if days is not None:
        found = {r[0] for r in tx.select(event_day("created_at")).distinct().collect()}
        for d in ds:
            if d not in found:  # a day without rows has no partition to replace the old one with
                summary.drop("event_day").limit(0).write.mode("overwrite").parquet(f"{out}/event_day={d}")
    return spark.read.schema(summary.schema).parquet(out).select(*summary.columns)


def _read_store(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """The stored table at ``path``, or ``empty`` when nothing was stored yet."""
    try:
        return spark.read.schema(empty.schema).parquet(path).select(*empty.columns)
    except AnalysisException:
        return empty


def merge_transactions(spark: SparkSession, stored: str, batch: DataFrame) -> DataFrame:
    """Insert batch rows whose ``txn_id`` is not yet stored; existing rows stay unchanged.

    The store is partitioned by event day and copies share their
    ``created_at``, so the anti-join runs on ``(event_day, txn_id)`` and
    dynamic partition pruning limits it to the days present in the batch.
    Merging the same batch again inserts nothing.
    """
    incoming = distinct_transactions(batch.select(*TRANSACTION_COLUMNS)).withColumn("event_day", event_day("created_at"))
    current = spark.read.schema(STORED_LEDGER).parquet(stored)
    new_rows = incoming.join(current.select("event_day", "txn_id"), ["event_day", "txn_id"], "left_anti")
    new_rows.select(*TRANSACTION_COLUMNS, "event_day").write.mode("append").partitionBy("event_day").parquet(stored)
    return spark.read.schema(STORED_LEDGER).parquet(stored).select(*TRANSACTION_COLUMNS)


def store_ledger(df: DataFrame, out: str) -> None:
    """Write distinct transactions partitioned by event day (the layout ``merge_transactions`` expects)."""
    (distinct_transactions(df.select(*TRANSACTION_COLUMNS)).withColumn("event_day", event_day("created_at"))
     .hint("rebalance", F.col("event_day"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("event_day").parquet(out))


def clean_tables(spark: SparkSession, store: str, source) -> Tables:
    """Tables reading the ledger and lines from a ``clean_ledger`` store.

    The store holds no copies and is partitioned by event day, so queries
    on these tables skip the de-duplication shuffle and prune day
    partitions from their period. Other tables come from ``source``.
    """
    t = tables(spark, source)
    tx_schema = T.StructType(SCHEMAS["transactions"].fields + [T.StructField("event_day", T.DateType()),
                                                                  T.StructField("status", T.StringType())])
    line_schema = T.StructType(SCHEMAS["transaction_items"].fields + tx_schema.fields[-2:])
    tx = spark.read.schema(tx_schema).parquet(f"{store}/transactions").where("status = 'clean'").select(*TRANSACTION_COLUMNS, "event_day")
    lines = spark.read.schema(line_schema).parquet(f"{store}/transaction_items").where("status = 'clean'").select(*LINE_COLUMNS, "event_day")
    return t.with_frames(deduplicated=True, transactions=tx, transaction_items=lines)
