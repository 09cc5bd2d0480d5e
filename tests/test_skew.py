"""Hot and null keys: results stay exact when one key holds much of the data."""

import datetime as dt

from pyspark.sql import functions as F

from tapledger.model import Tables, frame
from tapledger.operators.ledger import lookup
from tapledger.plans import cashflow, throughput


def test_lookup_equals_left_join_with_many_null_keys(spark):
    fact = spark.range(0, 5000).select(
        F.col("id").alias("txn_id"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 7).cast("long").alias("chip_id"))
    dim = spark.createDataFrame([(i, f"type{i}") for i in range(5)], "chip_id long, chip_type string")
    got = lookup(fact, dim, "chip_id")
    want = fact.join(dim, "chip_id", "left")
    assert got.count() == 5000
    assert got.select(*want.columns).exceptAll(want).count() == 0


def _tables(spark, transactions):
    empty = {n: [] for n in ("transaction_items", "accounts", "credit_refunds", "online_orders", "products",
                             "merchants", "deals", "places", "lineup", "brand_rules")}
    frames = {n: frame(spark, n, rows) for n, rows in empty.items()}
    frames["transactions"] = frame(spark, "transactions", transactions)
    frames["chips"] = frame(spark, "chips", [(1, 41, "Regular", False, None), (2, 41, "VIP", False, None)])
    return Tables(spark, None, frames)


def test_hot_chip_and_resent_copies(spark):
    # made-up ledger: chip 1 holds most rows, one top-up is resent 500 times
    t0 = dt.datetime(2026, 7, 16, 12)
    rows = [(i, 41, 1, 1, "order", "chip", None, 100, None, t0 + dt.timedelta(seconds=i), None) for i in range(1, 2001)]
    rows += [(5000, 41, 1, 2, "topup", "cash", None, 300_000, 100_000, t0, None)] * 500
    rows += [(6000 + i, 41, None, 1, "order", "cash", None, 50, None, t0, None) for i in range(300)]
    t = _tables(spark, rows)
    s = cashflow.cashflow_summary(spark, t).collect()[0]
    assert s.top_up_cash == 300_000 and s.non_chip_cash == 300 * 50
    funnel = {r.stage: r.amount for r in cashflow.balance_funnel(spark, t).collect()}
    assert funnel["topped_up"] == 300_000 and funnel["spent"] == 2000 * 100
    totals = {r.txn_type: r.transaction_count for r in throughput.transaction_totals(spark, t).collect()}
    assert totals == {"order": 2300, "topup": 1, None: 2301}
    series = throughput.time_series(spark, t, 1440).agg(F.sum("regular_order_count"), F.sum("vip_order_count")).collect()[0]
    assert tuple(series) == (2300, 0)


def test_time_to_first_transaction_with_a_hot_chip(spark):
    # made-up ledger: chip 1 registers, then makes 3000 orders; chip 2 registers twice
    from tapledger.plans import customers
    t0 = dt.datetime(2026, 7, 16, 12)
    rows = [(1, 41, 1, 1, "chip_register", None, None, 0, 0, t0, None),
            (2, 41, 2, 1, "chip_register", None, None, 0, 0, t0 + dt.timedelta(minutes=5), None),
            (3, 41, 2, 1, "chip_register", None, None, 0, 0, t0 + dt.timedelta(minutes=1), None),
            (4, 41, 2, 1, "topup", "cash", None, 100, 100, t0, None),
            (5, 41, 2, 1, "order", "chip", None, 50, 50, t0 + dt.timedelta(minutes=9, seconds=59), None)]
    rows += [(100 + i, 41, 1, 1, "order", "chip", None, 10, None, t0 + dt.timedelta(minutes=3, seconds=i), None)
             for i in range(3000)]
    out = {(r.chip_type, r.is_total): r for r in customers.time_to_first_transaction(spark, _tables(spark, rows)).collect()}
    assert out[("Regular", False)].max_minutes == 3
    assert out[("VIP", False)].max_minutes == 8
    total = out[(None, True)]
    assert (total.chip_count, total.mean_minutes, total.median_minutes, total.mode_minutes) == (2, 5.5, 5.5, 3)
