"""Edge cases of the rules: day boundaries, parsing, volumes, brands, commission, modes, curves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapledger.functions.money import commission
from tapledger.functions.text import parse_amount_minor, parse_venue_timestamp, volume_from_name
from tapledger.functions.time import event_day, preset_period, slot_start
from tapledger.model import Tables, frame
from tapledger.operators.products import enrich_products
from tapledger.plans import cashflow, customers, throughput
from tapledger.sources.refunds import parse_refunds


def test_event_day_boundary(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 7, 17, 5, 59, 59, 500000),), (dt.datetime(2026, 7, 17, 6, 0),)],
                               "ts timestamp_ntz")
    assert [r.d for r in df.select(event_day("ts").alias("d")).collect()] == [dt.date(2026, 7, 16), dt.date(2026, 7, 17)]


def test_presets():
    assert preset_period("day 2") == (dt.datetime(2026, 7, 17, 6), dt.datetime(2026, 7, 18, 6))
    assert preset_period("up to day 1") == (None, dt.datetime(2026, 7, 17, 6))
    assert preset_period("all") is None
    assert preset_period("tomorrow") is None


def test_amount_and_time_parsing(spark):
    df = spark.createDataFrame(
        [("1 234,50",), ("",), ("n/a",), ("1 000",), ("12.5",), (None,)], "a string")
    assert [r[0] for r in df.select(parse_amount_minor("a")).collect()] == [123450, None, None, 100000, 1250, None]
    ts = spark.createDataFrame([("2026-07-20 10:00:00",), ("20.07.2026 10:05",), ("2026-07-20T10:00:00.123456",),
                                ("2026-02-30 10:00:00",), ("n/a",)], "t string")
    got = [r[0] for r in ts.select(parse_venue_timestamp("t")).collect()]
    assert got == [dt.datetime(2026, 7, 20, 10), dt.datetime(2026, 7, 20, 10, 5),
                   dt.datetime(2026, 7, 20, 10, 0, 0, 123456), None, None]


def test_failed_fields(spark):
    # made-up refund export rows with broken fields
    rows = [(1, 5, "n/a", None, None, None, None, None, "2026-07-20 10:00:00", ""),
            (2, 5, "10,00", None, None, None, None, None, "bad", "n/a")]
    out = parse_refunds(frame(spark, "credit_refunds", rows)).orderBy("refund_id").collect()
    assert out[0].failed_fields == ["amount"]
    assert out[1].failed_fields == ["created_at", "approved_at"]


def test_volume_from_name(spark):
    names = ["Lager 0,4l", "Shot 0.04l", "Wine 0,1 l", "Lager 12°", "Soda 330ml", "Rum 4cl", "Beer 1,5 litru"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r[0] for r in df.select(volume_from_name("name")).collect()] == [400, 40, 100, None, 330, 40, None]


def test_brand_lowest_priority_wins(spark):
    products = frame(spark, "products", [(1, "  Nealko Lager 0,5l ", "beer", 100, 1, None, False),
                                         (2, " Plain Soda ", "non_alcoholic", 100, 1, 250, False)])
    rules = frame(spark, "brand_rules", [(20, "(?i)lager", "Lager"), (5, "(?i)nealko", "Nealko")])
    rows = {r.product_id: (r.brand, r.volume_ml) for r in enrich_products(products, rules).collect()}
    assert rows == {1: ("Nealko", 500), 2: ("Plain Soda", 250)}


def test_commission_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(10, 1500, 0), (-10, 1500, 0), (12100, 2000, 2100)], "amount long, bp int, vat int")
    got = [r[0] for r in df.select(commission("amount", "bp", "vat")).collect()]
    assert got == [2, -2, 2000]


def _ledger(spark, transactions, chips=()):
    empty = {n: [] for n in ("transaction_items", "accounts", "credit_refunds", "online_orders", "products",
                             "merchants", "deals", "places", "lineup", "brand_rules")}
    frames = {n: frame(spark, n, rows) for n, rows in empty.items()}
    frames["transactions"] = frame(spark, "transactions", transactions)
    frames["chips"] = frame(spark, "chips", list(chips))
    return Tables(spark, None, frames)


def _t(txn_id, chip, typ, amount, ts, method=None, place=1):
    return (txn_id, 41, chip, place, typ, method, None, amount, None, ts, ts)


def test_order_mode_takes_lowest_value(spark):
    from tapledger.operators.profiles import chip_spend_stats
    h = dt.datetime(2026, 7, 16, 12)
    t = _ledger(spark, [_t(i, 1, "order", a, h + dt.timedelta(minutes=i), "chip") for i, a in enumerate([9, 9, 2, 2])])
    assert chip_spend_stats(spark, t).collect()[0].o_mode == 2


def test_arrival_curve_fills_gaps(spark):
    d = dt.datetime(2026, 7, 16)
    t = _ledger(spark, [_t(1, 1, "chip_register", 0, d.replace(hour=10)), _t(2, 1, "chip_register", 0, d.replace(hour=11)),
                        _t(3, 2, "chip_register", 0, d.replace(hour=12))])
    rows = [(r.register_count, r.total_register_count) for r in customers.arrival_curve(spark, t).collect()]
    assert rows == [(1, 1), (0, 1), (1, 2)]


def test_customer_hours(spark):
    d = dt.datetime(2026, 7, 16, 20)
    t = _ledger(spark, [_t(1, 7, "order", 100, d, "chip"), _t(2, 7, "order", 100, d + dt.timedelta(hours=1), "chip")])
    r = throughput.best_sale_places(spark, t).collect()[0]
    assert (r.customer_count, r.customer_hours, r.max_hourly_peak) == (1, 2, 1)


def test_empty_statement_is_one_row_of_zeros(spark):
    t = _ledger(spark, [])
    s = cashflow.cashflow_summary(spark, t).collect()
    assert len(s) == 1 and all(v == 0 for v in s[0])
    rev = cashflow.organizer_revenue(spark, t).collect()[0]
    assert rev.revenue == 0 and rev.commission_share is None
    assert throughput.peak_hour(spark, t).count() == 0
    assert cashflow.non_chip_sales(spark, t).collect()[0].is_total


def test_time_series_slots_add_up(spark, sf):
    totals = []
    for width in (15, 60, 1440):
        s = throughput.time_series(spark, sf, granularity_minutes=width)
        totals.append(s.agg(F.sum("transaction_count"), F.sum("transaction_sum"), F.sum("org_comm")).collect()[0])
    assert totals[0] == totals[1] == totals[2]


def test_slot_start_respects_day_start(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 7, 17, 5, 59),), (dt.datetime(2026, 7, 17, 6, 14),)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(slot_start("ts", 1440)).collect()]
    assert got == [dt.datetime(2026, 7, 16, 6), dt.datetime(2026, 7, 17, 6)]
    got = [r[0] for r in df.select(slot_start("ts", 15)).collect()]
    assert got == [dt.datetime(2026, 7, 17, 5, 45), dt.datetime(2026, 7, 17, 6)]


@pytest.mark.parametrize("width", [1, 30])
def test_time_series_has_no_gaps(spark, small, width):
    s = throughput.time_series(spark, small, granularity_minutes=width)
    stats = s.agg(F.count("*").alias("n"), F.min("slot_start").alias("lo"), F.max("slot_start").alias("hi")).collect()[0]
    assert stats.n == (stats.hi - stats.lo) // dt.timedelta(minutes=width) + 1


def test_normalizers_flag_failed_fields(spark):
    from tapledger.sources.normalize import normalize_decimals, normalize_timestamps
    df = spark.createDataFrame([("1 234,50", "20.07.2026 10:05"), ("n/a", ""), (None, "bad")], "a string, t string")
    out = normalize_timestamps(normalize_decimals(df, ["a"]), ["t"]).collect()
    assert [str(r.a) if r.a is not None else None for r in out] == ["1234.50", None, None]
    assert out[0].t == dt.datetime(2026, 7, 20, 10, 5)
    assert [r.failed_fields for r in out] == [[], ["a"], ["t"]]


def test_flag_returnable_by_id(spark):
    from tapledger.operators.products import flag_returnable
    products = frame(spark, "products", [(1, "Cup (deposit)", None, 50, 1, None, False),
                                         (2, "Cup - souvenir", "other", 90, 1, None, True)])
    ids = spark.createDataFrame([(1,)], "product_id long")
    assert {r.product_id: r.is_returnable for r in flag_returnable(products, ids).collect()} == {1: True, 2: False}
