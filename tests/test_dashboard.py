"""The stored figures of each period against the queries that compute one of them at a time."""

import pytest
from pyspark.sql import functions as F

from tapledger.functions.time import preset_period
from tapledger.model import Tables, frame, tables
from tapledger.operators.balances import chip_ledger
from tapledger.plans import beverages, cashflow, customers, dashboard, throughput


@pytest.fixture(scope="module")
def stored(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("figures") / "dashboard")
    dashboard.refresh_dashboard(spark, odd, out=out)
    dashboard.refresh_dashboard(spark, odd, out=out)  # replaces the first
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 112
    return {(r.period, r.metric): r.value for r in rows}


@pytest.mark.parametrize("name, preset", [("2", "day 2"), ("up-to-2", "up to day 2")])
def test_figures_equal_single_queries(spark, odd, stored, name, preset):
    start, end = preset_period(preset)
    period = start or preset_period("day 1")[0], end
    topups = {r.payment_method: r.topup_value for r in cashflow.topups_by_method(spark, odd, period).collect()}
    sellers = {r.source: r.total for r in cashflow.sales_by_seller_group(spark, odd, period).collect()}
    settled = cashflow.vendor_settlement(spark, odd, period).where("is_total").first()
    cups = beverages.returnable_cups(spark, odd, period).first()
    want = {f"topups_{m}": topups.get(m, 0) for m in cashflow.TOP_UP_METHODS} | {
        "direct_sales": cashflow.non_chip_sales(spark, odd, period).where("is_total").first().amount,
        "organizer_sales": sellers["organizer"], "external_sales": sellers["external"],
        "commission": settled.commission, "payout": settled.payout,
        "transactions": throughput.transaction_totals(spark, odd, period).where("is_total").first().transaction_count,
        "peak_hour_transactions": throughput.peak_hour(spark, odd, period).first().transaction_count,
        "customers": customers.attendance_summary(spark, odd, period).first().total_customers,
        "consumption_ml": round(beverages.total_consumption(spark, odd, period).first()[0] * 1000),
        "cups_issued": cups.issued_count, "cups_returned": cups.returned_count,
        "credit_held": chip_ledger(tables(spark, odd), end).agg(F.sum("ledger_balance")).first()[0]}
    assert {metric: value for (p, metric), value in stored.items() if p == name} == want


def test_days_add_up(stored):
    for (period, metric), value in stored.items():
        if period == "all" and metric not in ("customers", "peak_hour_transactions", "credit_held"):
            assert sum(stored[d, metric] for d in "123") == value


def test_no_transactions_give_zeros(spark, odd):
    t = tables(spark, odd)
    empty = {n: frame(spark, n, []) for n in ("transactions", "transaction_items")}
    rest = {n: getattr(t, n) for n in ("products", "merchants", "deals")}
    rows = dashboard.refresh_dashboard(spark, Tables(spark, frames=empty | rest)).collect()
    assert len(rows) == 112 and not any(r.value for r in rows)
