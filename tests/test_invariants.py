"""Accounting identities and cross-query agreement on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from tapledger.model import tables
from tapledger.plans import beverages, cashflow, customers, reports, throughput


@pytest.fixture(scope="module")
def statement(spark, sf):
    return cashflow.cashflow_summary(spark, sf).collect()[0].asDict()


def test_statement_identities(statement):
    s = statement
    assert s["top_up_total"] == s["top_up_online"] + s["top_up_card"] + s["top_up_cash"] + s["top_up_vip"]
    assert s["non_chip_total"] == s["non_chip_card"] + s["non_chip_cash"]
    assert s["event_finances"] == s["top_up_total"] + s["non_chip_total"]
    assert s["vendor_external_sales"] == sum(v for k, v in s.items() if k.startswith("vendor_external_sales_"))
    assert s["vendor_organizer_sales"] == sum(v for k, v in s.items() if k.startswith("vendor_organizer_sales_"))
    assert s["vendor_sales"] == s["vendor_external_sales"] + s["vendor_organizer_sales"]
    assert s["vendor_external_payout"] == s["vendor_external_sales"] - s["vendor_external_commission"]
    assert s["balance_unused"] == s["balance_unused_refunded"] + s["balance_unused_unclaimed"]
    assert s["revenue"] == (s["vendor_external_commission"] + s["vendor_organizer_sales"]
                            - s["vendor_organizer_expenses"] + s["balance_unused_unclaimed_organizer"])


def test_funnel_agrees_with_statement(spark, sf, statement):
    stages = {r.stage: r for r in cashflow.balance_funnel(spark, sf).collect()}
    assert stages["integrity_errors"].remaining == stages["unclaimed"].amount
    assert stages["unclaimed"].amount == statement["balance_unused_unclaimed"]
    assert stages["bank_refunds"].amount == statement["balance_unused_refunded"]
    assert stages["topped_up"].amount == statement["top_up_total"]


def test_settlement_and_revenue_agree_with_statement(spark, sf, statement):
    total = [r for r in cashflow.vendor_settlement(spark, sf).collect() if r.is_total][0]
    assert total.sales == statement["vendor_external_sales"]
    assert total.commission == statement["vendor_external_commission"]
    rev = cashflow.organizer_revenue(spark, sf).collect()[0]
    assert rev.revenue == statement["revenue"]
    edges = {(r.source, r.target): r.value for r in cashflow.cashflow_edges(spark, sf).collect()}
    assert len(edges) == 18
    assert edges[("event_finances", "vendor_sales")] == statement["vendor_sales"]


def test_revenue_breakdown_direct_rows(spark, sf, statement):
    rows = cashflow.revenue_breakdown(spark, sf).collect()
    commission = sum(r.value for r in rows if r.grouped == "commission")
    own = sum(r.value for r in rows if r.grouped == "own_sales")
    assert commission == statement["vendor_external_commission"]
    assert own == statement["vendor_organizer_sales"]


def test_brands_add_up_to_categories(spark, sf):
    cats = {r.category: r.total_consumption_liters for r in beverages.category_consumption(spark, sf).collect()}
    for cat, query in (("beer", beverages.beer_brands), ("spirits", beverages.spirits_brands),
                       ("non_alcoholic", beverages.non_alcoholic_brands)):
        brands = sum(r.total_consumption_liters for r in query(spark, sf).collect())
        assert brands == pytest.approx(cats[cat])
    total = beverages.total_consumption(spark, sf).collect()[0][0]
    assert total == pytest.approx(sum(cats.values()))


def test_series_and_totals_agree(spark, sf):
    series = throughput.time_series(spark, sf, 1440).agg(F.sum("transaction_count")).collect()[0][0]
    total = [r for r in throughput.transaction_totals(spark, sf).collect() if r.is_total][0].transaction_count
    assert series == total


def test_attendance_summary_matches_days(spark, sf):
    days = customers.daily_attendance(spark, sf).collect()
    summary = customers.attendance_summary(spark, sf).collect()[0]
    assert summary.total_customers == max(d.total_chips for d in days)
    assert summary.busiest_day_chips == max(d.active_chips for d in days)


def test_one_profile_per_chip(spark, sf):
    profiles = reports.build_customer_profiles(spark, sf)
    chips = tables(spark, sf).chips
    assert profiles.count() == chips.count() == profiles.select("chip_id").distinct().count()


def test_daily_settlement_adds_up(spark, sf):
    daily = cashflow.vendor_daily_settlement(spark, sf).groupBy("vendor_id").agg(
        F.sum("sales").alias("sales"), F.sum("commission").alias("commission")).collect()
    whole = {r.vendor_id: (r.sales, r.commission) for r in cashflow.vendor_settlement(spark, sf).collect()
             if not r.is_total and (r.sales or r.commission)}
    assert {r.vendor_id: (r.sales, r.commission) for r in daily} == whole


def test_days_add_up_to_the_statement(spark, sf, statement):
    days = cashflow.cashflow_by_day(spark, sf)
    sums = days.agg(*[F.sum(c).alias(c) for c in days.columns if c != "event_day"]).collect()[0].asDict()
    for column, value in sums.items():
        assert value == statement[column], column
