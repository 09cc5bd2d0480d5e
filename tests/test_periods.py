"""Statements and customer figures of a chosen period: what moves adds up over periods, what stays is carried over."""

import pytest
from pyspark.sql import functions as F

from tapledger.plans import cashflow, customers

CUTS = ("2026-07-17 06:00:00", "2026-07-18 13:20:00")
PERIODS = ((None, CUTS[0]), CUTS, (CUTS[1], None))


def test_statements_of_periods_add_up(spark, odd):
    def statement(period=None):
        return cashflow.cashflow_summary(spark, odd, period=period)
    parts = statement(PERIODS[0]).unionByName(statement(PERIODS[1])).unionByName(statement(PERIODS[2]))
    total = parts.agg(*[F.sum(c).alias(c) for c in parts.columns]).first().asDict()
    assert total == statement().first().asDict()
    assert all(r.top_up_total > 0 for r in parts.collect())


def test_funnel_opens_with_the_credit_of_the_period_before(spark, odd):
    funnels = [{r.stage: r for r in cashflow.balance_funnel(spark, odd, p).collect()} for p in PERIODS]
    whole = {r.stage: r.amount for r in cashflow.balance_funnel(spark, odd).collect()}
    assert "opening" not in funnels[0] and [f["opening"].stage_no for f in funnels[1:]] == [0, 0]
    for before, after in zip(funnels, funnels[1:]):
        assert after["opening"].amount == before["unclaimed"].amount + before["vip_leftover"].amount
    for f in funnels:
        assert f["integrity_errors"].remaining == f["unclaimed"].amount
    for stage in ("topped_up", "spent", "onsite_refunds", "bank_refunds", "integrity_errors"):
        assert sum(f[stage].amount for f in funnels) == whole[stage]
    assert funnels[-1]["unclaimed"].amount == whole["unclaimed"]


def test_revenue_sources_of_periods_add_up(spark, odd):
    def sources(period=None):
        rows = cashflow.revenue_breakdown(spark, odd, period).groupBy("grouped").agg(F.sum("value").alias("value")).collect()
        return {r.grouped: r.value for r in rows}
    parts = [sources(p) for p in PERIODS]
    assert {k: sum(p.get(k, 0) for p in parts) for k in sources()} == sources()


def test_unused_credit_includes_chips_of_unknown_type(spark, odd):
    for period in (None, PERIODS[0], PERIODS[1]):
        total = cashflow.unused_balance_split(spark, odd, period).where("is_total").first()
        stages = {r.stage: r.amount for r in cashflow.balance_funnel(spark, odd, period).collect()}
        assert total.unclaimed == stages["unclaimed"]


@pytest.mark.parametrize("count", [
    lambda s, d, p: customers.arrival_curve(s, d, period=p).agg(F.sum("register_count")),
    lambda s, d, p: customers.card_schemes(s, d, p).where("by_channel").agg(F.sum("payment_count")),
    lambda s, d, p: customers.time_to_first_transaction(s, d, p).where("is_total").select("chip_count"),
    lambda s, d, p: customers.daily_peaks(s, d, p).agg(F.sum("day_total"))])
def test_customer_counts_of_periods_add_up(spark, odd, count):
    parts = [count(spark, odd, p).first()[0] or 0 for p in PERIODS]
    assert sum(parts) == count(spark, odd, None).first()[0] and all(part < sum(parts) for part in parts)


def test_shares_of_a_period_count_its_chips(spark, small):
    day = (CUTS[0], "2026-07-18 06:00:00")
    active = spark.read.parquet(f"{small}/transactions.parquet").where(
        f"created_at >= timestamp_ntz'{day[0]}' and created_at < timestamp_ntz'{day[1]}'").select("chip_id")
    chips = spark.read.parquet(f"{small}/chips.parquet").join(active, "chip_id", "left_semi").count()
    assert customers.platform_usage(spark, small, day).agg(F.sum("customer_count")).first()[0] == chips
    whole, part = (customers.online_preload_rate(spark, small, p).first() for p in (None, day))
    assert part.online_chips == whole.online_chips and part.preloaded_chips <= whole.preloaded_chips
