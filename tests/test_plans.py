"""Physical plans stay on the JVM, avoid Cartesian products and push filters into the scan."""

import pytest

from tapledger import model
from tapledger.operators import profiles
from tapledger.plans import baskets, beverages, cashflow, customers, enrich, throughput

PERIOD = ("2026-07-17 06:00:00", "2026-07-18 06:00:00")

PLANS = {
    "cashflow_summary": lambda s, d: cashflow.cashflow_summary(s, d),
    "revenue_breakdown": lambda s, d: cashflow.revenue_breakdown(s, d),
    "time_series": lambda s, d: throughput.time_series(s, d, 15),
    "best_sale_places": lambda s, d: throughput.best_sale_places(s, d, PERIOD),
    "best_vendors": lambda s, d: throughput.best_vendors(s, d, PERIOD),
    "beer_brands": lambda s, d: beverages.beer_brands(s, d, PERIOD),
    "hourly_favourite_drink": lambda s, d: beverages.hourly_favourite_drink(s, d, PERIOD),
    "product_pairs": lambda s, d: baskets.product_pairs(s, d, PERIOD),
    "daily_attendance": lambda s, d: customers.daily_attendance(s, d, PERIOD),
    "time_to_first_transaction": lambda s, d: customers.time_to_first_transaction(s, d),
    "chip_spend_stats": lambda s, d: profiles.chip_spend_stats(s, d, PERIOD),
    "program_activity": lambda s, d: enrich.program_activity(s, d),
    "enrich_transactions": lambda s, d: enrich.enrich_transactions(s, d),
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_and_no_cartesian_product(spark, small, name):
    plan = _plan(PLANS[name](spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize("name", ["best_sale_places", "beer_brands", "daily_attendance", "chip_spend_stats"])
def test_period_reaches_the_scan(spark, small, name):
    plan = _plan(PLANS[name](spark, small))
    scans = [line for line in plan.splitlines() if "transactions.parquet" in line]
    assert scans
    for scan in scans:
        pushed = scan[scan.index("PushedFilters:"):]
        assert "GreaterThanOrEqual(created_at" in pushed


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(throughput.peak_hour(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<txn_id:bigint,created_at:timestamp_ntz>" in scan


def test_hot_chip_join_is_salted(spark, small):
    from tapledger.plans import customers
    plan = _plan(customers.time_to_first_transaction(spark, small))
    assert "salt" in plan


def test_null_chip_keys_are_spread(spark, small):
    plan = _plan(enrich.enrich_transactions(spark, small))
    assert "_spread" in plan


def test_statement_scans_each_fact_once_per_need(spark, small):
    plan = _plan(cashflow.cashflow_summary(spark, small))
    assert plan.count("transactions.parquet") == 2
    assert plan.count("transaction_items.parquet") == 1


@pytest.mark.parametrize("query", [throughput.time_series, enrich.enrich_transactions])
def test_ledger_is_read_once_for_commission(spark, small, query):
    df = query(spark, small)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("transactions.parquet") == 1


def test_vendor_ranking_expands_no_rows(spark, small):
    assert "Expand" not in _plan(throughput.best_vendors(spark, small))


def _aggregates_before_shuffle(spark, folder, query) -> list[str]:
    """Aggregates between the scan of a ledger table and the first shuffle; they would hold the keys of all rows that a task reads."""
    lines = _plan(query(spark, folder)).splitlines()
    found = []
    for at, line in enumerate(lines):
        if "transactions.parquet" in line or "transaction_items.parquet" in line:
            above = at
            while "Exchange" not in lines[above]:
                above -= 1
            assert "hashpartitioning(txn_id" in lines[above] and "REPARTITION_BY_NUM" in lines[above]
            found += [x for x in lines[above:at] if "Aggregate" in x]
    return found


def test_product_ranking_deals_lines_before_it_counts(spark, small):
    assert not _aggregates_before_shuffle(spark, small, throughput.best_products)


@pytest.mark.parametrize("query", [baskets.product_pairs, baskets.product_pairs_no_returnables])
def test_baskets_deal_lines_before_they_count(spark, small, query):
    assert not _aggregates_before_shuffle(spark, small, query)


def test_enriching_deals_transactions_before_it_removes_copies(spark, small):
    assert not _aggregates_before_shuffle(spark, small, enrich.enrich_transactions)


def test_a_larger_ledger_is_not_sorted_by_chip(spark, small, monkeypatch):
    monkeypatch.setattr(model, "SHARE", 50)
    plan = _plan(enrich.enrich_transactions(spark, small))
    assert "ShuffledHashJoin [chip_id#" in plan and "Sort [chip_id#" not in plan


@pytest.mark.parametrize("query", [baskets.product_pairs, enrich.enrich_transactions])
def test_a_larger_ledger_is_dealt_into_more_shares(spark, small, query, monkeypatch):
    monkeypatch.setattr(model, "SHARE", 50)
    shares = -(-spark.read.parquet(f"{small}/transactions.parquet").count() // 50)
    plan = _plan(query(spark, small))
    assert shares > 8
    assert plan.count("hashpartitioning(txn_id#") >= plan.count(f", {shares}), REPARTITION_BY_NUM") == plan.count("REPARTITION_BY_NUM") >= 2
