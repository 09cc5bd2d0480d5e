"""Each query with reference SQL equals that SQL run by DuckDB on the same tables."""

import os

import pytest

from tapledger.operators import profiles
from tapledger.plans import baskets, beverages, cashflow, customers, enrich, privacy, throughput
from tapledger.plans.reference_sql import reference_sql
from tapledger.sources import ingest, refunds
from tests.compare import differences

QUERIES = {
    **{n: getattr(cashflow, n) for n in (
        "topups_by_method", "non_chip_sales", "sales_by_seller_group", "organizer_sales_groups", "vendor_settlement",
        "vendor_daily_settlement", "cashflow_by_day",
        "balance_funnel", "balance_integrity", "unused_balance_split", "cashflow_summary", "organizer_revenue",
        "ticket_sales", "revenue_breakdown", "cashflow_edges")},
    **{n: getattr(throughput, n) for n in (
        "time_series", "time_series_metric", "hourly_processing", "transaction_totals", "peak_hour", "peak_latency",
        "processing_delays", "best_sale_places", "best_topup_points", "best_vendors", "best_products", "best_categories")},
    **{n: getattr(beverages, n) for n in (
        "total_consumption", "returnable_cups", "category_consumption", "beer_brands", "spirits_brands",
        "non_alcoholic_brands", "leading_brand_share", "brand_price_range", "hourly_favourite_drink")},
    **{n: getattr(customers, n) for n in (
        "daily_attendance", "attendance_summary", "online_preload_rate", "customer_types", "platform_usage",
        "refund_banks", "card_schemes", "arrival_curve", "time_to_first_transaction", "topup_curve", "daily_peaks",
        "topup_frequency")},
    **{n: getattr(baskets, n) for n in ("product_pairs", "product_pairs_no_returnables", "frequent_brand_sets")},
    **{n: getattr(enrich, n) for n in (
        "filter_period", "business_day", "item_commission", "enrich_transactions", "program_activity", "chip_balances")},
    **{n: getattr(profiles, n) for n in ("chip_activity", "chip_spend_stats", "chip_refund_profile", "chip_account_profile")},
    "clean_refund_export": refunds.clean_refund_export,
    "enrich_products": enrich.enrich_products,
    # The secret is made up for the test.
    "anonymize_tables": lambda spark, path: privacy.anonymize_tables(spark, path, "made-up-secret"),
    **{n: getattr(ingest, n) for n in ("load_tables", "clean_ledger", "event_subset", "materialize_hourly_summary")},
}

SQL = reference_sql()


def test_every_reference_sql_has_a_query():
    assert set(SQL) <= set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    path = f"{data_dir}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    diff = differences(QUERIES[name](spark, path), SQL[name], path)
    assert not diff, "\n".join(diff)
