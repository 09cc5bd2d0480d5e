"""Queries over the cleaned, day-partitioned store: same answers, pruned partitions."""

import re

import pytest
from pyspark.sql import functions as F

from tapledger.model import tables
from tapledger.operators.ledger import distinct_lines, distinct_transactions
from tapledger.plans import beverages, cashflow, throughput
from tapledger.sources import ingest
from tapledger.sources.storage import new_output
from tests.compare import normalized, same_rows

PERIOD = ("2026-07-17 06:00:00", "2026-07-18 06:00:00")


@pytest.fixture(scope="module")
def stores(spark, sf):
    out = new_output(spark, "test-clean")
    ingest.clean_ledger(spark, sf, out)
    clean = ingest.clean_tables(spark, out, sf)
    raw = tables(spark, sf)
    # the raw tables restricted to the rows that passed validation
    kept = raw.with_frames(
        transactions=distinct_transactions(raw.transactions).join(clean.transactions.select("txn_id"), "txn_id", "left_semi"),
        transaction_items=distinct_lines(raw.transaction_items).join(
            clean.transaction_items.select("txn_id", "line_no"), ["txn_id", "line_no"], "left_semi"))
    return clean, kept


def _same(a, b):
    return same_rows(normalized(a.collect()), normalized(b.collect()))


@pytest.mark.parametrize("query", [
    lambda s, t: throughput.best_sale_places(s, t, PERIOD, k=None),
    lambda s, t: throughput.hourly_processing(s, t, PERIOD),
    lambda s, t: beverages.category_consumption(s, t, PERIOD),
    lambda s, t: cashflow.vendor_settlement(s, t, PERIOD),
    lambda s, t: cashflow.cashflow_summary(s, t),
])
def test_clean_store_gives_the_same_answers(spark, stores, query):
    clean, kept = stores
    assert _same(query(spark, clean), query(spark, kept))


def test_period_prunes_day_partitions(spark, stores):
    clean, _ = stores
    plan = throughput.best_sale_places(spark, clean, PERIOD)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "created_at" in line]
    assert scans and all(re.search(r"PartitionFilters: \[[^\]]*isnotnull\(event_day", s) for s in scans)


def test_clean_ledger_keeps_every_distinct_transaction(spark, sf):
    out = new_output(spark, "test-clean-count")
    clean = ingest.clean_ledger(spark, sf, out)
    bad = spark.read.parquet(f"{out}/transactions/status=quarantined")
    total = distinct_transactions(tables(spark, sf).transactions).count()
    kept = clean.count()
    assert kept + bad.count() == total
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"type", "amount", "lines", "chip", "time"}
    assert clean.where(F.col("line_count") < 0).count() == 0
    # a re-run replaces the stored output instead of appending to it
    assert ingest.clean_ledger(spark, sf, out).count() == kept
