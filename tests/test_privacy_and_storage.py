"""Laws of the anonymization and storage jobs, on the tables with odd rows."""

import re

from pyspark.sql import functions as F

from tapledger.model import tables
from tapledger.plans import privacy
from tapledger.sources import ingest
from tapledger.sources.storage import new_output


def test_pseudonyms_are_consistent_and_dense(spark, odd):
    t = tables(spark, odd)
    labels = privacy.pseudonymize_names(spark, odd)
    people = labels.where(F.col("table_name") == "accounts").join(
        t.accounts.select(F.col("account_id").alias("row_key"), "first_name"), "row_key")
    pairs = people.select("first_name", "first_label").distinct().collect()
    originals = {p.first_name for p in pairs if p.first_name is not None}
    assert len(pairs) == len({p.first_label for p in pairs})  # one label per text, one text per label
    numbers = sorted(int(p.first_label.split(" ")[1]) for p in pairs if p.first_label is not None)
    assert numbers == list(range(1, len(originals) + 1))
    assert all(p.first_label is None for p in pairs if p.first_name is None)
    vendors = labels.where(F.col("table_name") == "merchants").join(
        t.merchants.select(F.col("vendor_id").alias("row_key"), "is_organizer"), "row_key").collect()
    assert all((v.first_label == "Organizer") == v.is_organizer for v in vendors)


def test_masked_emails(spark, odd):
    masked = privacy.mask_emails(spark, odd, secret="s1").collect()
    shape = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}(@.*)?$")
    assert all(m.masked_email is None or shape.match(m.masked_email) for m in masked)
    t = tables(spark, odd)
    src = {(r.table_name, r.row_key): r.email for r in t.accounts.select(
        F.lit("accounts").alias("table_name"), F.col("account_id").alias("row_key"), "email").unionByName(
        t.credit_refunds.select(F.lit("credit_refunds").alias("table_name"), F.col("refund_id").alias("row_key"),
                                "email")).collect()}
    by_email = {}
    for m in masked:
        email = src[(m.table_name, m.row_key)]
        if email is None:
            assert m.masked_email is None
            continue
        by_email.setdefault(email.strip().lower(), set()).add(m.masked_email)
    assert all(len(v) == 1 for v in by_email.values())
    assert len({next(iter(v)) for v in by_email.values()}) == len(by_email)


def test_masked_places(spark, odd):
    out = privacy.mask_places(spark, odd).collect()
    t = tables(spark, odd)
    names = {r.place_id: r.name for r in t.places.collect()}
    masked = [r for r in out if r.is_masked]
    assert masked and len({r.name for r in masked}) == len(masked)
    assert all(re.match(r"^Place [1-9]\d*$", r.name) for r in masked)
    assert all(r.name == names[r.place_id] for r in out if not r.is_masked)


def test_originals_hold_every_configured_cell(spark, odd):
    t = tables(spark, odd)
    out = new_output(spark, "test-anon")
    kept = privacy.anonymize_tables(spark, odd, "made up for the test", out)
    assert kept.count() == 4 * t.accounts.count() + t.merchants.count() + t.places.count()
    masked = spark.read.parquet(f"{out}/masked/accounts.parquet")
    assert masked.count() == t.accounts.count()
    phones = [r.phone for r in masked.collect() if r.phone is not None]
    assert phones and not any(ch.isdigit() for p in phones for ch in p)


def test_hourly_summary_rebuild_is_idempotent(spark, sf):
    out = new_output(spark, "test-hourly")
    first = ingest.materialize_hourly_summary(spark, sf, out).collect()
    again = ingest.materialize_hourly_summary(spark, sf, out, days=["2026-07-17"]).collect()
    assert sorted(first) == sorted(again)


def test_event_subset_resolves_references(spark, sf):
    out = new_output(spark, "test-subset")
    tx = ingest.event_subset(spark, sf, 41, out)
    sub = tables(spark, out)
    assert tx.where(F.col("event_id") != 41).count() == 0
    chips = sub.chips.select("chip_id")
    assert tx.where(F.col("chip_id").isNotNull()).join(chips, "chip_id", "left_anti").count() == 0
    assert sub.transaction_items.join(tx.select("txn_id"), "txn_id", "left_anti").count() == 0
    assert sub.credit_refunds.join(chips, "chip_id", "left_anti").count() == 0
    refs = sub.chips.select("account_id").unionByName(sub.online_orders.select("account_id")).where(
        F.col("account_id").isNotNull())
    assert refs.join(sub.accounts, "account_id", "left_anti").count() == 0


def test_load_tables_counts(spark, odd):
    counts = {r.table_name: r.row_count for r in ingest.load_tables(spark, odd, new_output(spark, "test-load")).collect()}
    t = tables(spark, odd)
    assert counts == {name: t.get(name).count() for name in counts} and len(counts) == 12


def test_hourly_rebuild_replaces_only_requested_days(spark, small, sf):
    out = new_output(spark, "test-hourly-days")
    before = {(r.event_day, r.hour, r.txn_type): r for r in ingest.materialize_hourly_summary(spark, small, out).collect()}
    day = max(k[0] for k in before)
    after = {(r.event_day, r.hour, r.txn_type): r
             for r in ingest.materialize_hourly_summary(spark, sf, out, days=[day.isoformat()]).collect()}
    assert {k: v for k, v in after.items() if k[0] != day} == {k: v for k, v in before.items() if k[0] != day}
    fresh = {(r.event_day, r.hour, r.txn_type): r
             for r in ingest.materialize_hourly_summary(spark, sf, new_output(spark, "test-hourly-fresh")).collect()}
    assert {k: v for k, v in after.items() if k[0] == day} == {k: v for k, v in fresh.items() if k[0] == day}


def test_cluster_settings_scale_partitions_with_input():
    from tapledger.session import cluster_conf
    small_conf = cluster_conf(input_bytes=10 * 2**30, executor_cores=1000)
    big_conf = cluster_conf(input_bytes=100 * 2**40, executor_cores=1000)
    assert int(small_conf["spark.sql.shuffle.partitions"]) == 2000
    assert int(big_conf["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    assert big_conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_merge_inserts_new_rows_once(spark):
    import datetime as dt

    from tapledger.model import frame
    # made-up ledger rows: two stored, a late row, a resent copy and a changed copy of a stored id
    t0 = dt.datetime(2026, 7, 17, 20)
    row = lambda i, amount, minutes: (i, 41, 1, 1, "order", "chip", None, amount, None,
                                      t0 + dt.timedelta(minutes=minutes), None)
    stored = frame(spark, "transactions", [row(1, 100, 0), row(2, 200, 5)])
    out = new_output(spark, "test-merge")
    ingest.store_ledger(stored, out)
    batch = frame(spark, "transactions", [row(3, 300, -2000), row(3, 300, -2000), row(2, 999, 5)])
    first = {r.txn_id: r.amount for r in ingest.merge_transactions(spark, out, batch).collect()}
    again = {r.txn_id: r.amount for r in ingest.merge_transactions(spark, out, batch).collect()}
    assert first == again == {1: 100, 2: 200, 3: 300}
