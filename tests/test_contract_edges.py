"""Hand-made cases for stored tables that are written again, and for labels and profiles at their edges."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tapledger.functions import labels
from tapledger.model import tables
from tapledger.operators.ledger import day_range
from tapledger.operators.profiles import PROFILE_COLUMNS, chip_account_profile
from tapledger.plans.customers import time_to_first_transaction
from tapledger.session import cluster_conf
from tapledger.sources import ingest
from tapledger.sources.normalize import normalize_decimals


@pytest.fixture
def dynamic(spark):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, cluster_conf()[key])
    yield
    spark.conf.set(key, before)


def test_writing_again_leaves_no_old_days(spark, small, tmp_path, dynamic):
    whole = tables(spark, small).transactions
    ingest.store_ledger(whole, str(tmp_path / "ledger"))
    part = whole.where(F.col("created_at") < F.lit("2026-07-17").cast("timestamp_ntz"))
    ingest.store_ledger(part, str(tmp_path / "ledger"))
    assert spark.read.parquet(str(tmp_path / "ledger")).count() == part.distinct().count() < whole.distinct().count()


def test_a_day_that_became_empty_disappears_from_the_summary(spark, small, tmp_path, dynamic):
    out, empty = str(tmp_path / "hourly"), str(tmp_path / "empty")
    ingest.materialize_hourly_summary(spark, small, out)
    spark.read.parquet(f"{small}/transactions.parquet").limit(0).write.parquet(f"{empty}/transactions.parquet")
    left = ingest.materialize_hourly_summary(spark, empty, out, days=["2026-07-17"])
    days = {r[0] for r in left.select("event_day").distinct().collect()}
    assert dt.date(2026, 7, 17) not in days and dt.date(2026, 7, 16) in days


def test_total_row_without_any_chip(spark, small, tmp_path):
    for name in ("transactions", "chips"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = time_to_first_transaction(spark, str(tmp_path)).collect()
    assert [(r.is_total, r.chip_count, r.mean_minutes) for r in rows] == [(True, 0, None)]


def test_account_profile_has_only_known_chips(spark, small, tmp_path):
    for name in ("accounts", "online_orders"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.read.parquet(f"{small}/chips.parquet").limit(5).write.parquet(str(tmp_path / "chips.parquet"))
    found = {r.chip_id for r in chip_account_profile(spark, str(tmp_path)).collect()}
    assert found <= {r.chip_id for r in spark.read.parquet(str(tmp_path / "chips.parquet")).collect()}
    assert len(PROFILE_COLUMNS) == 37


def test_labels(spark):
    row = spark.range(1).select(
        labels.duration(F.lit(0)), labels.duration(F.lit(0.5)), labels.short_number(F.lit(1004)), labels.short_number(F.lit(2000)),
        labels.date(F.lit("2026-07-16 18:30:00").cast("timestamp_ntz")), labels.date(F.lit("2026-07-16 18:30:00").cast("timestamp_ntz"), time=True)).first()
    assert tuple(row) == ("0 min", "30 s", "1.0K", "2K", "16.07.", "16.07. 18:30")


def test_decimals_with_too_many_digits_fail(spark):
    df = spark.createDataFrame([("12,345",), ("1 234,5",), ("",)], "amount string")
    assert [tuple(r) for r in normalize_decimals(df, ["amount"]).collect()] == [(None, ["amount"]), (Decimal("1234.50"), []), (None, [])]


def test_one_day_reads_one_day(spark):
    days = spark.createDataFrame([(dt.date(2026, 7, d),) for d in (15, 16, 17, 18)], "event_day date")
    assert [r[0].day for r in days.where(day_range(("2026-07-16 06:00:00", "2026-07-17 06:00:00"))).collect()] == [16]
