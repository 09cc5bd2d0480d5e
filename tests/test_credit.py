"""Funding, balances over time and stored customer counts, against plain Python on small ledgers made up for the test."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tapledger.model import Tables, frame, tables
from tapledger.operators import balances
from tapledger.plans import credit, reach

T0 = dt.datetime(2026, 7, 16, 12, 0)


def row(txn_id, chip, typ, amount, minute, method="card"):
    return (txn_id, 41, chip, 1, typ, method, None, amount, None, T0 + dt.timedelta(minutes=minute), None)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    out = [row(1, 1, "topup", 100, 0), row(2, 1, "topup", 50, 1, None), row(3, 1, "order", 120, 2), row(4, 1, "order", 10, 3),
           row(5, None, "order", 10, 3), row(6, 2, "chip_register", 0, 0)]
    for n in range(10, 600):
        typ = rng.choice(["topup", "order", "order"])
        out.append(row(n, rng.choice([3, 3, 3, 4, 5, 6]), typ, rng.choice([-20, 10, 10, 30, 70, 0]) * (3 if typ == "topup" else 1), rng.randrange(900)))
    return out + out[::7]  # some arrive twice


def fifo(rows):
    """Unit by unit: the n-th unit credited pays for the n-th used."""
    units = defaultdict(lambda: ([], []))
    for r in sorted(set(rows), key=lambda r: (r[9], r[0])):
        if r[2] is not None and r[4] in ("topup", "order") and r[7]:
            units[r[2]][(r[4] == "topup") != (r[7] > 0)].extend([(r[0], r[5])] * abs(r[7]))
    found = defaultdict(int)
    for chip, (credits, uses) in units.items():
        for n in range(max(len(credits), len(uses))):
            txn, method = credits[n] if n < len(credits) else (None, None)
            found[chip, txn, uses[n][0] if n < len(uses) else None, method] += 1
    return dict(found)


@pytest.mark.parametrize("at_once", [credit.MATCHED_AT_ONCE, 90])
def test_credit_pays_first_in_first_out(spark, rows, monkeypatch, at_once):
    monkeypatch.setattr(credit, "MATCHED_AT_ONCE", at_once)
    got = credit.fund_purchases(spark, Tables(spark, frames={"transactions": frame(spark, "transactions", rows)})).collect()
    assert {tuple(r)[:4]: r.amount for r in got} == fifo(rows) and len(got) == len(fifo(rows))
    assert {(r.credit_txn_id, r.use_txn_id): r.amount for r in got if r.chip_id == 1} == {(1, 3): 100, (2, 3): 20, (2, 4): 10, (2, None): 20}


def test_funding_adds_up_to_all_money(spark, odd):
    t = tables(spark, odd)
    funded = credit.fund_purchases(spark, t)
    used = funded.where("credit_txn_id is not null").groupBy("chip_id").agg(F.sum("amount").alias("credited")).join(
        funded.where("use_txn_id is not null").groupBy("chip_id").agg(F.sum("amount").alias("used")), "chip_id", "full")
    left = used.select("chip_id", (F.coalesce("credited", F.lit(0)) - F.coalesce("used", F.lit(0))).alias("left"))
    wrong = balances.chip_ledger(t).join(left, "chip_id", "left").where("ledger_balance != coalesce(left, 0)")
    assert wrong.isEmpty()


def test_history_gives_the_balance_at_any_moment(spark, rows, tmp_path):
    t = Tables(spark, frames={"transactions": frame(spark, "transactions", rows)})
    history = credit.balance_history(spark, t, str(tmp_path / "history"))
    for minute in (-1, 0, 2, 59, 60, 455, 10_000):
        moment, want = T0 + dt.timedelta(minutes=minute), defaultdict(int)
        for r in set(rows):
            if r[2] is not None and r[9] <= moment:
                want[r[2]] += {"topup": r[7], "order": -r[7]}.get(r[4], 0)
        got = {r.chip_id: r.balance for r in credit.balances_at(history, moment).collect()}
        assert {c: b for c, b in got.items() if b} == {c: b for c, b in want.items() if b}
    periods = defaultdict(list)
    for r in history.collect():
        periods[r.chip_id].append((r.valid_from, r.valid_to, r.balance))
    for chip in periods.values():
        chip.sort()
        assert chip[-1][1] is None and chip[0][2] != 0
        assert all(a[1] == b[0] and a[2] != b[2] for a, b in zip(chip, chip[1:]))


def test_customers_of_any_period_come_from_the_store(spark, sf, tmp_path):
    t = tables(spark, sf)
    days = defaultdict(set)
    for r in t.transactions.where("chip_id is not null").select("chip_id", "created_at").collect():
        days[(r.created_at - dt.timedelta(hours=6)).date()].add(r.chip_id)
    got = {(r.first_day, r.last_day): r.customer_estimate for r in reach.unique_customers_any_period(spark, t).collect()}
    assert set(got) == {(a, b) for a in days for b in days if a <= b}
    for (first, last), estimate in got.items():
        exact = len(set().union(*[chips for day, chips in days.items() if first <= day <= last]))
        assert abs(estimate - exact) <= 0.05 * exact

    # Transactions that came late change the summaries of their own day only.
    late, store = dt.date(2026, 7, 17), str(tmp_path / "store")
    moved = F.col("created_at") - F.expr("interval 6 hours")
    early = t.with_frames(transactions=t.transactions.where(F.to_date(moved) != F.lit(late)))
    before = {(r.hour, bytes(r.customers)) for r in reach.store_hourly_customers(spark, early, store).collect()}
    reach.store_hourly_customers(spark, t, store, ("2026-07-17 06:00:00", "2026-07-18 06:00:00"))
    after = spark.read.parquet(store)
    assert before == {(r.hour, bytes(r.customers)) for r in after.where(F.col("event_day") != F.lit(late)).collect()}
    found = reach.customers_between(after, "2026-07-17 06:00:00", "2026-07-18 06:00:00").first().customer_estimate
    assert abs(found - len(days[late])) <= 0.05 * len(days[late])
