"""Moves between places and the event's timeline, against plain Python on the tables and on a small ledger made up for the test."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from tapledger.model import Tables, frame
from tapledger.plans import movement

START = dt.datetime(2026, 7, 16, 6)


def day(at):
    return (at - dt.timedelta(hours=6)).date()


@pytest.fixture(scope="module")
def rows(spark, odd):
    return [r.asDict() for r in spark.read.parquet(f"{odd}/transactions.parquet").distinct().collect()]


def expected_flows(rows):
    orders = sorted((r for r in rows if r["txn_type"] == "order"), key=lambda r: (r["created_at"], r["txn_id"]))
    places, last, moves = sorted({r["place_id"] for r in orders}), {}, Counter()
    for r in orders:
        if r["chip_id"] is not None:
            key = r["chip_id"], day(r["created_at"])
            if last.get(key, r["place_id"]) != r["place_id"]:
                moves[last[key], r["place_id"]] += 1
            last[key] = r["place_id"]
    n = len(places)
    follow = np.full((n, n), 1 / n)
    for i, a in enumerate(places):
        out = np.array([moves[a, b] for b in places], float)
        if out.sum():
            follow[i] = 0.85 * out / out.sum() + 0.15 / n
    share = np.full(n, 1 / n)
    for _ in range(400):
        share = share @ follow
    return places, moves, dict(zip(places, share))


def check_flows(found, rows):
    places, moves, share = expected_flows(rows)
    assert sorted(r.place_id for r in found) == places
    for r in found:
        out = {b: n for (a, b), n in moves.items() if a == r.place_id}
        assert r.moves_out == sum(out.values()) and r.moves_in == sum(n for (_, b), n in moves.items() if b == r.place_id)
        assert r.next_place_id == (min(out, key=lambda b: (-out[b], b)) if out else None)
        assert r.importance == pytest.approx(share[r.place_id], abs=1e-12)


def test_flows_equal_a_walk_over_the_whole_matrix(spark, odd, rows):
    check_flows(movement.place_flows(spark, odd).collect(), rows)


def test_flows_with_a_place_that_nobody_leaves(spark):
    def order(n, chip, place, minute):
        return (n, 41, chip, place, "order", "chip", None, 10, None, START + dt.timedelta(minutes=minute), None)
    given = [order(1, 1, 5, 0), order(2, 1, 6, 90), order(3, 1, 7, 90), order(4, 2, 5, 3), order(5, 2, 5, 4), order(6, 2, 7, 5),
             order(7, None, 8, 5), order(8, 2, 5, 24 * 60)]
    t = Tables(spark, frames={"transactions": frame(spark, "transactions", given + given[:3])})
    found = movement.place_flows(spark, t).collect()
    names = "txn_id", "event_id", "chip_id", "place_id", "txn_type", "payment_method", "card_brand", "amount", "balance_after", "created_at"
    check_flows(found, [dict(zip(names, r)) for r in given])
    assert {r.place_id: r.next_place_id for r in found} == {5: 6, 6: 7, 7: None, 8: None}
    empty = Tables(spark, frames={"transactions": frame(spark, "transactions", [])})
    assert movement.place_flows(spark, empty).count() == 0


@pytest.mark.parametrize("hours, minutes", [((0, 72), 15), ((9, 34), 50)])
def test_timeline_equals_brute_force(spark, odd, rows, hours, minutes):
    start, end = (START + dt.timedelta(hours=h) for h in hours)
    found = sorted(movement.event_timeline(spark, odd, (start, end), minutes).collect())
    stays = defaultdict(list)
    for r in rows:
        if r["chip_id"] is not None and not (r["txn_type"] == "topup" and r["payment_method"] == "online"):
            stays[r["chip_id"], day(r["created_at"])].append(r["created_at"])
    stays = [(min(s), max(s)) for s in stays.values()]
    at, step = start, dt.timedelta(minutes=minutes)
    for got in found:
        to = min(at + step, end)
        orders = [r for r in rows if r["txn_type"] == "order" and at <= r["created_at"] < to]
        places = Counter(r["place_id"] for r in orders)
        near = [s for s in stays if s[0] < to and s[1] >= at]
        moments = [at, *(s[0] for s in near if s[0] >= at)]
        sign = {"topup": 1, "order": -1}
        assert tuple(got) == (
            at, max(sum(a <= m <= b for a, b in near) for m in moments), len(orders), sum(r["amount"] for r in orders),
            sum(sign.get(r["txn_type"], 0) * r["amount"] for r in rows if r["chip_id"] is not None and r["created_at"] < to),
            sum(r["created_at"] < to and r["processed_at"] is not None and r["processed_at"] >= to for r in rows),
            min(places, key=lambda p: (-places[p], p)) if places else None)
        at += step
    assert at >= end > at - step
