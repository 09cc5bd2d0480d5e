"""Books, traces, links and imports on small made-up tables with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapledger.model import SCHEMAS, Tables, frame, tables
from tapledger.plans import books, cashflow, identity, tracing
from tapledger.sources import constraints, ledger_export

T0 = dt.datetime(2026, 7, 16, 9, 50)


def bundle(spark, **rows) -> Tables:
    return Tables(spark, None, {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS})


def tx(txn_id, chip, kind, amount, balance, minute, wait=0):
    at = T0 + dt.timedelta(minutes=minute)
    return (txn_id, 41, chip, 1, kind, None, None, amount, balance, at, at + dt.timedelta(minutes=wait))


def test_a_break_is_reported_once(spark):
    t = bundle(spark, transactions=[tx(1, 7, "topup", 100, 100, 0), tx(2, 7, "order", 30, 90, 5), tx(3, 7, "order", 10, 80, 20),
                                    tx(4, 7, "order", 10, None, 90), tx(5, 7, "order", 10, 50, 200)])
    found = [(r.txn_id, r.is_blocked, r.ledger_balance, r.gap, r.gap_change) for r in tracing.trace_balance_breaks(spark, t).orderBy("txn_id").collect()]
    assert found == [(2, None, 70, -20, -20), (5, None, 40, -10, 10)]


def test_waits_that_touch_form_one_period(spark):
    t = bundle(spark, transactions=[tx(1, 7, "order", 30, None, 0, 20), tx(2, 7, "topup", 50, None, 5, 3), tx(3, 7, "order", -10, None, 15, 15),
                                    tx(4, 7, "order", 10, None, 30, 2), tx(5, 7, "order", 10, None, 40, 1), tx(6, 7, "order", 5, None, 50, 2)],
               places=[(1, "Bar", "sale", None)])
    found = [tuple(r)[1:] for r in tracing.offline_periods(spark, t).orderBy("started_at").collect()]
    at = [T0 + dt.timedelta(minutes=m) for m in (0, 32, 50, 52)]
    assert found == [("Bar", at[0], at[1], 4, 30, 50), ("Bar", at[2], at[3], 1, 5, 0)]


def test_chips_are_linked_through_emails(spark):
    person = (None,) * 5 + (T0,)
    t = bundle(spark, chips=[(1, 41, None, None, 10), (2, 41, None, None, 20), (3, 41, None, None, None), (4, 41, None, None, None)],
               accounts=[(10, "A@x.test", *person), (20, " a@x.test", *person), (30, "none", *person)],
               credit_refunds=[(1, 3, "1", "a@x.test", *(None,) * 6), (2, 4, "1", "none", *(None,) * 6)])
    assert sorted(tuple(r) for r in identity.link_customers(spark, t).collect()) == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]


def test_credit_rolls_forward(spark, small):
    days = books.credit_rollforward(spark, small).orderBy("day").collect()
    funnel = {r.stage: r.remaining for r in cashflow.balance_funnel(spark, small).collect()}
    assert days[0].opening == 0 and days[-1].closing == funnel["bank_refunds"]
    assert all(a.closing == b.opening and b.day - a.day == dt.timedelta(days=1) for a, b in zip(days, days[1:]))
    part = books.credit_rollforward(spark, small, (dt.datetime(2026, 7, 17, 6), dt.datetime(2026, 7, 19, 6))).orderBy("day").collect()
    assert part == [d for d in days if dt.date(2026, 7, 17) <= d.day < dt.date(2026, 7, 19)]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_books_balance(spark, request, folder, tmp_path):
    source, out = request.getfixturevalue(folder), str(tmp_path / "books")
    first, again = (books.close_event_books(spark, source, out).orderBy("item_no").collect() for _ in range(2))
    assert first == again and len(first) == 12
    assert sum(r.amount for r in first if r.side == "source") == sum(r.amount for r in first if r.side == "use")


def test_constraints(spark, small):
    t = tables(spark, small)
    rows = {(r.kind, r.table_name, r.column_name): r for r in constraints.check_constraints(spark, t).collect()}
    assert len(rows) == 25
    assert rows["key", "transactions", "txn_id"].violations == t.transactions.count() - t.transactions.select("txn_id").distinct().count()
    fewer = t.with_frames(chips=t.chips.limit(0))
    rows = {(r.kind, r.table_name, r.column_name): r for r in constraints.check_constraints(spark, fewer).collect()}
    assert rows["reference", "transactions", "chip_id"].violations == t.transactions.where("chip_id is not null").count()


def test_import_reads_other_layouts_and_flags_misfits(spark):
    def read(values, **layout):
        row = (1, 41, None, 1, "order", None, None, *values)
        return tuple(ledger_export.typed_ledger(spark.createDataFrame([row], ledger_export.EXPORT_SCHEMA), ledger_export.Layout(**layout)).first())[7:]
    at = dt.datetime(2026, 7, 16, 12, 0, 0, 5)
    assert read(("-1 234,50", None, "16.07.2026 10:00:00.000005", None)) == (-123_450, None, at, None, [])
    assert read(("12,345", "1 2", "31.02.2026 10:00:00.000005", "")) == (None, None, None, None, ["amount", "balance_after", "created_at", "processed_at"])
    assert read(("1,234.500", "7", "2026-07-16 11:00", None), time_formats=("yyyy/MM/dd", "yyyy-MM-dd HH:mm"), export_offset=1, decimal=".",
                thousands=",") == (123_450, 700, at.replace(microsecond=0), None, [])


def test_segments(spark, small):
    rows = identity.customer_segments(spark, small).collect()
    means = [sum(x) / len(x) for s in sorted({r.segment for r in rows}) if (x := [r.spent for r in rows if r.segment == s])]
    assert {r.segment for r in rows} == set(range(1, len(means) + 1)) and means == sorted(means, reverse=True) and 2 <= len(means) <= 5
    empty = tables(spark, small)
    assert identity.customer_segments(spark, empty.with_frames(transactions=empty.transactions.limit(0))).count() == 0
