"""A hand-computed ledger: three chips, seven transactions, one bank refund.

Chip 1 is Regular, chip 2 VIP and chip 3 Online (it only registers). The
organizer sells beer (500 ml, 60 CZK) and deposit cups (70 CZK); an external
vendor with a 20 % deal sells food (121 CZK with 21 % VAT). All names and
values are made up for the test.
"""

import datetime as dt

import pytest

from tapledger.model import Tables, frame
from tapledger.plans import baskets, beverages, cashflow, customers, throughput

T0 = dt.datetime(2026, 7, 16, 12, 0)
CHIP1, CHIP2, CHIP3 = 1, 2, 3
ORGANIZER, VENDOR = 10, 20
BEER, CUP, FOOD = 100, 101, 102


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def tx(txn_id, chip, typ, method, amount, balance, minute):
    return (txn_id, 41, chip, 1, typ, method, None, amount, balance, at(minute), at(minute) + dt.timedelta(seconds=5))


@pytest.fixture(scope="module")
def ledger(spark):
    transactions = [
        tx(101, CHIP1, "chip_register", None, 0, 0, 0),
        tx(102, CHIP2, "chip_register", None, 0, 0, 1),
        tx(103, CHIP3, "chip_register", None, 0, 0, 2),
        tx(1, CHIP1, "topup", "card", 100_000, 100_000, 10),
        tx(2, CHIP2, "topup", "vip", 20_000, 20_000, 11),
        tx(3, CHIP1, "order", "chip", 31_100, 68_900, 20),
        tx(4, CHIP1, "order", "chip", -7_000, 75_900, 30),
        tx(5, CHIP2, "order", "chip", 13_000, 7_000, 40),
        tx(6, None, "order", "cash", 12_100, None, 50),
        tx(7, CHIP1, "topup", "cash", -5_900, 70_000, 60),
    ]
    # a resent copy of an order must not change anything
    transactions.append(transactions[5])
    items = [
        (3, 1, BEER, ORGANIZER, 1, 2, 12_000, 2100),
        (3, 2, CUP, ORGANIZER, 1, 1, 7_000, 0),
        (3, 3, FOOD, VENDOR, 2, 1, 12_100, 2100),
        (4, 1, CUP, ORGANIZER, 1, -1, -7_000, 0),
        (5, 1, BEER, ORGANIZER, 1, 1, 6_000, 2100),
        (5, 2, CUP, ORGANIZER, 1, 1, 7_000, 0),
        (6, 1, FOOD, VENDOR, 2, 1, 12_100, 2100),
    ]
    items.append(items[0])
    tables = {
        "transactions": transactions,
        "transaction_items": items,
        "chips": [(CHIP1, 41, "Regular", False, None), (CHIP2, 41, "VIP", False, None), (CHIP3, 41, "Online", False, None)],
        "accounts": [],
        "credit_refunds": [(9, CHIP1, "600,00", None, None, "0100", "Test bank", "Web", "2026-07-20 10:00:00",
                            "2026-07-21 10:00:00")],
        "online_orders": [],
        "products": [(BEER, "Lager 0,5l", "beer", 6_000, ORGANIZER, None, False),
                     (CUP, "Cup deposit", None, 7_000, ORGANIZER, None, True),
                     (FOOD, "Langos", "salty", 12_100, VENDOR, None, False)],
        "merchants": [(ORGANIZER, "Festival s.r.o.", True), (VENDOR, "Food Stand s.r.o.", False)],
        "deals": [(1, ORGANIZER, 0, dt.datetime(2026, 5, 1)), (2, VENDOR, 2000, dt.datetime(2026, 5, 1))],
        "places": [(1, "Bar", "sale", ORGANIZER)],
        "lineup": [],
        "brand_rules": [(10, "(?i)^lager", "Lager"), (20, "(?i)cup", "Cup")],
    }
    return Tables(spark, None, {name: frame(spark, name, rows) for name, rows in tables.items()})


def test_balance_funnel(spark, ledger):
    rows = {r.stage: (r.amount, r.remaining) for r in cashflow.balance_funnel(spark, ledger).collect()}
    assert rows == {
        "topped_up": (120_000, 120_000), "spent": (37_100, 82_900), "onsite_refunds": (5_900, 77_000),
        "bank_refunds": (60_000, 17_000), "vip_leftover": (7_000, 10_000), "integrity_errors": (0, 10_000),
        "unclaimed": (10_000, 10_000),
    }


def test_cashflow_summary(spark, ledger):
    s = cashflow.cashflow_summary(spark, ledger).collect()[0]
    assert s.event_finances == 132_100
    assert s.vendor_organizer_sales == 25_000
    assert s.vendor_external_sales == 24_200
    assert s.vendor_external_commission == 4_000
    assert s.vendor_external_payout == 20_200
    assert s.balance_unused == 70_000
    assert s.revenue == 14_000


def test_cashflow_identities(spark, ledger):
    s = cashflow.cashflow_summary(spark, ledger).collect()[0].asDict()
    assert s["top_up_total"] == sum(s[f"top_up_{m}"] for m in ("online", "card", "cash", "vip"))
    assert s["event_finances"] == s["top_up_total"] + s["non_chip_total"]
    assert s["vendor_sales"] == s["vendor_external_sales"] + s["vendor_organizer_sales"]
    assert s["balance_unused"] == s["balance_unused_refunded"] + s["balance_unused_unclaimed"]
    edges = cashflow.cashflow_edges(spark, ledger).collect()
    assert len(edges) == 18


def test_beverages_and_cups(spark, ledger):
    assert beverages.total_consumption(spark, ledger).collect()[0][0] == pytest.approx(1.5)
    cups = beverages.returnable_cups(spark, ledger).collect()[0]
    assert (cups.issued_count, cups.returned_count, cups.not_returned_count) == (2, -1, 1)


def test_best_vendors(spark, ledger):
    rows = {r.vendor_id: (r.transaction_count, r.customer_count) for r in throughput.best_vendors(spark, ledger).collect()}
    assert rows == {ORGANIZER: (3, 2), VENDOR: (2, 1)}


def test_product_pairs(spark, ledger):
    rows = {(r.product1, r.product2): (r.combination_count, r.percentage_of_all_transactions)
            for r in baskets.product_pairs(spark, ledger, k=None).collect()}
    assert rows == {("Cup", "Lager"): (2, 50.0), ("Cup", "Langos"): (1, 25.0), ("Lager", "Langos"): (1, 25.0)}


def test_product_pairs_without_returnables(spark, ledger):
    rows = baskets.product_pairs_no_returnables(spark, ledger, k=None).collect()
    assert [(r.product1, r.product2, r.combination_count) for r in rows] == [("Lager", "Langos", 1)]
    assert rows[0].percentage_of_all_transactions == pytest.approx(100 / 3)


def test_topup_frequency(spark, ledger):
    rows = {(r.chip_type, r.onsite_topup_count): r["count"] for r in customers.topup_frequency(spark, ledger).collect()}
    assert rows == {("Regular", 1): 1, ("VIP", 1): 1, ("Online", 0): 1}


def test_frequent_brand_sets_match_brute_force(spark, ledger):
    # 4 baskets: {Cup, Lager, Langos}, {Cup}, {Cup, Lager}, {Langos}
    rows = {tuple(r.brands): r.basket_count for r in baskets.frequent_brand_sets(spark, ledger, 0.5).collect()}
    assert rows == {("Cup",): 3, ("Lager",): 2, ("Langos",): 2, ("Cup", "Lager"): 2}
