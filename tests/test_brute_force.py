"""Queries without reference SQL against brute-force versions."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tapledger.functions import labels
from tapledger.model import tables
from tapledger.plans import baskets


def test_frequent_brand_sets_match_enumeration(spark, small):
    min_support = 0.02
    got = {tuple(r.brands): (r.size, r.basket_count) for r in baskets.frequent_brand_sets(spark, small, min_support).collect()}
    sets = baskets.basket_brands(tables(spark, small)).groupBy("txn_id").agg(F.collect_set("brand").alias("b")).collect()
    counts = Counter()
    for row in sets:
        items = sorted(row.b)
        for size in range(1, len(items) + 1):
            counts.update(combinations(items, size))
    want = {k: (len(k), v) for k, v in counts.items() if v >= min_support * len(sets)}
    assert got == want


def test_labels(spark):
    df = spark.createDataFrame([(250, 1000, 1500, 90.5, 12.345), (350, 1250, 250, 0.5, None),
                                (None, 2_500_000, None, None, 0.0)], "p long, n long, ml long, minutes double, pc double")
    out = df.select(labels.price("p"), labels.short_number("n"), labels.volume("ml"), labels.duration("minutes"),
                    labels.percent("pc"), labels.number("n")).collect()
    assert [tuple(r) for r in out] == [
        ("2 CZK", "1K", "2 liters", "1 h 30 min", "12.3 %", "1 000"),
        ("4 CZK", "1.2K", "250 ml", "30 s", "0.0%", "1 250"),
        ("0 CZK", "2.5M", "0 liters", "0 min", "0.0 %", "2 500 000"),
    ]
