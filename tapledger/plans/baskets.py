"""Market-basket analysis over brands: pairs bought together and frequent brand sets.

A basket is one order. Its lines are first reduced to distinct
``(order, brand)`` rows; the partial aggregation collapses even a huge
order to at most one row per brand on each map task. Baskets with the same
brand set are then counted together, and pairs are expanded only once per
distinct set, so the expansion is bounded by the brand catalogue, not by
the number or size of orders.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.money import pct
from tapledger.model import Tables, tables
from tapledger.operators.ledger import order_lines
from tapledger.operators.products import enriched_products
from tapledger.plans.common import ranked
from tapledger.sources.storage import shared_dir


def basket_brands(t: Tables, period=None, drop_returnables: bool = False) -> DataFrame:
    """Distinct ``(txn_id, brand)`` of orders with at least one remaining line."""
    lines = order_lines(t, "txn_id", "line_no", "product_id", period=period, order_cols=())
    products = enriched_products(t).select("product_id", "brand", "is_returnable")
    if drop_returnables:
        products = products.where(~F.coalesce(F.col("is_returnable"), F.lit(False)))
    return lines.join(products, "product_id").select("txn_id", "brand").distinct()


def brand_sets(pairs: DataFrame) -> DataFrame:
    """``(brands, baskets)``: each distinct sorted brand set and how many baskets hold it."""
    per_basket = pairs.groupBy("txn_id").agg(F.array_sort(F.collect_set("brand")).alias("brands"))
    return per_basket.groupBy("brands").agg(F.count("*").alias("baskets"))


def _pair_counts(pairs: DataFrame, k: int | None) -> DataFrame:
    sets = brand_sets(pairs)
    expanded = sets.select(
        F.explode(F.filter(
            F.flatten(F.transform("brands", lambda a, i: F.transform(
                "brands", lambda b, j: F.when(j > i, F.struct(a.alias("product1"), b.alias("product2")))))),
            lambda x: x.isNotNull())).alias("p"), "baskets")
    combos = expanded.groupBy(F.col("p.product1").alias("product1"), F.col("p.product2").alias("product2")).agg(
        F.sum("baskets").alias("combination_count"))
    members = pairs.groupBy("brand").agg(F.count("*").alias("n"))
    total = sets.agg(F.sum("baskets").alias("all_baskets"))
    out = (
        combos.join(members.select(F.col("brand").alias("product1"), F.col("n").alias("product1_total_count")), "product1")
        .join(members.select(F.col("brand").alias("product2"), F.col("n").alias("product2_total_count")), "product2")
    )
    out = ranked(out, k, F.col("combination_count").desc(), "product1", "product2")
    # The basket total is one row; attaching it by a constant key keeps the
    # join an equi-join with a single-row build side.
    out = out.withColumn("_one", F.lit(1)).join(total.withColumn("_one", F.lit(1)), "_one")
    return out.select(
        "product1", "product2", F.col("combination_count").cast("long"),
        pct("combination_count", "all_baskets").alias("percentage_of_all_transactions"),
        F.col("product1_total_count").cast("long"), F.col("product2_total_count").cast("long"),
        pct("product1_total_count", "all_baskets").alias("product1_percentage"),
        pct("product2_total_count", "all_baskets").alias("product2_percentage"),
        "rank",
    ).orderBy("rank").drop("rank")


def product_pairs(spark: SparkSession, source, period=None, k: int | None = 20) -> DataFrame:
    """Brand pairs most often bought together, with basket counts and shares."""
    return _pair_counts(basket_brands(tables(spark, source), period), k)


def product_pairs_no_returnables(spark: SparkSession, source, period=None, k: int | None = 20) -> DataFrame:
    """As ``product_pairs`` after removing returnable items; emptied baskets leave the total."""
    return _pair_counts(basket_brands(tables(spark, source), period, drop_returnables=True), k)


def frequent_brand_sets(spark: SparkSession, source, min_support: float = 0.01) -> DataFrame:
    """Every brand set, of any size, held by at least ``min_support`` of all baskets.

    Uses Spark's distributed FP-growth over one row per basket; return-only
    baskets count.
    """
    from pyspark.ml.fpm import FPGrowth

    shared_dir(spark)
    pairs = basket_brands(tables(spark, source))
    # One row per basket, persisted so counting and fitting read it once.
    baskets = pairs.groupBy("txn_id").agg(F.collect_set("brand").alias("items")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = baskets.count()
        if n == 0:
            return spark.createDataFrame([], "brands array<string>, size int, basket_count bigint, support double")
        # FP-growth compares against ceil(min_support x n); a hair lower threshold
        # plus the exact filter below keeps the rule "count >= min_support x n".
        model = FPGrowth(itemsCol="items", minSupport=max(float(min_support) - 1e-9, 0.0), minConfidence=1.0).fit(baskets)
        sets = model.freqItemsets.where(F.col("freq") >= F.lit(float(min_support) * n))
        result = sets.select(
            F.array_sort("items").alias("brands"), F.size("items").cast("int").alias("size"),
            F.col("freq").cast("long").alias("basket_count"), (F.col("freq") / F.lit(float(n))).alias("support"))
        # The frequent sets are few; writing them to the shared checkpoint
        # folder ends their lineage so the baskets can be released here.
        return result.checkpoint(eager=True)
    finally:
        baskets.unpersist()
