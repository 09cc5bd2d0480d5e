"""Beverage consumption: litres by category and brand, deposit cups, price ranges.

Litres are summed as integer ``quantity x volume_ml`` and divided by 1000
once at the end, so totals are exact and brands add up to their category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.money import pct
from tapledger.functions.time import hour_of
from tapledger.model import BEVERAGE_CATEGORIES, Tables, tables
from tapledger.operators.ledger import order_lines
from tapledger.operators.products import enriched_products
from tapledger.plans.common import ranked

ALCOHOLIC = ("beer", "wine", "spirits")


def product_lines(t: Tables, period=None, categories=None) -> DataFrame:
    """Distinct order lines with the enriched product (volume, brand, category).

    The product dimension is catalogue-sized; adaptive execution broadcasts
    it once its real size is known, so the fact side is not shuffled for it.
    """
    lines = order_lines(t, "txn_id", "line_no", "product_id", "quantity", period=period, order_cols=("created_at",))
    products = enriched_products(t).select("product_id", "category", "volume_ml", "brand", "is_returnable")
    if categories is not None:
        products = products.where(F.col("category").isin(*categories))
    return lines.join(products, "product_id").withColumn(
        "ml", F.col("quantity") * F.coalesce(F.col("volume_ml"), F.lit(0)).cast("long"))


def _liters(col: str = "ml") -> F.Column:
    return (F.coalesce(F.sum(col), F.lit(0)).cast("long") / F.lit(1000.0))


def total_consumption(spark: SparkSession, source, period=None) -> DataFrame:
    """Total beverage litres, net of returns; 0 when none."""
    lines = product_lines(tables(spark, source), period, BEVERAGE_CATEGORIES)
    return lines.agg(_liters().alias("total_consumption_liters"))


def returnable_cups(spark: SparkSession, source, period=None) -> DataFrame:
    """Deposit cups issued, returned (negative) and not returned, in units, with rates."""
    t = tables(spark, source)
    lines = product_lines(t, period).where(F.col("is_returnable"))
    s = lines.agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).cast("long").alias("issued_count"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, F.col("quantity"))), F.lit(0)).cast("long").alias("returned_count"))
    s = s.withColumn("not_returned_count", F.col("issued_count") + F.col("returned_count"))
    return s.select("issued_count", "returned_count", "not_returned_count",
                    pct(-F.col("returned_count"), "issued_count").alias("return_rate"),
                    pct("not_returned_count", "issued_count").alias("not_returned_rate"))


def category_consumption(spark: SparkSession, source, period=None) -> DataFrame:
    """Litres and share of all beverage litres per beverage category, ranked."""
    lines = product_lines(tables(spark, source), period, BEVERAGE_CATEGORIES)
    per = lines.groupBy("category").agg(F.sum("ml").cast("long").alias("ml"))
    per = per.select("category", (F.col("ml") / F.lit(1000.0)).alias("total_consumption_liters"),
                     pct("ml", F.sum("ml").over(Window.partitionBy())).alias("share"))
    per = ranked(per, None, F.col("total_consumption_liters").desc(), "category")
    return per.select("rank", "category", "total_consumption_liters", "share").orderBy("rank")


def brand_litres(t: Tables, period=None, categories=BEVERAGE_CATEGORIES) -> DataFrame:
    """Per (category, brand): summed ml and net units."""
    lines = product_lines(t, period, categories)
    return lines.groupBy("category", "brand").agg(
        F.sum("ml").cast("long").alias("ml"), F.sum("quantity").cast("long").alias("total_sold"))


def _brands_of(spark: SparkSession, source, category: str, period=None) -> DataFrame:
    per = brand_litres(tables(spark, source), period, (category,))
    per = per.select(F.col("brand").alias("subcategory"), (F.col("ml") / F.lit(1000.0)).alias("total_consumption_liters"),
                     "total_sold")
    per = ranked(per, None, F.col("total_consumption_liters").desc(), "subcategory")
    return per.select("rank", "subcategory", "total_consumption_liters", "total_sold").orderBy("rank")


def beer_brands(spark: SparkSession, source, period=None) -> DataFrame:
    """Beer brands by litres consumed, with net units sold."""
    return _brands_of(spark, source, "beer", period)


def spirits_brands(spark: SparkSession, source, period=None) -> DataFrame:
    """Spirits brands by litres consumed (wine is a separate category)."""
    return _brands_of(spark, source, "spirits", period)


def non_alcoholic_brands(spark: SparkSession, source, period=None) -> DataFrame:
    """Non-alcoholic brands by litres consumed; brands without volume stay with 0 litres."""
    return _brands_of(spark, source, "non_alcoholic", period)


def leading_brand_share(spark: SparkSession, source, period=None) -> DataFrame:
    """The leading brand of each beverage category and its share of the category's litres."""
    per = brand_litres(tables(spark, source), period)
    by_cat = Window.partitionBy("category")
    leaders = per.select(
        "category", "brand", "ml", F.sum("ml").over(by_cat).alias("cat_ml"),
        F.row_number().over(by_cat.orderBy(F.col("ml").desc(), "brand")).alias("rn"))
    return leaders.where(F.col("rn") == 1).select(
        "category", "brand", (F.col("ml") / F.lit(1000.0)).alias("brand_liters"),
        ((F.col("cat_ml") - F.col("ml")) / F.lit(1000.0)).alias("rest_liters"),
        pct("ml", "cat_ml").alias("brand_share"))


def brand_price_range(spark: SparkSession, source) -> DataFrame:
    """Lowest and highest unit price and product count per brand, over every product."""
    p = enriched_products(tables(spark, source))
    return p.groupBy("brand").agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                                  F.count("*").alias("product_count"))


def hourly_favourite_drink(spark: SparkSession, source, period=None, min_units: int = 0) -> DataFrame:
    """The most sold drink brand of each hour, with its units and share of the hour's drinks.

    Hours whose beverage units do not exceed ``min_units`` are left out.
    """
    lines = product_lines(tables(spark, source), period, BEVERAGE_CATEGORIES)
    lines = lines.withColumn("is_alcoholic", F.col("category").isin(*ALCOHOLIC))
    per = lines.groupBy(hour_of("created_at").alias("hour"), "brand", "is_alcoholic").agg(
        F.sum("quantity").cast("long").alias("units"))
    by_hour = Window.partitionBy("hour")
    leaders = per.select(
        "*", F.sum("units").over(by_hour).alias("hour_units"),
        F.row_number().over(by_hour.orderBy(F.col("units").desc(), "brand", "is_alcoholic")).alias("rn"))
    return leaders.where((F.col("rn") == 1) & (F.col("hour_units") > F.lit(int(min_units)))).select(
        "hour", F.col("brand").alias("category"), "is_alcoholic", F.col("units").alias("hourly_count"),
        pct("units", "hour_units").alias("hour_percentage"))
