"""The product dimension: volume, returnable flag and brand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.functions.text import UNICODE, strip_ws, volume_from_name
from tapledger.model import Tables


def product_brands(products: DataFrame, brand_rules: DataFrame) -> DataFrame:
    """``(product_id, brand)`` from the manual rules; the lowest priority match wins.

    Both inputs are catalogue tables (hundreds of rows), so the regex theta
    join runs as a broadcast nested-loop join; the fact tables never take
    part in it.
    """
    rules = brand_rules.select(
        F.concat(F.lit(UNICODE), F.col("pattern")).alias("rule_pattern"), "priority",
        F.col("brand").alias("rule_brand"))
    matches = products.select("product_id", "name").join(
        rules, F.expr("name RLIKE rule_pattern"))
    return matches.groupBy("product_id").agg(F.min_by("rule_brand", "priority").alias("rule_brand"))


def enrich_products(products: DataFrame, brand_rules: DataFrame) -> DataFrame:
    """Every product with ``volume_ml``, ``is_returnable`` and ``brand``.

    ``volume_ml``: the manual value when present, else the volume written
    in the name. ``is_returnable`` is kept as entered per product (never
    guessed from the name). ``brand``: the rule brand, else the trimmed name.
    """
    brands = product_brands(products, brand_rules)
    return (
        products.join(brands, "product_id", "left")
        .select(
            "product_id", "name", "category", "price", "vendor_id",
            F.coalesce(F.col("volume_ml"), volume_from_name("name")).alias("volume_ml"),
            "is_returnable",
            F.coalesce(F.col("rule_brand"), strip_ws("name")).alias("brand"),
        )
    )


def enriched_products(t: Tables) -> DataFrame:
    return enrich_products(t.products, t.brand_rules)


def flag_returnable(products: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Set ``is_returnable`` from an explicit list of deposit-item ids (one column ``product_id``).

    Flagging by id, never by name, keeps look-alike products (a souvenir cup
    named like the deposit cup) unflagged.
    """
    ids = product_ids.select("product_id").distinct().withColumn("_listed", F.lit(True))
    return products.join(ids, "product_id", "left").withColumn(
        "is_returnable", F.coalesce(F.col("_listed"), F.lit(False))).drop("_listed").select(*products.columns)
