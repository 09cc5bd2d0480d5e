"""Checks that keys and relations, which exported files no longer enforce, still hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.model import SCHEMAS, tables

# The columns that tell a table's rows apart: the first one, but for order lines.
KEYS = {name: (schema.fieldNames()[0],) for name, schema in SCHEMAS.items()} | {"transaction_items": ("txn_id", "line_no")}

# (table, column, table whose key the column refers to)
REFERENCES = (
    ("transactions", "chip_id", "chips"), ("transactions", "place_id", "places"),
    ("transaction_items", "txn_id", "transactions"), ("transaction_items", "product_id", "products"),
    ("transaction_items", "vendor_id", "merchants"), ("transaction_items", "deal_id", "deals"),
    ("chips", "account_id", "accounts"), ("credit_refunds", "chip_id", "chips"),
    ("online_orders", "chip_id", "chips"), ("online_orders", "account_id", "accounts"),
    ("products", "vendor_id", "merchants"), ("deals", "vendor_id", "merchants"), ("places", "vendor_id", "merchants"),
)


def check_constraints(spark: SparkSession, source) -> DataFrame:
    """Rows, nulls and violations of every key and reference; those that hold are listed with 0 violations.

    A key is violated by each row beyond the first with the same values, a
    reference by each row whose value the other table lacks. Rows are counted
    per value first, so a value that many rows share is one row from then on.
    """
    t = tables(spark, source)

    def report(kind: str, name: str, columns: tuple[str, ...], parent: str | None, counts: DataFrame, violations) -> DataFrame:
        null = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in columns))
        return counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.sum(F.when(null, F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
            F.coalesce(F.sum(violations), F.lit(0)).cast("long").alias("violations")).select(
            F.lit(kind).alias("kind"), F.lit(name).alias("table_name"), F.lit(",".join(columns)).alias("column_name"),
            F.lit(parent).cast("string").alias("parent_table"), "row_count", "null_count", "violations")

    found = [report("key", name, columns, None, t.get(name).groupBy(*columns).agg(F.count("*").alias("n")), F.col("n") - 1)
             for name, columns in KEYS.items()]
    for name, column, parent in REFERENCES:
        known = t.get(parent).select(F.col(KEYS[parent][0]).alias(column)).distinct().withColumn("known", F.lit(True))
        counts = t.get(name).groupBy(column).agg(F.count("*").alias("n")).join(known, column, "left")
        missing = F.col(column).isNotNull() & F.col("known").isNull()
        found.append(report("reference", name, (column,), parent, counts, F.when(missing, F.col("n"))))
    return reduce(DataFrame.unionByName, found)
