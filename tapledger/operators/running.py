"""Running sums that no task has to follow from beginning to end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(rows: DataFrame, by: list[str], part: str, order: list[str], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``, the sum of ``value`` over the rows of the same ``by`` up to each row in ``order``.

    ``part`` cuts a group into pieces that follow each other in ``order``. Rows are first summed within their piece, then
    each piece gets what came before it, so a group of any size is spread over many tasks.
    """
    within = Window.partitionBy(*by, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    openings = rows.groupBy(*by, part).agg(F.sum(value).alias("_piece")).select(
        *by, part, F.coalesce(F.sum("_piece").over(before), F.lit(0)).alias("_opening"))
    return rows.withColumn(name, F.sum(value).over(within)).join(openings, [*by, part]).withColumn(
        name, F.col(name) + F.col("_opening")).drop("_opening")


def balance_change() -> Column:
    """What a transaction adds to its chip's balance."""
    return F.when(F.col("txn_type") == "topup", F.col("amount")).when(F.col("txn_type") == "order", -F.col("amount")).otherwise(0)
