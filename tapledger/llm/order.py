"""Places of rows in an order, found without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapledger.llm.frames import cut, small

_SHIFT = 33  # monotonically_increasing_id() counts the rows of a partition in its lower 33 bits


def numbered(df: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """``df`` with ``position``, each row's place from 0 among the rows of its group, and ``size``, the group's rows.

    Nulls come first and form a group of their own; the places of rows that are equal in ``order`` are arbitrary but
    fixed. All rows are sorted over all tasks once; only the number of rows that each group has in each part is
    summed up afterwards. ``df`` has no columns named ``position``, ``size``, or with a leading underscore.
    """
    rows = cut(df.orderBy(*by, *order).withColumn("_at", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_at", _SHIFT))
    keys = [F.col(c).alias(f"_{c}") for c in by]
    parts = rows.groupBy(F.col("_part").alias("_of"), *keys).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy(*[f"_{c}" for c in by])
    before = F.sum("_rows").over(group.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1))
    parts = cut(parts.select("_of", *[f"_{c}" for c in by], (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_move"),
                             F.sum("_rows").over(group).alias("size")))
    same = F.col("_part") == F.col("_of")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(small(parts), same).select(*df.columns, (F.col("_at") + F.col("_move")).alias("position"), "size")
