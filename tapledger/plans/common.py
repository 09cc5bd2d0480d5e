"""Small helpers shared by the analysis plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_total(per_group: DataFrame, keys: list[str], sums: list[str], flag: str = "is_total") -> DataFrame:
    """Append one total row (keys null, ``flag`` true) to a per-group aggregate.

    The total is a global aggregate over the already reduced groups, so it
    always yields one row (zeros on empty input), unlike ``rollup``. Both
    branches share the group aggregation, whose exchange Spark reuses.
    """
    groups = per_group.withColumn(flag, F.lit(False))
    total = per_group.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in sums]).select(
        *[F.lit(None).cast(per_group.schema[k].dataType).alias(k) for k in keys], F.lit(True).alias(flag), *sums)
    return groups.select(*keys, flag, *sums).unionByName(total)


def ranked(df: DataFrame, k: int | None, *order: "Column | str") -> DataFrame:
    """Rows numbered 1..n in a total ``order`` as column ``rank``; only ranks <= ``k`` when given.

    With ``k``, Spark's distributed top-k (each partition keeps its best
    ``k`` rows before one merge) runs first, so the numbering window sees at
    most ``k`` rows. Without ``k`` it numbers the whole frame, which callers
    only pass once it is reduced to one row per catalogue entity.
    """
    if k is not None:
        df = df.orderBy(*order).limit(int(k))
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def stack(rows: list[list[Column]], names: list[str]) -> Column:
    """``inline`` argument turning one wide row into several narrow rows."""
    return F.inline(F.array(*[F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows]))
