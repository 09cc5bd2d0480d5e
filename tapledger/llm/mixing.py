"""Mixing sources to target weights with a temperature.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are). The exponent is narrowed down until the
mix reaches a target entropy, or repeats no document more often than
allowed. Sources are dealt into blocks; a source's budget is filled with
whole permutations of its blocks and then with the first blocks of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.llm.frames import cut, small

# Blocks that a source is dealt into, at most; its budget is kept to half a block.
BLOCKS = 256
# Exponents tried at a time, and how often the interval between two of them is taken up again.
TRIED, ROUNDS = 15, 6


def _measures(exponent: float) -> tuple[Column, Column]:
    """The entropy of the mix, and how often it repeats its rarest source when every document appears at least once."""
    weight = F.pow("share", F.lit(exponent))
    total = F.sum(weight)
    raised = F.pow("share", F.lit(exponent - 1))
    return F.log(total) - F.lit(exponent) * F.sum(weight * F.log("share")) / total, F.max(raised) / F.min(raised)


def exponent(shares: DataFrame, entropy: float | None = None, repetition: float | None = None) -> float:
    """The largest exponent whose mix has at least ``entropy`` (in nats), or the smallest that keeps within ``repetition``.

    ``shares`` has a positive ``share`` per source. An entropy out of reach
    gives 0, the most even mix; one already reached gives 1.
    """
    if (entropy is None) == (repetition is None):
        raise ValueError("give either an entropy or a repetition limit")
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / (TRIED + 1) for k in range(TRIED + 2)]
        found = shares.agg(*(m.alias(f"m{k}") for k, x in enumerate(tried) for m in [_measures(x)[repetition is not None]])).first()
        if found[0] is None:
            return 1.0
        if entropy is not None:
            good = [k for k, m in enumerate(found) if m >= entropy - 1e-12]
            if not good:
                return low
            k = max(good)
            if k == TRIED + 1:
                return high
            low, high = tried[k], tried[k + 1]
        else:
            k = min(k for k, m in enumerate(found) if m <= max(1.0, repetition) + 1e-12)
            if k == 0:
                return low
            low, high = tried[k - 1], tried[k]
    return low if entropy is not None else high


def mix(docs: DataFrame, tokens: Column, source: str = "source", key: str = "doc_id", entropy: float | None = None,
        repetition: float | None = None, budget: float | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, repeated as the mix asks, with ``mix_epoch`` (from 0) and ``mix_order``, to sort the mix by.

    ``tokens`` gives a row's length. Without a ``budget`` of tokens, it is the
    least for which every document appears; with one, sources may lose
    documents. Null is a source like others. Sources without any tokens
    appear once. An empty table gives an empty mix. Columns of ``docs`` whose
    names begin with ``mix_`` are left out.
    """
    docs = docs.drop(*(c for c in docs.columns if c.lower().startswith("mix_")))
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    dealt = docs.withColumns({"mix_source": name, "mix_block": F.pmod(F.xxhash64(F.lit(seed), key), F.lit(BLOCKS)).cast("int")})
    blocks = cut(dealt.groupBy("mix_source", "mix_block").agg(F.coalesce(F.sum(tokens), F.lit(0)).cast("double").alias("tokens")))
    sums = blocks.groupBy("mix_source").agg(F.sum("tokens").alias("total"))
    every = sums.agg(F.sum("total")).first()[0] or 0.0
    shares = cut(sums.where("total > 0").withColumn("share", F.col("total") / F.lit(every or 1.0)))
    x = exponent(shares, entropy, repetition)
    raised = F.pow("share", F.lit(x - 1))
    least, total = shares.agg(F.min(raised), F.sum(F.pow("share", F.lit(x)))).first()
    # How often each source fits into its part of the budget.
    scale = 1 / least if budget is None and least else (budget or 0.0) / ((total or 1.0) * (every or 1.0))
    times = shares.select("mix_source", "total", (raised * F.lit(scale) + F.lit(1e-9)).alias("times"))
    # The blocks' order in the last, partial permutation, and the tokens before the middle of each.
    last = Window.partitionBy("mix_source").orderBy(F.xxhash64(F.lit(seed), F.floor("times"), "mix_source", "mix_block"), "mix_block")
    middle = F.sum("tokens").over(last.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("tokens") / 2
    plan = blocks.join(times, "mix_source", "left").select(
        "mix_source", "mix_block", F.when(F.col("times").isNull(), 1).otherwise(
            F.floor("times") + (middle < (F.col("times") - F.floor("times")) * F.col("total") - 1e-6 * F.col("total")).cast("int")).cast("int").alias("mix_times"))
    plan = cut(plan.where("mix_times > 0"))
    out = dealt.join(small(plan), ["mix_source", "mix_block"])
    out = out.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.col("mix_times") - 1)))
    return out.withColumn("mix_order", F.xxhash64(F.lit(seed), "mix_epoch", "mix_source", "mix_block")).select(*docs.columns, "mix_epoch", "mix_order")
