"""Transaction load, processing latency and rankings of places, vendors and products.

Rankings aggregate the fact tables down to one row per entity (place,
vendor, product: catalogue-sized) before any global ordering, so the only
unpartitioned steps run over dimension-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.money import pct
from tapledger.functions.time import hour_of, minutes_between, slot_start
from tapledger.model import Tables, tables
from tapledger.operators.commission import with_order_commission
from tapledger.operators.ledger import ledger, lookup, order_lines
from tapledger.plans.common import ranked, with_total

GRANULARITIES = (1, 15, 30, 60, 1440)

SERIES_COLUMNS = (
    "transaction_count", "transaction_sum", "org_comm", "regular_order_count", "regular_order_amount",
    "vip_order_count", "vip_order_amount", "topup_count", "topup_amount", "vip_topup_count", "vip_topup_amount",
)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _sum_if(cond, col="amount") -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("long")


def time_series(spark: SparkSession, source, granularity_minutes: int = 60, day_start_hour: int = 6,
                period=None) -> DataFrame:
    """Counts, sums and commission per fixed-width slot, empty slots as zeros.

    Slots start at ``day_start_hour`` on each date plus whole multiples of
    the width.
    """
    if granularity_minutes not in GRANULARITIES:
        raise ValueError(f"granularity_minutes must be one of {GRANULARITIES}")
    t = tables(spark, source)
    tx = ledger(t, "chip_id", "txn_type", "amount", "created_at", period=period, keyed=True)
    tx = with_order_commission(t, tx, period)
    # Only VIP chips matter here; their id set is a small share of all chips,
    # so the join can broadcast it instead of shuffling the ledger by chip.
    vip_chips = t.chips.where(F.col("chip_type") == "VIP").select("chip_id", F.lit(True).alias("is_vip")).distinct()
    tx = lookup(tx, vip_chips, "chip_id")
    tx = tx.withColumn("slot_start", slot_start("created_at", granularity_minutes, day_start_hour))
    vip = F.coalesce(F.col("is_vip"), F.lit(False))
    order, topup = F.col("txn_type") == "order", F.col("txn_type") == "topup"
    per = tx.groupBy("slot_start").agg(
        F.count("*").alias("transaction_count"),
        F.sum("amount").cast("long").alias("transaction_sum"),
        _sum_if(order, "commission").alias("org_comm"),
        _count_if(order & ~vip).alias("regular_order_count"), _sum_if(order & ~vip).alias("regular_order_amount"),
        _count_if(order & vip).alias("vip_order_count"), _sum_if(order & vip).alias("vip_order_amount"),
        _count_if(topup & ~vip).alias("topup_count"), _sum_if(topup & ~vip).alias("topup_amount"),
        _count_if(topup & vip).alias("vip_topup_count"), _sum_if(topup & vip).alias("vip_topup_amount"),
    )
    # Each slot also gives the empty ones up to the next, so that the ledger is not read again for their range.
    step = F.expr(f"INTERVAL {int(granularity_minutes)} MINUTES")
    following = F.lead("slot_start").over(Window.orderBy("slot_start"))
    filled = per.withColumn("until", F.coalesce(following - step, F.col("slot_start"))).select(
        F.explode(F.sequence("slot_start", "until", step)).alias("slot"), "*")
    own = F.col("slot") == F.col("slot_start")
    return filled.select(F.col("slot").alias("slot_start"), *[
        F.when(own, F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("long").alias(c) for c in SERIES_COLUMNS])


def pick_series(series: DataFrame, txn_type: str = "all", metric: str = "count") -> DataFrame:
    """One value per slot: all, order or top-up by count, sum or commission; unknown gives 0."""
    choices = {
        ("all", "count"): F.col("transaction_count"),
        ("all", "sum"): F.col("transaction_sum"),
        ("all", "commission"): F.col("org_comm"),
        ("order", "count"): F.col("regular_order_count") + F.col("vip_order_count"),
        ("order", "sum"): F.col("regular_order_amount") + F.col("vip_order_amount"),
        ("order", "commission"): F.col("org_comm"),
        ("topup", "count"): F.col("topup_count") + F.col("vip_topup_count"),
        ("topup", "sum"): F.col("topup_amount") + F.col("vip_topup_amount"),
        ("topup", "commission"): F.lit(0),
    }
    value = choices.get((txn_type, metric), F.lit(0))
    return series.select("slot_start", value.cast("long").alias("value")).orderBy("slot_start")


def time_series_metric(spark: SparkSession, source, txn_type: str = "all", metric: str = "count",
                       granularity_minutes: int = 60, day_start_hour: int = 6, period=None) -> DataFrame:
    series = time_series(spark, source, granularity_minutes, day_start_hour, period)
    return pick_series(series, txn_type, metric)


def _hourly(t: Tables, period=None) -> DataFrame:
    """Per (hour, txn_type): count, latency sum and latency count (additive)."""
    tx = ledger(t, "txn_type", "created_at", "processed_at", period=period)
    minutes = minutes_between("created_at", "processed_at")
    return tx.groupBy(hour_of("created_at").alias("hour"), "txn_type").agg(
        F.count("*").alias("count"), F.sum(minutes).alias("minutes_sum"), F.count(minutes).alias("minutes_n"))


def hourly_processing(spark: SparkSession, source, period=None) -> DataFrame:
    """Count and mean processing minutes per hour and type; empty hours are absent."""
    h = _hourly(tables(spark, source), period)
    return h.select("hour", "txn_type", "count",
                    F.try_divide(F.col("minutes_sum"), F.col("minutes_n")).alias("avg_processing_time"))


def processing_delays(spark: SparkSession, source, period=None, min_minutes: float = 2) -> DataFrame:
    """Hour and type buckets whose mean processing time is at least ``min_minutes``."""
    return hourly_processing(spark, source, period).where(F.col("avg_processing_time") >= F.lit(float(min_minutes)))


def transaction_totals(spark: SparkSession, source, period=None) -> DataFrame:
    """Transactions per type and overall, refunds and registrations included."""
    tx = ledger(tables(spark, source), "txn_type", period=period)
    per = tx.groupBy("txn_type").agg(F.count("*").alias("transaction_count"))
    return with_total(per, ["txn_type"], ["transaction_count"])


def _hour_counts(t: Tables, period=None, latency: bool = False) -> DataFrame:
    """Per hour: transaction count and, with ``latency``, the latency sum and count."""
    tx = ledger(t, "created_at", *(["processed_at"] if latency else []), period=period)
    aggs = [F.count("*").alias("transaction_count")]
    if latency:
        minutes = minutes_between("created_at", "processed_at")
        aggs += [F.sum(minutes).alias("minutes_sum"), F.count(minutes).alias("minutes_n")]
    return tx.groupBy(hour_of("created_at").alias("hour")).agg(*aggs)


def peak_hour(spark: SparkSession, source, period=None) -> DataFrame:
    """The busiest hour over all types (ties to the earliest); no row without transactions."""
    h = _hour_counts(tables(spark, source), period)
    return h.orderBy(F.col("transaction_count").desc(), "hour").limit(1).select(
        "hour", F.col("transaction_count").cast("long"))


def peak_latency(spark: SparkSession, source, period=None, top_hours: int = 5) -> DataFrame:
    """Mean processing minutes over the ``top_hours`` busiest hours, weighted by transaction."""
    h = _hour_counts(tables(spark, source), period, latency=True)
    top = h.orderBy(F.col("transaction_count").desc(), "hour").limit(int(top_hours))
    return top.agg(
        F.count("*").alias("hours_used"),
        F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("long").alias("transaction_count"),
        F.try_divide(F.sum("minutes_sum"), F.sum("minutes_n")).alias("avg_processing_minutes"))


def _place_ranking(tx: DataFrame, places: DataFrame, k: int | None, share_name: str, extra: bool) -> DataFrame:
    """Per place: counts, distinct chips, hourly peak (and hourly chip sum / mean load)."""
    hourly = tx.groupBy("place_id", hour_of("created_at").alias("hour")).agg(
        F.count("*").alias("n"), F.count_distinct("chip_id").alias("chips"))
    per_hour = hourly.groupBy("place_id").agg(
        F.sum("n").alias("transaction_count"), F.sum("chips").alias("customer_hours"),
        F.max("n").alias("max_hourly_peak"), F.count("*").alias("active_hours"))
    distinct_chips = tx.groupBy("place_id").agg(F.count_distinct("chip_id").alias("customer_count"))
    per = per_hour.join(distinct_chips, "place_id").join(
        places.select("place_id", F.col("name").alias("entity")), "place_id", "left")
    whole = F.sum("transaction_count").over(Window.partitionBy())
    per = per.withColumn(share_name, pct("transaction_count", whole))
    cols = ["place_id", "entity", F.col("transaction_count").cast("long").alias("transaction_count"), "customer_count"]
    if extra:
        cols += [F.col("customer_hours").cast("long").alias("customer_hours"),
                 F.col("max_hourly_peak").cast("long").alias("max_hourly_peak"), share_name]
    else:
        cols += [F.col("max_hourly_peak").cast("long").alias("max_hourly_peak"),
                 (F.col("transaction_count") / F.col("active_hours")).alias("mean_hourly_load"), share_name]
    out = ranked(per.select(*cols), k, F.col("transaction_count").desc(), F.col("entity").asc_nulls_last(), "place_id")
    return out.select("rank", *[c for c in out.columns if c != "rank"]).orderBy("rank")


def best_sale_places(spark: SparkSession, source, period=None, k: int | None = 10) -> DataFrame:
    """Places ranked by orders (refunds included), with customers, customer-hours, peak and share."""
    t = tables(spark, source)
    tx = ledger(t, "txn_type", "place_id", "chip_id", "created_at", period=period, where=F.col("txn_type") == "order")
    return _place_ranking(tx, t.places, k, "order_share", extra=True)


def best_topup_points(spark: SparkSession, source, period=None, k: int | None = 10) -> DataFrame:
    """Top-up points ranked by top-ups (all signs), with customers, peak, mean hourly load and share."""
    t = tables(spark, source)
    points = t.places.where(F.col("place_type") == "topup")
    tx = ledger(t, "txn_type", "place_id", "chip_id", "created_at", period=period,
                where=F.col("txn_type") == "topup").join(points.select("place_id"), "place_id", "left_semi")
    return _place_ranking(tx, points, k, "topup_share", extra=False)


def best_vendors(spark: SparkSession, source, period=None, k: int | None = 10) -> DataFrame:
    """Vendors ranked by distinct orders; a mixed order counts once for each of its vendors."""
    t = tables(spark, source)
    lines = order_lines(t, "txn_id", "line_no", "vendor_id", period=period)
    pairs = lines.select("vendor_id", "txn_id", "chip_id").distinct()
    # Vendors' orders add up, but not their customers: those of all vendors are counted apart, from one row per vendor and chip.
    by_chip = pairs.groupBy("vendor_id", "chip_id").agg(F.count("*").alias("orders"))
    per = by_chip.groupBy("vendor_id").agg(F.sum("orders").alias("transaction_count"), F.count("chip_id").alias("customer_count"))
    chips = by_chip.select("chip_id").distinct().agg(F.count("chip_id").alias("all_chips"))
    whole = Window.partitionBy()
    counted = per.withColumn("g", F.lit(0)).unionByName(chips.withColumn("g", F.lit(1)), allowMissingColumns=True)
    counted = counted.select("*", F.sum("transaction_count").over(whole).alias("all_orders")).withColumn("all_chips", F.max("all_chips").over(whole))
    per = counted.where(F.col("g") == 0).join(t.merchants.select("vendor_id", "legal_name"), "vendor_id", "left")
    per = per.select(
        "vendor_id", "legal_name", "transaction_count", "customer_count",
        pct("transaction_count", "all_orders").alias("order_share"),
        pct("customer_count", "all_chips").alias("customer_share"))
    per = ranked(per, k, F.col("transaction_count").desc(), F.col("legal_name").asc_nulls_last(), "vendor_id")
    return per.select("rank", "vendor_id", "legal_name", "transaction_count", "customer_count",
                      "order_share", "customer_share").orderBy("rank")


def best_products(spark: SparkSession, source, period=None, k: int | None = 10) -> DataFrame:
    """Products (by name exactly as stored and category) ranked by units sold."""
    t = tables(spark, source)
    lines = order_lines(t, "txn_id", "line_no", "product_id", "quantity", period=period)
    lines = lines.join(t.products.select("product_id", F.col("name").alias("product_name"), "category"), "product_id")
    # One row per product and order first: an order has one chip, so only chips are left to count distinctly.
    per = lines.groupBy("product_name", "category", "txn_id", "chip_id").agg(
        F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))).alias("sold"),
        F.sum(F.when(F.col("quantity") < 0, F.col("quantity"))).alias("refunded"))
    per = per.groupBy("product_name", "category").agg(
        F.count("*").alias("transaction_count"),
        F.coalesce(F.sum("sold"), F.lit(0)).cast("long").alias("sales_count"),
        F.coalesce(F.sum("refunded"), F.lit(0)).cast("long").alias("refund_count"),
        F.count_distinct("chip_id").alias("customer_count"))
    per = ranked(per, k, F.col("sales_count").desc(), F.col("product_name").asc_nulls_last(),
                 F.col("category").asc_nulls_last())
    return per.select("rank", "product_name", "category", "transaction_count", "sales_count", "refund_count",
                      "customer_count").orderBy("rank")


def best_categories(spark: SparkSession, source, period=None) -> DataFrame:
    """Units sold and refunded per non-null product category."""
    t = tables(spark, source)
    lines = order_lines(t, "txn_id", "line_no", "product_id", "quantity", period=period)
    lines = lines.join(t.products.where(F.col("category").isNotNull()).select("product_id", "category"), "product_id")
    return lines.groupBy("category").agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).cast("long").alias("sales_count"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, F.col("quantity"))), F.lit(0)).cast("long").alias("refund_count"))
