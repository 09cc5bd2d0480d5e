"""Customer analyses: attendance, arrival and top-up curves, platforms, banks, cards, timing.

Curves are per-hour aggregates joined to a generated hour spine; the spine
length is bounded by the time span of the data (hours), not its volume.
Running totals are windows over those hour rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.money import pct
from tapledger.functions.time import event_day, hour_of, in_period
from tapledger.model import Tables, tables
from tapledger.operators.ledger import ledger
from tapledger.operators.profiles import chip_account_profile, chip_refund_profile

ONSITE_TOPUP_METHODS = ("card", "cash", "vip")

# Salt values spreading one chip's rows in joins followed by per-chip work.
CHIP_SALTS = 16


def daily_attendance(spark: SparkSession, source, period=None) -> DataFrame:
    """Active chips per event day and the running count of distinct chips seen so far.

    Distinct running counts are computed from each chip's first day, so no
    distinct window aggregate is needed.
    """
    t = tables(spark, source)
    tx = ledger(t, "chip_id", "created_at", period=period, where=F.col("chip_id").isNotNull())
    chip_days = tx.select("chip_id", event_day("created_at").alias("day")).distinct()
    active = chip_days.groupBy("day").agg(F.count("*").alias("active_chips"))
    first = chip_days.groupBy("chip_id").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("*").alias("new"))
    out = active.join(first, "day", "left").withColumn("new", F.coalesce("new", F.lit(0)))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.select("day", "active_chips", F.sum("new").over(running).cast("long").alias("total_chips")).orderBy("day")


def attendance_summary(spark: SparkSession, source, period=None) -> DataFrame:
    """Total distinct customers and the busiest day (ties to the earliest) with its active chips."""
    d = daily_attendance(spark, source, period)
    busiest = F.min_by(F.struct("day", "active_chips"), F.struct(-F.col("active_chips"), F.col("day")))
    return d.agg(F.coalesce(F.max("total_chips"), F.lit(0)).cast("long").alias("total_customers"),
                 busiest.alias("b")).select("total_customers", F.col("b.day").alias("busiest_day"),
                                             F.col("b.active_chips").cast("long").alias("busiest_day_chips"))


def online_preload_rate(spark: SparkSession, source, period=None) -> DataFrame:
    """How many Online chips loaded credit online in advance (in ``period``), and their share of all Online chips."""
    t = tables(spark, source)
    preloaded = ledger(t, "chip_id", "txn_type", "payment_method", "amount", period=period,
                       where=(F.col("txn_type") == "topup") & (F.col("payment_method") == "online")
                       & (F.col("amount") > 0)).select("chip_id")
    online = t.chips.where(F.col("chip_type") == "Online").select("chip_id")
    flagged = online.join(preloaded.withColumn("pre", F.lit(True)).dropDuplicates(["chip_id"]), "chip_id", "left")
    s = flagged.agg(F.count("*").alias("online_chips"), F.count("pre").alias("preloaded_chips"))
    return s.select("online_chips", "preloaded_chips", pct("preloaded_chips", "online_chips").alias("preload_share"))


def customer_types(spark: SparkSession, source, event_id: int | None = None) -> DataFrame:
    """Number and share of chips per chip type."""
    chips = tables(spark, source).chips
    if event_id is not None:
        chips = chips.where(F.col("event_id") == event_id)
    per = chips.groupBy("chip_type").agg(F.count("*").alias("chip_count"))
    return per.select("chip_type", "chip_count", pct("chip_count", F.sum("chip_count").over(Window.partitionBy())).alias("share"))


def platform_usage(spark: SparkSession, source, period=None) -> DataFrame:
    """Chips per platform: account source, else latest online order source, else refund source.

    With a ``period``, only chips with a transaction in it count.
    """
    t = tables(spark, source)
    acc = chip_account_profile(spark, t).select("chip_id", "a_source", "eo_source")
    ref = chip_refund_profile(spark, t).select("chip_id", "br_source")
    chips = t.chips.select("chip_id")
    if period:
        chips = chips.join(t.transactions.where(in_period("created_at", period)).select("chip_id"), "chip_id", "left_semi")
    chips = chips.join(acc, "chip_id", "left").join(ref, "chip_id", "left")
    src = F.coalesce("a_source", "eo_source", "br_source", F.lit("unknown")).alias("source")
    per = chips.groupBy(src).agg(F.count("*").alias("customer_count"))
    return per.select("source", "customer_count",
                      pct("customer_count", F.sum("customer_count").over(Window.partitionBy())).alias("share"))


def refund_banks(spark: SparkSession, source, period=None) -> DataFrame:
    """Chips per bank of their latest refund request; chips without a bank are left out of shares.

    With a ``period``, chips whose latest request was made in it.
    """
    ref = chip_refund_profile(spark, tables(spark, source)).where(in_period("br_created_at", period))
    per = ref.groupBy(F.col("br_bank").alias("bank_name")).agg(F.count("*").alias("chip_count"))
    with_bank = F.sum(F.when(F.col("bank_name").isNotNull(), F.col("chip_count"))).over(Window.partitionBy())
    return per.select("bank_name", "chip_count",
                      F.when(F.col("bank_name").isNotNull(), pct("chip_count", with_bank)).alias("share"))


def card_schemes(spark: SparkSession, source, period=None) -> DataFrame:
    """Card payments by scheme, overall and by channel (online, onsite)."""
    t = tables(spark, source)
    tx = ledger(t, "txn_type", "payment_method", "card_brand", "amount", period=period, where=F.col("amount") > 0)
    # One pass over the ledger: each card payment gets its channel, others none.
    channel = (F.when(F.col("payment_method") == "card", F.lit("onsite"))
               .when((F.col("txn_type") == "topup") & (F.col("payment_method") == "online")
                     & F.col("card_brand").isNotNull(), F.lit("online")))
    ledger_cards = tx.select(channel.alias("channel"), "card_brand").where(F.col("channel").isNotNull())
    online_orders = t.online_orders.where(in_period("created_at", period) & (F.col("payment_method") == "card")).select(
        F.lit("online").alias("channel"), "card_brand")
    payments = ledger_cards.unionByName(online_orders)
    by_channel = payments.groupBy("channel", "card_brand").agg(F.count("*").alias("payment_count"))
    overall = by_channel.groupBy("card_brand").agg(F.sum("payment_count").cast("long").alias("payment_count"))
    return overall.select(F.lit(False).alias("by_channel"), F.lit(None).cast("string").alias("channel"), "card_brand",
                          "payment_count").unionByName(
        by_channel.select(F.lit(True).alias("by_channel"), "channel", "card_brand", "payment_count"))


def _hourly_curve(per_hour: DataFrame, count: str, total: str) -> DataFrame:
    """Fill empty hours between the first and last with zero and add the running total."""
    spine = per_hour.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    out = spine.join(per_hour, "hour", "left").withColumn(count, F.coalesce(F.col(count), F.lit(0)).cast("long"))
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.select("hour", count, F.sum(count).over(running).cast("long").alias(total)).orderBy("hour")


def _registered(tx: DataFrame, period) -> DataFrame:
    """``chip_id, first``: the chips whose first registration lies in ``period``."""
    return tx.groupBy("chip_id").agg(F.min("created_at").alias("first")).where(in_period("first", period))


def arrival_curve(spark: SparkSession, source, event_id: int | None = None, period=None) -> DataFrame:
    """New chips per hour of their first registration (in ``period``), with the running total."""
    t = tables(spark, source)
    where = (F.col("txn_type") == "chip_register") & F.col("chip_id").isNotNull()
    if event_id is not None:
        where = where & (F.col("event_id") == event_id)
    reg = ledger(t, "chip_id", "txn_type", "event_id", "created_at", period=(None, period[1]) if period else None, where=where)
    per_hour = _registered(reg, period).groupBy(hour_of("first").alias("hour")).agg(F.count("*").alias("register_count"))
    return _hourly_curve(per_hour, "register_count", "total_register_count")


def onsite_topups(t: Tables, period=None) -> DataFrame:
    return ledger(t, "chip_id", "txn_type", "payment_method", "amount", "created_at", period=period,
                  where=(F.col("txn_type") == "topup") & (F.col("amount") > 0)
                  & F.col("payment_method").isin(*ONSITE_TOPUP_METHODS))


def topup_curve(spark: SparkSession, source, period=None) -> DataFrame:
    """On-site top-ups (card, cash, VIP) per hour, with the running total."""
    tu = onsite_topups(tables(spark, source), period)
    per_hour = tu.groupBy(hour_of("created_at").alias("hour")).agg(F.count("*").alias("topup_count"))
    return _hourly_curve(per_hour, "topup_count", "total_topup_count")


def daily_peaks(spark: SparkSession, source, period=None) -> DataFrame:
    """Per curve and event day: peak hour (earliest on ties), peak count, day total and share."""
    arrivals = arrival_curve(spark, source, period=period).select(F.lit("arrivals").alias("curve"), "hour",
                                                   F.col("register_count").alias("n"))
    topups = topup_curve(spark, source, period).select(F.lit("topups").alias("curve"), "hour", F.col("topup_count").alias("n"))
    curves = arrivals.unionByName(topups).where(F.col("n") > 0).withColumn("day", event_day("hour"))
    per_day = curves.groupBy("curve", "day").agg(
        F.min_by(F.struct("hour", "n"), F.struct(-F.col("n"), F.col("hour"))).alias("peak"),
        F.sum("n").alias("day_total"))
    whole = F.sum("day_total").over(Window.partitionBy("curve"))
    return per_day.select("curve", "day", F.col("peak.hour").alias("peak_hour"),
                          F.col("peak.n").cast("long").alias("peak_count"), F.col("day_total").cast("long"),
                          pct("day_total", whole).alias("day_share"))


def topup_frequency(spark: SparkSession, source, period=None) -> DataFrame:
    """Chips per chip type and number of on-site top-ups, zero included."""
    t = tables(spark, source)
    per_chip = onsite_topups(t, period).groupBy("chip_id").agg(F.count("*").alias("n"))
    chips = t.chips.select("chip_id", "chip_type").join(per_chip, "chip_id", "left")
    return chips.groupBy("chip_type", F.coalesce("n", F.lit(0)).cast("long").alias("onsite_topup_count")).agg(
        F.count("*").alias("count"))


def time_to_first_transaction(spark: SparkSession, source, period=None) -> DataFrame:
    """Whole minutes from first registration to the first later transaction, per chip type and overall.

    Minutes are first counted per ``(chip_type, minutes)``; mean, mode,
    median and max are then computed from those counts, so no group ever
    holds its chips' values, only its distinct minute values. A ``period``
    picks the chips first registered in it, whenever they went on.
    """
    t = tables(spark, source)
    tx = ledger(t, "chip_id", "txn_type", "created_at", where=F.col("chip_id").isNotNull())
    reg = _registered(tx.where(F.col("txn_type") == "chip_register"), period).withColumnRenamed("first", "reg_at")
    # A single chip may carry a large share of all rows. Its rows are spread
    # over salt values and the one-row-per-chip registration side is repeated
    # for every salt, so the join and the first minimum never put one chip's
    # rows into one task; the second minimum sees at most one row per salt.
    salts = F.explode(F.sequence(F.lit(0), F.lit(CHIP_SALTS - 1))).alias("salt")
    acts = tx.where(F.col("txn_type") != "chip_register").withColumn(
        "salt", F.pmod(F.xxhash64("txn_id"), F.lit(CHIP_SALTS)).cast("int"))
    matched = acts.join(reg.select("chip_id", "reg_at", salts), ["chip_id", "salt"]).where(
        F.col("created_at") >= F.col("reg_at"))
    partial = matched.groupBy("chip_id", "salt").agg(F.min("created_at").alias("first"), F.min("reg_at").alias("reg_at"))
    first = partial.groupBy("chip_id").agg(F.min("first").alias("first"), F.min("reg_at").alias("reg_at"))
    minutes = F.floor(F.timestamp_diff("MICROSECOND", "reg_at", "first") / F.lit(60_000_000.0)).cast("long")
    per_chip = first.select("chip_id", minutes.alias("minutes")).join(
        t.chips.select("chip_id", "chip_type"), "chip_id", "left")
    counts = per_chip.groupBy("chip_type", "minutes").agg(F.count("*").alias("c"))

    def stats(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("chip_count"),
            (F.sum(F.col("minutes") * F.col("c")) / F.sum("c")).alias("mean_minutes"),
            F.max_by("minutes", F.struct(F.col("c"), -F.col("minutes"))).alias("mode_minutes"),
            F.percentile("minutes", 0.5, F.col("c")).alias("median_minutes"),
            F.max("minutes").alias("max_minutes"))

    per_type = stats(counts, ["chip_type"]).withColumn("is_total", F.lit(False))
    total_counts = counts.groupBy("minutes").agg(F.sum("c").alias("c"))
    total = stats(total_counts, []).withColumns({"chip_type": F.lit(None).cast("string"), "is_total": F.lit(True)})
    return per_type.unionByName(total).select("chip_type", "is_total", "chip_count", "mean_minutes", "mode_minutes",
                                              "median_minutes", "max_minutes")

