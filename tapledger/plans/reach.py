"""Distinct customers of any period, estimated from stored hourly summaries instead of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.time import event_day, hour_of, in_period
from tapledger.model import tables
from tapledger.operators.ledger import day_range
from tapledger.sources.storage import new_output, write_and_read

# Each summary has 2 to this power registers: estimates are within about 2 % nineteen times in twenty.
PRECISION = 14


def store_hourly_customers(spark: SparkSession, source, out: str, period=None) -> DataFrame:
    """Store one summary of the chips of each hour with customers; return the store read back.

    With ``period``, whole event days, only their hours are written again, so late transactions need no other part of the
    ledger. Repeated transactions change nothing.
    """
    tx = tables(spark, source).transactions.where(in_period("created_at", period)).where("chip_id is not null")
    tx = tx.where(day_range(period)) if period and "event_day" in tx.columns else tx
    hours = tx.groupBy(event_day("created_at").alias("event_day"), hour_of("created_at").alias("hour")).agg(
        F.hll_sketch_agg("chip_id", F.lit(PRECISION)).alias("customers"))
    if period is None:
        return write_and_read(hours, out, ["event_day"])
    hours.hint("rebalance", F.col("event_day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day").parquet(out)
    return spark.read.schema(hours.schema).parquet(out)


def customers_between(store: DataFrame, start, end) -> DataFrame:
    """``customer_estimate`` for the hours from ``start`` to before ``end``, both whole hours, from the store alone."""
    union = F.hll_union_agg("customers").alias("customers")
    return store.where(in_period("hour", (start, end))).agg(union).select(
        F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).cast("double").alias("customer_estimate"))


def unique_customers_any_period(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Estimated distinct customers for every range of event days, from newly stored hourly summaries."""
    store = store_hourly_customers(spark, source, out or new_output(spark, "hourly-customers"))
    days = store.groupBy("event_day").agg(F.hll_union_agg("customers").alias("customers"))
    # A range's summary is that of all its days. There are as many ranges as pairs of days, whatever the ledger's size.
    firsts = days.agg(F.sort_array(F.collect_set("event_day")).alias("all_days"))
    ranges = firsts.select(F.explode("all_days").alias("first_day"), "all_days").select("first_day", F.explode("all_days").alias("last_day"), "all_days")
    members = ranges.where("first_day <= last_day").select("first_day", "last_day", F.explode("all_days").alias("event_day")).where(
        "event_day between first_day and last_day")
    return members.join(days, "event_day").groupBy("first_day", "last_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("customer_estimate"))
