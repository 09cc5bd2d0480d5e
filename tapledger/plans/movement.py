"""Where visitors are and where they go: moves between places, and the event replayed slot by slot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.time import event_day, hour_of, micros_between, ntz
from tapledger.model import DAY_START_HOUR, tables
from tapledger.operators.ledger import ledger
from tapledger.operators.running import balance_change, running_sum
from tapledger.plans.common import stack
from tapledger.sources.storage import new_output, write_and_read

# How often a wanderer between places follows the visitors' moves instead of going anywhere.
FOLLOWED = 0.85
# Steps of the wanderer that are added up double in each round; what comes after 2 to this power weighs less than 1e-17.
DOUBLINGS = 8


def moves_between(orders: DataFrame) -> DataFrame:
    """``from_place, to_place, moves``: how often a chip's next order of the same event day was at another place.

    Orders are followed within an hour first, and then from hour to hour by each hour's first and last place, so that no
    task has to follow all orders of a busy chip.
    """
    at = F.struct("created_at", "txn_id")
    within = Window.partitionBy("chip_id", "hour").orderBy("created_at", "txn_id")
    across = Window.partitionBy("chip_id", "day").orderBy("hour")
    orders = orders.where("chip_id is not null").withColumns({"hour": hour_of("created_at"), "day": event_day("created_at")})
    near = orders.select(F.lag("place_id").over(within).alias("from_place"), F.col("place_id").alias("to_place"))
    hours = orders.groupBy("chip_id", "day", "hour").agg(F.min_by("place_id", at).alias("first"), F.max_by("place_id", at).alias("last"))
    far = hours.select(F.lag("last").over(across).alias("from_place"), F.col("first").alias("to_place"))
    return near.unionByName(far).where("from_place != to_place").groupBy("from_place", "to_place").agg(F.count("*").alias("moves"))


def importance(places: DataFrame, moves: DataFrame) -> DataFrame:
    """``place_id, importance``: how much of its time a wanderer spends at each place who mostly follows the moves.

    The share is that of all walks which lead to a place, each step weighing ``FOLLOWED`` times the one before. Walks are
    added up in doubling lengths: those of up to 2n steps are those of up to n, and the same again n steps later. The
    tables hold pairs of places, so their size depends on the venue and not on its visitors.
    """
    out = new_output(places.sparkSession, "place-walks")
    leaving = Window.partitionBy("from_place")
    steps = moves.select("from_place", "to_place", (F.lit(FOLLOWED) * F.col("moves") / F.sum("moves").over(leaving)).alias("weight"))
    walks = places.select("place_id", F.lit(1.0).alias("walks"))
    for n in range(DOUBLINGS):
        later = steps.join(walks, F.col("from_place") == F.col("place_id")).select(
            F.col("to_place").alias("place_id"), (F.col("weight") * F.col("walks")).alias("walks"))
        # Each round is stored, so that no plan holds all rounds and a lost executor costs one of them at most.
        walks = write_and_read(walks.unionByName(later).groupBy("place_id").agg(F.sum("walks").alias("walks")), f"{out}/walks-{n}")
        if n < DOUBLINGS - 1:
            onward = steps.select(F.col("from_place").alias("to_place"), F.col("to_place").alias("end"), F.col("weight").alias("then"))
            steps = write_and_read(steps.join(onward, "to_place").groupBy("from_place", F.col("end").alias("to_place")).agg(
                F.sum(F.col("weight") * F.col("then")).alias("weight")), f"{out}/steps-{n}")
    return walks.select("place_id", (F.col("walks") / F.sum("walks").over(Window.partitionBy())).alias("importance"))


def place_flows(spark: SparkSession, source, period=None, out: str | None = None) -> DataFrame:
    """How many visitors come to and leave each place, where most go next, and how much the place matters in this movement.

    The number of moves for every pair of places is stored in ``out``.
    """
    orders = ledger(tables(spark, source), "chip_id", "place_id", "txn_type", "created_at", period=period,
                    where=(F.col("txn_type") == "order") & F.col("place_id").isNotNull())
    moves = write_and_read(moves_between(orders), out or new_output(spark, "place-moves"))
    places = orders.select("place_id").distinct()
    gone = moves.groupBy(F.col("from_place").alias("place_id")).agg(
        F.sum("moves").alias("moves_out"), F.max_by("to_place", F.struct("moves", -F.col("to_place"))).alias("next_place_id"))
    come = moves.groupBy(F.col("to_place").alias("place_id")).agg(F.sum("moves").alias("moves_in"))
    return importance(places, moves).join(come, "place_id", "left").join(gone, "place_id", "left").select(
        "place_id", F.coalesce("moves_in", F.lit(0)).alias("moves_in"), F.coalesce("moves_out", F.lit(0)).alias("moves_out"),
        "next_place_id", "importance")


def event_timeline(spark: SparkSession, source, period=("2026-07-16 06:00:00", "2026-07-19 06:00:00"), slot_minutes: int = 15) -> DataFrame:
    """The event in slots: most visitors present at once, orders and sales, credit on chips, waiting transactions, busiest place.

    A chip is present from its first to its last transaction of an event day, top-ups from elsewhere left out. Everything
    is reduced to changes per slot before it is added up over time; only arrivals and departures are followed one by one,
    and those minute by minute.
    """
    start, end = (dt.datetime.fromisoformat(str(moment)) for moment in period)
    width = dt.timedelta(minutes=slot_minutes)
    slots = max(0, -((start - end) // width))
    # Who is present at the end of the last slot shows in what they do later that day.
    last_day = (end - dt.timedelta(hours=DAY_START_HOUR, microseconds=1)).date()
    day_end = dt.datetime.combine(last_day, dt.time(DAY_START_HOUR)) + dt.timedelta(days=1)

    def slot(ts: str) -> Column:
        """The slot's number; -1 is all time before the first, ``slots`` all after the last."""
        passed = F.floor(micros_between(ntz(start), ts) / F.lit(width // dt.timedelta(microseconds=1)))
        return F.when(F.col(ts) >= ntz(end), slots).otherwise(F.greatest(passed, F.lit(-1))).cast("int")

    tx = ledger(tables(spark, source), "chip_id", "place_id", "txn_type", "payment_method", "amount", "created_at", "processed_at",
                period=(None, day_end)).withColumn("slot", slot("created_at"))
    here = F.col("chip_id").isNotNull() & ~F.coalesce((F.col("txn_type") == "topup") & (F.col("payment_method") == "online"), F.lit(False))
    stays = tx.where(here).groupBy("chip_id", event_day("created_at")).agg(F.min("created_at").alias("came"), F.max("created_at").alias("went"))
    # Who leaves at a moment is still there at that moment.
    ends = [[F.col("came"), F.lit(0), F.lit(1)], [F.col("went"), F.lit(1), F.lit(-1)]]
    turns = stays.select(stack(ends, ["at", "leaves", "change"])).withColumn("slot", slot("at")).where(F.col("slot") < slots)
    at = F.when(F.col("slot") >= 0, F.col("at"))
    minute = F.coalesce(F.floor(micros_between(ntz(start), at) / 60_000_000), F.lit(-1))
    turns = turns.groupBy("slot", minute.alias("minute"), at.alias("at"), "leaves").agg(F.sum("change").alias("change"))
    present = running_sum(turns, [], "minute", ["at", "leaves"], "change", "present").groupBy("slot").agg(
        F.max("present").alias("most"), F.sum("change").alias("arrived"))

    order = F.col("txn_type") == "order"
    by_place = tx.where(F.col("slot") < slots).groupBy("slot", "place_id").agg(
        F.count(F.when(order, 1)).alias("orders"), F.sum(F.when(order, F.col("amount"))).alias("sales"),
        F.sum(F.when(F.col("chip_id").isNotNull(), balance_change())).alias("credit"))
    sums = by_place.groupBy("slot").agg(
        F.sum("orders").alias("order_count"), F.sum("sales").alias("net_sales"), F.sum("credit").alias("credit"),
        F.max_by("place_id", F.when(F.col("orders") > 0, F.struct("orders", -F.col("place_id")))).alias("busiest_place_id"))
    waits = tx.where("processed_at is not null").groupBy("slot", slot("processed_at").alias("until")).agg(F.count("*").alias("n")).where("until > slot")
    waits = waits.select(stack([[F.col("slot"), F.col("n")], [F.col("until"), -F.col("n")]], ["slot", "n"])).groupBy("slot").agg(F.sum("n").alias("waiting"))

    upto = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    frames = spark.range(-1, slots).select(F.col("id").cast("int").alias("slot"))
    for part in (present, sums, waits):
        frames = frames.join(part, "slot", "left")

    def count(value: Column) -> Column:
        return F.coalesce(value, F.lit(0)).cast("long")

    before = count(F.sum("arrived").over(upto)) - count(F.col("arrived"))
    return frames.select(
        "slot", F.timestamp_add("MINUTE", F.col("slot") * slot_minutes, ntz(start)).alias("slot_start"),
        F.greatest(before, count(F.col("most"))).alias("peak_present"), count(F.col("order_count")).alias("order_count"),
        count(F.col("net_sales")).alias("net_sales"), count(F.sum("credit").over(upto)).alias("credit_held"),
        count(F.sum("waiting").over(upto)).alias("waiting_count"), "busiest_place_id").where("slot >= 0").drop("slot")
