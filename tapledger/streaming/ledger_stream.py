"""Keeping ledger views current while the ledger arrives as a stream of files.

Rows arrive in terminal delivery order: late by minutes to more than a day,
and sometimes twice. Each job de-duplicates on ``txn_id`` in the stream's
state (so a resent row never counts twice, even across batches and
restarts), aggregates statefully, and writes its table from
``foreachBatch``. Progress and state live in the checkpoint folder, so a
stopped job resumes where it left off.

No watermark is used: late rows must still count, and event-time
watermarks would drop rows later than their delay. The de-duplication
state therefore keeps one key per transaction; the RocksDB state store
keeps that state on disk instead of executor memory.

Every batch opens and commits each part of the state, however few rows
arrived. A new stream therefore splits its state by the cluster's cores
instead of by the session's shuffle partitions; a resumed one keeps its split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.time import hour_of, micros_between
from tapledger.model import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
# Counting the state's rows would look up each key once more.
COUNT_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def ledger_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None, where: Column | None = None) -> DataFrame:
    """The ledger folder as a stream of distinct transactions (declared schema).

    ``where`` applies before the de-duplication, whose state then keeps only the rows that count.
    """
    if not spark.conf.get(STATE_PROVIDER, None) or "HDFSBacked" in spark.conf.get(STATE_PROVIDER, ""):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)
    reader = spark.readStream.schema(SCHEMAS["transactions"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    rows = reader.parquet(folder)
    return (rows if where is None else rows.where(where)).dropDuplicates(["txn_id"])


def _run(stream: DataFrame, mode: str, sink, checkpoint: str, name: str) -> None:
    spark = stream.sparkSession
    partitions = min(int(spark.conf.get(PARTITIONS)), spark.sparkContext.defaultParallelism)
    settings = {PARTITIONS: str(partitions), COUNT_ROWS: "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:  # a query keeps the settings that it was started with
        query = (stream.writeStream.queryName(name).outputMode(mode).foreachBatch(sink)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()


def _overwrite(table: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)
    return sink


def stream_hourly_processing(spark: SparkSession, folder: str, table: str, checkpoint: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Hourly counts and mean processing minutes per type, kept current from the stream.

    The aggregate is bounded by hours x types, so each batch rewrites the
    whole (small) result table; replaying a batch writes the same table.
    """
    tx = ledger_stream(spark, folder, files_per_batch)
    minutes = micros_between("created_at", "processed_at") / F.lit(60_000_000.0)
    agg = tx.groupBy(hour_of("created_at").alias("hour"), "txn_type").agg(
        F.count("*").alias("txn_count"), F.sum(minutes).alias("minutes_sum"), F.count(minutes).alias("minutes_n"))
    _run(agg, "complete", _overwrite(table), checkpoint, "hourly_processing")
    out = spark.read.parquet(table)
    return out.select("hour", "txn_type", "txn_count",
                      F.try_divide(F.col("minutes_sum"), F.col("minutes_n")).alias("avg_processing_minutes"))


def stream_place_sales(spark: SparkSession, folder: str, table: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Orders, net sales and chip orders per sale place and hour, kept current from the stream."""
    tx = ledger_stream(spark, folder, files_per_batch, F.col("txn_type") == "order")
    agg = tx.groupBy("place_id", hour_of("created_at").alias("hour")).agg(
        F.count("*").alias("order_count"), F.sum("amount").cast("long").alias("net_amount"),
        F.count("chip_id").alias("chip_order_count"))
    _run(agg, "complete", _overwrite(table), checkpoint, "place_sales")
    return spark.read.parquet(table).select("place_id", "hour", "order_count", "net_amount", "chip_order_count")


CHIP_CHANGES = "chip_id bigint, txn_count bigint, last_created_at timestamp_ntz, last_balance bigint, batch bigint"


def keep_chip_changes(table: str):
    """``foreachBatch`` sink that writes the chips a batch changed to a folder of its own.

    Earlier batches are never touched, so a stop while writing loses nothing:
    the replayed batch writes its own folder again.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
    return sink


def chip_state(spark: SparkSession, table: str) -> DataFrame:
    """The latest state of each chip among the changes kept in ``table``."""
    latest = F.max(F.struct("batch", "txn_count", "last_created_at", "last_balance")).alias("latest")
    changes = spark.read.schema(CHIP_CHANGES).parquet(table).groupBy("chip_id").agg(latest)
    return changes.select("chip_id", "latest.txn_count", "latest.last_created_at", "latest.last_balance")


def stream_chip_balances(spark: SparkSession, folder: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep each chip's transaction count, latest activity and latest recorded balance current from the stream.

    The latest balance is ordered by ``(created_at, txn_id)``, so a late row
    never replaces a later one.
    """
    tx = ledger_stream(spark, folder, files_per_batch, F.col("chip_id").isNotNull())
    order_key = F.when(F.col("balance_after").isNotNull(), F.struct("created_at", "txn_id"))
    agg = tx.groupBy("chip_id").agg(
        F.count("*").alias("txn_count"), F.max("created_at").alias("last_created_at"),
        F.max_by("balance_after", order_key).alias("last_balance"))
    _run(agg, "update", keep_chip_changes(table), checkpoint, "chip_balances")
    return chip_state(spark, table)
