"""The streams' state is split by cores and keeps only the rows that count."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapledger.model import SCHEMAS
from tapledger.streaming import ledger_stream


@pytest.mark.parametrize("job, counts", [
    (ledger_stream.stream_hourly_processing, "true"),
    (ledger_stream.stream_chip_balances, "chip_id is not null"),
    (ledger_stream.stream_place_sales, "txn_type = 'order'")])
def test_state_is_small(spark, tmp_path, job, counts):
    arrivals, table, checkpoint = (str(tmp_path / n) for n in ("arrivals", "table", "checkpoint"))
    made = {"txn_id": "id % 40", "txn_type": "if(id % 4 = 0, 'topup', 'order')", "chip_id": "if(id % 5 = 0, null, id % 8)",
            "place_id": "1", "amount": "100", "created_at": "timestamp_ntz'2026-07-17 12:00:00'"}
    rows = spark.range(80).select(*[F.expr(made.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in SCHEMAS["transactions"]])
    rows.write.parquet(arrivals)
    before = spark.conf.get(ledger_stream.PARTITIONS)
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set(ledger_stream.PARTITIONS, cores + 5)
    try:
        job(spark, arrivals, table, checkpoint)
        assert spark.conf.get(ledger_stream.PARTITIONS) == str(cores + 5)
    finally:
        spark.conf.set(ledger_stream.PARTITIONS, before)
    for operator in Path(checkpoint, "state").glob("[0-9]*"):
        assert len(list(operator.glob("[0-9]*"))) == cores
    kept = spark.read.format("statestore").option("operatorId", 1).load(checkpoint)
    assert kept.count() == rows.where(counts).agg(F.count_distinct("txn_id")).first()[0]
