"""A chip-balance stream that is stopped while it writes loses nothing."""

import pytest

from tapledger.streaming import ledger_stream


def test_stop_while_writing_chip_changes(spark, small, tmp_path, monkeypatch):
    arrivals, table, checkpoint = (str(tmp_path / n) for n in ("arrivals", "table", "checkpoint"))
    spark.read.parquet(f"{small}/transactions.parquet").repartition(3).write.parquet(arrivals)
    keep = ledger_stream.keep_chip_changes

    def stopped(table):
        def sink(batch, batch_id):
            keep(table)(batch.limit(5) if batch_id == 1 else batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped by the test")
        return sink

    monkeypatch.setattr(ledger_stream, "keep_chip_changes", stopped)
    with pytest.raises(Exception, match="stopped by the test"):
        ledger_stream.stream_chip_balances(spark, arrivals, table, checkpoint, files_per_batch=1)
    monkeypatch.undo()
    resumed = ledger_stream.stream_chip_balances(spark, arrivals, table, checkpoint, files_per_batch=1)
    whole = ledger_stream.stream_chip_balances(spark, arrivals, f"{table}-whole", f"{checkpoint}-whole")
    assert sorted(map(str, resumed.collect())) == sorted(map(str, whole.collect()))
