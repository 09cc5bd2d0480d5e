"""The partitions that k-means steps report from do not grow with the session's shuffle partitions."""

from pyspark.sql import functions as F

from tapledger.model import SCHEMAS, Tables, frame
from tapledger.plans import identity


def test_steps_run_on_two_partitions_per_core(spark, monkeypatch):
    made = {"txn_id": "id", "txn_type": "'order'", "chip_id": "id % 60", "amount": "100 + id", "created_at": "timestamp_ntz'2026-07-17 12:00:00'"}
    orders = spark.range(200).select(*[F.expr(made.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in SCHEMAS["transactions"]])
    given = Tables(spark, None, {"transactions": orders, "transaction_items": frame(spark, "transaction_items", []), "products": frame(spark, "products", [])})
    cores, fit, seen = spark.sparkContext.defaultParallelism, identity.KMeans.fit, []
    monkeypatch.setattr(identity.KMeans, "fit", lambda self, df: seen.append(df.rdd.getNumPartitions()) or fit(self, df))
    settings = {"spark.sql.shuffle.partitions": str(2 * cores + 9), "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert identity.customer_segments(spark, given).count() == 60
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(seen) == identity.STARTS and max(seen) <= 2 * cores
