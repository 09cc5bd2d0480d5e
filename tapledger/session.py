"""Session settings for running the jobs on a cluster.

Values suit a large ledger: adaptive execution re-plans joins and
partition counts from real sizes, splits skewed join partitions and turns
joins with small sides into broadcasts once their size is known.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes per shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int | None = None, executor_cores: int = 1000) -> dict[str, str]:
    """Settings sized for ``input_bytes`` of Parquet input on ``executor_cores`` cores."""
    partitions = max(2 * executor_cores, (input_bytes or 0) // ADVISORY_PARTITION_BYTES)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def cluster_session(app_name: str = "tapledger", input_bytes: int | None = None,
                    executor_cores: int = 1000) -> SparkSession:
    """A session with :func:`cluster_conf` applied (other settings come from the cluster)."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in cluster_conf(input_bytes, executor_cores).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
