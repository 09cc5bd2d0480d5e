"""Where jobs write: output folders under the cluster's shared checkpoint folder.

Jobs that persist results take an explicit ``out`` folder. When none is
given they write below the folder the session names in
``spark.checkpoint.dir`` (shared storage on a cluster), in a new sub-folder
per run, so nothing is ever written to an executor's local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Without one, a local session gets a new temporary folder; on a cluster,
    where executors would each write to their own disk, this is an error.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d and not spark.sparkContext.master.startswith("local["):
        raise ValueError("name an output folder, or set spark.checkpoint.dir to a folder that all executors share")
    if not d:
        d = tempfile.mkdtemp(prefix="tapledger-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d.rstrip("/")


def new_output(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/tapledger/{name}/{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, out: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet (replacing all that was there) and return it read back with its schema.

    Rows are gathered by partition first, so that a partition gets few files.
    """
    if partition_by:
        df = df.hint("rebalance", *map(F.col, partition_by))
    w = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out).select(*df.columns)
