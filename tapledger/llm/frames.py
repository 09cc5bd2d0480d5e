"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.sources.storage import shared_dir

# Rows of a few numbers that may be sent to every executor (some tens of MB).
BROADCAST_ROWS = 1_000_000


def ready(spark: SparkSession) -> None:
    """Let ``checkpoint()`` write to the folder that the cluster names in ``spark.checkpoint.dir``."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def cut(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there."""
    ready(df.sparkSession)
    return df.checkpoint()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run under the shared checkpoint folder."""
    ready(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df``, marked for broadcasting if it has few rows; else joins shuffle it. ``df`` should be cheap to count."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= BROADCAST_ROWS else df


def columns(df: DataFrame) -> dict[str, np.ndarray]:
    """The columns of a bounded frame of numbers."""
    table = df.toArrow()
    return {name: table[name].to_numpy() for name in df.columns}


def part_of(share: float, *keys: str):
    """Whether a row falls into a repeatable random ``share`` of all rows, by its ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) < int(share * (1 << 30))
