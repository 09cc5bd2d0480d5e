"""Document lengths in flat files of token ids.

A file holds two-byte ids, the high byte first, with a separator id after
each document and no index. Each block of a file is searched on its own for
separators; a running maximum of the last separator's position and a running
sum of their number then join up documents that cross blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.llm.arrow import lists, release

BLOCK = 1 << 20
WIDTH = 2
# Documents in a file, at most: a file without an index is read whole by one task.
FILE_DOCUMENTS = 2_000


def write_token_files(encoded: DataFrame, folder: str, separator: int) -> None:
    """Write the ``token_ids`` of all rows to flat files in a new ``folder``.

    Spark's text writer puts the separator after each row, so the
    separator's two bytes must be a character in UTF-8: an id from 50,304 to
    50,367, for instance. Ids must be below 65,536 and other than the
    separator; null ids count as none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["token_ids"]
            yield pa.RecordBatch.from_arrays([pa.array([r.values.to_numpy(zero_copy_only=False).astype(">u2").tobytes() if r.is_valid else b"" for r in rows], pa.binary())], names=["value"])

    end = separator.to_bytes(WIDTH, "big").decode("utf-8")
    encoded.select("token_ids").mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.options(lineSep=end, maxRecordsPerFile=FILE_DOCUMENTS).text(folder)


def scan_block(ids: np.ndarray, start: int, last: bool, separator: int) -> np.ndarray:
    """Where in the file documents end that end in this block; the end of the file ends an open one."""
    ends = np.flatnonzero(ids == separator) + start
    if last and len(ids) and ids[-1] != separator:
        ends = np.append(ends, start + len(ids))
    return ends


def document_lengths(spark: SparkSession, folder: str, separator: int, block: int = BLOCK) -> DataFrame:
    """``(file, document, n_tokens)`` for each document of the files in ``folder``, numbered from 0 in each file.

    Empty documents count 0, empty files have none, and a document without a
    separator at the end of its file counts too. Files may have up to 2 GB.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                ids = np.frombuffer(content.as_buffer(), ">u2")
                found = [scan_block(ids[a:a + block], a, a + block >= len(ids), separator) for a in range(0, len(ids), block)]
                found = [(n, ends) for n, ends in enumerate(found) if len(ends)]
                sizes = np.cumsum([0, *(len(ends) - 1 for _, ends in found)])
                within = np.concatenate([np.diff(ends) - 1 for _, ends in found]) if found else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * len(found), pa.string()), pa.array([n for n, _ in found], pa.int64()), pa.array([e[0] for _, e in found], pa.int64()),
                    pa.array([e[-1] for _, e in found], pa.int64()), lists(pa.array(within, pa.int64()), sizes)], names=["file", "block", "first", "last", "within"])
            del batch
            release()

    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), "content")
    blocks = files.mapInArrow(run, "file string, block long, first long, last long, within array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    crossing = F.col("first") - F.coalesce(F.max("last").over(before), F.lit(-1)) - 1
    number = F.coalesce(F.sum(F.size("within") + 1).over(before), F.lit(0))
    joined = blocks.select("file", number.alias("number"), F.concat(F.array(crossing), "within").alias("lengths"))
    return joined.select("file", "number", F.posexplode("lengths").alias("at", "n_tokens")).select(
        "file", (F.col("number") + F.col("at")).alias("document"), "n_tokens")
