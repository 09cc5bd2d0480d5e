"""CSV import and export with declared schemas.

CSV carries no types, so both directions state the schema and the exact
layout of timestamps (microseconds) and keep white space, empty strings and
nulls distinct. A file is read by several tasks, unless its values hold line
breaks: then only one task can tell where its rows begin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapledger.model import SCHEMAS

# Layouts that keep every microsecond of a timestamp through CSV.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# What an empty field without quotes is read as before it becomes null, so that a quoted one stays an empty string.
NO_TEXT = "\x00"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> bool:
    """Write ``df`` as CSV with a header; nulls as empty fields, empty strings as ``""``. Returns whether any value holds a line break."""
    texts = [F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    broken = F.lit(False)
    for text in texts:
        broken |= F.coalesce(text.rlike("[\\r\\n]"), F.lit(False))
    seen = Observation()
    df.observe(seen, F.max(broken).alias("broken")).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return bool(seen.get["broken"])


def read_csv(spark: SparkSession, paths: "str | list[str]", schema: T.StructType, line_breaks: bool = False) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema (never inferred).

    ``line_breaks`` says that values may hold line breaks, which keeps a file in one task. Without it such values fail.
    ``enforceSchema=false`` makes Spark check each file's header against the
    schema, so a file with other columns fails instead of shifting values.
    """
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", "").option("nullValue", NO_TEXT)
            .option("multiLine", str(line_breaks).lower()).option("enforceSchema", "false").csv(paths))


def export_result_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Export a result as CSV with a header and return it read back with the same schema."""
    return read_csv(spark, path, df.schema, line_breaks=write_csv(df, path))


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of one CSV part, from its first line."""
    first = spark.read.options(header="false", multiLine="false").csv(path).limit(1).collect()
    return [c for c in first[0]] if first else []


def merge_csv_chunks(spark: SparkSession, parts: list[str], schema: T.StructType = SCHEMAS["transactions"],
                     key: "list[str] | None" = None, out: str | None = None, line_breaks: bool = False) -> DataFrame:
    """Combine CSV parts of one table whose column order differs between parts.

    Parts are grouped by header; each group is read with the declared
    schema reordered to its header (columns match by name, not position),
    the groups are unioned by name and repeated rows counted once (by
    ``key`` when given). With ``out`` the merged table is written there.
    ``line_breaks`` is that of :func:`read_csv`.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for p in parts:
        by_header.setdefault(tuple(csv_header(spark, p)), []).append(p)
    fields = {f.name: f for f in schema.fields}
    frames = []
    for header, paths in by_header.items():
        missing = [c for c in header if c not in fields]
        if missing:
            raise ValueError(f"columns {missing} of {paths[0]} are not in the declared schema")
        ordered = T.StructType([fields[c] for c in header])
        frames.append(read_csv(spark, paths, ordered, line_breaks).select(*[F.col(f.name) for f in schema.fields]))
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f)
    merged = merged.dropDuplicates(key) if key else merged.dropDuplicates()
    if out is None:
        return merged
    merged.write.mode("overwrite").parquet(out)
    return spark.read.schema(schema).parquet(out)
