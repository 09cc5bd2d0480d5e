"""Reversible anonymization of people, vendors and places.

Names become readable numbered labels (``Vendor 3``), emails a repeatable
UUID-shaped token that keeps the domain, phones lose their digits, and
sensitive place names become ``Place N``. Every replaced cell is kept in a
separate originals table from which the exact input is restored.
"""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.text import normalized_email, uuid_token, vendor_core_name

# Buckets used to number distinct values in parallel: values are numbered
# within a hash bucket and offset by the sizes of the buckets before it.
NUMBERING_BUCKETS = 1024


def dense_numbers(values: DataFrame, col: str, buckets: int = NUMBERING_BUCKETS) -> DataFrame:
    """``(col, n)``: the distinct non-null values of ``col`` numbered 1..k.

    Numbering runs per hash bucket (a partitioned window), and bucket
    offsets come from the small table of bucket sizes, so no single task
    ever sees all values. The order of numbers is left open.
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct().withColumn(
        "_b", F.pmod(F.xxhash64(col), F.lit(buckets)))
    ranked = distinct.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(col)))
    sizes = distinct.groupBy("_b").agg(F.count("*").alias("_size"))
    offsets = sizes.select("_b", (F.sum("_size").over(Window.orderBy("_b")) - F.col("_size")).alias("_off"))
    return ranked.join(offsets, "_b").select(col, (F.col("_off") + F.col("_r")).cast("long").alias("n"))


def label_column(df: DataFrame, col: str, prefix: str, fixed: DataFrame | None = None) -> DataFrame:
    """Replace ``col`` by ``"{prefix} {n}"``; equal texts get equal labels, nulls stay null.

    ``fixed`` optionally maps some texts to a given label (``col``,
    ``label``); those texts take no number.
    """
    numbered_from = df.select(col)
    if fixed is not None:
        numbered_from = numbered_from.join(fixed.select(col), col, "left_anti")
    labels = dense_numbers(numbered_from, col).select(
        col, F.concat(F.lit(prefix + " "), F.col("n").cast("string")).alias("_label"))
    if fixed is not None:
        labels = labels.unionByName(fixed.select(col, F.col("label").alias("_label")))
    return df.join(labels, col, "left").withColumn(col, F.col("_label")).drop("_label")


def vendor_labels(merchants: DataFrame, prefix: str = "Vendor", organizer_label: str = "Organizer") -> DataFrame:
    """Merchants with ``legal_name`` replaced: the organizer gets its own label, others 'Vendor N'."""
    organizer = merchants.where(F.col("is_organizer")).select(
        "legal_name", F.lit(organizer_label).alias("label")).distinct()
    return label_column(merchants, "legal_name", prefix, organizer)


def mask_email(col: str, secret: str) -> F.Column:
    """``token@domain`` of the normalized (trimmed, lower-cased) email; token only without '@'."""
    e = normalized_email(col)
    token = uuid_token(secret, e)
    return F.when(e.isNull(), F.lit(None)).when(
        F.instr(e, "@") > 0, F.concat(token, F.lit("@"), F.substring_index(e, "@", -1))).otherwise(token)


def mask_phone(col: str) -> F.Column:
    """The phone with every digit replaced, so it holds none of the original digits."""
    return F.regexp_replace(F.col(col), r"\d", "X")


def mask_places(places: DataFrame, merchants: DataFrame) -> DataFrame:
    """Places with sensitive names (containing a vendor's name) renamed to 'Place N'.

    Both tables are catalogue-sized; the containment test is a broadcast
    nested-loop join on them only. Adds ``is_masked``.
    """
    cores = merchants.select(F.lower(vendor_core_name("legal_name")).alias("core")).where(F.col("core") != "").distinct()
    sensitive = places.select("place_id", F.lower("name").alias("lname")).join(
        cores, F.instr(F.col("lname"), F.col("core")) > 0).select("place_id").distinct()
    numbered = dense_numbers(sensitive, "place_id")
    return places.join(numbered, "place_id", "left").select(
        "place_id",
        F.when(F.col("n").isNotNull(), F.concat(F.lit("Place "), F.col("n").cast("string"))).otherwise(F.col("name")).alias("name"),
        "place_type",
        *[c for c in places.columns if c not in ("place_id", "name", "place_type")],
        F.col("n").isNotNull().alias("is_masked"))


def default_config() -> list[dict]:
    """The shipped anonymization configuration (tables, key columns, masked columns)."""
    text = resources.files("tapledger.operators").joinpath("anonymize.json").read_text(encoding="utf-8")
    return json.loads(text)


def mask_table(spark: SparkSession, name: str, df: DataFrame, spec: dict, secret: str,
               context: dict[str, DataFrame]) -> DataFrame:
    """Apply one table's configured masks; other columns and the row count are unchanged."""
    out = df
    for col, how in spec["columns"].items():
        kind = how["method"]
        if kind == "label" and how.get("organizer_label") and "is_organizer" in out.columns:
            out = vendor_labels(out, how["prefix"], how["organizer_label"])
        elif kind == "label":
            out = label_column(out, col, how["prefix"])
        elif kind == "email":
            out = out.withColumn(col, mask_email(col, secret))
        elif kind == "phone":
            out = out.withColumn(col, mask_phone(col))
        elif kind == "place":
            out = mask_places(out, context["merchants"]).drop("is_masked")
        else:
            raise ValueError(f"unknown masking method {kind!r} for {name}.{col}")
    return out.select(*df.columns)


def originals(name: str, df: DataFrame, spec: dict) -> DataFrame:
    """One row per configured cell: ``(table_name, row_key, column_name, original_value)``, nulls included."""
    cols = list(spec["columns"])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("original_value"))
                      for c in cols])
    return df.select(F.lit(name).alias("table_name"), F.col(spec["key"]).cast("long").alias("row_key"),
                     F.inline(cells))


def restore_table(masked: DataFrame, kept: DataFrame, name: str, spec: dict) -> DataFrame:
    """Put the original values of the configured columns back, by row key."""
    cols = list(spec["columns"])
    key = spec["key"]
    wide = kept.where(F.col("table_name") == name).groupBy("row_key").pivot("column_name", cols).agg(
        F.first("original_value"))
    wide = wide.select(F.col("row_key").alias(key), *[F.col(c).alias(f"_orig_{c}") for c in cols])
    joined = masked.join(wide, key, "left")
    return joined.select(*[
        F.col(f"_orig_{c}").cast(masked.schema[c].dataType).alias(c) if c in cols else F.col(c)
        for c in masked.columns])
