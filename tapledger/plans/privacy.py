"""Anonymization jobs: pseudonyms, masked emails and places, and the reversible round trip."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.model import SCHEMAS, tables
from tapledger.operators import privacy
from tapledger.sources.storage import new_output, write_and_read

ORIGINALS_SCHEMA = "table_name string, row_key bigint, column_name string, original_value string"


def pseudonymize_names(spark: SparkSession, source) -> DataFrame:
    """Numbered labels for vendor legal names (the organizer is 'Organizer') and customer names."""
    t = tables(spark, source)
    vendors = privacy.vendor_labels(t.merchants).select(
        F.lit("merchants").alias("table_name"), F.col("vendor_id").alias("row_key"),
        F.col("legal_name").alias("first_label"), F.lit(None).cast("string").alias("last_label"))
    people = privacy.label_column(privacy.label_column(t.accounts, "first_name", "Name"), "last_name", "Surname")
    people = people.select(F.lit("accounts").alias("table_name"), F.col("account_id").alias("row_key"),
                           F.col("first_name").alias("first_label"), F.col("last_name").alias("last_label"))
    return vendors.unionByName(people)


def mask_emails(spark: SparkSession, source, secret: str) -> DataFrame:
    """Masked emails of accounts and refund requests; equal normalized emails mask equally."""
    t = tables(spark, source)
    acc = t.accounts.select(F.lit("accounts").alias("table_name"), F.col("account_id").alias("row_key"),
                            privacy.mask_email("email", secret).alias("masked_email"))
    ref = t.credit_refunds.select(F.lit("credit_refunds").alias("table_name"), F.col("refund_id").alias("row_key"),
                                  privacy.mask_email("email", secret).alias("masked_email"))
    return acc.unionByName(ref)


def mask_places(spark: SparkSession, source) -> DataFrame:
    """Places whose name contains a vendor's name renamed to 'Place N'; others kept exactly."""
    t = tables(spark, source)
    return privacy.mask_places(t.places, t.merchants).select("place_id", "name", "place_type", "is_masked")


def _config(config) -> list[dict]:
    if config is None:
        return privacy.default_config()
    if isinstance(config, str):
        return json.loads(config)
    return list(config)


def anonymize_tables(spark: SparkSession, source, secret: str, out: str | None = None, config=None) -> DataFrame:
    """Mask the configured tables and keep every original cell in a separate table.

    ``config`` is data (a JSON text or parsed list naming tables, their key
    and the masking method per column). Masked tables go to
    ``{out}/masked/{table}.parquet``, originals to ``{out}/originals``;
    the originals table is returned read back.
    """
    t = tables(spark, source)
    out = out or new_output(spark, "anonymized")
    specs = _config(config)
    context = {"merchants": t.merchants}
    kept = None
    for spec in specs:
        name = spec["table"]
        df = t.get(name)
        masked = privacy.mask_table(spark, name, df, spec, secret, context)
        masked.write.mode("overwrite").parquet(f"{out}/masked/{name}.parquet")
        cells = privacy.originals(name, df, spec)
        kept = cells if kept is None else kept.unionByName(cells)
    return write_and_read(kept, f"{out}/originals")


def restore_tables(spark: SparkSession, anonymized: str, out: str | None = None, config=None,
                   table: str = "accounts") -> dict[str, DataFrame]:
    """Restore every configured table from ``{anonymized}/masked`` and ``{anonymized}/originals``.

    Restored tables are written to ``{out}/{table}.parquet``; returns them
    read back, by table name.
    """
    out = out or new_output(spark, "restored")
    kept = spark.read.schema(ORIGINALS_SCHEMA).parquet(f"{anonymized}/originals")
    restored = {}
    for spec in _config(config):
        name = spec["table"]
        masked = spark.read.schema(SCHEMAS[name]).parquet(f"{anonymized}/masked/{name}.parquet")
        back = privacy.restore_table(masked, kept, name, spec)
        restored[name] = write_and_read(back, f"{out}/{name}.parquet")
    return restored


def differences(a: DataFrame, b: DataFrame) -> int:
    """Rows in one table and not the other, counting repeats (0 means equal as multisets)."""
    return a.exceptAll(b).count() + b.exceptAll(a).count()
