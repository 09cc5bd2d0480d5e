"""The bank-refund text export: exact amounts, parsed times, flagged failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.functions.text import blank, parse_amount_minor, parse_venue_timestamp
from tapledger.model import Tables, tables
from tapledger.sources.storage import new_output, write_and_read


def parse_refunds(credit_refunds: DataFrame) -> DataFrame:
    """One row per request with ``amount_minor``, ``created_ts``, ``approved_ts`` and ``failed_fields``.

    ``failed_fields`` names, in the order amount, created_at, approved_at,
    each field whose text is present (not blank) yet did not parse. Rows
    with failures are kept.
    """
    amount = parse_amount_minor("amount")
    created = parse_venue_timestamp("created_at")
    approved = parse_venue_timestamp("approved_at")

    def failed(text: str, parsed) -> F.Column:
        return F.when(~blank(text) & parsed.isNull(), F.lit(text))

    flags = F.array(failed("amount", amount), failed("created_at", created), failed("approved_at", approved))
    return credit_refunds.select(
        "refund_id", "chip_id", amount.alias("amount_minor"), "email", "country", "bank_code", "bank_name",
        "request_source", created.alias("created_ts"), approved.alias("approved_ts"),
        F.filter(flags, lambda x: x.isNotNull()).alias("failed_fields"),
    )


def clean_refund_export(spark: SparkSession, source, out: str | None = None) -> DataFrame:
    """Parse the refund export, write the parsed table and return it read back."""
    t: Tables = tables(spark, source)
    return write_and_read(parse_refunds(t.credit_refunds), out or new_output(spark, "refunds"))
