"""Declared input schemas and the bundle of ledger tables.

Every table is read with an explicit schema, never inferred, so that a
malformed file fails loudly instead of silently changing a column type.
Money is ``long`` in minor units (1/100 CZK) and times are
``timestamp_ntz`` in venue local time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TICKET = _schema(("ticket_id", L), ("ticket_type_id", L), ("ticket_type", S), ("price", L))

SCHEMAS: dict[str, T.StructType] = {
    "transactions": _schema(
        ("txn_id", L), ("event_id", L), ("chip_id", L), ("place_id", L), ("txn_type", S),
        ("payment_method", S), ("card_brand", S), ("amount", L), ("balance_after", L),
        ("created_at", TS), ("processed_at", TS),
    ),
    "transaction_items": _schema(
        ("txn_id", L), ("line_no", I), ("product_id", L), ("vendor_id", L), ("deal_id", L),
        ("quantity", L), ("amount", L), ("vat_bp", I),
    ),
    "chips": _schema(("chip_id", L), ("event_id", L), ("chip_type", S), ("is_blocked", B), ("account_id", L)),
    "accounts": _schema(
        ("account_id", L), ("email", S), ("first_name", S), ("last_name", S), ("phone", S),
        ("country", S), ("request_source", S), ("created_at", TS),
    ),
    "credit_refunds": _schema(
        ("refund_id", L), ("chip_id", L), ("amount", S), ("email", S), ("country", S),
        ("bank_code", S), ("bank_name", S), ("request_source", S), ("created_at", S), ("approved_at", S),
    ),
    "online_orders": _schema(
        ("order_id", L), ("event_id", L), ("chip_id", L), ("account_id", L), ("payment_method", S),
        ("card_brand", S), ("request_source", S), ("created_at", TS), ("tickets", T.ArrayType(TICKET, True)),
    ),
    "products": _schema(
        ("product_id", L), ("name", S), ("category", S), ("price", L), ("vendor_id", L),
        ("volume_ml", I), ("is_returnable", B),
    ),
    "merchants": _schema(("vendor_id", L), ("legal_name", S), ("is_organizer", B)),
    "deals": _schema(("deal_id", L), ("vendor_id", L), ("commission_bp", I), ("valid_from", TS)),
    "places": _schema(("place_id", L), ("name", S), ("place_type", S), ("vendor_id", L)),
    "lineup": _schema(("entry_id", L), ("entry_name", S), ("stage_name", S), ("start_time", TS), ("end_time", TS)),
    "brand_rules": _schema(("priority", I), ("pattern", S), ("brand", S)),
}

TABLE_NAMES = tuple(SCHEMAS)

# Transactions that one task gets, about, when a large ledger is dealt out.
SHARE = 100_000

# Product categories; the first four are beverages.
BEVERAGE_CATEGORIES = ("beer", "wine", "spirits", "non_alcoholic")
SALES_CATEGORIES = ("non_alcoholic", "beer", "wine", "spirits", "salty", "sweet", "complimentary", "other", "ticket")

# The main event starts its first event day on this date; days run 06:00 to 06:00.
DEFAULT_FIRST_DAY = dt.date(2026, 7, 16)
DAY_START_HOUR = 6


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """Lazily opened ledger tables under one folder, or given frames.

    ``frames`` lets callers and tests substitute any table with an
    in-memory or derived DataFrame while the rest is read from ``root``.
    """

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    # True when the ledger and its lines are known to hold no copies (for
    # example the output of the cleaning job); queries then skip the
    # de-duplication shuffle.
    deduplicated: bool = False

    def get(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was neither given nor has a folder to read from")
            self.frames[name] = read_table(self.spark, self.root, name)
        return self.frames[name]

    @cached_property
    def shares(self) -> int:
        """Partitions to deal the ledger and its lines into.

        These are the session's shuffle partitions, or more for a large
        ledger, so that a task's share does not grow with it. Both tables
        use the same number, as joins on ``txn_id`` would shuffle one of
        them again otherwise. Counting reads no column of a stored ledger.
        """
        return max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), -(-self.transactions.count() // SHARE))

    @property
    def large(self) -> bool:
        """Whether the ledger takes more partitions than the session's."""
        return self.shares > int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def with_frames(self, deduplicated: bool | None = None, **frames: DataFrame) -> "Tables":
        flag = self.deduplicated if deduplicated is None else deduplicated
        return Tables(self.spark, self.root, {**self.frames, **frames}, flag)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)


def tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept either a folder of ``*.parquet`` tables or an existing bundle."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))


def frame(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Build a table from Python rows with its declared schema (for small inputs and tests)."""
    return spark.createDataFrame(rows, SCHEMAS[name])
