"""Cash flow and revenue: where the money loaded onto chips went.

Every statement here is built from a handful of conditional global
aggregates (one pass per fact table, partial sums map-side), so the cost is
one scan plus the de-duplication shuffle regardless of data size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapledger.functions.money import pct
from tapledger.functions.time import event_day, in_period
from tapledger.model import SALES_CATEGORIES, Tables, tables
from tapledger.operators.balances import LEDGER_COLUMNS, chip_ledger, settled_balances
from tapledger.operators.commission import priced_lines
from tapledger.operators.ledger import ledger, order_lines
from tapledger.plans.common import stack, with_total

TOP_UP_METHODS = ("online", "card", "cash", "vip")
EXTERNAL_CATEGORIES = ("non_alcoholic", "beer", "wine", "spirits", "salty", "sweet", "complimentary", "other")
ORGANIZER_CATEGORIES = EXTERNAL_CATEGORIES + ("ticket",)


def _lsum(cond, value="amount") -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast("long")


def _sum_if(cond: str, value: str = "amount") -> F.Column:
    """``sum(value)`` over rows meeting the SQL condition ``cond``, 0 when none.

    Wide statements build dozens of these; a SQL expression is parsed in
    one call instead of one call per column operator, which keeps planning
    fast.
    """
    return F.expr(f"CAST(coalesce(sum(CASE WHEN {cond} THEN {value} END), 0) AS BIGINT)")


def sales_category(known=SALES_CATEGORIES) -> F.Column:
    """Money category of a line: null or unknown categories count as ``other``."""
    c = F.col("category")
    return F.when(c.isin(*known), c).otherwise(F.lit("other"))


def vendor_lines(t: Tables, period=None, tx: DataFrame | None = None) -> DataFrame:
    """Distinct order lines with product category, organizer flag and commission."""
    lines = priced_lines(t, period=period, orders=tx).select("txn_id", "line_no", "product_id", "vendor_id", "amount", "commission")
    products = t.products.select("product_id", "category")
    vendors = t.merchants.select("vendor_id", "is_organizer")
    return lines.join(products, "product_id", "left").join(vendors, "vendor_id", "left")


def topups_by_method(spark: SparkSession, source, period=None) -> DataFrame:
    """Top-up charges (amount > 0) by payment method with a total row and shares."""
    t = tables(spark, source)
    tx = ledger(t, "txn_type", "payment_method", "amount", period=period,
                where=(F.col("txn_type") == "topup") & (F.col("amount") > 0))
    per = tx.groupBy("payment_method").agg(F.count("*").alias("topup_count"), F.sum("amount").alias("topup_value"))
    out = with_total(per, ["payment_method"], ["topup_count", "topup_value"])
    whole = Window.partitionBy()
    tc = F.max(F.when(F.col("is_total"), F.col("topup_count"))).over(whole)
    tv = F.max(F.when(F.col("is_total"), F.col("topup_value"))).over(whole)
    return out.select("payment_method", "is_total", "topup_count", "topup_value",
                      pct("topup_count", tc).alias("count_share"), pct("topup_value", tv).alias("value_share"))


def non_chip_sales(spark: SparkSession, source, period=None) -> DataFrame:
    """Orders paid directly by card or cash (no chip), per method and in total."""
    t = tables(spark, source)
    tx = ledger(t, "txn_type", "chip_id", "payment_method", "amount", period=period,
                where=(F.col("txn_type") == "order") & F.col("chip_id").isNull())
    per = tx.groupBy("payment_method").agg(F.count("*").alias("order_count"), F.sum("amount").alias("amount"))
    return with_total(per, ["payment_method"], ["order_count", "amount"])


def sales_by_seller_group(spark: SparkSession, source, period=None) -> DataFrame:
    """Net sales of the organizer and of external vendors by product category (two rows)."""
    t = tables(spark, source)
    lines = vendor_lines(t, period).select(
        "amount", sales_category().alias("cat"), F.coalesce(F.col("is_organizer"), F.lit(False)).alias("org"))
    sums = []
    for side, cond in (("organizer", "org"), ("external", "NOT org")):
        sums.append(_sum_if(cond).alias(f"{side}__total"))
        sums += [_sum_if(f"{cond} AND cat = '{c}'").alias(f"{side}__{c}") for c in SALES_CATEGORIES]
    wide = lines.agg(*sums)
    names = ["source", "total", *SALES_CATEGORIES]
    rows = [[F.lit(side), F.col(f"{side}__total"), *[F.col(f"{side}__{c}") for c in SALES_CATEGORIES]]
            for side in ("organizer", "external")]
    return wide.select(stack(rows, names))


# Organizer sales groups of the cash-flow card: category lists per group.
ORGANIZER_GROUPS = (
    ("beer", ("beer",)),
    ("other_alcohol", ("wine", "spirits")),
    ("non_alcoholic", ("non_alcoholic",)),
    ("complimentary", ("complimentary",)),
    ("tickets", ("ticket",)),
)


def organizer_sales_groups(spark: SparkSession, source, period=None) -> DataFrame:
    """Organizer sales in six fixed groups; salty, sweet, other and null form ``others``."""
    t = tables(spark, source)
    lines = order_lines(t, "txn_id", "line_no", "product_id", "vendor_id", "amount", period=period)
    lines = lines.join(t.products.select("product_id", "category"), "product_id", "left").join(
        t.merchants.select("vendor_id", "is_organizer"), "vendor_id", "left").where(F.col("is_organizer"))
    grouped = [c for _, cats in ORGANIZER_GROUPS for c in cats]
    sums = [_lsum(F.col("category").isin(*cats)).alias(name) for name, cats in ORGANIZER_GROUPS]
    sums.append(_lsum(F.col("category").isNull() | ~F.col("category").isin(*grouped)).alias("others"))
    wide = lines.agg(*sums)
    order = [name for name, _ in ORGANIZER_GROUPS[:4]] + ["others", "tickets"]
    return wide.select(stack([[F.lit(n), F.col(n)] for n in order], ["sales_group", "amount"]))


def vendor_settlement(spark: SparkSession, source, period=None) -> DataFrame:
    """Sales, commission and payout per external vendor (all of them) plus a total row."""
    t = tables(spark, source)
    lines = priced_lines(t, "vendor_id", "amount", "commission", period=period)
    per_vendor = lines.groupBy("vendor_id").agg(F.sum("amount").alias("sales"), F.sum("commission").alias("commission"))
    external = t.merchants.where(~F.col("is_organizer")).select("vendor_id", "legal_name")
    per = external.join(per_vendor, "vendor_id", "left").select(
        "vendor_id", "legal_name",
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
        F.coalesce("commission", F.lit(0)).cast("long").alias("commission"))
    out = with_total(per, ["vendor_id", "legal_name"], ["sales", "commission"])
    return out.withColumn("payout", F.col("sales") - F.col("commission"))


def _starts(period) -> bool:
    return bool(period) and period[0] is not None


def _balance_totals(t: Tables, led: DataFrame | None = None, extra: tuple = (), period=None) -> DataFrame:
    b = settled_balances(t, led, period)
    vip, not_vip = "chip_type = 'VIP'", "chip_type IS DISTINCT FROM 'VIP'"
    opening = (_sum_if("true", "opening_balance").alias("opening"),
               _sum_if(not_vip, "opening_balance").alias("opening_unclaimed")) if _starts(period) else ()
    return b.agg(
        *opening,
        *[_sum_if("true", c).alias(c) for c in extra],
        _sum_if("true", "topped_up").alias("topped_up"),
        _sum_if("true", "spent").alias("spent"),
        _sum_if("true", "onsite_refunded").alias("onsite_refunds"),
        _sum_if("true", "bank_refunded").alias("bank_refunds"),
        _sum_if(vip, "actual_balance").alias("vip_leftover"),
        _sum_if("true", "integrity_error").alias("integrity_errors"),
        _sum_if(not_vip, "actual_balance").alias("unclaimed"),
    )


FUNNEL_STAGES = ("topped_up", "spent", "onsite_refunds", "bank_refunds", "vip_leftover", "integrity_errors", "unclaimed")


def balance_funnel(spark: SparkSession, source, period=None) -> DataFrame:
    """Seven stages from credit topped up to credit left unclaimed.

    ``remaining`` runs down from the top-up total; the sixth stage's
    remaining equals the unclaimed amount. A ``period`` that starts during
    the event has a stage 0, the credit on all chips at its start.
    """
    t = tables(spark, source)
    totals = _balance_totals(t, period=period)
    rows, remaining = [], F.lit(0)
    if _starts(period):
        remaining = F.col("opening")
        rows.append([F.lit(0), F.lit("opening"), remaining, remaining])
    for i, stage in enumerate(FUNNEL_STAGES, start=1):
        amount = F.col(stage)
        if i == 1:
            remaining = remaining + amount
        elif i < 7:
            remaining = remaining - amount
        rows.append([F.lit(i), F.lit(stage), amount, amount if i == 7 else remaining])
    return totals.select(stack(rows, ["stage_no", "stage", "amount", "remaining"])).select(
        F.col("stage_no").cast("int"), "stage", "amount", "remaining")


def balance_integrity(spark: SparkSession, source, period=None) -> DataFrame:
    """Chips whose ledger sum disagrees with their last recorded balance, as both stand at the end of ``period``."""
    t = tables(spark, source)
    led = chip_ledger(t, period[1] if period else None).where(F.col("last_balance").isNotNull() & (F.col("ledger_balance") != F.col("last_balance")))
    return led.join(t.chips.select("chip_id", "is_blocked"), "chip_id", "left").select(
        "chip_id", "is_blocked", "ledger_balance", "last_balance",
        (F.col("ledger_balance") - F.col("last_balance")).alias("integrity_error"))


def unused_balance_split(spark: SparkSession, source, period=None) -> DataFrame:
    """Bank-refunded versus unclaimed credit per chip type, and a total over all non-VIP chips.

    Chips that only the ledger or refunds know have no type; they count in the
    total alone. With a ``period``, refunds are those approved in it and
    unclaimed credit is what is on the chips at its end.
    """
    t = tables(spark, source)
    b = settled_balances(t, period=period).join(t.chips.select("chip_id", F.lit(True).alias("known")), "chip_id", "left")
    per = b.groupBy("chip_type", "known").agg(
        F.sum("bank_refunded").alias("refunded"), F.sum("actual_balance").alias("unclaimed"))
    groups = per.where("known").select("chip_type", F.lit(False).alias("is_total"), "refunded", "unclaimed")
    total = per.where(F.coalesce(F.col("chip_type") != "VIP", F.lit(True))).agg(
        _lsum(F.lit(True), "refunded").alias("refunded"), _lsum(F.lit(True), "unclaimed").alias("unclaimed"))
    total = total.select(F.lit(None).cast("string").alias("chip_type"), F.lit(True).alias("is_total"), "refunded", "unclaimed")
    out = groups.unionByName(total)
    whole = F.col("refunded") + F.col("unclaimed")
    return out.select("chip_type", "is_total", F.col("refunded").cast("long"), F.col("unclaimed").cast("long"),
                      pct("refunded", whole).alias("refunded_share"), pct("unclaimed", whole).alias("unclaimed_share"))


CASHFLOW_COLUMNS = (
    "top_up_online", "top_up_card", "top_up_cash", "top_up_vip", "top_up_total", "non_chip_total", "non_chip_card",
    "non_chip_cash", "event_finances", "vendor_sales", "vendor_external_sales",
    *[f"vendor_external_sales_{c}" for c in EXTERNAL_CATEGORIES], "vendor_external_commission",
    "vendor_external_payout", "vendor_organizer_sales", *[f"vendor_organizer_sales_{c}" for c in ORGANIZER_CATEGORIES],
    "vendor_organizer_expenses", "balance_unused", "balance_unused_refunded", "balance_unused_unclaimed",
    "balance_unused_unclaimed_organizer", "revenue",
)


def _floor_share(share, col: str) -> F.Column:
    return F.floor(F.lit(Decimal(str(share))).cast("decimal(20,10)") * F.col(col)).cast("long")


def cashflow_summary(spark: SparkSession, source, expense_share=1, unclaimed_share=1, period=None) -> DataFrame:
    """The one-row financial statement in minor units, of the whole history or of a ``period``.

    Unclaimed credit is a flow here: what the period added to it. Statements
    of periods that follow each other therefore add up to that of all of them.

    Two one-row aggregates, one over chips (top-ups, chipless sales and
    balances from a single pass over the ledger) and one over order lines,
    are stacked with ``unionByName`` and summed, so no join between them is
    needed.
    """
    t = tables(spark, source)
    # One pass over the de-duplicated ledger, keyed by chip, yields both the
    # statement's top-up and chipless-sale sums and every chip's balance.
    topup = "counted AND txn_type = 'topup' AND amount > 0"
    non_chip = "counted AND txn_type = 'order' AND chip_id IS NULL"
    since, until = period or (None, None)
    sums = (
        *[_sum_if(f"{topup} AND payment_method = '{m}'").alias(f"top_up_{m}") for m in TOP_UP_METHODS],
        *[_sum_if(f"{non_chip} AND payment_method = '{m}'").alias(f"non_chip_{m}") for m in ("card", "cash")],
    )
    per_chip = chip_ledger(t, tx=ledger(t, *LEDGER_COLUMNS, period=(None, until)), extra=sums, since=since)
    extra = tuple([f"top_up_{m}" for m in TOP_UP_METHODS] + ["non_chip_card", "non_chip_cash"])
    added = F.expr("unclaimed - opening_unclaimed" if _starts(period) else "unclaimed")
    chip_part = _balance_totals(t, per_chip, extra, period).select(
        *extra, F.col("bank_refunds").alias("balance_unused_refunded"),
        added.alias("balance_unused_unclaimed"))
    lines = vendor_lines(t, period).select(
        "amount", "commission", F.coalesce(F.col("is_organizer"), F.lit(False)).alias("org"),
        sales_category(EXTERNAL_CATEGORIES).alias("ext_cat"), sales_category(ORGANIZER_CATEGORIES).alias("org_cat"))
    lines_part = lines.agg(
        *[_sum_if(f"NOT org AND ext_cat = '{c}'").alias(f"vendor_external_sales_{c}") for c in EXTERNAL_CATEGORIES],
        *[_sum_if(f"org AND org_cat = '{c}'").alias(f"vendor_organizer_sales_{c}") for c in ORGANIZER_CATEGORIES],
        _sum_if("NOT org", "commission").alias("vendor_external_commission"),
    )
    parts = chip_part.unionByName(lines_part, allowMissingColumns=True)
    w = parts.agg(*[_sum_if("true", c).alias(c) for c in parts.columns])

    def add(*cols: str) -> F.Column:
        return F.expr(" + ".join(cols))

    w = w.withColumns({
        "top_up_total": add(*[f"top_up_{m}" for m in TOP_UP_METHODS]),
        "non_chip_total": add("non_chip_card", "non_chip_cash"),
        "vendor_external_sales": add(*[f"vendor_external_sales_{c}" for c in EXTERNAL_CATEGORIES]),
        "vendor_organizer_sales": add(*[f"vendor_organizer_sales_{c}" for c in ORGANIZER_CATEGORIES]),
        "balance_unused": add("balance_unused_refunded", "balance_unused_unclaimed"),
    })
    w = w.withColumns({
        "event_finances": add("top_up_total", "non_chip_total"),
        "vendor_sales": add("vendor_external_sales", "vendor_organizer_sales"),
        "vendor_external_payout": F.expr("vendor_external_sales - vendor_external_commission"),
        "vendor_organizer_expenses": _floor_share(expense_share, "vendor_organizer_sales"),
        "balance_unused_unclaimed_organizer": _floor_share(unclaimed_share, "balance_unused_unclaimed"),
    })
    w = w.withColumn("revenue", F.col("vendor_external_commission") + F.col("vendor_organizer_sales")
                     - F.col("vendor_organizer_expenses") + F.col("balance_unused_unclaimed_organizer"))
    return w.select(*CASHFLOW_COLUMNS)


def organizer_revenue(spark: SparkSession, source, period=None) -> DataFrame:
    """Commission, own sales less expenses, and unclaimed credit, with shares of revenue."""
    s = cashflow_summary(spark, source, period=period)
    out = s.select(
        F.col("vendor_external_commission").alias("commission"),
        (F.col("vendor_organizer_sales") - F.col("vendor_organizer_expenses")).alias("own_sales_net"),
        F.col("balance_unused_unclaimed_organizer").alias("unclaimed"))
    out = out.withColumn("revenue", F.col("commission") + F.col("own_sales_net") + F.col("unclaimed"))
    return out.select("commission", "own_sales_net", "unclaimed", "revenue",
                      pct("commission", "revenue").alias("commission_share"),
                      pct("own_sales_net", "revenue").alias("own_sales_share"),
                      pct("unclaimed", "revenue").alias("unclaimed_share"))


# Money-flow edges: (source node, target node, cash-flow column carrying the value).
CASHFLOW_EDGES = (
    ("top_up_online", "chip_balances", "top_up_online"),
    ("top_up_card", "chip_balances", "top_up_card"),
    ("top_up_cash", "chip_balances", "top_up_cash"),
    ("top_up_vip", "chip_balances", "top_up_vip"),
    ("chip_balances", "event_finances", "top_up_total"),
    ("non_chip_card", "event_finances", "non_chip_card"),
    ("non_chip_cash", "event_finances", "non_chip_cash"),
    ("event_finances", "vendor_sales", "vendor_sales"),
    ("event_finances", "balance_unused", "balance_unused"),
    ("vendor_sales", "vendor_external_sales", "vendor_external_sales"),
    ("vendor_sales", "vendor_organizer_sales", "vendor_organizer_sales"),
    ("vendor_external_sales", "vendor_external_payout", "vendor_external_payout"),
    ("vendor_organizer_sales", "vendor_organizer_expenses", "vendor_organizer_expenses"),
    ("balance_unused", "balance_unused_unclaimed", "balance_unused_unclaimed"),
    ("balance_unused", "balance_unused_refunded", "balance_unused_refunded"),
    ("vendor_external_sales", "organizer_revenue", "vendor_external_commission"),
    ("vendor_organizer_sales", "organizer_revenue", None),
    ("balance_unused_unclaimed", "organizer_revenue", "balance_unused_unclaimed_organizer"),
)


def cashflow_edges(spark: SparkSession, source, period=None) -> DataFrame:
    """The eighteen ``(source, target, value)`` money flows of the statement, zeros kept."""
    s = cashflow_summary(spark, source, period=period)
    own_net = F.col("vendor_organizer_sales") - F.col("vendor_organizer_expenses")
    rows = [[F.lit(a), F.lit(b), F.col(v) if v else own_net] for a, b, v in CASHFLOW_EDGES]
    return s.select(stack(rows, ["source", "target", "value"])).select("source", "target", F.col("value").cast("long"))


def ticket_sales(spark: SparkSession, source, period=None) -> DataFrame:
    """Online ticket count and revenue per ticket type id (names repeat across ids)."""
    t = tables(spark, source)
    tickets = t.online_orders.where(in_period("created_at", period)).select(F.inline("tickets"))
    return tickets.groupBy("ticket_type_id").agg(
        F.min("ticket_type").alias("ticket_type"), F.count("*").alias("ticket_count"),
        F.sum("price").cast("long").alias("revenue")).select("ticket_type_id", "ticket_type", "ticket_count", "revenue")


def revenue_breakdown(spark: SparkSession, source, period=None) -> DataFrame:
    """Revenue sources as rows: commission by vendor, unclaimed credit by chip type,
    tickets by type and organizer sales by category.

    As in the statement, unclaimed credit is what a ``period`` added to it."""
    t = tables(spark, source)
    # One aggregation over the order lines serves both line-based parts: an
    # external vendor's line adds its commission to the vendor's row, an
    # organizer line its amount to its category's row.
    org = F.coalesce(F.col("is_organizer"), F.lit(False))
    keyed = vendor_lines(t, period).select(
        F.when(org, F.lit("own_sales")).otherwise(F.lit("commission")).alias("grouped"),
        F.when(~org, F.col("vendor_id")).alias("category_id"),
        F.when(org, F.coalesce(F.col("category"), F.lit("other"))).alias("own_category"),
        F.when(org, F.col("amount")).otherwise(F.col("commission")).alias("value"))
    per = keyed.groupBy("grouped", "category_id", "own_category").agg(F.sum("value").alias("value"))
    lines_part = per.join(t.merchants.select(F.col("vendor_id").alias("category_id"), "legal_name"), "category_id", "left")
    lines_part = lines_part.select(
        "grouped", F.coalesce("own_category", "legal_name").alias("category"), "category_id", "value",
        (F.col("grouped") == "commission").alias("is_direct"))
    added = F.expr("actual_balance - opening_balance" if _starts(period) else "actual_balance")
    bal = settled_balances(t, period=period).where(F.col("chip_type").isNotNull() & (F.col("chip_type") != "VIP"))
    unclaimed = t.chips.select("chip_type").where(F.col("chip_type") != "VIP").distinct().join(
        bal.groupBy("chip_type").agg(F.sum(added).alias("value")), "chip_type", "left").select(
        F.lit("unclaimed").alias("grouped"), F.col("chip_type").alias("category"),
        F.lit(None).cast("long").alias("category_id"), F.coalesce("value", F.lit(0)).alias("value"),
        F.lit(True).alias("is_direct"))
    tickets = ticket_sales(spark, t, period).select(
        F.lit("tickets").alias("grouped"), F.col("ticket_type").alias("category"),
        F.col("ticket_type_id").alias("category_id"), F.col("revenue").alias("value"), F.lit(False).alias("is_direct"))
    out = lines_part.unionByName(unclaimed).unionByName(tickets)
    return out.select("grouped", "category", "category_id", F.col("value").cast("long"), "is_direct")


def vendor_daily_settlement(spark: SparkSession, source, period=None) -> DataFrame:
    """Sales, commission and payout per external vendor and event day, for daily payouts.

    Days add up to ``vendor_settlement``; only vendor-days with lines appear.
    """
    t = tables(spark, source)
    lines = priced_lines(t, "vendor_id", "amount", "commission", "created_at", period=period)
    external = t.merchants.where(~F.col("is_organizer")).select("vendor_id", "legal_name")
    per = lines.join(external, "vendor_id").groupBy(event_day("created_at").alias("event_day"), "vendor_id").agg(
        F.sum("amount").cast("long").alias("sales"), F.sum("commission").cast("long").alias("commission"))
    return per.join(external, "vendor_id").select(
        "event_day", "vendor_id", "legal_name", "sales", "commission",
        (F.col("sales") - F.col("commission")).alias("payout"))


DAILY_FLOW_COLUMNS = (
    "top_up_online", "top_up_card", "top_up_cash", "top_up_vip", "top_up_total", "non_chip_card", "non_chip_cash",
    "non_chip_total", "vendor_external_sales", "vendor_organizer_sales", "vendor_external_commission",
)


def cashflow_by_day(spark: SparkSession, source, period=None) -> DataFrame:
    """The statement's money flows per event day: top-ups, chipless sales, vendor sales and commission.

    Every column is additive, so the days add up to the whole-event
    statement; balances are stocks, not flows, and are left out. One row per
    event day with any flow.
    """
    t = tables(spark, source)
    tx = ledger(t, "chip_id", "txn_type", "payment_method", "amount", "created_at", period=period)
    topup = "txn_type = 'topup' AND amount > 0"
    non_chip = "txn_type = 'order' AND chip_id IS NULL"
    flows = tx.groupBy(event_day("created_at").alias("event_day")).agg(
        *[_sum_if(f"{topup} AND payment_method = '{m}'").alias(f"top_up_{m}") for m in TOP_UP_METHODS],
        *[_sum_if(f"{non_chip} AND payment_method = '{m}'").alias(f"non_chip_{m}") for m in ("card", "cash")])
    lines = priced_lines(t, "vendor_id", "amount", "commission", "created_at", period=period).join(
        t.merchants.select("vendor_id", F.coalesce(F.col("is_organizer"), F.lit(False)).alias("org")), "vendor_id", "left")
    sales = lines.groupBy(event_day("created_at").alias("event_day")).agg(
        _sum_if("NOT coalesce(org, false)").alias("vendor_external_sales"),
        _sum_if("coalesce(org, false)").alias("vendor_organizer_sales"),
        _sum_if("NOT coalesce(org, false)", "commission").alias("vendor_external_commission"))
    days = flows.join(sales, "event_day", "full")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in days.columns if c != "event_day"}
    days = days.withColumns(zero).withColumns({
        "top_up_total": F.expr(" + ".join(f"top_up_{m}" for m in TOP_UP_METHODS)),
        "non_chip_total": F.expr("non_chip_card + non_chip_cash")})
    return days.select("event_day", *DAILY_FLOW_COLUMNS)
