"""Exact money expressions: integer minor units throughout, division last."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: "Column | str") -> Column:
    return F.col(col) if isinstance(col, str) else col


def commission(amount: str = "amount", commission_bp: str = "commission_bp", vat_bp: str = "vat_bp") -> Column:
    """Commission on a VAT-inclusive line amount, taken on the amount without VAT.

    With ``d = 10000 + vat_bp`` the magnitude is
    ``(2 * |amount| * bp + d) div (2 * d)``: the exact quotient rounded half
    away from zero, in integers. The sign follows the amount, so a full
    refund of a line cancels its commission exactly. Arguments are column
    names.
    """
    bp = f"coalesce(cast({commission_bp} as bigint), 0)"
    d = f"(10000 + coalesce(cast({vat_bp} as bigint), 0))"
    mag = f"((2 * abs({amount}) * {bp} + {d}) div (2 * {d}))"
    return F.expr(f"CASE WHEN {amount} < 0 THEN -{mag} ELSE {mag} END")


def pct(part: "Column | str", whole: "Column | str") -> Column:
    """``part`` as a percentage of ``whole``, unrounded; null when ``whole`` is 0 or null."""
    return F.try_divide(_c(part).cast("double") * F.lit(100.0), _c(whole).cast("double"))


def zero_if_null(col: "Column | str") -> Column:
    return F.coalesce(_c(col), F.lit(0))
