"""Text expressions: names, volumes, emails, and parsing of exported text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: "Column | str") -> Column:
    return F.col(col) if isinstance(col, str) else col


# Java regular expressions run with (?U) so that \s, \b, \d and (?i) follow
# Unicode rules, as product names carry Czech letters.
UNICODE = "(?U)"

# A volume written in a product name: a number with an optional decimal comma
# or point, optional white space, then ml, cl, dl or l not followed by a letter.
VOLUME_PATTERN = r"(?iU)(\d+(?:[.,]\d+)?)\s*(ml|cl|dl|l)(?!\p{L})"

# Millilitres per unit of VOLUME_PATTERN.
UNIT_ML = {"l": 1000, "dl": 100, "cl": 10, "ml": 1}


def strip_ws(col: "Column | str") -> Column:
    """Remove leading and trailing white space of any kind (Spark's trim only removes spaces)."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def volume_from_name(name: "Column | str") -> Column:
    """Volume in ml written in a product name, rounded half up; null when none is written."""
    num = F.regexp_extract(_c(name), VOLUME_PATTERN, 1)
    unit = F.lower(F.regexp_extract(_c(name), VOLUME_PATTERN, 2))
    factor = F.lit(None)
    for u, ml in UNIT_ML.items():
        factor = F.when(unit == u, F.lit(ml)).otherwise(factor)
    value = F.regexp_replace(num, ",", ".").try_cast("decimal(38,6)") * factor
    return F.when(num != "", F.round(value, 0).try_cast("int"))


def email_domain(email: "Column | str") -> Column:
    """Lower-cased text after the last '@' of the trimmed email; null without '@'."""
    e = strip_ws(email)
    return F.when(F.instr(e, "@") > 0, F.lower(F.substring_index(e, "@", -1)))


def normalized_email(email: "Column | str") -> Column:
    return F.lower(strip_ws(email))


def uuid_token(secret: str, value: "Column | str") -> Column:
    """A repeatable UUID-shaped token (8-4-4-4-12 lower-case hex) of a secret and a value."""
    h = F.sha2(F.concat(F.lit(secret), F.lit("\u0000"), _c(value)), 256)
    parts = [F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *parts)


# Legal forms removed from the end of a vendor's legal name to get the name
# that may appear inside a sale point's name.
LEGAL_FORMS = (" s.r.o.", " a.s.", " v.o.s.")


def vendor_core_name(legal_name: "Column | str") -> Column:
    forms = "|".join(f.replace(".", r"\.") for f in LEGAL_FORMS)
    return strip_ws(F.regexp_replace(strip_ws(legal_name), f"(?:{forms})$", ""))


def parse_amount_minor(text: "Column | str") -> Column:
    """Exact minor units from CZK text such as ``1 234,50``; null when empty or unparseable.

    Spaces and no-break spaces are removed, then a decimal comma or point may
    precede at most two fraction digits.
    """
    t = F.regexp_replace(_c(text), "[ \u00a0\u202f]", "")
    ok = t.rlike(r"^[+-]?\d+([.,]\d{1,2})?$")
    return F.when(ok, (F.regexp_replace(t, ",", ".").try_cast("decimal(38,2)") * 100).try_cast("long"))


# Accepted timestamp layouts of exported text: ISO with a space, ISO with 'T'
# and microseconds, and the Czech day-first layout without seconds.
_ISO_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ISO_T = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$"
_DAY_FIRST = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2})$"


def parse_venue_timestamp(text: "Column | str") -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, ``dd.MM.yyyy HH:mm`` or ``yyyy-MM-ddTHH:mm:ss.SSSSSS``.

    Invalid dates and other text give null, never an error.
    """
    t = strip_ws(text)
    iso = F.when(t.rlike(_ISO_SPACE) | t.rlike(_ISO_T), t).when(
        t.rlike(_DAY_FIRST), F.regexp_replace(t, _DAY_FIRST, "$3-$2-$1 $4:$5:00"))
    return iso.try_cast("timestamp_ntz")


def blank(text: "Column | str") -> Column:
    """True when the text is null or empty after trimming."""
    return F.coalesce(strip_ws(text) == "", F.lit(True))
