"""Column expressions shared by the models: descriptions, keys, labels and small codes.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes and their descriptions; any other code, or null, has no description.
PAYMENT_TYPE_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def payment_type_description(code: Column) -> Column:
    """Description of a payment code; null for unknown codes and nulls (a ``when`` chain, no ``otherwise``)."""
    expr = None
    for value, text in PAYMENT_TYPE_DESCRIPTIONS.items():
        expr = F.when(code == value, F.lit(text)) if expr is None else expr.when(code == value, F.lit(text))
    return expr


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '-'; timestamps are rendered as 'yyyy-MM-dd HH:mm:ss'.

    A null part is rendered as empty text, so the key is never null.
    """
    rendered = [F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws("-", *rendered))


def timestamp_text(ts: Column) -> Column:
    return F.date_format(ts, TIMESTAMP_TEXT)


def location_label(borough: Column, zone: Column) -> Column:
    """'Borough/Zone' with a null part read as empty text, so an unmatched zone gives '/'."""
    return F.concat(F.coalesce(borough, F.lit("")), F.lit("/"), F.coalesce(zone, F.lit("")))


def base_code(base_num: Column) -> Column:
    """Short code of a dispatching base number such as 'B00987'.

    Drop the first character and read the rest as an integer n (surrounding blanks ignored).
    The prefix is 's/' when 7 divides n, else 'a/' when 3 does, else 'e/'; then n in lower-case
    hexadecimal with at least three digits.  A null base or a non-integer rest gives null.
    """
    rest = F.trim(F.substring(base_num, 2, 1 << 30))
    n = F.when(rest.rlike(r"^[+-]?[0-9]+$"), rest.try_cast("long"))
    hex_digits = F.lower(F.hex(F.abs(n)))
    padded = F.when(F.length(hex_digits) < 3, F.lpad(hex_digits, 3, "0")).otherwise(hex_digits)
    signed = F.when(n < 0, F.concat(F.lit("-"), padded)).otherwise(padded)
    prefix = F.when(n % 7 == 0, F.lit("s/")).when(n % 3 == 0, F.lit("a/")).otherwise(F.lit("e/"))
    return F.when(n.isNotNull(), F.concat(prefix, signed))
