"""Display formats for report text, as JVM-side column expressions.

Money is '$', then '-' for negative values, then the absolute value with comma
thousands separators and two decimals ('$-1,234.56').  Counts get thousands
separators, shares one decimal (ties to even, as the double is rounded
exactly) and a '%'.  NULL renders as an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col) -> Column:
    x = _c(col)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return F.coalesce(F.concat(F.lit("$"), sign, F.format_number(F.abs(x), 2)), F.lit(""))


def count_text(col) -> Column:
    return F.coalesce(F.format_number(_c(col), 0), F.lit(""))


def pct_text(col) -> Column:
    return F.coalesce(F.concat(F.format_number(_c(col), 1), F.lit("%")), F.lit(""))


def date_text(col) -> Column:
    return F.coalesce(F.date_format(_c(col), "yyyy-MM-dd"), F.lit(""))


def text(col) -> Column:
    return F.coalesce(_c(col).cast("string"), F.lit(""))


def escape_html(col) -> Column:
    """Escape '&' first, then '<', '>', '"' and "'" for HTML text."""
    x = _c(col)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                        ('"', "&quot;"), ("'", "&#x27;")):
        x = F.replace(x, F.lit(raw), F.lit(entity))
    return x
