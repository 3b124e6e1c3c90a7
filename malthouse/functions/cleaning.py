"""Cleaning rules of the silver layer, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters silver keeps in location text: ASCII letters, digits and the space.
# Everything else is deleted (not folded), so "Kärnten" becomes "krnten".
DISALLOWED_TEXT = "[^a-zA-Z0-9 ]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str, disallowed: str = DISALLOWED_TEXT) -> Column:
    """Delete disallowed characters, then trim, then lower-case. NULL stays NULL."""
    return F.lower(F.trim(F.regexp_replace(_col(c), disallowed, "")))


def parse_decimal_comma(c: Column | str) -> Column:
    """Read a number written with ',' or '.' as decimal mark as a 32-bit float, widened to double.

    Every comma becomes a dot, so '1,234.5' does not parse and gives NULL. The
    value keeps float precision: '46,616623' gives 46.61662292480469.
    """
    as_float = F.trim(F.translate(_col(c), ",", ".")).try_cast("float")
    return as_float.cast("double")


def range_guard(c: Column | str, bound: float, fill: float = 0.0) -> Column:
    """Replace a value outside [-bound, bound], NaN or infinity by `fill`. NULL stays NULL."""
    x = _col(c)
    out = F.isnan(x) | (x < F.lit(-bound)) | (x > F.lit(bound))
    return F.when(out, F.lit(fill).cast("double")).otherwise(x)


def coordinate(c: Column | str, bound: float, fill: float = 0.0) -> Column:
    """The silver value of a raw coordinate string: parse_decimal_comma, then range_guard."""
    return range_guard(parse_decimal_comma(c), bound, fill)
