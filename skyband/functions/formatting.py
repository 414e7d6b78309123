"""Number formatting for report labels, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def format_thousands(x: Column | str, decimals: int = 0) -> Column:
    """``1234567`` -> ``1.234.567``; null or NaN -> ``0``.

    With decimals the dot is used for both separators (``1.234.50``), the
    way the reports have always shown it.
    """
    v = F.coalesce(F.nanvl(_c(x).cast("double"), F.lit(0.0)), F.lit(0.0))
    return F.translate(F.format_number(v, decimals), ",", ".")


def format_percent(x: Column | str, decimals: int = 1, fraction: bool = False) -> Column:
    """``12.345`` -> ``12.3%``; with ``fraction`` the input is 0..1."""
    v = _c(x).cast("double")
    if fraction:
        v = v * 100
    return F.concat(F.regexp_replace(F.format_number(v, decimals), ",", ""), F.lit("%"))


def _strip_zeros(s: Column) -> Column:
    return F.regexp_replace(s, r"\.?0+$", "")


def compact_number(x: Column | str) -> Column:
    """Integer part of ``x`` as ``5k`` or ``1.5M`` with up to six significant digits.

    At least a million -> millions and ``M``; at least a thousand -> thousands
    and ``k``; smaller values as the plain integer.
    """
    v = F.floor(_c(x).cast("double")).cast("double")

    def scaled(div: float, suffix: str) -> Column:
        q = v / F.lit(div)
        digits = F.floor(F.log10(q)).cast("int") + 1
        decimals = F.greatest(F.lit(6) - digits, F.lit(0))
        # round to six significant digits: scale so that six digits are left
        # of the point, round half-even like Python's formatting, scale back
        factor = F.pow(F.lit(10.0), decimals.cast("double"))
        rounded = F.bround(q * factor) / factor
        text = F.format_string("%.6f", rounded)
        return F.concat(_strip_zeros(text), F.lit(suffix))

    return (
        F.when(v >= 1_000_000, scaled(1_000_000.0, "M"))
        .when(v >= 1_000, scaled(1_000.0, "k"))
        .otherwise(v.cast("long").cast("string"))
    )
