"""Sort keys of bands and categories as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyband.domain import FIRST_BAND, STANDARD_CATEGORIES


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def band_order(band: Column | str) -> Column:
    """Sort key of a band label: ``Faixa_AvG`` first, then ``Faixa_<n>`` by n, then any other label."""
    b = _c(band)
    number = F.regexp_extract(b, r"^Faixa_(\d+)$", 1)
    return (
        F.when(b == F.lit(FIRST_BAND), F.lit(0))
        .when(number != "", number.cast("long"))
        .otherwise(F.lit(1 << 40))
    )


def category_order(category: Column | str) -> Column:
    """Sort key of a category: the standard display order, then other codes (ties broken by the code)."""
    pos = F.array_position(F.array(*[F.lit(c) for c in STANDARD_CATEGORIES]), _c(category))
    return F.when(pos > 0, pos).otherwise(F.lit(len(STANDARD_CATEGORIES) + 1))
