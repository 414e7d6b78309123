"""Month labels and their parsing.

Three spellings of a month are used by the reports: ``2024-03`` (padded),
``2024-M3`` (unpadded, used by the peak-month reports, which break ties in
string order so ``2024-M10`` sorts before ``2024-M2``) and ``2024-M03``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(year: Column | str = "year", month: Column | str = "month") -> Column:
    """First day of the month as a date."""
    return F.make_date(_c(year).cast("int"), _c(month).cast("int"), F.lit(1))


def period_label(year: Column | str = "year", month: Column | str = "month") -> Column:
    """``YYYY-MM`` with a zero-padded month."""
    return F.format_string("%04d-%02d", _c(year).cast("int"), _c(month).cast("int"))


def period_label_unpadded(year: Column | str = "year", month: Column | str = "month") -> Column:
    """``YYYY-Mm`` with the month unpadded (``2024-M3``)."""
    return F.format_string("%d-M%d", _c(year).cast("int"), _c(month).cast("int"))


def period_label_m_padded(year: Column | str = "year", month: Column | str = "month") -> Column:
    """``YYYY-MMM`` as ``2024-M03``."""
    return F.format_string("%d-M%02d", _c(year).cast("int"), _c(month).cast("int"))


def label_of_date(d: Column | str) -> Column:
    """``YYYY-MM`` of a date."""
    return F.date_format(_c(d), "yyyy-MM")


def parse_period(label: Column | str) -> Column:
    """Month start of any of the three spellings; null when it does not parse."""
    s = _c(label)
    year = F.regexp_extract(s, r"^(\d{4})-M?(\d{1,2})$", 1)
    month = F.regexp_extract(s, r"^(\d{4})-M?(\d{1,2})$", 2)
    return F.when(
        year != "",
        F.make_date(year.cast("int"), month.cast("int"), F.lit(1)),
    )
