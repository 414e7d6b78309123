"""Penetration: what share of a band's active airports fly each aircraft type each month.

The months in which an airport reports, and those in which it uses a type, are
the bits of one number per year. These numbers, far fewer than the fact's rows,
are joined with the bands and then counted per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyband.functions.periods import period_label, period_label_unpadded
from skyband.operators.fleet import fill_top_columns
from skyband.operators.prepare import AIRPORT_YEAR, PAIR_YEAR, with_prepared


def aircraft_penetration(fact: DataFrame, banded: DataFrame) -> DataFrame:
    """Per (band, month, aircraft) with using airports: 100 x using / active airports, in (0, 100]."""
    month = F.expr("shiftleft(1L, int(month))")
    bands = banded.select(*AIRPORT_YEAR, "band")
    used = fact.groupBy(*PAIR_YEAR).agg(F.bit_or(F.when(F.col("movements") > 0, month)).alias("months"))
    reported = fact.groupBy(*AIRPORT_YEAR).agg(F.bit_or(month).alias("months"))
    using = _airports_by_month(used.join(bands, AIRPORT_YEAR), ["band", "year", "aircraft"], "using_airports")
    active = _airports_by_month(reported.join(bands, AIRPORT_YEAR), ["band", "year"], "active_airports")
    return using.join(active, ["band", "year", "month"], "inner").select(
        "band", "year", "month", "aircraft", "using_airports", "active_airports",
        (F.col("using_airports") * 100.0 / F.col("active_airports")).alias("penetration_pct"),
    )


def _airports_by_month(airports: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Airports per key and month; bit m of an airport's ``months`` stands for month m."""
    months = F.explode(F.expr("filter(sequence(1L, 12L), m -> getbit(months, int(m)) = 1)"))
    return airports.select(*keys, months.alias("month")).groupBy(*keys, "month").agg(F.count(F.lit(1)).alias(name))


def top_aircraft_by_penetration(penetration: DataFrame, n: int = 8) -> DataFrame:
    """The n types with the highest mean penetration over the months they fly."""
    means = penetration.groupBy("band", "aircraft").agg(
        F.avg("penetration_pct").alias("mean_pct"), F.count(F.lit(1)).alias("months")
    )
    w = Window.partitionBy("band").orderBy(F.desc(F.round("mean_pct", 6)), F.asc("aircraft"))
    ranked = means.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select("band", "rank", "aircraft", "mean_pct", "months")


def most_diverse_period(penetration: DataFrame, n: int = 8) -> DataFrame:
    """Per band, the month in which most of its n widest-reaching types fly."""
    top = top_aircraft_by_penetration(penetration, n)
    kept = penetration.join(F.broadcast(top.select("band", "aircraft")), ["band", "aircraft"], "left_semi")
    counts = kept.groupBy("band", "year", "month").agg(F.count_distinct("aircraft").alias("aircraft"))
    labelled = counts.withColumn("period", period_label_unpadded("year", "month"))
    w = Window.partitionBy("band").orderBy(F.desc("aircraft"), F.asc("period"))
    return labelled.withColumn("r", F.row_number().over(w)).filter("r = 1").select("band", "period", "aircraft")


def penetration_matrix(penetration: DataFrame, top: DataFrame, aircraft: list[str]) -> DataFrame:
    """Wide (band, period) x top aircraft table of penetration percentages.

    A type in its band's top list reads 0 in months it does not fly; a type
    that leads only in other bands reads null.
    """
    kept = penetration.join(F.broadcast(top.select("band", "aircraft")), ["band", "aircraft"], "left_semi")
    labelled = kept.withColumn("period", period_label("year", "month"))
    wide = labelled.groupBy("band", "period").pivot("aircraft", aircraft).agg(F.first("penetration_pct"))
    return fill_top_columns(wide, aircraft, top, F.lit(0.0)).orderBy("band", "period")


# Reference SQL (DuckDB) of the penetration view with default parameters (n = 8).
AIRCRAFT_PENETRATION_SQL = with_prepared("""
WITH active AS (SELECT band, year, month, count(DISTINCT airport) AS active_airports FROM band_fact GROUP BY ALL),
used AS (
    SELECT band, year, month, aircraft, count(DISTINCT airport) AS using_airports
    FROM band_fact WHERE movements > 0 GROUP BY ALL
)
SELECT u.band, u.year, u.month, u.aircraft, u.using_airports, a.active_airports,
       100.0 * u.using_airports / a.active_airports AS penetration_pct
FROM used u JOIN active a USING (band, year, month)
""")

_TOP_PENETRATION_CTE = AIRCRAFT_PENETRATION_SQL.replace(
    "SELECT u.band, u.year", "    , pen AS (SELECT u.band, u.year", 1
).rstrip() + """),
means AS (SELECT band, aircraft, avg(penetration_pct) AS mean_pct, count(*) AS months FROM pen GROUP BY ALL),
top AS (
    SELECT * FROM (
        SELECT band, CAST(row_number() OVER (PARTITION BY band ORDER BY round(mean_pct, 6) DESC, aircraft) AS INTEGER) AS rank,
               aircraft, mean_pct, months FROM means) WHERE rank <= 8
)
"""

TOP_AIRCRAFT_BY_PENETRATION_SQL = _TOP_PENETRATION_CTE + "SELECT * FROM top"

MOST_DIVERSE_PERIOD_SQL = _TOP_PENETRATION_CTE + """
SELECT band, arg_min(period, (-n, period)) AS period, max(n) AS aircraft FROM (
    SELECT p.band, CAST(p.year AS VARCHAR) || '-M' || CAST(p.month AS VARCHAR) AS period, count(DISTINCT p.aircraft) AS n
    FROM pen p JOIN top t ON p.band = t.band AND p.aircraft = t.aircraft GROUP BY p.band, p.year, p.month)
GROUP BY band
"""
