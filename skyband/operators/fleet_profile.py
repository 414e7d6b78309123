"""How full aircraft fly, how unusual an airport's fleet is, when types gain or lose ground, and how long services last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyband.functions.periods import month_start
from skyband.operators.penetration import AIRCRAFT_PENETRATION_SQL
from skyband.operators.prepare import with_prepared
from skyband.operators.presence import PAIR, calendar_frame
from skyband.operators.ranking import distributed_row_number
from skyband.operators.shares import specs_by_type


def seat_occupancy(band_fact: DataFrame, specs: DataFrame) -> DataFrame:
    """Passengers per seat offered of each type in each band and year, with the range over single airports.

    Landings and take-offs both carry passengers, so every movement offers all
    seats. Types without known seats, and types that did not move, are left out.
    """
    key = ["band", "year", "aircraft"]
    seats = F.broadcast(specs_by_type(specs).where("seats > 0").select("aircraft", "seats"))
    airports = band_fact.groupBy(*key, "airport").agg(F.sum("movements").alias("movements"), F.sum("pax").alias("pax")) \
        .join(seats, "aircraft")
    own = F.when(F.col("movements") > 0, F.try_divide("pax", F.col("movements") * F.col("seats")))
    total = airports.groupBy(*key, "seats").agg(
        F.sum("movements").alias("movements"), F.sum("pax").alias("pax"), F.min(own).alias("lowest"), F.max(own).alias("highest"))
    offered = F.col("movements") * F.col("seats")
    return total.where("movements > 0").select(
        *key, "movements", "pax", offered.alias("seats_offered"), (F.col("pax") / offered).alias("occupancy"), "lowest", "highest")


def atypical_airports(band_fact: DataFrame, folder: str) -> DataFrame:
    """Airports of each band and year by how far their mix of aircraft is from the mean mix of the others.

    ``distance`` is half the sum of the absolute differences of all types'
    shares in movements, from 0 (equal mixes) to 1 (no common type);
    ``aircraft`` is the type whose share exceeds the others' mean most. The
    types that an airport does not use follow from the band's totals, so no
    table of all airports by all types is built.
    """
    group = ["band", "year"]
    flown = band_fact.where("movements > 0").groupBy(*group, "airport", "aircraft").agg(F.sum("movements").alias("movements"))
    totals = flown.groupBy(*group, "airport").agg(F.sum("movements").alias("all"))
    mix = flown.join(totals, [*group, "airport"]).withColumn("share", F.col("movements") / F.col("all"))
    types = mix.groupBy(*group, "aircraft").agg(F.sum("share").alias("type_share"))
    airports = totals.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    others = F.try_divide(F.col("type_share") - F.col("share"), F.col("n") - 1)
    surplus = F.col("share") - others
    compared = mix.join(F.broadcast(types), [*group, "aircraft"]).join(F.broadcast(airports), group).groupBy(*group, "airport", "n").agg(
        F.sum(F.abs(surplus)).alias("own"), F.sum("type_share").alias("covered"),
        F.min(F.when(surplus.isNotNull(), F.struct((-F.round(surplus, 6)).alias("order"), "aircraft", surplus.alias("surplus")))).alias("most"))
    unused = F.try_divide(F.greatest(F.col("n") - F.col("covered"), F.lit(0.0)), F.col("n") - 1)
    rows = compared.select("airport", "year", "band", ((F.col("own") + unused) / 2).alias("distance"), "most.aircraft", "most.surplus")
    return distributed_row_number(rows, group, [F.desc_nulls_last(F.round("distance", 6)), F.asc("airport")], folder, "rank")


def band_fleet_shifts(penetration: DataFrame, band_fact: DataFrame, min_months: int = 6) -> DataFrame:
    """The month that best parts a type's use in a band into two levels, and how much of its variation they explain.

    The series holds the penetration of every month in which the band has
    traffic, 0 where the type did not fly. Each window holds one series, which
    is never longer than the months on file.
    """
    series = ["band", "aircraft"]
    months = band_fact.select("band", "year", "month").distinct()
    rows = penetration.select(*series).distinct().join(months, "band") \
        .join(penetration.select(*series, "year", "month", "penetration_pct"), [*series, "year", "month"], "left") \
        .select(*series, month_start().alias("since"), F.coalesce("penetration_pct", F.lit(0.0)).alias("pct"))
    whole = Window.partitionBy(*series)
    earlier = whole.orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    later = whole.orderBy("since").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    spread = lambda part: F.var_pop("pct").over(part) * F.count("pct").over(part)
    splits = rows.select(
        *series, "since", F.avg("pct").over(earlier).alias("before_pct"), F.avg("pct").over(later).alias("after_pct"),
        (spread(earlier) + spread(later)).alias("error"), spread(whole).alias("all"),
        (F.max("pct").over(whole) > F.min("pct").over(whole)).alias("varies"),
        F.count("pct").over(earlier).alias("n_before"), F.count("pct").over(later).alias("n_after"))
    best = splits.where(F.col("varies") & (F.col("n_before") >= min_months) & (F.col("n_after") >= min_months)).groupBy(*series).agg(
        F.min_by(F.struct("since", "before_pct", "after_pct", (1 - F.col("error") / F.col("all")).alias("explained")),
                 F.struct(F.round("error", 6), "since")).alias("best"))
    return best.select(*series, "best.*")


def service_survival(fact: DataFrame, months: list) -> DataFrame:
    """The share of services of each type that last longer than a number of months (Kaplan-Meier).

    A service is a run of successive calendar months in which a type is present
    at an airport. Runs from the first month on have no known start and are
    left out; runs up to the last month are at risk, but have not ended.
    """
    present = fact.select(*PAIR, "month_start").join(F.broadcast(calendar_frame(fact.sparkSession, months)), "month_start")
    island = F.col("idx") - F.row_number().over(Window.partitionBy(*PAIR).orderBy("idx"))
    runs = present.withColumn("island", island).groupBy(*PAIR, "island").agg(
        F.count(F.lit(1)).alias("months"), F.min("idx").alias("first"), F.max("idx").alias("last")).where("first > 1")
    lengths = runs.groupBy("aircraft", "months").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("last") < len(months)).alias("ended"))
    along = Window.partitionBy("aircraft").orderBy("months")
    at_risk = F.sum("runs").over(along.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return lengths.withColumn("at_risk", at_risk).select(
        "aircraft", "months", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(along).alias("survival")) \
        .where("ended > 0")


SEAT_OCCUPANCY_SQL = with_prepared(r"""
WITH seats AS (
    SELECT upper(regexp_replace(aircraft, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS aircraft, max(seats) AS seats
    FROM aircraft_specs GROUP BY 1 HAVING max(seats) > 0
),
own AS (
    SELECT band, year, aircraft, airport, sum(movements) AS m, sum(pax) AS p, any_value(seats) AS seats
    FROM band_fact JOIN seats USING (aircraft) GROUP BY ALL
)
SELECT band, year, aircraft, sum(m) AS movements, sum(p) AS pax, sum(m * seats) AS seats_offered, sum(p) / sum(m * seats) AS occupancy,
       min(p / (m * seats)) FILTER (WHERE m > 0) AS lowest, max(p / (m * seats)) FILTER (WHERE m > 0) AS highest
FROM own GROUP BY band, year, aircraft HAVING sum(m) > 0
""")

# Every airport against every type of its band and year.
ATYPICAL_AIRPORTS_SQL = with_prepared("""
WITH flown AS (SELECT band, year, airport, aircraft, sum(movements) AS m FROM band_fact WHERE movements > 0 GROUP BY ALL),
mix AS (SELECT *, m / sum(m) OVER (PARTITION BY band, year, airport) AS share FROM flown),
grid AS (
    SELECT a.*, t.aircraft, coalesce(share, 0) AS share FROM (SELECT DISTINCT band, year, airport FROM flown) a
    JOIN (SELECT DISTINCT band, year, aircraft FROM flown) t USING (band, year) LEFT JOIN mix USING (band, year, airport, aircraft)
),
excess AS (
    SELECT *, share - (sum(share) OVER t - share) / nullif(count(*) OVER t - 1, 0) AS surplus
    FROM grid WINDOW t AS (PARTITION BY band, year, aircraft)
),
compared AS (
    SELECT airport, year, band, sum(abs(surplus)) / 2 AS distance, arg_min(aircraft, (-round(surplus, 6), aircraft))
           FILTER (WHERE surplus IS NOT NULL AND share > 0) AS aircraft FROM excess GROUP BY airport, year, band
)
SELECT c.airport, c.year, c.band, distance, c.aircraft, e.surplus, row_number() OVER (
           PARTITION BY c.band, c.year ORDER BY round(distance, 6) DESC NULLS LAST, c.airport) AS rank
FROM compared c LEFT JOIN excess e ON (c.airport, c.year, c.aircraft) = (e.airport, e.year, e.aircraft)
""")

# Every split of every series, compared directly.
BAND_FLEET_SHIFTS_SQL = AIRCRAFT_PENETRATION_SQL.replace("SELECT u.band, u.year", ", pen AS (SELECT u.band, u.year", 1).rstrip() + """),
series AS (
    SELECT t.band, t.aircraft, make_date(CAST(m.year AS INT), CAST(m.month AS INT), 1) AS d, coalesce(p.penetration_pct, 0) AS pct
    FROM (SELECT DISTINCT band, aircraft FROM pen) t JOIN (SELECT DISTINCT band, year, month FROM band_fact) m USING (band)
    LEFT JOIN pen p ON (p.band, p.aircraft, p.year, p.month) = (t.band, t.aircraft, m.year, m.month)
),
splits AS (
    SELECT s.band, s.aircraft, s.d AS since, avg(o.pct) FILTER (WHERE o.d < s.d) AS before_pct, avg(o.pct) FILTER (WHERE o.d >= s.d) AS after_pct,
           var_pop(o.pct) FILTER (WHERE o.d < s.d) * count(*) FILTER (WHERE o.d < s.d)
               + var_pop(o.pct) FILTER (WHERE o.d >= s.d) * count(*) FILTER (WHERE o.d >= s.d) AS error,
           var_pop(o.pct) * count(*) AS whole
    FROM series s JOIN series o ON s.band = o.band AND s.aircraft = o.aircraft GROUP BY s.band, s.aircraft, s.d
    HAVING count(*) FILTER (WHERE o.d < s.d) >= 6 AND count(*) FILTER (WHERE o.d >= s.d) >= 6 AND max(o.pct) > min(o.pct)
)
SELECT band, aircraft, since, before_pct, after_pct, 1 - error / whole AS explained
FROM splits QUALIFY row_number() OVER (PARTITION BY band, aircraft ORDER BY round(error, 6), since) = 1
"""

SERVICE_SURVIVAL_SQL = with_prepared("""
WITH calendar AS (SELECT month_start, row_number() OVER (ORDER BY month_start) AS i FROM (SELECT DISTINCT month_start FROM fact)),
present AS (SELECT DISTINCT airport, aircraft, i FROM fact JOIN calendar USING (month_start)),
starts AS (
    SELECT * FROM present p WHERE i > 1 AND NOT EXISTS (
        SELECT 1 FROM present q WHERE q.airport = p.airport AND q.aircraft = p.aircraft AND q.i = p.i - 1)
),
ends AS (
    SELECT * FROM present p WHERE NOT EXISTS (
        SELECT 1 FROM present q WHERE q.airport = p.airport AND q.aircraft = p.aircraft AND q.i = p.i + 1)
),
runs AS (
    SELECT s.airport, s.aircraft, s.i AS first, min(e.i) AS last FROM starts s
    JOIN ends e ON s.airport = e.airport AND s.aircraft = e.aircraft AND e.i >= s.i GROUP BY ALL
),
lengths AS (SELECT aircraft, last - first + 1 AS months, last < (SELECT max(i) FROM calendar) AS over FROM runs),
counts AS (
    SELECT l.aircraft, l.months, (SELECT count(*) FROM lengths r WHERE r.aircraft = l.aircraft AND r.months >= l.months) AS at_risk,
           count(*) AS ended FROM lengths l WHERE over GROUP BY l.aircraft, l.months
)
SELECT aircraft, months, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY aircraft ORDER BY months) AS survival FROM counts
""")
