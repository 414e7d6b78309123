"""Fleet evolution within size bands: monthly traffic per aircraft type and its leaders.

Every query starts from the band fact (one row per airport, aircraft type
and month, tagged with the airport's band in that year). The heavy step is
always one partial + final aggregation that shrinks the fact to
(band, month, aircraft) size; rankings and peak months then run as windows
over that small result, partitioned by band (a band holds at most a few
hundred types and a few hundred months).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyband.domain import OTHER_CATEGORY
from skyband.functions.periods import period_label, period_label_unpadded
from skyband.operators.prepare import with_prepared
from skyband.operators.ranking import distributed_row_number
from skyband.operators.shares import CATEGORY_MAP_CTE_SQL

MONTH_KEY = ["band", "band_idx", "year", "month"]


def band_aircraft_monthly(band_fact: DataFrame) -> DataFrame:
    """Per (band, year, month, aircraft): summed movements and passengers, and reporting airports.

    The fact has one row per airport for a given aircraft and month, so the
    row count is the number of distinct airports; no distinct aggregate needed.
    """
    return band_fact.groupBy(*MONTH_KEY, "aircraft").agg(
        F.sum("movements").cast("long").alias("movements"),
        F.sum("pax").cast("long").alias("pax"),
        F.count(F.lit(1)).alias("airports"),
    ).select("band", "band_idx", "year", "month", "aircraft", "movements", "pax", "airports")


def aircraft_totals_by_band(band_fact: DataFrame) -> DataFrame:
    """Per (band, aircraft): movements and passengers over the whole history."""
    return band_fact.groupBy("band", "aircraft").agg(
        F.sum("movements").cast("long").alias("movements"),
        F.sum("pax").cast("long").alias("pax"),
    )


def top_aircraft_by_movements(band_fact: DataFrame, n: int = 10) -> DataFrame:
    """The n types with most movements in each band (then pax desc, code asc); rank 1 leads."""
    w = Window.partitionBy("band").orderBy(F.desc("movements"), F.desc("pax"), F.asc("aircraft"))
    ranked = aircraft_totals_by_band(band_fact).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select("band", "rank", "aircraft", "movements", "pax")


def leaders_monthly(band_fact: DataFrame, top: DataFrame) -> DataFrame:
    """band_aircraft_monthly restricted to each band's leading types (a small semi join)."""
    return band_aircraft_monthly(band_fact).join(
        F.broadcast(top.select("band", "aircraft")), ["band", "aircraft"], "left_semi"
    )


def peak_period(monthly: DataFrame, measure: str) -> DataFrame:
    """Per band, the month with the largest total of ``measure`` (ties: first ``YYYY-Mm`` label)."""
    per_month = monthly.groupBy("band", "year", "month").agg(F.sum(measure).cast("long").alias(measure))
    labelled = per_month.withColumn("period", period_label_unpadded("year", "month"))
    w = Window.partitionBy("band").orderBy(F.desc(measure), F.asc("period"))
    return labelled.withColumn("r", F.row_number().over(w)).filter("r = 1").select("band", "period", measure)


def peak_period_movements(band_fact: DataFrame, n: int = 10) -> DataFrame:
    """Per band, the month with most movements of its n leading types (ties: first label in string order)."""
    top = top_aircraft_by_movements(band_fact, n)
    return peak_period(leaders_monthly(band_fact, top), "movements")


def peak_period_pax(band_fact: DataFrame, n: int = 10) -> DataFrame:
    """Per band, the month with most passengers of its n leading types."""
    top = top_aircraft_by_movements(band_fact, n)
    return peak_period(leaders_monthly(band_fact, top), "pax")


def pax_leader(band_fact: DataFrame, n: int = 10) -> DataFrame:
    """Per band, the leading type carrying most passengers; ties to the smaller code."""
    return pax_leader_of(top_aircraft_by_movements(band_fact, n))


def pax_leader_of(top: DataFrame) -> DataFrame:
    """pax_leader from an already computed top-n table."""
    w = Window.partitionBy("band").orderBy(F.desc("pax"), F.asc("aircraft"))
    return top.withColumn("r", F.row_number().over(w)).filter("r = 1").select("band", "aircraft", "pax")


def pax_matrix_summary(band_fact: DataFrame, n: int = 10) -> DataFrame:
    """Per band: passengers of the leading types, months they fly, how many types, mean per month."""
    top = top_aircraft_by_movements(band_fact, n)
    return leaders_summary(leaders_monthly(band_fact, top))


def leaders_summary(monthly: DataFrame) -> DataFrame:
    """pax_matrix_summary from the monthly rows of the leading types."""
    out = monthly.groupBy("band").agg(
        F.sum("pax").cast("long").alias("total_pax"),
        F.count_distinct("year", "month").alias("periods"),
        F.count_distinct("aircraft").alias("aircraft"),
    )
    return out.withColumn("mean_period_pax", F.col("total_pax") / F.col("periods"))


def rank_airports_for_aircraft(band_fact: DataFrame, folder: str | None = None) -> DataFrame:
    """Airports of a (band, month, aircraft) numbered by movements desc, ties by code.

    With a work ``folder`` the numbering is distributed, so a group holding
    most airports is not sorted in one task; without one it is a plain window.
    """
    group = ["band", "year", "month", "aircraft"]
    order = [F.desc("movements"), F.asc("airport")]
    rows = band_fact.select(*group, "airport", "movements", "pax")
    if folder is None:
        ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    else:
        ranked = distributed_row_number(rows, group, order, folder, "rank")
    return ranked.select(*group, "rank", "airport", "movements", "pax")


def band_airports(banded: DataFrame) -> DataFrame:
    """Airport-years per (band, year), with or without traffic."""
    return banded.groupBy("band", "year").agg(F.count(F.lit(1)).alias("band_airports"))


def aircraft_coverage(band_fact: DataFrame, banded: DataFrame) -> DataFrame:
    """Per (band, month, aircraft): traffic, reporting airports and their share of all the band's airports."""
    monthly = band_aircraft_monthly(band_fact)
    return monthly.join(band_airports(banded), ["band", "year"], "left").select(
        "band", "year", "month", "aircraft", "movements", "pax", "airports",
        (F.col("movements") / F.col("airports")).alias("mean_movements"),
        F.coalesce("band_airports", F.lit(0)).cast("long").alias("band_airports"),
        (F.col("airports") * 100.0 / F.col("band_airports")).alias("coverage_pct"),
    )


def band_monthly_totals(band_fact: DataFrame) -> DataFrame:
    """Per (band, month): traffic, active airports and types with movements."""
    return band_fact.groupBy("band", "year", "month").agg(
        F.sum("movements").cast("long").alias("movements"),
        F.sum("pax").cast("long").alias("pax"),
        F.count_distinct("airport").alias("airports"),
        F.count_distinct(F.when(F.col("movements") > 0, F.col("aircraft"))).alias("aircraft"),
    )


def approx_aircraft_reach(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per (aircraft, year): estimated distinct airports with movements.

    A mergeable HLL sketch per group (partial sketches are combined after the
    shuffle, so no airport list ever reaches one task). Small counts are kept
    exactly by the sketch's coupon modes; large ones carry about 1% error.
    """
    return (
        fact.filter(F.col("movements") > 0)
        .groupBy("aircraft", "year")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("airport", lg_config_k)).cast("double").alias("airports_approx"))
    )


def band_category_mix(band_fact: DataFrame, category_map: DataFrame) -> DataFrame:
    """Per (band, year, mapped category): traffic and its share of the band-year."""
    cats = F.broadcast(category_map.select("aircraft", F.col("category").alias("mapped")))
    tagged = band_fact.join(cats, "aircraft", "left").withColumn(
        "category", F.coalesce("mapped", F.lit(OTHER_CATEGORY))
    )
    sums = tagged.groupBy("band", "year", "category").agg(
        F.sum("movements").cast("long").alias("movements"),
        F.sum("pax").cast("long").alias("pax"),
    )
    w = Window.partitionBy("band", "year")
    tm, tp = F.sum("movements").over(w), F.sum("pax").over(w)
    return sums.select(
        "band", "year", "category", "movements", "pax",
        F.when(tm != 0, F.col("movements") * 100.0 / tm).otherwise(0.0).alias("pct_movements"),
        F.when(tp != 0, F.col("pax") * 100.0 / tp).otherwise(0.0).alias("pct_pax"),
    )


def month_by_aircraft_matrix(monthly: DataFrame, measure: str, aircraft: list[str],
                             top: DataFrame | None = None) -> DataFrame:
    """Wide (band, period) x aircraft table of one measure, in time order.

    ``aircraft`` are the pivot columns: the union of the bands' top-n lists,
    so their number is bounded by n times the number of bands. A type in its
    band's list reads 0 in months without rows; with ``top`` given, a type
    outside the band's own list reads null.
    """
    labelled = monthly.withColumn("period", period_label("year", "month"))
    wide = labelled.groupBy("band", "band_idx", "period").pivot("aircraft", aircraft).agg(F.sum(measure))
    return fill_top_columns(wide, aircraft, top, F.lit(0)).orderBy("band_idx", "period")


def fill_top_columns(wide: DataFrame, aircraft: list[str], top: DataFrame | None, zero) -> DataFrame:
    """Zero-fill each pivot column where the type is in the band's top list; null where it is not."""
    keep = [c for c in wide.columns if c not in aircraft]
    if top is None:
        return wide.select(*keep, *[F.coalesce(F.col(f"`{a}`"), zero).alias(a) for a in aircraft])
    lists = top.groupBy("band").agg(F.collect_set("aircraft").alias("_top"))
    joined = wide.join(F.broadcast(lists), "band", "left")
    return joined.select(
        *keep,
        *[F.when(F.array_contains("_top", a), F.coalesce(F.col(f"`{a}`"), zero)).alias(a) for a in aircraft],
    )


# Reference SQL (DuckDB) of the fleet queries with default parameters (n = 10).
BAND_AIRCRAFT_MONTHLY_SQL = with_prepared("""
SELECT band, band_idx, year, month, aircraft, CAST(sum(movements) AS BIGINT) AS movements,
       CAST(sum(pax) AS BIGINT) AS pax, count(DISTINCT airport) AS airports
FROM band_fact GROUP BY band, band_idx, year, month, aircraft
""")

_TOP_CTE = """
WITH totals AS (
    SELECT band, aircraft, CAST(sum(movements) AS BIGINT) AS movements, CAST(sum(pax) AS BIGINT) AS pax
    FROM band_fact GROUP BY band, aircraft
),
top AS (
    SELECT * FROM (
        SELECT band, CAST(row_number() OVER (PARTITION BY band ORDER BY movements DESC, pax DESC, aircraft) AS INTEGER) AS rank,
               aircraft, movements, pax
        FROM totals) WHERE rank <= 10
),
leaders AS (
    SELECT f.* FROM band_fact f JOIN top t ON f.band = t.band AND f.aircraft = t.aircraft
)
"""

TOP_AIRCRAFT_BY_MOVEMENTS_SQL = with_prepared(_TOP_CTE + "SELECT * FROM top")

PEAK_PERIOD_MOVEMENTS_SQL = with_prepared(_TOP_CTE + """
SELECT band, arg_min(period, (-movements, period)) AS period, max(movements) AS movements FROM (
    SELECT band, CAST(year AS VARCHAR) || '-M' || CAST(month AS VARCHAR) AS period,
           CAST(sum(movements) AS BIGINT) AS movements
    FROM leaders GROUP BY band, year, month) GROUP BY band
""")

PEAK_PERIOD_PAX_SQL = with_prepared(_TOP_CTE + """
SELECT band, arg_min(period, (-pax, period)) AS period, max(pax) AS pax FROM (
    SELECT band, CAST(year AS VARCHAR) || '-M' || CAST(month AS VARCHAR) AS period, CAST(sum(pax) AS BIGINT) AS pax
    FROM leaders GROUP BY band, year, month) GROUP BY band
""")

PAX_LEADER_SQL = with_prepared(_TOP_CTE + """
SELECT band, arg_min(aircraft, (-pax, aircraft)) AS aircraft, max(pax) AS pax FROM top GROUP BY band
""")

PAX_MATRIX_SUMMARY_SQL = with_prepared(_TOP_CTE + """
SELECT band, CAST(sum(pax) AS BIGINT) AS total_pax, count(DISTINCT (year, month)) AS periods,
       count(DISTINCT aircraft) AS aircraft, sum(pax) / count(DISTINCT (year, month)) AS mean_period_pax
FROM leaders GROUP BY band
""")

RANK_AIRPORTS_FOR_AIRCRAFT_SQL = with_prepared("""
SELECT band, year, month, aircraft,
       CAST(row_number() OVER (PARTITION BY band, year, month, aircraft ORDER BY movements DESC, airport) AS INTEGER) AS rank,
       airport, movements, pax
FROM band_fact
""")

AIRCRAFT_COVERAGE_SQL = with_prepared("""
WITH m AS (
    SELECT band, year, month, aircraft, CAST(sum(movements) AS BIGINT) AS movements, CAST(sum(pax) AS BIGINT) AS pax,
           count(DISTINCT airport) AS airports
    FROM band_fact GROUP BY ALL
),
b AS (SELECT band, year, count(*) AS band_airports FROM banded GROUP BY ALL)
SELECT m.band, m.year, m.month, m.aircraft, m.movements, m.pax, m.airports,
       m.movements / m.airports AS mean_movements, b.band_airports,
       100.0 * m.airports / b.band_airports AS coverage_pct
FROM m JOIN b ON m.band = b.band AND m.year = b.year
""")

BAND_MONTHLY_TOTALS_SQL = with_prepared("""
SELECT band, year, month, CAST(sum(movements) AS BIGINT) AS movements, CAST(sum(pax) AS BIGINT) AS pax,
       count(DISTINCT airport) AS airports, count(DISTINCT aircraft) FILTER (WHERE movements > 0) AS aircraft
FROM band_fact GROUP BY ALL
""")


def _band_category_mix_sql() -> str:
    return with_prepared("WITH " + CATEGORY_MAP_CTE_SQL + """,
tagged AS (
    SELECT f.band, f.year, coalesce(c.category, 'Outros') AS category, f.movements, f.pax
    FROM band_fact f LEFT JOIN cmap c ON f.aircraft = c.aircraft
),
sums AS (SELECT band, year, category, CAST(sum(movements) AS BIGINT) AS movements, CAST(sum(pax) AS BIGINT) AS pax
         FROM tagged GROUP BY ALL)
SELECT band, year, category, movements, pax,
       CASE WHEN sum(movements) OVER w = 0 THEN 0.0 ELSE 100.0 * movements / sum(movements) OVER w END AS pct_movements,
       CASE WHEN sum(pax) OVER w = 0 THEN 0.0 ELSE 100.0 * pax / sum(pax) OVER w END AS pct_pax
FROM sums WINDOW w AS (PARTITION BY band, year)
""")


BAND_CATEGORY_MIX_SQL = _band_category_mix_sql()
