"""Band statistics over banded airport-years (one row per airport-year).

These inputs are small next to the traffic fact (they grow with the number
of airports, not with traffic), and every aggregate here is a partial
(map-side) plus final aggregation on a handful of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyband.domain import DEFAULT_LIMITS, UNDEFINED_BAND, band_label, check_limits
from skyband.functions.periods import period_label
from skyband.operators.prepare import with_prepared
from skyband.operators.ranking import distributed_row_number


def band_distribution(banded: DataFrame) -> DataFrame:
    """Per (band, year): number of airport-years and their mean yearly passengers."""
    return banded.groupBy("band", "band_idx", "year").agg(
        F.count(F.lit(1)).alias("airports"),
        F.avg("annual_pax").alias("mean_pax"),
    )


def band_profile(banded: DataFrame, definitions: DataFrame) -> DataFrame:
    """Per (band, year): count, passenger statistics, band bounds and share of the year's passengers."""
    stats = banded.groupBy("band", "band_idx", "year").agg(
        F.count_distinct("airport").alias("airports"),
        F.avg("annual_pax").alias("mean_pax"),
        F.sum("annual_pax").alias("sum_pax"),
        F.min("annual_pax").alias("min_pax"),
        F.max("annual_pax").alias("max_pax"),
    )
    year_total = F.sum("sum_pax").over(Window.partitionBy("year"))
    bounds = F.broadcast(definitions.select("band_idx", "lower", "upper"))
    return stats.join(bounds, "band_idx", "left").select(
        "band", "band_idx", "year", "airports", "mean_pax", "sum_pax", "min_pax", "max_pax", "lower", "upper",
        F.when(year_total != 0, F.col("sum_pax") * 100.0 / year_total).otherwise(F.lit(0.0)).alias("pct_of_year"),
    )


def year_totals(banded: DataFrame) -> DataFrame:
    """Per year: distinct airports and total yearly passengers."""
    return banded.groupBy("year").agg(
        F.count_distinct("airport").alias("airports"),
        F.sum("annual_pax").alias("total_pax"),
    )


def rank_airports_in_band(banded: DataFrame, folder: str | None = None) -> DataFrame:
    """Airports of each (band, year) numbered from 1 by yearly passengers, ties by code.

    With a work ``folder`` the numbering is distributed (a band-year may hold
    most airports); without one it is a plain window.
    """
    order = [F.desc("annual_pax"), F.asc("airport")]
    rows = banded.select("band", "year", "airport", "annual_pax")
    if folder is None:
        ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("band", "year").orderBy(*order)))
    else:
        ranked = distributed_row_number(rows, ["band", "year"], order, folder, "rank")
    return ranked.select("band", "year", "rank", "airport", "annual_pax")


def band_year_matrix(banded: DataFrame, limits=DEFAULT_LIMITS) -> DataFrame:
    """Year x band table of airport-year counts, zero-filled, bands in scheme order."""
    labels = [band_label(i) for i in range(len(check_limits(limits)) + 1)] + [UNDEFINED_BAND]
    wide = banded.groupBy("year").pivot("band", labels).count()
    return wide.select(
        "year", *[F.coalesce(F.col(f"`{b}`"), F.lit(0)).cast("long").alias(b) for b in labels]
    )


def _year_pairs(banded: DataFrame) -> DataFrame:
    """Each airport-year next to the same airport's following year, when that year exists."""
    w = Window.partitionBy("airport").orderBy("year")
    nxt = banded.select(
        "airport",
        F.col("year").alias("from_year"),
        F.col("band").alias("from_band"),
        F.col("band_idx").alias("from_idx"),
        F.lead("year").over(w).alias("to_year"),
        F.lead("band").over(w).alias("to_band"),
        F.lead("band_idx").over(w).alias("to_idx"),
    )
    return nxt.filter(F.col("to_year") == F.col("from_year") + 1)


def band_changes(banded: DataFrame) -> DataFrame:
    """Airports whose band differs from one year to the next (no row spans a missing year)."""
    pairs = _year_pairs(banded).filter(F.col("from_band") != F.col("to_band"))
    direction = (
        F.when(F.col("from_idx").isNull() | F.col("to_idx").isNull(), F.lit(None).cast("string"))
        .when(F.col("to_idx") > F.col("from_idx"), F.lit("up"))
        .otherwise(F.lit("down"))
    )
    return pairs.select("airport", "from_year", "to_year", "from_band", "to_band", direction.alias("direction"))


def band_transitions(banded: DataFrame) -> DataFrame:
    """Per (from_year, from_band, to_band): airports moving that way, staying put included."""
    return (
        _year_pairs(banded)
        .groupBy("from_year", "from_band", "to_band")
        .agg(F.count(F.lit(1)).alias("airports"))
    )


def dataset_overview(airport_years_clean: DataFrame, banded: DataFrame) -> DataFrame:
    """One row: airports and years on file (before exclusions), yearly passenger range (after)."""
    on_file = airport_years_clean.select(
        "airport", "year", F.lit(None).cast("double").alias("annual_pax"), F.lit(True).alias("on_file")
    )
    kept = banded.select(
        F.lit(None).cast("string").alias("airport"), F.lit(None).cast("long").alias("year"), "annual_pax",
        F.lit(False).alias("on_file"),
    )
    return on_file.unionByName(kept).agg(
        F.count_distinct("airport").alias("airports"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.array_sort(F.collect_set("year")).alias("years"),
        F.min("annual_pax").alias("min_annual_pax"),
        F.max("annual_pax").alias("max_annual_pax"),
    )


def dimension_values(fact: DataFrame, banded: DataFrame, folder: str | None = None) -> DataFrame:
    """Sorted distinct values of each analysis dimension, numbered from 1 per dimension."""
    airports = fact.select(F.lit("airport").alias("dimension"), F.col("airport").alias("value"),
                           F.lit(None).cast("long").alias("num"))
    aircraft = fact.select(F.lit("aircraft"), "aircraft", F.lit(None).cast("long"))
    periods = fact.select(F.lit("period"), period_label("year", "month"), F.lit(None).cast("long"))
    years = banded.select(F.lit("year"), F.col("year").cast("string"), F.col("year"))
    bands = banded.select(F.lit("band"), "band", F.coalesce(F.col("band_idx").cast("long"), F.lit(1 << 40)))
    values = airports.union(aircraft).union(periods).union(years).union(bands)
    distinct = values.groupBy("dimension", "value").agg(F.min("num").alias("num"))
    order = [F.asc_nulls_last("num"), F.asc("value")]
    if folder is None:
        numbered = distinct.withColumn("position", F.row_number().over(Window.partitionBy("dimension").orderBy(*order)))
    else:
        numbered = distributed_row_number(distinct, ["dimension"], order, folder, "position")
    return numbered.select("dimension", "value", "position")


# Reference SQL (DuckDB) of the band statistics with default parameters.
BAND_DISTRIBUTION_SQL = with_prepared("""
SELECT band, band_idx, year, count(*) AS airports, avg(annual_pax) AS mean_pax
FROM banded GROUP BY band, band_idx, year
""")

BAND_PROFILE_SQL = with_prepared("""
WITH stats AS (
    SELECT band, band_idx, year, count(DISTINCT airport) AS airports, avg(annual_pax) AS mean_pax,
           sum(annual_pax) AS sum_pax, min(annual_pax) AS min_pax, max(annual_pax) AS max_pax
    FROM banded GROUP BY band, band_idx, year
),
bounds AS (
    SELECT * FROM (VALUES (0, 0.0, 5000.0), (1, 5000.0, 20000.0), (2, 20000.0, 60000.0),
        (3, 60000.0, 200000.0), (4, 200000.0, 400000.0), (5, 400000.0, 1000000.0),
        (6, 1000000.0, 2000000.0), (7, 2000000.0, 5000000.0), (8, 5000000.0, 10000000.0),
        (9, 10000000.0, 15000000.0), (10, 15000000.0, NULL)) AS t(band_idx, lower, upper)
),
totals AS (SELECT year, sum(annual_pax) AS total FROM banded GROUP BY year)
SELECT s.band, s.band_idx, s.year, s.airports, s.mean_pax, s.sum_pax, s.min_pax, s.max_pax,
       CAST(b.lower AS DOUBLE) AS lower, CAST(b.upper AS DOUBLE) AS upper,
       CASE WHEN t.total = 0 THEN 0.0 ELSE 100.0 * s.sum_pax / t.total END AS pct_of_year
FROM stats s LEFT JOIN bounds b ON s.band_idx = b.band_idx JOIN totals t ON s.year = t.year
""")

YEAR_TOTALS_SQL = with_prepared("""
SELECT year, count(DISTINCT airport) AS airports, sum(annual_pax) AS total_pax FROM banded GROUP BY year
""")

RANK_AIRPORTS_IN_BAND_SQL = with_prepared("""
SELECT band, year, CAST(row_number() OVER (PARTITION BY band, year ORDER BY annual_pax DESC, airport) AS INTEGER) AS rank,
       airport, annual_pax
FROM banded
""")

BAND_YEAR_MATRIX_SQL = with_prepared("""
SELECT year,
  count(*) FILTER (WHERE band = 'Faixa_AvG') AS Faixa_AvG, count(*) FILTER (WHERE band = 'Faixa_1') AS Faixa_1,
  count(*) FILTER (WHERE band = 'Faixa_2') AS Faixa_2, count(*) FILTER (WHERE band = 'Faixa_3') AS Faixa_3,
  count(*) FILTER (WHERE band = 'Faixa_4') AS Faixa_4, count(*) FILTER (WHERE band = 'Faixa_5') AS Faixa_5,
  count(*) FILTER (WHERE band = 'Faixa_6') AS Faixa_6, count(*) FILTER (WHERE band = 'Faixa_7') AS Faixa_7,
  count(*) FILTER (WHERE band = 'Faixa_8') AS Faixa_8, count(*) FILTER (WHERE band = 'Faixa_9') AS Faixa_9,
  count(*) FILTER (WHERE band = 'Faixa_10') AS Faixa_10, count(*) FILTER (WHERE band = 'Indefinido') AS Indefinido
FROM banded GROUP BY year
""")

BAND_CHANGES_SQL = with_prepared("""
SELECT a.airport, a.year AS from_year, b.year AS to_year, a.band AS from_band, b.band AS to_band,
       CASE WHEN a.band_idx IS NULL OR b.band_idx IS NULL THEN NULL
            WHEN b.band_idx > a.band_idx THEN 'up' ELSE 'down' END AS direction
FROM banded a JOIN banded b ON a.airport = b.airport AND b.year = a.year + 1
WHERE a.band <> b.band
""")

BAND_TRANSITIONS_SQL = with_prepared("""
SELECT a.year AS from_year, a.band AS from_band, b.band AS to_band, count(*) AS airports
FROM banded a JOIN banded b ON a.airport = b.airport AND b.year = a.year + 1
GROUP BY 1, 2, 3
""")

DATASET_OVERVIEW_SQL = with_prepared("""
SELECT (SELECT count(DISTINCT airport) FROM listed_years) AS airports,
       (SELECT min(year) FROM listed_years) AS first_year,
       (SELECT max(year) FROM listed_years) AS last_year,
       (SELECT list(DISTINCT year ORDER BY year) FROM listed_years) AS years,
       (SELECT min(annual_pax) FROM banded) AS min_annual_pax,
       (SELECT max(annual_pax) FROM banded) AS max_annual_pax
""")

DIMENSION_VALUES_SQL = with_prepared("""
WITH v AS (
    SELECT DISTINCT 'airport' AS dimension, airport AS value, NULL::BIGINT AS num FROM fact
    UNION ALL SELECT DISTINCT 'aircraft', aircraft, NULL FROM fact
    UNION ALL SELECT DISTINCT 'period', strftime(month_start, '%Y-%m'), NULL FROM fact
    UNION ALL SELECT DISTINCT 'year', CAST(year AS VARCHAR), year FROM banded
    UNION ALL SELECT DISTINCT 'band', band, coalesce(band_idx, 1000000) FROM banded
)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY num NULLS LAST, value) AS INTEGER) AS position
FROM v
""")
