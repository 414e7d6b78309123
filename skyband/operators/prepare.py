"""The shared preparation chain every analysis reads.

raw reports -> monthly fact (one row per airport, aircraft type and month)
            -> yearly passengers per airport-year (observed, or projected)
            -> exclusions -> size bands -> analysis fact and band fact.

Scale notes. The raw report table is the only large input. It is shuffled
once, by airport, type and year; only years too large for one task are spread
over all tasks and shuffled again. Everything downstream reads the (much smaller)
monthly fact. Airport-year tables grow with the number of airports, so they are
joined with a shuffle join that adaptive execution turns into a broadcast
only when the measured size allows; exclusion lists are fixed-size and are
broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyband.domain import (
    DEFAULT_LIMITS,
    DROPPED_AIRCRAFT,
    INCOMPLETE_FROM_MONTH,
    INCOMPLETE_YEAR,
    PROJECTED_FROM_YEAR,
    UNDEFINED_BAND,
    band_label,
    check_limits,
)
from skyband.functions.codes import normalize_code
from skyband.functions.periods import month_start

FACT_KEY = ["airport", "aircraft", "year", "month"]
AIRPORT_YEAR = ["airport", "year"]


def clean_reports(
    traffic: DataFrame,
    incomplete_year: int = INCOMPLETE_YEAR,
    incomplete_from_month: int = INCOMPLETE_FROM_MONTH,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Normalise codes and drop the incomplete tail months; one row per delivered report copy, with the columns ``keep``."""
    return traffic.filter(
        ~((F.col("year") == incomplete_year) & (F.col("month") >= incomplete_from_month))
    ).select(
        "record_id",
        normalize_code("airport").alias("airport"),
        normalize_code("aircraft").alias("aircraft"),
        "year",
        "month",
        "movements",
        "pax",
        "category",
        *keep,
    )


#: A type's year at an airport. Its months are written by one task, so counts per year shrink before a shuffle.
PAIR_YEAR = ["airport", "aircraft", "year"]
#: Groups that these years hash to when reports are counted to find very large ones.
KEY_GROUPS = 65536
#: Reports that one task can always take in.
TASK_REPORTS = 100_000
#: Reports that a task sorts in memory.
SORTED_REPORTS = 1_000_000


def aggregate_reports(reports: DataFrame, task_reports: int = TASK_REPORTS) -> DataFrame:
    """Count each report once and add up the reports of a monthly key.

    Copies of a report share its key, so reports are shuffled once, by airport,
    type and year, and both steps follow in the same task. There are enough
    tasks for each to sort its reports in memory. Years that would fill a task,
    found by counting, are dealt by record_id instead and added up per task
    before a second shuffle. Copies carry identical values, so ``max`` keeps
    the report's own counts.
    """
    group = F.pmod(F.xxhash64(*PAIR_YEAR), F.lit(KEY_GROUPS))
    counts = {r["key_group"]: r["count"] for r in reports.groupBy(group.alias("key_group")).count().collect()}
    most = max(task_reports, sum(counts.values()) / 1000)
    large = {key_group: count for key_group, count in counts.items() if count > most}
    if not large:
        return _add_up(_deal(reports, sum(counts.values()), *PAIR_YEAR))
    is_large = group.isin(list(large))
    others = sum(counts.values()) - sum(large.values())
    return _add_up(_deal(reports.where(~is_large), others, *PAIR_YEAR)).unionByName(
        _add_up(_deal(reports.where(is_large), sum(large.values()), "record_id")))


def _deal(reports: DataFrame, count: int, *keys: str) -> DataFrame:
    """Shuffle ``count`` reports by ``keys``, to more tasks than usual if those could not sort them in memory."""
    tasks = -(-count // SORTED_REPORTS)
    usual = int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return reports.repartition(tasks, *keys) if tasks > usual else reports.repartition(*keys)


def _add_up(reports: DataFrame) -> DataFrame:
    per_report = reports.groupBy(*FACT_KEY, "record_id").agg(
        F.max(F.coalesce("movements", F.lit(0))).alias("movements"),
        F.max(F.coalesce("pax", F.lit(0))).alias("pax"),
        F.max("category").alias("category"),
    )
    return per_report.groupBy(*FACT_KEY).agg(
        F.sum("movements").cast("long").alias("movements"),
        F.sum("pax").cast("long").alias("pax"),
        F.max("category").alias("category"),
        F.count(F.lit(1)).alias("reports"),
    )


def ingest_traffic_monthly(
    traffic: DataFrame,
    incomplete_year: int = INCOMPLETE_YEAR,
    incomplete_from_month: int = INCOMPLETE_FROM_MONTH,
) -> DataFrame:
    """Delivered reports -> monthly fact keyed by (airport, aircraft, year, month).

    Codes are trimmed and upper-cased; each record_id counts once; the
    incomplete months are dropped; partial reports of a key add up, nulls
    counting as 0; ``category`` is the greatest stored category; ``reports``
    counts distinct reports. A null aircraft is its own key.
    """
    return aggregate_reports(clean_reports(traffic, incomplete_year, incomplete_from_month))


def month_completeness(traffic: DataFrame) -> DataFrame:
    """Reports and airports of each month, against the airports that reported in the 12 months before.

    All months on file count, the incomplete last ones too. An airport is
    expected in the 12 months after each of its months. Counting each of these
    only up to its next report gives every expected month once.
    """
    reports = aggregate_reports(clean_reports(traffic, incomplete_from_month=13))
    month = F.col("year") * 12 + F.col("month") - 1
    per_airport = reports.groupBy("airport", month.alias("at")).agg(
        *[F.sum(c).alias(c) for c in ("reports", "movements", "pax")])
    months = per_airport.groupBy("at").agg(
        *[F.sum(c).alias(c) for c in ("reports", "movements", "pax")], F.count("airport").alias("airports"))
    following = F.lead("at").over(Window.partitionBy("airport").orderBy("at"))
    ahead = per_airport.where("airport IS NOT NULL").select("at", following.alias("next")).select(
        "next", F.explode(F.sequence(F.col("at") + 1, F.least(F.col("at") + 12, F.col("next")))).alias("at"))
    expected = ahead.groupBy("at").agg(
        F.count(F.lit(1)).alias("expected_airports"), F.count_if(F.col("next") == F.col("at")).alias("seen"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return months.join(expected, "at", "left").select(
        F.floor(F.col("at") / 12).alias("year"), (F.col("at") % 12 + 1).alias("month"),
        "reports", "movements", "pax", "airports", count("expected_airports").alias("expected_airports"),
        count(F.col("expected_airports") - F.col("seen")).alias("missing_airports"),
        (100 * F.col("seen") / F.col("expected_airports")).alias("completeness_pct"))


def observed_airport_years(monthly_fact: DataFrame) -> DataFrame:
    """Observed passengers and movements per airport-year, all aircraft included."""
    return monthly_fact.groupBy(*AIRPORT_YEAR).agg(
        F.sum("pax").cast("long").alias("observed_pax"),
        F.sum("movements").cast("long").alias("observed_movements"),
    )


def clean_airport_years(airport_years: DataFrame) -> DataFrame:
    """One row per normalised airport-year; NaN figures read as missing."""
    return airport_years.select(
        normalize_code("airport").alias("airport"),
        "year",
        F.when(~F.isnan("projected_pax"), F.col("projected_pax")).alias("projected_pax"),
    ).groupBy(*AIRPORT_YEAR).agg(F.max("projected_pax").alias("projected_pax"))


def reconcile_airport_years(
    airport_years: DataFrame,
    monthly_fact: DataFrame,
    projected_from: int = PROJECTED_FROM_YEAR,
) -> DataFrame:
    """Yearly passengers of each listed airport-year.

    Before ``projected_from`` the observed traffic sum replaces the figure on
    file (0 without traffic); from then on the figure on file stays, a
    missing one reading as 0. Airport-years with traffic but no listing do
    not appear.
    """
    observed = observed_airport_years(monthly_fact).select(*AIRPORT_YEAR, "observed_pax")
    listed = clean_airport_years(airport_years)
    joined = listed.join(observed, AIRPORT_YEAR, "left")
    observed_pax = F.coalesce("observed_pax", F.lit(0)).cast("long")
    return joined.select(
        "airport",
        "year",
        observed_pax.alias("observed_pax"),
        F.when(F.col("year") < projected_from, observed_pax.cast("double"))
        .otherwise(F.coalesce("projected_pax", F.lit(0.0)))
        .alias("annual_pax"),
    )


def excluded_airport_years(
    exclusion_lists: DataFrame,
    airport_years: DataFrame,
    monthly_fact: DataFrame,
    list_name: str | None = None,
) -> DataFrame:
    """Airport-years that the exclusion list ``list_name`` removes.

    A list row with a year removes that airport-year; a row without a year
    removes the airport in every year found anywhere in airport_years. Only
    airport-years that exist (listed or with traffic) are returned, with a
    flag for each. No list name, or an unknown one, removes nothing.
    """
    listed = clean_airport_years(airport_years).select(*AIRPORT_YEAR).withColumn("in_years", F.lit(True))
    with_traffic = monthly_fact.select(*AIRPORT_YEAR).distinct().withColumn("in_traffic", F.lit(True))
    existing = listed.join(with_traffic, AIRPORT_YEAR, "full").select(
        "airport",
        "year",
        F.coalesce("in_years", F.lit(False)).alias("in_years"),
        F.coalesce("in_traffic", F.lit(False)).alias("in_traffic"),
    )
    if list_name is None:
        return existing.filter(F.lit(False))

    rows = (
        exclusion_lists.filter(F.col("list_name") == list_name)
        .select(normalize_code("airport").alias("airport"), "year")
        .distinct()
    )
    # exclusion lists are small, fixed-size tables: broadcasting them is safe
    by_year = F.broadcast(rows.filter(F.col("year").isNotNull()))
    every_year = F.broadcast(rows.filter(F.col("year").isNull()).select("airport"))
    years_on_file = airport_years.select("year").distinct()

    one_year = existing.join(by_year, AIRPORT_YEAR, "left_semi")
    all_years = existing.join(every_year, "airport", "left_semi").join(years_on_file, "year", "left_semi")
    return one_year.unionByName(all_years).distinct()


def classify_band(pax: str | F.Column, limits=DEFAULT_LIMITS) -> tuple[F.Column, F.Column]:
    """(band, band_idx) for yearly passengers: band i holds limit_i <= pax < limit_i+1.

    Negative (or missing) passengers give ``Indefinido`` with a null index.
    """
    limits = check_limits(limits)
    p = F.col(pax) if isinstance(pax, str) else pax
    idx = F.when(p.isNull() | (p < 0), F.lit(None).cast("int"))
    for i, upper in enumerate(limits):
        idx = idx.when(p < F.lit(upper), F.lit(i))
    idx = idx.otherwise(F.lit(len(limits)))
    label = F.when(p.isNull() | (p < 0), F.lit(UNDEFINED_BAND))
    for i, upper in enumerate(limits):
        label = label.when(p < F.lit(upper), F.lit(band_label(i)))
    label = label.otherwise(F.lit(band_label(len(limits))))
    return label, idx


def banded_airport_years(reconciled: DataFrame, excluded: DataFrame, limits=DEFAULT_LIMITS) -> DataFrame:
    """Reconciled airport-years minus the excluded ones, each with its size band."""
    kept = reconciled.join(F.broadcast(excluded.select(*AIRPORT_YEAR)), AIRPORT_YEAR, "left_anti")
    band, idx = classify_band("annual_pax", limits)
    return kept.select("airport", "year", "annual_pax", band.alias("band"), idx.alias("band_idx"))


def analysis_fact(
    monthly_fact: DataFrame,
    excluded: DataFrame,
    codes=DROPPED_AIRCRAFT,
) -> DataFrame:
    """Monthly fact without excluded airport-years, without null aircraft and the dropped types."""
    kept = monthly_fact.filter(F.col("aircraft").isNotNull() & ~F.col("aircraft").isin(list(codes)))
    kept = kept.join(F.broadcast(excluded.select(*AIRPORT_YEAR)), AIRPORT_YEAR, "left_anti")
    return kept.select(
        "airport", "aircraft", "year", "month", "movements", "pax", "category", "reports",
        month_start().alias("month_start"),
    )


def band_fact(fact: DataFrame, banded: DataFrame) -> DataFrame:
    """Each fact row with the band its airport had in that row's year; unbanded rows drop."""
    return fact.join(banded.select("airport", "year", "band", "band_idx"), AIRPORT_YEAR, "inner")


def band_definitions(spark: SparkSession, limits=DEFAULT_LIMITS) -> DataFrame:
    """One row per band: index, label, lower bound and upper bound (null when open)."""
    limits = check_limits(limits)
    bounds = [0.0, *limits]
    rows = [
        (i, band_label(i), float(bounds[i]), float(bounds[i + 1]) if i + 1 < len(bounds) else None)
        for i in range(len(bounds))
    ]
    schema = T.StructType(
        [
            T.StructField("band_idx", T.IntegerType(), False),
            T.StructField("band", T.StringType(), False),
            T.StructField("lower", T.DoubleType(), True),
            T.StructField("upper", T.DoubleType(), True),
        ]
    )
    return spark.createDataFrame(rows, schema)


# Reference SQL (DuckDB dialect) for the preparation chain with default
# parameters: no exclusion list, default band limits. The CTEs are reused by
# the reference SQL of the analyses built on this chain.
PREPARED_CTES_SQL = r"""
clean_reports AS (
    SELECT DISTINCT record_id,
           upper(regexp_replace(airport, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS airport,
           upper(regexp_replace(aircraft, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS aircraft,
           year, month, movements, pax, category
    FROM airport_traffic
    WHERE NOT (year = 2025 AND month IN (11, 12))
),
monthly_fact AS (
    SELECT airport, aircraft, year, month,
           CAST(sum(coalesce(movements, 0)) AS BIGINT) AS movements,
           CAST(sum(coalesce(pax, 0)) AS BIGINT) AS pax,
           max(category) AS category,
           CAST(count(DISTINCT record_id) AS BIGINT) AS reports
    FROM clean_reports
    GROUP BY airport, aircraft, year, month
),
listed_years AS (
    SELECT upper(regexp_replace(airport, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS airport, year,
           max(CASE WHEN isnan(projected_pax) THEN NULL ELSE projected_pax END) AS projected_pax
    FROM airport_years
    GROUP BY 1, 2
),
observed AS (
    SELECT airport, year, CAST(sum(pax) AS BIGINT) AS observed_pax
    FROM monthly_fact GROUP BY airport, year
),
reconciled AS (
    SELECT l.airport, l.year, coalesce(o.observed_pax, 0) AS observed_pax,
           CASE WHEN l.year < 2025 THEN CAST(coalesce(o.observed_pax, 0) AS DOUBLE)
                ELSE coalesce(l.projected_pax, 0.0) END AS annual_pax
    FROM listed_years l LEFT JOIN observed o ON l.airport = o.airport AND l.year = o.year
),
banded AS (
    SELECT airport, year, annual_pax,
           CASE WHEN annual_pax < 0 THEN 'Indefinido'
                WHEN annual_pax < 5000 THEN 'Faixa_AvG'
                WHEN annual_pax < 20000 THEN 'Faixa_1'
                WHEN annual_pax < 60000 THEN 'Faixa_2'
                WHEN annual_pax < 200000 THEN 'Faixa_3'
                WHEN annual_pax < 400000 THEN 'Faixa_4'
                WHEN annual_pax < 1000000 THEN 'Faixa_5'
                WHEN annual_pax < 2000000 THEN 'Faixa_6'
                WHEN annual_pax < 5000000 THEN 'Faixa_7'
                WHEN annual_pax < 10000000 THEN 'Faixa_8'
                WHEN annual_pax < 15000000 THEN 'Faixa_9'
                ELSE 'Faixa_10' END AS band,
           CAST(CASE WHEN annual_pax < 0 THEN NULL
                WHEN annual_pax < 5000 THEN 0
                WHEN annual_pax < 20000 THEN 1
                WHEN annual_pax < 60000 THEN 2
                WHEN annual_pax < 200000 THEN 3
                WHEN annual_pax < 400000 THEN 4
                WHEN annual_pax < 1000000 THEN 5
                WHEN annual_pax < 2000000 THEN 6
                WHEN annual_pax < 5000000 THEN 7
                WHEN annual_pax < 10000000 THEN 8
                WHEN annual_pax < 15000000 THEN 9
                ELSE 10 END AS INTEGER) AS band_idx
    FROM reconciled
),
fact AS (
    SELECT airport, aircraft, year, month, movements, pax, category, reports,
           make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1) AS month_start
    FROM monthly_fact
    WHERE aircraft IS NOT NULL AND aircraft <> 'E110'
),
band_fact AS (
    SELECT f.*, b.band, b.band_idx
    FROM fact f JOIN banded b ON f.airport = b.airport AND f.year = b.year
)
"""


def with_prepared(body: str) -> str:
    """Reference SQL of an analysis: the preparation CTEs followed by its own CTEs/query."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + PREPARED_CTES_SQL + ",\n" + body[5:]
    return "WITH " + PREPARED_CTES_SQL + "\n" + body


MONTHLY_FACT_SQL = with_prepared("SELECT * FROM monthly_fact")
RECONCILED_AIRPORT_YEARS_SQL = with_prepared("SELECT * FROM reconciled")
OBSERVED_AIRPORT_YEARS_SQL = with_prepared("""
SELECT airport, year, CAST(sum(pax) AS BIGINT) AS pax, CAST(sum(movements) AS BIGINT) AS movements, CAST(sum(reports) AS BIGINT) AS reports
FROM monthly_fact GROUP BY airport, year
""")
BANDED_AIRPORT_YEARS_SQL = with_prepared("SELECT * FROM banded")
ANALYSIS_FACT_SQL = with_prepared("SELECT * FROM fact")

# Airport-years removed by the 'default' exclusion list.
EXCLUDED_DEFAULT_LIST_SQL = with_prepared(r"""
WITH list_rows AS (
    SELECT DISTINCT upper(regexp_replace(airport, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS airport, year
    FROM exclusion_lists WHERE list_name = 'default'
),
existing AS (
    SELECT coalesce(l.airport, t.airport) AS airport, coalesce(l.year, t.year) AS year,
           l.airport IS NOT NULL AS in_years, t.airport IS NOT NULL AS in_traffic
    FROM (SELECT DISTINCT airport, year FROM listed_years) l
    FULL JOIN (SELECT DISTINCT airport, year FROM monthly_fact) t
      ON l.airport = t.airport AND l.year = t.year
)
SELECT DISTINCT e.* FROM existing e
WHERE EXISTS (SELECT 1 FROM list_rows r WHERE r.airport = e.airport AND r.year = e.year)
   OR (EXISTS (SELECT 1 FROM list_rows r WHERE r.airport = e.airport AND r.year IS NULL)
       AND e.year IN (SELECT year FROM airport_years))
""")
