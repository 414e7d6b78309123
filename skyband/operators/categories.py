"""Aircraft size categories and the fleet-mix view by passenger bucket.

The fleet-mix view puts each airport-year in a right-closed passenger bucket
(``lower < pax <= upper``), unlike the left-closed size bands, and reports the
stored size category mix of each bucket's traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyband.domain import (
    DEFAULT_LIMITS,
    OPEN_BUCKET_FACTOR,
    OPEN_BUCKET_KEY,
    STANDARD_CATEGORIES,
    STANDARD_CATEGORY_MAP,
    check_limits,
)
from skyband.functions.codes import normalize_code
from skyband.functions.formatting import compact_number
from skyband.functions.ordering import category_order
from skyband.operators.prepare import with_prepared


def standard_category_map(spark: SparkSession) -> DataFrame:
    """The standard map as a small DataFrame (aircraft, category)."""
    rows = [(a, c) for c, types in STANDARD_CATEGORY_MAP.items() for a in types]
    schema = T.StructType([T.StructField("aircraft", T.StringType(), False),
                           T.StructField("category", T.StringType(), False)])
    return spark.createDataFrame(rows, schema)


def aircraft_category_map(spark: SparkSession, specs: DataFrame | None) -> DataFrame:
    """Category of every type: specification rows override and extend the standard map.

    A type whose specs rows carry a category takes the greatest of them
    (source ``specs``); otherwise a standard type keeps its map value
    (source ``builtin``). Types only in specs and without category are left out.
    """
    builtin = standard_category_map(spark).withColumnRenamed("category", "builtin")
    if specs is None:
        return builtin.select("aircraft", F.col("builtin").alias("category"), F.lit("builtin").alias("source"))
    from_specs = (
        specs.select(normalize_code("aircraft").alias("aircraft"), "category")
        .filter(F.col("category").isNotNull())
        .groupBy("aircraft")
        .agg(F.max("category").alias("spec"))
    )
    both = builtin.join(from_specs, "aircraft", "full")
    return both.select(
        "aircraft",
        F.coalesce("spec", "builtin").alias("category"),
        F.when(F.col("spec").isNotNull(), F.lit("specs")).otherwise(F.lit("builtin")).alias("source"),
    )


def category_legend(category_map: DataFrame) -> DataFrame:
    """``aircraft_by_category`` with the ``position`` of each category in the display order."""
    order = Window.orderBy(category_order("category"), "category")
    return aircraft_by_category(category_map).select(F.row_number().over(order).alias("position"), "category", "aircraft")


def aircraft_by_category(category_map: DataFrame) -> DataFrame:
    """Comma-joined, sorted types of each category."""
    return category_map.groupBy("category").agg(
        F.array_join(F.array_sort(F.collect_list("aircraft")), ", ").alias("aircraft")
    )


def classify_bucket(pax: str, limits=DEFAULT_LIMITS) -> tuple[F.Column, F.Column]:
    """(bucket_idx, bucket_key): bucket i holds L(i-1) < pax <= Li; none for pax <= 0."""
    limits = check_limits(limits)
    last = limits[-1]
    open_key = OPEN_BUCKET_KEY if last < OPEN_BUCKET_KEY else last * OPEN_BUCKET_FACTOR
    p = F.col(pax)
    idx = F.when(p.isNull() | (p <= 0), F.lit(None).cast("int"))
    key = F.when(p.isNull() | (p <= 0), F.lit(None).cast("double"))
    for i, upper in enumerate(limits, start=1):
        idx = idx.when(p <= F.lit(upper), F.lit(i))
        key = key.when(p <= F.lit(upper), F.lit(float(upper)))
    return idx.otherwise(F.lit(len(limits) + 1)), key.otherwise(F.lit(float(open_key)))


def airport_year_buckets(banded: DataFrame, limits=DEFAULT_LIMITS) -> DataFrame:
    """Each airport-year with its right-closed passenger bucket."""
    idx, key = classify_bucket("annual_pax", limits)
    return banded.select("airport", "year", "annual_pax", idx.alias("bucket_idx"), key.alias("bucket_key"))


def resolve_years(fact: DataFrame, years=None) -> list[int]:
    """The selected years; none given means the latest year of the fact (one scalar aggregate).

    Resolving the year once, as a literal, lets the filter reach the Parquet
    scan (and prune year partitions) instead of re-aggregating the fact in
    every branch of the plan.
    """
    if years:
        return [int(y) for y in years]
    latest = fact.agg(F.max("year")).first()[0]
    return [] if latest is None else [int(latest)]


def select_years(df: DataFrame, years) -> DataFrame:
    """Rows of ``df`` whose year is in the resolved list ``years``."""
    return df.filter(F.col("year").isin(list(years)))


def airport_year_traffic(buckets: DataFrame, fact: DataFrame, years=None) -> DataFrame:
    """Selected airport-years with bucket and total traffic (0 without traffic)."""
    years = resolve_years(fact, years)
    chosen = select_years(buckets, years)
    traffic = select_years(fact, years).groupBy("airport", "year").agg(
        F.sum("movements").cast("long").alias("movements"), F.sum("pax").cast("long").alias("pax")
    )
    return chosen.join(traffic, ["airport", "year"], "left").select(
        "airport", "year", "annual_pax", "bucket_key",
        F.coalesce("movements", F.lit(0)).cast("long").alias("movements"),
        F.coalesce("pax", F.lit(0)).cast("long").alias("pax"),
    )


def category_universe(rows: DataFrame) -> list[str]:
    """Standard categories in display order, then other stored categories of ``rows``.

    Collected to the driver: the list is bounded by the number of distinct
    category codes (a few dozen), and it becomes the zero-fill grid.
    """
    seen = rows.select("category").filter(F.col("category").isNotNull()).distinct()
    others = sorted(r[0] for r in seen.collect() if r[0] not in STANDARD_CATEGORIES)
    return [*STANDARD_CATEGORIES, *others]


def category_mix(buckets: DataFrame, fact: DataFrame, years=None) -> DataFrame:
    """Per (bucket, stored category): traffic and its share of the bucket, zero-filled.

    Rows without an airport-year count nowhere. Years are pooled but each
    airport-year is bucketed alone; buckets whose
    movements total 0 are left out; a null category adds to the bucket totals only.
    """
    years = resolve_years(fact, years)
    listed = select_years(fact, years).join(
        select_years(buckets, years).select("airport", "year", "bucket_key"), ["airport", "year"])
    rows = listed.filter(F.col("bucket_key").isNotNull())
    per_cat = rows.groupBy("bucket_key", "category").agg(
        F.sum("movements").cast("long").alias("movements"), F.sum("pax").cast("long").alias("pax")
    )
    totals = per_cat.groupBy("bucket_key").agg(
        F.sum("movements").cast("long").alias("total_movements"), F.sum("pax").cast("long").alias("total_pax")
    ).filter(F.col("total_movements") != 0)
    categories = category_universe(listed)
    grid = totals.select(
        "bucket_key", "total_movements", "total_pax",
        F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"),
    )
    joined = grid.join(per_cat.filter(F.col("category").isNotNull()), ["bucket_key", "category"], "left")
    m = F.coalesce("movements", F.lit(0)).cast("long")
    p = F.coalesce("pax", F.lit(0)).cast("long")
    return joined.select(
        "bucket_key", "category", m.alias("movements"), p.alias("pax"),
        F.when(F.col("total_movements") != 0, m * 100.0 / F.col("total_movements")).otherwise(0.0).alias("pct_movements"),
        F.when(F.col("total_pax") != 0, p * 100.0 / F.col("total_pax")).otherwise(0.0).alias("pct_pax"),
    )


def category_mix_matrix(mix: DataFrame, bucket_keys: list[float], measure: str = "pct_movements") -> DataFrame:
    """Category x bucket table of one percentage; bucket keys are the (bounded) pivot columns."""
    names = [compact_name(k) for k in bucket_keys]
    keyed = mix.withColumn("bucket", F.col("bucket_key").cast("long").cast("string"))
    wide = keyed.groupBy("category").pivot("bucket", [str(int(k)) for k in bucket_keys]).agg(F.first(measure))
    return wide.select(
        "category",
        *[F.coalesce(F.col(f"`{int(k)}`"), F.lit(0.0)).alias(n) for k, n in zip(bucket_keys, names)],
    )


def compact_name(v: float) -> str:
    v = int(v)
    if v >= 1_000_000:
        return f"{v / 1_000_000:.6g}M"
    if v >= 1_000:
        return f"{v / 1_000:.6g}k"
    return str(v)


def interval_detail(traffic: DataFrame) -> DataFrame:
    """Per non-empty bucket: sorted distinct airports (flightless ones included), count, movements."""
    out = traffic.filter(F.col("bucket_key").isNotNull()).groupBy("bucket_key").agg(
        F.array_sort(F.collect_set("airport")).alias("airports"),
        F.sum("movements").cast("long").alias("movements"),
    ).filter(F.col("movements") > 0)
    return out.select("bucket_key", "airports", F.size("airports").alias("airport_count"), "movements")


def interval_labels(traffic: DataFrame) -> DataFrame:
    """Readable labels of the non-empty buckets; lower bounds come from the previous non-empty one.

    The window spans the whole (tiny) set of non-empty buckets, at most one per limit.
    """
    keys = (
        traffic.filter(F.col("bucket_key").isNotNull())
        .groupBy("bucket_key")
        .agg(F.sum("movements").alias("m"))
        .filter(F.col("m") > 0)
        .select("bucket_key")
        .coalesce(1)
    )
    w = Window.orderBy("bucket_key")
    ordered = keys.select(
        "bucket_key",
        F.row_number().over(w).alias("position"),
        F.coalesce(F.lag("bucket_key").over(w), F.lit(0.0)).alias("lower_key"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("m"),
    )
    lower, upper = compact_number("lower_key"), compact_number("bucket_key")
    label = (
        F.when(F.col("position") == F.col("m"), F.concat(F.lit("Acima de "), lower, F.lit(" passageiros")))
        .when(F.col("position") == 1, F.concat(F.lit("Até "), upper, F.lit(" passageiros")))
        .otherwise(F.concat(F.lit("Entre "), lower, F.lit(" e "), upper, F.lit(" passageiros")))
    )
    return ordered.select(F.col("position").cast("int").alias("position"), "bucket_key", "lower_key", label.alias("label"))


# Reference SQL (DuckDB) of the fleet-mix view with default parameters
# (no exclusion list, default limits, latest year of the analysis fact).
_BUCKETS_CTE = """
WITH buckets AS (
    SELECT airport, year, annual_pax,
           CAST(CASE WHEN annual_pax <= 0 THEN NULL WHEN annual_pax <= 5000 THEN 1 WHEN annual_pax <= 20000 THEN 2
                WHEN annual_pax <= 60000 THEN 3 WHEN annual_pax <= 200000 THEN 4 WHEN annual_pax <= 400000 THEN 5
                WHEN annual_pax <= 1000000 THEN 6 WHEN annual_pax <= 2000000 THEN 7 WHEN annual_pax <= 5000000 THEN 8
                WHEN annual_pax <= 10000000 THEN 9 WHEN annual_pax <= 15000000 THEN 10 ELSE 11 END AS INTEGER) AS bucket_idx,
           CAST(CASE WHEN annual_pax <= 0 THEN NULL WHEN annual_pax <= 5000 THEN 5000 WHEN annual_pax <= 20000 THEN 20000
                WHEN annual_pax <= 60000 THEN 60000 WHEN annual_pax <= 200000 THEN 200000
                WHEN annual_pax <= 400000 THEN 400000 WHEN annual_pax <= 1000000 THEN 1000000
                WHEN annual_pax <= 2000000 THEN 2000000 WHEN annual_pax <= 5000000 THEN 5000000
                WHEN annual_pax <= 10000000 THEN 10000000 WHEN annual_pax <= 15000000 THEN 15000000
                ELSE 50000000 END AS DOUBLE) AS bucket_key
    FROM banded
),
sel AS (SELECT max(year) AS year FROM fact),
traffic AS (
    SELECT b.airport, b.year, b.annual_pax, b.bucket_key,
           CAST(coalesce(sum(f.movements), 0) AS BIGINT) AS movements, CAST(coalesce(sum(f.pax), 0) AS BIGINT) AS pax
    FROM buckets b LEFT JOIN fact f ON f.airport = b.airport AND f.year = b.year
    WHERE b.year = (SELECT year FROM sel)
    GROUP BY ALL
)
"""

AIRPORT_YEAR_BUCKETS_SQL = with_prepared(_BUCKETS_CTE + "SELECT airport, year, annual_pax, bucket_idx, bucket_key FROM buckets")
AIRPORT_YEAR_TRAFFIC_SQL = with_prepared(_BUCKETS_CTE + "SELECT * FROM traffic")

INTERVAL_DETAIL_SQL = with_prepared(_BUCKETS_CTE + """
SELECT bucket_key, list(DISTINCT airport ORDER BY airport) AS airports, CAST(count(DISTINCT airport) AS INTEGER) AS airport_count,
       CAST(sum(movements) AS BIGINT) AS movements
FROM traffic WHERE bucket_key IS NOT NULL GROUP BY bucket_key HAVING sum(movements) > 0
""")

CATEGORY_MIX_SQL = with_prepared(_BUCKETS_CTE + """,
rows AS (
    SELECT f.category, f.movements, f.pax, b.bucket_key
    FROM fact f JOIN buckets b ON f.airport = b.airport AND f.year = b.year
    WHERE f.year = (SELECT year FROM sel) AND b.bucket_key IS NOT NULL
),
totals AS (
    SELECT bucket_key, sum(movements) AS tm, sum(pax) AS tp FROM rows GROUP BY bucket_key HAVING sum(movements) <> 0
),
cats AS (
    SELECT unnest(['1B', '2B', '3B', '2C', '3C', '3D', '4C', '4D', '4E', '4F']) AS category
    UNION SELECT DISTINCT f.category FROM fact f JOIN buckets b ON f.airport = b.airport AND f.year = b.year
    WHERE f.year = (SELECT year FROM sel) AND f.category IS NOT NULL
),
sums AS (SELECT bucket_key, category, sum(movements) AS m, sum(pax) AS p FROM rows GROUP BY ALL)
SELECT t.bucket_key, c.category, CAST(coalesce(s.m, 0) AS BIGINT) AS movements, CAST(coalesce(s.p, 0) AS BIGINT) AS pax,
       CASE WHEN t.tm = 0 THEN 0.0 ELSE 100.0 * coalesce(s.m, 0) / t.tm END AS pct_movements,
       CASE WHEN t.tp = 0 THEN 0.0 ELSE 100.0 * coalesce(s.p, 0) / t.tp END AS pct_pax
FROM totals t CROSS JOIN cats c LEFT JOIN sums s ON s.bucket_key = t.bucket_key AND s.category = c.category
""")

AIRCRAFT_CATEGORY_MAP_SQL = r"""
WITH builtin AS (
    SELECT unnest(['C208', 'B190', 'CRJ2', 'E145', 'ATR', 'A20N', 'A319', 'B736', 'E295', 'IL76',
        'A21N', 'A320', 'A321', 'B38M', 'B39M', 'B722', 'B733', 'B734', 'B737', 'B738', 'B739', 'E190', 'E195',
        'A30B', 'B703', 'B753', 'B762', 'B763', 'B764', 'L101', 'MD11', 'T204',
        'A332', 'A333', 'A339', 'A342', 'A343', 'A345', 'A346', 'A359', 'A35K', 'B743', 'B744', 'B772', 'B773',
        'B77L', 'B77W', 'B788', 'B789', 'B78X', 'A124', 'A388', 'B748']) AS aircraft,
        unnest(['1B', '2B', '3B', '3B', '2C', '3C', '3C', '3C', '3C', '3D',
        '4C', '4C', '4C', '4C', '4C', '4C', '4C', '4C', '4C', '4C', '4C', '4C', '4C',
        '4D', '4D', '4D', '4D', '4D', '4D', '4D', '4D', '4D',
        '4E', '4E', '4E', '4E', '4E', '4E', '4E', '4E', '4E', '4E', '4E', '4E', '4E',
        '4E', '4E', '4E', '4E', '4E', '4F', '4F', '4F']) AS category
),
spec AS (
    SELECT upper(regexp_replace(aircraft, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS aircraft, max(category) AS category
    FROM aircraft_specs WHERE category IS NOT NULL GROUP BY 1
)
SELECT coalesce(s.aircraft, b.aircraft) AS aircraft, coalesce(s.category, b.category) AS category,
       CASE WHEN s.category IS NOT NULL THEN 'specs' ELSE 'builtin' END AS source
FROM builtin b FULL JOIN spec s ON b.aircraft = s.aircraft
"""

INTERVAL_LABELS_SQL = with_prepared(_BUCKETS_CTE + """,
keys AS (
    SELECT bucket_key, row_number() OVER (ORDER BY bucket_key) AS i, count(*) OVER () AS m,
           coalesce(lag(bucket_key) OVER (ORDER BY bucket_key), 0.0) AS lower_key
    FROM (SELECT bucket_key FROM traffic WHERE bucket_key IS NOT NULL GROUP BY bucket_key HAVING sum(movements) > 0)
),
fmt AS (
    SELECT *,
        CASE WHEN floor(lower_key) >= 1000000 THEN format('{:.6g}', floor(lower_key) / 1000000) || 'M'
             WHEN floor(lower_key) >= 1000 THEN format('{:.6g}', floor(lower_key) / 1000) || 'k'
             ELSE CAST(CAST(floor(lower_key) AS BIGINT) AS VARCHAR) END AS lo,
        CASE WHEN floor(bucket_key) >= 1000000 THEN format('{:.6g}', floor(bucket_key) / 1000000) || 'M'
             WHEN floor(bucket_key) >= 1000 THEN format('{:.6g}', floor(bucket_key) / 1000) || 'k'
             ELSE CAST(CAST(floor(bucket_key) AS BIGINT) AS VARCHAR) END AS hi
    FROM keys
)
SELECT CAST(i AS INTEGER) AS position, bucket_key, lower_key,
       CASE WHEN i = m THEN 'Acima de ' || lo || ' passageiros'
            WHEN i = 1 THEN 'Até ' || hi || ' passageiros'
            ELSE 'Entre ' || lo || ' e ' || hi || ' passageiros' END AS label
FROM fmt
""")
