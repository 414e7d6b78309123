"""Planning analyses: steady use of aircraft types per band, the design
(critical) aircraft of each band, and airport profiles by k-means.

The months in which an airport uses a type are the bits of one number per year,
so steady use is an aggregation that shrinks the fact before it is shuffled.
Clustering uses Spark ML's k-means on standardised features and then runs
Lloyd steps as DataFrame expressions until no airport changes cluster, so
the result is a true k-means fixed point; only the k centres (k x 4 numbers)
ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyband.domain import OTHER_CATEGORY
from skyband.functions.codes import normalize_code
from skyband.functions.formatting import format_percent, format_thousands
from skyband.functions.ordering import band_order
from skyband.operators.fleet import band_airports
from skyband.operators.prepare import PAIR_YEAR, with_prepared
from skyband.operators.shares import CATEGORY_MAP_CTE_SQL, specs_by_type

KEY = ["band", "year", "aircraft"]


def yearly_use(fact: DataFrame, min_monthly: float = 0) -> DataFrame:
    """Whether each airport ``uses`` a type in a year, and its longest ``run`` of consecutive months.

    Months of a run have movements above ``min_monthly``; without any, ``run``
    is null. A month of unknown number is a run of its own.
    """
    month = F.expr("coalesce(shiftleft(1L, int(month)), 0L)")
    months = fact.groupBy(*PAIR_YEAR).agg(
        F.max(F.col("movements") > 0).alias("uses"),
        F.bit_or(F.when(F.col("movements") > min_monthly, month)).alias("months"),
    )
    runs = F.transform(F.split(F.bin("months"), "0"), F.length)
    run = F.when(F.col("months").isNotNull(), F.greatest(F.array_max(runs), F.lit(1))).cast("long")
    return months.select(*PAIR_YEAR, "uses", run.alias("run"))


def constant_use(use: DataFrame, banded: DataFrame, min_run: int = 6) -> DataFrame:
    """Per (band, year, aircraft): airports in the band, airports using the type, airports using it steadily.

    ``use`` is ``yearly_use`` of the fact. Steady means at least ``min_run``
    consecutive months of the year (January to December); a month without a row
    counts as 0.
    """
    counts = use.join(banded.select("airport", "year", "band"), ["airport", "year"]).groupBy(*KEY).agg(
        F.count_if("uses").alias("using_airports"),
        F.count_if(F.col("run") >= min_run).alias("steady_airports"),
    )
    return counts.join(band_airports(banded), ["band", "year"], "left").select(
        *KEY, F.coalesce("band_airports", F.lit(0)).cast("long").alias("band_airports"),
        "using_airports", "steady_airports",
    )


def steady_share_trend(constant: DataFrame) -> DataFrame:
    """``constant_use`` as shares of the band's airports, with the change from the calendar year before.

    Every type seen in a band has a row in each of the band's years, with share
    0 where it isn't used, so a type that disappears shows as a fall.
    """
    years = constant.groupBy("band", "year").agg(F.max("band_airports").alias("band_airports"))
    grid = constant.select("band", "aircraft").distinct().join(years, "band")
    steady = constant.select("band", "aircraft", "year", "steady_airports")
    rows = grid.join(steady, ["band", "aircraft", "year"], "left").select(
        "band", "aircraft", "year", "band_airports", F.coalesce("steady_airports", F.lit(0)).cast("long").alias("steady_airports"))
    share = F.col("steady_airports") / F.col("band_airports")
    rows = rows.withColumn("steady_share", share)
    along = Window.partitionBy("band", "aircraft").orderBy("year")
    before = F.when(F.lag("year").over(along) == F.col("year") - 1, F.lag("steady_share").over(along))
    return rows.withColumn("change", F.col("steady_share") - before)


def critical_aircraft(constant: DataFrame, category_map: DataFrame, specs: DataFrame,
                      min_share: float = 0.1, max_category: str = "4F") -> DataFrame:
    """Per (band, year): the heaviest type in steady, widespread use under a category cap.

    Candidates have steady_airports / band_airports >= min_share and a mapped
    category (``Outros`` when unmapped) at most ``max_category`` in string
    order. Largest mtow_kg wins (missing ranks last), then runway, then code.
    """
    widespread = (
        constant.filter(F.col("band_airports") > 0)
        .withColumn("steady_share", F.col("steady_airports") / F.col("band_airports"))
        .filter(F.col("steady_share") >= min_share)
    )
    return _heaviest(widespread, ["band", "year"], category_map, specs, max_category).select(
        "band", "year", "aircraft", "category", "mtow_kg", "runway_required", "steady_share"
    )


def _heaviest(candidates: DataFrame, keys: list[str], category_map: DataFrame, specs: DataFrame,
              max_category: str) -> DataFrame:
    """The heaviest candidate type of each key within the category cap, with its specifications."""
    cats = F.broadcast(category_map.select("aircraft", F.col("category").alias("mapped")))
    known = (
        candidates.join(cats, "aircraft", "left")
        .withColumn("category", F.coalesce("mapped", F.lit(OTHER_CATEGORY)))
        .filter(F.col("category") <= max_category)
        .join(F.broadcast(specs_by_type(specs)), "aircraft", "left")
    )
    w = Window.partitionBy(*keys).orderBy(
        F.desc_nulls_last("mtow_kg"), F.desc_nulls_last("runway_required"), F.asc("aircraft")
    )
    return known.withColumn("r", F.row_number().over(w)).filter("r = 1")


def steady_at_airport(use: DataFrame, category_map: DataFrame, specs: DataFrame, min_run: int = 6,
                      max_category: str = "4F") -> DataFrame:
    """The heaviest type that each airport itself uses steadily in each year, from its ``yearly_use``."""
    steady = use.filter(F.col("run") >= min_run)
    return _heaviest(steady, ["airport", "year"], category_map, specs, max_category).select("airport", "year", "aircraft")


def steady_fleet_changes(use: DataFrame, excluded: DataFrame, min_run: int = 6) -> DataFrame:
    """Types that an airport began (``gained``) or ceased (``lost``) to use steadily from one year to the next.

    ``use`` is ``yearly_use`` of the fact.
    A type that is no longer flown at all is lost as well. Airport-years that
    are excluded, and the years after them, can't be compared and have no row.
    """
    years = use.agg(F.min("year"), F.max("year")).first()
    runs = use.where("run IS NOT NULL")
    along = Window.partitionBy("airport", "aircraft").orderBy("year")
    runs = runs.select("*", F.lag("year").over(along).alias("before"), F.lag("run").over(along).alias("run_before"),
                       F.lead("year").over(along).alias("after"))
    none = F.lit(0).cast("long")
    own_year = runs.select("airport", "aircraft", "year", F.when(F.col("before") == F.col("year") - 1, F.col("run_before"))
                           .otherwise(none).alias("previous_run"), "run")
    silent_year = runs.where("after IS NULL OR after > year + 1").select(
        "airport", "aircraft", (F.col("year") + 1).alias("year"), F.col("run").alias("previous_run"), none.alias("run"))
    is_steady, was_steady = F.col("run") >= min_run, F.col("previous_run") >= min_run
    changes = own_year.unionByName(silent_year).where(is_steady != was_steady).where(
        (F.col("year") > F.lit(years[0])) & (F.col("year") <= F.lit(years[1])))
    removed = excluded.select("airport", F.explode(F.array(F.col("year"), F.col("year") + 1)).alias("year"))
    return changes.join(removed, ["airport", "year"], "left_anti").select(
        "airport", "aircraft", "year", F.when(is_steady, "gained").otherwise("lost").alias("change"), "previous_run", "run")


def longest_runways(runways: DataFrame) -> DataFrame:
    """Length of each airport's longest runway; null when no length is known."""
    return runways.groupBy(normalize_code("airport").alias("airport")).agg(F.max("length_m").alias("longest_runway"))


def runway_plan(outlook: DataFrame, critical: DataFrame, runways: DataFrame) -> DataFrame:
    """Runway that each airport will lack for the design aircraft of the band it is forecast to reach.

    A band's design aircraft is that of the latest year in which it has one.
    """
    design = critical.groupBy(F.col("band").alias("forecast_band")).agg(
        F.max_by(F.struct("aircraft", "runway_required"), "year").alias("design"))
    missing = F.col("runway_required") - F.col("longest_runway")
    return outlook.join(F.broadcast(design), "forecast_band", "left").join(longest_runways(runways), "airport", "left").select(
        "airport", "step", "last_band", "forecast_band", "design.*", "longest_runway").withColumn(
        "missing_m", F.when(missing.isNotNull(), F.greatest(missing, F.lit(0))))


def band_sheet(profile: DataFrame, critical: DataFrame, fit: DataFrame, year: int) -> DataFrame:
    """One year's bands as readable text: size, traffic, design aircraft and airports with too short a runway."""
    short = fit.where((F.col("year") == year) & ~F.col("fits")).groupBy("band").agg(F.count(F.lit(1)).alias("short_runways"))
    design = critical.where(F.col("year") == year).select("band", "aircraft")
    lower, upper = format_thousands("lower"), format_thousands("upper")
    bounds = F.when(F.col("lower").isNull(), None).when(F.col("upper").isNull(), F.concat(lower, F.lit("+"))) \
        .otherwise(F.concat(lower, F.lit(" - "), upper))
    # one row for each band of the scheme, so a single window is small
    return profile.where(F.col("year") == year).join(design, "band", "left").join(short, "band", "left").select(
        F.row_number().over(Window.orderBy(band_order("band"))).alias("position"), "band",
        F.concat(bounds, F.lit(" passageiros (E + D)")).alias("range"),
        *(format_thousands(c).alias(c) for c in ("airports", "mean_pax", "sum_pax")), format_percent("pct_of_year").alias("pct_of_year"),
        F.coalesce("aircraft", F.lit("N/A")).alias("aircraft"), format_thousands("short_runways").alias("short_runways"))


def runway_fit(banded: DataFrame, critical: DataFrame, runways: DataFrame) -> DataFrame:
    """Whether each airport's longest runway is long enough for the design aircraft of its band."""
    longest = longest_runways(runways)
    design = F.broadcast(critical.select("band", "year", "aircraft", "runway_required"))
    return banded.join(design, ["band", "year"]).join(longest, "airport", "left").select(
        "airport", "year", "band", "aircraft", "runway_required", "longest_runway",
        (F.col("longest_runway") >= F.col("runway_required")).alias("fits"))


def band_scheme_comparison(banded: DataFrame, critical: DataFrame, other_banded: DataFrame, other_critical: DataFrame,
                           own: DataFrame) -> DataFrame:
    """Band and design aircraft of each airport-year under two schemes of limits, beside the type it really uses."""
    def scheme(years: DataFrame, design: DataFrame, prefix: str) -> DataFrame:
        design = F.broadcast(design.select("band", "year", F.col("aircraft").alias(f"{prefix}critical")))
        return years.join(design, ["band", "year"], "left").withColumnRenamed("band", f"{prefix}band")

    other = scheme(other_banded, other_critical, "other_").select("airport", "year", "other_band", "other_critical")
    return scheme(banded, critical, "").join(other, ["airport", "year"]).join(
        own.withColumnRenamed("aircraft", "own_aircraft"), ["airport", "year"], "left").select(
        "airport", "year", "annual_pax", "band", "other_band", "critical", "other_critical", "own_aircraft")


#: Tasks that airports are dealt to for clustering.
CLUSTER_TASKS = 16
FEATURES = ["annual_pax", "php_simultaneous", "php_boarding", "php_disembarking"]


def airport_features(banded: DataFrame, peaks: DataFrame, year: int) -> DataFrame:
    """Yearly passengers and the three peak-hour measures of each airport in ``year``; incomplete rows drop."""
    p = peaks.filter(F.col("year") == year).select(
        normalize_code("airport").alias("airport"), *FEATURES[1:]
    ).groupBy("airport").agg(*[F.max(c).alias(c) for c in FEATURES[1:]])
    rows = banded.filter(F.col("year") == year).select("airport", "annual_pax").join(p, "airport", "inner")
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    return rows.filter(complete)


def _distance(centre: list[float]):
    return sum((F.col(f"z{i}") - F.lit(float(centre[i]))) ** 2 for i in range(len(FEATURES)))


def _nearest(centres: list[list[float]]):
    dists = [_distance(c) for c in centres]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        best = F.when(dists[j] < best_d, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, dists[j])
    return best


def cluster_airports(features: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """k-means of airports on standardised features; returns (airport, cluster) at a fixed point.

    Airports move to a nearer centre until none does. A cluster that loses all
    its airports restarts from the airport farthest from its own centre, so
    there are ``k`` clusters unless fewer airports differ in their features.
    No airports give no rows.
    """
    # the first centres depend on how rows lie in partitions: the same airports shall give the same clusters
    features = features.repartition(CLUSTER_TASKS, "airport").sortWithinPartitions("airport").checkpoint(eager=True)
    if features.isEmpty():
        return features.select("airport", F.lit(0).alias("cluster"))
    stats = features.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(FEATURES)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(FEATURES)],
    ).first()
    z = features.select(
        "airport",
        *[((F.col(c) - F.lit(stats[f"m{i}"])) / F.lit(stats[f"s{i}"] or 1.0)).alias(f"z{i}")
          for i, c in enumerate(FEATURES)],
    )
    vec = VectorAssembler(inputCols=[f"z{i}" for i in range(len(FEATURES))], outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features", predictionCol="cluster").fit(vec)
    assigned = model.transform(vec).select("airport", *[f"z{i}" for i in range(len(FEATURES))], "cluster")
    wanted = min(k, z.select(*[f"z{i}" for i in range(len(FEATURES))]).distinct().count())
    changed = True
    while changed:
        rows = assigned.groupBy("cluster").agg(*[F.avg(f"z{i}").alias(f"c{i}") for i in range(len(FEATURES))]).collect()
        centres = {r["cluster"]: [r[f"c{i}"] for i in range(len(FEATURES))] for r in rows}
        ids = sorted(centres)
        own = F.element_at(F.array(*[_distance(centres[c]) for c in ids]),
                           F.array_position(F.array(*[F.lit(c) for c in ids]), F.col("cluster")).cast("int"))
        if len(centres) < wanted:
            far = assigned.orderBy(own.desc(), "airport").first()
            free = next(c for c in range(k) if c not in centres)
            assigned = assigned.withColumn(
                "cluster", F.when(F.col("airport") == far["airport"], free).otherwise(F.col("cluster"))).checkpoint()
            continue
        # rounding must not send an airport back and forth between equally near centres
        nearest = F.element_at(F.array(*[F.lit(c) for c in ids]), _nearest([centres[c] for c in ids]) + 1)
        nearer = F.least(F.lit(float("inf")), *[_distance(centres[c]) for c in ids]) < own * (1 - 1e-12)
        nxt = assigned.withColumn("next", F.when(nearer, nearest).otherwise(F.col("cluster"))).checkpoint()
        changed = not nxt.where("next <> cluster").isEmpty()
        assigned = nxt.drop("cluster").withColumnRenamed("next", "cluster")
    ids = sorted(r[0] for r in assigned.select("cluster").distinct().collect())
    remap = F.element_at(F.create_map(*[x for j, c in enumerate(ids) for x in (F.lit(c), F.lit(j))]), F.col("cluster"))
    return assigned.select("airport", remap.cast("int").alias("cluster"))


# Reference SQL (DuckDB) of the design aircraft with default parameters, from
# a dense January-December presence grid per (airport, aircraft, year).
def _critical_aircraft_sql() -> str:
    return with_prepared("WITH " + CATEGORY_MAP_CTE_SQL + """,
months AS (SELECT unnest(range(1, 13)) AS month),
pairs AS (SELECT DISTINCT band, year, aircraft, airport FROM band_fact),
grid AS (
    SELECT p.*, m.month, coalesce(f.movements, 0) > 0 AS active_month
    FROM pairs p CROSS JOIN months m
    LEFT JOIN band_fact f ON f.airport = p.airport AND f.aircraft = p.aircraft AND f.year = p.year AND f.month = m.month
),
runs AS (
    SELECT band, year, aircraft, airport, count(*) AS len FROM (
        SELECT *, month - row_number() OVER (PARTITION BY airport, aircraft, year, active_month ORDER BY month) AS seg FROM grid)
    WHERE active_month GROUP BY band, year, aircraft, airport, seg
),
per_airport AS (
    SELECT p.band, p.year, p.aircraft, p.airport,
           EXISTS (SELECT 1 FROM band_fact f WHERE f.airport = p.airport AND f.aircraft = p.aircraft
                   AND f.year = p.year AND f.movements > 0) AS uses,
           coalesce((SELECT max(len) FROM runs r WHERE r.airport = p.airport AND r.aircraft = p.aircraft
                     AND r.year = p.year), 0) >= 6 AS steady
    FROM pairs p
),
constant AS (
    SELECT a.band, a.year, a.aircraft,
           (SELECT count(*) FROM banded b WHERE b.band = a.band AND b.year = a.year) AS band_airports,
           count(*) FILTER (WHERE uses) AS using_airports, count(*) FILTER (WHERE steady) AS steady_airports
    FROM per_airport a GROUP BY a.band, a.year, a.aircraft
),
specs_n AS (
    SELECT upper(regexp_replace(aircraft, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS aircraft,
           max(mtow_kg) AS mtow_kg, max(runway_required) AS runway_required
    FROM aircraft_specs GROUP BY 1
),
cand AS (
    SELECT c.band, c.year, c.aircraft, coalesce(m.category, 'Outros') AS category, s.mtow_kg, s.runway_required,
           c.steady_airports / c.band_airports AS steady_share
    FROM constant c LEFT JOIN cmap m ON c.aircraft = m.aircraft LEFT JOIN specs_n s ON s.aircraft = c.aircraft
    WHERE c.band_airports > 0 AND c.steady_airports / c.band_airports >= 0.1
      AND coalesce(m.category, 'Outros') <= '4F'
)
SELECT band, year, aircraft, category, mtow_kg, runway_required, steady_share FROM (
    SELECT *, row_number() OVER (PARTITION BY band, year
        ORDER BY mtow_kg DESC NULLS LAST, runway_required DESC NULLS LAST, aircraft) AS r FROM cand)
WHERE r = 1
""")


CRITICAL_AIRCRAFT_SQL = _critical_aircraft_sql()
