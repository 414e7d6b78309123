"""Traffic-weighted shares of aircraft types and size categories.

The weighted index of a row is movements x passengers, summed exactly as
``decimal(38,0)`` (row products, not the product of sums). Everything here is
aggregated to (key, month) first — a few hundred types times the months on
file — before any window runs, and the month windows are partitioned by month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyband.domain import OTHER_CATEGORY
from skyband.functions.codes import normalize_code
from skyband.functions.periods import label_of_date, parse_period
from skyband.operators.prepare import with_prepared

WEIGHT = "decimal(38,0)"


def zero() -> Column:
    return F.lit(0).cast(WEIGHT)


def in_pax_range(fact: DataFrame, banded: DataFrame, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Fact rows whose airport-year has lo <= annual_pax <= hi; rows without an airport-year drop."""
    years = banded
    if lo is not None:
        years = years.filter(F.col("annual_pax") >= lo)
    if hi is not None:
        years = years.filter(F.col("annual_pax") <= hi)
    return fact.join(years.select("airport", "year"), ["airport", "year"], "left_semi")


def weighted_value() -> Column:
    """movements x pax of one row, exact."""
    return F.col("movements").cast("decimal(20,0)") * F.col("pax").cast("decimal(20,0)")


def pack_monthly(rows: DataFrame, keys: list[str], value: Column | None = None) -> DataFrame:
    """Per key: monthly sums of ``value`` (default the weighted index) as one array covering the
    key's own first to last month, gaps filled with 0; plus the first and last month.

    Two aggregations and no join: monthly sums, then one row per key whose
    array is filled from a month -> sum map. The array length is bounded by
    the months on file.
    """
    value = weighted_value() if value is None else value
    sums = rows.groupBy(*keys, "month_start").agg(F.sum(value).cast(WEIGHT).alias("weighted"))
    per_key = sums.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("month_start", "weighted"))).alias("by_month"),
        F.min("month_start").alias("first"),
        F.max("month_start").alias("last"),
    )
    months = F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))
    return per_key.select(
        *keys, "first", "last",
        F.transform(months, lambda m: F.coalesce(F.element_at("by_month", m), zero())).alias("values"),
    )


def unpack_monthly(packed: DataFrame, keys: list[str], name: str = "weighted") -> DataFrame:
    """Long rows (keys, month_start, value) of a packed series."""
    return packed.select(*keys, "first", F.posexplode("values").alias("i", name)).select(
        *keys, F.add_months("first", F.col("i")).alias("month_start"), name
    )


def monthly_series(rows: DataFrame, keys: list[str], value: Column | None = None) -> DataFrame:
    """Per key: monthly sums gap-filled with 0 between that key's own first and last month."""
    return unpack_monthly(pack_monthly(rows, keys, value), keys)


def weighted_monthly_series(fact: DataFrame, banded: DataFrame, lo=None, hi=None) -> DataFrame:
    """Monthly weighted index per aircraft type, gap-filled within each type's span."""
    return monthly_series(in_pax_range(fact, banded, lo, hi), ["aircraft"])


def union_months(series: DataFrame) -> list:
    """Distinct months of all series, in order (bounded by the months on file)."""
    return [r[0] for r in series.select("month_start").distinct().orderBy("month_start").collect()]


def share_history(series: DataFrame, key: str, months: list, start=None, end=None,
                  value: str = "weighted") -> DataFrame:
    """Every key on the union of months: value (0 where missing) and its share of the month's total.

    Each key row is expanded locally against the driver-side month list; the
    month totals are a window partitioned by month.
    """
    keys = series.select(key).distinct()
    grid = keys.select(key, F.explode(F.array(*[F.lit(m) for m in months])).alias("month_start"))
    filled = grid.join(series.select(key, "month_start", value), [key, "month_start"], "left").select(
        key, "month_start", F.coalesce(value, F.lit(0).cast(series.schema[value].dataType)).alias(value)
    )
    total = F.sum(F.col(value).cast("double")).over(Window.partitionBy("month_start"))
    out = filled.select(
        key, "month_start", value,
        F.when(total != 0, F.col(value).cast("double") / total).otherwise(F.lit(0.0)).alias("share"),
    )
    return trim_period(out, start, end)


def mark_forecasts(shares: DataFrame, values: DataFrame, key: str, cutoff, category_map: DataFrame | None = None) -> DataFrame:
    """``shares`` with ``is_forecast``: whether the month's value of the key is, or includes, a forecast.

    A series that ended early has forecasts in months that others show as
    history. Months after ``cutoff`` without a value count as forecast.
    """
    marks = values.select("aircraft", "month_start", F.col("is_forecast").cast("int").alias("forecasts"))
    if category_map is not None:
        marks = category_series(marks, category_map, "forecasts")
    marks = marks.select(key, "month_start", (F.col("forecasts") > 0).alias("is_forecast"))
    return shares.join(marks, [key, "month_start"], "left").withColumn(
        "is_forecast", F.coalesce("is_forecast", F.col("month_start") > F.lit(cutoff))) \
        .select(*shares.columns, "is_forecast")


def trim_period(df: DataFrame, start=None, end=None) -> DataFrame:
    """Keep months in [start, end], given as dates or month labels; done after shares and relevance are computed."""
    month = lambda value: F.coalesce(parse_period(F.lit(str(value))), F.lit(str(value)).try_cast("date"))
    if start is not None:
        df = df.filter(F.col("month_start") >= month(start))
    if end is not None:
        df = df.filter(F.col("month_start") <= month(end))
    return df


def relevant_keys(shares: DataFrame, key: str, threshold: float = 0.0001, cutoff=None) -> DataFrame:
    """Keys whose largest share up to the cutoff reaches the threshold (shares not renormalised)."""
    s = shares if cutoff is None else shares.filter(F.col("month_start") <= F.lit(cutoff).cast("date"))
    return s.groupBy(key).agg(F.max("share").alias("max_share")).filter(F.col("max_share") >= threshold)


def category_series(series: DataFrame, category_map: DataFrame, value: str = "weighted") -> DataFrame:
    """Sum the aircraft series of each month by mapped category (``Outros`` when unmapped)."""
    cats = F.broadcast(category_map.select("aircraft", F.col("category").alias("mapped")))
    tagged = series.join(cats, "aircraft", "left").withColumn("category", F.coalesce("mapped", F.lit(OTHER_CATEGORY)))
    dtype = series.schema[value].dataType
    return tagged.groupBy("category", "month_start").agg(F.sum(value).cast(dtype).alias(value))


def pick_largest(totals: DataFrame, key: str, value: str, flag: str) -> DataFrame:
    """One row: among rows with ``flag``, the key with the largest value (ties: smaller key),
    and its share of the value over all rows; ``N/A`` and 0 when there is none."""
    best = totals.agg(
        F.min_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")),
                 F.when(F.col(flag), F.struct((-F.col(value)).alias("neg"), F.col(key).alias("k")))).alias("best"),
        F.sum(value).alias("total"),
    )
    v = F.col("best.v")
    return best.select(
        F.coalesce(F.col("best.k"), F.lit("N/A")).alias(key),
        F.coalesce(v, zero()).cast(totals.schema[value].dataType).alias(value),
        F.when(v.isNotNull() & (F.col("total") != 0), v.cast("double") / F.col("total").cast("double"))
        .otherwise(F.lit(0.0)).alias("share"),
    )


def representative_aircraft(series: DataFrame, relevant: DataFrame) -> DataFrame:
    """Relevant type with the largest weighted total and its share of all types' total."""
    totals = series.groupBy("aircraft").agg(F.sum("weighted").cast(WEIGHT).alias("weighted"))
    flagged = totals.join(relevant.select("aircraft", F.lit(True).alias("relevant")), "aircraft", "left").withColumn(
        "relevant", F.coalesce("relevant", F.lit(False))
    )
    return pick_largest(flagged, "aircraft", "weighted", "relevant")


def specs_by_type(specs: DataFrame) -> DataFrame:
    """One row per normalised type: largest seats (null as 0), mtow and runway of its specs rows."""
    return specs.groupBy(normalize_code("aircraft").alias("aircraft")).agg(
        F.max(F.coalesce("seats", F.lit(0))).cast("long").alias("seats"),
        F.max("mtow_kg").cast("long").alias("mtow_kg"),
        F.max("runway_required").cast("long").alias("runway_required"),
    )


def largest_aircraft(relevant: DataFrame, specs: DataFrame) -> DataFrame:
    """Relevant type with the most seats (ties: smaller code); ``N/A`` and 0 when none."""
    cand = relevant.select("aircraft").join(specs_by_type(specs), "aircraft", "inner")
    best = cand.agg(F.min_by(F.struct("aircraft", "seats"), F.struct((-F.col("seats")).alias("s"), "aircraft")).alias("b"))
    return best.select(
        F.coalesce(F.col("b.aircraft"), F.lit("N/A")).alias("aircraft"),
        F.coalesce(F.col("b.seats"), F.lit(0)).cast("long").alias("seats"),
    )


def representative_category(rows: DataFrame, relevant_categories: DataFrame, category_map: DataFrame,
                            by: str = "stored") -> DataFrame:
    """Largest weighted group among rows whose mapped category is relevant.

    Groups are the stored category of the row (``by="stored"``) or the mapped
    one (``by="mapped"``); null stored categories form no group. The share is
    over the weighted total of all rows.
    """
    cats = F.broadcast(category_map.select("aircraft", F.col("category").alias("mapped")))
    tagged = rows.join(cats, "aircraft", "left").select(
        F.coalesce("mapped", F.lit(OTHER_CATEGORY)).alias("mapped"),
        F.col("category").alias("stored"),
        weighted_value().alias("w"),
    )
    rel = relevant_categories.select(F.col("category").alias("mapped"), F.lit(True).alias("is_rel"))
    flagged = tagged.join(F.broadcast(rel), "mapped", "left")
    group = F.col("stored") if by == "stored" else F.col("mapped")
    per_group = flagged.groupBy(group.alias("category")).agg(
        F.sum(F.when(F.col("is_rel"), F.col("w"))).cast(WEIGHT).alias("rel_w"),
        F.sum("w").cast(WEIGHT).alias("all_w"),
    )
    best = per_group.agg(
        F.min_by(F.struct(F.col("category").alias("k"), F.col("rel_w").alias("v")),
                 F.when(F.col("category").isNotNull() & F.col("rel_w").isNotNull(),
                        F.struct((-F.col("rel_w")).alias("neg"), F.col("category").alias("k")))).alias("best"),
        F.sum("all_w").alias("total"),
    )
    v = F.col("best.v")
    return best.select(
        F.coalesce(F.col("best.k"), F.lit("N/A")).alias("category"),
        F.coalesce(v, zero()).cast(WEIGHT).alias("weighted"),
        F.when(v.isNotNull() & (F.col("total") != 0), v.cast("double") / F.col("total").cast("double"))
        .otherwise(F.lit(0.0)).alias("share"),
    )


def highest_category(relevant_categories: DataFrame) -> DataFrame:
    """The greatest relevant category in string order (``Outros`` beats ``4F``); ``N/A`` when none."""
    return relevant_categories.agg(F.coalesce(F.max("category"), F.lit("N/A")).alias("category"))


def share_matrix(shares: DataFrame, key: str, keys: list[str]) -> DataFrame:
    """Wide month x key table of shares (the keys are a bounded relevant set)."""
    labelled = shares.withColumn("period", label_of_date("month_start"))
    wide = labelled.groupBy("period").pivot(key, keys).agg(F.first("share"))
    return wide.select("period", *[F.coalesce(F.col(f"`{k}`"), F.lit(0.0)).alias(k) for k in keys]).orderBy("period")


# Reference SQL (DuckDB) of the weighted series and shares with default parameters.
_SERIES_CTE = """
WITH sums AS (
    SELECT aircraft, month_start, sum(CAST(movements AS HUGEINT) * CAST(pax AS HUGEINT)) AS w
    FROM fact WHERE EXISTS (SELECT 1 FROM banded b WHERE b.airport = fact.airport AND b.year = fact.year)
    GROUP BY ALL
),
spans AS (SELECT aircraft, min(month_start) AS a, max(month_start) AS b FROM sums GROUP BY aircraft),
series AS (
    SELECT s.aircraft, CAST(g.m AS DATE) AS month_start, CAST(coalesce(x.w, 0) AS DECIMAL(38, 0)) AS weighted
    FROM spans s, LATERAL (SELECT unnest(generate_series(s.a, s.b, INTERVAL 1 MONTH)) AS m) g
    LEFT JOIN sums x ON x.aircraft = s.aircraft AND x.month_start = CAST(g.m AS DATE)
),
months AS (SELECT DISTINCT month_start FROM series),
grid AS (
    SELECT k.aircraft, m.month_start, coalesce(s.weighted, 0) AS weighted
    FROM (SELECT DISTINCT aircraft FROM series) k CROSS JOIN months m
    LEFT JOIN series s ON s.aircraft = k.aircraft AND s.month_start = m.month_start
),
shares AS (
    SELECT aircraft, month_start, CAST(weighted AS DECIMAL(38, 0)) AS weighted,
           CASE WHEN sum(CAST(weighted AS DOUBLE)) OVER (PARTITION BY month_start) = 0 THEN 0.0
                ELSE CAST(weighted AS DOUBLE) / sum(CAST(weighted AS DOUBLE)) OVER (PARTITION BY month_start) END AS share
    FROM grid
),
relevant AS (SELECT aircraft, max(share) AS max_share FROM shares GROUP BY aircraft HAVING max(share) >= 0.0001)
"""

WEIGHTED_MONTHLY_SERIES_SQL = with_prepared(_SERIES_CTE + "SELECT * FROM series")


def series_sql(body: str) -> str:
    """Reference SQL of a query over the per-type weighted series (CTE ``series``)."""
    return with_prepared(_SERIES_CTE + "," + body.strip().removeprefix("WITH"))
AIRCRAFT_SHARE_HISTORY_SQL = with_prepared(_SERIES_CTE + "SELECT * FROM shares")
RELEVANT_AIRCRAFT_SQL = with_prepared(_SERIES_CTE + "SELECT * FROM relevant")
REPRESENTATIVE_AIRCRAFT_SQL = with_prepared(_SERIES_CTE + """,
totals AS (SELECT aircraft, sum(weighted) AS w FROM series GROUP BY aircraft),
best AS (
    SELECT t.aircraft, t.w FROM totals t JOIN relevant r USING (aircraft) ORDER BY t.w DESC, t.aircraft LIMIT 1
)
SELECT coalesce((SELECT aircraft FROM best), 'N/A') AS aircraft,
       CAST(coalesce((SELECT w FROM best), 0) AS DECIMAL(38, 0)) AS weighted,
       CASE WHEN (SELECT sum(w) FROM totals) = 0 OR (SELECT w FROM best) IS NULL THEN 0.0
            ELSE CAST((SELECT w FROM best) AS DOUBLE) / CAST((SELECT sum(w) FROM totals) AS DOUBLE) END AS share
""")


CATEGORY_MAP_CTE_SQL = """
builtin_map AS (
    SELECT * FROM (VALUES ('C208', '1B'), ('B190', '2B'), ('CRJ2', '3B'), ('E145', '3B'), ('ATR', '2C'),
        ('A20N', '3C'), ('A319', '3C'), ('B736', '3C'), ('E295', '3C'), ('IL76', '3D'),
        ('A21N', '4C'), ('A320', '4C'), ('A321', '4C'), ('B38M', '4C'), ('B39M', '4C'), ('B722', '4C'),
        ('B733', '4C'), ('B734', '4C'), ('B737', '4C'), ('B738', '4C'), ('B739', '4C'), ('E190', '4C'),
        ('E195', '4C'), ('A30B', '4D'), ('B703', '4D'), ('B753', '4D'), ('B762', '4D'), ('B763', '4D'),
        ('B764', '4D'), ('L101', '4D'), ('MD11', '4D'), ('T204', '4D'), ('A332', '4E'), ('A333', '4E'),
        ('A339', '4E'), ('A342', '4E'), ('A343', '4E'), ('A345', '4E'), ('A346', '4E'), ('A359', '4E'),
        ('A35K', '4E'), ('B743', '4E'), ('B744', '4E'), ('B772', '4E'), ('B773', '4E'), ('B77L', '4E'),
        ('B77W', '4E'), ('B788', '4E'), ('B789', '4E'), ('B78X', '4E'), ('A124', '4F'), ('A388', '4F'),
        ('B748', '4F')) AS t(aircraft, category)
),
spec_map AS (
    SELECT upper(regexp_replace(aircraft, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS aircraft, max(category) AS category
    FROM aircraft_specs WHERE category IS NOT NULL GROUP BY 1
),
cmap AS (
    SELECT coalesce(s.aircraft, b.aircraft) AS aircraft, coalesce(s.category, b.category) AS category
    FROM builtin_map b FULL JOIN spec_map s ON b.aircraft = s.aircraft
)
"""

_CATEGORY_SHARES_CTE = CATEGORY_MAP_CTE_SQL + """,
cat_series AS (
    SELECT coalesce(c.category, 'Outros') AS category, s.month_start, sum(s.weighted) AS weighted
    FROM series s LEFT JOIN cmap c ON s.aircraft = c.aircraft GROUP BY ALL
),
cat_grid AS (
    SELECT k.category, m.month_start, coalesce(s.weighted, 0) AS weighted
    FROM (SELECT DISTINCT category FROM cat_series) k CROSS JOIN months m
    LEFT JOIN cat_series s ON s.category = k.category AND s.month_start = m.month_start
),
cat_shares AS (
    SELECT category, month_start, CAST(weighted AS DECIMAL(38, 0)) AS weighted,
           CASE WHEN sum(CAST(weighted AS DOUBLE)) OVER (PARTITION BY month_start) = 0 THEN 0.0
                ELSE CAST(weighted AS DOUBLE) / sum(CAST(weighted AS DOUBLE)) OVER (PARTITION BY month_start) END AS share
    FROM cat_grid
),
rel_cats AS (SELECT category FROM cat_shares GROUP BY category HAVING max(share) >= 0.0001)
"""

CATEGORY_SHARE_HISTORY_SQL = series_sql(_CATEGORY_SHARES_CTE + "SELECT * FROM cat_shares")

HIGHEST_CATEGORY_SQL = series_sql(_CATEGORY_SHARES_CTE + "SELECT coalesce(max(category), 'N/A') AS category FROM rel_cats")

REPRESENTATIVE_CATEGORY_SQL = series_sql(_CATEGORY_SHARES_CTE + """,
rows_w AS (
    SELECT f.category AS stored, coalesce(c.category, 'Outros') AS mapped,
           CAST(f.movements AS HUGEINT) * CAST(f.pax AS HUGEINT) AS w
    FROM fact f LEFT JOIN cmap c ON f.aircraft = c.aircraft
    WHERE EXISTS (SELECT 1 FROM banded b WHERE b.airport = f.airport AND b.year = f.year)
),
groups AS (
    SELECT stored AS category, sum(w) AS w FROM rows_w
    WHERE mapped IN (SELECT category FROM rel_cats) AND stored IS NOT NULL GROUP BY stored
),
best AS (SELECT category, w FROM groups ORDER BY w DESC, category LIMIT 1)
SELECT coalesce((SELECT category FROM best), 'N/A') AS category,
       CAST(coalesce((SELECT w FROM best), 0) AS DECIMAL(38, 0)) AS weighted,
       CASE WHEN (SELECT w FROM best) IS NULL OR (SELECT sum(w) FROM rows_w) = 0 THEN 0.0
            ELSE CAST((SELECT w FROM best) AS DOUBLE) / CAST((SELECT sum(w) FROM rows_w) AS DOUBLE) END AS share
""")

LARGEST_AIRCRAFT_SQL = series_sql("""
specs_n AS (
    SELECT upper(regexp_replace(aircraft, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS aircraft, max(coalesce(seats, 0)) AS seats
    FROM aircraft_specs GROUP BY 1
),
best AS (
    SELECT s.aircraft, s.seats FROM specs_n s JOIN relevant r ON r.aircraft = s.aircraft
    ORDER BY s.seats DESC, s.aircraft LIMIT 1
)
SELECT coalesce((SELECT aircraft FROM best), 'N/A') AS aircraft, CAST(coalesce((SELECT seats FROM best), 0) AS BIGINT) AS seats
""")
