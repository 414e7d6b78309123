"""Presence of aircraft types at airports over the calendar: runs, gaps and detail.

Runs and gaps come straight from the sparse fact with gaps-and-islands
windows: the calendar (distinct months, a small bounded list) is numbered
1..n and broadcast; within a pair, ``index - row_number()`` is constant
along a run. Every window is partitioned by (airport, aircraft), and a pair
holds at most one row per calendar month, so no task ever sees more than
the calendar length per pair. No dense pair x month grid is built except
where the output itself is that grid.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyband.domain import ABSENT, PRESENT
from skyband.functions.codes import pair_key
from skyband.functions.periods import label_of_date
from skyband.operators.prepare import with_prepared

PAIR = ["airport", "aircraft"]
METRICS = ("max_run", "min_run", "mean_run", "max_gap", "min_gap", "mean_gap")
OPERATORS = {
    ">": lambda c, v: c > v,
    "<": lambda c, v: c < v,
    "=": lambda c, v: c == v,
    ">=": lambda c, v: c >= v,
    "<=": lambda c, v: c <= v,
}
DEFAULT_CONDITIONS = (
    ("max_run", ">=", 1), ("min_run", ">=", 1), ("mean_run", ">=", 1),
    ("max_gap", ">=", 0), ("min_gap", ">=", 0), ("mean_gap", ">=", 0),
)


def calendar_frame(spark, months: list) -> DataFrame:
    """The calendar list numbered 1..n as a small DataFrame (broadcast in joins)."""
    return spark.createDataFrame([(m, i + 1) for i, m in enumerate(months)], "month_start date, idx int")


def calendar_months(fact: DataFrame) -> list:
    """The calendar as a driver-side list of dates; bounded by the number of months on file."""
    return [r[0] for r in fact.select("month_start").distinct().orderBy("month_start").collect()]


def _codes(codes: str | Iterable[str]) -> list[str]:
    return [c.strip().upper() for c in ([codes] if isinstance(codes, str) else codes)]


def select_pairs(fact: DataFrame, airports: str | Iterable[str] | None = None,
                 aircraft: str | Iterable[str] | None = None) -> DataFrame:
    """Narrow the fact to one code or a list of them; None means all, an empty list means none."""
    out = fact
    if airports is not None:
        out = out.filter(F.col("airport").isin(_codes(airports)))
    if aircraft is not None:
        out = out.filter(F.col("aircraft").isin(_codes(aircraft)))
    return out


def presence_sets(fact: DataFrame, airports=None, aircraft=None) -> DataFrame:
    """Per pair: sorted distinct month labels in which it has a row, and their number."""
    pairs = select_pairs(fact, airports, aircraft)
    out = pairs.groupBy(*PAIR).agg(F.array_sort(F.collect_set(label_of_date("month_start"))).alias("periods"))
    return out.select(*PAIR, "periods", F.size("periods").alias("n_periods"))


def presence_streaks(fact: DataFrame, months: list, airports=None, aircraft=None) -> DataFrame:
    """Per pair: largest, smallest and mean run of present months and of gaps over the calendar.

    Leading and trailing gaps count; a pair present every month has all gap
    statistics 0. Runs plus gaps add up to the calendar length.
    """
    cal = calendar_frame(fact.sparkSession, months)
    n = F.lit(len(months))
    # the analysis fact holds one row per (airport, aircraft, month): no de-duplication needed
    present = select_pairs(fact, airports, aircraft).select(*PAIR, "month_start")
    indexed = present.join(F.broadcast(cal), "month_start", "inner")
    w = Window.partitionBy(*PAIR).orderBy("idx")
    stepped = indexed.select(
        *PAIR, "idx",
        (F.col("idx") - F.coalesce(F.lag("idx").over(w), F.lit(0)) - 1).alias("gap_before"),
        (F.col("idx") - F.row_number().over(w)).alias("island"),
    )
    runs = stepped.groupBy(*PAIR, "island").agg(
        F.count(F.lit(1)).alias("run"),
        F.max("idx").alias("run_end"),
        F.min_by("gap_before", "idx").alias("gap_before"),
    )
    per_pair = runs.groupBy(*PAIR).agg(
        F.max("run").alias("max_run"),
        F.min("run").alias("min_run"),
        F.avg("run").alias("mean_run"),
        F.sum("run").alias("present"),
        F.max("run_end").alias("last"),
        F.max("gap_before").alias("max_inner_gap"),
        F.min(F.when(F.col("gap_before") > 0, F.col("gap_before"))).alias("min_inner_gap"),
        F.count(F.when(F.col("gap_before") > 0, True)).alias("inner_gaps"),
    )
    trailing = n - F.col("last")
    gaps = F.col("inner_gaps") + F.when(trailing > 0, 1).otherwise(0)
    return per_pair.select(
        *PAIR,
        F.col("max_run").cast("long").alias("max_run"),
        F.col("min_run").cast("long").alias("min_run"),
        F.col("mean_run").cast("double").alias("mean_run"),
        F.greatest(F.col("max_inner_gap"), trailing).cast("long").alias("max_gap"),
        F.coalesce(F.least(F.col("min_inner_gap"), F.when(trailing > 0, trailing)), F.lit(0)).cast("long").alias("min_gap"),
        F.when(gaps > 0, (n - F.col("present")) / gaps).otherwise(F.lit(0.0)).alias("mean_gap"),
    )


def filter_streaks(streaks: DataFrame, conditions=DEFAULT_CONDITIONS) -> DataFrame:
    """Pairs meeting every (metric, operator, value) condition, ANDed; at most one per metric."""
    seen = set()
    predicate = F.lit(True)
    for metric, op, value in conditions:
        if metric not in METRICS:
            raise ValueError(f"unknown metric {metric!r}")
        if op not in OPERATORS:
            raise ValueError(f"unknown operator {op!r}")
        if metric in seen:
            raise ValueError(f"more than one condition on {metric!r}")
        seen.add(metric)
        predicate = predicate & OPERATORS[op](F.col(metric), F.lit(value))
    return streaks.filter(predicate)


def presence_summary(kept: DataFrame, months: list) -> DataFrame:
    """One row: kept airports, types and pairs, and the calendar's length, first and last month."""
    first = months[0].strftime("%Y-%m") if months else None
    last = months[-1].strftime("%Y-%m") if months else None
    return kept.agg(
        F.count_distinct("airport").alias("airports"),
        F.count_distinct("aircraft").alias("aircraft"),
        F.count(F.lit(1)).alias("pairs"),
    ).select(
        "airports", "aircraft", "pairs",
        F.lit(len(months)).cast("long").alias("periods"),
        F.lit(first).cast("string").alias("first_period"),
        F.lit(last).cast("string").alias("last_period"),
    )


def streak_summary(kept: DataFrame) -> DataFrame:
    """One row: kept pairs, their airports, the longest run and the unweighted mean of mean runs."""
    return kept.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("airport").alias("airports"),
        F.coalesce(F.max("max_run"), F.lit(0)).cast("long").alias("longest_run"),
        F.coalesce(F.avg("mean_run"), F.lit(0.0)).alias("mean_of_mean_runs"),
    )


def presence_long(kept: DataFrame, fact: DataFrame, months: list) -> DataFrame:
    """A 0/1 flag for every kept pair in every calendar month (the grid is the output itself).

    Each kept pair's set of present months (bounded by the calendar) is
    gathered once; the calendar list is then expanded locally per pair and
    the flag read from the set, so the dense grid is never shuffled.
    """
    sets = fact.groupBy(*PAIR).agg(F.collect_set("month_start").alias("present"))
    sets = sets.join(kept.select(*PAIR), PAIR, "left_semi")
    cal = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    grid = sets.select(*PAIR, "present", F.explode(cal).alias("month_start"))
    return grid.select(
        *PAIR,
        label_of_date("month_start").alias("period"),
        pair_key("airport", "aircraft").alias("pair"),
        F.array_contains("present", F.col("month_start")).cast("int").alias("active"),
    )


def pair_detail(kept: DataFrame, fact: DataFrame, airport: str | None = None, aircraft: str | None = None) -> DataFrame:
    """Monthly movements and passengers of the kept pairs, optionally for one airport or one type."""
    rows = fact.join(kept.select(*PAIR), PAIR, "left_semi")
    if airport is not None:
        rows = rows.filter(F.col("airport") == airport.strip().upper())
    if aircraft is not None:
        rows = rows.filter(F.col("aircraft") == aircraft.strip().upper())
    return rows.select(*PAIR, label_of_date("month_start").alias("period"), "movements", "pax")


def pair_detail_summary(detail: DataFrame) -> DataFrame:
    """One row of totals over the pair detail."""
    return detail.agg(
        F.coalesce(F.sum("movements"), F.lit(0)).cast("long").alias("movements"),
        F.coalesce(F.sum("pax"), F.lit(0)).cast("long").alias("pax"),
        F.count_distinct("airport", "aircraft").alias("pairs"),
        F.count_distinct("period").alias("periods"),
    )


def presence_matrix(fact: DataFrame, months: list, airports=None, aircraft=None) -> DataFrame:
    """One row per observed pair, one yes/no column per calendar month (calendar-bounded width)."""
    labels = [m.strftime("%Y-%m") for m in months]
    sets = presence_sets(fact, airports, aircraft)
    return sets.select(
        *PAIR,
        *[F.when(F.array_contains("periods", lab), F.lit(PRESENT)).otherwise(F.lit(ABSENT)).alias(lab) for lab in labels],
    )


def aircraft_continuity(streaks: DataFrame) -> DataFrame:
    """Per type: pairs, longest run, mean of the pairs' longest runs, pairs never absent."""
    return streaks.groupBy("aircraft").agg(
        F.count(F.lit(1)).alias("airports"),
        F.max("max_run").cast("long").alias("longest_run"),
        F.avg("max_run").alias("mean_max_run"),
        F.count(F.when(F.col("max_gap") == 0, True)).alias("always_present"),
    )


# Reference SQL (DuckDB) of the presence view with default parameters: a
# dense pair x calendar grid, split into segments of equal presence.
PRESENCE_STREAKS_SQL = with_prepared("""
WITH cal AS (
    SELECT month_start, row_number() OVER (ORDER BY month_start) AS idx FROM (SELECT DISTINCT month_start FROM fact)
),
pairs AS (SELECT DISTINCT airport, aircraft FROM fact),
seen AS (SELECT DISTINCT airport, aircraft, month_start FROM fact),
grid AS (
    SELECT p.airport, p.aircraft, c.idx, s.month_start IS NOT NULL AS present
    FROM pairs p CROSS JOIN cal c
    LEFT JOIN seen s ON s.airport = p.airport AND s.aircraft = p.aircraft AND s.month_start = c.month_start
),
segs AS (
    SELECT airport, aircraft, present, count(*) AS len FROM (
        SELECT *, idx - row_number() OVER (PARTITION BY airport, aircraft, present ORDER BY idx) AS seg FROM grid)
    GROUP BY airport, aircraft, present, seg
)
SELECT airport, aircraft,
       CAST(max(len) FILTER (WHERE present) AS BIGINT) AS max_run,
       CAST(min(len) FILTER (WHERE present) AS BIGINT) AS min_run,
       CAST(avg(len) FILTER (WHERE present) AS DOUBLE) AS mean_run,
       CAST(coalesce(max(len) FILTER (WHERE NOT present), 0) AS BIGINT) AS max_gap,
       CAST(coalesce(min(len) FILTER (WHERE NOT present), 0) AS BIGINT) AS min_gap,
       CAST(coalesce(avg(len) FILTER (WHERE NOT present), 0) AS DOUBLE) AS mean_gap
FROM segs GROUP BY airport, aircraft
""")

FILTERED_STREAKS_SQL = PRESENCE_STREAKS_SQL

PRESENCE_SETS_SQL = with_prepared("""
SELECT airport, aircraft, list(DISTINCT strftime(month_start, '%Y-%m') ORDER BY strftime(month_start, '%Y-%m')) AS periods,
       CAST(count(DISTINCT month_start) AS INTEGER) AS n_periods
FROM fact GROUP BY airport, aircraft
""")

PRESENCE_SUMMARY_SQL = with_prepared("""
SELECT count(DISTINCT airport) AS airports, count(DISTINCT aircraft) AS aircraft,
       count(DISTINCT (airport, aircraft)) AS pairs, count(DISTINCT month_start) AS periods,
       strftime(min(month_start), '%Y-%m') AS first_period, strftime(max(month_start), '%Y-%m') AS last_period
FROM fact
""")

PRESENCE_LONG_SQL = with_prepared("""
WITH cal AS (SELECT DISTINCT month_start FROM fact),
pairs AS (SELECT DISTINCT airport, aircraft FROM fact),
seen AS (SELECT DISTINCT airport, aircraft, month_start FROM fact)
SELECT p.airport, p.aircraft, strftime(c.month_start, '%Y-%m') AS period, p.airport || '-' || p.aircraft AS pair,
       CAST(CASE WHEN s.month_start IS NULL THEN 0 ELSE 1 END AS INTEGER) AS active
FROM pairs p CROSS JOIN cal c
LEFT JOIN seen s ON s.airport = p.airport AND s.aircraft = p.aircraft AND s.month_start = c.month_start
""")

PAIR_DETAIL_SQL = with_prepared("""
SELECT airport, aircraft, strftime(month_start, '%Y-%m') AS period, movements, pax FROM fact
""")

PAIR_DETAIL_SUMMARY_SQL = with_prepared("""
SELECT CAST(coalesce(sum(movements), 0) AS BIGINT) AS movements, CAST(coalesce(sum(pax), 0) AS BIGINT) AS pax,
       count(DISTINCT (airport, aircraft)) AS pairs, count(DISTINCT month_start) AS periods
FROM fact
""")

STREAK_SUMMARY_SQL = PRESENCE_STREAKS_SQL.replace(
    "SELECT airport, aircraft,\n       CAST(max(len) FILTER (WHERE present) AS BIGINT) AS max_run,",
    "SELECT count(*) AS pairs, count(DISTINCT airport) AS airports, "
    "CAST(coalesce(max(max_run), 0) AS BIGINT) AS longest_run, coalesce(avg(mean_run), 0.0) AS mean_of_mean_runs "
    "FROM (SELECT airport, aircraft,\n       CAST(max(len) FILTER (WHERE present) AS BIGINT) AS max_run,",
).rstrip() + ")"

AIRCRAFT_CONTINUITY_SQL = PRESENCE_STREAKS_SQL.replace(
    "SELECT airport, aircraft,\n       CAST(max(len) FILTER (WHERE present) AS BIGINT) AS max_run,",
    "SELECT aircraft, count(*) AS airports, CAST(max(max_run) AS BIGINT) AS longest_run, avg(max_run) AS mean_max_run, "
    "count(*) FILTER (WHERE max_gap = 0) AS always_present "
    "FROM (SELECT airport, aircraft,\n       CAST(max(len) FILTER (WHERE present) AS BIGINT) AS max_run,",
).rstrip() + ") GROUP BY aircraft"
