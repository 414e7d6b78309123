"""Where to draw the limits of size bands, and what tells neighbouring bands apart.

Airports are reduced to counts before anything is decided: for new limits, to
the airports of each take-off weight between two possible limits, and for the
comparison of bands, to the airports of each value. Both tables stay small
however many airports there are.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyband.domain import band_label
from skyband.functions.codes import normalize_code
from skyband.operators.prepare import with_prepared
from skyband.operators.shares import CATEGORY_MAP_CTE_SQL, specs_by_type

#: Readable limits are these times a power of ten, from a thousand up.
STEPS = (1, 1.5, 2, 3, 4, 5, 6, 7, 8, 9)
PEAK_MEASURES = ("php_simultaneous", "php_boarding", "php_disembarking")


def readable_limits(largest: float) -> list[float]:
    """All readable limits up to ``largest``."""
    powers = range(3, max(3, int(math.log10(max(largest, 1))) + 1) + 1)
    return [limit for power in powers for step in STEPS if (limit := step * 10.0 ** power) <= largest]


def best_cuts(cells: list[dict[float, int]], most: int, least: int) -> list[int]:
    """Cuts before some of the ``cells`` that leave the least spread within the parts.

    Each cell counts its members by value. At most ``most`` cuts make parts of
    at least ``least`` members. Spreads equal to six decimals count as equal;
    then fewer cuts win, and after that the smaller first cut, second cut and
    so on.
    """
    middle = math.fsum(v * n for cell in cells for v, n in cell.items()) / max(1, sum(n for cell in cells for n in cell.values()))
    count, total, square = ([0, *accumulate(math.fsum(n * (v - middle) ** power for v, n in cell.items()) for cell in cells)]
                            for power in (0, 1, 2))

    def spread(i: int, j: int) -> float:
        n = count[j] - count[i]
        return max(0.0, square[j] - square[i] - (total[j] - total[i]) ** 2 / n) if n >= max(least, 1) else math.inf

    end = len(cells)
    rest = [[spread(i, end) for i in range(end)]]
    rest[0][0] = spread(0, end) if count[end] >= least else max(0.0, square[end])
    for _ in range(most):
        rest.append([min((spread(i, c) + rest[-1][c] for c in range(i + 1, end)), default=math.inf) for i in range(end)])
    target = min(round(row[0], 6) if row[0] < math.inf else row[0] for row in rest)
    left = next(k for k, row in enumerate(rest) if row[0] < math.inf and round(row[0], 6) == target)
    cuts, at, before = [], 0, 0.0
    while left:
        left -= 1
        options = ((c, before + spread(at, c)) for c in range(at + 1, end))
        at, before = next((c, s) for c, s in options if s + rest[left][c] < math.inf and round(s + rest[left][c], 6) == target)
        cuts.append(at)
    return cuts


def derive_band_limits(banded: DataFrame, own: DataFrame, specs: DataFrame, year: int = 2024, max_limits: int = 10,
                       min_airports: int = 4) -> DataFrame:
    """Bands whose airports need similar aircraft, with the commonest type of each.

    ``own`` holds the heaviest type that each airport uses steadily in each
    year (``airport``, ``year``, ``aircraft``). The limits chosen are readable
    ones with the least spread of ln(take-off weight) within the bands. Airports
    without such a type or its weight take no part; none at all give no rows.
    """
    weights = specs_by_type(specs).where("mtow_kg > 0").select("aircraft", "mtow_kg")
    airports = banded.where((F.col("year") == year) & (F.col("annual_pax") >= 0)).join(own, ["airport", "year"]) \
        .join(F.broadcast(weights), "aircraft").select("annual_pax", "aircraft", "mtow_kg").checkpoint()
    limits = readable_limits(airports.agg(F.max("annual_pax")).first()[0] or 0.0)
    cells: list[dict[float, int]] = [{} for _ in range(len(limits) + 1)]
    for r in airports.groupBy(_limits_reached(limits).alias("cell"), "mtow_kg").count().collect():
        cells[r["cell"]][math.log(r["mtow_kg"])] = r["count"]
    chosen = [limits[cut - 1] for cut in best_cuts(cells, max_limits, min_airports)] if any(cells) else []
    users = airports.groupBy(_limits_reached(chosen).alias("band_idx"), "aircraft").agg(F.count(F.lit(1)).alias("users"))
    bands = users.groupBy("band_idx").agg(
        F.sum("users").alias("airports"), F.min(F.struct((-F.col("users")).alias("order"), "aircraft", "users")).alias("commonest"))
    at = F.col("band_idx") + 1
    of_band = lambda values, kind: F.element_at(F.array(*(F.lit(v).cast(kind) for v in values)), at)
    return bands.select(
        of_band(map(band_label, range(len(chosen) + 1)), "string").alias("band"), "band_idx",
        of_band([0.0, *chosen], "double").alias("lower"), of_band([*chosen, None], "double").alias("upper"),
        "airports", "commonest.aircraft", "commonest.users")


def _limits_reached(limits: list[float]) -> Column:
    """How many of the limits the yearly passengers reach."""
    return sum((F.when(F.col("annual_pax") >= limit, 1).otherwise(0) for limit in limits), F.lit(0))


def band_separators(banded: DataFrame, peaks: DataFrame, own: DataFrame, specs: DataFrame) -> DataFrame:
    """How far each measure sets the airports of neighbouring bands apart, per year.

    Measures are the peak-hour passengers and the take-off weight of the type
    that an airport uses steadily (``own``). ``separation`` is the share of
    pairs, one airport from each band, in which the upper band's airport has
    the larger value, equal values counting half. It is exact: airports are
    counted by value, and one pass over the values adds up the pairs.
    """
    peak = peaks.groupBy(normalize_code("airport").alias("airport"), "year").agg(*(F.max(c).alias(c) for c in PEAK_MEASURES))
    weight = own.join(F.broadcast(specs_by_type(specs)), "aircraft").select("airport", "year", "mtow_kg")
    years = banded.where("band_idx is not null").select("airport", "year", "band_idx") \
        .join(peak, ["airport", "year"], "left").join(weight, ["airport", "year"], "left")
    measures = F.explode(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                                   for c in (*PEAK_MEASURES, "mtow_kg"))))
    values = years.select("year", "band_idx", measures.alias("m")).select("year", "band_idx", "m.*") \
        .where("value is not null and not isnan(value)").groupBy("year", "measure", "band_idx", "value").count()
    # every band is the lower one of a pair and the upper one of another
    pairs = values.withColumn("pair", F.explode(F.array("band_idx", F.col("band_idx") - 1)))
    lower = F.when(F.col("pair") == F.col("band_idx"), F.col("count")).otherwise(0)
    sides = pairs.groupBy("year", "measure", "pair", "value").agg(F.sum(lower).alias("low"), F.sum(F.col("count") - lower).alias("high"))
    below = F.sum("low").over(Window.partitionBy("year", "measure", "pair").orderBy("value")
                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    won = sides.withColumn("doubled", F.col("high") * (2 * below - F.col("low")))
    result = won.groupBy("year", "measure", "pair").agg(*(F.sum(c).alias(c) for c in ("low", "high", "doubled"))) \
        .where("low > 0 and high > 0").withColumn("separation", F.col("doubled") / (2.0 * F.col("low") * F.col("high")))
    names = banded.where("band_idx is not null").select("band_idx", "band").distinct()
    order = Window.partitionBy("year", "pair").orderBy(F.desc(F.round("separation", 6)), "measure")
    return result.join(F.broadcast(names.select(F.col("band_idx").alias("pair"), F.col("band").alias("lower_band"))), "pair") \
        .join(F.broadcast(names.select((F.col("band_idx") - 1).alias("pair"), F.col("band").alias("upper_band"))), "pair") \
        .select("year", "lower_band", "upper_band", "measure", F.col("low").alias("lower_airports"),
                F.col("high").alias("upper_airports"), "separation", F.row_number().over(order).alias("rank"))


# Reference SQL (DuckDB): the heaviest type in steady use at each airport, by a
# dense grid of months, and the comparison of all pairs of airports.
OWN_AIRCRAFT_CTE_SQL = CATEGORY_MAP_CTE_SQL + r""",
weights AS (
    SELECT upper(regexp_replace(aircraft, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS aircraft,
           max(mtow_kg) AS mtow_kg, max(runway_required) AS runway_required FROM aircraft_specs GROUP BY 1
),
steady AS (
    SELECT DISTINCT a.airport, a.year, a.aircraft FROM fact a JOIN fact b
      ON a.airport = b.airport AND a.year = b.year AND a.aircraft = b.aircraft AND b.month BETWEEN a.month AND a.month + 5
    WHERE b.movements > 0 GROUP BY a.airport, a.year, a.aircraft, a.month HAVING count(DISTINCT b.month) = 6
),
own AS (
    SELECT airport, year, arg_min(aircraft, (-coalesce(mtow_kg, -1), -coalesce(runway_required, -1), aircraft)) AS aircraft
    FROM steady LEFT JOIN cmap USING (aircraft) LEFT JOIN weights USING (aircraft)
    WHERE coalesce(category, 'Outros') <= '4F' GROUP BY airport, year
)
"""

BAND_SEPARATORS_SQL = with_prepared("WITH " + OWN_AIRCRAFT_CTE_SQL + r""",
peak AS (
    SELECT upper(regexp_replace(airport, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS airport, year, max(php_simultaneous) AS s,
           max(php_boarding) AS b, max(php_disembarking) AS d FROM airport_peaks GROUP BY 1, 2
),
measured AS (
    SELECT year, band, band_idx, unnest([('php_simultaneous', s), ('php_boarding', b), ('php_disembarking', d),
                                         ('mtow_kg', CAST(mtow_kg AS DOUBLE))]) AS m
    FROM banded LEFT JOIN peak USING (airport, year) LEFT JOIN own USING (airport, year) LEFT JOIN weights USING (aircraft)
    WHERE band_idx IS NOT NULL
),
v AS (SELECT year, band, band_idx, m[1] AS measure, m[2] AS value FROM measured WHERE m[2] IS NOT NULL),
pairs AS (
    SELECT l.year, l.band AS lower_band, u.band AS upper_band, l.measure,
           avg(CASE WHEN u.value > l.value THEN 1 WHEN u.value = l.value THEN 0.5 ELSE 0 END) AS separation
    FROM v l JOIN v u ON l.year = u.year AND l.measure = u.measure AND u.band_idx = l.band_idx + 1 GROUP BY ALL
),
n AS (SELECT year, band, measure, count(*) AS n FROM v GROUP BY ALL)
SELECT p.year, lower_band, upper_band, p.measure, l.n AS lower_airports, u.n AS upper_airports, separation,
       row_number() OVER (PARTITION BY p.year, lower_band ORDER BY round(separation, 6) DESC, p.measure) AS rank
FROM pairs p JOIN n l ON l.year = p.year AND l.band = lower_band AND l.measure = p.measure
JOIN n u ON u.year = p.year AND u.band = upper_band AND u.measure = p.measure
""")
