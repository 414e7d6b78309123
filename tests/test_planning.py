"""Planning analyses against brute-force versions computed with pandas."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyband.operators.band_design import best_cuts, readable_limits
from skyband.operators.planning import FEATURES, airport_features, cluster_airports, yearly_use
from skyband.operators import planning, shares
from skyband.plans import queries as q
from skyband.plans.pipeline import prepared


def _longest_run(months: set[int]) -> int:
    best = cur = 0
    for m in range(1, 13):
        cur = cur + 1 if m in months else 0
        best = max(best, cur)
    return best


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_constant_use_matches_brute_force(spark, request, which):
    sf001 = request.getfixturevalue(which)
    p = prepared(spark, sf001)
    bf = p.band_fact.select("band", "year", "aircraft", "airport", "month", "movements").toPandas()
    banded = p.banded.toPandas()
    expected = {}
    for (band, year, aircraft), g in bf.groupby(["band", "year", "aircraft"]):
        using = g[g.movements > 0].airport.nunique()
        steady = sum(
            1 for _, a in g.groupby("airport") if _longest_run(set(a[a.movements > 0].month)) >= 6
        )
        band_airports = int(((banded.band == band) & (banded.year == year)).sum())
        expected[(band, year, aircraft)] = (band_airports, using, steady)
    got = {(r.band, r.year, r.aircraft): (r.band_airports, r.using_airports, r.steady_airports)
           for r in q.constant_use(spark, sf001).collect()}
    assert got == expected


def test_critical_aircraft_is_the_heaviest_candidate(spark, sf001):
    constant = q.constant_use(spark, sf001).toPandas()
    crit = q.critical_aircraft(spark, sf001).toPandas()
    cmap = dict((r.aircraft, r.category) for r in q.aircraft_category_map(spark, sf001).collect())
    for _, row in crit.iterrows():
        c = constant[(constant.band == row.band) & (constant.year == row.year)]
        cand = c[(c.steady_airports / c.band_airports >= 0.1)]
        cand = cand[[cmap.get(a, "Outros") <= "4F" for a in cand.aircraft]]
        assert row.aircraft in set(cand.aircraft)
        assert row.steady_share >= 0.1


def test_cluster_result_is_a_kmeans_fixed_point(spark, sf001):
    out = q.cluster_airports(spark, sf001, year=2024, k=5, seed=7).toPandas()
    feats = airport_features(prepared(spark, sf001).banded, prepared(spark, sf001).tables.airport_peaks, 2024).toPandas()
    df = feats.merge(out, on="airport")
    assert len(df) == len(feats) == len(out)
    assert sorted(df.cluster.unique()) == list(range(5))
    z = (df[FEATURES] - df[FEATURES].mean()) / df[FEATURES].std(ddof=0)
    centres = z.groupby(df.cluster).mean()
    d = ((z.to_numpy()[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(df)), df.cluster.to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approximate_reach_is_close_and_exact_when_small(spark, request, which):
    sf001 = request.getfixturevalue(which)
    approx = q.approx_aircraft_reach(spark, sf001).toPandas()
    fact = q.analysis_fact(spark, sf001).toPandas()
    exact = fact[fact.movements > 0].groupby(["aircraft", "year"]).airport.nunique().rename("exact").reset_index()
    df = exact.merge(approx, on=["aircraft", "year"], how="outer")
    assert df.notna().all().all()
    small = df[df.exact <= 100]
    assert (small.airports_approx == small.exact).all()
    assert (np.abs(df.airports_approx - df.exact) <= 0.05 * df.exact).all()


@pytest.mark.parametrize("limits", [(5000, 20000), (100, 1000, 10000, 100000, 1000000, 60000000)])
def test_bands_partition_all_non_negative_passengers(spark, sf001, limits):
    banded = q.banded_airport_years(spark, sf001, limits=limits).toPandas()
    ok = banded[banded.annual_pax >= 0]
    assert ok.band_idx.notna().all()
    bounds = [0.0, *limits, np.inf]
    for _, r in ok.iterrows():
        assert bounds[int(r.band_idx)] <= r.annual_pax < bounds[int(r.band_idx) + 1]
    assert (banded[banded.annual_pax < 0].band == "Indefinido").all()


def _spread(weights: list[float]) -> float:
    return float(np.var(weights) * len(weights)) if weights else 0.0


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(2)
    for _ in range(60):
        cells = [{float(v): int(rng.integers(1, 4)) for v in rng.integers(0, 5, rng.integers(0, 3))} for _ in range(8)]
        most, least, options = int(rng.integers(0, 5)), int(rng.integers(1, 4)), []
        for k in range(most + 1):
            for cuts in combinations(range(1, 8), k):
                parts = [[v for c in cells[a:b] for v, n in c.items() for _ in range(n)] for a, b in zip((0, *cuts), (*cuts, 8))]
                if k == 0 or min(map(len, parts)) >= least:
                    options.append((round(sum(map(_spread, parts)), 6), k, cuts))
        assert tuple(best_cuts(cells, most, least)) == min(options)[2]


def test_readable_limits():
    assert readable_limits(999) == []
    assert readable_limits(12_000) == [1000, 1500, *range(2000, 10_000, 1000), 10_000]


def test_derived_bands_hold_their_airports(spark, sf001):
    own = q.band_scheme_comparison(spark, sf001).where("year = 2024 and annual_pax >= 0 and own_aircraft is not null").toPandas()
    mtow = {r.aircraft: r.mtow_kg for r in shares.specs_by_type(prepared(spark, sf001).tables.aircraft_specs).collect()}
    own = own[[(mtow.get(a) or 0) > 0 for a in own.own_aircraft]]
    rows = sorted(q.derive_band_limits(spark, sf001).collect(), key=lambda r: r.band_idx)
    assert rows[0].lower == 0 and rows[-1].upper is None and [r.lower for r in rows[1:]] == [r.upper for r in rows[:-1]]
    for r in rows:
        mine = own[(own.annual_pax >= r.lower) & (own.annual_pax < (r.upper or np.inf))].own_aircraft
        counts = mine.value_counts()
        assert (r.airports, r.users, r.aircraft) == (len(mine), counts.max(), min(counts[counts == counts.max()].index))
        assert r.airports >= 4


def test_runway_plan_follows_the_forecast_band(spark, sf0001):
    critical = {}
    for r in sorted(q.critical_aircraft(spark, sf0001).collect(), key=lambda r: r.year):
        critical[r.band] = (r.aircraft, r.runway_required)
    longest = {r.airport: r.longest_runway for r in q.runway_fit(spark, sf0001).collect()}
    rows = q.runway_plan(spark, sf0001).collect()
    assert len(rows) == q.airport_band_outlook(spark, sf0001).count() > 0
    for r in rows:
        assert (r.aircraft, r.runway_required) == critical.get(r.forecast_band, (None, None))
        assert r.longest_runway == longest.get(r.airport, r.longest_runway)
        known = r.runway_required is not None and r.longest_runway is not None
        assert r.missing_m == (max(0, r.runway_required - r.longest_runway) if known else None)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_yearly_use_shrinks_the_fact_before_it_is_shuffled(spark):
    months = [("A", "T1", 2023, m, 5) for m in (1, 2, 3, 7, 8, 12)] + [("A", "T2", 2023, 1, 0), ("B", "T1", 2023, None, 9), ("B", "T1", 2024, 4, 1)]
    fact = spark.createDataFrame(months, "airport string, aircraft string, year long, month long, movements long")
    use = yearly_use(fact)
    plan = _plan(use)
    assert {tuple(r) for r in use.collect()} == {
        ("A", "T1", 2023, True, 3), ("A", "T2", 2023, False, None), ("B", "T1", 2023, True, 1), ("B", "T1", 2024, True, 1)}
    assert plan.count("Exchange") == 1 and "partial_bit_or" in plan[plan.index("Exchange"):]


def test_airports_are_prepared_once_for_clustering(spark):
    seen = spark.sparkContext.accumulator(0)

    def noted(value: float) -> float:
        seen.add(1)
        return value

    rows = spark.createDataFrame([(f"A{i}", float(i % 5), 1.0 * i, 2.0, 3.0) for i in range(40)], ["airport", *FEATURES])
    features = rows.withColumn(FEATURES[0], F.udf(noted, "double")(FEATURES[0]))
    assert cluster_airports(features, k=3).select("cluster").distinct().count() == 3
    assert seen.value == 40


def test_band_schemes_are_compared_from_yearly_tables(spark, sf0001):
    files = q.band_scheme_comparison(spark, sf0001).inputFiles()
    assert files and not [name for name in files if "monthly_fact" in name or "airport_traffic" in name]


def test_the_planning_report_reads_the_months_of_use_once(spark, sf0001, monkeypatch):
    reads = []
    monkeypatch.setattr(planning, "yearly_use", lambda *args: reads.append(args) or yearly_use(*args))
    assert q.planning_report(spark, sf0001).count() > 0
    assert len(reads) == 1
