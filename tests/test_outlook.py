"""Seasonality, outlooks, back-tests, completeness and fleet changes against plain Python over the same inputs."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from skyband.domain import ALTERNATIVE_LIMITS, DEFAULT_LIMITS
from skyband.functions.timeseries import auto_sarima
from skyband.plans import queries as q
from skyband.sources.tables import load_tables

from .fixtures import traffic_row, write_tables


def at(row) -> int:
    return row.year * 12 + row.month - 1


def band_of(pax: float, limits=DEFAULT_LIMITS) -> str:
    idx = sum(pax >= limit for limit in limits)
    return f"Faixa_{idx}" if idx else "Faixa_AvG"


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_month_completeness(spark, request, folder):
    folder = request.getfixturevalue(folder)
    reports = {r.record_id: r for r in load_tables(spark, folder).airport_traffic.collect()}
    seen, counts = defaultdict(set), defaultdict(lambda: [0, 0, 0])
    for r in reports.values():
        seen[at(r)].add(r.airport.strip().upper())
        for i, v in enumerate((1, r.movements or 0, r.pax or 0)):
            counts[at(r)][i] += v
    expected = {}
    for m in counts:
        before = set().union(*(seen[m - i] for i in range(1, 13) if m - i in seen))
        pct = 100 * len(before & seen[m]) / len(before) if before else None
        expected[m // 12, m % 12 + 1] = (*counts[m], len(seen[m]), len(before), len(before - seen[m]), pct)
    got = {(r.year, r.month): tuple(r)[2:] for r in q.month_completeness(spark, folder).collect()}
    assert got == expected


def test_an_airport_is_expected_for_twelve_months(spark):
    folder = write_tables(spark, {"airport_traffic": [
        traffic_row(1, "AAAA", "ATR", 2020, 1, 0, 0), traffic_row(2, "BBBB", "ATR", 2021, 1, 1, 1),
        traffic_row(3, "BBBB", "ATR", 2021, 2, 1, 1)]})
    got = {(r.year, r.month): (r.expected_airports, r.missing_airports, r.completeness_pct)
           for r in q.month_completeness(spark, folder).collect()}
    assert got == {(2020, 1): (0, 0, None), (2021, 1): (1, 1, 0.0), (2021, 2): (1, 0, 100.0)}


def test_airport_seasonality(spark, sf0001):
    sums = defaultdict(lambda: defaultdict(int))
    for r in q.analysis_fact(spark, sf0001).collect():
        sums[r.airport][at(r)] += r.movements
    expected = {}
    for airport, by_month in sums.items():
        months = range(min(by_month), max(by_month) + 1)
        x = np.array([by_month.get(m, 0) for m in months], float)
        if len(x) < 36:
            expected[airport] = (len(x), None)
            continue
        weights = np.array([0.5] + [1] * 11 + [0.5]) / 12
        d = x[6:-6] - np.convolve(x, weights, "valid")
        of = np.array(months)[6:-6] % 12
        within = sum(((d[of == m] - d[of == m].mean()) ** 2).sum() for m in range(12))
        whole = ((d - d.mean()) ** 2).sum()
        strength = max(0.0, 1 - within / (len(d) - 12) / (whole / (len(d) - 1))) if whole > 1e-9 else 0.0
        expected[airport] = (len(x), pytest.approx(strength, abs=1e-9))
    rows = q.airport_seasonality(spark, sf0001).collect()
    assert {r.airport: (r.months, r.strength) for r in rows} == expected
    order = sorted(rows, key=lambda r: (r.strength is None, -round(r.strength or 0, 6), r.airport))
    assert [r.rank for r in order] == list(range(1, len(rows) + 1))


def test_a_yearly_pattern_has_full_strength_and_a_flat_series_none(spark):
    rows = [traffic_row(i * 2 + k, code, "ATR", 2019 + i // 12, i % 12 + 1, moves, 1)
            for i in range(48) for k, (code, moves) in enumerate([("AAAA", 10 + i % 12 * (i % 3)), ("BBBB", 7)])]
    got = {r.airport: (r.strength, r.rank) for r in q.airport_seasonality(spark, write_tables(spark, {"airport_traffic": rows})).collect()}
    assert got == {"AAAA": (1.0, 1), "BBBB": (0.0, 2)}


def test_airport_band_outlook(spark, sf0001):
    series = defaultdict(lambda: defaultdict(int))
    for r in q.ingest_traffic_monthly(spark, sf0001).collect():
        series[r.airport][at(r)] += r.pax
    end = max(max(s) for s in series.values())
    rows = {(r.airport, r.step): r for r in q.airport_band_outlook(spark, sf0001).collect()}
    assert set(rows) == {(a, s) for a in series for s in (1, 2)}
    for (airport, step), r in rows.items():
        x = [series[airport].get(m, 0) for m in range(min(series[airport]), end + 1)]
        assert (r.last_pax, r.last_band, r.forecast_band) == (sum(x[-12:]), band_of(sum(x[-12:])), band_of(r.forecast_pax))
        if len(x) < 12 or not sum(x):
            assert r.forecast_pax == pytest.approx(12 * np.mean(x[-6:]))
    long = next(a for a in sorted(series) if min(series[a]) < end - 60 and sum(series[a].values()))
    x = [series[long].get(m, 0) for m in range(min(series[long]), end + 1)]
    assert rows[long, 2].forecast_pax == pytest.approx(auto_sarima(x, 24)[0][12:].sum())


def test_band_fleet_mix_forecast(spark, sf0001):
    cats = {r.aircraft: r.category for r in q.aircraft_category_map(spark, sf0001).collect()}
    bands = {(r.airport, r.year): r.band for r in q.banded_airport_years(spark, sf0001).collect()}
    sums = defaultdict(lambda: defaultdict(int))
    for r in q.analysis_fact(spark, sf0001).collect():
        if (r.airport, r.year) in bands:
            sums[bands[r.airport, r.year], cats.get(r.aircraft, "Outros")][at(r)] += r.movements * r.pax
    covered = defaultdict(set)
    for (band, _), s in sums.items():
        covered[band] |= set(range(min(s), max(s) + 25))
    rows = q.band_fleet_mix_forecast(spark, sf0001).collect()
    got = {(r.band, r.category, r.month_start.year * 12 + r.month_start.month - 1): r for r in rows}
    assert len(rows) == len(got) and set(got) == {(b, c, m) for b, c in sums for m in covered[b]}
    totals = defaultdict(float)
    for (band, category, m), r in got.items():
        s = sums[band, category]
        assert r.is_forecast == (m > max(s))
        if not r.is_forecast:
            assert r.weighted == s.get(m, 0)
        totals[band, m] += r.weighted
    assert all(r.share == pytest.approx(r.weighted / totals[b, m] if totals[b, m] else 0) for (b, _, m), r in got.items())


def test_forecast_backtest(spark, sf0001):
    series = defaultdict(list)
    for r in q.weighted_monthly_series(spark, sf0001).orderBy("month_start").collect():
        series[r.aircraft].append(float(r.weighted))
    rows = {r.aircraft: r for r in q.forecast_backtest(spark, sf0001, test_months=10).collect()}
    assert set(rows) == {a for a, x in series.items() if len(x) >= 22}
    for aircraft, r in rows.items():
        train, held = np.array(series[aircraft][:-10]), np.array(series[aircraft][-10:])
        assert (r.train_months, float(r.actual)) == (len(train), pytest.approx(held.sum()))
        if not held.sum():
            assert r.best_method is None and r.recent_mean_error is None
            continue
        assert r.recent_mean_error == pytest.approx(np.abs(held - train[-6:].mean()).sum() / held.sum())
        assert r.overall_mean_error == pytest.approx(np.abs(held - train.mean()).sum() / held.sum())
        errors = {m: r[f"{m}_error"] for m in ("recent_mean", "auto_arima", "exp_smoothing", "overall_mean")}
        known = {m: round(e, 6) for m, e in errors.items() if e is not None}
        assert r.best_method == min(known, key=known.get)
    assert any(r.auto_arima_error is not None for r in rows.values())


def steady_runs(rows, above=0):
    active = defaultdict(set)
    for r in rows:
        if r.movements > above:
            active[r.airport, r.aircraft, r.year].add(r.month)
    return {k: max(len(run) for run in "".join("x" if m in v else " " for m in range(1, 13)).split()) for k, v in active.items()}


@pytest.mark.parametrize("excluded", [None, "default"])
def test_steady_fleet_changes(spark, sf0001, excluded):
    fact = q.analysis_fact(spark, sf0001, excluded).collect()
    runs = steady_runs(fact, 3)
    removed = {(r.airport, r.year) for r in q.excluded_airport_years(spark, sf0001, excluded).collect()}
    years = range(min(r.year for r in fact) + 1, max(r.year for r in fact) + 1)
    expected = set()
    for a, t in {k[:2] for k in runs}:
        for y in years:
            before, now = runs.get((a, t, y - 1), 0), runs.get((a, t, y), 0)
            if (before >= 4) != (now >= 4) and not {(a, y), (a, y - 1)} & removed:
                expected.add((a, t, y, "gained" if now >= 4 else "lost", before, now))
    got = [tuple(r) for r in q.steady_fleet_changes(spark, sf0001, excluded, min_run=4, min_monthly=3).collect()]
    assert sorted(got) == sorted(expected) and {"gained", "lost"} == {r[3] for r in got}


def test_runway_fit(spark, sf0001):
    longest = defaultdict(list)
    for r in load_tables(spark, sf0001).airport_runways.where("length_m IS NOT NULL").collect():
        longest[r.airport.strip().upper()].append(r.length_m)
    critical = {(r.band, r.year): (r.aircraft, r.runway_required) for r in q.critical_aircraft(spark, sf0001).collect()}
    expected = set()
    for r in q.banded_airport_years(spark, sf0001).collect():
        if (r.band, r.year) in critical:
            aircraft, needed = critical[r.band, r.year]
            there = max(longest[r.airport], default=None)
            expected.add((r.airport, r.year, r.band, aircraft, needed, there,
                          None if None in (needed, there) else there >= needed))
    got = [tuple(r) for r in q.runway_fit(spark, sf0001).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_band_scheme_comparison(spark, sf0001):
    cats = {r.aircraft: r.category for r in q.aircraft_category_map(spark, sf0001).collect()}
    specs = defaultdict(lambda: [-1, -1])
    for r in load_tables(spark, sf0001).aircraft_specs.collect():
        own = specs[r.aircraft.strip().upper()]
        own[:] = max(own[0], r.mtow_kg or -1), max(own[1], r.runway_required or -1)
    steady = defaultdict(list)
    for (airport, aircraft, year), run in steady_runs(q.analysis_fact(spark, sf0001).collect()).items():
        if run >= 6 and cats.get(aircraft, "Outros") <= "4F":
            steady[airport, year].append((-specs[aircraft][0], -specs[aircraft][1], aircraft))
    design = [{(r.band, r.year): r.aircraft for r in q.critical_aircraft(spark, sf0001, limits=limits).collect()}
              for limits in (DEFAULT_LIMITS, ALTERNATIVE_LIMITS)]
    rows = q.band_scheme_comparison(spark, sf0001).collect()
    assert len(rows) == q.banded_airport_years(spark, sf0001).count()
    for r in rows:
        if r.annual_pax >= 0:
            assert (r.band, r.other_band) == (band_of(r.annual_pax), band_of(r.annual_pax, ALTERNATIVE_LIMITS))
        assert (r.critical, r.other_critical) == (design[0].get((r.band, r.year)), design[1].get((r.other_band, r.year)))
        assert r.own_aircraft == min(steady[r.airport, r.year], default=(None,))[-1]
    assert any(r.band != r.other_band for r in rows)
