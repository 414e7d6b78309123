"""End-to-end reports write side tables equal to the stand-alone queries."""

from __future__ import annotations

import tempfile

from skyband.plans import queries as q
from skyband.plans import reports



def _same(a, b):
    cols = b.columns
    assert a.select(cols).exceptAll(b).count() == 0
    assert b.exceptAll(a.select(cols)).count() == 0


def test_band_overview_report(spark, sf001):
    out = tempfile.mkdtemp(prefix="report-")
    main = reports.band_overview_report(spark, sf001, out)
    _same(main, q.band_profile(spark, sf001))
    _same(spark.read.parquet(f"{out}/band_changes"), q.band_changes(spark, sf001))
    _same(spark.read.parquet(f"{out}/rank_airports_in_band"), q.rank_airports_in_band(spark, sf001))


def test_presence_report(spark, sf001):
    out = tempfile.mkdtemp(prefix="report-")
    conditions = (("max_run", ">=", 3), ("mean_gap", "<", 10))
    main = reports.presence_report(spark, sf001, out, conditions=conditions)
    _same(main, q.filtered_streaks(spark, sf001, conditions=conditions))
    _same(spark.read.parquet(f"{out}/streak_summary"), q.streak_summary(spark, sf001, conditions=conditions))
    _same(spark.read.parquet(f"{out}/pair_detail_summary"), q.pair_detail_summary(spark, sf001, conditions=conditions))


def test_fleet_and_mix_reports(spark, sf001):
    out = tempfile.mkdtemp(prefix="report-")
    _same(reports.band_fleet_report(spark, sf001, out), q.band_aircraft_monthly(spark, sf001))
    _same(spark.read.parquet(f"{out}/peak_period_pax"), q.peak_period_pax(spark, sf001))
    out2 = tempfile.mkdtemp(prefix="report-")
    _same(reports.category_mix_report(spark, sf001, out2), q.category_mix(spark, sf001))
    _same(spark.read.parquet(f"{out2}/interval_labels"), q.interval_labels(spark, sf001))


def test_command_line_writes_a_query_result(spark, sf001, tmp_path):
    from skyband.__main__ import main

    out = str(tmp_path / "year_totals")
    main(["query", "year_totals", sf001, out])
    _same(spark.read.parquet(out), q.year_totals(spark, sf001))


def test_weighted_share_report_headlines_are_consistent(spark, sf001):
    out = tempfile.mkdtemp(prefix="report-")
    main = reports.weighted_share_report(spark, sf001, out, start="2024-01-01", end="2026-12-01")
    relevant = {r.aircraft for r in spark.read.parquet(f"{out}/relevant_aircraft").collect()}
    assert {r.aircraft for r in main.select("aircraft").distinct().collect()} <= relevant
    rep = spark.read.parquet(f"{out}/representative_aircraft").collect()
    assert len(rep) == 1 and rep[0].aircraft in relevant and 0 < rep[0].share <= 1
    shares_by_month = main.groupBy("month_start").agg({"share": "sum"}).collect()
    assert all(r[1] <= 1.0 + 1e-9 for r in shares_by_month)
    months = {r.month_start for r in main.select("month_start").distinct().collect()}
    assert min(months).isoformat() >= "2024-01-01" and max(months).isoformat() <= "2026-12-01"
    assert spark.read.parquet(f"{out}/highest_category").count() == 1


def test_planning_report(spark, sf0001, tmp_path):
    """Side tables equal the queries of their names, and the sheet spells out one year's bands."""
    out = str(tmp_path)
    sheet = {r.band: r for r in reports.planning_report(spark, sf0001, out, year=2023).collect()}
    rows = lambda df: sorted(map(str, df.collect()))
    for name in ("constant_use", "critical_aircraft", "steady_share_trend", "steady_fleet_changes", "runway_fit",
                 "band_scheme_comparison", "band_separators"):
        assert rows(spark.read.parquet(f"{out}/{name}")) == rows(getattr(q, name)(spark, sf0001))
    for name in ("cluster_airports", "derive_band_limits"):
        assert rows(spark.read.parquet(f"{out}/{name}")) == rows(getattr(q, name)(spark, sf0001, year=2023))
    profile = {r.band: r for r in q.band_profile(spark, sf0001).where("year = 2023").collect()}
    assert sheet.keys() == profile.keys()
    order = sorted(profile.values(), key=lambda r: (r.band_idx is None, r.band_idx))
    dotted = lambda x: f"{round(x):,}".replace(",", ".")
    for position, p in enumerate(order, 1):
        r = sheet[p.band]
        assert (r.position, r.airports, r.mean_pax, r.sum_pax) == (position, *map(dotted, (p.airports, p.mean_pax, p.sum_pax)))
        assert r.pct_of_year == f"{p.pct_of_year:.1f}%"
        if p.upper is not None:
            assert r.range == f"{dotted(p.lower)} - {dotted(p.upper)} passageiros (E + D)"
