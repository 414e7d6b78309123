"""Expected values on the hand fixture, worked out by hand."""

from __future__ import annotations

import pytest

from skyband.plans import queries as q

from .fixtures import hand_tables


@pytest.fixture(scope="module")
def hand(spark):
    return hand_tables(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_monthly_fact_counts_each_report_once_and_adds_partial_reports(spark, hand):
    fact = {(r.airport, r.aircraft, r.year, r.month): r for r in q.ingest_traffic_monthly(spark, hand).collect()}
    bbbb_atr = fact[("BBBB", "ATR", 2024, 10)]
    assert (bbbb_atr.movements, bbbb_atr.pax, bbbb_atr.reports, bbbb_atr.category) == (35, 3000, 2, "2C")
    assert ("BBBB", "A20N", 2025, 11) not in fact
    assert ("AAAA", "E110", 2024, 12) in fact
    assert fact[("AAAA", "C208", 2025, 3)].movements == 0


def test_yearly_passengers_and_bands(spark, hand):
    got = {(r.airport, r.year): (r.annual_pax, r.band, r.band_idx) for r in q.banded_airport_years(spark, hand).collect()}
    # E110 passengers count in the yearly figure: 1000 + 1000 + 2500 + 500 = exactly 5,000
    assert got[("AAAA", 2024)] == (5000.0, "Faixa_1", 1)
    assert got[("AAAA", 2025)] == (4000.0, "Faixa_AvG", 0)
    assert got[("BBBB", 2024)] == (7001.0, "Faixa_1", 1)
    assert got[("CCCC", 2024)] == (0.0, "Faixa_AvG", 0)
    assert got[("CCCC", 2025)] == (0.0, "Faixa_AvG", 0)
    assert got[("FFFF", 2025)] == (-1.0, "Indefinido", None)
    assert ("DDDD", 2024) not in got


def test_exclusions(spark, hand):
    assert rows(q.excluded_airport_years(spark, hand, "drop_bbbb_2025"), "airport", "year", "in_years", "in_traffic") == [
        ("BBBB", 2025, True, True)
    ]
    # a null year removes the airport in every year found in airport_years
    assert rows(q.excluded_airport_years(spark, hand, "drop_cccc"), "airport", "year") == [("CCCC", 2024), ("CCCC", 2025)]
    assert q.excluded_airport_years(spark, hand, "nothing").count() == 0
    assert q.excluded_airport_years(spark, hand, "unknown").count() == 0
    banded = q.banded_airport_years(spark, hand, "drop_bbbb_2025")
    assert ("BBBB", 2025) not in {(r.airport, r.year) for r in banded.collect()}


def test_buckets_are_right_closed(spark, hand):
    got = {(r.airport, r.year): (r.bucket_idx, r.bucket_key) for r in q.airport_year_buckets(spark, hand).collect()}
    assert got[("AAAA", 2024)] == (1, 5000.0)
    assert got[("CCCC", 2024)] == (None, None)
    assert got[("EEEE", 2025)] == (3, 60000.0)


def test_penetration_ignores_zero_rows_in_numerator(spark, hand):
    pen = {(r.band, r.year, r.month, r.aircraft): (r.using_airports, r.active_airports, r.penetration_pct)
           for r in q.aircraft_penetration(spark, hand).collect()}
    assert ("Faixa_AvG", 2025, 3, "C208") not in pen
    assert pen[("Faixa_1", 2024, 10, "ATR")] == (1, 2, 50.0)


def test_presence_calendar_skips_months_missing_everywhere(spark, hand):
    streaks = {(r.airport, r.aircraft): r for r in q.presence_streaks(spark, hand).collect()}
    # calendar: 2024-10, 11, 12, 2025-01, 03 (February is missing everywhere)
    c208 = streaks[("AAAA", "C208")]
    assert (c208.max_run, c208.min_run, c208.max_gap, c208.min_gap) == (2, 2, 1, 1)
    assert c208.mean_gap == 1.0
    summary = q.presence_summary(spark, hand).first()
    assert (summary.periods, summary.first_period, summary.last_period) == (5, "2024-10", "2025-03")


def test_category_map_and_mix(spark, hand):
    cmap = {r.aircraft: (r.category, r.source) for r in q.aircraft_category_map(spark, hand).collect()}
    assert cmap["ATR"] == ("2C", "specs")
    assert cmap["A20N"] == ("4C", "specs")
    assert cmap["NEW1"] == ("1A", "specs")
    assert cmap["C208"] == ("1B", "builtin")
    assert "ZZZZ" not in cmap


def test_top_aircraft_ties_break_on_passengers_then_code(spark, hand):
    top = rows(q.top_aircraft_by_movements(spark, hand), "band", "rank", "aircraft")
    assert ("Faixa_1", 1, "ATR") in top


def test_runs_and_gaps_of_one_pair(spark):
    import datetime as dt

    from skyband.operators.presence import presence_streaks

    months = [dt.date(2020, m, 1) for m in range(1, 11)]
    pattern = "0111010001"
    fact = spark.createDataFrame(
        [("QAAAAA", "A320", months[i]) for i, c in enumerate(pattern) if c == "1"],
        "airport string, aircraft string, month_start date",
    )
    row = presence_streaks(fact, months).first()
    # runs 3, 1, 1 and gaps 1, 1, 3
    assert (row.max_run, row.min_run, row.max_gap, row.min_gap) == (3, 1, 3, 1)
    assert row.mean_run == pytest.approx(5 / 3)
    assert row.mean_gap == pytest.approx(5 / 3)
