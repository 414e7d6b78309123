"""Properties checked on many random or real cases in one Spark job each."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyband.operators.presence import presence_streaks
from skyband.plans import queries as q


def brute_force_streaks(pattern: str):
    runs, gaps = [], []
    cur, kind = 0, None
    for c in pattern:
        if c == kind:
            cur += 1
        else:
            if kind is not None:
                (runs if kind == "1" else gaps).append(cur)
            kind, cur = c, 1
    (runs if kind == "1" else gaps).append(cur)
    gaps = gaps or [0]
    return max(runs), min(runs), sum(runs) / len(runs), max(gaps), min(gaps), sum(gaps) / len(gaps)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="01", min_size=1, max_size=40).filter(lambda s: "1" in s), min_size=1, max_size=60),
       st.integers(min_value=0, max_value=20))
def test_streaks_match_brute_force(spark, patterns, pad):
    n = max(len(p) for p in patterns) + pad
    months = [dt.date(2000 + i // 12, 1 + i % 12, 1) for i in range(n)]
    rows = [(f"Q{i:05d}", "A320", months[j]) for i, p in enumerate(patterns) for j, c in enumerate(p) if c == "1"]
    fact = spark.createDataFrame(rows, "airport string, aircraft string, month_start date")
    got = {r.airport: r for r in presence_streaks(fact, months).collect()}
    for i, p in enumerate(patterns):
        expected = brute_force_streaks(p.ljust(n, "0"))
        r = got[f"Q{i:05d}"]
        assert (r.max_run, r.min_run, r.max_gap, r.min_gap) == (expected[0], expected[1], expected[3], expected[4])
        assert abs(r.mean_run - expected[2]) < 1e-9 and abs(r.mean_gap - expected[5]) < 1e-9


def test_runs_plus_gaps_cover_the_calendar(spark, sf001):
    s = q.presence_streaks(spark, sf001).toPandas()
    months = q.presence_summary(spark, sf001).first().periods
    sets = {(r.airport, r.aircraft): r.n_periods for r in q.presence_sets(spark, sf001).collect()}
    for r in s.itertuples():
        present = sets[(r.airport, r.aircraft)]
        assert 1 <= r.min_run <= r.max_run <= present
        assert r.max_gap <= months - present


def test_shares_sum_to_one_or_zero(spark, sf001):
    sums = q.aircraft_share_history(spark, sf001).groupBy("month_start").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 or r.s == 0.0 for r in sums)
    cat = q.category_share_history(spark, sf001).groupBy("month_start").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 or r.s == 0.0 for r in cat)


def test_penetration_is_a_percentage_of_active_airports(spark, sf001):
    pen = q.aircraft_penetration(spark, sf001)
    bad = pen.filter((F.col("penetration_pct") <= 0) | (F.col("penetration_pct") > 100)
                     | (F.col("using_airports") > F.col("active_airports")))
    assert pen.count() > 0 and bad.count() == 0


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    base = q.band_aircraft_monthly(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = q.band_aircraft_monthly(spark, sf001)
        assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_pivot_tables_agree_with_long_results(spark, sf001):
    wide = q.movements_matrix(spark, sf001).toPandas()
    top = q.top_aircraft_by_movements(spark, sf001).toPandas()
    aircraft_cols = [c for c in wide.columns if c not in ("band", "band_idx", "period")]
    for band, g in top.groupby("band"):
        w = wide[wide.band == band]
        for a in g.aircraft:
            assert int(w[a].sum()) == int(g[g.aircraft == a].movements.iloc[0])
        for a in set(aircraft_cols) - set(g.aircraft):
            assert w[a].isna().all()
    assert set(top.aircraft) == set(aircraft_cols)


def test_other_pivot_tables_agree_with_long_results(spark, sf001):
    pen = q.aircraft_penetration(spark, sf001).toPandas()
    top = q.top_aircraft_by_penetration(spark, sf001).toPandas()
    lists = top.groupby("band").aircraft.apply(set).to_dict()
    wide = q.penetration_matrix(spark, sf001).toPandas()
    for r in wide.itertuples(index=False):
        row = r._asdict()
        year, month = int(row["period"][:4]), int(row["period"][5:])
        for a, v in row.items():
            if a in ("band", "period"):
                continue
            if a not in lists[row["band"]]:
                assert v is None or v != v
                continue
            hit = pen[(pen.band == row["band"]) & (pen.year == year) & (pen.month == month) & (pen.aircraft == a)]
            assert v == (hit.penetration_pct.iloc[0] if len(hit) else 0.0)

    mix = q.category_mix(spark, sf001).toPandas()
    mat = q.category_mix_matrix(spark, sf001).toPandas().set_index("category")
    assert len(mat.columns) == mix.bucket_key.nunique()
    # null categories count in a bucket's total but have no row, so a column may sum below 100
    long_sums = sorted(mix.groupby("bucket_key").pct_movements.sum())
    assert sorted(mat[c].sum() for c in mat.columns) == [pytest.approx(v) for v in long_sums]
    assert all(mat[c].sum() <= 100 + 1e-6 for c in mat.columns)

    shares = q.share_matrix(spark, sf001).toPandas().set_index("period")
    assert ((shares.sum(axis=1) <= 1 + 1e-9) & (shares >= 0).all(axis=1)).all()

    matrix = q.presence_matrix(spark, sf001).toPandas()
    sets = {(r.airport, r.aircraft): r.n_periods for r in q.presence_sets(spark, sf001).collect()}
    months = [c for c in matrix.columns if c not in ("airport", "aircraft")]
    for d in matrix.head(100).to_dict("records"):
        assert sum(d[m] == "Sim" for m in months) == sets[(d["airport"], d["aircraft"])]


def test_forecast_shares_sum_to_one_or_zero(spark, sf001):
    for df in (q.aircraft_share_forecast(spark, sf001), q.category_share_forecast(spark, sf001)):
        sums = df.groupBy("month_start").agg(F.sum("share").alias("s")).collect()
        assert sums and all(abs(r.s - 1.0) < 1e-9 or r.s == 0.0 for r in sums)
    ranked = q.rank_series_by_share(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(round(a.total_share, 6) >= round(b.total_share, 6) for a, b in zip(ranked, ranked[1:]))


def test_penetration_shuffles_years_of_use_instead_of_months(spark, sf0001):
    plan = q.aircraft_penetration(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [part for part in plan.split("Exchange") if "monthly_fact" in part]
    assert scans and all("bit_or" in part or "sum(pax" in part for part in scans)
