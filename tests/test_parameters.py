"""Parameters other than the defaults, each against a value worked out without the library's SQL."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyband.functions.timeseries import auto_sarima
from skyband.operators import prepare
from skyband.operators.planning import FEATURES, cluster_airports
from skyband.plans import queries as q
from skyband.plans.pipeline import prepared, use_monthly_fact
from skyband.sources.tables import load_tables


def test_steady_share_trend(spark, sf0001):
    use = {(r.band, r.aircraft, r.year): r for r in q.constant_use(spark, sf0001).collect()}
    years = {(b, y): r.band_airports for (b, _, y), r in use.items()}
    share = lambda b, a, y: (use[b, a, y].steady_airports if (b, a, y) in use else 0) / years[b, y]
    expected = {(b, a, y): (share(b, a, y), share(b, a, y) - share(b, a, y - 1) if (b, y - 1) in years else None)
                for b, a in {k[:2] for k in use} for band, y in years if band == b}
    got = {(r.band, r.aircraft, r.year): (r.steady_share, r.change) for r in q.steady_share_trend(spark, sf0001).collect()}
    assert got == expected


def test_dropped_types_and_projection_year(spark, sf0001):
    every = prepared(spark, sf0001).monthly_fact.where("aircraft IS NOT NULL")
    kept = q.analysis_fact(spark, sf0001, codes=("A320", "E110"))
    assert kept.count() == every.where("aircraft NOT IN ('A320', 'E110')").count() > 0
    rows = q.reconcile_airport_years(spark, sf0001, projected_from=3000).collect()
    assert rows and all(r.annual_pax == r.observed_pax for r in rows)


def test_one_code_is_as_good_as_a_list(spark, sf0001):
    one = q.pair_detail(spark, sf0001, aircraft="a320 ").count()
    assert one == q.pair_detail(spark, sf0001, aircraft=["A320"]).count() > 0


def test_no_years_means_the_latest(spark, sf0001):
    assert q.category_mix(spark, sf0001, years=[]).collect() == q.category_mix(spark, sf0001).collect() != []


def test_specifications_are_optional(spark, tmp_path):
    specs = load_tables(spark, str(tmp_path)).aircraft_specs
    assert specs.count() == 0 and "seats" in specs.columns


def test_forecast_marks_and_period_end(spark, sf0001):
    shares = q.aircraft_share_forecast(spark, sf0001)
    last = {r[0]: r[1] for r in q.weighted_monthly_series(spark, sf0001).groupBy("aircraft").agg({"month_start": "max"}).collect()}
    rows = shares.where("share > 0").collect()
    assert all(r.is_forecast == (r.month_start > last[r.aircraft]) for r in rows)
    cutoff = max(last.values())
    at = q.weighted_share_forecast(spark, sf0001, end=str(cutoff)).agg({"month_start": "max"}).first()[0]
    early = q.weighted_share_forecast(spark, sf0001, end="2024-06-01").agg({"month_start": "max"}).first()[0]
    assert at > cutoff and str(early) == "2024-06-01"


@pytest.mark.parametrize("seasonal, least, most", [(0.6, 20, 30), (0.0, 0, 12)])
def test_seasonal_terms_are_found_where_there_are_some(seasonal, least, most):
    found = 0
    for seed in range(30):
        noise = np.random.default_rng(seed).normal(0, 5, 220)
        x = np.zeros(220)
        for t in range(12, 220):
            x[t] = seasonal * x[t - 12] + noise[t]
        order = auto_sarima(100 + x[-84:])[1]
        found += any(order[3:])
    assert least <= found <= most


def test_clusters_stay_as_many_as_asked(spark):
    rows = [(f"Q{i:05d}", *([float(10 ** (i % 7))] * len(FEATURES))) for i in range(70)]
    df = spark.createDataFrame(rows, ["airport", *FEATURES])
    assert cluster_airports(df, k=7).select("cluster").distinct().count() == 7
    assert cluster_airports(df, k=9).select("cluster").distinct().count() == 7


def test_a_month_is_written_by_several_tasks(spark, sf0001, tmp_path):
    from skyband.streaming.deliveries import MonthlyFactStore

    store = MonthlyFactStore(spark, str(tmp_path / "store"))
    # a month this small would be merged into one task at run time
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        store.merge(load_tables(spark, sf0001).airport_traffic.where("year = 2024 AND month = 5"))
    finally:
        spark.conf.set(merging, "true")
    files = [f for _, _, names in os.walk(store.fact_path) for f in names if f.endswith(".parquet")]
    expected = prepared(spark, sf0001).monthly_fact.where("year = 2024 AND month = 5")
    assert len(files) > 1
    assert sorted(store.monthly_fact().drop("category").collect()) == sorted(
        expected.select(store.monthly_fact().columns).drop("category").collect())


def test_a_stored_monthly_fact_replaces_the_reports(spark, sf0001, tmp_path):
    q.ingest_traffic_monthly(spark, sf0001, str(tmp_path / "all"))
    part = str(tmp_path / "part" / "fact")
    spark.read.parquet(str(tmp_path / "all" / "monthly_fact")).where("year = 2023").write.partitionBy("year", "month").parquet(part)
    every = q.analysis_fact(spark, sf0001).count()
    use_monthly_fact(spark, sf0001, part)
    try:
        years = q.analysis_fact(spark, sf0001).groupBy("year").count().collect()
    finally:
        use_monthly_fact(spark, sf0001, None)
    assert [r.year for r in years] == [2023] and 0 < years[0]["count"] < every
    assert q.analysis_fact(spark, sf0001).count() == every


def test_changed_reports_are_read_again(spark, sf0001, tmp_path):
    traffic = load_tables(spark, sf0001).airport_traffic
    for year in (2022, 2023):
        traffic.where(f"year = {year}").write.mode("append").parquet(str(tmp_path / "airport_traffic.parquet"))
        assert prepared(spark, str(tmp_path)).monthly_fact.agg({"year": "max"}).first()[0] == year


def test_reports_are_not_sorted_before_they_are_dealt(spark, sf0001):
    """Nearly all reports differ, so aggregating them before the first shuffle would sort and spill the whole table."""
    fact = prepare.ingest_traffic_monthly(load_tables(spark, sf0001).airport_traffic)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]


def test_reports_are_shuffled_once_unless_a_key_fills_a_task(spark):
    rows = [(i // 2, "A" if i < 400 else f"B{i // 2 % 50}", "A320", 2024, 1, 2, 3, "4C") for i in range(600)]
    reports = spark.createDataFrame(rows, "record_id long, airport string, aircraft string, year long, month long, "
                                          "movements long, pax long, category string")
    once, spread = prepare.aggregate_reports(reports), prepare.aggregate_reports(reports, task_reports=100)
    plans = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (once, spread)]
    assert plans == [1, 3]
    expected = {tuple(r) for r in once.collect()}
    assert ("A", "A320", 2024, 1, 400, 600, "4C", 200) in expected
    assert {tuple(r) for r in spread.collect()} == expected


def test_a_task_gets_whole_years_and_no_more_reports_than_it_can_sort(spark, monkeypatch):
    rows = [(i, f"A{i % 40}", "A320", 2024, i % 12 + 1, 2, 3, "4C") for i in range(2000)]
    reports = spark.createDataFrame(rows, "record_id long, airport string, aircraft string, year long, month long, "
                                          "movements long, pax long, category string")
    monkeypatch.setattr(prepare, "SORTED_REPORTS", 50)
    fact = prepare.aggregate_reports(reports)
    assert fact.rdd.getNumPartitions() == 40
    tasks = fact.withColumn("task", F.spark_partition_id()).groupBy("airport").agg(F.count_distinct("task").alias("n"))
    assert {r.n for r in tasks.collect()} == {1}
