"""Forecast kernels against brute force and known structure, and the Spark routing."""

from __future__ import annotations

import datetime as dt
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyband.functions.timeseries import (FINAL_STEPS, SEASONAL_CRITICAL_5PCT, FitError, SeasonalArma, _ses_sse, auto_sarima, auto_sarimas,
                                          fit_ses, seasonal_root_stat)
from skyband.operators import forecast


def brute_force_ses_sse(y):
    scale = np.max(np.abs(y)) or 1.0
    sse, _ = _ses_sse(y / scale, np.linspace(0, 1, 20001))
    return sse.min()


@pytest.mark.parametrize("seed", range(20))
def test_ses_reaches_the_least_squares_minimum(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(2, 90))
    y = np.abs(np.cumsum(rng.normal(0, 1, n)) * 1e9 + 4e9)
    a, l0, level = fit_ses(y)
    scale = np.max(np.abs(y))
    mine = _ses_sse(y / scale, np.array([a]))[0][0]
    best = brute_force_ses_sse(y)
    assert mine <= best * (1 + 1e-4) + 1e-12
    assert 0.0 <= a <= 1.0


def test_ses_level_follows_the_recursion():
    y = np.array([3.0, 5.0, 4.0, 6.0, 5.5])
    a, l0, level = fit_ses(y)
    lev = l0
    for v in y:
        lev = a * v + (1 - a) * lev
    assert level == pytest.approx(lev)


def test_ses_needs_two_values():
    with pytest.raises(FitError):
        fit_ses([1.0])


def test_sarima_follows_a_seasonal_pattern():
    t = np.arange(72)
    y = 100 + 20 * np.sin(2 * np.pi * t / 12) + 0.5 * t
    fc, order = auto_sarima(y, 24)
    truth = 100 + 20 * np.sin(2 * np.pi * np.arange(72, 96) / 12) + 0.5 * np.arange(72, 96)
    assert len(fc) == 24
    assert np.all(fc >= 0)
    assert np.mean(np.abs(fc - truth)) / np.mean(truth) < 0.1


def test_sarima_clips_negative_forecasts():
    y = np.linspace(100, 1, 36)
    fc, _ = auto_sarima(y, 24)
    assert np.all(fc >= 0)


def test_sarima_rejects_short_series():
    with pytest.raises(FitError):
        auto_sarima(np.ones(5), 24)


def simulate(rng, n, ar=0.0, ma=0.0, seasonal_ar=0.0, seasonal_ma=0.0, mean=0.0):
    """A made-up monthly series of the multiplicative model, by its recursion."""
    e, x = rng.normal(size=n + 300), np.zeros(n + 300)
    for t in range(13, n + 300):
        x[t] = (ar * x[t - 1] + seasonal_ar * x[t - 12] - ar * seasonal_ar * x[t - 13]
                + e[t] + ma * e[t - 1] + seasonal_ma * e[t - 12] + ma * seasonal_ma * e[t - 13])
    return x[300:] + mean


@pytest.mark.parametrize("order, known", [
    ((1, 0, 0, 0), {"ar": 0.7}),
    ((0, 1, 0, 1), {"ma": -0.5, "seasonal_ma": -0.6}),
    ((1, 0, 1, 0), {"ar": 0.5, "seasonal_ar": 0.6}),
    ((1, 1, 0, 1), {"ar": 0.6, "ma": 0.3, "seasonal_ma": 0.5}),
])
def test_least_squares_recovers_known_coefficients(order, known):
    model = SeasonalArma(simulate(np.random.default_rng(3), 3000, mean=5.0, **known), order, 12, True)
    model.minimise(FINAL_STEPS)
    assert np.allclose(model.params[:-1], list(known.values()), atol=0.08)
    assert model.params[-1] == pytest.approx(5.0, abs=0.5)


def test_errors_follow_the_recursion_and_their_slopes_are_derivatives():
    w = simulate(np.random.default_rng(4), 90, ar=0.5, seasonal_ma=0.3, mean=2.0)
    model = SeasonalArma(w, (2, 2, 1, 1), 12, True)
    a1, a2, m1, m2, big_a, big_m, mean = model.params
    x, e = w - mean, np.zeros(90)
    past = {1: a1, 2: a2, 12: big_a, 13: -a1 * big_a, 14: -a2 * big_a}
    shocks = {1: m1, 2: m2, 12: big_m, 13: m1 * big_m, 14: m2 * big_m}
    for t in range(14, 90):
        e[t] = x[t] - sum(c * x[t - i] for i, c in past.items()) - sum(c * e[t - i] for i, c in shocks.items())
    assert np.allclose(model.errors, e[14:])
    nudged = [(model._errors(model.params + h)[0] - model._errors(model.params - h)[0]) / 2e-6 for h in np.eye(7) * 1e-6]
    assert np.allclose(model._slopes(), np.column_stack(nudged), atol=1e-6)


def test_series_fitted_together_get_their_own_forecasts_in_a_fraction_of_the_time():
    rng = np.random.default_rng(6)
    series = [np.abs(50 + simulate(rng, int(n), ar=0.5, seasonal_ma=0.4)) for n in rng.integers(12, 90, 600)]
    series[7], series[11] = np.ones(5), np.full(20, 3.0)
    began = time.process_time()
    together = auto_sarimas(series, 6)
    took = time.process_time() - began
    assert together[7] is None and together[11] is None
    began = time.process_time()
    for i in range(20, 50):
        forecast_alone, order = auto_sarima(series[i], 6)
        assert order == together[i][1] and np.allclose(forecast_alone, together[i][0], rtol=1e-6)
    assert took / 600 < (time.process_time() - began) / 30 / 3


def test_seasonal_root_is_told_from_a_stationary_series():
    rng = np.random.default_rng(5)
    differenced = {"root": 0, "stationary": 0, "walk": 0}
    for _ in range(200):
        yearly_walk = np.cumsum(rng.normal(size=(20, 12)), axis=0).ravel()[-120:]
        for name, x in [("root", yearly_walk), ("stationary", simulate(rng, 120, ar=0.5)), ("walk", np.cumsum(rng.normal(size=120)))]:
            differenced[name] += seasonal_root_stat(x) > SEASONAL_CRITICAL_5PCT
    assert differenced["root"] >= 180 and differenced["stationary"] <= 10 and differenced["walk"] <= 10


def _series(spark, values_by_key):
    rows = []
    for key, values in values_by_key.items():
        for i, v in enumerate(values):
            rows.append((key, dt.date(2020 + i // 12, 1 + i % 12, 1), float(v)))
    return spark.createDataFrame(rows, "aircraft string, month_start date, value double")


def test_forecast_chain_routes_each_key(spark):
    t = np.arange(48)
    series = _series(spark, {
        "SHORT": [1, 2, 3, 4, 5, 6, 7],                      # fewer than 12 values: recent mean
        "ZERO": [0] * 30,                                    # zero sum: recent mean of zeros
        "SEASONAL": list(100 + 20 * np.sin(2 * np.pi * t / 12)),
    })
    out = forecast.forecast_by_key(series, ["aircraft"], 24)
    methods = {r.aircraft: r.method for r in out.filter("is_forecast").select("aircraft", "method").distinct().collect()}
    assert methods == {"SHORT": "recent_mean", "ZERO": "recent_mean", "SEASONAL": "auto_arima"}
    short = out.filter("is_forecast AND aircraft = 'SHORT'").orderBy("month_start").collect()
    assert len(short) == 24
    assert short[0].value == pytest.approx(np.mean([2, 3, 4, 5, 6, 7]))
    assert short[0].month_start == dt.date(2020, 8, 1)
    zero = out.filter("is_forecast AND aircraft = 'ZERO'").collect()
    assert {r.value for r in zero} == {0.0}
    assert out.filter("NOT is_forecast").count() == 7 + 30 + 48


def test_series_are_spread_over_tasks_however_they_lie(spark):
    packed = forecast.pack_series(_series(spark, {str(i): [1.0, 2.0] for i in range(100)}), ["aircraft"])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert forecast.spread_fits(packed, ["aircraft"]).select(F.spark_partition_id()).distinct().count() > 20
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_forecast_horizon_must_be_positive(spark):
    series = _series(spark, {"A": [1, 2, 3]})
    with pytest.raises(ValueError):
        forecast.forecast_recent_mean(series, ["aircraft"], 0)


def test_exp_smoothing_job_matches_kernel(spark):
    values = [5.0, 7.0, 6.0, 9.0, 8.0, 10.0]
    out = forecast.forecast_exp_smoothing(_series(spark, {"A": values, "B": [4.0]}), ["aircraft"], 3).collect()
    assert {r.aircraft for r in out} == {"A"}
    assert [r.step for r in sorted(out, key=lambda r: r.step)] == [1, 2, 3]
    assert out[0].value == pytest.approx(fit_ses(values)[2], rel=1e-9)


def test_cutoff_anchor_pads_retired_series_with_zeros(spark):
    packed = spark.createDataFrame(
        [("OLD", dt.date(2020, 1, 1), dt.date(2020, 3, 1), [1.0, 2.0, 3.0]),
         ("NEW", dt.date(2020, 1, 1), dt.date(2020, 6, 1), [1.0, 1.0, 1.0, 1.0, 1.0, 1.0])],
        "aircraft string, first date, last date, values array<double>",
    )
    padded = {r.aircraft: r for r in forecast.pad_to(packed, dt.date(2020, 6, 1)).collect()}
    assert padded["OLD"].values == [1.0, 2.0, 3.0, 0.0, 0.0, 0.0]
    assert padded["OLD"].last == dt.date(2020, 6, 1)
    assert padded["NEW"].values == [1.0] * 6
    out = forecast.forecast_packed(forecast.pad_to(packed, dt.date(2020, 6, 1)), ["aircraft"], 2)
    starts = {r.aircraft: r.month_start for r in out.filter("is_forecast AND month_start = '2020-07-01'").collect()}
    assert set(starts) == {"OLD", "NEW"}
