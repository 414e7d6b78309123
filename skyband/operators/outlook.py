"""Where traffic is heading: seasonality, size bands and fleet mix of the coming years, and how far to trust it.

Series are packed into one row each (see ``operators/shares.py``), so a series
is never larger than the months on file, and the models are fitted by
``operators/forecast.py``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyband.domain import DEFAULT_LIMITS, OTHER_CATEGORY
from skyband.functions.periods import month_start
from skyband.operators import forecast
from skyband.operators.prepare import classify_band
from skyband.operators.ranking import distributed_row_number
from skyband.operators.shares import WEIGHT, pack_monthly, unpack_monthly, zero

SEASON = 12
MIN_SEASONAL_MONTHS = 36


def airport_seasonality(fact: DataFrame, folder: str) -> DataFrame:
    """Airports ranked by how much of their detrended monthly movements a 12-month season explains.

    The trend is a centred 12-month average. Strength compares the variance
    left within each calendar month with the whole: 1 for a pattern that
    repeats every year, 0 for none, null with less than three years of months.
    """
    series = unpack_monthly(pack_monthly(fact, ["airport"], F.col("movements")), ["airport"], "movements")
    along = Window.partitionBy("airport").orderBy("month_start")
    wide, near = along.rowsBetween(-6, 6), along.rowsBetween(-5, 5)
    # 24 times the distance from the trend stays a whole number, so a flat series gives exactly 0
    distance = 24 * F.col("movements").cast("long") - F.sum(F.col("movements").cast("long")).over(wide) \
        - F.sum(F.col("movements").cast("long")).over(near)
    detrended = series.select(
        "airport", F.month("month_start").alias("month"),
        F.when(F.count(F.lit(1)).over(wide) == SEASON + 1, distance).alias("d"))
    of_month = [F.when(F.col("month") == m, F.col("d")) for m in range(1, SEASON + 1)]
    sums = detrended.groupBy("airport").agg(
        F.count(F.lit(1)).alias("months"), F.count("d").alias("n"), (F.var_pop("d") * F.count("d")).alias("whole"),
        sum(F.coalesce(F.var_pop(d) * F.count(d), F.lit(0.0)) for d in of_month).alias("within"))
    unexplained = F.try_divide(F.col("within") / (F.col("n") - SEASON), F.col("whole") / (F.col("n") - 1))
    strength = F.when(F.col("months") >= MIN_SEASONAL_MONTHS,
                      F.when(F.col("whole") == 0, 0.0).otherwise(F.greatest(1 - unexplained, F.lit(0.0))))
    # branches of a conditional may be evaluated early, so short series leave before any division
    long_enough = sums.where(F.col("months") >= MIN_SEASONAL_MONTHS).select("airport", "months", strength.alias("strength"))
    short = sums.where(F.col("months") < MIN_SEASONAL_MONTHS).select(
        "airport", "months", F.lit(None).cast("double").alias("strength"))
    ranked = distributed_row_number(long_enough.unionByName(short), [],
                                    [F.desc_nulls_last(F.round("strength", 6)), F.asc("airport")], folder, "rank")
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def _last_season(values: str) -> Column:
    """Sum of the last 12 values of a packed series (of all, if fewer)."""
    tail = F.slice(values, F.greatest(F.size(values) - SEASON + 1, F.lit(1)), SEASON)
    return F.aggregate(tail, zero(), lambda total, v: (total + v).cast(WEIGHT))


def airport_band_outlook(monthly_fact: DataFrame, limits=DEFAULT_LIMITS) -> DataFrame:
    """Each airport's passengers of the next two years (steps 1 and 2) and the size band they lead to."""
    rows = monthly_fact.withColumn("month_start", month_start())
    cutoff = rows.agg(F.max("month_start")).first()[0]
    packed = forecast.pad_to(pack_monthly(rows, ["airport"], F.col("pax")), cutoff)
    packed = packed.withColumn("last_pax", _last_season("values").cast("long"))
    months = forecast.forecast_packed(packed, ["airport", "last_pax"], 2 * SEASON).where("is_forecast")
    ahead = F.months_between("month_start", F.lit(cutoff).cast("date"))
    years = months.groupBy("airport", "last_pax", F.ceil(ahead / SEASON).cast("int").alias("step")).agg(
        F.sum(F.greatest("value", F.lit(0.0))).alias("forecast_pax"))
    return years.select("airport", "step", "last_pax", classify_band("last_pax", limits)[0].alias("last_band"),
                        "forecast_pax", classify_band("forecast_pax", limits)[0].alias("forecast_band"))


def band_fleet_mix_forecast(band_fact: DataFrame, category_map: DataFrame, horizon: int = forecast.HORIZON) -> DataFrame:
    """Weighted traffic of each aircraft category in each band, observed and forecast, with its share of the month.

    Every category of a band has a row in each month that any category of the
    band covers, 0 where its own series has no value.
    """
    keys = ["band", "category"]
    cats = F.broadcast(category_map.select("aircraft", F.col("category").alias("mapped")))
    rows = band_fact.drop("category").join(cats, "aircraft", "left").withColumn(
        "category", F.coalesce("mapped", F.lit(OTHER_CATEGORY)))
    packed = pack_monthly(rows, keys)
    values = forecast.forecast_packed(packed, keys, horizon).select(*keys, "month_start", "value")
    covered = F.explode(F.sequence("first", F.add_months("last", horizon), F.expr("INTERVAL 1 MONTH")))
    months = packed.select("band", covered.alias("month_start")).distinct()
    grid = packed.select(*keys, "last").join(months, "band")
    month = Window.partitionBy("band", "month_start")
    return grid.join(values, [*keys, "month_start"], "left").select(
        *keys, "month_start", (F.col("month_start") > F.col("last")).alias("is_forecast"),
        F.coalesce("value", F.lit(0.0)).alias("weighted"),
    ).withColumn("share", F.coalesce(F.try_divide("weighted", F.sum("weighted").over(month)), F.lit(0.0)))


#: Forecasting methods, the first of equally good ones preferred.
METHODS = ("recent_mean", "auto_arima", "exp_smoothing", "overall_mean")


def _miss(fitted: tuple | None, held: np.ndarray) -> float | None:
    """Sum of absolute differences between a forecast and the held-out values."""
    return None if fitted is None else float(np.abs(np.asarray(fitted[0], dtype=float) - held).sum())


def forecast_backtest(packed: DataFrame, test_months: int = 12) -> DataFrame:
    """How well each method would have forecast the last ``test_months`` of every type's series.

    Errors are absolute differences over the sum of the held-out values, null
    where that is 0 or a model can't be fitted. Types with less than a year of
    earlier values are left out.
    """
    if test_months < 1:
        raise ValueError("at least one month must be held out")
    split = packed.withColumn("train_months", (F.size("values") - test_months).cast("long")).where(
        F.col("train_months") >= forecast.MIN_SEASONAL_POINTS)
    held = F.slice("values", -test_months, test_months)
    split = split.select(
        "aircraft", "train_months", F.aggregate(held, zero(), lambda total, v: (total + v).cast(WEIGHT)).alias("actual"),
        F.transform(held, lambda v: v.cast("double")).alias("held"),
        F.slice("values", F.lit(1), F.col("train_months").cast("int")).alias("values"))
    split = forecast.with_series_stats(split)
    models = {"auto_arima": forecast.arima_values, "exp_smoothing": forecast.exp_smoothing_values}

    def fit(batches):
        for rows in batches:
            train, held = ([np.asarray(v, float) for v in rows[name]] for name in ("values", "held"))
            for name, model in models.items():
                rows[name] = pd.Series([_miss(f, h) for f, h in zip(model(train, test_months), held)], dtype="float64")
            yield rows.drop(columns=["values", "held"])

    for name in ("recent_mean", "overall_mean"):
        mean = F.col(name)
        split = split.withColumn(name, F.aggregate("held", F.lit(0.0), lambda total, v: total + F.abs(v - mean)))
    kept = split.select("aircraft", "train_months", "actual", "recent_mean", "overall_mean", "values", "held")
    schema = kept.drop("values", "held").schema.add("auto_arima", "double").add("exp_smoothing", "double")
    misses = forecast.spread_fits(kept, ["aircraft"]).mapInPandas(fit, schema)
    errors = {m: F.try_divide(F.when(~F.isnan(m), F.col(m)), F.col("actual").cast("double")) for m in METHODS}
    out = misses.select("aircraft", "train_months", "actual", *[errors[m].alias(f"{m}_error") for m in METHODS])
    ranked = [F.when(F.col(f"{m}_error").isNotNull(), F.struct(F.round(f"{m}_error", 6), F.lit(i), F.lit(m).alias("name")))
              for i, m in enumerate(METHODS)]
    return out.withColumn("best_method", F.array_min(F.array(*ranked))["name"])
