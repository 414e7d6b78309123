"""Forecast many monthly series in parallel.

Series are long rows (keys..., month_start, value). Short or all-zero series
get the recent-mean forecast, computed with built-in aggregates. Every other
series is packed into one row, never larger than the months on file, and fitted
in Python workers: Spark deals the series to tasks by key, and each task fits
many at once. Each forecast starts after its own series' last month.

Fallback chain of ``forecast_by_key``: recent mean (fewer than 12 values or a
zero sum) -> seasonal ARIMA -> exponential smoothing -> overall mean.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyband.functions.timeseries import FitError, auto_sarimas, fit_ses
from skyband.operators.shares import series_sql

HORIZON = 24
MIN_SEASONAL_POINTS = 12
RECENT_POINTS = 6
FIT_TASKS_PER_CORE = 3


def _check_horizon(horizon: int) -> int:
    if int(horizon) < 1:
        raise ValueError("the forecast horizon must be at least 1")
    return int(horizon)


def as_double_series(series: DataFrame, keys: list[str], value: str = "weighted") -> DataFrame:
    return series.select(*keys, "month_start", F.col(value).cast("double").alias("value"))


def pack_series(series: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key from long rows (keys, month_start, value) of gap-filled series."""
    packed = series.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("month_start", "value"))), lambda p: p["value"])
        .alias("values"),
        F.min("month_start").alias("first"),
        F.max("month_start").alias("last"),
    )
    return with_series_stats(packed)


def with_series_stats(packed: DataFrame) -> DataFrame:
    """Add count, sum, overall mean and mean of the last six values, from the values array.

    Every forecast branch and the history read this one packed row per key,
    so the series are shuffled once per query.
    """
    values = F.transform("values", lambda v: v.cast("double"))
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    n = F.size(values)
    tail = F.slice(values, F.greatest(n - RECENT_POINTS + 1, F.lit(1)), RECENT_POINTS)
    return packed.select(
        *[c for c in packed.columns if c != "values"],
        values.alias("values"),
        n.cast("long").alias("n"),
        total.alias("total"),
        (total / n).alias("overall_mean"),
        (F.aggregate(tail, F.lit(0.0), lambda acc, v: acc + v) / F.size(tail)).alias("recent_mean"),
    )


def pad_to(packed: DataFrame, cutoff) -> DataFrame:
    """Extend every packed series with zeros from its last month up to ``cutoff``."""
    gap = F.greatest(F.months_between(F.lit(cutoff).cast("date"), F.col("last")).cast("int"), F.lit(0))
    zero = F.lit(0).cast(packed.schema["values"].dataType.elementType)
    return packed.withColumn("values", F.concat("values", F.array_repeat(zero, gap))).withColumn(
        "last", F.greatest(F.col("last"), F.lit(cutoff).cast("date"))
    )


def as_packed(series: DataFrame, keys: list[str]) -> DataFrame:
    """Packed rows with statistics, from long rows or from already packed rows."""
    if "values" not in series.columns:
        return pack_series(series, keys)
    if "n" not in series.columns:
        return with_series_stats(series)
    return series


def _is_short(packed: DataFrame):
    return (F.col("n") < MIN_SEASONAL_POINTS) | (F.col("total") == 0)


def _steps(stats: DataFrame, keys: list[str], value: str, horizon: int) -> DataFrame:
    return stats.select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "last", F.col(value).alias("value")
    ).select(*keys, F.add_months("last", F.col("step")).alias("month_start"), F.col("step").cast("int"), "value")


def forecast_recent_mean(series: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    """Series with fewer than 12 values or a zero sum: repeat the mean of their last six values."""
    horizon = _check_horizon(horizon)
    packed = as_packed(series, keys)
    return _steps(packed.filter(_is_short(packed)), keys, "recent_mean", horizon)


def forecast_overall_mean(series: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    """Every series: repeat the mean of all its values."""
    horizon = _check_horizon(horizon)
    return _steps(as_packed(series, keys), keys, "overall_mean", horizon)


def spread_fits(packed: DataFrame, keys: list[str]) -> DataFrame:
    """Packed series dealt to enough tasks to fit models on every core.

    Fitting is CPU-bound while the packed series are small in bytes, so
    adaptive coalescing would pack them into a few tasks. A session that starts
    with few executors still gets its number of shuffle partitions.
    """
    spark = packed.sparkSession
    parts = max(spark.sparkContext.defaultParallelism * FIT_TASKS_PER_CORE,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    # dealt by a hash: the series lie by key already, and Spark would leave out an exchange that repeats this
    return packed.repartition(parts, F.xxhash64(*keys))


def _fit_packed(packed: DataFrame, keys: list[str], horizon: int, fitter) -> DataFrame:
    """Forecast each packed series with ``fitter`` in Python workers: (keys, month_start, step, value, method).

    ``mapInPandas`` receives Arrow batches of packed rows, and ``fitter`` gets
    the series of a whole batch to fit them together. One row per series comes
    back; Spark unpacks its months.
    """
    schema = T.StructType([packed.schema[k] for k in keys]).add("last", "date") \
        .add("ahead", T.ArrayType(T.DoubleType())).add("method", "string")

    def run(batches):
        for rows in batches:
            found = fitter([np.asarray(values, dtype=float) for values in rows["values"]], horizon)
            fitted = [f is not None for f in found]
            yield rows.loc[fitted, [*keys, "last"]].assign(
                ahead=pd.Series([f[0] for f in found if f is not None], index=rows.index[fitted], dtype=object),
                method=pd.Series([f[1] for f in found if f is not None], index=rows.index[fitted], dtype=object))

    fits = spread_fits(packed.select(*keys, "values", "last"), keys).mapInPandas(run, schema)
    return fits.select(*keys, "last", "method", F.posexplode("ahead").alias("i", "value")).select(
        *keys, F.add_months(F.trunc("last", "month"), F.col("i") + 1).alias("month_start"), (F.col("i") + 1).alias("step"),
        "value", "method")


def exp_smoothing_values(series: list[np.ndarray], horizon: int) -> list:
    """Forecast and method of each series; None for those with fewer than two values or values that aren't finite."""
    def one(y):
        try:
            return np.full(horizon, fit_ses(y)[2]), "exp_smoothing"
        except FitError:
            return None

    return [one(y) for y in series]


def arima_values(series: list[np.ndarray], horizon: int) -> list:
    """Forecast and method of each series; None for those without a full season, a sum or a stable model."""
    found: list = [None] * len(series)
    long_enough = [i for i, y in enumerate(series) if len(y) >= MIN_SEASONAL_POINTS and float(np.sum(y)) != 0.0]
    for i, fit in zip(long_enough, auto_sarimas([series[i] for i in long_enough], horizon)):
        found[i] = fit and (fit[0], "auto_arima")
    return found


def _chain_values(series: list[np.ndarray], horizon: int) -> list:
    return [found or exp_smoothing_values([y], horizon)[0] or (np.full(horizon, np.mean(y)), "overall_mean")
            for y, found in zip(series, arima_values(series, horizon))]


def forecast_exp_smoothing(series: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    """Every series with at least two values: the final fitted smoothing level, repeated."""
    horizon = _check_horizon(horizon)
    return _fit_packed(as_packed(series, keys), keys, horizon, exp_smoothing_values).drop("method")


def forecast_auto_arima(series: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    """Series with a full season and a non-zero sum: seasonal ARIMA forecast, negatives clipped to 0."""
    horizon = _check_horizon(horizon)
    return _fit_packed(as_packed(series, keys), keys, horizon, arima_values).drop("method")


def forecast_by_key(series: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    """History and forecast of every key from long or packed rows; see ``forecast_packed``."""
    return forecast_packed(as_packed(series, keys), keys, horizon)


def forecast_packed(packed: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    """History and forecast of every key: (keys, month_start, value, is_forecast, method).

    Routing happens in Spark on the packed series: the recent-mean branch is
    built-in expressions; only the remaining keys reach the Python fitter,
    which falls back from seasonal ARIMA to exponential smoothing to the
    overall mean per key. History is unpacked from the same rows.
    """
    horizon = _check_horizon(horizon)
    packed = as_packed(packed, keys)
    short = packed.filter(_is_short(packed))
    recent = _steps(short, keys, "recent_mean", horizon).withColumn("method", F.lit("recent_mean"))
    fitted = _fit_packed(packed.filter(~_is_short(packed)), keys, horizon, _chain_values)
    forecasts = recent.unionByName(fitted).select(
        *keys, "month_start", "value", F.lit(True).alias("is_forecast"), "method"
    )
    history = packed.select(*keys, "first", F.posexplode("values").alias("i", "value")).select(
        *keys, F.add_months("first", F.col("i")).alias("month_start"), "value",
        F.lit(False).alias("is_forecast"), F.lit("history").alias("method"),
    )
    return history.unionByName(forecasts)


# Reference SQL (DuckDB) of the mean forecasts over the per-type weighted
# series with default parameters (horizon 24).
_SERIES_SQL = """
WITH ranked AS (
    SELECT aircraft, month_start, CAST(weighted AS DOUBLE) AS v,
           row_number() OVER (PARTITION BY aircraft ORDER BY month_start DESC) AS from_end
    FROM series
),
stats AS (
    SELECT aircraft, count(*) AS n, sum(v) AS total, max(month_start) AS last, avg(v) AS overall,
           avg(v) FILTER (WHERE from_end <= 6) AS recent
    FROM ranked GROUP BY aircraft
),
steps AS (SELECT unnest(range(1, 25)) AS step)
"""

FORECAST_RECENT_MEAN_SQL = series_sql(_SERIES_SQL + """
SELECT aircraft, CAST(last + to_months(CAST(step AS INTEGER)) AS DATE) AS month_start, CAST(step AS INTEGER) AS step,
       recent AS value
FROM stats, steps WHERE n < 12 OR total = 0
""")

FORECAST_OVERALL_MEAN_SQL = series_sql(_SERIES_SQL + """
SELECT aircraft, CAST(last + to_months(CAST(step AS INTEGER)) AS DATE) AS month_start, CAST(step AS INTEGER) AS step,
       overall AS value
FROM stats, steps
""")
