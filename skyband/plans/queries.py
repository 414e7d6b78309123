"""The query catalogue: each function reads the input tables of one data folder
and returns the DataFrame of one named analysis.

All take ``(spark, data_dir)`` plus keyword parameters with the defaults the
analyses use: ``list_name`` (exclusion list, default none), ``limits`` (band
limits), ``n`` (top-n size), ``years`` (fleet-mix years, default the latest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyband.domain import ALTERNATIVE_LIMITS, DEFAULT_LIMITS, DROPPED_AIRCRAFT, PROJECTED_FROM_YEAR
from skyband.operators import (
    band_design,
    bands,
    categories,
    fleet,
    fleet_profile,
    forecast,
    outlook,
    penetration,
    planning,
    prepare,
    presence,
    shares,
)
from skyband.plans import reports
from skyband.plans.pipeline import prepared, write_monthly_fact
from skyband.session import run_folder
from skyband.sources.tables import load_tables


# ---- preparation -----------------------------------------------------------

def ingest_traffic_monthly(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean monthly fact: one row per airport, aircraft type and month.

    The fact is written as a Parquet table partitioned by year (under
    ``output_dir``, or a fresh folder under the checkpoint folder) and
    returned read back from it.
    """
    path = f"{output_dir or run_folder(spark, 'ingest_traffic_monthly')}/monthly_fact"
    return write_monthly_fact(load_tables(spark, data_dir), path)


def reconcile_airport_years(spark: SparkSession, data_dir: str,
                            projected_from: int = PROJECTED_FROM_YEAR) -> DataFrame:
    """Yearly passengers per listed airport-year: observed before ``projected_from``, on file from then on."""
    p = prepared(spark, data_dir)
    return prepare.reconcile_airport_years(p.tables.airport_years, p.monthly_fact, projected_from)


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete the reports of each month are, to decide which months to leave out."""
    return prepare.month_completeness(load_tables(spark, data_dir).airport_traffic)


def excluded_airport_years(spark: SparkSession, data_dir: str, list_name: str | None = "default") -> DataFrame:
    """Airport-years removed by a named exclusion list."""
    return prepared(spark, data_dir, list_name).excluded


def banded_airport_years(spark: SparkSession, data_dir: str, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Every kept airport-year with its size band."""
    return prepared(spark, data_dir, list_name, limits).banded


def analysis_fact(spark: SparkSession, data_dir: str, list_name=None, codes=DROPPED_AIRCRAFT) -> DataFrame:
    """The monthly fact the fleet analyses read, without the aircraft types ``codes``."""
    return prepared(spark, data_dir, list_name, codes=codes).fact


def aircraft_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every aircraft type, standard map overridden by specs."""
    return categories.aircraft_category_map(spark, load_tables(spark, data_dir).aircraft_specs)


def aircraft_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted, comma-joined aircraft types of each category of the map."""
    return categories.aircraft_by_category(aircraft_category_map(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str, list_name=None) -> DataFrame:
    """Airports, years on file and the range of yearly passengers."""
    p = prepared(spark, data_dir, list_name)
    return bands.dataset_overview(p.airport_years_clean, p.banded)


def dimension_values(spark: SparkSession, data_dir: str, list_name=None) -> DataFrame:
    """Sorted distinct values of each analysis dimension."""
    p = prepared(spark, data_dir, list_name)
    return bands.dimension_values(p.fact, p.banded, run_folder(spark, "dimension_values"))


# ---- bands -----------------------------------------------------------------

def band_distribution(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Airport-years and mean yearly passengers per band and year."""
    return bands.band_distribution(prepared(spark, data_dir, list_name, limits).banded)


def band_profile(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Band statistics per year with bounds and share of the year's passengers."""
    p = prepared(spark, data_dir, list_name, limits)
    return bands.band_profile(p.banded, p.definitions)


def year_totals(spark, data_dir, list_name=None) -> DataFrame:
    """Airports and total yearly passengers per year."""
    return bands.year_totals(prepared(spark, data_dir, list_name).banded)


def rank_airports_in_band(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Airports of each band and year ranked by yearly passengers."""
    return bands.rank_airports_in_band(prepared(spark, data_dir, list_name, limits).banded,
                                       run_folder(spark, "rank_airports_in_band"))


def band_year_matrix(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Year x band airport counts."""
    p = prepared(spark, data_dir, list_name, limits)
    return bands.band_year_matrix(p.banded, p.limits)


def band_changes(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Airports changing band from one year to the next."""
    return bands.band_changes(prepared(spark, data_dir, list_name, limits).banded)


def band_transitions(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Counts of band-to-band moves from each year to the next."""
    return bands.band_transitions(prepared(spark, data_dir, list_name, limits).banded)


# ---- fleet evolution -------------------------------------------------------

def band_aircraft_monthly(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Movements and passengers per aircraft type and month within each band."""
    return fleet.band_aircraft_monthly(prepared(spark, data_dir, list_name, limits).band_fact)


def top_aircraft_by_movements(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, n=10) -> DataFrame:
    """Each band's n types with most movements."""
    return fleet.top_aircraft_by_movements(prepared(spark, data_dir, list_name, limits).band_fact, n)


def peak_period_movements(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, n=10) -> DataFrame:
    """Month with most movements of each band's leading types."""
    return fleet.peak_period_movements(prepared(spark, data_dir, list_name, limits).band_fact, n)


def peak_period_pax(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, n=10) -> DataFrame:
    """Month with most passengers of each band's leading types."""
    return fleet.peak_period_pax(prepared(spark, data_dir, list_name, limits).band_fact, n)


def pax_leader(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, n=10) -> DataFrame:
    """Leading type carrying most passengers in each band."""
    return fleet.pax_leader(prepared(spark, data_dir, list_name, limits).band_fact, n)


def pax_matrix_summary(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, n=10) -> DataFrame:
    """Passenger summary of each band's leading types."""
    return fleet.pax_matrix_summary(prepared(spark, data_dir, list_name, limits).band_fact, n)


def rank_airports_for_aircraft(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Airports of a band ranked by movements of each type in each month."""
    return fleet.rank_airports_for_aircraft(prepared(spark, data_dir, list_name, limits).band_fact,
                                            run_folder(spark, "rank_airports_for_aircraft"))


def aircraft_coverage(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Share of a band's airports reporting each type each month."""
    p = prepared(spark, data_dir, list_name, limits)
    return fleet.aircraft_coverage(p.band_fact, p.banded)


def _top_matrix(spark, data_dir, measure, list_name, limits, n) -> DataFrame:
    p = prepared(spark, data_dir, list_name, limits)
    top = fleet.top_aircraft_by_movements(p.band_fact, n)
    aircraft = sorted({r[0] for r in top.select("aircraft").distinct().collect()})
    return fleet.month_by_aircraft_matrix(fleet.leaders_monthly(p.band_fact, top), measure, aircraft, top)


def movements_matrix(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, n=10) -> DataFrame:
    """(band, month) x leading aircraft table of movements."""
    return _top_matrix(spark, data_dir, "movements", list_name, limits, n)


def pax_matrix(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, n=10) -> DataFrame:
    """(band, month) x leading aircraft table of passengers."""
    return _top_matrix(spark, data_dir, "pax", list_name, limits, n)


def band_monthly_totals(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Monthly traffic, active airports and flying types of each band."""
    return fleet.band_monthly_totals(prepared(spark, data_dir, list_name, limits).band_fact)


def approx_aircraft_reach(spark, data_dir, list_name=None) -> DataFrame:
    """Estimated airports served per aircraft type and year."""
    return fleet.approx_aircraft_reach(prepared(spark, data_dir, list_name).fact)


def band_category_mix(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Traffic by mapped category within each band and year."""
    p = prepared(spark, data_dir, list_name, limits)
    return fleet.band_category_mix(p.band_fact, p.category_map)


# ---- penetration -----------------------------------------------------------

def _penetration(p) -> DataFrame:
    return penetration.aircraft_penetration(p.fact, p.banded)


def aircraft_penetration(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Share of a band's active airports flying each type each month."""
    return _penetration(prepared(spark, data_dir, list_name, limits))


def top_aircraft_by_penetration(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, n=8) -> DataFrame:
    """Each band's n widest-reaching types."""
    pen = _penetration(prepared(spark, data_dir, list_name, limits))
    return penetration.top_aircraft_by_penetration(pen, n)


def most_diverse_period(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, n=8) -> DataFrame:
    """Month in which most of a band's widest-reaching types fly."""
    pen = _penetration(prepared(spark, data_dir, list_name, limits))
    return penetration.most_diverse_period(pen, n)


def penetration_matrix(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, n=8) -> DataFrame:
    """(band, month) x widest-reaching types table of penetration percentages."""
    pen = _penetration(prepared(spark, data_dir, list_name, limits))
    top = penetration.top_aircraft_by_penetration(pen, n)
    aircraft = sorted({r[0] for r in top.select("aircraft").distinct().collect()})
    return penetration.penetration_matrix(pen, top, aircraft)


# ---- fleet mix by passenger bucket -----------------------------------------

def airport_year_buckets(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Right-closed passenger bucket of each airport-year."""
    return categories.airport_year_buckets(prepared(spark, data_dir, list_name, limits).banded, limits)


def airport_year_traffic(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, years=None) -> DataFrame:
    """Selected airport-years with bucket and traffic totals."""
    p = prepared(spark, data_dir, list_name, limits)
    return categories.airport_year_traffic(categories.airport_year_buckets(p.banded, limits), p.fact, years)


def category_mix(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, years=None) -> DataFrame:
    """Stored-category composition of each passenger bucket."""
    p = prepared(spark, data_dir, list_name, limits)
    return categories.category_mix(categories.airport_year_buckets(p.banded, limits), p.fact, years)


def category_mix_matrix(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, years=None,
                        measure="pct_movements") -> DataFrame:
    """Category x bucket table of movement (or passenger) percentages."""
    mix = category_mix(spark, data_dir, list_name, limits, years)
    keys = sorted(r[0] for r in mix.select("bucket_key").distinct().collect())
    return categories.category_mix_matrix(mix, keys, measure)


def interval_detail(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, years=None) -> DataFrame:
    """Airports, their count and movements of each non-empty bucket."""
    return categories.interval_detail(airport_year_traffic(spark, data_dir, list_name, limits, years))


def interval_labels(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, years=None) -> DataFrame:
    """Readable labels of the non-empty buckets."""
    return categories.interval_labels(airport_year_traffic(spark, data_dir, list_name, limits, years))


# ---- presence --------------------------------------------------------------

def _presence(spark, data_dir, list_name, airports, aircraft):
    p = prepared(spark, data_dir, list_name)
    months = presence.calendar_months(p.fact)
    return p, months, presence.presence_streaks(p.fact, months, airports, aircraft)


def presence_sets(spark, data_dir, list_name=None, airports=None, aircraft=None) -> DataFrame:
    """Months in which each type served each airport."""
    return presence.presence_sets(prepared(spark, data_dir, list_name).fact, airports, aircraft)


def presence_streaks(spark, data_dir, list_name=None, airports=None, aircraft=None) -> DataFrame:
    """Run and gap statistics of every airport and aircraft pair."""
    return _presence(spark, data_dir, list_name, airports, aircraft)[2]


def filtered_streaks(spark, data_dir, list_name=None, airports=None, aircraft=None,
                     conditions=presence.DEFAULT_CONDITIONS) -> DataFrame:
    """Pairs whose run and gap statistics meet every condition."""
    return presence.filter_streaks(_presence(spark, data_dir, list_name, airports, aircraft)[2], conditions)


def presence_summary(spark, data_dir, list_name=None, airports=None, aircraft=None,
                     conditions=presence.DEFAULT_CONDITIONS) -> DataFrame:
    """Kept airports, types, pairs and the calendar."""
    _, months, streaks = _presence(spark, data_dir, list_name, airports, aircraft)
    return presence.presence_summary(presence.filter_streaks(streaks, conditions), months)


def streak_summary(spark, data_dir, list_name=None, airports=None, aircraft=None,
                   conditions=presence.DEFAULT_CONDITIONS) -> DataFrame:
    """Headline figures of the kept pairs."""
    streaks = _presence(spark, data_dir, list_name, airports, aircraft)[2]
    return presence.streak_summary(presence.filter_streaks(streaks, conditions))


def presence_long(spark, data_dir, list_name=None, airports=None, aircraft=None,
                  conditions=presence.DEFAULT_CONDITIONS) -> DataFrame:
    """Present/absent flag for every kept pair and calendar month."""
    p, months, streaks = _presence(spark, data_dir, list_name, airports, aircraft)
    return presence.presence_long(presence.filter_streaks(streaks, conditions), p.fact, months)


def pair_detail(spark, data_dir, list_name=None, airports=None, aircraft=None,
                conditions=presence.DEFAULT_CONDITIONS, airport=None, aircraft_code=None) -> DataFrame:
    """Monthly traffic of the kept pairs."""
    p, _, streaks = _presence(spark, data_dir, list_name, airports, aircraft)
    return presence.pair_detail(presence.filter_streaks(streaks, conditions), p.fact, airport, aircraft_code)


def pair_detail_summary(spark, data_dir, list_name=None, airports=None, aircraft=None,
                        conditions=presence.DEFAULT_CONDITIONS, airport=None, aircraft_code=None) -> DataFrame:
    """Totals of the pair detail."""
    return presence.pair_detail_summary(
        pair_detail(spark, data_dir, list_name, airports, aircraft, conditions, airport, aircraft_code)
    )


def presence_matrix(spark, data_dir, list_name=None, airports=None, aircraft=None) -> DataFrame:
    """One row per observed pair, one yes/no column per calendar month."""
    p = prepared(spark, data_dir, list_name)
    return presence.presence_matrix(p.fact, presence.calendar_months(p.fact), airports, aircraft)


def aircraft_continuity(spark, data_dir, list_name=None) -> DataFrame:
    """Per type: how steadily it serves its airports."""
    return presence.aircraft_continuity(_presence(spark, data_dir, list_name, None, None)[2])


# ---- weighted shares -------------------------------------------------------

def _series(spark, data_dir, list_name=None, lo=None, hi=None):
    p = prepared(spark, data_dir, list_name)
    rows = shares.in_pax_range(p.fact, p.banded, lo, hi)
    return p, rows, shares.monthly_series(rows, ["aircraft"])


def weighted_monthly_series(spark, data_dir, list_name=None, lo=None, hi=None) -> DataFrame:
    """Monthly weighted index (movements x pax per row, summed) per aircraft type."""
    return _series(spark, data_dir, list_name, lo, hi)[2]


def _aircraft_shares(spark, data_dir, list_name, lo, hi, start=None, end=None):
    p, rows, series = _series(spark, data_dir, list_name, lo, hi)
    months = shares.union_months(series)
    return p, rows, series, months, shares.share_history(series, "aircraft", months, start, end)


def aircraft_share_history(spark, data_dir, list_name=None, lo=None, hi=None, start=None, end=None) -> DataFrame:
    """Each type's share of the monthly weighted index over observed months."""
    return _aircraft_shares(spark, data_dir, list_name, lo, hi, start, end)[4]


def _category_shares(spark, data_dir, list_name, lo, hi, start=None, end=None):
    p, rows, series = _series(spark, data_dir, list_name, lo, hi)
    months = shares.union_months(series)
    cat = shares.category_series(series, p.category_map)
    return p, rows, shares.share_history(cat, "category", months, start, end)


def category_share_history(spark, data_dir, list_name=None, lo=None, hi=None, start=None, end=None) -> DataFrame:
    """Each mapped category's share of the monthly weighted index over observed months."""
    return _category_shares(spark, data_dir, list_name, lo, hi, start, end)[2]


def relevant_aircraft(spark, data_dir, list_name=None, lo=None, hi=None, threshold=0.0001,
                      start=None, end=None) -> DataFrame:
    """Types whose weighted share reaches the threshold in any month, whatever period is shown."""
    return shares.relevant_keys(_aircraft_shares(spark, data_dir, list_name, lo, hi)[4], "aircraft", threshold)


def representative_aircraft(spark, data_dir, list_name=None, lo=None, hi=None, threshold=0.0001,
                            start=None, end=None) -> DataFrame:
    """Relevant type with the largest weighted total and its share of the whole, over all months."""
    _, _, series, _, sh = _aircraft_shares(spark, data_dir, list_name, lo, hi)
    return shares.representative_aircraft(series, shares.relevant_keys(sh, "aircraft", threshold))


def largest_aircraft(spark, data_dir, list_name=None, lo=None, hi=None, threshold=0.0001,
                     start=None, end=None) -> DataFrame:
    """Relevant type with the most seats, over all months."""
    p, _, _, _, sh = _aircraft_shares(spark, data_dir, list_name, lo, hi)
    return shares.largest_aircraft(shares.relevant_keys(sh, "aircraft", threshold), p.tables.aircraft_specs)


def representative_category(spark, data_dir, list_name=None, lo=None, hi=None, threshold=0.0001,
                            by="stored") -> DataFrame:
    """Largest weighted category group among relevant mapped categories."""
    p, rows, sh = _category_shares(spark, data_dir, list_name, lo, hi)
    return shares.representative_category(rows, shares.relevant_keys(sh, "category", threshold), p.category_map, by)


def highest_category(spark, data_dir, list_name=None, lo=None, hi=None, threshold=0.0001) -> DataFrame:
    """Highest relevant mapped category, compared as text."""
    sh = _category_shares(spark, data_dir, list_name, lo, hi)[2]
    return shares.highest_category(shares.relevant_keys(sh, "category", threshold))


def share_matrix(spark, data_dir, list_name=None, lo=None, hi=None, start=None, end=None, threshold=0.0001,
                 key="aircraft") -> DataFrame:
    """Month x relevant type (or category) table of weighted shares over the selected period."""
    if key == "aircraft":
        sh = _aircraft_shares(spark, data_dir, list_name, lo, hi)[4]
    else:
        sh = _category_shares(spark, data_dir, list_name, lo, hi)[2]
    relevant = shares.relevant_keys(sh, key, threshold)
    names = sorted(r[0] for r in relevant.select(key).collect())
    kept = shares.trim_period(sh.join(relevant.select(key), key, "left_semi"), start, end)
    return shares.share_matrix(kept, key, names)


# ---- forecasts -------------------------------------------------------------

def _packed_series(spark, data_dir, list_name=None, lo=None, hi=None, keys=("aircraft",)):
    """Weighted monthly series packed one row per key (values array in month order)."""
    p = prepared(spark, data_dir, list_name)
    return shares.pack_monthly(shares.in_pax_range(p.fact, p.banded, lo, hi), list(keys))


def forecast_recent_mean(spark, data_dir, list_name=None, horizon=24, lo=None, hi=None) -> DataFrame:
    """Short or all-zero type series: repeat the mean of the last six values."""
    return forecast.forecast_recent_mean(_packed_series(spark, data_dir, list_name, lo, hi), ["aircraft"], horizon)


def forecast_overall_mean(spark, data_dir, list_name=None, horizon=24, lo=None, hi=None) -> DataFrame:
    """Every type series: repeat the mean of the whole series."""
    return forecast.forecast_overall_mean(_packed_series(spark, data_dir, list_name, lo, hi), ["aircraft"], horizon)


def forecast_exp_smoothing(spark, data_dir, list_name=None, horizon=24, lo=None, hi=None) -> DataFrame:
    """Every type series with two or more values: fitted simple exponential smoothing."""
    return forecast.forecast_exp_smoothing(_packed_series(spark, data_dir, list_name, lo, hi), ["aircraft"], horizon)


def forecast_auto_arima(spark, data_dir, list_name=None, horizon=24, lo=None, hi=None) -> DataFrame:
    """Seasonal ARIMA forecast of each type series with a full season."""
    return forecast.forecast_auto_arima(_packed_series(spark, data_dir, list_name, lo, hi), ["aircraft"], horizon)


def forecast_by_key(spark, data_dir, list_name=None, lo=None, hi=None, horizon=24) -> DataFrame:
    """History and forecast of every type series by the fallback chain."""
    return forecast.forecast_by_key(_packed_series(spark, data_dir, list_name, lo, hi), ["aircraft"], horizon)


def airport_aircraft_forecast(spark, data_dir, list_name=None, lo=None, hi=None, horizon=24) -> DataFrame:
    """The forecast chain keyed by (airport, aircraft): many thousands of series in parallel."""
    keys = ["airport", "aircraft"]
    return forecast.forecast_packed(_packed_series(spark, data_dir, list_name, lo, hi, keys), keys, horizon)


def _forecast_shares(spark, data_dir, list_name, lo, hi, horizon, by_category=False, anchor="series_end"):
    p, rows, _ = _series(spark, data_dir, list_name, lo, hi)
    packed = shares.pack_monthly(rows, ["aircraft"])
    cutoff = packed.agg(F.max("last")).first()[0]
    if anchor == "cutoff":
        packed = forecast.pad_to(packed, cutoff)
    elif anchor != "series_end":
        raise ValueError("anchor must be 'series_end' or 'cutoff'")
    values = forecasts = forecast.forecast_packed(packed, ["aircraft"], horizon)
    key = "aircraft"
    if by_category:
        values = shares.category_series(values, p.category_map, "value")
        key = "category"
    months = shares.union_months(values)
    sh = shares.share_history(values.select(key, "month_start", "value"), key, months, value="value")
    return shares.mark_forecasts(sh, forecasts, key, cutoff, p.category_map if by_category else None), key, cutoff


def aircraft_share_forecast(spark, data_dir, list_name=None, lo=None, hi=None, horizon=24,
                            anchor="series_end") -> DataFrame:
    """Each type's share of the weighted index over history and forecast.

    With ``anchor="series_end"`` each forecast starts after its own series'
    last month, so a retired type's forecast lands in months other types show
    as history; ``anchor="cutoff"`` first pads every series with zeros up to
    the latest month, so all forecasts start together.
    """
    return _forecast_shares(spark, data_dir, list_name, lo, hi, horizon, anchor=anchor)[0]


def category_share_forecast(spark, data_dir, list_name=None, lo=None, hi=None, horizon=24) -> DataFrame:
    """Mapped category shares over history and forecast, summing the type forecasts."""
    return _forecast_shares(spark, data_dir, list_name, lo, hi, horizon, by_category=True)[0]


def rank_series_by_share(spark, data_dir, list_name=None, lo=None, hi=None, horizon=24,
                         threshold=0.0001) -> DataFrame:
    """Relevant types ordered by their summed share over history and forecast."""
    sh, key, cutoff = _forecast_shares(spark, data_dir, list_name, lo, hi, horizon)
    relevant = shares.relevant_keys(sh, key, threshold, cutoff)
    totals = sh.join(relevant.select(key), key, "left_semi").groupBy(key).agg(F.sum("share").alias("total_share"))
    w = Window.orderBy(F.desc(F.round("total_share", 6)), F.asc(key))
    return totals.coalesce(1).select(F.row_number().over(w).alias("rank"), key, "total_share")


def weighted_share_forecast(spark, data_dir, list_name=None, lo=None, hi=None, horizon=24, threshold=0.0001,
                            start=None, end=None) -> DataFrame:
    """The whole weighted-share job; returns the relevant types' shares over the selected period.

    Headline tables (representative and largest aircraft, representative and
    highest category, category shares, ranking) are written beside it.
    """
    return reports.weighted_share_report(spark, data_dir, None, list_name, lo, hi, horizon, threshold, start, end)


def airport_seasonality(spark, data_dir, list_name=None) -> DataFrame:
    """Airports ranked by how strongly their monthly movements follow a 12-month season."""
    return outlook.airport_seasonality(prepared(spark, data_dir, list_name).fact, run_folder(spark, "airport_seasonality"))


def airport_band_outlook(spark, data_dir, limits=DEFAULT_LIMITS) -> DataFrame:
    """Each airport's passengers of the next two years and the size band they lead to."""
    return outlook.airport_band_outlook(prepared(spark, data_dir).monthly_fact, limits)


def band_fleet_mix_forecast(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, horizon=24) -> DataFrame:
    """Share of each aircraft category in each band's weighted traffic, observed and forecast."""
    p = prepared(spark, data_dir, list_name, limits)
    return outlook.band_fleet_mix_forecast(p.band_fact, p.category_map, horizon)


def forecast_backtest(spark, data_dir, list_name=None, lo=None, hi=None, test_months=12) -> DataFrame:
    """How well each forecasting method would have predicted the latest months of each type's series."""
    return outlook.forecast_backtest(_packed_series(spark, data_dir, list_name, lo, hi), test_months)


# ---- planning --------------------------------------------------------------

def constant_use(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, min_run=6, min_monthly=0) -> DataFrame:
    """Airports in each band using each type, and using it steadily, per year."""
    p = prepared(spark, data_dir, list_name, limits)
    return planning.constant_use(planning.yearly_use(p.fact, min_monthly), p.banded, min_run)


def steady_share_trend(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, min_run=6, min_monthly=0) -> DataFrame:
    """Share of each band's airports that use a type steadily, per year, and its change from the year before."""
    p = prepared(spark, data_dir, list_name, limits)
    return planning.steady_share_trend(planning.constant_use(planning.yearly_use(p.fact, min_monthly), p.banded, min_run))


def critical_aircraft(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, min_run=6, min_monthly=0,
                      min_share=0.1, max_category="4F") -> DataFrame:
    """Design aircraft of each band and year."""
    p = prepared(spark, data_dir, list_name, limits)
    constant = planning.constant_use(planning.yearly_use(p.fact, min_monthly), p.banded, min_run)
    return planning.critical_aircraft(constant, p.category_map, p.tables.aircraft_specs, min_share, max_category)


def steady_fleet_changes(spark, data_dir, list_name=None, min_run=6, min_monthly=0) -> DataFrame:
    """Types that each airport began or ceased to use steadily from one year to the next."""
    p = prepared(spark, data_dir, list_name)
    return planning.steady_fleet_changes(planning.yearly_use(p.fact, min_monthly), p.excluded, min_run)


def runway_fit(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, min_run=6, min_monthly=0,
               min_share=0.1, max_category="4F") -> DataFrame:
    """Whether the design aircraft of each airport's band can use the airport's longest runway."""
    critical = critical_aircraft(spark, data_dir, list_name, limits, min_run, min_monthly, min_share, max_category)
    p = prepared(spark, data_dir, list_name, limits)
    return planning.runway_fit(p.banded, critical, p.tables.airport_runways)


def runway_plan(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, min_run=6, min_monthly=0,
                min_share=0.1, max_category="4F") -> DataFrame:
    """Runway that each airport will lack for the design aircraft of the band it is forecast to reach."""
    critical = critical_aircraft(spark, data_dir, list_name, limits, min_run, min_monthly, min_share, max_category)
    return planning.runway_plan(airport_band_outlook(spark, data_dir, limits), critical, load_tables(spark, data_dir).airport_runways)


def band_scheme_comparison(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, other_limits=ALTERNATIVE_LIMITS,
                           min_run=6, min_monthly=0, min_share=0.1, max_category="4F") -> DataFrame:
    """Bands and design aircraft under two schemes of limits, beside the largest type each airport uses steadily."""
    out = run_folder(spark, "band_scheme_comparison")
    p, other = (prepared(spark, data_dir, list_name, scheme).materialize(f"{out}/{name}")
                for name, scheme in (("scheme", limits), ("other_scheme", other_limits)))
    specs = p.tables.aircraft_specs
    use = reports.write_table(planning.yearly_use(p.fact, min_monthly), f"{out}/yearly_use")
    design = [planning.critical_aircraft(planning.constant_use(use, scheme.banded, min_run), p.category_map, specs, min_share, max_category)
              for scheme in (p, other)]
    own = planning.steady_at_airport(use, p.category_map, specs, min_run, max_category)
    return planning.band_scheme_comparison(p.banded, design[0], other.banded, design[1], own)


def cluster_airports(spark, data_dir, list_name=None, year=2024, k=5, seed=1) -> DataFrame:
    """k-means groups of airports by yearly passengers and peak-hour measures."""
    p = prepared(spark, data_dir, list_name)
    features = planning.airport_features(p.banded, p.tables.airport_peaks, year)
    return planning.cluster_airports(features, k, seed)


def _own_aircraft(p, min_run=6, min_monthly=0, max_category="4F") -> DataFrame:
    return planning.steady_at_airport(planning.yearly_use(p.fact, min_monthly), p.category_map, p.tables.aircraft_specs,
                                      min_run, max_category)


def derive_band_limits(spark, data_dir, list_name=None, year=2024, max_limits=10, min_airports=4, min_run=6, min_monthly=0,
                       max_category="4F") -> DataFrame:
    """Band limits that put airports with similar aircraft together, derived from one year's steady use."""
    p = prepared(spark, data_dir, list_name)
    own = _own_aircraft(p, min_run, min_monthly, max_category)
    return band_design.derive_band_limits(p.banded, own, p.tables.aircraft_specs, year, max_limits, min_airports)


def band_separators(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, min_run=6, min_monthly=0, max_category="4F") -> DataFrame:
    """How far peak-hour passengers and aircraft weight set neighbouring bands apart."""
    p = prepared(spark, data_dir, list_name, limits)
    return band_design.band_separators(p.banded, p.tables.airport_peaks, _own_aircraft(p, min_run, min_monthly, max_category),
                                       p.tables.aircraft_specs)


def band_fleet_shifts(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, min_months=6) -> DataFrame:
    """The month since which a type has been used by lastingly more, or fewer, of a band's airports."""
    p = prepared(spark, data_dir, list_name, limits)
    return fleet_profile.band_fleet_shifts(_penetration(p), p.band_fact, min_months)


def atypical_airports(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Airports whose fleet differs most from that of their band, and the type that sets them apart."""
    return fleet_profile.atypical_airports(prepared(spark, data_dir, list_name, limits).band_fact, run_folder(spark, "atypical_airports"))


def seat_occupancy(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Passengers per seat offered of each type in each band and year."""
    p = prepared(spark, data_dir, list_name, limits)
    return fleet_profile.seat_occupancy(p.band_fact, p.tables.aircraft_specs)


def service_survival(spark, data_dir, list_name=None) -> DataFrame:
    """The chance that a newly begun service of a type still runs after a number of months."""
    fact = prepared(spark, data_dir, list_name).fact
    return fleet_profile.service_survival(fact, presence.calendar_months(fact))


# ---- end-to-end reports ----------------------------------------------------

def band_overview_report(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS) -> DataFrame:
    """Band overview report end to end; side outputs are written under the checkpoint folder."""
    return reports.band_overview_report(spark, data_dir, None, list_name, limits)


def band_fleet_report(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, n=10) -> DataFrame:
    """Fleet evolution report end to end."""
    return reports.band_fleet_report(spark, data_dir, None, list_name, limits, n)


def penetration_report(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, n=8) -> DataFrame:
    """Penetration report end to end."""
    return reports.penetration_report(spark, data_dir, None, list_name, limits, n)


def category_mix_report(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, years=None) -> DataFrame:
    """Fleet-mix report end to end."""
    return reports.category_mix_report(spark, data_dir, None, list_name, limits, years)


def planning_report(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, year=2024, min_run=6, min_monthly=0,
                    min_share=0.1, max_category="4F") -> DataFrame:
    """Planning study end to end."""
    return reports.planning_report(spark, data_dir, None, list_name, limits, year, min_run, min_monthly, min_share, max_category)


def presence_report(spark, data_dir, list_name=None, limits=DEFAULT_LIMITS, airports=None, aircraft=None,
                    conditions=presence.DEFAULT_CONDITIONS) -> DataFrame:
    """Presence report end to end."""
    return reports.presence_report(spark, data_dir, None, list_name, limits, airports, aircraft, conditions)
