"""End-to-end reports: one run per analysis view, from the raw tables to written tables.

Each report reads the written monthly fact (see ``plans/pipeline.py``) and
writes the banded airport-years, so every later output reads compact tables
rather than re-deriving them from raw reports, and a lost executor re-reads a
table instead of replaying the lineage. Every side
output is written as its own Parquet table under ``output_dir``; the report
returns its main table read back from disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from skyband.domain import ALTERNATIVE_LIMITS, DEFAULT_LIMITS
from skyband.operators import band_design, bands, categories, fleet, forecast, penetration, planning, presence, shares
from skyband.plans.pipeline import prepared
from skyband.session import run_folder


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _staged(spark, data_dir, output_dir, name, list_name, limits):
    folder = output_dir or run_folder(spark, name)
    return folder, prepared(spark, data_dir, list_name, limits).materialize(folder)


def band_overview_report(spark: SparkSession, data_dir: str, output_dir: str | None = None, list_name=None,
                         limits=DEFAULT_LIMITS) -> DataFrame:
    """Band overview: yearly passengers per airport, bands and band statistics. Returns band_profile."""
    out, p = _staged(spark, data_dir, output_dir, "band_overview_report", list_name, limits)
    write_table(p.monthly_fact, f"{out}/monthly_fact")
    profile = write_table(bands.band_profile(p.banded, p.definitions), f"{out}/band_profile")
    write_table(bands.band_distribution(p.banded), f"{out}/band_distribution")
    write_table(bands.year_totals(p.banded), f"{out}/year_totals")
    write_table(bands.rank_airports_in_band(p.banded, out), f"{out}/rank_airports_in_band")
    write_table(bands.band_year_matrix(p.banded, p.limits), f"{out}/band_year_matrix")
    write_table(bands.band_changes(p.banded), f"{out}/band_changes")
    return profile


def band_fleet_report(spark: SparkSession, data_dir: str, output_dir: str | None = None, list_name=None,
                      limits=DEFAULT_LIMITS, n: int = 10) -> DataFrame:
    """Fleet evolution within bands. Returns band_aircraft_monthly."""
    out, p = _staged(spark, data_dir, output_dir, "band_fleet_report", list_name, limits)
    band_fact = p.band_fact
    monthly = write_table(fleet.band_aircraft_monthly(band_fact), f"{out}/band_aircraft_monthly")
    top = write_table(fleet.top_aircraft_by_movements(band_fact, n), f"{out}/top_aircraft_by_movements")
    leaders = monthly.join(F.broadcast(top.select("band", "aircraft")), ["band", "aircraft"], "left_semi")
    write_table(fleet.peak_period(leaders, "movements"), f"{out}/peak_period_movements")
    write_table(fleet.peak_period(leaders, "pax"), f"{out}/peak_period_pax")
    write_table(fleet.pax_leader_of(top), f"{out}/pax_leader")
    write_table(fleet.leaders_summary(leaders), f"{out}/pax_matrix_summary")
    write_table(fleet.aircraft_coverage(band_fact, p.banded), f"{out}/aircraft_coverage")
    write_table(fleet.rank_airports_for_aircraft(band_fact, out), f"{out}/rank_airports_for_aircraft")
    return monthly


def penetration_report(spark: SparkSession, data_dir: str, output_dir: str | None = None, list_name=None,
                       limits=DEFAULT_LIMITS, n: int = 8) -> DataFrame:
    """Aircraft penetration within bands. Returns aircraft_penetration."""
    out, p = _staged(spark, data_dir, output_dir, "penetration_report", list_name, limits)
    pen = write_table(penetration.aircraft_penetration(p.fact, p.banded), f"{out}/aircraft_penetration")
    write_table(penetration.top_aircraft_by_penetration(pen, n), f"{out}/top_aircraft_by_penetration")
    write_table(penetration.most_diverse_period(pen, n), f"{out}/most_diverse_period")
    return pen


def category_mix_report(spark: SparkSession, data_dir: str, output_dir: str | None = None, list_name=None,
                        limits=DEFAULT_LIMITS, years=None) -> DataFrame:
    """Fleet mix by passenger bucket for the selected years (default the latest). Returns category_mix."""
    out, p = _staged(spark, data_dir, output_dir, "category_mix_report", list_name, limits)
    buckets = categories.airport_year_buckets(p.banded, p.limits)
    mix = write_table(categories.category_mix(buckets, p.fact, years), f"{out}/category_mix")
    traffic = write_table(categories.airport_year_traffic(buckets, p.fact, years), f"{out}/airport_year_traffic")
    write_table(categories.interval_detail(traffic), f"{out}/interval_detail")
    write_table(categories.interval_labels(traffic), f"{out}/interval_labels")
    write_table(categories.category_legend(p.category_map), f"{out}/category_legend")
    return mix


def presence_report(spark: SparkSession, data_dir: str, output_dir: str | None = None, list_name=None,
                    limits=DEFAULT_LIMITS, airports=None, aircraft=None,
                    conditions=presence.DEFAULT_CONDITIONS, airport=None, aircraft_code=None) -> DataFrame:
    """Presence: run and gap statistics, filtered, with summaries and detail. Returns filtered_streaks."""
    out, p = _staged(spark, data_dir, output_dir, "presence_report", list_name, limits)
    months = presence.calendar_months(p.fact)
    streaks = presence.presence_streaks(p.fact, months, airports, aircraft)
    kept = write_table(presence.filter_streaks(streaks, conditions), f"{out}/filtered_streaks")
    write_table(presence.presence_summary(kept, months), f"{out}/presence_summary")
    write_table(presence.streak_summary(kept), f"{out}/streak_summary")
    write_table(presence.presence_long(kept, p.fact, months), f"{out}/presence_long")
    detail = write_table(presence.pair_detail(kept, p.fact, airport, aircraft_code), f"{out}/pair_detail")
    write_table(presence.pair_detail_summary(detail), f"{out}/pair_detail_summary")
    return kept


def planning_report(spark: SparkSession, data_dir: str, output_dir: str | None = None, list_name=None, limits=DEFAULT_LIMITS,
                    year: int = 2024, min_run: int = 6, min_monthly: float = 0, min_share: float = 0.1,
                    max_category: str = "4F") -> DataFrame:
    """Planning study: steady use, design aircraft, runway fit, airport groups and derived limits.

    Returns one year's bands as a readable sheet.
    """
    out, p = _staged(spark, data_dir, output_dir, "planning_report", list_name, limits)
    specs = p.tables.aircraft_specs

    def design(scheme, use) -> DataFrame:
        return planning.critical_aircraft(use, scheme.category_map, specs, min_share, max_category)

    use = write_table(planning.yearly_use(p.fact, min_monthly), f"{out}/yearly_use")
    constant = write_table(planning.constant_use(use, p.banded, min_run), f"{out}/constant_use")
    critical = write_table(design(p, constant), f"{out}/critical_aircraft")
    write_table(planning.steady_share_trend(constant), f"{out}/steady_share_trend")
    write_table(planning.steady_fleet_changes(use, p.excluded, min_run), f"{out}/steady_fleet_changes")
    own = write_table(planning.steady_at_airport(use, p.category_map, specs, min_run, max_category), f"{out}/own_aircraft")
    other = prepared(spark, data_dir, list_name, ALTERNATIVE_LIMITS).materialize(f"{out}/other_scheme")
    other_critical = design(other, planning.constant_use(use, other.banded, min_run))
    write_table(planning.band_scheme_comparison(p.banded, critical, other.banded, other_critical, own), f"{out}/band_scheme_comparison")
    fit = write_table(planning.runway_fit(p.banded, critical, p.tables.airport_runways), f"{out}/runway_fit")
    features = planning.airport_features(p.banded, p.tables.airport_peaks, year)
    write_table(planning.cluster_airports(features), f"{out}/cluster_airports")
    write_table(band_design.derive_band_limits(p.banded, own, specs, year), f"{out}/derive_band_limits")
    write_table(band_design.band_separators(p.banded, p.tables.airport_peaks, own, specs), f"{out}/band_separators")
    sheet = planning.band_sheet(bands.band_profile(p.banded, p.definitions), critical, fit, year)
    return write_table(sheet, f"{out}/band_sheet")


def weighted_share_report(spark: SparkSession, data_dir: str, output_dir: str | None = None, list_name=None,
                          lo=None, hi=None, horizon: int = 24, threshold: float = 0.0001,
                          start=None, end=None) -> DataFrame:
    """Weighted shares with forecasts: weight rows, build and forecast each type's series, align
    shares over history and forecast, keep the relevant types, trim the period.

    Returns the relevant types' shares in [start, end]; a period up to the last
    observed month is followed by the whole forecast. Writes the headline
    figures (representative and largest aircraft, representative and highest
    category), the category shares and the ranking of relevant types.
    """
    out = output_dir or run_folder(spark, "weighted_share_report")
    p = prepared(spark, data_dir, list_name).materialize(out)
    rows = shares.in_pax_range(p.fact, p.banded, lo, hi)
    packed = write_table(shares.pack_monthly(rows, ["aircraft"]), f"{out}/weighted_series")
    cutoff = packed.agg(F.max("last")).first()[0]
    values = write_table(forecast.forecast_packed(packed, ["aircraft"], horizon), f"{out}/forecast_by_key")
    months = shares.union_months(values)
    sh = shares.share_history(values.select("aircraft", "month_start", "value"), "aircraft", months, value="value")
    sh = write_table(shares.mark_forecasts(sh, values, "aircraft", cutoff), f"{out}/aircraft_shares")
    relevant = write_table(shares.relevant_keys(sh, "aircraft", threshold, cutoff), f"{out}/relevant_aircraft")
    kept = sh.join(relevant.select("aircraft"), "aircraft", "left_semi")
    totals = kept.groupBy("aircraft").agg(F.sum("share").alias("total_share"))
    write_table(totals, f"{out}/rank_series_by_share")
    history = shares.unpack_monthly(packed, ["aircraft"])
    write_table(shares.representative_aircraft(history, relevant), f"{out}/representative_aircraft")
    write_table(shares.largest_aircraft(relevant, p.tables.aircraft_specs), f"{out}/largest_aircraft")
    cat_values = shares.category_series(values, p.category_map, "value")
    cat_sh = shares.share_history(cat_values, "category", months, value="value")
    cat_sh = write_table(shares.mark_forecasts(cat_sh, values, "category", cutoff, p.category_map), f"{out}/category_shares")
    rel_cats = shares.relevant_keys(cat_sh, "category", threshold, cutoff)
    write_table(shares.representative_category(rows, rel_cats, p.category_map), f"{out}/representative_category")
    write_table(shares.highest_category(rel_cats), f"{out}/highest_category")
    if end is not None and str(end)[:7] == str(cutoff)[:7]:
        end = None
    return shares.trim_period(kept, start, end)
