"""Ridership reports over the clean table and raw-data checks, each reading a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregate.operators import analytics, anomaly, approx, demand_models, profile, quality
from faregate.plans.stages import aliases, clean_rows, raw_rows
from faregate.sources.tables import read_table
from faregate.workspace import join_path, materialize, new_run_folder


def weekday_weekend_demand(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekday_weekend_demand(clean_rows(spark, folder))


def demand_heatmap_weekday_slot(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.demand_heatmap_weekday_slot(clean_rows(spark, folder))


def peak_slot_per_station(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peak_slot_per_station(clean_rows(spark, folder))


def station_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.station_hourly_profile(clean_rows(spark, folder))


def fare_mix_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fare_mix_by_station(clean_rows(spark, folder))


def slot_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.slot_completeness(clean_rows(spark, folder))


def date_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.date_coverage_gaps(clean_rows(spark, folder))


def monthly_line_trend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_line_trend(clean_rows(spark, folder))


def rolling_7day_station_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_7day_station_totals(clean_rows(spark, folder))


def station_rank_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.station_rank_by_month(clean_rows(spark, folder))


def cumulative_ridership_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cumulative_ridership_by_line(clean_rows(spark, folder))


def station_share_of_line(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.station_share_of_line(clean_rows(spark, folder))


def peak_hour_factor(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peak_hour_factor(clean_rows(spark, folder))


def daily_network_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_network_totals(clean_rows(spark, folder))


def busiest_day_per_station(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.busiest_day_per_station(clean_rows(spark, folder))


def station_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.station_first_last_seen(clean_rows(spark, folder))


def negative_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.negative_counts_report(clean_rows(spark, folder))


def station_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.station_name_collisions(clean_rows(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_deliveries(raw_rows(spark, folder))


def count_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.count_total_mismatch(raw_rows(spark, folder))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals_report(raw_rows(spark, folder), max_days=40)


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_frequencies(raw_rows(spark, folder), k=20)


def station_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.station_name_variants(raw_rows(spark, folder), aliases(spark, folder))


def turnstile_activity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.turnstile_activity(raw_rows(spark, folder), aliases(spark, folder))


def idle_turnstiles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.idle_turnstiles(raw_rows(spark, folder), aliases(spark, folder))


def estimate_uncounted_riders(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly riders per station, corrected for idle turnstiles."""
    return quality.estimate_uncounted_riders(read_table(spark, folder, "turnstile_readings"), aliases(spark, folder))


def turnstile_fault_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a watched turnstile stood still while its station was busy."""
    return quality.turnstile_fault_periods(read_table(spark, folder, "turnstile_readings"), aliases(spark, folder))


def propose_station_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Entries to review for the alias table: names the warehouse lacks, with their nearest known station."""
    return quality.propose_station_aliases(clean_rows(spark, folder), read_table(spark, folder, "wh_estacion"))


def approx_distinct_turnstiles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_distinct_turnstiles(raw_rows(spark, folder), aliases(spark, folder))


def approx_slot_demand_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.slot_demand_percentiles(clean_rows(spark, folder))


def approx_top_stations(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitter_stations(clean_rows(spark, folder))


def sample_rows_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return approx.sample_rows_by_line(clean_rows(spark, folder), fraction=0.01, seed=7)


def anomalous_slot_counts(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly.anomalous_slot_counts(clean_rows(spark, folder))


def station_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return demand_models.station_demand_clusters(clean_rows(spark, folder))


def forecast_station_demand(spark: SparkSession, folder: str) -> DataFrame:
    # The last date and the profile both need the clean rows, so these are worked out once and written.
    clean = materialize(clean_rows(spark, folder), join_path(new_run_folder(spark, "forecast"), "clean"))
    return demand_models.forecast_station_demand(clean)
