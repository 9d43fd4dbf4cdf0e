"""Spark jobs against the reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from faregate.plans import cleaning_jobs, pipeline_jobs, reference_sql, report_jobs, upkeep_jobs, warehouse_jobs

TABLES = ["turnstile_counts", "station_aliases", "wh_tiempo", "wh_turno", "wh_estacion", "wh_registros", "export_lines", "station_coordinates",
          "turnstile_readings", "holidays", "line_capacity"]

CASES = [
    (cleaning_jobs.normalize_turnstile_counts, reference_sql.NORMALIZED_ROWS),
    (cleaning_jobs.clean_station_slots, reference_sql.CLEAN_ROWS),
    (cleaning_jobs.filter_operating_hours, reference_sql.ROWS_IN_OPERATING_HOURS),
    (cleaning_jobs.dedup_rows, reference_sql.DISTINCT_TYPED_ROWS),
    (cleaning_jobs.dedup_keep_first, reference_sql.FIRST_ROW_PER_KEY),
    (cleaning_jobs.clean_nulls, reference_sql.NULL_COUNTS_FILLED),
    (cleaning_jobs.clean_audit, reference_sql.CLEANING_AUDIT),
    (cleaning_jobs.profile_summary, reference_sql.PROFILE_SUMMARY),
    (cleaning_jobs.busiest_stations_flagship, reference_sql.BUSIEST_STATIONS),
    (cleaning_jobs.rollup_parsed_keys, reference_sql.ROLLUP_AFTER_PARSING),
    (cleaning_jobs.standardize_text, reference_sql.STANDARDIZED_TEXT),
    (cleaning_jobs.parse_dates_times, reference_sql.PARSED_DATES_TIMES),
    (cleaning_jobs.parse_locale_counts, reference_sql.PARSED_LOCALE_COUNTS),
    (report_jobs.weekday_weekend_demand, reference_sql.WEEKDAY_WEEKEND_DEMAND),
    (report_jobs.demand_heatmap_weekday_slot, reference_sql.DEMAND_HEATMAP),
    (report_jobs.peak_slot_per_station, reference_sql.PEAK_SLOT_PER_STATION),
    (report_jobs.station_hourly_profile, reference_sql.STATION_HOURLY_PROFILE),
    (report_jobs.fare_mix_by_station, reference_sql.FARE_MIX_BY_STATION),
    (report_jobs.slot_completeness, reference_sql.SLOT_COMPLETENESS),
    (report_jobs.date_coverage_gaps, reference_sql.DATE_COVERAGE_GAPS),
    (report_jobs.monthly_line_trend, reference_sql.MONTHLY_LINE_TREND),
    (report_jobs.rolling_7day_station_totals, reference_sql.ROLLING_7DAY_STATION_TOTALS),
    (report_jobs.station_rank_by_month, reference_sql.STATION_RANK_BY_MONTH),
    (report_jobs.cumulative_ridership_by_line, reference_sql.CUMULATIVE_RIDERSHIP_BY_LINE),
    (report_jobs.station_share_of_line, reference_sql.STATION_SHARE_OF_LINE),
    (report_jobs.peak_hour_factor, reference_sql.PEAK_HOUR_FACTOR),
    (report_jobs.daily_network_totals, reference_sql.DAILY_NETWORK_TOTALS),
    (report_jobs.busiest_day_per_station, reference_sql.BUSIEST_DAY_PER_STATION),
    (report_jobs.station_first_last_seen, reference_sql.STATION_FIRST_LAST_SEEN),
    (report_jobs.negative_counts_report, reference_sql.NEGATIVE_COUNT_ROWS),
    (report_jobs.duplicate_deliveries, reference_sql.DUPLICATE_DELIVERIES),
    (report_jobs.count_total_mismatch, reference_sql.COUNT_TOTAL_MISMATCH),
    (report_jobs.late_arrivals_report, reference_sql.LATE_ARRIVALS),
    (report_jobs.station_name_variants, reference_sql.STATION_VARIANTS),
    (warehouse_jobs.load_quarantine, reference_sql.LOAD_QUARANTINE_ROWS),
    (warehouse_jobs.fact_reconciliation, reference_sql.FACT_RECONCILIATION),
    (warehouse_jobs.pending_corrections, reference_sql.PENDING_CORRECTIONS),
    (warehouse_jobs.warehouse_star_view, reference_sql.STAR_VIEW),
    (report_jobs.value_frequencies, reference_sql.VALUE_FREQUENCIES),
    (cleaning_jobs.profile_columns, reference_sql.PROFILE_COLUMNS),
    (report_jobs.turnstile_activity, reference_sql.TURNSTILE_ACTIVITY),
    (report_jobs.idle_turnstiles, reference_sql.IDLE_TURNSTILES),
    (report_jobs.anomalous_slot_counts, reference_sql.ANOMALOUS_SLOT_COUNTS),
    (pipeline_jobs.write_clean_partitioned, reference_sql.CLEAN_MONTH_TOTALS),
    (pipeline_jobs.stage_csv_roundtrip, reference_sql.CLEAN_ROWS),
    (cleaning_jobs.passenger_balance, reference_sql.PASSENGER_BALANCE),
    (cleaning_jobs.normalize_station_names, reference_sql.NORMALIZED_STATION_NAMES),
    (report_jobs.station_name_collisions, reference_sql.STATION_NAME_COLLISIONS),
    (warehouse_jobs.top_stations, reference_sql.WAREHOUSE_TOP_STATIONS),
    (warehouse_jobs.demand_by_slot, reference_sql.WAREHOUSE_DEMAND_BY_SLOT),
    (warehouse_jobs.line_comparison, reference_sql.WAREHOUSE_LINE_COMPARISON),
    (warehouse_jobs.ridership_over_time, reference_sql.WAREHOUSE_RIDERSHIP_OVER_TIME),
    (warehouse_jobs.station_map_points, reference_sql.WAREHOUSE_STATION_MAP_POINTS),
    (warehouse_jobs.coordinate_issues, reference_sql.COORDINATE_ISSUES),
    (cleaning_jobs.station_slot_history, reference_sql.STATION_SLOT_HISTORY),
    (report_jobs.estimate_uncounted_riders, reference_sql.UNCOUNTED_RIDERS),
    (upkeep_jobs.merge_duplicate_stations, reference_sql.MERGED_STATION_FACTS),
    (upkeep_jobs.line_load_factor, reference_sql.LINE_LOAD_FACTORS),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v) for v in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small, t)}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, small, duck, job, sql):
    got = job(spark, small)
    want_rel = duck.sql(sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in want_rel.columns]
    assert _rows(got.collect()) == _rows(want_rel.fetchall())
