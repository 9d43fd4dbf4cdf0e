"""How often the plans of large jobs read and shuffle the raw rows, and whether the JVM can compile their code."""

from __future__ import annotations

import re

import pytest

from faregate.operators import normalize
from faregate.plans import cleaning_jobs, report_jobs, warehouse_jobs
from faregate.plans.stages import aliases, clean_rows, raw_rows
from faregate.sources.tables import read_table
from faregate.streaming import late_rows, warehouse_stream, watermark_stream

# The JVM never compiles a longer method, so Spark's code for each row would be interpreted.
LONGEST_COMPILED_METHOD = 8000


@pytest.fixture(autouse=True)
def nothing_cached(spark):
    """Tables that other tests cached would stand in the plans in place of the scans counted here."""
    spark.catalog.clearCache()


def _plan(df, mode):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def _longest_method(df):
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", _plan(df, "codegen")))


def test_counts_are_parsed_in_code_that_the_jvm_compiles(spark, small):
    raw, names = raw_rows(spark, small), aliases(spark, small)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows its code only after a run
    try:
        jobs = [normalize.normalize_turnstile_counts(raw, names), normalize.prepare_raw(raw, names)]
        assert max(map(_longest_method, jobs)) < LONGEST_COMPILED_METHOD
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_event_times_are_parsed_in_code_that_the_jvm_compiles(spark, small):
    raw, names = raw_rows(spark, small), aliases(spark, small)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        jobs = [late_rows.count_deliveries(raw, "1 day"), watermark_stream.timed_rows(raw, names)]
        assert max(map(_longest_method, jobs)) < LONGEST_COMPILED_METHOD
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("job", [cleaning_jobs.latest_delivery_rollup, cleaning_jobs.station_slot_history, report_jobs.duplicate_deliveries])
def test_raw_rows_are_shuffled_once(spark, small, job):
    assert _plan(job(spark, small), "simple").count("Exchange hashpartitioning") == 1


def test_clean_rows_take_one_shuffle(spark, small):
    raw, names = read_table(spark, small, "turnstile_counts"), aliases(spark, small)
    for rows in (clean_rows(spark, small), warehouse_stream.first_delivery_clean_rows(raw, names)):
        assert _plan(rows, "simple").count("Exchange hashpartitioning") == 1


def test_anomalies_read_the_raw_rows_once(spark, small):
    plan = _plan(report_jobs.anomalous_slot_counts(spark, small), "simple")
    assert len(re.findall(r"FileScan parquet.*turnstile_counts", plan)) == 1


def test_forecast_starts_from_clean_rows_written_once(spark, small):
    plan = _plan(report_jobs.forecast_station_demand(spark, small), "simple")
    assert "turnstile_counts" not in plan and "FileScan parquet" in plan


def test_both_runs_of_a_restarted_load_take_clean_rows_written_once(spark, small, monkeypatch):
    batches = []
    monkeypatch.setattr(warehouse_jobs, "load_incremental", lambda wh, clean, *args, **options: batches.append(clean))
    warehouse_jobs.restart_interrupted_load(spark, small)
    assert len(batches) == 2 and not any("turnstile_counts" in _plan(batch, "simple") for batch in batches)


@pytest.mark.parametrize(
    "job", [report_jobs.date_coverage_gaps, report_jobs.monthly_line_trend, report_jobs.station_rank_by_month, report_jobs.idle_turnstiles]
)
def test_reports_read_the_raw_rows_once(spark, small, job):
    plan = _plan(job(spark, small), "simple")
    assert len(re.findall(r"FileScan parquet.*turnstile_counts", plan)) == 1
