"""Normalise and clean on a small batch, stage by stage, with the audit balancing."""

from __future__ import annotations

import datetime as dt

from helpers import GOLDEN_BATCH, aliases_frame, raw_frame
from pyspark.sql import functions as F

from faregate.operators import clean, normalize, profile


def _total(df):
    return df.agg(F.sum("pax_total")).first()[0]


def test_stage_counts_and_totals(spark):
    raw = raw_frame(spark, GOLDEN_BATCH)
    norm = normalize.normalize_turnstile_counts(raw, aliases_frame(spark))
    assert (norm.count(), _total(norm)) == (10, 112)
    hours = clean.filter_operating_hours(norm)
    assert (hours.count(), _total(hours)) == (7, 106)
    firsts = clean.dedup_keep_first(hours)
    assert (firsts.count(), _total(firsts)) == (6, 99)
    final = clean.clean_station_slots(norm)
    assert (final.count(), _total(final)) == (5, 95)


def test_clean_rows_exact(spark):
    norm = normalize.normalize_turnstile_counts(raw_frame(spark, GOLDEN_BATCH), aliases_frame(spark))
    rows = sorted(tuple(r) for r in clean.clean_station_slots(norm).collect())
    d = dt.date
    assert rows == [
        (d(2024, 1, 5), "08:00:00", "08:15:00", "LINEAD", "Callao.D", 30, 1, 3, 34),
        (d(2024, 1, 6), "05:15:00", "05:30:00", "LINEAC", "Retiro.C", 4, 0, 1, 5),
        (d(2024, 1, 6), "23:30:00", "23:45:00", "LINEAE", "Retiro.E", 6, 1, 0, 7),
        (d(2024, 1, 7), "07:45:00", "08:00:00", "LINEAE", "Independencia.E", 8, 0, 1, 9),
        (d(2024, 7, 1), "08:00:00", "08:15:00", "LINEAB", "Pueyrredon.B", 30, 5, 5, 40),
    ]


def test_keep_first_prefers_least_raw_text(spark):
    norm = normalize.normalize_turnstile_counts(raw_frame(spark, GOLDEN_BATCH), aliases_frame(spark))
    kept = clean.dedup_keep_first(norm).filter(F.col("estacion") == "Callao.D").select("fecha_raw").collect()
    assert [r[0] for r in kept] == ["05/01/2024"]


def test_audit_balances_and_matches_clean(spark):
    norm = normalize.normalize_turnstile_counts(raw_frame(spark, GOLDEN_BATCH), aliases_frame(spark))
    audit = {r.reason: (r.rows, r.pax_total) for r in clean.clean_audit(norm).collect()}
    assert list(audit) == clean.AUDIT_REASONS
    assert sum(v[0] for v in audit.values()) == 10
    assert audit["kept"] == (5, 95)
    assert audit["outside_hours"] == (3, 6)
    assert audit["duplicate_key"] == (1, 7)
    assert audit["null_value"] == (1, 4)


def test_whole_row_duplicates_are_tagged_before_key_duplicates(spark):
    # Made-up rows: two raw spellings of one date with identical counts.
    text = "05/01/2024;08:00:00;08:15:00;LineaB;T1;Michonos;5;0;0;5\n5/1/2024;08:00:00;08:15:00;LineaB;T1;Michonos;5;0;0;5\n"
    norm = normalize.normalize_turnstile_counts(raw_frame(spark, text), aliases_frame(spark))
    audit = {r.reason: r.rows for r in clean.clean_audit(norm).collect()}
    assert audit["duplicate_row"] == 1 and audit["duplicate_key"] == 0 and audit["kept"] == 1
    assert clean.dedup_rows(norm).count() == 1


def test_profile_summary_counts_nulls_and_duplicates(spark):
    norm = normalize.normalize_turnstile_counts(raw_frame(spark, GOLDEN_BATCH), aliases_frame(spark))
    s = profile.profile_summary(norm).first()
    assert (s.rows, s.columns, s.null_cells, s.duplicate_rows, s.duplicate_keys) == (10, 9, 2, 0, 1)
    cols = {r.column_name: r for r in profile.profile_columns(norm).collect()}
    assert cols["fecha"].null_count == 1 and cols["fecha"].null_pct == 10.0 and cols["fecha"].status == "ERROR"
    assert cols["linea"].status == "OK" and cols["linea"].distinct_count == 4


def test_null_counts_fill_with_zero(spark):
    # Made-up row whose counts are all missing markers.
    text = "05/01/2024;08:00:00;08:15:00;LineaB;T1;Michonos;NA;;nan;NULL\n"
    norm = normalize.normalize_turnstile_counts(raw_frame(spark, text), aliases_frame(spark))
    row = clean.clean_station_slots(norm).first()
    assert (row.pax_pagos, row.pax_pases_pagos, row.pax_franq, row.pax_total) == (0, 0, 0, 0)


def test_rollup_after_parsing_merges_date_spellings(spark):
    rolled = normalize.rollup_parsed_keys(raw_frame(spark, GOLDEN_BATCH), aliases_frame(spark))
    callao = rolled.filter((F.col("estacion") == "Callao.D") & (F.col("desde") == "08:00:00")).first()
    assert (callao.pax_total, callao.raw_rows) == (41, 3)
