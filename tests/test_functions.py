"""Scalar rules: names, counts, dates, times, opening hours, calendar parts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faregate.functions.counts import count_value_or_null, is_invalid_count, may_be_digits, parse_count
from faregate.functions.schedule import DEFAULT_HOURS
from faregate.functions.text import fold_station, standardize_line, standardize_station, strip_blank
from faregate.functions.timeparse import calendar_parts, parse_day_first_date, parse_slot_time


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_station_names_title_case_every_letter_run(spark):
    got = _one(
        spark,
        [" callao ", "callao.b", "PUEYRREDON", "Pueyrredón", "INDEPENDENCIA.H", "9 de julio", "o'brien", "  ", None, "\tvilla  sur.b"],
        standardize_station,
    )
    assert got == ["Callao", "Callao.B", "Pueyrredon", "Pueyrredón", "Independencia.H", "9 De Julio", "O'Brien", None, None, "Villa  Sur.B"]


def test_standardize_is_idempotent_and_case_blind(spark):
    names = ["villa sur.b", "VILLA SUR.B", "  Villa Sur.b\t"]
    once = _one(spark, names, standardize_station)
    assert len(set(once)) == 1
    assert _one(spark, once, standardize_station) == once


def test_line_names(spark):
    assert _one(spark, ["LineaB", " lineab", "\tLINEAB  ", "Linea B", "", None], standardize_line) == [
        "LINEAB",
        "LINEAB",
        "LINEAB",
        "LINEA B",
        None,
        None,
    ]


def test_locale_counts(spark):
    texts = ["12", "1.234", "1.200", "1.234.567", "12,0", "12.0", "-3", "", "NA", "N/A", "NULL", "null", "NaN", "nan", None]
    assert _one(spark, texts, lambda c: parse_count(c, "pax_pagos")) == [
        12, 1234, 1200, 1234567, 12, 120, -3, None, None, None, None, None, None, None, None,
    ]


def test_only_plain_digits_are_cast_at_first(spark):
    assert all(_one(spark, ["0", "12", "007"], may_be_digits))
    assert not any(_one(spark, ["12,0", "1.234", "", " ", "NA", "null", "NaN", None], may_be_digits))
    assert _one(spark, [" 7", "\x017", "1a2", "+5", "9" * 20], count_value_or_null) == [7, 7, None, 5, None]


def test_dates_and_times_that_only_look_padded_are_refused(spark):
    assert _one(spark, ["5 /01/2024", "05/01/ 024", "05/01/20-4", "31/02/2024", "05/01/2024\n"], parse_day_first_date) == [None] * 5
    assert _one(spark, ["24:00:00", "05:60:00", "05:59:5 ", "005:5:01"], parse_slot_time) == [None] * 4


def test_malformed_count_fails_naming_column_and_value(spark):
    df = spark.createDataFrame([("1,5",)], "v string")
    with pytest.raises(Exception, match="pax_franq.*1,5"):
        df.select(parse_count(F.col("v"), "pax_franq")).collect()


def test_invalid_count_detection(spark):
    got = _one(spark, ["1,5", "abc", "12", "NA", None, "1.000,0"], is_invalid_count)
    assert got == [True, True, False, False, False, False]
    assert _one(spark, ["1,5", "7"], count_value_or_null) == [None, 7]


def test_day_first_dates(spark):
    got = _one(spark, ["1/2/2024", "01/02/2024", "29/02/2024", "31/02/2024", "1/13/2024", "1/2/24", "2024-02-01", " 1/2/2024", ""], parse_day_first_date)
    d = dt.date
    assert got == [d(2024, 2, 1), d(2024, 2, 1), d(2024, 2, 29), None, None, None, None, None, None]


def test_slot_times(spark):
    got = _one(spark, ["5:30:00", "05:30:00", "05:30", "24:00:00", "23:59:59", "7:5:3", " 05:30:00", None], parse_slot_time)
    assert got == ["05:30:00", "05:30:00", None, None, "23:59:59", "07:05:03", None, None]


@pytest.mark.parametrize(
    "day,dropped_early,kept_early,kept_late,dropped_late",
    [
        ("2024-01-05", "05:29:59", "05:30:00", "23:30:00", "23:30:01"),
        ("2024-01-06", "05:14:59", "05:15:00", "23:30:00", "23:30:01"),
        ("2024-01-07", "07:44:59", "07:45:00", "22:30:00", "22:30:01"),
    ],
)
def test_opening_hours_bounds_inclusive(spark, day, dropped_early, kept_early, kept_late, dropped_late):
    rows = [(dt.date.fromisoformat(day), t) for t in (dropped_early, kept_early, kept_late, dropped_late)] + [(None, "08:00:00")]
    df = spark.createDataFrame(rows, "fecha date, desde string")
    got = [r[0] for r in df.select(DEFAULT_HOURS.contains(F.col("fecha"), F.col("desde"))).collect()]
    assert got == [False, True, True, False, False]


def test_expected_slots_per_day_kind(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5),), (dt.date(2024, 1, 6),), (dt.date(2024, 1, 7),)], "fecha date")
    assert [r[0] for r in df.select(DEFAULT_HOURS.expected_slots(F.col("fecha"))).collect()] == [73, 74, 60]


def test_calendar_quarter_and_half(spark):
    dates = [dt.date(2024, 3, 31), dt.date(2024, 4, 1), dt.date(2024, 6, 30), dt.date(2024, 7, 1), dt.date(2024, 12, 31)]
    df = spark.createDataFrame([(d,) for d in dates], "fecha date")
    parts = calendar_parts(F.col("fecha"))
    got = [(r.trimestre, r.semestre) for r in df.select(parts["trimestre"].alias("trimestre"), parts["semestre"].alias("semestre")).collect()]
    assert got == [(1, 1), (2, 1), (2, 1), (3, 2), (4, 2)]


def test_fold_station_accents_case_blanks_suffix(spark):
    got = _one(spark, ["Estación  Sonol.C", "estacion sonol", "ESTACIÓN SONOL", "Sáenz Peña.B"], fold_station)
    assert got == ["estacion sonol", "estacion sonol", "estacion sonol", "saenz pena"]


def test_dates_and_times_are_parsed_in_compiled_code(spark):
    rows = spark.range(3).select(F.concat(F.col("id") + 29, F.lit("/2/2024")).alias("d"), F.concat(F.col("id") + 22, F.lit(":5:07")).alias("t"))
    parsed = rows.select(parse_day_first_date(F.col("d")).cast("string").alias("d"), parse_slot_time(F.col("t")).alias("t"))
    assert [tuple(row) for row in parsed.collect()] == [("2024-02-29", "22:05:07"), (None, "23:05:07"), (None, None)]
    assert parsed._jdf.queryExecution().executedPlan().toString().startswith("*(1) Project")


def test_outer_white_space_of_any_script_goes(spark):
    spaces = ["", " ", "\t", "\u0085", "\u00a0", "\u1680", "\u2003", "\u3000"]
    texts = [(before + word + after, word) for before in spaces for after in spaces for word in ("x", "\u00e9 y", "\u7ad9")]
    got = spark.createDataFrame(texts, "text string, word string").select(strip_blank(F.col("text")).alias("got"), "word").collect()
    assert all(row["got"] == row["word"] for row in got)
