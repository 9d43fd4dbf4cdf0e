"""Rare inputs that parsing and ingest must survive, with expected values written by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faregate.functions.counts import count_value_or_null, is_invalid_count, is_missing_marker
from faregate.functions.text import fold_accents, standardize_station
from faregate.functions.timeparse import parse_slot_time
from faregate.operators.clean import clean_station_slots
from faregate.operators.normalize import latest_delivery_rollup, normalize_turnstile_counts, rollup_parsed_keys
from faregate.operators.quality import duplicate_deliveries, invalid_count_values
from faregate.sources.exports import data_rows, manifest
from faregate.sources.sinks import read_csv_stage, write_csv_stage
from faregate.sources.tables import RAW_COLUMNS


def _each(spark, function, values):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, t string").orderBy("i")
    return [row[0] for row in rows.select(function(F.col("t"))).collect()]


def test_count_texts(spark):
    texts = ["1.234", "12,0", "12.0", "-3", "1,5", "1,00000000001", "99999999999999999999", "abc", " NA ", "NA", " \t", None, ""]
    assert _each(spark, count_value_or_null, texts) == [1234, 12, 120, -3] + [None] * 9
    assert _each(spark, is_missing_marker, texts) == [False] * 9 + [True] * 4
    assert _each(spark, is_invalid_count, texts) == [False] * 4 + [True] * 5 + [False] * 4


def test_count_texts_may_have_outer_blanks(spark):
    texts = [" 1234 ", " 1.234 ", "12,0 ", "\t-3", "\u00a01.000\u00a0", "1 234", " 1,5 "]
    assert _each(spark, count_value_or_null, texts) == [1234, 1234, 12, -3, 1000, None, None]


def _raw(spark, rows):
    schema = ", ".join(f"{name} string" for name in [*RAW_COLUMNS, "source_file"])
    return spark.createDataFrame(rows, schema)


def _aliases(spark):
    return spark.createDataFrame([], "alias string, canonical string")


def test_a_bad_count_stops_the_job_even_in_a_row_without_a_key(spark):
    good = ("01/02/2024", "08:00:00", "08:15:00", "LineaA", "M1", "peru", "1", "2", "3", "6", "a.csv")
    assert normalize_turnstile_counts(_raw(spark, [good]), _aliases(spark)).count() == 1
    for column, value in ((0, None), (5, " "), (3, None)):
        row = list(good)
        row[column], row[6] = value, "abc"
        with pytest.raises(Exception, match="pax_pagos: 'abc'"):
            normalize_turnstile_counts(_raw(spark, [good, tuple(row)]), _aliases(spark)).collect()
        row[6] = "1"
        assert normalize_turnstile_counts(_raw(spark, [good, tuple(row)]), _aliases(spark)).count() == 1


@pytest.mark.parametrize("change", [{1: "02:00:00"}, {0: None}, {0: "31/02/2024"}, {5: " "}])
def test_a_bad_count_stops_every_roll_up_even_in_a_row_that_it_drops(spark, change):
    good = ["01/02/2024", "08:00:00", "08:15:00", "LineaA", "M1", "peru", "1", "2", "3", "6", "a.csv"]
    row = [change.get(i, value) for i, value in enumerate(good)]
    received = F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")
    jobs = [
        lambda raw: clean_station_slots(normalize_turnstile_counts(raw, _aliases(spark))),
        lambda raw: rollup_parsed_keys(raw, _aliases(spark)),
        lambda raw: latest_delivery_rollup(raw.withColumn("received_at", received), _aliases(spark)),
    ]
    for job in jobs:
        assert len(job(_raw(spark, [tuple(good), tuple(row)])).select("pax_pagos").collect()) >= 1
        bad = row[:6] + ["abc"] + row[7:]
        with pytest.raises(Exception, match="pax_pagos: 'abc'"):
            job(_raw(spark, [tuple(good), tuple(bad)])).collect()


def test_invalid_counts_are_listed_with_their_first_file(spark):
    row = ("01/02/2024", "08:00:00", "08:15:00", "LineaA", "M1", "peru", "NA", "99999999999999999999", "3", "1,5")
    found = invalid_count_values(_raw(spark, [(*row, "b.csv"), (*row, "a.csv")])).collect()
    assert sorted(map(tuple, found)) == [("pax_TOTAL", "1,5", 2, "a.csv"), ("pax_pases_pagos", "99999999999999999999", 2, "a.csv")]
    with pytest.raises(Exception, match="pax_TOTAL: '1,5'"):
        duplicate_deliveries(_raw(spark, [(*row, "b.csv"), (*row, "a.csv")])).collect()


def test_names_keep_their_letters_together(spark):
    names = ["peña", "ßa", "independencia.h", "4 de enero"]
    once = _each(spark, standardize_station, names)
    assert once == ["Peña", "ßa", "Independencia.H", "4 De Enero"]
    assert _each(spark, standardize_station, once) == once
    assert _each(spark, fold_accents, ["Йё Ά ñ", "ñ"]) == ["Ие Α n", "n"]


def test_times_end_where_the_text_ends(spark):
    assert _each(spark, parse_slot_time, ["8:15:00", "8:15:00\n", "24:00:00"]) == ["08:15:00", None, None]


def test_short_and_blank_lines_load_as_nulls_in_every_layout(spark):
    header = ";".join(RAW_COLUMNS)
    files = {
        "named.csv": [header, "01/02/2024;08:00:00", "", '"x";y'],
        "packed.csv": [f'"{header}"', '"01/02/2024;08:00:00"', "", '"x;y"'],
        "later.csv": [f'id;"{header}"', '1;"01/02/2024;08:00:00"', "", "3"],
    }
    lines = [(name, i + 1, line.encode()) for name, text in files.items() for i, line in enumerate(text)]
    table = spark.createDataFrame(lines, "file_name string, line_no int, content binary")
    rows = data_rows(table, manifest(table)).select("source_file", "line_no", "FECHA", "DESDE", "HASTA").collect()
    got = {(r[0], r[1]): tuple(r)[2:] for r in rows}
    assert len(got) == 9
    for name in files:
        assert got[name, 2] == ("01/02/2024", "08:00:00", None) and got[name, 3] == (None, None, None)
    assert got["named.csv", 4] == ('"x"', "y", None)  # quotes in a named file are part of the text


def test_names_with_line_breaks_survive_the_csv_stage(spark, scratch):
    names = ["A\nB", "C\\nD\r", "\\", "\\\\n\n", 'E;"F"']
    rows = spark.createDataFrame([(name, name) for name in names], "linea string, estacion string").selectExpr(
        "date'2024-02-01' as fecha", "'08:00:00' as desde", "'08:15:00' as hasta", "linea", "estacion",
        "1L as pax_pagos", "2L as pax_pases_pagos", "3L as pax_franq", "6L as pax_total",
    )
    write_csv_stage(rows, f"{scratch}/stage")
    back = read_csv_stage(spark, f"{scratch}/stage")
    assert sorted(r["estacion"] for r in back.collect()) == sorted(names)
    assert back.exceptAll(rows).count() == 0
