"""Upkeep of a loaded warehouse, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import aliases_frame, raw_frame
from pyspark.sql import functions as F

from faregate.operators import star
from faregate.plans import upkeep_jobs

# Made-up slots: a re-delivery repeats one and adds another; one station is spelled with and without its accent.
FIRST = """\
05/01/2024;08:00:00;08:15:00;LineaA;T1;Perú;10;0;0;10
05/01/2024;08:00:00;08:15:00;LineaA;T2;Peru;5;0;0;5
06/01/2024;08:00:00;08:15:00;LineaA;T1;Lima;3;0;0;3
01/01/2024;05:30:00;05:45:00;LineaA;T1;Lima;1;0;0;1
01/01/2024;09:00:00;09:15:00;LineaA;T1;Lima;2;0;0;2
01/01/2024;01:00:00;01:15:00;LineaB;T9;Callao;8;0;0;8
"""
AGAIN = """\
06/01/2024;08:00:00;08:15:00;LineaA;T1;Lima;3;0;0;3
06/01/2024;09:00:00;09:15:00;LineaA;T1;Lima;4;0;0;4
"""


@pytest.fixture()
def folder(spark, scratch):
    stamp = lambda text, name: raw_frame(spark, text).withColumns(
        {"received_at": F.lit("2024-02-01 00:00:00").cast("timestamp_ntz"), "source_file": F.lit(name)}
    )
    notice = "fecha date, linea string, desde string, hasta string, tipo_dia string, motivo string, publicado date"
    day, early, late = dt.date(2024, 1, 1), dt.date(2023, 11, 1), dt.date(2023, 12, 1)
    tables = {
        "turnstile_counts": stamp(FIRST, "a.csv").unionByName(stamp(AGAIN, "a_reenvio.csv")),
        "station_aliases": aliases_frame(spark).limit(0),
        "wh_tiempo": spark.createDataFrame([], star.TIEMPO_SCHEMA), "wh_turno": spark.createDataFrame([], star.TURNO_SCHEMA),
        "wh_estacion": spark.createDataFrame([(4, "LINEAA", "Perú", None, None)], star.ESTACION_SCHEMA),
        "wh_registros": spark.createDataFrame([], star.REGISTROS_SCHEMA),
        "holidays": spark.createDataFrame(
            [(day, "RED", "08:00:00", "20:00:00", "domingo", "x", early), (day, "LINEAB", None, None, "domingo", "x", early),
             (day, "LINEAB", "00:30:00", "02:00:00", "domingo", "x", late)],
            notice,
        ),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/tables/{name}.parquet")
    return f"{scratch}/tables"



def test_withdrawn_files_leave_no_trace(spark, folder):
    got = upkeep_jobs.withdraw_export_files(spark, folder).collect()
    assert sorted((r.fecha.day, r.desde, r.change, r.before_total, r.after_total) for r in got) == [
        (6, "08:00:00", "changed", 6, 3), (6, "09:00:00", "removed", 4, None)
    ]
    assert upkeep_jobs.withdraw_export_files(spark, folder, F.col("source_file") == "none.csv").count() == 0
    assert {r.change for r in upkeep_jobs.withdraw_export_files(spark, folder, F.lit(True)).collect()} == {"removed"}


def test_withdrawing_files_normalises_the_raw_rows_once(spark, folder, monkeypatch):
    passes = []
    normalize = upkeep_jobs.normalize_turnstile_counts
    monkeypatch.setattr(upkeep_jobs, "normalize_turnstile_counts", lambda *a, **k: passes.append(1) or normalize(*a, **k))
    assert upkeep_jobs.withdraw_export_files(spark, folder).count() == 2
    assert len(passes) == 1


def test_spellings_of_a_station_merge_into_the_stored_one(spark, folder):
    (row,) = upkeep_jobs.merge_duplicate_stations(spark, folder).collect()
    assert tuple(row) == ("LINEAA", "Perú", dt.date(2024, 1, 5), "08:00:00", "08:15:00", 15, 0, 0, 15, 2)


def test_the_service_calendar_moves_the_opening_hours(spark, folder):
    got = upkeep_jobs.apply_service_calendar(spark, folder).collect()
    assert sorted((r.action, r.linea_subte, r.desde, r.pax_total) for r in got) == [
        ("added", "LINEAB", "01:00:00", 8), ("removed", "LINEAA", "05:30:00", 1)
    ]
