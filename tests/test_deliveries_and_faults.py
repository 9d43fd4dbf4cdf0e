"""Repeated deliveries, turnstile faults, alias proposals and corrections, on made-up rows with expected values written by hand."""

from __future__ import annotations

from datetime import date, datetime

from helpers import RAW_SCHEMA, aliases_frame

from faregate.operators.normalize import latest_delivery_rollup
from faregate.operators.quality import propose_station_aliases, turnstile_fault_periods
from faregate.operators.star import apply_pending_corrections, pending_corrections

COUNTS = "pax_pagos bigint, pax_pases_pagos bigint, pax_franq bigint, pax_total bigint"


def _reading(day, turnstile, total, start="08:00:00", station="Peru"):
    return (day, start, "08:15:00", "LineaA", turnstile, station, total, "0", "0", total)


def test_only_the_latest_delivery_of_a_reading_counts(spark):
    early, late = datetime(2024, 2, 1), datetime(2024, 3, 1)
    rows = [
        (*_reading("05/01/2024", "T1", "7"), early),
        (*_reading("5/1/2024", "T1", "9", station=" peru "), late),  # sent again in another spelling
        (*_reading("05/01/2024", "T1", "9"), late),  # a copy
        (*_reading("05/01/2024", "T1", "1"), late),  # same delivery, other counts
        (*_reading("05/01/2024", "T2", "4"), early),
        (*_reading("05/01/2024", None, "NA"), early),
        (*_reading("31/02/2024", "T2", "4"), early),
    ]
    got = latest_delivery_rollup(spark.createDataFrame(rows, f"{RAW_SCHEMA}, received_at timestamp_ntz"), aliases_frame(spark)).collect()
    assert [tuple(row) for row in got] == [(date(2024, 1, 5), "08:00:00", "08:15:00", "LINEAA", "Peru", 14, 0, 0, 14, 3, 2)]


def test_a_fault_lasts_while_the_turnstile_is_idle_on_service_days(spark):
    busy = [_reading(f"{day:02}/01/2024", "T1", "5") for day in (2, 3, 5, 8, 9, 10)]  # no service on the 4th
    still = [_reading(f"{day:02}/01/2024", "T2", total) for day, total in ((2, "0"), (3, "NA"), (4, "0"), (5, "0"), (8, "2"), (10, "0"))]
    at_night = [_reading("03/01/2024", "T2", "50", start="02:00:00")]
    got = turnstile_fault_periods(spark.createDataFrame([*busy, *still, *at_night], RAW_SCHEMA), aliases_frame(spark)).collect()
    days = lambda first, last: (date(2024, 1, first), date(2024, 1, last))
    assert sorted(tuple(row) for row in got) == [("T2", "LINEAA", "Peru", *days(2, 5), 3), ("T2", "LINEAA", "Peru", *days(10, 10), 1)]


def test_unknown_names_get_the_nearest_station_of_their_line(spark):
    clean = [("A", "Perú", 3), ("A", "Perú", 4), ("A", "Limx", 1), ("A", "Lima", 9), ("Z", "Peru", 2)]
    known = [("A", "Peru"), ("A", "Lima"), ("A", "Limo"), ("B", "Limx")]
    got = propose_station_aliases(
        spark.createDataFrame(clean, "linea string, estacion string, pax_total bigint"),
        spark.createDataFrame(known, "linea_subte string, nombre_estacion string"),
    ).collect()
    assert sorted(map(tuple, got)) == [("A", "Limx", "Lima", 1, 1), ("A", "Perú", "Peru", 0, 7), ("Z", "Peru", None, None, 2)]


def test_corrections_replace_stored_counts_and_nothing_else(spark):
    slots = "fecha date, desde string, hasta string, linea string, estacion string"
    day = date(2024, 1, 5)
    batch = spark.createDataFrame(
        [(day, "08", "09", "A", "Peru", 1, 2, 3, 6), (day, "08", "09", "A", "Lima", 5, 0, 0, 5), (day, "09", "10", "A", "Peru", 8, 0, 0, 8)],
        f"{slots}, {COUNTS}",
    )
    dates = spark.createDataFrame([(1, day)], "id_tiempo int, fecha date")
    times = spark.createDataFrame([(1, "08", "09"), (2, "09", "10")], "id_turno int, desde string, hasta string")
    stations = spark.createDataFrame([(1, "A", "Peru"), (2, "A", "Lima")], "id_estacion int, linea_subte string, nombre_estacion string")
    facts = spark.createDataFrame(
        [
            (10, 1, 1, 1, 1, 2, None, 6), (11, 1, 1, 1, 9, 9, 9, 27),  # one slot stored twice
            (12, 1, 1, 2, 5, 0, 0, 5),  # equal already
            (13, 1, 1, 7, 4, 4, None, 8), (14, 1, 1, 7, 4, 4, 4, 12),  # a station that nobody knows
        ],
        f"id_registro bigint, id_tiempo int, id_turno int, id_estacion int, {COUNTS}",
    )
    corrected = apply_pending_corrections(batch, dates, times, stations, facts)
    want = [
        (10, 1, 1, 1, 1, 2, 3, 6, True), (12, 1, 1, 2, 5, 0, 0, 5, False),
        (13, 1, 1, 7, 4, 4, None, 8, False), (14, 1, 1, 7, 4, 4, 4, 12, False),
    ]
    assert [tuple(row) for row in corrected.orderBy("id_registro").collect()] == want
    again = apply_pending_corrections(batch, dates, times, stations, corrected.drop("corrected"))
    assert again.filter("corrected").count() == 0 and pending_corrections(batch, dates, times, stations, corrected).count() == 0
