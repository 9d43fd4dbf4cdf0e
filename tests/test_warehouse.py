"""Insert-only warehouse loads: ids, reruns, corrections, constraints and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from helpers import GOLDEN_BATCH, aliases_frame, raw_frame
from pyspark.sql import functions as F

from faregate.operators import clean, normalize, star
from faregate.plans import warehouse_jobs
from faregate.plans.warehouse import (
    ConstraintViolation,
    LoadInterrupted,
    Warehouse,
    appended_facts,
    backfill_by_month,
    check_new_rows,
    load_incremental,
)
from faregate.sources.tables import read_table


def _counts(wh):
    return tuple(wh.table(t).count() for t in ["tiempo", "turno", "estacion", "registros"])


@pytest.fixture()
def batch(spark):
    norm = normalize.normalize_turnstile_counts(raw_frame(spark, GOLDEN_BATCH), aliases_frame(spark))
    return clean.clean_station_slots(norm)


def test_first_load_second_load_and_corrections(spark, batch, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.setup()
    assert _counts(wh) == (0, 0, 0, 0)
    load_incremental(wh, batch, f"{scratch}/s1")
    assert _counts(wh) == (4, 4, 5, 5)
    assert sorted(r.id_tiempo for r in wh.table("tiempo").collect()) == [1, 2, 3, 4]
    assert wh.table("estacion").filter(F.col("latitud").isNotNull()).count() == 0

    again = load_incremental(wh, batch, f"{scratch}/s2")
    assert again.facts.count() == 0 and _counts(wh) == (4, 4, 5, 5)

    first = batch.filter(F.col("estacion") == "Callao.D")
    corrected = first.withColumn("pax_total", F.lit(999).cast("bigint"))
    load_incremental(wh, corrected, f"{scratch}/s3")
    stored = wh.star().filter(F.col("nombre_estacion") == "Callao.D").first()
    assert stored.pax_total == 34

    earlier = first.withColumn("fecha", F.lit(dt.date(2023, 12, 29)))
    load_incremental(wh, earlier, f"{scratch}/s4")
    assert _counts(wh) == (5, 4, 5, 6)
    new_date = wh.table("tiempo").filter(F.col("fecha") == dt.date(2023, 12, 29)).first()
    assert new_date.id_tiempo == 5


def test_ids_continue_stored_maxima(spark, batch, scratch):
    seed = Warehouse(spark, f"{scratch}/seed")
    seed.setup()
    seed.append("estacion", spark.createDataFrame([(41, "LINEAZ", "Otra", None, None)], star.ESTACION_SCHEMA))
    seed.append("registros", spark.createDataFrame([(900, 1, 1, 41, 1, 0, 0, 1)], star.REGISTROS_SCHEMA))
    wh = Warehouse(spark, f"{scratch}/wh", stored={t: seed.path(t) for t in ["tiempo", "turno", "estacion", "registros"]})
    wh.setup()
    result = load_incremental(wh, batch, f"{scratch}/s")
    assert sorted(r.id_estacion for r in result.new_stations.collect()) == [42, 43, 44, 45, 46]
    ids = sorted(r.id_registro for r in result.facts.collect())
    assert ids == [901, 902, 903, 904, 905]


def test_long_names_are_quarantined_not_loaded(spark, batch, scratch):
    long_line = batch.limit(1).withColumn("linea", F.lit("LINEA SECTOR B"))
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.setup()
    result = load_incremental(wh, batch.unionByName(long_line), f"{scratch}/s")
    assert result.quarantine.count() == 1 and result.quarantine.first().reason == "linea"
    assert result.facts.count() == 5


def test_refuses_duplicate_grain(spark, batch, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.setup()
    twice = batch.unionByName(batch.filter(F.col("estacion") == "Callao.D").withColumn("pax_total", F.lit(1).cast("bigint")))
    with pytest.raises(ConstraintViolation):
        load_incremental(wh, twice, f"{scratch}/s")


@pytest.mark.parametrize("stop_after", ["tiempo", "turno", "estacion", "registros_part"])
def test_restart_after_any_write_completes_the_load(spark, batch, scratch, stop_after):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.setup()
    with pytest.raises(LoadInterrupted):
        load_incremental(wh, batch, f"{scratch}/s1", stop_after=stop_after)
    load_incremental(wh, batch, f"{scratch}/s2")
    assert _counts(wh) == (4, 4, 5, 5)
    facts = appended_facts(wh)
    assert facts.select("id_registro").distinct().count() == 5
    assert facts.agg(F.sum("pax_total")).first()[0] == 95


def test_backfill_by_month_equals_one_load(spark, batch, scratch):
    one = Warehouse(spark, f"{scratch}/one")
    one.setup()
    load_incremental(one, batch, f"{scratch}/s1")
    monthly = Warehouse(spark, f"{scratch}/monthly")
    monthly.setup()
    backfill_by_month(monthly, batch, f"{scratch}/s2")
    backfill_by_month(monthly, batch, f"{scratch}/s3")
    cols = ["fecha", "desde", "hasta", "linea_subte", "nombre_estacion", "pax_total"]
    assert sorted(appended_facts(one).select(*cols).collect()) == sorted(appended_facts(monthly).select(*cols).collect())


def test_constraint_audit_lists_every_member(spark):
    tiempo = spark.createDataFrame([(1, dt.date(2024, 1, 1), 1, 1, 1, 1, 2024), (1, dt.date(2024, 1, 2), 2, 1, 1, 1, 2024)], star.TIEMPO_SCHEMA)
    turno = spark.createDataFrame([(1, "08:00:00", "08:15:00")], star.TURNO_SCHEMA)
    estacion = spark.createDataFrame([(1, "LINEA SECTOR B", "Michonos", None, None)], star.ESTACION_SCHEMA)
    registros = spark.createDataFrame(
        [(10, 1, 1, 1, 1, 0, 0, 1), (11, 1, 1, 1, 2, 0, 0, 2), (12, 1, 1, 7, 1, 0, None, 1)], star.REGISTROS_SCHEMA
    )
    found = {(r.table_name, r.rule, r.row_id) for r in star.constraint_violations(tiempo, turno, estacion, registros).collect()}
    assert ("tiempo", "duplicate_id", 1) in found
    assert ("estacion", "too_long", 1) in found
    assert ("registros", "orphan_estacion", 12) in found
    assert ("registros", "not_null", 12) in found
    assert {("registros", "duplicate_grain", 10), ("registros", "duplicate_grain", 11)} <= found


def test_refuses_unknown_ids_and_stored_slots(spark, batch, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.setup()
    load_incremental(wh, batch, f"{scratch}/s")
    fact = wh.table("registros").orderBy("id_registro").first().asDict() | {"id_registro": 90}
    other_slot = next(i for i in range(1, 5) if i != fact["id_turno"])
    cases = [
        ({}, "'stored_slot': 1"),
        ({"id_turno": other_slot, "id_estacion": 77}, "{'unknown_id_estacion': 1}"),
        ({"id_turno": 77}, "{'unknown_id_turno': 1}"),
        ({"id_tiempo": 77}, "{'unknown_id_tiempo': 1}"),
        ({"id_turno": other_slot, "pax_franq": None}, "{'null_value': 1}"),
    ]
    for change, problem in cases:
        with pytest.raises(ConstraintViolation, match=problem):
            check_new_rows(wh, "registros", spark.createDataFrame([fact | change], star.REGISTROS_SCHEMA))
    check_new_rows(wh, "registros", spark.createDataFrame([fact | {"id_turno": other_slot}], star.REGISTROS_SCHEMA))
    slot = wh.table("turno").orderBy("id_turno").first()
    for row, problem in (((90, slot.desde, slot.hasta), "stored_key"), ((slot.id_turno, "01:00:00", "02:00:00"), "stored_id")):
        with pytest.raises(ConstraintViolation, match=f"{{'{problem}': 1}}"):
            check_new_rows(wh, "turno", spark.createDataFrame([row], star.TURNO_SCHEMA))


def test_constraint_audit_finds_unknown_ids_and_repeated_keys(spark):
    tiempo = spark.createDataFrame([(1, dt.date(2024, 1, 5), 5, 1, 1, 1, 2024), (2, dt.date(2024, 1, 5), 5, 1, 1, 1, 2024)], star.TIEMPO_SCHEMA)
    turno = spark.createDataFrame([(1, "08:00:00", "08:15:00")], star.TURNO_SCHEMA)
    estacion = spark.createDataFrame([(1, "LINEAA", "Peru", None, None)], star.ESTACION_SCHEMA)
    facts = [(1, 1, 1, 1, 1, 0, 0, 1), (2, 9, 1, 1, 1, 0, 0, 1), (3, 1, 8, 1, 1, 0, 0, 1), (4, 1, 1, 7, 1, 0, 0, 1)]
    found = star.constraint_violations(tiempo, turno, estacion, spark.createDataFrame(facts, star.REGISTROS_SCHEMA)).collect()
    assert sorted(tuple(r)[:3] for r in found) == [
        ("registros", "orphan_estacion", 4), ("registros", "orphan_tiempo", 2), ("registros", "orphan_turno", 3),
        ("tiempo", "duplicate_key", 1), ("tiempo", "duplicate_key", 2),
    ]


@pytest.fixture()
def folder(spark, scratch):
    """A folder of source tables with a small stored warehouse and one made-up batch."""
    received = {"received_at": F.lit("2024-08-01 00:00:00").cast("timestamp_ntz"), "source_file": F.lit("a.csv")}
    position = lambda *xy: tuple(None if x is None else Decimal(x) for x in xy)
    tables = {
        "turnstile_counts": raw_frame(spark, GOLDEN_BATCH).withColumns(received),
        "station_aliases": aliases_frame(spark),
        "wh_tiempo": spark.createDataFrame([(7, dt.date(2024, 1, 5), 5, 1, 1, 1, 2024)], star.TIEMPO_SCHEMA),
        "wh_turno": spark.createDataFrame([(3, "08:00:00", "08:15:00")], star.TURNO_SCHEMA),
        "wh_estacion": spark.createDataFrame(
            [(5, "LINEAD", "Callao.D", None, None), (6, "LINEAB", "Pueyrredon.B", *position("1.5", "2.5")), (9, "LINEAC", "Retiro.C", *position("3", "4"))],
            star.ESTACION_SCHEMA,
        ),
        "wh_registros": spark.createDataFrame([(40, 7, 3, 5, 1, 1, 1, 3)], star.REGISTROS_SCHEMA),
        "station_coordinates": spark.createDataFrame(
            [("LINEAD", "Callao.D", *position("8", "9")), ("LINEAB", "Pueyrredon.B", *position("6", None)), ("LINEAC", "Retiro.C", *position("1", "1")),
             ("LINEAC", "Retiro.C", *position("2", "1")), ("LINEAZ", "Nowhere", *position("1", "1"))],
            "linea string, estacion string, latitud decimal(9,6), longitud decimal(9,6)",
        ),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/tables/{name}.parquet")
    return f"{scratch}/tables"


def test_dimension_jobs_add_only_new_members(spark, folder):
    assert sorted(tuple(r) for r in warehouse_jobs.dim_date(spark, folder).collect()) == [
        (8, dt.date(2024, 1, 6), 6, 1, 1, 1, 2024), (9, dt.date(2024, 1, 7), 7, 1, 1, 1, 2024), (10, dt.date(2024, 7, 1), 1, 7, 3, 2, 2024)
    ]
    assert sorted(tuple(r) for r in warehouse_jobs.dim_slot(spark, folder).collect()) == [
        (4, "05:15:00", "05:30:00"), (5, "07:45:00", "08:00:00"), (6, "23:30:00", "23:45:00")
    ]
    assert sorted(tuple(r) for r in warehouse_jobs.dim_station(spark, folder).collect()) == [
        (10, "LINEAE", "Independencia.E", None, None), (11, "LINEAE", "Retiro.E", None, None)
    ]


def test_facts_take_the_ids_of_stored_and_new_members(spark, folder):
    ids = {r.estacion: (r.id_tiempo, r.id_turno, r.id_estacion) for r in warehouse_jobs.fact_resolve_keys(spark, folder).collect()}
    assert ids == {"Callao.D": (7, 3, 5), "Retiro.C": (8, 4, 9), "Retiro.E": (8, 6, 11), "Independencia.E": (9, 5, 10), "Pueyrredon.B": (10, 3, 6)}


def test_coordinates_are_filled_where_one_position_is_known(spark, folder):
    got = {r.id_estacion: (r.latitud, r.longitud) for r in warehouse_jobs.station_coordinates_update(spark, folder).collect()}
    assert got == {5: (8, 9), 6: (6, Decimal("2.5")), 9: (3, 4)}


def test_setup_leaves_stored_tables_as_they_are(spark, folder):
    counts = {"tiempo": 1, "turno": 1, "estacion": 3, "registros": 1}
    assert {r.table_name: r.row_count for r in warehouse_jobs.warehouse_schema_setup(spark, folder).collect()} == counts
    assert {t: read_table(spark, folder, f"wh_{t}").count() for t in counts} == counts
