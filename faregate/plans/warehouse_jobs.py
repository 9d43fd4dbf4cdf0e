"""Warehouse jobs: loads, dimensions, audits and the dashboard's reports.

A source folder holds the warehouse as earlier loads left it (``wh_tiempo``,
``wh_turno``, ``wh_estacion``, ``wh_registros``). Each job opens a warehouse in
a fresh run folder that starts from those stored tables and appends under
its own root, so the stored tables are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.counts import COUNT_COLUMNS
from faregate.operators import analytics, star
from faregate.plans.stages import clean_rows
from faregate.plans.warehouse import (
    TABLES,
    LoadInterrupted,
    LoadResult,
    Warehouse,
    appended_facts,
    backfill_by_month,
    load_incremental,
)
from faregate.sources.tables import read_table, table_path
from faregate.workspace import join_path, materialize, new_run_folder

NATURAL_FACT_COLUMNS = ["fecha", "desde", "hasta", "linea_subte", "nombre_estacion", *COUNT_COLUMNS]


def open_stored_warehouse(spark: SparkSession, folder: str, run: str) -> Warehouse:
    """A warehouse under ``run`` that starts from the stored ``wh_`` tables of ``folder``."""
    stored = {t: table_path(folder, f"wh_{t}") for t in TABLES}
    wh = Warehouse(spark, join_path(run, "warehouse"), stored)
    wh.setup()
    return wh


def _load(spark: SparkSession, folder: str, job: str) -> tuple[Warehouse, LoadResult]:
    run = new_run_folder(spark, job)
    wh = open_stored_warehouse(spark, folder, run)
    result = load_incremental(wh, clean_rows(spark, folder), join_path(run, "staging"))
    return wh, result


def load_warehouse_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Append the clean rows' new dates, slots, stations and facts; return the appended facts."""
    _, result = _load(spark, folder, "load")
    return result.facts


def top_stations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    wh, _ = _load(spark, folder, "top_stations")
    return analytics.warehouse_top_stations(wh.star(), k)


def demand_by_slot(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _load(spark, folder, "demand_by_slot")
    return analytics.warehouse_demand_by_slot(wh.star())


def line_comparison(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _load(spark, folder, "line_comparison")
    return analytics.warehouse_line_comparison(wh.star())


def ridership_over_time(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _load(spark, folder, "ridership_over_time")
    return analytics.warehouse_ridership_over_time(wh.star())


def station_map_points(spark: SparkSession, folder: str) -> DataFrame:
    wh, _ = _load(spark, folder, "station_map_points")
    return analytics.warehouse_station_map_points(wh.table("estacion"), wh.star())


def warehouse_schema_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing warehouse tables (none are missing when the stored ones exist); row counts after setup."""
    run = new_run_folder(spark, "setup")
    wh = open_stored_warehouse(spark, folder, run)
    return wh.setup()


def _stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, folder, f"wh_{t}").select(*star.COLUMNS[t]) for t in TABLES}


def warehouse_constraints(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return star.constraint_violations(s["tiempo"], s["turno"], s["estacion"], s["registros"])


def warehouse_star_view(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return star.star_view(s["tiempo"], s["turno"], s["estacion"], s["registros"])


def _dimension_job(spark: SparkSession, folder: str, table: str) -> DataFrame:
    run = new_run_folder(spark, f"dim_{table}")
    wh = open_stored_warehouse(spark, folder, run)
    clean = clean_rows(spark, folder)
    if table == "tiempo":
        rows = star.new_dates(clean, wh.table("tiempo"))
    elif table == "turno":
        rows = star.new_slots(clean, wh.table("turno"))
    else:
        rows = star.new_stations(star.loadable(clean), wh.table("estacion"))
    staged = materialize(rows, join_path(run, f"new_{table}"))
    wh.append(table, staged)
    return staged


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """New calendar rows for clean dates not stored yet, appended to the calendar table."""
    return _dimension_job(spark, folder, "tiempo")


def dim_slot(spark: SparkSession, folder: str) -> DataFrame:
    """New slot rows for clean (desde, hasta) pairs not stored yet, appended to the slot table."""
    return _dimension_job(spark, folder, "turno")


def dim_station(spark: SparkSession, folder: str) -> DataFrame:
    """New station rows for loadable (linea, estacion) pairs not stored yet, appended to the station table."""
    return _dimension_job(spark, folder, "estacion")


def fact_resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Loadable clean rows with the ids of their date, slot and station (stored plus new members)."""
    s = _stored(spark, folder)
    batch = star.loadable(clean_rows(spark, folder))
    tiempo = s["tiempo"].unionByName(star.new_dates(batch, s["tiempo"]))
    turno = s["turno"].unionByName(star.new_slots(batch, s["turno"]))
    estacion = s["estacion"].unionByName(star.new_stations(batch, s["estacion"]))
    return star.resolve_keys(batch, tiempo, turno, estacion)


def load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows refused by the load for names over the column limits, written apart from the warehouse."""
    run = new_run_folder(spark, "quarantine")
    return materialize(star.load_quarantine(clean_rows(spark, folder)), join_path(run, "quarantine"))


def pending_corrections(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return star.pending_corrections(clean_rows(spark, folder), s["tiempo"], s["turno"], s["estacion"], s["registros"])


def apply_pending_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Write a fact table that takes the clean rows' counts for slots stored already.

    The stored facts are only read, so they are whole whether or not the run succeeds.
    """
    s = _stored(spark, folder)
    corrected = star.apply_pending_corrections(clean_rows(spark, folder), s["tiempo"], s["turno"], s["estacion"], s["registros"])
    return materialize(corrected, join_path(new_run_folder(spark, "corrections"), "registros"))


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return star.fact_reconciliation(clean_rows(spark, folder), s["tiempo"], s["registros"])


def station_coordinates_update(spark: SparkSession, folder: str) -> DataFrame:
    """Station dimension with coordinates from the hand-kept table, written as a new table.

    The updated table is written to the run folder, never over the table being
    read; ambiguous and unmatched coordinate rows are written beside it.
    """
    run = new_run_folder(spark, "coordinates")
    estacion = read_table(spark, folder, "wh_estacion").select(*star.COLUMNS["estacion"])
    coordinates = read_table(spark, folder, "station_coordinates")
    matches = star.coordinate_matches(estacion, coordinates)
    matches.filter(~F.col("matched") | (F.col("positions") > 1)).write.parquet(join_path(run, "coordinate_issues"))
    return materialize(star.update_coordinates(estacion, coordinates), join_path(run, "estacion"))


def coordinate_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-kept coordinate keys to fix: those naming no known station, or giving one several positions.

    Known stations are the stored station dimension plus every (line, station)
    of the clean rows, i.e. the stations the dimension holds after a load. The
    coordinate table is checked against them without writing a warehouse. The
    batch side is reduced to its distinct station pairs by a partial
    aggregation before any shuffle, so the join sees one row per station.
    """
    stored = read_table(spark, folder, "wh_estacion").select("linea_subte", "nombre_estacion")
    batch = clean_rows(spark, folder).select(
        F.col("linea").alias("linea_subte"), F.col("estacion").alias("nombre_estacion")
    )
    known = stored.unionByName(batch)
    coordinates = read_table(spark, folder, "station_coordinates")
    matches = star.coordinate_matches(known, coordinates)
    issues = matches.filter(~F.col("matched") | (F.col("positions") > 1))
    return issues.select("linea", "estacion", F.col("positions").cast("int").alias("positions"), "matched")


def restart_interrupted_load(spark: SparkSession, folder: str, stop_after: str = "registros_part") -> DataFrame:
    """A load stopped after a write, then run again from the start; every fact appended across both runs.

    Both runs load the same batch, so its clean rows are worked out and written once.
    """
    run = new_run_folder(spark, "restart")
    wh = open_stored_warehouse(spark, folder, run)
    clean = materialize(clean_rows(spark, folder), join_path(run, "clean"))
    try:
        load_incremental(wh, clean, join_path(run, "staging_1"), stop_after=stop_after)
    except LoadInterrupted:
        pass
    load_incremental(wh, clean, join_path(run, "staging_2"))
    return appended_facts(wh).select(*NATURAL_FACT_COLUMNS)


def backfill_monthly_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the clean rows month by month in date order; every fact appended over all months."""
    run = new_run_folder(spark, "backfill")
    wh = open_stored_warehouse(spark, folder, run)
    backfill_by_month(wh, clean_rows(spark, folder), join_path(run, "staging"))
    return appended_facts(wh).select(*NATURAL_FACT_COLUMNS)
