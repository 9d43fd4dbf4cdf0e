"""Upkeep of a loaded warehouse: withdrawing files, merging stations, following the service calendar.

Every job loads the folder's clean rows first. What it changes it writes as new tables
under its run folder. The tables it read stay as they were, so a run that fails
leaves a whole warehouse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.counts import COUNT_COLUMNS
from faregate.functions.schedule import ALWAYS
from faregate.functions.text import fold_station
from faregate.operators import service_calendar, star
from faregate.operators.clean import clean_station_slots
from faregate.operators.normalize import NORMALIZED_COLUMNS, normalize_turnstile_counts
from faregate.plans.stages import aliases, raw_rows
from faregate.plans.warehouse import Warehouse, load_incremental
from faregate.plans.warehouse_jobs import NATURAL_FACT_COLUMNS, open_stored_warehouse
from faregate.sources.tables import read_table
from faregate.workspace import join_path, materialize, new_run_folder

SLOT = NATURAL_FACT_COLUMNS[:5]


def _loaded(spark: SparkSession, folder: str, run: str) -> tuple[Warehouse, DataFrame, DataFrame]:
    """The warehouse after loading the folder's rows, the facts appended, and the normalised rows."""
    wh = open_stored_warehouse(spark, folder, run)
    normalized = materialize(normalize_turnstile_counts(raw_rows(spark, folder), aliases(spark, folder)), join_path(run, "normalized"))
    return wh, load_incremental(wh, clean_station_slots(normalized), join_path(run, "staging")).facts, normalized


def _named(clean: DataFrame) -> DataFrame:
    """Loadable clean rows under the warehouse's column names."""
    return star.loadable(clean).withColumnsRenamed({"linea": "linea_subte", "estacion": "nombre_estacion"})


def withdraw_export_files(spark: SparkSession, folder: str, faulty: Column | None = None) -> DataFrame:
    """Slots that change when faulty export files are taken back, with their counts before and after.

    ``faulty`` is a condition on the raw rows' ``source_file`` (default: re-deliveries). Beside the
    report, the run folder gets ``registros``, the appended facts as they would be had the
    files never arrived (unchanged slots keep their ids), and ``accepted``, the raw rows that
    later loads should start from.
    """
    run = new_run_folder(spark, "withdraw")
    faulty = F.endswith("source_file", F.lit("_reenvio.csv")) if faulty is None else faulty
    raw = raw_rows(spark, folder)
    raw.where(~faulty).write.parquet(join_path(run, "accepted"))
    # Accepted and faulty rows are summed apart, so that one pass over the raw rows serves the load and the comparison.
    marked = raw.withColumn("_accepted", F.coalesce(~faulty, F.lit(False)))
    parts = materialize(normalize_turnstile_counts(marked, aliases(spark, folder), by=("_accepted",)), join_path(run, "normalized"))
    keys = [c for c in NORMALIZED_COLUMNS if c not in COUNT_COLUMNS]
    whole = parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    wh = open_stored_warehouse(spark, folder, run)
    facts = load_incremental(wh, clean_station_slots(whole), join_path(run, "staging")).facts
    rest = _named(clean_station_slots(parts.where("_accepted")))
    after = rest.select(*SLOT, F.struct(*COUNT_COLUMNS).alias("after"))
    compared = facts.withColumn("before", F.struct(*COUNT_COLUMNS)).join(after, SLOT, "left")
    compared = materialize(compared, join_path(run, "compared"))
    kept = compared.where("after is not null").select(*star.COLUMNS["registros"][:4], "after.*")
    kept.repartition("id_tiempo").write.partitionBy("id_tiempo").parquet(join_path(run, "registros"))
    change = F.when(F.col("after").isNull(), "removed").when(F.col("after") != F.col("before"), "changed").alias("change")
    counts = [F.col(f"{when}.{c}").alias(c.replace("pax", when)) for when in ("before", "after") for c in COUNT_COLUMNS]
    return compared.select(*SLOT, change, *counts).where("change is not null")


def merge_duplicate_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of stations that were stored under several spellings, moved to one of them and summed per slot.

    Of each group the station stored longest stays, or among new ones the first by name. The
    run folder gets the merged tables ``estacion`` and ``registros``, and ``merged_spellings``,
    which names the station kept for each spelling.
    """
    run = new_run_folder(spark, "merge_stations")
    wh, _, _ = _loaded(spark, folder, run)
    stations, facts = wh.table("estacion"), wh.table("registros")
    stored = read_table(spark, folder, "wh_estacion").select("id_estacion", F.col("id_estacion").alias("_stored"))
    folded = stations.join(stored, "id_estacion", "left").withColumn("folded", fold_station(F.col("nombre_estacion")))
    # The least struct: stored ids first, in their order, then names.
    rank = F.struct(F.col("_stored").isNull(), "_stored", "nombre_estacion", "id_estacion")
    groups = folded.groupBy("linea_subte", "folded").agg(F.min(rank).alias("kept"), F.count("*").alias("spellings")).where("spellings > 1")
    merged = folded.join(groups, ["linea_subte", "folded"]).select(
        "id_estacion", "linea_subte", F.col("nombre_estacion").alias("spelling"), F.col("kept.id_estacion").alias("kept_id"), F.col("kept.nombre_estacion").alias("kept_name")
    )
    merged = materialize(merged, join_path(run, "merged_spellings"))
    stations.join(merged.where("id_estacion <> kept_id"), "id_estacion", "left_anti").write.parquet(join_path(run, "estacion"))
    moved = facts.join(merged.select("id_estacion", "kept_id"), "id_estacion").drop("id_estacion").withColumnRenamed("kept_id", "id_estacion")
    # Facts without a known date or slot are no slot of the warehouse; they move, but are not summed.
    placed = moved.join(wh.table("tiempo").select("id_tiempo", "fecha"), "id_tiempo", "left").join(
        wh.table("turno").select("id_turno", "desde", "hasta"), "id_turno", "left"
    )
    alone = F.when(F.col("fecha").isNull() | F.col("desde").isNull(), F.col("id_registro"))
    summed = placed.groupBy(*star.FACT_GRAIN, "fecha", "desde", "hasta", alone.alias("alone")).agg(
        F.min("id_registro").alias("id_registro"), *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS],
        F.count("*").alias("merged_facts"),
    )
    summed = materialize(summed, join_path(run, "merged_facts"))
    untouched = facts.join(merged.select("id_estacion"), "id_estacion", "left_anti")
    table = untouched.unionByName(summed.select(*facts.columns))
    table.repartition("id_tiempo").write.partitionBy("id_tiempo").parquet(join_path(run, "registros"))
    names = merged.select(F.col("kept_id").alias("id_estacion"), "linea_subte", F.col("kept_name").alias("nombre_estacion")).distinct()
    return summed.where("alone is null").join(names, "id_estacion").select(
        "linea_subte", "nombre_estacion", "fecha", "desde", "hasta", *COUNT_COLUMNS, "merged_facts"
    )


def apply_service_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Facts removed and added when the warehouse follows the service calendar instead of weekday hours alone.

    The run folder gets ``registros`` without the removed facts, and the rows to add are loaded
    into the run's warehouse, with the dimension rows that they need.
    """
    run = new_run_folder(spark, "service_calendar")
    wh, _, normalized = _loaded(spark, folder, run)
    holidays = read_table(spark, folder, "holidays")
    facts = materialize(wh.star(), join_path(run, "facts"))
    noticed = service_calendar.with_notice(facts, holidays, "linea_subte").where("notice is not null")
    removed = materialize(noticed.where(~service_calendar.has_service()).select("id_registro", *NATURAL_FACT_COLUMNS), join_path(run, "removed"))
    left = wh.table("registros").join(removed.select("id_registro"), "id_registro", "left_anti")
    left.repartition("id_tiempo").write.partitionBy("id_tiempo").parquet(join_path(run, "registros"))
    open_slots = service_calendar.with_notice(normalized, holidays).where("notice is not null").where(service_calendar.has_service())
    # Slots inside weekday hours are loaded already, so this load adds only the others.
    added = load_incremental(wh, clean_station_slots(open_slots.drop("notice"), hours=ALWAYS), join_path(run, "added")).facts
    action = lambda rows, name: rows.select(F.lit(name).alias("action"), *NATURAL_FACT_COLUMNS)
    return action(removed, "removed").unionByName(action(added, "added"))


def line_load_factor(spark: SparkSession, folder: str) -> DataFrame:
    """How full each line's trains are, per kind of day and slot."""
    wh, _, _ = _loaded(spark, folder, new_run_folder(spark, "load_factor"))
    return service_calendar.load_factors(wh.star(), read_table(spark, folder, "holidays"), read_table(spark, folder, "line_capacity"))
