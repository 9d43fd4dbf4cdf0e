"""Whole-run jobs and stage hand-offs, each reading a folder of source tables.

``end_to_end_ridership_load`` is the complete job: export files are ingested
with a manifest, the concatenated rows are normalised and cleaned, each stage
is written to the run folder, and the clean rows are loaded insert-only into
the stored star warehouse. Re-running it against the warehouse it left
appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.plans.export_updates import load_exports
from faregate.plans.stages import aliases, clean_rows
from faregate.plans.warehouse_jobs import open_stored_warehouse
from faregate.sources import sinks
from faregate.sources.tables import export_lines
from faregate.workspace import join_path, materialize, new_run_folder


def end_to_end_ridership_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export files to the warehouse in one run; every fact the load appended."""
    run = new_run_folder(spark, "end_to_end")
    wh = open_stored_warehouse(spark, folder, run)
    facts, _ = load_exports(wh, export_lines(spark, folder), aliases(spark, folder), join_path(run, "first"))
    return facts


def stage_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows written as a ``;`` CSV stage and read back strictly typed."""
    run = new_run_folder(spark, "csv_stage")
    target = join_path(run, "clean_csv")
    sinks.write_csv_stage(clean_rows(spark, folder), target)
    return sinks.read_csv_stage(spark, target)


def write_clean_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows written by year and month; rows and riders read back per month of the batch."""
    run = new_run_folder(spark, "clean_by_month")
    batch = materialize(clean_rows(spark, folder), join_path(run, "batch"))
    target = join_path(run, "clean_by_month")
    sinks.write_clean_by_month(batch, target)
    months = batch.select(F.year("fecha").cast("int").alias("anio"), F.month("fecha").cast("int").alias("mes")).distinct()
    return sinks.month_totals(spark, target).join(months, ["anio", "mes"], "left_semi")

