"""Jobs of the normalise and clean stages, each reading a folder of source tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the project's
Parquet tables, and returns a DataFrame. Jobs whose purpose is to produce a
stage write it under their run folder (see ``faregate.workspace``) and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faregate.functions.counts import parse_count
from faregate.functions.text import blank_to_null
from faregate.operators import analytics, clean, normalize, profile, quality
from faregate.plans.stages import aliases, clean_rows, normalized_rows, raw_rows
from faregate.workspace import join_path, materialize, new_run_folder


def busiest_stations_flagship(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest stations by total riders, from raw rows through normalise and clean."""
    return analytics.busiest_stations(clean_rows(spark, folder), k=10)


def normalize_turnstile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised station-slot rows, written as the normalised stage and read back."""
    run = new_run_folder(spark, "normalize")
    return materialize(normalized_rows(spark, folder), join_path(run, "normalized"))


def clean_station_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table, written with the profile of its input and the audit of each rule's removals.

    The normalised stage is written once and the profile, the audit and the
    clean table are all computed from it, so the raw rows are scanned once.
    """
    run = new_run_folder(spark, "clean")
    staged = materialize(normalized_rows(spark, folder), join_path(run, "normalized"))
    profile.profile_columns(staged).write.parquet(join_path(run, "profile"))
    clean.clean_audit(staged).write.parquet(join_path(run, "audit"))
    return materialize(clean.clean_station_slots(staged), join_path(run, "clean"))


def filter_operating_hours(spark: SparkSession, folder: str) -> DataFrame:
    return clean.filter_operating_hours(normalize_turnstile_counts(spark, folder))


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    return clean.dedup_rows(normalized_rows(spark, folder))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return clean.dedup_keep_first(normalized_rows(spark, folder))


def clean_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_nulls(normalized_rows(spark, folder))


def clean_audit(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_audit(normalized_rows(spark, folder))


def passenger_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Riders in raw rows against riders kept plus riders in each audited drop."""
    raw = raw_rows(spark, folder)
    total = F.coalesce(parse_count(F.col("pax_TOTAL"), "pax_TOTAL"), F.lit(0))
    key_text = [blank_to_null(F.col(c)) for c in ("FECHA", "DESDE", "HASTA")]
    named = normalize.with_station_names(raw, aliases(spark, folder))
    null_key = F.col("linea").isNull() | F.col("estacion").isNull()
    for k in key_text:
        null_key = null_key | k.isNull()
    raw_side = named.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.coalesce(F.sum(total), F.lit(0)).cast("bigint").alias("raw_total"),
        F.count_if(null_key).alias("null_rows"),
        F.coalesce(F.sum(F.when(null_key, total)), F.lit(0)).cast("bigint").alias("null_total"),
    )
    raw_stages = raw_side.select(
        F.stack(
            F.lit(2),
            F.lit("raw"), F.col("raw_rows"), F.col("raw_total"), F.lit(0),
            F.lit("null_key"), F.col("null_rows"), F.col("null_total"), F.lit(1),
        ).alias("stage", "rows", "pax_total", "_ord")
    )
    audit = clean.clean_audit(normalized_rows(spark, folder)).select(
        F.col("reason").alias("stage"), "rows", "pax_total"
    )
    order = F.array_position(F.array(*[F.lit(r) for r in clean.AUDIT_REASONS]), F.col("stage")) + 1
    stages = raw_stages.unionByName(audit.withColumn("_ord", order.cast("int")))
    raw_total = F.sum(F.when(F.col("stage") == "raw", F.col("pax_total"))).over(Window.partitionBy())
    parts_total = F.sum(F.when(F.col("stage") != "raw", F.col("pax_total"))).over(Window.partitionBy())
    return stages.select(
        "stage", F.col("rows").cast("bigint").alias("rows"), F.col("pax_total").cast("bigint").alias("pax_total"),
        (raw_total == parts_total).alias("balanced"), "_ord",
    ).orderBy("_ord").drop("_ord")


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_columns(normalized_rows(spark, folder))


def profile_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_summary(normalized_rows(spark, folder))


def standardize_text(spark: SparkSession, folder: str) -> DataFrame:
    return quality.standardize_text(raw_rows(spark, folder))


def normalize_station_names(spark: SparkSession, folder: str) -> DataFrame:
    return quality.normalize_station_names(raw_rows(spark, folder), aliases(spark, folder))


def parse_locale_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.parse_locale_counts(raw_rows(spark, folder))


def parse_dates_times(spark: SparkSession, folder: str) -> DataFrame:
    return quality.parse_dates_times(raw_rows(spark, folder))


def rollup_parsed_keys(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.rollup_parsed_keys(raw_rows(spark, folder), aliases(spark, folder))


def latest_delivery_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Station-slot ridership in which re-delivered export files count once."""
    return normalize.latest_delivery_rollup(raw_rows(spark, folder), aliases(spark, folder))


def station_slot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that a station slot had, with the time it was valid."""
    return normalize.station_slot_history(raw_rows(spark, folder), aliases(spark, folder))


def invalid_count_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count texts that would stop normalisation; run before it as a gate."""
    return quality.invalid_count_values(raw_rows(spark, folder))
