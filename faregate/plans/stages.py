"""The shared front of most jobs: raw rows, normalised rows and clean rows of a source folder.

These build lazy plans only. Jobs that must leave a stage on disk write it with
``faregate.workspace.materialize`` in their own run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faregate.operators.clean import clean_station_slots
from faregate.operators.normalize import normalize_turnstile_counts
from faregate.sources import tables


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    return tables.turnstile_counts(spark, folder)


def aliases(spark: SparkSession, folder: str) -> DataFrame:
    return tables.station_aliases(spark, folder)


def normalized_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Station-slot rows keyed by raw date and slot text (see ``normalize_turnstile_counts``)."""
    return normalize_turnstile_counts(raw_rows(spark, folder), aliases(spark, folder))


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The clean station-slot table of a source folder."""
    return clean_station_slots(normalized_rows(spark, folder))
