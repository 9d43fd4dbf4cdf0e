"""Reading the project's Parquet tables from a folder.

Each table is one Parquet file or folder named ``<table>.parquet`` under a
source folder. Reads are lazy: Catalyst prunes columns and pushes filters into
the Parquet scan of whatever the plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = [
    "FECHA",
    "DESDE",
    "HASTA",
    "LINEA",
    "MOLINETE",
    "ESTACION",
    "pax_pagos",
    "pax_pases_pagos",
    "pax_franq",
    "pax_TOTAL",
]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One project table, e.g. ``turnstile_counts`` or ``wh_registros``."""
    return spark.read.parquet(table_path(folder, name))


def turnstile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw turnstile rows as exported."""
    return read_table(spark, folder, "turnstile_counts")


def station_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_aliases")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")
