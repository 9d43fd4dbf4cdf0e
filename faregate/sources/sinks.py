"""Writing and reading back the clean station-slot table as files.

Two sinks are offered:

* a semicolon CSV stage with a header, the hand-off format between separate
  runs, read back with a fixed schema so that any value that does not convert
  fails the read instead of turning into NULL;
* a Parquet table with one folder per year and month of ``fecha``, where a
  batch replaces exactly the months it holds (Spark's dynamic partition
  overwrite) and leaves every other month as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.counts import COUNT_COLUMNS

STAGE_COLUMNS = ["fecha", "desde", "hasta", "linea", "estacion", *COUNT_COLUMNS]
NAMES = ["linea", "estacion"]
STAGE_SCHEMA = (
    "fecha DATE, desde STRING, hasta STRING, linea STRING, estacion STRING, "
    "pax_pagos BIGINT, pax_pases_pagos BIGINT, pax_franq BIGINT, pax_total BIGINT"
)
# Zero-padded clock time as the clean table carries it.
_CLOCK = r"^[0-2][0-9]:[0-5][0-9]:[0-5][0-9]$"

# CSV options shared by the writer and the reader: values are kept exactly
# (no trimming), quotes inside a quoted value are doubled as in RFC 4180.
_CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_stage(clean: DataFrame, target: str) -> None:
    """Write clean rows as a ``;`` CSV stage with a header, replacing an earlier stage at ``target``."""
    # Line breaks in names are written as \n and \r, so that every row stays on one line and files can be split.
    one_line = {c: F.replace(F.replace(F.replace(F.col(c), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r")) for c in NAMES}
    clean.select(*STAGE_COLUMNS).withColumns(one_line).write.mode("overwrite").options(**_CSV_OPTIONS).csv(target)


def read_csv_stage(spark: SparkSession, target: str) -> DataFrame:
    """Read a CSV stage strictly typed.

    A missing stage fails (Spark refuses a path that does not exist); a header
    that does not name the nine columns, a date or count that does not convert,
    or a time that is not ``HH:mm:ss`` fails the job when the rows are computed.
    """
    rows = (
        spark.read.schema(STAGE_SCHEMA)
        .options(**_CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(target)
    )
    checked = {
        c: F.when(F.regexp_like(F.col(c), F.lit(_CLOCK)), F.col(c)).otherwise(
            F.raise_error(F.concat(F.lit(f"stage value in {c} is not HH:mm:ss: '"), F.coalesce(F.col(c), F.lit("NULL")), F.lit("'")))
        )
        for c in ("desde", "hasta")
    }
    return rows.withColumns(checked | {c: _restore_breaks(F.col(c)) for c in NAMES})


def _restore_breaks(c: Column) -> Column:
    """Undo the escapes of line breaks and backslashes."""
    parts = F.split(c, r"\\\\", -1)  # doubled backslashes, between which every single one starts an escape
    restored = F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(restored, "\\")


def write_clean_by_month(clean: DataFrame, target: str) -> None:
    """Write clean rows into ``anio=YYYY/mes=M`` folders, replacing only the batch's months.

    Rows are first clustered by month so that each folder gets few files; Spark
    splits a month too large for one task.
    """
    by_month = clean.withColumns({"anio": F.year("fecha").cast("int"), "mes": F.month("fecha").cast("int")})
    (
        by_month.hint("rebalance", "anio", "mes")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("anio", "mes")
        .parquet(target)
    )


def month_totals(spark: SparkSession, target: str) -> DataFrame:
    """Rows and riders per (anio, mes) folder of a month-partitioned clean table."""
    table = spark.read.parquet(target)
    return table.groupBy("anio", "mes").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("pax_total"), F.lit(0)).cast("bigint").alias("pax_total")
    )
