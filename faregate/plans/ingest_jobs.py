"""Ingest jobs over raw export files, each reading a folder of source tables.

``ingest_exports`` is the stage itself: it writes the concatenated rows of
accepted files, the manifest beside them, and the lines of rejected files to a
quarantine folder, and fails when there is no export file at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.sources import exports
from faregate.sources.tables import export_lines
from faregate.workspace import join_path, materialize, new_run_folder


class NoExportFiles(FileNotFoundError):
    """Raised when an ingest finds no ``.csv`` export file."""


@dataclass
class IngestResult:
    rows: DataFrame
    manifest: DataFrame
    files: DataFrame


def ingest_exports(lines: DataFrame, out: str) -> IngestResult:
    """Ingest export-file lines into ``out``: ``rows``, ``manifest`` and ``rejected`` folders."""
    csv = lines.filter(F.endswith(F.col("file_name"), F.lit(".csv")))
    if csv.limit(1).count() == 0:
        raise NoExportFiles("no .csv export file found")
    files = materialize(exports.manifest(lines), join_path(out, "files"))
    rows = materialize(exports.data_rows(lines, files), join_path(out, "rows"))
    final = materialize(exports.ingest_manifest(files, rows, exports.skipped_files(lines)), join_path(out, "manifest"))
    rejected = files.filter(F.col("status") == "rejected").select("file_name")
    lines.join(rejected, "file_name", "left_semi").write.parquet(join_path(out, "rejected"))
    return IngestResult(rows, final, files)


def _ingest(spark: SparkSession, folder: str, job: str) -> IngestResult:
    return ingest_exports(export_lines(spark, folder), join_path(new_run_folder(spark, job), "ingest"))


def ingest_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of every accepted export file under the ten standard column names."""
    return _ingest(spark, folder, "ingest").rows.select(*exports.ROW_COLUMNS)


def ingest_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, "ingest_manifest").manifest.select(*exports.MANIFEST_COLUMNS)


def decode_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return exports.decode_lines(export_lines(spark, folder))


def _rows_by_layout(spark: SparkSession, folder: str, job: str, layouts: list[str]) -> DataFrame:
    result = _ingest(spark, folder, job)
    chosen = result.manifest.filter((F.col("status") == "loaded") & F.col("layout").isin(*layouts)).select(
        F.col("file_name").alias("source_file")
    )
    rows = result.rows.join(chosen, "source_file", "left_semi")
    return rows.select("source_file", "line_no", *exports.ROW_COLUMNS[:10])


def ingest_align_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of named-layout files, bound by header name whatever the column order."""
    return _rows_by_layout(spark, folder, "ingest_named", ["NAMED"])


def ingest_packed_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of packed files (alone, padded, or after a leading column), unpacked by position."""
    return _rows_by_layout(spark, folder, "ingest_packed", ["PACKED", "PADDED", "ANY"])


def ingest_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected export files with the reason, the decoded header and their number of lines."""
    result = _ingest(spark, folder, "ingest_rejected")
    return result.files.filter(F.col("status") == "rejected").select(
        "file_name", "reason", "header", F.col("lines").cast("bigint").alias("lines")
    )


def rejected_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of each rejected export file with the file's reason, for repair at the source."""
    result = _ingest(spark, folder, "ingest_rejected_lines")
    return exports.rejected_lines(export_lines(spark, folder), result.files)


def ingest_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: files found, files that gave rows, files rejected and rows written."""
    result = _ingest(spark, folder, "ingest_counts")
    m = result.manifest.filter(F.col("status") != "skipped")
    return m.agg(
        F.count(F.lit(1)).alias("files_found"),
        F.count_if(F.col("status") == "loaded").alias("files_loaded"),
        F.count_if(F.col("status") == "rejected").alias("files_rejected"),
        F.coalesce(F.sum("data_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
    )
