"""Continuous ingest of export files landing in a folder.

The text streaming source lists the landing folder and hands each new file to
exactly one micro-batch, read in parts by several tasks if it is large; the list of files already taken is kept in
the checkpoint, so a stopped job resumes with the files that landed since.
Each micro-batch runs the batch ingest rules on its files: split into lines,
one manifest row per file (encoding, layout, status, reason), data rows of
accepted files, and the lines of rejected files set aside. Every output goes
to a ``batch_id=<n>`` sub-folder that a replay of the same micro-batch
overwrites, so a file's rows are appended once even if Spark re-runs a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregate.sources import exports
from faregate.streaming import changelog
from faregate.workspace import join_path, materialize

_ROW_SCHEMA = ", ".join([*(f"{c} STRING" for c in exports.ROW_COLUMNS[:-1]), "line_no INT"])
_MANIFEST_SCHEMA = (
    "file_name STRING, encoding STRING, layout STRING, status STRING, reason STRING, data_rows BIGINT"
)


def read_export_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Lines of export files as they land in ``landing`` (sub-folders included), see ``exports.line_rows``."""
    return exports.line_rows(spark.readStream.options(**exports.TEXT_OPTIONS).text(landing))


def ingest_batch(rows: DataFrame, output: str, batch_id: int) -> None:
    """Ingest one micro-batch of whole files into ``output``'s rows, manifest and rejected folders."""
    staging = join_path(output, "_staging", f"{changelog.BATCH_COLUMN}={batch_id}")
    placed = materialize(rows.withColumn("place", F.monotonically_increasing_id()), join_path(staging, "read"))
    lines = materialize(exports.number_lines(placed), join_path(staging, "lines"))
    checked = materialize(exports.manifest(lines), join_path(staging, "files"))
    rows = exports.data_rows(lines, checked)
    changelog.write_batch(rows, join_path(output, "rows"), batch_id)
    written = changelog.read_batches(lines.sparkSession, join_path(output, "rows"), _ROW_SCHEMA).filter(
        F.col(changelog.BATCH_COLUMN) == batch_id
    )
    final = exports.ingest_manifest(checked, written, exports.skipped_files(lines))
    changelog.write_batch(final, join_path(output, "manifest"), batch_id)
    rejected = checked.filter(F.col("status") == "rejected").select("file_name")
    changelog.write_batch(lines.join(rejected, "file_name", "left_semi"), join_path(output, "rejected"), batch_id)


def start_export_ingest(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over the lines of export files."""
    writer = (
        lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
            lambda batch, batch_id: ingest_batch(batch, output, batch_id)
        )
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark: SparkSession, output: str) -> DataFrame:
    """Every data row appended so far, under the ten standard names with file and line number."""
    return changelog.read_batches(spark, join_path(output, "rows"), _ROW_SCHEMA).select(*exports.ROW_COLUMNS)


def ingested_manifest(spark: SparkSession, output: str) -> DataFrame:
    """One row per file taken so far: encoding, layout, status, reason and rows loaded."""
    return changelog.read_batches(spark, join_path(output, "manifest"), _MANIFEST_SCHEMA).select(
        *exports.MANIFEST_COLUMNS
    )
