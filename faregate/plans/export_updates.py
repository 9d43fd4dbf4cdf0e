"""Keep a lasting warehouse up to date from a place where export files gather.

Every run loads the files that no earlier run has taken. A ledger beside the
warehouse's tables remembers them across sessions, in two tables:

* ``_files_planned``: the files of each run, written before anything is loaded;
* ``_files_loaded``: what became of them (encoding, layout, status, reason, rows),
  written when the run's facts are stored.

A run that stopped in between is finished first, with just the files it had. As
loads skip what is stored already, it then leaves what an unbroken run would have
left. A file is known by its name; one that arrives again under the same name is
not read again. An empty file counts as not arrived yet.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.operators.clean import clean_station_slots
from faregate.operators.normalize import normalize_turnstile_counts
from faregate.plans.ingest_jobs import ingest_exports
from faregate.plans.warehouse import Warehouse, load_incremental
from faregate.sources import exports
from faregate.sources.tables import RAW_COLUMNS
from faregate.workspace import join_path, materialize

_PLANNED = "run INT, file_name STRING"
_LOADED = "run INT, file_name STRING, encoding STRING, layout STRING, status STRING, reason STRING, data_rows BIGINT"


class ExportSource(Protocol):
    """Where export files gather."""

    def names(self) -> DataFrame:
        """``file_name`` of every file there now."""

    def lines(self, names: DataFrame) -> DataFrame:
        """``(file_name, line_no, content)`` of the files named."""


@dataclass
class ExportFolder:
    """A folder of export files. Only the files asked for are read."""

    spark: SparkSession
    folder: str

    def names(self) -> DataFrame:
        files = self.spark.read.format("binaryFile").load(self.folder)  # without ``content`` no file is opened
        return files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"))

    def lines(self, names: DataFrame) -> DataFrame:
        # One name for each new file, as Spark itself lists a folder's files in the driver.
        return exports.lines_from_files(self.spark, [join_path(self.folder, row["file_name"]) for row in names.collect()])


@dataclass
class ExportTable:
    """Export files kept as a table of their lines."""

    table: DataFrame

    def names(self) -> DataFrame:
        return self.table.select("file_name").distinct()

    def lines(self, names: DataFrame) -> DataFrame:
        return self.table.join(names.select("file_name"), "file_name", "left_semi")


def _ledger(wh: Warehouse, name: str, schema: str) -> DataFrame:
    path = join_path(wh.root, name)
    wh.spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return wh.spark.read.schema(schema).parquet(path)


def loaded_files(wh: Warehouse) -> DataFrame:
    """What became of every file taken so far, with the number of its run."""
    return _ledger(wh, "_files_loaded", _LOADED)


def load_exports(wh: Warehouse, lines: DataFrame, aliases: DataFrame, run: str, stop_after: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Ingest export lines, normalise, clean and load them; the appended facts and the manifest of files.

    Stages are written under ``run``: ``ingest`` (rows, manifest, rejected lines),
    ``normalized``, and in ``staging`` the clean rows, the quarantine and each table's new rows.
    """
    ingest = ingest_exports(lines, join_path(run, "ingest"))
    raw = ingest.rows.select(*RAW_COLUMNS, "source_file")
    normalized = materialize(normalize_turnstile_counts(raw, aliases), join_path(run, "normalized"))
    result = load_incremental(wh, clean_station_slots(normalized), join_path(run, "staging"), stop_after)
    return result.facts, ingest.manifest


def update_warehouse(wh: Warehouse, source: ExportSource, aliases: DataFrame, staging: str, stop_after: str | None = None) -> list[DataFrame]:
    """Load what ``source`` holds beyond all earlier runs; the facts appended, one table per run (none without new files).

    ``staging`` is a fresh folder for this call. ``stop_after`` stops the load after a
    write, to rehearse restarts (see ``load_incremental``).
    """
    facts = []
    planned = _ledger(wh, "_files_planned", _PLANNED)
    unfinished = planned.join(loaded_files(wh).select("run").distinct(), "run", "left_anti")
    for run in sorted(row["run"] for row in unfinished.select("run").distinct().collect()):
        facts.append(_load_run(wh, source, aliases, run, join_path(staging, f"run-{run}"), stop_after))
    new = source.names().where(F.endswith("file_name", F.lit(".csv"))).join(planned, "file_name", "left_anti")
    run = (planned.agg(F.max("run")).first()[0] or 0) + 1
    new = materialize(new.select(F.lit(run).alias("run"), "file_name"), join_path(staging, "new_files"))
    if not new.isEmpty():
        new.write.mode("append").parquet(join_path(wh.root, "_files_planned"))
        facts.append(_load_run(wh, source, aliases, run, join_path(staging, f"run-{run}"), stop_after))
    return facts


def _load_run(wh: Warehouse, source: ExportSource, aliases: DataFrame, run: int, staging: str, stop_after: str | None) -> DataFrame:
    files = _ledger(wh, "_files_planned", _PLANNED).where(F.col("run") == run)
    facts, manifest = load_exports(wh, source.lines(files), aliases, staging, stop_after)
    entries = files.join(manifest, "file_name")
    columns = [part.split()[0] for part in _LOADED.split(", ")]
    entries.select(*columns).coalesce(1).write.mode("append").parquet(join_path(wh.root, "_files_loaded"))
    return facts
