"""The star warehouse on Parquet, and its insert-only incremental load.

A warehouse is a root folder holding four Parquet tables: ``tiempo`` (calendar),
``turno`` (time slots), ``estacion`` (stations) and ``registros`` (facts,
partitioned by ``id_tiempo``). It may also start from existing read-only
tables (``stored``): their rows count as the warehouse's own, and appends go
under the root. Tables are plain folders, so they survive a new session.

Parquet enforces no keys, so every append first checks the rows it is about to
write, also against the stored rows that they touch, and refuses on a violation. Loads are insert-only: a date, slot,
station or fact grain already stored is skipped, and stored ids never change.
Each step's output is written to the run's staging folder before it is
appended, so a step never reads a table it is writing, and a load stopped
after any write completes correctly when run again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.functions.predicates import any_null
from faregate.operators import star
from faregate.workspace import join_path, materialize

TABLES = ["tiempo", "turno", "estacion", "registros"]
FACT_PARTITION = "id_tiempo"


class LoadInterrupted(RuntimeError):
    """Raised by a load asked to stop after a given write (for restart drills)."""


class ConstraintViolation(RuntimeError):
    """Raised when rows about to be appended would break the star schema's constraints."""


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    stored: dict[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return join_path(self.root, table)

    def setup(self) -> DataFrame:
        """Create missing tables, empty and with the fixed schema; existing ones are left untouched.

        Returns one row per table with its row count after setup.
        """
        for table in TABLES:
            empty = self.spark.createDataFrame([], star.SCHEMAS[table])
            writer = empty.write.mode("ignore")
            if table == "registros":
                writer = writer.partitionBy(FACT_PARTITION)
            writer.parquet(self.path(table))
        counts = [
            self.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
            for t in TABLES
        ]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out

    def appended(self, table: str) -> DataFrame:
        """Rows this warehouse appended itself, in schema order."""
        df = self.spark.read.schema(star.SCHEMAS[table]).parquet(self.path(table))
        return df.select(*star.COLUMNS[table])

    def table(self, table: str) -> DataFrame:
        """The whole table: stored rows plus appended ones."""
        own = self.appended(table)
        if table not in self.stored:
            return own
        base = self.spark.read.parquet(self.stored[table]).select(*star.COLUMNS[table])
        return base.unionByName(own)

    def append(self, table: str, rows: DataFrame) -> None:
        rows = rows.select(*star.COLUMNS[table])
        if table == "registros":
            rows.repartition(FACT_PARTITION).write.mode("append").partitionBy(FACT_PARTITION).parquet(self.path(table))
        else:
            rows.write.mode("append").parquet(self.path(table))

    def star(self) -> DataFrame:
        """Facts joined to their dimensions; facts with an unknown id are left out."""
        return star.star_view(self.table("tiempo"), self.table("turno"), self.table("estacion"), self.table("registros"))


def _marked(rows: DataFrame, other: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``: whether ``other`` has a row with the same keys."""
    known = other.select(*keys).distinct().withColumn(name, F.lit(True))
    return rows.join(known, keys, "left").withColumn(name, F.coalesce(name, F.lit(False)))


def check_new_rows(wh: Warehouse, table: str, rows: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if appending ``rows`` would break the schema's constraints.

    The new rows are checked on their own and against the stored rows that they could
    clash with: a dimension's keys and ids, and for facts the ids that they name and the
    slots stored for their dates. Facts of other dates are not read. Earlier violations
    among the stored rows don't stop an append.
    """
    id_col = star.ID_COLUMNS[table]
    duplicates = lambda *keys: F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))
    checks = {"null_id": F.count_if(F.col(id_col).isNull()), "duplicate_id": duplicates(id_col)}
    if table == "registros":
        stored = wh.table(table).join(rows.select(FACT_PARTITION).distinct(), FACT_PARTITION, "left_semi")
        checks |= {"null_value": F.count_if(any_null(star.COLUMNS[table])), "duplicate_grain": duplicates(*star.FACT_GRAIN)}
        marked = _marked(rows, stored, star.FACT_GRAIN, "_stored")
        checks["stored_slot"] = F.count_if("_stored")
        for dimension in star.NATURAL_KEYS:
            key = star.ID_COLUMNS[dimension]
            marked = _marked(marked, wh.table(dimension), [key], f"_{dimension}")
            checks[f"unknown_{key}"] = F.count_if(~F.col(f"_{dimension}"))
    else:
        keys = star.NATURAL_KEYS[table]
        marked = _marked(_marked(rows, wh.table(table), keys, "_stored"), wh.table(table), [id_col], "_taken")
        checks |= {
            "null_key": F.count_if(any_null(keys)), "duplicate_key": duplicates(*keys),
            "stored_key": F.count_if("_stored"), "stored_id": F.count_if("_taken"),
        }
        if table == "estacion":
            checks["too_long"] = F.count_if(~star.fits_limits(F.col("linea_subte"), F.col("nombre_estacion")))
    found = marked.agg(*(check.alias(name) for name, check in checks.items())).first().asDict()
    bad = {name: count for name, count in found.items() if count}
    if bad:
        raise ConstraintViolation(f"refusing to append to {table}: {bad}")


@dataclass
class LoadResult:
    facts: DataFrame
    quarantine: DataFrame
    new_dates: DataFrame
    new_slots: DataFrame
    new_stations: DataFrame


def load_incremental(wh: Warehouse, clean: DataFrame, staging: str, stop_after: str | None = None) -> LoadResult:
    """Append new dates, slots, stations and then facts from clean station-slot rows.

    ``staging`` is a folder of this run for the batch, the quarantine and each
    step's new rows. ``stop_after`` (``tiempo``, ``turno``, ``estacion`` or
    ``registros_part``) stops the load after that write, to rehearse restarts.
    Returns the appended facts with ids, natural keys and counts.
    """
    staged = materialize(clean, join_path(staging, "clean"))
    quarantine = materialize(star.load_quarantine(staged), join_path(staging, "quarantine"))
    batch = star.loadable(staged)

    steps = [
        ("tiempo", lambda: star.new_dates(batch, wh.table("tiempo"))),
        ("turno", lambda: star.new_slots(batch, wh.table("turno"))),
        ("estacion", lambda: star.new_stations(batch, wh.table("estacion"))),
    ]
    new_rows: dict[str, DataFrame] = {}
    for table, derive in steps:
        rows = materialize(derive(), join_path(staging, f"new_{table}"))
        check_new_rows(wh, table, rows)
        wh.append(table, rows)
        new_rows[table] = rows
        if stop_after == table:
            raise LoadInterrupted(f"stopped after appending to {table}")

    resolved = star.resolve_keys(batch, wh.table("tiempo"), wh.table("turno"), wh.table("estacion"))
    registros = wh.table("registros")
    # Only stored facts of the batch's dates can clash; the semi join lets Spark
    # prune the fact table's date partitions.
    batch_dates = resolved.select("id_tiempo").distinct()
    stored_for_batch = registros.join(batch_dates, "id_tiempo", "left_semi")
    fresh = star.assign_fact_ids(star.new_facts(resolved, stored_for_batch), registros)
    named = fresh.withColumnsRenamed({"linea": "linea_subte", "estacion": "nombre_estacion"})
    facts = materialize(named.select(*star.FACT_OUTPUT_COLUMNS), join_path(staging, "new_registros"))
    check_new_rows(wh, "registros", facts)
    if stop_after == "registros_part":
        first_half = facts.filter(F.col("id_tiempo") % 2 == 0)
        wh.append("registros", first_half)
        raise LoadInterrupted("stopped after appending part of the facts")
    wh.append("registros", facts)
    return LoadResult(facts, quarantine, new_rows["tiempo"], new_rows["turno"], new_rows["estacion"])


def appended_facts(wh: Warehouse) -> DataFrame:
    """Every fact this warehouse appended, with natural keys and counts."""
    facts = wh.appended("registros")
    out = (
        facts.join(wh.table("tiempo").select("id_tiempo", "fecha"), "id_tiempo")
        .join(wh.table("turno").select("id_turno", "desde", "hasta"), "id_turno")
        .join(wh.table("estacion").select("id_estacion", "linea_subte", "nombre_estacion"), "id_estacion")
    )
    return out.select(*star.FACT_OUTPUT_COLUMNS)


def backfill_by_month(wh: Warehouse, clean: DataFrame, staging: str) -> None:
    """Load clean rows one calendar month at a time, in date order.

    Each month is a full insert-only load that commits before the next starts.
    A progress table under the warehouse root records finished months with a
    checksum of their rows: a stopped backfill resumes at the first month not fully
    loaded, and a month for which a later batch brings other rows is loaded again.
    The month list is a handful of values per year; each month's load is distributed.
    """
    progress_path = join_path(wh.root, "_backfill_progress")
    spark = wh.spark
    progress_schema = "month DATE, rows BIGINT, checksum DECIMAL(38,0)"
    spark.createDataFrame([], progress_schema).write.mode("ignore").parquet(progress_path)
    batch = materialize(clean.withColumn("_month", F.trunc("fecha", "month")), join_path(staging, "clean"))
    done = {tuple(r) for r in spark.read.schema(progress_schema).parquet(progress_path).collect()}
    checksum = F.sum(F.xxhash64(*clean.columns).cast("decimal(38,0)")).cast("decimal(38,0)")
    months = batch.groupBy("_month").agg(F.count(F.lit(1)), checksum).orderBy("_month").collect()
    for state in map(tuple, months):
        if state in done:
            continue
        month = state[0]
        rows = batch.filter(F.col("_month") == F.lit(month)).drop("_month")
        load_incremental(wh, rows, join_path(staging, month.strftime("%Y-%m")))
        spark.createDataFrame([state], progress_schema).write.mode("append").parquet(progress_path)
