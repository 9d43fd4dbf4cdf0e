"""Star schema operators: dimensions, surrogate keys, fact key resolution, audits.

These are pure DataFrame transforms; ``faregate.plans.warehouse`` does the I/O.
Stored maxima enter plans as scalar subqueries (``DataFrame.scalar()``), never
through a collect or a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.counts import COUNT_COLUMNS
from faregate.functions.predicates import any_null
from faregate.functions.timeparse import calendar_parts

TIEMPO_SCHEMA = "id_tiempo INT, fecha DATE, dia INT, mes INT, trimestre INT, semestre INT, anio INT"
TURNO_SCHEMA = "id_turno INT, desde STRING, hasta STRING"
ESTACION_SCHEMA = (
    "id_estacion INT, linea_subte STRING, nombre_estacion STRING, latitud DECIMAL(9,6), longitud DECIMAL(9,6)"
)
REGISTROS_SCHEMA = (
    "id_registro BIGINT, id_tiempo INT, id_turno INT, id_estacion INT, "
    "pax_pagos BIGINT, pax_pases_pagos BIGINT, pax_franq BIGINT, pax_total BIGINT"
)
COLUMNS = {
    "tiempo": ["id_tiempo", "fecha", "dia", "mes", "trimestre", "semestre", "anio"],
    "turno": ["id_turno", "desde", "hasta"],
    "estacion": ["id_estacion", "linea_subte", "nombre_estacion", "latitud", "longitud"],
    "registros": ["id_registro", "id_tiempo", "id_turno", "id_estacion", *COUNT_COLUMNS],
}
SCHEMAS = {"tiempo": TIEMPO_SCHEMA, "turno": TURNO_SCHEMA, "estacion": ESTACION_SCHEMA, "registros": REGISTROS_SCHEMA}
ID_COLUMNS = {"tiempo": "id_tiempo", "turno": "id_turno", "estacion": "id_estacion", "registros": "id_registro"}
NATURAL_KEYS = {"tiempo": ["fecha"], "turno": ["desde", "hasta"], "estacion": ["linea_subte", "nombre_estacion"]}

#: What makes a fact unique: its date, slot and station.
FACT_GRAIN = ["id_tiempo", "id_turno", "id_estacion"]

# Column limits of the station dimension: VARCHAR(10) line, VARCHAR(100) name.
LINE_MAX_CHARS = 10
NAME_MAX_CHARS = 100

FACT_OUTPUT_COLUMNS = [
    "id_registro",
    "id_tiempo",
    "id_turno",
    "id_estacion",
    "fecha",
    "desde",
    "hasta",
    "linea_subte",
    "nombre_estacion",
    *COUNT_COLUMNS,
]


def fits_limits(linea: Column, estacion: Column) -> Column:
    """True when line and station names fit the warehouse columns (lengths in code points)."""
    return (F.char_length(linea) <= LINE_MAX_CHARS) & (F.char_length(estacion) <= NAME_MAX_CHARS)


def load_quarantine(clean: DataFrame) -> DataFrame:
    """Clean rows whose line or station name is too long to load, with the reason."""
    long_line = F.char_length("linea") > LINE_MAX_CHARS
    long_name = F.char_length("estacion") > NAME_MAX_CHARS
    reason = F.when(long_line & long_name, "both").when(long_line, "linea").when(long_name, "estacion")
    return clean.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def loadable(clean: DataFrame) -> DataFrame:
    """Clean rows within the warehouse column limits."""
    return clean.filter(fits_limits(F.col("linea"), F.col("estacion")))


def _numbered(new_rows: DataFrame, stored: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """Give new dimension members the ids max+1 .. max+n of the stored ids.

    Dimension members per batch are few (dates, slots, stations), so one
    ordered window over them is cheap; fact ids use per-date offsets instead.
    """
    base = F.coalesce(stored.select(F.max(id_col)).scalar(), F.lit(0))
    rn = F.row_number().over(Window.orderBy(*order))
    return new_rows.withColumn(id_col, (base + rn).cast("int"))


def new_dates(batch: DataFrame, tiempo: DataFrame) -> DataFrame:
    """Calendar rows for batch dates not stored yet, with ids continuing the stored ones."""
    fresh = batch.select("fecha").distinct().join(tiempo.select("fecha"), "fecha", "left_anti")
    numbered = _numbered(fresh, tiempo, "id_tiempo", ["fecha"])
    return numbered.withColumns(calendar_parts(F.col("fecha"))).select(*COLUMNS["tiempo"])


def new_slots(batch: DataFrame, turno: DataFrame) -> DataFrame:
    """Slot rows for batch (desde, hasta) pairs not stored yet."""
    fresh = batch.select("desde", "hasta").distinct().join(turno.select("desde", "hasta"), ["desde", "hasta"], "left_anti")
    return _numbered(fresh, turno, "id_turno", ["desde", "hasta"]).select(*COLUMNS["turno"])


def new_stations(batch: DataFrame, estacion: DataFrame) -> DataFrame:
    """Station rows for batch (linea, estacion) pairs not stored yet; coordinates NULL."""
    pairs = batch.select(F.col("linea").alias("linea_subte"), F.col("estacion").alias("nombre_estacion")).distinct()
    stored = estacion.select("linea_subte", "nombre_estacion")
    fresh = pairs.join(stored, ["linea_subte", "nombre_estacion"], "left_anti")
    numbered = _numbered(fresh, estacion, "id_estacion", ["linea_subte", "nombre_estacion"])
    return numbered.withColumns(
        {"latitud": F.lit(None).cast("decimal(9,6)"), "longitud": F.lit(None).cast("decimal(9,6)")}
    ).select(*COLUMNS["estacion"])


def _key_ids(dim: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """One id per natural key (the least, should a dirty table hold a key twice)."""
    return dim.groupBy(*keys).agg(F.min(id_col).alias(id_col))


def resolve_keys(batch: DataFrame, tiempo: DataFrame, turno: DataFrame, estacion: DataFrame) -> DataFrame:
    """Clean rows with the surrogate ids of their date, slot and station.

    Rows whose keys are missing from a dimension get a NULL id (left joins).
    """
    t = _key_ids(tiempo, "id_tiempo", ["fecha"])
    s = _key_ids(turno, "id_turno", ["desde", "hasta"])
    e = _key_ids(estacion, "id_estacion", ["linea_subte", "nombre_estacion"]).withColumnsRenamed(
        {"linea_subte": "linea", "nombre_estacion": "estacion"}
    )
    out = batch.join(t, "fecha", "left").join(s, ["desde", "hasta"], "left").join(e, ["linea", "estacion"], "left")
    return out.select("id_tiempo", "id_turno", "id_estacion", "fecha", "desde", "hasta", "linea", "estacion", *COUNT_COLUMNS)


def assign_fact_ids(new_facts: DataFrame, registros: DataFrame) -> DataFrame:
    """Give new facts distinct ids above every stored ``id_registro``.

    No global window: facts are numbered within their date, and each date adds
    the running count of the dates before it, computed on the small per-date
    aggregate. The numbering is deterministic, whatever the partitioning.
    """
    base = F.coalesce(registros.select(F.max("id_registro")).scalar(), F.lit(0)).cast("bigint")
    per_date = new_facts.groupBy("id_tiempo").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_date.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("id_tiempo").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    within = F.row_number().over(Window.partitionBy("id_tiempo").orderBy("id_turno", "id_estacion"))
    numbered = new_facts.join(offsets, "id_tiempo").withColumn("id_registro", base + F.col("_offset") + within)
    return numbered.drop("_offset")


def new_facts(resolved: DataFrame, registros: DataFrame) -> DataFrame:
    """Resolved batch rows whose id triple is not stored yet (insert-only: stored grains are skipped)."""
    stored = registros.select("id_tiempo", "id_turno", "id_estacion")
    return resolved.join(stored, ["id_tiempo", "id_turno", "id_estacion"], "left_anti")


def star_view(tiempo: DataFrame, turno: DataFrame, estacion: DataFrame, registros: DataFrame) -> DataFrame:
    """One row per fact with its date parts, slot times and station; orphan facts are left out."""
    out = (
        registros.join(tiempo, "id_tiempo")
        .join(turno, "id_turno")
        .join(estacion, "id_estacion")
    )
    return out.select(
        "id_registro",
        "fecha",
        "dia",
        "mes",
        "trimestre",
        "semestre",
        "anio",
        "desde",
        "hasta",
        "linea_subte",
        "nombre_estacion",
        "latitud",
        "longitud",
        *COUNT_COLUMNS,
    )


def constraint_violations(tiempo: DataFrame, turno: DataFrame, estacion: DataFrame, registros: DataFrame) -> DataFrame:
    """One row per (table, rule, row id) that breaks the star schema's constraints.

    Rules: duplicate_id, duplicate_key, not_null, too_long, orphan_tiempo,
    orphan_turno, orphan_estacion and duplicate_grain. Every member of a
    duplicate group is listed. Negative counts are allowed.
    """
    parts: list[DataFrame] = []

    def emit(df: DataFrame, table: str, rule: str, id_col: str, detail: Column) -> None:
        parts.append(
            df.select(
                F.lit(table).alias("table_name"),
                F.lit(rule).alias("rule"),
                F.col(id_col).cast("bigint").alias("row_id"),
                detail.cast("string").alias("detail"),
            )
        )

    def duplicates(df: DataFrame, cols: list[str]) -> DataFrame:
        w = Window.partitionBy(*cols)
        return df.withColumn("_copies", F.count(F.lit(1)).over(w)).filter(F.col("_copies") > 1)

    dims = {"tiempo": tiempo, "turno": turno, "estacion": estacion}
    for table, df in dims.items():
        id_col = ID_COLUMNS[table]
        keys = NATURAL_KEYS[table]
        dup_id = duplicates(df, [id_col])
        emit(dup_id, table, "duplicate_id", id_col, F.concat(F.lit(f"{id_col} on "), F.col("_copies"), F.lit(" rows")))
        dup_key = duplicates(df, keys)
        key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
        emit(dup_key, table, "duplicate_key", id_col, F.concat(key_text, F.lit(" on "), F.col("_copies"), F.lit(" rows")))
        null_cols = [id_col, *keys]
        has_null = any_null(null_cols)
        which = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in null_cols])
        emit(df.filter(has_null), table, "not_null", id_col, F.concat(F.lit("NULL in "), which))

    long_line = F.char_length("linea_subte") > LINE_MAX_CHARS
    long_name = F.char_length("nombre_estacion") > NAME_MAX_CHARS
    too_long = estacion.filter(long_line | long_name)
    emit(
        too_long,
        "estacion",
        "too_long",
        "id_estacion",
        F.concat_ws(
            ",",
            F.when(long_line, F.concat(F.lit("linea_subte length "), F.char_length("linea_subte"))),
            F.when(long_name, F.concat(F.lit("nombre_estacion length "), F.char_length("nombre_estacion"))),
        ),
    )

    fact_cols = COLUMNS["registros"]
    dup_fact_id = duplicates(registros, ["id_registro"])
    emit(dup_fact_id, "registros", "duplicate_id", "id_registro", F.concat(F.lit("id_registro on "), F.col("_copies"), F.lit(" rows")))
    fact_null = any_null(fact_cols)
    fact_which = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in fact_cols])
    emit(registros.filter(fact_null), "registros", "not_null", "id_registro", F.concat(F.lit("NULL in "), fact_which))
    for table, df in dims.items():
        id_col = ID_COLUMNS[table]
        orphans = registros.join(df.select(id_col).distinct(), id_col, "left_anti")
        emit(orphans, "registros", f"orphan_{table}", "id_registro", F.concat(F.lit(f"{id_col} "), F.col(id_col), F.lit(" not found")))
    grain = ["id_tiempo", "id_turno", "id_estacion"]
    dup_grain = duplicates(registros, grain)
    emit(
        dup_grain,
        "registros",
        "duplicate_grain",
        "id_registro",
        F.concat(F.concat_ws("|", *[F.col(c).cast("string") for c in grain]), F.lit(" on "), F.col("_copies"), F.lit(" rows")),
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["table_name", "rule", "row_id"])


def pending_corrections(
    batch: DataFrame, tiempo: DataFrame, turno: DataFrame, estacion: DataFrame, registros: DataFrame
) -> DataFrame:
    """Batch rows whose grain is already stored with other counts; insert-only loading ignores them."""
    t = tiempo.select("id_tiempo", "fecha")
    s = turno.select("id_turno", "desde", "hasta")
    e = estacion.select("id_estacion", F.col("linea_subte").alias("linea"), F.col("nombre_estacion").alias("estacion"))
    stored = registros.select(
        "id_registro",
        "id_tiempo",
        "id_turno",
        "id_estacion",
        *[F.col(c).alias(c.replace("pax_", "stored_")) for c in COUNT_COLUMNS],
    )
    matched = batch.join(t, "fecha").join(s, ["desde", "hasta"]).join(e, ["linea", "estacion"]).join(
        stored, ["id_tiempo", "id_turno", "id_estacion"]
    )
    differs = F.lit(False)
    for c in COUNT_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(c.replace("pax_", "stored_")))
    return matched.filter(differs).select(
        "fecha",
        "desde",
        "hasta",
        "linea",
        "estacion",
        "id_registro",
        *[F.col(c.replace("pax_", "stored_")) for c in COUNT_COLUMNS],
        *[F.col(c).alias(c.replace("pax_", "batch_")) for c in COUNT_COLUMNS],
    )


def fact_reconciliation(clean: DataFrame, tiempo: DataFrame, registros: DataFrame) -> DataFrame:
    """Per date, clean rows and riders against stored facts and riders."""
    clean_side = clean.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("clean_rows"), F.sum("pax_total").alias("clean_total")
    )
    stored_side = (
        registros.join(tiempo.select("id_tiempo", "fecha"), "id_tiempo")
        .groupBy("fecha")
        .agg(F.count(F.lit(1)).alias("stored_rows"), F.sum("pax_total").alias("stored_total"))
    )
    both = clean_side.join(stored_side, "fecha", "full_outer")
    zero = F.lit(0).cast("bigint")
    out = both.select(
        "fecha",
        F.coalesce("clean_rows", zero).alias("clean_rows"),
        F.coalesce("clean_total", zero).cast("bigint").alias("clean_total"),
        F.coalesce("stored_rows", zero).alias("stored_rows"),
        F.coalesce("stored_total", zero).cast("bigint").alias("stored_total"),
    )
    return out.withColumn("difference", F.col("clean_total") - F.col("stored_total"))


def coordinate_matches(estacion: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Per coordinates (linea, estacion): distinct position pairs and whether a station matches."""
    pairs = coordinates.select("linea", "estacion", "latitud", "longitud").distinct()
    per_station = pairs.groupBy("linea", "estacion").agg(
        F.count(F.lit(1)).alias("positions"),
        F.first("latitud").alias("new_latitud"),
        F.first("longitud").alias("new_longitud"),
    )
    stations = estacion.select(F.col("linea_subte").alias("linea"), F.col("nombre_estacion").alias("estacion")).distinct()
    flagged = per_station.join(stations.withColumn("_matched", F.lit(True)), ["linea", "estacion"], "left")
    return flagged.withColumn("matched", F.coalesce("_matched", F.lit(False))).drop("_matched")


def update_coordinates(estacion: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Station dimension with coordinates filled from a hand-kept table.

    A station matched by one distinct position takes its non-NULL latitude and
    longitude; an ambiguous station (several positions) keeps its old values.
    """
    usable = (
        coordinate_matches(estacion, coordinates)
        .filter(F.col("matched") & (F.col("positions") == 1))
        .select(
            F.col("linea").alias("linea_subte"),
            F.col("estacion").alias("nombre_estacion"),
            "new_latitud",
            "new_longitud",
        )
    )
    joined = estacion.join(usable, ["linea_subte", "nombre_estacion"], "left")
    return joined.select(
        "id_estacion",
        "linea_subte",
        "nombre_estacion",
        F.coalesce("new_latitud", "latitud").cast("decimal(9,6)").alias("latitud"),
        F.coalesce("new_longitud", "longitud").cast("decimal(9,6)").alias("longitud"),
    )


def apply_pending_corrections(
    batch: DataFrame, tiempo: DataFrame, turno: DataFrame, estacion: DataFrame, registros: DataFrame
) -> DataFrame:
    """The fact table with the batch's counts in every slot that is stored already.

    Of several facts of one slot the one with the least id stays. All other facts
    stay as they are; batch rows without a stored fact add nothing. ``corrected``
    tells whether any count of the fact changed.
    """
    slot = ["fecha", "desde", "hasta", "linea", "estacion"]
    ids = ["id_tiempo", "id_turno", "id_estacion"]
    stations = estacion.select("id_estacion", F.col("linea_subte").alias("linea"), F.col("nombre_estacion").alias("estacion"))
    dated = batch.join(tiempo.select("id_tiempo", "fecha"), "fecha").join(turno.select("id_turno", "desde", "hasta"), ["desde", "hasta"])
    new = dated.join(stations, ["linea", "estacion"]).select(*ids, *slot, F.struct(*COUNT_COLUMNS).alias("new"))
    facts = registros.select("id_registro", *ids, F.struct(*COUNT_COLUMNS).alias("old")).join(new, ids, "left")
    # A fact without a new row is a group of its own, so that all of them do not meet in one task.
    same_slot = Window.partitionBy(*slot, F.when(F.col("new").isNull(), F.col("id_registro")))
    kept = facts.withColumn("least", F.min("id_registro").over(same_slot)).filter(F.col("new").isNull() | (F.col("id_registro") == F.col("least")))
    changed = F.lit(False)
    for c in COUNT_COLUMNS:
        changed = changed | ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    counts = F.coalesce("new", "old")
    return kept.select("id_registro", *ids, *[counts[c].alias(c) for c in COUNT_COLUMNS], (F.col("new").isNotNull() & changed).alias("corrected"))
