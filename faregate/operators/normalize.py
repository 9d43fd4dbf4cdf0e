"""Raw turnstile rows to station-slot rows.

The steps are: parse locale counts, sum turnstiles per raw (date, slot, line
text, station text), standardise line and station names once per such group
and apply the hand-kept station aliases, sum again per normalised name, then
type the date and slot times. Rows are dealt by date and slot start before
both roll-ups, so they are shuffled once and a hot station never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.counts import COUNT_COLUMNS, RAW_COUNT_COLUMNS, parse_count
from faregate.functions.predicates import any_null
from faregate.functions.text import blank_to_null, standardize_line, standardize_station
from faregate.functions.timeparse import parse_day_first_date, parse_slot_time

RAW_KEY_TEXT = ["fecha_raw", "desde_raw", "hasta_raw"]
NORMALIZED_COLUMNS = [
    "fecha_raw",
    "desde_raw",
    "hasta_raw",
    "fecha",
    "desde",
    "hasta",
    "linea",
    "estacion",
    *COUNT_COLUMNS,
]


def apply_aliases(df: DataFrame, aliases: DataFrame, column: str = "estacion") -> DataFrame:
    """Replace a whole standardised name that equals an alias by its canonical name, in one pass.

    The alias table is a small hand-kept lookup; Catalyst broadcasts it when its
    size estimate is under the broadcast threshold and shuffles otherwise.
    """
    lookup = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    joined = df.join(lookup, F.col(column) == F.col("_alias"), "left")
    return joined.withColumn(column, F.coalesce(F.col("_canonical"), F.col(column))).drop("_alias", "_canonical")


def with_station_names(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``linea`` and ``estacion`` (standardised and aliased) to raw rows."""
    named = raw.withColumn("linea", standardize_line(F.col("LINEA"))).withColumn(
        "estacion", standardize_station(F.col("ESTACION"))
    )
    return apply_aliases(named, aliases)


def parsed_counts(prefix: str = "") -> list[Column]:
    """The four raw count texts parsed strictly, named ``pax_pagos`` .. ``pax_total``."""
    return [
        parse_count(F.col(raw), raw).alias(prefix + name) for raw, name in zip(RAW_COUNT_COLUMNS, COUNT_COLUMNS)
    ]


def with_counts(raw: DataFrame) -> DataFrame:
    """Add the four parsed counts; a malformed value fails the job, naming column and value."""
    return raw.select("*", *parsed_counts("_n_")).drop(*RAW_COUNT_COLUMNS).withColumnsRenamed(
        {f"_n_{c}": c for c in COUNT_COLUMNS}
    )


def prepare_raw(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per raw row: raw key text (blank as NULL), line, station, parsed counts."""
    keyed = raw.select(
        "*",
        blank_to_null(F.col("FECHA")).alias("fecha_raw"),
        blank_to_null(F.col("DESDE")).alias("desde_raw"),
        blank_to_null(F.col("HASTA")).alias("hasta_raw"),
    )
    return with_counts(with_station_names(keyed, aliases))


def type_keys(df: DataFrame) -> DataFrame:
    """Typed ``fecha``, ``desde``, ``hasta`` from the raw key text."""
    return df.withColumns(
        {
            "fecha": parse_day_first_date(F.col("fecha_raw")),
            "desde": parse_slot_time(F.col("desde_raw")),
            "hasta": parse_slot_time(F.col("hasta_raw")),
        }
    )


def _sum_or_zero(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)


def normalize_turnstile_counts(raw: DataFrame, aliases: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Station-slot rows keyed by raw date and slot text, line and station.

    Turnstiles (and repeated raw rows) are summed; a group with a NULL key is
    dropped; an all-NULL count sums to 0. Dates and times are typed after the
    roll-up, so two spellings of one date stay two rows here. ``by`` names
    extra raw columns (such as ``received_at``) that split the roll-up, so
    each of their values is normalised on its own; they are kept in the output.

    Counts are parsed per raw row (a malformed one must stop the job), but the
    names are standardised after a first roll-up by the raw line and station
    text: all turnstiles of a station slot share one spelling, so the costly
    text work runs once per group instead of once per raw row. A second roll-up
    then merges spellings that normalise to the same line and station; sums
    are associative, so the result equals a single roll-up on normalised names.

    Rows are dealt by typed date and slot start. Both roll-ups keep these, and so
    does the cleaning of their rows, so all of it takes one shuffle.
    """
    keys = [*RAW_KEY_TEXT, "linea", "estacion"]
    keyed = raw.select(
        *by,
        blank_to_null(F.col("FECHA")).alias("fecha_raw"),
        blank_to_null(F.col("DESDE")).alias("desde_raw"),
        blank_to_null(F.col("HASTA")).alias("hasta_raw"),
        F.col("LINEA").alias("_linea_text"),
        F.col("ESTACION").alias("_estacion_text"),
        *parsed_counts(),
    )
    dealt = keyed.withColumns(
        {"fecha": parse_day_first_date(F.col("fecha_raw")), "desde": parse_slot_time(F.col("desde_raw"))}
    ).repartition("fecha", "desde")
    text_keys = [*RAW_KEY_TEXT, "_linea_text", "_estacion_text"]
    spelled = dealt.groupBy("fecha", "desde", *text_keys, *by).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    named = spelled.withColumns(
        {"linea": standardize_line(F.col("_linea_text")), "estacion": standardize_station(F.col("_estacion_text"))}
    )
    rolled = apply_aliases(named, aliases).groupBy("fecha", "desde", *keys, *by).agg(
        *[_sum_or_zero(c) for c in COUNT_COLUMNS], _keyless(keys)
    )
    typed = rolled.filter(~F.col("_keyless")).withColumn("hasta", parse_slot_time(F.col("hasta_raw")))
    return typed.select(*NORMALIZED_COLUMNS, *by)


def _keyless(keys: list[str]) -> Column:
    """Whether a group of a roll-up lacks a key, as a column ``_keyless`` of the roll-up.

    A filter on the keys themselves would move down to the raw rows, and the counts of
    the rows that it drops would go unchecked.
    """
    return F.bool_or(any_null(keys)).alias("_keyless")


def rollup_parsed_keys(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Station-slot roll-up after typing dates and times, so spellings of one date merge."""
    keys = ["fecha", "desde", "hasta", "linea", "estacion"]
    rolled = type_keys(prepare_raw(raw, aliases)).groupBy(*keys).agg(
        *[_sum_or_zero(c) for c in COUNT_COLUMNS], F.count(F.lit(1)).alias("raw_rows"), _keyless(keys)
    )
    return rolled.filter(~F.col("_keyless")).drop("_keyless")


SLOT = ["fecha", "desde", "hasta", "linea", "estacion"]


def _reading_deliveries(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Counts of each turnstile's slot per delivery: rows with the same four counts are copies and count once.

    Rows are dealt by a station's day, which all roll-ups of readings and slots keep, so they are shuffled once.
    """
    typed = type_keys(prepare_raw(raw, aliases)).select(*SLOT, "MOLINETE", "received_at", *COUNT_COLUMNS)
    different = typed.repartition("fecha", "linea", "estacion").groupBy(*SLOT, "MOLINETE", "received_at", *COUNT_COLUMNS).agg(F.count("*").alias("copies"))
    deliveries = different.groupBy(*SLOT, "MOLINETE", "received_at").agg(
        *[_sum_or_zero(c) for c in COUNT_COLUMNS], F.count("*").alias("counted"), F.sum("copies").alias("copies"), _keyless(SLOT)
    )
    return deliveries.filter(~F.col("_keyless")).drop("_keyless")


def latest_delivery_rollup(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Station-slot roll-up that counts each turnstile reading once, from its latest delivery.

    A reading is one turnstile in one slot at one station. Of its latest delivery,
    rows with the same four counts are copies and count once; rows that differ are
    summed. ``surplus_rows`` are the slot's raw rows that do not count.
    """
    latest = F.max(F.struct("received_at", *COUNT_COLUMNS, "counted")).alias("latest")
    readings = _reading_deliveries(raw, aliases).groupBy(*SLOT, "MOLINETE").agg(latest, F.sum("copies").alias("copies"))
    return readings.groupBy(*SLOT).agg(
        *[F.sum(f"latest.{c}").alias(c) for c in COUNT_COLUMNS],
        F.count("*").alias("readings"),
        (F.sum("copies") - F.sum("latest.counted")).alias("surplus_rows"),
    )


def station_slot_history(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every state of ``latest_delivery_rollup`` over time: a row per slot and delivery that changed its sums.

    A delivery adds to a slot what its readings differ from those they replace, so
    running sums of these differences are the states. Windows hold the deliveries
    of one slot, which grow with re-deliveries, not with turnstiles or days.
    """
    by_reading = Window.partitionBy(*SLOT, "MOLINETE").orderBy("received_at")
    differences = [(F.col(c) - F.coalesce(F.lag(c).over(by_reading), F.lit(0))).alias(c) for c in COUNT_COLUMNS]
    moved = _reading_deliveries(raw, aliases).select(*SLOT, "received_at", *differences)
    steps = moved.groupBy(*SLOT, "received_at").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    by_slot = Window.partitionBy(*SLOT).orderBy("received_at")
    changed = F.row_number().over(by_slot) == 1
    for c in COUNT_COLUMNS:
        changed = changed | (F.col(c) != 0)
    states = steps.withColumn("_changed", changed).filter("_changed")
    return states.select(
        *SLOT, F.col("received_at").alias("valid_from"), F.lead("received_at").over(by_slot).alias("valid_to"),
        F.row_number().over(by_slot).alias("version"), *[F.sum(c).over(by_slot).cast("bigint").alias(c) for c in COUNT_COLUMNS],
    )
