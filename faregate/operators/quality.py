"""Checks on raw turnstile rows: repeated deliveries, bad counts, lateness, spellings, turnstiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.counts import (
    COUNT_COLUMNS,
    RAW_COUNT_COLUMNS,
    is_invalid_count,
    parse_count,
)
from faregate.functions.predicates import any_null
from faregate.functions.schedule import DEFAULT_HOURS, OpeningHours
from faregate.functions.text import fold_name, fold_station, standardize_line, standardize_station
from faregate.functions.timeparse import day_type, parse_day_first_date, parse_slot_time
from faregate.operators.normalize import apply_aliases, parsed_counts, with_station_names

from faregate.sources.tables import RAW_COLUMNS


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Ten-field raw contents delivered more than once, in one file or across files.

    Rows are dealt by a station's day, so that files and copies are both counted after one shuffle,
    in which the much alike rows of a day lie together and take little space.
    """
    groups = raw.select(*RAW_COLUMNS, "source_file").repartition("FECHA", "LINEA", "ESTACION").groupBy(*RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
    )
    repeated = groups.filter(F.col("copies") > 1)
    surplus = (F.col("copies") - 1) * parse_count(F.col("pax_TOTAL"), "pax_TOTAL")
    return repeated.withColumn("surplus_total", surplus.cast("bigint"))


def count_total_mismatch(raw: DataFrame) -> DataFrame:
    """Per export file: rows whose total differs from the sum of its three parts."""
    parsed = raw.select("source_file", *parsed_counts())
    checked = ~any_null(COUNT_COLUMNS)
    diff = F.col("pax_total") - (F.col("pax_pagos") + F.col("pax_pases_pagos") + F.col("pax_franq"))
    negative = F.least(*[F.col(c) for c in COUNT_COLUMNS]) < 0
    return parsed.groupBy("source_file").agg(
        F.count_if(checked).alias("checked_rows"),
        F.count_if(checked & (diff != 0)).alias("mismatched_rows"),
        F.coalesce(F.sum(F.when(checked & (diff != 0), diff)), F.lit(0)).cast("bigint").alias("net_difference"),
        F.count_if(checked & negative).alias("negative_rows"),
    )


def late_arrivals_report(raw: DataFrame, max_days: int = 40) -> DataFrame:
    """Per export file: rows, dated rows, rows later than ``max_days`` after their date, arrival span."""
    fecha = parse_day_first_date(F.col("FECHA"))
    late = F.date_diff(F.to_date("received_at"), fecha)
    dated = raw.select("source_file", "received_at", fecha.alias("fecha"), late.alias("days_late"))
    return dated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("fecha").alias("dated_rows"),
        F.count_if(F.col("days_late") > max_days).alias("late_rows"),
        F.max("days_late").cast("int").alias("max_days_late"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def invalid_count_values(raw: DataFrame) -> DataFrame:
    """Count texts that would stop normalisation, per column, with their rows and first file."""
    long = raw.select(
        "source_file",
        F.stack(F.lit(len(RAW_COUNT_COLUMNS)), *[x for c in RAW_COUNT_COLUMNS for x in (F.lit(c), F.col(c))]).alias(
            "column_name", "count_text"
        ),
    )
    bad = long.filter(is_invalid_count(F.col("count_text")))
    return bad.groupBy("column_name", "count_text").agg(
        F.count(F.lit(1)).alias("rows"), F.min("source_file").alias("first_file")
    )


def standardize_text(raw: DataFrame) -> DataFrame:
    """Distinct raw (line, station) pairs with their standardised forms and row counts."""
    pairs = raw.groupBy(F.col("LINEA").alias("linea_raw"), F.col("ESTACION").alias("estacion_raw")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return pairs.select(
        "linea_raw",
        "estacion_raw",
        standardize_line(F.col("linea_raw")).alias("linea"),
        standardize_station(F.col("estacion_raw")).alias("estacion"),
        "rows",
    )


def normalize_station_names(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each distinct raw station spelling with its standardised and aliased name."""
    spellings = raw.groupBy(F.col("ESTACION").alias("estacion_raw")).agg(F.count(F.lit(1)).alias("rows"))
    std = spellings.withColumn("standardized", standardize_station(F.col("estacion_raw")))
    named = apply_aliases(std.withColumn("estacion", F.col("standardized")), aliases)
    aliased = F.when(F.col("standardized").isNotNull(), F.col("estacion") != F.col("standardized"))
    return named.select("estacion_raw", "standardized", "estacion", aliased.alias("aliased"), "rows")


def parse_locale_counts(raw: DataFrame) -> DataFrame:
    """Each distinct count text per column with its integer value (strict: bad text fails the job)."""
    long = raw.select(
        F.stack(F.lit(len(RAW_COUNT_COLUMNS)), *[x for c in RAW_COUNT_COLUMNS for x in (F.lit(c), F.col(c))]).alias(
            "column_name", "count_text"
        )
    )
    texts = long.groupBy("column_name", "count_text").agg(F.count(F.lit(1)).alias("rows"))
    value = F.lit(None).cast("bigint")
    for c in RAW_COUNT_COLUMNS:
        value = F.when(F.col("column_name") == c, parse_count(F.col("count_text"), c)).otherwise(value)
    return texts.select("column_name", "count_text", value.alias("value"), "rows")


def parse_dates_times(raw: DataFrame) -> DataFrame:
    """Each distinct FECHA, DESDE and HASTA text with its parsed form."""
    cols = ["FECHA", "DESDE", "HASTA"]
    long = raw.select(
        F.stack(F.lit(len(cols)), *[x for c in cols for x in (F.lit(c), F.col(c))]).alias("column_name", "raw_text")
    )
    texts = long.groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("rows"))
    parsed = F.when(
        F.col("column_name") == "FECHA", F.date_format(parse_day_first_date(F.col("raw_text")), "yyyy-MM-dd")
    ).otherwise(parse_slot_time(F.col("raw_text")))
    return texts.select("column_name", "raw_text", parsed.alias("parsed"), "rows")


def station_name_variants(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per normalised station, each raw spelling feeding it, its share and its rank."""
    # Names resolve case-insensitively, so the raw spelling is copied under its
    # own name before ``estacion`` replaces ``ESTACION``.
    spelled = raw.select("LINEA", "ESTACION", F.col("ESTACION").alias("estacion_raw"))
    named = with_station_names(spelled, aliases).filter(F.col("linea").isNotNull() & F.col("estacion").isNotNull())
    spellings = named.groupBy("linea", "estacion", "estacion_raw").agg(F.count(F.lit(1)).alias("rows"))
    station = Window.partitionBy("linea", "estacion")
    ranked = spellings.withColumns(
        {
            "share": F.col("rows") / F.sum("rows").over(station),
            "spelling_rank": F.row_number()
            .over(station.orderBy(F.col("rows").desc(), F.col("estacion_raw").asc()))
            .cast("int"),
        }
    )
    return ranked.select("linea", "estacion", "estacion_raw", "rows", "share", "spelling_rank")


def station_name_collisions(clean: DataFrame) -> DataFrame:
    """Normalised names on one line that fold to the same loose form (accents, case, blanks, suffix)."""
    stations = clean.groupBy("linea", "estacion").agg(F.coalesce(F.sum("pax_total"), F.lit(0)).cast("bigint").alias("pax_total"))
    folded = stations.withColumn("folded", fold_station(F.col("estacion")))
    members = F.count(F.lit(1)).over(Window.partitionBy("linea", "folded")).cast("int")
    out = folded.withColumn("members", members).filter(F.col("members") > 1)
    return out.select("linea", "folded", "estacion", "members", "pax_total")


def _raw_with_names_dates_counts(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    named = with_station_names(raw, aliases)
    return named.select(
        "MOLINETE",
        "linea",
        "estacion",
        parse_day_first_date(F.col("FECHA")).alias("fecha"),
        parse_slot_time(F.col("DESDE")).alias("desde"),
        *parsed_counts(),
    )


def turnstile_activity(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per turnstile: where it stands (its most frequent line and station), days reported, riders."""
    rows = _raw_with_names_dates_counts(raw, aliases).filter(F.col("MOLINETE").isNotNull())
    totals = rows.groupBy("MOLINETE").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("fecha").alias("active_days"),
        F.min("fecha").alias("first_date"),
        F.max("fecha").alias("last_date"),
        F.coalesce(F.sum("pax_total"), F.lit(0)).cast("bigint").alias("pax_total"),
    )
    pairs = (
        rows.filter(F.col("linea").isNotNull() & F.col("estacion").isNotNull())
        .groupBy("MOLINETE", "linea", "estacion")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Most rows first, ties by line then station: the minimum of (-n, linea, estacion).
    home = pairs.groupBy("MOLINETE").agg(
        F.min(F.struct((F.lit(0) - F.col("n")).alias("neg_n"), "linea", "estacion")).alias("_h"),
        F.count(F.lit(1)).cast("int").alias("stations_seen"),
    )
    out = totals.join(home, "MOLINETE", "left")
    return out.select(
        "MOLINETE",
        F.col("_h.linea").alias("linea"),
        F.col("_h.estacion").alias("estacion"),
        F.coalesce("stations_seen", F.lit(0)).cast("int").alias("stations_seen"),
        "rows",
        "active_days",
        "first_date",
        "last_date",
        "pax_total",
    )


def propose_station_aliases(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """For each station name that ``stations`` lacks, the most similar known name on its line.

    Names are compared by edit distance, without regard to accents, case and
    repeated blanks. Only names meet here, one per station, never ridership rows.
    """
    names = clean.groupBy("linea", "estacion").agg(F.sum("pax_total").alias("pax_total"))
    known = stations.select(F.col("linea_subte").alias("linea"), F.col("nombre_estacion").alias("canonical")).distinct()
    unknown = names.join(known.withColumnRenamed("canonical", "estacion"), ["linea", "estacion"], "left_anti")
    distance = F.levenshtein(fold_name(F.col("estacion")), fold_name(F.col("canonical"))).alias("distance")
    pairs = unknown.join(known, "linea", "left").select("linea", "estacion", "pax_total", F.struct(distance, "canonical").alias("known"))
    nearest = pairs.groupBy("linea", "estacion", "pax_total").agg(F.min("known").alias("known"))
    return nearest.select("linea", "estacion", "known.canonical", "known.distance", "pax_total")


def _turnstile_days(raw: DataFrame, aliases: DataFrame, hours: OpeningHours) -> tuple[DataFrame, DataFrame]:
    """Riders in opening hours per turnstile and day, and per station and day."""
    rows = _raw_with_names_dates_counts(raw, aliases)
    kept = rows.filter(
        hours.contains(F.col("fecha"), F.col("desde"))
        & F.col("MOLINETE").isNotNull()
        & F.col("linea").isNotNull()
        & F.col("estacion").isNotNull()
    )
    per_turnstile = kept.groupBy("MOLINETE", "fecha", "linea", "estacion").agg(
        F.count(F.lit(1)).alias("slots_reported"),
        F.coalesce(F.sum("pax_total"), F.lit(0)).alias("turnstile_total"),
    )
    # The station's day total is the sum of its turnstiles' day totals: a second,
    # much smaller aggregation instead of a window over raw rows.
    per_station = per_turnstile.groupBy("linea", "estacion", "fecha").agg(
        F.sum("turnstile_total").cast("bigint").alias("station_total")
    )
    return per_turnstile, per_station


def turnstile_fault_periods(readings: DataFrame, aliases: DataFrame, hours: OpeningHours = DEFAULT_HOURS) -> DataFrame:
    """Runs of service days on which a turnstile reported no riders while its station counted some.

    A service day is one on which the station counted riders. Any such day on which
    the turnstile counted riders, or did not report, ends a run. Windows hold the
    days of one station or of one turnstile, so the calendar bounds them.
    """
    per_turnstile, per_station = _turnstile_days(readings, aliases, hours)
    station = ["linea", "estacion"]
    service = per_station.filter(F.col("station_total") > 0).select(
        *station, "fecha", F.row_number().over(Window.partitionBy(*station).orderBy("fecha")).alias("service_day")
    )
    idle = per_turnstile.filter(F.col("turnstile_total") == 0).join(service, [*station, "fecha"])
    so_far = F.row_number().over(Window.partitionBy("MOLINETE", *station).orderBy("fecha"))
    runs = idle.withColumn("run", F.col("service_day") - so_far).groupBy("MOLINETE", *station, "run")
    days = runs.agg(F.min("fecha").alias("first_date"), F.max("fecha").alias("last_date"), F.count("*").alias("days"))
    return days.drop("run")


def estimate_uncounted_riders(readings: DataFrame, aliases: DataFrame, hours: OpeningHours = DEFAULT_HOURS) -> DataFrame:
    """Riders per station and month, with an estimate of those that idle turnstiles failed to count.

    An idle day adds what the turnstile usually counts on that kind of day: its mean over
    the service days on which it worked. Where it never worked on such a day, the day
    stays without an estimate.
    """
    per_turnstile, per_station = _turnstile_days(readings, aliases, hours)
    station = ["linea", "estacion"]
    served = F.col("station_total") > 0
    days = per_turnstile.join(per_station, [*station, "fecha"]).withColumns(
        {"kind": day_type(F.col("fecha")), "idle": served & (F.col("turnstile_total") == 0)}
    )
    usual = days.filter(served & ~F.col("idle")).groupBy("MOLINETE", *station, "kind").agg(F.avg("turnstile_total").alias("usual"))
    months = days.join(usual, ["MOLINETE", *station, "kind"], "left").groupBy(*station, F.trunc("fecha", "month").alias("month"))
    sums = months.agg(
        F.sum("turnstile_total").cast("bigint").alias("counted"),
        F.count_if("idle").alias("idle_days"),
        F.count_if(F.col("idle") & F.col("usual").isNull()).alias("unestimated_days"),
        F.coalesce(F.sum(F.when(F.col("idle"), F.col("usual"))), F.lit(0.0)).alias("uncounted"),
    )
    return sums.withColumn("corrected", F.col("counted") + F.col("uncounted"))


def idle_turnstiles(raw: DataFrame, aliases: DataFrame, hours: OpeningHours = DEFAULT_HOURS) -> DataFrame:
    """Turnstiles counting no riders in opening hours on a day their station counted some."""
    per_turnstile, _ = _turnstile_days(raw, aliases, hours)
    # A window over the turnstiles of one station and day; joining the station's totals would read all raw rows again.
    station_total = F.sum("turnstile_total").over(Window.partitionBy("linea", "estacion", "fecha")).cast("bigint")
    idle = per_turnstile.withColumn("station_total", station_total).filter(F.col("turnstile_total") == 0)
    return idle.filter(F.col("station_total") > 0).select(
        "MOLINETE", "fecha", "linea", "estacion", "slots_reported", "station_total"
    )


def approx_distinct_turnstiles(raw: DataFrame, aliases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per station: exact rows and a HyperLogLog++ estimate of distinct turnstiles.

    ``approx_count_distinct`` keeps a fixed-size sketch per group and merges
    sketches map-side, so memory does not grow with the number of rows.
    """
    named = with_station_names(raw.select("LINEA", "ESTACION", "MOLINETE"), aliases).filter(
        F.col("linea").isNotNull() & F.col("estacion").isNotNull() & F.col("MOLINETE").isNotNull()
    )
    return named.groupBy("linea", "estacion").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("MOLINETE", rsd).cast("double").alias("turnstiles_est"),
    )
