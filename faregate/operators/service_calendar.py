"""The calendar of holidays and service changes: which notice is in force, and what follows from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.schedule import DEFAULT_HOURS, OpeningHours

NETWORK = "RED"


def with_notice(rows: DataFrame, holidays: DataFrame, line: str = "linea") -> DataFrame:
    """``rows`` with the ``notice`` in force for their ``fecha`` and line (NULL if none).

    That is the line's own notice, else the network's; of several, the one published last.
    ``notice`` has ``desde``, ``hasta`` and ``tipo_dia``. Notices are few, a handful per date.
    """
    latest = holidays.groupBy("fecha", "linea").agg(F.max_by(F.struct("desde", "hasta", "tipo_dia"), "publicado").alias("_notice"))
    own = latest.select("fecha", F.col("linea").alias(line), F.col("_notice").alias("_own"))
    network = latest.where(F.col("linea") == NETWORK).select("fecha", F.col("_notice").alias("_network"))
    joined = rows.join(own, ["fecha", line], "left").join(network, "fecha", "left")
    return joined.withColumn("notice", F.coalesce("_own", "_network")).drop("_own", "_network")


def has_service(hours: OpeningHours = DEFAULT_HOURS) -> Column:
    """Whether the slot that starts at ``desde`` has service: by the notice in force, else by the weekday's hours."""
    noticed = F.coalesce(F.col("desde").between(F.col("notice.desde"), F.col("notice.hasta")), F.lit(False))
    return F.when(F.col("notice").isNotNull(), noticed).otherwise(hours.contains(F.col("fecha"), F.col("desde")))


def load_factors(star: DataFrame, holidays: DataFrame, capacity: DataFrame) -> DataFrame:
    """Riders per place offered, per line, kind of day and slot start.

    ``star`` has one row per fact. A line slot takes the places of the timetable in force
    on its date; without trains planned its riders count as uncovered.
    """
    slots = star.groupBy("linea_subte", "fecha", "desde").agg(F.coalesce(F.sum("pax_total"), F.lit(0)).alias("riders"))
    weekday = F.weekday("fecha")
    usual = F.when(weekday < 5, "habil").when(weekday == 5, "sabado").otherwise("domingo")
    dated = with_notice(slots, holidays, "linea_subte").withColumn("tipo_dia", F.coalesce("notice.tipo_dia", usual)).drop("notice")

    versions = capacity.select(F.col("linea").alias("linea_subte"), "vigente_desde").distinct()
    until = F.lead("vigente_desde").over(Window.partitionBy("linea_subte").orderBy("vigente_desde"))
    valid = versions.withColumn("until", until).alias("v")
    in_force = (F.col("s.linea_subte") == F.col("v.linea_subte")) & (F.col("s.fecha") >= F.col("v.vigente_desde"))
    in_force &= F.col("v.until").isNull() | (F.col("s.fecha") < F.col("v.until"))
    timed = dated.alias("s").join(valid, in_force, "left").select("s.*", "v.vigente_desde")
    places = F.col("trenes").cast("bigint") * F.col("coches") * F.col("plazas_coche")
    offered = capacity.select(F.col("linea").alias("linea_subte"), "vigente_desde", "tipo_dia", "desde", places.alias("offered"))
    offered = offered.where("offered > 0")
    matched = timed.join(offered, ["linea_subte", "vigente_desde", "tipo_dia", "desde"], "left")

    covered = F.col("offered").isNotNull()
    total = lambda condition, value: F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("bigint")
    grouped = matched.groupBy("linea_subte", "tipo_dia", "desde").agg(
        F.count_if(covered).alias("days"), total(covered, "riders").alias("pax_total"), total(covered, "offered").alias("places"),
        F.max(F.col("riders") / F.col("offered")).alias("peak_load_factor"), total(~covered, "riders").alias("pax_uncovered"),
    )
    factor = F.when(F.col("places") > 0, F.col("pax_total") / F.col("places")).alias("load_factor")
    return grouped.select("linea_subte", "tipo_dia", "desde", "days", "pax_total", "places", factor, "peak_load_factor", "pax_uncovered")
