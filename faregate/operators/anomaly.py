"""Robust outlier flags for clean slot counts.

A slot count is compared with what the same station records in the same slot
on the same kind of day (weekday, Saturday or Sunday): its distance from the
group's median, measured in median absolute deviations (MAD). Medians are
exact. A group holds at most one row per date of the period for each slot end,
so its values are bounded by the calendar, not by the data volume, and are
sorted within one aggregation buffer; the hot station's rows spread over its
many (day type, slot) groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.functions.timeparse import day_type

GROUP = ["linea", "estacion", "day_type", "desde"]


def _lower_median(sorted_values: Column, n: Column) -> Column:
    """The value at 1-based position ceil(n / 2) of an ascending array."""
    return F.element_at(sorted_values, F.ceil(n / F.lit(2)).cast("int"))


def slot_count_baselines(clean: DataFrame) -> DataFrame:
    """Per (linea, estacion, day_type, desde): rows, lower median of pax_total and lower median of |x - med|.

    ``slots`` holds the group's rows (fecha, hasta and pax_total).
    """
    typed = clean.withColumn("day_type", day_type(F.col("fecha"))).dropna(subset=GROUP)
    grouped = typed.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("group_rows"), F.collect_list(F.struct("fecha", "hasta", "pax_total")).alias("slots")
    )
    values = F.filter(F.col("slots.pax_total"), F.isnotnull)
    with_values = grouped.withColumn("_values", F.sort_array(values))
    med = _lower_median(F.col("_values"), F.col("group_rows"))
    with_med = with_values.withColumn("med", med.cast("bigint"))
    deviations = F.sort_array(F.transform(F.col("_values"), lambda v: F.abs(v - F.col("med"))))
    mad = _lower_median(deviations, F.col("group_rows"))
    return with_med.select(*GROUP, "group_rows", "med", mad.cast("bigint").alias("mad"), "slots")


def anomalous_slot_counts(
    clean: DataFrame, min_rows: int = 8, mad_factor: float = 5.0, min_distance: int = 20
) -> DataFrame:
    """Clean rows whose pax_total lies more than ``mad_factor`` MADs and ``min_distance`` riders from the median.

    Only groups with at least ``min_rows`` rows are checked. A group's rows come with
    its medians, so the clean rows are worked out once.
    """
    baselines = slot_count_baselines(clean).filter(F.col("group_rows") >= min_rows)
    slots = baselines.select(*GROUP, "group_rows", "med", "mad", F.inline("slots"))
    distance = F.abs(F.col("pax_total") - F.col("med"))
    flagged = slots.filter((distance > F.lit(mad_factor) * F.col("mad")) & (distance > F.lit(min_distance)))
    return flagged.select(
        "fecha", "desde", "hasta", "linea", "estacion", "day_type", "pax_total", "med", "mad", "group_rows"
    )
