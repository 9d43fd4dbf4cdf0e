"""Ridership reports over clean station-slot rows and over the loaded warehouse.

Every report aggregates first (hash aggregation with a map-side partial step),
and only then applies windows, on the small per-station, per-line or per-date
result. No window ever partitions raw rows by station, so a station carrying a
large share of all rows never ends up whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.counts import COUNT_COLUMNS
from faregate.functions.schedule import DEFAULT_HOURS, OpeningHours
from faregate.functions.timeparse import day_type, iso_weekday

STATION = ["linea", "estacion"]


def _sum(c: str, alias: str | None = None) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(alias or c)


def _ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, NULL when den is NULL or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _rank_above(order_col: str, partition: list[str] | None = None) -> Column:
    """1 + number of rows (in the partition) with a strictly greater value: equal values share a rank."""
    w = Window.partitionBy(*(partition or [])).orderBy(F.col(order_col).desc())
    return F.rank().over(w).cast("int")


def top_k(df: DataFrame, keys: list[str], k: int) -> DataFrame:
    """First k groups by pax_total descending, ties by keys ascending, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own top k and only k rows per task reach the final merge.
    """
    ordered = df.orderBy(F.col("pax_total").desc(), *[F.col(c).asc() for c in keys]).limit(k)
    w = Window.orderBy(F.col("pax_total").desc(), *[F.col(c).asc() for c in keys])
    return ordered.withColumn("rank", F.row_number().over(w).cast("int"))


def busiest_stations(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k stations with the most riders in the clean table."""
    totals = clean.groupBy(*STATION).agg(_sum("pax_total"))
    return top_k(totals, STATION, k).select("rank", *STATION, "pax_total")


def weekday_weekend_demand(clean: DataFrame) -> DataFrame:
    """Per station and day type: days with rows, riders, riders per day."""
    out = clean.withColumn("day_type", day_type(F.col("fecha"))).groupBy(*STATION, "day_type").agg(
        F.count_distinct("fecha").alias("days"), _sum("pax_total")
    )
    return out.withColumn("avg_per_day", _ratio(F.col("pax_total"), F.col("days")))


def demand_heatmap_weekday_slot(clean: DataFrame) -> DataFrame:
    """Average riders per day of the week and slot start, over the network."""
    with_wd = clean.withColumn("weekday", iso_weekday(F.col("fecha")))
    cells = with_wd.groupBy("weekday", "desde").agg(_sum("pax_total"))
    days = with_wd.groupBy("weekday").agg(F.count_distinct("fecha").alias("days"))
    out = cells.join(days, "weekday")
    return out.select("weekday", "desde", "pax_total", "days", _ratio(F.col("pax_total"), F.col("days")).alias("avg_per_day"))


def peak_slot_per_station(clean: DataFrame) -> DataFrame:
    """Each station's busiest slot start over the whole period and its share of the station's riders."""
    per_slot = clean.groupBy(*STATION, "desde").agg(_sum("pax_total", "slot_total"))
    # Greatest slot total, ties to the earliest start: the minimum of (-total, desde).
    per_station = per_slot.groupBy(*STATION).agg(
        _sum("slot_total", "station_total"),
        F.min(F.struct((F.lit(0) - F.col("slot_total")).alias("neg_total"), F.col("desde"))).alias("_peak"),
    )
    peak_total = (F.lit(0) - F.col("_peak.neg_total")).cast("bigint")
    return per_station.select(
        *STATION,
        F.col("_peak.desde").alias("peak_desde"),
        peak_total.alias("peak_total"),
        "station_total",
        _ratio(peak_total, F.col("station_total")).alias("peak_share"),
    )


def station_hourly_profile(clean: DataFrame) -> DataFrame:
    """Riders per station and clock hour, with the hour's share of the station."""
    per_hour = clean.withColumn("hour", F.substring("desde", 1, 2).cast("int")).groupBy(*STATION, "hour").agg(
        _sum("pax_total")
    )
    station_total = F.sum("pax_total").over(Window.partitionBy(*STATION))
    return per_hour.withColumn("share", _ratio(F.col("pax_total"), station_total))


def fare_mix_by_station(clean: DataFrame) -> DataFrame:
    """Riders per station by fare type, with each part's share of the three parts."""
    sums = clean.groupBy(*STATION).agg(*[_sum(c) for c in COUNT_COLUMNS])
    parts = F.col("pax_pagos") + F.col("pax_pases_pagos") + F.col("pax_franq")
    return sums.select(
        *STATION,
        *COUNT_COLUMNS,
        _ratio(F.col("pax_pagos"), parts).alias("pagos_share"),
        _ratio(F.col("pax_pases_pagos"), parts).alias("pases_share"),
        _ratio(F.col("pax_franq"), parts).alias("franq_share"),
        (F.col("pax_total") - parts).alias("total_gap"),
    )


def slot_completeness(clean: DataFrame, hours: OpeningHours = DEFAULT_HOURS) -> DataFrame:
    """Per station and date: distinct slots with counts against the day's expected service slots."""
    out = clean.groupBy("fecha", *STATION).agg(
        F.count_distinct("desde").cast("int").alias("slots_present"), _sum("pax_total")
    )
    out = out.withColumn("slots_expected", hours.expected_slots(F.col("fecha")))
    return out.select(
        "fecha",
        *STATION,
        "slots_present",
        "slots_expected",
        _ratio(F.col("slots_present"), F.col("slots_expected")).alias("completeness"),
        "pax_total",
    )


def date_coverage_gaps(clean: DataFrame) -> DataFrame:
    """Dates between a line's first and last date on which the line has no clean row.

    Each date is compared with the line's next one, so the clean rows are computed once.
    """
    following = F.lead("fecha").over(Window.partitionBy("linea").orderBy("fecha"))
    dates = clean.select("linea", "fecha").distinct().withColumn("following", following)
    apart = dates.filter(F.date_diff("following", "fecha") > 1)
    gaps = apart.select("linea", F.explode(F.sequence(F.date_add("fecha", 1), F.date_sub("following", 1))).alias("fecha"))
    return gaps.select("linea", "fecha", iso_weekday(F.col("fecha")).alias("weekday"))


def _month_before(value: str, keys: list[str]) -> Column:
    """``value`` of the same ``keys`` in the calendar month before; NULL where that month has no row."""
    w = Window.partitionBy(*keys).orderBy("month")
    return F.when(F.lag("month").over(w) == F.add_months("month", -1), F.lag(value).over(w))


def monthly_line_trend(clean: DataFrame) -> DataFrame:
    """Riders per line and month, with the change against the previous calendar month."""
    monthly = clean.withColumn("month", F.trunc("fecha", "month")).groupBy("linea", "month").agg(_sum("pax_total"))
    out = monthly.withColumn("prev_total", _month_before("pax_total", ["linea"]))
    change = F.col("pax_total") - F.col("prev_total")
    return out.select(
        "linea", "month", "pax_total", "prev_total", change.alias("change"), _ratio(change, F.col("prev_total")).alias("change_pct")
    )


def rolling_7day_station_totals(clean: DataFrame) -> DataFrame:
    """Each station's daily riders with a trailing seven-calendar-day total, mean and day count."""
    daily = clean.groupBy(*STATION, "fecha").agg(_sum("pax_total", "daily"))
    day_no = F.unix_date("fecha")
    w = Window.partitionBy(*STATION).orderBy(day_no).rangeBetween(-6, 0)
    out = daily.withColumns({"total_7d": F.sum("daily").over(w).cast("bigint"), "days_7d": F.count(F.lit(1)).over(w).cast("int")})
    return out.select(*STATION, "fecha", "daily", "total_7d", (F.col("total_7d") / 7.0).alias("avg_7d"), "days_7d")


def station_rank_by_month(clean: DataFrame) -> DataFrame:
    """Stations ranked by riders within each month, with their rank in the previous month."""
    monthly = clean.withColumn("month", F.trunc("fecha", "month")).groupBy("month", *STATION).agg(_sum("pax_total"))
    ranked = monthly.withColumn("rank", _rank_above("pax_total", ["month"]))
    return ranked.select("month", *STATION, "pax_total", "rank", _month_before("rank", STATION).alias("prev_rank"))


def cumulative_ridership_by_line(clean: DataFrame) -> DataFrame:
    """Each line's daily riders and running total since its first date with data."""
    daily = clean.groupBy("linea", "fecha").agg(_sum("pax_total", "daily"))
    w = Window.partitionBy("linea").orderBy("fecha")
    return daily.select(
        "linea",
        "fecha",
        "daily",
        F.sum("daily").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("running_total"),
        F.row_number().over(w).cast("int").alias("day_number"),
    )


def station_share_of_line(clean: DataFrame) -> DataFrame:
    """Station totals, their line's total, share of the line and rank within it."""
    totals = clean.groupBy(*STATION).agg(_sum("pax_total"))
    line_total = F.sum("pax_total").over(Window.partitionBy("linea"))
    out = totals.withColumn("line_total", line_total.cast("bigint"))
    return out.select(
        *STATION,
        "pax_total",
        "line_total",
        _ratio(F.col("pax_total"), F.col("line_total")).alias("share"),
        _rank_above("pax_total", ["linea"]).alias("rank_in_line"),
    )


def peak_hour_factor(clean: DataFrame) -> DataFrame:
    """Per station and date: the busiest clock hour, its riders, its busiest slot and the peak-hour factor."""
    hourly = clean.withColumn("hour", F.substring("desde", 1, 2).cast("int")).groupBy(*STATION, "fecha", "hour").agg(
        _sum("pax_total", "hour_total"), F.max("pax_total").alias("slot_max")
    )
    # Greatest hour total, ties to the earliest hour: minimum of (-total, hour).
    best = hourly.groupBy(*STATION, "fecha").agg(
        F.min(
            F.struct((F.lit(0) - F.col("hour_total")).alias("neg_total"), F.col("hour"), F.col("slot_max"))
        ).alias("_b")
    )
    peak_total = (F.lit(0) - F.col("_b.neg_total")).cast("bigint")
    slot_max = F.col("_b.slot_max").cast("bigint")
    return best.select(
        *STATION,
        "fecha",
        F.col("_b.hour").alias("peak_hour"),
        peak_total.alias("peak_hour_total"),
        slot_max.alias("peak_slot_total"),
        F.when(slot_max > 0, peak_total.cast("double") / (F.lit(4.0) * slot_max)).alias("phf"),
    )


def daily_network_totals(clean: DataFrame) -> DataFrame:
    """The network's daily series: riders by fare type, stations and slot rows reporting."""
    out = clean.groupBy("fecha").agg(
        F.count_distinct(F.struct(*STATION)).alias("stations"),
        F.count(F.lit(1)).alias("slot_rows"),
        *[_sum(c) for c in COUNT_COLUMNS],
    )
    return out.select("fecha", iso_weekday(F.col("fecha")).alias("weekday"), "stations", "slot_rows", *COUNT_COLUMNS)


def busiest_day_per_station(clean: DataFrame) -> DataFrame:
    """Each station's busiest date (ties to the earliest) and how it compares with its average day."""
    daily = clean.groupBy(*STATION, "fecha").agg(_sum("pax_total", "daily"))
    out = daily.groupBy(*STATION).agg(
        F.min(F.struct((F.lit(0) - F.col("daily")).alias("neg_total"), F.col("fecha"))).alias("_b"),
        F.count(F.lit(1)).alias("days"),
        F.sum("daily").alias("_sum"),
    )
    avg = F.col("_sum").cast("double") / F.col("days")
    best = (F.lit(0) - F.col("_b.neg_total")).cast("bigint")
    return out.select(
        *STATION,
        F.col("_b.fecha").alias("best_date"),
        best.alias("best_total"),
        "days",
        avg.alias("avg_daily"),
        F.when(avg != 0, best / avg).alias("ratio"),
    )


def station_first_last_seen(clean: DataFrame) -> DataFrame:
    """When each station first and last appears, its active days and riders."""
    out = clean.groupBy(*STATION).agg(
        F.min("fecha").alias("first_date"),
        F.max("fecha").alias("last_date"),
        F.count_distinct("fecha").alias("active_days"),
        _sum("pax_total"),
    )
    span = (F.date_diff("last_date", "first_date") + 1).cast("int")
    return out.select(
        *STATION, "first_date", "last_date", "active_days", span.alias("span_days"),
        (F.col("active_days") / span).alias("coverage"), "pax_total",
    )


def negative_counts_report(clean: DataFrame) -> DataFrame:
    """Clean rows carrying a negative count, with how many of the four counts are negative."""
    negatives = sum((F.when(F.col(c) < 0, 1).otherwise(0) for c in COUNT_COLUMNS), F.lit(0)).cast("int")
    return clean.withColumn("negative_fields", negatives).filter(F.col("negative_fields") > 0)


# --- Reports over the loaded warehouse (facts joined to their dimensions) ---

def _w_sums() -> list[Column]:
    return [_sum(c) for c in COUNT_COLUMNS]


def warehouse_top_stations(star_rows: DataFrame, k: int = 10) -> DataFrame:
    keys = ["linea_subte", "nombre_estacion"]
    totals = star_rows.groupBy(*keys).agg(*_w_sums())
    return top_k(totals, keys, k).select("rank", *keys, *COUNT_COLUMNS)


def warehouse_demand_by_slot(star_rows: DataFrame) -> DataFrame:
    per_slot = star_rows.groupBy("desde", "hasta").agg(F.count(F.lit(1)).alias("facts"), *_w_sums())
    network = F.sum("pax_total").over(Window.partitionBy())
    return per_slot.withColumn("share", _ratio(F.col("pax_total"), network))


def warehouse_line_comparison(star_rows: DataFrame) -> DataFrame:
    per_line = star_rows.groupBy("linea_subte").agg(F.count_distinct("nombre_estacion").alias("stations"), *_w_sums())
    network = F.sum("pax_total").over(Window.partitionBy())
    return per_line.select(
        "linea_subte", "stations", *COUNT_COLUMNS,
        _ratio(F.col("pax_total"), network).alias("share"),
        _rank_above("pax_total").alias("rank"),
    )


def warehouse_ridership_over_time(star_rows: DataFrame) -> DataFrame:
    """Nested totals by year, half-year, quarter, month and day via ROLLUP."""
    parts = ["anio", "semestre", "trimestre", "mes", "dia"]
    # Summed per day first, so that the roll-up copies days and not facts.
    daily = star_rows.groupBy(*parts).agg(F.count(F.lit(1)).alias("_facts"), *_w_sums())
    rolled = daily.rollup(*parts).agg(F.grouping_id().alias("_gid"), F.coalesce(F.sum("_facts"), F.lit(0)).alias("facts"), *_w_sums())
    level = (
        F.when(F.col("_gid") == 31, "all")
        .when(F.col("_gid") == 15, "year")
        .when(F.col("_gid") == 7, "half")
        .when(F.col("_gid") == 3, "quarter")
        .when(F.col("_gid") == 1, "month")
        .otherwise("day")
    )
    return rolled.select(level.alias("level"), *parts, "facts", *COUNT_COLUMNS)


def warehouse_station_map_points(stations: DataFrame, star_rows: DataFrame) -> DataFrame:
    keys = ["linea_subte", "nombre_estacion"]
    per_station = star_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("facts"), _sum("pax_total"))
    out = stations.join(per_station, keys, "left")
    return out.select(
        *keys, "latitud", "longitud",
        F.coalesce("facts", F.lit(0)).cast("bigint").alias("facts"),
        F.coalesce("pax_total", F.lit(0)).cast("bigint").alias("pax_total"),
    )
