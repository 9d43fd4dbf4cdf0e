"""Cleaning normalised station-slot rows: opening hours, de-duplication, nulls.

Key de-duplication keeps, per station-slot key, the row whose raw (date, start,
end) text is least in code-point order. It is an aggregation of
``min(struct(raw text, values))`` rather than a window: Spark sorts each task's
rows by key, combines them there, and shuffles one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregate.functions.counts import COUNT_COLUMNS
from faregate.functions.schedule import DEFAULT_HOURS, OpeningHours
from faregate.operators.normalize import NORMALIZED_COLUMNS, RAW_KEY_TEXT

SLOT_KEY = ["fecha", "desde", "hasta", "linea", "estacion"]
TYPED_COLUMNS = [*SLOT_KEY, *COUNT_COLUMNS]
AUDIT_REASONS = ["outside_hours", "duplicate_row", "duplicate_key", "null_value", "kept"]


def filter_operating_hours(df: DataFrame, hours: OpeningHours = DEFAULT_HOURS) -> DataFrame:
    """Keep rows whose slot start lies within the opening hours of the date's weekday."""
    return df.filter(hours.contains(F.col("fecha"), F.col("desde")))


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct nine typed columns (NULL equal to NULL); raw text is dropped first."""
    return df.select(*TYPED_COLUMNS).dropDuplicates()


def dedup_keep_first(
    df: DataFrame, keys: list[str] = SLOT_KEY, order: list[str] = RAW_KEY_TEXT, wanted: Column | None = None
) -> DataFrame:
    """Per key (NULL equal to NULL), keep the row whose ``order`` columns are least.

    ``wanted`` is a condition on the keys; keys that don't meet it are left out. It is
    asked of the finished groups, so that Spark cannot move it down to the raw rows
    and skip the checks of their counts.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    met = F.bool_or(F.lit(True) if wanted is None else wanted).alias("_wanted")
    picked = df.groupBy(*keys).agg(best, met).filter("_wanted")
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*df.columns)


def clean_nulls(df: DataFrame) -> DataFrame:
    """Fill NULL counts with 0, then drop rows still holding a NULL."""
    filled = df.fillna(0, subset=COUNT_COLUMNS)
    return filled.dropna(how="any")


def clean_station_slots(
    normalized: DataFrame, hours: OpeningHours = DEFAULT_HOURS, by: tuple[str, ...] = ()
) -> DataFrame:
    """Clean table: inside opening hours, one row per key, NULL counts as 0, no NULL slot end.

    ``by`` names extra columns that split the key de-duplication (each of
    their values is cleaned on its own); they are kept in the output.
    """
    in_hours = hours.contains(F.col("fecha"), F.col("desde"))
    firsts = dedup_keep_first(normalized.select(*NORMALIZED_COLUMNS, *by), keys=[*SLOT_KEY, *by], wanted=in_hours)
    return clean_nulls(firsts).select(*TYPED_COLUMNS, *by)


def _null_cells(cols: list[str]) -> Column:
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))


def audit_reasons(normalized: DataFrame, hours: OpeningHours = DEFAULT_HOURS) -> DataFrame:
    """Tag each normalised row with the first cleaning rule that removes it, or ``kept``.

    duplicate_row: equal on the nine typed columns to a row with a smaller raw
    text triple; duplicate_key: loses the key de-duplication among the rows left;
    null_value: dropped for a NULL slot end.
    """
    triple = F.struct(*[F.col(c) for c in RAW_KEY_TEXT])
    in_hours = hours.contains(F.col("fecha"), F.col("desde"))
    tagged = normalized.withColumn("_in_hours", in_hours)
    # Windows only see rows inside opening hours; others get NULL minima.
    scoped = F.when(F.col("_in_hours"), triple)
    by_row = Window.partitionBy("_in_hours", *TYPED_COLUMNS)
    by_key = Window.partitionBy("_in_hours", *SLOT_KEY)
    with_min = tagged.withColumn("_row_min", F.min(scoped).over(by_row)).withColumn(
        "_key_min", F.min(scoped).over(by_key)
    )
    reason = (
        F.when(~F.col("_in_hours"), "outside_hours")
        .when(triple != F.col("_row_min"), "duplicate_row")
        .when(triple != F.col("_key_min"), "duplicate_key")
        .when(F.col("hasta").isNull(), "null_value")
        .otherwise("kept")
    )
    return with_min.withColumn("reason", reason).drop("_in_hours", "_row_min", "_key_min")


def clean_audit(normalized: DataFrame, hours: OpeningHours = DEFAULT_HOURS) -> DataFrame:
    """Rows, riders and NULL count cells per cleaning outcome; every reason is present."""
    tagged = audit_reasons(normalized, hours)
    sums = tagged.groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("pax_total"), F.lit(0)).cast("bigint").alias("pax_total"),
        F.sum(_null_cells(COUNT_COLUMNS)).cast("bigint").alias("null_counts"),
    )
    spark = normalized.sparkSession
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(AUDIT_REASONS)], "reason string, _ord int")
    out = reasons.join(sums, "reason", "left").select(
        "reason",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("pax_total", F.lit(0)).cast("bigint").alias("pax_total"),
        F.coalesce("null_counts", F.lit(0)).cast("bigint").alias("null_counts"),
        "_ord",
    )
    return out.orderBy("_ord").drop("_ord")
