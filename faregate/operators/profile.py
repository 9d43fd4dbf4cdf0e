"""Data-quality profiles of station-slot rows and raw turnstile columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.operators.clean import SLOT_KEY, TYPED_COLUMNS
from faregate.sources.tables import RAW_COLUMNS


def _spark_type_name(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def profile_columns(normalized: DataFrame, columns: list[str] = TYPED_COLUMNS) -> DataFrame:
    """Per column: type, rows, NULLs with percentage and status, distinct non-NULL values.

    One aggregation pass computes every column's statistics; distinct counts
    are exact (Spark expands the rows once per distinct column and combines
    map-side, so low-cardinality columns cost little).
    """
    df = normalized.select(*columns)
    stats = []
    for c in columns:
        stats += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.count_distinct(c).alias(f"{c}__distinct")]
    agg = df.agg(F.count(F.lit(1)).alias("rows"), *stats)
    stacked = F.stack(
        F.lit(len(columns)),
        *[
            x
            for i, c in enumerate(columns)
            for x in (F.lit(c), F.lit(_spark_type_name(df, c)), F.col(f"{c}__nulls"), F.col(f"{c}__distinct"), F.lit(i))
        ],
    ).alias("column_name", "data_type", "null_count", "distinct_count", "_ord")
    long = agg.select("rows", stacked)
    pct = F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(
        F.round(F.lit(100).cast("decimal(38,10)") * F.col("null_count") / F.col("rows"), 2).cast("double")
    )
    return long.select(
        "column_name",
        "data_type",
        "rows",
        "null_count",
        pct.alias("null_pct"),
        F.when(F.col("null_count") == 0, "OK").otherwise("ERROR").alias("status"),
        "distinct_count",
        "_ord",
    ).orderBy("_ord").drop("_ord")


def profile_summary(normalized: DataFrame) -> DataFrame:
    """One row: rows, columns, NULL cells, surplus whole rows and surplus rows per key (NULL equal to NULL)."""
    df = normalized.select(*TYPED_COLUMNS)
    null_cells = sum((F.col(c).isNull().cast("bigint") for c in TYPED_COLUMNS), F.lit(0).cast("bigint"))
    out = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(null_cells), F.lit(0)).cast("bigint").alias("null_cells"),
        F.count_distinct(F.struct(*TYPED_COLUMNS)).alias("_distinct_rows"),
        F.count_distinct(F.struct(*SLOT_KEY)).alias("_distinct_keys"),
    )
    return out.select(
        "rows",
        F.lit(len(TYPED_COLUMNS)).cast("int").alias("columns"),
        "null_cells",
        (F.col("rows") - F.col("_distinct_rows")).alias("duplicate_rows"),
        (F.col("rows") - F.col("_distinct_keys")).alias("duplicate_keys"),
    )


def value_frequencies(raw: DataFrame, k: int = 20, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """The k most frequent exact values per raw column (NULL is a value), with the column's distinct count.

    The columns are unpivoted into (column_name, value) and counted in one
    aggregation; map-side combining keeps the shuffle to distinct values.
    """
    long = raw.select(
        F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c).cast("string"))]).alias(
            "column_name", "value"
        )
    )
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc_nulls_first())
    # Ranked on its own, so that each task can keep its k most frequent values before they meet.
    top = counts.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    distinct = counts.groupBy("column_name").agg(F.count("value").alias("distinct_values"))
    return top.join(distinct, "column_name").select("column_name", "rank", "value", "rows", "distinct_values")
