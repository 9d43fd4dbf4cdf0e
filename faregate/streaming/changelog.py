"""Publishing the groups a streaming aggregation updated, and reading the current state back.

A stateful aggregation in ``update`` mode hands each micro-batch only the
groups whose values changed, with their new values. ``write_batch`` stores
such a batch under ``<folder>/batch_id=<n>``, overwriting that one folder, so a
micro-batch that Spark replays after a failure replaces its own output instead
of adding to it (exactly-once output on top of at-least-once execution).
``latest`` reads every batch and keeps, per key, the values of the highest
batch id: a hash aggregation with a map-side partial step, never a sort of
all versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.workspace import join_path

BATCH_COLUMN = "batch_id"


def batch_folder(folder: str, batch_id: int) -> str:
    return join_path(folder, f"{BATCH_COLUMN}={batch_id}")


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Store one micro-batch's rows in its own sub-folder, replacing an earlier attempt of the same batch."""
    rows.write.mode("overwrite").parquet(batch_folder(folder, batch_id))


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """All stored micro-batches, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} BIGINT")
    return reader.parquet(folder)


def latest(versions: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the ``values`` of the row with the highest ``batch_id``."""
    newest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN)).alias("_v")
    picked = versions.groupBy(*keys).agg(newest)
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
