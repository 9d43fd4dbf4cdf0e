"""The station-slot roll-up maintained continuously as raw turnstile rows arrive.

Raw rows are read as a stream of Parquet files landing in a folder. Each row
gets its line, station and parsed counts exactly as in the batch normalise
step, and a stateful aggregation keeps the running sums per (raw date, raw
slot text, line, station) in Spark's state store. After every micro-batch the
updated groups are published (``update`` output mode) to a change log folder;
the current roll-up is the newest version of each group.

Progress (which files were read) and state (the running sums) live in the
checkpoint folder, so the job can be stopped at any point and started again:
no file is read twice and no row is counted twice. The state holds one row
per group, the size of the roll-up itself; on a cluster, the RocksDB state
store provider keeps it off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregate.functions.counts import COUNT_COLUMNS
from faregate.operators.normalize import NORMALIZED_COLUMNS, RAW_KEY_TEXT, prepare_raw, type_keys
from faregate.streaming import changelog
from faregate.workspace import join_path

GROUP_KEYS = [*RAW_KEY_TEXT, "linea", "estacion"]
RAW_STREAM_SCHEMA = (
    "source_file STRING, received_at TIMESTAMP_NTZ, FECHA STRING, DESDE STRING, HASTA STRING, LINEA STRING, "
    "MOLINETE STRING, ESTACION STRING, pax_pagos STRING, pax_pases_pagos STRING, pax_franq STRING, pax_TOTAL STRING"
)
_STATE_SCHEMA = ", ".join([*(f"{c} STRING" for c in GROUP_KEYS), *(f"{c} BIGINT" for c in COUNT_COLUMNS)])


def read_raw_stream(spark: SparkSession, landing: str, schema: str = RAW_STREAM_SCHEMA) -> DataFrame:
    """Raw turnstile rows from Parquet files landing in ``landing`` (sub-folders included)."""
    return spark.readStream.schema(schema).parquet(landing)


def running_sums(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Streaming sums of the four counts per group key.

    Groups without a key are kept, so that their counts are checked too; ``current_rollup`` leaves them out.
    """
    return prepare_raw(raw, aliases).groupBy(*GROUP_KEYS).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])


def start_station_slot_rollup(
    raw: DataFrame, aliases: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the roll-up stream; updated groups of micro-batch n go to ``output/changes/batch_id=n``.

    With ``available_now`` the query processes every file present and stops
    (a scheduled run); otherwise it keeps running, one micro-batch as files land.
    """
    changes = join_path(output, "changes")

    def publish(updated: DataFrame, batch_id: int) -> None:
        changelog.write_batch(updated, changes, batch_id)

    writer = (
        running_sums(raw, aliases)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rollup(spark: SparkSession, output: str) -> DataFrame:
    """The roll-up as of the last published micro-batch, typed like the batch normalise step."""
    versions = changelog.read_batches(spark, join_path(output, "changes"), _STATE_SCHEMA)
    newest = changelog.latest(versions.dropna(subset=GROUP_KEYS), GROUP_KEYS, COUNT_COLUMNS)
    sums = newest.select(*GROUP_KEYS, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS])
    return type_keys(sums).select(*NORMALIZED_COLUMNS)
