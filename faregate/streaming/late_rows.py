"""Rows that a lateness watermark discards, per event-time window and line.

All rows with one ``received_at`` are one delivery. A delivery's watermark is the
latest event time of all earlier deliveries minus a delay, and its rows for windows
that end at or before that watermark are too late. Spark's own watermark moves on with
every micro-batch, so what it drops depends on how files are dealt to them. Here each
micro-batch only counts its rows per delivery, window and line, and the watermarks are
applied to the counts. The report can be read at any time while the stream runs, and
it is the same however the deliveries were spread, stopped or replayed.

The counts are small: a few lines and windows per delivery, whatever its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregate.functions.text import standardize_line
from faregate.streaming import changelog
from faregate.streaming.watermark_stream import event_time, wall_clock

_COUNTS = "received_at TIMESTAMP_NTZ, window_start TIMESTAMP, window_end TIMESTAMP, linea STRING, rows BIGINT, latest TIMESTAMP"


def count_deliveries(raw: DataFrame, window: str) -> DataFrame:
    """Rows and latest event time per delivery, window and line; rows without an event time are left out.

    All turnstiles of a line share the text of a slot, so it is parsed once per text and not per row.
    """
    spelled = raw.groupBy("received_at", "LINEA", "FECHA", "DESDE").agg(F.count("*").alias("rows"))
    timed = spelled.select("received_at", standardize_line(F.col("LINEA")).alias("linea"), event_time().alias("event_time"), "rows")
    grouped = timed.where("event_time is not null").groupBy("received_at", F.window("event_time", window).alias("w"), "linea")
    counts = grouped.agg(F.sum("rows").alias("rows"), F.max("event_time").alias("latest"))
    return counts.select("received_at", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "linea", "rows", "latest")


def start_late_row_counts(raw: DataFrame, output: str, checkpoint: str, window: str = "1 day", available_now: bool = True) -> StreamingQuery:
    """Start counting arriving rows; micro-batch n goes to ``output/batch_id=n``."""
    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: changelog.write_batch(count_deliveries(batch, window), output, batch_id)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def dropped_rows(spark: SparkSession, output: str, delay: str = "40 days") -> DataFrame:
    """Rows discarded so far, per window and line; a missing line is a group of its own."""
    counts = changelog.read_batches(spark, output, _COUNTS)
    deliveries = counts.groupBy("received_at").agg(F.max("latest").alias("latest"))
    earlier = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)  # one row per delivery
    watermarks = deliveries.select("received_at", (F.max("latest").over(earlier) - F.expr(f"interval {delay}")).alias("watermark"))
    late = counts.join(watermarks, "received_at").where(F.col("window_end") <= F.col("watermark"))
    summed = late.groupBy("window_start", "window_end", "linea").agg(F.sum("rows").alias("dropped_rows"))
    return summed.withColumns({name: wall_clock(F.col(name)) for name in ("window_start", "window_end")})
