"""Event-time windows over arriving turnstile rows, with a lateness watermark.

Each raw row's event time is the start of its slot (parsed date plus parsed
slot start). Rows are counted into tumbling event-time windows per line. The
watermark trails the latest event time seen by ``lateness``: once it passes a
window's end the window is final, its state is dropped, and rows that arrive
for it later are discarded instead of reopening it. Rows without a parseable
date or start have no event time and are left out.

After each micro-batch the windows it changed are published (``update`` mode)
to a change log; the current result is the newest version of each window.
Spark reports the rows it discarded per micro-batch in the query progress
(``numRowsDroppedByWatermark`` of the state operator).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregate.functions.timeparse import parse_day_first_date, parse_slot_time
from faregate.functions.counts import parse_count
from faregate.operators.normalize import with_station_names
from faregate.streaming import changelog
from faregate.workspace import join_path

WINDOW_KEYS = ["window_start", "window_end", "linea"]
WINDOW_VALUES = ["rows", "pax_total"]
_STATE_SCHEMA = "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, linea STRING, rows BIGINT, pax_total BIGINT"


def event_time(fecha_text: str = "FECHA", desde_text: str = "DESDE") -> Column:
    """Slot start as an instant: the parsed date and time read as UTC, whatever the session time zone.

    Watermarks need a TIMESTAMP (not TIMESTAMP_NTZ); naming the zone in the text
    keeps windows aligned to the data's own days. Date and time are each parsed once.
    """
    fecha = parse_day_first_date(F.col(fecha_text)).cast("string")
    return F.concat(fecha, F.lit(" "), parse_slot_time(F.col(desde_text)), F.lit("Z")).try_cast("timestamp")


def wall_clock(instant: Column) -> Column:
    """An instant built by ``event_time`` back as a TIMESTAMP_NTZ of the data's own date and time."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=F.unix_seconds(instant))


def timed_rows(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw rows with line, parsed total and event time; rows without event time or line are left out."""
    named = with_station_names(raw.withColumn("event_time", event_time()), aliases)
    with_total = named.select("event_time", "linea", parse_count(F.col("pax_TOTAL"), "pax_TOTAL").alias("pax_total"))
    return with_total.filter(F.col("event_time").isNotNull() & F.col("linea").isNotNull())


def windowed_totals(timed: DataFrame, window: str, lateness: str) -> DataFrame:
    """Rows and riders per event-time window and line, under a watermark of ``lateness``."""
    watermarked = timed.withWatermark("event_time", lateness)
    grouped = watermarked.groupBy(F.window("event_time", window).alias("w"), "linea").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("pax_total"), F.lit(0)).cast("bigint").alias("pax_total")
    )
    return grouped.select(
        wall_clock(F.col("w.start")).alias("window_start"),
        wall_clock(F.col("w.end")).alias("window_end"),
        "linea",
        "rows",
        "pax_total",
    )


def start_windowed_totals(
    raw: DataFrame,
    aliases: DataFrame,
    output: str,
    checkpoint: str,
    window: str = "1 day",
    lateness: str = "7 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the windowed stream; windows changed by micro-batch n go to ``output/changes/batch_id=n``."""
    changes = join_path(output, "changes")
    writer = (
        windowed_totals(timed_rows(raw, aliases), window, lateness)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda updated, batch_id: changelog.write_batch(updated, changes, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_windows(spark: SparkSession, output: str) -> DataFrame:
    """Every window's rows and riders as last published."""
    versions = changelog.read_batches(spark, join_path(output, "changes"), _STATE_SCHEMA)
    return changelog.latest(versions, WINDOW_KEYS, WINDOW_VALUES)
