"""Loading the star warehouse continuously, one delivery at a time in effect.

Raw turnstile rows arrive as a stream; all rows with one ``received_at`` are one
delivery (one export file). Each delivery is normalised and cleaned on its own,
exactly as a separate batch run would, and deliveries are loaded in
``received_at`` order: a slot loaded from an earlier delivery is never changed by
a later one.

A delivery may be spread over several files, and so over several micro-batches.
Its turnstiles must be summed together, so micro-batches only put their rows
aside. ``load_arrived`` then loads every delivery that is complete: those older
than the newest one seen, as deliveries arrive one after another. The newest
waits for the next call, unless the caller knows that nothing will follow.

Loading deliveries one after another would run a full load per export file.
Instead each call is one load: all its deliveries are normalised and cleaned in
one plan (``received_at`` joins the roll-up and de-duplication keys), then for each
station slot only the row of its earliest delivery is kept. Because loads are
insert-only, that is the row sequential loads would have stored.

What waits is kept in ``<staging>/arrived`` (one folder per micro-batch, which a replay
overwrites) and, for rows carried over, ``<staging>/waiting``. A small ``progress`` table
names the last micro-batch that each finished load had read, so a load that stopped is
repeated, which adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregate.functions.counts import COUNT_COLUMNS
from faregate.operators.clean import SLOT_KEY, clean_station_slots
from faregate.operators.normalize import normalize_turnstile_counts
from faregate.plans.warehouse import Warehouse, load_incremental
from faregate.streaming import changelog
from faregate.workspace import join_path

DELIVERY = "received_at"


def first_delivery_clean_rows(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean rows as if each delivery were cleaned alone, keeping per slot key the earliest delivery's row."""
    per_delivery = clean_station_slots(normalize_turnstile_counts(raw, aliases, by=(DELIVERY,)), by=(DELIVERY,))
    earliest = F.min(F.struct(F.col(DELIVERY), *[F.col(c) for c in COUNT_COLUMNS])).alias("_first")
    picked = per_delivery.groupBy(*SLOT_KEY).agg(earliest)
    return picked.select(*SLOT_KEY, *[F.col(f"_first.{c}").alias(c) for c in COUNT_COLUMNS])


_PROGRESS = "load INT, last_batch BIGINT"


def load_arrived(wh: Warehouse, aliases: DataFrame, staging: str, all_complete: bool = False) -> None:
    """Load the deliveries put aside so far that are complete.

    With ``all_complete`` the newest delivery counts as complete too. A part of a delivery that
    arrives after the rest was loaded is loaded as a delivery of its own.
    """
    spark = wh.spark
    progress = join_path(staging, "progress")
    spark.createDataFrame([], _PROGRESS).write.mode("ignore").parquet(progress)
    last = spark.read.schema(_PROGRESS).parquet(progress).orderBy(F.desc("load")).first()
    load, last_batch = (last["load"] + 1, last["last_batch"]) if last else (1, -1)
    # Earlier loads have read the micro-batches up to last_batch, whose folders are not opened again.
    batches = changelog.read_batches(spark, join_path(staging, "arrived")).where(F.col(changelog.BATCH_COLUMN) > last_batch)
    if last:
        waiting = spark.read.schema(batches.drop(changelog.BATCH_COLUMN).schema).parquet(join_path(staging, "waiting", f"load-{load - 1}"))
        batches = batches.unionByName(waiting, allowMissingColumns=True)
    newest_batch, newest = batches.agg(F.max(changelog.BATCH_COLUMN), F.max(DELIVERY)).first()
    rows = batches.drop(changelog.BATCH_COLUMN)
    complete = F.lit(True) if all_complete else F.col(DELIVERY) < F.lit(newest).cast(rows.schema[DELIVERY].dataType)
    folder = join_path(staging, f"load-{load}")
    if newest is not None:
        load_incremental(wh, first_delivery_clean_rows(rows.where(complete), aliases), folder)
    rows.where(~complete).write.mode("overwrite").parquet(join_path(staging, "waiting", f"load-{load}"))
    done = last_batch if newest_batch is None else newest_batch
    spark.createDataFrame([(load, done)], _PROGRESS).write.mode("append").parquet(progress)


def start_warehouse_load(
    raw: DataFrame, aliases: DataFrame, wh: Warehouse, staging: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start to put arriving rows aside; a stream that keeps running also loads what each micro-batch completes.

    With ``available_now`` the query takes what has arrived and stops; ``load_arrived`` then
    loads it. So a scheduled run does not depend on how files were dealt to micro-batches. A stream
    that keeps running needs the files of a delivery to land before those of the next.
    """

    def take(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, join_path(staging, "arrived"), batch_id)
        if not available_now:
            load_arrived(wh, aliases, staging)

    writer = raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
