"""Shuffle a corpus into training shards in two passes that never hold more than a bucket in memory.

First every record goes to a bucket picked by a seeded hash, with buckets sized
to fit a task's memory. Then each bucket is put in random order by a Fisher-Yates
shuffle and written out. Every order of the corpus is about equally likely.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregate.workspace import join_path, new_run_folder


@dataclass(frozen=True)
class ShuffledShards:
    """Number of ``shards``, ``seed`` of both passes, text bytes aimed at per bucket."""

    shards: int = 16
    seed: int = 7
    bucket_bytes: int = 16_000_000


def _fisher_yates(count: int, seed: int) -> np.ndarray:
    """A random order of ``count`` records: each place in turn, from the last, swaps with a random one up to it."""
    order = np.arange(count)
    picks = (np.random.default_rng(seed).random(count) * np.arange(1, count + 1)).astype(np.int64).tolist()
    places = order.tolist()
    for at in range(count - 1, 0, -1):
        pick = picks[at]
        places[at], places[pick] = places[pick], places[at]
    return np.array(places, np.int64)


def write_shuffled_shards(docs: DataFrame, spec: ShuffledShards | None = None, folder: str | None = None) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) as shuffled shards and read them back.

    Returns ``doc_id``, ``text``, ``position`` in the whole shuffled corpus, ``shard``
    and ``slot``, the place within the shard. Positions are dealt to the shards in
    turn, so their row counts differ by at most one and slots have no gaps. Files
    lie in one folder per shard (``shard=N``) below ``folder``, by default a new
    one in the session's shared folder.

    Null texts are kept, and repeated rows are separate records. The order depends
    on the rows and the seed alone: a bucket is sorted before it is shuffled, so
    a task that runs again writes the same rows. Other columns are ignored.
    """
    spec = spec or ShuffledShards()
    folder = folder or new_run_folder(docs.sparkSession, "shuffled_shards")
    records = docs.select("doc_id", "text")
    size = records.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    buckets = max(1, -(-size // spec.bucket_bytes))
    # The row's own content takes part in the hash, so that many records of one doc_id still spread.
    bucket = F.pmod(F.xxhash64("doc_id", F.length("text"), F.lit(spec.seed)), F.lit(buckets)).cast("int")
    placed = records.withColumn("bucket", bucket)
    counts = placed.groupBy("bucket").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("bucket", before.alias("start"))  # one row per bucket, some megabytes of text each

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "text", "position"]

    def shuffle(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        order = _fisher_yates(len(group), spec.seed * 1_000_003 + group.column("bucket")[0].as_py())
        position = pa.array(np.arange(len(group)) + group.column("start")[0].as_py())
        mixed = group.select(["doc_id", "text"]).take(pa.array(order))
        return pa.Table.from_arrays([*mixed.columns, position], names)

    shuffled = placed.join(starts, "bucket").groupBy("bucket").applyInArrow(shuffle, f"doc_id {kind}, text string, position bigint")
    shard = F.pmod("position", F.lit(spec.shards)).cast("int")
    out = join_path(folder, "shards")
    shuffled.withColumn("shard", shard).write.partitionBy("shard").parquet(out)
    back = docs.sparkSession.read.schema(f"doc_id {kind}, text string, position bigint, shard int").parquet(out)
    return back.withColumn("slot", F.floor(F.col("position") / spec.shards))
