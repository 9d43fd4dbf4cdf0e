"""Find benchmark passages in training documents by their word windows."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregate.workspace import join_path, materialize, new_run_folder

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
#: Up to so many windows travel to every task as a hash set (8 bytes each); beyond it, all windows are joined instead.
LARGEST_SET = 100_000


def words_of(text: Column) -> Column:
    """Words of a text: A-Z in lower case, cut at everything in ASCII but letters and digits. Null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id``, ``size``, ``passage`` and its hash ``code`` of all windows; an item with fewer words is one window."""
    worded = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    sized = worded.withColumn("size", F.least(F.size("words"), F.lit(window)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1))
    cut = sized.withColumn("start", starts).withColumn("passage", F.slice("words", F.col("start"), F.col("size")))
    return cut.select("item_id", "size", _code(F.col("passage")).alias("code"), _joined(F.col("passage")).alias("passage")).distinct()


def _code(words: Column) -> Column:
    return F.xxhash64(F.transform(words, lambda word: F.xxhash64(word)))


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document stands in the benchmark.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence of a window), ``item_ids`` (items with such a window, as text,
    sorted) and ``contaminated`` (``n_hit`` above 0). Null and empty texts have no
    words; an empty benchmark hits nothing. Repeated rows each get their own row.
    Other columns are ignored.

    Every text is scanned once, and only windows whose hash is in the benchmark's
    set leave the scan. They are then compared word for word.
    """
    folder = new_run_folder(docs.sparkSession, "decontamination")
    windows = materialize(benchmark_windows(benchmark, window), join_path(folder, "windows"))
    sizes = [row["size"] for row in windows.select("size").distinct().orderBy("size").collect()]
    codes = windows.select("size", "code").distinct()
    small = codes.count() <= LARGEST_SET
    worded = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
    coded = worded.withColumn("codes", F.transform("words", lambda word: F.xxhash64(word)))

    def found(size: int) -> Column:
        """Windows of one size that may stand in the benchmark, with their first word's place."""
        known = [row["code"] for row in codes.where(F.col("size") == size).collect()] if small else None
        code = lambda start: F.xxhash64(F.slice("codes", start, size))
        starts = F.when(F.size("codes") >= size, F.sequence(F.lit(1), F.size("codes") - (size - 1))).otherwise(F.array().cast("array<int>"))
        hits = F.filter(starts, lambda start: code(start).isin(known)) if small else starts
        return F.transform(
            hits,
            lambda start: F.struct(
                start.alias("start"), F.lit(size).alias("size"), code(start).alias("code"), _joined(F.slice("words", start, size)).alias("passage")
            ),
        )

    hits = F.flatten(F.array(*map(found, sizes))) if sizes else F.lit(None).cast("array<struct<start:int,size:int,code:bigint,passage:string>>")
    scanned = materialize(coded.select("row", "doc_id", F.size("words").alias("n_words"), hits.alias("hits")), join_path(folder, "hits"))
    passages = scanned.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
    checked = passages.join(F.broadcast(windows) if small else windows, ["size", "code", "passage"])
    spans = checked.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end")))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("until"), F.lit(0).cast("bigint").alias("words")),
        lambda seen, span: F.struct(
            F.greatest(seen["until"], span["end"]).alias("until"),
            (seen["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["until"], span["start"]))).alias("words"),
        ),
    )["words"]
    counted = spans.select("row", covered.alias("n_hit"), "item_ids")
    return scanned.drop("hits").join(counted, "row", "left").select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; the others stay unchanged.

    Documents are told apart by doc_id and text, so those without a doc_id are judged one by one too.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    hit = contamination(docs.select(key.alias("doc_id"), "text"), benchmark, window).where("contaminated")
    return docs.join(hit.select(F.col("doc_id").alias("_hit")).distinct(), key == F.col("_hit"), "left_anti")
