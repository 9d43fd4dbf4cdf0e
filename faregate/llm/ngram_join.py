"""Join documents whose word n-gram sets are similar: MinHash banding, then exact Jaccard on the full sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.components import connected_components
from faregate.llm.words import ngram_hashes, small_slices
from faregate.workspace import join_path, materialize, new_run_folder


@dataclass(frozen=True)
class JaccardJoin:
    """``words`` per n-gram, least ``similarity``, chance to find a pair of just that similarity (``recall``)."""

    words: int = 5
    similarity: float = 0.8
    recall: float = 0.995
    max_hashes: int = 128
    block_docs: int = 512
    block_bytes: int = 16_000_000

    def banding(self) -> tuple[int, int]:
        """Bands and rows per band: the most rows that reach the recall within ``max_hashes``.

        More rows make a band more selective; the bands needed for the recall follow from them.
        """
        best = None
        for rows in range(1, self.max_hashes + 1):
            bands = ceil(log(1 - self.recall) / log1p(-(self.similarity**rows)))
            if bands * rows > self.max_hashes:
                break
            best = bands, rows
        if best is None:
            raise ValueError("max_hashes is too small for this similarity and recall")
        return best


def _signatures(batches: Iterator[pa.RecordBatch], spec: JaccardJoin) -> Iterator[pa.RecordBatch]:
    bands, rows = spec.banding()
    draw = np.random.default_rng(5).integers(0, 1 << 63, (2, bands * rows), dtype=np.uint64)
    masks, factors = draw[0], draw[1] * np.uint64(2) + np.uint64(1)
    for batch in batches:
        at = 0
        for texts in small_slices(batch.column("text"), 1 << 18):
            grams, bounds = ngram_hashes(texts, spec.words)
            ids = batch.column("doc_id").slice(at, len(texts))
            at += len(texts)
            full = np.flatnonzero(np.diff(bounds))
            if not len(full):
                continue
            starts = bounds[:-1][full]
            lows = np.stack([np.minimum.reduceat((grams ^ m) * f, starts) for m, f in zip(masks, factors, strict=True)], 1)
            odd = np.uint64(0x9E3779B97F4A7C15)
            keys = np.zeros((len(full), bands), np.uint64)
            for row in range(rows):
                keys = (keys ^ lows[:, row::rows][:, :bands]) * odd
                keys ^= keys >> np.uint64(31)
            sets = [hashlib.blake2b(np.unique(grams[bounds[i] : bounds[i + 1]]).tobytes(), digest_size=16).digest() for i in full]
            flat = pa.array(keys.view(np.int64).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, bands), pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(full)), pa.array(sets, pa.binary()), lists], ["doc_id", "set_key", "bands"])


def _linked(group: pa.Table, spec: JaccardJoin) -> pa.Table:
    """Links and local groups among the sets of one pair of blocks.

    For each set in turn, one pass over the n-grams of all sets gives its overlap with every other.
    """
    group = group.sort_by("rep")
    grams, bounds = ngram_hashes(group.column("text").combine_chunks(), spec.words)
    owner = np.repeat(np.arange(len(group)), np.diff(bounds))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[fresh], owner[fresh]
    names, codes = np.unique(grams, return_inverse=True)
    sizes = np.bincount(owner, minlength=len(group))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    copies = group.column("copies").to_numpy()
    block = group.column("block").to_numpy()
    crossing = group.column("left")[0].as_py() != group.column("right")[0].as_py()
    near = np.zeros((len(group), len(group)), bool)
    present = np.zeros(len(names), bool)
    for i in range(len(group)):
        own = codes[starts[i] : starts[i + 1]]
        present[own] = True
        shared = np.add.reduceat(present[codes].astype(np.int32), starts[:-1])
        present[own] = False
        near[i] = shared >= spec.similarity * (sizes[i] + sizes - shared) - 1e-9
        near[i, i] = False
        if crossing:  # pairs within one block belong to that block's own task
            near[i] &= block != block[i]
    root = np.full(len(group), -1)
    for i in range(len(group)):
        if root[i] < 0:
            front = np.zeros(len(group), bool)
            front[i] = True
            while front.any():
                root[front] = i
                front = near[front].any(0) & (root < 0)
    reps = group.column("rep").to_numpy()
    return pa.table({"rep": reps, "root": reps[root], "links": near @ copies})


def jaccard_join(docs: DataFrame, spec: JaccardJoin | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``copy_id``, ``group_id``, ``links``.

    ``copy_id`` is the smallest doc_id with the same n-gram set. ``links`` counts
    the other documents whose set has at least the similarity, copies included.
    ``group_id`` is the smallest doc_id reached over such links. Null texts and
    texts without words link to nothing and are their own group. Rows without a
    doc_id are left out. A doc_id names one text; its exact repeated rows each get
    a row and count in ``links``. Other columns are ignored.

    Copies are folded into one set before anything is compared. Sets that share a
    band hash are gathered into candidate groups, and each group is compared in
    pairs of bounded blocks, so a group of any size spreads over many tasks and no
    list of pairs is ever written.
    """
    spec = spec or JaccardJoin()
    spark = docs.sparkSession
    folder = new_run_folder(spark, "ngram_join")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, set_key binary, bands array<bigint>"
    signed = materialize(texts.mapInArrow(lambda b: _signatures(b, spec), schema), join_path(folder, "signatures"))
    sets = materialize(
        signed.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")), join_path(folder, "sets")
    )
    firsts = signed.join(sets.select(F.col("rep").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi")
    buckets = firsts.select("doc_id", F.posexplode("bands").alias("band", "value"))
    lowest = buckets.groupBy("band", "value").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    candidates = buckets.join(lowest, ["band", "value"]).select(F.col("doc_id").alias("a"), "b").distinct()
    nearby = connected_components(candidates, join_path(folder, "candidates")).withColumnRenamed("node", "doc_id")
    held = texts.join(nearby, "doc_id").join(sets.select(F.col("rep").alias("doc_id"), "copies"), "doc_id").dropDuplicates(["doc_id"])
    members = materialize(held, join_path(folder, "members"))
    blocks = members.groupBy("component").agg(
        F.greatest(
            F.ceil(F.count("*") / spec.block_docs), F.ceil(F.sum(F.octet_length("text")) / spec.block_bytes), F.lit(1)
        ).cast("int").alias("blocks")
    )
    dealt = (
        members.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
            "block", F.col("doc_id").alias("rep"), "copies", "text",
        )
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = materialize(
        # Without this, rows stay dealt by component alone and a large one is compared in a single task.
        dealt.repartition("component", "left", "right").groupBy("component", "left", "right").applyInArrow(
            lambda group: _linked(group, spec), f"rep {kind}, root {kind}, links bigint"
        ),
        join_path(folder, "found"),
    )
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")), join_path(folder, "groups"))
    links = found.groupBy("rep").agg(F.sum("links").alias("near"))
    classes = (
        sets.join(links, "rep", "left")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
        .select(
            "set_key", F.col("rep").alias("copy_id"), F.coalesce("component", "rep").alias("group_id"),
            (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"),
        )
    )
    known = signed.select("doc_id", "set_key").join(classes, "set_key").drop("set_key")
    wordless = texts.select("doc_id").join(signed.select("doc_id"), "doc_id", "left_anti")
    return known.unionByName(
        wordless.select("doc_id", F.col("doc_id").alias("copy_id"), F.col("doc_id").alias("group_id"), F.lit(0).cast("bigint").alias("links"))
    )


def keep_one_per_group(docs: DataFrame, spec: JaccardJoin | None = None) -> DataFrame:
    """``docs`` without the near copies: of each group, the document with the smallest doc_id stays, unchanged."""
    dropped = jaccard_join(docs, spec).where("doc_id <> group_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
