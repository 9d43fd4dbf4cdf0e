"""Remove passages that an earlier document, or an earlier place of the same one, holds word for word.

Runs of 20 words are the edges of a De Bruijn graph over the corpus. To meet their
equals without shuffling every edge, neighbouring edges travel together, under the
hash of the least-hashed run of 10 words that they all contain: equal edges contain
the same one. Where an edge occurs again, its first occurrence is its source. Edges
that follow one another both here and at the source lie on one unbranched path, so
they compact to a span, within their bundle first and then across bundles.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faregate.llm.words import EXACT, mix, small_slices, word_hashes
from faregate.workspace import join_path, materialize, new_run_folder

WINDOW = 20
_BASE = 0x9E3779B97F4A7C15


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for step in range(size):
        total = total * np.uint64(_BASE) + words[step : step + len(total)]
    return mix(total)


def _bundles(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Neighbouring windows with the same anchor: a row each, with where they start and 32 more bits of every window's hash.

    Of equal rows within a slice of texts only the first needs to meet its equals elsewhere.
    The others name it as their source and leave under keys of their own, so that a passage
    which most documents share does not gather in one place.
    """
    anchor_words = window // 2
    shifts = window - anchor_words + 1
    for batch in batches:
        done = 0
        for texts in small_slices(batch.column("text"), 1 << 20):
            ids = batch.column("doc_id").slice(done, len(texts))
            done += len(texts)
            words, bounds = word_hashes(texts, EXACT)
            if len(words) < window:
                continue
            whole, anchors = _run_hashes(words, window), _run_hashes(words, anchor_words)
            lowest, lead = anchors[: len(whole)].copy(), np.zeros(len(whole), np.int64)
            for shift in range(1, shifts):
                other = anchors[shift : shift + len(whole)]
                less = other < lowest
                lowest[less] = other[less]
                lead[less] = shift
            start = np.arange(len(whole))
            doc = np.searchsorted(bounds, start, side="right") - 1
            inside = start + window <= bounds[doc + 1]
            start, doc, lead, lowest, whole = (values[inside] for values in (start, doc, lead, lowest, whole))
            if not len(start):
                continue
            opens = np.ones(len(start), bool)
            opens[1:] = (start + lead)[1:] != (start + lead)[:-1]
            opens[1:] |= doc[1:] != doc[:-1]
            first = np.flatnonzero(opens)
            last = np.append(first[1:], len(start)) - 1
            source = _sources(pc.rank(ids, tiebreaker="dense").to_numpy()[doc[first]], (start - bounds[doc])[first], whole[first], whole[last])
            known = source != np.arange(len(first))
            seed = np.uint64(int.from_bytes(blake2b(repr(ids.to_pylist()).encode(), digest_size=8).digest()))
            anchor = np.where(known, mix(seed + np.arange(len(first), dtype=np.uint64)), lowest[first])
            kept = np.repeat(~known, last - first + 1)
            ends = np.cumsum(np.where(known, 0, last - first + 1))
            prints = pa.array((whole[kept] >> np.uint64(32)).astype(np.uint32).view(np.int32))
            at = (start - bounds[doc])[first]
            columns = [
                pa.array(anchor.view(np.int64)), ids.take(pa.array(doc[first])), pa.array(at), pa.array(at + last - first + window),
                pa.array(lead[first].astype(np.int32)), pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), prints),
                ids.take(pa.array(doc[first][source], mask=~known)), pa.array(at[source], mask=~known),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "start", "end", "lead", "prints", "source_doc", "source_start"])


def _sources(doc: np.ndarray, start: np.ndarray, *content: np.ndarray) -> np.ndarray:
    """For each row the first one, by ``doc`` and ``start``, with equal ``content``; a row at the same place is its own."""
    order = np.lexsort((start, doc, *content))
    opens = np.ones(len(order), bool)
    opens[1:] = np.any([values[order][1:] != values[order][:-1] for values in content], axis=0)
    source = np.empty(len(order), np.int64)
    source[order] = order[np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))]
    same = (doc[source] == doc) & (start[source] == start)
    return np.where(same, np.arange(len(order)), source)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Passages of at least ``window`` words that also start earlier: ``doc_id``, ``start``, ``end`` and their source.

    Words are what ASCII white space separates, numbered from 0; ``end`` is the number after
    the last one. ``source_doc`` and ``source_start`` name an earlier place of the same words: in
    a document with a smaller doc_id, or further up in the same one. Spans of a document
    may overlap where their sources differ. Null texts and rows without a doc_id have none.

    Two windows are equal if 96 bits of hash are (64 of the anchor, 32 of the whole).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    schema = f"anchor bigint, doc_id {kind}, start bigint, end bigint, lead int, prints array<int>, source_doc {kind}, source_start bigint"
    bundles = texts.mapInArrow(lambda batches: _bundles(batches, window), schema)
    shared = bundles.withColumn("times", F.count("*").over(Window.partitionBy("anchor"))).where("times > 1 or source_start is not null")
    edges = shared.select("anchor", "doc_id", "start", "end", "lead", "source_doc", "source_start", F.posexplode_outer("prints").alias("at", "print"))
    bundle, at = F.struct("start", "end").alias("bundle"), F.coalesce("at", F.lit(0))
    edges = edges.select("anchor", "doc_id", bundle, (F.col("start") + at).alias("start"), (F.col("lead") - at).alias("lead"), "print", "source_doc", "source_start")
    same_edge = Window.partitionBy("anchor", "lead", "print").orderBy("doc_id", "start")
    known = F.when(F.col("source_start").isNotNull(), F.struct(F.col("source_doc").alias("doc_id"), F.col("source_start").alias("start")))
    source = F.coalesce(known, F.first(F.struct("doc_id", "start")).over(same_edge))
    again = edges.withColumn("source", source).where("source <> struct(doc_id, start)")
    # Windows of one path keep their distance from the source.
    path = [F.col("source.doc_id").alias("source_doc"), (F.col("start") - F.col("source.start")).alias("distance")]
    end = F.when(F.col("print").isNull(), F.col("bundle.end")).otherwise(F.col("start") + window)
    pieces = again.withColumn("end", end).groupBy("anchor", "doc_id", "bundle", *path).agg(F.min("start").alias("start"), F.max("end").alias("end"))
    along = Window.partitionBy("doc_id", "source_doc", "distance").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    glued = pieces.withColumn("opens", opens).withColumn("span", F.sum("opens").over(along))
    spans = glued.groupBy("doc_id", "source_doc", "distance", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.select("doc_id", "start", "end", "source_doc", (F.col("start") - F.col("distance")).alias("source_start"))


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            words = (text.as_py() or "").encode().split()
            kept, at = [], 0
            for span in sorted((span["start"], span["end"]) for span in spans.as_py() or ()):
                kept += words[at : span[0]]
                at = max(at, span[1])
            kept += words[at:]
            texts.append(b" ".join(kept).decode() if text.is_valid else None)
            counts.append(len(words))
            removed.append(len(words) - len(kept))
        columns = [batch.column("rest"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["rest", "text", "n_words", "n_removed"])


def dedup_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the words of passages that start earlier, with ``n_words`` and ``n_removed`` added (or replaced).

    ``text`` becomes the words left, joined by one blank; a null text stays null. Passages are
    judged on the texts as given, so a source may lose words too. doc_id names one document:
    its repeated rows lose the same words, and rows without one lose none. No row is dropped,
    and other columns pass through unchanged.
    """
    folder = new_run_folder(docs.sparkSession, "passage_dedup")
    spans = materialize(repeated_spans(docs, window), join_path(folder, "spans"))
    by_doc = spans.groupBy(F.col("doc_id").alias("in_doc")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    added = ["text", "n_words", "n_removed"]
    rest = F.struct(*(F.col(f"docs.`{name}`") for name in docs.columns if name not in added)).alias("rest")
    joined = docs.alias("docs").join(by_doc.alias("found"), F.col("docs.doc_id") == F.col("found.in_doc"), "left")
    given = joined.select(rest, F.col("docs.text").alias("text"), F.col("found.spans").alias("spans"))
    schema = StructType([given.schema["rest"]]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    order = [*docs.columns, *(name for name in added if name not in docs.columns)]
    return given.mapInArrow(_without_spans, schema).select(*(F.col(name if name in added else f"rest.`{name}`") for name in order))
