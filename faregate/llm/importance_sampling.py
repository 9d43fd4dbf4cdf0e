"""Select documents that read like a target corpus, by importance resampling.

Two generative models, one of target text and one of the raw corpus, each give
every hashed run of four bytes a probability. The ratio of a document's
probabilities is its importance weight. Adding Gumbel noise to the logarithms of
the weights and taking the top k draws k documents without replacement, each with
a chance in proportion to its weight. Runs of bytes see case, punctuation and
repetition as well as words, in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.words import small_slices
from faregate.workspace import join_path, materialize, new_run_folder

SLICES = 64


@dataclass(frozen=True)
class ImportanceSampler:
    """``buckets`` of hashed n-grams, bytes per n-gram (``size``), ``smoothing`` and ``seed`` of the noise.

    Smoothing pulls the ratio of rarely seen n-grams towards one, as if they had
    been seen so many more times in proportion. The target model is fitted on at
    most ``fit_documents`` documents, chosen by a hash of their ids. ``share`` is
    the part of the documents to draw; by default it is the part for which the
    target model is the more likely of the two. If that would leave out over
    ``target_loss`` of the target's own documents, every weight is raised by so much
    per n-gram that it does not, so that short and long texts gain alike.
    """

    buckets: int = 1 << 18
    size: int = 4
    smoothing: float = 1.0
    seed: int = 11
    fit_documents: int = 50_000
    share: float | None = None
    target_loss: float = 0.01


def _ngrams(texts: pa.Array, spec: ImportanceSampler) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every run of bytes, and the row it stands in. A null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] - offsets[0] < spec.size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    runs = len(data) - spec.size + 1
    codes = np.zeros(runs, np.uint32)
    for step in range(spec.size):
        codes += data[step : step + runs]
        codes *= np.uint32(0x9E3779B1)
    codes ^= codes >> np.uint32(15)
    codes *= np.uint32(0x85EBCA77)
    within = rows[:runs] == rows[spec.size - 1 :]
    return ((codes >> np.uint32(8)) % np.uint32(spec.buckets)).astype(np.int64)[within], rows[:runs][within]


def ngram_counts(docs: DataFrame, spec: ImportanceSampler) -> DataFrame:
    """How often each bucket occurs in all documents (``raw``) and in those with ``wanted`` true (``target``).

    Each row holds the counts of one slice of the buckets as bytes of 64-bit
    integers. Tasks add up their own documents first, so what is shuffled depends
    on the number of tasks, not of n-grams.
    """
    width = spec.buckets // SLICES
    schema = "slice int, raw binary, target binary"

    def rows(raw: np.ndarray, target: np.ndarray, slices: list[int]) -> pa.RecordBatch:
        parts = [pa.array([x.tobytes() for x in counts.reshape(-1, width)], pa.binary()) for counts in (raw, target)]
        return pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), *parts], ["slice", "raw", "target"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(spec.buckets, np.int64), np.zeros(spec.buckets, np.int64)
        for batch in batches:
            at = 0
            for texts in small_slices(batch.column("text")):
                wanted = batch.column("wanted").slice(at, len(texts)).fill_null(False).to_numpy(zero_copy_only=False)
                at += len(texts)
                found, owner = _ngrams(texts, spec)
                raw += np.bincount(found, minlength=spec.buckets)
                target += np.bincount(found[wanted[owner]], minlength=spec.buckets)
        if raw.any():
            yield rows(raw, target, list(range(SLICES)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_, *counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                both = np.stack([np.frombuffer(c, np.int64) for c in counts])
                sums[slice_] = sums.get(slice_, 0) + both
        if sums:
            yield rows(*np.stack(list(sums.values()), 1).reshape(2, -1), list(sums))

    counted = docs.select("text", "wanted").mapInArrow(count, schema)
    return counted.repartition(SLICES, "slice").mapInArrow(add, schema)


def log_ratios(counts: DataFrame, spec: ImportanceSampler) -> np.ndarray:
    """Logarithm of target over raw probability per bucket. The driver holds two numbers per bucket, whatever the input."""
    table = {row["slice"]: row for row in counts.collect()}
    if not table:
        return np.zeros(spec.buckets)
    raw, target = (
        np.concatenate([np.frombuffer(table[i][name], np.int64) for i in range(SLICES)]).astype(float) for name in ("raw", "target")
    )
    expected = raw / raw.sum() * target.sum()
    return np.log((target + spec.smoothing) / (expected + spec.smoothing))


def log_weights(docs: DataFrame, ratios: np.ndarray, spec: ImportanceSampler) -> DataFrame:
    """``doc_id``, ``log_weight`` and number of n-grams (``ngrams``) of every document that holds an n-gram."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in small_slices(batch.column("text")):
                found, rows = _ngrams(texts, spec)
                weights = np.bincount(rows, shared.value[found], len(texts))
                ngrams = np.bincount(rows, minlength=len(texts))
                full = np.flatnonzero(ngrams)
                ids = batch.column("doc_id").slice(at, len(texts))
                at += len(texts)
                columns = [ids.take(pa.array(full)), pa.array(weights[full]), pa.array(ngrams[full])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "log_weight", "ngrams"])

    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, log_weight double, ngrams bigint")


def resample(docs: DataFrame, labels: DataFrame, spec: ImportanceSampler | None = None) -> DataFrame:
    """The drawn documents: ``doc_id``, ``log_weight`` and ``draw_key`` (the weight, raised if need be, with its noise).

    ``labels`` (``doc_id``, ``quality``, ``toxic``) names the target: quality 1 and
    not toxic. Null labels name nothing. Without any target document both models
    are alike and every document with an n-gram is drawn. Documents shorter than an
    n-gram, null texts among them, are never drawn, nor are rows without a doc_id. Repeated rows are drawn alike.
    The noise depends on doc_id and seed only, so a repeated run draws the same.
    """
    spec = spec or ImportanceSampler()
    folder = new_run_folder(docs.sparkSession, "importance_sampling")
    target = (
        labels.where("quality = 1 and coalesce(toxic, 0) <> 1 and doc_id is not null").select("doc_id").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(spec.fit_documents).withColumn("wanted", F.lit(True))
    )
    marked = docs.select("doc_id", "text").join(F.broadcast(target), "doc_id", "left")  # at most fit_documents ids
    ratios = log_ratios(ngram_counts(marked, spec), spec)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(spec.seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    weighed = materialize(log_weights(docs.where("doc_id is not null"), ratios, spec), join_path(folder, "weights"))
    raised = F.col("log_weight")
    if spec.share is None:
        per_ngram = F.percentile_approx(F.col("log_weight") / F.col("ngrams"), spec.target_loss, 10_000)
        usual = weighed.join(F.broadcast(target), "doc_id").agg(per_ngram).first()[0]
        raised = raised - F.col("ngrams") * min(0.0, usual or 0.0)
    weighed = weighed.select("doc_id", "log_weight", (raised - F.log(-F.log(uniform))).alias("draw_key"), (raised >= 0).alias("likely"))
    weighed = weighed.withColumn("step", F.floor(F.asinh("draw_key") * 4096))  # a fixed scale: the driver sees some ten thousand counts at most
    steps = weighed.groupBy("step").agg(F.count("*").alias("n"), F.count_if("likely").alias("likely")).collect()
    total = sum(row["n"] for row in steps)
    left = round(spec.share * total) if spec.share is not None else sum(row["likely"] for row in steps)
    last = None
    for last in sorted(steps, key=lambda row: -row["step"]):
        if left <= last["n"]:
            break
        left -= last["n"]
    if last is None:
        return weighed.drop("step", "likely")
    sure = weighed.where(F.col("step") > last["step"])
    edge = weighed.where(F.col("step") == last["step"]).orderBy(F.desc("draw_key"), "doc_id").limit(left)
    return sure.unionByName(edge).drop("step", "likely")


def keep_resampled(docs: DataFrame, labels: DataFrame, spec: ImportanceSampler | None = None) -> DataFrame:
    """The documents that ``resample`` draws, unchanged."""
    return docs.join(resample(docs, labels, spec).select("doc_id").distinct(), "doc_id", "left_semi")
