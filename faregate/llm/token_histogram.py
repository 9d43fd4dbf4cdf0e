"""Exact token counts of a corpus for every context limit, from one histogram of encoded lengths."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How byte-level BPE splits text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _encoder(path: str):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


#: Runs of white space beyond this size are encoded on their own, as the pattern's search gives up at a million.
_LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def _token_count(encoder, text: str) -> int:
    """Tokens of a text. The pattern leaves the last of several blanks to the word behind them."""
    count, at = 0, 0
    for run in _LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        count += len(encoder.encode_to_numpy(text[at : run.start()], disallowed_special=()))
        count += len(encoder._encode_single_piece(text[run.start() : end]))
        at = end
    return count + len(encoder.encode_to_numpy(text[at:], disallowed_special=()))


def token_lengths(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``n_tokens`` of every text, in no order; a null text has none.

    ``ranks_file`` is a byte-level BPE rank file present on every machine, by
    default ``byte_bpe_50k.tiktoken`` in the folder named by TOKENIZER_DIR.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            counts = [_token_count(encoder, text.as_py() or "") for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(lengths, "n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``n_tokens`` and ``documents`` holding just so many; it has at most as many rows as the longest text has tokens."""
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame, buckets: int = 4096) -> DataFrame:
    """What the corpus holds at every context limit at which the answer changes; no rows for an empty corpus.

    For each ``context_limit`` (a length that occurs): ``documents`` of just this
    length, ``documents_within`` and ``tokens_within`` it, ``documents_over`` it,
    ``truncated_tokens`` (tokens left if longer texts are cut at the limit),
    ``lost_tokens`` and ``quantile`` (share of documents within the limit). A
    limit between two rows follows from the lower one: every text over it adds
    the difference. The quantile q of the lengths is the first row whose
    ``quantile`` reaches q.

    Sums run over ranges of lengths first, so the running sums within a range
    are spread over tasks, and only the range totals, at most one row for every
    ``buckets`` lengths, are summed in a single task.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    ranged = histogram.withColumn("bucket", F.floor(F.col("n_tokens") / buckets))
    totals = ranged.groupBy("bucket").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = totals.select(
        "bucket",
        F.coalesce(F.sum("d").over(earlier), F.lit(0)).alias("documents_before"),
        F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("tokens_before"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    inside = Window.partitionBy("bucket").orderBy("n_tokens")
    return (
        ranged.join(before, "bucket")
        .withColumn("documents_within", F.col("documents_before") + F.sum("documents").over(inside))
        .withColumn("tokens_within", F.col("tokens_before") + F.sum(tokens).over(inside))
        .withColumn("documents_over", F.col("all_documents") - F.col("documents_within"))
        .withColumn("truncated_tokens", F.col("tokens_within") + F.col("documents_over") * F.col("n_tokens"))
        .select(
            F.col("n_tokens").alias("context_limit"), "documents", "documents_within", "tokens_within", "documents_over",
            "truncated_tokens", (F.col("all_tokens") - F.col("truncated_tokens")).alias("lost_tokens"),
            (F.col("documents_within") / F.col("all_documents")).alias("quantile"),
        )
    )
