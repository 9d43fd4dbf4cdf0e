"""Corpus jobs over a folder of tables: each reads whole tables and returns one operator's full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.llm.bpe_stream import encode_documents
from faregate.llm.decontamination import contamination
from faregate.llm.fill_in_middle import example_digests, fill_in_middle
from faregate.llm.importance_sampling import resample
from faregate.llm.line_dedup import dedup_lines
from faregate.llm.merkle_manifest import prove_records, record_digest
from faregate.llm.neighbour_search import nearest_vectors
from faregate.llm.ngram_join import jaccard_join
from faregate.llm.passage_dedup import dedup_passages
from faregate.llm.shuffle_shards import write_shuffled_shards
from faregate.llm.token_histogram import context_limits, length_histogram, token_lengths
from faregate.llm.warc_archive import archive_and_index
from faregate.sources.tables import read_table
from faregate.workspace import join_path, materialize, new_run_folder


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group, copy class and number of similar documents of every document."""
    return jaccard_join(read_table(spark, folder, "documents"))


def corpus_context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of the corpus within, over and cut at every context limit."""
    histogram = length_histogram(token_lengths(read_table(spark, folder, "documents")))
    return context_limits(materialize(histogram, join_path(new_run_folder(spark, "token_histogram"), "lengths")))  # used twice, encoded once


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of all pages, as read back from the WARC archives written for them."""
    captures = archive_and_index(read_table(spark, folder, "pages"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "run", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    return encode_documents(read_table(spark, folder, "documents"), keep_ids=False)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that an earlier line repeats."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled as good."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a benchmark item."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def shuffled_corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in the shuffled corpus, as read back from the shards written.

    Row counts of the shards differ by at most one.
    """
    written = write_shuffled_shards(read_table(spark, folder, "documents"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those removed as part of an earlier passage, and a digest of the rest."""
    left = dedup_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document in a Merkle tree over all of them, and whether a partly altered copy still passes.

    About one record in seven is altered: its ``n_chars`` is one more.
    """
    record = lambda n_chars: record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claimed = F.when(altered, record(F.col("n_chars") + 1))
    return prove_records(read_table(spark, folder, "documents"), "lang", "doc_id", record(F.col("n_chars")), claimed)


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut for infilling, with digests of the example and of the text rebuilt from it."""
    return example_digests(fill_in_middle(read_table(spark, folder, "documents")))
