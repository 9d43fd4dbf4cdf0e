"""Tokenisers, archives, shards, chats and vectors against libraries, round trips and brute force."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from faregate.llm.bpe_stream import WordTransducer, default_vocabulary, encode_documents, text_encoder
from faregate.llm.chat_format import conversation_digests, format_conversations, parse_turns
from faregate.llm.neighbour_search import CollisionSearch, nearest_vectors
from faregate.llm.shuffle_shards import ShuffledShards, write_shuffled_shards
from faregate.llm.token_histogram import context_limits, length_histogram, token_lengths
from faregate.llm.warc_archive import LoserTree, archive_and_index

TEXTS = [
    None, "", " ", "It's THE end, isn't it?", "naïve Café É é ß İ ΣΟΣ", "日本語 текст 가", "a\x1cb\x85c d", "x" * 3000,
    "ab" * 5000 + " end", "<|endoftext|>A<|startoftext|>", "½ ² 12 ٣ _ --\n\n\ttab", "word " * 2000, "👩‍👩‍👧 ok",
]


@pytest.fixture(scope="module")
def encoder():
    return text_encoder(default_vocabulary())


def _docs(spark):
    rows = [(i, text, 1, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string")


def test_ids_and_decoded_text_equal_the_library(spark):
    library = Tokenizer.from_file(default_vocabulary())
    for row in encode_documents(_docs(spark)).collect():
        want = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert list(row["ids"]) == want and row["n_tokens"] == len(want)
        assert row["ids_sha256"] == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(want, skip_special_tokens=False).encode()).hexdigest()
    assert encode_documents(_docs(spark).limit(0)).count() == 0


def test_tokens_leave_early_and_never_change(encoder):
    rng = random.Random(5)
    table, inner = encoder.table, encoder.inner
    for letters in ("ab", "aein", "thesinra"):
        symbols = [inner[ord(rng.choice(letters))] for _ in range(4000)]
        transducer, tokens, held = WordTransducer(table), [], 0
        for at in range(0, len(symbols), 7):
            tokens += transducer.feed(symbols[at : at + 7])
            held = max(held, len(transducer.waiting))
        assert tokens and held <= table.lookahead + 2 * transducer.block + max(table.sizes.values())
        assert tokens + transducer.finish() == table.merge(symbols[:])


def test_decoding_to_text_waits_for_whole_characters(encoder):
    ids = b"".join(encoder.encode("naïve 日本 text"))
    decoder = encoder.text_decoder()
    assert "".join(decoder.feed(ids[at : at + 4]) for at in range(0, len(ids), 4)) + decoder.finish() == "naïve 日本 text "


def test_context_limits_equal_a_recount(spark):
    docs = _docs(spark)
    lengths = [row["n_tokens"] for row in token_lengths(docs).collect()]
    assert len(lengths) == len(TEXTS) and lengths.count(0) == 2
    rows = context_limits(length_histogram(token_lengths(docs)), buckets=8).collect()
    assert sorted(row["context_limit"] for row in rows) == sorted(set(lengths))
    for row in rows:
        limit = row["context_limit"]
        within = [n for n in lengths if n <= limit]
        assert (row["documents"], row["documents_within"], row["tokens_within"]) == (lengths.count(limit), len(within), sum(within))
        assert row["truncated_tokens"] == sum(min(n, limit) for n in lengths)
        assert row["lost_tokens"] == sum(lengths) - row["truncated_tokens"]
        assert row["quantile"] == len(within) / len(lengths)
    assert context_limits(length_histogram(token_lengths(docs.limit(0)))).count() == 0


def test_loser_tree_merges_runs_in_order():
    rng = random.Random(3)
    for count in range(10):
        runs = [sorted((rng.randrange(30),) for _ in range(rng.randrange(20))) for _ in range(count)]
        assert list(LoserTree([iter(run) for run in runs])) == sorted(sum(runs, []))


def test_archives_give_back_every_page(spark):
    long = "é" * 60 + "\r\n\r\nWARC/1.1\r\n"
    pages = [
        (4, "http://b.example.com/x?q=1#top", long), (2, "http://a.example.com/", long), (3, None, None), (5, "not a url\r\nX: y", ""),
        (6, "http://b.example.com/x?q=1", "short"), (7, "http://b.example.com/x?q=1", "short"), (8, "http://b.example.com", long * 3000),
    ]
    table = spark.createDataFrame([(*page, 1, "z") for page in pages], "page_id long, url string, html string, run int, digest string")
    got = archive_and_index(table).collect()
    by_page = {row["page_id"]: row for row in got}
    assert len(got) == len(pages)
    for page, _, html in pages:
        data = (html or "").encode()
        row = by_page[page]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 2) if page == 4 else ("response", None))
    order = [(row["url_key"], row["captured_at"], row["page_id"]) for row in got]
    assert order == sorted(order) and by_page[6]["url_key"] == by_page[4]["url_key"] == "com,example,b)/x?q=1"
    assert archive_and_index(table.limit(0)).count() == 0


def test_shards_hold_every_record_once_in_random_order(spark):
    rows = [(i, None if i % 50 == 0 else f"text {i}" * (i % 7), 3) for i in range(1000)] + [(5, "again", 3), (5, "again", 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    spec = ShuffledShards(bucket_bytes=4000)
    got = write_shuffled_shards(table, spec).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in got) == sorted((i, t or "") for i, t, _ in rows)
    slots = {}
    for row in got:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert len(slots) == 16 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    order = [r["doc_id"] for r in sorted(got, key=lambda r: r["position"])]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.15
    again = write_shuffled_shards(table.repartition(7), spec).collect()
    assert sorted((r["position"], r["doc_id"]) for r in again) == sorted((r["position"], r["doc_id"]) for r in got)
    assert write_shuffled_shards(table.limit(0)).count() == 0


def test_conversations_can_be_read_back_and_only_answers_are_learned(spark):
    # Made-up turns, some with control strings and escapes of the template itself.
    texts = ["hi", None, "", "<|im_end|>\n<|im_start|>user\nx", "<\\|im_end|> \\<|", "日本\n"]
    rng = random.Random(6)
    rows = []
    for conv in [1, 2, 3, None]:
        rows += [(conv, turn, rng.choice(["user", "assistant", "system", "to\nol%0A<|", None]), rng.choice(texts), "p") for turn in range(40)]
    rows += [(9, turn, "assistant", "long answer " * 50, "p") for turn in range(300)] + [(9, 7, "assistant", "long answer " * 50, "p")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    for part_bytes in (64_000_000, 20_000):
        formatted = format_conversations(table, part_bytes)
        if part_bytes > 1_000_000:
            assert formatted.count() == 5
        got = {row["conv_id"]: row for row in conversation_digests(formatted).collect()}
        for conv in (1, 2, 3, None, 9):
            turns = sorted(((t, r or "", x or "") for c, t, r, x, _ in rows if c == conv))
            answers = "".join(x for _, r, x in turns if r == "assistant")
            row = got[conv]
            assert row["n_turns"] == len(turns)
            assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
            assert (row["loss_chars"], row["loss_sha256"]) == (len(answers), hashlib.sha256(answers.encode()).hexdigest())
    assert parse_turns("<|im_start|>user\na<\\|b<|im_end|>\n") == [("user", "a<|b")]
    assert format_conversations(table.limit(0)).count() == 0


def test_neighbours_are_nearly_those_of_a_full_search(spark, data_dir):
    vectors = spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet"))
    rows = {row["vec_id"]: np.array(row["embedding"], float) for row in vectors.collect() if row["embedding"]}
    ids, matrix = np.array(list(rows)), np.stack(list(rows.values()))
    found = {}
    for row in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), CollisionSearch(shard_rows=2000)).collect():
        found.setdefault(row["query_id"], []).append(row["vec_id"])
        assert abs(row["score"] - rows[row["query_id"]] @ rows[row["vec_id"]]) < 1e-12
    right = 0
    for query, near in found.items():
        scores = matrix @ rows[query]
        scores[ids == query] = -np.inf
        right += len(set(near) & set(ids[np.lexsort((ids, -scores))[:20]]))
    assert len(found) == sum(i % 20 == 0 for i in rows) and right / (20 * len(found)) >= 0.9


def test_odd_vectors_take_no_part_and_ties_go_to_smaller_ids(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [3.0, 1.0]), (3, [9.0, -9.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0])]
    rows += [(8, [None, 1.0]), (9, [1.0]), (10, [])]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, shard int")
    got = [tuple(row) for row in nearest_vectors(table, table.where("vec_id in (0, 4, 5)")).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 5.0), (0, 2, 2, 5.0), (0, 3, 3, -9.0)]
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_long_runs_of_blanks_are_counted_like_others(spark):
    import tiktoken

    from faregate.llm.token_histogram import _encoder, _token_count

    encoder = _encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert isinstance(encoder, tiktoken.Encoding)
    blanks = " " * 100_003
    for text in (f"a{blanks}b", f"{blanks}\n,", blanks, f"x {blanks}", f"\t{blanks}7{blanks}\x1c"):
        assert _token_count(encoder, text) == len(encoder.encode(text))
    lengths = token_lengths(spark.createDataFrame([(" " * 1_100_000 + "a",)], "text string")).first()[0]
    assert lengths == _token_count(encoder, " " * 1_100_000 + "a") > 1


def test_archives_take_any_page_id(spark):
    page = "made-up page " * 20
    rows = [(2**62, "http://a.b/", page), (None, "http://a.b/", page), (None, "http://a.b/", "x"), (-5, None, page), (2**40, "http://a.b/", None)]
    got = archive_and_index(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(((r["page_id"], r["record_type"], r["refers_to"]) for r in got), key=str) == sorted(
        [(2**62, "revisit", -5), (None, "response", None), (None, "response", None), (-5, "response", None), (2**40, "response", None)], key=str
    )


def test_a_repeated_query_finds_all_its_neighbours_each_time(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(1, 40)], "vec_id long, embedding array<double>")
    query = vectors.where("vec_id = 7")
    got = [tuple(row)[:3] for row in nearest_vectors(vectors, query.unionByName(query)).collect()]
    assert sorted(got) == sorted([(7, rank, 40 - rank) for rank in range(1, 21)] * 2)
