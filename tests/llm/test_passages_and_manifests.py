"""Passage removal, Merkle proofs and infilling against plain recounts over small, made-up documents."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from faregate.llm.fill_in_middle import FillInMiddle, example_digests, fill_in_middle
from faregate.llm.merkle_manifest import log_place, prove_records, record_digest
from faregate.llm.passage_dedup import dedup_passages, repeated_spans


def _hex(text):
    return sha256(text.encode()).hexdigest()


def _documents(spark, rows):
    """Documents with extra columns whose names operators might use themselves."""
    schema = "doc_id long, text string, spans int, anchor int, start int, row int, at int, number int, tree int"
    return spark.createDataFrame([(*row, 1, 2, 3, 4, 5, 6, 7) for row in rows], schema)


def _split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _passage_rows():
    rng = random.Random(6)
    text = lambda size, words="abcdefgh": " ".join(rng.choice(words) + rng.choice(words) + rng.choice(words) for _ in range(size))
    long, short = text(70), text(19)
    rows = [(i, text(rng.choice([5, 25, 90]))) for i in range(30)]
    rows += [(40, text(8) + "\t" + long + "\n" + text(30)), (41, long), (42, " ".join(long.split()[10:45]) + " " + text(5)), (43, short), (44, short)]
    rows += [(45, "same " * 60), (46, "a b " * 40 + text(10)), (47, None), (48, ""), (49, " \n\t"), (50, long + " " + long), (None, long), (51, "É\u00a0" + long)]
    rows += [(60, text(12000, "ab")), (61, rows[-1][1]), (7, rows[7][1])]
    return rows


def test_dedup_passages_removes_the_words_of_windows_that_start_earlier(spark):
    rows = _passage_rows()
    first = {}
    for doc_id, text in sorted((row for row in rows if row[0] is not None), key=lambda row: row[0]):
        words = _split(text)
        for start in range(len(words) - 19):
            first.setdefault(tuple(words[start : start + 20]), (doc_id, start))
    want = []
    for doc_id, text in rows:
        words = _split(text)
        starts = [s for s in range(len(words) - 19) if doc_id is not None and first[tuple(words[s : s + 20])] != (doc_id, s)]
        gone = {at for start in starts for at in range(start, start + 20)}
        want.append((doc_id, None if text is None else " ".join(w for at, w in enumerate(words) if at not in gone), len(words), len(gone)))
    docs = _documents(spark, rows).repartition(3)
    got = dedup_passages(docs)
    assert got.columns == [*docs.columns, "n_words", "n_removed"]
    assert sorted(map(tuple, got.select("doc_id", "text", "n_words", "n_removed").collect()), key=str) == sorted(want, key=str)
    assert dedup_passages(docs.limit(0)).count() == 0


def test_spans_name_the_place_where_their_words_stand_first(spark):
    rows = _passage_rows()
    words = {doc_id: _split(text) for doc_id, text in rows}
    spans = repeated_spans(_documents(spark, rows)).collect()
    assert {row["doc_id"] for row in spans} >= {41, 42, 45, 46, 50, 61}
    for doc_id, start, end, source, source_start in spans:
        assert words[doc_id][start:end] == words[source][source_start : source_start + end - start]
        assert (source, source_start) < (doc_id, start)
    whole = [tuple(row)[1:] for row in spans if row["doc_id"] == 41]
    assert whole == [(0, 70, 40, 8)]  # one span, however many windows it has


def _levels(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hex("".join(below[at : at + 2])) for at in range(0, len(below), 2)])
    return levels


def _path(levels, at):
    for below in levels[:-1]:
        yield at & 1, below[at ^ 1] if at ^ 1 < len(below) else ""
        at >>= 1


@pytest.mark.parametrize("levels", [12, 2])  # the second needs several rounds of builders
def test_proofs_equal_those_of_a_tree_built_in_memory(spark, levels):
    rng = random.Random(2)
    sizes = {None: 1, "": 2, "de": 21, "en": 65, "é": 3, "z": 16, "\U0001f600": 5, "ﬁ": 1}
    rows = [(i, lang, rng.choice([None, 0, 12]), rng.choice([None, "", "añ\n"])) for i, lang in enumerate(x for x in sizes for _ in range(sizes[x]))]
    rows += [(None, "en", 3, "no id"), (5, "en", 1, "twice"), (5, "en", 1, "twice")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, lang string, n_chars int, text string").withColumn("digest", F.lit("extra")).withColumn("tree", F.lit(1))
    columns = lambda n_chars: record_digest(F.col("doc_id"), F.col("lang"), n_chars, F.col("text"))
    claimed = F.when(F.col("doc_id") % 3 == 0, columns(F.col("n_chars") + 1))
    got = prove_records(table, "lang", "doc_id", columns(F.col("n_chars")), claimed, levels)

    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda row: _hex("".join(map(field, row)))
    trees = []
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted((row for row in rows if row[1] == lang), key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        trees.append((own, _levels([leaf(row) for row in own])))
    top = _levels([levels[-1][0] for _, levels in trees])
    want = []
    for rank, (own, below) in enumerate(trees):
        for at, row in enumerate(own):
            path = [*_path(below, at), *_path(top, rank)]
            changed = row[0] is not None and row[0] % 3 == 0 and row[2] is not None
            folded = leaf((*row[:2], row[2] + 1, row[3])) if changed else leaf(row)
            for right, sibling in path:
                folded = _hex(sibling + folded if right else folded + sibling)
            want.append((row[0], leaf(row), below[-1][0], top[-1][0], _hex("".join(s for _, s in path)), folded, not changed))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert prove_records(table.limit(0), "lang", "doc_id", columns(F.col("n_chars"))).count() == 0


def test_log_places_are_those_of_a_postorder_walk():
    for leaves in range(1, 40):
        nodes = [(min((number + 1) << level, leaves) - 1, level) for level in range((leaves - 1).bit_length() + 1) for number in range(-(-leaves // (1 << level)))]
        assert [log_place(*node) for node in sorted(nodes)] == list(range(len(nodes)))


def test_infilling_examples_are_cut_at_lines_and_give_the_text_back(spark):
    rng = random.Random(3)
    line = lambda: "".join(rng.choice("ab é\r <P") for _ in range(rng.choice([0, 3, 40]))).replace("<P>", "")
    rows = [(i, "\n".join(line() for _ in range(rng.choice([1, 2, 9, 60])))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "\n"), (103, "a\n<S>"), (104, "x" * 1000), (None, "no id\n" * 5), (3, "twice\n"), (3, "twice\n")]
    want = []
    for doc_id, text in rows:
        text = text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = _hex(f"7:{'' if doc_id is None else doc_id}")
        h = [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            form, output, chars = "plain", text, (None, None)
        else:
            form = "spm" if h[3] % 100 < 50 else "psm"
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
            chars = len(prefix), len(middle)
        want.append((doc_id, len(units), form, *chars, _hex(output), _hex(text)))
    for size in (7, 1 << 13):  # pieces that are shorter than lines, and whole sections
        got = example_digests(fill_in_middle(_documents(spark, rows), FillInMiddle(rate=90, piece_chars=size)))
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert {row[2] for row in want} == {"plain", "psm", "spm"}
    assert example_digests(fill_in_middle(_documents(spark, []))).count() == 0
