"""Document operators against plain recounts over small, made-up documents."""

from __future__ import annotations

import random
import re

from faregate.llm.decontamination import contamination, drop_contaminated
from faregate.llm.importance_sampling import ImportanceSampler, keep_resampled, resample
from faregate.llm.line_dedup import dedup_lines
from faregate.llm.ngram_join import JaccardJoin, jaccard_join, keep_one_per_group

WORDS = [a + b for a in "bdfgklmnprst" for b in ("an", "en", "ir", "os", "ul", "é")]


def _table(spark, rows):
    """Documents with extra columns whose names operators might use themselves."""
    schema = "doc_id long, text string, lang string, row int, words int, repeats int, found int, bucket int, wanted int, component int"
    return spark.createDataFrame([(*row, "en", 1, 2, 3, 4, 5, 6, 7) for row in rows], schema)


def _text(rng, size):
    return " ".join(rng.choice(WORDS) for _ in range(size))


def _grams(text, size=5):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _similar_texts():
    rng = random.Random(4)
    rows = [(i, _text(rng, rng.choice([3, 20, 60, 200]))) for i in range(60)]
    base = _text(rng, 120)
    for i in range(100, 140):  # a chain of ever more edits: not all are alike
        words = base.split()
        words[rng.randrange(len(words))] = rng.choice(WORDS)
        base = " ".join(words)
        rows.append((i, base))
    rows += [(200, base), (201, base.upper().replace("É", "é")), (202, None), (203, ""), (204, " \n!"), (205, None), (206, "One"), (207, "one!")]
    return rows


def test_jaccard_join_finds_what_comparing_all_pairs_finds(spark):
    rows = _similar_texts()
    sets = {key: _grams(text) for key, text in rows}
    near = {
        key: {other for other in sets if other != key and own and sets[other] and len(own & sets[other]) >= 0.8 * len(own | sets[other])}
        for key, own in sets.items()
    }
    for spec in (JaccardJoin(), JaccardJoin(block_docs=8)):  # the second splits the large group into blocks
        got = {row["doc_id"]: row for row in jaccard_join(_table(spark, rows), spec).collect()}
        assert {key: row["links"] for key, row in got.items()} == {key: len(others) for key, others in near.items()}
        for key in sets:
            group, front = {key}, [key]
            while front:
                front = [x for y in front for x in near[y] if x not in group and not group.add(x)]
            assert got[key]["group_id"] == min(group)
            assert got[key]["copy_id"] == min([key] + [o for o in near[key] if sets[o] == sets[key]])


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d e f g"), (3, "A b, c d e f g"), (9, "x y z"), (11, None), (12, "")]
    kept = keep_one_per_group(_table(spark, rows))
    assert sorted(row["doc_id"] for row in kept.collect()) == [3, 9, 11, 12]
    assert kept.columns == _table(spark, rows).columns
    assert keep_one_per_group(_table(spark, rows).limit(0)).count() == 0


def test_banding_reaches_the_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = JaccardJoin(similarity=similarity, max_hashes=512).banding()
        assert 1 - (1 - similarity**rows) ** bands >= 0.995 and bands * rows <= 512


def _edits(a, b):
    """Words to add, leave out or replace to turn one list of words into the other."""
    row = list(range(len(b) + 1))
    for i, word in enumerate(a, 1):
        last, row = row, [i]
        for j, other in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (word != other)))
    return row[-1]


def test_repeated_lines_go_and_the_earliest_stays(spark):
    rng = random.Random(8)
    lines = [_text(rng, rng.choice([1, 2, 9, 10, 11, 30, 65])) for _ in range(40)]
    for _ in range(240):
        words = rng.choice(lines).split() or ['an']
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], [rng.choice(WORDS)], [words[at], rng.choice(WORDS)], [words[at]]])
        lines.append(" ".join(words))
    docs = [(i, "\n".join(rng.choice([*lines, "", "  "]) for _ in range(rng.randrange(1, 9)))) for i in range(60)]
    got = {row["doc_id"]: row for row in dedup_lines(_table(spark, docs)).collect()}
    # A dropped line still counts as an earlier line for those behind it.
    everything, want = [], {}
    for key, text in docs:
        kept = []
        for line in text.split("\n"):
            words = line.strip().split(" ")
            repeats = line.strip() and any(
                abs(len(words) - len(other)) <= min(len(words), len(other)) // 10 >= _edits(words, other) for other in everything
            )
            if not repeats:
                kept.append(line)
            if line.strip():
                everything.append(words)
        if len(kept) == len(text.split("\n")) or "".join(kept).strip():
            want[key] = "\n".join(kept)
    assert {key: row["text"] for key, row in got.items()} == want


def test_longer_lines_may_differ_by_more_words(spark):
    rng = random.Random(3)
    line = _text(rng, 60).split()
    six, seven = ([f"new{i}" if i % 8 == 0 and i < 8 * n else word for i, word in enumerate(line)] for n in (6, 7))
    moved = ["new", *line[:20], *line[22:50], "new", "new", *line[50:]]
    texts = [" ".join(words) for words in (line, six, moved, [*line[:30], *_text(rng, 30).split()], seven)]
    got = {row["doc_id"] for row in dedup_lines(_table(spark, list(enumerate(texts)))).collect()}
    assert got == {0, 3}  # the last line is seven words from the first, but one from the second


def test_near_lines_are_found_wherever_their_edits_are(spark):
    rng = random.Random(5)
    texts, copies = [], []
    for number in range(1500):
        size = rng.randrange(20, 60)
        line = [f"w{number}x{at}" for at in range(size)]
        copy, start = list(line), rng.randrange(8)
        for edit in range(size // 10):  # in pairs side by side
            copy[start + edit // 2 * 16 + edit % 2] = f"new{number}x{edit}"
        texts.append(" ".join(line))
        copies.append(" ".join(copy))
    got = {row["doc_id"] for row in dedup_lines(_table(spark, list(enumerate([*texts, *copies])))).collect()}
    assert got == set(range(len(texts)))


def test_line_dedup_leaves_texts_without_lines_alone(spark):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "same"), (5, "same"), (None, "same"), (6, "other\nsame ")]
    got = {row["doc_id"]: row["text"] for row in dedup_lines(_table(spark, rows)).collect()}
    assert got == {1: None, 2: "", 3: " \n ", 4: "same", None: "same", 6: "other"}
    assert dedup_lines(_table(spark, rows).limit(0)).count() == 0


def _passages(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_contamination_equals_a_word_by_word_search(spark):
    rng = random.Random(2)
    items = [(i, _text(rng, size)) for i, size in enumerate([30, 10, 12, 3, 1, 10])] + [(8, None), (9, ""), (10, "")]
    items.append((12, items[0][1]))
    docs = []
    for i in range(60):
        words = _text(rng, rng.choice([0, 4, 50])).split()
        source = (items[rng.randrange(6)][1] or "").split()
        cut = rng.randrange(0, 4)
        words[len(words) // 2 : len(words) // 2] = source[cut : len(source) - rng.randrange(0, 4)] * rng.randrange(0, 3)
        docs.append((i, "-- ".join(words).upper().replace("É", "é")))
    docs += [(100, None), (101, ""), (101, "")]
    split = lambda text: [w for w in re.split(r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower()) if w]
    want = []
    for key, text in docs:
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            own = split(passage)
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if own and tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        want.append((key, len(words), len(hit), sorted(found), bool(hit)))
    got = [tuple(row) for row in contamination(_table(spark, docs), _passages(spark, items)).collect()]
    assert sorted(got) == sorted(want)


def test_many_benchmark_windows_are_joined_instead_of_sent_to_every_task(spark, monkeypatch):
    docs, items = [(1, "a b c d e f g h i j k"), (2, "b a")], [(1, "b c d e f g h i j k l"), (2, "a")]
    usual = contamination(_table(spark, docs), _passages(spark, items)).collect()
    monkeypatch.setattr("faregate.llm.decontamination.LARGEST_SET", 1)
    assert sorted(contamination(_table(spark, docs), _passages(spark, items)).collect()) == sorted(usual)
    assert [row["n_hit"] for row in sorted(usual)] == [11, 1]


def test_clean_documents_pass_decontamination(spark):
    docs = _table(spark, [(1, "some text"), (2, None), (3, "the whole item")])
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, _passages(spark, [(1, "whole item")])).collect()) == [1, 2]
    assert drop_contaminated(docs, _passages(spark, [])).count() == 3


def test_resampling_keeps_good_documents_and_rejects_junk_held_out(spark):
    rng = random.Random(1)
    good = {i: ". ".join(_text(rng, 9).capitalize() for _ in range(6)) for i in range(300)}
    junk = {i: "!! ".join(_text(rng, 30).upper().split()) for i in range(300, 400)}
    docs = [*good.items(), *junk.items(), (900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 400, 2)] + [(901, None, None)], "doc_id long, quality int, toxic int")
    kept = {row["doc_id"] for row in keep_resampled(_table(spark, docs), labels).collect()}
    held_out = set(range(1, 400, 2))
    assert len(kept & held_out & set(good)) >= 147 and not kept & held_out & set(junk) and not kept & {900, 901}


def test_short_junk_goes_even_where_long_good_texts_are_unusual(spark):
    rng = random.Random(1)
    unusual = [word[::-1] + "q" for word in WORDS]
    good = [(i, _text(rng, 60)) for i in range(200)]
    long = [(i, " ".join(rng.choice(unusual) for _ in range(1500))) for i in range(200, 240)]  # of these, every fourth is good
    junk = [(i, "!! ".join(_text(rng, 6).upper().split())) for i in range(300, 900)]
    docs = [*good, *long, *junk]
    labels = spark.createDataFrame([(i, int(i < 200 or (i < 240 and i % 4 == 0)), 0) for i, _ in docs], "doc_id long, quality int, toxic int")
    kept = {row["doc_id"] for row in keep_resampled(_table(spark, docs), labels).collect()}
    assert not kept & {i for i, _ in junk} and len(kept & {i for i, _ in good}) >= 198


def test_resampling_draws_the_share_asked_for(spark):
    rng = random.Random(1)
    docs = _table(spark, [(i, _text(rng, 20)) for i in range(50)])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    drawn = resample(docs, labels, ImportanceSampler(share=0.3))
    assert drawn.count() == 15 and drawn.count() == drawn.distinct().count()
    assert resample(docs, labels).count() == 50
    assert resample(docs.limit(0), labels).count() == 0


def test_contaminated_documents_without_an_id_go_too(spark):
    item = " ".join(f"word{i}" for i in range(12))
    docs = _table(spark, [(None, f"see {item}"), (None, "clean"), (1, item), (2, "clean"), (None, None)])
    left = drop_contaminated(docs, spark.createDataFrame([("a", item)], "item_id string, text string"))
    assert sorted(((row["doc_id"], row["text"]) for row in left.collect()), key=str) == sorted([(None, "clean"), (2, "clean"), (None, None)], key=str)
