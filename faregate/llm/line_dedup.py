"""Remove lines that an earlier line repeats, exactly or but for one word in ten."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from faregate.workspace import join_path, materialize, new_run_folder

#: For every so many words of a line, one may be added, left out or replaced in a repeat; shorter lines repeat only if equal.
NEAR_WORDS = 10

#: Most words of the runs by which near lines are found.
RUN_WORDS = 4

#: Rows of the table, sent to every task, that marks the lines to fetch: 64 marks in each.
MARKS = 1 << 18


def _place() -> Column:
    return F.struct("doc_id", "at")


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once per row, even where ``body`` uses it for every item of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _common_words(sizes: np.ndarray, near_words: int) -> np.ndarray:
    """Consecutive words, at least, that lines of these sizes have in common with any near line that is not longer.

    Edits cut the words left unedited into one piece more than there are edits. The
    fewest are left where a line is just long enough for one edit more.
    """

    def longest_piece(size: np.ndarray) -> np.ndarray:
        return -(-(size - size // near_words) // (size // near_words + 1))

    sizes = np.maximum(sizes, near_words)
    shortest = sizes - sizes // (near_words + 1)
    one_edit_more = np.minimum(-(-shortest // near_words) * near_words, sizes)
    return np.minimum(longest_piece(shortest), longest_piece(one_edit_more))


def _hashed_words(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word of ``text``: its bytes times powers by their place in the text, scaled back to the word's start."""
    powers, inverses = _powers(1 << len(text).bit_length())
    starts = np.concatenate([[0], ends[:-1]])
    return _mixed(np.add.reduceat(text * powers[: len(text)], starts) * inverses[starts])


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.full(count, number, np.uint64)) for number in (base, pow(base, -1, 1 << 64)))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _line_traits(lines: pa.Array, near_words: int) -> list[pa.Array]:
    """Size, odd words and runs of lines, each of which ends in a blank.

    The odd words are 64 bits, each telling whether an odd number of words hash to
    it: an edit turns over two of them at most.

    The runs are hashes of a few consecutive words: of every stretch as long as near
    lines surely have in common, the run whose hash is least. So near lines always
    share a run, wherever the edits are. Lines too short for an edit have none.
    """
    lines = lines.cast(pa.string())
    offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset : lines.offset + len(lines) + 1]
    text = np.frombuffer(lines.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    ends = np.flatnonzero(text == ord(" ")) + 1
    first = np.searchsorted(ends, offsets - offsets[0], "right")
    sizes = np.diff(first)
    words = _hashed_words(text, ends)
    odd = np.bitwise_xor.reduceat(np.uint64(1) << (words >> np.uint64(58)), first[:-1])

    length = min(RUN_WORDS, int(_common_words(np.array([near_words]), near_words)[0]))
    runs = np.zeros_like(words)
    for at in range(length):
        left = max(len(words) - at, 0)
        runs[:left] = _mixed(runs[:left] + words[at:])
    stretch = _common_words(sizes, near_words)
    starts = np.repeat(stretch - length + 1, sizes)
    least = runs.copy()
    for at in range(1, int(starts.max())):
        np.minimum(least[:-at], runs[at:], out=least[:-at], where=starts[:-at] > at)
    line = np.repeat(np.arange(len(sizes)), sizes)
    whole = (np.arange(len(words)) + np.repeat(stretch, sizes) <= first[1:][line]) & (sizes >= near_words)[line]
    least, line = least[whole], line[whole]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (line[1:] != line[:-1])
    counts = np.bincount(line[new], minlength=len(sizes))
    ends_of_runs = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return [pa.array(sizes, pa.int32()), pa.array(odd.view(np.int64)), pa.ListArray.from_arrays(ends_of_runs, least[new].view(np.int64))]


def _with_traits(lines: DataFrame, near_words: int) -> DataFrame:
    """``lines`` with ``size``, ``odd`` and ``runs`` in place of the text of ``line``."""

    def traits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                kept = [name for name in batch.schema.names if name != "line"]
                columns = [*(batch.column(name) for name in kept), *_line_traits(batch.column("line"), near_words)]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "size", "odd", "runs"])

    schema = StructType([field for field in lines.schema if field.name != "line"])
    schema = schema.add("size", IntegerType()).add("odd", LongType()).add("runs", ArrayType(LongType()))
    return lines.withColumn("line", F.concat("line", F.lit(" "))).mapInArrow(traits, schema)


def _characters(words: Column, seed: int) -> Column:
    """Each word as one character of 2^20, chosen by its hash, so that the distance of two such strings is that of the words."""
    character = lambda word: F.lpad(F.hex(F.pmod(F.hash(F.lit(seed), word), F.lit(1 << 20)) + 0x10000), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(words, character), "")), "UTF-32")


def _allowed(near_words: int) -> Column:
    return F.floor(F.least("a.size", "b.size") / near_words).cast("int")


def _may_be_near(near_words: int) -> Column:
    """Whether lines ``a`` and ``b`` may be near by their sizes and odd words."""
    allowed = _allowed(near_words)
    return (F.abs(F.col("a.size") - F.col("b.size")) <= allowed) & (F.bit_count(F.col("a.odd").bitwiseXOR(F.col("b.odd"))) <= allowed * 2)


def _within(near_words: int) -> Column:
    """Whether lines ``a`` and ``b`` are within the edits allowed. Two codings of the words make a chance match of characters harmless."""
    distance = lambda code: F.call_function("levenshtein", F.col(f"a.{code}"), F.col(f"b.{code}"), _allowed(near_words))
    return (distance("code") >= 0) & (distance("check") >= 0)


def _split_by_marks(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``keys`` may be in ``wanted``, and those whose keys are surely not.

    A table of ``MARKS`` rows, whatever the input, tells this to every task, so that
    only the first part needs to be shuffled to meet ``wanted``.
    """
    spot = lambda table: F.xxhash64(*(F.col(f"{table}.{key}") for key in keys))
    row = lambda table: spot(table).bitwiseAND(F.lit(MARKS - 1))
    bit = lambda table: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(spot(table), 58).cast("int"))
    marks = wanted.alias("wanted").groupBy(row("wanted").alias("mark")).agg(F.bit_or(bit("wanted")).alias("bits"))
    both = rows.alias("rows").join(F.broadcast(marks.alias("marks")), row("rows") == F.col("marks.mark"), "left")
    marked = F.coalesce(F.col("marks.bits").bitwiseAND(bit("rows")) != 0, F.lit(False))
    return both.where(marked).select("rows.*"), both.where(~marked).select("rows.*")


def _coded(places: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """``place`` of the lines at ``places``, with their words coded as characters."""
    wanted = places.select("place.*").distinct()
    fetched = _split_by_marks(lines, wanted, ["doc_id", "at"])[0].join(wanted, ["doc_id", "at"], "left_semi")
    words = fetched.groupBy("doc_id", "at").agg(F.split(F.any_value("line"), " ", -1).alias("words"))
    return materialize(words.select(_place().alias("place"), *(_characters(F.col("words"), seed).alias(code) for seed, code in ((1, "code"), (2, "check")))), path)


def _near_lines(lines: DataFrame, firsts: DataFrame, near_words: int, folder: str) -> DataFrame:
    """``place`` of the lines (``firsts``: all different) that are near an earlier one.

    Lines with a common run are compared: each first with the earliest line of
    every run, which settles large groups of near copies, and what is left with
    all earlier ones, until one is near. So no pairs are written within a group.
    """
    # Of the lines with a common run, only those next to one of about their size can be near another.
    by_size = Window.partitionBy("run").orderBy("size")
    runs = firsts.select("first.*", "size", F.explode("runs").alias("run")).repartition("run")
    met = runs.withColumn("shorter", F.lag("size").over(by_size)).withColumn("longer", F.lead("size").over(by_size))
    alike = (F.col("size") - F.col("shorter") <= F.floor(F.col("shorter") / near_words)) | (F.col("longer") - F.col("size") <= F.floor(F.col("size") / near_words))
    shared = materialize(met.where(alike).select("doc_id", "at", "run"), join_path(folder, "shared"))

    # Sizes of near lines are in the same band or in neighbouring ones, so a common run is compared band by band.
    band = F.floor(F.log("size") / math.log(1.0001 + 1 / near_words))
    traits = _split_by_marks(firsts.select("first.*", "size", "odd"), shared, ["doc_id", "at"])[0]
    sized = shared.distinct().join(traits, ["doc_id", "at"]).select("run", _place().alias("place"), "size", "odd", band.alias("band"))
    suspects = materialize(sized, join_path(folder, "suspects"))

    same = F.col("a.run") == F.col("b.run")
    later = (F.col("a.place") > F.col("b.place")) & _may_be_near(near_words)
    earliest = suspects.groupBy("run").agg(F.min(F.struct("place", "size", "odd")).alias("b"), F.count("*").alias("lines")).select("run", "b.*", "lines")
    met = suspects.alias("a").join(earliest.alias("b"), same & later)
    pairs = met.select(F.struct("a.place", "a.size").alias("a"), F.struct("b.place", "b.size").alias("b")).distinct()
    pairs = materialize(pairs, join_path(folder, "pairs"))
    codes = _coded(pairs.select(F.explode(F.array("a.place", "b.place")).alias("place")), lines, join_path(folder, "pair_codes"))
    with_code = lambda side: codes.select(F.col("place").alias(f"{side}_place"), F.struct("code", "check").alias(f"{side}_code"))
    both = pairs.join(with_code("a"), F.col("a.place") == F.col("a_place")).join(with_code("b"), F.col("b.place") == F.col("b_place"))
    sides = both.select(*(F.struct(f"{side}.place", f"{side}.size", f"{side}_code.code", f"{side}_code.check").alias(side) for side in "ab"))
    settled = materialize(sides.where(_within(near_words)).select("a.place").distinct(), join_path(folder, "settled"))

    same_band = same & (F.col("a.band") == F.col("b.band")) & later
    # The earliest lines have been compared with all others, so runs of two lines are done.
    behind = (F.col("b.lines") > 2) & (F.col("a.place") > F.col("b.place"))
    crowd = materialize(suspects.alias("a").join(earliest.alias("b"), same & behind).select("a.*"), join_path(folder, "crowd"))
    left = crowd.join(settled, "place", "left_anti")
    others = crowd.withColumn("band", F.explode(F.array(*(F.col("band") + step for step in (-1, 0, 1)))))
    left_near = materialize(left.alias("a").join(others.alias("b"), same_band, "left_semi"), join_path(folder, "left"))
    others_near = materialize(others.alias("b").join(left_near.alias("a"), same_band, "left_semi"), join_path(folder, "others"))
    codes = _coded(left_near.select("place").unionByName(others_near.select("place")), lines, join_path(folder, "left_codes"))
    near = left_near.join(codes, "place").alias("a").join(others_near.join(codes, "place").alias("b"), same_band & _within(near_words), "left_semi")
    return settled.unionByName(near.select("place").distinct())


def repeated_lines(docs: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """``doc_id`` and ``repeats``: the numbers (from 0) of the document's lines that repeat an earlier line.

    Lines come in the order of doc_id and line number. A line repeats an earlier
    one if both are equal but for outer blanks, or if one turns into the other by
    adding, leaving out or replacing at most one word for every ``near_words`` words
    of the shorter. Blank lines repeat nothing.

    Equal lines are first folded into one. Near lines are found by runs of words that
    they surely have in common, so none is missed. ``near_words`` is 2 at least, as
    lines that may differ in every word have nothing in common.
    """
    if near_words < 2:
        raise ValueError("near_words must be 2 or more")
    folder = new_run_folder(docs.sparkSession, "line_dedup")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    line = texts.select("doc_id", F.posexplode(_lines(F.col("text"))).alias("at", "line")).withColumn("line", F.trim("line")).where("line <> ''")
    hashed = line.select("doc_id", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), "line")
    coded = _with_traits(hashed, near_words).select(_place().alias("place"), "h1", "h2", F.struct("size", "odd", "runs").alias("traits"))
    folded = coded.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.any_value("traits").alias("traits"))
    firsts = materialize(folded.select("h1", "h2", "first", "last", "traits.*"), join_path(folder, "lines"))

    repeated = firsts.where("last > first").select("h1", "h2", "first")
    again = _split_by_marks(hashed.drop("line"), repeated, ["h1", "h2"])[0].join(repeated, ["h1", "h2"])
    equal = again.select(_place().alias("place"), "first").where("place > first").select("place")
    repeats = equal.unionByName(_near_lines(line, firsts, near_words, folder))
    return repeats.groupBy("place.doc_id").agg(F.collect_set("place.at").alias("repeats"))


def dedup_lines(docs: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line, with ``removed_lines`` added (or replaced).

    The earliest of all equal or nearly equal lines stays. A document left with no
    text but blanks is dropped; null, empty and blank texts stay as they are, as do
    rows without a doc_id. doc_id names one document: exact repeated rows of it
    lose the same lines. Other columns pass through unchanged.
    """
    found = materialize(repeated_lines(docs, near_words), join_path(new_run_folder(docs.sparkSession, "line_dedup"), "repeats"))
    touched, untouched = _split_by_marks(docs, found, ["doc_id"])
    repeats, text = F.col("found.repeats"), F.col("docs.text")
    kept = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), repeats)
    left = _with(_lines(text), lambda lines: F.array_join(F.transform(kept(lines), lambda at: F.get(lines, at)), "\n"))
    columns = {name: F.col(f"docs.`{name}`") for name in docs.columns}
    columns["text"] = F.when(repeats.isNull(), text).otherwise(left)
    columns["removed_lines"] = F.coalesce(F.size(repeats), F.lit(0))
    joined = touched.alias("docs").join(found.hint("shuffle_hash").alias("found"), F.col("docs.doc_id") == F.col("found.doc_id"), "left")
    fewer = joined.select(*(column.alias(name) for name, column in columns.items())).where("removed_lines = 0 or text rlike '[^ \\n]'")
    return fewer.unionByName(untouched.withColumn("removed_lines", F.lit(0)))
