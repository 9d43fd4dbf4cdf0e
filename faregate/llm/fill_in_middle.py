"""Turn texts into fill-in-the-middle examples: prefix, suffix and then the middle to be written.

Texts travel in pieces, keyed by document and by the piece's place in the output.
Sorted within its partition, a document's output passes as a stream. The output
is then cut at its marks alone, and its pieces are sorted once more to give the
text back. A document of any length is held only piece by piece after the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Sections in the order of each form's output. The text itself has prefix, middle, suffix.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
SOURCE_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}


@dataclass(frozen=True)
class FillInMiddle:
    """Percentage of texts to transform, of those the percentage that put the suffix first, and the seed."""

    rate: int = 100
    suffix_first: int = 50
    seed: int = 7
    piece_chars: int = 1 << 13

    def draws(self, doc_id: Any) -> list[int]:
        """Four random numbers that depend on the seed and the document alone."""
        digest = sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        return [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]


def _after_lines(text: str, lines: int) -> int:
    """Where the first so many lines of a text end."""
    parts = text.split("\n", lines)
    return len(text) - len(parts[-1]) if len(parts) > lines else len(text)


def _example(doc_id: Any, text: str, spec: FillInMiddle) -> tuple[int, str, list[tuple[str, str]]]:
    """Number of lines, form, and marks with their sections in output order."""
    lines = text.count("\n") + (not text.endswith("\n") and text != "")
    first, second, chosen, order = spec.draws(doc_id)
    if not text or any(mark in text for mark in SOURCE_ORDER) or chosen % 100 >= spec.rate:
        return lines, "plain", [("", text)]
    start, end = sorted((_after_lines(text, first % (lines + 1)), _after_lines(text, second % (lines + 1))))
    sections = {PREFIX: text[:start], MIDDLE: text[start:end], SUFFIX: text[end:]}
    form = "spm" if order % 100 < spec.suffix_first else "psm"
    return lines, form, [(mark, sections[mark]) for mark in FORMS[form]]


def _pieces(batches: Iterator[pa.RecordBatch], spec: FillInMiddle) -> Iterator[pa.RecordBatch]:
    """Pieces of the output in order. The first of a document also says how it was cut."""
    kind = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])
    for batch in batches:
        rows: dict[str, list] = {"row": [], "at": [], "piece": [], "cut": [], "source": []}

        def batch_of(rows: dict[str, list], ids: pa.Array = batch.column("doc_id")) -> pa.RecordBatch:
            columns = [
                pa.array(rows["row"], pa.int64()), ids.take(pa.array(rows["source"], pa.int64())), pa.array(rows["at"], pa.int64()),
                pa.array(rows["cut"], kind), pa.array(rows["piece"], pa.string()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "at", "cut", "piece"])

        size = 0
        for source, (row, doc_id, text) in enumerate(zip(*(batch.column(name) for name in ("row", "doc_id", "text")), strict=True)):
            lines, form, parts = _example(doc_id.as_py(), text.as_py() or "", spec)
            chars = {mark: len(section) for mark, section in parts}
            cut, at = {"n": lines, "form": form, "prefix_chars": chars.get(PREFIX), "middle_chars": chars.get(MIDDLE)}, 0
            for mark, section in parts:
                for start in range(0, max(1, len(section)), spec.piece_chars):
                    piece = section[start : start + spec.piece_chars]
                    rows["row"].append(row.as_py())
                    rows["source"].append(source)
                    rows["at"].append(at)
                    rows["cut"].append(None if at else cut)
                    rows["piece"].append(piece if start else mark + piece)
                    at, size = at + 1, size + len(piece)
                    if size > 1 << 22:
                        yield batch_of(rows)
                        rows, size = {name: [] for name in rows}, 0
        if rows["row"]:
            yield batch_of(rows)


def fill_in_middle(docs: DataFrame, spec: FillInMiddle | None = None) -> DataFrame:
    """The examples in pieces: ``row``, ``doc_id``, ``at``, ``cut`` and ``piece``, in order within each partition.

    A text is cut before two of its lines (or at an end), drawn for its doc_id. It
    stays plain where it is null, empty or contains a mark, or where it was not chosen.
    ``row`` numbers the rows of ``docs``, so repeated ids are examples of their own; a null
    doc_id is drawn like an empty one. ``cut`` (first piece only) holds ``n`` (lines), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain). Other columns are ignored.

    The pieces of an example, joined in the order of ``at``, are its text.
    """
    spec = spec or FillInMiddle()
    kind = docs.schema["doc_id"].dataType.simpleString()
    cut = "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    pieces = rows.mapInArrow(lambda batches: _pieces(batches, spec), f"row bigint, doc_id {kind}, at bigint, cut {cut}, piece string")
    return pieces.repartition("row").sortWithinPartitions("row", "at")


def _streamed(batches: Iterator[pa.RecordBatch], digest_name: str, reorder: Callable[[str, str, str], tuple[int, str]] | None) -> Iterator[pa.RecordBatch]:
    """Pass pieces on; after the last piece of a row comes one more, with the digest of all of them.

    With ``reorder`` each piece goes out with its section and without its mark; else only digests do.
    """
    head, digest, section, form = None, None, 0, ""
    names = ["row", "doc_id", "section", "at", "cut", "piece", "output_sha256", "restored_sha256"]
    schema = None

    def closing() -> dict[str, Any]:
        return head | {"section": -1, "at": -1, "piece": None, digest_name: digest.hexdigest()}

    for batch in batches:
        if schema is None:
            types = {field.name: field.type for field in batch.schema}
            fixed = {"section": pa.int32(), "output_sha256": pa.string(), "restored_sha256": pa.string()}
            schema = pa.schema([(name, types.get(name, fixed.get(name))) for name in names])
        out = []
        for entry in batch.to_pylist():
            if head is None or entry["row"] != head["row"]:
                if head is not None:
                    out.append(closing())
                head, digest, section = entry, sha256(), 0
                form = entry["cut"]["form"]
            if entry["piece"] is not None:
                digest.update(entry["piece"].encode())
                if reorder:
                    section, text = reorder(form, entry["piece"], section)
                    out.append({"row": entry["row"], "section": section, "at": entry["at"], "piece": text})
        yield pa.RecordBatch.from_pylist(out, schema)
    if head is not None:
        yield pa.RecordBatch.from_pylist([closing()], schema)


def _cut_at_marks(form: str, piece: str, section: int) -> tuple[int, str]:
    """Section of the source text that a piece of output belongs to, and the piece without its mark."""
    mark = piece[: len(PREFIX)]
    if form == "plain" or mark not in SOURCE_ORDER:
        return section, piece
    return SOURCE_ORDER[mark], piece[len(mark) :]


def example_digests(pieces: DataFrame) -> DataFrame:
    """One row per example: ``doc_id``, how it was cut, ``output_sha256`` and ``restored_sha256``.

    The second digest is that of the source text, rebuilt from the output and its form.
    ``pieces`` are those of ``fill_in_middle``, still in its partitions.
    """
    kinds = {name: pieces.schema[name].dataType.simpleString() for name in ("doc_id", "cut")}
    schema = f"row bigint, doc_id {kinds['doc_id']}, section int, at bigint, cut {kinds['cut']}, piece string, output_sha256 string, restored_sha256 string"
    written = pieces.mapInArrow(lambda batches: _streamed(batches, "output_sha256", _cut_at_marks), schema)
    restored = written.sortWithinPartitions("row", "section", "at").mapInArrow(lambda batches: _streamed(batches, "restored_sha256", None), schema)
    return restored.select("doc_id", "cut.*", "output_sha256", "restored_sha256")
