"""Write conversations as training text with a loss mask, a whole batch of turns at a time.

Each turn becomes ``<|im_start|>role``, a line feed, its text and ``<|im_end|>``
with a line feed. ``<|`` inside a role or text gets a backslash between the two
characters (one more if there are some already), so control strings in a text
stay text and can be restored exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = [b"<|im_start|>", b"\n", b"<|im_end|>\n"]
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(values: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(values, r"<(\\*)\|", r"<\1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    """Roles stand on one line: a percent sign and a line feed are written as %25 and %0A."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "%", "%25"), "\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def _bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Data, start and length of each value."""
    values = values.cast(pa.large_string())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data, offsets[:-1], np.diff(offsets)


def assemble(turns: pa.Table) -> pa.Table:
    """Formatted text of consecutive conversations: ``conv_id``, ``text`` and ``loss`` (byte spans to learn from).

    Every turn has five segments. Their lengths give each segment's place in the
    result, and one indexed copy fills the result's buffer from all sources.
    """
    ids = turns.column("conv_id").combine_chunks()
    roles, texts = (pc.fill_null(turns.column(name).combine_chunks(), "") for name in ("role", "text"))
    answers = pc.equal(roles, "assistant").to_numpy(zero_copy_only=False)
    role_data, role_starts, role_sizes = _bytes_of(_escape_role(roles))
    text_data, text_starts, text_sizes = _bytes_of(escape(texts))
    marks = np.frombuffer(b"".join(MARKS), np.uint8)
    mark_starts = np.cumsum([0, *map(len, MARKS)])
    sources = np.concatenate([marks, role_data, text_data])
    starts = np.empty((len(ids), 5), np.int64)
    sizes = np.empty((len(ids), 5), np.int64)
    starts[:, 0::2], sizes[:, 0::2] = mark_starts[:3], [len(mark) for mark in MARKS]
    starts[:, 1], sizes[:, 1] = role_starts + len(marks), role_sizes
    starts[:, 3], sizes[:, 3] = text_starts + len(marks) + len(role_data), text_sizes
    ends = np.cumsum(sizes.ravel())
    places = ends - sizes.ravel()
    size = int(ends[-1])
    buffer = pa.allocate_buffer(size)
    np.take(sources, np.repeat(starts.ravel() - places, sizes.ravel()) + np.arange(size), out=np.frombuffer(buffer, np.uint8))
    codes = pc.fill_null(pc.dictionary_encode(ids, null_encoding="encode").indices, -1).to_numpy()
    first = np.flatnonzero(np.diff(codes, prepend=codes[0] - 1))
    turn_starts = places.reshape(-1, 5)
    bounds = np.append(turn_starts[first, 0], size)
    text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int64).tobytes()), buffer)
    owner = np.searchsorted(first, np.flatnonzero(answers), side="right") - 1
    spans = np.stack([turn_starts[answers, 3], turn_starts[answers, 3] + text_sizes[answers]], 1) - bounds[owner][:, None]
    pairs = pa.StructArray.from_arrays([pa.array(spans[:, 0]), pa.array(spans[:, 1])], ["start", "end"])
    per_conversation = np.searchsorted(owner, np.arange(len(first) + 1))
    loss = pa.ListArray.from_arrays(pa.array(per_conversation, pa.int32()), pairs)
    return pa.table({"conv_id": ids.take(pa.array(first)), "text": text, "loss": loss})


def format_conversations(turns: DataFrame, part_bytes: int = 64_000_000) -> DataFrame:
    """``conv_id``, ``part``, ``text`` and ``loss`` (spans of assistant texts in the UTF-8 of ``text``).

    Turns stand in the order of ``turn``, ties by role and text, nulls first. A
    null role or text counts as empty; rows without a conv_id form one
    conversation; repeated rows are repeated turns; other columns are ignored. A
    conversation is one row (part 0) unless its text passes ``part_bytes``: it then
    goes on in further parts, so no task holds more than about one part.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, part, last = None, 0, None

        def flush(table: pa.Table) -> Iterator[pa.RecordBatch]:
            nonlocal part, last
            if not len(table):
                return
            done = assemble(table)
            names = done.column("conv_id").to_pylist()
            part = part + 1 if last == (names[0],) else 0
            numbers = [part] + [0] * (len(names) - 1)
            part, last = numbers[-1], (names[-1],)
            done = done.add_column(1, "part", pa.array(numbers, pa.int32())).set_column(2, "text", done.column("text").cast(pa.string()))
            yield from done.to_batches()

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            codes = pc.fill_null(pc.dictionary_encode(table.column("conv_id").combine_chunks(), null_encoding="encode").indices, -1)
            open_from = int(np.flatnonzero(codes.to_numpy() == codes[-1].as_py())[0])
            if table.slice(open_from).nbytes >= part_bytes:
                open_from = len(table)
            yield from flush(table.slice(0, open_from))
            waiting = table.slice(open_from) if open_from < len(table) else None
        if waiting is not None:
            yield from flush(waiting)

    ordered = (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    return ordered.mapInArrow(assembled, f"conv_id {kind}, part int, text string, loss array<struct<start: bigint, end: bigint>>")


def parse_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns that a formatted text holds."""
    return [(_unescape_role(role), unescape(content)) for role, content in TURN.findall(text)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: what turns they hold and what their loss mask covers.

    ``turns_sha256`` is over role, line feed, text, line feed of every turn.
    ``loss_chars`` and ``loss_sha256`` are over the texts under the mask.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["part"] == 0:
                    if state:
                        done.append(state)
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse_turns(row["text"]):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                data = row["text"].encode()
                for span in row["loss"]:
                    text = unescape(data[span["start"] : span["end"]].decode())
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(row["text"])
            yield from _rows(done)
        yield from _rows([state] if state else [])

    def _rows(done: list) -> Iterator[pa.RecordBatch]:
        if done:
            rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in state] for state in done]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows])

    schema = f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    together = formatted.repartition(F.col("conv_id")).sortWithinPartitions("conv_id", "part")
    return together.mapInArrow(digest, schema)
