"""Byte-pair encoding as a stream: tokens leave as soon as no later text can change them.

Merges apply in the order of the merge list. Text that arrives later can undo a
merge only through a chain of ever later merges, each reaching further back. The
longest such chain of a merge list is its sufficient lookahead: tokens that end
further back than this from the newest symbol are final. A word is therefore
encoded with memory for the lookahead and one block, however long it is.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in kept else next(spare)) for byte in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[int, int, int]], sizes: dict[int, int]) -> int:
    """How many symbols before the end of a text may still change their tokens when more text follows.

    ``merges`` holds (left, right, result) in merge order, ``sizes`` the symbols in
    each token. A change starts at the end of the text. A merge carries it on to
    the start of its left part if its right part begins where the change stood,
    that is, begins with a token whose merge brought the change there.
    """
    reach: dict[int, int] = {}  # by left part: how far back a change has come when it stands at its start
    first_part: dict[int, int] = {}
    longest = 0
    for left, right, result in merges:
        before, part = 0, right
        while part is not None:
            before = max(before, reach.get(part, 0))
            part = first_part.get(part)
        back = before + sizes[left]
        first_part.setdefault(result, left)
        reach[left] = max(reach.get(left, 0), back)
        longest = max(longest, back)
    return longest


class MergeTable:
    """The merge rules of a vocabulary over single symbols, with their sufficient lookahead."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end_mark: str):
        self.rules: dict[tuple[int, int], int] = {}  # the rule's rank, then 32 bits for the token it makes
        sizes: dict[int, int] = {}
        triples = []
        size = lambda token: len(token.removesuffix(end_mark)) if end_mark else len(token)
        for rank, (left, right) in enumerate(merges):
            triple = vocabulary[left], vocabulary[right], vocabulary[left + right]
            sizes.update({triple[0]: size(left), triple[1]: size(right), triple[2]: size(left + right)})
            self.rules.setdefault(triple[:2], rank << 32 | triple[2])
            triples.append(triple)
        self.sizes = sizes
        self.lookahead = sufficient_lookahead(triples, sizes)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply all merges: the earliest rule first, and of its places the leftmost."""
        rule_of, none = self.rules.get, 1 << 62
        ranks = [rule_of(pair, none) for pair in zip(symbols, symbols[1:], strict=False)]
        while ranks and (best := min(ranks)) != none:
            at = ranks.index(best)
            token = best & 0xFFFFFFFF
            symbols[at : at + 2] = [token]
            del ranks[at]
            if at:
                ranks[at - 1] = rule_of((symbols[at - 1], token), none)
            if at < len(ranks):
                ranks[at] = rule_of((token, symbols[at + 1]), none)
        return symbols


class WordTransducer:
    """Encode one word whose symbols arrive piece by piece."""

    def __init__(self, table: MergeTable, block: int = 64):
        self.table, self.block, self.waiting = table, block, []

    def feed(self, symbols: list[int]) -> list[int]:
        """Take symbols; return the tokens that have become final."""
        final = []
        for at in range(0, len(symbols), self.block):
            self.waiting += symbols[at : at + self.block]
            if len(self.waiting) >= self.table.lookahead + self.block:
                settled = len(self.waiting) - self.table.lookahead
                end = 0
                for token in self.table.merge(self.waiting[:]):
                    size = self.table.sizes.get(token, 1)
                    if end + size > settled:
                        break
                    end += size
                    final.append(token)
                self.waiting = self.waiting[end:]
        return final

    def finish(self) -> list[int]:
        """The tokens still waiting for more text."""
        rest, self.waiting = self.table.merge(self.waiting), []
        return rest


class _WordMemory(dict):
    """Ids, as bytes of 32 bits each, of words and of runs of words without blanks; emptied at a fixed number."""

    def __init__(self, words, encode, limit: int):
        super().__init__()
        self.words, self.encode, self.limit = words, encode, limit

    def __missing__(self, run: str) -> bytes:
        words = self.words(run)
        if words == [run]:
            ids = array("I", self.encode(run)).tobytes()
        else:
            ids = b"".join(map(self.__getitem__, words))
        if len(run) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[run] = ids
        return ids


class TokenDecoder:
    """Turn ids back into text, holding at most the bytes of one unfinished character.

    ``pieces`` has the bytes of each token, behind the separator that stands before all but the first.
    """

    def __init__(self, pieces: pa.BinaryArray, separator: bytes):
        self.pieces, self.skip = pieces, len(separator)
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes) -> str:
        """Take ids as little-endian 32-bit integers; return the characters they complete."""
        if not ids:
            return ""
        numbers = pa.Array.from_buffers(pa.uint32(), len(ids) // 4, [None, pa.py_buffer(ids)])
        data = memoryview(self.pieces.take(numbers).buffers()[2])[self.skip :]
        self.skip = 0
        return self.characters.decode(data)

    def finish(self) -> str:
        return self.characters.decode(b"", True)


class TextEncoder:
    """Encode whole texts as the vocabulary file defines: special strings, normalised words, merges."""

    #: First and last characters of the ranges that are normalised and split here. A text with any other
    #: character, or a control character that only some call a blank, goes through the tokenizers library's own
    #: steps, which know every script but take longer.
    COMMON = ((0x00, 0x1B), (0x20, 0x17F), (0x1E00, 0x1EFF), (0x2010, 0x2027), (0x2030, 0x205E), (0x20A0, 0x20BF))

    def __init__(self, path: str, segment: int = 1 << 16, words_kept: int = 600_000):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.vocabulary = model["vocab"]
        self.end_mark = model["end_of_word_suffix"] or ""
        self.table = MergeTable(self.vocabulary, [tuple(m) for m in model["merges"]], self.end_mark)
        self.symbols = byte_alphabet()
        self.inner = [self.vocabulary[symbol] for symbol in self.symbols]
        self.last = [self.vocabulary[symbol + self.end_mark] for symbol in self.symbols]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, kinds in ((r"\p{L}", "L"), (r"\p{N}", "N"), (r"\s", "Z")):
            split = split.replace(name, self._characters(kinds))
        self.words = re.compile(split)
        self.rare = re.compile("[^" + "".join(f"{chr(a)}-{chr(b)}" for a, b in self.COMMON) + "]")
        self.marks = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))))
        self.library = Tokenizer.from_file(path)
        self.splitter = self.library.pre_tokenizer[0]
        self.segment = segment
        self.runs = _WordMemory(self.words.findall, self._encode_word, words_kept)
        self.whole_words = _WordMemory(lambda word: [word], self._encode_word, words_kept)
        names = {**self.vocabulary, **self.special}
        self.names = [b""] * (max(names.values()) + 1)
        for name, number in names.items():
            self.names[number] = name.encode()
        self.spaced_names = pa.array([b" " + name for name in self.names], pa.binary())

    def _characters(self, kind: str) -> str:
        """The common characters of a Unicode category, to stand in a pattern's brackets; Z also takes control blanks."""
        blanks = "\t\n\v\f\r\x85" if kind == "Z" else ""
        found = (chr(c) for first, last in self.COMMON for c in range(first, last + 1))
        return "".join(re.escape(c) for c in found if unicodedata.category(c)[0] == kind or c in blanks)

    def _encode_word(self, word: str) -> list[int]:
        data = word.encode()
        transducer, ids = WordTransducer(self.table), []
        for at in range(0, len(data), 4096):
            symbols = [self.inner[b] for b in data[at : at + 4096]]
            if at + 4096 >= len(data):
                symbols[-1] = self.last[data[-1]]
            ids += transducer.feed(symbols)
        return ids + transducer.finish()

    def _segments(self, text: str) -> Iterator[str]:
        """Pieces of about ``segment`` characters, cut before white space, where words end and accents do not combine."""
        at = 0
        while at < len(text):
            end = at + self.segment
            while end < len(text) and not text[end].isspace():
                end += 1
            yield text[at:end]
            at = end

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of the text as little-endian unsigned 32-bit integers, a segment at a time."""
        at = 0
        for mark in self.marks.finditer(text):
            yield from self._plain(text[at : mark.start()])
            yield self.special[mark.group()].to_bytes(4, "little")
            at = mark.end()
        yield from self._plain(text[at:] if at else text)

    def _plain(self, text: str) -> Iterator[bytes]:
        for segment in self._segments(text):
            if self.rare.search(segment):
                words = self.splitter.pre_tokenize_str(self.library.normalizer.normalize_str(segment))
                yield b"".join(self.whole_words[word] for word, _ in words)
            else:
                yield b"".join(map(self.runs.__getitem__, unicodedata.normalize("NFC", segment).lower().split()))

    def decoder(self) -> TokenDecoder:
        """Writes token names with blanks between them, as a vocabulary file without a decoder defines."""
        return TokenDecoder(self.spaced_names, b" ")

    def text_decoder(self) -> TokenDecoder:
        """Writes the encoded text itself: the bytes behind the token names, and a blank where a word ends."""
        values = {symbol: byte for byte, symbol in enumerate(self.symbols)}
        ends = self.end_mark.encode()
        pieces = [
            name if number in self.special.values()
            else bytes(values[c] for c in name.removesuffix(ends).decode()) + (b" " if name.endswith(ends) else b"")
            for number, name in enumerate(self.names)
        ]
        return TokenDecoder(pa.array(pieces, pa.binary()), b"")


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, kept for the life of a worker process."""
    return TextEncoder(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, vocabulary: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``, ``ids``.

    ``ids`` (array of int) is left out if ``keep_ids`` is false. ``ids_sha256`` is
    over the ids as little-endian unsigned 32-bit integers, ``decoded_sha256`` over
    the UTF-8 of the decoded text. A null text counts as empty. Each row is
    independent, so nulls, repeats and other columns change nothing.
    """
    path = vocabulary or default_vocabulary()
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * keep_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                rows = [_encoded(encoder, text.as_py() or "", keep_ids) for text in part.column("text")]
                counts, ids, texts, lists = zip(*rows, strict=True)
                columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids), pa.array(texts)]
                if keep_ids:
                    flat = pa.Array.from_buffers(pa.int32(), sum(counts), [None, pa.py_buffer(b"".join(lists))])
                    ends = pa.array([0, *_running(counts)], pa.int32())
                    columns.append(pa.ListArray.from_arrays(ends, flat))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def _running(counts: Iterable[int]) -> Iterator[int]:
    total = 0
    for count in counts:
        total += count
        yield total


def _encoded(encoder: TextEncoder, text: str, keep_ids: bool) -> tuple[int, str, str, bytes]:
    ids_hash, text_hash, decoder = hashlib.sha256(), hashlib.sha256(), encoder.decoder()
    size, kept = 0, []
    for data in encoder.encode(text):
        if data:
            size += len(data) // 4
            ids_hash.update(data)
            text_hash.update(decoder.feed(data).encode())
            if keep_ids:
                kept.append(data)
    text_hash.update(decoder.finish().encode())
    return size, ids_hash.hexdigest(), text_hash.hexdigest(), b"".join(kept)
