"""Word and word n-gram hashes of whole Arrow batches, computed in numpy.

A word is a run of ASCII letters and digits or of bytes above ASCII, with A-Z
lower-cased. Hashes are 64 bits wide. No per-word Python code runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 21
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_values() -> np.ndarray:
    """A random value per byte: 0 for separators, equal for both cases of a letter."""
    values = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    for byte in range(128):
        if not chr(byte).isalnum():
            values[byte] = 0
    return values


_VALUES = _byte_values()
#: Tells every byte apart; words end at ASCII white space only.
EXACT = np.random.default_rng(19).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
EXACT[[9, 10, 11, 12, 13, 32]] = 0
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, for at least ``size`` positions."""
    size = max(size, PIECE_BYTES)
    if not _powers or max(_powers) < size:
        _powers.clear()
        tables = []
        for base in (_MULTIPLIER, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[size] = (tables[0], tables[1])
    return _powers[max(_powers)]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (values >> np.uint64(29))


def small_slices(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about ``size`` bytes; one longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def _hash_piece(data: np.ndarray, text_starts: np.ndarray, byte_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words in ``data``; a word never spans a text start."""
    values = byte_values[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[text_starts] = inside[text_starts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    powers, inverses = _power_tables(len(data))
    values *= powers[: len(data)]
    return mix(np.add.reduceat(values, starts) * inverses[starts]), starts


def word_hashes(texts: pa.Array, byte_values: np.ndarray = _VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words begin (one entry more than texts).

    A null text has no words. ``byte_values`` says which bytes count as the same and which (0) end a word.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + PIECE_BYTES)
        while end < len(data):  # cut behind a separator, so that no word is split
            cut = np.flatnonzero(byte_values[data[at:end]] == 0)
            if len(cut):
                end = at + int(cut[-1]) + 1
                break
            end = min(len(data), end + PIECE_BYTES)
        inner = offsets[(offsets >= at) & (offsets < end)] - at
        found, where = _hash_piece(data[at:end], inner, byte_values)
        hashes.append(found)
        starts.append(where + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def ngram_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, in order, and where each text's runs begin.

    A text with fewer words, but at least one, has a single run of all its words.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(bounds[:-1] - ends[:-1], runs) + np.arange(ends[-1])
    left = np.repeat(counts, runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(first), np.uint64)
    for step in range(size):
        factor = np.uint64(pow(0xC2B2AE3D27D4EB4F, step + 1, 1 << 64))
        total += np.where(step < left, padded[first + step], np.uint64(0)) * factor
    return mix(total), ends
