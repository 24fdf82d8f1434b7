"""Words of many texts at once, found and hashed with numpy on Arrow buffers.

A word is a run of bytes other than space and the control characters tab to
carriage return. Those are single bytes in UTF-8, so words can be cut without
decoding the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once: the working arrays take some 50 times as much.
CHUNK_BYTES = 2 << 20

IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False
# A byte that UTF-8 never uses: it may part texts that are joined into one string.
PART = 0xFF
IN_WORD[PART] = False

_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95


class Words(NamedTuple):
    """Words of the texts of one column slice."""

    data: np.ndarray    # the texts' bytes, one text after another
    start: np.ndarray   # each word's first byte
    end: np.ndarray     # and the byte after its last
    first: np.ndarray   # each text's first word, and the number of all words

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``limit`` bytes of text; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            yield batch.slice(low, high - low)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without gaps, and where each text starts; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, in_word: np.ndarray = IN_WORD) -> Words:
    """The words of every text of a string column; ``in_word`` tells which bytes belong to words."""
    return words_between(*text_bytes(column), in_word)


def words_between(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD) -> Words:
    """The words of texts that lie one after another, each from its offset to the next one."""
    inside = in_word[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def lower_case(words: Words) -> Words:
    """The same words with the letters A-Z in lower case."""
    data = words.data
    return words._replace(data=np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def seeds(count: int, seed: int = 1) -> np.ndarray:
    """Fixed pseudo-random 64-bit values."""
    return mix((np.arange(count, dtype=np.uint64) + np.uint64(seed * 1_000_003)) * np.uint64(_STEP))


_BYTE_VALUES = seeds(256)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, CHUNK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = np.cumprod(factors, dtype=np.uint64)
        if len(known) <= 4 * CHUNK_BYTES:
            _powers[base] = known
    return known[:count]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    total = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[words.data] * _powers_of(_BASE, len(words.data)), out=total[1:])
    back = _powers_of(pow(_BASE, -1, 1 << 64), len(words.data))
    return mix((total[words.end] - total[words.start]) * back[words.start])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` neighbouring values (by doubling, in log(length) steps)."""
    if len(hashes) < length:
        return hashes[:0]
    piece, covers, run, done = hashes, 1, None, 0
    while True:
        if length & covers:
            if run is None:
                run = piece
            else:
                size = min(len(run), len(piece) - done)
                run = mix(run[:size] * np.uint64(_STEP) + piece[done:done + size])
            done += covers
        if done == length:
            return run[:len(hashes) - length + 1]
        piece = mix(piece[:-covers] * np.uint64(_BASE) + piece[covers:])
        covers *= 2


def whole_runs(first: np.ndarray, length: int) -> np.ndarray:
    """Which runs of ``length`` words lie within one text, among all runs of the texts' words."""
    inside = np.ones(max(0, int(first[-1]) - length + 1), bool)
    for shift in range(1, length):
        crossing = first[1:-1] - shift
        inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
    return inside
