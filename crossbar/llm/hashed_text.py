"""Hashes of words and word n-grams for whole Arrow text columns at once.

Documents arrive as one contiguous UTF-8 buffer. Word boundaries come from byte
masks and word hashes from differences of one running polynomial sum, so no
Python object is made per word. Buffers are taken in slices of whole documents
to keep the working set small; one very long document is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_NOT_WORD = _SPACE.copy()
_NOT_WORD[:128] = [not chr(i).isalnum() for i in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, at least ``size`` long."""
    if not _powers or len(_powers["up"]) < size:
        length = max(size, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(length, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of some consecutive documents.

    ``first`` and ``last`` say which rows of the batch these are. ``offsets[i]`` is the
    position of document i's first word in ``hashes``; ``starts`` and ``ends`` are byte
    positions of the words in ``data``, whose documents begin at ``bounds``.
    """

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def documents(self) -> np.ndarray:
        """The document number of each word, counted from 0 within this slice."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def utf8_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column as one byte array and the byte offsets of its rows; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes.

    Yields the first row, the row after the last, the run's bytes and the rows' offsets in them.
    """
    if not len(column):
        return
    data, offsets = utf8_buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(
    column: pa.Array, lower: bool = False, marks_split: bool = False, limit: int = SLICE_BYTES
) -> Iterator[Words]:
    """Find and hash the words of every row: runs of bytes other than ASCII white space.

    ``lower`` ignores the case of A-Z; with ``marks_split`` ASCII punctuation separates words too.
    """
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    between = _NOT_WORD if marks_split else _SPACE
    for first, last, data, bounds in text_slices(column, limit):
        inside = ~between[data]
        opening, closing = inside.copy(), inside.copy()
        opening[1:] &= ~inside[:-1]
        closing[:-1] &= ~inside[1:]
        edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
        opening[edges] = inside[edges]
        closing[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(opening), np.flatnonzero(closing) + 1
        up, down = _power_table(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield Words(first, last, data, bounds, starts, ends, hashes, np.searchsorted(starts, bounds))


def ngrams(found: Words, size: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word sequences inside documents, and each one's document number.

    With ``whole_if_short`` a document of one to ``size - 1`` words gives its whole sequence once.
    """
    total = len(found.hashes)
    owner = found.documents()
    room = found.offsets[1:][owner] - np.arange(total) if total else np.zeros(0, np.int64)
    begin = np.flatnonzero(room >= size)
    values = np.zeros(len(begin), dtype=np.uint64)
    for step in range(size):
        values = values * _BASE + found.hashes[begin + step]
    values, owners = mix(values), owner[begin]
    if whole_if_short:
        short = np.flatnonzero((found.counts > 0) & (found.counts < size))
        if len(short):
            sums = np.zeros(len(short), dtype=np.uint64)
            for step in range(size - 1):
                there = found.counts[short] > step
                sums[there] = sums[there] * _BASE + found.hashes[found.offsets[short[there]] + step]
            sums = mix(sums ^ found.counts[short].astype(np.uint64))
            order = np.argsort(np.concatenate([owners, short]), kind="stable")
            values, owners = np.concatenate([values, sums])[order], np.concatenate([owners, short])[order]
    return values, owners
