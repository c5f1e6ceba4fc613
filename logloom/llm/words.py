"""Words of many texts at once: positions and 64-bit hashes from Arrow buffers.

A word is a longest run of bytes other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
Null texts have no words.  All work is vectorised over the UTF-8 bytes of a
batch, in slices of bounded size, so one very long text needs no more memory
for temporaries than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[33:127] = True
_MARK[48:58] = False
_MARK &= ~_LETTER


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (an invertible finaliser)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _letters(fold: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {fold: _letters(fold) for fold in (False, True)}
_POWERS: list[np.ndarray] = []


def _powers() -> list[np.ndarray]:
    if not _POWERS:
        for base in (_BASE, _INVERSE):
            row = np.full(SLICE + 1, base, np.uint64)
            row[0] = 1
            _POWERS.append(np.multiply.accumulate(row))
    return _POWERS


@dataclass
class Words:
    """Words of a batch of texts in reading order.

    ``data`` is the batch's UTF-8; word ``i`` lies at ``data[start[i]:end[i]]``
    and text ``t`` holds words ``first[t]`` to ``first[t + 1]``.
    """

    data: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The index of the text that each word lies in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string array; nulls become empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def hash_ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray,
                codes: np.ndarray | None = None) -> np.ndarray:
    """Polynomial hash of each ``values[start:end]``; starts and ends both ascend.

    ``codes`` gives the number that stands for each value, by default itself.
    """
    power, inverse = _powers()
    read = (lambda low, high: codes[values[low:high]]) if codes is not None else (
        lambda low, high: values[low:high].copy())
    out = np.zeros(len(start), np.uint64)
    i = 0
    while i < len(start):
        low = int(start[i])
        if end[i] - low > SLICE:  # one range longer than a slice
            value = np.zeros(1, np.uint64)
            for at in range(low, int(end[i]), SLICE):
                part = read(at, min(at + SLICE, int(end[i])))
                value = mix(value) + (part * power[:len(part)]).sum(dtype=np.uint64)
            out[i] = value[0]
            i += 1
            continue
        j = int(np.searchsorted(end, low + SLICE, "right"))
        part = read(low, int(end[j - 1]))
        part *= power[:len(part)]
        run = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=run[1:])
        out[i:j] = (run[end[i:j] - low] - run[start[i:j] - low]) * inverse[start[i:j] - low]
        i = j
    return mix(out)


def split_words(texts: pa.Array, fold: bool = False, marks: bool = False) -> Words:
    """Find and hash the words of a string array.

    ``fold`` hashes A-Z as a-z.  ``marks`` also starts a new word where an ASCII
    punctuation mark follows an ASCII letter (``end.`` gives ``end`` and ``.``).  Equal words have equal hashes in every
    process; different words share a hash with a chance of about 2**-60.
    """
    data, offsets = utf8(texts)
    starts, ends = [], []
    cuts = offsets[1:-1]
    for low in range(0, len(data), SLICE):
        part = data[low:low + SLICE]
        space = np.ones(len(part) + 1, bool)
        space[1:] = _SPACE[part]
        space[0] = low == 0 or _SPACE[data[low - 1]]
        begins = space[:-1] & ~space[1:]
        finishes = ~space[:-1] & space[1:]
        inside = cuts[np.searchsorted(cuts, low):np.searchsorted(cuts, low + len(part))] - low
        begins[inside] = ~space[1:][inside]
        finishes[inside] = ~space[:-1][inside]
        if marks:
            turn = np.flatnonzero(_LETTER[part[:-1]] & _MARK[part[1:]]) + 1
            begins[turn] = finishes[turn] = True
            if low and _LETTER[data[low - 1]] and _MARK[part[0]]:
                begins[0] = finishes[0] = True
        starts.append(np.flatnonzero(begins) + low)
        ends.append(np.flatnonzero(finishes) + low)
    if len(data) and not _SPACE[data[-1]]:
        ends.append(np.array([len(data)]))
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
    return Words(data, hash_ranges(data, start, end, _CODES[fold]), start, end,
                 np.searchsorted(start, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 22
           ) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of about ``size`` text bytes (one text at least)."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = max(int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1, low + 1)
            yield batch.slice(low, high - low)
            low = high


def window_starts(words: Words, size: int) -> np.ndarray:
    """Indices of the words at which ``size`` consecutive words of one text start."""
    if not len(words.hash):
        return np.zeros(0, np.int64)
    room = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hash))
    return np.flatnonzero(room >= size)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of every run of ``size`` consecutive words of one text."""
    at = window_starts(words, size)
    return at, hash_ranges(words.hash, at, at + size)
