"""Subword token ids of whole texts with a public tokenizer file.

The vocabulary splits every text at white space before it merges characters, and
a letter run never continues into a punctuation mark.  So a text's ids are the
ids of its pieces in a row, and each distinct piece needs encoding only once per
worker process; a bounded memo keeps the ids of pieces seen so far.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from logloom.llm.words import split_words

END_ID = 2
VOCABULARY = "word_bpe_49k.json"
MEMO_ENTRIES = 3_000_000
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
# lower-case letters that no normalisation step changes
_PLAIN = re.compile("[a-zß-öø-ÿ]+")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_symbols() -> dict[int, str]:
    """The printable symbol that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start[i]:start[i] + length[i]]`` for all i."""
    total = int(length.sum())
    shift = np.repeat(start - (np.cumsum(length) - length), length)
    return values[shift + np.arange(total)]


def binary_rows(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive runs of ids that end at ``ends``, as little-endian unsigned 32-bit binaries."""
    return pa.Array.from_buffers(pa.binary(), len(ends), [
        None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4", copy=False))])


class TextEncoder:
    """Encodes string arrays to token ids, remembering pieces between calls."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.special = [t.content.encode() for t in
                        self.tokenizer.get_added_tokens_decoder().values()]
        self.symbols = {chr(b): "".join(map(_byte_symbols().get, chr(b).encode()))
                        for b in range(223, 256)}
        self.symbols = str.maketrans(self.symbols)
        self._forget()

    def _forget(self) -> None:
        self.hash = np.zeros(0, np.uint64)
        self.slot = np.zeros(0, np.int64)
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        model = self.tokenizer.model
        out = [[t.id for t in model.tokenize(p if p.isascii() else p.translate(self.symbols))]
               if _PLAIN.fullmatch(p) else None for p in pieces]
        rest = [i for i, ids in enumerate(out) if ids is None]
        encoded = self.tokenizer.encode_batch_fast([pieces[i] for i in rest],
                                                   add_special_tokens=False)
        for i, e in zip(rest, encoded):
            out[i] = e.ids
        return out

    def _slots(self, hashes: np.ndarray, text_at) -> np.ndarray:
        """Memo slots of distinct piece hashes; unseen pieces are encoded first."""
        if len(self.hash) > MEMO_ENTRIES:
            self._forget()
        at = np.searchsorted(self.hash, hashes)
        seen = at < len(self.hash)
        seen[seen] = self.hash[at[seen]] == hashes[seen]
        new = np.flatnonzero(~seen)
        if len(new):
            ids = self._encode_pieces([text_at(i) for i in new])
            length = np.fromiter(map(len, ids), np.int64, len(ids))
            start = len(self.ids) + np.cumsum(length) - length
            flat = np.fromiter((x for row in ids for x in row), np.uint32, int(length.sum()))
            order = np.argsort(hashes[new])
            where = at[new][order]
            self.hash = np.insert(self.hash, where, hashes[new][order])
            self.slot = np.insert(self.slot, where, len(self.start) + order)
            self.start = np.concatenate([self.start, start])
            self.length = np.concatenate([self.length, length])
            self.ids = np.concatenate([self.ids, flat])
            at = np.searchsorted(self.hash, hashes)
        return self.slot[at]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (uint32), each text ended by ``END_ID``, and
        the offsets of the texts in them.  A null text has the end id only."""
        words = split_words(texts, fold=True, marks=True)
        lower = _FOLD[words.data].tobytes()
        if any(s in lower for s in self.special):
            rows = self.tokenizer.encode_batch_fast(
                [t or "" for t in texts.to_pylist()], add_special_tokens=False)
            ids = [np.array([*r.ids, END_ID], np.uint32) for r in rows]
            return np.concatenate(ids), np.cumsum([0, *map(len, ids)])
        piece, distinct = pd.factorize(words.hash)
        first = np.full(len(distinct), -1)
        first[piece[::-1]] = np.arange(len(piece))[::-1]

        def text_at(i: int) -> str:
            w = first[i]
            return lower[words.start[w]:words.end[w]].decode()

        slot = self._slots(distinct, text_at)[piece] if len(piece) else np.zeros(0, np.int64)
        # one more piece after each text: the end id, kept behind all others
        ends = words.first[1:]
        start = np.insert(self.start[slot], ends, len(self.ids))
        length = np.insert(self.length[slot], ends, 1)
        ids = _gather(np.append(self.ids, np.uint32(END_ID)), start, length)
        total = np.concatenate([[0], np.cumsum(length)])
        return ids, total[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """This process's encoder for a vocabulary file."""
    return TextEncoder(path)
