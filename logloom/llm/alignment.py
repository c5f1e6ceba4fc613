"""Which tokens of two tokenizers cover the same bytes of a text.

Each tokenizer cuts a text into tokens that join to the same bytes.  One vector holds a
pair of pointers for every document of a batch, and all documents advance together: each
step links the two current tokens of every document, cuts where both end, and moves the
pointer whose token ends first, or both.  Finished documents leave the vector.  A long
document enters it in several stretches, so that it doesn't hold up the others.

The links of a corpus show which tokens stand for each other, so each id pair is counted
over all documents.  Documents leave the first pass in blocks.  A block sends each of its
pairs once to be counted and gets the total back, however many links it has.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logloom.llm.rows import read_rows, stored, texts
from logloom.llm.tokens import _byte_symbols, _gather
from logloom.llm.words import slices

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
STRETCH = 512
SLICE_BYTES = 1 << 20
BLOCKS_PER_FILE = 16
MEMO_ENTRIES = 250_000
MEMO_TOKENS = 2_000_000
# both tokenizers start a new token at a blank that follows one of these characters
_CUT = re.compile("(?<=[!-~À-߿]) (?!\\Z)")


class _Ids:
    """Token ids of remembered pieces of text, all in one array."""

    def __init__(self, token_bytes: list[bytes]):
        self.token_bytes = token_bytes
        self.size = np.array([len(t) for t in token_bytes])
        self.ids = np.zeros(0, np.int64)
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)

    def add(self, rows: list[list[int]]) -> None:
        length = np.fromiter(map(len, rows), np.int64, len(rows))
        self.start = np.append(self.start, len(self.ids) + np.cumsum(length) - length)
        self.length = np.append(self.length, length)
        self.ids = np.append(self.ids, np.fromiter((i for row in rows for i in row), np.int64, length.sum()))

    def tokens(self, pieces: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of ``pieces`` in a row, where each token ends in bytes, and the first token
        of each document; ``ends`` counts the pieces up to each document's end."""
        ids = _gather(self.ids, self.start[pieces], self.length[pieces])
        total = np.append(0, np.cumsum(self.length[pieces]))
        return ids, np.cumsum(self.size[ids]), np.append(0, total[ends])


class TokenizerPair:
    """Encodes texts, each after one blank, with a byte-level and a piece vocabulary."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        with open(byte_vocabulary, encoding="utf-8") as file:
            self.first = Tokenizer.from_str(file.read())
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_model)
        value = {symbol: b for b, symbol in _byte_symbols().items()}
        self.first_bytes = [bytes(value[c] for c in self.first.id_to_token(i))
                            for i in range(self.first.get_vocab_size())]
        pieces = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else
                             p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._forget()

    def _forget(self) -> None:
        self.slot: dict[str, int] = {}
        self.faithful = np.zeros(0, bool)
        self.a, self.b = _Ids(self.first_bytes), _Ids(self.second_bytes)

    def _learn(self, pieces: list[str]) -> None:
        a = [e.ids for e in self.first.encode_batch_fast([f" {p}" for p in pieces], add_special_tokens=False)]
        b = self.second.encode(pieces, num_threads=1)
        same = [b"".join(map(self.first_bytes.__getitem__, x)) == f" {p}".encode()
                == b"".join(map(self.second_bytes.__getitem__, y)) for p, x, y in zip(pieces, a, b)]
        self.slot.update(zip(pieces, range(len(self.slot), len(self.slot) + len(pieces))))
        self.faithful = np.append(self.faithful, same)
        self.a.add(a)
        self.b.add(b)

    def encode(self, rows: list[str | None]):
        """``_Ids.tokens`` of both tokenizers.

        A text has no tokens if it is null or empty, or if the bytes of either tokenizer's
        tokens differ from its own.
        """
        if len(self.slot) > MEMO_ENTRIES or len(self.a.ids) + len(self.b.ids) > MEMO_TOKENS:
            self._forget()
        pieces, ends = [], np.zeros(len(rows), np.int64)
        for i, text in enumerate(rows):
            if text:
                pieces += _CUT.split(text)
            ends[i] = len(pieces)
        unseen = list(set(pieces) - self.slot.keys())
        if unseen:
            self._learn(unseen)
        slots = np.fromiter(map(self.slot.__getitem__, pieces), np.int64, len(pieces))
        wrong = np.append(0, np.cumsum(~self.faithful[slots]))
        if wrong[-1]:
            begins = np.append(0, ends[:-1])
            keep = np.repeat(wrong[ends] == wrong[begins], ends - begins)
            slots, ends = slots[keep], np.append(0, np.cumsum(keep))[ends]
        return self.a.tokens(slots, ends), self.b.tokens(slots, ends)


def merge(a_end: np.ndarray, a_first: np.ndarray, b_end: np.ndarray, stretch: int = STRETCH):
    """Links and cuts of documents that two tokenizers split, all in one row of bytes.

    ``a_end`` and ``b_end`` tell where each token ends, ``a_first`` the first token of each
    document and the number of all.  Returns the tokens linked, ``a`` and ``b``, in no
    particular order, and how many tokens of either side lie before the end of each group.
    """
    starts = np.unique(np.concatenate([a_first, np.arange(0, a_first[-1], stretch)]))
    a, stop = starts[:-1], starts[1:]
    b = np.searchsorted(b_end, np.append(0, a_end)[a], "right")
    links_a, links_b, cuts_a, cuts_b = ([np.zeros(0, np.int64)] for _ in range(4))
    while len(a):
        links_a.append(a)
        links_b.append(b)
        at_a, at_b = a_end[a], b_end[b]
        a, b = a + (at_a <= at_b), b + (at_b <= at_a)
        both = at_a == at_b
        cuts_a.append(a[both])
        cuts_b.append(b[both])
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return (np.concatenate(links_a), np.concatenate(links_b),
            np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b)))


def _decimals(count: int) -> np.ndarray:
    """The digits of 0 to ``count - 1``, one row each, with zero bytes before them and one after."""
    width, number = len(str(count)), np.arange(count)
    digits = np.zeros((count, width + 1), np.uint8)
    for i in range(width):
        digits[:, width - 1 - i] = np.where((number >= 10 ** i) | (i == 0), number // 10 ** i % 10 + ord("0"), 0)
    return digits


def group_texts(a_ids, b_ids, cuts_a, cuts_b, first_group, digits) -> list[memoryview]:
    """``a1,a2|b1;a3|b2,b3`` for each document: the ids of its groups in order."""
    size_a, size_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    at_a = np.arange(len(a_ids)) + np.repeat(cuts_b - size_b, size_a)
    at_b = np.arange(len(b_ids)) + np.repeat(cuts_a, size_b)
    rows = np.empty((len(a_ids) + len(b_ids), digits.shape[1]), np.uint8)
    rows[at_a], rows[at_b] = digits[a_ids], digits[b_ids]
    rows[:, -1] = ord(",")
    rows[at_a[cuts_a - 1], -1] = ord("|")
    rows[at_b[cuts_b - 1], -1] = ord(";")
    ends = np.append(0, cuts_a + cuts_b)[first_group]
    rows[ends[1:][ends[1:] > ends[:-1]] - 1, -1] = 0
    shown = rows != 0
    at = np.append(0, np.cumsum(shown.sum(1)))[ends]
    text = memoryview(rows[shown])
    return [text[i:j] for i, j in zip(at, at[1:])]


@lru_cache(maxsize=2)
def _tokenizers(byte_vocabulary: str, piece_model: str) -> tuple[TokenizerPair, np.ndarray]:
    """This process's tokenizers for two files, and the digits of their ids."""
    pair = TokenizerPair(byte_vocabulary, piece_model)
    return pair, _decimals(max(len(pair.first_bytes), len(pair.second_bytes)))


_PER_DOCUMENT = ["n_a", "n_b", "n_groups", "n_links"]
_BLOCK = ("block long, doc_id array<long>, " + "".join(f"{c} array<long>, " for c in _PER_DOCUMENT)
          + "groups array<string>, pair array<long>, documents array<int>, held array<int>, "
            "times array<int>, distinct array<int>")


def _blocks(documents: DataFrame, byte_vocabulary: str, piece_model: str, shown) -> DataFrame:
    """Aligned documents in blocks, each with its distinct id pairs in ascending order.

    ``documents`` counts the documents of the block with each pair.  ``held`` gives the places
    in ``pair`` of each document's pairs, ``times`` their links and ``distinct`` their number.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, digits = _tokenizers(byte_vocabulary, piece_model)
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", SLICE_BYTES):
            (a_ids, a_end, a_first), (b_ids, b_end, b_first) = pair.encode(batch.column("text").to_pylist())
            a, b, cuts_a, cuts_b = merge(a_end, a_first, b_end)
            first_group = np.searchsorted(cuts_a, a_first, "right")
            document = np.repeat(np.arange(batch.num_rows), np.diff(a_first))[a]
            codes = len(pair.first_bytes) * len(pair.second_bytes)
            links, times = np.unique(document * codes + a_ids[a] * len(pair.second_bytes) + b_ids[b],
                                     return_counts=True)
            pairs, held = np.unique(links % codes, return_inverse=True)
            counts = [np.diff(a_first), np.diff(b_first), np.diff(first_group),
                      np.bincount(document, minlength=batch.num_rows)]
            groups = [shown(text) for text in
                      group_texts(a_ids, b_ids, cuts_a, cuts_b, first_group, digits)]
            values = [np.array([block]), batch.column("doc_id"), *counts, pa.array(groups, pa.string()), pairs,
                      np.bincount(held, minlength=len(pairs)).astype(np.int32), held.astype(np.int32),
                      times.astype(np.int32),
                      np.bincount(links // codes, minlength=batch.num_rows).astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[0]), *[pa.ListArray.from_arrays([0, len(v)], pa.array(v)) for v in values[1:]]],
                [c.split()[0] for c in _BLOCK.split(", ")])
            block += 1

    return documents.withColumnRenamed("id", "doc_id").mapInArrow(align, _BLOCK)


def _text(written: memoryview) -> str:
    return bytes(written).decode()


def align_tokenizers(documents: DataFrame, byte_vocabulary: str, piece_model: str,
                     shown: Callable[[memoryview], str] = _text) -> DataFrame:
    """How the tokens of two tokenizers cover each document's text.

    Returns ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups`` (the least stretches that
    both tokenizers cut out), ``n_links`` (pairs of tokens that share bytes), ``groups`` (the
    ids as ``a1,a2|b1;a3|b2``, or what ``shown`` makes of that text), and two figures on the
    documents that hold an id pair linked: ``n_best`` counts the links whose pair is in as many
    documents as any other pair of its first id, and ``count_sum`` adds up those documents over
    all links.

    A text is encoded after one blank, and strings of special tokens are plain text.  Null and
    empty texts, and those whose bytes a tokenizer does not keep, have no tokens.  Repeated rows
    count each; an empty table gives no rows; other columns are ignored.
    """
    blocks = stored(_blocks(texts(documents), byte_vocabulary, piece_model, shown), "token-blocks", BLOCKS_PER_FILE)
    second = SentencePieceProcessor(model_file=piece_model).get_piece_size()
    held = blocks.select("block", F.inline(F.arrays_zip("pair", "documents")))
    counts = held.groupBy("pair").agg(F.sum("documents").alias("n"))
    # an id has at most as many partners as the other vocabulary has ids
    partners = Window.partitionBy(F.floor(F.col("pair") / second))
    counts = stored(counts.withColumn("best", F.col("n") == F.max("n").over(partners)), "token-pairs")
    # grouped by sorting, so that a task holds the pairs of one block at a time
    known = held.join(counts, "pair").select(F.col("block").alias("of"), "pair", "n", "best").groupBy("of")
    names = ["doc_id", *_PER_DOCUMENT, "n_best", "count_sum", "groups"]

    def finish(block: pa.Table, known: pa.Table) -> pa.Table:
        get = lambda c: block.column(c).combine_chunks().values
        order = np.argsort(known.column("pair").to_numpy())
        n, best = (known.column(c).to_numpy()[order].astype(np.int64) for c in ("n", "best"))
        held, times = get("held").to_numpy(), get("times").to_numpy().astype(np.int64)
        ends = np.append(0, np.cumsum(get("distinct").to_numpy()))
        sums = [np.diff(np.append(0, np.cumsum(times * v[held]))[ends]) for v in (best, n)]
        return pa.table([*map(get, names[:5]), *map(pa.array, sums), get("groups")], names)

    return blocks.drop("pair", "documents").groupBy("block").cogroup(known).applyInArrow(
        finish, ", ".join(f"{c} long" for c in names[:-1]) + ", groups string")


def sha256_or_empty(written: memoryview) -> str:
    """The text's SHA-256 in hex; an empty text stays empty."""
    return hashlib.sha256(written).hexdigest() if written else ""


def document_token_alignment(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer divide each document, with hashed groups."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_rows(spark, base_dir, "documents"), os.path.join(folder, BYTE_VOCABULARY),
                            os.path.join(folder, PIECE_MODEL), sha256_or_empty).withColumnRenamed(
                                "groups", "groups_sha256")
