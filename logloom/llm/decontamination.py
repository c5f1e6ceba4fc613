"""Documents that hold passages of benchmark items, also edited ones.

Word triples that are rare among the items seed the search: where a document has
one, the passage around it is aligned with the item (Smith-Waterman on words).  The
alignment tolerates replaced, inserted and missing words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logloom.llm.rows import read_rows, stored, texts
from logloom.llm.words import Words, hash_ranges, slices, split_words, window_starts
from logloom.session import stable

SEED = 3
RARE = 1e-6
SIMILARITY = 0.5
LEAST_WORDS = 8
MATCH, MISMATCH, GAP = 2, -1, -1
BLOCK_BYTES = 8 << 20
_CELLS = 1 << 19


def local_alignments(items: list[np.ndarray], passages: list[np.ndarray]
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each pair of word sequences, and where it ends
    in the passage."""
    n, width = len(items), max(map(len, passages))
    seconds = np.zeros((n, width), np.uint64)
    inside = np.zeros((n, width), bool)
    for i, passage in enumerate(passages):
        seconds[i, :len(passage)] = passage
        inside[i, :len(passage)] = True
    slope = np.arange(width + 1, dtype=np.int32) * -GAP
    above = np.zeros((n, width + 1), np.int32)
    best, end = np.zeros(n, np.int32), np.zeros(n, np.int64)
    for k in range(max(map(len, items))):
        live = np.array([k < len(item) for item in items])
        word = np.array([item[k] if k < len(item) else 0 for item in items], np.uint64)
        equal = (seconds == word[:, None]) & inside & live[:, None]
        row = np.zeros_like(above)
        row[:, 1:] = np.maximum(above[:, :-1] + np.where(equal, MATCH, MISMATCH),
                                above[:, 1:] + GAP)
        np.maximum(row, 0, out=row)
        # a gap in the item costs the same for each word, so a running maximum covers all gaps
        row = np.maximum.accumulate(row + slope, axis=1) - slope
        above = np.where(live[:, None], row, above)
        top = row.argmax(1)
        score = np.where(live, row[np.arange(n), top], 0)
        end = np.where(score > best, top, end)
        best = np.maximum(best, score)
    return best, end


def _rare_seeds(items: Words, shares: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, item and place of the seeds: triples whose words are unlikely to meet by
    chance, or all triples of an item that has no such triple.

    ``shares`` gives each word's share of the whole benchmark by its hash."""
    at = window_starts(items, SEED)
    item = items.text_of()[at]
    chance = np.log(shares.reindex(items.hash.view(np.int64)).to_numpy())
    chance = sum(chance[at + k] for k in range(SEED))
    rare = chance <= np.log(RARE)
    rare |= ~np.isin(item, item[rare])
    at, item = at[rare], item[rare]
    value = hash_ranges(items.hash, at, at + SEED)
    order = np.argsort(value, kind="stable")
    return value[order], item[order], (at - items.first[item])[order]


def _candidates(words: Words, items: Words, seeds) -> tuple[np.ndarray, ...]:
    """Passages to align: text, item, first and end word."""
    value, item, place = seeds
    at = window_starts(words, SEED)
    grams = hash_ranges(words.hash, at, at + SEED)
    low = np.searchsorted(value, grams, "left")
    hit = np.flatnonzero(value[np.minimum(low, len(value) - 1)] == grams)
    low = low[hit]
    count = np.searchsorted(value, grams[hit], "right") - low
    each = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
    at = np.repeat(at[hit], count)
    text, found = np.searchsorted(words.first, at, "right") - 1, item[each]
    start = at - place[each]  # where the item would begin
    order = np.lexsort([start, found, text])
    text, found, start = text[order], found[order], start[order]
    length = np.diff(items.first)[found]
    slack = length // 3 + 3
    new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(found) != 0)
                                   | (np.diff(start) > slack[1:]))[:len(text)])
    last = np.append(new[1:], len(text)) - 1 if len(new) else new
    text, found = text[new], found[new]
    return (text, found, np.maximum(start[new] - slack[new], words.first[text]),
            np.minimum(start[last] + (length + slack)[last], words.first[text + 1]))


def contaminated_passages(documents: DataFrame, benchmark: DataFrame,
                          similarity: float = SIMILARITY) -> DataFrame:
    """Where documents hold a benchmark item, whole or edited.

    Returns ``doc_id, item_id, similarity, end_word``: the best alignment of
    an item with each document, from ``similarity`` to 1 (all words of the item in
    order).  Case is ignored.  Items under ``LEAST_WORDS`` words are scored as if they
    had as many, so that a few common words prove nothing.  Null and empty texts match
    nothing; repeated rows are reported each; no items or no documents give no rows;
    other columns are ignored.

    The items are sent to all tasks in blocks of at most ``BLOCK_BYTES`` on average,
    and every block is held against all documents.  Where there are several, each one's
    result is stored before the next is fetched, so the driver holds one block at a time.
    """
    items = texts(benchmark, "item_id").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    counts = stable(_word_counts(items))
    total = counts.agg(F.sum("n")).first()[0] or 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        own = counts.join(_word_counts(part).select("hash"), "hash", "left_semi").toPandas()
        shares = own.set_index("hash")["n"] / total
        hits = _against(texts(documents), part.toArrow().combine_chunks(), shares, similarity)
        if blocks > 1:
            hits = stored(hits, "leaks")
        found = hits if found is None else found.union(hits)
    return found


def _word_counts(items: DataFrame) -> DataFrame:
    """``hash, n`` of all words in benchmark items."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            value, n = np.unique(split_words(batch.column("text"), fold=True).hash, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(n)], ["hash", "n"])

    return items.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _against(documents: DataFrame, items: pa.Table, shares: pd.Series, similarity: float) -> DataFrame:
    schema = "doc_id long, item_id long, similarity double, end_word long"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = split_words(items.column("text"), fold=True)
        seeds = _rare_seeds(known, shares)
        if not len(seeds[0]):
            return
        lengths = np.diff(known.first)
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), fold=True)
            text, item, low, high = _candidates(words, known, seeds)
            score, end = np.zeros(len(text)), np.zeros(len(text), np.int64)
            order = np.lexsort([high - low, lengths[item]])
            i = 0
            while i < len(order):
                span = (high - low)[order[i:]]
                fits = np.maximum.accumulate(span) * np.arange(1, len(span) + 1) <= _CELLS
                j = i + max(int(fits.sum()), 1)
                pick = order[i:j]
                score[pick], end[pick] = local_alignments(
                    [known.hash[known.first[k]:known.first[k + 1]] for k in item[pick]],
                    [words.hash[a:b] for a, b in zip(low[pick], high[pick])])
                i = j
            score /= MATCH * np.maximum(lengths[item], LEAST_WORDS)
            keep = np.flatnonzero(score >= similarity)
            keep = keep[np.lexsort([-score[keep], item[keep], text[keep]])]
            pair = np.stack([text[keep], item[keep]])
            keep = keep[np.append(True, (np.diff(pair) != 0).any(0))[:len(keep)]]
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(text[keep])),
                items.column("id").combine_chunks().take(pa.array(item[keep])),
                pa.array(score[keep]), pa.array((low + end)[keep] - words.first[text[keep]])],
                ["doc_id", "item_id", "similarity", "end_word"])

    return documents.mapInArrow(align, schema)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its similarity."""
    return contaminated_passages(read_rows(spark, base_dir, "documents"),
                                 read_rows(spark, base_dir, "benchmark"))
