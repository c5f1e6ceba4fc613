"""Token alignment against whole-text encoding and comparing all pairs of tokens."""

import os
from collections import Counter, defaultdict

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logloom.llm import alignment
from logloom.llm.alignment import (
    BYTE_VOCABULARY, PIECE_MODEL, TokenizerPair, align_tokenizers, document_token_alignment,
)

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_MODEL)]
# texts made up for these tests: odd spaces, other scripts, byte pieces, special tokens, a word mark
TEXTS = [None, "", " ", "one", "one", "  two  blanks \n\n and\tmore ", "l'été à Paris, n'est-ce pas?", "слово за словом",
         "数 数字 data", "\U0001f600̀ ok", "<s> </s> <|endoftext|> <0x0A> [unk]", "a ▁b", "  x　 y", "1234567 89.5",
         "x" * 2000, "long text, " * 3000, "\x00 zero", "é é ﻿ mark"]


def expected_rows(rows):
    """Every document's figures, from whole texts and token by token."""
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    symbols = {}
    for b in range(256):  # the printable symbols of byte-level vocabularies
        symbols[chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else chr(256 + len([
            x for x in range(b) if not (33 <= x <= 126 or 161 <= x <= 172 or x >= 174)]))] = b
    found = []
    for key, text in rows:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(second.id_to_piece, b))]
        if b"".join(a_bytes) != b"".join(b_bytes) or b"".join(a_bytes) != f" {text}".encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        owner = [[i for i, t in enumerate(side) for _ in t] for side in (a_bytes, b_bytes)]
        links = sorted(set(zip(*owner)))
        ends = [{sum(map(len, side[:i + 1])) for i in range(len(side))} if len(side) < 400 else
                {n for n in range(1, len(o) + 1) if n == len(o) or o[n] != o[n - 1]} for side, o in
                zip((a_bytes, b_bytes), owner)]
        groups, last = [], 0
        for end in sorted(ends[0] & ends[1]):
            sides = [list(dict.fromkeys(o[last:end])) for o in owner]
            groups.append("|".join(",".join(str(ids[i]) for i in side) for ids, side in zip((a, b), sides)))
            last = end
        found.append((key, len(a), len(b), groups, [(a[i], b[j]) for i, j in links]))
    held = Counter(pair for *_, links in found for pair in set(links))
    best = defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return Counter((key, a, b, len(groups), len(links), sum(held[p] == best[p[0]] for p in links),
                    sum(held[p] for p in links), ";".join(groups)) for key, a, b, groups, links in found)


def test_links_groups_and_counts_equal_comparing_all_tokens(spark):
    rows = [*enumerate(TEXTS), (None, "no id, one"), (3, "one")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).select(
        "*", *[F.lit("x").alias(c) for c in ("id", "pair", "block", "n", "groups", "best")])
    assert Counter(map(tuple, align_tokenizers(table, *PATHS).collect())) == expected_rows(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *PATHS).collect() == []


def test_stored_files_hold_few_blocks_each(spark, monkeypatch):
    kept, stored = {}, alignment.stored
    monkeypatch.setattr(alignment, "SLICE_BYTES", 1)
    monkeypatch.setattr(alignment, "BLOCKS_PER_FILE", 2)
    monkeypatch.setattr(alignment, "stored", lambda df, name, *more: kept.setdefault(name, stored(df, name, *more)))
    rows = [(i, f"text {i}") for i in range(7)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert Counter(map(tuple, align_tokenizers(table, *PATHS).collect())) == expected_rows(rows)
    files = kept["token-blocks"].groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in files) == [1, 2, 2, 2]


PAIR = TokenizerPair(*PATHS)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" \n\t'sétàя▁.,1 　数"), st.characters(codec="utf-8")),
                        max_size=30), max_size=4))
def test_remembered_pieces_encode_like_whole_texts(rows):
    (a, _, a_first), (b, _, b_first) = PAIR.encode(rows)
    for i, text in enumerate(rows):
        got = a[a_first[i]:a_first[i + 1]].tolist(), b[b_first[i]:b_first[i + 1]].tolist()
        whole = PAIR.first.encode(f" {text}", add_special_tokens=False).ids, PAIR.second.encode(text)
        faithful = b"".join(map(PAIR.second_bytes.__getitem__, whole[1])) == f" {text}".encode()
        assert got == (whole if text and faithful else ([], []))


def test_forgotten_pieces_are_encoded_again(monkeypatch):
    texts = [t for t in TEXTS if t and len(t) < 100]
    expected = [[x.tolist() for side in PAIR.encode([t]) for x in side] for t in texts]
    monkeypatch.setattr("logloom.llm.alignment.MEMO_TOKENS", 8)
    assert [[x.tolist() for side in PAIR.encode([t]) for x in side] for t in texts * 2] == expected * 2


def test_documents_of_a_table_have_hashed_groups(spark, data_root):
    rows = document_token_alignment(spark, os.path.join(data_root, "odd")).collect()
    assert rows and all(len(r.groups_sha256) == (64 if r.n_a else 0) for r in rows)
    assert all(r.n_groups <= min(r.n_a, r.n_b) <= r.n_links <= r.n_a + r.n_b for r in rows)
