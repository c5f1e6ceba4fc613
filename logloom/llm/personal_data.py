"""Personal data in texts, also where it is written in disguise.

Two transducers undo disguises: the first replaces look-alike characters and drops
invisible ones, the second reads spelled digits and ``at`` and ``dot`` words as the
characters they stand for.  Each keeps an alignment, so a match in the rewritten text
maps back to the characters of the source.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from logloom.llm.rows import beside_text, read_rows, texts
from logloom.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
# the second character class keeps a match from starting inside a digit run
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# characters that look like ASCII letters, digits and signs in e-mail addresses and numbers
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһӏαοντΑΒΕΖΗΙΚΜΝΟΡΤΥΧАВЕКМНОРСТХ。․‐‑–−＠．＋",
                       "aeopcyxijsdhlaovtABEZHIKMNOPTYXABEKMHOPCTX..----@.+"))
LOOK_ALIKES |= {chr(0xFEE0 + c): chr(c) for c in (*range(48, 58), *range(65, 91), *range(97, 123))}
_INVISIBLE = "­​‌‍⁠﻿"
_DISGUISED_CHARACTER = re.compile(f"[{''.join(LOOK_ALIKES)}{_INVISIBLE}]")

# digits in English, German, French and Spanish, and the signs of addresses and phone numbers
SPELLED = {
    "0": "zero null zéro cero", "1": "one eins un uno", "2": "two zwei deux dos",
    "3": "three drei trois tres", "4": "four vier quatre cuatro", "5": "five fünf cinq cinco",
    "6": "six sechs seis", "7": "seven sieben sept siete", "8": "eight acht huit ocho",
    "9": "nine neun neuf nueve", "@": "at arroba arobase", ".": "dot punkt point punto",
    "+": "plus",
}
_SIGN = {word: sign for sign, words in SPELLED.items() for word in words.split()}
_WORD = re.compile(rf"\b(?:{'|'.join(_SIGN)})\b")
# what follows a plain "at" in an address: a name, then a plain "dot" and a name at least once
_HOST = re.compile(r" (?!(?:the|an?|this|that) )[a-z0-9-]+(?: (?:%s) [a-z0-9-]+)+"
                   % SPELLED["."].replace(" ", "|"))
_OPEN, _CLOSE = tuple("[({<"), tuple("])}>")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written as usual: leftmost and non-overlapping for each kind."""
    spans, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            spans.append(("email", start, done))
        at = text.find("@", done)
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


class Rewritten:
    """A text after replacements, with the way back to its source."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        out, self.at, self.source, done, size = [], [0], [(0, 0)], 0, 0
        for start, end, new in edits:
            out += text[done:start], new
            size += start - done
            self.at += size, size + len(new)
            self.source += (start, end), (end, end)
            size, done = size + len(new), end
        self.text = "".join([*out, text[done:]])

    def back(self, start: int, end: int) -> tuple[int, int, bool]:
        """Source span of ``text[start:end]``, and whether a replacement lies in it."""
        i, j = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        # odd entries are replacements, which map as a whole; even ones are copied text
        first = self.source[i][0] + (0 if i % 2 else start - self.at[i])
        last = self.source[j][1] + (0 if j % 2 else end - self.at[j])
        return first, last, i != j or i % 2 == 1


def _characters(text: str) -> Rewritten:
    return Rewritten(text, [(m.start(), m.end(), LOOK_ALIKES.get(m[0], ""))
                            for m in _DISGUISED_CHARACTER.finditer(text)])


def _lower(text: str) -> str:
    """Lower case with every character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(
        c.lower() if len(c.lower()) == 1 else c for c in text)


def _words(text: str) -> Rewritten:
    low, edits = _lower(text), []
    for m in _WORD.finditer(low):
        sign, (start, end) = _SIGN[m[0]], m.span()
        if sign not in "@.":
            if edits and edits[-1][2] in "+0123456789" and edits[-1][1] == start - 1 and low[start - 1] == " ":
                edits[-1] = (edits[-1][0], start, edits[-1][2])  # digits in a row close up
            edits.append((start, end, sign))
            continue
        before, after = low[max(start - 3, 0):start], low[end:end + 3]
        if before.rstrip(" ").endswith(_OPEN) and after.lstrip(" ").startswith(_CLOSE):
            # [at], (dot) and the like, with a blank on either side
            start -= len(before) - before.rindex(before.rstrip(" ")[-1])
            end += len(after) - len(after.lstrip(" ")) + 1
            start -= low[start - 1:start] == " "
            end += low[end:end + 1] == " "
        elif (before[-1:] == " " and before[-2:-1].isalnum() and after[:1] == " "
              and after[1:2].isalnum() and (sign == "." or _HOST.match(low, end))):
            start, end = start - 1, end + 1
        else:
            continue
        if not edits or edits[-1][1] <= start:
            edits.append((start, end, sign))
    return Rewritten(text, edits)


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only the rewritten text shows; none overlaps a plain one of its kind."""
    steps = []
    if not text.isascii() and _DISGUISED_CHARACTER.search(text):
        steps.append(_characters(text))
    words = _words(steps[-1].text if steps else text)
    if len(words.at) > 1:
        steps.append(words)
    if not steps:
        return []
    found, known = [], {kind: [(s, e) for k, s, e in plain if k == kind] for kind in KINDS}
    for kind, start, end in plain_spans(steps[-1].text):
        changed = False
        for step in reversed(steps):
            start, end, here = step.back(start, end)
            changed |= here
        # the plain spans of a kind are in order, so the last one that begins before ``end`` decides
        before = bisect_left(known[kind], (end,)) - 1
        if changed and (before < 0 or known[kind][before][1] <= start):
            found.append((kind, start, end))
    return found


def written(spans: list[Span]) -> str:
    """``kind:start:end`` by kind, then start, joined by commas."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in
                    sorted(spans, key=lambda x: (KINDS.index(x[0]), *x[1:])))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in whole texts.

    Returns ``doc_id``, the counts ``n_email, n_ip, n_card, n_phone`` of identifiers
    written as usual, ``n_disguised``, and ``plain`` and ``spans`` (all) as
    ``kind:start:end`` in characters, the end exclusive.  Null and empty texts hold none;
    repeated rows are reported each; an empty table gives no rows; other columns are
    ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                plain = plain_spans(text or "")
                more = disguised_spans(text or "", plain)
                rows.append((*[sum(s[0] == kind for s in plain) for kind in KINDS], len(more),
                             written(plain), written(plain + more)))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(c, pa.int64()) for c in columns[:5]],
                 *[pa.array(c, pa.string()) for c in columns[5:]]],
                ["doc_id", *[f"n_{k}" for k in KINDS], "n_disguised", "plain", "spans"])

    return texts(documents).mapInArrow(
        find, "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS)
        + ", n_disguised long, plain string, spans string")


def masked(text: str) -> str:
    """The text with each identifier replaced by its kind, as in ``[email]``."""
    plain = plain_spans(text)
    out, done = [], 0
    for kind, start, end in sorted(plain + disguised_spans(text, plain), key=lambda s: s[1:]):
        if start >= done:
            out += text[done:start], f"[{kind}]"
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The same rows and columns with ``text`` masked.

    ``n_chars``, where there is such a column, is the new length of each text that
    changed.  Null texts stay null.
    """
    rows = beside_text(documents)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            old = batch.column("text").to_pylist()
            new = [t and masked(t) for t in old]
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(new, pa.string()), pa.array([a != b for a, b in zip(old, new)])],
                ["document", "text", "masked"])

    changed = {"text": F.col("text"), "n_chars": F.when(F.col("masked"), F.char_length("text"))
               .otherwise(F.col("document.n_chars")) if "n_chars" in documents.columns else None}
    return rows.mapInArrow(mask, StructType([*rows.schema, StructField("masked", BooleanType())])).select(*[
        changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in documents.columns])


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """What personal data each document holds and where."""
    return find_personal_data(read_rows(spark, base_dir, "documents")).select(
        "doc_id", *[f"n_{k}" for k in KINDS], F.sha2("plain", 256).alias("base_sha256"),
        "spans", "n_disguised")
