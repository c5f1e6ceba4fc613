"""Language identification with error-correcting output codes.

Every language has a codeword.  For each bit, a binary classifier over hashed
character n-grams tells the languages with a one from those with a zero.  A text gets
the language whose codeword costs least, where each bit costs the logistic loss of
its classifier's answer, weighted by how well that classifier separates the languages
it learned from.  A few wrong bits leave the nearest codeword unchanged; two
codewords that cost about the same mark an ambiguous text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from logloom.llm.rows import bucket_of, read_rows, stored
from logloom.llm.words import mix, slices, utf8
from logloom.operators.joins import bounded_broadcast

ROWS_PER_LANGUAGE = 1000  # up to 1,000, each task ranks and ships only its own candidates
BUCKETS = 1 << 12
LONGEST_GRAM = 3
UNKNOWN = "und"
AMBIGUOUS = 0.6
_TEXTS = 256
# non-letters among the ASCII characters count as a space, capitals as small letters
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[65:91] = _FOLD[97:123] = np.arange(97, 123)


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Hashed counts of the n-grams of 1 to ``LONGEST_GRAM`` bytes of each whole text."""
    data, at = utf8(texts)
    text = np.repeat(np.arange(len(texts), dtype=np.int64) * BUCKETS, np.diff(at))
    codes = _FOLD[data]
    counts = np.zeros(len(texts) * BUCKETS)
    gram = np.zeros(len(data), np.uint32)
    for n in range(1, LONGEST_GRAM + 1):
        gram = (gram[:len(data) - n + 1] * np.uint32(0x01000193)) ^ codes[n - 1:]
        bucket = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        whole = text[:len(gram)] == text[n - 1:]
        counts += np.bincount((text[:len(gram)] + bucket)[whole], minlength=len(counts))
    return counts.reshape(len(texts), BUCKETS)


def codewords(languages: int) -> np.ndarray:
    """A row of bits for each language, far from the others.

    Up to six languages get every split of the languages in two; more get the random
    code, among several of a fixed seed, whose nearest codewords differ most.
    """
    if languages <= 6:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return (splits >> np.arange(languages)[:, None] & 1).astype(bool)
    random, best = np.random.default_rng(1), (-1, None)
    for _ in range(200):
        code = random.random((languages, 15 + 5 * languages.bit_length())) < 0.5
        code = code[:, code.any(0) & ~code.all(0)]
        apart = (code[:, None] != code[None]).sum(2) + code.shape[1] * np.eye(languages, dtype=int)
        best = max(best, (int(apart.min()), code), key=lambda x: x[0])
    return best[1]


@dataclass
class LanguageModel:
    """Languages, their codewords, and each bit's n-gram weights and reliability."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        """From the n-gram counts of each language."""
        code = codewords(len(languages))
        profile = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
        side = lambda bits: np.log(bits.T @ profile / np.maximum(bits.sum(0), 1)[:, None])
        weights = (side(code.astype(float)) - side(1.0 - code)).T
        margin = np.where(code, 1, -1) * (profile @ weights)
        trust = np.maximum(margin.min(0), 0) if len(languages) > 1 else np.zeros(code.shape[1])
        return cls(languages, code, weights, trust / max(trust.mean(), 1e-12)
                   if trust.size else trust)

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's language and its share of the likelihood, 0 to 1."""
        answer = counts @ self.weights / LONGEST_GRAM
        loss = np.stack([(self.trust * np.logaddexp(0, np.where(bits, -answer, answer))).sum(1)
                         for bits in self.code], 1) / max(self.code.shape[1] / 2, 1)
        likelihood = np.exp(loss.min(1, keepdims=True) - loss)
        return loss.argmin(1), likelihood.max(1) / likelihood.sum(1)


def fit_languages(documents: DataFrame, learn: F.Column | None = None,
                  rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from the texts and ``lang`` labels of up to ``rows_per_language`` rows each.

    ``learn`` chooses the rows that may be used.  Rows without text or label teach
    nothing; without any the result is None.
    """
    rows = documents.select("lang", "text", F.xxhash64("doc_id", "text").alias("key")).where(
        (learn if learn is not None else F.lit(True)) & F.col("lang").isNotNull()
        & F.col("text").isNotNull())
    # a language's rows are ranked in one task, so all but a few times as many as needed are left
    # out first, by the same order: those with the least keys stay
    sizes = stored(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")), "languages")
    part = (F.col("key") / F.lit(2.0 ** 64) + 0.5) * F.col("rows") <= 4 * rows_per_language
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = (rows.select("lang", "key").join(bounded_broadcast(sizes), "lang").where(part).withColumn("place", place)
              .where(F.col("place") <= rows_per_language).select("lang", "key").distinct())
    counted = (rows.join(F.broadcast(chosen), ["lang", "key"]).select("lang", "text")
               .mapInArrow(_language_counts, "lang string, bucket int, n double")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    if not len(counted):
        return None
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, counted["lang"]), counted["bucket"]] = counted["n"]
    return LanguageModel.fit(languages, counts)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        for low in range(0, batch.num_rows, _TEXTS):
            yield batch.slice(low, _TEXTS)


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in _blocks(batches):
        counts = gram_counts(batch.column("text"))
        for lang, row in zip(batch.column("lang").to_pylist(), counts):
            total[lang] = total.get(lang, 0) + row
    for lang, row in total.items():
        bucket = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(bucket)), pa.array(bucket.astype(np.int32)), pa.array(row[bucket])],
            ["lang", "bucket", "n"])


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``text`` rows.

    Only the text counts.  A null text, one without any letter, and every text when
    there is no model get ``und`` and score 0.  Repeated rows get equal answers.  Columns
    given under those three names are replaced, and all others stay.
    """
    documents = documents.drop("lang_pred", "score", "ambiguous")
    schema = documents.schema.fields

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            letters = np.array([any(map(str.isalpha, t or ""))
                                for t in batch.column("text").to_pylist()], bool)
            if model is None:
                letters[:] = False
                language, score = np.zeros(len(letters), int), np.zeros(len(letters))
            else:
                language, score = model.predict(gram_counts(batch.column("text")))
            names = np.where(letters, np.array(model.languages if model else [UNKNOWN], object)[
                language], UNKNOWN)
            score = np.where(letters, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(score),
                 pa.array(score < AMBIGUOUS)],
                [*batch.schema.names, "lang_pred", "score", "ambiguous"])

    from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType
    return documents.mapInArrow(predict, StructType([
        *schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
        StructField("ambiguous", BooleanType())]))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    documents = read_rows(spark, base_dir, "documents")
    held_out = bucket_of(F.col("doc_id"), 4, 2)
    model = fit_languages(documents.select("doc_id", "text", "lang"),
                          F.col("doc_id").isNotNull() & ~held_out)
    return identify_languages(documents.select(
        "doc_id", held_out.alias("held_out"), "text"), model).drop("text")
