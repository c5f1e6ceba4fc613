"""From raw documents to training sequences.

Each stage takes the documents that the stage before it kept, with all their columns;
the last one returns packed token sequences.  ``run`` writes every stage's result to
the shared work folder and reads it back, so a lost executor never sends the work back
to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logloom.llm.decontamination import contaminated_passages
from logloom.llm.language import fit_languages, identify_languages
from logloom.llm.near_texts import SIMILARITY, grouped_rows
from logloom.llm.packing import pack
from logloom.llm.personal_data import mask_personal_data
from logloom.llm.rows import beside_text, read_rows, stored
from logloom.llm.tokens import vocabulary_path
from logloom.operators.joins import bounded_broadcast


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is ambiguous.

    Without any labelled text to learn languages from, only those without letters go.
    """
    model = fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify_languages(beside_text(docs), model).where("lang_pred != 'und' and not ambiguous") \
        .select(*[F.col("text" if c == "text" else f"document.`{c}`") for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Ids may be null or repeat, so whole rows get a number.  They are stored with it, since
    another scan of the same files may number them otherwise.  The numbers of the others are sent
    to all tasks unless there are very many.
    """
    rows = stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")),
                  "corpus/numbered")
    groups = grouped_rows(rows.select("row", F.col("document.doc_id").alias("id"), "document.text"),
                          SIMILARITY)
    gone = stored(groups.where("not kept").select("row"), "corpus/near-copies")
    return rows.join(bounded_broadcast(gone), "row", "left_anti").select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Equal texts hold the same items, so texts are told apart by a hash.  The hashes of leaks are
    sent to all tasks unless there are very many.
    """
    text = F.xxhash64(F.col("text"))
    leaks = contaminated_passages(docs.select(text.alias("doc_id"), "text"), read_rows(spark, sf_dir, "benchmark"))
    found = stored(leaks.select(F.col("doc_id").alias("leak")).distinct(), "corpus/leaks")
    rows = docs.select(F.struct("*").alias("document"), text.alias("leak"))
    return rows.join(bounded_broadcast(found), "leak", "left_anti").select("document.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew where it does."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 4,096 token ids."""
    return pack(docs, vocabulary_path())


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_rows(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name}")
    return docs
