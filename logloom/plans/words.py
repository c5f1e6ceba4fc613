"""Word jobs over the ``word_lines`` table (one text line per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logloom.operators import words as ops
from logloom.operators.ranking import adjacent_pairs as pair_rows, top_k_per_group
from logloom.session import scratch_path
from logloom.sinks.text import write_text
from logloom.sources.files import read_lines
from logloom.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, "word_lines", list(cols) or ["line_id", "value"])


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.word_count(_lines(spark, base_dir, "value"))


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.tokenize(_lines(spark, base_dir))


def word_count_to_files(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Counts sorted by count (then word), written as ``word,cnt`` lines in that
    order to a new folder; fails if the folder exists."""
    # the checkpointed counts are sorted, part by part, so they are written as they lie
    ranked = ops.word_count_sorted(_lines(spark, base_dir, "value"))
    out = output or scratch_path(spark, "text/word_count_to_files")
    write_text(ranked, out, ["word", "cnt"])
    return ranked


def top_words_per_file(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Each file's k most frequent words (ties by word), from ``word_lines``."""
    counts = ops.words(_lines(spark, base_dir, "path", "value"), keep=("path",)) \
        .groupBy("path", "word").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k_per_group(counts, ["path"], [F.desc("cnt"), F.asc("word")], k) \
        .select("path", "word", "cnt", "rank")


def word_count_of_folder(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Count the words of every text file in ``folder``; write ``word,cnt`` lines
    sorted by count (then word) to a new folder, failing if it exists."""
    ranked = ops.word_count_sorted(read_lines(spark, folder))
    out = output or scratch_path(spark, "text/word_count_of_folder")
    write_text(ranked, out, ["word", "cnt"])
    return ranked


def adjacent_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line with the line before it in the same file."""
    rows = _lines(spark, base_dir, "path", "line_no", "value")
    return pair_rows(rows, ["path"], "line_no", "value").select(
        "path", "line_no", "prev_line_no", "prev_value", "value")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating each job's result.

LINE_TOKENS_SQL = r"""
line_tokens AS (
  SELECT line_id, path, line_no,
         CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM word_lines)
"""

WORD_COUNT_SQL = "WITH " + LINE_TOKENS_SQL + """
SELECT word, count(*)::BIGINT AS cnt FROM (SELECT unnest(toks) AS word FROM line_tokens) GROUP BY word
"""

TOKENS_SQL = "WITH " + LINE_TOKENS_SQL + """
SELECT line_id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos, unnest(toks) AS word
FROM line_tokens
"""

SORTED_WORD_COUNT_SQL = "WITH counts AS (" + WORD_COUNT_SQL + """)
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS pos FROM counts
"""

ADJACENT_LINES_SQL = """
SELECT path, line_no, prev_line_no, prev_value, value FROM (
  SELECT path, line_no, value,
         lag(line_no) OVER (PARTITION BY path ORDER BY line_no) AS prev_line_no,
         lag(value) OVER (PARTITION BY path ORDER BY line_no) AS prev_value
  FROM word_lines) WHERE prev_line_no IS NOT NULL
"""
TOP_WORDS_PER_FILE_SQL = "WITH " + LINE_TOKENS_SQL + """
, counts AS (SELECT path, word, count(*)::BIGINT AS cnt FROM (SELECT path, unnest(toks) AS word FROM line_tokens)
             GROUP BY path, word)
SELECT path, word, cnt, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY path ORDER BY cnt DESC, word) AS INTEGER) AS rank FROM counts)
WHERE rank <= 3
"""
