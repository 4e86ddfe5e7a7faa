"""Raw word statistics of a text corpus: lines, words, counts, digits.

A line is a newline-separated piece of a text; a raw word is a space-separated token of a line without
digits, with case and punctuation kept. Everything is expressed with array functions and ``explode``
inside the JVM; counts are hash aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.text import count_char, raw_tokens, text_lines
from tabulon.operators.relational import attach_scalar, top_k
from tabulon.sources.tables import table

DIGITS = "0123456789"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-empty line of the text files below ``folder``.

    Only the newline character ends a line; everything else, carriage returns included, is kept. Large files are
    read by several tasks.
    """
    rows = spark.read.option("recursiveFileLookup", "true").text(folder, lineSep="\n")
    return rows.filter(F.col("value") != "").select(F.col("value").alias("line"))


def article_texts(pages: DataFrame) -> DataFrame:
    """The text of every page row (repeats included) that has one, as column ``text``."""
    return pages.select(F.col("revision.text._VALUE").alias("text")).filter(F.col("text").isNotNull())


def lines(texts: DataFrame) -> DataFrame:
    """One row per non-empty line."""
    return texts.select(F.explode(text_lines(F.col("text"))).alias("line"))


def raw_words(texts: DataFrame) -> DataFrame:
    """One row per raw word occurrence."""
    return lines(texts).select(F.explode(raw_tokens(F.col("line"))).alias("word"))


def corpus_stats(texts: DataFrame) -> DataFrame:
    """Numbers of non-empty lines, raw words and distinct raw words."""
    per_line = lines(texts).select(F.size(raw_tokens(F.col("line"))).alias("n"))
    sizes = per_line.agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("words"))
    distinct = raw_words(texts).agg(F.count_distinct("word").alias("distinct_words"))
    return attach_scalar(sizes, distinct)


def word_counts(texts: DataFrame) -> DataFrame:
    return raw_words(texts).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def most_common_word(counts: DataFrame, length: int = 8, prefix: str = "s") -> DataFrame:
    """The most frequent word of exactly ``length`` characters starting with ``prefix``; no row if none."""
    hits = counts.filter((F.length("word") == length) & F.col("word").startswith(prefix))
    return top_k(hits, [F.col("count").desc(), F.col("word").asc()], 1, rank_col=None)


def digit_frequency(texts: DataFrame) -> DataFrame:
    """Occurrences of each digit per non-empty line; ten rows, 0.0 for absent digits, NULL without lines."""
    ls = lines(texts)
    sums = ls.agg(F.count(F.lit(1)).alias("_lines"),
                  *[F.sum(count_char(F.col("line"), d)).alias(f"d{d}") for d in DIGITS])
    pairs = ", ".join(f"{d}, d{d}" for d in DIGITS)
    return sums.select(F.expr(f"stack(10, {pairs}) AS (digit, n)"), "_lines").select(
        F.col("digit").cast("int").alias("digit"),
        F.try_divide(F.coalesce(F.col("n"), F.lit(0)).cast("double"), F.nullif(F.col("_lines"), F.lit(0)))
        .alias("average"))


def approx_distinct_words(texts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct raw words (relative standard deviation ``rsd``)."""
    return raw_words(texts).agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_estimate"))


def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return article_texts(table(spark, base_dir, "articles"))


def run_raw_words(spark, base_dir):
    return raw_words(_texts(spark, base_dir))


def run_corpus_stats(spark, base_dir):
    return corpus_stats(_texts(spark, base_dir))


def run_word_counts(spark, base_dir):
    return word_counts(_texts(spark, base_dir))


def run_most_common_word(spark, base_dir):
    return most_common_word(word_counts(_texts(spark, base_dir)))


def run_digit_frequency(spark, base_dir):
    return digit_frequency(_texts(spark, base_dir))


def run_approx_distinct_words(spark, base_dir):
    return approx_distinct_words(_texts(spark, base_dir))


# DuckDB statements of the same results, used by the tests.
LINES_SQL = """SELECT line FROM (SELECT unnest(string_split(revision.text._VALUE, chr(10))) AS line FROM articles
  WHERE revision.text._VALUE IS NOT NULL) WHERE line <> ''"""

RAW_WORDS_SQL = r"""WITH l AS (
  SELECT unnest(string_split(revision.text._VALUE, chr(10))) AS line FROM articles
  WHERE revision.text._VALUE IS NOT NULL),
w AS (SELECT unnest(string_split(line, ' ')) AS word FROM l WHERE line <> '')
SELECT word FROM w WHERE word <> '' AND NOT regexp_matches(word, '[0-9]')"""

WORD_COUNTS_SQL = "SELECT word, count(*) AS count FROM (" + RAW_WORDS_SQL + ") GROUP BY word"

CORPUS_STATS_SQL = r"""WITH l AS (
  SELECT unnest(string_split(revision.text._VALUE, chr(10))) AS line FROM articles
  WHERE revision.text._VALUE IS NOT NULL)
SELECT (SELECT count(*) FROM l WHERE line <> '') AS lines,
       (SELECT count(*) FROM (""" + RAW_WORDS_SQL + r""")) AS words,
       (SELECT count(DISTINCT word) FROM (""" + RAW_WORDS_SQL + "))  AS distinct_words"

MOST_COMMON_WORD_SQL = "SELECT word, count FROM (" + WORD_COUNTS_SQL + """)
WHERE length(word) = 8 AND starts_with(word, 's') ORDER BY count DESC, word LIMIT 1"""

DIGIT_FREQUENCY_SQL = r"""WITH l AS (
  SELECT unnest(string_split(revision.text._VALUE, chr(10))) AS line FROM articles
  WHERE revision.text._VALUE IS NOT NULL),
ne AS (SELECT line FROM l WHERE line <> ''),
d AS (SELECT CAST(unnest(range(10)) AS INTEGER) AS digit)
SELECT d.digit, CAST(coalesce((SELECT sum(length(line) - length(replace(line, CAST(d.digit AS VARCHAR), '')))
         FROM ne), 0) AS DOUBLE) / nullif((SELECT count(*) FROM ne), 0) AS average
FROM d"""
