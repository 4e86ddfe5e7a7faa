"""Article corpus: cleaned words, top words, document frequencies and per-article word profiles.

Pages come as nested rows (title, revision.timestamp, revision.text._VALUE), the shape of an XML dump.
Repeated page rows are whole copies and are removed by id before counting. Word lists are arrays built
with higher-order functions; counts explode them into hash aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.calendar import ntz_literal
from tabulon.functions.text import clean_words as clean_words_expr
from tabulon.functions.text import occurrences
from tabulon.operators.relational import (attach_scalar, dedupe_by_key, pivot_ranks, share_of_total, top_k,
                                          top_n_per_group)

PAGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("revision", T.StructType([
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("text", T.StructType([T.StructField("_VALUE", T.StringType())])),
    ])),
])


def read_pages_xml(spark: SparkSession, folder: str, row_tag: str = "page") -> DataFrame:
    """Every ``row_tag`` element in every XML file below ``folder``, under the declared page schema.

    Files are cut at the closing tags, so a large one is read by many tasks. Text is kept as written. The XML
    parser drops text that is white space only, so such a text is read again by its path.
    """
    end = f"</{row_tag}>"
    pieces = spark.read.option("recursiveFileLookup", "true").text(folder, lineSep=end)
    start = F.regexp_instr("value", F.lit(f"<{row_tag}[\\s>]"))
    element = pieces.filter(start > 0).select(F.concat(F.expr(f"substring(value, regexp_instr(value, '<{row_tag}[ >]'))"), F.lit(end)).alias("xml"))
    options = {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST", "rowTag": row_tag}
    page = F.from_xml("xml", PAGE_SCHEMA.simpleString(), options)
    blank = F.expr(f"nullif(xpath_string(xml, '/{row_tag}/revision/text'), '')")
    rows = element.select("xml", page.alias("page"))
    text = F.col("page.revision.text")
    kept = F.when(text["_VALUE"].isNotNull(), text).otherwise(F.struct(blank.alias("_VALUE")))
    revision = F.when(F.col("page.revision").isNotNull(), F.struct(F.col("page.revision.timestamp").alias("timestamp"), kept.alias("text")))
    return rows.select("page.id", "page.title", revision.alias("revision"))


def article_fields(pages: DataFrame) -> DataFrame:
    """Title, text (untrimmed) and revision time of every page row, repeats included."""
    return pages.select(
        "id", "title", F.col("revision.text._VALUE").alias("text"), F.col("revision.timestamp").alias("timestamp"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """One row per distinct id."""
    return dedupe_by_key(article_fields(pages), ["id"])


def clean_words(articles: DataFrame, min_len: int = 5) -> DataFrame:
    """Each article's cleaned word list, in text order with repeats."""
    return articles.select("id", clean_words_expr(F.col("text"), min_len).alias("words"))


def word_totals(words: DataFrame) -> DataFrame:
    return (words.select(F.explode("words").alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("total_count")))


def top_words(words: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent cleaned words, ties in code-point order."""
    ranked = top_k(word_totals(words), [F.col("total_count").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "word", "total_count")


def top_words_share(top: DataFrame) -> DataFrame:
    return share_of_total(top, "total_count").select("rank", "word", "total_count", "share_pct", "first_to_last")


def articles_with_term(articles: DataFrame, term: str = "delquinka", more_than: int = 5) -> DataFrame:
    """Articles whose cleaned words hold ``term`` strictly more than ``more_than`` times.

    The rows may hold repeats, which are removed from the few that pass.
    """
    n = occurrences(clean_words_expr(F.col("text")), term.lower())
    found = articles.select("id", "title", n.cast("long").alias("occurrences")).filter(F.col("occurrences") > more_than)
    return dedupe_by_key(found, ["id"])


def longest_common_words(articles: DataFrame, percents=(10, 25, 50, 75, 90), k: int = 10) -> DataFrame:
    """For each threshold p, the k longest words found in at least p % of all articles; always k rows."""
    docs = articles.agg(F.count(F.lit(1)).alias("_docs"))
    doc_freq = (articles.select(F.explode(F.array_distinct(clean_words_expr(F.col("text")))).alias("word"))
                .groupBy("word").agg(F.count(F.lit(1)).alias("df")))
    thresholds = F.explode(F.array(*[F.lit(p) for p in percents])).alias("p")
    common = (attach_scalar(doc_freq, docs).select("word", "df", "_docs", thresholds)
              .filter(F.col("df") * 100 >= F.col("p") * F.col("_docs")))
    ranked = top_n_per_group(common, ["p"], [F.length("word").desc(), F.col("word").asc()], k)
    spark = articles.sparkSession
    skeleton = spark.range(1, k + 1).select(F.col("id").cast("int").alias("rank"))
    cols = [F.max(F.when(F.col("p") == p, F.col("word"))).alias(f"word_{p}") for p in percents]
    by_rank = ranked.groupBy(F.col("rank").cast("int").alias("rank")).agg(*cols)
    return skeleton.join(F.broadcast(by_rank), "rank", "left").orderBy("rank")


def article_top_words(articles: DataFrame, before: dt.datetime = dt.datetime(2025, 10, 1), n: int = 5) -> DataFrame:
    """Per article revised before ``before``: date, character count and its n most frequent cleaned words.

    The rows may hold repeats, which are removed after the date filter.
    """
    recent = articles.filter(F.col("timestamp") < ntz_literal(before))
    counts = (dedupe_by_key(recent.select("id", "text"), ["id"]).select("id", F.explode(clean_words_expr(F.col("text"))).alias("word"))
              .groupBy("id", "word").agg(F.count(F.lit(1)).alias("n")))
    ranked = top_n_per_group(counts, ["id"], [F.col("n").desc(), F.col("word").asc()], n)
    wide = pivot_ranks(ranked, ["id"], "rank", "word", n, "word_")
    info = dedupe_by_key(recent.select("id", "title", F.to_date("timestamp").alias("date"),
                                       F.length("text").cast("int").alias("characters")), ["id"])
    return info.join(wide, "id").select("id", "title", "date", "characters", *[f"word_{i}" for i in range(1, n + 1)])


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{base_dir.rstrip('/')}/articles.parquet")


def _articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_articles(_pages(spark, base_dir))


def run_extract_articles(spark, base_dir):
    return _articles(spark, base_dir)


def run_clean_words(spark, base_dir):
    return clean_words(_articles(spark, base_dir))


def run_top_words(spark, base_dir):
    return top_words(clean_words(_articles(spark, base_dir)))


def run_top_words_share(spark, base_dir):
    return top_words_share(run_top_words(spark, base_dir))


def run_articles_with_term(spark, base_dir):
    return articles_with_term(article_fields(_pages(spark, base_dir)))


def run_longest_common_words(spark, base_dir):
    return longest_common_words(_articles(spark, base_dir))


def run_article_top_words(spark, base_dir):
    return article_top_words(article_fields(_pages(spark, base_dir)))


# DuckDB statements of the same results, used by the tests.
ARTICLES_SQL = """a AS (SELECT DISTINCT ON (id) id, title, revision.text._VALUE AS text,
  revision.timestamp AS timestamp FROM articles)"""

EXTRACT_ARTICLES_SQL = "WITH " + ARTICLES_SQL + " SELECT id, title, text, timestamp FROM a"

CLEAN_WORDS_SQL = "WITH " + ARTICLES_SQL + r""",
t AS (SELECT id, list_transform(regexp_split_to_array(coalesce(text, ''), '[ \t\n\r]+'),
        lambda x: lower(translate(x, '.,;:!?()[]{}', ''))) AS toks FROM a)
SELECT id, list_filter(toks, lambda w: regexp_full_match(w, '[a-z-]+') AND length(w) >= 5 AND w NOT IN
  ('january','february','march','april','may','june','july','august','september','october','november',
   'december','summer','autumn','winter','spring')) AS words FROM t"""

_WORD_TOTALS_SQL = "WITH cw AS (" + CLEAN_WORDS_SQL + """),
tot AS (SELECT word, count(*) AS total_count FROM (SELECT unnest(words) AS word FROM cw) GROUP BY word),
top AS (SELECT CAST(row_number() OVER (ORDER BY total_count DESC, word) AS INTEGER) AS rank, word, total_count
        FROM tot ORDER BY rank LIMIT 10)"""

TOP_WORDS_SQL = _WORD_TOTALS_SQL + " SELECT rank, word, total_count FROM top"

TOP_WORDS_SHARE_SQL = _WORD_TOTALS_SQL + """
SELECT rank, word, total_count,
  CAST(floor((total_count * 20000 + sum(total_count) OVER ()) / (2 * sum(total_count) OVER ())) AS DOUBLE) / 100 AS share_pct,
  CAST(first_value(total_count) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS DOUBLE)
   / last_value(total_count) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
   AS first_to_last
FROM top"""

ARTICLES_WITH_TERM_SQL = "WITH cw AS (" + CLEAN_WORDS_SQL + """)
SELECT a.id, a.title, CAST(len(list_filter(cw.words, lambda w: w = 'delquinka')) AS BIGINT) AS occurrences
FROM (SELECT DISTINCT ON (id) id, title FROM articles) a JOIN cw USING (id)
WHERE len(list_filter(cw.words, lambda w: w = 'delquinka')) > 5"""

LONGEST_COMMON_WORDS_SQL = "WITH cw AS (" + CLEAN_WORDS_SQL + """),
n AS (SELECT count(*) AS docs FROM cw),
dfq AS (SELECT word, count(*) AS df FROM (SELECT DISTINCT id, unnest(words) AS word FROM cw) GROUP BY word),
p AS (SELECT unnest([10, 25, 50, 75, 90]) AS p),
ranked AS (SELECT p.p, word, row_number() OVER (PARTITION BY p.p ORDER BY length(word) DESC, word) AS rank
           FROM dfq, p, n WHERE dfq.df * 100 >= p.p * n.docs),
r AS (SELECT CAST(unnest(range(1, 11)) AS INTEGER) AS rank)
SELECT r.rank,
  max(CASE WHEN p = 10 THEN word END) AS word_10, max(CASE WHEN p = 25 THEN word END) AS word_25,
  max(CASE WHEN p = 50 THEN word END) AS word_50, max(CASE WHEN p = 75 THEN word END) AS word_75,
  max(CASE WHEN p = 90 THEN word END) AS word_90
FROM r LEFT JOIN ranked ON r.rank = ranked.rank GROUP BY r.rank ORDER BY r.rank"""

ARTICLE_TOP_WORDS_SQL = "WITH cw AS (" + CLEAN_WORDS_SQL + """),
rec AS (SELECT * FROM (SELECT DISTINCT ON (id) id, title, revision.timestamp AS ts, revision.text._VALUE AS text
        FROM articles) WHERE ts < TIMESTAMP '2025-10-01 00:00:00'),
c AS (SELECT id, word, count(*) AS n FROM (SELECT id, unnest(words) AS word FROM cw) GROUP BY id, word),
r AS (SELECT id, word, row_number() OVER (PARTITION BY id ORDER BY n DESC, word) AS rank FROM c)
SELECT rec.id, rec.title, CAST(rec.ts AS DATE) AS date, CAST(length(rec.text) AS INTEGER) AS characters,
  max(CASE WHEN rank = 1 THEN word END) AS word_1, max(CASE WHEN rank = 2 THEN word END) AS word_2,
  max(CASE WHEN rank = 3 THEN word END) AS word_3, max(CASE WHEN rank = 4 THEN word END) AS word_4,
  max(CASE WHEN rank = 5 THEN word END) AS word_5
FROM rec JOIN r ON rec.id = r.id AND r.rank <= 5 GROUP BY 1, 2, 3, 4"""
