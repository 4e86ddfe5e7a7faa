"""Personal data in whole texts: fixed formats, and further identifiers by the contexts that formats appear in.

Matches of the fixed formats are the seeds. The words in front of a seed are a lexical pattern. Patterns and the
number-like or address-like strings behind them form a graph: a pattern is worth the mean of its instances, an
instance the best of its patterns, and a seed always 1. After a few turns the patterns that stand almost only in
front of personal data mark their other instances too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.spans import match_spans
from tabulon.session import fresh_dir
from tabulon.sources.tables import table

KINDS = ["email", "ip", "card", "phone", "other"]
#: Formats. Possessive repeats and look-behinds only save time: they match what the plain forms match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a format to be looked for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: Strings that may be identifiers: number groups of six characters or more, and anything around an @.
CANDIDATE = r"[+(]?[0-9][0-9()./\x20-]{4,}[0-9]|[^\s@]{1,64}+@[^\s@]++"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"

TURNS = 3
LEAST_SEEDS = 5
LEAST_WORTH = 0.9


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    """Whether a match of a format is one: number ranges, digit counts and check digit."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(IP_PARTS)
    if kind == "card":
        return F.length(digits).between(14, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def spans_of(kind: str, text: Column) -> Column:
    """Valid matches of one format as (start, kind index, end)."""
    found = F.filter(match_spans(text, PATTERNS[kind]), lambda s: is_valid(kind, s["match"]))
    index = F.lit(KINDS.index(kind)).alias("kind")
    spans = F.transform(found, lambda s: F.struct(s["start"].alias("start"), index, s["end"].alias("end")))
    return F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def format_spans(text: Column) -> Column:
    """Spans of all formats, by start and then by kind."""
    return F.array_sort(F.concat(*(spans_of(kind, text) for kind in PATTERNS)))


def with_pattern(span: Column) -> Column:
    """A candidate's place and text with its pattern, the two words in front of it."""
    words = F.regexp_extract(span["before"], r"(\S++\s++\S++)\s*+$", 1)
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["match"].alias("match"), F.lower(words).alias("pattern"))


def learn_patterns(candidates: DataFrame, turns: int = TURNS) -> DataFrame:
    """Patterns that mark identifiers, from (pattern, match, seed) rows.

    A pattern needs ``LEAST_SEEDS`` different seeds and a worth of ``LEAST_WORTH``.
    """
    edges = candidates.where("pattern <> ''").groupBy("pattern", "match").agg(F.max("seed").cast("double").alias("seed"))
    worth = edges.groupBy("match").agg(F.max("seed").alias("worth"))
    for turn in range(turns):
        scored = edges.join(worth, "match").groupBy("pattern").agg(F.avg("worth").alias("pattern_worth"), F.sum("seed").alias("seeds"))
        scored = scored.where(F.col("seeds") >= LEAST_SEEDS)
        if turn < turns - 1:
            best = edges.join(scored, "pattern", "left").groupBy("match").agg(
                F.max("seed").alias("seed"), F.max("pattern_worth").alias("best"))
            worth = best.select("match", F.greatest("seed", F.coalesce("best", F.lit(0.0))).alias("worth"))
    return scored.where(F.col("pattern_worth") >= LEAST_WORTH).select("pattern", "pattern_worth")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data of every row.

    Returns doc_id and ``spans``, an array of (start, kind, end) in code points, ``kind`` an index into ``KINDS``.
    Null and empty texts have no spans. Rows that repeat are kept apart; other columns are ignored. What the scan
    finds in each text is written below the session's shared folder, so texts are read once.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    hint = text.rlike("[0-9][0-9()./\\x20-]{4}|@")
    path = fresh_dir(spark, "personal-data")
    docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), format_spans(text).alias("formats"),
        F.when(hint, F.transform(match_spans(text, CANDIDATE), with_pattern)).alias("candidates"),
    ).write.parquet(path)
    scanned = spark.read.parquet(path)
    found = scanned.select("row", "formats", F.explode("candidates").alias("c")).select(
        "row", F.col("c.start").alias("start"), F.col("c.end").alias("end"), F.col("c.match").alias("match"), F.col("c.pattern").alias("pattern"),
        F.exists("formats", lambda s: (s["start"] < F.col("c.end")) & (s["end"] > F.col("c.start"))).alias("seed"))
    more = (
        found.where("not seed").join(learn_patterns(found), "pattern").groupBy("row")
        .agg(F.collect_list(F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")).alias("more"))
    )
    return scanned.join(more, "row", "left").select(
        "doc_id", F.when(F.col("more").isNull(), F.col("formats")).otherwise(F.array_sort(F.concat("formats", "more"))).alias("spans"))


def spell(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts by format, a digest of the format spans and all spans of every document."""
    found = find_personal_data(table(spark, base_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, KINDS.index(k)))).cast("long").alias(f"n_{k}") for k in PATTERNS]
    formats = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select("doc_id", *counts, F.sha2(spell(formats), 256).alias("base_sha256"), spell(F.col("spans")).alias("spans"))
