"""License notices in whole texts, found by diagonal voting.

Every run of three words is looked up among the runs of the license templates. A hit votes for the diagonal
document position minus template position, which is where the whole notice would start. A notice that is
quoted word for word puts all its votes on one diagonal; inserted or dropped words spread them over
neighbouring ones, which are merged before the share of the template's words that was found is checked. Runs may
leave out a word, in the document and in a notice, so that one word more or less hides none of the words around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.sources.tables import table

#: Phrases that name a license by themselves, wherever their words stand in a row.
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]
#: Longer notices, which may differ from the template in a few words.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
]
#: Words that tell one license from another. A notice without one that its template has is not that license's.
TELLING_WORDS = {"mit", "apache", "gnu", "general", "cc", "by", "nc", "2", "3"}
WORD_END = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RUN = 3
DRIFT = 2
LEAST_SHARE = 0.75
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased: runs of ASCII letters, digits and all non-ASCII characters."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), WORD_END, -1), "")


def word_windows(array: Column) -> Column:
    """An array with ``RUN + 1`` neighbouring words for each word; the last ones are padded with nulls."""
    return F.arrays_zip(*(F.slice(array, F.lit(i + 1), F.greatest(F.size(array), F.lit(1))).alias(f"w{i}") for i in range(RUN + 1)))


def word_runs(window: Column) -> Column:
    """The runs of ``RUN`` words that start a window: the plain one, then those that leave out a word between."""
    kept = [[i for i in range(RUN + 1) if i != left_out] for left_out in range(RUN, 0, -1)]
    return F.array(*(F.struct(*(window[f"w{i}"].alias(f"w{k}") for k, i in enumerate(places))) for places in kept))


def template_runs(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """One row for each run of words of each template: some dozens."""
    rows = [(i, label, text, i < len(phrases)) for i, (label, text) in enumerate(phrases + notices)]
    runs = spark.createDataFrame(rows, "template int, label string, template_text string, exact boolean")
    runs = runs.withColumn("template_words", words(F.col("template_text")))
    runs = runs.select("template", "label", "exact", "template_words", F.posexplode(word_windows(F.col("template_words"))).alias("template_word", "window"))
    runs = runs.select("*", F.posexplode(word_runs(F.col("window"))).alias("template_gap", "run"))
    covers = F.element_at(F.array(*(F.array(*(F.col("template_word") + i for i in range(RUN + 1) if i != left_out))
                                    for left_out in range(RUN, 0, -1))), F.col("template_gap") + 1)
    return (
        runs.where(f"run.w{RUN - 1} is not null and (template_gap = 0 or not exact)")
        .withColumns({"covers": covers, "run_hash": F.xxhash64("run")}).drop("window")
    )


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """License spans of every row.

    Returns doc_id, n_words and ``places``, an array of (label, exact, start, end, share) in words from 0, empty
    for a text without notices and for null and empty texts. ``exact`` places are those of ``phrases``; the
    others hold ``LEAST_SHARE`` or more of a notice's words, those of ``TELLING_WORDS`` all included. Rows that repeat are kept apart; other columns are ignored.
    """
    templates = template_runs(docs.sparkSession, phrases, notices).withColumnRenamed("run", "template_run")
    runs = (
        docs.select("doc_id", words(F.col("text")).alias("words"), F.monotonically_increasing_id().alias("row"))
        .select("doc_id", "row", F.size("words").alias("n_words"), F.posexplode_outer(word_windows(F.col("words"))).alias("word", "window"))
        .select("doc_id", "row", "n_words", "word", F.posexplode(word_runs(F.col("window"))).alias("gap", "run"))
        .withColumn("run_hash", F.xxhash64("run"))
    )
    votes = (
        runs.join(F.broadcast(templates), (runs.run_hash == templates.run_hash) & (runs.run == templates.template_run) & ((runs.gap == 0) | ~templates.exact), "left")
        .where("template is not null or (coalesce(word, 0) = 0 and gap = 0)")
        .select("row", "doc_id", "n_words", "template", "label", "exact", "template_words", "covers", "word", "gap",
                (F.col("word") - F.col("template_word")).alias("diagonal"))
        .repartition("row")
    )
    by_template = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(by_template)
    merged = (
        votes.withColumn("breaks", F.when(gap > F.when(F.col("exact"), 0).otherwise(DRIFT), 1).otherwise(0))
        .withColumn("place", F.sum("breaks").over(by_template))
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "template_words", "place")
        .agg(F.min("word").cast("long").alias("start"), F.max(F.col("word") + RUN + F.signum("gap")).cast("long").alias("end"),
             F.array_distinct(F.flatten(F.collect_set("covers"))).alias("found"))
        .withColumn("share", F.size("found") / F.size("template_words"))
    )
    found_words = F.transform("found", lambda i: F.get("template_words", i))
    lacks = F.exists("template_words", lambda w: w.isin(*TELLING_WORDS) & ~F.array_contains(found_words, w))
    holds = F.when(F.col("exact"), F.col("share") == 1).otherwise((F.col("share") >= LEAST_SHARE) & ~lacks)
    place = F.when(holds, F.struct("label", "exact", "start", "end", "share"))
    return merged.groupBy("row", "doc_id", "n_words").agg(F.sort_array(F.collect_list(place)).alias("places")).drop("row")


def joined_labels(places: Column) -> Column:
    """The distinct labels in order, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")


def run_license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of every document the number and range of exact license phrases, the labels found and a score."""
    found = scan_licenses(table(spark, base_dir, "documents"))
    exact = F.filter("places", lambda p: p["exact"])
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda p: p["start"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda p: p["start"])).alias("last_word"),
        joined_labels(exact).alias("base_labels"), joined_labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))
