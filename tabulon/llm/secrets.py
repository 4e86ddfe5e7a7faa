"""Secrets in whole texts: candidate strings, and a random forest that sorts out the false ones.

Candidates are keys of a known form, all values that are assigned to a name like "password", and long strings
without blanks that hold a digit, as keys and tokens do, but also numbers, addresses and file names. The forest judges a candidate by its length, the changes of character kind in it, the
part that common words cover, where the text comes from and the words next to it. It learns from labelled
findings; ``label_by_rule`` makes some from a corpus whose findings nobody has reviewed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.components import stored
from tabulon.llm.spans import match_spans
from tabulon.sources.tables import table

#: Words that show up in names and addresses rather than in keys.
COMMON_WORDS = ["test", "example", "user", "name", "mail", "file", "data", "version", "index", "image", "page", "http", "www", "com",
                "org", "net", "config", "value", "default", "sample", "local", "host"]
#: Words that announce a secret.
NAMES = r"(?i:pass(?:word|wd|phrase)?|pwd|token|secret|credential|api[_ -]?key|access[_ -]?key|auth)"
ASSIGNMENT = NAMES + r"[\"'\])]{0,2}\s{0,3}(?::=|=>|==?|:)\s{0,3}"
SECRET_WORDS = rf"{NAMES}\W{{0,4}}$|{ASSIGNMENT}[\"']?$"
KNOWN_KEY = r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36})(?![A-Za-z0-9])"
#: An assigned value reaches to the closing quote, or without quotes to the next blank. The short look behind comes
#: first because it rules out most places.
CANDIDATE = "|".join([
    rf"(?<=\")(?<={ASSIGNMENT}\")[^\"\r\n][^\r\n]*?(?=(?<!\\)\")", rf"(?<=')(?<={ASSIGNMENT}')[^'\r\n][^\r\n]*?(?=(?<!\\)')",
    rf"(?<=[\s=:>\"'])(?<={ASSIGNMENT}[\"']?)[^\s\"'=:>](?:\S*[^\s,;\"'])?",
    r"(?<![A-Za-z0-9_/+.@-])(?=[A-Za-z_/+.@-]*+[0-9])[A-Za-z0-9_/+.@-]{12,}+=*+", KNOWN_KEY])
HINT = r"[0-9=:]|AKIA|ASIA|gh[pousr]_"
TEST_PLACES = r"(?i)test|example|sample|docs?(/|$)"
FEATURES = ["length", "digit_share", "kind_changes", "upper_share", "word_share", "from_test_place", "announced", "assigned", "quoted", "known_form"]
#: How far before a candidate a word announces it, in characters.
NEAR_CHARS = 48
#: Most labelled findings of either label that the forest is fitted on.
MOST_LABELLED = 5_000
LEAST_CHANCE = 0.5
MASK = "[secret]"


def kind_changes(match: Column) -> Column:
    """Share of neighbouring characters of different kind: small letters, capitals, digits, others."""
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(match, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    return (F.length(kinds) - 1) / F.length(match)


def share_of(match: Column, pattern: str) -> Column:
    """Share of the characters that a pattern matches."""
    return 1 - F.length(F.regexp_replace(match, pattern, "")) / F.length(match)


def find_candidates(docs: DataFrame, place: str = "source") -> DataFrame:
    """One row for each candidate: doc_id, text_hash, start, end, match, before and the features.

    ``place`` names the column that says where a text comes from; it may hold nulls. Null and empty texts have no
    candidates. Offsets count code points.
    """
    text = F.col("text")
    spans = F.when(text.rlike(HINT), match_spans(text, CANDIDATE, through=True))
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col(place).cast("string").alias("place"), F.explode(spans).alias("s"))
    match, before = F.col("match"), F.right("before", F.lit(NEAR_CHARS))
    return found.select("doc_id", "text_hash", "place", "s.*").withColumns({
        "length": F.length(match).cast("double"), "digit_share": share_of(match, "[0-9]"), "kind_changes": kind_changes(match),
        "upper_share": share_of(match, "[A-Z]"), "word_share": share_of(F.lower(match), "|".join(COMMON_WORDS)),
        "from_test_place": F.coalesce(F.col("place").rlike(TEST_PLACES), F.lit(False)).cast("double"),
        "announced": before.rlike(SECRET_WORDS).cast("double"), "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("double"),
        "quoted": before.rlike(r"[\"']$").cast("double"), "known_form": match.rlike(KNOWN_KEY).cast("double"),
    }).drop("place")


def label_by_rule(candidates: DataFrame) -> DataFrame:
    """Candidates whose form or announcement settles the matter, with ``is_secret``.

    Access keys of a known form and announced values are secrets; plain numbers, mail and host names, empty values and
    references to variables are not.
    """
    known_form = F.col("known_form") == 1
    harmless = F.col("match").rlike(r"^[0-9./+-]+$|^[^@\s]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+$|^(?i:none|null|nil|true|false)$|^\$\{\w+\}$|\.(com|org|net|html?|pdf|png|jpe?g)$")
    label = F.when(known_form | ((F.col("announced") == 1) & ~harmless), 1.0).when(harmless, 0.0)
    return candidates.withColumn("is_secret", label).where("is_secret is not null")


def train(findings: DataFrame) -> PipelineModel | None:
    """Fit the forest on labelled findings (features and ``is_secret``). Without both labels there is no forest."""
    order = F.xxhash64("match", "start")
    parts = [findings.where(F.col("is_secret") == label).orderBy(order, "match", "doc_id", "start").limit(MOST_LABELLED) for label in (0.0, 1.0)]
    sample = stored(parts[0].unionAll(parts[1]).select(*FEATURES, "is_secret"), "secret-findings")
    if sample.select("is_secret").distinct().count() < 2:
        return None
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=20, maxDepth=5, seed=7)
    return PipelineModel([gather, forest.fit(gather.transform(sample))])


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, place: str = "source") -> DataFrame:
    """doc_id, text_hash, start, end, match and chance of every candidate that the forest takes for a secret.

    Without labelled ``findings`` those that a rule can settle are used. Where these hold one label only, the
    candidates that a rule calls secrets are returned. Rows with the same doc_id and text count as one.
    """
    candidates = stored(find_candidates(docs, place).dropDuplicates(["doc_id", "text_hash", "start"]), "secret-candidates")
    labelled = label_by_rule(candidates) if findings is None else findings
    columns = ["doc_id", "text_hash", "start", "end", "match"]
    forest = train(labelled)
    if forest is None:
        return label_by_rule(candidates).where("is_secret = 1").select(*columns, F.lit(1.0).alias("chance"))
    chance = vector_to_array("probability")[1]
    return forest.transform(candidates).select(*columns, chance.alias("chance")).where(F.col("chance") >= LEAST_CHANCE)


def mask_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """All rows and columns, with each secret in ``text`` replaced by a mark."""
    spans = find_secrets(docs, findings).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    spans = stored(spans, "secret-spans")
    gaps = F.arrays_zip(F.concat(F.array(F.lit(0)), F.col("_spans.end")).alias("a"), F.concat(F.col("_spans.start"), F.array(F.length("text"))).alias("b"))
    masked = F.array_join(F.transform(gaps, lambda gap: F.substring("text", gap["a"] + 1, gap["b"] - gap["a"])), MASK)
    joined = docs.join(spans, (F.xxhash64("text") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked)).select(docs.columns)


def run_secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every secret in the documents, with its place and the forest's confidence."""
    return find_secrets(table(spark, base_dir, "documents")).drop("text_hash")
