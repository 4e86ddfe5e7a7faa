"""Phrases whose words stand together more often than chance would have it, from a weighted de Bruijn graph.

The graph's nodes are sequences of words; an edge leads from a phrase to the same phrase with one more word. Each word of
a text is counted once, at the longest edge that begins there: up to five words, fewer where a piece of text ends. The flow
through a shorter phrase is the sum over the longer edges that begin with it and over the pieces that end with it, so
its count needs no second look at the texts. Where all the flow through a phrase goes on along one edge, the path does
not branch and is compacted: only its longer phrase stays.

Most sequences of words occur once or twice. So two passes over the texts only count hashes: of words and pairs, and then
of three words in a row where both pairs may be frequent. The last pass ends an edge where a pair or three words are surely
too rare. No phrase that is frequent enough is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.components import stored
from tabulon.llm.flags import flagged, hash_flags
from tabulon.llm.words import Words, hash_words, mix, rolling_hashes, slices
from tabulon.sources.tables import table

LONGEST = 5
LEAST_COUNT = 100
MOST_PHRASES = 2000

#: Characters that end a piece of text, and those that end a word within it.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_ENDS = b" \t"
#: Bytes of text whose equal phrases are counted at once, and hashes that a task holds before it counts them.
COUNTED_BYTES = 1_000_000
COUNTED_AT_ONCE = 1 << 21


def _words(batch: pa.RecordBatch) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray]]:
    """Slices of a batch of (lang, lang_hash, text): the first text's place, words, which words have their successor
    in the same piece, and each word's hash of the language."""
    ends = np.isin(np.arange(256), np.frombuffer(PIECE_ENDS, np.uint8))
    for a, b, texts in slices(batch.column(2), COUNTED_BYTES):
        words = hash_words(texts, WORD_ENDS + PIECE_ENDS)
        if len(words.hashes):
            pieces = np.cumsum(ends[words.data], dtype=np.int32)[words.starts]
            follows = np.append(pieces[1:] == pieces[:-1], False)
            follows[words.bounds[1:][words.bounds[1:] > 0] - 1] = False
            langs = batch.column(1).slice(a, b - a).to_numpy().view(np.uint64)
            yield a, words, follows, np.repeat(langs, np.diff(words.bounds))


def _sequences(words: Words, langs: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each one on. The last ones of a text run into the next."""
    return np.resize(rolling_hashes(words, length), len(langs)) ^ langs


def _triples(flags: np.ndarray, words: Words, follows: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words make a pair with the next one that may be frequent, and which begin two such pairs in a row."""
    pairs = follows & flagged(flags, _sequences(words, langs, 2))
    return pairs, pairs & np.append(pairs[1:], False)


def _hashed_counts(texts: DataFrame, flags: np.ndarray | None = None) -> DataFrame:
    """hash and count of the words and pairs of neighbouring words of each language.

    With the flags of those that are frequent it counts three words in a row instead, where both pairs may be frequent.
    """
    shared = None if flags is None else texts.sparkSession.sparkContext.broadcast(flags)

    def count(hashes: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(hashes), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts, pa.int64())], ["hash", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, words, follows, langs in _words(batch):
                if shared is None:
                    held += [words.hashes ^ langs, _sequences(words, langs, 2)[follows]]
                    size += len(held[-1]) + len(held[-2])
                else:
                    held.append(_sequences(words, langs, 3)[_triples(shared.value, words, follows, langs)[1]])
                    size += len(held[-1])
                if size >= COUNTED_AT_ONCE:
                    yield count(held)
                    held, size = [], 0
        if held:
            yield count(held)

    return texts.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _longest_edges(texts: DataFrame, flags: np.ndarray, longest: int) -> DataFrame:
    """lang, phrase and count of the longest edges that begin at the words of the texts, without rare parts.

    A rare word begins no phrase and counts for the empty one.
    """
    shared = texts.sparkSession.sparkContext.broadcast(flags)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, follows, langs in _words(batch):
                frequent = flagged(shared.value, words.hashes ^ langs)
                pairs, triples = _triples(shared.value, words, follows, langs)
                triples = np.append(triples & flagged(shared.value, _sequences(words, langs, 3)), np.zeros(longest, bool))
                names = langs ^ np.where(frequent, words.hashes, np.uint64(0))
                sizes, reached = frequent.astype(np.int64), frequent
                for k in range(1, longest):
                    reached = reached & (pairs if k == 1 else triples[k - 2:k - 2 + len(reached)])
                    at = np.flatnonzero(reached)
                    names[at] = mix(names[at]) + words.hashes[at + k]
                    sizes[at] = k + 1
                _, at, counts = np.unique(names, return_index=True, return_counts=True)
                data, sizes = words.data.tobytes(), sizes[at]
                starts, ends = words.starts[at], words.ends[at + np.maximum(sizes, 1) - 1]
                phrases = [b" ".join(data[a:b].lower().split()) if size else b""
                           for a, b, size in zip(starts.tolist(), ends.tolist(), sizes.tolist(), strict=True)]
                owners = np.searchsorted(words.bounds, at, "right") - 1 + first
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(owners)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                    ["lang", "phrase", "n"])

    return texts.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _first(words: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, F.lit(1), size), " ")


def _flows(edges: DataFrame, least: int) -> DataFrame:
    """lang, phrase, size and flow of every phrase that occurs often enough, and of the empty one, which each word does."""
    words = edges.select("lang", "n", F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " ")).alias("words"))
    prefixes = words.select("lang", "n", "words", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("size"))
    flows = prefixes.groupBy("lang", _first(F.col("words"), F.col("size")).alias("phrase"), "size").agg(F.sum("n").alias("flow"))
    return flows.where((F.col("flow") >= least) | (F.col("size") == 0))


def _scored(flows: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n and score of every phrase of two words or more, by its lowest-scoring cut."""
    def side(name: str) -> DataFrame:
        return flows.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("flow").alias(name))

    words = F.split("phrase", " ")
    cuts = flows.where("size > 1").select("lang", "phrase", F.col("flow").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), words.alias("words"))
    cuts = cuts.select("lang", "phrase", "a", "k", _first(F.col("words"), F.col("k")).alias("l_part"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("r_part"))
    totals = flows.where("size = 0").select("lang", F.col("flow").alias("n"))
    exact = {name: f"cast({name} as decimal(19, 0))" for name in "alrn"}
    score = F.expr("(1000 * {a} * {n}) div ({l} * {r})".format(**exact))
    cuts = cuts.join(side("l"), ["lang", "l_part"]).join(side("r"), ["lang", "r_part"]).join(totals, "lang").withColumn("score", score)
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _compacted(phrases: DataFrame, flows: DataFrame) -> DataFrame:
    """The phrases through which more flows than through any edge that adds a word before or after them."""
    words = F.split("phrase", " ")
    longer = flows.where("size > 2").select("lang", "flow", F.explode(F.array(
        _first(words, F.col("size") - 1), F.array_join(F.slice(words, F.lit(2), F.col("size") - 1), " "))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("flow").alias("goes_on"))
    return phrases.join(longer, ["lang", "phrase"], "left").where("goes_on is null or goes_on < a").drop("goes_on")


def mine_phrases(docs: DataFrame, least_count: int = LEAST_COUNT, longest: int = LONGEST, most: int = MOST_PHRASES) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the ``most`` strongest phrases of every language.

    ``a`` counts the phrase's occurrences, ``n`` all words of the language. ``l`` and ``r`` count the two parts of the
    phrase's weakest cut, whose score is 1000 a n / (l r), rounded down. Phrases have two to ``longest`` words and occur
    ``least_count`` times or more; those that only occur within one longer phrase are left out. Case counts only
    outside A-Z. Documents without a language have ``und``; those without words add nothing. Other columns are ignored.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"), "text")
    frequent = F.col("n") >= least_count
    flags = hash_flags(_hashed_counts(texts).where(frequent))
    edges = _longest_edges(texts, flags | hash_flags(_hashed_counts(texts, flags).where(frequent)), longest)
    flows = stored(_flows(edges, least_count), "phrase-flows")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _compacted(_scored(flows), flows).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return mine_phrases(table(spark, base_dir, "documents"))
