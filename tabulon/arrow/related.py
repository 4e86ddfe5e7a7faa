"""The articles whose vocabulary is most similar to that of each article, without a row for every pair.

Articles are sorted by the size of their vocabulary and cut into blocks. Each block is first compared with itself. That
gives every article some neighbours, and so a similarity that any further one must reach. Two vocabularies can't be more
similar than the smaller is to the larger, which rules out many pairs of blocks. The rest are compared block by block
inside tasks, and each returns only the neighbours that may still count. No neighbour is missed.

A task gets a pair of strips, each of many blocks. There are few strips, so an article is sent to few tasks however many
articles there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.sets import shared_counts
from tabulon.operators.relational import top_n_per_group
from tabulon.plans.articles import clean_words, extract_articles
from tabulon.session import fresh_dir
from tabulon.sources.snapshots import save_snapshot
from tabulon.sources.tables import table

BLOCK_ARTICLES = 1024
#: Strips into which the blocks are joined, unless a strip would exceed ``STRIP_BLOCKS``, which bounds a task's memory.
STRIPS = 8
STRIP_BLOCKS = 32


def best_neighbours(ids: np.ndarray, others: np.ndarray, similarity: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple]:
    """(id, other, similarity) of the k best others of each id that share a word and reach its least similarity."""
    for i, row in enumerate(similarity):
        at = np.flatnonzero((row > 0) & (row >= least[i]))
        if len(at) > k:
            at = at[row[at] >= np.partition(row[at], -k)[-k]]
        for j in at[np.lexsort((others[at], -row[at]))][:k]:
            yield ids[i], others[j], row[j]


def _compare(articles: DataFrame, cells: DataFrame, k: int, within: bool) -> DataFrame:
    """id, related_id and similarity of the k best neighbours that each article has within each cell, a pair of strips.

    Blocks are compared with themselves if ``within``, else only with others.
    """

    def run(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        ids, sizes, least, block, strip = (cell.column(c).to_numpy() for c in ("id", "size", "least", "block", "strip"))
        lists = cell.column("words").combine_chunks()
        offsets, words = lists.offsets.to_numpy(), lists.values.to_numpy()
        least, best = least.copy(), np.zeros((len(ids), k))
        rows = {int(b): np.flatnonzero(block == b) for b in np.unique(block)}
        low, high = (np.unique(block[strip == cell.column(c)[0].as_py()]).tolist() for c in ("low", "high"))
        pairs = [(a, b) for a in low for b in high if a < b or within and a == b]
        found = []
        for a, b in sorted(pairs, key=lambda pair: pair[1] - pair[0]):  # similar sizes first, as they raise what is least
            a, b = rows[a], rows[b]
            if min(sizes[a].max(), sizes[b].min()) / sizes[b].min() < min(least[a].min(), least[b].min()):
                continue
            shared = shared_counts(*([words[offsets[i]:offsets[i + 1]] for i in side] for side in (a, b))).astype(float)
            if a is b:
                np.fill_diagonal(shared, 0)
            similarity = shared / (sizes[a][:, None] + sizes[b][None, :] - shared)
            for side, others, values in ((a, b, similarity), (b, a, similarity.T))[:1 if a is b else 2]:
                found += best_neighbours(ids[side], ids[others], values, least[side], k)
                top = np.partition(values, max(0, values.shape[1] - k), axis=1)[:, -k:]
                best[side] = np.sort(np.hstack([best[side], top]), axis=1)[:, -k:]
                least[side] = np.maximum(least[side], best[side][:, 0])
        columns = zip(*found, strict=True) if found else ([], [], [])
        result = pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["id", "related_id", "similarity"])
        result = result.sort_by([("id", "ascending"), ("similarity", "descending"), ("related_id", "ascending")])
        owners = result.column("id").to_numpy()
        return result.filter(pa.array(np.arange(len(owners)) - np.searchsorted(owners, owners) < k))

    sides = cells.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("strip"))
    return articles.join(sides, "strip").groupBy("low", "high").applyInArrow(run, "id long, related_id long, similarity double")


def related_articles(articles: DataFrame, k: int = 5) -> DataFrame:
    """The k articles most similar to each, by the share of their joint vocabulary that both have; ties to the smaller id.

    ``articles`` has id, title and text. Words are compared by 64-bit hashes. Articles without clean words are left out.
    """
    spark = articles.sparkSession
    words = clean_words(articles).select("id", F.array_distinct(F.transform("words", lambda w: F.xxhash64(w))).alias("words"))
    sized = words.withColumn("size", F.size("words").cast("long")).where("size > 0")
    sized = save_snapshot(sized, fresh_dir(spark, "vocabularies"))
    blocks = 1 + sized.count() // BLOCK_ARTICLES
    dealt = sized.repartitionByRange(blocks, "size", "id").withColumn("block", F.spark_partition_id().cast("long"))
    dealt = save_snapshot(dealt, fresh_dir(spark, "vocabulary-blocks"))

    own = dealt.select(F.col("block").alias("low"), F.col("block").alias("high")).distinct()
    near = _compare(dealt.withColumns({"least": F.lit(0.0), "strip": F.col("block")}), own, k, within=True)
    near = save_snapshot(near, fresh_dir(spark, "near-articles"))
    least = near.groupBy("id").agg(F.when(F.count("*") == k, F.min("similarity")).otherwise(0.0).alias("least"))
    strip_blocks = min(STRIP_BLOCKS, -(-blocks // STRIPS))
    bounded = dealt.join(least, "id", "left").withColumns({
        "least": F.coalesce("least", F.lit(0.0)), "strip": F.floor(F.col("block") / strip_blocks)})

    ranges = bounded.groupBy("strip").agg(F.min("size").alias("smallest"), F.max("size").alias("largest"), F.min("least").alias("least"))
    low = ranges.select(
        F.col("strip").alias("low"), F.col("largest").alias("low_size"), F.col("least").alias("low_least"),
        F.explode(F.sequence("strip", F.lit((blocks - 1) // strip_blocks))).alias("high"))
    high = ranges.select(F.col("strip").alias("high"), F.col("smallest").alias("high_size"), F.col("least").alias("high_least"))
    cells = low.join(high, "high").where(F.least("low_size", "high_size") / F.col("high_size") >= F.least("low_least", "high_least")).select("low", "high")

    more = _compare(bounded, cells, k, within=False)
    best = top_n_per_group(near.unionByName(more), ["id"], [F.desc("similarity"), F.col("related_id")], k)
    titles = articles.select(F.col("id").alias("related_id"), F.col("title").alias("related_title"))
    return best.join(titles, "related_id").select("id", "rank", "related_id", "related_title", "similarity")


def run_related_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return related_articles(extract_articles(table(spark, base_dir, "articles")))


# A DuckDB statement of the same result, used by the tests. It compares all pairs.
RELATED_ARTICLES_SQL = """WITH d AS (SELECT DISTINCT ON (id) id, title, revision.text._VALUE AS text FROM articles),
t AS (SELECT id, lower(translate(unnest(regexp_split_to_array(coalesce(text, ''), '[ \\t\\n\\r]+')), '.,;:!?()[]{}', '')) AS w FROM d),
v AS (SELECT DISTINCT id, w FROM t WHERE regexp_full_match(w, '[a-z-]{5,}') AND w NOT IN ('january', 'february', 'march', 'april', 'june',
  'july', 'august', 'september', 'october', 'november', 'december', 'summer', 'autumn', 'winter', 'spring')),
n AS (SELECT id, count(*) AS n FROM v GROUP BY id),
p AS (SELECT a.id, b.id AS related_id, count(*) AS c FROM v a JOIN v b ON a.w = b.w AND a.id <> b.id GROUP BY 1, 2),
s AS (SELECT p.id, related_id, c / (x.n + y.n - c)::DOUBLE AS similarity FROM p JOIN n x ON x.id = p.id JOIN n y ON y.id = related_id),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, related_id)::INT AS rank FROM s)
SELECT r.id, rank, related_id, title AS related_title, similarity FROM r JOIN d ON d.id = related_id WHERE rank <= 5"""
