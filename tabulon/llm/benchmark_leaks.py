"""Documents that hold the text of benchmark items, found by greedy string tiling.

A document and an item become a candidate pair when they share a run of a few words, found through rolling
hashes. The pair is then tiled: the longest common run of words that are still free on both sides is marked,
again and again. The share of the item that the tiles cover decides, so an item whose sentences were put in
another order is caught as well.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.words import NON_ALPHANUMERIC, hash_words, map_batches, rolling_hashes, slices
from tabulon.sources.tables import table

LEAST_RUN = 5
LEAST_COVERAGE = 0.75
#: Characters of benchmark text that one pass over the documents looks for; more text takes more passes.
PASS_CHARS = 20_000_000

LEAK_SCHEMA = "doc_id long, item_id long, item_words int, covered_words int, coverage double, tiles array<struct<doc_word:int,item_word:int,words:int>>"


def tile(pairs: np.ndarray, item_words: int, least_run: int = LEAST_RUN) -> list[tuple[int, int, int]]:
    """Greedy tiling from the (document position, item position) pairs of equal windows of ``least_run`` words.

    Returns (document word, item word, length) of each tile, longest first; ties go to the earliest.
    """
    order = np.lexsort((pairs[:, 0], pairs[:, 0] - pairs[:, 1]))
    pairs = pairs[order]
    breaks = np.flatnonzero(np.any(np.diff(pairs, axis=0) != 1, axis=1)) + 1
    firsts, lasts = np.append(0, breaks), np.append(breaks, len(pairs)) - 1
    heap = [(-(pairs[b, 0] - pairs[a, 0] + least_run), *pairs[a].tolist()) for a, b in zip(firsts, lasts, strict=True)]
    heapq.heapify(heap)
    in_doc, in_item, tiles = set(), np.zeros(item_words, bool), []
    while heap and not in_item.all():
        size, i, j = (int(x) for x in heapq.heappop(heap))
        free = [not in_item[j + n] and i + n not in in_doc for n in range(-size)]
        if all(free):
            tiles.append((i, j, -size))
            in_item[j:j - size] = True
            in_doc.update(range(i, i - size))
            continue
        edges = np.flatnonzero(np.diff([0, *free, 0]))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if b - a >= least_run:
                heapq.heappush(heap, (a - b, i + a, j + a))
    return tiles


class Items:
    """Benchmark items laid out for lookups by window hash."""

    def __init__(self, ids: list, texts: list, least_run: int, least_coverage: float):
        self.ids, self.least_run, self.least_coverage = ids, least_run, least_coverage
        words = hash_words(texts, NON_ALPHANUMERIC)
        self.sizes = np.diff(words.bounds)
        owners = np.repeat(np.arange(len(texts)), self.sizes)
        hashes = rolling_hashes(words, least_run)
        whole = np.flatnonzero(owners[:len(hashes)] == owners[least_run - 1:]) if len(hashes) else np.zeros(0, int)
        whole = whole[np.argsort(hashes[whole], kind="stable")]
        self.hashes, self.owners, self.positions = hashes[whole], owners[whole], whole - words.bounds[owners[whole]]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hashes >> np.uint64(42)] = True

    def leaks(self, texts: list) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
        """(text, item, tiles) of all pairs that reach the coverage."""
        words = hash_words(texts, NON_ALPHANUMERIC)
        hashes = rolling_hashes(words, self.least_run)
        hits = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
        low, high = (np.searchsorted(self.hashes, hashes[hits], side) for side in ("left", "right"))
        hits, low, high = hits[high > low], low[high > low], high[high > low]
        text = np.searchsorted(words.bounds, hits, "right") - 1
        inside = hits + self.least_run <= words.bounds[text + 1]
        hits, low, high, text = hits[inside], low[inside], high[inside], text[inside]
        counts = high - low
        entry = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        text, start = np.repeat(text, counts), np.repeat(hits - words.bounds[text], counts)
        item = self.owners[entry]
        order = np.lexsort((item, text))
        text, item, both = text[order], item[order], np.stack([start, self.positions[entry]], 1)[order]
        cuts = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0)) + 1
        for a, b in zip(np.append(0, cuts), np.append(cuts, len(text)), strict=True):
            if a < b and (b - a) * self.least_run >= self.least_coverage * self.sizes[item[a]]:
                tiles = tile(both[a:b], self.sizes[item[a]], self.least_run)
                if sum(t[2] for t in tiles) >= self.least_coverage * self.sizes[item[a]]:
                    yield int(text[a]), int(item[a]), tiles


def item_blocks(benchmark: DataFrame, least_run: int, least_coverage: float) -> Iterator[Items]:
    """The items (item_id, text) in blocks of about ``PASS_CHARS`` characters."""
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield Items([r.item_id for r in rows], [r.text for r in rows], least_run, least_coverage)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_run: int = LEAST_RUN,
               least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """One row for each document and item whose tiles cover ``least_coverage`` of the item's words.

    Positions and lengths of tiles count words. Case and punctuation are ignored. Null and empty texts, and
    items with fewer than ``least_run`` words, match nothing.
    """
    found = None
    for items in item_blocks(benchmark, least_run, least_coverage):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                ids = batch.column(0).to_pylist()
                rows = []
                for a, _, texts in slices(batch.column(1)):
                    for text, item, tiles in known.leaks(texts):
                        size, covered = int(known.sizes[item]), sum(t[2] for t in tiles)
                        rows.append((ids[a + text], known.ids[item], size, covered, covered / size,
                                     [dict(zip(("doc_word", "item_word", "words"), t, strict=True)) for t in tiles]))
                yield pa.RecordBatch.from_pylist([dict(zip(LEAKS.names, row, strict=True)) for row in rows], LEAKS)

        part = docs.select("doc_id", "text").transform(map_batches, run, LEAK_SCHEMA)
        found = part if found is None else found.unionAll(part)
    return found


LEAKS = pa.schema([
    ("doc_id", pa.int64()), ("item_id", pa.int64()), ("item_words", pa.int32()), ("covered_words", pa.int32()),
    ("coverage", pa.float64()),
    ("tiles", pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())]))),
])


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_run: int = LEAST_RUN,
               least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """The rows, with all their columns, that hold no benchmark item."""
    at = docs.columns.index("text")
    for items in item_blocks(benchmark, least_run, least_coverage):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for a, b, texts in slices(batch.column(at)):
                    clean[[a + text for text, _, _ in shared.value.leaks(texts)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.transform(map_batches, run, docs.schema)
    return docs


def run_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the tiles that cover it."""
    return find_leaks(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
