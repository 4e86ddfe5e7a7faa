"""Near-duplicate embeddings from products of int8 tiles with exact error bounds.

Vectors are scaled to length one and rounded to int8. The length of what rounding takes from a vector bounds how
far any of its rounded products can be off. A pair whose bound lies clear of the threshold is settled by the
int8 product; only the pairs in between are computed again in double precision. So no pair is lost or wrong.

Every pair of different vectors is compared, in cells of bounded size, which costs time with the square of their
number. A cell returns a link count and one tie for each vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.components import connected_components, stored
from tabulon.sources.tables import table

LEAST_COSINE = 0.9
CELL_ROWS = 4096
TILE_ROWS = 1024
#: Products of int8 values stay whole numbers in single precision up to this many dimensions.
EXACT_DIMENSIONS = 1024
ROUNDING = 1e-6

TIES_SCHEMA = "vector_class long, links long, tie long"


class Quantised:
    """Unit vectors, their int8 codes, the codes' scales and the lengths of the rounding errors."""

    def __init__(self, vectors: np.ndarray):
        units = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.units = units / np.linalg.norm(units, axis=1, keepdims=True)
        self.scales = np.abs(self.units).max(axis=1) / 127
        codes = np.rint(self.units / self.scales[:, None])
        self.errors = np.linalg.norm(self.units - codes * self.scales[:, None], axis=1)
        self.codes = codes.astype(np.int8)


def tile_links(left: Quantised, right: Quantised, start: int, least: float) -> np.ndarray:
    """Which of ``TILE_ROWS`` vectors of one side, from ``start``, reach the cosine with which of the other."""
    rows = slice(start, start + TILE_ROWS)
    product = 0
    for d in range(0, left.codes.shape[1], EXACT_DIMENSIONS):
        part = slice(d, d + EXACT_DIMENSIONS)
        product = product + left.codes[rows, part].astype(np.float32) @ right.codes[:, part].astype(np.float32).T
    cosine = product * left.scales[rows, None].astype(np.float32) * right.scales.astype(np.float32)
    slack = (left.errors[rows, None] + (1 + left.errors[rows, None].max()) * right.errors + ROUNDING).astype(np.float32)
    links = cosine >= least + slack
    i, j = np.nonzero((cosine >= least - slack) & ~links)
    for a in range(0, len(i), 100_000):
        some = slice(a, a + 100_000)
        links[i[some], j[some]] = np.einsum("ij,ij->i", left.units[rows][i[some]], right.units[j[some]]) >= least
    return links


def cell_links(vectors: np.ndarray, sizes: np.ndarray, first: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Link counts and ties of the vectors of one cell.

    ``first`` marks those of the cell's first block; they are compared with the others, or with each other if
    there are none. A tie is the position of one vector of the same component within the cell.
    """
    blocks = [np.flatnonzero(first), np.flatnonzero(~first)]
    alone = not len(blocks[1])
    left = Quantised(vectors[blocks[0]])
    right, others = (left, blocks[0]) if alone else (Quantised(vectors[blocks[1]]), blocks[1])
    counts, ties = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    for start in range(0, len(blocks[0]), TILE_ROWS):
        rows = blocks[0][start:start + TILE_ROWS]
        links = tile_links(left, right, start, least)
        if alone:
            links[np.arange(len(rows)), start + np.arange(len(rows))] = False
        counts[rows] += links @ sizes[others]
        if not alone:
            counts[others] += sizes[rows] @ links
        for i in np.flatnonzero(links.any(axis=1)):
            met = np.unique(np.append(ties[others[links[i]]], ties[rows[i]]))
            if len(met) > 1:
                ties[np.isin(ties, met)] = met[0]
    return counts, ties


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of vectors (vec_id, embedding).

    ``n_links`` counts the other rows with a cosine of ``least`` or more, ``component_id`` is the smallest vec_id
    that chains of links reach, and ``kept`` marks the rows with that id. Rows with equal vectors are compared
    once. Vectors that are null, empty or zero, or that hold a null or a value that is not finite, link with
    nothing; vectors of different length don't link. Other columns are ignored.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(sound, F.xxhash64("embedding")).alias("vector_class"), "embedding")
    classes = stored(
        rows.where("vector_class is not null").groupBy("vector_class")
        .agg(F.any_value("embedding").alias("embedding"), F.count("*").alias("size")), "vector-classes")
    blocks = 1 + classes.count() // CELL_ROWS
    block, other = F.pmod("vector_class", F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        flat = cell.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        names = cell.column("vector_class").to_numpy()
        first = cell.column("first").to_numpy(zero_copy_only=False)
        if not first.any():
            first = ~first
        counts, ties = cell_links(flat.reshape(len(names), -1), cell.column("size").to_numpy(), first, least)
        linked = np.flatnonzero(counts)
        return pa.table({"vector_class": names[linked], "links": counts[linked], "tie": names[ties[linked]]})

    cells = (
        classes.select("vector_class", "embedding", "size", F.size("embedding").alias("length"), block.alias("block"), other.alias("other"))
        .select("vector_class", "embedding", "size", "length", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                (F.col("block") <= F.col("other")).alias("first"))
    )
    ties = stored(cells.groupBy("low", "high", "length").applyInArrow(compare, TIES_SCHEMA), "vector-ties")
    components = connected_components(ties.select(F.col("vector_class").alias("a"), F.col("tie").alias("b")))
    links = ties.groupBy("vector_class").agg(F.sum("links").alias("links"))
    named = (
        classes.select("vector_class", "size").join(links, "vector_class", "left")
        .join(components.withColumnRenamed("node", "vector_class"), "vector_class", "left")
        .select("vector_class", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "vector_class").alias("component"))
    )
    members = rows.select("vec_id", "vector_class").join(named, "vector_class", "left")
    least_ids = members.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    component_id = F.coalesce("least", "vec_id")
    return members.join(least_ids, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"))


def run_similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return link_vectors(table(spark, base_dir, "embeddings"))
