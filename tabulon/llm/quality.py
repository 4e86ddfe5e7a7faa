"""Text quality by ordinal regression on graded ratings.

One weight vector and ordered thresholds model the chance that a text's grade is above each threshold
(a cumulative-link model with the logistic function). The features are the shares of hashed three-character
shapes, in which letters and digits stand for their kind, and the share of words that repeat the one before. A
text's score is then a mean over its characters, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.words import WHITE_SPACE, hash_words, slices
from tabulon.sources.tables import table

BUCKETS = 1024
#: Most rated texts that a model is fitted on.
MOST_RATED = 8_000
LEAST_CHANCE = 0.5

SHAPES = np.arange(256, dtype=np.uint32)
SHAPES[ord("A"):ord("Z") + 1] = ord("A")
SHAPES[ord("a"):ord("z") + 1] = ord("a")
SHAPES[ord("0"):ord("9") + 1] = ord("0")
SHAPES[0x80:] = 0x80


@dataclass
class Model:
    """Weights of the features, and the thresholds between the grades in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def shapes(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of some texts, (text, bucket) of each shape and each text's count of shapes and share of repeated words."""
    words = hash_words(texts, WHITE_SPACE)
    codes = SHAPES[words.data]
    places = ((codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]) * np.uint32(0xC2B2AE3D)
    sizes = np.maximum(np.diff(words.text_starts) - 3, 0)
    owners = np.repeat(np.arange(len(texts)), sizes)
    within = np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    buckets = (places >> np.uint32(22))[words.text_starts[owners] + within]
    same = np.append(False, words.hashes[1:] == words.hashes[:-1])[:len(words.hashes)]
    totals = np.append(0, np.cumsum(same))
    repeats = (totals[words.bounds[1:]] - totals[words.bounds[:-1]]) / np.maximum(np.diff(words.bounds), 1)
    return owners, buckets, np.maximum(sizes, 1), repeats


def features(texts: list) -> np.ndarray:
    """One row for each text: the shares of all shapes, then of repeated words."""
    owners, buckets, sizes, repeats = shapes(texts)
    shares = np.bincount(owners * BUCKETS + buckets, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS) / sizes[:, None]
    return np.column_stack([shares, repeats]).astype(np.float32)


def _chance(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit(rows: np.ndarray, ratings: np.ndarray, steps: int = 400, rate: float = 0.05, decay: float = 1e-3) -> Model:
    """Weights and thresholds of the highest likelihood, by Adam. With fewer than two grades all texts get that one."""
    grades = np.unique(ratings)
    if len(grades) < 2:
        return Model(np.zeros(BUCKETS + 1), np.zeros(0), grades if len(grades) else np.zeros(1))
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    scaled = (rows - mean) / spread
    level = np.searchsorted(grades, ratings)
    above = np.array([(level > k).mean() for k in range(len(grades) - 1)])
    state = np.concatenate([np.zeros(rows.shape[1]), -np.log(above / (1 - above))])
    first, second = np.zeros_like(state), np.zeros_like(state)
    bottom, top = np.maximum(level - 1, 0), np.minimum(level, len(grades) - 2)
    for step in range(1, steps + 1):
        margin = scaled @ state[:rows.shape[1]]
        limits = state[rows.shape[1]:]
        low = np.where(level > 0, _chance(margin - limits[bottom]), 1.0)
        high = np.where(level < len(grades) - 1, _chance(margin - limits[top]), 0.0)
        inside = np.maximum(low - high, 1e-9)
        from_low, from_high = low * (1 - low) / inside, high * (1 - high) / inside
        slope = (from_high - from_low) / len(rows)
        on_limits = (np.bincount(bottom, from_low, len(limits)) - np.bincount(top, from_high, len(limits))) / len(rows)
        gradient = np.concatenate([slope @ scaled + decay * state[:rows.shape[1]], on_limits])
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        state = state - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        state[rows.shape[1]:] = np.sort(state[rows.shape[1]:])
    weights = state[:rows.shape[1]] / spread
    return Model(weights, state[rows.shape[1]:] + mean @ weights, grades)


def chances_above(texts: list, model: Model) -> np.ndarray:
    """For each text the chance that its grade is above each threshold."""
    owners, buckets, sizes, repeats = shapes(texts)
    score = np.bincount(owners, model.weights[buckets], len(texts)) / sizes + model.weights[-1] * repeats
    return _chance(score[:, None] - model.thresholds)


def train(docs: DataFrame, ratings: DataFrame) -> Model:
    """Fit a model on documents (doc_id, text) and ratings (doc_id, quality) of any number of grades.

    At most ``MOST_RATED`` documents are used, picked by a hash of doc_id.
    """
    rated = ratings.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = rated.orderBy(F.xxhash64("doc_id", F.lit("quality sample")), "doc_id").limit(MOST_RATED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a in range(0, len(texts), 500):
                rows = pa.array(list(features(texts[a:a + 500])), pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, 500), rows], ["quality", "features"])

    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(F.col("quality").cast("double").alias("quality"), "text")
    sample = sample.mapInArrow(run, "quality double, features array<float>").toArrow().combine_chunks()
    rows = sample.column("features").combine_chunks().flatten().to_numpy() if len(sample) else np.zeros(0, np.float32)
    return fit(rows.reshape(-1, BUCKETS + 1), sample.column("quality").to_numpy())


def grade_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, expected_grade and chance_above_lowest of every row.

    Null and empty texts have no shapes and get what the thresholds alone give. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for a, b, texts in slices(batch.column(1)):
                above = chances_above(texts, known)
                expected = known.grades[0] + above @ np.diff(known.grades)
                tail = above[:, 0] if above.shape[1] else np.ones(b - a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(expected, pa.float64()), pa.array(tail, pa.float64())],
                    ["doc_id", "expected_grade", "chance_above_lowest"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, expected_grade double, chance_above_lowest double")


def run_quality_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's expected grade and chance of a grade above the lowest, and whether that selects it."""
    docs = table(spark, base_dir, "documents")
    return grade_documents(docs, train(docs, table(spark, base_dir, "labels"))).withColumn(
        "selected", F.col("chance_above_lowest") >= LEAST_CHANCE)
