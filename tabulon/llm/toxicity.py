"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Only positives are labelled; the rest of the sample is unlabelled and holds toxic texts too. The classifier
minimises the non-negative positive-unlabelled risk: the loss of unlabelled texts as negatives, less the share
that the class prior says comes from hidden positives, never below zero. A text's features are the distinct
words and word beginnings it holds, as 32-bit hashes, so that inflected or compound forms of an insult count as
well. Only features that tell the two sets apart get a weight, which keeps a model small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.words import NON_ALPHANUMERIC, hash_words, map_batches, mix, slices
from tabulon.sources.tables import table

PREFIXES = (3, 4, 5)
REJECT_AT = 0.7
#: Most texts that a model is fitted on.
MOST_POSITIVES, MOST_UNLABELLED = 2_000, 6_000


@dataclass
class Model:
    """Features in ascending order, their weights, and what a text without any of them gets."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.features >> 12] = True


def word_features(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of all words and word beginnings of some texts, repeats included."""
    words = hash_words(texts, NON_ALPHANUMERIC)
    owners = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    hashes = np.concatenate([words.hashes, *(words.prefix_hashes(size) + np.uint64(size) for size in PREFIXES)])
    return np.tile(owners, 1 + len(PREFIXES)), (mix(hashes) >> np.uint64(32)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def informative_features(positive: list[np.ndarray], unlabelled: list[np.ndarray], least_ratio: float = 40) -> np.ndarray:
    """Features that more of the positives hold, with a log-likelihood ratio of ``least_ratio`` or more."""
    known, counts = np.unique(np.concatenate(positive), return_counts=True)
    others, other_counts = np.unique(np.concatenate([known, *unlabelled]), return_counts=True)
    in_others = other_counts[np.searchsorted(others, known)] - 1
    both = (counts + in_others) / (len(positive) + len(unlabelled))

    def likelihood(held: np.ndarray, size: int, share: np.ndarray) -> np.ndarray:
        rest = size - held
        return held * np.log(np.where(held, share, 1)) + rest * np.log(np.where(rest, 1 - share, 1))

    ratio = sum(likelihood(held, size, held / size) - likelihood(held, size, both)
                for held, size in ((counts, len(positive)), (in_others, len(unlabelled))))
    return known[(2 * ratio >= least_ratio) & (counts / len(positive) > in_others / len(unlabelled))]


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 500,
        rate: float = 0.1, decay: float = 1e-5) -> Model:
    """Weights and bias by Adam on the non-negative risk with logistic loss.

    Each element of ``positive`` and ``unlabelled`` holds the distinct features of one text. Without texts of
    either kind no feature has a weight and every score is near 0.
    """
    if not positive or not unlabelled:
        return Model(np.zeros(0, np.int64), np.zeros(0), -10.0)
    kept = informative_features(positive, unlabelled)
    texts = [np.flatnonzero(np.isin(kept, text, assume_unique=True)) for text in positive + unlabelled]
    rows, columns = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
    is_positive = np.arange(len(texts)) < len(positive)
    model = np.append(np.zeros(len(kept)), np.log(prior / (1 - prior)))
    mean, square = np.zeros_like(model), np.zeros_like(model)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, model[columns], len(texts)) + model[-1]
        as_negative = np.logaddexp(0, margin)
        hidden = as_negative[~is_positive].mean() - prior * as_negative[is_positive].mean()
        chance = _sigmoid(margin)
        slope = np.where(is_positive, prior * (chance - 1) / len(positive), 0)
        if hidden > 0:  # below zero, only overfitting could lower the negative part further
            slope += np.where(is_positive, -prior * chance / len(positive), chance / len(unlabelled))
        gradient = np.append(np.bincount(columns, slope[rows], len(kept)), slope.sum()) + decay * model
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        model -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(kept.astype(np.int64), model[:-1], float(model[-1]))


def score_texts(texts: list, model: Model) -> np.ndarray:
    """Toxicity of each text from 0 to 1. Null and empty texts get what the bias alone gives."""
    owners, features = word_features(texts)
    near = np.flatnonzero(model.seen[features >> 12])
    pairs = np.unique((owners[near] << 32) + features[near])
    at = np.searchsorted(model.features, pairs & 0xFFFFFFFF)
    at[at == len(model.features)] = 0
    known = model.features[at] == pairs & 0xFFFFFFFF if len(model.features) else np.zeros(0, bool)
    return _sigmoid(np.bincount(pairs[known] >> 32, model.weights[at[known]], len(texts)) + model.bias)


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, texts in slices(batch.column(1)):
            owners, features = word_features(texts)
            pairs = np.unique((owners << 32) + features)
            cuts = np.searchsorted(pairs >> 32, np.arange(b - a + 1)).astype(np.int32)
            kept = (pairs & 0xFFFFFFFF).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(pa.array(cuts), pa.array(kept))],
                ["positive", "features"])


def train(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None,
          prior: float | None = None) -> Model:
    """Fit a model on documents (doc_id, text) and labels (doc_id, toxic).

    ``may_learn`` is a condition on doc_id that limits the rows used. The sample is bounded by
    ``MOST_POSITIVES`` and ``MOST_UNLABELLED`` and picked by a hash of doc_id, so it is the same for every
    partitioning. Without ``prior``, the toxic share of the labelled rows is taken.
    """
    condition = F.lit(True) if may_learn is None else may_learn
    known = labels.select("doc_id", "toxic").where(condition & F.col("toxic").isNotNull())
    share = known.agg(F.avg("toxic")).first()[0] if prior is None else prior
    if not share:
        return fit([], [], 0.5)
    ids = docs.select("doc_id").where(condition & F.col("doc_id").isNotNull())
    toxic = known.where("toxic = 1").select("doc_id")
    order = F.xxhash64("doc_id", F.lit("toxicity sample"))
    picked = (
        ids.join(toxic, "doc_id", "left_semi").orderBy(order, "doc_id").limit(MOST_POSITIVES).select("doc_id", F.lit(True).alias("positive"))
        .unionAll(ids.orderBy(order, "doc_id").limit(MOST_UNLABELLED).select("doc_id", F.lit(False).alias("positive")))
        .distinct()
    )
    sample = (
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("positive", "text")
        .transform(map_batches, _distinct_features, "positive boolean, features array<int>").toArrow()
    )
    kinds = sample.column("positive").to_pylist()
    texts = [x.values.to_numpy().view(np.uint32) for x in sample.column("features")]
    return fit([t for t, k in zip(texts, kinds, strict=True) if k], [t for t, k in zip(texts, kinds, strict=True) if not k],
               min(max(share, 1e-3), 0.999))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score of every row. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(score_texts(texts, shared.value), pa.float64())],
                    ["doc_id", "score"])

    return docs.select("doc_id", "text").transform(map_batches, run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, reject_at: float = REJECT_AT) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``reject_at``."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in slices(batch.column(at)):
                yield batch.slice(a, b - a).filter(pa.array(score_texts(texts, shared.value) < reject_at))

    return docs.transform(map_batches, run, docs.schema)


def run_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document. A third of the ids, by their checksum, is held out: its labels are never learnt."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return score_documents(docs, train(docs, labels, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))
