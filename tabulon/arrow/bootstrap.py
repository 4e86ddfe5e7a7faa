"""How far chance could have moved the temperature line: intervals from a Poisson bootstrap.

In each replicate every observation gets a random weight, a Poisson number with mean 1, and the line is fitted again. The
sum of such weights over equal observations is a Poisson number with their count as its mean. So equal pairs of
temperatures are counted first and draw once, and the work grows with the number of different pairs, which the
thermometers' resolution bounds. Only sums leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.random import random_uniform
from tabulon.operators.relational import attach_scalar
from tabulon.plans.regression import X, Y, complete_rows, fit_linear
from tabulon.sources.tables import table

SUMS = ("w", "wx", "wy", "wxx", "wxy")


def replicate_sums(pairs: DataFrame, replicates: int) -> DataFrame:
    """The weighted sums that a line needs, for each replicate. ``pairs`` has key, x, y and the number of rows n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(SUMS), replicates))
        for batch in batches:
            keys, x, y, n = (column.to_numpy() for column in batch.columns)
            for at in range(0, len(keys), 1000):
                part = slice(at, at + 1000)
                weights = np.array([np.random.Generator(np.random.Philox(key)).poisson(mean, replicates)
                                    for key, mean in zip(keys[part].tolist(), n[part].tolist(), strict=True)], float)
                a, b = x[part], y[part]
                totals += np.stack([np.ones(len(a)), a, b, a * a, a * b]) @ weights
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(replicates)), *map(pa.array, totals)], ["replicate", *SUMS])

    sums = pairs.select("key", "x", "y", "n").mapInArrow(run, "replicate long, " + ", ".join(f"{s} double" for s in SUMS))
    return sums.groupBy("replicate").agg(*(F.sum(s).alias(s) for s in SUMS))


def temperature_line_interval(obs: DataFrame, replicates: int = 1000, seed: int = 1) -> DataFrame:
    """Slope and intercept of the line with the 2.5th and 97.5th percentile over the replicates.

    The same seed and rows give the same result, however they are divided. Replicates whose observations all have
    one minimum temperature have no line and are left out. There are no rows if the observations themselves have none.
    """
    pairs = complete_rows(obs).groupBy(F.col(X).cast("double").alias("x"), F.col(Y).cast("double").alias("y")).agg(F.count("*").alias("n"))
    keyed = pairs.withColumn("key", (random_uniform(seed, "x", "y") * float(1 << 53)).cast("long"))
    spread = F.col("w") * F.col("wxx") - F.col("wx") * F.col("wx")
    slope = (F.col("w") * F.col("wxy") - F.col("wx") * F.col("wy")) / spread
    # Less than rounding can make of equal temperatures is no spread.
    lines = replicate_sums(keyed, replicates).where(spread > 1e-9 * F.col("w") * F.col("wxx")).select(
        slope.alias("slope"), ((F.col("wy") - slope * F.col("wx")) / F.col("w")).alias("intercept"))
    limits = lines.agg(*(F.percentile(term, F.lit(q)).alias(f"{term}_{name}")
                         for term in ("slope", "intercept") for name, q in (("lower", 0.025), ("upper", 0.975))))
    terms = F.array(*(F.struct(F.lit(term).alias("term"), F.col(term).alias("estimate"), F.col(f"{term}_lower").alias("lower"),
                               F.col(f"{term}_upper").alias("upper")) for term in ("slope", "intercept")))
    return attach_scalar(fit_linear(obs).where("slope is not null"), limits).select(F.inline(terms))


def run_temperature_line_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    return temperature_line_interval(table(spark, base_dir, "weather_obs"))
