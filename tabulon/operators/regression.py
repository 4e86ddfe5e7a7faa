"""Least-squares lines, repeatable splits and error measures.

The line is fitted with SQL regression aggregates in one pass (no iteration, no driver-side data); MLlib's
normal-equation solver is offered as well and gives the same coefficients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.relational import attach_scalar


def split_label(df: DataFrame, seed: int = 1, train_fraction: float = 0.8, cols: Sequence[str] | None = None,
                label_col: str = "set", buckets: int = 1_000_000) -> DataFrame:
    """Label every row 'train' or 'test' from a seeded hash of its values.

    Unlike ``randomSplit`` the label does not depend on partitioning or row order, so a rerun on the same
    data gives the same sets. Whole copies of a row share a label.
    """
    cols = list(cols or df.columns)
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(buckets))
    return df.withColumn(label_col, F.when(h < int(train_fraction * buckets), "train").otherwise("test"))


def fit_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: slope, intercept and rows of the ordinary least-squares line y = intercept + slope * x.

    Rows with a NULL x or y are left out.
    """
    return df.agg(F.regr_slope(F.col(y), F.col(x)).alias("slope"),
                  F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
                  F.regr_count(F.col(y), F.col(x)).alias("rows"))


def predict_line(df: DataFrame, model: DataFrame, x: str, prediction: str = "prediction") -> DataFrame:
    """Score every row with a fitted one-row line."""
    return (attach_scalar(df, model.select(F.col("slope").alias("_slope"), F.col("intercept").alias("_intercept")))
            .withColumn(prediction, F.col("_intercept") + F.col("_slope") * F.col(x))
            .drop("_slope", "_intercept"))


def rmse(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Root mean squared error of the scored rows with a label."""
    err = F.col(label) - F.col(prediction)
    return scored.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull()).agg(
        F.sqrt(F.avg(err * err)).alias("rmse"))


def fit_linear_model(df: DataFrame, features: Sequence[str], label: str):
    """MLlib least squares with an intercept, no penalty and no standardisation (normal equations)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembled = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="skip").transform(
        df.filter(F.col(label).isNotNull()))
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, standardization=False, fitIntercept=True)
    return lr.fit(assembled)
