"""A least-squares line that predicts the daily maximum temperature from the daily minimum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.regression import fit_line, fit_linear_model, predict_line, rmse, split_label
from tabulon.operators.relational import attach_scalar
from tabulon.sources.tables import table

X, Y = "min_temp_c", "max_temp_c"


def complete_rows(obs: DataFrame) -> DataFrame:
    return obs.filter(F.col(X).isNotNull() & F.col(Y).isNotNull())


def split_rows(obs: DataFrame, seed: int = 1) -> DataFrame:
    """Sizes of the repeatable 80/20 train and test sets of the complete observations."""
    return split_label(complete_rows(obs), seed).groupBy("set").agg(F.count(F.lit(1)).alias("rows"))


def fit_linear(obs: DataFrame) -> DataFrame:
    """slope, intercept, rows used and the root mean squared residual over them."""
    rows = complete_rows(obs)
    model = fit_line(rows, X, Y)
    err = rmse(predict_line(rows, model, X), Y)
    return attach_scalar(model, err).select("slope", "intercept", "rows", "rmse")


def predict_linear(obs: DataFrame) -> DataFrame:
    """Every observation with a known minimum, scored by the line fitted on the complete rows."""
    model = fit_line(complete_rows(obs), X, Y)
    return predict_line(obs.filter(F.col(X).isNotNull()), model, X).select(
        "station_id", "date", X, Y, "prediction")


def regression_rmse(obs: DataFrame, seed: int = 1) -> DataFrame:
    """Fit on the train split, measure on the held-out split."""
    labelled = split_label(complete_rows(obs), seed)
    train = labelled.filter(F.col("set") == "train")
    test = labelled.filter(F.col("set") == "test")
    err = rmse(predict_line(test, fit_line(train, X, Y), X), Y)
    sizes = labelled.agg(F.count_if(F.col("set") == "train").alias("train_rows"),
                         F.count_if(F.col("set") == "test").alias("test_rows"))
    return attach_scalar(err, sizes).select("rmse", "train_rows", "test_rows")


def fill_max_temperature(obs: DataFrame) -> DataFrame:
    """Every observation, a missing maximum temperature estimated from the day's minimum and rain.

    The plane is fitted by least squares on the rows that hold all three measures; without any, nothing is estimated.
    """
    features = [X, "precipitation_mm"]
    complete = obs.dropna(subset=[*features, Y])
    estimate = F.lit(None).cast("double")
    if not complete.isEmpty():
        model = fit_linear_model(complete, features, Y)
        estimate = F.lit(float(model.intercept)) + sum(F.col(c) * float(w) for c, w in zip(features, model.coefficients, strict=True))
    return obs.select("station_id", "date", *features, F.coalesce(F.col(Y), estimate).alias(Y),
                      (F.col(Y).isNull() & estimate.isNotNull()).alias("estimated"))


def run_fill_max_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_max_temperature(table(spark, base_dir, "weather_obs"))


def run_split_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_rows(table(spark, base_dir, "weather_obs"))


def run_fit_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_linear(table(spark, base_dir, "weather_obs"))


def run_predict_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    return predict_linear(table(spark, base_dir, "weather_obs"))


def run_regression_rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression_rmse(table(spark, base_dir, "weather_obs"))


# DuckDB statements of the same results, used by the tests.
_LINE_SQL = """WITH c AS (SELECT * FROM weather_obs WHERE min_temp_c IS NOT NULL AND max_temp_c IS NOT NULL),
m AS (SELECT regr_slope(max_temp_c, min_temp_c) AS slope, regr_intercept(max_temp_c, min_temp_c) AS intercept,
             count(*) AS rows FROM c)"""

FIT_LINEAR_SQL = _LINE_SQL + """
SELECT slope, intercept, rows,
  (SELECT sqrt(avg(pow(max_temp_c - (intercept + slope * min_temp_c), 2))) FROM c) AS rmse FROM m"""

PREDICT_LINEAR_SQL = _LINE_SQL + """
SELECT o.station_id, o.date, o.min_temp_c, o.max_temp_c, m.intercept + m.slope * o.min_temp_c AS prediction
FROM weather_obs o, m WHERE o.min_temp_c IS NOT NULL"""

FILL_MAX_TEMPERATURE_SQL = """WITH c AS (SELECT min_temp_c::DOUBLE AS x, precipitation_mm::DOUBLE AS r, max_temp_c::DOUBLE AS y
  FROM weather_obs WHERE min_temp_c IS NOT NULL AND precipitation_mm IS NOT NULL AND max_temp_c IS NOT NULL),
s AS (SELECT var_pop(x) AS xx, var_pop(r) AS rr, covar_pop(x, r) AS xr, covar_pop(x, y) AS xy, covar_pop(r, y) AS ry,
  avg(x) AS mx, avg(r) AS mr, avg(y) AS my FROM c),
k AS (SELECT (xy * rr - ry * xr) / (xx * rr - xr * xr) AS b, (ry * xx - xy * xr) / (xx * rr - xr * xr) AS c, mx, mr, my FROM s)
SELECT station_id, date, min_temp_c, precipitation_mm,
  coalesce(max_temp_c, k.my + k.b * (min_temp_c - k.mx) + k.c * (precipitation_mm - k.mr)) AS max_temp_c,
  max_temp_c IS NULL AND min_temp_c IS NOT NULL AND precipitation_mm IS NOT NULL AS estimated FROM weather_obs, k"""
