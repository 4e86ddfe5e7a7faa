"""Extension points checked against the built-in path: the vectorized distance, the MLlib line and the storage
comparison."""

import os

import pytest
from pyspark.sql import functions as F

from tabulon.functions.geo import haversine_km, haversine_km_vectorized
from tabulon.operators.regression import fit_line, fit_linear_model
from tabulon.plans.regression import complete_rows
from tabulon.sources.tables import table


def test_vectorized_haversine_equals_column_expression(spark, data_root):
    b = table(spark, os.path.join(data_root, "odd"), "buildings").select("latitude_wgs84", "longitude_wgs84")
    lat0, lon0 = F.lit(61.5), F.lit(23.8)
    udf = haversine_km_vectorized()
    rows = b.select(haversine_km(F.col("latitude_wgs84"), F.col("longitude_wgs84"), lat0, lon0).alias("a"),
                    udf(F.col("latitude_wgs84"), F.col("longitude_wgs84"), lat0, lon0).alias("b")).collect()
    assert rows
    for r in rows:
        assert (r.a is None) == (r.b is None or r.b != r.b)
        if r.a is not None:
            assert r.b == pytest.approx(r.a, rel=1e-12, abs=1e-9)


def test_mllib_normal_equations_match_sql_aggregates(spark, data_root):
    obs = complete_rows(table(spark, os.path.join(data_root, "sf0.01"), "weather_obs"))
    line = fit_line(obs, "min_temp_c", "max_temp_c").collect()[0]
    model = fit_linear_model(obs, ["min_temp_c"], "max_temp_c")
    assert model.coefficients[0] == pytest.approx(line.slope, rel=1e-9)
    assert model.intercept == pytest.approx(line.intercept, rel=1e-9, abs=1e-9)
