"""Queries without a fixed result, checked by their laws: the random split, held-out error and the
distinct-word estimate."""

import os

import pytest

from tabulon.plans import regression, text
from tabulon.plans.regression import complete_rows
from tabulon.sources.tables import table


@pytest.fixture(scope="module")
def obs(spark, data_root):
    return table(spark, os.path.join(data_root, "sf0.01"), "weather_obs")


def test_split_is_disjoint_repeatable_and_near_80_percent(obs):
    sizes = dict(regression.split_rows(obs).collect())
    total = complete_rows(obs).count()
    assert sizes["train"] + sizes["test"] == total
    assert abs(sizes["train"] / total - 0.8) <= (0.01 if total >= 10_000 else 0.1)
    assert dict(regression.split_rows(obs.repartition(7)).collect()) == sizes


def test_held_out_error_is_close_to_full_fit(obs):
    held = regression.regression_rmse(obs).collect()[0]
    full = regression.fit_linear(obs).collect()[0]
    assert held.train_rows + held.test_rows == complete_rows(obs).count()
    assert abs(held.rmse - full.rmse) <= 0.05 * full.rmse


def test_distinct_estimate_within_five_percent(spark, data_root):
    for sf in ("sf0.001", "sf0.01", "odd"):
        texts = text._texts(spark, os.path.join(data_root, sf))
        exact = text.corpus_stats(texts).collect()[0].distinct_words
        est = text.approx_distinct_words(texts).collect()[0].distinct_estimate
        assert est >= 0 and abs(est - exact) <= 0.05 * exact
