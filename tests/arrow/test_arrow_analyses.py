"""Analyses with Python steps against SQL, plain Python and their own laws."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.arrow import related
from tabulon.arrow.bootstrap import temperature_line_interval
from tabulon.arrow.curves import needed_points, power_curve_points, reduce_curve
from tabulon.arrow.possession import POSSESSION_SPELLS_SQL, Spells, run_possession_spells
from tabulon.arrow.related import RELATED_ARTICLES_SQL, related_articles, run_related_articles
from tabulon.functions import sets
from tabulon.functions.random import random_uniform
from tabulon.sources.tables import table
from tests.compare import assert_matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("run", "sql"), [(run_possession_spells, POSSESSION_SPELLS_SQL), (run_related_articles, RELATED_ARTICLES_SQL)])
def test_equals_sql(spark, data_root, folder, run, sql):
    base = os.path.join(data_root, folder)
    assert_matches(run(spark, base), sql, base)


def test_related_articles_over_many_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(related, "BLOCK_ARTICLES", 20)
    monkeypatch.setattr(sets, "MEMBERS_AT_ONCE", 16)
    rng = np.random.default_rng(5)
    words = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200)]
    texts = [" ".join(rng.choice(words, size, p=np.arange(200, 0, -1) / 20100)) for size in rng.integers(1, 150, 150)]
    texts += [texts[0], texts[0].upper(), "alone", "", None, "worda! " * 9]
    words_of = {i: {w for w in (t or "").lower().replace("!", "").split() if len(w) > 4} for i, t in enumerate(texts)}
    expected = {}
    for i, a in words_of.items():
        near = sorted((-len(a & b) / len(a | b), j) for j, b in words_of.items() if i != j and a & b)[:5]
        expected |= {(i, rank): (j, -s) for rank, (s, j) in enumerate(near, 1)}
    articles = spark.createDataFrame([(i, "title", t) for i, t in enumerate(texts)], "id long, title string, text string")
    found = related_articles(articles).collect()
    assert {(r.id, r.rank): (r.related_id, r.similarity) for r in found} == expected and len(found) == len(expected)
    assert related_articles(articles.limit(0)).count() == 0


def test_each_article_is_sent_to_few_tasks_however_many_blocks_there_are(spark, monkeypatch):
    monkeypatch.setattr(related, "BLOCK_ARTICLES", 5)
    compare, sent = related._compare, []

    def counted(articles, cells, *rest, **named):
        sent.append(cells.count())
        return compare(articles, cells, *rest, **named)

    monkeypatch.setattr(related, "_compare", counted)
    texts = [" ".join(f"word{chr(97 + i % 26)}{chr(97 + j)}" for j in range(1 + i % 9)) for i in range(150)]
    related_articles(spark.createDataFrame([(i, "title", t) for i, t in enumerate(texts)], "id long, title string, text string"))
    assert sent[0] > 20 and sent[1] <= 36  # pairs of 8 strips


def test_spells_of_one_half_one_by_one():
    events = [("Pass", "a", 1.0), ("Duel", "b", 2.0), ("Shot", "a", 3.0), ("Pass", "b", 4.0), ("Foul", "a", 5.0), ("Foul", "b", 5.5), ("Pass", "b", 6.0), ("Free Kick", "a", 7.0)]
    half, found = Spells(), []
    for event, team, time in events:
        found += half.eval({"matchId": 1, "eventPeriod": "1H", "event": event, "eventTeam": team, "eventTime": time})
    found += half.terminate()
    assert [f[2:] for f in found] == [(1, "a", 1.0, 3.0, 1, True), (2, "b", 4.0, 4.0, 1, False), (3, "b", 6.0, 6.0, 1, False), (4, "a", 7.0, 7.0, 0, False)]


def misses(times, values, kept, tolerance):
    return np.abs(np.interp(times, times[kept], values[kept]) - values).max() > tolerance + 1e-6


def test_curves_keep_the_tolerance_and_no_point_too_many():
    rng = np.random.default_rng(1)
    for n, tolerance in [(1, 5), (2, 5), (3, 0.5), (400, 3), (400, 30), (3000, 60)]:
        times = np.cumsum(rng.integers(1, 50, n)).astype(float)
        values = np.cumsum(rng.normal(0, 3, n))
        kept = needed_points(times, values, tolerance)
        assert kept[0] == 0 and kept[-1] == n - 1 and not misses(times, values, kept, tolerance)
        assert all(misses(times, values, [k for k in kept if k != out], tolerance - 2e-6) for out in kept[1:-1])
    assert needed_points(np.arange(5000.0), np.arange(5000.0), 1) == [0, 4999]


def test_curves_of_days_with_and_without_readings(spark, data_root):
    nulls = spark.createDataFrame([(None,), ([],)], "curve array<struct<time:bigint,watts:double>>")
    assert [r[0] for r in nulls.select(reduce_curve(F.col("curve"))).collect()] == [[], []]
    readings = table(spark, os.path.join(data_root, "odd"), "power_readings").withColumn("SolarPower", F.lit(None).cast("double"))
    rows = power_curve_points(readings).collect()
    assert len(rows) == 4 * len({r.date for r in rows}) and all(r.points == [] and r.readings == 0 for r in rows if r.channel == "SolarPower")
    assert all(len(r.points) >= min(2, r.readings) for r in rows)


def test_random_numbers_depend_on_seed_and_key_alone(spark):
    numbers = spark.range(20_000).select("id", random_uniform(3, "id").alias("u"))
    again = spark.range(20_000).repartition(7).select("id", random_uniform(3, "id").alias("again"), random_uniform(4, "id").alias("other"))
    both = numbers.join(again, "id").agg(F.expr("count_if(u <> again)"), F.expr("count_if(u = other)"), F.avg("u"), F.stddev("u"), F.min("u"), F.max("u"), F.corr("u", "other")).first()
    assert both[0] == both[1] == 0 and abs(both[2] - 0.5) < 0.01 and abs(both[3] - 12 ** -0.5) < 0.01 and 0 <= both[4] < both[5] < 1 and abs(both[6]) < 0.03


def test_intervals_follow_the_standard_error_and_not_the_partitions(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(10, 5, 3000).round(1)
    y = (2 * x + 3 + rng.normal(0, 1 + np.abs(x) / 5)).round(1)
    obs = spark.createDataFrame([*zip(x.tolist(), y.tolist(), strict=True), (None, 1.0), (1.0, None)], "min_temp_c double, max_temp_c double")
    found = {r.term: r for r in temperature_line_interval(obs).collect()}
    design = np.column_stack([x, np.ones(len(x))])
    inverse = np.linalg.inv(design.T @ design)
    line = inverse @ design.T @ y
    errors = np.sqrt(np.diag(inverse @ (design.T * (y - design @ line) ** 2) @ design @ inverse))
    for term, value, error in zip(("slope", "intercept"), line, errors, strict=True):
        assert abs(found[term].estimate - value) < 1e-9
        assert abs(found[term].lower - (value - 1.96 * error)) < 0.4 * error and abs(found[term].upper - (value + 1.96 * error)) < 0.4 * error
    again = {r.term: r for r in temperature_line_interval(obs.orderBy("max_temp_c").repartition(5)).collect()}
    assert all(abs(a - b) < 1e-9 for t in found for a, b in zip(found[t][1:], again[t][1:], strict=True))
    assert temperature_line_interval(obs.withColumn("min_temp_c", F.lit(1.5))).count() == 0


def test_intervals_cover_a_known_slope_at_the_stated_rate(spark):
    rng, covered = np.random.default_rng(2), 0
    for _ in range(20):
        x = rng.normal(10, 5, 400)
        rows = zip(x.tolist(), (1.5 * x + rng.normal(0, 2, 400)).tolist(), strict=True)
        slope = temperature_line_interval(spark.createDataFrame(list(rows), "min_temp_c double, max_temp_c double"), 300).where("term = 'slope'").first()
        covered += slope.lower <= 1.5 <= slope.upper
    assert covered >= 16
