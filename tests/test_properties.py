"""Properties over generated rows: merge idempotence, row-count-keeping enrichment, disjoint and complete
splits, and aggregates that do not depend on partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulon.operators.changes import upsert
from tabulon.operators.regression import split_label
from tabulon.plans.sales import daily_sales
from tabulon.plans.weather import enrich_observations

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e"]))
values = st.one_of(st.none(), st.integers(-5, 5))


@SETTINGS
@given(target=st.lists(st.tuples(keys, values), max_size=8),
       source=st.dictionaries(st.sampled_from(["a", "b", "c", "x", "y"]), values, max_size=5))
def test_merge_twice_equals_merge_once(spark, target, source):
    t = spark.createDataFrame(target, "k string, v int")
    s = spark.createDataFrame(list(source.items()), "k string, v int")
    once = upsert(t, s, ["k"])
    twice = upsert(once, s, ["k"])
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    assert once.count() == t.count() + s.join(t.select("k").distinct(), "k", "left_anti").count()


@SETTINGS
@given(obs=st.lists(st.tuples(st.sampled_from(["s1", "s2", "s3", "s9"]), st.integers(0, 30)), max_size=20))
def test_enrichment_keeps_the_row_count(spark, obs):
    rows = [(sid, dt.date(2022, 1, 1) + dt.timedelta(days=d), None, None, None) for sid, d in obs]
    o = spark.createDataFrame(rows, "station_id string, date date, min_temp_c double, max_temp_c double, "
                                    "precipitation_mm double")
    stations = spark.createDataFrame([("s1", "A", 1.0, 2.0, "AAA"), ("s2", "B", None, None, "BBB"),
                                      ("s3", "C", 3.0, 4.0, "ZZZ")],
                                     "station_id string, city_name string, latitude double, longitude double, "
                                     "iso3 string")
    countries = spark.createDataFrame([("AAA", "Aland", "A"), ("BBB", "Bland", "X")],
                                      "iso3 string, country string, capital string")
    assert enrich_observations(o, stations, countries).count() == len(rows)


@SETTINGS
@given(n=st.integers(0, 300), seed=st.integers(0, 10), parts=st.integers(1, 7))
def test_split_is_disjoint_complete_and_partition_free(spark, n, seed, parts):
    df = spark.range(n).withColumn("x", F.col("id") % 7)
    a = {r.id: r.set for r in split_label(df, seed).collect()}
    b = {r.id: r.set for r in split_label(df.repartition(parts), seed).collect()}
    assert a == b and len(a) == n and set(a.values()) <= {"train", "test"}


@SETTINGS
@given(lines=st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(0, 999)),
                                st.one_of(st.none(), st.integers(-3, 9))), max_size=30),
       parts=st.integers(1, 6))
def test_daily_totals_do_not_depend_on_partitioning(spark, lines, parts):
    rows = [(f"o{i}", dt.date(2020, 1, 1) + dt.timedelta(days=d), None if p is None else p / 100, c)
            for i, (d, p, c) in enumerate(lines)]
    df = spark.createDataFrame(rows, "orderId string, orderDate date, productPrice double, productCount int")
    one = sorted(map(tuple, daily_sales(df.coalesce(1)).collect()))
    many = sorted(map(tuple, daily_sales(df.repartition(parts)).collect()))
    assert one == many
