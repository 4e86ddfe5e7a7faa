"""Operators on small rows built here, odd rows included (NULL keys, NULL values, repeated rows)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabulon.operators.changes import changed_rows, delete_where, update_where, upsert
from tabulon.operators.relational import arg_best, count_with_zeros, latest_by_key, rows_at_extreme, top_n_per_group, union_evolving
from tabulon.session import fresh_dir
from tabulon.sources.audit import reconcile
from tabulon.sources.snapshots import append_rows, save_snapshot


def _rows(df, order="k"):
    return [tuple(r) for r in df.orderBy(F.col(order).asc_nulls_first()).collect()]


def test_upsert_updates_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), (None, 3, "z")], "k string, v int, w string")
    source = spark.createDataFrame([("b", None), ("c", 5), (None, 6)], "k string, v int")
    once = upsert(target, source, ["k"])
    assert once.columns == ["k", "v", "w"]
    want = [(None, 3, "z"), (None, 6, None), ("a", 1, "x"), ("b", None, "y"), ("c", 5, None)]
    assert sorted(_rows(once), key=repr) == sorted(want, key=repr)
    twice = upsert(once, source.filter(F.col("k").isNotNull()), ["k"])
    assert sorted(_rows(twice), key=repr) == sorted(want, key=repr)


def test_upsert_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    source = spark.createDataFrame([("b", 1), ("b", 2)], "k string, v int")
    with pytest.raises(ValueError):
        upsert(target, source, ["k"])


def test_update_and_delete_leave_unknown_rows(spark):
    df = spark.createDataFrame([("a", 50.0, None), ("b", None, 7.0), ("c", -20.0, -20.0)], "k string, f double, c double")
    upd = update_where(df, F.col("f").isNotNull(), {"c": F.round((F.col("f") - 32) * 5 / 9, 1)})
    assert _rows(upd) == [("a", 50.0, 10.0), ("b", None, 7.0), ("c", -20.0, -28.9)]
    assert [r[0] for r in _rows(delete_where(upd.union(df.limit(0)).withColumn("c", F.when(F.col("k") != "b", F.col("c"))),
                                              F.col("c") < -12))] == ["a", "b"]


def test_union_evolving_casts_clashing_types_and_fills_gaps(spark):
    a = spark.createDataFrame([(1, "007")], "id long, code string")
    b = spark.createDataFrame([(2, 7, "x")], "id long, code int, extra string")
    u = union_evolving(a, b)
    assert u.columns == ["id", "code", "extra"]
    assert dict(u.dtypes)["code"] == "string"
    assert _rows(u, "id") == [(1, "007", None), (2, "7", "x")]


def test_arg_best_ignores_nulls_and_breaks_ties(spark):
    df = spark.createDataFrame([("g", 5, "b"), ("g", 5, "a"), ("g", None, "z"), ("h", None, "q")],
                               "g string, v int, p string")
    got = dict(arg_best(df, ["g"], "v", "p", tie="p").collect())
    assert got == {"g": "a", "h": None}


def test_rows_at_extreme_keeps_all_ties(spark):
    df = spark.createDataFrame([("g", 5, "x"), ("g", 5, "y"), ("g", 1, "z"), ("g", 5, "x")], "g string, v int, p string")
    got = sorted(tuple(r) for r in rows_at_extreme(df, ["g"], "v", ["p"], largest=True).collect())
    assert got == [("g", "x", 5), ("g", "y", 5)]


def test_top_n_per_group_and_zero_counts(spark):
    df = spark.createDataFrame([("a", 3), ("a", 2), ("a", 1), ("b", 9)], "g string, v int")
    top = top_n_per_group(df, ["g"], [F.col("v").desc()], 2)
    assert sorted((r.g, r.v) for r in top.collect()) == [("a", 2), ("a", 3), ("b", 9)]
    ents = spark.createDataFrame([("a",), ("c",)], "g string")
    assert sorted(tuple(r) for r in count_with_zeros(ents, df, ["g"]).collect()) == [("a", 3), ("c", 0)]


def test_appends_refuse_new_columns_unless_asked_for(spark):
    folder = fresh_dir(spark, "snap-test")
    t = save_snapshot(spark.createDataFrame([("a", 1)], "k string, v int"), folder)
    t = append_rows(t, spark.createDataFrame([(2, "b")], "v int, k string"), folder)
    with pytest.raises(ValueError):
        append_rows(t, spark.createDataFrame([("c", 3, "n")], "k string, v int, extra string"), folder)
    with pytest.raises(ValueError):
        append_rows(t, spark.createDataFrame([("c", "3")], "k string, v string"), folder, evolve=True)
    t = append_rows(t, spark.createDataFrame([("c", "n")], "k string, extra string"), folder, evolve=True)
    assert t.columns == ["k", "v", "extra"]
    assert _rows(t) == [("a", 1, None), ("b", 2, None), ("c", None, "n")]
    with pytest.raises(Exception):
        save_snapshot(t, folder)


def test_changed_rows_name_the_columns_that_differ(spark):
    before = spark.createDataFrame([("a", 1, None, 1.0), ("b", 2, "x", 1.0), ("c", 3, "x", 1.0), ("d", 4, None, None)], "k string, v int, w string, gone double")
    after = spark.createDataFrame([("a", "", None, 1), ("c", "x", 5, None), ("d", None, None, 4), ("e", "n", 1, 1)], "k string, w string, new int, v int")
    assert [tuple(r) for r in changed_rows(before, after, "k").orderBy("k").collect()] == [
        ("a", "updated", ["w", "gone"]), ("b", "deleted", []), ("c", "updated", ["new", "v", "gone"]), ("e", "inserted", [])]
    assert changed_rows(after, after, "k").count() == 0


def test_latest_by_key_keeps_whole_rows(spark):
    rows = [("a", 1, "old"), ("a", 2, None), ("a", None, "never"), ("b", None, "only"), ("c", 5, "x"), ("c", 5, "y"), ("c", 5, "y")]
    latest = latest_by_key(spark.createDataFrame(rows, "k string, t int, v string"), ["k"], ["t", "v"])
    assert _rows(latest) == [("a", 2, None), ("b", None, "only"), ("c", 5, "y")]


def test_reconcile_names_every_column_change(spark):
    before = spark.createDataFrame([("a", 1, 2.0)], "k string, v int, gone double")
    after = spark.createDataFrame([("a", 1.0, "x"), ("b", 2.0, "y")], "k string, v double, new string")
    got = {r.column: (r.before_type, r.after_type, r.status, r.rows_before, r.rows_after)
           for r in reconcile(before, after).collect()}
    assert got == {"k": ("string", "string", "same", 1, 2), "v": ("int", "double", "retyped", 1, 2),
                   "gone": ("double", None, "lost", 1, 2), "new": (None, "string", "added", 1, 2)}


def test_timestamps_survive_snapshot(spark):
    ts = dt.datetime(2020, 2, 29, 23, 59, 59)
    t = save_snapshot(spark.createDataFrame([("a", ts)], "k string, t timestamp_ntz"), fresh_dir(spark, "snap-ts"))
    assert t.collect()[0].t == ts
