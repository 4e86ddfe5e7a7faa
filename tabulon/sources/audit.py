"""Audit of a table change: row counts and what happened to every column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.relational import attach_scalar


def reconcile(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per column of either side: its simple type before and after, and whether it was added,
    lost, retyped or kept; with the row counts of both sides.

    Types come from the schemas (metadata); the counts are two lazy aggregates.
    """
    spark = before.sparkSession
    b = {f.name: f.dataType.simpleString() for f in before.schema.fields}
    a = {f.name: f.dataType.simpleString() for f in after.schema.fields}
    names = list(b) + [n for n in a if n not in b]
    meta = []
    for n in names:
        bt, at = b.get(n), a.get(n)
        status = "added" if bt is None else "lost" if at is None else "retyped" if bt != at else "same"
        meta.append((n, bt, at, status))
    cols = spark.createDataFrame(meta, "column string, before_type string, after_type string, status string")
    counts = attach_scalar(before.agg(F.count(F.lit(1)).alias("rows_before")),
                           after.agg(F.count(F.lit(1)).alias("rows_after")))
    return attach_scalar(cols, counts)
