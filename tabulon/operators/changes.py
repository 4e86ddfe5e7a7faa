"""Row changes on a keyed table, as DataFrame operators: upsert, update, delete and the differences they make.

Each takes one snapshot and returns the next; writing it to a new location is the caller's job
(see ``tabulon.sources.snapshots``). None needs a table format with a transaction log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise when two non-NULL keys repeat in ``df`` (a merge source must name each row once)."""
    dupes = df.dropna(subset=list(keys)).groupBy(*keys).count().filter(F.col("count") > 1)
    if dupes.limit(1).count():
        raise ValueError(f"merge source repeats keys {list(keys)}")


def _source_side(source: DataFrame) -> DataFrame:
    return source.select(*[F.col(c).alias(f"_s_{c}") for c in source.columns]).withColumn("_s_hit", F.lit(True))


def _out_columns(target: DataFrame, source: DataFrame) -> list[str]:
    return target.columns + [c for c in source.columns if c not in target.columns]


def _merged(target: DataFrame, source: DataFrame, c: str) -> Column:
    if c in source.columns and c in target.columns:
        return F.when(F.col("_s_hit").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
    if c in source.columns:
        return F.col(f"_s_{c}").alias(c)
    return F.col(c)


def update_matched(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every target row, updated from the source row with the same keys where there is one.

    Each output row depends only on its own input row and the source, so any part of a table can be updated on
    its own. The source must name each key once.
    """
    s = _source_side(source)
    cond = [F.col(k) == F.col(f"_s_{k}") for k in keys]
    return target.join(s, cond, "left").select(*[_merged(target, source, c)
                                                              for c in _out_columns(target, source)])


def unmatched_source(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose keys match no target row, shaped like the merged table (NULL where the source
    lacks a column). NULL keys never match."""
    missing = [c for c in target.columns if c not in source.columns]
    present = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    new = source.join(present, [F.col(k) == F.col(f"_t_{k}") for k in keys], "left_anti")
    return (new.withColumns({c: F.lit(None).cast(target.schema[c].dataType) for c in missing})
            .select(*_out_columns(target, source)))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update target rows whose keys match a source row, insert the other source rows.

    Matched rows take the source's value for every column the source has (a NULL overwrites); columns the
    source lacks keep their value. Inserted rows are NULL in the columns the source lacks. NULL keys never
    match. Columns only the source has are added at the end. Applying the same source twice gives the same
    table.
    """
    keys = list(keys)
    assert_unique_keys(source, keys)
    return update_matched(target, source, keys).unionByName(unmatched_source(target, source, keys))


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Assign new values where ``cond`` is true; every right-hand side sees the row as it was before."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row per key that differs between two snapshots: the key, ``change`` and ``changed_columns``.

    ``change`` is 'inserted', 'deleted' or 'updated'. For updated rows ``changed_columns`` names the columns that differ,
    in the order of the later snapshot; two NULLs are equal, and a column that one snapshot lacks is NULL there. Keys must
    be unique and not NULL.
    """
    names = [c for c in after.columns if c != key] + [c for c in before.columns if c not in after.columns]

    def side(rows: DataFrame) -> DataFrame:
        values = [F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in names]
        return rows.select(key, F.struct(*values).alias("row"))

    both = side(before).withColumnRenamed("row", "old").join(side(after).withColumnRenamed("row", "new"), key, "full")
    differing = F.filter(F.array(*(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in names)), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    changed = both.select(key, change.alias("change"), differing.alias("changed_columns")).where("change <> 'updated' or size(changed_columns) > 0")
    return changed.withColumn("changed_columns", F.when(F.col("change") == "updated", F.col("changed_columns")).otherwise(F.array().cast("array<string>")))
