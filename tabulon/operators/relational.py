"""Relational operators: per-group top-n, arg-max, extremes, pivots, unions.

All take and return DataFrames lazily. None of them gathers a group into one task: rankings over a group
run after the group has been reduced, and global top-k uses Spark's distributed take-ordered.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.calendar import ntz_literal

def _cols(items: str | Column | Iterable[str | Column]) -> list[Column]:
    if isinstance(items, (str, Column)):
        items = [items]
    return [F.col(c) if isinstance(c, str) else c for c in items]


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key. Meant for tables whose rows with equal keys are whole copies."""
    return df.dropDuplicates(list(keys))


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The last row of every key by ``order``, whole. NULL comes before every value.

    One aggregate with map-side combining; rows that tie in ``order`` should be equal.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct(*_cols(order))).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a distributed take-ordered; the rank is numbered over the k survivors only.
    """
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows of every group by ``order``, numbered 1..n.

    A row-number filter against a literal lets Spark insert a partial per-group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def arg_best(df: DataFrame, keys: Sequence[str], value: str | Column, payload: str | Column,
             largest: bool = True, tie: str | Column | None = None, alias: str = "best") -> DataFrame:
    """Per group, the payload of the row with the largest (or smallest) value; ties to the smallest ``tie``.

    Rows whose value is NULL never win. Runs as one partial + final aggregate, so hot groups are combined
    on the map side.
    """
    v = _cols(value)[0]
    key = -v if largest else v
    order = F.struct(key, _cols(tie)[0]) if tie is not None else F.struct(key)
    return df.groupBy(*keys).agg(F.min_by(_cols(payload)[0], F.when(v.isNotNull(), order)).alias(alias))


def rows_at_extreme(df: DataFrame, keys: Sequence[str], value: str, payload: Sequence[str],
                    largest: bool) -> DataFrame:
    """Every distinct (keys, payload) at which ``value`` reaches its group extreme; ties all kept.

    NULL keys and values drop out. The input is first combined per (keys, payload), so a hot group reaches
    the ranking step as one row per distinct payload, not one row per input row.
    """
    ext = F.max if largest else F.min
    reduced = (df.filter(F.col(value).isNotNull())
               .dropna(subset=list(keys))
               .groupBy(*keys, *payload).agg(ext(value).alias(value)))
    w = Window.partitionBy(*keys)
    return (reduced.withColumn("_extreme", ext(value).over(w))
            .filter(F.col(value) == F.col("_extreme")).drop("_extreme"))


def pivot_ranks(df: DataFrame, keys: Sequence[str], rank_col: str, value: str, n: int,
                prefix: str) -> DataFrame:
    """Ranks 1..n become columns ``prefix1 .. prefixn`` holding ``value``; NULL where a rank is missing."""
    wide = df.groupBy(*keys).pivot(rank_col, list(range(1, n + 1))).agg(F.first(value))
    return wide.select(*keys, *[F.col(str(i)).alias(f"{prefix}{i}") for i in range(1, n + 1)])


def count_with_zeros(entities: DataFrame, facts: DataFrame, on: Sequence[str], count_col: str = "n",
                     value: str | None = None) -> DataFrame:
    """Number of facts per entity (or the sum of their ``value``), 0 for entities without any.

    The facts are reduced per key before the join, so the join sees one row per key on each side.
    """
    total = F.count(F.lit(1)) if value is None else F.sum(value)
    name = value or count_col
    counts = facts.groupBy(*on).agg(total.cast("long").alias(name))
    return (entities.join(counts, list(on), "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("long"))))


def union_evolving(*dfs: DataFrame) -> DataFrame:
    """Union by column name over all columns of all inputs; NULL where an input lacks a column.

    A column typed differently in two inputs is cast to string everywhere before the union, so the union
    never widens a string to a number and fails on dirty values.
    """
    if not dfs:
        raise ValueError("union_evolving needs at least one DataFrame")
    types: dict[str, set] = {}
    order: list[str] = []
    for df in dfs:
        for f in df.schema.fields:
            if f.name not in types:
                types[f.name] = set()
                order.append(f.name)
            types[f.name].add(f.dataType.simpleString())
    clash = {name for name, ts in types.items() if len(ts) > 1}
    fixed = [df.select(*[F.col(c).cast("string").alias(c) if c in clash else F.col(c) for c in df.columns])
             for df in dfs]
    out = fixed[0]
    for df in fixed[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.select(*order)


def conform(df: DataFrame, schema: T.StructType, defaults: dict | None = None,
            defaulted_col: str | None = None) -> DataFrame:
    """Cast to ``schema`` (failed casts become NULL) and replace NULL by ``defaults`` per column.

    Missing columns are added as NULL before defaulting. With ``defaulted_col`` an array column lists the
    fields that took their default.
    """
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        src = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(src.try_cast(f.dataType) if f.name in df.columns else src.cast(f.dataType))
    typed = df.select(*cols, *[c for c in df.columns if c not in schema.fieldNames()])
    out = typed
    if defaulted_col:
        flags = [F.when(F.col(name).isNull(), F.lit(name)) for name in defaults]
        out = out.withColumn(defaulted_col, F.filter(F.array(*flags), lambda x: x.isNotNull()))
    fill = {name: F.coalesce(F.col(name), _typed_literal(v, schema[name].dataType)) for name, v in defaults.items()}
    return out.withColumns(fill) if fill else out


def _typed_literal(value, data_type: T.DataType) -> Column:
    """A constant of ``data_type``; wall-clock values for ``timestamp_ntz`` are built from their text so the
    session time zone cannot shift them."""
    if isinstance(data_type, T.TimestampNTZType) and isinstance(value, (dt.datetime, dt.date)):
        return ntz_literal(value)
    return F.lit(value).cast(data_type)


def share_of_total(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """For a small ranked result of counts: each row's percent of the total, half-up to 2 decimals, and
    how many times the first-ranked value is the last-ranked one.

    The percent is computed in integer arithmetic, so halves round up exactly.
    """
    whole = Window.partitionBy().orderBy(rank_col).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum(value).over(whole)
    pct = F.floor((F.col(value) * 20000 + total) / (total * 2)) / 100
    return (df.withColumn("share_pct", pct.cast("double"))
            .withColumn("first_to_last", F.first(value).over(whole).cast("double") / F.last(value).over(whole)))


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "lookup") -> None:
    """Raise when two rows of ``df`` share ``keys``.

    A left join keeps the row count of its left side exactly when the right side's keys are unique, so this
    check on the (small) lookup side guards a join's row count without counting the large side.
    """
    dupes = df.dropna(subset=list(keys)).groupBy(*keys).count().filter(F.col("count") > 1)
    if dupes.limit(1).count():
        raise ValueError(f"{what} has repeated keys {list(keys)}; joining it would change the row count")


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row result (a global aggregate) to every row of ``df``.

    Each column becomes a scalar subquery: the one-row plan runs once and its values enter ``df``'s plan as
    constants, so no join (and no shuffle of ``df``) is needed. Subqueries over the same plan are merged by
    the optimizer into one. ``one_row`` must yield exactly one row.
    """
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})
