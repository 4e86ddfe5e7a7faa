"""Places of rows within their groups, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.components import stored


def ranked(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """The rows with ``rank``, their place in their group from 0, and ``members``, the size of the group.

    All rows are sorted in ranges that Spark deals out evenly, so a group that holds much of the table is spread over
    many tasks. Only the sizes of the parts are added up by group. ``group`` must not be null; rows that are equal in
    ``order`` stand in any order.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stored(placed.withColumn("_at", F.monotonically_increasing_id()), "ranked-rows")
    part = F.shiftright("_at", 33)
    parts = placed.groupBy(group, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_size"))
    whole = Window.partitionBy(group)
    offsets = parts.select(
        group, "_part", F.sum("_size").over(whole).alias("members"),
        (F.sum("_size").over(whole.orderBy("_part")) - F.col("_size") - F.col("_first")).alias("_offset"))
    return placed.withColumn("_part", part).join(offsets, [group, "_part"]).withColumn(
        "rank", F.col("_at") + F.col("_offset")).drop("_part", "_at", "_offset")
