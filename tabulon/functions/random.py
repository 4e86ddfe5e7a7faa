"""Random numbers that depend on a seed and a row's own values, not on where or in which order rows are processed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_uniform(seed: int, *keys: str | Column) -> Column:
    """A number from 0 up to, not including, 1 for each row, by its keys. Rows with equal keys get the same one."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)
