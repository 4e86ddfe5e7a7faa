"""Great-circle distances on a sphere, as column arithmetic."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in kilometres used for all distances.
EARTH_RADIUS_KM = 6378.1


def _clamp(c: Column, lo: float, hi: float) -> Column:
    # when() keeps NULL as NULL, where least/greatest would turn it into a bound.
    return F.when(c > hi, F.lit(hi)).when(c < lo, F.lit(lo)).otherwise(c)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance between two points in degrees; NULL when any coordinate is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = _clamp(a, 0.0, 1.0)
    return F.lit(2 * radius) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def cosine_law_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Distance by the spherical law of cosines, the cosine clamped to [-1, 1]; NULL when any coordinate is NULL.

    Equal points are 0 apart, which rounding in the cosine would not always give.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    c = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(lon2) - F.radians(lon1))
    return F.when((lat1 == lat2) & (lon1 == lon2), F.lit(0.0)).otherwise(F.lit(radius) * F.acos(_clamp(c, -1.0, 1.0)))


def _haversine_numpy(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    a = np.clip(a, 0.0, 1.0)
    return 2 * radius * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def haversine_km_vectorized():
    """The haversine distance as an Arrow-batched pandas UDF, for users who extend distances in Python.

    The column expression ``haversine_km`` stays inside whole-stage code generation and is the one the
    analyses use; this UDF gives the same values (NULL in, NULL out) and shows the cost of leaving the JVM.
    """
    @F.pandas_udf("double")
    def haversine(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
        return pd.Series(_haversine_numpy(lat1.astype("float64"), lon1.astype("float64"),
                                          lat2.astype("float64"), lon2.astype("float64")))

    return haversine
