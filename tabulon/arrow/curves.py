"""Power curves reduced to the readings needed to redraw them within a tolerance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.calendar import local_time, utc_from_epoch_millis
from tabulon.plans.energy import CONSUMERS
from tabulon.sources.tables import table

POWER_CHANNELS = ("SolarPower", *CONSUMERS)
TOLERANCE = 500.0
LOOK_AHEAD = 64


def needed_points(times: np.ndarray, values: np.ndarray, tolerance: float) -> list[int]:
    """Places of the points to keep of a curve with ascending times.

    From each kept point the next one is the farthest whose straight line misses no point between by more than the
    tolerance. So no kept point can be left out.
    """
    kept, last = [0] if len(times) else [], len(times) - 1
    while kept and kept[-1] < last:
        at, low, high = kept[-1], -np.inf, np.inf
        start, size, best = at + 1, LOOK_AHEAD, at + 1
        while start <= last and low <= high:
            part = slice(start, start + size)
            distance, rise = times[part] - times[at], values[part] - values[at]
            # Slopes that pass all points before each one.
            lows = np.maximum.accumulate(np.append(low, (rise - tolerance) / distance))
            highs = np.minimum.accumulate(np.append(high, (rise + tolerance) / distance))
            reached = np.flatnonzero((rise / distance >= lows[:-1]) & (rise / distance <= highs[:-1]))
            if len(reached):
                best = start + int(reached[-1])
            low, high, start, size = lows[-1], highs[-1], start + size, size * 2
        kept.append(best)
    return kept


def reduce_curve(points: Column, tolerance: float = TOLERANCE) -> Column:
    """The points (time, watts) of a curve in order of time that are needed within a tolerance. NULL gives an empty array."""

    @F.arrow_udf("array<int>")
    def places(curves: pa.Array) -> pa.Array:
        found = []
        for curve in (curves.slice(i, 1).flatten() for i in range(len(curves))):
            times, watts = (curve.field(name).to_numpy(zero_copy_only=False) for name in ("time", "watts"))
            found.append(needed_points(times.astype(float), watts.astype(float), tolerance))
        return pa.array(found, pa.list_(pa.int32()))

    return F.transform(places(points), lambda i: F.get(points, i))


def power_curve_points(readings: DataFrame, tolerance: float = TOLERANCE, tz: str = "Europe/Helsinki") -> DataFrame:
    """Readings and kept points of each power channel for each local day on which the table has any row.

    Values of one channel at the same time count as one reading, their mean. A channel's curve of one day is held by
    one task.
    """
    def curve(channel: str) -> Column:
        reading = F.struct(F.col("Time").alias("time"), F.col(channel).alias("watts"))
        return F.sort_array(F.collect_list(F.when(F.col(channel).isNotNull(), reading))).alias(channel)

    times = readings.groupBy("Time").agg(*(F.avg(c).alias(c) for c in POWER_CHANNELS))
    date = F.to_date(local_time(utc_from_epoch_millis(F.col("Time")), tz))
    days = times.where(F.col("Time").isNotNull()).groupBy(date.alias("date")).agg(*map(curve, POWER_CHANNELS))
    curves = days.select("date", F.explode(F.array(*(F.struct(F.lit(c).alias("channel"), F.col(c).alias("curve")) for c in POWER_CHANNELS))).alias("c"))
    return curves.select("c.channel", "date", F.size("c.curve").cast("long").alias("readings"), reduce_curve(F.col("c.curve"), tolerance).alias("points"))


def run_power_curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return power_curve_points(table(spark, base_dir, "power_readings"))
