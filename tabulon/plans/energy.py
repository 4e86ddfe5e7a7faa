"""Hourly and daily energy balance and electricity cost from sparse sensor readings.

A reading row usually carries one channel; NULL means "not measured". Hours are local wall-clock hours
in a named zone, kept apart by their UTC offset, so the repeated hour at the end of daylight saving time
gives two rows. All steps are hash aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.calendar import local_time, offset_minutes, truncate_to_hour, utc_from_epoch_millis
from tabulon.sources.tables import table

CONSUMERS = ("WaterCooling01Power", "WaterCooling02Power", "VentilationPower")


def hourly_energy(readings: DataFrame, tz: str = "Europe/Helsinki") -> DataFrame:
    """Per local hour: mean temperature and price, produced kWh (mean solar W / 1000) and consumed kWh.

    Consumed kWh is the sum of the three consumer channels' hourly means / 1000, NULL when any channel is
    silent for the hour.
    """
    utc = utc_from_epoch_millis(F.col("Time"))
    local = local_time(utc, tz)
    stamped = readings.withColumns({"_local": local, "utc_offset_minutes": offset_minutes(utc, local)})
    consumed = sum((F.avg(c) for c in CONSUMERS[1:]), F.avg(CONSUMERS[0]))
    return (stamped.groupBy(truncate_to_hour(F.col("_local")).alias("hour_start"),
                            "utc_offset_minutes")
            .agg(F.avg("Temperature").alias("temperature"), F.avg("ElectricityPrice").alias("price"),
                 (F.avg("SolarPower") / 1000).alias("produced_kwh"), (consumed / 1000).alias("consumed_kwh")))


def daily_energy_cost(hourly: DataFrame) -> DataFrame:
    """Per local date: mean hourly temperature, energy totals and net cost, half-up to 2 decimals.

    The hourly cost (consumed - produced) * price / 1000 is rounded to 6 decimals first and summed exactly.
    """
    cost = F.round((F.col("consumed_kwh") - F.col("produced_kwh")) * F.col("price") / 1000, 6)
    return (hourly.withColumn("_cost", cost.cast("decimal(38,6)"))
            .groupBy(F.to_date("hour_start").alias("date"))
            .agg(F.round(F.avg("temperature"), 2).alias("avg_temperature"),
                 F.round(F.sum("produced_kwh"), 2).alias("produced_kwh"),
                 F.round(F.sum("consumed_kwh"), 2).alias("consumed_kwh"),
                 F.round(F.sum("_cost"), 2).cast("double").alias("cost")))


def total_energy_cost(daily: DataFrame) -> DataFrame:
    """Sum of the already rounded daily costs, exact, half-up to 2 decimals."""
    return daily.agg(F.round(F.sum(F.col("cost").cast("decimal(38,2)")), 2).cast("double").alias("total_cost"))


HOUR_MILLIS = 3_600_000


def sensor_outages(readings: DataFrame) -> DataFrame:
    """Longest runs of whole UTC hours in which a channel gave no value, from the first hour of the table to its last.

    The readings are first reduced to the hours in which each channel was heard, so the gaps between them are looked
    for among hours, not rows. An hour before the first and one after the last count as heard.
    """
    hour = F.floor(F.col("Time") / HOUR_MILLIS)
    channels = [c for c in readings.columns if c != "Time"]
    hours = readings.where(F.col("Time").isNotNull()).groupBy(hour.alias("hour")).agg(*(F.count(c).alias(c) for c in channels))
    heard = hours.select("hour", F.explode(F.array(*(F.when(F.col(c) > 0, F.lit(c)) for c in channels))).alias("channel")).dropna()
    period = hours.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).dropna()
    edges = period.select(F.explode(F.array(F.col("first") - 1, F.col("last") + 1)).alias("hour"),
                          F.array(*map(F.lit, channels)).alias("channel")).select("hour", F.explode("channel").alias("channel"))
    before = F.lag("hour").over(Window.partitionBy("channel").orderBy("hour"))
    gaps = heard.unionByName(edges).withColumn("before", before).where(F.col("hour") - F.col("before") > 1)
    return gaps.select("channel", utc_from_epoch_millis((F.col("before") + 1) * HOUR_MILLIS).alias("outage_start"),
                       utc_from_epoch_millis(F.col("hour") * HOUR_MILLIS).alias("outage_end"), (F.col("hour") - F.col("before") - 1).alias("hours"))


def run_hourly_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_energy(table(spark, base_dir, "power_readings"))


def run_daily_energy_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_energy_cost(run_hourly_energy(spark, base_dir))


def run_total_energy_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_energy_cost(run_daily_energy_cost(spark, base_dir))


def run_sensor_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return sensor_outages(table(spark, base_dir, "power_readings"))


# DuckDB statements of the same results, used by the tests.
HOURLY_ENERGY_SQL = """WITH r AS (
  SELECT *, make_timestamp(Time * 1000) AS utc,
         timezone('Europe/Helsinki', make_timestamp(Time * 1000)::TIMESTAMPTZ) AS local FROM power_readings)
SELECT date_trunc('hour', local) AS hour_start,
       CAST(date_diff('minute', utc, local) AS INTEGER) AS utc_offset_minutes,
       avg(Temperature) AS temperature, avg(ElectricityPrice) AS price, avg(SolarPower) / 1000 AS produced_kwh,
       (avg(WaterCooling01Power) + avg(WaterCooling02Power) + avg(VentilationPower)) / 1000 AS consumed_kwh
FROM r GROUP BY 1, 2"""

DAILY_ENERGY_COST_SQL = "WITH h AS (" + HOURLY_ENERGY_SQL + """)
SELECT CAST(hour_start AS DATE) AS date,
       round(avg(temperature)::DECIMAL(38,10), 2)::DOUBLE AS avg_temperature,
       round(sum(produced_kwh)::DECIMAL(38,10), 2)::DOUBLE AS produced_kwh,
       round(sum(consumed_kwh)::DECIMAL(38,10), 2)::DOUBLE AS consumed_kwh,
       round(sum(round(((consumed_kwh - produced_kwh) * price / 1000)::DECIMAL(38,10), 6)), 2)::DOUBLE AS cost
FROM h GROUP BY 1"""

TOTAL_ENERGY_COST_SQL = "WITH d AS (" + DAILY_ENERGY_COST_SQL + """)
SELECT round(sum(cost::DECIMAL(38,2)), 2)::DOUBLE AS total_cost FROM d"""

SENSOR_OUTAGES_SQL = """WITH long AS (UNPIVOT (SELECT Time // 3600000 AS hour, COLUMNS(* EXCLUDE Time) FROM power_readings)
  ON COLUMNS(* EXCLUDE hour) INTO NAME channel VALUE watts),
names AS (SELECT column_name AS channel FROM (DESCRIBE power_readings) WHERE column_name <> 'Time'),
hours AS (SELECT unnest(generate_series(min(Time) // 3600000, max(Time) // 3600000)) AS hour FROM power_readings),
silent AS (SELECT channel, hour FROM names, hours EXCEPT SELECT channel, hour FROM long),
runs AS (SELECT channel, hour, hour - row_number() OVER (PARTITION BY channel ORDER BY hour) AS run FROM silent)
SELECT channel, make_timestamp(min(hour) * 3600000000) AS outage_start, make_timestamp((max(hour) + 1) * 3600000000) AS outage_end,
  count(*) AS hours FROM runs GROUP BY channel, run"""
