"""Daily weather observations per station: extremes, records, dry months, distances to capitals.

Stations and countries are lookups; observations are the fact table. Aggregates over a country first
combine rows per (country, date) on the map side, so a country holding a large share of all rows never
lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.calendar import days_in_month, weekday_monday0, year_range
from tabulon.functions.geo import cosine_law_km, haversine_km
from tabulon.operators.relational import assert_unique, attach_scalar, rows_at_extreme
from tabulon.sources.tables import table

MEASURES = ("min_temp_c", "max_temp_c", "precipitation_mm")


def station_countries(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Stations with their country's name and capital (NULL when the iso3 names no country)."""
    ct = countries.select("iso3", "country", "capital")
    return stations.select("station_id", "city_name", "latitude", "longitude", "iso3").join(ct, "iso3", "left")


def capital_stations(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Stations whose city is their country's capital."""
    return station_countries(stations, countries).filter(F.col("city_name") == F.col("capital"))


def enrich_observations(obs: DataFrame, stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Every observation with its station's city, coordinates, country and capital; the row count is kept.

    The lookup keys are checked to be unique, which is what keeps a left join's row count.
    """
    assert_unique(stations.select("station_id"), ["station_id"], "weather_stations")
    assert_unique(countries.select("iso3"), ["iso3"], "countries")
    dim = station_countries(stations, countries).drop("iso3")
    return (obs.join(dim, "station_id", "left")
            .select("station_id", "date", *MEASURES, "city_name", "latitude", "longitude", "country", "capital"))


def temperature_range(obs: DataFrame) -> DataFrame:
    return obs.agg(F.min("min_temp_c").alias("temperature_min"), F.max("max_temp_c").alias("temperature_max"))


def yearly_extremes(obs: DataFrame) -> DataFrame:
    return (obs.groupBy(F.year("date").alias("year"))
            .agg(F.min("min_temp_c").alias("temperature_min"), F.max("max_temp_c").alias("temperature_max"))
            .orderBy(F.col("year").desc()))


def weekday_profile(obs: DataFrame, stations: DataFrame, countries: DataFrame, country: str,
                    year: int) -> DataFrame:
    """Means (half-up, 2 decimals) of rain and temperatures by weekday, Monday = 0, for one country and year."""
    iso = countries.filter(F.col("country") == country).select("iso3")
    ids = stations.join(iso, "iso3", "left_semi").select("station_id")
    in_year = obs.filter(year_range(F.col("date"), year, year))
    rows = in_year.join(ids, "station_id", "left_semi")
    return (rows.groupBy(weekday_monday0(F.col("date")).alias("weekday"))
            .agg(F.round(F.avg("precipitation_mm"), 2).alias("precipitation_avg"),
                 F.round(F.avg("min_temp_c"), 2).alias("min_temp_avg"),
                 F.round(F.avg("max_temp_c"), 2).alias("max_temp_avg"))
            .orderBy("weekday"))


def _country_daily(obs: DataFrame, stations_with_country: DataFrame) -> DataFrame:
    """Per (country, date): the day's lowest minimum, highest maximum and highest rain over its stations."""
    dim = stations_with_country.filter(F.col("country").isNotNull()).select("station_id", "country")
    return (obs.join(dim, "station_id")
            .groupBy("country", "date")
            .agg(F.min("min_temp_c").alias("cold"), F.max("max_temp_c").alias("hot"),
                 F.max("precipitation_mm").alias("wet")))


def record_days(obs: DataFrame, stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Coldest, hottest and wettest value per country with every date on which it occurred."""
    daily = _country_daily(obs, station_countries(stations, countries))
    long = (daily.select("country", "date", F.expr(
        "stack(3, 'coldest', cold, 'hottest', hot, 'wettest', wet) AS (record, value)"))
            .filter(F.col("value").isNotNull()))
    score = F.when(F.col("record") == "coldest", -F.col("value")).otherwise(F.col("value"))
    best = rows_at_extreme(long.withColumn("_score", score), ["record", "country"], "_score", ["date", "value"],
                           largest=True)
    return best.select("record", "country", "date", "value")


def extremes_report(obs: DataFrame, stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country, its capital stations' coldest, hottest and wettest values, each with its earliest date."""
    caps = capital_stations(stations, countries).select("station_id", "country")
    rows = obs.join(caps, "station_id")

    def earliest_at(value: str, largest: bool):
        v = F.col(value)
        return F.min_by(F.col("date"), F.when(v.isNotNull(), F.struct(-v if largest else v, F.col("date"))))

    return (rows.groupBy("country")
            .agg(F.min("min_temp_c").alias("coldest_temp"), earliest_at("min_temp_c", False).alias("coldest_date"),
                 F.max("max_temp_c").alias("hottest_temp"), earliest_at("max_temp_c", True).alias("hottest_date"),
                 F.max("precipitation_mm").alias("wettest_mm"),
                 earliest_at("precipitation_mm", True).alias("wettest_date")))


def dry_month_flags(obs: DataFrame, stations: DataFrame, countries: DataFrame, year: int) -> DataFrame:
    """Per (country, month) of ``year``: whether the capital was fully observed and showed no rain.

    A month is dry when the capital stations cover every day of it, some rain reading exists and none
    exceeds 0. A NULL reading still counts as an observed day.
    """
    caps = capital_stations(stations, countries).select("station_id", "country")
    in_year = obs.filter(year_range(F.col("date"), year, year))
    rows = in_year.join(caps, "station_id")
    daily = rows.groupBy("country", "date").agg(F.max("precipitation_mm").alias("rain"))
    monthly = (daily.groupBy("country", F.trunc("date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("days"), F.max("rain").alias("max_rain")))
    return monthly.withColumn("dry", (F.col("days") == days_in_month(F.col("month"))) & (F.col("max_rain") <= 0))


def dry_months(obs: DataFrame, stations: DataFrame, countries: DataFrame, year: int = 2022,
               min_months: int = 3) -> DataFrame:
    flags = dry_month_flags(obs, stations, countries, year).filter(F.coalesce(F.col("dry"), F.lit(False)))
    return (flags.groupBy("country").agg(F.count(F.lit(1)).alias("dry_month_count"))
            .filter(F.col("dry_month_count") >= min_months)
            .orderBy(F.col("dry_month_count").desc(), "country"))


def southern_dry_countries(obs: DataFrame, stations: DataFrame, countries: DataFrame, year: int = 2022) -> DataFrame:
    """Countries with a dry month in ``year`` and a capital station south of the equator."""
    dry = dry_month_flags(obs, stations, countries, year).filter(F.col("dry")).select("country").distinct()
    south = capital_stations(stations, countries).filter(F.col("latitude") < 0).select("country")
    return dry.join(south, "country", "left_semi").orderBy("country")


def _capital_pairs(stations: DataFrame, countries: DataFrame) -> DataFrame:
    located = station_countries(stations, countries).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("country").isNotNull())
    caps = (located.filter(F.col("city_name") == F.col("capital"))
            .select("country", F.col("latitude").alias("cap_lat"), F.col("longitude").alias("cap_lon")))
    return located.join(caps, "country")


def distance_to_capital(stations: DataFrame, countries: DataFrame, cosine: bool = False) -> DataFrame:
    """Distance from every located station to the nearest located capital station of its country."""
    dist = cosine_law_km if cosine else haversine_km
    pairs = _capital_pairs(stations, countries)
    return (pairs.withColumn("d", dist(F.col("latitude"), F.col("longitude"), F.col("cap_lat"), F.col("cap_lon")))
            .groupBy("station_id", "country").agg(F.min("d").alias("distance_km")))


def station_mean_peak(obs: DataFrame) -> DataFrame:
    """Mean daily maximum per station, flagging the station(s) with the highest mean.

    The readings are summed as decimals, so a mean is the same in every evaluation and can be compared.
    """
    total = F.sum(F.col("max_temp_c").cast("decimal(18,6)")).cast("double")
    means = (obs.groupBy("station_id").agg((total / F.count("max_temp_c")).alias("mean_max_temp"))
             .filter(F.col("mean_max_temp").isNotNull()))
    peak = means.agg(F.max("mean_max_temp").alias("_peak"))
    return (attach_scalar(means, peak)
            .select("station_id", "mean_max_temp", (F.col("mean_max_temp") == F.col("_peak")).alias("is_peak")))


def describe_measures(obs: DataFrame, columns=MEASURES) -> DataFrame:
    """count, mean, sample standard deviation, min and max of each measure, as numbers, in one scan."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__stddev"), F.min(c).cast("double").alias(f"{c}__min"),
                 F.max(c).cast("double").alias(f"{c}__max")]
    wide = obs.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__count`, `{c}__mean`, `{c}__stddev`, `{c}__min`, `{c}__max`" for c in columns)
    return wide.select(F.expr(f"stack({len(columns)}, {parts}) AS (column, count, mean, stddev, min, max)"))


def _weather(spark: SparkSession, base_dir: str):
    return [table(spark, base_dir, n) for n in ("weather_obs", "weather_stations", "countries")]


def run_enrich_observations(spark, base_dir):
    return enrich_observations(*_weather(spark, base_dir))


def run_temperature_range(spark, base_dir):
    return temperature_range(table(spark, base_dir, "weather_obs"))


def run_yearly_extremes(spark, base_dir):
    return yearly_extremes(table(spark, base_dir, "weather_obs"))


def run_weekday_profile(spark, base_dir):
    return weekday_profile(*_weather(spark, base_dir), country="Kelkaia", year=2022)


def run_record_days(spark, base_dir):
    return record_days(*_weather(spark, base_dir))


def run_extremes_report(spark, base_dir):
    return extremes_report(*_weather(spark, base_dir))


def run_dry_months(spark, base_dir):
    return dry_months(*_weather(spark, base_dir), year=2022, min_months=3)


def run_southern_dry_countries(spark, base_dir):
    return southern_dry_countries(*_weather(spark, base_dir), year=2022)


def run_distance_to_capital(spark, base_dir):
    return distance_to_capital(*_weather(spark, base_dir)[1:])


def run_distance_to_capital_cosine(spark, base_dir):
    return distance_to_capital(*_weather(spark, base_dir)[1:], cosine=True)


def run_station_mean_peak(spark, base_dir):
    return station_mean_peak(table(spark, base_dir, "weather_obs"))


def run_describe_measures(spark, base_dir):
    return describe_measures(table(spark, base_dir, "weather_obs"))


# DuckDB statements of the same results, used by the tests.
STATION_COUNTRY_SQL = """station_country AS (
  SELECT s.station_id, s.city_name, s.latitude, s.longitude, c.country, c.capital
  FROM weather_stations s LEFT JOIN countries c ON s.iso3 = c.iso3)"""

ENRICH_OBSERVATIONS_SQL = f"""WITH {STATION_COUNTRY_SQL}
SELECT o.station_id, o.date, o.min_temp_c, o.max_temp_c, o.precipitation_mm, sc.city_name, sc.latitude,
       sc.longitude, sc.country, sc.capital
FROM weather_obs o LEFT JOIN station_country sc ON o.station_id = sc.station_id"""

TEMPERATURE_RANGE_SQL = "SELECT min(min_temp_c) AS temperature_min, max(max_temp_c) AS temperature_max FROM weather_obs"

YEARLY_EXTREMES_SQL = """SELECT CAST(year(date) AS INTEGER) AS year, min(min_temp_c) AS temperature_min,
  max(max_temp_c) AS temperature_max FROM weather_obs GROUP BY 1 ORDER BY 1 DESC"""

WEEKDAY_PROFILE_SQL = """SELECT CAST((dayofweek(o.date) + 6) % 7 AS INTEGER) AS weekday,
  round(avg(precipitation_mm)::DECIMAL(38,10), 2)::DOUBLE AS precipitation_avg,
  round(avg(min_temp_c)::DECIMAL(38,10), 2)::DOUBLE AS min_temp_avg,
  round(avg(max_temp_c)::DECIMAL(38,10), 2)::DOUBLE AS max_temp_avg
FROM weather_obs o JOIN weather_stations s ON o.station_id = s.station_id
JOIN countries c ON s.iso3 = c.iso3
WHERE c.country = 'Kelkaia' AND o.date >= DATE '2022-01-01' AND o.date < DATE '2023-01-01'
GROUP BY 1 ORDER BY 1"""

RECORD_DAYS_SQL = f"""WITH {STATION_COUNTRY_SQL},
daily AS (SELECT sc.country, o.date, min(min_temp_c) AS cold, max(max_temp_c) AS hot, max(precipitation_mm) AS wet
  FROM weather_obs o JOIN station_country sc ON o.station_id = sc.station_id
  WHERE sc.country IS NOT NULL GROUP BY 1, 2),
long AS (
  SELECT 'coldest' AS record, country, date, cold AS value, -cold AS score FROM daily WHERE cold IS NOT NULL
  UNION ALL SELECT 'hottest', country, date, hot, hot FROM daily WHERE hot IS NOT NULL
  UNION ALL SELECT 'wettest', country, date, wet, wet FROM daily WHERE wet IS NOT NULL)
SELECT record, country, date, value FROM long
QUALIFY score = max(score) OVER (PARTITION BY record, country)"""

CAPITAL_OBS_SQL = f"""WITH {STATION_COUNTRY_SQL},
cap_obs AS (SELECT sc.country, sc.latitude, o.* FROM weather_obs o JOIN station_country sc
            ON o.station_id = sc.station_id WHERE sc.city_name = sc.capital)"""

EXTREMES_REPORT_SQL = CAPITAL_OBS_SQL + """
SELECT country,
  min(min_temp_c) AS coldest_temp, arg_min(date, (min_temp_c, date)) FILTER (WHERE min_temp_c IS NOT NULL) AS coldest_date,
  max(max_temp_c) AS hottest_temp, arg_min(date, (-max_temp_c, date)) FILTER (WHERE max_temp_c IS NOT NULL) AS hottest_date,
  max(precipitation_mm) AS wettest_mm,
  arg_min(date, (-precipitation_mm, date)) FILTER (WHERE precipitation_mm IS NOT NULL) AS wettest_date
FROM cap_obs GROUP BY country"""

DRY_MONTH_FLAGS_SQL = CAPITAL_OBS_SQL + """,
daily AS (SELECT country, date, max(precipitation_mm) AS rain FROM cap_obs
          WHERE date >= DATE '2022-01-01' AND date < DATE '2023-01-01' GROUP BY 1, 2),
monthly AS (SELECT country, date_trunc('month', date) AS month, count(*) AS days, max(rain) AS max_rain
            FROM daily GROUP BY 1, 2),
dry AS (SELECT country, month FROM monthly
        WHERE days = day(last_day(month)) AND max_rain <= 0)"""

DRY_MONTHS_SQL = DRY_MONTH_FLAGS_SQL + """
SELECT country, count(*) AS dry_month_count FROM dry GROUP BY country HAVING count(*) >= 3
ORDER BY dry_month_count DESC, country"""

SOUTHERN_DRY_COUNTRIES_SQL = DRY_MONTH_FLAGS_SQL + """
SELECT DISTINCT country FROM dry
WHERE country IN (SELECT country FROM station_country WHERE city_name = capital AND latitude < 0)
ORDER BY country"""

_CAPITAL_PAIRS_SQL = f"""WITH {STATION_COUNTRY_SQL},
located AS (SELECT * FROM station_country WHERE latitude IS NOT NULL AND longitude IS NOT NULL
            AND country IS NOT NULL),
pairs AS (SELECT l.station_id, l.country, radians(l.latitude) AS p1, radians(l.longitude) AS l1,
                 radians(c.latitude) AS p2, radians(c.longitude) AS l2
          FROM located l JOIN located c ON l.country = c.country AND c.city_name = c.capital)"""

DISTANCE_TO_CAPITAL_SQL = _CAPITAL_PAIRS_SQL + """
SELECT station_id, country, min(2 * 6378.1 * asin(sqrt(least(1.0::DOUBLE, greatest(0.0::DOUBLE,
  pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin((l2 - l1) / 2), 2))))) ) AS distance_km
FROM pairs GROUP BY 1, 2"""

DISTANCE_TO_CAPITAL_COSINE_SQL = _CAPITAL_PAIRS_SQL + """
SELECT station_id, country, min(CASE WHEN p1 = p2 AND l1 = l2 THEN 0 ELSE 6378.1 * acos(least(1.0::DOUBLE, greatest(-1.0::DOUBLE,
  sin(p1) * sin(p2) + cos(p1) * cos(p2) * cos(l2 - l1)))) END) AS distance_km
FROM pairs GROUP BY 1, 2"""

STATION_MEAN_PEAK_SQL = """WITH m AS (SELECT station_id, avg(max_temp_c) AS mean_max_temp FROM weather_obs
  GROUP BY 1 HAVING count(max_temp_c) > 0)
SELECT station_id, mean_max_temp, mean_max_temp = (SELECT max(mean_max_temp) FROM m) AS is_peak FROM m"""

DESCRIBE_MEASURES_SQL = """
SELECT 'min_temp_c' AS "column", count(min_temp_c) AS count, avg(min_temp_c) AS mean,
       stddev_samp(min_temp_c) AS stddev, min(min_temp_c) AS min, max(min_temp_c) AS max FROM weather_obs
UNION ALL SELECT 'max_temp_c', count(max_temp_c), avg(max_temp_c), stddev_samp(max_temp_c), min(max_temp_c),
       max(max_temp_c) FROM weather_obs
UNION ALL SELECT 'precipitation_mm', count(precipitation_mm), avg(precipitation_mm), stddev_samp(precipitation_mm),
       min(precipitation_mm), max(precipitation_mm) FROM weather_obs"""
