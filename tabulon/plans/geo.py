"""Buildings: density per municipality and the building nearest to each area's centroid.

Buildings are deduplicated by id (repeated rows are whole copies) after projecting the needed columns.
Distinct counts per municipality are computed as two-level aggregates (distinct pairs first, combined on
the map side), which avoids the row expansion of several DISTINCT aggregates in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.geo import EARTH_RADIUS_KM, haversine_km
from tabulon.operators.relational import attach_scalar, top_k
from tabulon.sources.tables import table

LAT, LON = "latitude_wgs84", "longitude_wgs84"


def distinct_buildings(buildings: DataFrame, cols: list[str]) -> DataFrame:
    return buildings.select("building_id", *[c for c in cols if c != "building_id"]).dropDuplicates(["building_id"])


def building_density(buildings: DataFrame, landmark_id: str = "000000001B", k: int = 10) -> DataFrame:
    """Municipalities ranked by buildings per postal area, with distinct counts and distance to a landmark."""
    b = distinct_buildings(buildings, ["municipality", "street", "postal_code", LAT, LON])
    counts = b.groupBy("municipality").agg(F.count(F.lit(1)).alias("buildings"))
    areas = (b.filter(F.col("postal_code").isNotNull()).select("municipality", "postal_code").distinct()
             .groupBy("municipality").agg(F.count(F.lit(1)).alias("areas")))
    streets = (b.select("municipality", "street").distinct()
               .groupBy("municipality").agg(F.count("street").alias("streets")))
    # Rows of one building id are copies, so any of them gives the landmark's position; a missing landmark
    # still gives one row, with NULL coordinates.
    landmark = (b.filter(F.col("building_id") == landmark_id)
                .agg(F.first(LAT).alias("_lat"), F.first(LON).alias("_lon")))
    dist = (attach_scalar(b.select("municipality", LAT, LON), landmark)
            .withColumn("d", haversine_km(F.col(LAT), F.col(LON), F.col("_lat"), F.col("_lon")))
            .groupBy("municipality").agg(F.min("d").alias("min_distance")))
    per_muni = (counts.join(areas, "municipality", "left").join(streets, "municipality", "left")
                .join(dist, "municipality", "left")
                .select("municipality", F.coalesce(F.col("areas"), F.lit(0)).cast("long").alias("areas"),
                        F.coalesce(F.col("streets"), F.lit(0)).cast("long").alias("streets"),
                        F.col("buildings").cast("long"),
                        F.round(F.try_divide(F.col("buildings"), F.nullif(F.col("areas"), F.lit(0))), 1)
                        .alias("buildings_per_area"),
                        F.round("min_distance", 1).alias("min_distance")))
    ranked = top_k(per_muni, [F.col("buildings_per_area").desc_nulls_last(), F.col("municipality").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "municipality", "areas", "streets", "buildings",
                         "buildings_per_area", "min_distance")


def nearest_to_centroid(buildings: DataFrame, by: str = "municipality",
                        payload: tuple[str, ...] = ("street", "house_number", "postal_code")) -> DataFrame:
    """Per group: the building nearest to the mean position of the group's located buildings.

    Ties go to the smaller building_id; distance in km (radius 6378.1) half-up to 3 decimals. The centroid
    table has one row per group; adaptive execution broadcasts it once its measured size is small.
    """
    cols = [by, *[c for c in payload if c != by], LAT, LON]
    b = (distinct_buildings(buildings, cols)
         .filter(F.col(by).isNotNull() & F.col(LAT).isNotNull() & F.col(LON).isNotNull()))
    centroids = b.groupBy(by).agg(F.avg(LAT).alias("_clat"), F.avg(LON).alias("_clon"))
    # The centroids are an aggregate of the whole table, so sizing them up front would run that aggregate
    # twice. The join is left to adaptive execution, which broadcasts them from their measured size.
    scored = (b.join(centroids, by, "inner")
              .withColumn("_d", haversine_km(F.col(LAT), F.col(LON), F.col("_clat"), F.col("_clon"),
                                             EARTH_RADIUS_KM)))
    fields = ["building_id", *[c for c in payload if c != by], "_d"]
    best = (scored.groupBy(by)
            .agg(F.min_by(F.struct(*fields), F.struct(F.col("_d"), F.col("building_id"))).alias("b")))
    return best.select(by, *[F.col(f"b.{c}") for c in fields[:-1]],
                       F.round(F.col("b._d"), 3).alias("distance_km"))


def run_building_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return building_density(table(spark, base_dir, "buildings"))


def run_nearest_to_centroid(spark: SparkSession, base_dir: str) -> DataFrame:
    return nearest_to_centroid(table(spark, base_dir, "buildings"))


def run_postal_area_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    return nearest_to_centroid(table(spark, base_dir, "buildings"), by="postal_code",
                               payload=("municipality", "street"))


# DuckDB statements of the same results, used by the tests.
_HAVERSINE_SQL = """CASE WHEN {lat1} IS NOT NULL AND {lon1} IS NOT NULL AND {lat2} IS NOT NULL AND {lon2} IS NOT NULL
  THEN 2 * 6378.1 * asin(sqrt(least(1.0::DOUBLE, greatest(0.0::DOUBLE,
  pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
  + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))) END"""

BUILDING_DENSITY_SQL = """WITH b AS (SELECT DISTINCT ON (building_id) * FROM buildings),
lm AS (SELECT max(latitude_wgs84) AS lat, max(longitude_wgs84) AS lon FROM b WHERE building_id = '000000001B'),
m AS (SELECT municipality, count(DISTINCT postal_code) AS areas, count(DISTINCT street) AS streets,
             count(*) AS buildings,
             round(min(""" + _HAVERSINE_SQL.format(lat1="latitude_wgs84", lon1="longitude_wgs84", lat2="lm.lat",
                                                     lon2="lm.lon") + """)::DECIMAL(38,10), 1)::DOUBLE AS min_distance
      FROM b, lm GROUP BY municipality),
r AS (SELECT *, round((CAST(buildings AS DOUBLE) / nullif(areas, 0))::DECIMAL(38,10), 1)::DOUBLE AS buildings_per_area
      FROM m)
SELECT CAST(row_number() OVER (ORDER BY buildings_per_area DESC NULLS LAST, municipality) AS INTEGER) AS rank,
  municipality, areas, streets, buildings, buildings_per_area, min_distance
FROM r ORDER BY rank LIMIT 10"""

_CENTROID_SQL = """WITH b AS (SELECT DISTINCT ON (building_id) * FROM buildings),
g AS (SELECT * FROM b WHERE {by} IS NOT NULL AND latitude_wgs84 IS NOT NULL AND longitude_wgs84 IS NOT NULL),
c AS (SELECT {by}, avg(latitude_wgs84) AS clat, avg(longitude_wgs84) AS clon FROM g GROUP BY 1),
d AS (SELECT g.*, """ + _HAVERSINE_SQL.format(lat1="latitude_wgs84", lon1="longitude_wgs84", lat2="c.clat",
                                              lon2="c.clon") + """ AS dist FROM g JOIN c USING ({by}))
SELECT {by}, building_id, {payload}, round(dist::DECIMAL(38,12), 3)::DOUBLE AS distance_km FROM d
QUALIFY row_number() OVER (PARTITION BY {by} ORDER BY dist, building_id) = 1"""

NEAREST_TO_CENTROID_SQL = _CENTROID_SQL.format(by="municipality", payload="street, house_number, postal_code")

POSTAL_AREA_CENTROIDS_SQL = _CENTROID_SQL.format(by="postal_code", payload="municipality, street")
