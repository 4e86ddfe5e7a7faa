"""Best-selling publisher of a region, and its yearly sales, on an order-line star schema.

Mapping onto the order tables: publisher = the part's brand, platform = part types starting with a prefix,
region = the supplier's region, release year = the shipment year, sales = the line's extended price.
Everything is computed from one aggregate per (publisher, year) with conditional sums, so the fact
table is scanned once and the ranking runs on a result of publishers x years rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.calendar import year_range
from tabulon.operators.relational import top_k
from tabulon.sources.tables import table

MONEY = "decimal(38,2)"


def publisher_year_sales(lineitem: DataFrame, part: DataFrame, supplier: DataFrame, nation: DataFrame,
                         region: DataFrame, region_name: str, first_year: int, last_year: int,
                         platform_prefix: str) -> DataFrame:
    """Per (publisher, year): regional, global and platform sales as exact decimals."""
    ship_type = lineitem.schema["l_shipdate"].dataType.simpleString()
    lines = (lineitem.filter(year_range(F.col("l_shipdate"), first_year, last_year, ship_type))
             .select("l_partkey", "l_suppkey", F.year("l_shipdate").alias("year"),
                     F.coalesce(F.col("l_extendedprice"), F.lit(0.0)).cast("decimal(18,2)").alias("sales")))
    parts = part.select(F.col("p_partkey").alias("l_partkey"), F.col("p_brand").alias("publisher"),
                        F.col("p_type").startswith(platform_prefix).alias("on_platform"))
    supp_region = (supplier.select(F.col("s_suppkey").alias("l_suppkey"), "s_nationkey")
                   .join(nation.select(F.col("n_nationkey").alias("s_nationkey"), "n_regionkey"), "s_nationkey")
                   .join(region.select(F.col("r_regionkey").alias("n_regionkey"), "r_name"), "n_regionkey")
                   .select("l_suppkey", (F.col("r_name") == region_name).alias("in_region")))
    enriched = lines.join(parts, "l_partkey").join(supp_region, "l_suppkey")
    return (enriched.groupBy("publisher", "year")
            .agg(F.sum(F.when(F.col("in_region"), F.col("sales"))).cast(MONEY).alias("regional_sales"),
                 F.sum("sales").cast(MONEY).alias("global_sales"),
                 F.coalesce(F.sum(F.when(F.col("on_platform"), F.col("sales"))), F.lit(0)).cast(MONEY)
                 .alias("platform_sales")))


def top_publisher(yearly: DataFrame) -> DataFrame:
    """The publisher with the largest regional sales over all years; ties to the alphabetically first."""
    totals = (yearly.filter(F.col("regional_sales").isNotNull())
              .groupBy("publisher").agg(F.sum("regional_sales").cast(MONEY).alias("sales")))
    return top_k(totals, [F.col("sales").desc(), F.col("publisher").asc()], 1, rank_col=None)


def top_publisher_by_year(yearly: DataFrame) -> DataFrame:
    """Yearly regional, global and platform sales of the top publisher."""
    best = F.broadcast(top_publisher(yearly).select("publisher"))  # exactly one row
    return (yearly.join(best, "publisher")
            .select("publisher", F.col("year").cast("int").alias("year"),
                    F.coalesce(F.col("regional_sales"), F.lit(0).cast(MONEY)).alias("regional_sales"),
                    "global_sales", "platform_sales")
            .orderBy("year"))


def _yearly(spark: SparkSession, base_dir: str, region_name: str = "ASIA", first_year: int = 1996,
            last_year: int = 2000, platform_prefix: str = "PROMO") -> DataFrame:
    tabs = [table(spark, base_dir, n) for n in ("lineitem", "part", "supplier", "nation", "region")]
    return publisher_year_sales(*tabs,
                                region_name, first_year, last_year, platform_prefix)


def run_top_publisher(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_publisher(_yearly(spark, base_dir))


def run_top_publisher_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_publisher_by_year(_yearly(spark, base_dir))


# DuckDB statement of the same results, used by the tests.
PUBLISHER_YEAR_SALES_SQL = """
WITH lines AS (
  SELECT p.p_brand AS publisher, year(l.l_shipdate) AS year,
         CAST(coalesce(l.l_extendedprice, 0) AS DECIMAL(18,2)) AS sales,
         r.r_name = 'ASIA' AS in_region, starts_with(p.p_type, 'PROMO') AS on_platform
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
  JOIN supplier s ON l.l_suppkey = s.s_suppkey JOIN nation n ON s.s_nationkey = n.n_nationkey
  JOIN region r ON n.n_regionkey = r.r_regionkey
  WHERE l.l_shipdate >= TIMESTAMP '1996-01-01' AND l.l_shipdate < TIMESTAMP '2001-01-01'
), yearly AS (
  SELECT publisher, year, sum(CASE WHEN in_region THEN sales END) AS regional_sales, sum(sales) AS global_sales,
         coalesce(sum(CASE WHEN on_platform THEN sales END), 0) AS platform_sales
  FROM lines GROUP BY publisher, year
)"""

TOP_PUBLISHER_SQL = PUBLISHER_YEAR_SALES_SQL + """
SELECT publisher, CAST(sum(regional_sales) AS DECIMAL(38,2)) AS sales FROM yearly
WHERE regional_sales IS NOT NULL GROUP BY publisher ORDER BY sales DESC, publisher LIMIT 1
"""

TOP_PUBLISHER_BY_YEAR_SQL = PUBLISHER_YEAR_SALES_SQL + """,
best AS (SELECT publisher FROM yearly WHERE regional_sales IS NOT NULL GROUP BY publisher
         ORDER BY sum(regional_sales) DESC, publisher LIMIT 1)
SELECT y.publisher, CAST(y.year AS INTEGER) AS year,
       CAST(coalesce(regional_sales, 0) AS DECIMAL(38,2)) AS regional_sales,
       CAST(global_sales AS DECIMAL(38,2)) AS global_sales, CAST(platform_sales AS DECIMAL(38,2)) AS platform_sales
FROM yearly y JOIN best USING (publisher) ORDER BY year
"""
