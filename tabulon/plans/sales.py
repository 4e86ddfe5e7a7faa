"""Store order lines: best sales days and a fold over item counts.

The per-day aggregation here is shared with the streaming job, so batch and stream give equal results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.operators.relational import attach_scalar, top_k
from tabulon.sources.tables import table


def line_value(price: str = "productPrice", count: str = "productCount"):
    """Exact value of an order line; NULL when a factor is NULL, negative for returns."""
    return F.col(price).cast("decimal(28,8)") * F.col(count)


def daily_sales_state(lines: DataFrame) -> DataFrame:
    """Running state per day: the exact value sum and the item count."""
    return (lines.groupBy("orderDate")
            .agg(F.sum(line_value()).alias("_value"), F.sum(F.col("productCount").cast("long")).alias("totalCount")))


def finish_daily_sales(state: DataFrame) -> DataFrame:
    """Round the exact day sums half-up to cents."""
    return state.select("orderDate", F.round("_value", 2).cast("double").alias("totalSales"), "totalCount")


def daily_sales(lines: DataFrame) -> DataFrame:
    """Per day: totalSales (exact, half-up to 2 decimals) and totalCount."""
    return finish_daily_sales(daily_sales_state(lines))


def board_order():
    return [F.col("totalSales").desc_nulls_last(), F.col("orderDate").asc()]


def best_sales_days(lines: DataFrame, k: int = 8) -> DataFrame:
    """The k days with the largest totalSales, ties to the earlier day; a day without values ranks last."""
    days = daily_sales(lines).select("orderDate", "totalSales")
    return top_k(days, board_order(), k).select("rank", "orderDate", "totalSales")


def count_cube_fold(lines: DataFrame, col: str = "productCount") -> DataFrame:
    """Sum of cubes and the minimum of x*x - 34x + 325 over the non-NULL values x of ``col``."""
    x = F.col(col).cast("long")
    return (lines.filter(x.isNotNull())
            .agg(F.sum(x * x * x).alias("sum_of_cubes"), F.min(x * x - 34 * x + 325).alias("quadratic_min")))


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Per calendar month and category the exact sales value, and its change from the month before.

    The change is NULL where the category has no row in the month before or either value is NULL.
    """
    months = (lines.groupBy(F.trunc("orderDate", "month").alias("first_day"), "productCategory")
              .agg(F.round(F.sum(line_value()), 2).alias("total")))
    earlier = Window.partitionBy("productCategory").orderBy("first_day")
    follows = F.lag("first_day").over(earlier) == F.add_months("first_day", -1)
    change = F.when(follows, F.col("total") - F.lag("total").over(earlier))
    return months.select(F.date_format("first_day", "yyyy-MM").alias("month"), "productCategory",
                         F.col("total").cast("double").alias("totalSales"), change.cast("double").alias("change"))


def publish_monthly_sales(spark: SparkSession, lines: DataFrame, name: str = "monthly_sales") -> DataFrame:
    """Make the monthly report available to SQL text under ``name`` and return it from there."""
    monthly_sales(lines).createOrReplaceTempView(name)
    return spark.sql(f"SELECT month, productCategory, totalSales, change FROM {name}")


#: Products of one order that are paired with the others in the same task.
PAIRED_AT_ONCE = 1000


def products_ordered_together(lines: DataFrame) -> DataFrame:
    """Every pair of products with a common order: how many they have, how many orders hold each, and the lift over chance.

    An order holds a product once, whatever its lines say. The products of a large order are dealt to several tasks,
    each of which pairs its share with all products of the order.
    """
    held = lines.select("orderId", "productId").dropna().distinct()
    shares = held.groupBy("orderId").agg(F.ceil(F.count("*") / PAIRED_AT_ONCE).cast("int").alias("shares"), F.count("*").alias("products"))
    held_in = held.join(shares.where("products > 1"), "orderId")
    share = F.pmod(F.xxhash64("productId"), "shares").cast("int")
    firsts = held_in.select("orderId", share.alias("share"), F.col("productId").alias("product_a"))
    seconds = held_in.select("orderId", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("productId").alias("product_b"))
    pairs = (firsts.join(seconds, ["orderId", "share"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    orders = held.groupBy("productId").agg(F.count("*").alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(orders.withColumnsRenamed({"productId": f"product_{side}", "orders": f"orders_{side}"}), f"product_{side}")
    total = lines.agg(F.count_distinct("orderId").cast("double").alias("_orders"))
    lift = F.col("orders_together") * F.col("_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return attach_scalar(pairs, total).select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def run_monthly_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish_monthly_sales(spark, table(spark, base_dir, "store_sales"))


def run_best_sales_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_sales_days(table(spark, base_dir, "store_sales"))


def run_count_cube_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_cube_fold(table(spark, base_dir, "store_sales"))


def run_products_ordered_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return products_ordered_together(table(spark, base_dir, "store_sales"))


# DuckDB statements of the same results, used by the tests.
DAILY_SALES_SQL = """SELECT orderDate, round(sum(productPrice::DECIMAL(28,8) * productCount), 2)::DOUBLE AS totalSales,
  sum(productCount)::BIGINT AS totalCount FROM store_sales GROUP BY orderDate"""

BEST_SALES_DAYS_SQL = """SELECT CAST(row_number() OVER (ORDER BY totalSales DESC NULLS LAST, orderDate) AS INTEGER) AS rank,
  orderDate, totalSales FROM (""" + DAILY_SALES_SQL + """) ORDER BY rank LIMIT 8"""

COUNT_CUBE_FOLD_SQL = """SELECT sum(productCount::BIGINT * productCount * productCount)::BIGINT AS sum_of_cubes,
  min(productCount::BIGINT * productCount - 34 * productCount + 325)::BIGINT AS quadratic_min
FROM store_sales WHERE productCount IS NOT NULL"""

MONTHLY_SALES_REPORT_SQL = """WITH m AS (SELECT date_trunc('month', orderDate)::DATE AS d, productCategory,
  round(sum(productPrice::DECIMAL(28,8) * productCount), 2) AS total FROM store_sales GROUP BY 1, 2)
SELECT strftime(m.d, '%Y-%m') AS month, m.productCategory, m.total::DOUBLE AS totalSales, (m.total - p.total)::DOUBLE AS change
FROM m LEFT JOIN m p ON p.productCategory = m.productCategory AND p.d = m.d - INTERVAL 1 MONTH"""

PRODUCTS_ORDERED_TOGETHER_SQL = """WITH held AS (SELECT DISTINCT orderId, productId FROM store_sales),
n AS (SELECT productId, count(*) AS orders FROM held GROUP BY 1)
SELECT a.productId AS product_a, b.productId AS product_b, count(*) AS orders_together, any_value(x.orders) AS orders_a,
  any_value(y.orders) AS orders_b,
  count(*) * (SELECT count(DISTINCT orderId) FROM held)::DOUBLE / (any_value(x.orders)::DOUBLE * any_value(y.orders)) AS lift
FROM held a JOIN held b ON a.orderId = b.orderId AND a.productId < b.productId
JOIN n x ON x.productId = a.productId JOIN n y ON y.productId = b.productId GROUP BY 1, 2"""
