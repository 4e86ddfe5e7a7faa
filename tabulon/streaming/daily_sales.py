"""Running daily sales over store order lines that arrive as files, and a live leaderboard of the best days.

The per-day totals are a streaming aggregation whose state lives in the checkpoint, so a stopped query
restarted on the same checkpoint resumes with the files it has not read yet, without reading any file
twice. There is no watermark: a late line still updates its day.

Sinks:

- ``start_daily_sales`` writes, per micro-batch, the days that changed to a Parquet change log (one
  partition folder per batch id, ``update`` output mode). ``read_daily_sales`` reads the latest row of
  every day from it with one aggregation. A batch replayed after a failure writes the same rows again,
  which the read collapses, so the log is safe under retries.
- ``start_leaderboard`` keeps the top-k days in ``complete`` mode (sort + limit after the aggregation)
  and publishes them as an in-memory table under a name SQL can query. Only k rows reach the driver
  per batch, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabulon.plans.sales import board_order, daily_sales_state, finish_daily_sales

SALES_SCHEMA = T.StructType([
    T.StructField("orderId", T.StringType()), T.StructField("orderDate", T.DateType()),
    T.StructField("productId", T.StringType()), T.StructField("productName", T.StringType()),
    T.StructField("productCategory", T.StringType()), T.StructField("productPrice", T.DoubleType()),
    T.StructField("productCount", T.IntegerType()),
])

# Text layout of the arriving files: headerless, ';'-separated, ISO dates.
CSV_OPTIONS = {"sep": ";", "header": "false", "dateFormat": "yyyy-MM-dd", "mode": "FAILFAST"}


def read_sales_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Order lines from the CSV files arriving at ``source`` (a folder or glob), under the declared schema.

    A micro-batch takes all files that have arrived, or ``files_per_batch`` of them.
    """
    reader = spark.readStream.schema(SALES_SCHEMA).options(**CSV_OPTIONS)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).csv(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")


def _start(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer``; with ``state_partitions`` the stateful step gets that many partitions.

    The count is fixed in the checkpoint when the query first starts (a restart keeps it). The per-day
    state has one row per day and receives only partial aggregates, so it needs few partitions whatever
    the input volume. The setting is applied to the stream's own copy of the session, which Spark takes
    at start, and the session's value is restored right away.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def start_daily_sales(spark: SparkSession, source: str, checkpoint: str, out_dir: str,
                      available_now: bool = False, files_per_batch: int | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Start the running per-day totals; every micro-batch appends the changed days to ``out_dir``.

    With ``available_now`` the query reads every file present at start, in micro-batches, and stops.
    """
    totals = finish_daily_sales(daily_sales_state(read_sales_stream(spark, source, files_per_batch)))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
            "batch_id").parquet(out_dir)

    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_changes))
    return _start(spark, _trigger(writer, available_now), state_partitions)


def read_daily_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current totals: per day, the row of the latest batch that changed it."""
    log = spark.read.parquet(out_dir)
    latest = log.groupBy("orderDate").agg(
        F.max_by(F.struct("totalSales", "totalCount"), "batch_id").alias("t"))
    return latest.select("orderDate", "t.totalSales", "t.totalCount")


def start_leaderboard(spark: SparkSession, source: str, checkpoint: str, table_name: str, k: int = 8,
                      available_now: bool = False, files_per_batch: int | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Start the live board of the k best days, re-ranked after every micro-batch, published as
    ``table_name``."""
    totals = finish_daily_sales(daily_sales_state(read_sales_stream(spark, source, files_per_batch)))
    board = totals.orderBy(*board_order()).limit(k)
    writer = (board.writeStream.outputMode("complete").format("memory").queryName(table_name)
              .option("checkpointLocation", checkpoint))
    return _start(spark, _trigger(writer, available_now), state_partitions)


def read_leaderboard(spark: SparkSession, table_name: str) -> DataFrame:
    """The published board with its ranks 1..k (ties by earlier day)."""
    board = spark.table(table_name)
    return board.select(F.row_number().over(Window.orderBy(*board_order())).alias("rank"),
                        "orderDate", "totalSales", "totalCount")


def progress_report(query: StreamingQuery) -> list[dict]:
    """Batch id, input rows and duration of every recent micro-batch, with the query's current status."""
    status = query.status
    return [{"batch_id": p["batchId"], "input_rows": p["numInputRows"],
             "duration_ms": p.get("durationMs", {}).get("triggerExecution"), "status": status["message"]}
            for p in query.recentProgress]
