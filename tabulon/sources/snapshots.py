"""Tables stored as Parquet folders, each written once.

A change reads one snapshot and writes the next to a new folder, so a failed step leaves the previous snapshot intact
and every snapshot stays readable. Rows can also be appended to a folder, with new columns where that is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_snapshot(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows to a new folder and read them back. A folder that exists is refused."""
    rows.write.mode("errorifexists").parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def append_rows(table: DataFrame, rows: DataFrame, folder: str, evolve: bool = False) -> DataFrame:
    """Append rows to the folder that ``table`` was read from and read it again, merging the schemas of its files.

    Without ``evolve`` the rows must have exactly the table's columns. With it new columns are added at the end, and a
    column that a row never had is NULL. A column whose type changes is refused either way.
    """
    if not evolve and sorted(rows.columns) != sorted(table.columns):
        raise ValueError(f"append changes the columns {sorted(table.columns)} -> {sorted(rows.columns)}; request schema evolution to allow it")
    for field in rows.schema:
        if field.name in table.columns and table.schema[field.name].dataType != field.dataType:
            raise ValueError(f"append changes the type of {field.name}")
    rows.write.mode("append").parquet(folder)
    merged = rows.sparkSession.read.option("mergeSchema", "true").parquet(folder)
    return merged.select(*table.columns, *(c for c in rows.columns if c not in table.columns))


def storage_footprint(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Files and bytes per dataset, recursive, leaving out Spark's '_' and '.' side files."""
    frames = []
    for name, path in paths.items():
        listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                   .select("path", "length"))
        frames.append(listing.filter(~F.regexp_extract("path", r"[^/]*$", 0).rlike(r"^[_.]"))
                      .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
                      .withColumn("dataset", F.lit(name)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("dataset", "files", "bytes")
