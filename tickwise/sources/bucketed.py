"""Tables cut into buckets by a key, of which an update writes only those it touches.

The rows of an update lie in a version folder with one folder per bucket.  A small
list beside them, written last, says which folder holds each bucket now; all
other buckets keep their files.  Like other versioned tables, these are never
overwritten: an update that stops half way leaves the list as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.sources.versioned import next_version, read_latest_before, subfolders, write_version

BUCKETS = 256            # fixed for the life of a table
NEWEST = 10 ** 12        # above every version number


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def buckets_of(rows: DataFrame, key: str) -> list[int]:
    """The buckets that hold the keys of ``rows``; at most ``BUCKETS`` numbers reach the driver."""
    return sorted(r["bucket"] for r in rows.select(bucket_of(key).alias("bucket")).distinct().collect())


def bucket_folders(spark: SparkSession, root: str, below: int | None = None) -> dict[int, str]:
    """Where each bucket lies, as of the newest version numbered under ``below``."""
    listed = read_latest_before(spark, f"{root.rstrip('/')}/current", NEWEST if below is None else below)
    return {} if listed is None else {r["bucket"]: r["folder"] for r in listed.collect()}


def next_bucket_version(spark: SparkSession, root: str) -> int:
    return next_version(spark, f"{root.rstrip('/')}/current")


def read_buckets(spark: SparkSession, root: str, schema: T.StructType, only: Sequence[int] | None = None,
                 below: int | None = None) -> DataFrame:
    """All rows, or those of the buckets in ``only``; no rows where nothing is stored yet."""
    folders = [folder for bucket, folder in sorted(bucket_folders(spark, root, below).items()) if only is None or bucket in set(only)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_buckets(rows: DataFrame, root: str, number: int, key: str, touched: Sequence[int]) -> None:
    """Store ``rows`` as all that the buckets in ``touched`` hold from version ``number`` on."""
    spark, root = rows.sparkSession, root.rstrip("/")
    # Rows of a bucket go to few files, and a large bucket is still split over tasks.
    data = write_version(rows.withColumn("bucket", bucket_of(key)).hint("rebalance", F.col("bucket")), f"{root}/data", number, partition_by=["bucket"])
    written = {int(name.split("=")[1]): folder for name, folder in subfolders(spark, data).items() if name.startswith("bucket=")}
    kept = {b: folder for b, folder in bucket_folders(spark, root, number).items() if b not in set(touched)}
    listed = spark.createDataFrame(sorted((kept | written).items()), "bucket int, folder string")
    write_version(listed.coalesce(1), f"{root}/current", number)
