"""Structured Streaming jobs: bar ingest, store upserts, latest indicators, request intake.

Every job reads landed files with a declared schema and writes through
``foreachBatch`` into versioned tables numbered by batch id.  A restart replays
the last unfinished batch from the checkpoint; because that batch writes the
same version number again (an unfinished folder is skipped by readers), nothing
is lost or doubled.

Stores, scores and indicators lie in buckets, of which a batch writes only those
of its own symbols or downloads, and repeats are recognized there.  Ingest and
request intake only ever add rows, so they drop repeats with streaming
``dropDuplicates``: its keyed state grows with the number of distinct keys; on a
cluster choose the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.features import add_features, latest_indicators, store_features
from tickwise.operators.requests import validate_requests
from tickwise.operators.saved_forests import CUTOFF, SCORE_SCHEMA, forest_scores
from tickwise.sources.bars import clean_prices, collapse_copies, partition_series
from tickwise.sources.bucketed import buckets_of, read_buckets, write_buckets
from tickwise.sources.ingest import (
    BAR_COLUMNS,
    clean_bars,
    merge_into_store,
    quarantined_bars,
    read_store,
    validate_bars,
)
from tickwise.sources.schemas import BAR_SCHEMA, REQUEST_SCHEMA
from tickwise.sources.versioned import (
    is_directory,
    read_all_versions,
    write_version,
)


def landed_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over a folder, or over one file given by its path."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def drop_repeats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows already seen in any earlier batch.

    Every key stays in the state store for good: bars land at any time after
    their date, so forgetting keys would lose rows or count them twice.
    """
    return rows.dropDuplicates(keys)


def run_stream(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- bar ingest --------------------------------------------------------------

def start_bar_ingest(spark: SparkSession, landed: str, clean_root: str, quarantine_root: str,
                     checkpoint: str, max_files: int | None = None, available_now: bool = True):
    """Keep the clean bar table and its quarantine current as bar files land."""
    rows = drop_repeats(landed_stream(spark, landed, BAR_SCHEMA, max_files), ["request_id", "ts"])

    def write(batch: DataFrame, batch_id: int) -> None:
        validated = validate_bars(batch).persist()
        write_version(clean_bars(validated), clean_root, batch_id)
        write_version(quarantined_bars(validated), quarantine_root, batch_id)
        validated.unpersist()

    return run_stream(rows.writeStream.foreachBatch(write), checkpoint, available_now)


CLEAN_SCHEMA = BAR_SCHEMA
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("symbol", T.StringType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("reason", T.StringType()),
])


def read_clean(spark: SparkSession, clean_root: str) -> DataFrame:
    return read_all_versions(spark, clean_root, CLEAN_SCHEMA).select(*BAR_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    return read_all_versions(spark, quarantine_root, QUARANTINE_SCHEMA)


# --- store upserts -----------------------------------------------------------

def start_store_merge(spark: SparkSession, landed: str, store_root: str, checkpoint: str,
                      max_files: int | None = None, available_now: bool = True):
    """Upsert landed bars into the per-symbol store (read it with ``read_store``).

    The newest received row wins whatever the arrival order.  Repeats are
    recognized by the downloads that a store row lists, so the stream keeps no
    keys of its own, and a batch writes only the buckets of its symbols.
    """
    rows = landed_stream(spark, landed, BAR_SCHEMA, max_files)

    def write(batch: DataFrame, number: int) -> None:
        merge_into_store(batch.persist(), store_root, number)
        batch.unpersist()

    return run_stream(rows.writeStream.foreachBatch(write), checkpoint, available_now)


# --- scores of saved forests -----------------------------------------------------

def start_forest_scores(spark: SparkSession, landed: str, forests: DataFrame, store_root: str, scores_root: str, checkpoint: str,
                        cutoff: str = CUTOFF, max_files: int | None = None, available_now: bool = True):
    """Keep the scores of every symbol's bars from ``cutoff`` on current as bars land.

    A batch is merged into the bar store first.  A late or revised bar changes
    the inputs of many later ones, so all bars of the touched buckets are scored
    again from the store: the result never depends on the order of arrival.  The
    saved ``forests`` stay as they are.
    """
    rows = landed_stream(spark, landed, BAR_SCHEMA, max_files)

    def write(batch: DataFrame, number: int) -> None:
        touched = merge_into_store(batch.persist(), store_root, number)
        feats = store_features(read_store(spark, store_root, touched, below=number + 1))
        write_buckets(forest_scores(feats, forests, cutoff), scores_root, number, "symbol", touched)
        batch.unpersist()

    return run_stream(rows.writeStream.foreachBatch(write), checkpoint, available_now)


def read_scores(spark: SparkSession, scores_root: str) -> DataFrame:
    return read_buckets(spark, scores_root, SCORE_SCHEMA)


# --- latest indicators ---------------------------------------------------------

CLOSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("close", T.DoubleType()),
])
INDICATOR_SCHEMA = T.StructType([
    *CLOSE_SCHEMA, T.StructField("return_1d", T.DoubleType()), T.StructField("ma_20", T.DoubleType()),
    T.StructField("ma5_ma20_cross", T.IntegerType()), T.StructField("rsi_14", T.DoubleType()),
])


def start_latest_indicators(spark: SparkSession, landed: str, result_root: str, checkpoint: str,
                            max_files: int | None = None, available_now: bool = True):
    """Keep each download's latest-bar indicators current as its bars land (read them with ``read_latest_indicators``).

    The closes of all downloads are kept in buckets.  A batch adds its bars to
    the buckets of its downloads, repeats only once, and works their indicators
    out again with the same window operators as a batch job, so late bars count
    wherever they belong.
    """
    rows = landed_stream(spark, landed, BAR_SCHEMA, max_files)
    closes_root, latest_root = f"{result_root}/closes", f"{result_root}/latest"

    def write(batch: DataFrame, number: int) -> None:
        new = clean_prices(batch.select(*CLOSE_SCHEMA.names)).persist()
        touched = buckets_of(new, "request_id")
        known = read_buckets(spark, closes_root, CLOSE_SCHEMA, touched, below=number)
        write_buckets(collapse_copies(known.unionByName(new), ["request_id", "ts", "symbol"]), closes_root, number, "request_id", touched)
        new.unpersist()
        closes = partition_series(read_buckets(spark, closes_root, CLOSE_SCHEMA, touched, below=number + 1))
        unused = {c: F.lit(None).cast("double") for c in ("open", "high", "low", "volume")}     # no indicator here looks at them
        found = latest_indicators(add_features(closes.withColumns(unused)), keep=["symbol"])
        write_buckets(found, latest_root, number, "request_id", touched)

    return run_stream(rows.writeStream.foreachBatch(write), checkpoint, available_now)


def read_latest_indicators(spark: SparkSession, result_root: str) -> DataFrame:
    return read_buckets(spark, f"{result_root}/latest", INDICATOR_SCHEMA)


# --- request intake ------------------------------------------------------------

VALIDATED_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("period", T.StringType()), T.StructField("test_size", T.DoubleType()),
    T.StructField("n_estimators", T.IntegerType()), T.StructField("max_depth", T.IntegerType()),
    T.StructField("initial_capital", T.DoubleType()), T.StructField("as_of", T.DateType()),
    T.StructField("requested_at", T.TimestampType()), T.StructField("status", T.StringType()),
])


def start_request_intake(spark: SparkSession, landed: str, instruments: DataFrame, accepted_root: str,
                         rejected_root: str, checkpoint: str, max_files: int | None = None,
                         available_now: bool = True):
    """Validate requests as they are logged and route accepted and rejected ones."""
    rows = landed_stream(spark, landed, REQUEST_SCHEMA, max_files).dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        validated = validate_requests(batch, instruments).persist()
        write_version(validated.where(F.col("status") == "accepted"), accepted_root, batch_id)
        write_version(validated.where(F.col("status") != "accepted"), rejected_root, batch_id)
        validated.unpersist()

    return run_stream(rows.writeStream.foreachBatch(write), checkpoint, available_now)


def read_validated(spark: SparkSession, accepted_root: str, rejected_root: str) -> DataFrame:
    return read_all_versions(spark, accepted_root, VALIDATED_SCHEMA).unionByName(
        read_all_versions(spark, rejected_root, VALIDATED_SCHEMA))

