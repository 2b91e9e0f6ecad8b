"""Named queries: the streaming jobs run over a data folder until it is consumed.

Each call streams the folder's landed table with an ``availableNow`` trigger
into fresh folders under the shared work root, waits for the stream to
finish, and returns the table it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.plans import tables
from tickwise.plans.symbol_queries import save_forests
from tickwise.session import fresh_folder
from tickwise.sources.bars import table_path
from tickwise.sources.ingest import read_store
from tickwise.sources.versioned import read_latest
from tickwise.streaming import forecasts, jobs


def stream_bar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars kept current by the streaming ingest, after all files landed."""
    run = fresh_folder(spark, "stream-bar-ingest")
    q = jobs.start_bar_ingest(spark, table_path(data_dir, "price_bars"), f"{run}/clean", f"{run}/quarantine",
                              f"{run}/checkpoint")
    q.awaitTermination()
    return jobs.read_clean(spark, f"{run}/clean")


def stream_bar_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-symbol bar store kept by streaming upserts, after all files landed."""
    run = fresh_folder(spark, "stream-store")
    q = jobs.start_store_merge(spark, table_path(data_dir, "price_bars"), f"{run}/store", f"{run}/checkpoint")
    q.awaitTermination()
    return read_store(spark, f"{run}/store")


def stream_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the saved forests for all later bars, kept current by a stream, after all files landed."""
    run, landed = fresh_folder(spark, "stream-scores"), table_path(data_dir, "price_bars")
    save_forests(spark, landed, f"{run}/forests")
    q = jobs.start_forest_scores(spark, landed, read_latest(spark, f"{run}/forests"), f"{run}/store", f"{run}/scores", f"{run}/checkpoint")
    q.awaitTermination()
    return jobs.read_scores(spark, f"{run}/scores")


def stream_request_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recent request answered from the saved forests, kept current as requests and bars land."""
    run, landed = fresh_folder(spark, "stream-forecasts"), table_path(data_dir, "price_bars")
    save_forests(spark, landed, f"{run}/forests")
    q = forecasts.start_request_forecasts(spark, table_path(data_dir, "bar_requests"), landed, tables.instruments(spark, data_dir),
                                          read_latest(spark, f"{run}/forests"), f"{run}/kept", f"{run}/checkpoint")
    q.awaitTermination()
    return forecasts.read_forecasts(spark, f"{run}/kept")


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-bar indicators per download kept current by a stream."""
    run = fresh_folder(spark, "stream-latest")
    q = jobs.start_latest_indicators(spark, table_path(data_dir, "price_bars"), f"{run}/latest",
                                     f"{run}/checkpoint")
    q.awaitTermination()
    return jobs.read_latest_indicators(spark, f"{run}/latest")


def stream_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated requests routed by a stream, accepted and rejected together."""
    run = fresh_folder(spark, "stream-requests")
    q = jobs.start_request_intake(spark, table_path(data_dir, "bar_requests"), tables.instruments(spark, data_dir),
                                  f"{run}/accepted", f"{run}/rejected", f"{run}/checkpoint")
    q.awaitTermination()
    return jobs.read_validated(spark, f"{run}/accepted", f"{run}/rejected")
