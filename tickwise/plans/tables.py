"""Loading the tables of a data folder and the shared derived inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.features import BAR_COLUMNS, add_features, feature_table, store_features
from tickwise.sources.bars import (clean_prices, collapse_copies, partition_series, read_bars, read_exchanges, read_instruments,
                                   read_requests, series_bars, table_path)
from tickwise.sources.continuous import continuous_bars
from tickwise.sources.ingest import store_merge


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed price bars, as delivered."""
    return read_bars(spark, table_path(data_dir, "price_bars"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction-request log, as delivered."""
    return read_requests(spark, table_path(data_dir, "bar_requests"))


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_instruments(spark, table_path(data_dir, "instruments"))


def exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_exchanges(spark, table_path(data_dir, "exchanges"))


def series(spark: SparkSession, data_dir: str, constant: Sequence[str] = ()) -> DataFrame:
    """One clean row per download and bar date (NaN prices as NULL)."""
    return series_bars(bars(spark, data_dir).select(
        "request_id", "symbol", "ts", "open", "high", "low", "close", "volume"), constant=constant)


def bar_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One clean row per download and bar date, left where it is: for work that looks at single bars."""
    keys = ["request_id", "ts", *(["symbol"] if "symbol" in columns else [])]
    rows = clean_prices(bars(spark, data_dir).select("request_id", "ts", *columns))
    return collapse_copies(rows, keys)


def features(spark: SparkSession, data_dir: str, constant: Sequence[str] = ()) -> DataFrame:
    """The feature table of every download."""
    return feature_table(series(spark, data_dir, constant))


def merged_features(bars: DataFrame) -> DataFrame:
    """The features of every symbol over the merged store of all its downloads."""
    return store_features(store_merge(bars))


def continuous_features(bars: DataFrame) -> DataFrame:
    """The features of every symbol over its merged bars at one price level."""
    series = partition_series(continuous_bars(bars), ["symbol"])
    return add_features(series.select("symbol", "ts", *BAR_COLUMNS), ["symbol"])
