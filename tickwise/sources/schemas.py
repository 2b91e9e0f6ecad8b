"""Declared schemas of the landed tables; readers never infer them."""

from pyspark.sql import types as T

BAR_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("test_size", T.DoubleType()),
    T.StructField("n_estimators", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("initial_capital", T.DoubleType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

INSTRUMENT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange_code", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

EXCHANGE_SCHEMA = T.StructType([
    T.StructField("exchange_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("tz_name", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("opens_at", T.StringType()),
    T.StructField("closes_at", T.StringType()),
])

PRICE_COLUMNS = ("open", "high", "low", "close")
