"""Named queries: bar ingest, quarantine, the merged store and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import quality, requests as req
from tickwise.operators.features import feature_table, latest_indicators
from tickwise.plans import tables
from tickwise.plans.feature_sql import SERIES_SQL, feature_sql_body
from tickwise.sources.bars import dedupe_series, key_conflicts
from tickwise.sources.ingest import clean_bars, quarantined_bars, store_merge, validate_bars


def bar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, typed bars: one row per download and date, rejected rows removed."""
    return clean_bars(validate_bars(tables.bars(spark, data_dir)))


def bar_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that fail validation, once each, with the first reason."""
    return quarantined_bars(validate_bars(tables.bars(spark, data_dir)))


def bar_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One store row per symbol and date; the last-received download wins."""
    return store_merge(tables.bars(spark, data_dir))


def store_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table per symbol over the merged bar store."""
    store = dedupe_series(store_merge(tables.bars(spark, data_dir)), ["symbol"])
    return feature_table(store, by=["symbol"])


def store_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest store bar with its one-day return, 20-row mean, trend flag and RSI."""
    return latest_indicators(store_feature_table(spark, data_dir), ["symbol"])


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each downloaded bar's close beside the store's close for its symbol and date."""
    s = tables.bar_rows(spark, data_dir, "symbol", "close")
    store = store_merge(tables.bars(spark, data_dir)).select(
        "symbol", "ts", F.col("close").alias("store_close"), F.col("source_request_id").alias("store_request_id"))
    return s.join(store, ["symbol", "ts"], "left").select("request_id", "ts", "close", "store_close", "store_request_id")


def bar_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download-date keys whose landed rows differ, which de-duplication would hide."""
    return key_conflicts(tables.bars(spark, data_dir))


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per download: repeats, missing closes, zero volumes, swapped ranges, late rows, longest gap."""
    return quality.bar_quality_report(tables.bars(spark, data_dir))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol-dates whose close differs between downloads."""
    return quality.bar_revisions(tables.bars(spark, data_dir))


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividend and split events of each symbol across all downloads."""
    return quality.corporate_actions(tables.bars(spark, data_dir))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized requests with defaults and an accept or reject status."""
    return req.validate_requests(tables.requests(spark, data_dir), tables.instruments(spark, data_dir))


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_validation(spark, data_dir).where(F.col("status") == "accepted")


def lookback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading dates of each accepted request's symbol inside its trailing period."""
    return req.lookback_window(_accepted(spark, data_dir), tables.bars(spark, data_dir))


def empty_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests whose own download holds no bars."""
    return req.empty_requests(_accepted(spark, data_dir), tables.requests(spark, data_dir),
                              tables.bars(spark, data_dir))


# --- reference SQL ----------------------------------------------------------

_CLEAN = """landed AS (
  SELECT request_id, symbol, ts,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    volume, dividends, stock_splits, received_at
  FROM price_bars),
checked AS (
  SELECT DISTINCT *, CASE
    WHEN high < low THEN 'high_below_low'
    WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false)
         OR coalesce(close <= 0, false) THEN 'non_positive_price'
    WHEN volume < 0 THEN 'negative_volume' END AS reason
  FROM landed)"""

BAR_INGEST_SQL = f"""WITH {_CLEAN}
SELECT request_id, symbol, ts, open, high, low, close, volume, dividends, stock_splits, received_at
FROM checked WHERE reason IS NULL"""

BAR_QUARANTINE_SQL = f"""WITH {_CLEAN}
SELECT request_id, ts, symbol, high, low, close, reason FROM checked WHERE reason IS NOT NULL"""

_STORE = """landed AS (
  SELECT request_id, symbol, ts,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    volume, dividends, stock_splits, received_at
  FROM price_bars),
store AS (
  SELECT symbol, ts, open, high, low, close, volume, dividends, stock_splits, received_at,
         request_id AS source_request_id,
         (count(DISTINCT request_id) OVER (PARTITION BY symbol, ts))::BIGINT AS versions
  FROM landed
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at DESC, request_id DESC) = 1)"""

BAR_STORE_MERGE_SQL = f"WITH {_STORE}\nSELECT * FROM store"

STORE_FEATURE_TABLE_SQL = (
    f"WITH RECURSIVE {_STORE},{feature_sql_body('store', 'symbol')}\nSELECT * FROM f")

PRICE_LOOKUP_SQL = f"""WITH {SERIES_SQL}, {_STORE}
SELECT series.request_id, series.ts, series.close, store.close AS store_close, store.source_request_id AS store_request_id
FROM series LEFT JOIN store ON series.symbol = store.symbol AND series.ts = store.ts"""

BAR_QUALITY_REPORT_SQL = """WITH d AS (
  SELECT DISTINCT request_id, symbol, ts, close, high, low, volume, received_at FROM price_bars),
raw AS (SELECT request_id, count(*)::BIGINT AS rows, min(received_at) AS first_at FROM price_bars GROUP BY request_id),
g AS (SELECT request_id, ts,
        date_diff('day', (lag(ts) OVER (PARTITION BY request_id ORDER BY ts))::DATE, ts::DATE) AS gap FROM d)
SELECT d.request_id, any_value(d.symbol) AS symbol, any_value(raw.rows) AS rows, count(*)::BIGINT AS distinct_dates,
  (any_value(raw.rows) - count(*))::BIGINT AS repeated_rows,
  sum(CASE WHEN d.close IS NULL OR isnan(d.close) THEN 1 ELSE 0 END)::BIGINT AS missing_close,
  sum(CASE WHEN d.volume = 0 THEN 1 ELSE 0 END)::BIGINT AS zero_volume,
  sum(CASE WHEN NOT isnan(d.high) AND NOT isnan(d.low) AND d.high < d.low THEN 1 ELSE 0 END)::BIGINT AS high_below_low,
  sum(CASE WHEN d.received_at > raw.first_at + INTERVAL 1 HOUR THEN 1 ELSE 0 END)::BIGINT AS late_rows,
  max(g.gap)::INTEGER AS max_gap_days
FROM d JOIN raw USING (request_id) JOIN g ON g.request_id = d.request_id AND g.ts = d.ts
GROUP BY d.request_id"""

BAR_REVISIONS_SQL = """SELECT symbol, ts, count(DISTINCT request_id)::BIGINT AS versions, min(close) AS min_close,
  max(close) AS max_close, max(close) / nullif(min(close), 0) - 1 AS spread
FROM price_bars WHERE close IS NOT NULL AND NOT isnan(close)
GROUP BY symbol, ts HAVING min(close) <> max(close)"""

CORPORATE_ACTIONS_SQL = """SELECT symbol, ts,
  CASE WHEN max(stock_splits) > 0 THEN max(stock_splits) END AS split_ratio,
  arg_max(dividends, (received_at, request_id)) FILTER (WHERE dividends > 0) AS dividend,
  count(DISTINCT request_id)::BIGINT AS requests
FROM price_bars GROUP BY symbol, ts HAVING max(dividends) > 0 OR max(stock_splits) > 0"""

_REQUESTS = """req AS (
  SELECT DISTINCT request_id, upper(trim(ticker)) AS symbol, lower(trim(period)) AS period,
    coalesce(test_size, 0.2) AS test_size, coalesce(n_estimators, 100)::INTEGER AS n_estimators,
    coalesce(max_depth, 10)::INTEGER AS max_depth, coalesce(initial_capital, 10000.0)::DOUBLE AS initial_capital,
    as_of, requested_at
  FROM bar_requests),
validated AS (
  SELECT req.*, CASE
    WHEN i.symbol IS NULL THEN 'unknown_symbol'
    WHEN req.period NOT IN ('6mo', '1y', '2y', '3y', '5y') THEN 'bad_period'
    WHEN NOT (req.test_size > 0 AND req.test_size < 1) THEN 'bad_test_size'
    ELSE 'accepted' END AS status
  FROM req LEFT JOIN (SELECT DISTINCT symbol FROM instruments) i ON i.symbol = req.symbol),
accepted AS (
  SELECT *, (as_of - (CASE period WHEN '6mo' THEN INTERVAL 6 MONTH WHEN '1y' THEN INTERVAL 12 MONTH
      WHEN '2y' THEN INTERVAL 24 MONTH WHEN '3y' THEN INTERVAL 36 MONTH ELSE INTERVAL 60 MONTH END))::DATE AS start
  FROM validated WHERE status = 'accepted')"""

REQUEST_VALIDATION_SQL = f"WITH {_REQUESTS}\nSELECT * FROM validated"

LOOKBACK_WINDOW_SQL = f"""WITH {_REQUESTS},
days AS (SELECT DISTINCT symbol, ts::DATE AS day FROM price_bars)
SELECT a.request_id, a.symbol, a.start AS window_start, count(days.day)::BIGINT AS bars_in_window,
  min(days.day) AS first_date, max(days.day) AS last_date
FROM accepted a LEFT JOIN days ON days.symbol = a.symbol AND days.day > a.start AND days.day <= a.as_of
GROUP BY a.request_id, a.symbol, a.start"""

EMPTY_REQUESTS_SQL = f"""WITH {_REQUESTS}
SELECT a.request_id, a.symbol, l.attempts, l.error
FROM accepted a JOIN (SELECT DISTINCT request_id, attempts, error FROM bar_requests) l USING (request_id)
WHERE a.request_id NOT IN (SELECT DISTINCT request_id FROM price_bars)"""

BAR_KEY_CONFLICTS_SQL = """SELECT request_id, ts, count(DISTINCT (symbol,
    CASE WHEN isnan(open) THEN NULL ELSE open END, CASE WHEN isnan(high) THEN NULL ELSE high END,
    CASE WHEN isnan(low) THEN NULL ELSE low END, CASE WHEN isnan(close) THEN NULL ELSE close END,
    volume, dividends, stock_splits, received_at)) AS variants, count(*) AS rows
FROM price_bars GROUP BY request_id, ts HAVING count(DISTINCT (symbol,
    CASE WHEN isnan(open) THEN NULL ELSE open END, CASE WHEN isnan(high) THEN NULL ELSE high END,
    CASE WHEN isnan(low) THEN NULL ELSE low END, CASE WHEN isnan(close) THEN NULL ELSE close END,
    volume, dividends, stock_splits, received_at)) > 1"""

STORE_LATEST_INDICATORS_SQL = (
    f"WITH RECURSIVE {_STORE},{feature_sql_body('store', 'symbol')}\n"
    "SELECT symbol, ts, close, return_1d, ma_20, ma5_ma20_cross, rsi_14 FROM f "
    "QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1")
