"""Named queries over a data folder: window primitives and feature groups.

Every query reads ``price_bars`` from ``data_dir``, cleans it into one row
per download and date, and returns one row per series row.  Feature queries
select from the full feature table; Catalyst prunes the window expressions a
query does not use, so each runs only its own windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.windows import (
    add_ewm,
    add_positions,
    cumulative_product,
    diff,
    pct_change,
    rolling_mean,
    rolling_std,
    rolling_sum,
    series_window,
)
from tickwise.operators import features
from tickwise.operators.features import bar_range, calendar, true_range
from tickwise.plans import tables
from tickwise.plans.feature_sql import SERIES_SQL, from_features

KEY = ["request_id", "ts"]


def _select_features(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return tables.features(spark, data_dir).select(*KEY, *columns)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every downloaded bar with its 38 features, forward return and label."""
    return tables.features(spark, data_dir, constant=["symbol"])


def lagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple returns of close over 1, 2, 5, 10 and 20 rows."""
    return _select_features(spark, data_dir, "return_1d", "return_2d", "return_5d", "return_10d", "return_20d")


def summed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 5- and 10-row sums of the one-row return."""
    return _select_features(spark, data_dir, "return_cumsum_5d", "return_cumsum_10d")


def volume_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 5-, 10- and 20-row mean volume."""
    return _select_features(spark, data_dir, "volume_ma5", "volume_ma10", "volume_ma20")


def volume_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume over its own rolling mean, the current bar included."""
    return _select_features(spark, data_dir, "volume_ratio_5d", "volume_ratio_10d", "volume_ratio_20d")


def volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row percent change of volume."""
    return _select_features(spark, data_dir, "volume_change")


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling sample deviation of the one-row return, not annualized."""
    return _select_features(spark, data_dir, "volatility_5d", "volatility_10d", "volatility_20d")


def high_low_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar range relative to close; swapped bars stay negative."""
    return tables.bar_rows(spark, data_dir, "high", "low", "close").select(*KEY, bar_range().alias("high_low_range"))


def true_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """True range: the largest of the bar's span and its gaps to the previous close."""
    s = tables.series(spark, data_dir)
    w = series_window(["request_id"])
    return s.select(*KEY, true_range("high", "low", "close", w).alias("true_range"))


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average true range over 14 rows as a simple mean."""
    return _select_features(spark, data_dir, "atr_14")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-row relative strength index from simple means of gains and losses."""
    return _select_features(spark, data_dir, "rsi_14")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 5-, 20- and 50-row mean close."""
    return _select_features(spark, data_dir, "ma_5", "ma_20", "ma_50")


def price_to_ma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close over its own 5-, 20- and 50-row mean."""
    return _select_features(spark, data_dir, "price_to_ma5", "price_to_ma20", "price_to_ma50")


def trend_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 while the faster moving average is above the slower one."""
    return _select_features(spark, data_dir, "ma5_ma20_cross", "ma20_ma50_cross")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line, signal and histogram from adjusted EWMs with spans 12, 26, 9."""
    return _select_features(spark, data_dir, "macd", "macd_signal", "macd_hist")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row mean close plus and minus two sample deviations."""
    return _select_features(spark, data_dir, "bb_middle", "bb_upper", "bb_lower")


def bollinger_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of close between its bands, not clipped."""
    return _select_features(spark, data_dir, "bb_position")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week (Monday 0), month and quarter of each bar date."""
    return tables.bar_rows(spark, data_dir).select(*KEY, *[c.alias(name) for name, c in calendar().items()])


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next bar's return of close."""
    return _select_features(spark, data_dir, "future_return")


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the next bar closes higher, else 0."""
    return _select_features(spark, data_dir, "target")


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each download, the last bar's return, 20-row mean, trend flag and RSI."""
    return features.latest_indicators(tables.features(spark, data_dir), keep=["symbol"])


# --- generic window primitives on close and volume --------------------------

def bar_lag_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and next close and the previous volume within each download."""
    s = tables.series(spark, data_dir)
    w = series_window(["request_id"])
    return s.select(*KEY, "close", F.lag("close").over(w).alias("prev_close"),
                    F.lead("close").over(w).alias("next_close"), F.lag("volume").over(w).alias("prev_volume"))


def close_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each close minus the previous close of the same download."""
    s = tables.series(spark, data_dir)
    w = series_window(["request_id"])
    return s.select(*KEY, diff("close", w).alias("close_diff"))


def pct_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row percent change of close and of volume."""
    s = tables.series(spark, data_dir)
    w = series_window(["request_id"])
    return s.select(*KEY, pct_change("close", w).alias("close_pct"), pct_change("volume", w).alias("volume_pct"))


def rolling_sum_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 5- and 20-row sums of volume."""
    s = tables.series(spark, data_dir)
    w = series_window(["request_id"])
    return s.select(*KEY, rolling_sum("volume", 5, w).cast("bigint").alias("volume_sum_5"),
                    rolling_sum("volume", 20, w).cast("bigint").alias("volume_sum_20"))


def rolling_mean_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 10- and 50-row mean close over full windows only."""
    s = tables.series(spark, data_dir)
    w = series_window(["request_id"])
    return s.select(*KEY, rolling_mean("close", 10, w).alias("close_mean_10"),
                    rolling_mean("close", 50, w).alias("close_mean_50"))


def rolling_stddev_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 5- and 20-row sample deviation of close."""
    s = tables.series(spark, data_dir)
    w = series_window(["request_id"])
    return s.select(*KEY, rolling_std("close", 5, w).alias("close_std_5"),
                    rolling_std("close", 20, w).alias("close_std_20"))


def ewm_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted exponentially weighted mean of close over all history, spans 9, 12, 26."""
    s = add_positions(tables.series(spark, data_dir), ["request_id"])
    out = add_ewm(s, [("close", 9, "ewm_9"), ("close", 12, "ewm_12"), ("close", 26, "ewm_26")], ["request_id"])
    return out.select(*KEY, "ewm_9", "ewm_12", "ewm_26")


def cumulative_product_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running product of one plus the one-row return, skipping missing returns."""
    s = tables.series(spark, data_dir)
    w = series_window(["request_id"])
    r = s.withColumn("_r", pct_change("close", w))
    return r.select(*KEY, cumulative_product(F.lit(1.0) + F.col("_r"), w).alias("growth"))


# --- reference SQL ----------------------------------------------------------

def _feature_sql(*cols: str) -> str:
    return from_features(f"SELECT request_id, ts, {', '.join(cols)} FROM f")


FEATURE_TABLE_SQL = from_features("SELECT * FROM f")
LAGGED_RETURNS_SQL = _feature_sql("return_1d", "return_2d", "return_5d", "return_10d", "return_20d")
SUMMED_RETURNS_SQL = _feature_sql("return_cumsum_5d", "return_cumsum_10d")
VOLUME_AVERAGES_SQL = _feature_sql("volume_ma5", "volume_ma10", "volume_ma20")
VOLUME_RATIOS_SQL = _feature_sql("volume_ratio_5d", "volume_ratio_10d", "volume_ratio_20d")
VOLUME_CHANGE_SQL = _feature_sql("volume_change")
VOLATILITY_SQL = _feature_sql("volatility_5d", "volatility_10d", "volatility_20d")
HIGH_LOW_RANGE_SQL = _feature_sql("high_low_range")
ATR_SQL = _feature_sql("atr_14")
RSI_SQL = _feature_sql("rsi_14")
MOVING_AVERAGES_SQL = _feature_sql("ma_5", "ma_20", "ma_50")
PRICE_TO_MA_SQL = _feature_sql("price_to_ma5", "price_to_ma20", "price_to_ma50")
TREND_FLAGS_SQL = _feature_sql("ma5_ma20_cross", "ma20_ma50_cross")
MACD_SQL = _feature_sql("macd", "macd_signal", "macd_hist")
BOLLINGER_BANDS_SQL = _feature_sql("bb_middle", "bb_upper", "bb_lower")
BOLLINGER_POSITION_SQL = _feature_sql("bb_position")
CALENDAR_FEATURES_SQL = _feature_sql("day_of_week", "month", "quarter")
FORWARD_RETURN_SQL = _feature_sql("future_return")
DIRECTION_LABEL_SQL = _feature_sql("target")

LATEST_INDICATORS_SQL = from_features("""
SELECT request_id, symbol, ts, close, return_1d, ma_20, ma5_ma20_cross, rsi_14
FROM f QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts DESC) = 1""")

_W = "(PARTITION BY request_id ORDER BY ts)"


def _series_sql(select: str) -> str:
    return f"WITH {SERIES_SQL}\n{select}"


TRUE_RANGE_SQL = _series_sql(f"""
SELECT request_id, ts,
  greatest(high - low, abs(high - lag(close) OVER {_W}), abs(low - lag(close) OVER {_W})) AS true_range
FROM series""")

BAR_LAG_LEAD_SQL = _series_sql(f"""
SELECT request_id, ts, close, lag(close) OVER {_W} AS prev_close, lead(close) OVER {_W} AS next_close,
  lag(volume) OVER {_W} AS prev_volume
FROM series""")

CLOSE_DIFF_SQL = _series_sql(f"SELECT request_id, ts, close - lag(close) OVER {_W} AS close_diff FROM series")

PCT_CHANGE_SQL = _series_sql(f"""
SELECT request_id, ts, close / nullif(lag(close) OVER {_W}, 0) - 1 AS close_pct,
  volume / nullif(lag(volume) OVER {_W}, 0) - 1 AS volume_pct
FROM series""")


def _frame(n: int) -> str:
    return f"(PARTITION BY request_id ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


def _roll_sql(agg: str, x: str, n: int) -> str:
    return f"CASE WHEN count({x}) OVER {_frame(n)} = {n} THEN {agg}({x}) OVER {_frame(n)} END"


ROLLING_SUM_SQL = _series_sql(f"""
SELECT request_id, ts, ({_roll_sql('sum', 'volume', 5)})::BIGINT AS volume_sum_5,
  ({_roll_sql('sum', 'volume', 20)})::BIGINT AS volume_sum_20
FROM series""")

ROLLING_MEAN_SQL = _series_sql(f"""
SELECT request_id, ts, {_roll_sql('avg', 'close', 10)} AS close_mean_10, {_roll_sql('avg', 'close', 50)} AS close_mean_50
FROM series""")

ROLLING_STDDEV_SQL = _series_sql(f"""
SELECT request_id, ts, {_roll_sql('stddev_samp', 'close', 5)} AS close_std_5,
  {_roll_sql('stddev_samp', 'close', 20)} AS close_std_20
FROM series""")


def _ewm_recursive(spans: tuple[int, ...]) -> str:
    b = [repr(1.0 - 2.0 / (s + 1.0)) for s in spans]
    cols = ", ".join(f"n{i}, d{i}" for i in range(len(spans)))
    init = ", ".join("coalesce(close, 0.0::DOUBLE), CASE WHEN close IS NULL THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END"
                     for _ in spans)
    step = ", ".join(f"coalesce(s.close, 0.0::DOUBLE) + {b[i]} * e.n{i}, "
                     f"CASE WHEN s.close IS NULL THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END + {b[i]} * e.d{i}"
                     for i in range(len(spans)))
    outs = ", ".join(f"n{i} / nullif(d{i}, 0) AS ewm_{s}" for i, s in enumerate(spans))
    return f"""WITH RECURSIVE {SERIES_SQL},
numbered AS (SELECT request_id, ts, close, row_number() OVER {_W} - 1 AS pos FROM series),
ewm(request_id, pos, {cols}) AS (
  SELECT request_id, pos, {init} FROM numbered WHERE pos = 0
  UNION ALL
  SELECT s.request_id, s.pos, {step}
  FROM ewm e JOIN numbered s ON s.request_id = e.request_id AND s.pos = e.pos + 1
)
SELECT numbered.request_id, numbered.ts, {outs}
FROM numbered JOIN ewm USING (request_id, pos)"""


EWM_MEAN_SQL = _ewm_recursive((9, 12, 26))

CUMULATIVE_PRODUCT_SQL = f"""WITH {SERIES_SQL},
r AS (SELECT request_id, ts, close / nullif(lag(close) OVER {_W}, 0) - 1 AS r FROM series)
SELECT request_id, ts,
  CASE WHEN r IS NOT NULL THEN product(1 + r) OVER (PARTITION BY request_id ORDER BY ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS growth
FROM r"""
