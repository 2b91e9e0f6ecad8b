"""Reference SQL (DuckDB dialect) stating what the feature queries return.

Each constant is a complete query over the tables registered as views under
their own names (``price_bars``, ``bar_requests``, ``instruments``).  Tests
compare the Spark queries with these.  The SQL writes the same definitions in
their plainest form: window frames with a row-count guard, ``nullif`` for
division and a recursive CTE for the exponentially weighted means.
"""

from __future__ import annotations


def _clean(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS {col}"


# One clean row per download and date: NaN prices as NULL, copies collapsed.
SERIES_SQL = f"""
series AS (
  SELECT DISTINCT request_id, symbol, ts,
    {_clean('open')}, {_clean('high')}, {_clean('low')}, {_clean('close')}, volume
  FROM price_bars
)"""


def _w(n: int | None = None, key: str = "request_id") -> str:
    frame = f" ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW" if n else ""
    return f"(PARTITION BY {key} ORDER BY ts{frame})"


def _roll(agg: str, x: str, n: int, key: str = "request_id") -> str:
    return f"CASE WHEN count({x}) OVER {_w(n, key)} = {n} THEN {agg}({x}) OVER {_w(n, key)} END"


def _pct(x: str, n: int = 1, key: str = "request_id") -> str:
    return f"{x} / nullif(lag({x}, {n}) OVER {_w(key=key)}, 0) - 1"


def _b(span: int) -> str:
    return repr(1.0 - 2.0 / (span + 1.0))


def feature_sql_body(source: str = "series", key: str = "request_id") -> str:
    """CTEs ``f`` (all feature columns) over ``source``, series keyed by ``key``."""
    w = _w(key=key)
    return f"""
numbered AS (
  SELECT *, row_number() OVER {w} - 1 AS pos FROM {source}
),
l1 AS (
  SELECT *,
    {_pct('close', 1, key)} AS return_1d,
    {_pct('close', 2, key)} AS return_2d,
    {_pct('close', 5, key)} AS return_5d,
    {_pct('close', 10, key)} AS return_10d,
    {_pct('close', 20, key)} AS return_20d,
    {_roll('avg', 'volume', 5, key)} AS volume_ma5,
    {_roll('avg', 'volume', 10, key)} AS volume_ma10,
    {_roll('avg', 'volume', 20, key)} AS volume_ma20,
    {_pct('volume', 1, key)} AS volume_change,
    greatest(high - low, abs(high - lag(close) OVER {w}), abs(low - lag(close) OVER {w})) AS true_range,
    coalesce(close - lag(close) OVER {w}, 0) AS delta,
    {_roll('avg', 'close', 5, key)} AS ma_5,
    {_roll('avg', 'close', 20, key)} AS ma_20,
    {_roll('avg', 'close', 50, key)} AS ma_50,
    {_roll('stddev_samp', 'close', 20, key)} AS bb_sd,
    lead(close) OVER {w} / nullif(close, 0) - 1 AS future_return
  FROM numbered
),
l2 AS (
  SELECT *,
    {_roll('sum', 'return_1d', 5, key)} AS return_cumsum_5d,
    {_roll('sum', 'return_1d', 10, key)} AS return_cumsum_10d,
    {_roll('stddev_samp', 'return_1d', 5, key)} AS volatility_5d,
    {_roll('stddev_samp', 'return_1d', 10, key)} AS volatility_10d,
    {_roll('stddev_samp', 'return_1d', 20, key)} AS volatility_20d,
    {_roll('avg', 'true_range', 14, key)} AS atr_14,
    {_roll('avg', 'greatest(delta, 0)', 14, key)} AS gain,
    {_roll('avg', 'greatest(-delta, 0)', 14, key)} AS loss
  FROM l1
),
ewm_in AS (SELECT {key} AS k, pos, close FROM numbered),
ewm(k, pos, n1, d1, n2, d2, macd, ns, ds) AS (
  SELECT k, pos, coalesce(close, 0.0::DOUBLE), CASE WHEN close IS NULL THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END,
         coalesce(close, 0.0::DOUBLE), CASE WHEN close IS NULL THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END,
         CASE WHEN close IS NULL THEN NULL ELSE 0.0::DOUBLE END,
         0.0::DOUBLE, CASE WHEN close IS NULL THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END
  FROM ewm_in WHERE pos = 0
  UNION ALL
  SELECT k, pos, n1, d1, n2, d2, macd,
         coalesce(macd, 0.0::DOUBLE) + {_b(9)} * ns_prev,
         CASE WHEN macd IS NULL THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END + {_b(9)} * ds_prev
  FROM (
    SELECT k, pos, n1, d1, n2, d2, n1 / nullif(d1, 0) - n2 / nullif(d2, 0) AS macd, ns_prev, ds_prev
    FROM (
      SELECT s.k, s.pos,
        coalesce(s.close, 0.0::DOUBLE) + {_b(12)} * e.n1 AS n1,
        CASE WHEN s.close IS NULL THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END + {_b(12)} * e.d1 AS d1,
        coalesce(s.close, 0.0::DOUBLE) + {_b(26)} * e.n2 AS n2,
        CASE WHEN s.close IS NULL THEN 0.0::DOUBLE ELSE 1.0::DOUBLE END + {_b(26)} * e.d2 AS d2,
        e.ns AS ns_prev, e.ds AS ds_prev
      FROM ewm e JOIN ewm_in s ON s.k = e.k AND s.pos = e.pos + 1
    )
  )
),
f AS (
  SELECT l2.{key}, {'l2.symbol, ' if key != 'symbol' else ''}l2.ts, open, high, low, close, volume,
    return_1d, return_2d, return_5d, return_10d, return_20d, return_cumsum_5d, return_cumsum_10d,
    volume_ma5, volume_ma10, volume_ma20,
    volume / nullif(volume_ma5, 0) AS volume_ratio_5d,
    volume / nullif(volume_ma10, 0) AS volume_ratio_10d,
    volume / nullif(volume_ma20, 0) AS volume_ratio_20d,
    volume_change, volatility_5d, volatility_10d, volatility_20d,
    (high - low) / nullif(close, 0) AS high_low_range,
    atr_14,
    100 * gain / nullif(gain + loss, 0) AS rsi_14,
    ma_5, ma_20, ma_50,
    close / nullif(ma_5, 0) AS price_to_ma5,
    close / nullif(ma_20, 0) AS price_to_ma20,
    close / nullif(ma_50, 0) AS price_to_ma50,
    CASE WHEN ma_5 - ma_20 > 1e-12 * abs(ma_20) THEN 1 ELSE 0 END::INTEGER AS ma5_ma20_cross,
    CASE WHEN ma_20 - ma_50 > 1e-12 * abs(ma_50) THEN 1 ELSE 0 END::INTEGER AS ma20_ma50_cross,
    ewm.macd AS macd,
    ewm.ns / nullif(ewm.ds, 0) AS macd_signal,
    ewm.macd - ewm.ns / nullif(ewm.ds, 0) AS macd_hist,
    ma_20 AS bb_middle,
    ma_20 + 2 * bb_sd AS bb_upper,
    ma_20 - 2 * bb_sd AS bb_lower,
    (close - (ma_20 - 2 * bb_sd)) / nullif((ma_20 + 2 * bb_sd) - (ma_20 - 2 * bb_sd), 0) AS bb_position,
    (isodow(l2.ts) - 1)::INTEGER AS day_of_week,
    month(l2.ts)::INTEGER AS month,
    quarter(l2.ts)::INTEGER AS quarter,
    future_return,
    CASE WHEN future_return > 0 THEN 1 ELSE 0 END::INTEGER AS target
  FROM l2 JOIN ewm ON ewm.k = l2.{key} AND ewm.pos = l2.pos
)"""


FEATURES_WITH = f"WITH RECURSIVE {SERIES_SQL},{feature_sql_body()}"


def from_features(select: str) -> str:
    """A query that selects from the feature CTE ``f``."""
    return f"{FEATURES_WITH}\n{select}"


FEATURE_TABLE_SQL = from_features("SELECT * FROM f")
