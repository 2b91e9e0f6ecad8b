"""The feature table: 38 features, the forward return and the direction label.

``add_features`` appends every column in a few projection layers, each a set
of window expressions on the same series window.  All layers share one hash
partitioning on the series key.  Rows are sorted by time once to number
them, and once more by (series, block, time) for the exponentially weighted
means while they are still narrow; every later window keeps that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.windows import (
    BlockSums,
    above,
    add_ewm,
    add_ewm_blocks,
    ewm_block_rows,
    ewm_decay,
    div,
    pct_change,
    series_window,
)
from tickwise.sources.bars import partition_series

RETURN_PERIODS = (1, 2, 5, 10, 20)
SUMMED_RETURN_PERIODS = (5, 10)
VOLUME_WINDOWS = (5, 10, 20)
VOLATILITY_WINDOWS = (5, 10, 20)
MA_WINDOWS = (5, 20, 50)
ATR_WINDOW = 14
RSI_WINDOW = 14
MACD_SPANS = (12, 26, 9)
BOLLINGER_WINDOW = 20
BOLLINGER_WIDTH = 2.0

# The 29 model inputs, in the order the model's feature vector uses.
MODEL_INPUTS = [
    "return_1d", "return_2d", "return_5d", "return_10d", "return_20d",
    "return_cumsum_5d", "return_cumsum_10d",
    "volume_ratio_5d", "volume_ratio_10d", "volume_ratio_20d", "volume_change",
    "volatility_5d", "volatility_10d", "volatility_20d", "high_low_range", "atr_14",
    "rsi_14", "price_to_ma5", "price_to_ma20", "price_to_ma50",
    "ma5_ma20_cross", "ma20_ma50_cross", "macd", "macd_signal", "macd_hist",
    "bb_position", "day_of_week", "month", "quarter",
]

# Every column the feature table adds, in table order.
FEATURE_COLUMNS = [
    "return_1d", "return_2d", "return_5d", "return_10d", "return_20d",
    "return_cumsum_5d", "return_cumsum_10d",
    "volume_ma5", "volume_ma10", "volume_ma20",
    "volume_ratio_5d", "volume_ratio_10d", "volume_ratio_20d", "volume_change",
    "volatility_5d", "volatility_10d", "volatility_20d", "high_low_range", "atr_14",
    "rsi_14", "ma_5", "ma_20", "ma_50", "price_to_ma5", "price_to_ma20", "price_to_ma50",
    "ma5_ma20_cross", "ma20_ma50_cross", "macd", "macd_signal", "macd_hist",
    "bb_middle", "bb_upper", "bb_lower", "bb_position",
    "day_of_week", "month", "quarter", "future_return", "target",
]

BAR_COLUMNS = ["open", "high", "low", "close", "volume"]


def true_range(high: str, low: str, close: str, w) -> F.Column:
    """Largest of the bar's span and its distances from the previous close.

    ``greatest`` skips NULL terms, so the first row gives ``high - low``.
    """
    prev = F.lag(close).over(w)
    return F.greatest(F.col(high) - F.col(low),
                      F.abs(F.col(high) - prev),
                      F.abs(F.col(low) - prev))


def bar_range() -> F.Column:
    """High minus low, relative to close."""
    return div(F.col("high") - F.col("low"), "close")


def calendar(ts: str = "ts") -> dict[str, F.Column]:
    """Day of week (Monday 0), month and quarter."""
    return {"day_of_week": F.weekday(ts).cast("int"), "month": F.month(ts).cast("int"), "quarter": F.quarter(ts).cast("int")}


def add_features(bars: DataFrame, by: Sequence[str] = ("request_id",), ts: str = "ts",
                 keep_position: bool = False) -> DataFrame:
    """Append the 40 feature and label columns to clean, de-duplicated series.

    ``bars`` needs ``high``, ``low``, ``close`` (double) and ``volume``.  Every
    value depends only on its own series and on rows up to its own (the
    forward return and the label look one row ahead).  With
    ``keep_position`` the 0-based row number stays as ``_pos``.
    """
    by = list(by)
    close, volume = F.col("close"), F.col("volume")

    # Layer 0: row numbers and blocks, then MACD from exponentially weighted
    # means in two dependent steps, while rows are still narrow.
    df = bars.withColumn("_pos", F.row_number().over(series_window(by, ts)) - 1)
    fast, slow, signal = MACD_SPANS
    rows = ewm_block_rows([ewm_decay(s) for s in MACD_SPANS])
    df = add_ewm_blocks(df, rows)
    blocks = ("_ewm_blk", "_ewm_j", rows)
    df = add_ewm(df, [("close", fast, "_ewm_fast"), ("close", slow, "_ewm_slow")], by, ts, blocks=blocks)
    df = df.withColumn("macd", F.col("_ewm_fast") - F.col("_ewm_slow"))
    df = add_ewm(df, [("macd", signal, "macd_signal")], by, ts, blocks=blocks)
    df = df.withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))

    # From here on rows are ordered by (block, ts), the order the EWM windows
    # left them in; the block grows with ts, so the order is the time order
    # and no second sort is needed.
    w = Window.partitionBy(*by).orderBy("_ewm_blk", ts)

    # Layer 1: windows over the raw bar columns.
    closes = BlockSums("close", 5, MA_WINDOWS, spreads=[BOLLINGER_WINDOW])
    volumes = BlockSums("volume", 5, VOLUME_WINDOWS)
    layer1 = {f"return_{n}d": pct_change("close", w, n) for n in RETURN_PERIODS}
    layer1["volume_change"] = pct_change("volume", w, 1)
    layer1["_true_range"] = true_range("high", "low", "close", w)
    layer1["_delta"] = F.coalesce(close - F.lag(close).over(w), F.lit(0.0))
    layer1["future_return"] = div(F.lead(close).over(w), close) - F.lit(1.0)
    df = df.withColumns(layer1 | closes.rows(w) | volumes.rows(w))
    df = df.withColumns({"_gain": F.greatest("_delta", F.lit(0.0)), "_loss": F.greatest(-F.col("_delta"), F.lit(0.0))}
                        | closes.blocks() | volumes.blocks())

    # Layer 2: windows over layer-1 columns.
    returns = BlockSums("return_1d", 5, SUMMED_RETURN_PERIODS, spreads=VOLATILITY_WINDOWS)
    ranges = BlockSums("_true_range", 7, [ATR_WINDOW])
    gains, losses = (BlockSums(c, 7, [RSI_WINDOW]) for c in ("_gain", "_loss"))
    later = [returns, ranges, gains, losses]
    df = df.withColumns({k: c for s in later for k, c in s.rows(w).items()} | closes.earlier_blocks(w) | volumes.earlier_blocks(w))
    df = df.withColumns({k: c for s in later for k, c in s.blocks().items()}
                        | {f"volume_ma{n}": volumes.mean(n) for n in VOLUME_WINDOWS} | {f"ma_{n}": closes.mean(n) for n in MA_WINDOWS}
                        | {"_bb_sd": closes.std(BOLLINGER_WINDOW)})

    # Layer 3: windows over the blocks of layer 2.
    df = df.withColumns({k: c for s in later for k, c in s.earlier_blocks(w).items()})
    df = df.withColumns({f"return_cumsum_{n}d": returns.sum(n) for n in SUMMED_RETURN_PERIODS}
                        | {f"volatility_{n}d": returns.std(n) for n in VOLATILITY_WINDOWS}
                        | {f"atr_{ATR_WINDOW}": ranges.mean(ATR_WINDOW), "_mean_gain": gains.mean(RSI_WINDOW), "_mean_loss": losses.mean(RSI_WINDOW)})

    # Row-wise columns.
    bb_width = F.lit(BOLLINGER_WIDTH) * F.col("_bb_sd")
    mid = F.col(f"ma_{BOLLINGER_WINDOW}")
    rowwise = {f"volume_ratio_{n}d": div(volume, f"volume_ma{n}") for n in VOLUME_WINDOWS}
    rowwise["high_low_range"] = bar_range()
    rowwise[f"rsi_{RSI_WINDOW}"] = F.lit(100.0) * div("_mean_gain", F.col("_mean_gain") + F.col("_mean_loss"))
    rowwise.update({f"price_to_ma{n}": div(close, f"ma_{n}") for n in MA_WINDOWS})
    rowwise["ma5_ma20_cross"] = above("ma_5", "ma_20")
    rowwise["ma20_ma50_cross"] = above("ma_20", "ma_50")
    rowwise["bb_middle"] = mid
    rowwise["bb_upper"] = mid + bb_width
    rowwise["bb_lower"] = mid - bb_width
    rowwise["bb_position"] = div(close - (mid - bb_width), (mid + bb_width) - (mid - bb_width))
    rowwise.update(calendar(ts))
    rowwise["target"] = F.when(F.col("future_return") > 0, 1).otherwise(0)
    df = df.withColumns(rowwise)

    passthrough = [c for c in bars.columns if c not in FEATURE_COLUMNS]
    tail = ["_pos"] if keep_position else []
    return df.select(*passthrough, *FEATURE_COLUMNS, *tail)


def feature_table(series: DataFrame, by: Sequence[str] = ("request_id",), ts: str = "ts") -> DataFrame:
    """Series keys, bar columns and all feature columns, in table order."""
    keys = list(by) + [c for c in ("symbol",) if c in series.columns and c not in by]
    return add_features(series.select(*keys, ts, *BAR_COLUMNS), by, ts)


def store_features(store: DataFrame) -> DataFrame:
    """The features of every symbol over its merged store, with the date of the next store row as ``next_ts``.

    ``store`` holds one row per ``(symbol, ts)``.
    """
    series = partition_series(store.select("symbol", "ts", *BAR_COLUMNS), ["symbol"])
    return add_features(series.withColumn("next_ts", F.lead("ts").over(series_window(["symbol"]))), ["symbol"])


INDICATORS = ["ts", "close", "return_1d", "ma_20", "ma5_ma20_cross", "rsi_14"]


def latest_indicators(features: DataFrame, by: Sequence[str] = ("request_id",), keep: Sequence[str] = ()) -> DataFrame:
    """The last bar of every series with its return, 20-row mean, trend flag and RSI.

    ``max_by`` over the series picks the last row in a grouped aggregate on
    the series key, which reuses the feature windows' partitioning.
    """
    columns = [*keep, *INDICATORS]
    last = F.max_by(F.struct(*columns), "ts").alias("last")
    return features.groupBy(*by).agg(last).select(*by, *[F.col(f"last.{c}").alias(c) for c in columns])
