"""Probability-threshold strategy against buy-and-hold, as window operators.

The backtest is column arithmetic over a table of scored rows in time order:
a signal from the probability, the market's one-row return across the scored
rows, the previous signal times that return, compounded growth and portfolio
values.  Every step is a window on the series key, planned as one exchange
and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.windows import cumulative_product, pct_change, running, series_window

LONG_ABOVE = 0.6
SHORT_BELOW = 0.4
INITIAL_CAPITAL = 10000.0


def threshold_signal(p: str | Column = "probability", long_above: float = LONG_ABOVE,
                     short_below: float = SHORT_BELOW) -> Column:
    """1 above ``long_above``, -1 below ``short_below``, else 0; both bounds strict."""
    p = F.col(p) if isinstance(p, str) else p
    return F.when(p > long_above, 1).when(p < short_below, -1).otherwise(0)


def price_lookup(scored: DataFrame, bars: DataFrame, by: Sequence[str] = ("request_id",),
                 ts: str = "ts", close: str = "close") -> DataFrame:
    """Left equi-join that puts each scored row's close on it."""
    keys = [*by, ts]
    return scored.join(bars.select(*keys, close), keys, "left")


def backtest(scored: DataFrame, by: Sequence[str] = ("request_id",), ts: str = "ts",
             capital: float | Column = INITIAL_CAPITAL, long_above: float = LONG_ABOVE,
             short_below: float = SHORT_BELOW) -> DataFrame:
    """Add signal, both return streams, compounded growth and portfolio values.

    ``scored`` holds ``probability`` and ``close`` on the rows to trade; the
    market return runs across those rows only.  The strategy holds the
    previous row's signal: long on 1, short on -1, flat on 0.  Market growth
    is NULL where its own return is; strategy growth counts a missing
    return as 0, so it starts at 1.  ``capital`` may be a column.
    """
    w = series_window(by, ts)
    cap = capital if isinstance(capital, Column) else F.lit(float(capital))
    df = scored.withColumns({
        "signal": threshold_signal("probability", long_above, short_below),
        "market_return": pct_change("close", w),
    })
    df = df.withColumn("strategy_return", F.lag("signal").over(w) * F.col("market_return"))
    df = df.withColumns({
        "market_cumulative": cumulative_product(F.lit(1.0) + F.col("market_return"), w),
        "strategy_cumulative": F.product(F.lit(1.0) + F.coalesce(F.col("strategy_return"), F.lit(0.0)))
                                .over(running(w)),
    })
    return df.withColumns({
        "market_value": cap * F.col("market_cumulative"),
        "strategy_value": cap * F.col("strategy_cumulative"),
    })


def strategy_summary(strategy: DataFrame, by: Sequence[str] = ("request_id",), ts: str = "ts",
                     capital: float | Column = INITIAL_CAPITAL) -> DataFrame:
    """Final strategy and buy-and-hold returns in percent, and their difference."""
    cap = capital if isinstance(capital, Column) else F.lit(float(capital))
    last = strategy.groupBy(*by).agg(
        F.max_by(F.struct(F.col("strategy_value").alias("sv"), F.col("market_value").alias("mv"),
                          cap.alias("cap")), ts).alias("_last"))
    sv, mv, c = F.col("_last.sv"), F.col("_last.mv"), F.col("_last.cap")
    strat = (sv / c - 1.0) * 100.0
    hold = (mv / c - 1.0) * 100.0
    return last.select(*by, strat.alias("strategy_return_pct"), hold.alias("buy_hold_return_pct"),
                       (strat - hold).alias("difference"))


def trade_count(signals: DataFrame, by: Sequence[str] = ("request_id",), ts: str = "ts",
                signal: str = "signal") -> DataFrame:
    """Rows whose signal differs from the previous row's; the first row counts."""
    w = Window.partitionBy(*by).orderBy(ts)
    changed = ~F.col(signal).eqNullSafe(F.lag(signal).over(w))
    flagged = signals.select(*by, changed.alias("_changed"))
    return flagged.groupBy(*by).agg(F.sum(F.when(F.col("_changed"), 1).otherwise(0)).cast("bigint").alias("trades"))


def leaderboard(summary: DataFrame, top: int = 10, key: str = "request_id") -> DataFrame:
    """The ``top`` series by strategy minus buy-and-hold, ties by smaller key.

    A top-k sort (``TakeOrderedAndProject``): each task keeps its own best
    ``top`` rows and only those reach the final merge.
    """
    best = summary.where(F.col("difference").isNotNull()).orderBy(F.col("difference").desc(), F.col(key)).limit(top)
    order = Window.orderBy(F.col("difference").desc(), F.col(key))
    return best.withColumn("rank", F.row_number().over(order).cast("int"))
