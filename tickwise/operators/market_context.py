"""What the market and a symbol's sector had just done when its own exchange closed.

Exchanges close at different instants, so dates alone would look ahead: a bar
from Tokyo may not know what New York does later on the same date.  All
comparisons here use the instant of the close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.windows import series_window
from tickwise.operators.ranked import latest_at

DAY = 24 * 3600 * 1_000_000      # in microseconds
EXACT = "decimal(38,18)"         # sums of returns that do not depend on the order of rows


def returns_at_close(bars: DataFrame, instruments: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Each bar's return since the symbol's bar before, its sector and the instant at which its exchange closed.

    ``bars`` has one row per ``(symbol, ts)`` at one price level.  The instant
    is NULL without a known instrument and exchange.
    """
    places = (instruments.select("symbol", "exchange_code", "sector").dropDuplicates(["symbol"])
              .join(exchanges.select("exchange_code", "tz_name", "closes_at").dropDuplicates(["exchange_code"]), "exchange_code", "left"))
    step = F.col("close") / F.lag("close").over(series_window(["symbol"])) - 1
    rows = bars.select("symbol", "ts", step.alias("return_1d")).join(places, "symbol", "left")
    hour, minute = (F.split_part("closes_at", F.lit(":"), F.lit(i)).try_cast("int") for i in (1, 2))
    closed = F.try_make_timestamp_ltz(F.year("ts"), F.month("ts"), F.day("ts"), hour, minute, F.lit(0).cast("decimal(16,6)"), F.col("tz_name"))
    return rows.select("symbol", "ts", "sector", closed.alias("closed_at"), "return_1d")


def with_market_context(rows: DataFrame, market: str) -> DataFrame:
    """Adds the latest return of the fund ``market`` and the mean return of the sector's other symbols in the last 24 hours.

    ``rows`` comes from ``returns_at_close`` and should be stored.  Many bars
    close at the same instant, so both are worked out once per instant (and
    sector) and joined back by equality; no range join pairs bars with bars.
    """
    rows = rows.withColumns({"_at": F.unix_micros("closed_at"), "_return": F.col("return_1d").cast(EXACT)})
    dated = rows.where(F.col("_at").isNotNull())
    fund = dated.where(F.col("symbol") == market).select("_at", F.struct("ts", "return_1d").alias("found"))
    market_then = latest_at(dated, fund, [], "_at").select("_at", F.col("found.return_1d").alias("market_return"))

    last_day = (-(DAY - 1), 0)
    day = Window.partitionBy("sector").orderBy("_at").rangeBetween(*last_day)
    sectors = (dated.where(F.col("sector").isNotNull()).groupBy("sector", "_at")
               .agg(F.sum("_return").alias("_sum"), F.count("_return").alias("_n"))
               .select("sector", "_at", F.sum("_sum").over(day).alias("_sum"), F.sum("_n").over(day).alias("_n")))
    own = Window.partitionBy("symbol").orderBy("_at").rangeBetween(*last_day)
    rows = rows.withColumns({"_own_sum": F.coalesce(F.sum("_return").over(own), F.lit(0).cast(EXACT)), "_own_n": F.count("_return").over(own)})
    others = F.coalesce(F.col("_n") - F.col("_own_n"), F.lit(0)).cast("bigint")
    mean = F.when(others > 0, (F.col("_sum") - F.col("_own_sum")).cast("double") / others)
    return (rows.join(market_then, "_at", "left").join(sectors, ["sector", "_at"], "left")
            .select("symbol", "ts", "closed_at", "return_1d", "market_return", mean.alias("sector_return"), others.alias("sector_rows")))
