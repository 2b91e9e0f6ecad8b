"""Data-quality reports on landed bars: defects, revisions and corporate actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.sources.bars import null_nan, partition_series


def bar_quality_report(bars: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per download: raw rows, distinct dates, repeats and defect counts.

    Copies first collapse to one row per (download, date) with their count,
    using partial aggregation, so a heavily repeated row costs one row in
    the shuffle.  One window on ``request_id`` then measures gaps between
    consecutive dates and finds the download's first arrival; a grouped
    aggregate on the same key counts.  A row is late when it landed more
    than ``late_after_seconds`` after the download's first row.
    """
    dates = bars.groupBy("request_id", "ts").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("symbol").alias("symbol"),
        F.first(null_nan("close")).alias("close"),
        F.first(null_nan("high")).alias("high"),
        F.first(null_nan("low")).alias("low"),
        F.first("volume").alias("volume"),
        F.min("received_at").alias("received_at"))
    w = Window.partitionBy("request_id").orderBy("ts")
    whole = Window.partitionBy("request_id")
    marked = partition_series(dates, ["request_id"]).select(
        "*", F.lag("ts").over(w).alias("_prev_ts"), F.min("received_at").over(whole).alias("_first_at"))
    late = (F.unix_micros("received_at") - F.unix_micros("_first_at")) > late_after_seconds * 1_000_000
    gap = F.datediff(F.to_date("ts"), F.to_date("_prev_ts"))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return marked.groupBy("request_id").agg(
        F.first("symbol").alias("symbol"),
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_dates"),
        count_if(F.col("close").isNull()).alias("missing_close"),
        count_if(F.col("volume") == 0).alias("zero_volume"),
        count_if(F.coalesce(F.col("high") < F.col("low"), F.lit(False))).alias("high_below_low"),
        count_if(late).alias("late_rows"),
        F.max(gap).cast("int").alias("max_gap_days"),
    ).select("request_id", "symbol", "rows", "distinct_dates",
             (F.col("rows") - F.col("distinct_dates")).alias("repeated_rows"),
             "missing_close", "zero_volume", "high_below_low", "late_rows", "max_gap_days")


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Symbol-dates whose close differs between downloads, with the spread.

    Grouped on ``(symbol, ts)``: the hot symbol's downloads spread over its
    dates, and partial aggregation folds its many copies before the shuffle.
    """
    rows = bars.select("symbol", "ts", "request_id", null_nan("close").alias("close")).where(F.col("close").isNotNull())
    g = rows.groupBy("symbol", "ts").agg(
        F.count_distinct("request_id").alias("versions"),
        F.min("close").alias("min_close"), F.max("close").alias("max_close"))
    return (g.where(F.col("min_close") != F.col("max_close"))
            .select("symbol", "ts", F.col("versions").cast("bigint"), "min_close", "max_close",
                    (F.try_divide(F.col("max_close"), F.col("min_close")) - 1.0).alias("spread")))


def corporate_actions(bars: DataFrame) -> DataFrame:
    """Dividend and split events per symbol and date, across all downloads.

    The dividend comes from the latest-received row that carries one (ties:
    the larger request id); ``requests`` counts the downloads holding the date.
    """
    has_div = F.col("dividends") > 0
    latest_div = F.max(F.when(has_div, F.struct(F.col("received_at"), F.col("request_id"), F.col("dividends"))))
    g = bars.groupBy("symbol", "ts").agg(
        F.max("stock_splits").alias("_split"),
        F.max("dividends").alias("_div"),
        latest_div.alias("_latest"),
        F.count_distinct("request_id").alias("requests"))
    return (g.where((F.col("_split") > 0) | (F.col("_div") > 0))
            .select("symbol", "ts",
                    F.when(F.col("_split") > 0, F.col("_split")).alias("split_ratio"),
                    F.col("_latest.dividends").alias("dividend"),
                    F.col("requests").cast("bigint")))
