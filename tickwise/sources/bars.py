"""Reading landed tables with declared schemas and shaping bars into series.

A *series* is the rows of one key (by default one download, ``request_id``)
ordered by ``ts``.  Landed bars carry NaN prices, exact repeats and rows out of
order; ``series_bars`` turns them into one clean row per key and timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.sources.schemas import (
    BAR_SCHEMA,
    EXCHANGE_SCHEMA,
    INSTRUMENT_SCHEMA,
    PRICE_COLUMNS,
    REQUEST_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "table":
        return spark.table(path).select(*[F.col(f.name).cast(f.dataType) for f in schema])
    return reader.parquet(path)


def read_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed price bars with the declared bar schema (never inferred)."""
    return _read(spark, path, BAR_SCHEMA, fmt)


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The prediction-request log with its declared schema."""
    return _read(spark, path, REQUEST_SCHEMA, fmt)


def read_instruments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Instrument reference data with its declared schema."""
    return _read(spark, path, INSTRUMENT_SCHEMA, fmt)


def read_exchanges(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Exchange reference data with its declared schema."""
    return _read(spark, path, EXCHANGE_SCHEMA, fmt)


def null_nan(col: str | Column) -> Column:
    """The column with NaN turned into NULL (Spark orders NaN above every number)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def clean_prices(bars: DataFrame, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Replace NaN by NULL in the price columns, keeping column order."""
    present = [c for c in columns if c in bars.columns]
    return bars.withColumns({c: null_nan(c) for c in present})


SERIES_PARTITION_BYTES = 16 * 1024 * 1024
LARGE_PARTITION_BYTES = 128 * 1024 * 1024
SMALL_PARTITIONS = 20_000       # beyond this many, partitions grow before their number does
UNKNOWN_BYTES = 2 ** 55         # the optimizer takes 2^63 for what it cannot measure, and less of it once columns are dropped


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (file sizes for a scan), in bytes."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return 0


def series_partitions(df: DataFrame, target_bytes: int = SERIES_PARTITION_BYTES) -> int:
    """Partition count for series work.

    Enough that each task gets about ``target_bytes`` of input, and at least
    two tasks per core: window work costs CPU per row, so the count follows
    the data size instead of being left to size-based coalescing.  Very large
    inputs get larger partitions instead of millions of small ones.  An
    input of unknown size gets the session's shuffle partitions.
    """
    spark = df.sparkSession
    floor = 2 * spark.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    if size >= UNKNOWN_BYTES:
        return max(floor, int(spark.conf.get("spark.sql.shuffle.partitions")))
    small = min(-(-size // target_bytes), SMALL_PARTITIONS)
    return int(max(floor, small, -(-size // max(LARGE_PARTITION_BYTES, target_bytes)), 1))


def collapse_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in ``keys`` are exact copies.

    A grouped aggregate with partial aggregation: each input partition drops
    its own copies before anything is shuffled, so a key repeated across a
    large share of the table sends at most one row per input partition.
    """
    return df.dropDuplicates(list(keys))


def partition_series(df: DataFrame, by: Sequence[str] = ("request_id",), partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by the series key for the window work that follows.

    The exchange has a fixed partition count (``series_partitions`` unless
    given): window work costs CPU per row rather than bytes, so it must not be
    coalesced into a few tasks by size.  Every later window on the same key
    reuses this partitioning.
    """
    return df.repartition(partitions or series_partitions(df), *by)


def dedupe_series(df: DataFrame, by: Sequence[str] = ("request_id",), ts: str = "ts",
                  partitions: int | None = None, constant: Sequence[str] = ()) -> DataFrame:
    """Keep one row per ``(by, ts)`` when repeats are exact copies, partitioned by ``by``.

    Copies collapse map-side first (``collapse_copies``), so no group of
    copies, however large, reaches one task; a series then holds one row
    per timestamp, bounded by its calendar span.  Name text columns that are
    the same in a whole series, and needed, as ``constant``: as grouping
    columns they keep the aggregate a hash aggregate.
    """
    n = partitions or series_partitions(df)
    return partition_series(collapse_copies(df, [*by, ts, *constant]), by, n)


def key_conflicts(df: DataFrame, keys: Sequence[str] = ("request_id", "ts")) -> DataFrame:
    """Keys whose rows are not all exact copies, with how many different rows they hold.

    De-duplication keeps one row per key on the promise that rows equal in
    the key are copies; this check finds keys that break it (NaN prices
    compare as NULL).  Partial aggregation on the key keeps it one shuffle.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    row = F.struct(*[null_nan(c).alias(c) if dict(df.dtypes)[c] == "double" else F.col(c) for c in values])
    return (df.groupBy(*keys).agg(F.count_distinct(row).alias("variants"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("variants") > 1))


def series_bars(bars: DataFrame, by: Sequence[str] = ("request_id",), ts: str = "ts", constant: Sequence[str] = ()) -> DataFrame:
    """Clean bars as series: NaN prices as NULL, one row per key and timestamp (see ``dedupe_series``)."""
    return dedupe_series(clean_prices(bars), by, ts, constant=constant)


def lookback_bars(bars: DataFrame, symbols: Sequence[str] | None = None, months: int | None = None,
                  as_of=None, ts: str = "ts") -> DataFrame:
    """Bars of the chosen symbols over a trailing period ending on ``as_of``.

    Keeps ``as_of - months < date <= as_of``; ``as_of`` is an argument (a date),
    never the clock.  Both conditions are plain comparisons on the stored
    columns, so they reach the Parquet scan as pushed filters; apply this
    before any window, since a filter on ``ts`` cannot move below one.
    """
    if months is not None and as_of is None:
        raise ValueError("a period of months needs the date it ends on (as_of)")
    out = bars
    if symbols is not None:
        out = out.where(F.col("symbol").isin(list(symbols)))
    if as_of is not None:
        end = F.lit(as_of).cast("date")
        upper = F.date_add(end, 1).cast("timestamp_ntz")
        out = out.where(F.col(ts) < upper)
        if months is not None:
            lower = F.date_add(F.add_months(end, -int(months)), 1).cast("timestamp_ntz")
            out = out.where(F.col(ts) >= lower)
    return out


def require_rows(df: DataFrame, what: str = "bars") -> DataFrame:
    """Stop with an error when ``df`` holds no rows (the empty-download stop)."""
    if df.isEmpty():
        raise ValueError(f"no {what} to work on")
    return df
