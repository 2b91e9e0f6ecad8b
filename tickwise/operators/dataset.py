"""Training rows, chronological splits, expanding folds and row counts.

Splits never shuffle: within a series, rows are numbered by time and the
earliest share trains.  All per-series numbers come from windows or grouped
aggregates on the series key, so the work stays on the series partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.features import MODEL_INPUTS

DEFAULT_TEST_SIZE = 0.2
DEFAULT_FOLDS = 5


def complete_flag(columns: Sequence[str] = MODEL_INPUTS, label: str = "target") -> Column:
    """True when every model input and the label are non-NULL."""
    cond = F.col(label).isNotNull()
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def training_rows(features: DataFrame, by: Sequence[str] = ("request_id",), ts: str = "ts",
                  inputs: Sequence[str] = MODEL_INPUTS, label: str = "target",
                  keep: Sequence[str] = ()) -> DataFrame:
    """Keys, the model inputs and the label for rows where all of them are defined."""
    return features.where(complete_flag(inputs, label)).select(*by, ts, *inputs, label, *keep)


def feature_vectors(training: DataFrame, by: Sequence[str] = ("request_id",), ts: str = "ts",
                    inputs: Sequence[str] = MODEL_INPUTS, label: str = "target") -> DataFrame:
    """The model inputs of each row as one array of doubles in vector order."""
    vec = F.array(*[F.col(c).cast("double") for c in inputs]).alias("features")
    return training.select(*by, ts, vec, label)


def train_cutoff(rows: Column, test_size: Column | float) -> Column:
    """Number of training rows: ``floor(rows * (1 - test_size))`` in double precision."""
    share = F.lit(1.0) - (test_size if isinstance(test_size, Column) else F.lit(float(test_size)))
    return F.floor(rows.cast("double") * share).cast("bigint")


def chrono_split(rows: DataFrame, by: Sequence[str] = ("request_id",), ts: str = "ts",
                 test_size: Column | float = DEFAULT_TEST_SIZE) -> DataFrame:
    """Number each series' rows 1..n by time and mark the earliest share 'train'.

    Adds ``position`` (bigint), ``n_rows`` and ``split``.  ``test_size`` may be
    a column, so every series can use its own share.
    """
    w = Window.partitionBy(*by).orderBy(ts)
    whole = Window.partitionBy(*by)
    out = rows.withColumns({
        "position": F.row_number().over(w).cast("bigint"),
        "n_rows": F.count(F.lit(1)).over(whole),
    })
    cut = train_cutoff(F.col("n_rows"), test_size)
    return out.withColumn("split", F.when(F.col("position") <= cut, "train").otherwise("test"))


def fold_of(position: Column, train_rows: Column, folds: int = DEFAULT_FOLDS) -> Column:
    """Expanding-window fold whose test block holds a train position, else NULL.

    With ``m`` train rows and block size ``s = m // (folds + 1)``, fold ``i``
    tests positions ``m - (folds - i) * s + 1`` to ``m - (folds - 1 - i) * s``
    and trains on every earlier position.  Needs ``m > folds``.
    """
    size = F.floor(train_rows / (folds + 1))
    start = train_rows - F.lit(folds) * size
    idx = F.floor(F.try_divide(position - start - 1, size))
    return F.when((train_rows > folds) & (position > start) & (position <= train_rows),
                  idx.cast("int"))


def expanding_folds(split_rows: DataFrame, by: Sequence[str] = ("request_id",), ts: str = "ts",
                    folds: int = DEFAULT_FOLDS) -> DataFrame:
    """One row per series and fold: train and test sizes and the test block's dates.

    ``split_rows`` comes from ``chrono_split``.  Only train rows take part.
    """
    train = split_rows.where(F.col("split") == "train")
    m = F.count(F.lit(1)).over(Window.partitionBy(*by))
    tagged = train.withColumn("_m", m).withColumn("fold", fold_of(F.col("position"), F.col("_m"), folds))
    return (tagged.where(F.col("fold").isNotNull())
            .groupBy(*by, "fold")
            .agg(F.first("_m").alias("_m"),
                 F.count(F.lit(1)).alias("test_rows"),
                 F.min(ts).alias("test_first_ts"),
                 F.max(ts).alias("test_last_ts"))
            .select(*by, "fold",
                    (F.col("_m") - (F.lit(folds) - F.col("fold")) * F.floor(F.col("_m") / (folds + 1)))
                    .cast("bigint").alias("train_rows"),
                    F.col("test_rows").cast("bigint"), "test_first_ts", "test_last_ts"))


def pooled_split(rows: DataFrame, ts: str = "ts", test_size: float = DEFAULT_TEST_SIZE) -> DataFrame:
    """Split all series together by calendar time.

    The distinct timestamps of ``rows`` are few (bounded by the calendar, not
    by the number of series), so numbering and counting them in one window
    is cheap; one job finds the cutoff, only that timestamp returns to the
    driver, and every row is then tagged
    with a plain comparison, so no test date of any series precedes a train
    date of another.
    """
    dates = rows.select(ts).distinct()
    numbered = dates.select(ts, F.row_number().over(Window.orderBy(ts)).alias("_k"),
                            F.count(F.lit(1)).over(Window.partitionBy()).alias("_d"))
    keep = F.floor(F.col("_d").cast("double") * F.lit(1.0 - test_size))
    found = numbered.where(F.col("_k") == keep).select(ts).first()
    if found is None:
        return rows.withColumn("split", F.lit("test"))
    return rows.withColumn("split", F.when(F.col(ts) <= F.lit(found[0]), "train").otherwise("test"))


def class_balance(rows: DataFrame, by: Sequence[str] = ("request_id",), label: str = "target") -> DataFrame:
    """Per series: rows, up and down labels and the up share."""
    return (rows.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("up_rows"),
                 F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("bigint").alias("down_rows"))
            .withColumn("up_share", F.col("up_rows") / F.col("rows")))


def split_sizes(features: DataFrame, by: Sequence[str] = ("request_id",),
                test_size: float = DEFAULT_TEST_SIZE) -> DataFrame:
    """Per series: bars, complete rows, train rows and test rows."""
    counts = (features.groupBy(*by)
              .agg(F.count(F.lit(1)).alias("bars"),
                   F.sum(F.when(complete_flag(), 1).otherwise(0)).cast("bigint").alias("complete_rows")))
    train = train_cutoff(F.col("complete_rows"), test_size)
    return counts.select(*by, "bars", "complete_rows", train.alias("train_rows"),
                         (F.col("complete_rows") - train).alias("test_rows"))


def feature_profile(rows: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Count, mean, sample deviation and extremes of every input over all rows.

    One pass with map-side partial aggregates; the single result row is then
    turned into one row per input.
    """
    aggs = []
    for i, c in enumerate(inputs):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = rows.agg(*aggs)
    entries = ", ".join(f"'{c}', n{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(inputs))
    return wide.selectExpr(
        f"stack({len(inputs)}, {entries}) as (feature, rows, mean, stddev, min_value, max_value)")


def up_share_by_weekday(features: DataFrame) -> DataFrame:
    """Share of up days by day of week over rows with a forward return."""
    return (features.where(F.col("future_return").isNotNull())
            .groupBy("day_of_week")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(F.col("future_return") > 0, 1).otherwise(0)).cast("bigint").alias("up_rows"))
            .withColumn("up_share", F.col("up_rows") / F.col("rows")))
