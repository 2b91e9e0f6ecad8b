"""Named queries: training rows, splits, folds and dataset summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import dataset
from tickwise.operators.features import MODEL_INPUTS
from tickwise.plans import tables
from tickwise.plans.feature_sql import from_features

KEY = ["request_id", "ts"]


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.training_rows(tables.features(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 29 model inputs and the label on every complete row."""
    return _training(spark, data_dir)


def training_set_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set without each series' last bar, whose label has no next bar."""
    f = tables.features(spark, data_dir)
    last = F.max("ts").over(Window.partitionBy("request_id"))
    return dataset.training_rows(f.withColumn("_last", last).where(F.col("ts") < F.col("_last")))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 29 inputs of each complete row as one array of doubles, beside the label."""
    return dataset.feature_vectors(_training(spark, data_dir))


def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest 80% of each series' complete rows train, the rest test."""
    split = dataset.chrono_split(_training(spark, data_dir).select(*KEY))
    return split.select(*KEY, "position", "split")


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding-window folds over each series' train rows."""
    split = dataset.chrono_split(_training(spark, data_dir).select(*KEY))
    return dataset.expanding_folds(split)


def pooled_chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """All series split together by calendar date."""
    rows = _training(spark, data_dir).select(*KEY)
    return dataset.pooled_split(rows).select(*KEY, "split")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: complete rows, up and down labels, up share."""
    return dataset.class_balance(_training(spark, data_dir))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: bars, complete rows, train rows and test rows."""
    return dataset.split_sizes(tables.features(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation and extremes of each input over all complete rows."""
    return dataset.feature_profile(_training(spark, data_dir))


def up_share_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of up days by weekday over all downloaded bars."""
    return dataset.up_share_by_weekday(tables.features(spark, data_dir))


# --- reference SQL ----------------------------------------------------------

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in MODEL_INPUTS) + " AND target IS NOT NULL"
_INPUTS = ", ".join(MODEL_INPUTS)


def _with_complete(select: str) -> str:
    return from_features(f""", complete AS (SELECT request_id, ts, {_INPUTS}, target FROM f WHERE {_COMPLETE})
{select}""")


TRAINING_SET_SQL = _with_complete("SELECT * FROM complete")

TRAINING_SET_LABELED_SQL = from_features(f"""
SELECT request_id, ts, {_INPUTS}, target FROM (
  SELECT *, max(ts) OVER (PARTITION BY request_id) AS last_ts FROM f)
WHERE ts < last_ts AND {_COMPLETE}""")

FEATURE_VECTORS_SQL = _with_complete(
    f"SELECT request_id, ts, [{', '.join(f'{c}::DOUBLE' for c in MODEL_INPUTS)}] AS features, target FROM complete")

_SPLIT = """ranked AS (
  SELECT request_id, ts, row_number() OVER (PARTITION BY request_id ORDER BY ts) AS position,
         count(*) OVER (PARTITION BY request_id) AS n
  FROM complete),
split AS (
  SELECT request_id, ts, position::BIGINT AS position,
         CASE WHEN position <= floor(n::DOUBLE * (1.0::DOUBLE - 0.2::DOUBLE)) THEN 'train' ELSE 'test' END AS split
  FROM ranked)"""

CHRONO_SPLIT_SQL = _with_complete(f", {_SPLIT}\nSELECT * FROM split")

EXPANDING_FOLDS_SQL = _with_complete(f""", {_SPLIT},
train AS (
  SELECT request_id, ts, position, count(*) OVER (PARTITION BY request_id) AS m FROM split WHERE split = 'train'),
blocks AS (
  SELECT *, floor(m / 6)::BIGINT AS s FROM train WHERE m > 5),
tagged AS (
  SELECT *, floor((position - (m - 5 * s) - 1) / s)::INTEGER AS fold FROM blocks WHERE position > m - 5 * s)
SELECT request_id, fold, (any_value(m) - (5 - fold) * any_value(s))::BIGINT AS train_rows,
       count(*)::BIGINT AS test_rows, min(ts) AS test_first_ts, max(ts) AS test_last_ts
FROM tagged GROUP BY request_id, fold""")

POOLED_CHRONO_SPLIT_SQL = _with_complete(""", dates AS (
  SELECT ts, row_number() OVER (ORDER BY ts) AS k, count(*) OVER () AS d FROM (SELECT DISTINCT ts FROM complete))
SELECT c.request_id, c.ts, CASE WHEN dates.k <= floor(dates.d::DOUBLE * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split
FROM complete c JOIN dates USING (ts)""")

CLASS_BALANCE_SQL = _with_complete("""
SELECT request_id, count(*)::BIGINT AS rows, sum(CASE WHEN target = 1 THEN 1 ELSE 0 END)::BIGINT AS up_rows,
       sum(CASE WHEN target = 0 THEN 1 ELSE 0 END)::BIGINT AS down_rows,
       sum(CASE WHEN target = 1 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS up_share
FROM complete GROUP BY request_id""")

SPLIT_SIZES_SQL = from_features(f"""
SELECT request_id, count(*)::BIGINT AS bars, complete_rows::BIGINT AS complete_rows,
       floor(complete_rows::DOUBLE * (1.0::DOUBLE - 0.2::DOUBLE))::BIGINT AS train_rows,
       (complete_rows - floor(complete_rows::DOUBLE * (1.0::DOUBLE - 0.2::DOUBLE)))::BIGINT AS test_rows
FROM (SELECT request_id, sum(CASE WHEN {_COMPLETE} THEN 1 ELSE 0 END) OVER (PARTITION BY request_id) AS complete_rows
      FROM f)
GROUP BY request_id, complete_rows""")

FEATURE_PROFILE_SQL = _with_complete(f"""
SELECT feature, count(v)::BIGINT AS rows, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min_value, max(v) AS max_value
FROM (UNPIVOT (SELECT {', '.join(f'{c}::DOUBLE AS {c}' for c in MODEL_INPUTS)} FROM complete)
      ON {_INPUTS} INTO NAME feature VALUE v)
GROUP BY feature""")

UP_SHARE_BY_WEEKDAY_SQL = from_features("""
SELECT day_of_week, count(*)::BIGINT AS rows, sum(CASE WHEN future_return > 0 THEN 1 ELSE 0 END)::BIGINT AS up_rows,
       sum(CASE WHEN future_return > 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS up_share
FROM f WHERE future_return IS NOT NULL GROUP BY day_of_week""")
