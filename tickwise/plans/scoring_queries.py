"""Named queries: metrics and the strategy backtest on stand-in scores.

The stand-in probability is a fixed function of volume and date, so every
metric and strategy figure has one right answer and can be checked against
SQL; the same operators score the forest's probabilities in the model jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import dataset, metrics, strategy
from tickwise.plans import tables
from tickwise.plans.feature_sql import SERIES_SQL

KEY = ["request_id", "ts"]


def scored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series row with label, stand-in probability and predicted class."""
    f = tables.features(spark, data_dir).select("request_id", "symbol", "ts", "close", "volume", "target")
    return metrics.stand_in_scores(f)


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, predicted class and probability on each bar."""
    return scored_series(spark, data_dir).select(*KEY, "target", "predicted", "probability")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, share of stand-in predictions matching the label."""
    return metrics.accuracy(scored_series(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, counts by actual and predicted class, empty cells included."""
    return metrics.confusion_matrix(scored_series(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, precision, recall, F1 and support per class and averaged."""
    return metrics.classification_report(scored_series(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, exact ROC AUC of the stand-in probabilities."""
    return metrics.roc_auc(scored_series(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, ROC AUC over 1,000 score bins."""
    return metrics.roc_auc_binned(scored_series(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the thinned ROC curve starting at the origin."""
    return metrics.roc_curve(scored_series(spark, data_dir))


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, stand-in accuracy on each expanding fold: mean and population deviation."""
    f = tables.features(spark, data_dir)
    rows = metrics.stand_in_scores(dataset.training_rows(f, keep=["volume"]))
    split = dataset.chrono_split(rows)
    train = split.where(F.col("split") == "train")
    m = F.count(F.lit(1)).over(Window.partitionBy("request_id"))
    tagged = train.withColumn("_m", m).withColumn("fold", dataset.fold_of(F.col("position"), F.col("_m")))
    per_fold = metrics.accuracy(tagged.where(F.col("fold").isNotNull()), by=["request_id", "fold"])
    return metrics.fold_summary(per_fold)


def _backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategy.backtest(scored_series(spark, data_dir))


def threshold_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long, short or flat from the stand-in probability by 0.6 and 0.4."""
    s = scored_series(spark, data_dir)
    return s.select(*KEY, "probability", strategy.threshold_signal("probability").alias("signal"))


def market_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row return of close across each series' scored rows."""
    return _backtest(spark, data_dir).select(*KEY, "close", "market_return")


def strategy_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous bar's signal times this bar's market return."""
    return _backtest(spark, data_dir).select(*KEY, "signal", "market_return", "strategy_return")


def compounded_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running compounded growth of the market and of the strategy."""
    return _backtest(spark, data_dir).select(*KEY, "market_cumulative", "strategy_cumulative")


def equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio values of buy-and-hold and of the strategy from 10,000."""
    return _backtest(spark, data_dir).select(*KEY, "market_value", "strategy_value")


def strategy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full backtest table on stand-in scores."""
    return _backtest(spark, data_dir).select(
        *KEY, "target", "predicted", "probability", "close", "signal", "market_return", "strategy_return",
        "market_cumulative", "strategy_cumulative", "market_value", "strategy_value")


def strategy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, final strategy and buy-and-hold returns in percent."""
    return strategy.strategy_summary(_backtest(spark, data_dir))


def trade_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, bars on which the signal changes, the first included."""
    s = scored_series(spark, data_dir).withColumn("signal", strategy.threshold_signal("probability"))
    return strategy.trade_count(s)


def strategy_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten series where the strategy beat buy-and-hold by most."""
    top = strategy.leaderboard(strategy.strategy_summary(_backtest(spark, data_dir), ["request_id", "symbol"]))
    return top.select("rank", "request_id", "symbol", "strategy_return_pct", "buy_hold_return_pct", "difference")


# --- reference SQL ----------------------------------------------------------

_W = "(PARTITION BY request_id ORDER BY ts)"
_RUN = "(PARTITION BY request_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

SCORED_SQL = f"""WITH {SERIES_SQL},
scored AS (
  SELECT request_id, symbol, ts, close, volume,
         CASE WHEN lead(close) OVER {_W} / nullif(close, 0) - 1 > 0 THEN 1 ELSE 0 END::INTEGER AS target,
         ((volume * 37 + day(ts) * 11) % 101)::DOUBLE / 100 AS probability
  FROM series),
s AS (SELECT *, CASE WHEN probability > 0.5 THEN 1 ELSE 0 END::INTEGER AS predicted FROM scored),
counts AS (
  SELECT request_id, count(*)::BIGINT AS rows,
    sum(CASE WHEN target = 0 AND predicted = 0 THEN 1 ELSE 0 END)::BIGINT AS tn,
    sum(CASE WHEN target = 0 AND predicted = 1 THEN 1 ELSE 0 END)::BIGINT AS fp,
    sum(CASE WHEN target = 1 AND predicted = 0 THEN 1 ELSE 0 END)::BIGINT AS fn,
    sum(CASE WHEN target = 1 AND predicted = 1 THEN 1 ELSE 0 END)::BIGINT AS tp
  FROM s GROUP BY request_id),
bt0 AS (
  SELECT *, CASE WHEN probability > 0.6 THEN 1 WHEN probability < 0.4 THEN -1 ELSE 0 END::INTEGER AS signal,
         close / nullif(lag(close) OVER {_W}, 0) - 1 AS market_return
  FROM s),
bt1 AS (SELECT *, lag(signal) OVER {_W} * market_return AS strategy_return FROM bt0),
bt AS (
  SELECT *,
    CASE WHEN market_return IS NOT NULL THEN product(1 + market_return) OVER {_RUN} END AS market_cumulative,
    product(1 + coalesce(strategy_return, 0)) OVER {_RUN} AS strategy_cumulative
  FROM bt1),
bt_values AS (
  SELECT *, 10000 * market_cumulative AS market_value, 10000 * strategy_cumulative AS strategy_value FROM bt),
summary AS (
  SELECT request_id, (strategy_value / 10000 - 1) * 100 AS strategy_return_pct,
         (market_value / 10000 - 1) * 100 AS buy_hold_return_pct,
         (strategy_value / 10000 - 1) * 100 - (market_value / 10000 - 1) * 100 AS difference
  FROM bt_values QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts DESC) = 1)
"""

SCORED_ROWS_SQL = SCORED_SQL + "SELECT request_id, ts, target, predicted, probability FROM s"

ACCURACY_SQL = SCORED_SQL + """SELECT request_id, rows, (tn + tp)::BIGINT AS correct, (tn + tp)::DOUBLE / rows AS accuracy
FROM counts"""

CONFUSION_MATRIX_SQL = SCORED_SQL + """SELECT request_id, 0 AS actual, 0 AS predicted, tn AS rows_count FROM counts
UNION ALL SELECT request_id, 0, 1, fp FROM counts
UNION ALL SELECT request_id, 1, 0, fn FROM counts
UNION ALL SELECT request_id, 1, 1, tp FROM counts"""


def _report_sql() -> str:
    def prf(tp: str, fp: str, fn: str) -> tuple[str, str, str]:
        p = f"coalesce({tp}::DOUBLE / nullif({tp} + {fp}, 0), 0)"
        r = f"coalesce({tp}::DOUBLE / nullif({tp} + {fn}, 0), 0)"
        f = f"coalesce(2 * ({p}) * ({r}) / nullif(({p}) + ({r}), 0), 0)"
        return p, r, f
    p0, r0, f0 = prf("tn", "fn", "fp")
    p1, r1, f1 = prf("tp", "fp", "fn")
    w0, w1 = "(tn + fp)::DOUBLE / rows", "(fn + tp)::DOUBLE / rows"
    return SCORED_SQL + f"""SELECT request_id, 'down' AS label, {p0} AS precision, {r0} AS recall, {f0} AS f1,
  (tn + fp)::BIGINT AS support FROM counts
UNION ALL SELECT request_id, 'up', {p1}, {r1}, {f1}, (fn + tp)::BIGINT FROM counts
UNION ALL SELECT request_id, 'macro avg', (({p0}) + ({p1})) / 2, (({r0}) + ({r1})) / 2, (({f0}) + ({f1})) / 2, rows
  FROM counts
UNION ALL SELECT request_id, 'weighted avg', {w0} * ({p0}) + {w1} * ({p1}), {w0} * ({r0}) + {w1} * ({r1}),
  {w0} * ({f0}) + {w1} * ({f1}), rows FROM counts"""


CLASSIFICATION_REPORT_SQL = _report_sql()

# Mann-Whitney form: the positives' mean rank (ties share their average rank).
ROC_AUC_SQL = SCORED_SQL + """, ranked AS (
  SELECT request_id, target,
    rank() OVER (PARTITION BY request_id ORDER BY probability)
      + (count(*) OVER (PARTITION BY request_id, probability) - 1) / 2.0 AS avg_rank
  FROM s),
per AS (
  SELECT request_id,
    sum(CASE WHEN target = 1 THEN 1 ELSE 0 END)::BIGINT AS positives,
    sum(CASE WHEN target = 0 THEN 1 ELSE 0 END)::BIGINT AS negatives,
    sum(CASE WHEN target = 1 THEN avg_rank ELSE 0 END) AS rank_sum
  FROM ranked GROUP BY request_id)
SELECT request_id, positives, negatives,
  CASE WHEN positives > 0 AND negatives > 0
    THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives::DOUBLE * negatives) END AS auc
FROM per"""

ROC_CURVE_SQL = SCORED_SQL + """, pts AS (
  SELECT request_id, probability AS threshold,
    sum(sum(CASE WHEN target = 1 THEN 1 ELSE 0 END)) OVER (PARTITION BY request_id ORDER BY probability DESC) AS tp,
    sum(sum(CASE WHEN target = 0 THEN 1 ELSE 0 END)) OVER (PARTITION BY request_id ORDER BY probability DESC) AS fp
  FROM s GROUP BY request_id, probability),
tot AS (SELECT request_id, max(tp) AS P, max(fp) AS N FROM pts GROUP BY request_id),
marked AS (
  SELECT pts.*, P, N,
    lag(tp) OVER o AS tp0, lag(fp) OVER o AS fp0, lead(tp) OVER o AS tp2, lead(fp) OVER o AS fp2
  FROM pts JOIN tot USING (request_id) WINDOW o AS (PARTITION BY request_id ORDER BY threshold DESC)),
kept AS (
  SELECT request_id, threshold, fp / N AS fpr, tp / P AS tpr FROM marked
  WHERE P > 0 AND N > 0
    AND NOT (tp0 IS NOT NULL AND tp2 IS NOT NULL AND tp - tp0 = tp2 - tp AND fp - fp0 = fp2 - fp)
  UNION ALL
  SELECT request_id, NULL, 0.0, 0.0 FROM tot WHERE P > 0 AND N > 0)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY threshold DESC NULLS FIRST) - 1)::INTEGER AS point,
  threshold, fpr, tpr
FROM kept"""

THRESHOLD_SIGNAL_SQL = SCORED_SQL + "SELECT request_id, ts, probability, signal FROM bt0"
MARKET_RETURN_SQL = SCORED_SQL + "SELECT request_id, ts, close, market_return FROM bt0"
STRATEGY_RETURN_SQL = SCORED_SQL + "SELECT request_id, ts, signal, market_return, strategy_return FROM bt1"
COMPOUNDED_GROWTH_SQL = SCORED_SQL + "SELECT request_id, ts, market_cumulative, strategy_cumulative FROM bt"
EQUITY_CURVES_SQL = SCORED_SQL + "SELECT request_id, ts, market_value, strategy_value FROM bt_values"
STRATEGY_TABLE_SQL = SCORED_SQL + """SELECT request_id, ts, target, predicted, probability, close, signal,
  market_return, strategy_return, market_cumulative, strategy_cumulative, market_value, strategy_value FROM bt_values"""
STRATEGY_SUMMARY_SQL = SCORED_SQL + "SELECT * FROM summary"
TRADE_COUNT_SQL = SCORED_SQL + f"""SELECT request_id,
  sum(CASE WHEN prev IS NULL OR prev <> signal THEN 1 ELSE 0 END)::BIGINT AS trades
FROM (SELECT request_id, signal, lag(signal) OVER {_W} AS prev FROM bt0) GROUP BY request_id"""
STRATEGY_LEADERBOARD_SQL = SCORED_SQL + """SELECT (row_number() OVER (ORDER BY difference DESC, request_id))::INTEGER AS rank,
  request_id, symbol, strategy_return_pct, buy_hold_return_pct, difference
FROM summary JOIN (SELECT request_id, any_value(symbol) AS symbol FROM series GROUP BY request_id) USING (request_id)
WHERE difference IS NOT NULL
ORDER BY difference DESC, request_id LIMIT 10"""

# Binned AUC equals the exact AUC whenever no two distinct scores share a bin,
# which holds for the stand-in scores (multiples of 0.01, bins of 0.001).
ROC_AUC_BINNED_SQL = ROC_AUC_SQL.replace(
    "SELECT request_id, positives, negatives,\n  CASE WHEN", "SELECT request_id,\n  CASE WHEN").replace(
    " END AS auc\nFROM per", " END AS auc_approx\nFROM per")


def _fold_summary_sql() -> str:
    from tickwise.operators.features import MODEL_INPUTS
    from tickwise.plans.feature_sql import from_features

    complete = " AND ".join(f"{c} IS NOT NULL" for c in MODEL_INPUTS) + " AND target IS NOT NULL"
    return from_features(f""", complete AS (
  SELECT request_id, ts, target, ((volume * 37 + day(ts) * 11) % 101)::DOUBLE / 100 AS probability
  FROM f WHERE {complete}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts) AS position,
         count(*) OVER (PARTITION BY request_id) AS n
  FROM complete),
train AS (
  SELECT *, count(*) OVER (PARTITION BY request_id) AS m FROM ranked
  WHERE position <= floor(n::DOUBLE * (1.0::DOUBLE - 0.2::DOUBLE))),
tagged AS (
  SELECT *, floor(m / 6)::BIGINT AS s FROM train WHERE m > 5),
folds AS (
  SELECT request_id, floor((position - (m - 5 * s) - 1) / s)::INTEGER AS fold,
         avg(CASE WHEN (CASE WHEN probability > 0.5 THEN 1 ELSE 0 END) = target THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM tagged WHERE position > m - 5 * s GROUP BY ALL)
SELECT request_id, count(*)::INTEGER AS folds, avg(accuracy) AS fold_mean, stddev_pop(accuracy) AS fold_std
FROM folds GROUP BY request_id""")


FOLD_SUMMARY_SQL = _fold_summary_sql()
