"""Named queries: per-download forests, the pooled forest and the full prediction job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import dataset, metrics, model, strategy
from tickwise.operators.features import feature_table
from tickwise.operators.requests import validate_requests
from tickwise.sources.bars import series_bars
from tickwise.plans import tables
from tickwise.session import materialize


def model_rows(features: DataFrame, test_size: Column | float = dataset.DEFAULT_TEST_SIZE,
               trees: Column | int = model.DEFAULT_TREES, depth: Column | int = model.DEFAULT_DEPTH,
               by: Sequence[str] = ("request_id",)) -> DataFrame:
    """Complete rows with their chronological split and forest settings."""
    keep = [c for c in ("close", "test_size", "n_estimators", "max_depth", "initial_capital") if c in features.columns]
    rows = dataset.training_rows(features, by, keep=keep)
    split = dataset.chrono_split(rows, by, test_size=test_size)
    settings = {}
    if "n_estimators" not in split.columns:
        settings["n_estimators"] = trees if isinstance(trees, Column) else F.lit(int(trees))
    if "max_depth" not in split.columns:
        settings["max_depth"] = depth if isinstance(depth, Column) else F.lit(int(depth))
    return split.withColumns(settings) if settings else split


def _series_forests(spark: SparkSession, data_dir: str, with_cv: bool, with_importance: bool) -> DataFrame:
    rows = model_rows(tables.features(spark, data_dir))
    return model.fit_series_forests(rows, with_cv=with_cv, with_importance=with_importance)


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each download's test rows scored by a forest trained on its earlier rows."""
    return model.predictions(_series_forests(spark, data_dir, with_cv=False, with_importance=False))


def forest_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a fresh forest on each of five expanding folds of the train rows."""
    return model.fold_scores(_series_forests(spark, data_dir, with_cv=True, with_importance=False))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each input in each download's forest, ranked."""
    ranked = model.importances(_series_forests(spark, data_dir, with_cv=False, with_importance=True))
    return ranked.select("request_id", "feature", "importance", "rank")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most important inputs of each download's forest."""
    ranked = model.importances(_series_forests(spark, data_dir, with_cv=False, with_importance=True))
    return ranked.where(F.col("rank") <= 20).select("request_id", "rank", "feature", "importance")


def evaluate(scored: DataFrame, by: Sequence[str] = ("request_id",)) -> DataFrame:
    """Per series: test rows, confusion counts, accuracy and exact AUC."""
    counts = metrics.confusion_counts(scored, by)
    auc = metrics.roc_auc(scored, by).select(*by, "auc")
    return counts.join(auc, list(by)).select(
        *by, F.col("rows").alias("test_rows"), "tn", "fp", "fn", "tp",
        ((F.col("tn") + F.col("tp")) / F.col("rows")).alias("accuracy"), "auc")


def forest_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy, AUC and confusion counts of each download's forest."""
    preds = materialize(forest_predict(spark, data_dir))
    return evaluate(preds)


def importance_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean importance of every input across all downloads' forests, ranked."""
    ranked = model.importances(_series_forests(spark, data_dir, with_cv=False, with_importance=True))
    return model.importance_consensus(ranked)


def pooled_forest_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One MLlib forest on the early dates of all series, scored per series on the later dates."""
    split = dataset.pooled_split(materialize(dataset.training_rows(tables.features(spark, data_dir))))
    fitted = model.fit_pooled_forest(split.where(F.col("split") == "train"))
    scored = materialize(model.score_pooled(fitted, split.where(F.col("split") == "test")))
    ev = evaluate(scored)
    ups = scored.groupBy("request_id").agg(F.sum("target").cast("bigint").alias("up_rows"))
    return ev.join(ups, "request_id").select("request_id", "test_rows", "up_rows", "accuracy", "auc")


# --- the end-to-end job ------------------------------------------------------

def series_run(feats: DataFrame, by: Sequence[str] = ("request_id",), with_cv: bool = True, min_train_rows: int = 1,
               partitions: int | None = None) -> dict[str, DataFrame]:
    """Split, train, validate, score and backtest every series of a feature table.

    ``feats`` also holds each series' ``test_size``, ``n_estimators``,
    ``max_depth`` and ``initial_capital``.  Returns the named result tables:
    scored test rows, the strategy table, fold scores, importances, confusion
    matrices, ROC points and a summary row per series.  Forest results are
    checkpointed once and feed every output.  Series with fewer than
    ``min_train_rows`` train rows keep their counts; their model figures are NULL.
    """
    by = list(by)
    rows = model_rows(feats, test_size=F.col("test_size"), by=by)
    results = materialize(model.fit_series_forests(rows, with_cv=with_cv, min_train_rows=min_train_rows, by=by, partitions=partitions))
    preds = model.predictions(results, by)
    folds = model.fold_scores(results, by)
    capital = F.col("_cap")
    priced = feats.select(*by, "ts", "close", F.col("initial_capital").alias("_cap"))
    table = strategy.backtest(preds.join(priced, [*by, "ts"], "left"), by, capital=capital)
    sizes = (rows.groupBy(*by)
             .agg(F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("bigint").alias("train_rows"),
                  F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("bigint").alias("test_rows")))
    parts = [sizes, metrics.fold_summary(folds, by),
             evaluate(preds, by).select(*by, F.col("accuracy").alias("test_accuracy"), F.col("auc").alias("test_auc")),
             strategy.strategy_summary(table, by, capital=capital), strategy.trade_count(table, by)]
    summary = feats.groupBy(*by).agg(F.first("symbol").alias("_symbol"), F.count(F.lit(1)).alias("bars"))
    for part in parts:
        summary = summary.join(part, by, "left")
    summary = summary.select(
        *by, *([] if "symbol" in by else [F.col("_symbol").alias("symbol")]), "bars",
        F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
        F.col("fold_mean").alias("cv_mean"), F.col("fold_std").alias("cv_std"),
        "test_accuracy", "test_auc", "strategy_return_pct", "buy_hold_return_pct", "trades")
    return {
        "scored": preds,
        "strategy": table.drop("_cap"),
        "folds": folds,
        "importances": model.importances(results, by),
        "confusion": metrics.confusion_matrix(preds, by),
        "roc": metrics.roc_curve(preds, by),
        "summary": summary,
    }


def prediction_run(requests: DataFrame, instruments: DataFrame, bars: DataFrame,
                   with_cv: bool = True) -> dict[str, DataFrame]:
    """Run the direction-prediction job for every accepted request on its own download.

    Returns the tables of ``series_run`` for the requests' own settings, with
    the validated requests and the feature table.  Without ``with_cv`` the fold
    forests are skipped and the fold figures are NULL.
    """
    validated = validate_requests(requests, instruments)
    accepted = validated.where(F.col("status") == "accepted").select(
        "request_id", "test_size", "n_estimators", "max_depth", "initial_capital")
    series = series_bars(bars.select("request_id", "symbol", "ts", "open", "high", "low", "close", "volume")
                         .join(accepted.select("request_id"), "request_id", "left_semi"), constant=["symbol"])
    feats = materialize(feature_table(series))
    out = series_run(feats.join(accepted, "request_id"), with_cv=with_cv, min_train_rows=dataset.DEFAULT_FOLDS + 1,
                     partitions=model.training_partitions(feats))
    return {"requests": validated, "features": feats, **out}


def run_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted request: sizes, fold accuracy, hold-out accuracy and AUC, strategy figures."""
    out = prediction_run(tables.requests(spark, data_dir), tables.instruments(spark, data_dir),
                         tables.bars(spark, data_dir))
    return out["summary"]


def symbol_accuracy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, mean hold-out accuracy and AUC of its per-request forests."""
    out = prediction_run(tables.requests(spark, data_dir), tables.instruments(spark, data_dir),
                         tables.bars(spark, data_dir), with_cv=False)
    summary = out["summary"].where(F.col("test_accuracy").isNotNull())
    return summary.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("test_accuracy").alias("mean_accuracy"),
        F.avg("test_auc").alias("mean_auc"),
        F.avg("strategy_return_pct").alias("mean_strategy_return_pct"),
        F.avg("buy_hold_return_pct").alias("mean_buy_hold_return_pct"))


class EmptyDownloadError(ValueError):
    """Accepted requests had no bars to work on."""


def require_bars(empty: DataFrame, named: int = 20) -> None:
    """Stop with an error that counts the requests without bars and names the first of them."""
    count = empty.count()
    if count:
        first = [f"{r['request_id']} ({r['symbol']})" for r in empty.orderBy("request_id").limit(named).collect()]
        raise EmptyDownloadError(f"no bars for {count} accepted requests: {', '.join(first)}{' ...' if count > named else ''}")


def run_prediction_job(spark: SparkSession, requests_path: str, instruments_path: str, bars_path: str,
                       out_root: str, fmt: str = "parquet") -> dict[str, str]:
    """Read the landed tables with declared schemas and write every result table.

    Each table gets a new version folder under ``out_root/<name>``: validated
    requests (accepted and rejected with their reason), the feature table,
    scored test rows, the strategy table, fold scores, importances, confusion
    matrices, ROC points and the per-request summary.  Results are
    deterministic (fixed seeds, no dependence on partitioning), so a rerun
    after a stop writes the same rows.  ``fmt`` picks Parquet or CSV.
    Returns the folder of each table.  Accepted requests whose download holds
    no bars end in an error that names them, raised once everything else is
    written; they are also written as the table ``empty``.
    """
    from tickwise.sources.bars import read_bars, read_instruments, read_requests
    from tickwise.sources.versioned import read_latest, write_tables

    out = prediction_run(read_requests(spark, requests_path), read_instruments(spark, instruments_path),
                         read_bars(spark, bars_path))
    tables_out = dict(out)
    tables_out["accepted"] = out["requests"].where(F.col("status") == "accepted")
    tables_out["rejected"] = out["requests"].where(F.col("status") != "accepted")
    tables_out["empty"] = tables_out["accepted"].join(out["summary"], "request_id", "left_anti").select("request_id", "symbol")
    del tables_out["requests"]
    written = write_tables(tables_out, out_root, fmt)
    require_bars(read_latest(spark, f"{out_root.rstrip('/')}/empty") if fmt == "parquet" else tables_out["empty"])
    return written


def forest_strategy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of each download's forest on its test rows: signals, returns, growth and values."""
    preds = forest_predict(spark, data_dir)
    priced = strategy.price_lookup(preds, tables.features(spark, data_dir))
    return strategy.backtest(priced).select(
        "request_id", "ts", "target", "predicted", "probability", "close", "signal", "market_return",
        "strategy_return", "market_cumulative", "strategy_cumulative", "market_value", "strategy_value")


def forest_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned ROC curve of each download's forest on its test rows."""
    return metrics.roc_curve(forest_predict(spark, data_dir))


def forest_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells of each download's forest on its test rows, empty cells as 0."""
    return metrics.confusion_matrix(forest_predict(spark, data_dir))


def pooled_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of the pooled MLlib forest, ranked.

    The forest is the one ``pooled_forest_evaluate`` trains on the early
    dates of all series; its importance vector has one entry per input.
    """
    split = dataset.pooled_split(materialize(dataset.training_rows(tables.features(spark, data_dir))))
    fitted = model.fit_pooled_forest(split.where(F.col("split") == "train"))
    pairs = model.pooled_importances(fitted)
    ranked = sorted(pairs, key=lambda p: (-p[1], p[0]))
    return spark.createDataFrame([(name, value, i + 1) for i, (name, value) in enumerate(ranked)],
                                 "feature string, importance double, rank int")
