"""Named queries: forests per symbol, learned from all of its downloads together.

The jobs that keep something write versioned tables (see
``tickwise.sources.versioned``): a rerun writes the same rows again, and nothing
is overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.windows import div, running, series_window
from tickwise.operators import dataset, metrics, model, strategy
from tickwise.operators.drift import distribution_shifts, most_shifted
from tickwise.operators.features import BAR_COLUMNS, MODEL_INPUTS, add_features
from tickwise.operators.ranked import large_group_auc
from tickwise.operators.requests import DEFAULTS, PERIOD_MONTHS, window_start
from tickwise.operators.saved_forests import (CUTOFF, forest_scores, forests_before, inputs_complete, learnable_before, score_with_forests,
                                               to_score_from, train_forests)
from tickwise.plans import tables
from tickwise.plans.model_queries import evaluate, model_rows, series_run
from tickwise.session import fresh_folder, materialize
from tickwise.sources.bars import partition_series, read_bars, require_rows, table_path
from tickwise.sources.continuous import CONTINUOUS_SQL, continuous_bars
from tickwise.sources.versioned import next_version, read_latest, write_tables, write_version

SYMBOL = ["symbol"]
CALENDAR_INPUTS = ("day_of_week", "month", "quarter")
DEPTHS = (5, 10, 15)     # candidates of the depth search
CONTINUOUS_BAR_STORE_SQL = CONTINUOUS_SQL


def continuous_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's merged bars at one price level, so that returns never jump between downloads."""
    return continuous_bars(tables.bars(spark, data_dir))


# --- one forest per symbol over the merged store -----------------------------------

def store_forest_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy, AUC and confusion counts of a forest per symbol, trained on its merged store."""
    rows = materialize(model_rows(tables.merged_features(tables.bars(spark, data_dir)), by=SYMBOL))
    scored = materialize(model.predictions(model.fit_series_forests(rows, with_cv=False, with_importance=False, by=SYMBOL), SYMBOL))
    trained = rows.groupBy("symbol").agg(F.count_if(F.col("split") == "train").alias("train_rows")).where("train_rows > 0")
    return trained.join(evaluate(scored, SYMBOL), "symbol").select(
        "symbol", "train_rows", "test_rows", "tn", "fp", "fn", "tp", "accuracy", "auc")


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every symbol, whether the bar after its latest one closes higher, and the signal that follows.

    The forest learns from all rows but the last, whose next bar is unknown.
    """
    feats = materialize(tables.merged_features(tables.bars(spark, data_dir)))
    known = feats.where(F.col("next_ts").isNotNull() & inputs_complete())
    forests = materialize(train_forests(known, SYMBOL))
    latest = feats.where(F.col("next_ts").isNull())
    scored = score_with_forests(latest.where(inputs_complete()), forests, SYMBOL).drop("ts")
    p = F.col("probability")
    return (latest.select("symbol", "ts", "close").join(forests.select("symbol", "train_rows"), "symbol", "left").join(scored, "symbol", "left")
            .select("symbol", "ts", "close", F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"), "probability",
                    F.when(p.isNotNull(), (p > 0.5).cast("int")).alias("predicted"),
                    F.when(p.isNotNull(), strategy.threshold_signal(p)).alias("signal")))


# --- saved forests -------------------------------------------------------------------

def save_forests(spark: SparkSession, bars_path: str, forests_root: str, cutoff: str = CUTOFF) -> str:
    """Train every symbol's forest and write all of them as a new version; returns its folder."""
    forests = forests_before(tables.merged_features(read_bars(spark, bars_path)), cutoff)
    return write_version(forests, forests_root, next_version(spark, forests_root))


def saved_forests(spark: SparkSession, forests_root: str) -> DataFrame:
    """The newest saved forests; raises ``ValueError`` where none are saved."""
    forests = read_latest(spark, forests_root)
    if forests is None:
        raise ValueError(f"no saved forests under {forests_root}")
    return forests


def score_saved_forests(spark: SparkSession, bars_path: str, forests_root: str, scores_root: str, cutoff: str = CUTOFF) -> str:
    """Score the bars from ``cutoff`` on with the newest saved forests; trains none and returns the folder of the scores."""
    scores = forest_scores(tables.merged_features(read_bars(spark, bars_path)), saved_forests(spark, forests_root), cutoff)
    return write_version(scores, scores_root, next_version(spark, scores_root))


def saved_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later bars scored by forests that were trained, saved and loaded again."""
    run, bars_path = fresh_folder(spark, "saved-forests"), table_path(data_dir, "price_bars")
    save_forests(spark, bars_path, f"{run}/forests")
    return spark.read.parquet(score_saved_forests(spark, bars_path, f"{run}/forests", f"{run}/scores"))


def forest_health(feats: DataFrame, forests: DataFrame, cutoff: str = CUTOFF) -> dict[str, DataFrame]:
    """How well saved forests still predict, month by month, and how far each input has moved from what they learned.

    ``feats`` comes from ``merged_features`` and should be stored.  Returns
    ``health``, one row per month, and ``shifts``, one per month and input.
    Calendar inputs change by nature, so they never count as the drifted one.
    """
    month = F.trunc(F.col("ts").cast("date"), "month")
    recent = feats.where(to_score_from(cutoff)).join(forests.select("symbol"), "symbol", "left_semi").select(month.alias("period"), *MODEL_INPUTS)
    shifts = materialize(distribution_shifts(feats.where(learnable_before(cutoff)), recent).withColumnRenamed("period", "month"))
    rose = F.col("future_return") > 0
    scored = materialize(forest_scores(feats, forests, cutoff).select(month.alias("month"), "probability", "predicted", rose.cast("int").alias("target")))
    right = (F.col("predicted") == F.col("target")).cast("int")
    months = scored.groupBy("month").agg(F.count(F.lit(1)).alias("scored_rows"), F.count("target").alias("known_rows"),
                                         F.avg("target").alias("up_share"), F.avg(right).alias("accuracy"))
    auc = large_group_auc(scored.where(F.col("target").isNotNull()), ["month"])
    drift = most_shifted(shifts, [c for c in MODEL_INPUTS if c not in CALENDAR_INPUTS], "month")
    health = months.join(auc, "month", "left").join(drift, "month", "left").select(
        "month", "scored_rows", "known_rows", "up_share", "accuracy", "auc", "drifted_input", "drift")
    return {"health": health, "shifts": shifts}


def check_saved_forests(spark: SparkSession, bars_path: str, forests_root: str, out_root: str, cutoff: str = CUTOFF) -> dict[str, str]:
    """Write the health and the input shifts of the newest saved forests; trains none.  Returns the folder of each table."""
    feats = materialize(tables.merged_features(read_bars(spark, bars_path)))
    return write_tables(forest_health(feats, saved_forests(spark, forests_root), cutoff), out_root)


def saved_forest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per month that saved forests have scored: their accuracy and the input that drifted most."""
    run, bars_path = fresh_folder(spark, "forest-health"), table_path(data_dir, "price_bars")
    save_forests(spark, bars_path, f"{run}/forests")
    return spark.read.parquet(check_saved_forests(spark, bars_path, f"{run}/forests", run)["health"])


# --- walk-forward backtests ----------------------------------------------------------

def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete bar scored by a forest that knows earlier calendar years only, with its close."""
    rows = dataset.training_rows(tables.continuous_features(tables.bars(spark, data_dir)), SYMBOL, keep=["close"])
    return materialize(model.walk_forward_forests(rows.withColumn("year", F.year("ts")), SYMBOL, keep=["close"]))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and year: accuracy, AUC and strategy figures of a forest trained on earlier years."""
    scored, by = walk_forward_scores(spark, data_dir), ["symbol", "year"]
    table = strategy.backtest(scored, by)
    sizes = scored.groupBy(*by).agg(F.max("train_rows").alias("train_rows"), F.sum("target").cast("bigint").alias("up_rows"))
    return (sizes.join(evaluate(scored, by), by).join(strategy.strategy_summary(table, by), by).join(strategy.trade_count(table, by), by)
            .select(*by, "train_rows", "test_rows", "up_rows", "accuracy", "auc", "strategy_return_pct", "buy_hold_return_pct", "trades"))


def portfolio_values(returns: DataFrame, capital: float = strategy.INITIAL_CAPITAL) -> DataFrame:
    """All symbols traded in equal parts: mean returns per date and the values that they compound to.

    ``returns`` holds ``market_return`` and ``strategy_return`` per symbol and
    ``ts``.  The dates are few (bounded by the calendar), so one window over
    all of them is cheap.
    """
    dates = (returns.where(F.col("market_return").isNotNull()).groupBy("ts")
             .agg(F.count(F.lit(1)).alias("symbols"), F.avg("market_return").alias("market_return"),
                  F.avg("strategy_return").alias("strategy_return")))
    so_far = running(Window.orderBy("ts"))
    values = {f"{side}_value": F.lit(capital) * F.product(F.lit(1.0) + F.col(f"{side}_return")).over(so_far) for side in ("market", "strategy")}
    return dates.withColumns(values)


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The walk-forward signals of all symbols traded together, beside holding all symbols."""
    return portfolio_values(strategy.backtest(walk_forward_scores(spark, data_dir), SYMBOL))


def risk_report(returns: DataFrame, by: Sequence[str] = ("symbol",), ts: str = "ts") -> DataFrame:
    """Volatility, deepest and longest drawdown of holding and of the strategy, and its win rate, per series."""
    w = series_window(by, ts)
    sides = {"hold": "market_return", "strategy": "strategy_return"}
    df = returns.withColumns({f"_{s}_value": F.product(F.lit(1.0) + F.coalesce(c, F.lit(0.0))).over(running(w)) for s, c in sides.items()})
    df = df.withColumns({f"_{s}_fall": 1.0 - F.col(f"_{s}_value") / F.max(f"_{s}_value").over(running(w)) for s in sides}
                        | {"_row": F.row_number().over(w)})
    # Rows since the value last stood at its highest.
    df = df.withColumns({f"_{s}_under": F.col("_row") - F.coalesce(F.max(F.when(F.col(f"_{s}_fall") <= 1e-9, F.col("_row"))).over(running(w)), F.lit(0))
                         for s in sides})
    earned = F.col("strategy_return")
    figures = [F.count(F.lit(1)).alias("scored_rows"),
               *[F.stddev_samp(c).alias(f"{s}_volatility") for s, c in sides.items()],
               *[(100.0 * F.max(f"_{s}_fall")).alias(f"{s}_drawdown_pct") for s in sides],
               *[F.max(f"_{s}_under").cast("bigint").alias(f"{s}_underwater_rows") for s in sides],
               div(F.count_if(earned > 0).cast("double"), F.count_if(earned != 0)).alias("win_rate")]
    return df.groupBy(*by).agg(*figures)


def strategy_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the risk of the walk-forward strategy beside that of holding."""
    return risk_report(strategy.backtest(walk_forward_scores(spark, data_dir), SYMBOL))


# --- depth search --------------------------------------------------------------------

def tune_depth(split: DataFrame, depths: Sequence[int] = DEPTHS, by: Sequence[str] = ("symbol",),
               trees: int = model.DEFAULT_TREES) -> DataFrame:
    """Choose each series' tree depth by cross-validation on its train rows, then test only that depth.

    ``split`` comes from ``chrono_split``.  Each series and candidate is a
    task group of its own.  The highest mean fold accuracy wins, ties go to the
    smaller depth; test rows take part only after the choice.
    """
    by = list(by)
    split = materialize(split.drop("max_depth").withColumn("n_estimators", F.lit(trees)))
    partitions = model.training_partitions(split)
    trials = split.where(F.col("split") == "train").withColumn("max_depth", F.explode(F.array(*map(F.lit, depths))))
    each = [*by, "max_depth"]
    folds = materialize(model.fold_scores(model.fit_series_forests(trials, with_importance=False, with_test=False, by=each,
                                                                   partitions=partitions), each))
    best = Window.partitionBy(*by).orderBy(F.round("fold_mean", 12).desc(), "max_depth")
    ranked = metrics.fold_summary(folds, each).withColumn("chosen", F.row_number().over(best) == 1)
    chosen = materialize(ranked.where("chosen").select(*each))
    tested = model.fit_series_forests(split.join(chosen, by), with_cv=False, with_importance=False, by=by, partitions=partitions)
    accuracy = metrics.accuracy(model.predictions(tested, by), by).select(*by, F.lit(True).alias("chosen"), F.col("accuracy").alias("test_accuracy"))
    sizes = split.groupBy(*by).agg(F.count_if(F.col("split") == "train").alias("train_rows"))
    return (ranked.join(sizes, by).join(accuracy, [*by, "chosen"], "left")
            .select(*each, "train_rows", F.col("fold_mean").alias("cv_mean"), F.col("fold_std").alias("cv_std"), "chosen", "test_accuracy"))


def forest_depth_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of each candidate depth per symbol, and the held-out accuracy of the one chosen."""
    rows = dataset.training_rows(tables.merged_features(tables.bars(spark, data_dir)), SYMBOL)
    return tune_depth(dataset.chrono_split(rows, SYMBOL))


# --- one symbol or all, over trailing periods ----------------------------------------

def period_series(bars: DataFrame, periods: Sequence[str] = tuple(PERIOD_MONTHS)) -> DataFrame:
    """Each symbol's rows of every trailing period that ends on its last date, one series per symbol and period."""
    whole = bars.withColumn("_as_of", F.to_date(F.max("ts").over(Window.partitionBy("symbol"))))
    spread = whole.withColumn("period", F.explode(F.array(*map(F.lit, periods))))
    spread = spread.withColumn("window_start", window_start(F.col("_as_of"), F.col("period")))
    return spread.where(F.to_date("ts") > F.col("window_start")).drop("_as_of")


def run_periods(bars: DataFrame, periods: Sequence[str] = tuple(PERIOD_MONTHS)) -> dict[str, DataFrame]:
    """The whole direction prediction for every symbol over each trailing period, as the tables of ``series_run``."""
    by = ["symbol", "period"]
    series = partition_series(period_series(continuous_bars(bars), periods), by)
    feats = materialize(add_features(series.select(*by, "window_start", "ts", *BAR_COLUMNS), by))
    settings = {name: F.lit(value) for name, value in DEFAULTS.items()}
    out = series_run(feats.withColumns(settings), by, partitions=model.training_partitions(feats))
    starts = feats.groupBy(*by).agg(F.min("window_start").alias("window_start"))
    summary = out["summary"].join(starts, by)
    return out | {"summary": summary.select(
        *by, "window_start", "bars", "train_rows", "test_rows", "cv_mean", "cv_std", "test_accuracy", "test_auc",
        "strategy_return_pct", "buy_hold_return_pct", "trades")}


def period_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per symbol and trailing period: which length of history serves a symbol best."""
    return run_periods(tables.bars(spark, data_dir))["summary"]


def run_one_period(spark: SparkSession, bars_path: str, out_root: str, symbol: str, period: str = "3y") -> dict[str, str]:
    """Predict one symbol over one trailing period and write every result table under ``out_root``.

    Only that symbol's bars are read.  Raises ``ValueError`` when the period is
    unknown or the symbol has no bars.  Returns the folder of each table.
    """
    symbol, period = symbol.strip().upper(), period.strip().lower()
    if period not in PERIOD_MONTHS:
        raise ValueError(f"unknown period {period!r}; choose one of {', '.join(PERIOD_MONTHS)}")
    bars = require_rows(read_bars(spark, bars_path).where(F.col("symbol") == symbol), f"bars of {symbol}")
    return write_tables(run_periods(bars, [period]), out_root)
