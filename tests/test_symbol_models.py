"""Forests per symbol: kept and loaded forests, walk-forward years, portfolios, depth search and trailing periods."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickwise.operators import dataset, model, strategy
from tickwise.operators.features import MODEL_INPUTS
from tickwise.plans import symbol_queries as sy
from tickwise.plans import tables

FEW_TREES = 8


def made_up_rows(spark, symbols=3, days=260, seed=4):
    """Invented complete rows over five years: ``return_1d`` tells the label nine times in ten."""
    rng = np.random.default_rng(seed)
    dates = np.datetime64("2019-01-01") + np.linspace(0, 5 * 365 - 1, days).astype("timedelta64[D]")
    rows = []
    for s in range(symbols):
        for day in dates:
            inputs = rng.random(len(MODEL_INPUTS))
            up = int((inputs[0] > 0.5) == (rng.random() < 0.9))
            rows.append((f"S{s}", day.astype("datetime64[us]").item(), float(100 + rng.random()), *map(float, inputs), up))
    columns = ", ".join(f"{c} double" for c in MODEL_INPUTS)
    return spark.createDataFrame(rows, f"symbol string, ts timestamp_ntz, close double, {columns}, target int")


@pytest.fixture(scope="module")
def rows(spark):
    return made_up_rows(spark).cache()


def test_no_forest_sees_its_test_year_or_later(spark, rows):
    def scores(df):
        out = model.walk_forward_forests(df.withColumn("year", F.year("ts")), trees=FEW_TREES, keep=["close"]).toPandas()
        return out.sort_values(["symbol", "ts"]).reset_index(drop=True)

    before = scores(rows)
    assert set(before.year) == {2020, 2021, 2022, 2023}
    assert (before.predicted == before.target).mean() > 0.7
    earlier = before.groupby("year").train_rows.first().tolist()
    assert earlier == sorted(earlier) and earlier[0] > 0
    late = F.year("ts") >= 2022
    changed = rows.withColumn("target", F.when(late, 1 - F.col("target")).otherwise(F.col("target")).cast("int"))
    after = scores(changed)
    assert (before.probability[before.year <= 2022] == after.probability[after.year <= 2022]).all()
    assert (before.probability[before.year == 2023] != after.probability[after.year == 2023]).any()


def test_walk_forward_backtest_counts_every_complete_row(spark, odd_dir):
    out = sy.walk_forward_backtest(spark, odd_dir).toPandas()
    done = dataset.training_rows(tables.continuous_features(tables.bars(spark, odd_dir)), ["symbol"])
    counts = done.groupBy("symbol", F.year("ts").alias("year")).count().toPandas().sort_values(["symbol", "year"])
    counts["earlier"] = counts.groupby("symbol")["count"].cumsum() - counts["count"]
    want = {(r.symbol, r.year): (r.earlier, r["count"]) for _, r in counts.iterrows() if r.earlier}
    assert {(r.symbol, r.year): (r.train_rows, r.test_rows) for r in out.itertuples()} == want
    assert out.buy_hold_return_pct[out.test_rows == 1].isna().all() and out.accuracy.between(0, 1).all()


def test_portfolio_by_hand(spark):
    """Two invented symbols; the second joins late and misses a date, and the year ends in between."""
    days = ["2020-12-30", "2020-12-31", "2021-01-04", "2021-01-05"]
    a = [(days[0], 100.0, 0.7), (days[1], 110.0, 0.5), (days[2], 99.0, 0.3), (days[3], 99.0, 0.9)]
    b = [(days[1], 50.0, 0.2), (days[3], 60.0, 0.5)]
    scored = spark.createDataFrame([(s, *r) for s, part in (("A", a), ("B", b)) for r in part], "symbol string, day string, close double, probability double")
    returns = strategy.backtest(scored.withColumn("ts", F.col("day").cast("timestamp_ntz")), ["symbol"])
    out = [tuple(r)[1:] for r in sy.portfolio_values(returns).orderBy("ts").collect()]
    want = [(1, 0.1, 0.1, 11000.0, 11000.0), (1, -0.1, 0.0, 9900.0, 11000.0), (2, 0.1, -0.1, 10890.0, 9900.0)]
    assert np.allclose(out, want)


def test_risk_by_hand(spark):
    moves = [None, 0.5, -0.5, 0.0, 2.0, -0.1]
    rows = [("A", i, m, None if m is None else -m) for i, m in enumerate(moves)]
    r = sy.risk_report(spark.createDataFrame(rows, "symbol string, ts int, market_return double, strategy_return double")).head()
    assert (r.scored_rows, r.hold_underwater_rows, r.strategy_underwater_rows) == (6, 2, 5)
    assert np.isclose(r.hold_drawdown_pct, 50.0) and np.isclose(r.win_rate, 0.5)
    assert np.isclose(r.hold_volatility, np.std(moves[1:], ddof=1)) and r.strategy_drawdown_pct > 100


def test_forecast_covers_every_symbol(spark, odd_dir):
    out = sy.next_day_forecast(spark, odd_dir).toPandas().set_index("symbol")
    last = tables.merged_features(tables.bars(spark, odd_dir)).groupBy("symbol").agg(F.max("ts").alias("ts")).toPandas().set_index("symbol")
    assert out.index.is_unique and out.ts.to_dict() == last.ts.to_dict()
    told = out[out.probability.notna()]
    assert len(told) and (told.train_rows > 0).all() and told.predicted.eq((told.probability > 0.5).astype(int)).all()


def test_store_forests_share_out_all_complete_rows(spark, odd_dir):
    out = sy.store_forest_evaluate(spark, odd_dir).toPandas()
    complete = dataset.training_rows(tables.merged_features(tables.bars(spark, odd_dir)), ["symbol"]).groupBy("symbol").count().toPandas()
    want = {r.symbol: int(r["count"] * 0.8) for _, r in complete.iterrows() if int(r["count"] * 0.8)}
    assert dict(zip(out.symbol, out.train_rows)) == want
    assert (out.tn + out.fp + out.fn + out.tp == out.test_rows).all()


def test_depth_is_chosen_without_test_rows(spark, rows):
    split = dataset.chrono_split(rows, ["symbol"]).cache()
    found = sy.tune_depth(split, depths=(1, 3, 6), trees=FEW_TREES).toPandas()
    assert (found.groupby("symbol").chosen.sum() == 1).all() and len(found) == 9
    assert (found.test_accuracy.notna() == found.chosen).all()
    best = found.sort_values(["cv_mean", "max_depth"], ascending=[False, True]).groupby("symbol").head(1)
    assert best.chosen.all()
    flipped = split.withColumn("target", F.when(F.col("split") == "test", 1 - F.col("target")).otherwise(F.col("target")).cast("int"))
    again = sy.tune_depth(flipped, depths=(1, 3, 6), trees=FEW_TREES).toPandas()
    order = ["symbol", "max_depth"]
    same = ["max_depth", "cv_mean", "cv_std", "chosen"]
    assert found.sort_values(order)[same].reset_index(drop=True).equals(again.sort_values(order)[same].reset_index(drop=True))
