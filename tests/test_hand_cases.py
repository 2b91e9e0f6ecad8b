"""Hand-worked cases for the feature, split, metric and strategy operators."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickwise.functions.windows import BlockSums, add_ewm, add_positions, rolling_mean, rolling_std, series_window
from tickwise.operators import dataset, metrics, strategy
from tickwise.operators.features import add_features
from tickwise.sources.bars import series_bars

SCHEMA = "request_id bigint, symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint"


def bars(spark, closes, highs=None, lows=None, volumes=None, rid=1, start=dt.datetime(2024, 1, 1)):
    def num(v):
        return None if v is None else float(v)

    rows = []
    for i, c in enumerate(closes):
        c = num(c)
        h = num(highs[i]) if highs else c
        lo = num(lows[i]) if lows else c
        v = volumes[i] if volumes else 100
        rows.append((rid, f"S{rid}", start + dt.timedelta(days=i), c, h, lo, c, v))
    return spark.createDataFrame(rows, SCHEMA)


def col(df, name):
    return [r[name] for r in df.orderBy("ts").collect()]


def close_to(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_short_series_returns_volume_and_range(spark):
    df = bars(spark, [100, 110, 99, 99, 108.9], highs=[101, 112, 108, 100, 110], lows=[99, 104, 98, 97, 105],
              volumes=[10, 20, 0, 0, 30])
    f = add_features(series_bars(df), ["request_id"])
    assert all(close_to(a, b) for a, b in zip(col(f, "return_1d"), [None, 0.1, -0.1, 0.0, 0.1]))
    assert all(close_to(a, b) for a, b in zip(col(f, "volume_change"), [None, 1.0, -1.0, None, None]))
    assert col(f, "day_of_week") == [0, 1, 2, 3, 4]
    assert col(f, "target") == [1, 0, 0, 1, 0]


def test_rsi_and_atr_with_three_row_windows(spark):
    from tickwise.functions.windows import rolling_mean, series_window

    df = series_bars(bars(spark, [100, 110, 99, 99, 108.9], highs=[101, 112, 108, 100, 110],
                          lows=[99, 104, 98, 97, 105]))
    w = series_window(["request_id"])
    from tickwise.operators.features import true_range
    d = df.withColumn("tr", true_range("high", "low", "close", w)).withColumn(
        "delta", F.coalesce(F.col("close") - F.lag("close").over(w), F.lit(0.0)))
    d = d.withColumns({"atr": rolling_mean("tr", 3, w),
                       "g": rolling_mean(F.greatest("delta", F.lit(0.0)), 3, w),
                       "l": rolling_mean(F.greatest(-F.col("delta"), F.lit(0.0)), 3, w)})
    d = d.withColumn("rsi", 100 * F.try_divide(F.col("g"), F.col("g") + F.col("l")))
    assert col(d, "tr") == [2, 12, 12, 3, 11]
    assert all(close_to(a, b) for a, b in zip(col(d, "atr"), [None, None, 8.666667, 9, 8.666667]))
    assert all(close_to(a, b) for a, b in zip(col(d, "rsi"), [None, None, 47.619048, 47.619048, 47.368421]))


def test_ramp_and_flat_shapes(spark):
    ramp = add_features(series_bars(bars(spark, [float(i) for i in range(1, 61)])), ["request_id"])
    rsi = col(ramp, "rsi_14")
    assert rsi[12] is None and all(v == 100.0 for v in rsi[13:])
    cross = col(ramp, "ma5_ma20_cross")
    assert cross[:19] == [0] * 19 and set(cross[19:]) == {1}
    assert close_to(col(ramp, "bb_middle")[19], 10.5) and close_to(col(ramp, "bb_position")[19], 0.901448)
    assert dataset.training_rows(ramp).count() == 11

    flat = add_features(series_bars(bars(spark, [0.1] * 60, rid=2)), ["request_id"])
    assert set(col(flat, "rsi_14")) == {None} and set(col(flat, "bb_position")) == {None}
    assert set(col(flat, "ma5_ma20_cross")) == {0} and set(col(flat, "ma20_ma50_cross")) == {0}
    assert dataset.training_rows(flat).count() == 0

    short = add_features(series_bars(bars(spark, [float(i) for i in range(1, 50)], rid=3)), ["request_id"])
    assert dataset.training_rows(short).count() == 0


def test_missing_close_gives_null_returns(spark):
    for middle in (None, float("nan")):
        f = add_features(series_bars(bars(spark, [1.0, middle, 2.0])), ["request_id"])
        assert col(f, "return_1d") == [None, None, None]
        assert col(f, "target") == [0, 0, 0]


def test_series_do_not_affect_each_other(spark):
    ramp = bars(spark, [float(i) for i in range(1, 61)], rid=1)
    flat = bars(spark, [0.1] * 60, rid=2)
    together = add_features(series_bars(ramp.union(flat).repartition(3)), ["request_id"])
    alone = add_features(series_bars(ramp), ["request_id"])
    a = together.where("request_id = 1").orderBy("ts").collect()
    b = alone.orderBy("ts").collect()
    assert a == b


def test_ewm_span_three(spark):
    for values, expected in (([1.0, 2.0, 3.0], [1, 1.666667, 2.428571]), ([None, 1.0, None, 3.0], [None, 1, 1, 2.6])):
        df = add_positions(bars(spark, values), ["request_id"])
        out = add_ewm(df, [("close", 3, "e")], ["request_id"])
        assert all(close_to(a, b) for a, b in zip(col(out, "e"), expected))


def test_ewm_long_series_matches_recursion(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    values = list(100 + np.cumsum(rng.normal(size=6000)))
    values = [None if i % 37 == 5 else float(v) for i, v in enumerate(values)]
    df = add_positions(bars(spark, values), ["request_id"])
    got = col(add_ewm(df, [("close", 9, "e9"), ("close", 26, "e26")], ["request_id"]), "e26")
    b = 1 - 2 / 27
    num = den = 0.0
    for v, g in zip(values, got):
        num = (0.0 if v is None else v) + b * num
        den = (0.0 if v is None else 1.0) + b * den
        assert close_to(g, num / den, 1e-11)


def test_splits(spark):
    rows = spark.range(703).select(F.lit(1).alias("request_id"),
                                   (F.timestamp_seconds(F.col("id") * 86400)).cast("timestamp_ntz").alias("ts"))
    split = dataset.chrono_split(rows)
    assert split.where("split = 'train'").count() == 562
    rows90 = rows.where("ts < timestamp_ntz'1970-04-01'")
    assert rows90.count() == 90
    assert dataset.chrono_split(rows90, test_size=0.3).where("split = 'train'").count() == 62
    rows562 = rows.where(F.col("ts") < F.lit(dt.datetime(1970, 1, 1) + dt.timedelta(days=562)))
    all_train = dataset.chrono_split(rows562, test_size=0.0)
    folds = dataset.expanding_folds(all_train).orderBy("fold").collect()
    assert [f["train_rows"] + 1 for f in folds] == [98, 191, 284, 377, 470]
    assert {f["test_rows"] for f in folds} == {93}


def test_fold_summary(spark):
    scores = spark.createDataFrame([(1, i, a) for i, a in enumerate([0.5, 0.6, 0.4, 0.55, 0.45])],
                                   "request_id int, fold int, accuracy double")
    r = metrics.fold_summary(scores).collect()[0]
    assert r["folds"] == 5 and close_to(r["fold_mean"], 0.5) and close_to(r["fold_std"], 0.070711)


def scored_example(spark):
    t = [1, 0, 1, 1, 0, 1, 0, 0, 0, 0]
    p = [0.9, 0.7, 0.7, 0.6, 0.55, 0.5, 0.4, 0.3, 0.2, 0.1]
    rows = [(1, i, t[i], p[i], 1 if i < 5 else 0) for i in range(10)]
    return spark.createDataFrame(rows, "request_id int, i int, target int, probability double, predicted int")


def test_metrics_hand_case(spark):
    s = scored_example(spark)
    c = metrics.confusion_counts(s).collect()[0]
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (4, 2, 1, 3)
    assert close_to(metrics.accuracy(s).collect()[0]["accuracy"], 0.7)
    assert close_to(metrics.roc_auc(s).collect()[0]["auc"], 41 / 48)
    assert close_to(metrics.roc_auc_binned(s).collect()[0]["auc_approx"], 41 / 48, 0.005)
    curve = metrics.roc_curve(s).orderBy("point").collect()
    assert [r["threshold"] for r in curve] == [None, 0.9, 0.7, 0.6, 0.55, 0.5, 0.1]
    report = {r["label"]: r for r in metrics.classification_report(s).collect()}
    expect = {"down": (0.8, 2 / 3, 8 / 11, 6), "up": (0.6, 0.75, 2 / 3, 4),
              "macro avg": (0.7, 17 / 24, 23 / 33, 10), "weighted avg": (0.72, 0.7, 116 / 165, 10)}
    for label, (p, r, f, n) in expect.items():
        row = report[label]
        assert close_to(row["precision"], p) and close_to(row["recall"], r) and close_to(row["f1"], f)
        assert row["support"] == n


def test_one_class_auc_is_null(spark):
    s = spark.createDataFrame([(1, 1, 0.3), (1, 1, 0.6)], "request_id int, target int, probability double")
    assert metrics.roc_auc(s).collect()[0]["auc"] is None
    assert metrics.roc_curve(s).count() == 0


def test_strategy_hand_case(spark):
    closes = [100, 110, 99, 99, 108.9]
    probs = [0.7, 0.3, 0.6, 0.4, 0.9]
    rows = [(1, dt.datetime(2024, 1, 1 + i), float(c), p) for i, (c, p) in enumerate(zip(closes, probs))]
    s = spark.createDataFrame(rows, "request_id int, ts timestamp_ntz, close double, probability double")
    bt = strategy.backtest(s)
    assert col(bt, "signal") == [1, -1, 0, 0, 1]
    assert all(close_to(a, b) for a, b in zip(col(bt, "strategy_return"), [None, 0.1, 0.1, 0, 0]))
    assert all(close_to(a, b) for a, b in zip(col(bt, "market_value"), [None, 11000, 9900, 9900, 10890]))
    assert all(close_to(a, b) for a, b in zip(col(bt, "strategy_value"), [10000, 11000, 12100, 12100, 12100]))
    summary = strategy.strategy_summary(bt).collect()[0]
    assert close_to(summary["strategy_return_pct"], 21) and close_to(summary["buy_hold_return_pct"], 8.9)
    assert close_to(summary["difference"], 12.1)
    assert strategy.trade_count(bt).collect()[0]["trades"] == 4
    short = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 100.0, 0.1), (1, dt.datetime(2024, 1, 2), 250.0, 0.1)],
                                  "request_id int, ts timestamp_ntz, close double, probability double")
    assert close_to(col(strategy.backtest(short), "strategy_value")[-1], -5000)


@pytest.mark.parametrize("later", [1000.0, 0.0001])
def test_later_bars_leave_earlier_features_alone(spark, later):
    base = [100 + (i % 7) * 0.5 for i in range(80)]
    a = add_features(series_bars(bars(spark, base)), ["request_id"]).drop("future_return", "target")
    b = add_features(series_bars(bars(spark, base + [later] * 5)), ["request_id"]).drop("future_return", "target")
    head_a = a.orderBy("ts").collect()[:79]
    head_b = b.orderBy("ts").collect()[:79]
    assert head_a == head_b


def test_key_conflicts_find_rows_that_are_not_copies(spark):
    from tickwise.sources.bars import key_conflicts

    day = dt.datetime(2024, 1, 1)
    rows = [(1, day, 1.0), (1, day, 1.0),
            (1, day + dt.timedelta(days=1), 1.0), (1, day + dt.timedelta(days=1), 2.0),
            (1, day + dt.timedelta(days=2), float("nan")), (1, day + dt.timedelta(days=2), float("nan"))]
    df = spark.createDataFrame(rows, "request_id int, ts timestamp_ntz, close double")
    found = key_conflicts(df).collect()
    assert [(r["ts"], r["variants"], r["rows"]) for r in found] == [(day + dt.timedelta(days=1), 2, 2)]


def test_pooled_auc_matches_grouped_auc(spark):
    import random

    rng = random.Random(3)
    rows = [(1, rng.randint(0, 1), round(rng.random(), 3)) for _ in range(3000)]
    rows += [(1, 1, 1.0), (1, 0, 0.0), (1, 1, -0.5), (1, 0, 2.0)]
    s = spark.createDataFrame(rows, "request_id int, target int, probability double")
    grouped = metrics.roc_auc(s).collect()[0]
    pooled = metrics.roc_auc(s, by=[]).collect()[0]
    assert close_to(grouped["auc"], pooled["auc"], 1e-12)
    assert (grouped["positives"], grouped["negatives"]) == (pooled["positives"], pooled["negatives"])


def test_block_sums_equal_sliding_frames(spark):
    # Equal values, a jump far away from them, a gap and small moves on a high level, all made up for this test.
    closes = [7.1] * 24 + [1e6, None] + [1e6 + i % 3 / 7 for i in range(25)]
    w = series_window(["request_id"])
    sums = BlockSums("close", 5, [10], spreads=[5, 20])
    df = bars(spark, closes).withColumns(sums.rows(w)).withColumns(sums.blocks()).withColumns(sums.earlier_blocks(w))
    df = df.select("ts", sums.mean(10).alias("m"), rolling_mean("close", 10, w).alias("m_slid"),
                   *[c for n in (5, 20) for c in (sums.std(n).alias(f"s{n}"), rolling_std("close", n, w).alias(f"s{n}_slid"))])
    for name in ("m", "s5", "s20"):
        found, slid = col(df, name), col(df, f"{name}_slid")
        assert all(close_to(a, b, 1e-9) for a, b in zip(found, slid)), list(zip(found, slid))
    assert col(df, "s20")[19:24] == [0.0] * 5 and col(df, "s20")[18] is None
    with pytest.raises(ValueError, match="multiples"):
        BlockSums("close", 5, [14])
