"""Model checks: planted signal, noise, importances and the laws of the forest queries."""

import tracemalloc

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tickwise.functions import forest as learner
from tickwise.functions.forest import fit_forest, predict_proba
from tickwise.operators import model
from tickwise.operators.features import MODEL_INPUTS
from tickwise.plans import model_queries as mq


def auc(y, p):
    order = np.argsort(p, kind="mergesort")
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    pos = y == 1
    return (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())


def test_forest_learns_planted_signal():
    rng = np.random.default_rng(1)
    X = rng.random((2000, 29))
    y = (X[:, 0] > 0.5).astype(int)
    forest = fit_forest(X[:1600], y[:1600])
    p = predict_proba(forest, X[1600:])
    assert auc(y[1600:], p) > 0.9
    assert int(np.argmax(forest.importances)) == 0
    assert abs(forest.importances.sum() - 1) < 1e-9 and (forest.importances >= 0).all()
    assert ((p >= 0) & (p <= 1)).all()


def test_forest_of_any_depth_and_size():
    rng = np.random.default_rng(7)
    X, y = rng.random((200, 5)), rng.integers(0, 2, 200)
    deep = fit_forest(X, y, n_trees=20, max_depth=60)
    assert deep.feature.shape[1] < 400
    assert auc(y, predict_proba(deep, X)) > 0.95
    assert predict_proba(fit_forest(X[:1], y[:1], n_trees=3), X[:2]).tolist() == [y[0], y[0]]


def test_work_on_small_nodes_follows_their_rows_not_the_bins():
    rng = np.random.default_rng(5)
    X, y = rng.random((1000, 29)), rng.integers(0, 2, 1000)
    peaks = []
    for bins in (32, 256):
        tracemalloc.start()
        fit_forest(X, y, n_trees=25, max_bins=bins)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 2 * peaks[0]


def test_both_ways_to_find_splits_agree(monkeypatch):
    rng = np.random.default_rng(6)
    X, y = rng.random((400, 8)).round(2), rng.integers(0, 2, 400)
    mixed = fit_forest(X, y, n_trees=10)

    def by_order(bins, slot, weight, n_bins, w_all, w_up, rest):
        times, up = np.mod(weight, learner.UP), weight >= learner.UP
        mark = 2 * times.astype(np.int64) + up
        marks = np.arange(mark.max() + 1)
        return learner._best_by_order(bins, slot, mark, (marks >> 1) * (1.0 + learner.UP * (marks & 1)), n_bins, w_all, w_up, rest)

    monkeypatch.setattr(learner, "_best_by_histogram", by_order)
    ordered = fit_forest(X, y, n_trees=10)
    assert np.array_equal(mixed.feature, ordered.feature) and np.array_equal(mixed.threshold, ordered.threshold)
    assert np.array_equal(mixed.importances, ordered.importances)


def test_forest_on_noise_is_near_a_coin():
    rng = np.random.default_rng(2)
    X = rng.random((2000, 29))
    y = rng.integers(0, 2, 2000)
    p = predict_proba(fit_forest(X[:1600], y[:1600]), X[1600:])
    assert 0.4 < auc(y[1600:], p) < 0.6


def test_forest_is_repeatable_and_handles_constant_inputs():
    rng = np.random.default_rng(3)
    X = rng.random((300, 5))
    X[:, 2] = 1.0
    y = (X[:, 1] > 0.3).astype(int)
    a = fit_forest(X, y, n_trees=20, max_depth=4, seed=42)
    b = fit_forest(X, y, n_trees=20, max_depth=4, seed=42)
    assert np.array_equal(predict_proba(a, X), predict_proba(b, X))
    assert a.importances[2] == 0.0


def test_forest_without_splits_has_zero_importances():
    X = np.ones((10, 3))
    y = np.array([0, 1] * 5)
    forest = fit_forest(X, y, n_trees=5, max_depth=3)
    assert (forest.importances == 0).all()
    assert np.allclose(predict_proba(forest, X), predict_proba(forest, X)[0])


@pytest.fixture(scope="module")
def predictions(spark, odd_dir):
    return mq.forest_predict(spark, odd_dir).toPandas()


def test_forest_predict_laws(spark, odd_dir, predictions):
    from tickwise.plans import dataset_queries as dq

    assert ((predictions.probability >= 0) & (predictions.probability <= 1)).all()
    assert ((predictions.probability > 0.5).astype(int) == predictions.predicted).all()
    split = dq.chrono_split(spark, odd_dir).toPandas()
    test_keys = set(map(tuple, split[split.split == "test"][["request_id", "ts"]].to_numpy()))
    got = set(map(tuple, predictions[["request_id", "ts"]].to_numpy()))
    trained = set(split[split.split == "train"].request_id)
    assert got == {key for key in test_keys if key[0] in trained}


def test_feature_importance_laws(spark, odd_dir):
    imp = mq.feature_importance(spark, odd_dir).toPandas()
    sums = imp.groupby("request_id").importance.sum()
    assert (((sums - 1).abs() < 1e-9) | (sums == 0)).all() and (sums > 0).mean() > 0.5
    assert (imp.groupby("request_id").size() == 29).all()
    assert (imp.importance >= 0).all()
    first = imp[imp["rank"] == 1].set_index("request_id").importance
    assert (first.values >= imp.groupby("request_id").importance.max().loc[first.index].values - 1e-15).all()


def test_forest_cv_never_trains_on_later_rows(spark, odd_dir):
    from tickwise.plans import dataset_queries as dq

    cv = mq.forest_cv(spark, odd_dir).toPandas()
    folds = dq.expanding_folds(spark, odd_dir).toPandas()
    merged = cv.merge(folds, on=["request_id", "fold"], suffixes=("", "_plan"))
    assert len(merged) == len(cv) == len(folds)
    assert (merged.train_rows == merged.train_rows_plan).all()
    assert (merged.test_rows == merged.test_rows_plan).all()
    assert ((cv.accuracy >= 0) & (cv.accuracy <= 1)).all()


def test_run_prediction_rows(spark, odd_dir):
    out = mq.run_prediction(spark, odd_dir).toPandas()
    assert out.request_id.is_unique
    modelled = out[out.test_accuracy.notna()]
    assert (modelled.train_rows >= 6).all() and (modelled.test_rows > 0).all()
    assert ((modelled.test_accuracy >= 0) & (modelled.test_accuracy <= 1)).all()
    assert (modelled.trades >= 1).all()


def test_forest_backtest_tables(spark, odd_dir):
    table = mq.forest_strategy_table(spark, odd_dir).toPandas()
    assert set(table.signal.unique()) <= {-1, 0, 1}
    cells = mq.forest_confusion_matrix(spark, odd_dir).toPandas()
    assert (cells.groupby("request_id").size() == 4).all()
    curve = mq.forest_roc_curve(spark, odd_dir).toPandas()
    first = curve[curve.point == 0]
    assert first.threshold.isna().all() and (first.fpr == 0).all() and (first.tpr == 0).all()


def test_pooled_forest_figures(spark, odd_dir):
    imp = mq.pooled_feature_importance(spark, odd_dir).toPandas()
    assert len(imp) == 29 and abs(imp.importance.sum() - 1) < 1e-9
    assert list(imp["rank"]) == list(range(1, 30))
    ev = mq.pooled_forest_evaluate(spark, odd_dir).toPandas()
    assert ((ev.accuracy >= 0) & (ev.accuracy <= 1)).all()
    assert (ev.up_rows <= ev.test_rows).all()


def test_pooled_forest_does_not_walk_its_trees_again_at_every_level(spark):
    spread = [((F.col("id") * (7 * i + 3)) % 101).cast("double").alias(c) for i, c in enumerate(MODEL_INPUTS)]
    rows = spark.range(400).select((F.col("id") % 5).alias("request_id"), F.col("id").alias("ts"), *spread)
    rows = rows.withColumn("target", (F.col("return_1d") + F.col("rsi_14") > 100).cast("int"))
    kept = model.fit_pooled_forest(rows, trees=5, depth=4).stages[-1]
    walked = model.fit_pooled(rows, RandomForestClassifier(numTrees=5, maxDepth=4, seed=model.SEED, labelCol="label", featuresCol="features",
                                                           featureSubsetStrategy="sqrt")).stages[-1]
    assert kept.getCacheNodeIds() and not walked.getCacheNodeIds()
    assert [t.toDebugString.split("\n", 1)[1] for t in kept.trees] == [t.toDebugString.split("\n", 1)[1] for t in walked.trees]
