"""Classification metrics over scored rows, per group.

A scored table holds the label (``target``), the predicted class
(``predicted``) and the probability of class 1 (``probability``).  Every
metric is a grouped aggregate on the group keys, so a table of any size
reduces with map-side partial aggregation.  ROC work first aggregates rows
to one row per (group, score), which bounds the window that follows by the
number of distinct scores in a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.windows import div


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def confusion_counts(scored: DataFrame, by: Sequence[str] = ("request_id",),
                     label: str = "target", predicted: str = "predicted") -> DataFrame:
    """tn, fp, fn, tp and the row count per group."""
    y, p = F.col(label), F.col(predicted)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if((y == 0) & (p == 0)).alias("tn"),
        _count_if((y == 0) & (p == 1)).alias("fp"),
        _count_if((y == 1) & (p == 0)).alias("fn"),
        _count_if((y == 1) & (p == 1)).alias("tp"))


def accuracy(scored: DataFrame, by: Sequence[str] = ("request_id",),
             label: str = "target", predicted: str = "predicted") -> DataFrame:
    """Rows, correct predictions and their share per group."""
    return (scored.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("rows"), _count_if(F.col(label) == F.col(predicted)).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("rows")))


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ("request_id",),
                     label: str = "target", predicted: str = "predicted") -> DataFrame:
    """Four rows per group, one per (actual, predicted) cell, empty cells as 0."""
    c = confusion_counts(scored, by, label, predicted)
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).alias("rows_count"))
                      for a, p, n in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return c.select(*by, F.inline(cells))


def _prf(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    precision = F.coalesce(div(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(div(tp, tp + fn), F.lit(0.0))
    f1 = F.coalesce(div(F.lit(2.0) * precision * recall, precision + recall), F.lit(0.0))
    return precision, recall, f1


def classification_report(scored: DataFrame, by: Sequence[str] = ("request_id",),
                          label: str = "target", predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support for 'down', 'up', 'macro avg' and 'weighted avg'.

    Any 0/0 gives 0.  Macro means weigh the classes equally, weighted means by
    their support; both report all rows as support.
    """
    c = confusion_counts(scored, by, label, predicted)
    tn, fp, fn, tp = (F.col(n).cast("double") for n in ("tn", "fp", "fn", "tp"))
    p0, r0, f0 = _prf(tn, fn, fp)
    p1, r1, f1 = _prf(tp, fp, fn)
    s0 = F.col("tn") + F.col("fp")
    s1 = F.col("fn") + F.col("tp")
    n = F.col("rows")
    w0 = div(s0, n)
    w1 = div(s1, n)

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    half = F.lit(0.5)
    rows = F.array(
        row("down", p0, r0, f0, s0),
        row("up", p1, r1, f1, s1),
        row("macro avg", half * (p0 + p1), half * (r0 + r1), half * (f0 + f1), n),
        row("weighted avg", F.coalesce(w0 * p0 + w1 * p1, F.lit(0.0)), F.coalesce(w0 * r0 + w1 * r1, F.lit(0.0)),
            F.coalesce(w0 * f0 + w1 * f1, F.lit(0.0)), n))
    return c.select(*by, F.inline(rows))


def score_counts(scored: DataFrame, by: Sequence[str] = ("request_id",),
                 label: str = "target", score: str = "probability") -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    return (scored.groupBy(*by, score)
            .agg(_count_if(F.col(label) == 1).alias("pos"), _count_if(F.col(label) == 0).alias("neg")))


def roc_auc(scored: DataFrame, by: Sequence[str] = ("request_id",),
            label: str = "target", score: str = "probability") -> DataFrame:
    """Exact area under the ROC curve per group; ties in score count one half.

    AUC is the share of (positive, negative) pairs ranked correctly.  Per
    distinct score it adds ``pos * (negatives below + neg / 2)``; the
    negatives below come from a running sum over the group's distinct scores.
    NULL when a group holds one class only.
    """
    counts = score_counts(scored, by, label, score)
    if by:
        w = Window.partitionBy(*by).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
        below = F.coalesce(F.sum("neg").over(w), F.lit(0))
    else:
        counts, below = _bucketed_negatives_below(counts, score)
    pairs = counts.withColumn("_wins", F.col("pos").cast("double") * (below + F.col("neg") * 0.5))
    agg = pairs.groupBy(*by).agg(F.sum("pos").cast("bigint").alias("positives"),
                                 F.sum("neg").cast("bigint").alias("negatives"),
                                 F.sum("_wins").alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*by, "positives", "negatives", auc.alias("auc"))


POOLED_BUCKETS = 4096


def _bucketed_negatives_below(counts: DataFrame, score: str) -> tuple[DataFrame, Column]:
    """Negatives scoring below each distinct score, without one global window.

    With no group key a running sum over all distinct scores would run in one
    task.  The distinct scores are cut instead into up to ``POOLED_BUCKETS``
    ranges holding about equal numbers of them (approximate quantiles, one
    pass): the running sum runs per bucket, and each bucket adds the
    negatives of all lower buckets, a running sum over the bucket totals,
    whose count is bounded, so they may be broadcast.
    """
    from pyspark.ml.feature import QuantileDiscretizer

    source = counts.withColumn("_score", F.col(score).cast("double"))
    discretizer = QuantileDiscretizer(numBuckets=POOLED_BUCKETS, inputCol="_score", outputCol="_bucket",
                                      relativeError=1.0 / (4 * POOLED_BUCKETS), handleInvalid="keep")
    keyed = discretizer.fit(source).transform(source).drop("_score")
    inside = Window.partitionBy("_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    totals = keyed.groupBy("_bucket").agg(F.sum("neg").alias("_bucket_neg"))
    offsets = totals.select("_bucket", F.coalesce(F.sum("_bucket_neg").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    joined = keyed.join(F.broadcast(offsets), "_bucket")
    below = F.col("_offset") + F.coalesce(F.sum("neg").over(inside), F.lit(0))
    return joined, below


def roc_auc_binned(scored: DataFrame, by: Sequence[str] = ("request_id",), label: str = "target",
                   score: str = "probability", bins: int = 1000) -> DataFrame:
    """Approximate AUC over ``bins`` equal-width score bins.

    Scores are first bucketed, so a group's state is at most ``bins`` rows
    however many rows it scores; pairs inside one bin count one half, so the
    error is at most the share of pairs sharing a bin.
    """
    binned = scored.withColumn("_bin", F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)))
    exact = roc_auc(binned, by, label, "_bin")
    return exact.select(*by, F.col("auc").alias("auc_approx"))


def roc_curve(scored: DataFrame, by: Sequence[str] = ("request_id",),
              label: str = "target", score: str = "probability") -> DataFrame:
    """Thinned ROC curve per group: ``(point, threshold, fpr, tpr)``.

    Thresholds are the distinct scores, descending; a point counts the rows
    scoring at least its threshold.  An inner point whose step in equals its
    step out lies on a straight segment and is dropped.  Point 0 is the
    origin, with a NULL threshold.  One-class groups give no rows.
    """
    counts = score_counts(scored, by, label, score)
    w = Window.partitionBy(*by).orderBy(F.col(score).desc())
    whole = Window.partitionBy(*by)
    cum = counts.withColumns({
        "_tp": F.sum("pos").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_fp": F.sum("neg").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_P": F.sum("pos").over(whole),
        "_N": F.sum("neg").over(whole),
    })
    step_in_tp = F.col("_tp") - F.lag("_tp").over(w)
    step_in_fp = F.col("_fp") - F.lag("_fp").over(w)
    step_out_tp = F.lead("_tp").over(w) - F.col("_tp")
    step_out_fp = F.lead("_fp").over(w) - F.col("_fp")
    inner = F.lag("_tp").over(w).isNotNull() & F.lead("_tp").over(w).isNotNull()
    straight = inner & (step_in_tp == step_out_tp) & (step_in_fp == step_out_fp)
    kept = (cum.where((F.col("_P") > 0) & (F.col("_N") > 0))
            .withColumn("_straight", straight)
            .where(~F.col("_straight"))
            .select(*by, F.col(score).alias("threshold"),
                    (F.col("_fp") / F.col("_N")).alias("fpr"), (F.col("_tp") / F.col("_P")).alias("tpr")))
    origin = (kept.select(*by).distinct()
              .select(*by, F.lit(None).cast("double").alias("threshold"),
                      F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    points = kept.unionByName(origin)
    order = Window.partitionBy(*by).orderBy(F.col("threshold").desc_nulls_first())
    return points.select(*by, (F.row_number().over(order) - 1).cast("int").alias("point"),
                         "threshold", "fpr", "tpr")


def fold_summary(fold_scores: DataFrame, by: Sequence[str] = ("request_id",), score: str = "accuracy") -> DataFrame:
    """Number of folds, mean and population deviation of the fold scores."""
    return fold_scores.groupBy(*by).agg(F.count(F.lit(1)).cast("int").alias("folds"),
                                        F.avg(score).alias("fold_mean"),
                                        F.stddev_pop(score).alias("fold_std"))


def stand_in_scores(features: DataFrame, volume: str = "volume", ts: str = "ts") -> DataFrame:
    """Deterministic stand-in probabilities for checking metric and strategy code.

    ``probability = ((volume * 37 + day_of_month * 11) % 101) / 100`` hits 0.4,
    0.5 and 0.6 exactly and produces many ties; ``predicted`` is 1 above 0.5.
    """
    p = ((F.col(volume) * 37 + F.dayofmonth(ts) * 11) % 101).cast("double") / 100.0
    return features.withColumn("probability", p).withColumn(
        "predicted", F.when(F.col("probability") > 0.5, 1).otherwise(0))
