"""Direction models: one forest per series, or one pooled MLlib forest.

Per-series models: the training rows are grouped by the series key (one
download, one symbol, one symbol and period) and each group trains its own
forest in an ``applyInPandas`` task (see ``tickwise.functions.forest``).  A
group is one series' complete rows, bounded by its calendar.  One pass
returns, in long form, the test rows' probabilities, the five expanding-fold
accuracies and the feature importances; callers split them by ``kind``.  Seeds
are fixed, so a task that is run again after a lost executor returns the same
rows.

Pooled model: ``RandomForestClassifier`` from MLlib on the train rows of all
series, which scales with rows rather than with series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.forest import fit_forest, predict_proba
from tickwise.operators.dataset import DEFAULT_FOLDS
from tickwise.operators.features import MODEL_INPUTS
from tickwise.session import ship_package
from tickwise.sources.bars import UNKNOWN_BYTES, estimated_bytes, series_partitions

SEED = 42
DEFAULT_TREES = 100
DEFAULT_DEPTH = 10
POOLED_PARTITION_BYTES = 64 * 1024 * 1024
POOLED_NODE_MEMORY_MB = 1024                  # of the tree nodes split in one pass; more memory, fewer passes
TRAINING_PARTITION_BYTES = 4 * 1024 * 1024    # of rows to learn from: some 20 forests of a few years each

RESULT_FIELDS = [
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("predicted", T.IntegerType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()),
]


def training_partitions(rows: DataFrame) -> int:
    """Tasks to train forests in: as many as the size of the data asks for, and four per core at least.

    Training costs far more CPU per byte than other work.  ``rows`` should
    come straight from stored or windowed series; the size of a join is not
    known beforehand, so callers pass the count that they found before it.
    """
    return max(4 * rows.sparkSession.sparkContext.defaultParallelism, series_partitions(rows, TRAINING_PARTITION_BYTES))


def apply_per_series(rows: DataFrame, by: Sequence[str], columns: Sequence[str], work: Callable[[pd.DataFrame], pd.DataFrame],
                     schema: T.StructType, partitions: int | None = None) -> DataFrame:
    """Hand each series, in time order, to ``work`` in a task; a series never splits across tasks."""
    ship_package(rows.sparkSession)
    spread = rows.select(*by, *columns).repartition(partitions or training_partitions(rows), *by)
    return spread.groupBy(*by).applyInPandas(lambda pdf: work(pdf.sort_values("ts", kind="mergesort")), schema)


def series_schema(rows: DataFrame, by: Sequence[str], fields: Sequence[T.StructField]) -> T.StructType:
    """The series key as ``rows`` has it, then ``fields``."""
    return T.StructType([T.StructField(c, rows.schema[c].dataType) for c in by] + list(fields))


class _Rows:
    """Column lists of the long result, filled kind by kind."""

    def __init__(self, fields: Sequence[str]) -> None:
        self.data: dict[str, list] = {f: [] for f in fields}

    def add(self, kind: str, n: int, **cols) -> None:
        for field, values in self.data.items():
            if field == "kind":
                values.extend([kind] * n)
            else:
                values.extend(cols.get(field, [None] * n))

    def frame(self) -> pd.DataFrame:
        return pd.DataFrame({f: pd.Series(v, dtype=object) for f, v in self.data.items()})


def _fit_group(pdf: pd.DataFrame, by: Sequence[str], fields: Sequence[str], inputs: Sequence[str], folds: int, with_cv: bool,
               with_test: bool, with_importance: bool, min_train_rows: int) -> pd.DataFrame:
    keys = {c: pdf[c].iloc[0] for c in by}
    trees = int(pdf["n_estimators"].iloc[0])
    depth = int(pdf["max_depth"].iloc[0])
    X = pdf[list(inputs)].to_numpy(dtype=float)
    y = pdf["target"].to_numpy(dtype=int)
    train = (pdf["split"] == "train").to_numpy()
    m = int(train.sum())
    out = _Rows(fields)

    def add(kind: str, n: int, **cols) -> None:
        out.add(kind, n, **{c: [v] * n for c, v in keys.items()}, **cols)

    if m < min_train_rows:
        return out.frame()
    if with_test or with_importance:
        forest = fit_forest(X[train], y[train], trees, depth, SEED)
    if with_test:
        p = predict_proba(forest, X[~train])
        test = pdf.loc[~train]
        add("prediction", len(test), ts=list(test["ts"]), target=[int(v) for v in y[~train]],
            probability=[float(v) for v in p], predicted=[int(v) for v in (p > 0.5)])
    if with_importance:
        add("importance", len(inputs), feature=list(inputs), importance=[float(v) for v in forest.importances])
    size = m // (folds + 1)
    if with_cv and size:
        accs, trains = [], []
        for i in range(folds):
            first = m - (folds - i) * size
            fold_model = fit_forest(X[:first], y[:first], trees, depth, SEED)
            fp = predict_proba(fold_model, X[first:first + size])
            accs.append(float(((fp > 0.5).astype(int) == y[first:first + size]).mean()))
            trains.append(first)
        add("fold", folds, fold=list(range(folds)), train_rows=trains, test_rows=[size] * folds, accuracy=accs)
    return out.frame()


def fit_series_forests(rows: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, folds: int = DEFAULT_FOLDS,
                       with_cv: bool = True, with_importance: bool = True, min_train_rows: int = 1,
                       by: Sequence[str] = ("request_id",), with_test: bool = True, partitions: int | None = None) -> DataFrame:
    """Train one forest per series on its train rows and score its test rows.

    ``rows`` holds the series key ``by``, ``ts``, the inputs, ``target``,
    ``split`` ('train'/'test'), ``n_estimators`` and ``max_depth``.  Series
    with fewer than ``min_train_rows`` train rows give nothing, and those with
    at most ``folds`` have no folds.  Returns rows of one ``kind`` each,
    'prediction', 'fold' or 'importance', with the columns of that kind filled.
    """
    schema = series_schema(rows, by, [T.StructField("kind", T.StringType()), *RESULT_FIELDS])
    by, names = list(by), schema.fieldNames()

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_group(pdf, by, names, inputs, folds, with_cv, with_test, with_importance, max(min_train_rows, 1))

    columns = [c for c in ("ts", *inputs, "target", "split", "n_estimators", "max_depth") if c not in by]
    return apply_per_series(rows, by, columns, fit, schema, partitions)


def walk_forward_forests(rows: DataFrame, by: Sequence[str] = ("symbol",), step: str = "year", inputs: Sequence[str] = MODEL_INPUTS,
                         trees: int = DEFAULT_TREES, depth: int = DEFAULT_DEPTH, keep: Sequence[str] = (),
                         partitions: int | None = None) -> DataFrame:
    """Score every step of a series with a forest that has learned from all earlier steps only.

    Each series is held once by one task, which trains on its growing start;
    no row is copied into later steps.  The first step has nothing to learn
    from and is not scored.  Columns in ``keep`` are handed through.
    """
    by = list(by)
    schema = series_schema(rows, by, [T.StructField("ts", T.TimestampNTZType()), T.StructField(step, T.IntegerType()),
                                      *[rows.schema[c] for c in keep],
                                      T.StructField("train_rows", T.LongType()), T.StructField("target", T.IntegerType()),
                                      T.StructField("probability", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        X, y, at = pdf[list(inputs)].to_numpy(dtype=float), pdf["target"].to_numpy(dtype=int), pdf[step].to_numpy(dtype=int)
        parts = [pdf.iloc[:0].assign(train_rows=0, probability=0.0)]
        for value in np.unique(at)[1:].tolist():
            first, end = np.searchsorted(at, [value, value + 1])
            forest = fit_forest(X[:first], y[:first], trees, depth, SEED)
            parts.append(pdf.iloc[first:end].assign(train_rows=first, probability=predict_proba(forest, X[first:end])))
        out = pd.concat(parts) if len(parts) > 1 else parts[0]
        return out.assign(predicted=(out["probability"] > 0.5).astype(int))[schema.fieldNames()]

    return apply_per_series(rows, by, ["ts", step, *inputs, "target", *keep], walk, schema, partitions)


def predictions(results: DataFrame, by: Sequence[str] = ("request_id",)) -> DataFrame:
    return results.where(F.col("kind") == "prediction").select(*by, "ts", "target", "probability", "predicted")


def fold_scores(results: DataFrame, by: Sequence[str] = ("request_id",)) -> DataFrame:
    return results.where(F.col("kind") == "fold").select(*by, "fold", "train_rows", "test_rows", "accuracy")


def importances(results: DataFrame, by: Sequence[str] = ("request_id",)) -> DataFrame:
    """Importances with their rank per series (descending, ties by name)."""
    imp = results.where(F.col("kind") == "importance").select(*by, "feature", "importance")
    w = Window.partitionBy(*by).orderBy(F.col("importance").desc(), F.col("feature"))
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))


def importance_consensus(ranked: DataFrame) -> DataFrame:
    """Mean importance of each input across downloads, ranked."""
    g = ranked.groupBy("feature").agg(F.count_distinct("request_id").alias("series"),
                                      F.avg("importance").alias("mean_importance"))
    w = Window.orderBy(F.col("mean_importance").desc(), F.col("feature"))
    return g.select("feature", F.col("series").cast("bigint"), "mean_importance",
                    F.row_number().over(w).cast("int").alias("rank"))


def fit_pooled(train: DataFrame, classifier, inputs: Sequence[str] = MODEL_INPUTS, by: Sequence[str] = ("request_id",)):
    """An MLlib classifier (label ``label``, inputs ``features``) fitted on the train rows of all series.

    Rows are hash-partitioned to a count that follows their size (at least
    one partition per core; MLlib passes over the data many times, so many
    tiny partitions cost more than they give) and sorted inside
    partitions, so that the same seed gives the same model on every run.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    rows = train.select(*inputs, F.col("target").cast("double").alias("label"), *by, "ts")
    size = estimated_bytes(rows)
    n = max(train.sparkSession.sparkContext.defaultParallelism, -(-size // POOLED_PARTITION_BYTES) if size < UNKNOWN_BYTES else 0)
    stable = rows.repartition(int(n), *by).sortWithinPartitions(*by, "ts")
    assembler = VectorAssembler(inputCols=[c for c in inputs], outputCol="features")
    return Pipeline(stages=[assembler, classifier]).fit(stable)


def fit_pooled_forest(train: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, trees: int = DEFAULT_TREES,
                      depth: int = DEFAULT_DEPTH, seed: int = SEED, by: Sequence[str] = ("request_id",)):
    """One MLlib forest on the train rows of all series.

    Rows keep the node that they reached in every tree, so no level walks
    the trees from their roots again; the forest is the same.
    """
    from pyspark.ml.classification import RandomForestClassifier

    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="label",
                                    featuresCol="features", featureSubsetStrategy="sqrt", maxMemoryInMB=POOLED_NODE_MEMORY_MB,
                                    cacheNodeIds=True, checkpointInterval=-1)
    return fit_pooled(train, forest, inputs, by)


def add_probability(model, rows: DataFrame, name: str = "probability") -> DataFrame:
    """``rows`` with a pooled model's probability of an up move; 0 from a model that has learned no up move."""
    from pyspark.ml.functions import vector_to_array

    up = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return model.transform(rows).select(*rows.columns, up.alias(name))


def score_pooled(model, rows: DataFrame, by: Sequence[str] = ("request_id",)) -> DataFrame:
    """Probability of an up move and the predicted class from a pooled model."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select(*by, "ts", "target", p.alias("probability"),
                         F.when(p > 0.5, 1).otherwise(0).alias("predicted"))


def pooled_importances(model, inputs: Sequence[str] = MODEL_INPUTS) -> list[tuple[str, float]]:
    values = model.stages[-1].featureImportances.toArray()
    return [(name, float(v)) for name, v in zip(inputs, np.asarray(values))]
