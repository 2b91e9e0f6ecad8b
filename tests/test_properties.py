"""Properties: input order and partitioning do not matter; window primitives match brute force."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwise.functions.windows import (
    add_ewm,
    add_positions,
    cumulative_product,
    pct_change,
    rolling_mean,
    rolling_std,
    series_window,
)
from tickwise.operators.features import feature_table
from tickwise.plans import tables
from tickwise.sources.bars import series_bars


def test_order_and_partitioning_do_not_change_features(spark, odd_dir):
    bars = tables.bars(spark, odd_dir)
    a = feature_table(series_bars(bars)).orderBy("request_id", "ts").collect()
    shuffled = bars.orderBy(F.rand(11)).repartition(7)
    b = feature_table(series_bars(shuffled)).orderBy("request_id", "ts").collect()
    assert a == b


def _mean(window):
    return None if any(v is None for v in window) else sum(window) / len(window)


def _std(window):
    if any(v is None for v in window):
        return None
    m = sum(window) / len(window)
    return math.sqrt(sum((v - m) ** 2 for v in window) / (len(window) - 1))


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


values = st.lists(st.one_of(st.none(), st.floats(min_value=0.5, max_value=500, allow_nan=False)),
                  min_size=1, max_size=70)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_window_primitives_match_brute_force(spark, xs):
    rows = [(1, dt.datetime(2020, 1, 1) + dt.timedelta(days=i), x) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, x double")
    w = series_window(["k"])
    df = add_positions(df, ["k"]).withColumns({
        "m5": rolling_mean("x", 5, w), "s5": rolling_std("x", 5, w), "r": pct_change("x", w)})
    df = df.withColumn("g", cumulative_product(F.lit(1.0) + F.col("r"), w))
    df = add_ewm(df, [("x", 4, "e4")], ["k"])
    got = df.orderBy("ts").collect()
    b = 1 - 2 / 5
    num = den = 0.0
    growth = 1.0
    last = None
    for i, row in enumerate(got):
        win = xs[i - 4:i + 1] if i >= 4 else None
        assert _close(row["m5"], _mean(win) if win else None)
        assert _close(row["s5"], _std(win) if win else None, 1e-7)
        prev = xs[i - 1] if i else None
        r = xs[i] / prev - 1 if (i and xs[i] is not None and prev not in (None, 0)) else None
        assert _close(row["r"], r)
        if r is not None:
            growth *= 1 + r
        assert _close(row["g"], growth if r is not None else None)
        num = (0.0 if xs[i] is None else xs[i]) + b * num
        den = (0.0 if xs[i] is None else 1.0) + b * den
        if xs[i] is not None:
            last = num / den
        assert _close(row["e4"], last, 1e-9)
