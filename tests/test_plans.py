"""Plan checks: the feature table shuffles once, stays in the JVM and prunes its scan."""

import re

from tickwise.plans import bar_queries as bq
from tickwise.plans import feature_queries as fq
from tickwise.plans import scoring_queries as sq


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_shuffles_copies_then_series_and_stays_in_the_jvm(spark, small_dir):
    plan = plan_text(fq.feature_table(spark, small_dir))
    assert plan.count("Exchange") == 2, plan
    assert "partial_first" in plan, plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_no_feature_adds_up_a_sliding_frame_for_every_row(spark, small_dir):
    plan = plan_text(fq.feature_table(spark, small_dir))
    assert not re.search(r"RowFrame, -\d+, currentrow", plan), plan


def test_work_on_single_bars_shuffles_once(spark, small_dir):
    for query in (fq.high_low_range, fq.calendar_features):
        plan = plan_text(query(spark, small_dir))
        assert plan.count("Exchange") == 1 and "Window" not in plan, plan
    assert "REPARTITION" not in plan_text(bq.price_lookup(spark, small_dir))


def test_copies_collapse_by_hash_and_the_leaderboard_scans_once(spark, small_dir):
    assert "SortAggregate" not in plan_text(fq.feature_table(spark, small_dir))
    assert plan_text(sq.strategy_leaderboard(spark, small_dir)).count("FileScan") == 1


def test_strategy_table_reuses_the_series_shuffle(spark, small_dir):
    plan = plan_text(sq.strategy_table(spark, small_dir))
    assert plan.count("Exchange") == 2, plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(fq.close_diff(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line][0]
    assert "ReadSchema: struct<request_id:bigint,ts:timestamp_ntz,close:double>" in scan, scan


def test_store_merge_aggregates_partially_before_its_shuffle(spark, small_dir):
    plan = plan_text(bq.bar_store_merge(spark, small_dir))
    assert "partial_" in plan


def test_lookback_filter_reaches_the_scan(spark, small_dir):
    import datetime as dt

    from tickwise.plans import tables
    from tickwise.sources import lookback_bars, require_rows

    bars = tables.bars(spark, small_dir)
    symbol = bars.select("symbol").first()[0]
    picked = lookback_bars(bars, [symbol], months=12, as_of=dt.date(2025, 6, 30))
    plan = plan_text(picked)
    pushed = plan[plan.index("PushedFilters: ["):]
    assert ("EqualTo(symbol" in pushed or "In(symbol" in pushed) and "LessThan(ts" in pushed, plan
    rows = picked.collect()
    assert all(r["symbol"] == symbol for r in rows)
    assert all(dt.datetime(2024, 7, 1) <= r["ts"] < dt.datetime(2025, 7, 1) for r in rows)
    empty = lookback_bars(bars, ["NO-SUCH-SYMBOL"])
    try:
        require_rows(empty)
        raised = False
    except ValueError:
        raised = True
    assert raised


def test_partitions_never_fall_as_the_input_grows(spark, monkeypatch):
    from tickwise.sources import bars

    counts = []
    for size in (10 ** 9, 10 ** 11, 10 ** 12, 16 * 10 ** 12, 17 * 10 ** 12, 10 ** 14):
        monkeypatch.setattr(bars, "estimated_bytes", lambda df, size=size: size)
        counts.append(bars.series_partitions(spark.range(1)))
    assert counts == sorted(counts) and 10 ** 14 / counts[-1] < 2 ** 28
