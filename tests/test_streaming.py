"""Streaming jobs: shuffled batches, repeats in later batches and a restart give the batch result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_frames_match
from tickwise.plans import bar_queries as bq
from tickwise.plans import feature_queries as fq
from tickwise.plans import tables
from tickwise.streaming import jobs


def _land(folders, upto, target):
    os.makedirs(target, exist_ok=True)
    for i, staged in enumerate(folders[:upto]):
        for name in os.listdir(staged):
            if name.endswith(".parquet"):
                dest = os.path.join(target, f"batch{i}-{name}")
                if not os.path.exists(dest):
                    os.link(os.path.join(staged, name), dest)


def test_ingest_with_restart_matches_batch(spark, odd_dir, landing):
    root, folders = landing
    run = tempfile.mkdtemp(prefix="tickwise-ingest-")
    inbox = os.path.join(run, "inbox")
    _land(folders, 2, inbox)
    args = (inbox, f"{run}/clean", f"{run}/quarantine", f"{run}/ckpt")
    jobs.start_bar_ingest(spark, *args, max_files=1).awaitTermination()
    _land(folders, len(folders), inbox)
    jobs.start_bar_ingest(spark, *args, max_files=1).awaitTermination()
    clean = jobs.read_clean(spark, f"{run}/clean").toPandas()
    quarantine = jobs.read_quarantine(spark, f"{run}/quarantine").toPandas()
    assert_frames_match(clean, bq.bar_ingest(spark, odd_dir).toPandas(), ["request_id", "ts"])
    assert_frames_match(quarantine, bq.bar_quarantine(spark, odd_dir).toPandas(), ["request_id", "ts"])


def test_latest_indicators_stream_matches_batch(spark, odd_dir, landing):
    root, folders = landing
    run = tempfile.mkdtemp(prefix="tickwise-latest-")
    inbox = os.path.join(run, "inbox")
    _land(folders, len(folders), inbox)
    jobs.start_latest_indicators(spark, inbox, f"{run}/latest", f"{run}/ckpt", max_files=1).awaitTermination()
    got = jobs.read_latest_indicators(spark, f"{run}/latest").toPandas()
    assert_frames_match(got, fq.latest_indicators(spark, odd_dir).toPandas(), ["request_id"], rel=1e-9, abs_tol=1e-9)


def test_request_intake_stream_matches_batch(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="tickwise-intake-")
    inbox = os.path.join(run, "inbox")
    log = tables.requests(spark, odd_dir)
    log.union(log.limit(5)).repartition(3).write.parquet(inbox)
    jobs.start_request_intake(spark, inbox, tables.instruments(spark, odd_dir), f"{run}/acc", f"{run}/rej",
                              f"{run}/ckpt", max_files=1).awaitTermination()
    got = jobs.read_validated(spark, f"{run}/acc", f"{run}/rej").toPandas()
    assert_frames_match(got, bq.request_validation(spark, odd_dir).toPandas(), ["request_id"])


def test_latest_indicators_stream_restart_keeps_state(spark, odd_dir, landing):
    root, folders = landing
    run = tempfile.mkdtemp(prefix="tickwise-latest-restart-")
    inbox = os.path.join(run, "inbox")
    _land(folders, 2, inbox)
    args = (inbox, f"{run}/latest", f"{run}/ckpt")
    jobs.start_latest_indicators(spark, *args, max_files=1).awaitTermination()
    _land(folders, len(folders), inbox)
    jobs.start_latest_indicators(spark, *args, max_files=1).awaitTermination()
    got = jobs.read_latest_indicators(spark, f"{run}/latest").toPandas()
    assert_frames_match(got, fq.latest_indicators(spark, odd_dir).toPandas(), ["request_id"], rel=1e-9, abs_tol=1e-9)


def test_a_first_delivery_months_late_is_kept(spark, odd_dir, landing):
    """The last bar of the feed is delivered again with a date of receipt long before the others (invented)."""
    root, folders = landing
    run = tempfile.mkdtemp(prefix="tickwise-ingest-late-")
    inbox = os.path.join(run, "inbox")
    _land(folders, len(folders), inbox)
    args = (inbox, f"{run}/clean", f"{run}/quarantine", f"{run}/ckpt")
    jobs.start_bar_ingest(spark, *args).awaitTermination()
    before = jobs.read_clean(spark, f"{run}/clean").count()
    late = (jobs.read_clean(spark, f"{run}/clean").limit(1)
            .withColumns({"request_id": F.lit(-5).cast("long"), "received_at": F.lit("2001-01-01").cast("timestamp")}))
    for _ in range(2):
        late.coalesce(1).write.mode("append").parquet(f"{run}/late")
    for name in os.listdir(f"{run}/late"):
        if name.endswith(".parquet"):
            os.link(f"{run}/late/{name}", f"{inbox}/{name}")
    jobs.start_bar_ingest(spark, *args).awaitTermination()
    assert jobs.read_clean(spark, f"{run}/clean").count() == before + 1
