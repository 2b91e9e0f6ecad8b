"""Prediction requests answered from saved forests as requests and bars land.

One stream reads both logs, so one checkpoint covers what has been seen of
either.  Requests, scores and answers lie in buckets by symbol.  A batch works
out anew the answers of the buckets that its bars or requests touch: whichever
comes first, the answers end up the same, and a late or revised bar replaces
every answer that it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.features import store_features
from tickwise.operators.ranked import latest_at
from tickwise.operators.requests import validate_requests
from tickwise.operators.saved_forests import CUTOFF, SCORE_SCHEMA, forest_scores
from tickwise.sources.bucketed import buckets_of, read_buckets, write_buckets
from tickwise.sources.ingest import merge_into_store, read_store
from tickwise.sources.schemas import BAR_SCHEMA, REQUEST_SCHEMA
from tickwise.streaming.jobs import VALIDATED_SCHEMA, landed_stream, run_stream

ANSWER = ["ts", "close", "probability", "predicted", "signal"]
ANSWER_SCHEMA = T.StructType([VALIDATED_SCHEMA[c] for c in ("request_id", "symbol", "as_of")] + [SCORE_SCHEMA[c] for c in ANSWER])


def request_forecasts(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Each request with its symbol's latest scored bar dated on or before ``as_of``, NULL where there is none."""
    dated = scores.select("symbol", F.to_date("ts").alias("as_of"), F.struct(*ANSWER).alias("found"))
    return (requests.join(latest_at(requests, dated, ["symbol"], "as_of"), ["symbol", "as_of"], "left")
            .select("request_id", "symbol", "as_of", "found.*"))


def start_request_forecasts(spark: SparkSession, requests_landed: str, bars_landed: str, instruments: DataFrame, forests: DataFrame,
                            root: str, checkpoint: str, cutoff: str = CUTOFF, max_files: int | None = None, available_now: bool = True):
    """Keep an answer per accepted request from ``cutoff`` on (``read_forecasts``) and the rejected ones (``read_rejected``).

    The saved ``forests`` stay as they are.  Repeated log rows are recognized
    in the buckets, so the stream keeps no keys of its own.
    """
    logs = {"request": (requests_landed, REQUEST_SCHEMA), "bar": (bars_landed, BAR_SCHEMA)}
    request, bar = (landed_stream(spark, path, schema, max_files).select(F.struct(*schema.names).alias(name))
                    for name, (path, schema) in logs.items())

    def add_rows(rows: DataFrame, table: str, number: int, key: str) -> list[int]:
        """Add requests to a bucketed table, each only once."""
        touched = buckets_of(rows, key)
        known = read_buckets(spark, f"{root}/{table}", VALIDATED_SCHEMA, touched, below=number)
        write_buckets(known.unionByName(rows).dropDuplicates(["request_id"]), f"{root}/{table}", number, key, touched)
        return touched

    def write(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        moved = merge_into_store(batch.where("bar is not null").select("bar.*"), f"{root}/store", number)
        if moved:
            feats = store_features(read_store(spark, f"{root}/store", moved, below=number + 1))
            write_buckets(forest_scores(feats, forests, cutoff), f"{root}/scores", number, "symbol", moved)
        checked = validate_requests(batch.where("request is not null").select("request.*"), instruments).persist()
        add_rows(checked.where("status <> 'accepted'"), "rejected", number, "request_id")
        asked = checked.where((F.col("status") == "accepted") & (F.col("as_of") >= F.lit(cutoff).cast("date")))
        touched = sorted({*moved, *add_rows(asked, "requests", number, "symbol")})
        answers = request_forecasts(read_buckets(spark, f"{root}/requests", VALIDATED_SCHEMA, touched, below=number + 1),
                                    read_buckets(spark, f"{root}/scores", SCORE_SCHEMA, touched, below=number + 1))
        write_buckets(answers, f"{root}/answers", number, "symbol", touched)
        checked.unpersist()
        batch.unpersist()

    return run_stream(request.unionByName(bar, allowMissingColumns=True).writeStream.foreachBatch(write), checkpoint, available_now)


def read_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return read_buckets(spark, f"{root}/answers", ANSWER_SCHEMA)


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    return read_buckets(spark, f"{root}/rejected", VALIDATED_SCHEMA)
