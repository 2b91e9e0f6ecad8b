"""From raw documents to training data: language, copies, near copies, benchmark passages, tokens.

Each stage takes the session, the documents that the stage before kept and the
folder of tables; ``run`` applies all of them, writing each result before the
next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontamination, exact_dedup, language_id, ngram_join, sentencepiece_bpe
from tickwise.llm.arrow_text import prepare
from tickwise.session import fresh_folder

BROADCAST_KEYS = 2_000_000
ROW = "_row"             # number of a document's row, carried from the first stage to the last


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, written down so that it stays the same.

    Ids can be missing or repeat, so the stages tell documents apart by it.
    """
    if ROW in docs.columns:
        return docs
    path = fresh_folder(spark, "numbered") + "/rows"
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _by_id() -> Column:
    """Orders documents by id, those without one last, and tells rows of the same id apart."""
    return F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", ROW)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row number is not among the dropped ones."""
    dropped = dropped.select(ROW).checkpoint()
    if dropped.count() <= BROADCAST_KEYS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, ROW, "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a recognisable language and numbers the others.

    That are texts without a letter, and nulls.  Documents without a language
    label get the language found.  Where no document has a label there is
    nothing to learn from, so every text with a letter stays as it is.
    """
    samples = language_id.sample_languages(docs)
    if not samples:
        found = docs.where(F.col("text").rlike(r"\p{L}"))
    else:
        found = docs.withColumn("_found", language_id.identify_language(docs, samples)["lang"]).where(F.col("_found") != language_id.UNKNOWN)
        found = found.withColumn("lang", F.coalesce("lang", "_found")).select(docs.columns)
    return found.withColumn(ROW, F.monotonically_increasing_id())


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of exact copies: the longest original, then the smallest id."""
    docs = _numbered(spark, docs)
    groups = exact_dedup.group_exact_copies(docs.select(_by_id().alias("place"), "text"), "place")
    return _without(docs, groups.where("not kept").select(f"place.{ROW}"))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    docs = _numbered(spark, docs)
    groups = ngram_join.group_similar(docs, ROW, size=5, percent=80).select(ROW, "component_id").checkpoint()
    several = groups.where(f"component_id != {ROW}").select("component_id").distinct()
    members = groups.join(several, "component_id").join(docs.select(ROW, _by_id().alias("place")), ROW).checkpoint()
    first = members.groupBy("component_id").agg(F.min("place").alias("first"))
    return _without(docs, members.join(first, "component_id").where("place != first"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a phrase of a benchmark item."""
    docs = _numbered(spark, docs)
    tests = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _without(docs, decontamination.find_contamination(docs, tests, ROW).where("n_hit > 0"))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's SentencePiece ids."""
    return sentencepiece_bpe.encode_text(docs.drop(ROW), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_near_copies),
    ("benchmark passages", without_benchmarks),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; each result is a table of its own."""
    prepare(spark)
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
