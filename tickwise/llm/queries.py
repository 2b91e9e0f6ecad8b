"""The text operators applied to a folder of tables, each as ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (decontamination, exact_dedup, html_text, hyper_minhash, language_id, line_dedup, maxent_lm, ngram_join,
                          prefix_trie, ranked_search, sentencepiece_bpe, token_counts, url_filter)
from tickwise.llm.arrow_text import prepare


#: Verdicts on hosts and paths that are known.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Which of ``folds`` equal parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie inside benchmark phrases, and of which items."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"].cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size(F.array_distinct("near_items")).cast("long").alias("n_near_items"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    samples = language_id.sample_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify_language(docs, samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays in the corpus."""
    return exact_dedup.group_exact_copies(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and whether it exceeds a context of 512."""
    docs = _table(spark, data_dir, "documents")
    counted = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepiece_bpe.encode_text(docs, model).drop("text")
    decoded = sentencepiece_bpe.decode_ids(encoded, model)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of near copies that it belongs to."""
    return ngram_join.group_similar(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every web page is accepted, by rule or by the character model."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a language model learned from nine tenths of them."""
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("train"))
    return maxent_lm.score_documents(docs, "train").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that the corpus already has elsewhere."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def trie_nodes(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every shared prefix of the conversations, with a digest of the conversations that end there."""
    nodes, ends = prefix_trie.build_trie(turns, members)
    listed = F.coalesce("members", F.lit(""))
    return (nodes.join(prefix_trie.listed_members(ends), ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.sha2(listed, 256)).drop("members"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of near copies and whether it is the one that stays."""
    found = hyper_minhash.group_near_copies(_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = ranked_search.index_documents(_table(spark, data_dir, "documents"))
    return ranked_search.search(index, _table(spark, data_dir, "benchmark"))
