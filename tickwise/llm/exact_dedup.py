"""Exact de-duplication by deterministic block naming.

A text is cut into blocks of fixed size.  Distinct blocks are sorted and
numbered, so equal blocks, and only they, share an integer name; then adjacent
names are paired and the distinct pairs numbered the same way, until one name
stands for the whole text.  Names come from comparing whole blocks, not from a
hash: a hash only brings equal blocks together, and a check that it told all
different blocks apart comes before its use.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.arrow_text import prepare


BLOCK_CHARS = 16_384
WHITE_SPACE = " \t\n\x0b\f\r"


def normalised(text: str) -> Column:
    """The text without ASCII white space; a null is empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def _numbered(distinct: DataFrame, by: list[str]) -> DataFrame:
    """Integer names in sorted order, written down so that a rerun task cannot change them."""
    ordered = distinct.repartitionByRange(*by).sortWithinPartitions(*by)
    return ordered.withColumn("name", F.monotonically_increasing_id()).checkpoint()


def _marks(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(block, F.lit(seed)).alias("a"), F.xxhash64(F.lit(seed), block).alias("b"))


def name_texts(df: DataFrame, text: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add ``level`` and ``name``, equal for two rows exactly when their normalised texts are equal.

    The other columns are carried along, so pass only short ones.
    """
    prepare(df.sparkSession)
    whole = normalised(text)
    blocks = (F.when(F.char_length(whole) <= block_chars, F.array(whole))
              .otherwise(F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))))
    for seed in count():
        prints = (df.select(F.explode(blocks).alias("block")).withColumn("mark", _marks(F.col("block"), seed))
                  .groupBy("mark", "block").agg(F.count(F.lit(1)).alias("copies"))
                  .groupBy("mark").agg(F.count(F.lit(1)).alias("texts")))
        names = _numbered(prints, ["mark"])
        if names.where("texts > 1").isEmpty():
            break
    others = [c for c in df.columns if c != text]
    rows = df.select(F.struct(*others).alias("row"), F.monotonically_increasing_id().alias("id"),
                     F.transform(blocks, lambda b: _marks(b, seed)).alias("marks")).checkpoint()
    first = F.col("marks")[0]
    single = rows.where(F.size("marks") == 1).join(names, first == names["mark"]).select("row", F.lit(0).alias("level"), "name")
    many = rows.where(F.size("marks") > 1)
    longest = many.agg(F.max(F.size("marks"))).head()[0] or 1
    level, done = 0, [single]
    parts = (many.select("id", F.size("marks").alias("left"), F.posexplode("marks").alias("at", "mark"))
             .join(names.select("mark", "name"), "mark").select("id", "left", "at", "name"))
    while longest > 1:
        level += 1
        pairs = (parts.groupBy("id", "left", F.floor(F.col("at") / 2).alias("at"))
                 .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("one"),
                      F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("two")))
        named = _numbered(pairs.select("one", "two").distinct(), ["one", "two"])
        parts = (pairs.join(named, ["one", "two"])
                 .select("id", F.ceil(F.col("left") / 2).cast("int").alias("left"), "at", "name")).checkpoint()
        done.append(parts.where("left = 1").join(many, "id").select("row", F.lit(level).alias("level"), "name"))
        parts = parts.where("left > 1")
        longest = -(-longest // 2)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("row.*", "level", "name")


def group_exact_copies(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its key, the key of the copy that stays, the group's size, and whether it stays.

    Texts are equal when they match after ASCII white space is removed; a null
    text counts as empty.  The longest original text stays, then the smallest
    key (a null key comes last).  Rows that repeat a key count one by one and
    stay or go together.  ``text_sha256`` is the digest of the normalised text.
    """
    short = df.select(F.col(key).alias("key"), F.coalesce(F.char_length(text), F.lit(0)).alias("chars"),
                      F.sha2(normalised(text), 256).alias("digest"), F.col(text).alias("text"))
    named = name_texts(short, "text")
    groups = (named.groupBy("level", "name")
              .agg(F.min(F.struct((-F.col("chars")).alias("chars"), F.col("key").isNull().alias("last"), "key")).alias("best"),
                   F.count(F.lit(1)).alias("size")))
    return named.join(groups, ["level", "name"]).select(
        F.col("key").alias(key), F.col("best.key").alias("keep_id"), F.col("size").alias("group_size"),
        F.col("key").eqNullSafe(F.col("best.key")).alias("kept"), F.col("digest").alias("text_sha256"))
