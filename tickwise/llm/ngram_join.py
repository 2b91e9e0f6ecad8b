"""Jaccard self-join of documents on word n-grams, and the groups that it forms.

Two sets that overlap enough share a token among their rarest ones, so only
those are indexed.  Tokens fall into classes by frequency: rare ones are
indexed singly; for those that a large share of all documents holds, the
prefix is one token longer and pairs of them are indexed.  Candidates are then
verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.arrow_text import WordHasher, mix64, prepare, released, sorted_distinct, text_slices, window_hashes
from tickwise.llm.linked_groups import connect_similar, set_digest
from tickwise.llm.set_links import parity_bitmap

WHITE_SPACE = b" \t\n\x0b\f\r"
SHINGLE = 4
PERCENT = 85             # least similarity that links, in hundredths
FREQUENT_SHARE = 0.1     # tokens in more documents than this are indexed in pairs
COUNTED_TOKENS = 1_000_000    # tokens that a task counts at once
RANKED_TOKENS = 2_000_000    # most frequent tokens whose frequency orders the prefixes


class Shingler:
    """Sorted distinct n-gram hashes of each text."""

    def __init__(self, size: int):
        self.words, self.size = WordHasher(WHITE_SPACE), size

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, first = window_hashes(*self.words(texts), self.size)
        return [sorted_distinct(hashes[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def token_frequencies(df: DataFrame, text: str, size: int, keep: int = RANKED_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams of all texts, at most ``keep``, each with its frequency class.

    The class is four times the binary logarithm of the documents seen.

    Each task reports only n-grams that it met in several documents, so counts
    are slightly low; they serve to order tokens, for which any order is right.
    """
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, held, length = Shingler(size), [], 0
        for batch in batches:
            for a, b in text_slices(batch.column(0)):
                held += shingler(batch.column(0).slice(a, b - a))
                length += sum(map(len, held[a - b:]))
                if length > 3_000_000:
                    yield _several(held)
                    length = 0
        if held:
            yield _several(held)

    counts = (df.select(text).mapInArrow(released(repeated), "token long, n long")
              .groupBy("token").agg(F.sum("n").alias("n")).checkpoint())
    sizes = counts.groupBy(F.floor(F.log2("n") * 4).alias("step")).agg(F.count(F.lit(1)).alias("tokens")).collect()
    least, total = 0, 0
    for row in sorted(sizes, key=lambda r: -r["step"]):
        total += row["tokens"]
        if total > keep:
            least = row["step"] + 1
            break
    step = F.floor(F.log2("n") * 4)
    top = counts.where(step >= least).select("token", step.cast("tinyint").alias("step")).toArrow()
    tokens, n = top["token"].to_numpy().astype(np.int64).view(np.uint64), top["step"].to_numpy().astype(np.uint8)
    order = np.argsort(tokens)
    return tokens[order], n[order]


def _several(sets: list[np.ndarray]) -> pa.RecordBatch:
    """The tokens that several sets have, and how many; empties the list, so that millions of tokens are held only once."""
    tokens = np.concatenate(sets)
    sets.clear()
    tokens.sort()
    again = np.zeros(len(tokens) + 1, np.int8)     # 1 where a token equals the one before it
    np.equal(tokens[1:], tokens[:-1], out=again[1:-1].view(bool))
    step = np.diff(again)
    first, last = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    return pa.RecordBatch.from_arrays([pa.array(tokens[first].view(np.int64)), pa.array(last - first + 1)], ["token", "n"])


def signatures(tokens: np.ndarray, step: np.ndarray, frequent: float, percent: int) -> np.ndarray:
    """Index entries of one set: at least one is shared with every set that is similar enough.

    The prefix runs from the rarest token on until more tokens than a partner
    may miss are certain: a class indexed in pairs counts one token less.
    """
    order = np.lexsort((mix64(tokens), step))
    tokens, often = tokens[order], step[order] > frequent
    spare = len(tokens) - -(-percent * len(tokens) // 100)
    rare = int((~often).sum())
    if spare + 1 <= rare:
        return tokens[:spare + 1]
    paired = tokens[rare:spare + 2]
    if len(paired) < 2 or spare + 2 > len(tokens):     # too few tokens to ask for two: every one counts singly
        return tokens[:spare + 1]
    i, j = np.triu_indices(len(paired), 1)
    pairs = mix64(np.minimum(paired[i], paired[j]) + mix64(np.maximum(paired[i], paired[j])))
    return np.concatenate([tokens[:rare], pairs])


def _sketches(df: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """One short row per document: set size, two digests of the set, index entries and a parity bitmap."""
    tokens, counts = token_frequencies(df, text, size)
    known = df.sparkSession.sparkContext.broadcast((tokens, counts, 4 * np.log2(FREQUENT_SHARE * df.count() + 1)))
    schema = "key long, n long, a long, b long, entries array<long>, bitmap binary"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, (top, often, frequent) = Shingler(size), known.value
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                sets = shingler(batch.column(1).slice(a, b - a))
                digest = [[set_digest(s, k) for s in sets] for k in (1, 2)]
                entries, bitmaps = [], []
                for s in sets:
                    step = np.zeros(len(s), np.uint8)
                    if len(top):
                        at = np.minimum(np.searchsorted(top, s), len(top) - 1)
                        step = np.where(top[at] == s, often[at], 0)
                    entries.append(signatures(s, step, frequent, percent).view(np.int64) if len(s) else s.view(np.int64))
                    bitmaps.append(parity_bitmap(s))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()), pa.array(digest[0], pa.int64()),
                     pa.array(digest[1], pa.int64()), pa.array(entries, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
                    ["key", "n", "a", "b", "entries", "bitmap"])

    return df.select(F.col(key).cast("long"), text).mapInArrow(released(sketch), schema)


def may_link(bitmap: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of the other sets may be similar enough, by size and parity bitmap; no true link is lost.

    Differing parity bits are at most the tokens that only one set has, and a
    link allows (100 - percent) / (100 + percent) of both sizes for those.
    """
    differ = np.bitwise_count(bitmap ^ others).sum(axis=1, dtype=np.int64)
    return ((100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes))
            & ((100 + percent) * differ <= (100 - percent) * (size + sizes)))


def group_similar(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE,
                  percent: int = PERCENT) -> DataFrame:
    """Each document's number of distinct word n-grams and the smallest key that links lead to.

    Words are split at ASCII white space, with A-Z lower-cased.  A text with
    fewer than ``size`` words is one n-gram; one without words links with
    nothing.  Two documents link when their sets' intersection is at least
    ``percent`` hundredths of the union (more than 50).  ``key`` is an integer column; rows
    that repeat a key are one document each with the same group, and a null
    key stays null.
    """
    if percent <= 50:
        raise ValueError("percent must be over 50")
    prepare(df.sparkSession)
    sketches = _sketches(df, key, text, size, percent).checkpoint()
    alike = ["n", "a", "b"]
    sets = (sketches.where("n > 0 and key is not null").groupBy(*alike)
            .agg(F.min("key").alias("set"), F.any_value("entries").alias("entries"), F.any_value("bitmap").alias("sketch")))
    sets = sets.checkpoint()
    texts = df.select(F.col(key).cast("long").alias("set"), F.col(text).alias("text"))
    groups = connect_similar(sets, texts, lambda: Shingler(size), lambda *pair: may_link(*pair, percent), np.uint64, percent)
    found = sets.select(*alike, "set").join(groups.withColumnRenamed("node", "set"), "set", "left").select(*alike, F.coalesce("component", "set").alias("component"))
    return (sketches.select("key", *alike).join(found, alike, "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")))
