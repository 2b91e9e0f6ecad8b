"""Removes lines that repeat across documents, near copies included.

Each line gets a MinHash signature of its character shingles; lines that agree
in a band of it are compared exactly, and of each group of similar lines only
the first stays in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.arrow_text import SLICE_BYTES, SpanHasher, code_points, mix64, prepare, sorted_distinct, spare_name, text_bytes
from tickwise.llm.linked_groups import connect_similar
from tickwise.llm.ngram_join import may_link
from tickwise.session import fresh_folder

SHINGLE_CHARS = 5        # one changed character in a line of 60 leaves a similarity of 0.84
NOT_BLANK = r"[^\s\p{Z}]"
PERCENT = 80             # least similarity, in hundredths
BANDS, BAND_ROWS = 8, 3  # a pair at the least similarity shares a band with probability 0.997
BITMAP_BITS = 256
SKETCHED_LINES = 1 << 10
SHINGLE_BITS = np.uint64((1 << 54) - 1)     # of a hash, beside the number of its line


class LineShingler:
    """Shingle hashes of lines and the bands of their MinHash signatures."""

    def __init__(self):
        self.spans = SpanHasher()
        self.value = mix64(np.arange(0x110000, dtype=np.uint64) + np.uint64(0x3C6EF372FE94F82B))
        self.seeds = mix64(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

    def __call__(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The shingles of all lines (not empty), and where each line's start; a short line is one shingle."""
        starts = np.concatenate([[0], np.cumsum([len(x) for x in lines])]).astype(np.int64)
        count = np.maximum(np.diff(starts) - SHINGLE_CHARS + 1, 1)
        first = np.concatenate([[0], np.cumsum(count)])
        at = np.arange(first[-1]) - np.repeat(first[:-1] - starts[:-1], count)
        end = np.minimum(at + SHINGLE_CHARS, np.repeat(starts[1:], count))
        return self.spans(self.value[code_points("".join(lines))], at, end), first

    def bands(self, shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The band hashes of each line, one row per line."""
        out = np.zeros((len(first) - 1, BANDS), np.uint64)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for k, seed in enumerate(self.seeds):
            low = np.minimum.reduceat(short * seed, first[:-1])
            out[:, k // BAND_ROWS] = mix64(out[:, k // BAND_ROWS] + low + np.uint64(k + 1))
        return out


def _pieces(*columns: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and length of pieces of at most ``SKETCHED_LINES`` rows and, unless one row has more, ``SLICE_BYTES``."""
    held, first = sum(text_bytes(c)[1] for c in columns), 0
    while first < len(columns[0]):
        end = int(np.searchsorted(held, held[first] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), first + SKETCHED_LINES, len(columns[0]))
        yield first, end - first
        first = end


def _distinct_shingles(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The distinct shingles of each line, in the order of the lines.

    One sort serves up to ``SKETCHED_LINES`` lines: the line's number takes the
    upper ten bits, 54 bits of the shingle the others.
    """
    line = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    return sorted_distinct(line << np.uint64(54) | shingles >> np.uint64(10))


def _line_sets(shingler: LineShingler, lines: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each line."""
    out = []
    for a, n in _pieces(lines):
        found = _distinct_shingles(*shingler(lines.slice(a, n).to_pylist()))
        out += np.split(found & SHINGLE_BITS, np.searchsorted(found >> np.uint64(54), np.arange(1, n, dtype=np.uint64)))
    return out


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(df.sparkSession, name) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sketches(distinct: DataFrame) -> DataFrame:
    """One row per distinct line: identity, number and digest of its shingles, bands and parity bitmap."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = LineShingler()
        for batch in batches:
            for a, n in _pieces(batch.column(1)):
                part = batch.slice(a, n)
                shingles, first = shingler(part.column(1).to_pylist())
                bands = shingler.bands(shingles, first).view(np.int64)
                found = _distinct_shingles(shingles, first)
                line = (found >> np.uint64(54)).astype(np.int64)
                starts = np.searchsorted(line, np.arange(n))
                digests = np.add.reduceat(mix64((found & SHINGLE_BITS) + np.uint64(1)), starts).view(np.int64)
                odd = np.bincount(line * BITMAP_BITS + (found % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=n * BITMAP_BITS) & 1
                bitmaps = np.packbits(odd.astype(np.uint8)).reshape(n, -1)
                offsets = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.bincount(line, minlength=n)), pa.array(digests),
                     pa.ListArray.from_arrays(offsets, pa.array(bands.ravel())), pa.array([x.tobytes() for x in bitmaps], pa.binary())],
                    ["set", "n", "a", "entries", "sketch"])

    return distinct.select("set", "line").mapInArrow(sketch, "set long, n long, a long, entries array<long>, sketch binary")


def _without_places(places: Column, removed: Column) -> Column:
    """The array without the elements at some places, in time that grows with its length only."""
    def left(whole: Column) -> Column:
        return F.transform(F.array_except(F.sequence(F.lit(0), F.size(whole) - 1), removed), lambda i: F.get(whole, i))

    return F.transform(F.array(places), left)[0]     # as a lambda's argument the array is made once


def drop_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The texts without lines that an earlier document, or an earlier place of the same one, has too.

    Adds ``n_lines`` and ``n_removed``.  Blank lines always stay; lines of
    any other length take part.  Of each group of equal or similar lines the
    one with the smallest key and place stays.  Null texts stay null with no
    lines; rows with a null key stay as they are; rows that repeat a key lose
    the same lines.
    """
    prepare(df.sparkSession)
    lines = (df.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.posexplode(F.split(F.col(text), "\n")).alias("place", "line"))
             .where(F.col("line").rlike(NOT_BLANK)).withColumn("set", F.xxhash64("line")))
    distinct = _written(lines.groupBy("set").agg(F.any_value("line").alias("line"), F.min(F.struct("key", "place")).alias("first"),
                                                 F.count(F.lit(1)).alias("times")), "lines")
    groups = connect_similar(_sketches(distinct).checkpoint(), distinct.select("set", F.col("line").alias("text")), lambda: partial(_line_sets, LineShingler()),
                             lambda *pair: may_link(*pair, PERCENT), np.uint64, PERCENT)
    seen = (distinct.select("set", "first", "times").join(groups.withColumnRenamed("node", "set"), "set", "left")
            .select("set", "first", "times", F.coalesce("component", "set").alias("component")).checkpoint())
    kept = (seen.groupBy("component").agg(F.min("first").alias("kept"), F.sum("times").alias("times"))
            .where("times > 1").select("component", "kept"))
    repeated = seen.select("set", "component").join(kept, "component").select("set", "kept")
    removed = (lines.select("set", "key", "place").join(repeated, "set").where(F.struct("key", "place") != F.col("kept"))
               .groupBy("key").agg(F.collect_set("place").alias("removed")))
    places = F.split(F.col(text), "\n")
    gone, owner = spare_name(df, "removed"), spare_name(df, "removed_key")
    left = _without_places(places, F.col(gone))
    return (df.join(removed.toDF(owner, gone), F.col(key) == F.col(owner), "left")
            .withColumns({"n_lines": F.coalesce(F.size(places), F.lit(0)), "n_removed": F.coalesce(F.size(gone), F.lit(0)),
                          text: F.when(F.col(gone).isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))})
            .drop(gone, owner))
