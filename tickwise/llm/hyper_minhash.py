"""Near copies of documents, found with HyperMinHash sketches and verified on whole texts.

The hashes of a document's word shingles fall into buckets, and a bucket keeps
only the leading zeros and the first bits after them of its smallest hash: two
bytes instead of eight.  Documents that agree in one band of registers meet.
Where a Jaccard estimate from all registers, corrected for registers that agree
by chance, leaves a link possible, the whole texts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.arrow_text import mix64, prepare, text_slices
from tickwise.llm.linked_groups import connect_similar, set_digest
from tickwise.llm.ngram_join import Shingler

SHINGLE = 5
PERCENT = 85             # least similarity that links, in hundredths
BUCKETS = 128            # registers of a sketch, a power of two
MANTISSA_BITS = 10
BAND = 5                 # registers of a band: at 0.85, all 25 bands differ for 4 pairs in 10 million
DEVIATIONS = 5           # standard deviations by which an estimate may fall short of a link
EMPTY = np.uint16(0xFFFF)
_FILL = np.argsort(np.random.default_rng(1).random((BUCKETS, BUCKETS)), axis=1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each sorted set of 64-bit hashes, one row per set.

    A bucket without hashes takes the register of another one, tried in an
    order of its own that is the same for all sets, so that agreeing registers
    stay as frequent as the sets are similar.
    """
    index_bits = BUCKETS.bit_length() - 1
    bounds = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - index_bits)
    out = np.full((len(sets), BUCKETS), EMPTY, np.uint16)
    for row, hashes in enumerate(sets):
        at = np.searchsorted(hashes, bounds)
        filled = np.flatnonzero(np.diff(np.append(at, len(hashes))))
        least = hashes[at[filled]] << np.uint64(index_bits) | np.uint64(1)
        zeros = 64 - np.frexp(least.astype(np.float64))[1]
        after = least << zeros.clip(0).astype(np.uint64) << np.uint64(1) >> np.uint64(64 - MANTISSA_BITS)
        out[row, filled] = (zeros.clip(0).astype(np.uint64) << np.uint64(MANTISSA_BITS) | after).astype(np.uint16)
    row, bucket = np.nonzero(out == EMPTY)
    found = out.copy()
    for attempt in range(BUCKETS):
        if not len(row):
            break
        taken = out[row, _FILL[bucket, attempt]]
        found[row, bucket] = taken
        row, bucket = row[taken == EMPTY], bucket[taken == EMPTY]
    return found


def bands(sketches: np.ndarray) -> np.ndarray:
    """A hash of every band of each sketch; similar sets share one."""
    count = BUCKETS // BAND
    parts = sketches[:, :count * BAND].reshape(len(sketches), count, BAND).astype(np.uint64)
    out = np.broadcast_to(np.arange(1, count + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND):
        out = mix64(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return out


def chance_of_agreement(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How often a register of two sets without common members agrees, by their sizes.

    The smallest hashes of both are exponential with these rates; they agree if
    they fall into the same cell, and cells halve in width with every zero.
    """
    one, two = np.maximum(n / BUCKETS, 1.0), np.maximum(m / BUCKETS, 1.0)
    zeros = np.arange(1, 58).reshape((-1,) + (1,) * np.ndim(one + two))
    width = 0.5 ** zeros
    inside = np.exp(-(one + two) * width) - np.exp(-2 * (one + two) * width)
    return (inside * width).sum(axis=0) * one * two / (one + two) / 2 ** MANTISSA_BITS


def may_link(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of the other sets may be similar enough, by size and estimated similarity."""
    chance = chance_of_agreement(np.array(float(size)), sizes.astype(float))
    estimate = ((others == sketch).mean(axis=1) - chance) / (1 - chance)
    share = percent / 100
    spread = np.sqrt(share * (1 - share) / np.minimum(BUCKETS, np.minimum(size, sizes)))
    return (estimate >= share - DEVIATIONS * spread) & (100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes))


def _sketched(df: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """One row per document: set size, two digests of the set, its bands and registers."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                sets = shingler(batch.column(1).slice(a, b - a))
                held = registers(sets)
                digest = [pa.array([set_digest(s, k) for s in sets], pa.int64()) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()), *digest,
                     pa.array(list(bands(held).view(np.int64)), pa.list_(pa.int64())), pa.array([r.tobytes() for r in held], pa.binary())],
                    ["key", "n", "a", "b", "bands", "registers"])

    return df.select(F.col(key).cast("long"), text).mapInArrow(sketch, "key long, n long, a long, b long, bands array<long>, registers binary")


def group_near_copies(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Each document's number of distinct word shingles and the smallest key that links lead to.

    Words are split at ASCII white space, with A-Z lower-cased.  A text with
    fewer than ``size`` words is one shingle; one without words (also a null)
    links with nothing.  Two documents link when their sets' intersection is at
    least ``percent`` hundredths of the union.  ``key`` is an integer column; a
    null key stays null.  Rows that repeat a key are judged each by its own
    text, but different texts that share the smallest key of their copies share
    a group.  Other columns are ignored.
    """
    prepare(df.sparkSession)
    alike = ["n", "a", "b"]
    sketches = _sketched(df, key, text, size).checkpoint()
    sets = (sketches.where("n > 0 and key is not null").groupBy(*alike)
            .agg(F.min("key").alias("set"), F.any_value("bands").alias("entries"), F.any_value("registers").alias("sketch")).checkpoint())
    texts = df.select(F.col(key).cast("long").alias("set"), F.col(text).alias("text"))
    groups = connect_similar(sets, texts, lambda: Shingler(size), lambda *pair: may_link(*pair, percent), np.uint16, percent)
    groups = groups.withColumnRenamed("node", "set")
    found = sets.select(*alike, "set").join(groups, "set", "left").select(
        *alike, F.xxhash64(*alike).alias("mark"), F.coalesce("component", "set").alias("component"))
    return (sketches.select("key", *alike, F.xxhash64(*alike).alias("mark")).join(found, ["mark", *alike], "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id")))
