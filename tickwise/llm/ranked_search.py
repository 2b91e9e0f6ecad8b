"""Ranked lexical search: the documents that match a query best, by an integer BM25.

The corpus is indexed in shards of whole documents.  In a shard, every term has
the list of its documents with its impact on their scores, under a sparse table
that gives the largest impact between any two places of the list.  Added up over
the terms of a query, these maxima bound the score of every document in an
interval.  A search always takes the interval with the highest bound, scores the
document where one term has its largest impact, and cuts the interval there.  It
ends when no interval can hold a better document than those found.

Shards are independent, so a search shuffles nothing but its few best documents,
and a term that fills the corpus is spread over all shards.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.arrow_text import WordHasher, prepare, text_slices
from tickwise.llm.decontamination import SEPARATORS

TOP = 10                 # documents returned for each query
SHARD_BYTES = 16 << 20   # text indexed in one shard; a longer document has one of its own
SMALL_INTERVAL = 64      # documents that are scored together instead of cut further
QUERY_WORDS = 2_000_000  # of the queries that are searched for in one pass over the index
NO_KEY = np.iinfo(np.int64).max


def index_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of all whole texts, one row per shard, written to the shared folder.

    Documents of a shard are ordered by ``key``, an integer; null keys come
    last.  ``terms`` are sorted 64-bit hashes; from ``starts`` on, ``places``
    and ``counts`` say in which documents a term stands and how often.  A null
    text has no terms.
    """
    prepare(df.sparkSession)
    packed = ["keys", "lengths", "terms", "starts", "places", "counts"]

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATORS)
        for batch in batches:
            for a, b in text_slices(batch.column(1), SHARD_BYTES):
                words, rows = hasher(batch.column(1).slice(a, b - a))
                keys = batch.column(0).slice(a, b - a).fill_null(NO_KEY).to_numpy()
                order = np.argsort(keys, kind="stable")
                length = np.diff(rows)
                place = np.empty(len(keys), np.int64)
                place[order] = np.arange(len(keys))
                terms, term = np.unique(words, return_inverse=True)
                pairs, counts = np.unique(term.astype(np.int64) << 32 | np.repeat(place, length), return_counts=True)
                starts = np.searchsorted(pairs, np.arange(len(terms) + 1, dtype=np.int64) << 32)
                columns = (keys[order], length[order], terms, starts, (pairs & 0xFFFFFFFF).astype(np.uint32), counts.astype(np.uint32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int((length > 0).sum())]), pa.array([int(length.sum())])] + [pa.array([c.tobytes()], pa.binary()) for c in columns],
                    ["documents", "words", *packed])

    schema = "documents long, words long, " + ", ".join(f"{c} binary" for c in packed)
    return df.select(F.col(key).cast("long"), text).mapInArrow(shards, schema).checkpoint()


class Queries:
    """The distinct terms of a block of queries, and for each query its terms and how often it repeats them."""

    def __init__(self, items: list, texts: list[str]):
        self.items = items
        words, rows = WordHasher(SEPARATORS)(pa.array(texts, pa.string()))
        self.terms, term = np.unique(words, return_inverse=True)
        self.each = [np.unique(term[a:b], return_counts=True) for a, b in zip(rows[:-1].tolist(), rows[1:].tolist())]


class Shard:
    """The lists of one shard for the terms of some queries, with their impacts and the sparse table over them."""

    def __init__(self, row: dict, terms: np.ndarray, weights: np.ndarray, documents: int, words: int):
        own, starts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["starts"], np.int64)
        self.keys = np.frombuffer(row["keys"], np.int64)
        at = np.minimum(np.searchsorted(own, terms), max(len(own) - 1, 0))
        there = own[at] == terms if len(own) else np.zeros(len(terms), bool)
        size = np.where(there, starts[at + 1] - starts[at], 0) if len(own) else np.zeros(len(terms), np.int64)
        self.starts = np.concatenate([[0], np.cumsum(size)])
        term = np.repeat(np.arange(len(terms)), size)
        listed = np.arange(len(term)) - self.starts[term] + (starts[at[term]] if len(own) else 0)
        self.place = np.frombuffer(row["places"], np.uint32)[listed].astype(np.int64)
        count = np.frombuffer(row["counts"], np.uint32)[listed].astype(np.int64)
        damping = 25 + 75 * np.frombuffer(row["lengths"], np.int64) * documents // max(words, 1)
        self.impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * damping[self.place]))
        self.sorted = term << 32 | self.place
        # best[k][i] is the place of the largest impact among the 2**k entries from i on.
        self.best = [np.arange(len(term))]
        reach = 1
        while 2 * reach <= size.max(initial=0):
            left, right = self.best[-1][:-reach], self.best[-1][reach:]
            self.best.append(np.where(self.impact[right] > self.impact[left], right, left))
            reach *= 2
        self.flat = np.concatenate(self.best)
        self.level = np.concatenate([[0], np.cumsum([len(b) for b in self.best])[:-1]])

    def peaks(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The place of the largest impact in each of some non-empty stretches of the lists."""
        k = np.frexp((high - low).astype(np.float64))[1] - 1
        one, two = self.flat[self.level[k] + low], self.flat[self.level[k] + high - (1 << k)]
        return np.where(self.impact[two] > self.impact[one], two, one)

    def cut(self, term: np.ndarray, document: int) -> np.ndarray:
        """Where each term's list reaches a document."""
        return np.searchsorted(self.sorted, term << 32 | document)

    def search(self, term: np.ndarray, repeats: np.ndarray, best: list[tuple[int, int]], top: int) -> None:
        """Improve ``best``, a heap of the ``top`` best ``(score, -key)``, with the documents of this shard."""
        def worth(score: int, key: int) -> bool:
            return score > 0 and (len(best) < top or (score, -key) > best[0])

        def offer(score: int, key: int) -> None:
            if worth(score, key):
                (heapq.heappush if len(best) < top else heapq.heapreplace)(best, (score, -key))

        def interval(first: int, end: int, term: np.ndarray, repeats: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            """Keep documents ``first`` to ``end`` for later, if one of them may be good enough."""
            some = high > low
            if not some.any():
                return
            term, repeats, low, high = term[some], repeats[some], low[some], high[some]
            peak = self.peaks(low, high)
            most = self.impact[peak] * repeats
            if worth(bound := int(most.sum()), key := int(self.keys[first])):
                heapq.heappush(open_, (-bound, key, first, end, int(self.place[peak[most.argmax()]]), term, repeats, low, high))

        open_: list[tuple] = []
        interval(0, len(self.keys), term, repeats, self.starts[term], self.starts[term + 1])
        while open_:
            bound, key, first, end, middle, term, repeats, low, high = heapq.heappop(open_)
            if not worth(-bound, key):
                break       # no other interval is better
            if end - first <= SMALL_INTERVAL:
                size = high - low
                entry = np.arange(int(size.sum())) + np.repeat(low - np.cumsum(size) + size, size)
                scores = np.zeros(end - first, np.int64)
                np.add.at(scores, self.place[entry] - first, self.impact[entry] * np.repeat(repeats, size))
                for i in np.argsort(-scores, kind="stable")[:top].tolist():
                    offer(int(scores[i]), int(self.keys[first + i]))
                continue
            left, right = self.cut(term, middle), self.cut(term, middle + 1)
            offer(int((self.impact[left[right > left]] * repeats[right > left]).sum()), int(self.keys[middle]))
            interval(first, middle, term, repeats, low, left)
            interval(middle + 1, end, term, repeats, right, high)


def _document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents of the whole corpus each of the sorted terms stands."""
    asked = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(asked.value), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                own = np.frombuffer(row["terms"], np.uint64)
                _, here, there = np.intersect1d(asked.value, own, assume_unique=True, return_indices=True)
                found[here] += np.diff(np.frombuffer(row["starts"], np.int64))[there]
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["term", "n"])

    out = np.zeros(len(terms), np.int64)
    for term, n in (index.select("terms", "starts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).toLocalIterator()):
        out[term] = n
    return out


def search(index: DataFrame, queries: DataFrame, item: str = "item_id", text: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` best documents of every query: ``rank`` from 1, ``doc_id`` and ``score``.

    Every row of ``queries`` is a query of its own, also where ``item`` repeats
    or is null; a null text finds nothing.  Terms are runs of letters, digits
    and non-ASCII characters, with A-Z lower-cased.  A rare term weighs more,
    its repeats in a document count less and less, and so do words of a long
    document.  Only scores above 0 count, and equal ones are ordered by key.
    Queries are searched for in blocks of bounded size, one pass each.
    """
    spark = index.sparkSession
    kind = queries.schema[item].dataType
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("item_id", kind),
                           T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    documents, words = (int(x or 0) for x in index.agg(F.sum("documents"), F.sum("words")).head())

    def one_pass(block: list, first: int) -> DataFrame:
        asked = Queries([r[0] for r in block], [r[1] for r in block])
        found = _document_frequencies(index, asked.terms)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in found.tolist()], np.int64)
        shared = spark.sparkContext.broadcast((asked, weights))

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked, weights = shared.value
            heaps: list[list[tuple[int, int]]] = [[] for _ in asked.items]
            for batch in batches:
                for i in range(batch.num_rows):
                    shard = Shard(batch.slice(i, 1).to_pylist()[0], asked.terms, weights, documents, words)
                    for heap, (term, repeats) in zip(heaps, asked.each):
                        shard.search(term, repeats, heap, top)
            rows = [(first + q, asked.items[q], None if key == -NO_KEY else -key, score) for q, heap in enumerate(heaps) for score, key in heap]
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64(), pa_type(kind), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

        return index.mapInArrow(best, schema)

    passes, block, held, first = [], [], 0, 0
    for r in queries.select(item, F.coalesce(text, F.lit(""))).toLocalIterator():
        block.append(r)
        held += len(r[1]) // 2
        if held >= QUERY_WORDS:
            passes.append(one_pass(block, first))
            first, block, held = first + len(block), [], 0
    if block or not passes:
        passes.append(one_pass(block, first))
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def pa_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
