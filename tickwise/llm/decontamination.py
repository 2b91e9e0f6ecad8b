"""Benchmark decontamination with a distributed positional inverted index.

The corpus is indexed in shards of whole documents: each shard row holds its
distinct terms and, for each, the sorted word positions.  A test phrase is
looked up in a shard from its rarest term there: the postings of that term,
shifted by its place in the phrase, are cut down with the postings of the
next-rarest term, and so on.  Shards are independent, so a search shuffles
nothing, and a term that fills the corpus is spread over all shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.arrow_text import WordHasher, prepare, text_slices

#: ASCII characters that are neither letters nor digits.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
WINDOW = 10              # words of a test phrase
SLOP = 5                 # further words that may lie between those of a proximity match
CANDIDATES = 1 << 20     # places of rarest terms that are followed up at once
PHRASE_BLOCK = 2_000_000     # test words searched for in one pass over the index


def index_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The positional index of all whole texts, one row per shard.

    ``docs`` are the keys, ``doc_words`` where each document's words start,
    ``terms`` the sorted 64-bit term hashes, ``term_postings`` where each
    term's positions start in ``positions`` (numbers packed as bytes).
    ``shard`` numbers the rows.
    """
    kind = df.schema[key].dataType
    schema = T.StructType([T.StructField("docs", T.ArrayType(kind))]
                          + [T.StructField(c, T.BinaryType()) for c in ("doc_words", "terms", "term_postings", "positions")])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATORS)
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                words, rows = hasher(batch.column(1).slice(a, b - a))
                order = np.argsort(words, kind="stable")
                ranked = words[order]
                first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(ranked)])
                packed = (rows.astype(np.uint32), ranked[first], np.append(first, len(ranked)).astype(np.uint32),
                          order.astype(np.uint32))
                docs = pa.array([batch.column(0).slice(a, b - a).to_pylist()], pa.list_(batch.column(0).type))
                yield pa.RecordBatch.from_arrays([docs] + [pa.array([x.tobytes()], pa.binary()) for x in packed],
                                                 names=schema.names)

    return df.select(key, text).mapInArrow(shards, schema).withColumn("shard", F.monotonically_increasing_id())


class Phrases:
    """All windows of a set of test items, grouped by their number of words."""

    def __init__(self, items: list, words: np.ndarray, rows: np.ndarray, window: int):
        self.items = items
        self.groups: list[tuple[np.ndarray, np.ndarray]] = []
        count = np.diff(rows)
        for size in np.unique(np.minimum(count[count > 0], window)).tolist():
            owners = np.flatnonzero(np.minimum(count, window) == size)
            each = count[owners] - size + 1
            owner = np.repeat(owners, each)
            first = rows[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
            windows = np.unique(np.column_stack([owner.astype(np.uint64), words[first[:, None] + np.arange(size)]]), axis=0)
            self.groups.append((windows[:, 0].astype(np.int64), windows[:, 1:]))


class Shard:
    """One row of the index, ready to search."""

    def __init__(self, doc_words: bytes, terms: bytes, term_postings: bytes, positions: bytes):
        self.doc_words = np.frombuffer(doc_words, np.uint32).astype(np.int64)
        self.terms = np.frombuffer(terms, np.uint64)
        self.start = np.frombuffer(term_postings, np.uint32).astype(np.int64)
        self.positions = np.frombuffer(positions, np.uint32).astype(np.int64)
        term = np.repeat(np.arange(len(self.terms), dtype=np.int64), np.diff(self.start))
        self.postings = (term << 32) | self.positions     # sorted by term, then position

    def next_posting(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The first posting of each term at or after a position (-1 if none)."""
        at = np.searchsorted(self.postings, (term << 32) | position)
        found = self.postings[np.minimum(at, len(self.postings) - 1)]
        return np.where((at < len(self.postings)) & (found >> 32 == term), found & 0xFFFFFFFF, -1)

    def search(self, owner: np.ndarray, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Exact matches (item, first word) and proximity matches (item, word near them), in parts of bounded size."""
        term = np.minimum(np.searchsorted(self.terms, phrases), max(len(self.terms) - 1, 0))
        if not len(self.terms):
            return
        there = (self.terms[term] == phrases).all(axis=1)
        term, owner = term[there], owner[there]
        postings = self.start[term + 1] - self.start[term]
        rarity = np.argsort(postings, axis=1, kind="stable")
        term = np.take_along_axis(term, rarity, axis=1)
        many = np.take_along_axis(postings, rarity, axis=1)[:, 0]
        held, first = np.concatenate([[0], np.cumsum(many)]), 0
        while first < len(term):
            end = max(int(np.searchsorted(held, held[first] + CANDIDATES, side="right")) - 1, first + 1)
            yield self._follow(owner[first:end], term[first:end], rarity[first:end], many[first:end], slop)
            first = end

    def _follow(self, owner: np.ndarray, term: np.ndarray, rarity: np.ndarray, many: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Matches of phrases whose terms are given from the rarest, which has ``many`` postings, to the most frequent."""
        size = term.shape[1]
        phrase = np.repeat(np.arange(len(term)), many)
        at = self.positions[self.start[term[phrase, 0]] + np.arange(len(phrase)) - np.repeat(np.cumsum(many) - many, many)]
        doc = np.searchsorted(self.doc_words, at, side="right") - 1
        low, high = self.doc_words[doc], self.doc_words[doc + 1]
        # Exact: every further term stands at its own distance.
        begin = at - rarity[phrase, 0]
        keep = np.flatnonzero((begin >= low) & (begin + size <= high))
        for k in range(1, size):
            place = begin[keep] + rarity[phrase[keep], k]
            keep = keep[self.next_posting(term[phrase[keep], k], place) == place]
        # Near: all terms stand within one stretch of words, in any order; first, each must be within reach of the rarest.
        reach = size - 1 + slop
        near = np.arange(len(at))
        for k in range(1, size):
            found = self.next_posting(term[phrase[near], k], np.maximum(at[near] - reach, low[near]))
            near = near[(found >= 0) & (found <= np.minimum(at[near] + reach, high[near] - 1))]
        together = np.zeros(len(at), bool)
        for before in range(reach + 1):
            left = near[~together[near]]
            start = at[left] - before
            left, start = left[start >= low[left]], start[start >= low[left]]
            for k in range(1, size):
                found = self.next_posting(term[phrase[left], k], start)
                fits = (found >= 0) & (found <= np.minimum(start + reach, high[left] - 1))
                left, start = left[fits], start[fits]
            together[left] = True
        near = np.flatnonzero(together)
        return owner[phrase[keep]], begin[keep], owner[phrase[near]], at[near]


def search_index(index: DataFrame, tests: DataFrame, item: str = "item_id", text: str = "text",
                 window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Test phrases in every indexed document, one row per document, also where keys repeat or are null.

    A phrase is ``window`` consecutive words of a test text (all its words if
    it has fewer; none if it has no words).  ``matches`` lists, for each item,
    the stretches of document words inside exact occurrences; ``n_hit`` counts
    the words in any of them; ``near_items`` are the items with a phrase whose
    words all lie within ``slop`` words more than its own length, in any order.
    Test texts are searched for in blocks of bounded size, one pass each, so
    ``index`` must be written down (``checkpoint``) for its numbers to hold.
    """
    spark = index.sparkSession
    key = index.schema["docs"].dataType.elementType
    name = tests.schema[item].dataType
    match = T.StructType([T.StructField("item", name), T.StructField("first", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([T.StructField("shard", T.LongType()), T.StructField("place", T.LongType()), T.StructField("key", key), T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                           T.StructField("matches", T.ArrayType(match)), T.StructField("near_items", T.ArrayType(name))])
    hasher = WordHasher(SEPARATORS)

    def one_pass(block: list) -> DataFrame:
        words, rows = hasher(pa.array([r[1] for r in block], pa.string()))
        shared = spark.sparkContext.broadcast(Phrases([r[0] for r in block], words, rows, window))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            phrases = shared.value
            for batch in batches:
                for row in batch.to_pylist():
                    shard = Shard(row["doc_words"], row["terms"], row["term_postings"], row["positions"])
                    yield pa.RecordBatch.from_pylist(_found(row["shard"], row["docs"], shard, phrases, slop), schema=_arrow(schema))

        return index.mapInArrow(search, schema)

    found, block, held = None, [], 0
    for r in tests.select(item, F.coalesce(text, F.lit(""))).toLocalIterator():
        block.append(r)
        held += len(r[1]) // 2
        if held >= PHRASE_BLOCK:
            found = one_pass(block) if found is None else found.unionByName(one_pass(block))
            block, held = [], 0
    if block or found is None:
        last = one_pass(block)
        return last.drop("shard", "place") if found is None else _joined(found.unionByName(last))
    return _joined(found)


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _joined(found: DataFrame) -> DataFrame:
    """The passes over one index put together; words hit in more than one pass count once."""
    merged = found.groupBy("shard", "place").agg(
        F.any_value("key").alias("key"), F.any_value("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"),
        F.flatten(F.collect_list("near_items")).alias("near_items"))
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["first"].alias("a"), m["end"].alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("to"))
    hit = F.aggregate(spans, start, lambda s, m: F.struct(
        (s["hit"] + F.greatest(m["b"] - F.greatest(m["a"], s["to"]), F.lit(0))).alias("hit"),
        F.greatest(s["to"], m["b"]).alias("to")), lambda s: s["hit"])
    return merged.select("key", "n_words", hit.alias("n_hit"), "matches", "near_items")


def _merged(spans: np.ndarray, doc_words: np.ndarray) -> np.ndarray:
    """Stretches ``(item, first word, end)`` in order, those of one item that touch inside a document made one."""
    if not spans.size:
        return spans
    item, begin, end = spans[:, np.lexsort((spans[1], spans[0]))]
    doc = np.searchsorted(doc_words, begin, side="right")
    end = np.maximum.accumulate((item << 32) + end) - (item << 32)
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (begin[1:] > end[:-1])
    return np.stack([item[new], begin[new], end[np.append(np.flatnonzero(new)[1:], len(item)) - 1]])


def _found(number: int, docs: list, shard: Shard, phrases: Phrases, slop: int) -> list[dict]:
    """The result rows of one shard."""
    rows = [{"shard": number, "place": i, "key": d, "n_words": n, "n_hit": 0, "matches": [], "near_items": []}
            for i, (d, n) in enumerate(zip(docs, np.diff(shard.doc_words).tolist()))]
    hit = np.zeros(int(shard.doc_words[-1]) + 1, np.int64)
    near_pairs, spans = [], []
    for owner, words in phrases.groups:
        for item, begin, near, at in shard.search(owner, words, slop):
            np.add.at(hit, begin, 1)
            np.add.at(hit, begin + words.shape[1], -1)
            spans.append(_merged(np.stack([item, begin, begin + words.shape[1]]), shard.doc_words))
            near_pairs.append(np.unique(np.stack([np.searchsorted(shard.doc_words, at, side="right") - 1, near]), axis=1))
    covered = np.concatenate([[0], np.cumsum(np.cumsum(hit[:-1]) > 0)])
    for doc in np.flatnonzero(np.diff(covered[shard.doc_words])).tolist():
        rows[doc]["n_hit"] = int(covered[shard.doc_words[doc + 1]] - covered[shard.doc_words[doc]])
    if spans:
        item, begin, end = _merged(np.concatenate(spans, axis=1), shard.doc_words)
        doc = np.searchsorted(shard.doc_words, begin, side="right") - 1
        for i, d, a, b, low in zip(*(x.tolist() for x in (item, doc, begin, end, shard.doc_words[doc]))):
            rows[d]["matches"].append({"item": phrases.items[i], "first": a - low, "end": b - low})
        for d, i in np.unique(np.concatenate(near_pairs, axis=1), axis=1).T.tolist():
            rows[d]["near_items"].append(phrases.items[i])
    return rows


def find_contamination(df: DataFrame, tests: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", test_text: str = "text") -> DataFrame:
    """Index all documents, store the index, and search it for every test phrase (see ``search_index``).

    One row for each row of ``df``: null and empty texts have no words and no
    matches, rows with a null or repeated key are searched like all others,
    and an empty table on either side finds nothing.
    """
    prepare(df.sparkSession)
    index = index_documents(df, key, text).checkpoint()
    return search_index(index, tests, item, test_text).withColumnRenamed("key", key)
