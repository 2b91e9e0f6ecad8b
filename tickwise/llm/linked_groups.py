"""Groups of similar documents from index entries that they share, verified on whole texts.

Documents that share an entry meet under the smallest one of it.  Where sketches
leave a link possible, the whole texts of the members come together in one task.
A group passes on only links that connect it further, never all its pairs, so
what it sends grows with its members.  A large group is split into blocks that
are compared two by two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.arrow_text import mix64, released, text_slices
from tickwise.llm.components import connected_components
from tickwise.llm.set_links import _whole_entries

BLOCK_MEMBERS = 4_000_000    # of all sets compared with each other in one task
BLOCK_SETS = 4096

#: Which of the other sketches, with their set sizes, may belong to sets similar enough to one: (sketch, size, others, sizes).
Possible = Callable[[np.ndarray, int, np.ndarray, np.ndarray], np.ndarray]


def set_digest(hashes: np.ndarray, seed: int) -> int:
    """A 64-bit digest of a whole set."""
    return int(mix64(hashes + np.uint64(seed)).sum().view(np.int64))


def connecting_links(sets: list[np.ndarray], possible: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets that the possible links connect, without those that close a circle.

    Sets with many possible partners come first, as most others hang on them.
    """
    size = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(size)[:-1]])
    token = np.unique(np.concatenate(sets), return_inverse=True)[1]
    group, open_, links = np.arange(len(sets)), np.ones(len(sets), bool), []
    for i in np.argsort(-possible.sum(axis=1), kind="stable").tolist():
        open_[i] = False
        ask = possible[i] & open_ & (group != group[i])
        if not ask.any():
            continue
        held = np.zeros(int(token.max()) + 1, np.int64)
        held[token[starts[i]:starts[i] + size[i]]] = 1
        both = np.add.reduceat(held[token], starts)
        for j in np.flatnonzero(ask & (100 * both >= percent * (size[i] + size - both))).tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def _meetings(sets: DataFrame) -> DataFrame:
    """``entry`` and ``set``: sets that share an entry meet under its smallest set, in blocks of bounded size."""
    def led(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every set of an entry but the smallest, with that one; rows come sorted by both."""
        entry_before, lead_before = None, 0
        for batch in batches:
            entry, member = (c.to_numpy() for c in batch.columns)
            if not len(entry):
                continue
            first = np.concatenate([[entry[0] != entry_before], entry[1:] != entry[:-1]])
            at = np.maximum.accumulate(np.where(first, np.arange(len(entry)), -1))
            lead = np.where(at >= 0, member[at], lead_before)
            entry_before, lead_before = entry[-1], lead[-1]
            yield pa.RecordBatch.from_arrays([pa.array(lead[~first]), pa.array(member[~first])], ["lead", "set"])

    met = (sets.select(F.explode("entries").alias("entry"), "set").repartition("entry").sortWithinPartitions("entry", "set")
           .mapInArrow(led, "lead long, set long").distinct().checkpoint())
    met = met.unionByName(met.select("lead", F.col("lead").alias("set")).distinct())
    blocks = F.ceil(F.greatest(F.sum("n") / BLOCK_MEMBERS, F.count(F.lit(1)) / BLOCK_SETS)).cast("long")
    # The join key differs from the grouping column, so a lead that many sets share can be split.
    large = (met.join(sets.select("set", "n"), "set").groupBy("lead").agg(blocks.alias("blocks")).where("blocks > 1")
             .select(F.bitwise_not("lead").alias("key"), "blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks"))
    shared = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                         lambda k: F.xxhash64("lead", F.least(own, k), F.greatest(own, k)))
    return (met.withColumn("key", F.bitwise_not("lead")).join(large, "key", "left")
            .select(F.explode(F.when(F.col("blocks").isNull(), F.array("lead")).otherwise(shared)).alias("entry"), "set"))


def connect_similar(sets: DataFrame, texts: DataFrame, shingler: Callable[[], Callable[[pa.Array], list[np.ndarray]]], possible: Possible,
                    kind: type, percent: int) -> DataFrame:
    """``node`` and ``component`` for every set that links with another.

    ``sets`` has a row for each distinct set: ``set`` (the key of a text that has
    it), its size ``n``, the digest ``a``, its index ``entries`` (sets similar
    enough share one) and a ``sketch`` of numbers of one ``kind``.  ``texts``
    are rows ``(set, text)``; ``shingler`` makes what turns them into sets.
    """
    short = sets.select("set", "n", "a", "sketch")

    def sketches(table: pa.Table, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        rows = table["sketch"].slice(a, b - a).to_pylist()
        return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1), table["n"].slice(a, b - a).to_numpy()

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sets of each entry that may link with another one there."""
        for table, starts in _whole_entries(batches):
            keep = np.zeros(table.num_rows, bool)
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                held, n = sketches(table, a, b)
                for i in range(b - a - 1):
                    partners = possible(held[i], int(n[i]), held[i + 1:], n[i + 1:])
                    keep[a + i] |= partners.any()
                    keep[a + i + 1:b] |= partners
            yield from table.select(["entry", "set"]).filter(pa.array(keep)).to_batches()

    kept = (_meetings(sets).join(short, "set").repartition("entry").sortWithinPartitions("entry")
            .select("entry", "set", "n", "sketch").mapInArrow(released(promising), "entry long, set long").checkpoint())

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between the sets of each entry, compared on their whole texts."""
        shingles = shingler()
        for table, starts in _whole_entries(batches):
            links = [np.zeros((0, 2), np.int64)]
            names = table["set"].to_numpy()
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                held, n = sketches(table, a, b)
                texts = table["text"].slice(a, b - a).combine_chunks()
                found = [s for c, d in text_slices(texts) for s in shingles(texts.slice(c, d - c))]
                # a key that repeats brings other texts along: only those that were sketched take part
                own = np.flatnonzero([set_digest(s, 1) == mark for s, mark in zip(found, table["a"].slice(a, b - a).to_pylist())])
                if len(own) > 1:
                    held, n = held[own], n[own]
                    pairs = np.array([possible(held[i], int(n[i]), held, n) for i in range(len(own))])
                    links += [names[[a + own[i], a + own[j]]][None] for i, j in connecting_links([found[i] for i in own], pairs, percent)]
            out = np.concatenate(links)
            yield pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], ["a", "b"])

    wanted = kept.select("set").distinct()
    links = (kept.join(short, "set").join(texts.join(wanted, "set", "left_semi"), "set").repartition("entry").sortWithinPartitions("entry")
             .select("entry", "set", "n", "a", "sketch", "text").mapInArrow(released(verified), "a long, b long"))
    return connected_components(links)
