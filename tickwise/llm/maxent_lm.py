"""A hashed maximum-entropy language model, and how well it predicts each document.

Every training word has a place in a tree of classes.  The most frequent words
hang near its root, in classes of falling frequency; all others are spread
evenly over its leaves by their hash.  At each node a softmax picks the next
branch: it starts from the corpus-wide counts below each branch and is tilted
by hashed n-gram and skip features of the words before.  The weights of these
features are learned by local gradient steps over all training tokens, a part
of each chunk in each round, and averaged after the round.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from copy import copy
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.arrow_text import WordHasher, mix64, prepare, text_slices
from tickwise.session import fresh_folder

WHITE_SPACE = b" \t\n\x0b\f\r"
END = np.uint64(0x7FB5D329728EA185)     # stands for the end of a text among the word hashes
UNKNOWN = np.uint64(0)   # stands for every word that the training texts lack
WIDTH = 32               # branches of a node
SINGLES, CLASSES = 8, 20     # branches of the root that are single words, and classes of WIDTH words
REST_BITS = 2            # the other branches of the root lead to all other words
FREQUENT = SINGLES + CLASSES * WIDTH
LEAF_BITS = REST_BITS + 15   # of the deepest tree
FEATURES = 4
ROUNDS = 3
STRETCH = 1 << 15        # tokens whose features are held at once
RANGE_ROWS = 500_000     # word counts looked up in one group
STEP = 0.25              # size of a gradient step
SMOOTHING = 0.1


def _bytes(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array([a.tobytes()], pa.binary()) for a in arrays]


def chunk_corpus(df: DataFrame, key: str, text: str, train: str) -> DataFrame:
    """The tokens of all texts as compact chunks of about 4 MB of text, written down once.

    ``vocabulary`` holds a chunk's distinct token hashes in order, ``seen``
    how often its training texts have each, ``tokens`` the texts as indexes
    into it; ``learn`` marks the training texts.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                words, rows = hasher(batch.column(1).slice(a, b - a))
                rows = rows + np.arange(len(rows))
                tokens = np.full(rows[-1], END, np.uint64)
                inside = np.ones(len(tokens), bool)
                inside[rows[1:] - 1] = False
                tokens[inside] = words
                vocabulary, index = np.unique(tokens, return_inverse=True)
                learn = batch.column(2).slice(a, b - a).fill_null(False).to_numpy(zero_copy_only=False)
                taught = np.repeat(learn, np.diff(rows))
                seen = np.bincount(index[taught], minlength=len(vocabulary))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().int >> 65], pa.int64()),
                     pa.array([batch.column(0).slice(a, b - a).to_pylist()], pa.list_(pa.int64())),
                     *_bytes(rows.astype(np.uint32), vocabulary, seen.astype(np.uint32), index.astype(np.uint32), learn)],
                    ["chunk", "keys", "rows", "vocabulary", "seen", "tokens", "learn"])

    path = fresh_folder(df.sparkSession, "tokens") + "/chunks"
    (df.select(F.col(key).cast("long"), text, train)
     .mapInArrow(chunks, "chunk long, keys array<long>, rows binary, vocabulary binary, seen binary, tokens binary, learn binary")
     .write.parquet(path))
    return df.sparkSession.read.parquet(path)


def count_words(chunks: DataFrame) -> DataFrame:
    """Corpus-wide training counts for every chunk's vocabulary.

    The hash range is cut into parts of bounded size; each part adds up its
    words over all chunks and answers every chunk.  One row for each chunk and
    part with the counts in order, and one row without chunk for each part
    with its totals, its most frequent words and the totals of its leaves.
    """
    entries = chunks.agg(F.sum(F.length("vocabulary") / 8)).head()[0] or 0
    bits = max(4, int(np.ceil(np.log2(entries / RANGE_ROWS + 1))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, seen = np.frombuffer(row["vocabulary"], np.uint64), np.frombuffer(row["seen"], np.uint32)
                ends = np.searchsorted(words >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64)).tolist()
                for part, (a, b) in enumerate(zip(ends, ends[1:])):
                    if b > a:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([part]), pa.array([row["chunk"]]), *_bytes(words[a:b], seen[a:b])],
                            ["part", "chunk", "words", "seen"])

    def add_up(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(x.as_py(), np.uint64) for x in table["words"]]
        seen = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["seen"]])
        distinct, place = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(place, seen, len(distinct)).astype(np.int64)
        ends = np.cumsum([len(w) for w in words])
        counts = [c.tobytes() for c in np.split(total[place], ends[:-1])]
        top = np.lexsort((distinct, -total))[:FREQUENT]
        leaf, first = np.unique((distinct >> np.uint64(64 - LEAF_BITS)).astype(np.int64), return_index=True)
        leaves = np.stack([leaf, np.add.reduceat(total, first), np.add.reduceat((total > 0).astype(np.int64), first)])
        part = table["part"][0].as_py()
        return pa.table({
            "chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()),
            "part": pa.array([part] * (len(words) + 1), pa.int64()),
            "counts": pa.array([*counts, total[top].tobytes()], pa.binary()),
            "top": pa.array([None] * len(words) + [distinct[top].tobytes()], pa.binary()),
            "leaves": pa.array([None] * len(words) + [leaves.tobytes()], pa.binary())})

    parts = chunks.select("chunk", "vocabulary", "seen").mapInArrow(cut, "part long, chunk long, words binary, seen binary")
    return parts.groupBy("part").applyInArrow(
        add_up, "chunk long, part long, counts binary, top binary, leaves binary").checkpoint()


class Model:
    """Softmaxes over the branches of a tree of words, given hashed features of the words before."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, leaf_tokens: np.ndarray, leaf_words: np.ndarray):
        """From the most frequent words, and the training tokens and distinct words of every leaf."""
        self.total, self.distinct = int(leaf_tokens.sum()), int(leaf_words.sum())
        order = np.argsort(words)
        self.words, self.number = words[order], order
        self.depth = next((d for d in (1, 2) if 1 << REST_BITS + 5 * d >= self.distinct), 3)
        leaf = (words >> np.uint64(64 - LEAF_BITS)).astype(np.int64)
        mass = leaf_tokens + SMOOTHING * leaf_words
        np.subtract.at(mass, leaf, counts + SMOOTHING)
        mass[0] += SMOOTHING         # the leaf of unknown words
        mass = np.maximum(mass, 0)
        levels = [mass.reshape(-1, 1 << LEAF_BITS - REST_BITS - 5 * d).sum(axis=1) for d in range(self.depth + 1)]
        often = np.zeros(FREQUENT)
        often[:len(counts)] = counts + SMOOTHING
        classes = often[SINGLES:].reshape(CLASSES, WIDTH)
        root = np.concatenate([often[:SINGLES], classes.sum(axis=1), levels[0]])
        self.start = np.log(np.maximum(np.concatenate(
            [root[None], classes, *(x.reshape(-1, WIDTH) for x in levels[1:])]), 1e-20)).astype(np.float32)
        self.leaf_mass = levels[-1]
        # The tables of weights grow with the vocabulary, up to 8 MB.
        self.row_bits = min(max(self.distinct.bit_length(), 13), 16)
        self.weights = np.zeros((1 << self.row_bits, WIDTH), np.float32)

    def numbers(self, tokens: np.ndarray) -> np.ndarray:
        """Rank of each frequent word, -1 for all others."""
        if not len(self.words):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, self.number[at], -1)

    def choices(self, tokens: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The way from the root to each word: places of the words, nodes passed, and branches taken there."""
        place = np.arange(len(tokens))
        rest, grouped = place[number < 0], place[number >= SINGLES]
        group, member = np.divmod(number[grouped] - SINGLES, WIDTH)
        root = number.copy()
        root[grouped] = SINGLES + group
        path = (tokens[rest] >> np.uint64(64 - LEAF_BITS)).astype(np.int64)
        root[rest] = SINGLES + CLASSES + (path >> LEAF_BITS - REST_BITS)
        places, nodes, branches = [place, grouped], [np.zeros_like(place), 1 + group], [root, member]
        base = 1 + CLASSES
        for level in range(self.depth):
            above = path >> LEAF_BITS - REST_BITS - 5 * level
            places.append(rest)
            nodes.append(base + above)
            branches.append((path >> LEAF_BITS - REST_BITS - 5 * (level + 1)) % WIDTH)
            base += 1 << REST_BITS + 5 * level
        return np.concatenate(places), np.concatenate(nodes), np.concatenate(branches)

    def features(self, tokens: np.ndarray, number: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Hashed context of each token: the word before, the one before that, both, and the last frequent word.

        ``first`` marks the tokens that start a text, which have no context.
        """
        place = np.arange(len(tokens))
        begin = np.maximum.accumulate(np.where(first, place, 0))
        one = np.where(place - 1 >= begin, np.roll(tokens, 1), END)
        two = np.where(place - 2 >= begin, np.roll(tokens, 2), END)
        known = np.concatenate([[-1], np.maximum.accumulate(np.where(number >= 0, place, -1))[:-1]])
        last = np.where(known >= begin, tokens[known], END)
        context = np.stack([one, two, mix64(one) + two, last])
        return mix64(context + np.arange(1, FEATURES + 1, dtype=np.uint64)[:, None])

    def rows(self, features: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The row of weights for each feature at a node."""
        mixed = (features ^ (node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(64 - self.row_bits)).astype(np.uint16)

    def log_softmax(self, rows: np.ndarray, node: np.ndarray) -> np.ndarray:
        score = self.start[node]
        for r in rows:
            score += self.weights[r]
        score -= score.max(axis=1, keepdims=True)
        return score - np.log(np.exp(score).sum(axis=1, keepdims=True))

    def learn(self, tokens: np.ndarray, first: np.ndarray, size: np.ndarray, batch: int = 2048) -> None:
        """Gradient steps over all of the tokens; ``size`` gathers each row's squared gradients."""
        number = self.numbers(tokens)
        for a in range(0, len(tokens), STRETCH):
            low = max(a - STRETCH, 0)      # context reaches back over the cut
            part = slice(low, a + STRETCH)
            features = self.features(tokens[part], number[part], first[part])[:, a - low:]
            place, node, branch = self.choices(tokens[a:a + STRETCH], number[a:a + STRETCH])
            for i in range(0, len(place), batch):
                step = slice(i, i + batch)
                self._step(self.rows(features[:, place[step]], node[step]), node[step], branch[step], size)

    def _step(self, rows: np.ndarray, node: np.ndarray, branch: np.ndarray, size: np.ndarray) -> None:
        slope = np.exp(self.log_softmax(rows, node))
        slope[np.arange(len(branch)), branch] -= 1
        flat = rows.ravel()
        order = np.argsort(flat, kind="stable")
        ranked = flat[order]
        start = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        total = np.add.reduceat(slope[order % len(branch)], start, axis=0)
        touched = ranked[start]
        size[touched] += (total * total).mean(axis=1)
        self.weights[touched] -= STEP * total / np.sqrt(size[touched] + 1)[:, None]

    def log10(self, tokens: np.ndarray, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log10 probability of each token after those before it; ``counts`` are those of the training texts."""
        tokens = np.where(counts > 0, tokens, UNKNOWN)
        number = self.numbers(tokens)
        out = np.zeros(len(tokens))
        for a in range(0, len(tokens), STRETCH):
            low = max(a - STRETCH, 0)      # context reaches back over the cut
            part, own = slice(low, a + STRETCH), slice(a, a + STRETCH)
            features = self.features(tokens[part], number[part], first[part])[:, a - low:]
            place, node, branch = self.choices(tokens[own], number[own])
            for i in range(0, len(place), 1 << 13):
                step = slice(i, i + (1 << 13))
                value = self.log_softmax(self.rows(features[:, place[step]], node[step]), node[step])
                np.add.at(out, a + place[step], value[np.arange(len(value)), branch[step]])
        rest = np.flatnonzero(number < 0)
        leaf = (tokens[rest] >> np.uint64(64 - REST_BITS - 5 * self.depth)).astype(np.int64)
        out[rest] += np.log((counts[rest] + SMOOTHING) / self.leaf_mass[leaf])
        return out / np.log(10)


def _start(counted: DataFrame) -> Model:
    """The model before it has learned: corpus counts alone."""
    parts = counted.where("chunk is null")
    top = (parts.select("top", "counts").mapInArrow(_unpacked, "word long, n long")
           .orderBy(F.desc("n"), "word").where("n > 0").limit(FREQUENT).toArrow())

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.frombuffer(part.as_py(), np.int64).reshape(3, -1)],
                                                 ["leaf", "tokens", "words"])

    # One row for each leaf of the deepest tree, so at most 1 << LEAF_BITS.
    found = (parts.select("leaves").mapInArrow(leaves, "leaf long, tokens long, words long")
             .groupBy("leaf").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).toArrow())
    totals = np.zeros((2, 1 << LEAF_BITS), np.int64)
    totals[:, found["leaf"].to_numpy()] = found["tokens"].to_numpy(), found["words"].to_numpy()
    return Model(top["word"].to_numpy().view(np.uint64), top["n"].to_numpy(), *totals)


def train_model(chunks: DataFrame, counted: DataFrame) -> Model:
    """Learn the weights from every training token once: local steps in each task, then the average.

    Each row of weights is averaged over the tasks in proportion to what they
    learned about it.
    """
    model = _start(counted)
    height = 1024            # rows of weights sent together
    for turn in range(ROUNDS):
        shared = chunks.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            local = copy(shared.value)
            local.weights = local.weights.copy()
            size = np.zeros(len(local.weights), np.float32)
            for batch in batches:
                for i in range(batch.num_rows):
                    rows, vocabulary, index, taught = (np.frombuffer(batch.column(k)[i].as_py(), kind)
                                                       for k, kind in enumerate((np.uint32, np.uint64, np.uint32, bool)))
                    index = index[np.repeat(taught, np.diff(rows))]
                    part = slice(len(index) * turn // ROUNDS, len(index) * (turn + 1) // ROUNDS)
                    if part.stop > part.start:
                        tokens = vocabulary[index[part]]
                        local.learn(tokens, np.concatenate([[True], tokens[:-1] == END]), size)
            # Groups of tasks grow with the square root of their number, and so does what a group adds up.
            group = isqrt(TaskContext.get().partitionId())
            for block in range(0, len(size) if size.any() else 0, height):
                part = slice(block, block + height)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([group]), *_bytes(size[part], local.weights[part] * size[part, None])],
                    ["block", "tasks", "size", "total"])

        def add(table: pa.Table) -> pa.Table:
            size, total = np.zeros(height), np.zeros((height, WIDTH))
            for one, part in zip(table["size"], table["total"]):
                size += np.frombuffer(one.as_py(), np.float32)
                total += np.frombuffer(part.as_py(), np.float32).reshape(total.shape)
            return pa.table([table["block"][:1], table["tasks"][:1], *_bytes(size.astype(np.float32), total.astype(np.float32))],
                            names=table.column_names)

        schema = "block long, tasks long, size binary, total binary"
        summed = (chunks.select("rows", "vocabulary", "tokens", "learn").mapInArrow(learn, schema)
                  .groupBy("block", "tasks").applyInArrow(add, schema))
        weights = model.weights.copy()
        for row in summed.groupBy("block").applyInArrow(add, schema).toLocalIterator():
            size = np.frombuffer(row["size"], np.float32)
            total = np.frombuffer(row["total"], np.float32).reshape(height, WIDTH)
            known = np.flatnonzero(size)
            weights[row["block"] + known] = total[known] / size[known, None]
        model = copy(model)
        model.weights = weights
    return model


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(word, np.int64)), pa.array(np.frombuffer(n, np.int64))], ["word", "n"])


def score_documents(df: DataFrame, train: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each whole text under a model learned from the rows where ``train`` holds.

    Words are split at ASCII white space with A-Z lower-cased, and each text
    ends with an end token; null and empty texts have only that.  ``n_known``
    counts tokens seen in training, ``train_tokens`` all training tokens,
    ``base_score`` is the text's score under smoothed word counts alone.
    ``key`` is an integer column; repeated and null keys are scored row by row.
    """
    prepare(df.sparkSession)
    chunks = chunk_corpus(df, key, text, train)
    counted = count_words(chunks)
    shared = df.sparkSession.sparkContext.broadcast(train_model(chunks, counted))
    answers = (counted.where("chunk is not null").groupBy("chunk")
               .agg(F.array_sort(F.collect_list(F.struct("part", "counts"))).alias("answers")))
    whole = chunks.select("chunk", "keys", "rows", "vocabulary", "tokens").join(
        answers.select("chunk", F.col("answers.counts").alias("counts")), "chunk")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        spread = np.log10(model.total + SMOOTHING * (model.distinct + 1))
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("keys", "rows", "vocabulary", "tokens", "counts")}
                rows = np.frombuffer(row["rows"], np.uint32).astype(np.int64)
                index = np.frombuffer(row["tokens"], np.uint32)
                counts = np.frombuffer(b"".join(row["counts"]), np.int64)[index].astype(np.float64)
                first = np.zeros(len(index), bool)
                first[rows[:-1]] = True
                value = model.log10(np.frombuffer(row["vocabulary"], np.uint64)[index], counts, first)
                add = lambda x: np.add.reduceat(x, rows[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], pa.int64()), pa.array(np.diff(rows)), pa.array(add((counts > 0).astype(np.int64))),
                     pa.array(np.full(len(rows) - 1, model.total)), pa.array(add(np.log10(counts + SMOOTHING) - spread)), pa.array(add(value))],
                    ["key", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (whole.drop("chunk").mapInArrow(
        score, "key long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
        .withColumnRenamed("key", key))
