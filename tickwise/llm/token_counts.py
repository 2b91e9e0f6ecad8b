"""Counting byte-level BPE tokens with array operations.

Texts are cut into pre-tokens by the classes of their characters; the distinct
pre-tokens not remembered from before are held together as ragged numpy
arrays, and in each step every one of them applies its own lowest-ranked
merge.  The surviving symbols are its tokens.
"""

from __future__ import annotations

import json
import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.arrow_text import SPACE, SpanHasher, character_classes, code_points, cut_texts, mix64, prepare

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")    # after an apostrophe, a pre-token of their own
SLOTS_LOG2 = 20          # pre-tokens whose counts a worker remembers


def pre_token_starts(points: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of byte-level BPE begin in joined texts.

    A pre-token is a run of letters, of numbers or of other characters, with
    one space before it if there is one; an apostrophe with a contraction's
    ending; or the white space left between them.
    """
    kind = character_classes()[points]
    n = len(points)
    first = np.ones(n + 1, bool)
    first[1:-1] = kind[1:] != kind[:-1]
    edge = np.zeros(n + 1, bool)
    edge[pieces] = True
    first |= edge
    # The last of a run of white space before other text stands alone, or leads that text if it is a space.
    word = np.flatnonzero(first[1:-1] & ~edge[1:-1] & (kind[:-1] == SPACE)) + 1
    first[word - 1] = True
    led = points[word - 1] == 32
    first[word[led]] = False
    # Contractions: an apostrophe that begins a pre-token of its own, right before letters.
    quote = np.flatnonzero((points[:-1] == 39) & first[:-2] & first[1:-1] & ~edge[1:-1])
    ends = np.append(points, np.zeros(2, np.uint32))
    for ending in CONTRACTIONS:
        fits = quote[(quote + len(ending) < n)]
        for k, char in enumerate(ending):
            fits = fits[(ends[fits + 1 + k] == ord(char)) & ((k == 0) | ~edge[fits + 1 + k])]
        first[fits + 1] = False
        first[fits + 1 + len(ending)] = True
    return np.flatnonzero(first[:-1])


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeCounter:
    """Token counts for one vocabulary file (its JSON text)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, ids = spec["model"], spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.width = np.int64(max(ids.values()) + 1)
        left = np.array([ids[a] for a, _ in pairs], np.int64)
        right = np.array([ids[b] for _, b in pairs], np.int64)
        made = np.array([ids[a + b] for a, b in pairs], np.int64)
        key = left * self.width + right
        self.order = np.argsort(key, kind="stable")
        self.keys, self.made = key[self.order], made
        self.none = len(pairs)
        self.first_symbol = np.zeros(256, np.int64)
        for char, byte in byte_symbols().items():
            self.first_symbol[byte] = ids[char]
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.spans = SpanHasher()
        self.point_value = mix64(np.arange(sys.maxunicode + 1, dtype=np.uint64) + np.uint64(0x51ED270B0929A3E5))
        self.known = np.zeros(1 << SLOTS_LOG2, np.uint64)
        self.known_count = np.zeros(1 << SLOTS_LOG2, np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, or ``none``."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], self.none)

    def merged_lengths(self, words: list[str]) -> np.ndarray:
        """Tokens in each pre-token, all merged in step."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        length = np.fromiter(map(len, data), np.int64, len(data))
        symbol = self.first_symbol[np.frombuffer(b"".join(data), np.uint8)]
        owner = np.repeat(np.arange(len(data)), length)
        result = length.copy()
        pair = np.full(len(symbol), self.none)
        inner = owner[1:] == owner[:-1]
        pair[:-1][inner] = self.ranks(symbol[:-1][inner], symbol[1:][inner])
        while len(symbol):
            start = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(start, len(owner)))
            lowest = np.minimum.reduceat(pair, start)
            result[owner[start]] = sizes
            busy = np.repeat(lowest < self.none, sizes)
            if not busy.all():
                symbol, owner, pair = symbol[busy], owner[busy], pair[busy]
                if not len(symbol):
                    break
                sizes, lowest = sizes[lowest < self.none], lowest[lowest < self.none]
            chosen = np.flatnonzero(pair == np.repeat(lowest, sizes))
            # Of overlapping equal pairs ("aaa"), every second one merges, from the left.
            run = np.cumsum(np.concatenate([[True], np.diff(chosen) != 1]))
            place = np.arange(len(chosen)) - np.searchsorted(run, run)
            chosen = chosen[place % 2 == 0]
            symbol[chosen] = self.made[pair[chosen]]
            keep = np.ones(len(symbol), bool)
            keep[chosen + 1] = False
            changed = np.zeros(len(symbol), bool)
            changed[chosen] = True
            changed[np.maximum(chosen - 1, 0)] = True
            before = chosen - 2
            changed[before[before >= 0]] |= ~keep[before[before >= 0] + 1]
            symbol, owner, pair, changed = symbol[keep], owner[keep], pair[keep], changed[keep]
            at = np.flatnonzero(changed)
            nxt = np.minimum(at + 1, len(symbol) - 1)
            joined = (at + 1 < len(symbol)) & (owner[at] == owner[nxt])
            pair[at] = np.where(joined, self.ranks(symbol[at], symbol[nxt]), self.none)
        return result

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens in each text; a null has none."""
        total = np.zeros(len(texts), np.int64)
        if self.special is not None:
            parts, rows = [], []
            for row, text in enumerate(texts):
                found = self.special.split(text) if text else [""]
                total[row] = len(found) - 1
                parts += found
                rows += [row] * len(found)
            texts, rows = parts, np.array(rows, np.int64)
        else:
            rows = np.arange(len(texts))
        for joined, pieces, row in cut_texts(texts):
            if not joined:
                continue
            points = code_points(joined)
            first = pre_token_starts(points, pieces)
            sums = np.concatenate([[0], np.cumsum(self._counts(joined, points, first))])
            at = np.searchsorted(first, pieces)
            np.add.at(total, rows[row], sums[at[1:]] - sums[at[:-1]])
        return total

    def _counts(self, joined: str, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        end = np.append(first[1:], len(points))
        key = self.spans(self.point_value[points], first, end)
        slot = (key >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64)
        counts = self.known_count[slot]
        missing = np.flatnonzero(self.known[slot] != key)
        if len(missing):
            new, sample, back = np.unique(key[missing], return_index=True, return_inverse=True)
            at = missing[sample]
            lengths = self.merged_lengths([joined[a:b] for a, b in zip(first[at].tolist(), end[at].tolist())])
            counts[missing] = lengths[back]
            self.known[slot[at]], self.known_count[slot[at]] = new, lengths
        return counts


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> MergeCounter:
    return MergeCounter(vocabulary)


def read_text(spark: SparkSession, path: str) -> str:
    """A small whole file, from the local disk of the calling program or any store Spark reads."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).head()[0]


def count_tokens(df: DataFrame, vocabulary_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of byte-level BPE tokens of each whole text.

    ``vocabulary_path`` is a tokenizer file in the JSON format of the
    ``tokenizers`` library.  Special strings inside a text count as one token,
    as that library's default has it.  Null and empty texts have 0 tokens; a
    column already named ``into`` is replaced; every other column, row and
    repeat stays.
    """
    prepare(df.sparkSession)
    vocabulary = df.sparkSession.sparkContext.broadcast(read_text(df.sparkSession, vocabulary_path))

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary.value)
        return pa.array(counter.count(texts.to_pylist()), pa.int64())

    return df.withColumn(into, tokens(F.col(text)))
