"""Small Arrow and numpy helpers shared by the text operators.

A batch of texts is one UTF-8 buffer with row offsets, so word splitting and
hashing run over the bytes of many documents at once.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tickwise.session import ship_package, work_root

BATCH_ROWS = 2000
SLICE_BYTES = 1 << 20        # text handled at once inside a task
SEGMENT_BYTES = 1 << 19      # text hashed at once
SLICE_CHARS = 1 << 19
OTHER, LETTER, NUMBER, SPACE = range(4)


def spare_name(df: DataFrame, name: str) -> str:
    """A column name that the table does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def prepare(spark: SparkSession) -> None:
    """Set a session up for the text operators.

    Texts are long, so the batches that go to Python hold few rows; tasks can
    import this package; and checkpoints have a folder.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    ship_package(spark)
    work_root(spark)


_KEPT: dict[tuple, list] = {}      # what was made, and the task that used it last


def kept(make: Callable, *given):
    """What ``make(*given)`` returns, made once in a worker.

    Workers serve one stage after another, so what only earlier tasks used
    goes before something new is made.
    """
    context = TaskContext.get()
    task = context.taskAttemptId() if context else None
    if (make, given) not in _KEPT:
        for old in [k for k, (_, user) in _KEPT.items() if user != task]:
            del _KEPT[old]
        _KEPT[make, given] = [make(*given), task]
    _KEPT[make, given][1] = task
    return _KEPT[make, given][0]


def release_memory() -> None:
    """Hand freed memory back to the machine; workers stay alive, idle ones too, beside the executor that needs it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)     # glibc only
    if trim:
        trim(0)


def released(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` over the batches of a task, after which the worker keeps no memory that it does not use."""
    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return run


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges ``(first, end)`` of about ``limit`` bytes each; a longer text gets a range of its own."""
    _, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end
        first = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts as one array, and each row's start in it (one more entry than rows).

    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def cut_texts(texts: list[str | None], limit: int = SLICE_CHARS) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Texts joined into strings of about ``limit`` characters, in order.

    Yields the joined string, where each piece starts (one more entry than
    pieces) and the row of each piece.  A longer text is cut into pieces, only
    before a space that follows another character, where no token of the
    vocabularies here can continue.
    """
    pieces: list[str] = []
    rows: list[int] = []
    held = 0
    for row, text in enumerate(texts):
        text = text or ""
        at = 0
        while True:
            end = len(text)
            if end - at > limit:
                end = text.find(" ", at + limit)
                while end > 0 and text[end - 1].isspace():
                    end = text.find(" ", end + 1)
                end = len(text) if end < 0 else end
            pieces.append(text[at:end])
            rows.append(row)
            held += end - at
            at = end
            if held >= limit:
                yield _joined(pieces, rows)
                pieces, rows, held = [], [], 0
            if at >= len(text):
                break
    if pieces:
        yield _joined(pieces, rows)


def _joined(pieces: list[str], rows: list[int]) -> tuple[str, np.ndarray, np.ndarray]:
    starts = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
    return "".join(pieces), starts, np.array(rows, np.int64)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    every = "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, sys.maxunicode + 1)))
    for name, value in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE)):
        for m in regex.finditer(name, every):
            shift = 0x800 if m.start() >= 0xD800 else 0
            classes[m.start() + shift:m.end() + shift] = value
    return classes


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])]


class SpanHasher:
    """64-bit hashes of spans of an array, read off running sums of a polynomial."""

    _STEP = 0x9E3779B97F4A7C15 & ~7 | 5

    def __init__(self, size: int = SEGMENT_BYTES):
        self._grow(size)

    def _grow(self, size: int) -> None:
        step = np.full(size + 1, self._STEP, np.uint64)
        step[0] = 1
        self.power = np.cumprod(step)
        step[1:] = pow(self._STEP, -1, 1 << 64)
        self.inverse = np.cumprod(step)

    def __call__(self, values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``values[first:end]`` for each span; ``values`` are scrambled 64-bit integers."""
        if len(values) >= len(self.power):
            self._grow(len(values))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.power[:len(values)], out=sums[1:])
        return mix64((sums[end] - sums[first]) * self.inverse[first])


class WordHasher:
    """64-bit hashes of all words of a batch of texts, with A-Z lower-cased.

    A word is a longest run of bytes outside ``separators`` (ASCII codes; every
    byte of a non-ASCII character belongs to a word).  The hash of a word is a
    polynomial in its bytes, so no Python code runs per word.
    """

    def __init__(self, separators: bytes):
        self.word_byte = np.ones(256, bool)
        self.word_byte[np.frombuffer(separators, np.uint8)] = False
        lower = np.arange(256, dtype=np.uint64)
        lower[65:91] += np.uint64(32)
        self.byte_value = mix64(lower + np.uint64(0x51ED270B0929A3E5))
        self.spans = SpanHasher()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and each row's first word (one more entry than rows)."""
        data, rows = text_bytes(texts)
        hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for a, b in self._segments(data, rows):
            part = data[a:b]
            word = self.word_byte[part]
            cut = np.zeros(len(part) + 1, bool)
            cut[rows[np.searchsorted(rows, a):np.searchsorted(rows, b, side="right")] - a] = True
            cut[0] = cut[-1] = True
            first = word.copy()
            first[1:] &= ~word[:-1] | cut[1:-1]
            last = word
            last[:-1] &= ~word[1:] | cut[1:-1]
            first, last = np.flatnonzero(first), np.flatnonzero(last)
            hashes.append(self.spans(self.byte_value[part], first, last + 1))
            starts.append(first + a)
        starts = np.concatenate(starts)
        return np.concatenate(hashes), np.searchsorted(starts, rows)

    def _segments(self, data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Byte ranges that cut no word."""
        a = 0
        while a < len(data):
            b = min(a + SEGMENT_BYTES, len(data))
            if b < len(data):
                row = rows[np.searchsorted(rows, b, side="right") - 1]
                if row > a:
                    b = int(row)
                else:
                    gaps = np.flatnonzero(~self.word_byte[data[a:b]])
                    while not len(gaps) and b < len(data):
                        a_next, b = b, min(b + SEGMENT_BYTES, len(data))
                        gaps = np.flatnonzero(~self.word_byte[data[a_next:b]]) + a_next - a
                    b = a + int(gaps[-1]) + 1 if len(gaps) else b
                    end = rows[np.searchsorted(rows, a, side="right")]
                    b = min(b, int(end))
            yield a, b
            a = b


def window_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words inside a row, and each row's first window.

    A row with fewer words, but not none, is one window of all its words.
    """
    count = np.diff(rows)
    windows = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(windows)])
    row = np.repeat(np.arange(len(count)), windows)
    at = np.arange(first[-1]) - first[row] + rows[row]
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    end = rows[row + 1]
    for k in range(size):
        inside = at + k < end
        out = mix64(out + np.where(inside, padded[at + k], np.uint64(0)) + np.uint64(k + 1))
    return out, first
