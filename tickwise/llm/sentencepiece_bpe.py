"""Exact encoding and decoding with merge-type SentencePiece models.

Merging greedily has one property that makes a search possible: a sequence of
pieces is the encoding of its text exactly when each two neighbours, joined and
merged again, come apart at the same place.  So a text is encoded from left to
right with the longest piece that fits its left neighbour; where none fits, the
search steps back, and a field of failed positions keeps it from going the same
way twice.  An Aho-Corasick automaton finds the pieces that occur.
"""

from __future__ import annotations

import codecs

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.arrow_text import SpanHasher, code_points, cut_texts, kept, mix64, prepare, release_memory

BLANK = "▁"         # stands for a space inside pieces
SLOTS_LOG2 = 20          # words whose encoding a worker remembers
POOL = 4_000_000         # ids held for them
PAIRS = 100_000          # remembered checks of neighbours
NEVER = float("inf")
PROBES = ("a", "  a b  ", "\ta\r\nb", "\x00\U0001f600 　", "é́ A.b", "<s>a</s>")

codecs.register_error("replace_each_byte", lambda bad: ("�", bad.start + 1))


class PieceModel:
    """One model file (its bytes): a merge-type model with byte fallback that keeps all white space."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        pieces = library.id_to_piece(list(range(size)))
        self.id = {}
        self.rank = {}
        text = []
        bytes_of = [0] * 256
        for i, piece in enumerate(pieces):
            if library.is_byte(i):
                bytes_of[int(piece[3:5], 16)] = i
                text.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i) or library.is_unknown(i):
                text.append(b" \xe2\x81\x87 " if library.is_unknown(i) else b"")
            else:
                self.id[piece] = i
                self.rank[piece] = -library.get_score(i)
                text.append(piece.replace(BLANK, " ").encode())
        self.byte_id = bytes_of
        self.plain = np.array([not (library.is_byte(i) or library.is_control(i)) for i in range(size)])
        self.spaced = np.array([p.startswith(BLANK) for p in pieces])
        self.text = pa.array(text, pa.large_binary())
        self.automaton = ahocorasick.Automaton()
        for piece in self.id:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        # Where two neighbouring characters stand together in no piece, no merge crosses, and the text can be cut.
        inner = sorted({c for p in self.id if len(p) > 1 for c in p})
        self.inner = np.zeros(0x110000, np.uint16)
        self.inner[[ord(c) for c in inner]] = np.arange(1, len(inner) + 1)
        self.inner[32] = self.inner[ord(BLANK)]
        self.together = np.zeros((len(inner) + 1, len(inner) + 1), bool)
        for p in self.id:
            at = self.inner[[ord(c) for c in p]]
            self.together[at[:-1], at[1:]] = True
        if any(BLANK in p.lstrip(BLANK) for p in self.id):
            raise ValueError("a piece of this model runs across words, which this encoder does not support")
        self.spans = SpanHasher()
        self.point_value = mix64(np.arange(0x110000, dtype=np.uint64) + np.uint64(0x2545F4914F6CDD1D))
        self._forget()
        for probe in PROBES:
            if self.encode([probe])[0].as_py() != library.encode(probe):
                raise ValueError("only merge-type models with byte fallback and no normalisation are supported")

    def _forget(self) -> None:
        self.known = np.zeros(1 << SLOTS_LOG2, np.uint64)
        self.known_at = np.zeros(1 << SLOTS_LOG2, np.int32)
        self.known_size = np.zeros(1 << SLOTS_LOG2, np.int32)
        self.pool = np.zeros(POOL, np.int32)
        self.held = 0

    def merged(self, text: str) -> list[str]:
        """A short text merged from single characters, best pair first."""
        parts, rank = list(text), self.rank.get
        ranks = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < NEVER:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], NEVER)
        return parts

    def fit(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart where they meet; with no left one, whether the right one holds together."""
        if len(self.fits) >= PAIRS:
            self.fits.clear()
        fits = self.merged(left + right) == ([left, right] if left else [right])
        self.fits[left, right] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word with its leading blanks."""
        n = len(word)
        # Bit k at a position: a piece of k characters starts there; single characters always can.
        starts = [2] * n + [0]
        for end, size in self.automaton.iter(word):
            starts[end - size + 1] |= 1 << size
        known, fit = self.fits.get, self.fit
        failed = bytearray(n + 1)
        pieces, untried = [], []
        at, left, options = 0, "", starts[0]
        while at < n:
            while options:
                size = options.bit_length() - 1
                options ^= 1 << size
                if failed[at + size]:
                    continue
                piece = word[at:at + size]
                fits = known((left, piece))
                if fits is None:
                    fits = fit(left, piece)
                if fits:
                    pieces.append(piece)
                    untried.append(options)
                    at += size
                    left = piece
                    options = starts[at]
                    break
            else:
                failed[at] = 1
                at -= len(pieces.pop())
                options = untried.pop()
                left = pieces[-1] if pieces else ""
        ids = []
        for piece in pieces:
            known = self.id.get(piece)
            if known is None:
                ids += [self.byte_id[b] for b in piece.encode("utf-8", "replace")]
            else:
                ids.append(known)
        return ids

    def encode(self, texts: list[str | None]) -> pa.Array:
        """The ids of each text as a list array; null and empty texts have none."""
        texts = [" " + t.replace(BLANK, " ") if t else "" for t in texts]
        ids, sizes = [], np.zeros(len(texts), np.int64)
        for joined, pieces, row in cut_texts(texts):
            if not joined:
                continue
            points = code_points(joined)
            inner = self.inner[points]
            first = np.ones(len(points), bool)
            first[1:] = ~self.together[inner[:-1], inner[1:]]
            first[pieces[:-1][pieces[:-1] < len(points)]] = True
            first = np.flatnonzero(first)
            found, size = self._word_ids(joined, points, first)
            ids.append(found)
            sums = np.concatenate([[0], np.cumsum(size)])
            at = np.searchsorted(first, pieces)
            np.add.at(sizes, row, sums[at[1:]] - sums[at[:-1]])
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    def _word_ids(self, joined: str, points: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words that start at ``first``, and how many each word has."""
        end = np.append(first[1:], len(points))
        key = self.spans(self.point_value[points], first, end)
        slot = (key >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64)
        missing = np.flatnonzero(self.known[slot] != key)
        new, sample, back = np.unique(key[missing], return_index=True, return_inverse=True)
        where = missing[sample]
        words = [self.encode_word(joined[a:b].replace(" ", BLANK))
                 for a, b in zip(first[where].tolist(), end[where].tolist())]
        made = np.fromiter(map(len, words), np.int64, len(words))
        if self.held + made.sum() > len(self.pool):
            self._forget()
            if made.sum() > POOL // 2 or len(missing) < len(key):
                self.pool = np.zeros(max(POOL, 2 * int(made.sum())), np.int32)
                return self._word_ids(joined, points, first)
        begin = self.held + np.cumsum(made) - made
        self.pool[self.held:self.held + made.sum()] = np.fromiter((i for w in words for i in w), np.int32, made.sum())
        self.held += int(made.sum())
        at, size = self.known_at[slot].astype(np.int64), self.known_size[slot].astype(np.int64)
        at[missing], size[missing] = begin[back], made[back]
        self.known[slot[where]], self.known_at[slot[where]], self.known_size[slot[where]] = new, begin, made
        out = np.cumsum(size) - size
        return self.pool[np.repeat(at - out, size) + np.arange(size.sum())], size

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; a null list gives an empty text.

        Byte pieces that form no valid character become one replacement
        character for each byte.
        """
        rows = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        flat = ids.flatten()
        data = self.text.take(flat)
        offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(flat) + 1]
        content = memoryview(data.buffers()[2] or b"")
        flat = flat.to_numpy()
        out = []
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if a == b:
                out.append("")
                continue
            start = int(offsets[a]) + int(self.spaced[flat[a]])
            out.append(bytes(content[start:int(offsets[b])]).decode(errors="replace_each_byte"))
        return pa.array(out, pa.string())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A small whole file, from the local disk of the calling program or any store Spark reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).head()["content"])


def encode_text(df: DataFrame, model_path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the SentencePiece ids of each whole text, without begin or end ids.

    Null and empty texts have an empty list.  A column already named ``into``
    is replaced; every other column, row and repeat stays.
    """
    prepare(df.sparkSession)
    model = df.sparkSession.sparkContext.broadcast(read_bytes(df.sparkSession, model_path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = kept(PieceModel, model.value).encode(texts.to_pylist())
        release_memory()
        return ids

    return df.withColumn(into, encode(F.col(text)))


def decode_ids(df: DataFrame, model_path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that a list of SentencePiece ids stands for (null or empty list: empty text)."""
    prepare(df.sparkSession)
    model = df.sparkSession.sparkContext.broadcast(read_bytes(df.sparkSession, model_path))

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return kept(PieceModel, model.value).decode(lists)

    return df.withColumn(into, decode(F.col(ids)))
