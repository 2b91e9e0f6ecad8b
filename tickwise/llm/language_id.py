"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds all substrings of a sample of its
labelled text.  A text is parsed into the longest phrases that each automaton
knows; the fewer phrases, normalised by the size of the sample, the closer the
text is to that language.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.arrow_text import LETTER, character_classes, code_points, kept, prepare, release_memory

SAMPLES = 128            # labelled texts that each language learns from
SAMPLE_CHARS = 240       # characters taken from each
SEGMENT = 1000           # characters parsed at a stretch
UNKNOWN = "und"
BATCH_CHARS = 1 << 20


def sample_languages(df: DataFrame, text: str = "text", lang: str = "lang",
                     samples: int = SAMPLES, sample_chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """Text to learn from: for each language, up to ``samples`` excerpts of ``sample_chars`` characters.

    Every labelled row takes part in the draw.  Texts fall into ``samples``
    bins by hash and each bin keeps one, so the result has a fixed bound and
    no language's rows meet in one task.
    """
    key = F.xxhash64(F.col(text))
    spare = F.greatest(F.char_length(text) - sample_chars, F.lit(0)) + 1
    drawn = (df.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
             .select(F.col(lang).alias("lang"), F.pmod(key, F.lit(samples)).alias("bin"), F.xxhash64(key).alias("draw"),
                     F.substring(F.col(text), F.pmod(key, spare).cast("int") + 1, F.lit(sample_chars)).alias("part"))
             .groupBy("lang", "bin").agg(F.min_by("part", F.struct("draw", "part")).alias("part")))
    texts: dict[str, list[str]] = {}
    for row in drawn.orderBy("lang", "bin").collect():
        texts.setdefault(row["lang"], []).append(row["part"])
    return {name: "\n".join(parts) for name, parts in texts.items()}


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of each state (symbol to state) of the automaton of all substrings."""
    steps: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in symbols:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(steps[q].copy())
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return steps


def pack_transitions(steps: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All transitions in one table without a cell for each state and symbol.

    Each state has an offset of its own; its step by a symbol stands at offset
    plus symbol, where ``owner`` holds the offset again and ``target`` the
    offset of the next state.
    """
    taken, used, offset = bytearray(3 * width), bytearray(3 * width), [0] * len(steps)
    slot, single = width, False
    for state in sorted(range(len(steps)), key=lambda i: -len(steps[i])):
        symbols = list(steps[state]) or [0]
        if len(symbols) == 1 and not single:     # these fill the gaps that the others left
            slot, single = width, True
        first = symbols[0]
        while used[slot - first] or any(taken[slot - first + c] for c in symbols):
            slot = taken.find(0, slot + 1)
            if slot + 2 * width > len(taken):
                taken.extend(bytes(len(taken)))
                used.extend(bytes(len(used)))
        offset[state] = slot - first
        used[slot - first] = 1
        for c in steps[state]:
            taken[slot - first + c] = 1
    owner, target = np.full(len(taken) + width, -1, np.int32), np.zeros(len(taken) + width, np.int32)
    for state, own in enumerate(steps):
        for c, to in own.items():
            owner[offset[state] + c] = offset[state]
            target[offset[state] + c] = offset[to]
    return np.array(offset, np.int32), owner, target


class CrossParser:
    """Suffix automata of several languages, parsed in step over many texts.

    Every character of the samples is a symbol of its own; all others are
    symbol 0, which no automaton knows.
    """

    def __init__(self, texts: dict[str, str]):
        self.names = sorted(texts)
        every = np.unique(code_points("".join(texts.values()).lower()))
        self.symbol = np.zeros(0x110000, np.int32)
        self.symbol[every] = np.arange(1, len(every) + 1)
        width = len(every) + 1
        self.roots, self.weight, owners, targets, base = [], [], [], [], 0
        # Where a phrase ends, the next one begins with the same character.
        self.restart = np.zeros((len(self.names), width), np.int32)
        for k, name in enumerate(self.names):
            symbols = self.symbol[code_points(texts[name].lower())]
            steps = suffix_automaton(symbols.tolist())
            offset, owner, target = pack_transitions(steps, width)
            self.restart[k] = offset[0] + base
            for c, to in steps[0].items():
                self.restart[k, c] = offset[to] + base
            owners.append(np.where(owner >= 0, owner + base, -1))
            targets.append(target + base)
            self.roots.append(offset[0] + base)
            self.weight.append(np.log2(len(symbols) + 2))
            base += len(owner)
        self.owner, self.target = np.concatenate(owners).astype(np.int32), np.concatenate(targets).astype(np.int32)
        self.roots, self.weight = np.array(self.roots, np.int32), np.array(self.weight)

    def phrases(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Phrases of each row (consecutive from ``starts``) in each language.

        Rows are parsed in segments of ``SEGMENT`` characters, all in step.
        """
        length = np.diff(starts)
        parts = -(-length // SEGMENT)
        row = np.repeat(np.arange(len(length)), parts)
        first = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = starts[row] + first * SEGMENT
        size = np.minimum(starts[row + 1] - begin, SEGMENT)
        order = np.argsort(-size, kind="stable")
        row, begin, size = row[order], begin[order], size[order]
        active = np.searchsorted(-size, -np.arange(SEGMENT), side="left")
        state = np.repeat(self.roots[:, None], len(row), axis=1)
        ended = np.ones(state.shape, np.int32)
        for k, n in enumerate(active.tolist()):
            if not n:
                break
            symbol = symbols[begin[:n] + k]
            at = state[:, :n] + symbol
            known = self.owner[at] == state[:, :n]
            ended[:, :n] += ~known
            state[:, :n] = np.where(known, self.target[at], self.restart[:, symbol])
        total = np.zeros((len(self.names), len(length)))
        for k in range(len(self.names)):
            total[k] = np.bincount(row, ended[k], len(length))
        return total

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how clearly it leads, from 0 to 1."""
        names: list[str] = []
        scores = []
        at = 0
        while at < len(texts):
            batch, held = [], 0
            while at < len(texts) and (not batch or held < BATCH_CHARS):
                batch.append((texts[at] or "").lower())
                held += len(batch[-1])
                at += 1
            points = code_points("".join(batch))
            starts = np.concatenate([[0], np.cumsum([len(t) for t in batch])]).astype(np.int64)
            letters = np.concatenate([[0], np.cumsum(character_classes()[points] == LETTER)])
            known = letters[starts[1:]] > letters[starts[:-1]]
            cost = self.phrases(self.symbol[points], starts) * self.weight[:, None]
            best = cost.argmin(axis=0)
            ranked = np.sort(cost, axis=0)
            lead = 1 - ranked[0] / ranked[1] if len(ranked) > 1 else np.ones(len(batch))
            names += [self.names[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())]
            scores.append(np.where(known, lead, 0.0))
        return names, np.concatenate([np.zeros(0), *scores])


def _parser(texts: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(texts))


def identify_language(df: DataFrame, samples: dict[str, str], text: str = "text") -> Column:
    """The language of each whole text as a struct of ``lang`` and ``score``.

    ``samples`` comes from ``sample_languages``.  A text that is null or has no
    letter, and every text if nothing was learned, is ``und`` with score 0.
    The score is the share of phrases saved against the second-best language
    (1 if only one language is known).
    """
    prepare(df.sparkSession)
    learned = tuple(sorted(samples.items()))

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        if not learned:
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        else:
            names, scores = kept(_parser, learned).predict(texts.to_pylist())
            release_memory()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(df[text])
