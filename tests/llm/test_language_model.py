"""The class tree of the language model on a small made-up vocabulary."""

import numpy as np
import pytest

from tickwise.llm import maxent_lm
from tickwise.llm.arrow_text import mix64

WORDS = mix64(np.arange(1, 3001, dtype=np.uint64))
COUNTS = 1 + 4000 // np.arange(1, 3001)


@pytest.fixture
def model():
    leaf = (WORDS >> np.uint64(64 - maxent_lm.LEAF_BITS)).astype(np.int64)
    tokens, words = (np.bincount(leaf, n, 1 << maxent_lm.LEAF_BITS).astype(np.int64) for n in (COUNTS, np.ones_like(COUNTS)))
    return maxent_lm.Model(WORDS[:maxent_lm.FREQUENT], COUNTS[:maxent_lm.FREQUENT], tokens, words)


def after(model, context, words, counts):
    """Log10 probability of each word right after the same context."""
    context = np.asarray(context, np.uint64)
    size = len(context) + 1
    tokens = np.concatenate([np.append(context, w) for w in words])
    seen = np.ones(len(tokens), np.int64)
    seen[size - 1::size] = counts
    return model.log10(tokens, seen, np.arange(len(tokens)) % size == 0)[size - 1::size]


def test_an_untrained_model_gives_the_smoothed_counts(model):
    words, counts = np.append(WORDS, np.uint64(12345)), np.append(COUNTS, 0)
    expected = np.log10((counts + 0.1) / (COUNTS.sum() + 0.1 * (len(WORDS) + 1)))
    assert after(model, [WORDS[3]], words, counts) == pytest.approx(expected, abs=1e-4)


def test_context_tells_rare_words_apart_and_probabilities_sum_to_one(model):
    cue, rare, other = WORDS[2000], WORDS[2990], WORDS[2991]
    rng = np.random.default_rng(3)
    text = rng.choice(WORDS, 20_000, p=COUNTS / COUNTS.sum())
    text[::40], text[1::40] = cue, rare
    first = np.zeros(len(text), bool)
    first[0] = True
    size = np.zeros(len(model.weights), np.float32)
    before = after(model, [WORDS[0], cue], [rare, other], [1, 1])
    model.learn(text, first, size)
    learned = after(model, [WORDS[0], cue], [rare, other], [1, 1])
    assert learned[0] > before[0] + 1 and learned[0] > learned[1] + 1
    for context in ([WORDS[0], cue], [WORDS[5], WORDS[6], WORDS[2500]]):
        every = after(model, context, np.append(WORDS, np.uint64(12345)), np.append(COUNTS, 0))
        assert (10 ** every).sum() == pytest.approx(1, abs=1e-3)
