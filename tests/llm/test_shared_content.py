"""The conversation trie, HyperMinHash near copies and ranked search against brute force, on small invented rows."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tickwise.llm import hyper_minhash, linked_groups, ngram_join, prefix_trie, ranked_search
from tickwise.session import ship_package

SPACE = " \t\n\x0b\f\r"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return [w for w in re.split(f"[{SPACE}]+", text or "") if w]


# --- conversations ----------------------------------------------------------

@pytest.fixture(scope="module")
def chats():
    """Made-up chat turns: shared openings, equal conversations, null roles, texts and turn numbers."""
    rng = random.Random(3)
    said = ["hello there", "Hello there", "a b  c", "", "one\ttwo", "long " * 40]
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 3, 5, 9, 14])):
            rows.append((conv * 7, turn, rng.choice(["user", "assistant"]) if turn > 2 else "user", rng.choice(said[:2] if turn < 3 else said)))
    rows += [(500, None, None, None), (500, 3, "user", "hello there"), (501, 0, "", ""), (None, 0, "user", "lost")]
    rows += [(c, t, "user", f"same {t}") for c in range(600, 640) for t in range(4)]
    return rows


def nodes_of(rows, members):
    """Every prefix with its figures, from the definition."""
    turns = {m: [] for m in members}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns.setdefault(conv, []).append((role or "", text or ""))
    under = {}
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            under.setdefault(tuple(said[:depth]), []).append(conv)
    out = {}
    for prefix, convs in under.items():
        inside = [p for p in under if p[:len(prefix)] == prefix]
        out[min(convs), len(prefix)] = (
            min(under[prefix[:-1]]) if prefix else None, len(convs), sum(len(p) == len(prefix) + 1 for p in inside),
            sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in inside) for p in inside),
            sum((len(under[p]) - 1) * len(words(p[-1][1])) for p in inside if p),
            ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(prefix)))
    return out


def test_trie_equals_its_definition(spark, chats):
    turns = spark.createDataFrame([(*r, "x") for r in chats], "conv_id long, turn long, role string, text string, depth string").repartition(3)
    members = spark.createDataFrame([(r[0],) for r in chats if r[0] is not None] + [(9000,), (9001,)], "conv_id long")
    nodes, ends = prefix_trie.build_trie(turns, members)
    listed = {(r.conv_id, r.depth): r.members for r in prefix_trie.listed_members(ends).collect()}
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, listed.get((r.conv_id, r.depth), ""))
             for r in nodes.collect()}
    assert found == nodes_of(chats, {r.conv_id for r in members.collect()})


def test_trie_without_conversations(spark):
    nodes, ends = prefix_trie.build_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == 0 and ends.count() == 0


# --- near copies ----------------------------------------------------------------

@pytest.fixture(scope="module")
def copies():
    """Made-up texts with chains of small changes, many copies of one text, short texts and nulls."""
    rng = random.Random(8)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = [" ".join(prose(rng.randrange(3, 200))) for _ in range(50)]
    for base in (prose(150), prose(400), prose(30)):
        chain = base
        for i in range(40):
            source = chain if i % 2 else base
            changed = list(source)
            for _ in range(rng.choice([1, 1, 2, 4])):
                changed[rng.randrange(len(changed))] = f"new{rng.randrange(10 ** 6)}"
            chain = changed
            texts.append(" ".join(changed))
    texts += ["short one", "Short  One", "a b c d e f g h", "a b c d e f g h i", None, "", " \n", texts[0], texts[0].upper(), "x" * 3000]
    return texts


def components_of(texts, size, percent):
    sets = []
    for t in texts:
        w = words(lower(t))
        sets.append({tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [5, linked_groups.BLOCK_SETS])
def test_near_copies_equal_brute_force(spark, copies, block, monkeypatch):
    monkeypatch.setattr(linked_groups, "BLOCK_SETS", block)
    ship_package(spark)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(copies)], "doc_id long, text string, `set` string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in hyper_minhash.group_near_copies(df).collect()}
    assert found == components_of(copies, 5, 85)


@pytest.mark.parametrize("block", [5, linked_groups.BLOCK_SETS])
def test_ngram_groups_equal_brute_force(spark, copies, block, monkeypatch):
    monkeypatch.setattr(linked_groups, "BLOCK_SETS", block)
    df = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.group_similar(df).collect()}
    assert found == components_of(copies, 4, 85)


def test_near_copies_of_odd_tables(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in hyper_minhash.group_near_copies(df).collect()), key=str)
    assert found == sorted([(None, 2, 4), (4, 2, 4), (4, 2, 4), (9, 2, 4), (None, 0, None)], key=str)
    assert hyper_minhash.group_near_copies(df.limit(0)).count() == 0


def test_registers_estimate_similarity():
    rng = np.random.default_rng(0)
    for size in (40, 2000):
        agree = []
        for _ in range(60):
            tokens = rng.integers(0, 2 ** 64, size + size // 9, dtype=np.uint64)
            one, two = hyper_minhash.registers([np.sort(tokens[:size]), np.sort(tokens[-size:])])
            agree.append((one == two).mean())
        assert abs(np.mean(agree) - 0.8) < 0.03
    far = hyper_minhash.registers([np.sort(rng.integers(0, 2 ** 64, 5000, dtype=np.uint64)) for _ in range(300)])
    chance = hyper_minhash.chance_of_agreement(np.array(5000.0), np.array([5000.0]))[0]
    assert 0.5 * chance < np.mean([(far[i] == far[i + 1]).mean() for i in range(299)]) < 2 * chance


# --- ranked search ----------------------------------------------------------------

def ranking_of(docs, queries, top):
    """Scores of all documents for all queries, from the definition."""
    term = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    bags = [(key, Counter(term(t))) for key, t in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in queries:
        scores = []
        for key, bag in bags:
            m = 25 + 75 * bag.total() * n_docs // max(total, 1)
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m))
                    for t in term(text) if bag[t])
            scores.append((-s, key))
        out += [(item, rank + 1, key, -s) for rank, (s, key) in enumerate(sorted(scores)[:top]) if s < 0]
    return sorted(out)


@pytest.mark.parametrize("interval", [1, 7, ranked_search.SMALL_INTERVAL])
def test_search_equals_scoring_everything(spark, interval, monkeypatch):
    monkeypatch.setattr(ranked_search, "SMALL_INTERVAL", interval)
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(ranked_search, "QUERY_WORDS", 150)
    ship_package(spark)
    rng = random.Random(2)
    prose = lambda n: " ".join(f"{rng.choice(['The', 'a', 'of', 'é', 'Sea'])}{min(int(rng.expovariate(0.2)), 60) or ''}" for _ in range(n))
    docs = [(i * 3, prose(rng.randrange(1, 120))) for i in range(400)] + [(5, None), (7, "..."), (8, "")]
    docs += [(2000 - i, docs[0][1]) for i in range(30)]
    queries = [(f"q{i}", prose(rng.randrange(1, 40))) for i in range(20)] + [("none", None), ("alien", "zzz yyy"), ("copy", docs[0][1])]
    index = ranked_search.index_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3))
    found = ranked_search.search(index, spark.createDataFrame(queries, "item_id string, text string"))
    assert sorted(tuple(r) for r in found.collect()) == ranking_of(docs, queries, 10)


def test_search_in_odd_tables(spark):
    docs = spark.createDataFrame([(None, "river stone"), (3, "river"), (3, "river"), (4, "hill")], "doc_id long, text string")
    queries = spark.createDataFrame([(None, "river"), (1, "river"), (1, "hill")], "item_id int, text string")
    found = ranked_search.search(ranked_search.index_documents(docs), queries).collect()
    assert sorted(((r.item_id, r["rank"], r.doc_id) for r in found), key=str) == sorted(
        [(i, *x) for i in (None, 1) for x in ((1, 3), (2, 3), (3, None))] + [(1, 1, 4)], key=str)
    assert ranked_search.search(ranked_search.index_documents(docs.limit(0)), queries).count() == 0
    assert ranked_search.search(ranked_search.index_documents(docs), queries.limit(0)).count() == 0


def test_counting_repeated_tokens_holds_them_about_twice():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 1 << 20, 1000).astype(np.uint64)) for _ in range(1000)]
    size, counts = sum(s.nbytes for s in sets), Counter(np.concatenate(sets).tolist())
    ngram_join._several([sets[0].copy()])     # loads what Arrow needs once
    tracemalloc.start()
    found = ngram_join._several(sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert dict(zip(found["token"].to_pylist(), found["n"].to_pylist())) == {t: n for t, n in counts.items() if n > 1}
    assert peak < 2.5 * size
