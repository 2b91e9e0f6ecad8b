"""The operators on whole documents against brute force, libraries and round trips, on small invented rows."""

import os
import random
import re
from collections import Counter
from math import log10

import pytest

from tickwise.llm import (decontamination, exact_dedup, language_id, line_dedup, maxent_lm, ngram_join,
                          sentencepiece_bpe, token_counts)
from tickwise.session import ship_package

WORDS = ["river", "stone", "House", "cloud", "letter", "paper", "green", "Market", "winter", "sound", "é", "12", "don't"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, exact and near copies, odd white space, nulls and special strings."""
    rng = random.Random(5)
    rows = [prose(rng, rng.randrange(5, 120)) for _ in range(60)]
    for i in range(12):
        words = rows[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        rows.append(" ".join(words))
    base = prose(rng, 90)
    rows += [base + f" end{i}" for i in range(30)]
    rows += [rows[0], rows[0].replace(" ", "\n "), rows[0].upper(), None, "", " ", "a", "A", "...", "one two", "one\ttwo ",
             "x" * 5000, "ab " * 2000, "<|endoftext|> and <|endoftext|>", "\U0001f600 　 日本語", "▁ a\n\n b"]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with an extra column whose name the operators use inside."""
    ship_package(spark)
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, `set` string").repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, `set` string")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_token_counts_equal_the_library(docs, empty, texts, tokenizer_dir):
    import tokenizers

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path).collect()}
    assert found == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert token_counts.count_tokens(empty, path).count() == 0


def test_pieces_equal_the_library_both_ways(docs, empty, texts, tokenizer_dir):
    import sentencepiece

    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    coded = sentencepiece_bpe.decode_ids(sentencepiece_bpe.encode_text(docs, path), path)
    for r in coded.collect():
        want = library.encode(texts[r["doc_id"]] or "")
        assert r["ids"] == want
        assert r["decoded"] == (library.decode(want) if want else "")
        assert r["set"] == "kept"
    assert sentencepiece_bpe.encode_text(empty, path).count() == 0


@pytest.mark.parametrize("block", [7, exact_dedup.BLOCK_CHARS])
def test_exact_copies(docs, texts, block, monkeypatch):
    monkeypatch.setattr(exact_dedup.name_texts, "__defaults__", (block,))
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    best = {}
    for i, p in enumerate(plain):
        best[p] = min(best.get(p, (1, 0)), (-len(texts[i] or ""), i))
    for r in exact_dedup.group_exact_copies(docs).collect():
        p = plain[r["doc_id"]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (best[p][1], plain.count(p), best[p][1] == r["doc_id"])


def test_exact_copies_of_repeated_and_missing_keys(spark, empty):
    rows = spark.createDataFrame([(1, "a b"), (1, "ab"), (None, "a  b"), (None, "c")], "doc_id long, text string")
    found = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.group_exact_copies(rows).collect()}
    assert found == {(1, None, 3, False), (None, None, 3, True), (None, None, 1, True)}
    assert exact_dedup.group_exact_copies(empty).count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def test_similar_documents_are_exactly_the_linked_ones(docs, empty, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.group_similar(docs).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert ngram_join.group_similar(empty).count() == 0


def test_test_phrases_are_found_exactly(spark, docs, empty, texts):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {"p": " ".join(texts[3].split(" ")[2:30]), "q": "ONE, two!", "r": "", "s": None, "t": texts[72]}
    tests = spark.createDataFrame(list(items.items()), "item_id string, text string")
    windows = {}
    for name, text in items.items():
        words = pattern.findall(lower(text))
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(name)
    for r in decontamination.find_contamination(docs, tests).collect():
        words, hit, names = pattern.findall(lower(texts[r["doc_id"]])), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= owners
        assert (r["n_words"], r["n_hit"], {m["item"] for m in r["matches"]}) == (len(words), len(hit), names)
        assert names <= set(r["near_items"])
    assert decontamination.find_contamination(empty, tests).count() == 0
    assert {r["n_hit"] for r in decontamination.find_contamination(docs, tests.limit(0)).collect()} == {0}


def test_words_in_another_order_are_near(spark):
    docs = spark.createDataFrame([(1, "the big old red house"), (2, "red " + "x " * 30 + "old house")], "doc_id long, text string")
    tests = spark.createDataFrame([(7, "old red house")], "item_id long, text string")
    found = {r["doc_id"]: (r["n_hit"], r["near_items"]) for r in decontamination.find_contamination(docs, tests).collect()}
    assert found == {1: (3, [7]), 2: (0, [])}


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(3)
    sounds = {"aa": ["ka", "lo", "mi", "ren"], "bb": ["sch", "unt", "erg", "ich"], "cc": ["eau", "oux", "tre", "que"]}
    text = lambda name, n: " ".join("".join(rng.choices(sounds[name], k=3)) for _ in range(n))
    rows = [(i, text(name := rng.choice(list(sounds)), rng.randrange(4, 90)), name) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language_id.sample_languages(docs.where("doc_id < 200"))
    asked = docs.where("doc_id >= 200").unionByName(
        spark.createDataFrame([(900, None, None), (901, "12 - 3!", "aa"), (902, "", "aa")], docs.schema))
    found = asked.select("doc_id", "lang", language_id.identify_language(asked, samples).alias("f")).collect()
    right = [r["f"]["lang"] == r["lang"] for r in found if r["doc_id"] < 900]
    assert sum(right) >= 0.97 * len(right)
    assert all(0 <= r["f"]["score"] <= 1 for r in found)
    assert {(r["f"]["lang"], r["f"]["score"]) for r in found if r["doc_id"] >= 900} == {("und", 0.0)}
    nothing = language_id.sample_languages(docs.limit(0))
    assert {r[0]["lang"] for r in asked.select(language_id.identify_language(asked, nothing)).collect()} == {"und"}


def test_scores_count_the_whole_corpus_and_improve_on_it(spark, docs, texts):
    from pyspark.sql import functions as F

    split = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None] for t in texts]
    seen = Counter(w for i, words in enumerate(split) if i % 4 for w in words)
    total = sum(seen.values())
    rows = maxent_lm.score_documents(docs.withColumn("train", F.col("doc_id") % 4 != 0), "train").collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = split[r["doc_id"]]
        base = sum(log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(base)
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_repeated_lines_stay_once(spark, empty):
    line = "This long line stands in many of the documents, word for word."
    rows = [(1, f"short\n{line}\nown text of the first one, which nobody else has at all"), (2, f"{line}\nshort"),
            (3, line.replace("word.", "word!") + "\n" + line), (4, None), (5, ""), (None, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {1: (rows[0][1], 3, 0), 2: ("", 2, 2), 3: ("", 2, 2), 4: (None, 0, 0), 5: ("", 1, 0), None: (line, 1, 0)}
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_similar_lines_are_found_as_by_brute_force(spark):
    """Made-up lines, some with one to four changed words: the lines that stay are one of each linked group."""
    rng = random.Random(11)
    lines = [prose(rng, rng.randrange(3, 40)) for _ in range(80)]
    for line in lines[:60]:
        words = line.split(" ")
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        lines.append(" ".join(words))
    sets = [{x[i:i + 5] for i in range(max(len(x) - 4, 1))} for x in lines]
    group = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    left = {r["doc_id"] for r in line_dedup.drop_repeated_lines(docs).collect() if r["text"]}
    assert left == set(group) and 80 < len(left) < len(lines)


def test_short_lines_that_repeat_stay_once_and_blank_ones_always(spark):
    rows = [(1, "All rights reserved.\n\n第一章　総則\n}"), (2, "own\n \n第一章　総則\n\nAll rights reserved."), (3, "}\n\u3000\nlast")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("own\n \n", 2), 3: ("\u3000\nlast", 1)}


def test_a_line_with_one_changed_word_is_a_near_copy(spark):
    line = "The old mill by the river still grinds corn for the village."
    assert len(line) == 60
    docs = spark.createDataFrame([(1, line), (2, line.replace("corn", "horn")), (3, line.replace("river still grinds corn", "forest never sold bread"))],
                                 "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in line_dedup.drop_repeated_lines(docs).collect()} == {1: 0, 2: 1, 3: 0}


def test_passes_over_the_index_keep_every_row_apart(spark, monkeypatch):
    rows = [(None, "the big old red house"), (None, "a green door"), (None, None), (4, "old red house and a green door"), (4, "the red house")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(1, "old red house"), (2, "a green door"), (3, "red house")], "item_id long, text string")

    def found():
        return sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], sorted(m["item"] for m in r["matches"]), sorted(r["near_items"]))
                      for r in decontamination.find_contamination(docs, tests).collect())

    whole = found()
    assert len(whole) == len(rows)
    monkeypatch.setattr(decontamination, "PHRASE_BLOCK", 1)
    assert found() == whole


def test_documents_without_an_id_are_filtered_too(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(8)
    copied, near, leaked, own = (prose(rng, 60) for _ in range(4))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(7, copied), (None, copied), (3, copied), (9, near), (None, near + " end"), (None, leaked), (5, own), (5, prose(rng, 50)), (None, "...")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    assert {(r["doc_id"], r["text"]) for r in docs.collect()} == {rows[i] for i in (2, 3, 6, 7)}


def test_languages_of_several_scripts_are_told_apart(spark):
    rng = random.Random(4)
    # Made-up languages: two share each script and differ in the letters that they use most.
    letters = {"en": "etaoinshrdlu", "fi": "aitneslokuäm", "ru": "оеаинтсрвлкм", "uk": "іїєґанотиврс", "el": "αοιετσνηυρπκ",
               "ar": "اليمونترب", "fa": "پچژگکیادرن", "zh": "的一是不了人我在有他这中大来上国", "ja": "のにはをたがでてとしれさ日本語人"}
    text = lambda name, n: "".join(rng.choice(letters[name]) + " " * (rng.random() < 0.2) for _ in range(n))
    rows = [(i, text(name, 230), name) for i, name in enumerate(list(letters) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language_id.sample_languages(docs.where("doc_id < 120"))
    asked = docs.where("doc_id >= 120")
    found = asked.select("lang", language_id.identify_language(asked, samples)["lang"].alias("found")).collect()
    assert [r["found"] for r in found] == [r["lang"] for r in found]


def test_word_counts_have_no_upper_limit(spark):
    ship_package(spark)
    word, seen = (5).to_bytes(8, "little"), (3_000_000_000).to_bytes(4, "little")
    chunks = spark.createDataFrame([(i, bytearray(word), bytearray(seen)) for i in range(3)], "chunk long, vocabulary binary, seen binary")
    counted = maxent_lm.count_words(chunks).where("chunk is not null").collect()
    assert [int.from_bytes(r["counts"], "little") for r in counted] == [9_000_000_000] * 3


def test_every_part_of_a_long_text_is_learned_from(spark):
    parts = [" ".join(f"{c}{i}" for c in "abcd") for i in range(12)]
    rows = [(0, " ".join(" ".join([p] * 2500) for p in parts), True)] + [(i + 1, " ".join([p] * 50), False) for i, p in enumerate(parts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    found = maxent_lm.score_documents(docs, "train").where("doc_id > 0").collect()
    assert all(r["score"] > 0.7 * r["base_score"] for r in found), [r["score"] / r["base_score"] for r in found]


def test_language_stage_labels_documents_and_needs_no_labels(spark, tmp_path):
    import corpus_pipeline

    rows = [(1, "the river and the stone", "en"), (2, "der Fluss und der Stein", "de"), (3, "the stone and the river", None),
            (4, "12 !", "en"), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: "en", 2: "de", 3: "en"}
    bare = docs.withColumn("lang", docs.lang.substr(1, 0)).replace("", None, ["lang"])
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, bare, str(tmp_path)).collect()} == {1, 2, 3}
