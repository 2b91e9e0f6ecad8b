"""Column names that clash, long repetitive texts and ids that no text has; all rows are made up for the tests."""

import os

import pyarrow as pa
import pytest

from tickwise.llm import arrow_text, decontamination, line_dedup, sentencepiece_bpe, url_filter


def test_own_columns_survive_names_used_inside(spark):
    rows = [(1, "http://a.org/x", "one line\nall same words here", "f", "r", 1.5), (2, "http://b.org/y", "all same words here", "g", "s", 2.5)]
    df = spark.createDataFrame(rows, "doc_id long, url string, text string, form string, removed string, score double")
    judged = url_filter.judge_urls(df, [("allow", "a.org/"), ("block", "b.org/")]).orderBy("doc_id").collect()
    assert [(r["form"], r["removed"], r["verdict"]) for r in judged] == [("f", "r", "allow"), ("g", "s", "block")]
    left = line_dedup.drop_repeated_lines(df).orderBy("doc_id").collect()
    assert [(r["form"], r["removed"], r["score"], r["text"]) for r in left] == [("f", "r", 1.5, rows[0][2]), ("g", "s", 2.5, "")]


def test_near_matches_fit_into_one_stretch(spark):
    filler = iter(f"w{i}" for i in range(100))
    spread = lambda *gaps: " ".join(w for g, word in zip(gaps, ("apple", "berry", "cherry")) for w in [*(next(filler) for _ in range(g)), word])
    rows = [(1, spread(0, 2, 3)), (2, spread(0, 5, 6)), (3, spread(2, 0, 6)), (4, None), (None, "cherry berry apple")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([("t", "apple berry cherry")], "item_id string, text string")
    found = {r["doc_id"]: (r["n_hit"], r["near_items"]) for r in decontamination.find_contamination(docs, tests).collect()}
    # Three words may spread over eight: the first spans 8, the second 14, the third 9.
    assert found == {1: (0, ["t"]), 2: (0, []), 3: (0, []), 4: (0, []), None: (0, ["t"])}


def test_equal_phrases_meet_a_text_of_one_word(spark):
    docs = spark.createDataFrame([(1, "same " * 40_000), (2, "other")], "doc_id long, text string")
    tests = spark.createDataFrame([(i, "same " * 12) for i in range(20)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_contamination(docs, tests).collect()}
    assert found[1]["n_hit"] == 40_000 and found[2]["n_hit"] == 0
    assert sorted((m["item"], m["first"], m["end"]) for m in found[1]["matches"]) == [(i, 0, 40_000) for i in range(20)]


def test_many_invalid_bytes_become_one_replacement_each():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.isfile(path):
        pytest.skip("needs the vocabulary files in TOKENIZER_DIR")
    with open(path, "rb") as file:
        model = sentencepiece_bpe.PieceModel(file.read())
    import sentencepiece

    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [plain.piece_to_id("<0xFF>")] * 3000
    assert model.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [plain.decode(ids)]


def test_worker_drops_what_only_earlier_tasks_used(spark):
    def held(batches):
        for batch in batches:
            size = int(batch.column(0)[0].as_py())
            arrow_text.kept(bytes, size)
            arrow_text.kept(bytes, size + 1)         # both serve one task, so both stay
            yield pa.RecordBatch.from_pylist([{"kept": sorted(given[0] for _, given in arrow_text._KEPT)}])

    def run(size):
        return [r["kept"] for r in spark.range(size, size + 1, 1, 1).mapInArrow(arrow_text.released(held), "kept array<long>").collect()]

    arrow_text.prepare(spark)
    assert run(10) == [[10, 11]]
    assert run(20) == [[20, 21]]
