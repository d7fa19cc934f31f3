import zlib
from itertools import product

import numpy as np

from tidemark.llm.language import document_languages, fit, identify, learn, letters, posteriors, word_features


def test_held_out_documents_get_their_language(spark, sf01):
    got = {r["doc_id"]: r for r in document_languages(spark, sf01).collect()}
    docs = spark.read.parquet(f"{sf01}/documents.parquet").collect()
    assert len(got) == len(docs)
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for i, r in got.items())
    test = [got[d["doc_id"]]["lang_pred"] == d["lang"] for d in docs if d["lang"] and got[d["doc_id"]]["held_out"]]
    assert sum(test) >= 0.97 * len(test)


def test_odd_rows(spark):
    # Made-up texts of two languages.
    rows = [(i, *(("xx", "kala maja suur") if i % 2 else ("yy", "ringen wirft schnell")), 1.0) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, score double")
    model = fit(docs)
    texts = [(1, None), (2, ""), (3, "12 !? __"), (4, "Kala, maja!"), (None, "schnell ringen " * 60_000), (6, "kala " * 70 + "wirft " * 30), (6, "maja")]
    found = identify(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), model).collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "und", "xx", "yy", "xx", "xx"]
    assert abs(found[5]["score"] - 0.7) < 0.1
    assert identify(docs.limit(0), model).count() == 0
    assert {r["lang_pred"] for r in identify(docs, fit(docs.where("lang is null"))).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    # Made-up texts; 10 of 20,000 documents are in the third language.
    texts = [("xx", "kala maja suur"), ("yy", "ringen wirft schnell"), ("zz", "quodo vuzem hocip")]
    rows = [(i, *texts[2 if i % 2000 == 7 else i % 2]) for i in range(20_000)]
    model = fit(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    found = identify(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string"), model)
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {0: "xx", 1: "yy", 2: "zz"}


def test_posteriors_match_all_paths():
    rng = np.random.default_rng(2)
    lengths, moves = np.array([3, 0, 1, 4]), rng.normal(size=(2, 2))
    scores = rng.normal(size=(8, 2))
    likely, pairs = posteriors(scores, lengths, moves)
    at, expected = 0, np.zeros((2, 2))
    for n in lengths:
        paths = list(product(range(2), repeat=int(n)))
        weight = np.array([np.exp(sum(scores[at + i, y] for i, y in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        weight /= weight.sum()
        for i in range(n):
            assert np.allclose(likely[at + i], [sum(w for w, p in zip(weight, paths) if p[i] == y) for y in range(2)])
        for w, p in zip(weight, paths):
            for a, b in zip(p, p[1:]):
                expected[a, b] += w
        at += n
    assert np.allclose(pairs, expected)


def test_words_share_affixes():
    rows, starts = word_features(["running", "sitting", "x"], {"x": 0})
    first, second = set(rows[:starts[1]].tolist()), set(rows[starts[1]:starts[2]].tolist())
    assert len(first & second) >= 6 and len(starts) == 3
    assert letters("L'Été,".encode()) == "lété" and letters(b"12-3_") == ""


def test_switches_are_learned():
    model = learn([("a", b"foo bar baz " * 50), ("b", b"uno dos tres " * 50)])
    assert model.moves[0, 0] > model.moves[0, 1] and model.moves[1, 1] > model.moves[1, 0]


def test_numerals_are_not_letters(spark):
    model = learn([("en", b"the cat and the dog"), ("de", b"der Hund und die Katze")] * 20)
    docs = spark.createDataFrame([(2 ** 60 + 1, "² ½ ①"), (None, "x² ½")], "doc_id long, text string").coalesce(1)
    found = {r["doc_id"]: r["lang_pred"] for r in identify(docs, model).collect()}
    assert found[2 ** 60 + 1] == "und" and found[None] != "und" and letters("²a½".encode()) == "a"
