import tracemalloc
import zlib

import numpy as np

from tidemark.llm.quality import PartHashes, document_quality, fit, learn, ngram_slots, quality_score


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r["doc_id"]: r for r in document_quality(spark, folder).collect()}
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").collect()
    assert len(got) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got.values())
    test = [(got[r["doc_id"]]["predicted"], r["quality"]) for r in labels if got[r["doc_id"]]["held_out"]]
    for label in (0, 1):
        right = [p == q for p, q in test if q == label]
        assert sum(right) >= 0.95 * len(right)


def test_odd_rows_have_a_score(spark):
    # Made-up texts: plain words are good, symbol runs are junk.
    rows = [(i, "fine words here" if i % 2 else "words### here%%%", i % 2) for i in range(40)] + [(None, None, None), (90, "", 1)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, label int, score double")
    weights = fit(docs.where("doc_id is not null"))
    texts = spark.createDataFrame([(None,), ("",), ("fine words",), ("x### y%%%",), ("word " * 200_000,)], "text string")
    scores = [r[0] for r in texts.coalesce(1).select(quality_score(weights, texts["text"])).collect()]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores) and scores[2] > 0.5 > scores[3]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, label int")
    assert not fit(empty).any()
    assert empty.select(quality_score(np.zeros(9, np.float32), empty["text"])).count() == 0


def test_loops_share_features_whatever_the_word():
    parts = PartHashes()
    a, b = (set(ngram_slots(t, parts, 20, 2).tolist()) for t in (b"one one one one", b"two two two two"))
    assert len(a & b) == 2


def test_updates_leave_useless_features_at_zero():
    weights = learn([(np.array([1, 3]), 1), (np.array([2, 3]), 0)] * 50, 3)
    assert weights[1] > 0 > weights[2] and abs(weights[3]) < weights[1] / 5 and weights[4] == 0


def test_learning_needs_little_memory_beside_the_examples():
    examples = [(np.arange(k, k + 5000, dtype=np.uint32), k % 2) for k in range(300)]  # 6 MB
    tracemalloc.start()
    learn(examples, 14)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 << 20
