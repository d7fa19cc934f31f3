import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.llm.repeats import repeated_passages, repeated_stretches, without_repeats


def expected(rows, length=100):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        text = (text or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            part = text[i:i + length]
            if part in seen:
                gone[i:i + length] = b"\x01" * length
            seen.add(part)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out.append((doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def result(frame):
    return sorted(((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in frame.collect()), key=str)


def test_given_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in repeated_passages(spark, sf001).collect()), key=str) == expected(rows)


@pytest.mark.parametrize("crowd, bucket_bytes", [(3, 64 << 20), (4096, 64 << 20), (3, 0), (4096, 500)])
def test_odd_documents(spark, crowd, bucket_bytes):
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passage, other = noise(150), noise(101)
    rows = [(i, noise(rng.randrange(60)) + passage + noise(rng.randrange(60))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "x" * 5000), (53, "x" * 99), (54, "x" * 100), (55, "abc " * 400), (56, other), (57, other[1:] + "z"),
             (58, passage[:99]), (59, passage[20:120]), (60, rows[3][1] + rows[4][1]), (None, other + passage), (61, "ab" * 700_000)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, doc int, mark int").repartition(3)
    assert result(without_repeats(docs, crowd=crowd, bucket_bytes=bucket_bytes)) == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    text = "".join(map(random.Random(1).choice, ["abcdefgh"] * 300))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r["doc_id"], len(r["kept"])) for r in without_repeats(docs).collect()) == [(1, 300), (1, 300), (2, 0)]
    assert without_repeats(docs.limit(0)).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=60).map(str.encode), min_size=1, max_size=8), st.integers(1, 20))
def test_index_finds_every_repeat(texts, length):
    seen, wanted, at = set(), [], 0
    for text in texts:
        for i in range(len(text) - length + 1):
            if text[i:i + length] in seen:
                wanted.append(at + i)
            seen.add(text[i:i + length])
        at += len(text)
    assert repeated_stretches(texts, length).tolist() == wanted


def test_rows_without_an_id_are_told_apart(spark):
    """Two different texts with the same 32-bit hash: neither loses what only the other one repeats."""
    texts = spark.range(200_000).select(F.concat(F.sha2(F.col("id").cast("string"), 256), F.sha2(F.concat(F.lit("x"), "id"), 256)).alias("text"))
    pair = texts.groupBy(F.hash("text").alias("h")).agg(F.collect_list("text").alias("texts")).where(F.size("texts") > 1).first()["texts"]
    rows = [(None, pair[0]), (None, pair[1]), (1, pair[0])]
    assert result(without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)


def test_rows_made_at_once_stay_few(spark, monkeypatch):
    """Steps that make many rows of one hand them on in parts, whatever a batch holds."""
    import numpy as np
    import pandas as pd
    from tidemark.llm import repeats
    texts = pd.DataFrame({"doc": range(2000), "mark": 0, "start": 0, "text": [b"x" * 169] * 2000})
    parts = [len(p) for p in repeats._single_stretches([texts])]
    assert sum(parts) == 2000 * 70 and max(parts) <= 500 * 70
    runs = np.zeros(1000, repeats._RUN).tobytes()
    assert [len(p) for p in repeats._known_repeats([pd.DataFrame({"runs": [runs] * 3})])] == [1000] * 3
    monkeypatch.setattr(repeats, "_SLICE", 1000)
    filed = list(repeats._file_runs(4)([texts[["doc", "mark", "text"]]]))
    assert max(sum(map(len, p["runs"])) for p in filed) <= 1200 * repeats._RUN.itemsize
