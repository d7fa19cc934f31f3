import hashlib
from collections import defaultdict

import numpy as np

from tidemark.llm.exact_dedup import bucket_size, exact_duplicates, exact_groups, split_buckets

UPPER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(UPPER)].append(i)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def test_odd_rows_match_brute_force(spark):
    rows = [(1, "Same Text"), (2, "same text"), (3, "SAME TEXT "), (4, None), (5, ""), (6, "É"), (7, "é"), (8, "x" * 300_000),
            (9, "X" * 300_000), (None, "same text"), (None, "only without id"), (2, "same text")]
    docs = spark.createDataFrame([(i, t, "extra", 0) for i, t in rows], "doc_id long, text string, key string, bucket int")
    got = sorted((tuple(r) for r in exact_groups(docs, bucket_bytes=64).collect()), key=str)
    assert got == expected(rows)


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_given_documents_match_brute_force(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in exact_duplicates(spark, sf001).collect()), key=str) == expected(rows)


def test_directory_splits_only_overfull_buckets():
    load = {0: 5, 1: 5, 2: 1, 7: 90, 8: 3, 15: 3}
    directory = split_buckets(load, 4, 10)
    sizes = defaultdict(int)
    for prefix, size in load.items():
        sizes[directory[prefix]] += size
    assert sorted(sizes.values()) == [1, 6, 10, 90]
    assert all(len(np.flatnonzero(directory == b)) & (len(np.flatnonzero(directory == b)) - 1) == 0 for b in set(directory))


def test_large_ids_next_to_missing_ones_stay_exact(spark):
    rows = [(2 ** 60 + 1, "a"), (2 ** 60 + 2, "A"), (None, "a"), (-2 ** 62 - 1, "b"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert sorted((tuple(r) for r in exact_groups(docs).collect()), key=str) == expected(rows)


def test_the_directory_stays_small_for_any_corpus():
    assert bucket_size(0, 8) == (8, 3) and bucket_size(1000, 8) == (8, 10)
    for total in (10 ** 12, 10 ** 14, 2 ** 60 - 1):
        capacity, bits = bucket_size(total, 8 << 20)
        assert bits <= 20 and capacity << 17 > total
