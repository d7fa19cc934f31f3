import zlib
from bisect import bisect_right
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm.sharding import document_shards, minimax_cuts, range_count, shard_by_bytes


def check(rows, got, shards):
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in got if r["doc_id"] is not None) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows if i is not None)
    assert len(got) == len(rows)
    for s in range(shards):
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sum(r["shard"] == s for r in got)))
    text_of = dict(rows)
    home = {}
    for r in got:
        if r["doc_id"] is not None:
            assert home.setdefault(text_of[r["doc_id"]] or "", r["shard"]) == r["shard"]
    return [sum(r["size"] for r in got if r["shard"] == s) for s in range(shards)]


def test_given_documents(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    got = document_shards(spark, sf01).collect()
    sizes = check(rows, got, 8)
    assert max(sizes) - min(sizes) <= 0.03 * sum(sizes) / 8


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "é"), (None, "free"), (4, "x" * 3000)] + [(i, "copy") for i in range(5, 400)] + [(i, f"t{i}" * 9) for i in range(400, 900)]
    docs = spark.createDataFrame([(*r, 0, b"d") for r in rows], "doc_id long, text string, shard int, digest binary")
    sizes = check(rows, shard_by_bytes(docs, 3, range_rows=50).collect(), 3)
    assert max(sizes) <= 1.05 * sum(sizes) / 3


def test_one_text_above_an_even_share(spark):
    rows = [(i, "copy" * 25) for i in range(1000)] + [(i, f"{i:0100}") for i in range(1000, 3000)]
    sizes = sorted(check(rows, shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), range_rows=100).collect(), 8))
    assert sizes[-1] == 101_000 and sizes[-2] - sizes[0] <= 0.03 * sizes[0]


def test_empty_table(spark):
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


class Totals:
    def __init__(self, sizes):
        self.ends, self.largest = list(accumulate(sizes)), max(sizes)
        self.total = self.ends[-1]

    def last_within(self, limit):
        at = bisect_right(self.ends, limit)
        return self.ends[at - 1] if at else 0


@given(st.lists(st.integers(1, 30), min_size=1, max_size=9), st.integers(1, 4))
def test_largest_shard_is_the_smallest_possible(sizes, shards):
    def best(rest, n):
        return sum(rest) if n == 1 else min(max(sum(rest[:k]), best(rest[k:], n - 1)) for k in range(len(rest) + 1))
    cuts = minimax_cuts(Totals(sizes), shards)
    assert cuts[-1] == sum(sizes)
    assert max(b - a for a, b in zip([0, *cuts], cuts)) == best(sizes, shards)


def test_ranges_stay_few_for_any_corpus():
    assert [range_count(n, 20_000) for n in (0, 19_999, 20_000, 10 ** 6)] == [1, 1, 2, 51]
    assert all(20_000 <= range_count(n, 20_000) <= 20_002 for n in (10 ** 9, 10 ** 10, 10 ** 12))
