import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.mixing import fill_budget, mix_sources, source_mix, source_targets


def check(rows, mix, weights=(5, 2, 1)):
    """``rows``: id, text, source. Every source comes within its shortest useful document of the target."""
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, _ in rows]
    sources = sorted({s for *_, s in rows}, key=lambda s: (s is None, s or ""))
    totals = [sum(n for n, r in zip(size, rows) if r[2] == s) for s in sources]
    targets = source_targets(totals, [weights[i % 3] for i in range(len(sources))], 1.5, 2)
    assert sum(targets) == pytest.approx(1.5 * sum(size))
    got = {r["doc_id"]: r for r in mix}
    assert len(mix) == len(rows)
    for s, total, target in zip(sources, totals, targets):
        mine = [got[r[0]] for r in rows if r[2] == s]
        assert {(m["source_size"], round(m["target"], 3)) for m in mine} == {(total, round(target, 3))}
        off = abs(sum(m["size"] * m["copies"] for m in mine) - target)
        assert off <= max([1, *(m["size"] for m in mine)]) / 2 + 1
    assert [got[r[0]]["size"] for r in rows] == size and all(0 <= m["copies"] <= 2 for m in mix)


def test_odd_rows(spark):
    rows = [(i, " ".join(["w"] * (i % 7 * (i % 5))), f"s{i % 4}") for i in range(300)]
    rows += [(1000, None, "s1"), (1001, "", None), (1002, "a b c\td", None), (1003, "x " * 50_000, "big"), (1004, "only", "big")]
    docs = spark.createDataFrame([(*r, 5, 6) for r in rows], "doc_id long, text string, source string, size int, bucket int")
    first = mix_sources(docs).collect()
    check(rows, first)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(first) == sorted(again)


def test_given_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source").collect()]
    check(rows, mix_sources(spark.read.parquet(f"{sf001}/documents.parquet")).collect())
    assert source_mix(spark, sf001).count() == len(rows)


def test_empty_and_repeated(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    same = spark.createDataFrame([(1, "a b", "s")] * 4 + [(None, None, None)], schema)
    assert sum(r["copies"] * r["size"] for r in mix_sources(same).collect()) == 12


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(0, 40), st.integers(1, 6), min_size=1, max_size=7), st.floats(0, 1))
def test_fill_is_the_nearest_sum(counts, part):
    lengths, n = np.array(sorted(counts)), np.array([counts[k] for k in sorted(counts)])
    budget = round(part * int((lengths * n).sum()))
    sums = {0}
    for length, count in zip(lengths.tolist(), n.tolist()):
        sums = {s + k * length for s in sums for k in range(count + 1)}
    taken = fill_budget(lengths, n, budget)
    assert (taken <= n).all() and (taken >= 0).all()
    assert abs(int((taken * lengths).sum()) - budget) == min(abs(s - budget) for s in sums)
    loose = fill_budget(lengths, n, budget, gap=10)
    assert (loose <= n).all() and abs(int((loose * lengths).sum()) - budget) <= 40
