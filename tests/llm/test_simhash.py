import random
import re

import numpy as np
import pytest
import xxhash

from tidemark.llm.graph import components
from tidemark.llm.simhash import near_groups, near_links, search_plan, simhash_groups

UPPER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def slow_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def expected(rows):
    prints = [(i, slow_print(t)) for i, t in rows]
    links = [(a, b) for a, x in enumerate(prints) for b, y in enumerate(prints) if a < b and (x[1] ^ y[1]).bit_count() <= 3]
    label = slow_components(links, range(len(rows)))
    least = {}
    for k, (i, _) in enumerate(prints):
        if i is not None:
            least[label[k]] = min(i, least.get(label[k], i))
    return sorted(((i, f"{p:016x}", least.get(label[k])) for k, (i, p) in enumerate(prints)), key=str)


def test_given_documents_match_brute_force(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((tuple(r) for r in simhash_groups(spark, sf001).collect()), key=str) == expected(rows)


def test_odd_rows_match_brute_force(spark):
    long = " ".join(f"w{i % 977}" for i in range(70_000))
    rows = [(5, None), (3, ""), (9, " \t\n"), (1, "one"), (2, "ONE"), (4, "two words"), (None, "two words"), (6, long),
            (7, long + " tail"), (None, "no id at all here"), (8, "a b c"), (8, "a b c")]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, fp int, component int")
    assert sorted((tuple(r) for r in near_groups(docs).collect()), key=str) == expected(rows)


def test_empty_table(spark):
    assert near_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("block", [7, 2048])
def test_search_misses_no_link(spark, block):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) & ~0xFF00 for _ in range(300)}
    for p in list(prints)[:120]:
        prints.add(p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 3, block=block)
    got = {r["node"]: r["component"] for r in components(links).collect()}
    label = slow_components([(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3], signed)
    assert {p: got.get(p, p) for p in signed} == label


def test_thresholds_cover_the_distance_at_any_size():
    sample = np.random.default_rng(1).integers(0, 2**63, 500).astype(np.uint64)
    for total in (10**3, 10**6, 10**10):
        plan = search_plan(sample, total, 3)
        covered = [m for m, _ in plan]
        assert sum(t + 1 for _, t in plan) == 4 and len(set(covered)) == len(covered)


def test_long_chain_is_one_component(spark):
    chain = spark.range(500).selectExpr("id a", "id + 1 b")
    got = components(chain).collect()
    assert len(got) == 501 and {r["component"] for r in got} == {0}


def test_large_ids_next_to_missing_ones_stay_exact(spark):
    rows = [(2 ** 60 + 1, "a"), (None, "a"), (2 ** 60 + 3, "b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in near_groups(docs).collect()} == {r[0] for r in rows}
