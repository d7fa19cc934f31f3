import hashlib
import math

import numpy as np
import pytest

from tidemark.llm.codebooks import embedding_codes, follow, search, squares, vector_codes


def expected(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing every part with every entry, in Python's whole numbers."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    cuts = np.array_split(np.arange(len(kept[0][1])), parts)
    codes, errors, books = [""] * len(kept), [0] * len(kept), []
    for cut in cuts:
        points = [[v[i] for i in cut] for _, v in kept]
        book = [list(p) for p in points[:entries]]
        for step in range(rounds + 1):
            near = [min((sum((a - b) ** 2 for a, b in zip(p, e)), k) for k, e in enumerate(book)) for p in points]
            if step == rounds:
                break
            for k in range(len(book)):
                mine = [p for p, (_, own) in zip(points, near) if own == k]
                if mine:
                    book[k] = [sum(x) // len(mine) for x in zip(*mine)]
        codes = [c + f"{k:02x}" for c, (_, k) in zip(codes, near)]
        errors = [e + d for e, (d, _) in zip(errors, near)]
        books += [str(x) for e in book for x in e]
    return sorted(zip([i for i, _ in kept], codes, errors), key=str), hashlib.sha256(",".join(books).encode()).hexdigest()


def coded(table, **options):
    found, books = vector_codes(table, **options)
    return sorted(((r["row"]["id"], r["code"], r["error"]) for r in found.collect()), key=str), books


def test_given_vectors(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    want, digest = expected([r[:2] for r in rows])
    labels, sums = {r[0]: r[2] for r in rows}, {}
    for i, _, error in want:
        sums[labels[i]] = sums.get(labels[i], 0) + error
    got = [tuple(r) for r in embedding_codes(spark, sf01).collect()]
    assert sorted(got, key=str) == sorted([(i, c, e, sums[labels[i]], digest) for i, c, e in want], key=str)


@pytest.mark.parametrize("width", [3, 8, 19])
def test_odd_vectors(spark, width):
    rng = np.random.default_rng(width)
    rows = [(i, np.round(rng.normal(size=width) * 3).tolist()) for i in range(300)]  # on a grid, so that ties abound
    rows += [(5, rows[9][1]), (5, rows[9][1]), (None, rows[3][1]), (None, [0.1] * width), (700, [-0.0001] * width)]
    bad = [(800, None), (801, [float("nan")] * width), (802, [None] * width), (804, [1.0, None, 2.0] + [0.5] * (width - 3)), (805, [1.0, float("inf")] + [None] * (width - 2)), (803, [float("-inf")] * width)]
    table = spark.createDataFrame([(*r, 7, 0.5) for r in rows + bad], "vec_id long, embedding array<double>, code int, point double")
    got, books = coded(table.repartition(5), carried=("code", "point"))
    want, digest = expected(rows)
    assert got == want and books[width].digest() == digest


def test_lengths_have_their_own_codebooks(spark):
    rows = [(i, [0.01 * (i * k % 7) for k in range((0, 4, 8, 16)[i % 4])]) for i in range(60)] + [(99, [1e300, -1e300])]
    got, books = coded(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    want = [r for n in (4, 8, 16) for r in expected([x for x in rows if len(x[1]) == n])[0]]
    assert set(books) == {0, 2, 4, 8, 16} and set(want) < set(got) and len(got) == 61
    assert all(e == 0 for i, _, e in got if i % 4 == 0 or i == 99)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes(table, carried=("label",))[0].count() == 0


def test_bounds_spare_most_comparisons_and_change_nothing():
    rng = np.random.default_rng(1)
    points, entries = rng.integers(-900, 900, (5000, 8)), rng.integers(-900, 900, (16, 8))
    state, seen = search(points, entries, 4), []
    for _ in range(5):
        step = rng.integers(-9, 9, entries.shape)
        entries = entries + step
        *state, looked = follow(points, entries, np.sqrt((step ** 2).sum(axis=1)) * (1 + 1e-9), *state)
        assert (state[0] == squares(points, entries).argmin(axis=1)).all()
        seen.append((looked > 0).mean())
    assert max(seen) < 0.5
