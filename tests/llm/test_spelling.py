from collections import Counter

import numpy as np
import pytest

from tidemark.llm.spelling import common_starts, document_words, spelling_groups


def near(a, b):
    """One inserted, deleted or replaced letter, tried out at every place."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, least_length=6, least_count=5, ratio=5):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= least_length).items() if c >= least_count}
    close = {w: sorted((-n[v], v) for v in n if abs(len(v) - len(w)) < 2 and near(v, w)) for w in n}
    form = {w: c[0][1] if c and -c[0][0] >= ratio * n[w] else None for w, c in close.items()}
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(close[w]), form[w] and n[form[w]]))
    return sorted(out)


def found(spark, words, **options):
    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string")
    return sorted(map(tuple, spelling_groups(table, **options).collect()))


@pytest.mark.parametrize("block", [3, 512])
def test_random_words(spark, block):
    rng = np.random.default_rng(block)
    names = ["".join(rng.choice(list("abß"), rng.integers(1, 8))) for _ in range(400)]
    words = [w for w in names for _ in range(int(rng.zipf(1.5)) % 90)]
    want = expected(words, 3, 2, 2)
    assert found(spark, words, least_length=3, least_count=2, ratio=2, block=block) == want
    assert any(r[1] and r[2] != r[1] for r in want)


def test_ties_chains_and_odd_words(spark):
    counts = {"colour": 5, "color": 90, "colours": 25, "colourss": 125, "abcdef": 5, "abcdeg": 25, "abcdeh": 25, "aaaaaa": 7, "aaaaaaa": 40,
              "x" * 3000: 5, "x" * 3001: 30, "ÿÿÿÿÿÿ": 4, "ÿÿÿÿÿý": 50}
    words = [w for w, n in counts.items() for _ in range(n)] + [None, "", "", None]
    got = {r[0]: r[1:] for r in found(spark, words)}
    assert sorted((w, *r) for w, r in got.items()) == expected(words)
    assert got["colour"] == ("colours", "colourss", 5, 1, 25) and got["abcdef"] == ("abcdeg", "abcdeg", 5, 2, 25)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été, ÉTÉ co-op"), (2, None), (3, ""), (4, "a×b1c Ωd́")], "word int, text string")
    assert [r[0] for r in document_words(docs).collect()] == ["Été", "ÉtÉ", "co", "op", "a×b", "c", "d"]
    assert spelling_groups(document_words(docs.limit(0))).count() == 0


def test_common_starts():
    assert common_starts(["abc", "abd", "ab", "b"]).tolist() == [[3, 2, 2, 0], [2, 3, 2, 0], [2, 2, 2, 0], [0, 0, 0, 1]]
