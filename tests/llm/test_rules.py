import re

import pytest

from tidemark.llm.rules import BASE_RULES, Rule, judged, ruled_documents


def expected(text):
    """Words, their characters, symbols, repeated lines and words in repeated windows, counted plainly."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, twice = set(), set()
    for w in windows:
        (twice if w in seen else seen).add(w)
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def found(docs):
    return docs.select("counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines", "counts.n_repeat_words")


def test_every_document_is_counted_right(spark, sf01):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = ruled_documents(spark, sf01).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n, *rest, repeats = want = expected(docs[r["doc_id"]])
        assert tuple(r)[1:6] == want
        assert r["base_failed"] == (n < 20 or 100 * repeats > 30 * n) and not (r["base_failed"] and r["kept"])


def test_good_documents_stay_and_junk_goes(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    docs = ruled_documents(spark, folder).join(labels, "doc_id").where("n_words >= 20").collect()
    good, junk = ([r["kept"] for r in docs if r["quality"] == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(junk) <= 0.1 * len(junk)


@pytest.mark.parametrize("text", [
    None, "", " \t\r\n", "word", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 9, "x " * 8, "a b \x1f c d \U0001F600 é",
    "one line\none line\n\n\none line \r\nlast", "a b c d e f g h i " * 2 + "b c d e f g h i j", "é#*$ %&|<>" * 3,
    "w1 w2 w3 w4 w5 w6 w7 w8 w9 - w1 w2 w3 w4 w5 w6 w7 w8 - w2 w3 w4 w5 w6 w7 w8 w9", "long words and lines " * 60_000,
])
def test_odd_texts(spark, text):
    docs = spark.createDataFrame([(None, text, 1, 2)], "doc_id long, text string, counts int, words int")
    assert tuple(found(judged(docs)).first()) == expected(text)


def test_rules_bound_counts_and_shares(spark):
    # Made-up texts, one for each bound.
    rules = (Rule("few", "n_words", None, 2, None), Rule("many", "n_words", None, None, 4), Rule("symbols", "n_symbols", "n_words", 50, 100))
    texts = ["", "a", "a# b", "a b", "a# b c", "a## b#", "a b c d e#"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    broken = [r["broken"] for r in judged(docs, rules=rules).orderBy("doc_id").collect()]
    assert broken == [["few"], ["few", "symbols"], [], ["symbols"], ["symbols"], ["symbols"], ["many", "symbols"]]


def test_empty_table_and_plan(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    result = judged(docs, rules=BASE_RULES)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert result.count() == 0 and "Exchange" not in plan and "Python" not in plan
