import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm.packing import WordIds, pack, packed_pieces, sequences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(FILE)


def ids_of(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def check(rows, pieces, length):
    """Every document's ids come back whole, and sequences are full and gapless."""
    own, filled = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p["doc_id"]].append((p["start"], np.frombuffer(p["ids"], "<u4").tolist(), p["doc_tokens"]))
        filled[p["sequence_id"]].append((p["offset"], p["length"]))
        assert p["length"] * 4 == len(p["ids"]) > 0
    for i, text in rows:
        joined = []
        for start, ids, n in sorted(own[i]):
            assert start == len(joined)
            joined += ids
        assert joined == ids_of(text) and n == len(joined)
    for k, parts in filled.items():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at == length or k == max(filled)
    assert sorted(filled) == list(range(len(filled)))


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "It's A test, ó ́x <|endoftext|>, isn't it?!"), (4, "word " * 9000), (5, "x" * 5000),
            (6, "\x1c a\x0bb\x85c d \U0001f600\U0001f600"), (7, "ΑΣ Σ ΟΔΟΣ. İI")] + [(i, f"doc {i} of many") for i in range(8, 60)]
    docs = spark.createDataFrame([(*r, 1, b"z") for r in rows], "doc_id long, text string, length int, ids binary").repartition(4)
    pieces = pack(docs, FILE, 2, length=16)
    check(rows, pieces.collect(), 16)
    whole = sequences(pieces, 16).orderBy("sequence_id").collect()
    assert all(len(r["ids"]) == 64 for r in whole)
    assert sum(np.frombuffer(r["ids"], "<u4").astype(bool).sum() for r in whole) == sum(np.array(ids_of(t)).astype(bool).sum() for _, t in rows)


def test_empty_and_repeated(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), FILE, 2).count() == 0
    same = pack(spark.createDataFrame([(None, "a b")] * 5, "doc_id long, text string"), FILE, 2).collect()
    assert len(same) == 5 and len({p["offset"] for p in same}) == 5


def test_given_documents(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    check(rows, pack(spark.read.parquet(f"{sf001}/documents.parquet"), FILE, 2).collect(), 4096)
    ids = {i: np.array(ids_of(t), "<u4") for i, t in rows}
    for p in packed_pieces(spark, sf001).collect():
        assert p["ids_crc32"] == zlib.crc32(ids[p["doc_id"]][p["start"]:p["start"] + p["length"]].tobytes())


def test_letters_from_everywhere(spark):
    """Random capitals, marks and punctuation, among them letters whose small form has two characters."""
    rng = np.random.default_rng(4)
    letters = list("aZéÜİIıßẞŞğΣςЖǅﬁ̇́,.;'-1 ") + [chr(c) for c in rng.integers(0xA1, 0x2000, 60) if chr(c).isprintable()]
    rows = [(2 ** 60 + 1, "ÜNİVERSİTESİ, İ! (İstanbul)."), (None, "x")] + [(i, "".join(rng.choice(letters, 40))) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    found = {r["doc_id"]: r for r in pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, length=1 << 20).collect()}
    assert all(np.frombuffer(found[i]["ids"], "<u4").tolist() == ids_of(text) for i, text in rows)


def test_texts_share_the_work_for_their_words(monkeypatch):
    words, asked = WordIds(TOKENIZER), []
    monkeypatch.setattr(words, "_word", lambda w: asked.append(w) or WordIds._word(words, w))
    texts = ["Plain words, plain WORDS.", "", "words: Über über! it's \x1c plain"] * 3
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.of_texts([t.encode() for t in texts])] == [ids_of(t)[:-1] for t in texts]
    assert sorted(asked) == sorted(w.encode() for w in ("plain", "words", "über"))
    assert list(words.of_texts([b"\xff\xfea b"])) == [words[b"\xff\xfea"] + words[b"b"]]
    assert list(words.of_texts([])) == []
