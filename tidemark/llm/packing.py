"""Pack tokenised documents into fixed-length training sequences by concatenating and cutting.

Every document becomes its token ids and an end mark. The first pass tokenises
each partition and numbers its tokens from zero; summing the partitions' totals
gives every document its place in the whole stream. The second pass cuts the
stream into windows: a document that crosses a window's edge leaves one piece on
either side, so only the last window needs padding.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored, with_ids

_LONGEST_KEPT, _MOST_KEPT = 48, 400_000
_AT_ONCE = 1 << 25  # bytes of text whose words are looked up together, about
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# ASCII punctuation but the apostrophe, which may belong to the word before it.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordIds(dict):
    """Token ids, as little-endian bytes, of the runs between ASCII white space.

    Only for tokenizers that drop white space and so never join two runs. Runs
    repeat, so most are looked up instead of being tokenised again. Where the
    tokenizer proves to fold case and to part words from the punctuation after
    them, runs that differ in these share their work, and Latin words go straight
    to its last step.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.encode, self.model, self.before = tokenizer.encode, tokenizer.model, {}
        latin = [chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha()]
        pieces = {c: tokenizer.pre_tokenizer.pre_tokenize_str(c) if tokenizer.pre_tokenizer else [] for c in latin}
        # How the tokenizer writes each byte of a Latin letter.
        letters = {b: p[0][0][i:i + 1] for c, p in pieces.items() if len(p) == 1 for i, b in enumerate(c.encode())}
        self.letters = "".join(letters.get(b) or chr(b) for b in range(256))
        samples = ["the", "Running", "ZEITGEIST", "".join(map(chr, range(97, 123))), *("ma" + c + "an" for c in latin)]
        self.plain = all(self._word(w.lower().encode()) == self._ids(w) for w in samples)
        self.parts = all(self._ids(w + m) == self._ids(w) + self._ids(m) for m in [*_MARKS, _MARKS] for w in samples)

    def _ids(self, text: str) -> bytes:
        return array("I", self.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, small: bytes) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(charmap_decode(small, "strict", self.letters)[0])]).tobytes()

    def _find(self, run: bytes) -> bytes:
        text = run.decode("utf-8", "replace")
        if self.plain and _LATIN_WORD.fullmatch(text):
            small = text.lower()
            return self._word(run) if small == text else self[small.encode()]
        word = text.rstrip(_MARKS)
        if self.parts and word != text and word.lower().isalpha():  # some capitals become a letter and a mark
            marks = len(text) - len(word)
            return self[run[:-marks]] + self[run[-marks:]]
        return self._ids(text)

    def __missing__(self, run: bytes) -> bytes:
        ids = self.before.get(run)
        if ids is None:
            ids = self._find(run)
        if len(run) <= _LONGEST_KEPT:
            if len(self) >= _MOST_KEPT:  # what is in use moves back from the older half
                self.before = dict(self)
                self.clear()
            self[run] = ids
        return ids

    def of_texts(self, texts: list[bytes]) -> Iterator[bytes]:
        """Token ids of each text. Texts share the work for every run that they have in common."""
        ends = np.cumsum([len(t) for t in texts])
        for _, some in groupby(range(len(texts)), lambda i: ends[i] // _AT_ONCE):
            some = pa.array([texts[i] for i in some], pa.large_binary())
            words = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(some), some.buffers()))
            runs = words.values.dictionary_encode()
            found = self._of_runs(runs.dictionary)
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            flat, first = np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes
            which, edges = runs.indices.to_numpy(), words.offsets.to_numpy()
            for a, z in zip(edges[:-1], edges[1:]):
                own = which[a:z]
                n = sizes[own]
                at = np.cumsum(n)
                yield flat[np.repeat(first[own] - at + n, n) + np.arange(at[-1] if len(at) else 0)].tobytes()

    def _of_runs(self, runs: pa.Array) -> list[bytes]:
        """Token ids of different runs; Latin words, with or without marks behind them, by their small letters."""
        raw = pa.Array.from_buffers(pa.large_binary(), len(runs), runs.buffers())
        if not (self.plain and self.parts):
            return [self[r] if r else b"" for r in raw.to_pylist()]
        words = pc.ascii_rtrim(runs, characters=_MARKS)
        simple = pc.match_substring_regex(words, f"^{_LATIN_WORD.pattern}$")
        small = pc.utf8_lower(words.filter(simple)).dictionary_encode()
        ids = [self._word(w.encode()) for w in small.dictionary.to_pylist()]
        simple, found = simple.to_numpy(zero_copy_only=False), np.empty(len(runs), object)
        found[simple] = np.array([*ids, None], object)[small.indices.to_numpy()]
        odd = np.flatnonzero(~simple)
        found[odd] = [self[r] if r else b"" for r in raw.take(pa.array(odd)).to_pylist()]
        sizes = pc.binary_length(words).to_numpy()
        marked = np.flatnonzero(simple & (sizes < pc.binary_length(runs).to_numpy()))
        found = found.tolist()
        for i, size, run in zip(marked.tolist(), sizes[marked].tolist(), raw.take(pa.array(marked)).to_pylist()):
            found[i] += self[run[size:]]
        return found


def _tokenised(vocabulary: str, end_id: int):
    """``vocabulary`` is the tokenizer file's content, so executors need no access to the file."""
    def tokens(batches):
        from tokenizers import Tokenizer
        words, at, part = WordIds(Tokenizer.from_str(vocabulary)), 0, TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        for b in batches:
            found = words.of_texts([t or b"" for t in b["text"]])
            for lo in range(0, len(b), 500):
                ids = [x + end for x in islice(found, 500)]
                n = np.array([len(x) // 4 for x in ids], np.int64)
                starts = at + np.cumsum(n) - n
                at += int(n.sum())
                yield pd.DataFrame({"doc_id": b["doc_id"].iloc[lo:lo + 500].array, "part": part, "at": starts,
                                    "doc_tokens": n, "ids": ids})
    return tokens


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Cut ``docs`` into the pieces that fill sequences of ``length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (with the end mark), ``sequence_id`` and ``offset`` (its place there). Null
    texts count as empty and give the end mark alone. Repeated rows are packed as
    often as they occur; other columns are not read. The tokenizer must drop
    white space. One row per partition is all that the prefix sums gather.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    tokens = stored(with_ids(rows, _tokenised(vocabulary, end_id),
                             "part int, at long, doc_tokens long, ids binary"), "tokens")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("at"))
    windows = F.expr(f"sequence(first div {length}, (first + doc_tokens - 1) div {length})")
    begin = F.col("sequence_id") * length
    start = F.greatest(begin - F.col("first"), F.lit(0))
    size = F.least(begin + length - F.col("first"), F.col("doc_tokens")) - start
    return placed.withColumn("sequence_id", F.explode(windows)).select(
        "doc_id", start.alias("start"), size.alias("length"),
        F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", (F.col("first") + start - begin).alias("offset"))


def sequences(pieces: DataFrame, length: int = 4096, pad_id: int = 0) -> DataFrame:
    """Join the pieces of :func:`pack` into ``sequence_id, ids``, the last one padded to ``length`` tokens."""
    joined = F.concat(F.lit(b""), F.expr("aggregate(array_sort(collect_list(struct(offset, ids))), X'', (a, p) -> concat(a, p.ids))"))
    pad = F.lit(int(pad_id).to_bytes(4, "little") * length)
    return pieces.groupBy("sequence_id").agg(joined.alias("ids")).select(
        "sequence_id", F.substring(F.concat("ids", pad), 1, 4 * length).alias("ids"))


def packed_pieces(spark, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens, with a checksum of its ids."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), file, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
