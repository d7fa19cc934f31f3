"""Group the spelling variants of a corpus's words: words one edit apart, the rarer pointing to the more frequent.

Two words are one inserted, deleted or replaced letter apart exactly if their common
prefix and common suffix together reach the longer one's length minus one. Then one of
the two is at least half as long as the longer word, so only words that share such a
half are laid side by side, as padded matrices of code points, and compared all at once.
A half shared by many words is compared block against block, each pair of blocks by itself.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

_TILE = ["longest", "end", "half", "i", "j"]
_FOUND = "word string, n_near long, form_n long, form string"


def latin_words(text: Column) -> Column:
    """All runs of Latin letters of a text in order, with A-Z in lower case; a null text has none."""
    text = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(text, F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def common_starts(words: list[str]) -> np.ndarray:
    """Length of the common prefix of every two words."""
    width = max(map(len, words)) + 1
    points = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    others = np.where(points == 0, 1, points)  # padding differs from padding, so it ends every prefix
    step = max(1, (1 << 24) // (len(words) * width))
    return np.concatenate([(points[i:i + step, None] == others).argmin(axis=2) for i in range(0, len(words), step)])


def one_edit_apart(rows: pd.DataFrame) -> pd.DataFrame:
    """Words of some tiles that have near words there: how many, and the most frequent one."""
    rows = rows.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)  # the first near word is the form
    words, size = rows["word"].tolist(), rows["word"].str.len().to_numpy()
    starts, ends = common_starts(words), common_starts([w[::-1] for w in words])
    longest, tile, own = rows["longest"].to_numpy(), rows["tile"].to_numpy(), rows["own"].to_numpy()
    near = (tile[:, None] == tile) & (np.maximum(size[:, None], size) == longest) & (starts + ends >= longest - 1)
    near &= ~np.eye(len(rows), dtype=bool)
    near &= (rows["i"] == rows["j"]).to_numpy() | (own[:, None] != own)
    near &= ~rows["end"].to_numpy() | (starts < longest // 2)  # words that share both halves meet by the first one
    hit = np.flatnonzero(near.any(axis=1))
    form = near[hit].argmax(axis=1)
    return pd.DataFrame({"word": rows["word"].to_numpy()[hit], "n_near": near[hit].sum(axis=1),
                         "form_n": rows["n"].to_numpy()[form], "form": rows["word"].to_numpy()[form]})


def _compared(block: int):
    """Compare sorted rows tile by tile; small tiles share a matrix."""
    def compared(batches):
        waiting, count = [], 0
        for b in batches:
            waiting.append(b)
            count += len(b)
            if count < 2 * block:
                continue
            rows = pd.concat(waiting, ignore_index=True)
            last = (rows[_TILE] == rows[_TILE].iloc[-1]).all(axis=1).to_numpy().argmax()  # may go on in the next batch
            yield from _matrices(rows.iloc[:last], block)
            waiting, count = [rows.iloc[last:]], len(rows) - last
        if count:
            yield from _matrices(pd.concat(waiting, ignore_index=True), block)
    return compared


def _matrices(rows: pd.DataFrame, block: int):
    if len(rows):
        tile = rows.groupby(_TILE, sort=False).ngroup().to_numpy()
        ends = np.append(np.flatnonzero(np.diff(tile)) + 1, len(rows))
        rows, start = rows.assign(tile=tile), 0
        for this, following in zip(ends, [*ends[1:], None]):
            if following is None or following - start > block:
                yield one_edit_apart(rows.iloc[start:this])
                start = this


def near_words(counts: DataFrame, block: int = 512) -> DataFrame:
    """For every word of ``counts(word, n)`` with near words: their number, and the most frequent one with its ``n``.

    ``counts`` holds each word once. Equal counts are settled by code-point order.
    """
    size = F.char_length("word")
    sides = counts.select("word", "n", F.explode(F.array(size, size + 1)).alias("longest")).select(
        "*", F.explode(F.array(F.lit(False), F.lit(True))).alias("end"))
    half = F.floor(F.col("longest") / 2).cast("int")
    sides = sides.withColumn("half", F.when(F.col("end"), F.right("word", half)).otherwise(F.left("word", half)))
    crowded = (sides.groupBy("longest", "end", "half").count().where(F.col("count") > block)
               .withColumn("blocks", F.ceil(F.col("count") / block).cast("int")).drop("count"))
    blocks = F.coalesce("blocks", F.lit(1))
    tiles = (sides.join(crowded, ["longest", "end", "half"], "left").withColumn("own", F.pmod(F.xxhash64("word"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))
    found = (tiles.select(*_TILE, "own", "word", "n").repartition(*_TILE).sortWithinPartitions(*_TILE)
             .mapInPandas(_compared(block), _FOUND))
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``forms(word, form)``; each pass doubles how far words look ahead."""
    ahead = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(ahead.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("went_on")), "spelling-roots")
        if ahead.where("went_on").isEmpty():
            return ahead.select("word", "root")
        ahead = ahead.drop("went_on")


def spelling_groups(words: DataFrame, word_col: str = "word", least_length: int = 6, least_count: int = 5, ratio: int = 5,
                    block: int = 512) -> DataFrame:
    """Which more frequent word each word is probably a variant of.

    ``words`` has a row for every occurrence. Words of at least ``least_length`` code
    points that occur at least ``least_count`` times are compared. A word's ``form`` is its
    most frequent near word if that occurs ``ratio`` times as often, and ``root`` is the word
    that following forms ends at, the word itself if it has none. Returns ``word``, ``form``, ``root``,
    ``n`` (occurrences), ``n_near`` (near words) and ``form_n`` (the form's ``n``). Null and
    empty words are left out; an empty table gives an empty result; other columns are not read.
    """
    counts = stored(words.select(F.col(word_col).alias("word")).where(F.char_length("word") >= max(1, least_length))
                    .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "word-counts")
    rows = stored(counts.join(near_words(counts, block), "word", "left"), "near-words")
    close = F.col("form_n") >= ratio * F.col("n")
    rows = rows.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                       F.when(close, F.col("form")).alias("form"), F.when(close, F.col("form_n")).alias("form_n"))
    return rows.join(_roots(rows.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """A row ``word`` for every Latin word of every text, as :func:`spelling_groups` takes them."""
    return docs.select(F.explode(latin_words(F.col(text_col))).alias("word"))
