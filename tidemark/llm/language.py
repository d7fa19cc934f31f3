"""Language identification word by word with a linear-chain conditional random field.

Each word is described by its prefixes, suffixes, letter n-grams and whether it
stands in a language's lexicon. Learned transitions say how likely the language
changes between neighbouring words, so text that switches languages is labelled
span by span. A document's language is the one that the forward-backward
posteriors give most of its words to.

The model learns from documents with one language each. Their texts are cut into
spans and shuffled together, which yields word sequences that switch languages
at known places.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.quality import held_out
from tidemark.llm.tables import spread_sample, with_ids

_SLOTS = 1 << 16
_UNUSED = _SLOTS + 1000  # a row that stays zero; those before it belong to the lexicons
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_MOST_KEPT = 400_000


def letters(run: bytes) -> str:
    """The lower-cased letters of a stretch of text without white space."""
    text = run.decode("utf-8", "replace").lower()
    text = text if text.isalpha() else _NOT_LETTERS.sub("", text)
    return text if text.isalpha() else "".join(filter(str.isalpha, text))  # numerals such as ² remain


def word_features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the weight table that describe each word, laid end to end, and where each word's rows begin.

    Words are framed by ``^`` and ``$``, so the 2- to 4-grams at either end are
    affixes of up to three bytes. The lexicons' rows follow those of the n-grams.
    """
    framed = [f"^{w}$".encode() for w in words]
    size = np.array([len(w) for w in framed], np.int64)
    ends, text = np.cumsum(size), np.frombuffer(b"".join(framed), np.uint8).astype(np.uint64)
    room = np.repeat(ends, size) - np.arange(len(text))
    rows, gram = np.full((len(text), 3), _UNUSED), text
    for n in (2, 3, 4):
        gram = gram[:-1] * np.uint64(257) + text[n - 1:] if len(gram) else gram
        slots = ((gram + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)
        rows[:len(slots), n - 2] = np.where(room[:len(slots)] >= n, slots, _UNUSED)
    rows[ends - 1, 0] = [_UNUSED - 1 - lexicon[w] if w in lexicon else _UNUSED for w in words]
    return rows.ravel(), 3 * (ends - size)


class Model:
    """Weights of the word features, log weights of the transitions, and the lexicons."""

    def __init__(self, langs: list[str], lexicon: dict[str, int]):
        self.langs, self.lexicon = langs, lexicon
        self.words = np.zeros((_UNUSED + 1, len(langs)), np.float32)
        self.moves = np.zeros((len(langs), len(langs)))


def posteriors(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences laid end to end in ``scores`` (one row per word, one column per label).

    Returns every word's label probabilities and the expected number of each
    transition. All sequences advance together, longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    sorted_lengths = lengths[order]
    steps = int(lengths.max(initial=0))
    active = np.searchsorted(-sorted_lengths, -np.arange(steps), side="left")  # sequences longer than each step
    offsets = np.concatenate([[0], np.cumsum(active)])
    rank = np.empty(len(lengths), np.int64)
    rank[order] = np.arange(len(lengths))
    step = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = offsets[step] + np.repeat(rank, lengths)  # words of one step stand side by side
    emit = np.empty(scores.shape)
    emit[at] = np.exp(scores - scores.max(axis=1, keepdims=True))
    change = np.exp(moves - moves.max())
    ahead = np.empty_like(emit)
    for t in range(steps):
        lo, hi = offsets[t], offsets[t + 1]
        now = emit[lo:hi] * (ahead[offsets[t - 1]:offsets[t - 1] + hi - lo] @ change) if t else emit[lo:hi]
        ahead[lo:hi] = now / now.sum(axis=1, keepdims=True)
    behind, expected = np.ones((len(lengths), scores.shape[1])), np.zeros_like(change)
    for t in range(steps - 1, -1, -1):
        lo, hi = offsets[t], offsets[t + 1]
        if t:
            seen = emit[lo:hi] * behind[:hi - lo]
            before = ahead[offsets[t - 1]:offsets[t - 1] + hi - lo]
            back = seen @ change.T
            expected += change * ((before / (before * back).sum(axis=1, keepdims=True)).T @ seen)
        ahead[lo:hi] *= behind[:hi - lo]
        if t:
            behind[:hi - lo] = back / back.sum(axis=1, keepdims=True)
    ahead /= ahead.sum(axis=1, keepdims=True)
    return ahead[at], expected


def learn(texts: list[tuple[str, bytes]], passes: int = 3, window: int = 128, rate: float = 0.2) -> Model:
    """Fit a model to ``(language, text)`` pairs by gradient steps on the sequences' likelihood."""
    langs, rng = sorted({lang for lang, _ in texts}), np.random.default_rng(0)
    counts = {}
    docs = [(langs.index(lang), [w for w in map(letters, text.split()) if w]) for lang, text in texts]
    for lang, words in docs:
        for word, n in Counter(words).items():
            counts.setdefault(word, np.zeros(len(langs), np.int64))[lang] += n
    lexicon = {w: int(c.argmax()) for w, c in counts.items() if c.sum() >= 5 and c.max() >= 0.9 * c.sum()}
    model, number = Model(langs, lexicon), {w: i for i, w in enumerate(counts)}
    spans = []
    for lang, words in docs:
        at = 0
        while at < len(words):
            n = int(rng.integers(5, 60))
            spans.append((lang, [number[w] for w in words[at:at + n]]))
            at += n
    if not spans or len(langs) < 2:
        return model
    flat, first = word_features(list(counts), lexicon)
    widths = np.diff(np.append(first, len(flat)))
    speed, speed_moves = np.full(model.words.shape, 1e-6, np.float32), np.full(model.moves.shape, 1e-6)
    for _ in range(passes):
        mixed = [spans[i] for i in rng.permutation(len(spans))]
        words = np.concatenate([w for _, w in mixed])
        labels = np.repeat([lang for lang, _ in mixed], [len(w) for _, w in mixed])
        for lo in range(0, len(words), 200 * window):
            kinds, kind = np.unique(words[lo:lo + 200 * window], return_inverse=True)
            y = labels[lo:lo + 200 * window]
            starts = np.cumsum(widths[kinds]) - widths[kinds]
            rows = flat[np.repeat(first[kinds] - starts, widths[kinds]) + np.arange(widths[kinds].sum())]
            scores = np.add.reduceat(model.words[rows], starts, axis=0)[kind]
            lengths = np.full(-(-len(y) // window), window)
            lengths[-1] = len(y) - window * (len(lengths) - 1)
            likely, expected = posteriors(scores, lengths, model.moves)
            error = -likely
            error[np.arange(len(y)), y] += 1
            by_kind = np.stack([np.bincount(kind, error[:, k], len(kinds)) for k in range(len(langs))], axis=1)
            gradient = np.stack([np.bincount(rows, np.repeat(by_kind[:, k], widths[kinds]), len(model.words)) for k in range(len(langs))], axis=1) / len(y)
            gradient[_UNUSED] = 0
            inside = np.flatnonzero(np.arange(1, len(y)) % window)
            seen = np.bincount(y[inside] * len(langs) + y[inside + 1], minlength=len(langs) ** 2).reshape(len(langs), -1)
            move = (seen - expected) / len(y)
            speed += gradient ** 2
            speed_moves += move ** 2
            model.words += (rate * gradient / np.sqrt(speed)).astype(np.float32)
            model.moves += rate * move / np.sqrt(speed_moves)
    return model


class _Scores:
    """Label scores of words; texts look up stretches without white space, new ones are scored together."""

    def __init__(self, model: Model):
        self.model = model
        self.forget()

    def forget(self):
        self.by_run, self.by_word = {}, {"": 0}
        self.table = np.zeros((1, len(self.model.langs)), np.float32)  # row 0: no letters

    def sequences(self, texts) -> list[np.ndarray]:
        """The label scores of every text's words, in order."""
        if len(self.by_run) > _MOST_KEPT:
            self.forget()
        texts = [(t or b"").split() for t in texts]
        new = {run: letters(run) for run in set(chain.from_iterable(texts)) if run not in self.by_run}
        words = [w for w in dict.fromkeys(new.values()) if w not in self.by_word]
        if words:
            self.by_word.update(zip(words, range(len(self.table), len(self.table) + len(words))))
            for lo in range(0, len(words), 50_000):
                rows, starts = word_features(words[lo:lo + 50_000], self.model.lexicon)
                self.table = np.concatenate([self.table, np.add.reduceat(self.model.words[rows], starts, axis=0)])
        self.by_run.update((run, self.by_word[w]) for run, w in new.items())
        found = (np.fromiter(map(self.by_run.__getitem__, runs), np.int64, len(runs)) for runs in texts)
        return [self.table[f[f > 0]] for f in found]


def _predictions(model: Model, slice_bytes: int = 4 << 20):
    def predict(batches):
        known, langs = _Scores(model), np.array([*model.langs, "und"], object)

        def solved(held):
            lengths = np.array([len(s) for s in held])
            likely, _ = posteriors(np.concatenate(held), lengths, model.moves)
            total = np.zeros((len(held), len(model.langs)))
            full = np.flatnonzero(lengths)
            if len(full):
                total[full] = np.add.reduceat(likely, (np.cumsum(lengths) - lengths)[full], axis=0) / lengths[full, None]
            best = total.argmax(axis=1)
            return langs[np.where(lengths > 0, best, -1)], np.clip(total[np.arange(len(held)), best], 0, 1)

        for b in batches:
            size = np.cumsum([len(t or b"") for t in b["text"]]) // slice_bytes
            for part in np.unique(size):
                rows = b[size == part]
                name, score = solved(known.sequences(rows["text"]))
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "lang_pred": name, "score": score})
    return predict


def fit(docs: DataFrame, rows: int = 1500, least: int = 200) -> Model:
    """Learn from a bounded sample of ``docs(doc_id, text, lang)``; null texts and languages are left out.

    It holds about ``rows`` rows in proportion to the languages, and about ``least``
    rows of each language (all if there are fewer), so that rare ones are learned too.
    """
    known = docs.where("text is not null and lang is not null").select(
        F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "lang", F.col("text").cast("binary").alias("text"))
    return learn([(r["lang"], bytes(r["text"])) for r in sorted(spread_sample(known, rows, F.col("doc_id"), F.col("lang"), least).toLocalIterator())])


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the share of words in that language, for every row.

    A text that is null or has no letters is ``und`` with score 0. Other columns
    are not read.
    """
    if not model.langs:
        return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return with_ids(rows, _predictions(model), "lang_pred string, score double")


def document_languages(spark, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(docs, fit(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
