"""Quality classifier: logistic regression on hashed word n-grams.

Weights are learned by follow-the-regularised-leader updates, which keep rare
features at zero. A text is a stream of words and symbol runs; its one- to
``n``-grams are hashed into a fixed table and scored by a sparse dot product. A
word that repeats the one before it is replaced by a repeat mark, so that
n-grams tell looping text whatever word it loops on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import bounded_sample

_PARTS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
_MOST_KEPT = 500_000
_REPEAT = np.uint32(1)


class PartHashes(dict):
    """Hashes of the words and symbol runs in a stretch of text without white space, as bytes."""

    def __missing__(self, run: bytes) -> bytes:
        parts = _PARTS.findall(run.decode("utf-8", "replace").lower())
        hashes = np.array([xxhash.xxh32_intdigest(p) | 2 for p in parts], np.uint32).tobytes()
        if len(run) <= 48:
            if len(self) >= _MOST_KEPT:
                self.clear()
            self[run] = hashes
        return hashes


def ngram_slots(text: bytes | None, parts: PartHashes, bits: int, n: int) -> np.ndarray:
    """Table slots of the text's 1- to ``n``-grams, repeats included."""
    stream = np.frombuffer(b"".join(map(parts.__getitem__, (text or b"").split())), np.uint32)
    stream = np.where(np.concatenate([[False], stream[1:] == stream[:-1]]), _REPEAT, stream) if len(stream) else stream
    slots, gram = [], stream.astype(np.uint64)
    for k in range(1, min(n, len(stream)) + 1):
        if k > 1:
            gram = gram[:-1] * np.uint64(0x9E3779B97F4A7C15) + stream[k - 1:]
        mixed = (gram + np.uint64(k)) * np.uint64(0xD6E8FEB86659FD93)
        slots.append((mixed >> np.uint64(64 - bits)).astype(np.int64))
    return np.concatenate(slots) if slots else np.zeros(0, np.int64)


def learn(examples: list[tuple[np.ndarray, int]], bits: int, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02,
          l2: float = 0.1, passes: int = 2) -> np.ndarray:
    """Weights by follow-the-regularised-leader; the last one is the bias. An example is its slots and its label."""
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weight(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for k in range(passes):
        for i in np.random.default_rng(k).permutation(len(examples)):
            slots, label = examples[i]
            at, counts = np.unique(slots, return_counts=True)
            at, x = np.append(at, 1 << bits), np.append(counts / np.sqrt(max(1, len(slots))), 1.0)
            w = weight(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient ** 2
    return weight(np.arange(len(z))).astype(np.float32)


def fit(labelled: DataFrame, bits: int = 20, n: int = 2, rows: int = 8000) -> np.ndarray:
    """Learn weights from ``labelled(doc_id, text, label)``, using about ``rows`` rows at most.

    Rows without a label are left out. With no rows at all every text scores 0.5.
    """
    sample = bounded_sample(labelled.where("label is not null"), rows, F.col("doc_id"))
    found = sample.select("doc_id", F.col("label").cast("int"), _slots(F.col("text"), bits, n)).toLocalIterator()
    examples = sorted(tuple(r) for r in found)
    return learn([(np.frombuffer(slots, np.uint32), label) for _, label, slots in examples], bits)


def _slots(text: Column, bits: int, n: int) -> Column:
    """Column with the text's :func:`ngram_slots` as bytes, so that the texts themselves stay with the tasks."""
    def slots(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        parts = PartHashes()
        for texts in batches:
            yield pd.Series([ngram_slots(t, parts, bits, n).astype(np.uint32).tobytes() for t in texts], dtype="object")
    return F.pandas_udf(slots, "binary")(text.cast("binary"))


def score_text(text: bytes | None, weights: np.ndarray, parts: PartHashes, n: int) -> float:
    """Probability of label 1; a null or wordless text has only the bias."""
    slots = ngram_slots(text, parts, len(weights).bit_length() - 1, n)
    total = float(weights[-1]) + weights[slots].sum(dtype=np.float64) / np.sqrt(max(1, len(slots)))
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def quality_score(weights: np.ndarray, text: Column, n: int = 2) -> Column:
    """Column with the probability that a text has label 1, from the whole text alone."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        parts = PartHashes()
        for texts in batches:
            yield pd.Series([score_text(t, weights, parts, n) for t in texts], dtype="float64")
    return F.pandas_udf(score, "double").asNondeterministic()(text.cast("binary"))


def labelled_documents(docs: DataFrame, labels: DataFrame, rows: int = 8000) -> DataFrame:
    """``doc_id, text, label`` of about ``rows`` labelled documents outside the held-out fifth."""
    known = bounded_sample(labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))), rows, F.col("doc_id"))
    known = known.select("doc_id", F.col("quality").alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # as many rows as the sample


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from; rows without an id never are in it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality score of every document; documents that score below 0.3 are predicted to be junk."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    weights = fit(labelled_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(weights, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
