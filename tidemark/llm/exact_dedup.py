"""Exact deduplication with an extendible-hash index kept on shared files.

Texts are compared without regard to the case of A-Z. The index maps a 64-bit
key of the normalised text to its bucket through a directory of leading key
bits; a bucket that would hold more than ``bucket_bytes`` of distinct text is
split, doubling the directory when the split needs one more bit. Each bucket
belongs to one task, which walks its keys in order, chains texts that share a
key and compares their bytes. Copies collapse before they are shuffled, so a
text that makes up a third of the corpus reaches its owner once per batch read.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored, with_ids

_ENTRY = "bucket int, key long, text binary, keep_id string, group_size long"


def split_buckets(load: dict[int, int], bits: int, capacity: int) -> np.ndarray:
    """Directory of an extendible hash: the bucket of every ``bits``-bit key prefix.

    ``load`` gives the bytes under each prefix. Starting from one bucket, every
    overfull bucket is split on its next bit; the directory doubles whenever a
    bucket already uses all of the directory's bits. A single prefix that is
    overfull by itself stays one bucket.
    """
    sums = np.zeros(1 << bits, np.int64)
    for prefix, size in load.items():
        sums[prefix] = size
    ends = np.concatenate([[0], np.cumsum(sums)])
    depth, directory, next_id = 0, np.zeros(1, np.int32), 1
    pending = [(0, 0, 0)]  # bucket, its prefix, how many bits the prefix has
    while pending:
        bucket, prefix, local = pending.pop()
        width = bits - local
        if local == bits or ends[(prefix + 1) << width] - ends[prefix << width] <= capacity:
            continue
        if local == depth:
            directory, depth = np.repeat(directory, 2), depth + 1
        upper = ((prefix << 1) + 1) << (depth - local - 1)
        directory[upper:upper + (1 << (depth - local - 1))] = next_id
        pending += [(bucket, prefix << 1, local + 1), (next_id, (prefix << 1) + 1, local + 1)]
        next_id += 1
    return np.repeat(directory, 1 << (bits - depth))


def _normalised(texts) -> list[bytes]:
    return [b"" if t is None else bytes(t).lower() for t in texts]  # bytes.lower() changes A-Z only


def _keys(texts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))


def _members(batches):
    for b in batches:
        texts = _normalised(b["text"])
        yield pd.DataFrame({
            "doc_id": b["doc_id"], "key": _keys(texts).view(np.int64), "n_bytes": [len(t) for t in texts],
            "text_sha256": [hashlib.sha256(t).hexdigest() for t in texts]})


def _entries(directory: np.ndarray, bits: int):
    """Distinct texts of each batch with their largest id and number of copies."""
    def entries(batches):
        for b in batches:
            ids = pd.array([None if i is None else int(i) for i in b["doc_id"]], "Int64")
            found = (pd.DataFrame({"doc_id": ids, "text": _normalised(b["text"])})
                     .groupby("text", sort=False)["doc_id"].agg(["max", "size"]))
            keys = _keys(list(found.index))
            yield pd.DataFrame({
                "bucket": directory[(keys >> np.uint64(64 - bits)).astype(np.int64)], "key": keys.view(np.int64),
                "text": found.index, "keep_id": [None if i is pd.NA else str(i) for i in found["max"]], "group_size": found["size"].to_numpy()})
    return entries


def _resolve(batches):
    """Walk keys in order; texts that share a key are chained and told apart by their bytes."""
    def closed(key, chain):
        return [(key, hashlib.sha256(t).hexdigest(), None if top is None else str(top), n) for t, (top, n) in chain.items()]

    names = ["key", "text_sha256", "keep_id", "group_size"]
    current, chain = None, {}
    for b in batches:
        out = []
        for key, text, top, n in zip(b["key"], b["text"], b["keep_id"], b["group_size"]):
            top = None if top is None else int(top)
            if key != current:
                out += closed(current, chain)
                current, chain = key, {}
            old = chain.get(text)
            if old:
                top, n = max((i for i in (top, old[0]) if i is not None), default=None), old[1] + n
            chain[text] = (top, n)
        yield pd.DataFrame(out, columns=names)
    yield pd.DataFrame(closed(current, chain), columns=names)


def bucket_size(total: int, least: int) -> tuple[int, int]:
    """How many bytes a bucket may hold, and the leading key bits by which texts are counted.

    Buckets are read in order and never held whole, so they may grow with the ``total``:
    there are about 2**16 at most, and no more than 2**20 counts reach the driver.
    """
    capacity = max(least, total >> 16)
    return capacity, (total // capacity).bit_length() + 3


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 bucket_bytes: int = 8 << 20) -> DataFrame:
    """Group documents whose texts are equal up to the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest
    id), ``group_size`` (rows in the group), ``kept`` (whether this row's id is
    ``keep_id``) and ``text_sha256`` of the normalised text. Null texts count as
    empty. Rows without an id never displace one with an id; a group without any
    id has a null ``keep_id`` and keeps its rows. Rows that repeat an id and its
    text share one decision. Other columns are not read. ``bucket_bytes`` is the
    least size of a full bucket (see :func:`bucket_size`).
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    members = stored(with_ids(rows, _members, "key long, n_bytes long, text_sha256 string"),
                     "exact-members")
    distinct = members.select("key", "n_bytes").distinct()
    total = distinct.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    capacity, bits = bucket_size(total, bucket_bytes)
    load = distinct.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("prefix")).agg(F.sum("n_bytes").alias("size"))
    directory = split_buckets({r["prefix"]: r["size"] for r in load.toLocalIterator()}, bits, capacity)
    index = stored(rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(_entries(directory, bits), _ENTRY)
                   .repartition("bucket").sortWithinPartitions("bucket", "key")
                   .mapInPandas(_resolve, "key long, text_sha256 string, keep_id string, group_size long")
                   .withColumn("keep_id", F.col("keep_id").cast("long")), "exact-index")
    return (members.join(index, ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def exact_duplicates(spark, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
