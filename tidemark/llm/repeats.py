"""Remove long passages that repeat anywhere in a corpus, with a run-length suffix index.

Any stretch of ``LENGTH`` bytes is filed under its anchor, the short string in it
with the least hash. Neighbouring stretches mostly share an anchor, so a text
falls into runs, and equal stretches always meet under one anchor:

1. Runs are grouped by anchor and hash. All but the earliest of equal runs repeat.
   Whole copies end here, so the index below never holds them.
2. Where an anchor has several different runs, their text is fetched, and each
   group of anchors gets an index: the Burrows-Wheeler transform's runs, with the
   suffix positions and match lengths at their heads. Streaming through the text
   from those samples gives every position's longest match, and thereby the sets
   of equal stretches, of which the earliest stays.
3. An anchor with too many different runs for one index has its stretches grouped
   one by one instead.

Only hashes travel for text that has no repeated anchor.
"""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored, with_ids

LENGTH, ANCHOR = 100, 32
_SPAN = LENGTH - ANCHOR + 1  # anchors in one stretch
_PIECE = 1 << 16  # working arrays stay in the processor's cache
_SLICE = 8 << 20  # bytes of text whose runs one task holds at once
_BASE = 0x9E3779B97F4A7C15 | 1
_RUN = np.dtype([("anchor", "<i8"), ("run", "<i8"), ("doc", "<i8"), ("mark", "<i8"), ("start", "<i8"), ("size", "<i2")])
_LAST = (1 << 63) - 1
_SPANS = "doc long, mark long, start long, size int"


class _Hashes:
    """Tables for hashing substrings of up to ``room`` bytes of text."""

    def __init__(self, room: int):
        self.of_byte = np.random.default_rng(7).integers(0, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        self.up, self.down = (np.cumprod(np.array([1] + [factor] * room, np.uint64)) for factor in (_BASE, pow(_BASE, -1, 1 << 64)))

    def anchors(self, text: np.ndarray) -> np.ndarray:
        """Hash of the ``ANCHOR`` bytes from every position on."""
        h, step = self.of_byte[text], 1
        while step < ANCHOR:
            h = h[:-step] * self.up[step] + h[step:]
            step *= 2
        return (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)

    def substrings(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.of_byte[text] * self.up[:len(text)])])
        h = (sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64)
        return (h ^ (h >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


def runs_of(text: np.ndarray, ends: np.ndarray, hashes: _Hashes) -> tuple[np.ndarray, ...]:
    """Start, size, anchor hash and text hash of the runs in documents laid end to end."""
    none = np.zeros(0, np.int64)
    if len(text) < LENGTH:
        return none, none, none, none
    anchor = hashes.anchors(text)
    least = (anchor & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(anchor), dtype=np.uint64)
    step = 1
    while 2 * step <= _SPAN:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:len(text) - LENGTH + 1], least[_SPAN - step:])
    room = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(text))
    at = np.flatnonzero(room[:len(least)] >= LENGTH)
    if not len(at):
        return none, none, none, none
    where = (least[at] & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.concatenate([[True], (where[1:] != where[:-1]) | (at[1:] != at[:-1] + 1)])
    starts, last = at[first], at[np.append(np.flatnonzero(first)[1:] - 1, len(at) - 1)]
    return starts, last - starts + LENGTH, anchor[where[first]].view(np.int64), hashes.substrings(text, starts, last + LENGTH).view(np.int64)


def _pieces(rows):
    """Cut long texts into overlapping pieces and gather short ones, in corpus order."""
    held, size = [], 0
    for doc, mark, text in rows:
        for at in range(0, max(1, len(text) - LENGTH + 1), _PIECE):
            piece = text[at:at + _PIECE + LENGTH - 1]
            if held and size + len(piece) > 2 * _PIECE:
                yield held
                held, size = [], 0
            held.append((doc, mark, at, piece))
            size += len(piece)
    if held:
        yield held


def _slices(batches):
    """Batches in corpus order, cut where their texts pass ``_SLICE`` bytes: runs take more room than the text they stand for."""
    for b in batches:
        b = b.drop_duplicates(["doc", "mark"]).sort_values(["doc", "mark"])
        before = b["text"].str.len().cumsum() - b["text"].str.len()
        for _, part in b.groupby(before // _SLICE):
            yield part


def _file_runs(buckets: int):
    """Runs by bucket of anchors, each distinct run of a batch once; its later copies are known repeats (bucket -1)."""
    def file(batches):
        hashes = _Hashes(2 * _PIECE + 2 * LENGTH)
        for b in _slices(batches):
            found = []
            for held in _pieces(zip(b["doc"], b["mark"], b["text"])):
                ends = np.cumsum([len(p) for *_, p in held])
                starts, size, anchor, run = runs_of(np.frombuffer(b"".join(p for *_, p in held), np.uint8), ends, hashes)
                part, who = np.zeros(len(starts), _RUN), np.searchsorted(ends, starts, side="right")
                docs, marks, offsets = (np.array(x, np.int64) for x in list(zip(*held))[:3])
                part["anchor"], part["run"], part["size"], part["doc"], part["mark"] = anchor, run, size, docs[who], marks[who]
                part["start"] = starts - (ends - [len(p) for *_, p in held])[who] + offsets[who]
                found.append(part)
            if not found:
                continue
            runs = np.concatenate(found)
            _, first = np.unique(runs["run"] ^ (runs["anchor"] * 3), return_index=True)
            bucket = np.full(len(runs), -1)
            bucket[first] = runs["anchor"][first] % buckets
            order = np.argsort(bucket, kind="stable")
            names, at = np.unique(bucket[order], return_index=True)
            yield pd.DataFrame({"bucket": names, "runs": [r.tobytes() for r in np.split(runs[order], at[1:])]})
    return file


def _each_run(batches):
    for b in batches:
        for runs in b["runs"]:
            runs = np.frombuffer(runs, _RUN)
            yield pd.DataFrame({c: runs[c] for c in _RUN.names})


def _spread(runs: DataFrame, crowd: int) -> DataFrame:
    """What :func:`_classify` finds, by aggregations that combine before the shuffle, for anchors with very many runs."""
    each = runs.mapInPandas(_each_run, "anchor long, run long, doc long, mark long, start long, size int")
    place = F.struct("doc", "mark", "start")
    first = each.groupBy("anchor", "run").agg(F.min(place).alias("first"), F.min("size").alias("size"), F.count("*").alias("n"))
    repeats = (each.join(first.where("n > 1").select("anchor", "run", "first"), ["anchor", "run"]).where(place > F.col("first"))
               .select("doc", "mark", "start", "size", F.lit(None).cast("long").alias("anchor"), F.lit(False).alias("crowded")))
    kinds = first.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    return repeats.union(first.join(kinds, "anchor").select("first.*", "size", "anchor", F.col("kinds") > crowd))


def _known_repeats(batches):
    for b in batches:
        for runs in b["runs"]:
            runs = np.frombuffer(runs, _RUN)
            yield pd.DataFrame({c: runs[c] for c in ("doc", "mark", "start", "size")})


def _classify(crowd: int):
    """Repeated runs, and runs that share an anchor with different ones (``anchor`` is set)."""
    def classify(rows: pd.DataFrame) -> pd.DataFrame:
        runs = np.frombuffer(b"".join(rows["runs"]), _RUN)
        runs = runs[np.lexsort([runs[c] for c in ("start", "mark", "doc", "run", "anchor")])]
        new_anchor = np.concatenate([[True], runs["anchor"][1:] != runs["anchor"][:-1]])
        new_run = new_anchor | np.concatenate([[True], runs["run"][1:] != runs["run"][:-1]])
        group = np.cumsum(new_anchor) - 1
        kinds = np.bincount(group, new_run)[group]
        first = runs[np.flatnonzero(new_run)[np.cumsum(new_run) - 1]]
        repeat = np.any([runs[c] != first[c] for c in ("doc", "mark", "start")], axis=0)
        chosen = repeat | (new_run & (kinds > 1))
        out = pd.DataFrame({c: runs[c][chosen] for c in ("doc", "mark", "start", "size", "anchor")})
        out["anchor"] = out["anchor"].astype("Int64").where(~repeat[chosen])
        return out.assign(crowded=kinds[chosen] > crowd)
    return classify


def repeated_stretches(texts: list[bytes], length: int = LENGTH) -> np.ndarray:
    """Positions, in the texts laid end to end, whose next ``length`` bytes also occur earlier.

    Builds the suffix order by doubling and keeps of it the heads of the
    Burrows-Wheeler transform's runs, each with the suffix before it and their match
    length. Streaming through the text from these samples gives every position's
    neighbour in that order (the previous position's, one byte on) and match length
    (one byte less). Following neighbours that match far enough joins equal stretches.
    """
    text, size = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    n, begin = len(text), np.repeat(np.cumsum(size) - size, size)
    end = begin + np.repeat(size, size)
    at = np.arange(n)
    key, padded = np.zeros(n, np.uint64), np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.uint64) + np.uint64(1)
    for k in range(7):
        key = key * np.uint64(512) + np.where(at + k < end, padded[k:k + n], np.uint64(0))
    levels, depth = [(7, np.unique(key, return_inverse=True)[1] + 1)], 7
    while depth < size.max():
        rank = levels[-1][1]
        ahead = np.where(at + depth < end, rank[np.minimum(at + depth, n - 1)], 0)
        depth *= 2
        levels.append((depth, np.unique(rank * (n + 1) + ahead, return_inverse=True)[1] + 1))
    order = np.argsort(levels[-1][1], kind="stable")
    before = np.where(order > begin[order], text[order - 1].astype(np.int64), -1 - at)  # a text's start is a run of its own
    heads = np.flatnonzero(before[1:] != before[:-1]) + 1
    here, there = order[heads], order[heads - 1]
    match = np.zeros(len(heads), np.int64)
    room = np.minimum(end[here] - here, end[there] - there)
    for depth, rank in reversed(levels):
        a, b = np.minimum(here + match, n - 1), np.minimum(there + match, n - 1)
        match += np.where((match < room) & (rank[a] == rank[b]), depth, 0)
    for _ in range(6):
        a, b = np.minimum(here + match, n - 1), np.minimum(there + match, n - 1)
        match += (match < room) & (text[a] == text[b])
    sampled, before_it = np.full(n, -1), np.zeros(n, np.int64)
    sampled[order[0]] = before_it[order[0]] = order[0]
    sampled[here], before_it[here] = here, there
    lengths = np.zeros(n, np.int64)
    lengths[here] = np.minimum(match, room)
    del order, levels  # from here on, only what was sampled at the heads is used
    sample = np.maximum.accumulate(sampled)
    reach = lengths[sample] - (at - sample)  # every position's match with the suffix before it
    twin = np.where(reach >= length, before_it[sample] + at - sample, at)
    while np.any((further := twin[twin]) != twin):
        twin = further
    earliest = np.zeros(n, np.int64)
    earliest[twin[::-1]] = at[::-1]  # the last one written is the first in the text
    return np.flatnonzero(earliest[twin] != at)


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated spans among runs that share anchors, with one small index per few anchors."""
    rows = rows.sort_values(["anchor", "doc", "mark", "start"], ignore_index=True)
    anchor, size = rows["anchor"].to_numpy(), rows["text"].str.len().to_numpy()
    edges = np.append(np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])), len(rows))
    _, first = np.unique(np.append(0, np.cumsum(size))[edges] >> 15, return_index=True)
    cuts = np.unique(np.append(edges[first], len(rows)))
    return pd.concat([_spans(rows.iloc[lo:hi], size[lo:hi]) for lo, hi in zip(cuts, cuts[1:])])


def _spans(rows: pd.DataFrame, size: np.ndarray) -> pd.DataFrame:
    order = np.lexsort([rows[c] for c in ("start", "mark", "doc")])
    rows, size = rows.iloc[order], size[order]
    found, begin = repeated_stretches(list(rows["text"])), np.cumsum(size) - size
    who = np.searchsorted(begin, found, side="right") - 1
    first = np.concatenate([[True], (found[1:] != found[:-1] + 1) | (who[1:] != who[:-1])]) if len(found) else np.zeros(0, bool)
    at = np.flatnonzero(first)
    hit = rows.iloc[who[at]]
    return pd.DataFrame({"doc": hit["doc"], "mark": hit["mark"], "start": hit["start"] + found[at] - begin[who[at]],
                         "size": np.diff(np.append(at, len(found))) - 1 + LENGTH})


def _single_stretches(batches):
    for b in batches:
        for at in range(0, len(b), 500):  # every text becomes up to _SPAN rows
            part = b.iloc[at:at + 500]
            out = [(hashlib.blake2b(text[k:k + LENGTH], digest_size=16).digest(), doc, mark, start + k)
                   for doc, mark, start, text in zip(part["doc"], part["mark"], part["start"], part["text"]) for k in range(len(text) - LENGTH + 1)]
            yield pd.DataFrame(out, columns=["key", "doc", "mark", "start"])


def _cut(batches):
    """Remove the marked spans from each text."""
    for b in batches:
        out = []
        for doc_id, text, starts, sizes in zip(b["doc_id"], b["text"], b["starts"], b["sizes"]):
            kept, at, removed, n, reach = [], 0, 0, 0, -1
            for start, size in sorted(zip(starts.tolist(), sizes.tolist())) if starts is not None else ():
                if start > reach:  # spans that touch are one
                    n += 1
                if start > at:
                    kept.append(text[at:start])
                removed += max(0, start + size - max(at, start))
                at = reach = max(at, start + size)
            out.append((doc_id, len(text), removed, n, b"".join([*kept, text[at:]])))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _marked(rows: DataFrame) -> DataFrame:
    """``rows`` with a hash ``mark`` that tells different texts of one ``doc`` apart; a hash that two of them share is not used."""
    for seed in count():
        mark = F.xxhash64(F.lit(seed), "text")
        digest = F.sha2("text", 256)
        groups = rows.groupBy("doc", mark.alias("mark")).agg(F.min(digest).alias("one"), F.max(digest).alias("other"))
        if groups.where("one <> other").isEmpty():
            return rows.withColumn("mark", mark)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", index_bytes: int = 2 << 20,
                    crowd: int = 4096, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Remove every byte that lies in a ``LENGTH``-byte string which also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further ahead in the same
    one; rows without an id come last, and rows that share an id are ordered by a
    hash of their text. Equal rows count as one document. Matches never cross
    documents, overlaps count, and strings are judged on the input. Returns one
    row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept``, the remaining bytes. Null texts count as empty. Other
    columns are not read.

    One task compares the runs of a bucket of anchors; where they take more than
    ``bucket_bytes``, as under a line that most documents share, all tasks do.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = _marked(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("doc"),
                               text.alias("text")))
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    runs = stored(rows.select("doc", "mark", "text").mapInPandas(_file_runs(64 + total // (16 << 20)), "bucket int, runs binary"), "runs")
    known = runs.where("bucket = -1").mapInPandas(_known_repeats, _SPANS)
    filed = runs.where("bucket >= 0")
    # One id for every bucket_bytes of runs at most, so the table of large buckets is small beside a task's share of the runs.
    large = F.broadcast(filed.groupBy("bucket").agg(F.sum(F.octet_length("runs")).alias("n")).where(F.col("n") > bucket_bytes).select("bucket"))
    judged = stored(filed.join(large, "bucket", "left_anti").groupBy("bucket").applyInPandas(
        _classify(crowd), f"{_SPANS}, anchor long, crowded boolean").union(
            _spread(filed.join(large, "bucket", "left_semi").select("runs"), crowd)), "judged-runs")
    open_ = judged.where("anchor is not null")
    wanted = open_.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "size", "anchor", "crowded")).alias("wanted"))
    cut = F.transform("wanted", lambda r: F.struct(r["anchor"].alias("anchor"), r["crowded"].alias("crowded"), r["start"].alias("start"), F.substring(
        F.col("text"), (r["start"] + 1).cast("int"), r["size"]).alias("text")))
    passages = stored(rows.select("doc", "mark", "text").dropDuplicates(["doc", "mark"]).join(wanted, ["doc", "mark"]).select(
        "doc", "mark", F.inline(cut)).select("anchor", "crowded", "doc", "mark", "start", "text"), "passages")
    indexes = 64 + (open_.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] // index_bytes)
    indexed = (passages.where("not crowded").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(indexes)).alias("part"))
               .applyInPandas(_index, _SPANS))
    single = passages.where("crowded").mapInPandas(_single_stretches, "key binary, doc long, mark long, start long")
    place = F.struct("doc", "mark", "start")
    first = single.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = single.join(first, "key").where(place > F.col("first")).select("doc", "mark", "start", F.lit(LENGTH).alias("size"))
    repeats = known.union(judged.where("anchor is null").select("doc", "mark", "start", "size")).union(indexed).union(later)
    spans = repeats.groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    return with_ids(rows.join(spans, ["doc", "mark"], "left").select(
        "doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.size").alias("sizes")), _cut, "n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
