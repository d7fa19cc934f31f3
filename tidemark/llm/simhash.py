"""SimHash near-duplicate groups, searched by a generalised pigeonhole principle.

A document's 64-bit fingerprint holds the majority bit of its word shingles'
hashes. Fingerprints at most ``max_bits`` apart are linked. The search cuts the
64 bits into parts, correlated bits together, and gives every part its own
threshold: if the thresholds add up to ``max_bits - parts + 1``, two linked
fingerprints must agree within the threshold on at least one part. Part count
and thresholds come from a dynamic program over candidate counts estimated on a
bounded sample, so the plan follows the data's size and shape while the result
stays complete.
"""

from __future__ import annotations

from itertools import chain, combinations, repeat
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import components, spanning_links
from tidemark.llm.tables import bounded_sample, stored, with_ids

# For every byte value, its eight bits spread over the eight bytes of one integer.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _majority(hashes: np.ndarray) -> int:
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255 * 256):
        part = hashes[at:at + 255 * 256]
        full = np.zeros(-(-len(part) // 255) * 255, np.uint64)
        full[:len(part)] = part
        bits = _SPREAD[full.view(np.uint8).reshape(-1, 255, 8)].sum(axis=1, dtype=np.uint64)
        counts += bits.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: bytes | None, words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of ``words``-word shingles, A-Z lower-cased; 0 without any word."""
    found = (text or b"").lower().split()  # splits at space and the bytes 9 to 13
    if not found:
        return 0
    found = [bytes(w) for w in found]
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    n = max(1, len(found) - words + 1)
    return _majority(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, n))


def _fingerprints(words: int, seed: int):
    def of(batches):
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": [fingerprint(t, words, seed) for t in b["text"]]})
    return of


def correlated_parts(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the 64 bits into ``parts`` groups of near-equal width, each gathering bits that vary together."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits ** 2).sum(axis=0)) + 1e-9
    alike = np.abs(bits.T @ bits) / np.outer(spread, spread)
    left, out = list(range(64)), []
    for k in range(parts):
        width = len(left) // (parts - k)
        group = [left.pop(0)]
        while len(group) < width:
            group.append(left.pop(int(np.argmax(alike[np.ix_(left, group)].mean(axis=1)))))
        out.append(sorted(group))
    return out


def search_plan(sample: np.ndarray, total: int, max_bits: int) -> list[tuple[int, int]]:
    """``(bit mask, threshold)`` of the parts to probe, the cheapest complete choice.

    For each number of parts, a dynamic program spreads ``max_bits - parts + 1``
    over the parts (-1 leaves a part out) so that the estimated candidate pairs
    and probes are fewest.
    """
    pairs = sample[:1000, None] ^ sample[None, :1000]
    scale, best = (total / max(1, len(pairs))) ** 2 / 2, None
    for parts in range(1, max_bits + 2):
        cost = []
        for group in correlated_parts(sample, parts):
            mask = sum(1 << b for b in group)
            apart = np.bitwise_count(pairs & np.uint64(mask))
            near = [((apart <= t).sum() - len(pairs)) * scale + total ** 2 / 2 * sum(comb(len(group), i) for i in range(t + 1)) / 2 ** len(group)
                    + 50 * total * sum(comb(len(group), i) for i in range(t + 1)) for t in range(max_bits + 1)]
            cost.append((mask, [0.0, *near]))
        plans = {0: (0.0, [])}  # by the thresholds' sum so far, counted from -1 each
        for mask, by_threshold in cost:
            step = {}
            for spent, (so_far, chosen) in plans.items():
                for t, c in enumerate(by_threshold):
                    if spent + t <= max_bits + 1 and (spent + t not in step or so_far + c < step[spent + t][0]):
                        step[spent + t] = (so_far + c, [*chosen, (mask, t - 1)])
            plans = step
        if best is None or plans[max_bits + 1][0] < best[0]:
            best = plans[max_bits + 1]
    return [(m, t) for m, t in best[1] if t >= 0]


def _near(max_bits: int):
    """Links among rows with the same part value; rows come sorted by it."""
    def links(batches):
        rest = None
        for b in chain(batches, [None]):  # the closing None flushes the last group
            rows = rest if b is None else b if rest is None else pd.concat([rest, b], ignore_index=True)
            if rows is None or not len(rows):
                continue
            keys = rows[["part", "value", "i", "j"]].to_numpy()
            last = len(rows) if b is None else int(np.argmax((keys == keys[-1]).all(axis=1)))
            rest, rows, keys = rows.iloc[last:], rows.iloc[:last], keys[:last]
            group = np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))]) if len(keys) else np.zeros(0, int)
            fps, home = rows["fp"].to_numpy(np.int64), rows["home"].to_numpy(bool)
            found, at, step = [], np.arange(len(rows)), 1
            while len(at):
                at = at[at + step < len(rows)]
                at = at[group[at] == group[at + step]]
                hit = at[(np.bitwise_count((fps[at] ^ fps[at + step]).view(np.uint64)) <= max_bits) & (home[at] | home[at + step])]
                if len(hit):
                    found.append((fps[hit], fps[hit + step]))
                step += 1
            if found:
                a, z = spanning_links(*(np.concatenate(x) for x in zip(*found)))
                yield pd.DataFrame({"a": a, "b": z})
    return links


def near_links(prints: DataFrame, max_bits: int, sample_rows: int = 4000, block: int = 2048) -> DataFrame:
    """Links ``(a, b)`` that connect every two fingerprints of ``prints(fp)`` at most ``max_bits`` apart.

    ``prints`` holds each fingerprint once. A part value shared by more than
    ``block`` rows is compared block against block, so no task holds all of it.
    """
    total = prints.count()
    sample = np.array([r[0] for r in bounded_sample(prints, sample_rows, F.col("fp")).collect()], np.int64).view(np.uint64)
    if total < 2:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    sides = []
    for k, (mask, threshold) in enumerate(search_plan(sample, total, max_bits)):
        bits = [b for b in range(64) if mask >> b & 1]
        flips = [sum(1 << b for b in c) for n in range(1, threshold + 1) for c in combinations(bits, n)]
        value = F.col("fp").bitwiseAND(F.lit(int(np.uint64(mask).view(np.int64))))
        sides.append(prints.select(F.lit(k).alias("part"), value.alias("value"), "fp", F.lit(True).alias("home")))
        if flips:
            signed = np.array(flips, np.uint64).view(np.int64).tolist()
            sides.append(prints.select(F.lit(k).alias("part"), "fp", value.alias("own"), F.explode(F.array(*map(F.lit, signed))).alias("flip"))
                         .select("part", F.col("own").bitwiseXOR(F.col("flip")).alias("value"), "fp", F.lit(False).alias("home")))
    rows = sides[0]
    for side in sides[1:]:
        rows = rows.union(side)
    crowded = (rows.groupBy("part", "value").count().where(F.col("count") > block)
               .select("part", "value", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp"), F.coalesce("blocks", F.lit(1))).cast("int")
    tiles = (rows.join(crowded, ["part", "value"], "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
             .select("part", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp", "home"))
    keys = ["part", "value", "i", "j"]
    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_near(max_bits), "a long, b long")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 3,
                seed: int = 42) -> DataFrame:
    """Groups of documents whose fingerprints are chained by links of at most ``max_bits`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the least id of the group. Null and wordless texts have
    fingerprint zero, which links like any other. A row without an id joins its
    group; a group without any id has a null ``component_id``. Other columns are
    not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    prints = stored(with_ids(rows, _fingerprints(words, seed), "fp long"), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(near_links(distinct.select("fp"), max_bits))
    named = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(least, "component").select("fp", "component_id")
    return prints.join(by_print, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def simhash_groups(spark, data_dir: str) -> DataFrame:
    """Which documents are near copies of one another, by SimHash of three-word shingles."""
    return near_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
