"""Mix sources to target weights by filling each source's word budget exactly.

A source that should contribute more words than it has is repeated whole, at
most ``max_passes`` times. What is left of its budget is a subset-sum problem:
its documents are counted by exact length, most of the budget is spread over the
lengths in proportion, and a bounded knapsack picks how many more documents of
each length close the gap. Which documents of a length are taken follows from a
seeded hash, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: list[int], weights: list[float], share: float, max_passes: int) -> list[float]:
    """Split ``share`` times all words by weight; what exceeds a source's cap goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    left = share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > max_passes * sizes[i]]
        for i in full or open_:
            targets[i] = float(max_passes * sizes[i]) if full else weights[i] * unit
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def _knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that the words come nearest to ``budget``.

    Bit ``s`` of ``reached`` says that some choice has ``s`` words. Counts are
    split into powers of two; each sum remembers the first item that reached it,
    which is enough to walk a choice back.
    """
    items = []
    for k, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        count, part = min(count, 2 * budget // length), 1
        while count > 0:
            items.append((k, min(part, count), min(part, count) * length))
            count, part = count - part, part * 2
    reached, by_item, room = 1, {}, (1 << (2 * budget + 1)) - 1
    for n, (_, _, words) in enumerate(items):
        fresh = (reached << words) & room & ~reached
        reached |= fresh
        while fresh:
            low = fresh & -fresh
            by_item[low.bit_length() - 1] = n
            fresh ^= low
        if reached >> budget & 1:
            break
    at = min((0, *by_item), key=lambda s: (abs(s - budget), s))
    taken = np.zeros(len(lengths), np.int64)
    while at:
        k, n, words = items[by_item[at]]
        taken[k] += n
        at -= words
    return taken


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, gap: int = 4096) -> np.ndarray:
    """Documents to take of each length, at most ``counts``, with words as near to ``budget`` as can be.

    Lengths give in proportion to their counts until about ``gap`` words are
    missing; the knapsack then closes the gap. Its table never exceeds twice the
    gap, however large the budget is.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or not total:
        return np.zeros(len(lengths), np.int64)
    taken = np.floor(counts * (max(0, budget - gap) / total)).astype(np.int64)
    missing = budget - int((taken * lengths).sum())
    for k in np.argsort(-lengths, kind="stable"):
        if missing > gap and lengths[k] <= missing:
            length = int(lengths[k])
            wanted = missing // length if length > gap else -(-(missing - gap) // length)
            more = min(int(counts[k] - taken[k]), wanted)
            taken[k] += more
            missing -= more * length
    left = counts - taken
    if missing > gap:  # only documents longer than the gap are left: take the shortest if that comes nearer
        longer = np.flatnonzero((left > 0) & (lengths > 0))
        if len(longer) and lengths[longer].min() < 2 * missing:
            taken[longer[np.argmin(lengths[longer])]] += 1
        return taken
    usable = (left > 0) & (lengths > 0) & (lengths <= 2 * missing)
    taken[usable] += _knapsack(lengths[usable], left[usable], missing) if missing else 0
    return taken


def _choices(targets: dict[str, tuple[int, float]]):
    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        size, target = targets[rows["source_key"].iloc[0]]
        passes = int(target // size) if size else 0
        rows = rows.sort_values("size")
        rows["passes"], rows["source_size"], rows["target"] = passes, size, target
        rows["extra"] = fill_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), round(target - passes * size))
        return rows[["source_key", "size", "passes", "extra", "source_size", "target"]]
    return choose


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_passes: int = 2,
                seed: int = 42, carried: tuple[str, ...] = ()) -> DataFrame:
    """How often each document enters a mix whose sources follow ``weights``.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words. Returns one row per input row: ``doc_id``,
    ``size`` (words; null text: 0), ``source_size``, ``target`` (both of its
    source) and ``copies`` (0 to ``max_passes``). Documents without words are
    never part of a partial pass. Columns named in ``carried`` are returned too,
    so that rows which share an id can be told apart; others are not read. One row
    per source reaches the driver; one task handles a source's table of distinct
    lengths.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    order = F.xxhash64(F.col(id_col), F.lit(seed))
    sizes = stored(docs.select(
        F.col(id_col).alias("doc_id"), words.alias("size"), order.alias("order"), F.shiftrightunsigned(order, 54).alias("bucket"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source_key"), *carried), "mix-sizes")
    cells = stored(sizes.groupBy("source_key", "size", "bucket").agg(F.count("*").alias("n")), "mix-lengths")
    found = cells.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n"))).collect()
    found = sorted(found, key=lambda r: (r[0] == "", r[0]))
    goals = source_targets([r[1] for r in found], [weights[i % len(weights)] for i in range(len(found))], share, max_passes)
    choices = cells.groupBy("source_key", "size").agg(F.sum("n").alias("n")).groupBy("source_key").applyInPandas(
        _choices({r[0]: (r[1], g) for r, g in zip(found, goals)}),
        "source_key string, size long, passes int, extra long, source_size long, target double")
    earlier = Window.partitionBy("source_key", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # A length shared by many documents is ranked in 1024 pieces; `before` counts those in earlier pieces.
    plan = (cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
            .join(choices, ["source_key", "size"]).drop("n"))
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "bucket").orderBy("order", "doc_id", *carried))
    return (sizes.withColumn("rank", rank).join(plan, ["source_key", "size", "bucket"])
            .select("doc_id", "size", "source_size", "target",
                    (F.col("passes") + (F.col("before") + F.col("rank") <= F.col("extra")).cast("int")).alias("copies"), *carried))


def source_mix(spark, data_dir: str) -> DataFrame:
    """How many words every document gives to a corpus whose sources are weighted 5, 2, 1 in turn."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
