"""Cut a corpus into shards of near-equal bytes without separating equal texts.

Equal texts form atomic groups, put in a fixed order and summed up along it. The
smallest shard capacity for which a greedy walk needs no more shards than asked
for is found by binary search; within it, each shard is cut near an even share of
the bytes that are left. Only running totals of the few ranges in which a cut can
fall reach the driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


class _Ends:
    """Running totals at the ends of groups, read range by range as the search asks for them."""

    def __init__(self, groups: DataFrame):
        self.groups, self.known = groups, {}
        found = groups.groupBy("range_id").agg(F.max("end").alias("end"), F.max("bytes").alias("bytes")).orderBy("end").collect()
        self.ranges, self.range_ends = [r["range_id"] for r in found], [r["end"] for r in found]
        self.total, self.largest = (self.range_ends or [0])[-1], max((r["bytes"] for r in found), default=0)

    def last_within(self, limit: int) -> int:
        """The largest group end that is at most ``limit``; 0 if there is none."""
        k = bisect_right(self.range_ends, limit)
        before = self.range_ends[k - 1] if k else 0
        if k == len(self.ranges) or before == limit:
            return before
        if k not in self.known:
            inside = self.groups.where(F.col("range_id") == self.ranges[k])
            self.known[k] = inside.agg(F.array_sort(F.collect_list("end"))).first()[0]
        at = bisect_right(self.known[k], limit)
        return self.known[k][at - 1] if at else before


def minimax_cuts(ends, shards: int) -> list[int]:
    """Running totals at which to cut so that the largest shard is as small as the order allows.

    Within that bound every shard gets an even share of what the ones before it
    left, so that a group above an even share does not leave other shards empty.
    """
    def reached(capacity):
        at = 0
        for _ in range(shards):
            at = ends.last_within(at + capacity)
        return at

    def first_from(least):
        """The smallest group end that is at least ``least``."""
        more = 0
        while ends.last_within(least + more) < least:
            more = 2 * more + 1
        return least + bisect_left(range(least, least + more + 1), least, key=ends.last_within)

    low, high = max(ends.largest, -(-ends.total // shards)), ends.largest + -(-ends.total // shards)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if reached(middle) == ends.total else (middle + 1, high)
    floors = [ends.total]  # the earliest cuts, last first, after which the rest still fits
    while len(floors) < shards:
        floors.append(first_from(max(0, floors[-1] - low)))
    cuts, at = [], 0
    for left, floor in zip(range(shards, 0, -1), reversed(floors)):
        even = at + (ends.total - at) // left
        below, above = ends.last_within(even), first_from(even)
        near = above if below == at or above - even < even - below else below
        at = max(floor, min(near, ends.last_within(at + low)))
        cuts.append(at)
    return cuts


def range_count(rows: int, range_rows: int) -> int:
    """How many ranges to sort ``rows`` in: one for each ``range_rows``, but never more than about 20,000."""
    return 1 + rows // max(range_rows, rows // 20_000)


def shard_by_bytes(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
                   range_rows: int = 20_000) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes; equal texts stay together.

    Groups heavier than a thousandth of a shard lead the order, heaviest first, so
    that cuts fall between light ones; the rest keep the order of their least ids.
    Returns one row per input row: ``doc_id``, ``size`` (the text's UTF-8 bytes
    plus 1; null texts count as empty), ``text_crc32``, ``shard`` and ``slot``,
    gapless from 0 within the shard. Rows without an id are placed like others.
    A group larger than an even share makes its shard larger than the others, which
    share the rest evenly.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    members = stored(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")), "shard-members")
    count, total = members.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    heavy = F.when(F.col("bytes") * (1000 * shards) >= total, F.col("bytes")).otherwise(0)
    order = [F.desc("heavy"), F.asc("first_id"), F.asc("digest")]
    ranges = stored(members.groupBy("digest").agg(F.sum("size").alias("bytes"), F.min("doc_id").alias("first_id"))
                    .withColumn("heavy", heavy).repartitionByRange(range_count(count, range_rows), *order)
                    .withColumn("range_id", F.spark_partition_id()), "shard-ranges")
    earlier = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranges.groupBy("range_id").agg(F.sum("bytes").alias("sum")).select(
        "range_id", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("range_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    groups = stored(ranges.withColumn("within", F.sum("bytes").over(within)).join(bases, "range_id")
                    .select("digest", "range_id", "bytes", (F.col("base") + F.col("within")).alias("end")), "shard-groups")
    cuts = minimax_cuts(_Ends(groups), shards)
    shard = sum((F.when(F.col("end") > c, 1).otherwise(0) for c in cuts[:-1]), F.lit(0))
    # Slots are numbered in pieces of a shard, so that no task sorts a whole one.
    piece = F.pmod(F.xxhash64("doc_id", "digest"), F.lit(32 + count // 1_000_000))
    placed = stored(members.join(groups.select("digest", shard.cast("int").alias("shard")), "digest")
                    .select("doc_id", "size", "text_crc32", "shard", piece.alias("piece")), "shard-rows")
    pieces = placed.groupBy("shard", "piece").count().select(
        "shard", "piece", F.coalesce(F.sum("count").over(
            Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    rank = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32"))
    return placed.withColumn("rank", rank).join(pieces, ["shard", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("rank") - 1).alias("slot"))


def document_shards(spark, data_dir: str) -> DataFrame:
    """The shard, 0 to 7, and slot of every document, by bytes."""
    return shard_by_bytes(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
