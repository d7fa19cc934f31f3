"""Let every message of a stream count once, whichever batches its copies arrive in.

What a stream has read is kept as ranges of offsets, not message by message. The
ranges are grouped by blocks of offsets. A batch rewrites those of the blocks it touches
and refers to the batch that last wrote each other block, so its work follows from its
own messages and not from how much was read before, gaps in a topic's offsets included.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import wait
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.schemas import POSITION
from tidemark.session import WRITERS, local_table, persist_compact

BLOCK = 1 << 20  # offsets in one block
_STRETCH = 1 << 15  # offsets that one group puts in order at most
_FEW = 64  # ranges of one block that are remembered at most
_AT = ["topic", "partition", "block"]
_STATE = "topic string, partition int, block long, version long, from_offset long, until_offset long"
_OWN, _EARLIER = 1, 2


def ranges_of(messages: DataFrame) -> DataFrame:
    """The offsets of ``messages`` as ranges (``topic, partition, block, from_offset, until_offset``), copies counting once.

    Ranges end at every ``_STRETCH`` offsets, so a long partition is put in order by many tasks.
    """
    stretch = min(_STRETCH, BLOCK)
    at = ["topic", "partition", "stretch"]
    rows = messages.select("topic", "partition", F.floor(F.col("offset") / stretch).alias("stretch"), "offset")
    follows = F.col("offset") - F.dense_rank().over(Window.partitionBy(*at).orderBy("offset"))
    return (rows.withColumn("follows", follows).groupBy(*at, "follows")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))
            .select("topic", "partition", F.floor(F.col("from_offset") / BLOCK).alias("block"), "from_offset", "until_offset"))


def overlay(own: DataFrame, earlier: DataFrame) -> DataFrame:
    """Cut the ranges of both sides where either begins or ends; ``level`` says which sides cover each piece.

    Both have ``topic, partition, block, from_offset, until_offset``, each without overlaps
    of its own. ``level`` is 1, 2 or 3: own, earlier or both.
    """
    def edges(ranges, weight):
        return ranges.select(*_AT, F.explode(F.array(
            F.struct(F.col("from_offset").alias("at"), F.lit(weight).alias("step")),
            F.struct(F.col("until_offset").alias("at"), F.lit(-weight).alias("step")))).alias("e")).select(*_AT, "e.at", "e.step")

    order = Window.partitionBy(*_AT).orderBy("at")
    steps = edges(own, _OWN).union(edges(earlier, _EARLIER)).groupBy(*_AT, "at").agg(F.sum("step").alias("step")).where("step <> 0")
    return steps.select(*_AT, F.col("at").alias("from_offset"), F.lead("at").over(order).alias("until_offset"),
                        F.sum("step").over(order).alias("level")).where("level > 0")


def joined(pieces: DataFrame) -> DataFrame:
    """Ranges with those that follow one another directly made one."""
    order = Window.partitionBy(*_AT).orderBy("from_offset")
    begins = F.coalesce(F.lag("until_offset").over(order) < F.col("from_offset"), F.lit(True))
    return (pieces.withColumn("begins", begins).withColumn("range", F.count_if("begins").over(order)).groupBy(*_AT, "range")
            .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")).drop("range"))


def spans_of(messages: DataFrame, *counts: Column) -> list[Row]:
    """Where ``messages`` begin and end in every block of offsets that they touch, with ``counts`` taken on the way."""
    return messages.groupBy("topic", "partition", F.floor(F.col("offset") / BLOCK).alias("block")).agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"), *counts).collect()


def _with_span(ranges: tuple | None, span: Row) -> tuple | None:
    """``ranges`` of a block and the messages of ``span``, which follow them; None if they aren't known or too many."""
    first, until = span["from_offset"], span["until_offset"]
    if ranges is None or getattr(span, "n_messages", None) != until - first:
        return None
    if ranges and ranges[-1][1] == first:
        *ranges, (first, _) = ranges
    return (*ranges, (first, until)) if len(ranges) < _FEW else None


@dataclass
class SeenOffsets:
    """The offsets that one stream has read, kept under ``path`` with one small table per batch.

    A replayed batch is compared with the batches before it, not with itself. A
    stream that begins to keep them later knows what it has read since then.

    ``blocks`` remembers, for the batch handled last, which batch wrote each block last, where
    that block ends, and its ranges if they are few. So a batch whose messages all follow what was
    read before, as those of a running stream do, is not compared with anything, and if
    no offset is missing between them, its ranges are known without putting them in order.
    """

    path: str
    blocks: dict = field(default_factory=dict, repr=False)

    def _read(self, spark: SparkSession, *batch_ids: int) -> DataFrame:
        try:
            return spark.read.schema(_STATE).parquet(*[f"{self.path}/{b}" for b in batch_ids])
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], _STATE)

    def _blocks(self, spark: SparkSession, batch_id: int) -> dict[tuple, tuple]:
        """``{(topic, partition, block): (version, end, ranges)}`` after ``batch_id``.

        An end that isn't known is the block's own; ranges that aren't known, or are many, are None.
        """
        if batch_id not in self.blocks:
            ends = F.max(F.coalesce("until_offset", (F.col("block") + 1) * BLOCK)).alias("end")
            ranges = F.when(F.count("from_offset").between(1, _FEW), F.sort_array(F.collect_list(F.struct("from_offset", "until_offset"))))
            self.blocks = {batch_id: {} if batch_id < 0 else {
                tuple(r[c] for c in _AT): (r["version"], r["end"], r["ranges"] and tuple(map(tuple, r["ranges"])))
                for r in self._read(spark, batch_id).groupBy(*_AT, "version").agg(ends, ranges.alias("ranges")).collect()}}
        return self.blocks[batch_id]

    def _ranges(self, spark: SparkSession, blocks: dict[tuple, tuple]) -> DataFrame:
        """The ranges kept in ``blocks``."""
        def name(version, topic, partition, block):
            return F.concat_ws(":", version, partition, block, topic)

        if not blocks:
            return local_table(spark, [], _STATE)
        wanted = [f"{version}:{partition}:{block}:{topic}" for (topic, partition, block), (version, *_) in blocks.items()]
        return self._read(spark, *sorted({version for version, *_ in blocks.values()})).where("from_offset is not null").where(
            name("version", "topic", "partition", "block").isin(wanted))

    @contextmanager
    def copies(self, messages: DataFrame, batch_id: int, spans: list[Row] | None = None) -> Iterator[DataFrame | None]:
        """The positions among this batch's ``messages`` that earlier batches held, None if there are none.

        Notes all of them as read, at the latest when the context ends. The result can be used until
        then. ``spans`` are those of :func:`spans_of`, if they are known already; with a count
        ``n_messages`` of different offsets they also tell whether any are missing.
        """
        spark = messages.sparkSession
        before = self._blocks(spark, batch_id - 1)
        spans = {tuple(s[c] for c in _AT): s for s in (spans_of(messages) if spans is None else spans)}
        touched = {at: before[at] for at in spans if at in before}
        rest = [(*at, version, None, None) for at, (version, *_) in before.items() if at not in spans]
        follow = all(spans[at]["from_offset"] >= end for at, (_, end, _) in touched.items())
        ranges = {at: _with_span(before[at][2] if at in before else (), s) if follow else None for at, s in spans.items()}

        def write(kept: DataFrame, files: int = 1) -> None:
            kept.coalesce(files).write.mode("overwrite").parquet(f"{self.path}/{batch_id}")

        def note(pieces: DataFrame) -> None:
            now = joined(pieces).select(*_AT, F.lit(batch_id).cast("long").alias("version"), "from_offset", "until_offset")
            write(now.union(local_table(spark, rest, _STATE)) if rest else now, 1 + len(spans) // 16)

        if all(ranges.values()):
            now = [(*at, batch_id, *r) for at, found in ranges.items() for r in found]
            noted = WRITERS.submit(write, local_table(spark, now + rest, _STATE))
        else:
            own, known = ranges_of(messages), self._ranges(spark, touched).select(*_AT, "from_offset", "until_offset")
            noted = WRITERS.submit(note, own.union(known) if touched else own) if follow else None
        if noted:
            try:
                yield None
            finally:  # nobody waits for it but the end of the batch
                wait([noted])
            noted.result()
        else:
            pieces = persist_compact(overlay(own, known))
            try:
                note(pieces)
                again = pieces.where(F.col("level") == _OWN + _EARLIER)
                yield None if again.isEmpty() else again.select(
                    "topic", "partition", F.explode(F.sequence("from_offset", F.col("until_offset") - 1)).alias("offset"))
            finally:
                pieces.unpersist()
        self.blocks = {batch_id - 1: before, batch_id: before | {
            at: (batch_id, max(s["until_offset"], before[at][1] if at in before else 0), ranges[at]) for at, s in spans.items()}}


@dataclass
class FirstDelivery:
    """Wraps a batch function ``fn`` so that it never sees a message an earlier batch held; copies within a batch are left to it."""

    fn: object
    path: str
    stream_id: str

    def __post_init__(self):
        self.seen = SeenOffsets(f"{self.path}/{self.stream_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # the source is read once, however often the batch is used
        try:
            with self.seen.copies(batch, batch_id) as copies:
                self.fn(batch if copies is None else batch.join(copies, list(POSITION), "left_anti"), batch_id)
        finally:
            batch.unpersist()
