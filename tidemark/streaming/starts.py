"""Where micro-batches start: kept in an offset store, so that any later run can take over from there.

An offset store holds vectors ``'partition:offset,partition:offset'`` per consumer and
topic. A batch's vector is stored before the batch is handled. A run that starts from it
reads that batch again if it never finished, and misses nothing.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.commits import resume_positions
from tidemark.session import local_table
from tidemark.streaming.sinks import replace_batch

COMMITS = "commit_id long, consumer string, topic string, committed_at timestamp, offsets string"


@dataclass
class StoredStarts:
    """Wraps a batch function ``fn``: stores ``starts(batch_id)``, then handles the batch.

    A replayed batch replaces its vector. Every partition that is read is in every vector,
    quiet ones included.
    """

    fn: object
    store: str
    stream_id: str
    consumer: str
    topic: str
    starts: object

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        vector = ",".join(f"{p}:{o}" for p, o in sorted(self.starts(batch_id).items()))
        row = local_table(batch.sparkSession, [(self.consumer, self.topic, dt.datetime.now(dt.timezone.utc), vector)],
                          COMMITS.split(", ", 1)[1])
        replace_batch(row.coalesce(1), self.store, self.stream_id, batch_id)
        self.fn(batch, batch_id)


def stored_vectors(spark: SparkSession, store: str) -> DataFrame:
    """The vectors that runs have stored at ``store``, as rows of an offset store, with the batch that each one starts."""
    try:
        rows = spark.read.schema(f"{COMMITS.split(', ', 1)[1]}, stream_id string, batch_id long").parquet(store)
    except AnalysisException as e:  # no run has stored any
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{COMMITS}, batch_id long")
    return rows.select(F.xxhash64("stream_id", "batch_id").alias("commit_id"), "consumer", "topic", "committed_at", "offsets", "batch_id")


def stored_starts(commits: DataFrame, consumer: str, topic: str) -> dict[int, int]:
    """Where ``consumer`` resumes in each partition of ``topic``; vectors that can't be read are skipped, no position gives ``{}``."""
    mine = commits.where((F.col("consumer") == consumer) & (F.col("topic") == topic))
    return {r["partition"]: r["start_offset"] for r in resume_positions(mine).select("partition", "start_offset").collect()}


@dataclass
class WindowStarts:
    """Starts of batches that cut an archive into windows of ``size`` offsets from ``first`` on, up to each partition's ``ends``."""

    first: dict[int, int]
    ends: dict[int, int]
    size: int

    def __call__(self, batch_id: int) -> dict[int, int]:
        return {p: max(o, min(o + batch_id * self.size, self.ends.get(p, o))) for p, o in self.first.items()}


@dataclass
class LoggedStarts:
    """Starts of a live topic's batches, as Spark notes them in the stream's checkpoint before it runs a batch.

    A batch starts where the one before it ended; the first one starts at the
    positions that the source found when the stream was first started.
    """

    spark: SparkSession
    checkpoint: str
    topic: str

    def __call__(self, batch_id: int) -> dict[int, int]:
        log = f"offsets/{batch_id - 1}" if batch_id else "sources/0/0"
        lines = [r[0] for r in self.spark.read.text(f"{self.checkpoint}/{log}").collect()]
        return {int(p): int(o) for p, o in json.loads(lines[-1])[self.topic].items()}
