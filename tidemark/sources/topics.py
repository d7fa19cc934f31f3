"""Topic sources: a live Kafka topic, or an archive of its messages.

Both give DataFrames with the envelope columns of :data:`tidemark.schemas.ENVELOPE`,
so every operator runs the same on either. Starting positions are applied as
source options on Kafka, and as filters on an archive: a literal vector
becomes a map expression plus an ``IN`` filter that reaches the Parquet scan;
a table of positions is joined on ``(topic, partition)``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.offsets import vector_map
from tidemark.sources.files import ANY_AGE
from tidemark.schemas import ENVELOPE


def kafka_options(topic: str, bootstrap_servers: str, starting: str | dict = "latest",
                  group_id: str | None = None, max_offsets_per_trigger: int | None = None,
                  assign: bool = False) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    ``starting`` is ``'earliest'``, ``'latest'`` or a ``{partition: offset}``
    map (inclusive starts; with ``assign`` only those partitions are read).
    It applies only on a query's first start; afterwards the checkpoint decides.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if isinstance(starting, dict):
        starts = {topic: {str(p): int(o) for p, o in starting.items()}}
        if assign:
            opts["assign"] = json.dumps({topic: sorted(int(p) for p in starting)})
        else:
            opts["subscribe"] = topic
        opts["startingOffsets"] = json.dumps(starts)
    else:
        opts["subscribe"] = topic
        opts["startingOffsets"] = starting
    if group_id:
        opts["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def start_vector(positions: DataFrame) -> dict[int, int]:
    """Stored positions of one topic as a start for :func:`kafka_options`; one row per partition."""
    return {r["partition"]: r["start_offset"] for r in positions.select("partition", "start_offset").collect()}


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A live topic as envelopes (key and value decoded as UTF-8 strings)."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                      "partition", "offset", "timestamp",
                      F.col("timestampType").alias("timestamp_type"))


def read_archive(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Archived messages (Parquet) as envelopes; ``topic`` filters at the scan."""
    df = spark.read.parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def stream_archive(spark: SparkSession, path: str, topic: str | None = None,
                   max_files_per_trigger: int | None = 1, **options) -> DataFrame:
    """Archived message files as a stream, oldest file first, ``max_files_per_trigger`` per batch."""
    reader = spark.readStream.schema(ENVELOPE).option("maxFileAge", ANY_AGE).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def from_vector(log: DataFrame, vector: str | dict) -> DataFrame:
    """Rows at or after each listed partition's start offset; unlisted partitions are not read."""
    starts = vector if isinstance(vector, dict) else vector_map(vector)
    start_map = F.create_map(*[x for p, o in sorted(starts.items())
                               for x in (F.lit(int(p)), F.lit(int(o)).cast("bigint"))])
    return (log.where(F.col("partition").isin(sorted(int(p) for p in starts)))
            .where(F.col("offset") >= F.element_at(start_map, F.col("partition"))))


def from_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Rows at or after a stored position (``topic, partition, start_offset``); others are not read.

    ``positions`` holds one row per partition with a position, a table as
    large as the partitions of a topic.
    """
    pos = positions.select("topic", "partition", "start_offset")
    return (log.join(pos, ["topic", "partition"])
            .where(F.col("offset") >= F.col("start_offset")).drop("start_offset"))


def end_offsets(log: DataFrame) -> DataFrame:
    """Each partition's end offset (one past its last offset): ``topic, partition, end_offset``."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def after_ends(log: DataFrame, ends: DataFrame) -> DataFrame:
    """Rows at or after their partition's end offset in ``ends``; partitions missing there are read whole."""
    e = ends.select("topic", "partition", "end_offset")
    return (log.join(e, ["topic", "partition"], "left")
            .where(F.col("end_offset").isNull() | (F.col("offset") >= F.col("end_offset")))
            .drop("end_offset"))
