"""Event-time aggregates over a stream that never drop late messages.

Instead of keeping open windows in streaming state until a watermark closes
them (which would drop anything later than the watermark), each micro-batch
writes *partial* aggregates of its own messages, and the result is a rollup
of all partials. A late message simply adds to its window's partial in the
batch that brings it. Partials are combined map-side, so a hot key costs one
partial row per task and window, and the rollup shuffles only partials.

Sessions use the same idea: each batch reduces its messages to one fragment per
key and time slice no longer than the session gap, and the rollup merges
fragments whose gap is at most the session gap. The merge is exact for any split
into batches or slices, and a hot key costs one partial row per task and slice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.messages import parse_distinct
from tidemark.schemas import POSITION
from tidemark.streaming.sinks import replace_batch

_MICROS = 1_000_000


def hourly_partials(messages: DataFrame) -> DataFrame:
    """Messages per topic and UTC hour, with accepted and rejected counts (distinct positions)."""
    slim = parse_distinct(messages.select(*POSITION, "timestamp", "value"), project=lambda p: p.select(
        *POSITION, "timestamp", F.col("record.accepted").alias("accepted")))
    return slim.groupBy("topic", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if("accepted").alias("n_accepted"),
        F.count_if(~F.col("accepted")).alias("n_rejected")).select(
        "topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "n_messages", "n_accepted", "n_rejected")


def hourly_rollup(partials: DataFrame) -> DataFrame:
    return partials.groupBy("topic", "window_start", "window_end").agg(
        *[F.sum(c).alias(c) for c in ("n_messages", "n_accepted", "n_rejected")])


def sliding_partials(messages: DataFrame, length: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Distinct messages per non-null key in sliding windows (each message counts in every window it falls in)."""
    msgs = messages.select(*POSITION, "key", "timestamp").where(F.col("key").isNotNull()).dropDuplicates(POSITION)
    return msgs.groupBy("key", F.window("timestamp", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("n_messages")).select(
        "key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_messages")


def sliding_rollup(partials: DataFrame) -> DataFrame:
    return partials.groupBy("key", "window_start", "window_end").agg(F.sum("n_messages").alias("n_messages"))


def session_fragments(messages: DataFrame, gap_seconds: int = 1800, chunk: str = "10 minutes") -> DataFrame:
    """Session fragments of one batch per key and time slice: ``key, first_ts, last_ts, n_messages``.

    Slices end at every multiple of ``chunk`` and of the gap, so messages of one
    slice always belong to one session and need no sorting.
    """
    msgs = messages.select(*POSITION, "key", "timestamp").where(F.col("key").isNotNull()).dropDuplicates(POSITION)
    gap_slice = F.floor(F.unix_micros("timestamp") / F.lit(gap_seconds * _MICROS))
    return msgs.groupBy("key", F.window("timestamp", chunk).alias("chunk"), gap_slice.alias("gap_slice")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("n_messages")).drop("chunk", "gap_slice")


def session_rollup(fragments: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Whole sessions from fragments: ``key, session_start, session_end (last + gap), n_messages``."""
    by_time = Window.partitionBy("key").orderBy("first_ts", "last_ts")
    before = F.max("last_ts").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first_ts") - F.unix_micros(before) > gap_seconds * _MICROS
    numbered = fragments.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("key", "session").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n_messages").alias("n_messages"))
    return merged.select("key", F.col("first_ts").alias("session_start"),
                         (F.col("last_ts") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
                         "n_messages")


def newest_per_partition(messages: DataFrame) -> DataFrame:
    """Newest message time that a batch delivered in each partition."""
    return messages.groupBy("partition").agg(F.max("timestamp").alias("batch_newest"))


def lag_rollup(partials: DataFrame) -> DataFrame:
    """How far each partition's batch ran behind the newest time the stream had delivered by then.

    ``partials`` are those of one stream (:func:`newest_per_partition`). The running
    maximum is taken over one row per batch.
    """
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    newest = partials.groupBy("batch_id").agg(F.max("batch_newest").alias("newest")).select(
        "batch_id", F.max("newest").over(so_far).alias("stream_newest"))
    lag = (F.unix_micros("stream_newest") - F.unix_micros("batch_newest")) / _MICROS
    return partials.join(newest, "batch_id").select(
        F.col("batch_id").cast("bigint"), "partition", "batch_newest", "stream_newest", lag.alias("lag_seconds"))


@dataclass
class BatchPartials:
    """``foreachBatch`` callable writing one batch's partial aggregate (``partials(batch)``)."""

    out_dir: str
    stream_id: str
    partials: object

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        replace_batch(self.partials(batch), f"{self.out_dir}/partials", self.stream_id, batch_id)


# Counts of distinct messages per non-null key in 10-minute windows sliding by 5 minutes,
# over all topics of the log.
SLIDING_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key, "timestamp" FROM topic_log WHERE key IS NOT NULL),
w AS (SELECT key, time_bucket(INTERVAL 5 MINUTE, "timestamp") - INTERVAL (k * 5) MINUTE AS window_start
      FROM m, (VALUES (0), (1)) AS v(k))
SELECT key, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS n_messages
FROM w GROUP BY key, window_start
"""

# Sessions of the inbound topic: a key's messages in timestamp order, cut where two
# consecutive ones are more than 30 minutes apart.
SESSIONS_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", key, "timestamp" FROM topic_log
           WHERE topic = 'xml-inbound' AND key IS NOT NULL),
o AS (SELECT *, lag("timestamp") OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset") AS prev FROM m),
l AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 1800000000
                     THEN 1 ELSE 0 END AS new_session FROM o),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset"
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM l)
SELECT key, min("timestamp") AS session_start, max("timestamp") + INTERVAL 30 MINUTE AS session_end,
       count(*) AS n_messages
FROM s GROUP BY key, sid
"""
