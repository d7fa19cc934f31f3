"""What happened to each message key over time, in event-time order.

A key may hold a large share of all messages, so no key is ever sorted as a whole:
messages are ordered within one hour of one key, and only the hours' edges are
compared across the key's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("timestamp", "partition", "offset")


def _hour():
    return F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000))


def value_periods(messages: DataFrame) -> DataFrame:
    """The periods during which each key held a value.

    ``messages`` has one row per message: ``key`` (not null), ``timestamp``,
    ``partition``, ``offset``, ``insertId``, ``property1`` and ``tombstone``. Consecutive
    messages with the same value (null is a value) form one period; a tombstone ends the
    period before it. Returns ``key, property1, insertId, valid_from, valid_until,
    n_messages``; ``valid_until`` is null for the value a key still holds.
    """
    state = F.struct("tombstone", "property1")
    in_hour = Window.partitionBy("key", "hour").orderBy(*ORDER)
    runs = (messages.withColumn("hour", _hour()).withColumn("state", state)
            .withColumn("before", F.lag("state").over(in_hour))
            .withColumn("run", F.count_if(~F.col("state").eqNullSafe(F.col("before"))).over(
                in_hour.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("key", "hour", "run").agg(
                F.min(F.struct(*ORDER, "insertId", "state")).alias("first"), F.count(F.lit(1)).alias("n")))
    by_run = Window.partitionBy("key", "hour").orderBy("run")
    runs = (runs.withColumn("until", F.lead("first.timestamp").over(by_run))
            .withColumn("opens_hour", F.col("run") == 1))
    inner = runs.where(~F.col("opens_hour") & F.col("until").isNotNull()).select("key", "first", "until", "n")

    # An hour's first run may go on from the hour before, and its last run into the next one.
    by_hour = Window.partitionBy("key").orderBy("hour", "run")
    same = F.col("opens_hour") & F.col("first.state").eqNullSafe(F.lag("first.state").over(by_hour))
    edges = (runs.where(F.col("opens_hour") | F.col("until").isNull())
             .withColumn("starts", ~same)
             .withColumn("period", F.count_if("starts").over(by_hour.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("key", "period").agg(
                 F.min("first").alias("first"), F.max(F.struct("hour", "run", "until")).alias("last"),
                 F.sum("n").alias("n")))
    following = F.lead("first.timestamp").over(Window.partitionBy("key").orderBy("period"))
    outer = edges.withColumn("until", F.coalesce("last.until", following)).select("key", "first", "until", "n")
    return inner.unionByName(outer).where(~F.col("first.state.tombstone")).select(
        "key", F.col("first.state.property1").alias("property1"), F.col("first.insertId").alias("insertId"),
        F.col("first.timestamp").alias("valid_from"), F.col("until").alias("valid_until"),
        F.col("n").alias("n_messages"))


def recoveries(events: DataFrame) -> DataFrame:
    """For each failed message the earliest good one of its key at or after its time.

    ``events`` has one row per message: ``key``, ``timestamp``, ``partition``, ``offset``,
    ``insertId`` and ``failed``. Ties go to the lower partition, then the lower offset; a
    failed message without a key never recovers. Returns ``insertId, key, rejected_at,
    retry_id, recovered_at, wait_seconds``.
    """
    good = F.when(~F.col("failed"), F.struct(*ORDER, "insertId"))
    keyed = events.where(F.col("key").isNotNull()).withColumn("hour", _hour()).withColumn("good", good)
    # Latest first, so that the running minimum is the earliest good message from here on.
    from_here = Window.partitionBy("key", "hour").orderBy(F.desc("timestamp")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    later_hours = Window.partitionBy("key").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = keyed.groupBy("key", "hour").agg(F.min("good").alias("first_good")).select(
        "key", "hour", F.min("first_good").over(later_hours).alias("later"))
    found = keyed.withColumn("same_hour", F.min("good").over(from_here)).where("failed").join(hours, ["key", "hour"])
    found = found.withColumn("retry", F.coalesce("same_hour", "later"))
    unkeyed = events.where(F.col("failed") & F.col("key").isNull()).withColumn("retry", F.lit(None).cast(
        found.schema["retry"].dataType))
    columns = ["insertId", "key", "timestamp", "retry"]
    wait = (F.unix_micros("retry.timestamp") - F.unix_micros("timestamp")) / F.lit(1e6)
    return found.select(*columns).unionByName(unkeyed.select(*columns)).select(
        "insertId", "key", F.col("timestamp").alias("rejected_at"), F.col("retry.insertId").alias("retry_id"),
        F.col("retry.timestamp").alias("recovered_at"), wait.alias("wait_seconds"))
