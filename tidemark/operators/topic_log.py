"""Reports over an archived topic log: positions, gaps, copies, keys and payloads.

A message is one (topic, partition, offset); the archive may hold exact
copies of it. Aggregations that count messages first reduce to distinct
positions with a shuffle on the position (partial aggregation map-side), so
a hot key or a large partition never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import utc_date
from tidemark.functions.xml import root_tag
from tidemark.operators.messages import distinct_messages, parse_distinct
from tidemark.schemas import POSITION


def archive_duplicates(log: DataFrame) -> DataFrame:
    """Positions held by more than one archived row, with ``n_copies``."""
    return (log.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


def offset_ranges(log: DataFrame) -> DataFrame:
    """Per topic and partition: offset range, distinct and raw counts, time span.

    Two-level aggregation: positions are first reduced per (topic, partition,
    offset), then summed per partition, so no exact distinct count is needed.
    """
    per_offset = log.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("tmin"), F.max("timestamp").alias("tmax"))
    return per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("n").alias("n_rows"),
        F.min("tmin").alias("min_timestamp"),
        F.max("tmax").alias("max_timestamp"))


def offset_gaps(log: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Maximal runs of offsets missing between a partition's least and greatest offset.

    The window is partitioned by (topic, partition) *and* a coarse offset
    bucket, so one large partition spreads over many tasks. The same window
    pass yields each bucket's first and last offset; a small table of those
    edges finds the gaps that cross bucket boundaries. The log is read once.
    """
    offsets = (log.select("topic", "partition", "offset").distinct()
               .withColumn("bucket", F.floor(F.col("offset") / F.lit(bucket_size))))
    w = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    marked = (offsets.withColumn("prev", F.lag("offset").over(w))
              .withColumn("hi", F.max("offset").over(Window.partitionBy("topic", "partition", "bucket"))))
    inner = (marked.where(F.col("prev").isNotNull() & (F.col("offset") > F.col("prev") + 1))
             .select("topic", "partition", (F.col("prev") + 1).alias("gap_from"), F.col("offset").alias("gap_until")))
    edges = marked.where(F.col("prev").isNull()).select("topic", "partition", "bucket",
                                                        F.col("offset").alias("lo"), "hi")
    we = Window.partitionBy("topic", "partition").orderBy("bucket")
    across = (edges.withColumn("prev_hi", F.lag("hi").over(we))
              .where(F.col("prev_hi").isNotNull() & (F.col("lo") > F.col("prev_hi") + 1))
              .select("topic", "partition", (F.col("prev_hi") + 1).alias("gap_from"),
                      F.col("lo").alias("gap_until")))
    return (inner.unionByName(across)
            .withColumn("n_missing", F.col("gap_until") - F.col("gap_from")))


def late_messages(log: DataFrame, tolerance_seconds: int = 3600, bucket_size: int = 1 << 18) -> DataFrame:
    """Messages more than ``tolerance_seconds`` older than the newest earlier message of their partition.

    The running maximum is computed per (topic, partition, offset bucket), so
    a big partition is not one task. The maximum of all earlier buckets comes
    from a per-bucket table built by a map-side-combined aggregation (no sort)
    and broadcast once its size is checked.
    """
    msgs = log.select("topic", "partition", "offset", "timestamp").dropDuplicates(POSITION)
    msgs = msgs.withColumn("bucket", F.floor(F.col("offset") / F.lit(bucket_size)))
    key = ["topic", "partition", "bucket"]
    w = Window.partitionBy(*key).orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    in_bucket = msgs.withColumn("max_in_bucket", F.max("timestamp").over(w))
    bucket_max = msgs.groupBy(*key).agg(F.max("timestamp").alias("bmax"))
    wb = Window.partitionBy("topic", "partition").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.withColumn("max_before", F.max("bmax").over(wb)).drop("bmax")
    joined = in_bucket.join(carried, key, "left")
    max_earlier = F.greatest(F.col("max_in_bucket"), F.col("max_before"))
    lateness = (F.unix_micros(max_earlier) - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    return (joined.withColumn("max_earlier", max_earlier)
            .withColumn("lateness_seconds", lateness)
            .where(F.col("lateness_seconds") > tolerance_seconds)
            .select("topic", "partition", "offset", "timestamp", "max_earlier", "lateness_seconds"))


def key_counts(log: DataFrame, by=()) -> DataFrame:
    """Distinct messages per non-null key (and the ``by`` columns)."""
    msgs = distinct_messages(log.select(*dict.fromkeys(list(by) + POSITION + ["key"])))
    return msgs.where(F.col("key").isNotNull()).groupBy(*by, "key").agg(
        F.count(F.lit(1)).alias("n_messages"))


def top_keys(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most distinct messages; ties by key in binary order.

    Counting is a map-side-combined aggregation, so a hot key costs one
    partial count per task; only ``k`` rows per task reach the final sort.
    """
    counts = key_counts(log)
    w = Window.orderBy(F.col("n_messages").desc(), F.col("key").asc())
    top = counts.orderBy(F.col("n_messages").desc(), F.col("key").asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", "key", "n_messages")


def key_skew(log: DataFrame) -> DataFrame:
    """Per topic and partition: messages, distinct keys, busiest key and its share."""
    msgs = distinct_messages(log.select(*POSITION, "key"))
    per_key = msgs.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("n_messages"),
        F.count("key").alias("n_keys"),
        # Busiest non-null key; among equals the least key in binary order wins.
        F.min(F.when(F.col("key").isNotNull(),
                     F.struct((-F.col("n")).alias("neg_n"), F.col("key")))).alias("_top"),
    ).select(
        "topic", "partition", "n_messages", F.col("n_keys").cast("bigint").alias("n_keys"),
        F.col("_top.key").alias("top_key"),
        (-F.col("_top.neg_n") / F.col("n_messages")).alias("top_key_share"))


def root_census(log: DataFrame) -> DataFrame:
    """Messages per topic and first opened element name, with how many are accepted."""
    slim = parse_distinct(log.select(*POSITION, "value"), project=lambda p: p.select(
        *POSITION, root_tag(F.col("value")).alias("root"), F.col("record.accepted").alias("accepted")))
    return slim.groupBy("topic", "root").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("accepted")).alias("n_accepted"))


def reject_share(log: DataFrame) -> DataFrame:
    """Per topic and UTC day: messages, null payloads, other rejects and the reject share."""
    slim = parse_distinct(log.select(*POSITION, "timestamp", "value"), project=lambda p: p.select(
        *POSITION, utc_date(F.col("timestamp")).alias("day"), F.col("record.reason").alias("reason")))
    return slim.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("reason") == "null_payload").alias("n_null"),
        F.count_if(F.col("reason") == "bad_xml").alias("n_bad_xml"),
    ).withColumn("reject_share", (F.col("n_null") + F.col("n_bad_xml")) / F.col("n_messages"))


def unknown_fields(accepted_children: DataFrame) -> DataFrame:
    """Per child element name: accepted messages whose root holds one (``children`` column)."""
    return (accepted_children.select(F.explode(F.array_distinct("children")).alias("element"))
            .groupBy("element").agg(F.count(F.lit(1)).alias("n_messages")))


def distinct_keys_per_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null keys per topic and UTC day (HyperLogLog++, ``rsd`` error)."""
    return (log.groupBy("topic", utc_date(F.col("timestamp")).alias("day"))
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("n_keys_estimate")))


def payload_length_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact payload count and approximate 50th, 90th and 99th length percentiles per topic.

    Lengths count Unicode code points. ``percentile_approx`` keeps a bounded
    sketch per task, so the error is at most 1/``accuracy`` of the count.
    """
    msgs = distinct_messages(log.select(*POSITION, F.char_length("value").alias("len"))
                             .where(F.col("len").isNotNull()))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return msgs.groupBy("topic").agg(F.count(F.lit(1)).alias("n_payloads"), q.alias("q")).select(
        "topic", "n_payloads", F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))
