"""Batch jobs over the archived topic log (``topic_log``).

Each job takes ``(spark, data_dir)`` and returns its result DataFrame. Where
the answer can be stated in SQL without parsing XML, the module keeps that
SQL beside the job as a constant, which the tests run on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import messages, topic_log
from tidemark.plans.tables import table
from tidemark.schemas import POSITION
from tidemark.session import new_work_dir
from tidemark.sources.topics import from_vector

INBOUND = "xml-inbound"


def _log(spark, data_dir, topic=None) -> DataFrame:
    df = table(spark, data_dir, "topic_log")
    return df.where(F.col("topic") == topic) if topic else df


# -- message identity ---------------------------------------------------------

def assign_insert_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message of all topics with its id ``'<partition>-<offset>'``."""
    pos = messages.distinct_messages(_log(spark, data_dir).select(*POSITION))
    return messages.with_insert_id(pos)


ASSIGN_INSERT_ID_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       CAST("partition" AS VARCHAR) || '-' || CAST("offset" AS VARCHAR) AS insertId
FROM topic_log
"""


def archive_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions the archive holds more than once, with the number of copies."""
    return topic_log.archive_duplicates(_log(spark, data_dir))


ARCHIVE_DUPLICATE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS n_copies
FROM topic_log GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""


def dedupe_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive reduced to one row per message position, all columns unchanged."""
    return messages.distinct_messages(_log(spark, data_dir))


DEDUPE_ARCHIVE_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestamp_type FROM topic_log
"""


# -- partitions and offsets ---------------------------------------------------

def partition_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, distinct and raw counts, time span."""
    return topic_log.offset_ranges(_log(spark, data_dir))


PARTITION_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset") AS n_messages, count(*) AS n_rows,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM topic_log GROUP BY topic, "partition"
"""


def partition_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing inside each topic partition."""
    return topic_log.offset_gaps(_log(spark, data_dir))


PARTITION_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_from, "offset" AS gap_until, "offset" - prev - 1 AS n_missing
FROM l WHERE prev IS NOT NULL AND "offset" > prev + 1
"""


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound messages over an hour older than the newest earlier message of their partition."""
    return topic_log.late_messages(_log(spark, data_dir, INBOUND)).drop("topic")


LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_log WHERE topic = 'xml-inbound'),
w AS (SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier FROM m)
SELECT "partition", "offset", "timestamp", max_earlier,
       (epoch_us(max_earlier) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM w WHERE (epoch_us(max_earlier) - epoch_us("timestamp")) / 1e6 > 3600
"""


def topic_from_offsets(spark: SparkSession, data_dir: str, vector: str = "0:100,1:200,3:0") -> DataFrame:
    """Inbound rows from each listed partition's start offset on; unlisted partitions are not read."""
    return from_vector(_log(spark, data_dir, INBOUND), vector).select("partition", "offset", "value")


TOPIC_FROM_OFFSETS_SQL = """
SELECT "partition", "offset", value FROM topic_log
WHERE topic = 'xml-inbound' AND (("partition" = 0 AND "offset" >= 100)
   OR ("partition" = 1 AND "offset" >= 200) OR ("partition" = 3 AND "offset" >= 0))
"""


# -- keys -----------------------------------------------------------------------

def messages_per_key_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten keys with most distinct messages."""
    return topic_log.top_keys(_log(spark, data_dir), 10)


MESSAGES_PER_KEY_TOPK_SQL = """
WITH c AS (SELECT key, count(*) AS n_messages FROM
           (SELECT DISTINCT topic, "partition", "offset", key FROM topic_log WHERE key IS NOT NULL)
           GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY n_messages DESC, key ASC) AS INTEGER) AS rank, key, n_messages
FROM c ORDER BY n_messages DESC, key ASC LIMIT 10
"""


def key_skew_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: how much of the traffic its busiest key carries."""
    return topic_log.key_skew(_log(spark, data_dir))


KEY_SKEW_BY_PARTITION_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_log),
k AS (SELECT topic, "partition", key, count(*) AS n FROM m GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, key ASC) AS rn
      FROM k WHERE key IS NOT NULL),
t AS (SELECT topic, "partition", sum(n) AS n_messages, count(key) AS n_keys FROM k GROUP BY ALL)
SELECT t.topic, t."partition", CAST(t.n_messages AS BIGINT) AS n_messages, t.n_keys,
       r.key AS top_key, r.n / t.n_messages AS top_key_share
FROM t LEFT JOIN r ON r.topic = t.topic AND r."partition" = t."partition" AND r.rn = 1
"""


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null keys per topic and UTC day (within 1% typical error)."""
    return topic_log.distinct_keys_per_day(_log(spark, data_dir))


def payload_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile payload length per topic."""
    return topic_log.payload_length_quantiles(_log(spark, data_dir))


# -- payloads (these parse XML) ---------------------------------------------------

def parse_xml_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accepted messages of all topics: position, ``insertId`` and ``property1``."""
    return messages.accepted_messages(_log(spark, data_dir))


def rejected_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct rejected messages of all topics: position, ``insertId``, payload and reason.

    The rejects are written as their own table (partitioned by topic) into
    ``out_dir``, which must not exist yet, or a fresh folder, and returned as
    read back.
    """
    rejects = messages.rejected_messages(_log(spark, data_dir))
    out = out_dir or new_work_dir(spark, "rejected_records")
    rejects.write.partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select(*POSITION, "insertId", "value", "reason")


def parse_xml_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict parse of inbound messages keeping ``insertId``; any rejected payload fails the job."""
    log = _log(spark, data_dir, INBOUND).select(*POSITION, "value")
    parsed = messages.with_insert_id(messages.parse_distinct(log))
    checked = messages.require_accepted(parsed, "payload", F.col("insertId"))
    return checked.select("insertId", F.col("record.property1").alias("property1"))


def inbound_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accepted inbound messages: partition, offset, timestamp, key, insertId, property1."""
    return messages.accepted_messages(
        _log(spark, data_dir, INBOUND), keep=("partition", "offset", "timestamp", "key"))


def property_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted inbound records per exact ``property1`` value (null is one value)."""
    return inbound_accepted(spark, data_dir).groupBy("property1").agg(
        F.count(F.lit(1)).alias("n_messages"))


def root_tag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads per topic by the first element tag they open, with how many are accepted."""
    return topic_log.root_census(_log(spark, data_dir))


def reject_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC day: null and malformed payloads and their share of all messages."""
    return topic_log.reject_share(_log(spark, data_dir))


def unknown_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child elements other than ``property1`` under the root of accepted inbound payloads."""
    log = _log(spark, data_dir, INBOUND).select(*POSITION, "value")
    kids = messages.parse_distinct(log, project=lambda p: p.where(F.col("record.accepted")).select(
        *POSITION, F.col("record.children").alias("children")))
    return topic_log.unknown_fields(kids)
