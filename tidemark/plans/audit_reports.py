"""Operational audits of the ingest: why payloads fail, what producers resend, and how the
warehouse table compares with the log it was loaded from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ids import insert_id
from tidemark.functions.xml import reject_cause
from tidemark.operators import messages
from tidemark.plans.tables import table
from tidemark.plans.topic_reports import inbound_accepted
from tidemark.schemas import POSITION


def reject_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per topic and cause (wrong root, trailing content, DTD, ...), with an example id.

    The exact reader classifies only the rejected payloads, after the cheap
    two-tier parse has set them apart.
    """
    rejected = messages.rejected_messages(table(spark, data_dir, "topic_log"))
    causes = rejected.withColumn("cause", reject_cause(F.col("value")))
    return causes.groupBy("topic", "cause").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min(F.struct("partition", "offset")).alias("_first")).select(
        "topic", "cause", "n_messages",
        insert_id(F.col("_first.partition"), F.col("_first.offset")).alias("example_insert_id"))


def resent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical non-null payloads from one key at more than one position of a topic (producer resends).

    Payloads count as identical when their SHA-256 digests are, so none is shuffled;
    copies of one position count once. Messages without a key have no common
    producer and are left out.
    """
    log = table(spark, data_dir, "topic_log").where("value is not null and key is not null")
    msgs = messages.distinct_messages(log.select(*POSITION, "key", F.sha2("value", 256).alias("payload_sha256")))
    groups = msgs.groupBy("topic", "key", "payload_sha256").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.min(F.struct("partition", "offset")).alias("_first"),
        F.max(F.struct("partition", "offset")).alias("_last"))
    return groups.where(F.col("n_positions") > 1).select(
        "topic", "key", "payload_sha256", "n_positions",
        insert_id(F.col("_first.partition"), F.col("_first.offset")).alias("first_insert_id"),
        insert_id(F.col("_last.partition"), F.col("_last.offset")).alias("last_insert_id"))


RESENT_PAYLOADS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_log WHERE value IS NOT NULL AND key IS NOT NULL),
g AS (SELECT topic, key, value, count(*) AS n, min({'p': "partition", 'o': "offset"}) AS f,
             max({'p': "partition", 'o': "offset"}) AS l
      FROM m GROUP BY topic, key, value HAVING count(*) > 1)
SELECT topic, key, sha256(value) AS payload_sha256, n AS n_positions,
       CAST(f.p AS VARCHAR) || '-' || CAST(f.o AS VARCHAR) AS first_insert_id,
       CAST(l.p AS VARCHAR) || '-' || CAST(l.o AS VARCHAR) AS last_insert_id
FROM g
"""


def warehouse_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse ids whose loaded value differs from the value the log's message parses to.

    Nulls compare as values: a null loaded for a non-null record (or the
    reverse) is drift too.
    """
    rows = table(spark, data_dir, "warehouse_rows").where(F.col("insert_id").isNotNull())
    per_value = rows.groupBy("insert_id", "property1").agg(F.count(F.lit(1)).alias("n_rows"))
    log = inbound_accepted(spark, data_dir).select(
        F.col("insertId").alias("insert_id"), F.col("property1").alias("log_property1"))
    joined = per_value.join(log, "insert_id")
    return joined.where(~F.col("property1").eqNullSafe(F.col("log_property1"))).select(
        "insert_id", F.col("property1").alias("warehouse_property1"), "log_property1", "n_rows")
