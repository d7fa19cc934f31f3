"""Reports that follow message keys through the archived topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import histories, messages
from tidemark.plans.tables import table
from tidemark.plans.topic_reports import INBOUND
from tidemark.schemas import POSITION

RETRY = "xml-inbound-retry"


def key_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value each message key held from when until when; tombstones end a value."""
    log = table(spark, data_dir, "topic_log").where((F.col("topic") == INBOUND) & F.col("key").isNotNull())
    taken = messages.parse_distinct(
        log.select(*POSITION, "key", "timestamp", "value"),
        project=lambda p: p.where(F.col("record.accepted") | (F.col("record.reason") == "null_payload")).select(
            *POSITION, "key", "timestamp", (~F.col("record.accepted")).alias("tombstone"),
            F.col("record.property1").alias("property1")))
    return histories.value_periods(messages.with_insert_id(taken))


def reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed inbound messages and the valid record that their key later delivered on the retry topic."""
    log = table(spark, data_dir, "topic_log").where(F.col("topic").isin(INBOUND, RETRY))
    failed = (F.col("topic") == INBOUND) & F.coalesce(F.col("record.reason") == "bad_xml", F.lit(False))
    good = (F.col("topic") == RETRY) & F.col("record.accepted")
    events = messages.parse_distinct(
        log.select(*POSITION, "key", "timestamp", "value"),
        project=lambda p: p.where(failed | good).select(*POSITION, "key", "timestamp", failed.alias("failed")))
    return histories.recoveries(messages.with_insert_id(events))
