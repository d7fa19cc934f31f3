"""Batch jobs over the loaded warehouse table (``warehouse_rows``) and the log it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.xml import any_namespace_record
from tidemark.operators import warehouse
from tidemark.operators.messages import accepted_messages, rejected_messages
from tidemark.plans.tables import table
from tidemark.plans.topic_reports import INBOUND, inbound_accepted
from tidemark.schemas import POSITION, REJECTS
from tidemark.session import new_work_dir
from tidemark.streaming.sinks import replace_batch


def _rows(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "warehouse_rows")


def dedupe_insert_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table with replayed rows removed: one row per insert id, null ids kept."""
    return warehouse.dedupe_insert_ids(_rows(spark, data_dir))


DEDUPE_INSERT_ID_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY insert_id ORDER BY loaded_at, batch_id, load_id,
                                        ingest_date, property1 NULLS FIRST) AS rn
           FROM warehouse_rows WHERE insert_id IS NOT NULL)
SELECT insert_id, property1, ingest_date, batch_id, load_id, loaded_at FROM r WHERE rn = 1
UNION ALL
SELECT insert_id, property1, ingest_date, batch_id, load_id, loaded_at FROM warehouse_rows WHERE insert_id IS NULL
"""


def warehouse_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert ids held more than once, with how and when they were rewritten."""
    return warehouse.replay_audit(_rows(spark, data_dir))


WAREHOUSE_REPLAY_AUDIT_SQL = """
WITH d AS (SELECT insert_id, count(*) AS n FROM (SELECT DISTINCT * FROM warehouse_rows
           WHERE insert_id IS NOT NULL) GROUP BY insert_id)
SELECT w.insert_id, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       count(*) - any_value(d.n) AS n_exact_copies, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM warehouse_rows w JOIN d ON d.insert_id = w.insert_id
GROUP BY w.insert_id HAVING count(*) > 1
"""


def warehouse_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per ingest date and load run: all, distinct ids and rows without an id."""
    return warehouse.daily_counts(_rows(spark, data_dir))


WAREHOUSE_DAILY_COUNTS_SQL = """
SELECT ingest_date, load_id, count(*) AS n_rows, count(DISTINCT insert_id) AS n_ids,
       count(*) FILTER (WHERE insert_id IS NULL) AS n_null_ids
FROM warehouse_rows GROUP BY ingest_date, load_id
"""


def reconcile_log_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages the table skipped inside the offset range it has loaded."""
    return warehouse.skipped_messages(_rows(spark, data_dir), inbound_accepted(spark, data_dir))


def warehouse_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ids that name no accepted message of the log, with their row counts."""
    return warehouse.orphans(_rows(spark, data_dir), inbound_accepted(spark, data_dir))


def _load(spark, data_dir, load_id: str) -> DataFrame:
    return warehouse.new_rows(inbound_accepted(spark, data_dir), load_id=load_id, batch_id=0)


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after appending every accepted message as it is, repeats included."""
    return warehouse.append(_rows(spark, data_dir), _load(spark, data_dir, "append"))


def merge_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after adding only accepted messages whose insert id it does not hold."""
    return warehouse.merge_new(_rows(spark, data_dir), _load(spark, data_dir, "merge"))


def backfill_offset_range(spark: SparkSession, data_dir: str, partition: int = 0,
                          start: int = 0, end: int = 5000) -> DataFrame:
    """The table after reloading partition ``partition``'s offsets ``[start, end)`` from the log."""
    log = table(spark, data_dir, "topic_log").where(
        (F.col("topic") == "xml-inbound") & (F.col("partition") == partition) & (F.col("offset") >= start) & (F.col("offset") < end))
    acc = accepted_messages(log, keep=("partition", "offset", "timestamp", "key"))
    rows = warehouse.new_rows(acc, load_id="backfill", batch_id=0)
    return warehouse.replace_range(_rows(spark, data_dir), rows, partition, start, end)


def backfill_new_fields(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The warehouse table widened by the record fields ``source`` and ``seq``, filled from the log.

    Loaded values stay as they are. The widened table is written to ``out_dir`` (a fresh
    folder by default), partitioned by ingestion date, and returned as read back.
    """
    log = table(spark, data_dir, "topic_log").where(F.col("topic") == INBOUND)
    found = accepted_messages(log, fields=("property1", "source", "seq"), keep=()).where(
        "source is not null or seq is not null")
    wide = warehouse.add_fields(_rows(spark, data_dir), found.select(
        F.col("insertId").alias("insert_id"), "source", warehouse.whole_number(F.col("seq")).alias("seq")))
    out = out_dir or new_work_dir(spark, "backfill_new_fields")
    wide.write.partitionBy("ingest_date").parquet(out)
    columns = [*warehouse.COLUMNS, "source", "seq"]
    return spark.read.schema(wide.schema).parquet(out).select(*columns)


def reprocess_rejects(spark: SparkSession, data_dir: str, roots=("exampleXML", "readingXML"),
                      out_dir: str | None = None) -> DataFrame:
    """Rejected messages judged again with a wider record definition: any of ``roots``, in any namespace.

    Under ``out_dir`` (a fresh folder by default) the job keeps every verdict in ``verdicts``,
    adds the messages that now pass to ``accepted`` and writes the others to ``rejects`` with
    payload and reason. A repeated run with the same folder replaces its own rows.
    """
    out = out_dir or new_work_dir(spark, "reprocess_rejects")
    load_id = "reprocessed-" + "-".join(roots)
    judged = rejected_messages(table(spark, data_dir, "topic_log")).withColumn(
        "record", any_namespace_record(F.col("value"), roots))
    judged = judged.select(*POSITION, "insertId", "value", "reason", F.coalesce("record.accepted", F.lit(False)).alias("accepted"),
                           "record.property1")
    replace_batch(judged, f"{out}/verdicts", load_id, 0)
    verdicts = spark.read.schema(judged.schema).parquet(f"{out}/verdicts/stream_id={load_id}/batch_id=0")
    replace_batch(verdicts.where("accepted").select(*POSITION, "insertId", "property1"), f"{out}/accepted", load_id, 0)
    replace_batch(verdicts.where("not accepted").select(*REJECTS.fieldNames()), f"{out}/rejects", load_id, 0)
    return verdicts.select(*POSITION, "insertId", "accepted", "property1")
