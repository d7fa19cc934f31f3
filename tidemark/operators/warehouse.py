"""Maintenance of a loaded warehouse table (``insert_id, property1, ingest_date, batch_id, load_id, loaded_at``).

Functions return the table as it should be; writing it is the caller's
choice (see :mod:`tidemark.streaming.sinks`). Joins on ``insert_id`` are
shuffle joins on both sides: neither the log nor the table is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.ids import id_offset, id_partition
from tidemark.functions.times import utc_date

COLUMNS = ["insert_id", "property1", "ingest_date", "batch_id", "load_id", "loaded_at"]


def dedupe_insert_ids(table: DataFrame) -> DataFrame:
    """One row per non-null ``insert_id``; rows with a null id are all kept.

    The kept row is the least by (loaded_at, batch_id, load_id, ingest_date,
    property1 nulls first): a map-side-combined ``min`` over a struct, so a
    hot id costs one partial row per task.
    """
    order = F.struct(F.col("loaded_at"), F.col("batch_id"), F.col("load_id"), F.col("ingest_date"),
                     F.col("property1").isNotNull().alias("_has_p"), F.col("property1"))
    kept = (table.where(F.col("insert_id").isNotNull()).groupBy("insert_id")
            .agg(F.min(order).alias("_r"))
            .select("insert_id", "_r.property1", "_r.ingest_date", "_r.batch_id", "_r.load_id",
                    "_r.loaded_at"))
    return kept.unionByName(table.where(F.col("insert_id").isNull()).select(*COLUMNS))


def new_rows(accepted: DataFrame, load_id: str, batch_id: int, loaded_at: Column | None = None) -> DataFrame:
    """Shape accepted messages (``insertId``, ``property1``) as warehouse rows of one load."""
    at = loaded_at if loaded_at is not None else F.current_timestamp()
    return accepted.select(
        F.col("insertId").alias("insert_id"), "property1",
        utc_date(at).alias("ingest_date"), F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(load_id).alias("load_id"), at.alias("loaded_at"))


def append(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The table plus ``rows``, without checking what it already holds."""
    return table.select(*COLUMNS).unionByName(rows.select(*COLUMNS))


def merge_into(spark: SparkSession, table_path: str, rows: DataFrame, fmt: str = "parquet") -> int:
    """Append to the table at ``table_path`` only the ``rows`` whose ``insert_id`` it does not hold.

    Reads just the table's id column (pruned at the scan), anti-joins, and
    appends new files partitioned by ``ingest_date``; existing rows are never
    rewritten, so running it again adds nothing. Returns the rows added.
    """
    held = (spark.read.format(fmt).load(table_path).select("insert_id")
            .where(F.col("insert_id").isNotNull()).distinct())
    fresh = rows.select(*COLUMNS).join(held, "insert_id", "left_anti").persist()
    try:
        n = fresh.count()
        if n:
            fresh.write.format(fmt).mode("append").partitionBy("ingest_date").save(table_path)
        return n
    finally:
        fresh.unpersist()


def append_into(table_path: str, rows: DataFrame, fmt: str = "parquet") -> None:
    """Append ``rows`` to the table at ``table_path`` as they are."""
    rows.select(*COLUMNS).write.format(fmt).mode("append").partitionBy("ingest_date").save(table_path)


def merge_new(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The table plus the ``rows`` whose ``insert_id`` it does not hold yet; nothing is overwritten."""
    held = table.select("insert_id").where(F.col("insert_id").isNotNull())
    fresh = rows.join(held, "insert_id", "left_anti")
    return table.select(*COLUMNS).unionByName(fresh.select(*COLUMNS))


def replace_range(table: DataFrame, rows: DataFrame, partition: int, start: int, end: int) -> DataFrame:
    """Replace the rows of ids ``'partition-o'`` with ``start <= o < end`` by ``rows``.

    Only rows of that range are removed; ``rows`` must hold only that range.
    """
    p, o = id_partition(F.col("insert_id")), id_offset(F.col("insert_id"))
    in_range = (p == partition) & (o >= start) & (o < end)
    kept = table.where(~F.coalesce(in_range, F.lit(False)))
    return kept.select(*COLUMNS).unionByName(rows.select(*COLUMNS))


def whole_number(text: Column) -> Column:
    """A decimal whole number with an optional sign, XML white space around it ignored; else null."""
    return F.regexp_extract(text, r"^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*\z", 1).try_cast("bigint")


def add_fields(table: DataFrame, found: DataFrame) -> DataFrame:
    """The table plus the columns of ``found``, which has one row per ``insert_id``; no row is added or lost.

    Rows without an id are set apart, so that they do not meet in one task of the join.
    """
    known = table.where(F.col("insert_id").isNotNull()).select(*COLUMNS).join(found, "insert_id", "left")
    return known.unionByName(table.where(F.col("insert_id").isNull()).select(*COLUMNS), allowMissingColumns=True)


def skipped_messages(table: DataFrame, accepted: DataFrame) -> DataFrame:
    """Accepted messages missing from the table below the greatest offset it loaded per partition."""
    ids = table.select("insert_id").where(F.col("insert_id").isNotNull()).distinct()
    loaded = (ids.select(id_partition(F.col("insert_id")).alias("partition"),
                         id_offset(F.col("insert_id")).alias("offset"))
              .where(F.col("partition").isNotNull())
              .groupBy("partition").agg(F.max("offset").alias("max_loaded")))
    missing = accepted.join(ids.withColumnRenamed("insert_id", "insertId"), "insertId", "left_anti")
    return (missing.join(loaded, "partition")
            .where(F.col("offset") < F.col("max_loaded"))
            .select("insertId", "partition", "offset", "property1"))


def orphans(table: DataFrame, accepted: DataFrame) -> DataFrame:
    """Non-null ids of the table that name no accepted message, with their row counts."""
    counts = (table.where(F.col("insert_id").isNotNull()).groupBy("insert_id")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    known = accepted.select(F.col("insertId").alias("insert_id"))
    return counts.join(known, "insert_id", "left_anti")


def replay_audit(table: DataFrame) -> DataFrame:
    """Ids held more than once: rows, distinct batches, exact copies and load time span."""
    per_row = (table.where(F.col("insert_id").isNotNull())
               .groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    return (per_row.groupBy("insert_id").agg(
        F.sum("copies").alias("n_rows"),
        F.countDistinct("batch_id").alias("n_batches"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_exact_copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
        .where(F.col("n_rows") > 1))


def daily_counts(table: DataFrame) -> DataFrame:
    """Rows per ingest date and load: all rows, distinct ids and rows without an id."""
    return table.groupBy("ingest_date", "load_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("insert_id").alias("n_ids"),
        F.count_if(F.col("insert_id").isNull()).alias("n_null_ids"))
