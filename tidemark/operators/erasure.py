"""Erase what given message keys delivered from every place that keeps it, as a deletion request demands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import insert_id
from tidemark.operators import compaction
from tidemark.schemas import POSITION


def erase_keys(keys: DataFrame, log: DataFrame, rejects: DataFrame, warehouse: str, topic: str, out_dir: str) -> DataFrame:
    """Erase all messages whose key is in the ``key`` column of ``keys``; messages without a key stay.

    Writes ``topic_log`` (the archived log without them) and ``rejects`` to ``out_dir``, a new
    folder, and then removes the rows that they left in the warehouse table at ``warehouse``
    (see :mod:`tidemark.operators.compaction`), which is loaded from ``topic``. Rejects keep their
    partition columns ``stream_id`` and ``batch_id``, if they have them.

    The given log stays as it is until the caller replaces it by the new one, so a run that stopped can
    start over with another folder. Once all is replaced, delete the old log and rejects and the folders
    that ``compaction.superseded`` names. Returns the positions of the erased messages, kept in ``erased``.

    Keys may be many: Spark broadcasts them only if they are small, and splits a frequent key otherwise.
    """
    spark = log.sparkSession
    keys = keys.select("key").distinct()
    log.join(keys, "key", "left_semi").select(*POSITION).distinct().write.parquet(f"{out_dir}/erased")
    erased = spark.read.parquet(f"{out_dir}/erased")
    log.join(keys, "key", "left_anti").select(*log.columns).write.parquet(f"{out_dir}/topic_log")
    batches = [c for c in ("stream_id", "batch_id") if c in rejects.columns]
    rejects.join(erased, POSITION, "left_anti").select(*rejects.columns).write.partitionBy(*batches).parquet(f"{out_dir}/rejects")
    ids = erased.where(F.col("topic") == topic).select(insert_id(F.col("partition"), F.col("offset")).alias("insert_id"))
    compaction.remove_ids(spark, warehouse, ids)
    return erased
