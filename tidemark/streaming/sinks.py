"""Table writers that keep a table right when a write is repeated.

Structured Streaming's ``foreachBatch`` is at-least-once: after a crash
between a batch's write and its commit, the batch runs again. Writers here
therefore *replace* the partition a batch owns instead of appending to it,
using dynamic partition overwrite. A batch's partition is named by the
stream's id (stable across restarts of one checkpoint) and the batch id, so
a second stream writing to the same table never replaces the first's rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_date_partitions(df: DataFrame, path: str, date_col: str, load_id: str, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``date_col`` and load; repeating a load replaces its own rows only."""
    (df.withColumn("load_id", F.lit(load_id)).write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col, "load_id").save(path))


def replace_batch(df: DataFrame, path: str, stream_id: str, batch_id: int, fmt: str = "parquet",
                  partition_by=(), **options) -> float:
    """Write one micro-batch's rows as the partition ``(stream_id, batch_id)``; returns write seconds.

    A replayed batch replaces its own earlier output. The two id columns are
    partition columns of the table; extra ``partition_by`` columns nest below.
    ``options`` go to the writer of format ``fmt``.
    """
    out = (df.withColumn("stream_id", F.lit(stream_id))
           .withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")))
    start = time.monotonic()
    (out.write.format(fmt).mode("overwrite").options(**options).option("partitionOverwriteMode", "dynamic")
     .partitionBy("stream_id", "batch_id", *partition_by).save(path))
    return time.monotonic() - start


def append_batch(df: DataFrame, path: str, fmt: str = "parquet", **options) -> float:
    """Append rows as they are (for sinks that deduplicate downstream); returns write seconds."""
    start = time.monotonic()
    df.write.format(fmt).mode("append").options(**options).save(path)
    return time.monotonic() - start
