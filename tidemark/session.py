"""Where jobs keep their checkpoints and output tables.

Everything a job writes lives under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage that every
executor and a restarted driver can reach. Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Threads that write the outputs of micro-batches side by side. They are kept, as every new thread
# has to connect to the JVM, which can take as long as a small write.
WRITERS = ThreadPoolExecutor(max_workers=16, thread_name_prefix="writer")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if the session names none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints and tables")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def persist_compact(df: DataFrame) -> DataFrame:
    """``df.persist()`` with as many partitions as its rows need.

    By default a persisted shuffle keeps all ``spark.sql.shuffle.partitions`` partitions,
    and everything read from it runs as many tasks and writes as many files.
    """
    conf, name = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return df.persist()
    finally:
        conf.set(name, before)


@contextmanager
def small_tasks(spark: SparkSession, size: str = "8m"):
    """Let Spark join shuffled partitions up to ``size`` only, also in streams that are started meanwhile.

    Sizes are compressed ones. Messages compress so well that a task with Spark's default
    size has many millions of them to sort in memory.
    """
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def local_table(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A few ``rows`` as a table that no Python worker has to start for."""
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    columns = zip(*rows) if rows else [[] for _ in schema]
    kinds = to_arrow_schema(schema)
    return spark.createDataFrame(pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds.types)], schema=kinds), schema)
