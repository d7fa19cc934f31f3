"""Scratch tables and bounded samples shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint folder and read back.

    Cuts the lineage: later steps read shared files, so losing an executor costs
    a file read instead of a recomputation, and values that depend on task order
    are fixed once and for all.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, rows: int, key: Column) -> DataFrame:
    """About ``rows`` rows of ``df``, the same on every run; all of them when there are no more.

    Membership depends on a hash of ``key`` alone, so rerunning or reordering the
    input does not change the sample. The expected size is ``rows`` at any scale.
    """
    total = df.count()
    if total <= rows:
        return df
    steps = 1 << 30
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(steps)) < int(steps * rows / total))


def spread_sample(df: DataFrame, rows: int, key: Column, group: Column, least: int) -> DataFrame:
    """Like :func:`bounded_sample`, but with about ``least`` rows of every value of ``group`` or more.

    Values that have no more than ``least`` rows are taken whole. ``group`` is never
    null; one row per value reaches the driver.
    """
    sizes = df.groupBy(group.alias("group")).agg(F.count("*").alias("n")).collect()
    total, steps = sum(r["n"] for r in sizes), 1 << 30
    if total <= rows:
        return df
    parts = F.create_map(*(F.lit(x) for r in sizes for x in (r["group"], int(steps * min(1, max(rows / total, least / r["n"]))))))
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(steps)) < parts[group])


def with_ids(rows: DataFrame, fn, columns: str) -> DataFrame:
    """``rows.mapInPandas(fn)`` to ``doc_id`` and ``columns``, ids passing as text.

    Pandas holds whole numbers next to nulls as floating-point ones, which would change large ids.
    """
    found = rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(fn, f"doc_id string, {columns}")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


class Rewritten:
    """A scratch table that every round of a computation reads and writes anew; only the newest version is kept."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.path = spark, name, None

    def write(self, df: DataFrame) -> DataFrame:
        """Store ``df``, which may be made from the version before, and remove that version once it isn't needed."""
        path = new_work_dir(self.spark, self.name)
        df.write.option("compression", "zstd").parquet(path)
        self.remove()
        self.path = path
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        if self.path:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self.path = None
