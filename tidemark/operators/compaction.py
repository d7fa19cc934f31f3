"""A date-partitioned warehouse table whose many small load files are merged into few.

    loads/generation=<g>/ingest_date=../load_id=../batch_id=..   what loads write, one folder per batch
    merged/generation=<g>/ingest_date=..                         what compaction made of it
    live/<g>                                                     which merged generation holds each date

Readers follow the newest complete folder under ``live``, whose success mark appears
in one step. Until then they see the table as it was, afterwards the merged files. Files
are never changed in place and never removed here; :func:`superseded` names folders
that no reader needs any longer.

A batch that is loaded again after its rows were merged lies among the new loads
and takes the place of its merged rows, so a replay leaves the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import WAREHOUSE

_BATCH = ["load_id", "batch_id"]


def _found(spark: SparkSession, pattern: str) -> list:
    """Paths that match ``pattern`` on any Hadoop file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return [s.getPath() for s in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []]


def live_generation(spark: SparkSession, path: str) -> str:
    """The generation that readers follow; ``'0'`` before the first compaction."""
    marks = [p.getParent().getName() for p in _found(spark, f"{path}/live/*/_SUCCESS")]
    return max(marks, key=lambda g: int(g.split("-")[0]), default="0")


def _dates(spark: SparkSession, path: str, generation: str) -> dict:
    """Which generation's merged files hold each date."""
    rows = [] if generation == "0" else spark.read.parquet(f"{path}/live/{generation}").collect()
    return {r["ingest_date"]: r["generation"] for r in rows}


def _files(spark: SparkSession, base: str, folders: list[str], schema: T.StructType) -> DataFrame:
    """The table's columns from some folders under ``base``, with ``_file`` and ``_bytes`` of the file each row is in."""
    if not folders:
        return spark.createDataFrame([], T.StructType([*schema, T.StructField("_file", T.StringType()), T.StructField("_bytes", T.LongType())]))
    rows = spark.read.schema(schema).option("basePath", base).parquet(*folders)
    return rows.select(*schema.fieldNames(), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes"))


def _parts(spark: SparkSession, path: str, generation: str, schema: T.StructType) -> tuple[DataFrame, DataFrame | None]:
    """Merged rows still in force, and rows loaded since the last compaction (None if there are none)."""
    merged = _files(spark, f"{path}/merged", [f"{path}/merged/generation={g}/ingest_date={d}" for d, g in _dates(spark, path, generation).items()], schema)
    if not _found(spark, f"{path}/loads/generation={generation}/ingest_date=*"):
        return merged, None
    fresh = _files(spark, f"{path}/loads", [f"{path}/loads/generation={generation}"], schema)
    return merged.join(fresh.select(*_BATCH).distinct(), _BATCH, "left_anti").select(merged.columns), fresh


def write_load(rows: DataFrame, path: str, load_id: str, batch_id: int) -> None:
    """Write one batch of a load to the table at ``path``; writing it again replaces its rows."""
    loads = f"{path}/loads/generation={live_generation(rows.sparkSession, path)}"
    write_loads(rows.withColumn("load_id", F.lit(load_id)).withColumn("batch_id", F.lit(batch_id).cast("long")), loads)


def write_loads(rows: DataFrame, folder: str) -> None:
    """Write the batches that ``rows`` name by ``load_id`` and ``batch_id``, each to folders of its own under ``folder``."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date", *_BATCH).parquet(folder)


def read_table(spark: SparkSession, path: str, schema: T.StructType = WAREHOUSE) -> DataFrame:
    """The table at ``path`` as loaded so far, merged or not."""
    merged, fresh = _parts(spark, path, live_generation(spark, path), schema)
    return (merged if fresh is None else merged.union(fresh)).select(*schema.fieldNames())


def compact(spark: SparkSession, path: str, file_bytes: int = 256 << 20, schema: T.StructType = WAREHOUSE) -> dict:
    """Merge the files of every date that was loaded since the last compaction into files of about ``file_bytes``.

    Files are packed in order of their names, so neighbouring loads stay together,
    and a date never gets more files than it had. Dates without new loads aren't
    read. Run it between loads, one compaction at a time; readers need not wait. If it stops at any
    point, the table is as it was and the next run starts over. Returns how many files
    each merged date had before.
    """
    generation = live_generation(spark, path)
    merged, fresh = _parts(spark, path, generation, schema)
    if fresh is None:
        return {}
    touched = [r[0] for r in fresh.select("ingest_date").distinct().collect()]
    dates = _dates(spark, path, generation)
    # A replayed batch may have left a date of its merged rows; those dates are rewritten too.
    again = [r[0] for r in _files(spark, f"{path}/merged", [f"{path}/merged/generation={g}/ingest_date={d}" for d, g in dates.items()], schema)
             .join(fresh.select(*_BATCH).distinct(), _BATCH, "left_semi").select("ingest_date").distinct().collect()]
    touched = sorted({*touched, *again})
    rows = merged.union(fresh).where(F.col("ingest_date").isin(touched))
    files = rows.groupBy("ingest_date", "_file").agg(F.first("_bytes").alias("bytes"))
    before = F.sum("bytes").over(Window.partitionBy("ingest_date").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    packed = files.select("_file", F.floor(F.coalesce(before, F.lit(0)) / file_bytes).alias("_bin"))
    new = _next(generation)
    (rows.join(packed, "_file").repartition("ingest_date", "_bin").select(*schema.fieldNames())
     .write.partitionBy("ingest_date").parquet(f"{path}/merged/generation={new}"))
    counts = {r["ingest_date"]: r["count"] for r in files.groupBy("ingest_date").count().collect()}
    _switch(spark, path, new, {d: g for d, g in dates.items() if d not in touched} | dict.fromkeys(counts, new))
    return counts


def remove_ids(spark: SparkSession, path: str, ids: DataFrame, schema: T.StructType = WAREHOUSE) -> list:
    """Remove every row whose ``insert_id`` is in ``ids``, which has that column alone; rows without an id stay.

    New loads are merged first; then only dates that hold such rows are written
    again. Like a compaction it runs between loads, and readers change over in one step. The rows
    remain in the old files until the folders that :func:`superseded` names are deleted. Returns the dates rewritten.
    """
    compact(spark, path, schema=schema)
    generation = live_generation(spark, path)
    dates = _dates(spark, path, generation)
    rows, _ = _parts(spark, path, generation, schema)
    touched = sorted(r[0] for r in rows.join(ids, "insert_id", "left_semi").select("ingest_date").distinct().collect())
    if touched:
        new = _next(generation)
        (rows.where(F.col("ingest_date").isin(touched)).join(ids, "insert_id", "left_anti").repartition("ingest_date", "_file")
         .select(*schema.fieldNames()).write.partitionBy("ingest_date").parquet(f"{path}/merged/generation={new}"))
        left = {p.getName() for p in _found(spark, f"{path}/merged/generation={new}/ingest_date=*")}
        _switch(spark, path, new, {d: new if d in touched else g for d, g in dates.items() if d not in touched or f"ingest_date={d}" in left})
    return touched


def _next(generation: str) -> str:
    """A new name for the generation after ``generation``."""
    return f"{int(generation.split('-')[0]) + 1}-{uuid.uuid4().hex[:8]}"


def _switch(spark: SparkSession, path: str, new: str, dates: dict) -> None:
    """Make generation ``new`` the one that readers follow."""
    rows = spark.createDataFrame(sorted(dates.items()), "ingest_date date, generation string").coalesce(1)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{path}/live/{new}")


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders of the table at ``path`` that only readers who began before the last compaction may still use."""
    generation = live_generation(spark, path)
    needed = {f"generation={g}/ingest_date={d}" for d, g in _dates(spark, path, generation).items()}
    merged = [p for p in _found(spark, f"{path}/merged/*/ingest_date=*") if f"{p.getParent().getName()}/{p.getName()}" not in needed]
    loads = [p for p in _found(spark, f"{path}/loads/*") if p.getName() != f"generation={generation}"]
    return sorted(p.toString() for p in merged + loads)
