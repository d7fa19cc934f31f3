"""Large XML files of many records, each file read by several tasks.

Files are split at the opening tag of their records, so Spark hands every part of a
file to a task of its own and a record is read by the task that holds its start. How
a file is divided changes nothing: a record is known by the number of bytes before it.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.files import is_visible
from tidemark.sources.files import _relative

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PART = ["path", "part"]


def _placed(gap: int):
    """Where each piece begins within its part of the file; pieces come in file order, ``gap`` bytes apart."""
    def placed(batches):
        part, at = None, 0
        for b in batches:
            starts = []
            for here, value in zip(zip(b["path"], b["part"]), b["value"]):
                if here != part:
                    part, at = here, 0
                starts.append(at)
                at += len(value) + gap
            yield b.assign(start=starts)
    return placed


def scan_records(spark: SparkSession, directory: str, work: str, root: str, parent: str) -> DataFrame:
    """Every record in the visible files under ``directory``: ``path``, ``position`` and ``value``, its text.

    A record starts at each opening tag ``root``. It ends with its end tag or, if sooner,
    before the next record, the end tag of ``parent`` or the end of the file. Text
    between records is left out. The pieces of the files are stored in the new folder ``work``.
    """
    tag, end, last = f"<{root}", f"</{root}>", f"</{parent}>"
    raw = spark.read.option("lineSep", tag).option("recursiveFileLookup", "true").text(directory)
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    pieces = raw.select(_relative(path, directory).alias("path"), F.col("_metadata.file_block_start").alias("part"),
                        F.col("_metadata.file_size").alias("size"), F.col("value").cast("binary").alias("value")).where(is_visible(F.col("path")))
    sums = pieces.groupBy(*_PART, "size").agg(F.sum(F.octet_length("value") + len(tag)).alias("sum"))
    file, before = Window.partitionBy("path"), Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # The reader leaves out a byte-order mark, which shows in the file's size.
    mark = F.when((F.col("size") + len(tag) - F.sum("sum").over(file)).isin(3, 3 + len(tag)), 3).otherwise(0)
    bases = sums.select(*_PART, (F.coalesce(F.sum("sum").over(before), F.lit(0)) + mark).alias("base"))
    placed = pieces.drop("size").mapInPandas(_placed(len(tag)), "path string, part long, value binary, start long")
    (placed.join(bases, _PART).select("path", (F.col("base") + F.col("start")).alias("start"), F.col("value").cast("string").alias("value"))
     .withColumn("next", F.col("start") + F.octet_length("value") + len(tag))
     .withColumn("begins", (F.col("start") >= len(tag)) & F.col("value").rlike(r"\A[>/ \t\r\n]")).write.parquet(work))
    stored = spark.read.parquet(work)
    records, others = stored.where("begins"), stored.where("not begins").select("path", F.col("start").alias("next"), F.col("value").alias("more"), F.col("next").alias("after"))
    ended = F.contains("value", F.lit(end)) | F.contains("value", F.lit(last))
    done, still = records.where(ended), records.where(~ended)
    # A record without an end goes on over tags that only begin like its own.
    while not (longer := still.join(others, ["path", "next"])).isEmpty():
        done = done.union(still.join(others, ["path", "next"], "left_anti").select(done.columns))
        still = longer.select("path", "start", F.concat("value", F.lit(tag), "more").alias("value"), F.col("after").alias("next"), "begins")
    text = F.concat(F.lit(tag), "value")
    own, outer = F.instr(text, F.lit(end)), F.instr(text, F.lit(last))
    cut = (F.when((own > 0) & ((outer == 0) | (own < outer)), F.left(text, own + len(end) - 1))
           .when(outer > 0, F.left(text, outer - 1)).otherwise(text))
    return done.union(still.select(done.columns)).select("path", (F.col("start") - len(tag)).alias("position"), cut.alias("value"))
