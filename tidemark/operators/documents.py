"""Loading nested XML documents, each with repeated child elements, as typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.typed import judged_fields
from tidemark.functions.xml import with_groups, with_record
from tidemark.sources.record_files import scan_records

ORDER = (T.StructType().add("o_orderkey", T.LongType()).add("o_custkey", T.LongType())
         .add("o_orderdate", T.DateType()).add("o_orderpriority", T.StringType()))
ORDER_LINE = (T.StructType().add("l_linenumber", T.IntegerType()).add("l_partkey", T.LongType())
              .add("l_quantity", T.DoubleType()).add("l_extendedprice", T.DoubleType())
              .add("l_returnflag", T.StringType()))


def load_order_documents(spark: SparkSession, documents: DataFrame, out_dir: str) -> DataFrame:
    """Load order documents (``value``) into ``<out_dir>/lines`` and set bad ones aside in ``<out_dir>/rejects``.

    One row per ``line`` element of an ``order``; an order without lines gives one row
    with null line columns. Malformed documents and those with a value that does not fit
    its type go to ``rejects`` whole, with a reason. ``out_dir`` must not exist yet.
    Returns the loaded lines.
    """
    read = with_groups(documents.select("value"), ORDER, "line", ORDER_LINE, root="order")
    # Written first, so that each document is parsed once.
    read.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).write.parquet(f"{out_dir}/documents")
    read = spark.read.schema(read.schema).parquet(f"{out_dir}/documents")
    read.where("reason is not null").select("value", "reason").write.parquet(f"{out_dir}/rejects")
    lines = read.where("reason is null").select("head.*", F.explode_outer("rows").alias("line")).select(
        *ORDER.fieldNames(), "line.*")
    lines.write.parquet(f"{out_dir}/lines")
    return spark.read.schema(lines.schema).parquet(f"{out_dir}/lines")


def load_record_files(spark: SparkSession, directory: str, out_dir: str, root: str, parent: str, schema: T.StructType) -> DataFrame:
    """Load files that hold many ``root`` records each, one row per record, whatever the file around it is like.

    Each record is judged as a document of its own; its fields take the types of ``schema``.
    Accepted ones go to ``<out_dir>/records`` with ``path`` and ``position`` (bytes before the record in
    its file), the others to ``<out_dir>/rejects`` with their text and a reason. ``out_dir`` must
    not exist yet. Returns the accepted records.
    """
    fields = {f.name: f.dataType for f in schema}
    read = with_record(scan_records(spark, directory, f"{out_dir}/pieces", root, parent), root=root, fields=tuple(fields))
    found = {name: c.alias(name) for name, c in judged_fields(F.col("record"), fields).items()}
    text = F.when(~found["accepted"], F.col("value")).alias("_text")
    # Written first, so that each record is parsed once.
    read.select("path", "position", text, found.pop("accepted").alias("_accepted"), found.pop("reason").alias("_reason"),
                *found.values()).write.parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    parsed.where("not _accepted").select("path", "position", F.col("_text").alias("value"), F.col("_reason").alias("reason")).write.parquet(
        f"{out_dir}/rejects")
    parsed.where("_accepted").select("path", "position", *fields).write.parquet(f"{out_dir}/records")
    return spark.read.parquet(f"{out_dir}/records")
