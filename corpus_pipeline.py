"""A raw document table turned into packed training sequences, stage by stage.

Junk goes first, then exact copies, then near copies; the sources that remain are
mixed to their weights and packed. Every stage takes ``(spark, docs, data_dir)``
and works on all that the one before it kept; all but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.exact_dedup import exact_groups
from tidemark.llm.mixing import mix_sources
from tidemark.llm.packing import pack
from tidemark.llm.quality import fit, labelled_documents, quality_score
from tidemark.llm.simhash import near_groups
from tidemark.llm.tables import stored


def _numbered(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, stored so that it stays the same, and that column's name.

    Ids may repeat or be null. The name is one that no column has.
    """
    row = "row_" + "_" * max((len(c) for c in docs.columns), default=0)
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), name), row


def _best_rows(rows: DataFrame, row: str, groups: DataFrame, best: Column) -> DataFrame:
    """The row of every group of ``groups(row, group)`` that ``best``, an aggregate of structs with ``row``, picks."""
    ids = rows.select(F.col(row).alias("row"), "doc_id")
    chosen = ids.join(groups, "row").groupBy("group").agg(best.alias("best"))
    return rows.join(chosen.select(F.col("best.row").alias(row)), row, "left_semi").drop(row)


def drop_junk(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3; null and empty texts have a score like any other."""
    weights = fit(labelled_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return docs.where(quality_score(weights, F.col("text")) >= 0.3)


def drop_copies(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every set of equal texts, the one with the largest id."""
    rows, row = _numbered(docs, "rows-with-copies")
    groups = exact_groups(rows, id_col=row).select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
    return _best_rows(rows, row, groups, F.max(F.struct("doc_id", "row")))


def drop_near_copies(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near copies, the one with the least id."""
    rows, row = _numbered(docs, "rows-with-near-copies")
    groups = near_groups(rows, id_col=row, words=3, max_bits=3).select(
        F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    return _best_rows(rows, row, groups, F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")))


def mix(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out rows so that the sources follow their weights."""
    rows, row = _numbered(docs, "rows-to-mix")
    # Rows without an id are drawn by their text, so that they spread like others.
    drawn = rows.select(F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "text", "source", row)
    copies = mix_sources(drawn, carried=(row,)).where("copies > 0").select(row, F.sequence(F.lit(1), "copies").alias(f"{row}s"))
    return rows.join(copies, row).withColumn(row, F.explode(f"{row}s")).select(*docs.columns)


def pack_sequences(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the mix into the pieces of 4096-token sequences, token ids included; a null or empty text is an end mark alone."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality", drop_junk),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
