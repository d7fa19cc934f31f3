"""Derive a record definition from the documents of a new feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.typed import typed
from tidemark.functions.xml import with_elements


def _fits(text: Column) -> dict[str, Column]:
    """Whether ``text`` is a value of each type, the narrowest type first.

    Numbers are written without a plus sign or needless leading zeros; others are codes, which must stay text.
    """
    number = F.btrim(text, F.lit(" \t\r\n")).rlike(r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?\z")
    return {"bigint": number & typed(text, T.LongType()).isNotNull(), "decimal": number,
            "boolean": typed(text, T.BooleanType()).isNotNull(), "date": typed(text, T.DateType()).isNotNull(),
            "timestamp": typed(text, T.TimestampType()).isNotNull()}


def infer_fields(documents: DataFrame, root: str, payload: str = "value", percent: int = 95) -> DataFrame:
    """Which elements the accepted documents hold below ``root``, how they nest and repeat, and their types.

    One row per ``path`` of local names. ``n_parents`` counts the elements that could hold it, ``n_present``
    those that do and ``n_repeated`` those that hold several. ``type`` is ``struct`` if any such element has
    children, else the first of bigint, decimal, boolean, date and timestamp that fits at least ``percent``
    of the values that aren't blank, else ``string``. ``n_misfits`` counts the values that don't fit it.

    Documents are reduced to counts where they are read; only one row per task and path is shuffled.
    """
    fits = _fits(F.col("text"))
    paths = with_elements(documents, root, payload).groupBy("path").agg(
        F.count("*").alias("n"), F.count_if(F.col("place") == 1).alias("n_present"), F.count_if(F.col("place") == 2).alias("n_repeated"),
        F.count_if(F.col("text").isNull()).alias("n_structs"), F.count_if(F.btrim("text", F.lit(" \t\r\n")) != "").alias("n_values"),
        *[F.count_if(fit).alias(kind) for kind, fit in fits.items()])
    # Every path stands among its siblings and at the head of its own children, where it tells how many parents they have.
    parent = F.regexp_replace("path", "/?[^/]*$", "")
    family = paths.withColumn("parent", parent).withColumn("family", F.explode(F.array("path", "parent")))
    heads = F.max(F.when(F.col("path") == F.col("family"), F.col("n"))).over(Window.partitionBy("family"))
    rows = family.withColumn("n_parents", heads).where("family = parent and path <> ''")
    verdict = F.when(F.col("n_structs") > 0, F.struct(F.lit("struct").alias("type"), F.lit(0).cast("long").alias("n_misfits")))
    for kind in fits:
        verdict = verdict.when((F.col("n_values") > 0) & (F.col(kind) * 100 >= F.col("n_values") * percent),
                               F.struct(F.lit(kind).alias("type"), (F.col("n_values") - F.col(kind)).alias("n_misfits")))
    verdict = verdict.otherwise(F.struct(F.lit("string").alias("type"), F.lit(0).cast("long").alias("n_misfits")))
    return rows.withColumn("verdict", verdict).select("path", "verdict.type", "n_parents", "n_present", "n_repeated", "verdict.n_misfits")
