"""Per-message transforms over a DataFrame of message envelopes.

Every function takes and returns a DataFrame, so the same code runs on an
archive read in batch, on a live topic read as a stream, or on one
micro-batch inside ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ids import insert_id
from tidemark.functions.xml import with_record
from tidemark.schemas import POSITION


def payloads(df: DataFrame, payload: str = "value") -> DataFrame:
    """The payload column alone, as text (drops the key, path and position)."""
    return df.select(F.col(payload).cast("string").alias("value"))


def distinct_messages(log: DataFrame, position=POSITION) -> DataFrame:
    """One row per message position; repeated archive copies are identical, so any one stands.

    Shuffles on the position only. Call it after projecting and parsing so the
    shuffle carries the few columns the result needs, not whole payloads.
    """
    return log.dropDuplicates(list(position))


def with_insert_id(df: DataFrame, name: str = "insertId") -> DataFrame:
    """Tag each message with ``'<partition>-<offset>'``; no window, no shuffle."""
    return df.withColumn(name, insert_id(F.col("partition"), F.col("offset")))


def parse_messages(log: DataFrame, payload: str = "value", root: str = "exampleXML",
                   fields=("property1",)) -> DataFrame:
    """Add ``record``: the parse of each payload (see :func:`tidemark.functions.xml.with_record`)."""
    return with_record(log, payload=payload, out="record", root=root, fields=fields)


def parse_distinct(log: DataFrame, root: str = "exampleXML", fields=("property1",),
                   project=None) -> DataFrame:
    """Parse each distinct message once: ``log`` plus ``record``, one row per position.

    ``project(parsed)`` may narrow the parsed rows before deduplication. Payloads
    are parsed where the scan put them, so the shuffle carries only the projected
    columns; ``spark.sql.files.maxPartitionBytes`` sets how many tasks parse.
    """
    project = project or (lambda df: df)
    return distinct_messages(project(with_record(log, out="record", root=root, fields=fields)))


def accepted_messages(log: DataFrame, root: str = "exampleXML", fields=("property1",),
                      keep=("topic", "partition", "offset")) -> DataFrame:
    """Distinct accepted messages: ``keep`` columns, ``insertId`` and the record's fields.

    See :func:`parse_distinct` for where the deduplication happens.
    """
    cols = list(dict.fromkeys(list(keep) + POSITION))
    out = parse_distinct(
        log.select(*dict.fromkeys(cols + ["value"])), root=root, fields=fields,
        project=lambda p: p.where(F.col("record.accepted")).select(
            *cols, *[F.col(f"record.{f}").alias(f) for f in fields]))
    return with_insert_id(out).select(*keep, "insertId", *fields)


def rejected_messages(log: DataFrame, root: str = "exampleXML", fields=("property1",)) -> DataFrame:
    """Distinct rejected messages: position, ``insertId``, the payload as stored and a reason.

    ``reason`` is ``'null_payload'`` for a null payload and ``'bad_xml'``
    otherwise (empty strings included).
    """
    out = parse_distinct(
        log.select(*POSITION, "value"), root=root, fields=fields,
        project=lambda p: p.where(~F.col("record.accepted")).select(
            *POSITION, "value", F.col("record.reason").alias("reason")))
    return with_insert_id(out).select(*POSITION, "insertId", "value", "reason")


def require_accepted(parsed: DataFrame, what: str, label) -> DataFrame:
    """Strict mode: fail the job on the first rejected record.

    ``parsed`` carries a ``record`` column; ``label`` is a Column naming the
    offending row in the error. The check is a filter, so it runs for every
    row even when an action reads no field (a plain ``count()``).
    """
    bad = ~F.col("record.accepted")
    message = F.concat(F.lit(f"rejected {what} "), F.coalesce(label.cast("string"), F.lit("?")),
                       F.lit(": "), F.coalesce(F.col("record.reason"), F.lit("")))
    return parsed.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
