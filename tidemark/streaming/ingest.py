"""Loading topic messages into tables, one micro-batch at a time.

:class:`BatchIngest` is the ``foreachBatch`` callable behind every loading
job. For each micro-batch it reads the input once (``persist``), parses each
payload once, and writes up to four outputs under one folder:

* ``accepted`` - one row per distinct accepted message (the declared columns),
* ``rejects``  - one row per distinct rejected message, with its payload and reason,
* ``ledger``   - per partition, the offset range the batch consumed,
* ``metrics``  - rows in, rows parsed (copies counted), distinct messages
  written and rejected, and the seconds of the table write alone.

Every output is written with :func:`tidemark.streaming.sinks.replace_batch`,
so a batch replayed after a crash replaces its own output and the tables come
out the same however often batches are repeated.
"""

from __future__ import annotations

from concurrent.futures import wait
from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.ids import insert_id
from tidemark.functions.times import utc_date
from tidemark.functions.typed import judged_fields
from tidemark.functions.xml import with_record
from tidemark.operators.shape import conform
from tidemark.schemas import LEDGER, METRICS, POSITION, REJECTS
from tidemark.session import WRITERS, local_table, persist_compact
from tidemark.streaming.once import SeenOffsets, spans_of
from tidemark.streaming.sinks import replace_batch

_OUTPUTS = {"accepted": "property1 string, insertId string", "rejects": REJECTS, "ledger": LEDGER, "metrics": METRICS}


@dataclass
class BatchIngest:
    """Parse, route and write one micro-batch of envelopes.

    ``out_dir``      folder holding the output tables.
    ``columns``      declared output columns, in order (fields of the record and/or ``insertId``).
    ``strict``       fail the batch, and so the query, on the first rejected payload.
    ``with_ids``     fill ``insertId``; without it the column is a typed null.
    ``skip_empty``   write no accepted rows at all for a batch without any.
    ``ledger``, ``metrics``, ``rejects``  which side outputs to keep.
    ``dedupe``       one row per message position (archive copies count once).
    ``keep_topic``   also write the topic, for tables fed by several topics.
    ``schema``       the declared output table; accepted rows are conformed to
                     its columns, order and types (overrides ``columns``), and a message
                     with a value that doesn't fit its field's type is rejected. A
                     declared ``ingest_date`` is the UTC date of the message time,
                     which a replay does not change, and partitions the table.
    ``seen``         what the stream has read before: copies of it count as input but
                     are not written again.
    ``fmt``, ``options``  format of the accepted table and options for its writer.
    """

    out_dir: str
    stream_id: str
    columns: tuple = ("property1", "insertId")
    root: str = "exampleXML"
    fields: tuple = ("property1",)
    strict: bool = False
    with_ids: bool = True
    skip_empty: bool = True
    ledger: bool = True
    metrics: bool = True
    rejects: bool = True
    dedupe: bool = True
    keep_topic: bool = False
    schema: T.StructType | None = None
    seen: SeenOffsets | None = None
    fmt: str = "parquet"
    options: dict = field(default_factory=dict)

    @property
    def dates(self) -> tuple:
        """The declared date column, if the table has one."""
        return ("ingest_date",) if self.schema is not None and "ingest_date" in self.schema.fieldNames() else ()

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A micro-batch already has one input partition per topic partition (or
        # per file split), so it is parsed where it lies, without a repartition.
        dates = [utc_date(F.col("timestamp")).alias(c) for c in self.dates]
        parsed = with_record(batch.select(*POSITION, "value", *dates), out="record",
                             root=self.root, fields=self.fields)
        kinds = {f.name: f.dataType for f in self.schema or []}
        found = judged_fields(F.col("record"), {f: kinds.get(f, T.StringType()) for f in self.fields})
        slim = parsed.select(*POSITION, "value", *self.dates, *[c.alias(name) for name, c in found.items()])
        # One row per position, with the number of archived copies delivered.
        if self.dedupe:
            firsts = [F.first(c).alias(c) for c in slim.columns if c not in POSITION]
            messages = slim.groupBy(*POSITION).agg(*firsts, F.count(F.lit(1)).alias("copies"))
        else:
            messages = slim.withColumn("copies", F.lit(1).cast("bigint"))
        messages = persist_compact(messages)
        try:
            spans = self._counts(messages, F.lit(True))
            if self.strict and any(s["n_rejected"] for s in spans):
                bad = messages.where(~F.col("accepted")).first()
                raise ValueError(f"rejected payload at {bad.topic} {bad.partition}-{bad.offset}: {bad.reason}")
            with self.seen.copies(messages, batch_id, spans) if self.seen else nullcontext() as copies:
                new = messages
                if copies is not None:
                    marked = messages.join(copies.withColumn("known", F.lit(True)), list(POSITION), "left")
                    new, spans = marked.where("known is null"), self._counts(marked, F.isnull("known"))
                self._write(batch.sparkSession, new, spans, batch_id)
        finally:
            messages.unpersist()

    def _counts(self, messages: DataFrame, new: Column) -> list[Row]:
        """What a batch holds per block of offsets; metrics and ledger both follow from it."""
        offset = F.when(new, F.col("offset"))
        return spans_of(
            messages, F.sum("copies").alias("n_input"), F.sum(F.when(F.col("accepted"), F.col("copies")).otherwise(0)).alias("n_parsed"),
            F.count_if(F.col("accepted") & new).alias("n_written"), F.count_if(~F.col("accepted") & new).alias("n_rejected"),
            F.min(offset).alias("first_new"), F.max(offset).alias("last_new"),
            (F.count(offset) if self.dedupe else F.count_distinct(offset)).alias("n_messages"))

    def _write(self, spark: SparkSession, messages: DataFrame, spans: list[Row], batch_id: int) -> None:
        n_input, n_parsed, n_written, n_rejected = (sum(s[c] for s in spans) for c in ("n_input", "n_parsed", "n_written", "n_rejected"))
        ids = insert_id(F.col("partition"), F.col("offset"))
        writes = {}
        if n_written > 0 or not self.skip_empty:
            accepted = messages.where(F.col("accepted")).withColumn(
                "insertId", ids if self.with_ids else F.lit(None).cast("string"))
            if self.schema is not None:
                topic = [T.StructField("topic", T.StringType())] if self.keep_topic else []
                accepted = conform(accepted, T.StructType(topic + list(self.schema.fields)))
            else:
                accepted = accepted.select(*(["topic"] if self.keep_topic else []),
                                           *[F.col(c) for c in self.columns])
            writes["accepted"] = accepted
        if self.rejects and n_rejected > 0:
            writes["rejects"] = messages.where(~F.col("accepted")).select(
                "topic", "partition", "offset", ids.alias("insertId"), "value", "reason")
        if self.ledger and n_written + n_rejected > 0:
            ranges = {}
            for s in spans:
                if s["n_messages"]:
                    ranges.setdefault((s["topic"], s["partition"]), []).append((s["first_new"], s["last_new"] + 1, s["n_messages"]))
            writes["ledger"] = local_table(spark, [
                (*at, min(first), max(until), sum(n)) for at, found in ranges.items() for first, until, n in [zip(*found)]],
                "topic string, partition int, from_offset long, until_offset long, n_messages long").coalesce(1)
        # The outputs are independent reads of the persisted batch: write them side by side.
        # The metrics row comes last: it tells readers that the batch is complete.
        declared = dict(fmt=self.fmt, partition_by=self.dates, **self.options)
        futures = {name: WRITERS.submit(self.save, name, df, batch_id, **(declared if name == "accepted" else {}))
                   for name, df in writes.items()}
        wait(futures.values())  # also if one fails: the batch must not be repeated while others still write
        seconds = {name: f.result() for name, f in futures.items()}
        if self.metrics:
            row = local_table(spark, [(n_input, n_parsed, n_written, n_rejected, seconds.get("accepted"))],
                              T.StructType([f for f in METRICS if f.name != "batch_id"]))
            self.save("metrics", row.coalesce(1), batch_id)

    def save(self, name: str, df: DataFrame, batch_id: int, **declared) -> float:
        """Write one of the batch's outputs; returns the seconds it took."""
        return replace_batch(df, self.path(name), self.stream_id, batch_id, **declared)


def read_output(spark: SparkSession, out_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One output table of a loading job, all streams and batches together.

    An output that no batch has written yet is an empty table.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        found = reader.parquet(f"{out_dir}/{name}").schema
        # Spark guesses the types of columns that stand in folder names.
        kinds = {"batch_id": T.LongType(), "stream_id": T.StringType()}
        typed = T.StructType([T.StructField(f.name, kinds.get(f.name, f.dataType)) for f in found])
        return spark.read.schema(typed).parquet(f"{out_dir}/{name}")
    except AnalysisException as e:
        schema = schema or _OUTPUTS.get(name)
        if schema is None or e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_whole_batches(spark: SparkSession, out_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Like :func:`read_output`, but only batches whose outputs are all written.

    A batch is complete once it has its metrics, which are written last. What a failed
    attempt left in an output that the batch turned out not to have is never seen.
    """
    rows, metrics = read_output(spark, out_dir, name, schema), read_output(spark, out_dir, "metrics")
    if "stream_id" not in rows.columns or "stream_id" not in metrics.columns:  # no batch is complete yet
        return rows.limit(0)
    has = {"accepted": F.col("n_written") > 0, "rejects": F.col("n_rejected") > 0, "metrics": F.lit(True)}
    complete = metrics.where(has.get(name, F.col("n_written") + F.col("n_rejected") > 0))
    return rows.join(complete.select("stream_id", "batch_id"), ["stream_id", "batch_id"], "left_semi")
