"""The loading and counting jobs, as functions of a source stream.

Each job takes a streaming DataFrame of envelopes (from Kafka via
:func:`tidemark.sources.topics.kafka_stream`, or from archived files via
:func:`tidemark.sources.topics.stream_archive`), an output folder and a
checkpoint folder, runs, and returns a :class:`~tidemark.streaming.runner.RunReport`.
Calling a job again with the same checkpoint resumes exactly where the last
run stopped; the first run's start position is the source's.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.shape import field_list_schema
from tidemark.session import small_tasks
from tidemark.sources.topics import after_ends, end_offsets, from_positions
from tidemark.streaming.ingest import BatchIngest, read_output
from tidemark.streaming.once import SeenOffsets
from tidemark.streaming.starts import StoredStarts
from tidemark.streaming.runner import RunReport, run_until_idle

# Processing-time trigger intervals of the two job families, in seconds.
COUNTING_TRIGGER_SECONDS = 2
LOADING_TRIGGER_SECONDS = 60
# Consecutive triggers without input after which a loading job stops.
IDLE_TRIGGERS = 2


def stream_key(checkpoint: str) -> str:
    """A stable id for the stream behind one checkpoint folder (kept across restarts)."""
    return hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def _as_first_stored(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    """``table`` as it was when first stored at ``path``; later calls read it back unchanged."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:  # first start, or one that stopped before the table was complete
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    table.coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def start_at_positions(spark: SparkSession, source: DataFrame, positions: DataFrame, checkpoint: str) -> DataFrame:
    """Read ``source`` from stored ``positions`` (``topic, partition, start_offset``) at *first* start, on an archive.

    The positions are kept beside the checkpoint: the offset store moves on
    while the stream runs, and a restart must not skip what lies in between.
    """
    positions = positions.select("topic", "partition", "start_offset")
    return from_positions(source, _as_first_stored(spark, positions, checkpoint.rstrip("/") + "_start_positions"))


def start_at_end(spark: SparkSession, source: DataFrame, present: DataFrame, checkpoint: str) -> DataFrame:
    """Read ``source`` from each partition's end at *first* start, on an archive.

    The end offsets of the messages ``present`` at first start are stored
    beside the checkpoint, so a restart continues from the stream's own
    position instead of taking a new end. Partitions missing from the stored
    ends are read from their first offset.
    """
    return after_ends(source, _as_first_stored(spark, end_offsets(present), checkpoint.rstrip("/") + "_start_ends"))


def run_batches(spark: SparkSession, source: DataFrame, fn, checkpoint: str,
                trigger_seconds: float = LOADING_TRIGGER_SECONDS, idle_triggers: int = IDLE_TRIGGERS,
                max_triggers: int | None = None) -> RunReport:
    """Run ``fn(batch_df, batch_id)`` over ``source`` on a processing-time trigger until idle."""

    def start():
        with small_tasks(spark):
            return (source.writeStream.foreachBatch(fn)
                    .option("checkpointLocation", checkpoint)
                    .trigger(processingTime=f"{trigger_seconds} seconds")
                    .start())

    return run_until_idle(spark, start, idle_triggers, max_triggers=max_triggers)


def drain(source: DataFrame, fn, checkpoint: str):
    """Run ``fn`` over everything available now (respecting the source's rate limits), then stop."""
    with small_tasks(source.sparkSession):
        query = (source.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def ingest(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint: str,
           trigger_seconds: float = LOADING_TRIGGER_SECONDS, idle_triggers: int = IDLE_TRIGGERS,
           max_triggers: int | None = None, wrap=None, writer: type[BatchIngest] = BatchIngest, **options) -> RunReport:
    """Run a :class:`~tidemark.streaming.ingest.BatchIngest` over ``source`` until it goes idle.

    ``options`` configure the batch writer (strict parsing, ids, side outputs).
    ``wrap`` may wrap the batch function (for instance to observe each batch), and
    ``writer`` name a class that writes its outputs in another way.
    """
    fn = writer(out_dir=out_dir, stream_id=stream_key(checkpoint), **options)
    if fn.dedupe:
        fn.seen = SeenOffsets(f"{out_dir}/seen/{fn.stream_id}")
    fn = wrap(fn) if wrap else fn
    return run_batches(spark, source, fn, checkpoint, trigger_seconds, idle_triggers, max_triggers)


def ingest_topic(spark, source, out_dir, checkpoint, **kw) -> RunReport:
    """Tolerant load with ids, rejects, ledger, metrics and idle stop (the flagship job)."""
    return ingest(spark, source, out_dir, checkpoint, strict=False, with_ids=True, **kw)


def ingest_with_offset_store(spark, source, out_dir, checkpoint, store, consumer: str, topic: str, starts, **kw) -> RunReport:
    """:func:`ingest_topic` that also adds every micro-batch's start positions to the offset store at ``store``.

    ``starts(batch_id)`` gives them: :class:`~tidemark.streaming.starts.LoggedStarts` for a
    live topic, :class:`~tidemark.streaming.starts.WindowStarts` for an archive. Another run can
    take over from any stored vector (see :func:`tidemark.streaming.starts.stored_starts`).
    """
    return ingest_topic(spark, source, out_dir, checkpoint, wrap=lambda fn: StoredStarts(
        fn, store, stream_key(checkpoint), consumer, topic, starts), **kw)


def load_topic_resumable(spark, source, out_dir, checkpoint, **kw) -> RunReport:
    """Strict load with ids, ledger, metrics and idle stop; a rejected payload fails the run."""
    return ingest(spark, source, out_dir, checkpoint, strict=True, with_ids=True, rejects=False, **kw)


def load_topic_table(spark, source, out_dir, checkpoint, **kw) -> RunReport:
    """Strict append of every message read, without ids; archive copies give repeated rows."""
    return ingest(spark, source, out_dir, checkpoint, strict=True, with_ids=False, dedupe=False,
                  ledger=False, rejects=False, skip_empty=False, **kw)


def load_declared_tables(spark, schemas, source_for, out_dir, checkpoint, **kw) -> dict:
    """Load every declared table of ``schemas`` from its topic with :func:`ingest_topic`.

    ``schemas`` has a row per table (``table_name, topic, root_tag, field_list``);
    ``source_for(topic)`` gives the topic's stream. Each table has a folder of its
    own with its rejects, ledger and metrics. Returns each table's declared schema.
    """
    tables = {}
    for t in schemas.select("table_name", "topic", "root_tag", "field_list").orderBy("table_name").collect():
        schema = tables[t.table_name] = field_list_schema(t.field_list)
        fields = tuple(f for f in schema.fieldNames() if f not in ("insertId", "ingest_date"))
        ingest_topic(spark, source_for(t.topic), f"{out_dir}/{t.table_name}", f"{checkpoint}/{t.table_name}",
                     root=t.root_tag, fields=fields, schema=schema, **kw)
    return tables


def count_topic(spark, source, out_dir, checkpoint, strict: bool = True,
                trigger_seconds: float = COUNTING_TRIGGER_SECONDS, **kw) -> RunReport:
    """Count each micro-batch of a topic (raw rows, parsed records, per partition), zeros included.

    With ``strict`` a rejected payload fails the run.
    """
    from tidemark.streaming.capture import BatchCount
    fn = BatchCount(out_dir, stream_key(checkpoint), parse=True, strict=strict)
    return run_batches(spark, source, fn, checkpoint, trigger_seconds, **kw)


def count_file_stream(spark, directory, out_dir, checkpoint) -> int:
    """Count the files arriving under ``directory`` per micro-batch, without parsing; drains and stops.

    A run that finds no new file reports zero. Empty files, which the stream cannot
    deliver, are recorded after the drain; returns how many new ones there were.
    """
    from tidemark.sources.files import many_small_files, stream_whole_files
    from tidemark.streaming.files import BatchFileCount, record_empty_files, record_quiet_run
    with many_small_files(spark):
        query = drain(stream_whole_files(spark, directory), BatchFileCount(out_dir, stream_key(checkpoint)), checkpoint)
        if not any(p["numInputRows"] for p in query.recentProgress):
            record_quiet_run(spark, out_dir, str(query.runId))
        return record_empty_files(spark, directory, out_dir)


def capture_files(spark, directory, out_dir, checkpoint) -> int:
    """Deliver each visible file under ``directory`` once (``path``, ``value``); drains and stops.

    Empty files are recorded after the drain (see :func:`count_file_stream`).
    """
    from tidemark.sources.files import many_small_files, stream_whole_files
    from tidemark.streaming.capture import BatchCapture
    from tidemark.streaming.files import record_empty_files
    with many_small_files(spark):
        drain(stream_whole_files(spark, directory), BatchCapture(out_dir, stream_key(checkpoint), ("path", "value")),
              checkpoint)
        return record_empty_files(spark, directory, out_dir)


def ingest_files(spark, directory, out_dir, checkpoint) -> int:
    """Load the files arriving under ``directory`` tolerantly: accepted files and rejects; drains and stops.

    Empty files are recorded after the drain and count as rejects (reason ``empty_file``).
    """
    from tidemark.sources.files import many_small_files, stream_whole_files
    from tidemark.streaming.files import BatchFileIngest, record_empty_files
    with many_small_files(spark):
        drain(stream_whole_files(spark, directory), BatchFileIngest(out_dir, stream_key(checkpoint)), checkpoint)
        return record_empty_files(spark, directory, out_dir)


def accepted_table(spark: SparkSession, out_dir: str, columns=("property1", "insertId")) -> DataFrame:
    """The accepted rows a loading job wrote, in declared column order."""
    return read_output(spark, out_dir, "accepted").select(*[F.col(c) for c in columns])
