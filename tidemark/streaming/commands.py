"""The topic jobs as commands, for schedulers that start programs.

    python -m tidemark stream ingest --topic orders --servers broker:9092 --group loaders \
        --out s3a://lake/orders --checkpoint s3a://lake/ck/orders

Run a command again with the same checkpoint and it goes on where it stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.offsets import vector_map
from tidemark.sources.topics import from_vector, kafka_options, kafka_stream, stream_archive
from tidemark.streaming import jobs
from tidemark.streaming.starts import LoggedStarts, stored_starts, stored_vectors

JOBS = {
    "ingest": (jobs.ingest_topic, "load accepted messages with ids, set rejected ones aside"),
    "load": (jobs.load_topic_resumable, "load messages with ids; a rejected one fails the run"),
    "append": (jobs.load_topic_table, "append every message read, without ids; a rejected one fails the run"),
    "count": (jobs.count_topic, "count each micro-batch; a rejected message fails the run"),
}


def _start(text: str) -> str | dict[int, int]:
    return text if text in ("earliest", "latest") else vector_map(text)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m tidemark stream", formatter_class=argparse.RawDescriptionHelpFormatter,
                                description="Run a topic job until the topic is idle.",
                                epilog="jobs:\n" + "\n".join(f"  {name:8}{text}" for name, (_, text) in JOBS.items()))
    p.add_argument("job", choices=JOBS)
    p.add_argument("--topic", required=True)
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers, joined by commas")
    source.add_argument("--archive", help="folder of archived messages (Parquet) to read in place of a live topic")
    p.add_argument("--out", required=True, help="folder for the job's tables")
    p.add_argument("--checkpoint", required=True, help="folder that keeps the job's position")
    p.add_argument("--group", help="Kafka consumer group to read as")
    p.add_argument("--start", type=_start, help="where the first run starts: earliest, latest or partition:offset,... "
                                                "(default: latest for Kafka, earliest for an archive)")
    p.add_argument("--store", help="offset store: start at the consumer's last vector there (--start gives partitions that it lacks), "
                                   "and add each micro-batch's (ingest from Kafka only)")
    p.add_argument("--consumer", help="name in the offset store (default: the group)")
    p.add_argument("--trigger-seconds", type=float, help="seconds between micro-batches")
    p.add_argument("--idle-triggers", type=int, default=jobs.IDLE_TRIGGERS, help="stop after this many without input (default: %(default)s)")
    return p


def _source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.archive:
        log = stream_archive(spark, args.archive, args.topic)
        return from_vector(log, args.start) if isinstance(args.start, dict) else log
    start, assign = args.start or "latest", isinstance(args.start, dict) and not args.store
    if args.store:  # the topic is subscribed to, so that partitions added later are read; Spark refuses a start that lacks one
        stored = stored_starts(stored_vectors(spark, args.store), args.consumer, args.topic)
        start = ({**start, **stored} if isinstance(start, dict) else stored) or start
    return kafka_stream(spark, kafka_options(args.topic, args.servers, start, args.group, assign=assign))


def main(argv: list[str]) -> int:
    p = parser()
    args = p.parse_args(argv)
    args.consumer = args.consumer or args.group
    if args.archive and (args.group or args.store or args.start == "latest"):
        p.error("an archive has no consumer group, offset store or latest position")
    if args.store and (args.job != "ingest" or not args.consumer):
        p.error("--store goes with the job ingest and a --consumer or --group")
    spark = SparkSession.builder.appName(f"tidemark-{args.job}-{args.topic}").getOrCreate()
    options = {"idle_triggers": args.idle_triggers}
    if args.trigger_seconds is not None:
        options["trigger_seconds"] = args.trigger_seconds
    job, more = JOBS[args.job][0], ()
    if args.store:
        job, more = jobs.ingest_with_offset_store, (args.store, args.consumer, args.topic, LoggedStarts(spark, args.checkpoint, args.topic))
    report = job(spark, _source(spark, args), args.out, args.checkpoint, *more, **options)
    print(f"{sum(report.input_rows)} messages in {len(report.input_rows)} triggers", file=sys.stderr)
    return 0
