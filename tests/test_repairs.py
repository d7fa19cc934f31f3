"""Files with awkward names, repeated deliveries and odd forms of ids, tags and vectors."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tidemark.functions.xml import root_tag
from tidemark.operators.topic_log import distinct_keys_per_day
from tidemark.sources.files import scan_whole_files
from tidemark.sources.topics import stream_archive
from tidemark.streaming import jobs
from tidemark.streaming.sinks import write_date_partitions
from tidemark.streaming.windows import lag_rollup

GOOD = "<exampleXML><property1>1</property1></exampleXML>"
T0 = dt.datetime(2026, 3, 1)


def _log(spark, offsets, value=GOOD):
    return spark.createDataFrame([("k", value, "t", 0, o, T0, 0) for o in offsets],
                                 "key string, value string, topic string, partition int, offset long, timestamp timestamp, timestamp_type int")


def test_old_and_unreadable_files_are_loaded(spark, tmp_path, scratch):
    (tmp_path / "new.xml").write_text(GOOD)
    jobs.ingest_files(spark, str(tmp_path), f"{scratch}/out", f"{scratch}/ck")
    (tmp_path / "old file.xml").write_text(GOOD)
    os.utime(tmp_path / "old file.xml", (1.6e9, 1.6e9))
    (tmp_path / "latin.xml").write_bytes(b"<exampleXML>\xe9</exampleXML>")  # made up: not UTF-8
    jobs.ingest_files(spark, str(tmp_path), f"{scratch}/out", f"{scratch}/ck")
    assert sorted(r["path"] for r in spark.read.parquet(f"{scratch}/out/accepted").collect()) == ["new.xml", "old file.xml"]
    assert [(r["path"], r["reason"]) for r in spark.read.parquet(f"{scratch}/out/rejects").collect()] == [("latin.xml", "bad_xml")]


def test_copies_in_later_batches_are_not_loaded_again(spark, scratch):
    for offsets in ([1, 2], [2, 5, 1], [9, 5]):
        _log(spark, offsets).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        jobs.ingest_topic(spark, stream_archive(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck", trigger_seconds=0.2)
    assert sorted(r["insertId"] for r in jobs.accepted_table(spark, f"{scratch}/out").collect()) == ["0-1", "0-2", "0-5", "0-9"]


@pytest.mark.parametrize("job", [jobs.load_topic_resumable, jobs.load_topic_table, jobs.count_topic])
def test_strict_jobs_succeed_on_clean_messages(spark, scratch, job):
    _log(spark, range(6)).coalesce(1).write.parquet(f"{scratch}/in")
    job(spark, stream_archive(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck", trigger_seconds=0.2)
    table = "partitions" if job is jobs.count_topic else "accepted"
    rows = spark.read.parquet(f"{scratch}/out/{table}")
    assert (rows.agg(F.sum("n_records")).first()[0] if job is jobs.count_topic else rows.count()) == 6


def test_two_loads_of_one_date_stay(spark, scratch):
    for load, value in (("a", 1), ("b", 2), ("b", 2)):
        rows = spark.createDataFrame([(value, T0.date())], "v int, day date")
        write_date_partitions(rows, f"{scratch}/dated", "day", load)
    assert sorted(r["v"] for r in spark.read.parquet(f"{scratch}/dated").collect()) == [1, 2]


def test_restart_keeps_the_first_start_positions(spark, scratch):
    positions = "topic string, partition int, start_offset long"
    for offsets, start in (([1, 5], 1), ([6, 9], 8)):  # the offset store moves on between the runs
        _log(spark, offsets).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        source = jobs.start_at_positions(spark, stream_archive(spark, f"{scratch}/in"),
                                         spark.createDataFrame([("t", 0, start)], positions), f"{scratch}/ck")
        jobs.ingest_topic(spark, source, f"{scratch}/out", f"{scratch}/ck", trigger_seconds=0.2)
    assert sorted(r["insertId"] for r in jobs.accepted_table(spark, f"{scratch}/out").collect()) == ["0-1", "0-5", "0-6", "0-9"]


def test_declared_tables_are_loaded_by_date(spark, scratch):
    fields = "[{'name': 'insertId', 'type': 'STRING'}, {'name': 'ingest_date', 'type': 'DATE'}, {'name': 'property1', 'type': 'STRING'}]"
    schemas = spark.createDataFrame([("dated", "t", "exampleXML", fields), ("plain", "t", "exampleXML", "[{'name': 'property1', 'type': 'STRING'}]")],
                                    "table_name string, topic string, root_tag string, field_list string")
    for offsets in ([1, 2], [2, 3]):
        _log(spark, offsets).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        jobs.load_declared_tables(spark, schemas, lambda topic: stream_archive(spark, f"{scratch}/in", topic),
                                  f"{scratch}/out", f"{scratch}/ck", trigger_seconds=0.2, fmt="orc", options={"compression": "zlib"})
    dated = spark.read.orc(f"{scratch}/out/dated/accepted").select("insertId", "ingest_date", "property1")
    assert sorted(tuple(r) for r in dated.collect()) == [(f"0-{o}", T0.date(), "1") for o in (1, 2, 3)]
    assert spark.read.orc(f"{scratch}/out/plain/accepted").count() == 3


def test_lag_behind_the_newest_message(spark):
    at = [T0 + dt.timedelta(seconds=s) for s in (0, 10, 4.5)]
    partials = spark.createDataFrame([(0, 0, at[0]), (0, 1, at[1]), (1, 0, at[2])], "batch_id long, partition int, batch_newest timestamp")
    assert sorted((r["batch_id"], r["partition"], r["lag_seconds"]) for r in lag_rollup(partials).collect()) == [(0, 0, 10.0), (0, 1, 0.0), (1, 0, 5.5)]


def test_a_run_without_new_files_reports_zero(spark, tmp_path, scratch):
    (tmp_path / "a.xml").write_text(GOOD)
    for _ in range(2):
        jobs.count_file_stream(spark, str(tmp_path), f"{scratch}/out", f"{scratch}/ck")
    assert sorted(r["n_files"] for r in spark.read.parquet(f"{scratch}/out/counts").collect()) == [0, 1]
