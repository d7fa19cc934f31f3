"""Stream jobs on small archived batches written here: resume, crash replay, idle stop, empty batches."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tidemark.schemas import ENVELOPE
from tidemark.sources.topics import stream_archive
from tidemark.streaming import jobs
from tidemark.streaming.ingest import BatchIngest, read_output, read_whole_batches
from tidemark.streaming.runner import Watch

T0 = dt.datetime(2026, 3, 1)
GOOD = "<exampleXML><property1>{}</property1></exampleXML>"


def _local(uri):
    return uri[len("file:"):] if uri.startswith("file:") else uri


def _msg(partition, offset, payload):
    return ("k", payload, "t", partition, offset, T0 + dt.timedelta(seconds=offset), 0)


def _add_batch(spark, folder, name, rows, order):
    """Write ``rows`` as one Parquet file ``<folder>/<name>.parquet``, newer than earlier ones."""
    tmp = f"{folder}-tmp-{name}"
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(_local(tmp)) if f.endswith(".parquet")][0]
    os.makedirs(_local(folder), exist_ok=True)
    target = os.path.join(_local(folder), f"{name}.parquet")
    os.rename(os.path.join(_local(tmp), part), target)
    stamp = time.time() + order
    os.utime(target, (stamp, stamp))


def _ingest(spark, work, **kw):
    source = stream_archive(spark, f"{work}/in", max_files_per_trigger=1)
    return jobs.ingest_topic(spark, source, f"{work}/out", kw.pop("checkpoint", f"{work}/ck"),
                             trigger_seconds=kw.pop("trigger_seconds", 0.5), **kw)


def _table(spark, work):
    return sorted((r.insertId, r.property1) for r in jobs.accepted_table(spark, f"{work}/out").collect())


def test_resume_adds_only_new_messages(spark, scratch):
    _add_batch(spark, f"{scratch}/in", "b0", [_msg(0, i, GOOD.format(i)) for i in range(3)], 0)
    _ingest(spark, scratch)
    assert _table(spark, scratch) == [(f"0-{i}", str(i)) for i in range(3)]
    _add_batch(spark, f"{scratch}/in", "b1", [_msg(0, i, GOOD.format(i)) for i in range(3, 5)]
               + [_msg(0, 4, GOOD.format(4))], 1)
    _ingest(spark, scratch)
    _ingest(spark, scratch)
    assert _table(spark, scratch) == [(f"0-{i}", str(i)) for i in range(5)]


class _Crash:
    def __init__(self, at):
        self.at, self.done = at, False

    def __call__(self, fn):
        def wrapped(df, batch_id):
            fn(df, batch_id)
            if batch_id == self.at and not self.done:
                self.done = True
                raise RuntimeError("made-up crash for the test")
        return wrapped


def test_crash_after_write_replays_without_repeats(spark, scratch):
    for b in range(3):
        _add_batch(spark, f"{scratch}/in", f"b{b}", [_msg(0, b, GOOD.format(b))], b)
    try:
        _ingest(spark, scratch, wrap=_Crash(1))
        raise AssertionError("the injected crash must end the run")
    except Exception as e:
        assert "made-up crash" in str(e)
    _ingest(spark, scratch)
    assert _table(spark, scratch) == [("0-0", "0"), ("0-1", "1"), ("0-2", "2")]
    # A second stream with its own checkpoint keeps the first stream's rows.
    _ingest(spark, scratch, checkpoint=f"{scratch}/ck2")
    assert len(_table(spark, scratch)) == 6


def test_rejects_ledger_metrics_and_all_rejected_batch(spark, scratch):
    _add_batch(spark, f"{scratch}/in", "b0", [_msg(2, 5, GOOD.format("a")), _msg(2, 9, None),
                                              _msg(2, 9, None), _msg(1, 0, "<other/>")], 0)
    _add_batch(spark, f"{scratch}/in", "b1", [_msg(1, 1, "junk")], 1)
    report = _ingest(spark, scratch)
    assert report.stopped_idle and report.triggers == 4
    assert _table(spark, scratch) == [("2-5", "a")]
    rej = {(r.insertId, r.reason) for r in read_output(spark, f"{scratch}/out", "rejects").collect()}
    assert rej == {("2-9", "null_payload"), ("1-0", "bad_xml"), ("1-1", "bad_xml")}
    metrics = {r.batch_id: (r.n_input, r.n_written, r.n_rejected, r.write_seconds is None)
               for r in read_output(spark, f"{scratch}/out", "metrics").collect()}
    assert metrics == {0: (4, 1, 2, False), 1: (1, 0, 1, True)}
    written = {r.batch_id for r in read_output(spark, f"{scratch}/out", "accepted").select("batch_id").collect()}
    assert written == {0}
    ledger = {(r.batch_id, r.partition): (r.from_offset, r.until_offset, r.n_messages)
              for r in read_output(spark, f"{scratch}/out", "ledger").collect()}
    assert ledger == {(0, 2): (5, 10, 2), (0, 1): (0, 1, 1), (1, 1): (1, 2, 1)}


def test_idle_count_resets_on_input():
    # Made-up progress reports; an idle trigger repeats the last batch's id.
    rows = [(0, 3), (0, 0), (1, 2), (1, 0), (1, 0), (2, 9)]
    reports = [{"batchId": b, "timestamp": str(i), "numInputRows": n} for i, (b, n) in enumerate(rows)]
    watch = Watch(idle_triggers=2)
    assert [watch.done(reports[:i]) for i in range(1, 6)] == [False] * 4 + [True]
    assert watch.report.input_rows == [3, 0, 2, 0, 0] and watch.report.batch_ids == [0, 0, 1, 1, 1]
    assert watch.report.triggers == 5 and watch.report.stopped_idle
    bounded = Watch(idle_triggers=2, max_triggers=3)
    assert bounded.done(reports) and bounded.report.triggers == 3 and not bounded.report.stopped_idle


def test_partials_rollup_matches_one_pass(spark):
    from tidemark.streaming import windows
    rows = [("k1", "<exampleXML/>", "t", 0, i, T0 + dt.timedelta(minutes=7 * i), 0) for i in range(20)]
    rows += [("k2", "bad", "t", 1, i, T0 + dt.timedelta(minutes=40 * i), 0) for i in range(5)]
    df = spark.createDataFrame(rows, ENVELOPE)
    whole = windows.session_rollup(windows.session_fragments(df))
    halves = windows.session_rollup(windows.session_fragments(df.where("offset % 2 = 0"))
                                    .unionByName(windows.session_fragments(df.where("offset % 2 = 1"))))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, halves.collect()))
    got = {r.key: r.n_messages for r in whole.collect() if r.key == "k2"}
    assert got == {"k2": 1}
    sessions = sorted((r.key, r.n_messages) for r in whole.collect())
    assert sessions == [("k1", 20)] + [("k2", 1)] * 5
    hourly = windows.hourly_rollup(windows.hourly_partials(df))
    assert hourly.agg(F.sum("n_messages")).first()[0] == 25


def test_output_does_not_depend_on_batching(spark, scratch):
    msgs = [_msg(p, o, GOOD.format(f"{p}.{o}") if o % 3 else "bad") for p in range(3) for o in range(9)]
    msgs += msgs[:4]  # archived copies
    _add_batch(spark, f"{scratch}/one/in", "all", msgs, 0)
    for i in range(3):
        _add_batch(spark, f"{scratch}/three/in", f"b{i}", [m for m in msgs if m[4] // 3 == i], i)
    _ingest(spark, f"{scratch}/one")
    _ingest(spark, f"{scratch}/three")
    assert _table(spark, f"{scratch}/one") == _table(spark, f"{scratch}/three")
    assert len(_table(spark, f"{scratch}/one")) == 18


@pytest.mark.parametrize("chunk", ["1 minute", "10 minutes", "1 day"])
def test_windows_over_the_log_match_sql(spark, data_root, chunk):
    from tests.helpers import duckdb_rows, spark_rows
    from tidemark.plans.tables import table
    from tidemark.streaming import windows
    data_dir = os.path.join(data_root, "sf0.01")
    log = table(spark, data_dir, "topic_log")
    inbound = log.where(F.col("topic") == "xml-inbound")
    sessions = windows.session_rollup(windows.session_fragments(inbound, chunk=chunk))
    assert spark_rows(sessions) == duckdb_rows(data_dir, windows.SESSIONS_SQL)
    if chunk == "1 day":
        sliding = windows.sliding_rollup(windows.sliding_partials(log))
        assert spark_rows(sliding) == duckdb_rows(data_dir, windows.SLIDING_COUNTS_SQL)


def test_idle_from_the_start_stops_on_second_trigger(spark, scratch):
    os.makedirs(_local(f"{scratch}/in"), exist_ok=True)
    report = _ingest(spark, scratch)
    assert report.stopped_idle and report.triggers == 2 and report.input_rows == [0, 0]


def test_failure_message_is_the_batch_error():
    from tidemark.streaming.runner import _cause
    # A made-up traceback text as a failed query reports it.
    text = ("An exception was raised by the Python Proxy. Return Message: Traceback (most recent call last):\n"
            '  File "x.py", line 3, in call\n    raise ValueError(msg)\n'
            "ValueError: rejected payload at t 1-2: bad_xml\n\n\tat py4j.Protocol.getReturnValue\n")
    assert _cause(text) == "ValueError: rejected payload at t 1-2: bad_xml"
    assert _cause("plain failure") == "plain failure"


def test_late_rows_count_in_their_own_window(spark, scratch):
    from tidemark.streaming import windows
    on_time = [("k", GOOD.format(i), "t", 0, i, T0 + dt.timedelta(hours=10, minutes=i), 0) for i in range(5)]
    late = [("k", "bad", "t", 0, 5, T0 + dt.timedelta(hours=1), 0)]  # arrives after newer rows
    first = windows.hourly_partials(spark.createDataFrame(on_time, ENVELOPE))
    second = windows.hourly_partials(spark.createDataFrame(late + late, ENVELOPE))  # with an archived copy
    got = {r.window_start: (r.n_messages, r.n_accepted, r.n_rejected)
           for r in windows.hourly_rollup(first.unionByName(second)).collect()}
    assert got == {T0 + dt.timedelta(hours=10): (5, 5, 0), T0 + dt.timedelta(hours=1): (1, 0, 1)}


def test_session_gap_boundary_and_hot_key(spark):
    from tidemark.streaming import windows
    base = T0 + dt.timedelta(hours=5)
    hot = [("hot", "v", "t", 0, i, base + dt.timedelta(minutes=i), 0) for i in range(600)]
    exact = [("e", "v", "t", 1, 0, base, 0), ("e", "v", "t", 1, 1, base + dt.timedelta(minutes=30), 0)]
    over = [("o", "v", "t", 2, 0, base, 0),
            ("o", "v", "t", 2, 1, base + dt.timedelta(minutes=30, microseconds=1), 0)]
    df = spark.createDataFrame(hot + exact + over, ENVELOPE)
    got = sorted((r.key, r.n_messages) for r in
                 windows.session_rollup(windows.session_fragments(df, chunk="1 minute")).collect())
    assert got == [("e", 2), ("hot", 600), ("o", 1), ("o", 1)]


@pytest.mark.parametrize("failing", ["accepted", "rejects", "ledger", "metrics"])
def test_readers_see_whole_batches_only(spark, scratch, failing):
    class Fails(BatchIngest):
        def save(self, name, df, batch_id, **declared):
            if batch_id == 1 and name == failing:
                raise RuntimeError("made-up crash for the test")
            return super().save(name, df, batch_id, **declared)

    def seen():
        return {name: sorted(r["batch_id"] for r in read_whole_batches(spark, f"{scratch}/out", name).collect())
                for name in ("accepted", "rejects", "ledger", "metrics")}

    for b in range(2):
        _add_batch(spark, f"{scratch}/in", f"b{b}", [_msg(0, 2 * b, GOOD.format(b)), _msg(0, 2 * b + 1, "bad")], b)
    with pytest.raises(Exception, match="made-up crash"):
        _ingest(spark, scratch, writer=Fails)
    assert seen() == dict.fromkeys(("accepted", "rejects", "ledger", "metrics"), [0])
    _ingest(spark, scratch)
    assert seen() == dict.fromkeys(("accepted", "rejects", "ledger", "metrics"), [0, 1])


def test_streams_keep_their_tasks_small(spark, tmp_path):
    name, found = "spark.sql.adaptive.advisoryPartitionSizeInBytes", []
    before = spark.conf.get(name)
    _add_batch(spark, str(tmp_path / "in"), "b0", [_msg(0, 0, GOOD.format("x"))], 0)
    source = stream_archive(spark, str(tmp_path / "in"))
    jobs.drain(source, lambda batch, _: found.append(batch.sparkSession.conf.get(name)), str(tmp_path / "drained"))
    jobs.run_batches(spark, source, lambda batch, _: found.append(batch.sparkSession.conf.get(name)), str(tmp_path / "run"), 0.1)
    assert found == ["8m", "8m"] and spark.conf.get(name) == before
