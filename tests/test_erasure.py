"""Erasing message keys from the log, the rejects and the warehouse table."""

import datetime as dt
from collections import Counter

import pytest

from tidemark.operators import compaction, warehouse
from tidemark.operators.erasure import erase_keys
from tidemark.operators.messages import accepted_messages, rejected_messages
from tidemark.schemas import ENVELOPE, WAREHOUSE

AT = dt.datetime(2026, 3, 1, 5)
GOOD = "<exampleXML><property1>v</property1></exampleXML>"
# (key, payload, topic, partition, offset); made up for the test
MESSAGES = [("a", GOOD, "in", 0, 0), ("a", GOOD, "in", 0, 0), ("b", GOOD, "in", 0, 1), (None, GOOD, "in", 0, 2), ("a", "bad", "in", 1, 0),
            ("A", "bad", "in", 1, 1), ("a", GOOD, "retry", 0, 1), ("a", None, "in", 1, 2), ("a ", GOOD, "in", 1, 3)]


@pytest.fixture()
def stored(spark, scratch):
    """The log, and a warehouse table with replayed rows, rows without an id and a date that only erased rows have."""
    log = spark.createDataFrame([(k, v, t, p, o, AT, 0) for k, v, t, p, o in MESSAGES], ENVELOPE)
    for batch, (day, ids) in enumerate([(1, ["0-0", "0-1", None, None]), (1, ["0-0", "0-1", "0-2"]), (2, ["0-0", "1-2"]), (3, ["1-1", "7-7"])]):
        rows = [(i, "v", dt.date(2026, 3, day), 0, "", AT) for i in ids]
        compaction.write_load(spark.createDataFrame(rows, WAREHOUSE), f"{scratch}/table", "run", batch)
    return log, f"{scratch}/table"


def _ids(spark, table):
    return Counter((r["insert_id"], r["ingest_date"].day) for r in compaction.read_table(spark, table).collect())


LEFT = Counter({("0-1", 1): 2, (None, 1): 2, ("0-2", 1): 1, ("1-1", 3): 1, ("7-7", 3): 1})


def _erase(spark, log, table, out, keys=("a", "unknown", "a", None)):
    return erase_keys(spark.createDataFrame([(k,) for k in keys], "key string"), log, rejected_messages(log), table, "in", out)


def test_nothing_of_a_key_remains(spark, scratch, stored):
    log, table = stored
    erased = _erase(spark, log, table, f"{scratch}/out")
    assert sorted(map(tuple, erased.collect())) == [("in", 0, 0), ("in", 1, 0), ("in", 1, 2), ("retry", 0, 1)]
    assert _ids(spark, table) == LEFT
    left = spark.read.parquet(f"{scratch}/out/topic_log")
    assert left.columns == log.columns
    assert Counter(r["key"] for r in left.collect()) == Counter(["b", None, "A", "a "])
    assert [r["insertId"] for r in spark.read.parquet(f"{scratch}/out/rejects").collect()] == ["1-1"]


def test_again_and_loading_again_bring_nothing_back(spark, scratch, stored):
    log, table = stored
    _erase(spark, log, table, f"{scratch}/out")
    live, left = compaction.live_generation(spark, table), spark.read.parquet(f"{scratch}/out/topic_log")
    assert _erase(spark, left, table, f"{scratch}/again").isEmpty()
    assert compaction.live_generation(spark, table) == live and _ids(spark, table) == LEFT
    accepted = accepted_messages(left.where("topic = 'in'"))
    compaction.write_load(warehouse.new_rows(accepted, "later", 0), table, "later", 0)
    assert {i for i, _ in _ids(spark, table)} == {"0-1", "0-2", "1-1", "7-7", "1-3", None}


def test_readers_see_the_old_table_until_the_switch(spark, scratch, stored, monkeypatch):
    log, table = stored
    compaction.compact(spark, table)
    before = _ids(spark, table)
    with monkeypatch.context() as m:
        m.setattr(compaction, "_switch", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            _erase(spark, log, table, f"{scratch}/stopped")
    assert _ids(spark, table) == before
    _erase(spark, log, table, f"{scratch}/out")
    assert _ids(spark, table) == LEFT


def test_a_table_may_lose_all_its_rows(spark, scratch):
    compaction.write_load(spark.createDataFrame([("0-0", "v", AT.date(), 0, "", AT)], WAREHOUSE), scratch, "run", 0)
    gone = spark.createDataFrame([("0-0",)], "insert_id string")
    assert compaction.remove_ids(spark, scratch, gone) == [AT.date()]
    assert compaction.read_table(spark, scratch).isEmpty()
    assert compaction.remove_ids(spark, scratch, gone) == []
