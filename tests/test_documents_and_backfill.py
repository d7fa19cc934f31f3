"""Nested documents, a widened record definition and fields added to the loaded table."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.xmlrecord import read_record
from tidemark.operators.documents import load_order_documents
from tidemark.operators.warehouse import whole_number
from tidemark.plans import warehouse_reports
from tidemark.plans.tables import table
from tidemark.schemas import ENVELOPE, WAREHOUSE


def test_order_documents(spark, scratch):
    documents = [
        "<order><o_orderkey>1</o_orderkey><o_orderdate>2026-03-01</o_orderdate><o_orderpriority> a&amp;b </o_orderpriority>"
        "<line><l_linenumber>1</l_linenumber><l_quantity>2.5</l_quantity></line><line><l_returnflag></l_returnflag></line></order>",
        "<order><o_orderkey>2</o_orderkey></order>",
        "<order><o_orderkey>3</o_orderkey><line><l_linenumber>one</l_linenumber></line></order>",
        "<order><line></order>", "", None]
    df = spark.createDataFrame([(d,) for d in documents], "value string")
    got = sorted(map(tuple, load_order_documents(spark, df, scratch).collect()), key=str)
    day = dt.date(2026, 3, 1)
    assert got == [(1, None, day, " a&b ", 1, None, 2.5, None, None), (1, None, day, " a&b ", None, None, None, None, ""),
                   (2,) + (None,) * 8]
    rejects = sorted(map(tuple, spark.read.parquet(f"{scratch}/rejects").collect()), key=str)
    assert rejects == sorted([(documents[2], "bad_value"), *((d, "bad_xml") for d in documents[3:])], key=str)


def _log(spark, data_dir):
    return table(spark, data_dir, "topic_log").dropDuplicates(["topic", "partition", "offset"]).collect()


def test_rejects_judged_again(spark, sf001, scratch):
    expected = []
    for m in _log(spark, sf001):
        if not read_record(m.value)[0]:
            ok, values, _ = read_record(m.value, ("exampleXML", "readingXML"), namespaces=False)
            expected.append((m.topic, m.partition, m.offset, f"{m.partition}-{m.offset}", ok, values.get("property1")))
    for _ in range(2):
        got = warehouse_reports.reprocess_rejects(spark, sf001, out_dir=scratch)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    passed = sum(e[4] for e in expected)
    assert 0 < passed == spark.read.parquet(f"{scratch}/accepted").count()
    assert spark.read.parquet(f"{scratch}/rejects").count() == len(expected) - passed


def test_local_names():
    roots = ("exampleXML", "readingXML")
    for payload, value in [('<a:readingXML xmlns:a="u"><a:property1>1</a:property1></a:readingXML>', "1"),
                           ('<exampleXML xmlns="u"><property1> </property1></exampleXML>', " "), ("<readingXML/>", None)]:
        assert read_record(payload, roots, namespaces=False)[:2] == (True, {"property1": value})
    for payload in ("<readingxml/>", "<readingXML/>x", "<!DOCTYPE a><readingXML/>", "<readingXML>", ""):
        assert not read_record(payload, roots, namespaces=False)[0]


def test_new_fields_are_filled(spark, sf001):
    fields = {}
    for m in _log(spark, sf001):
        ok, values, _ = read_record(m.value, fields=("source", "seq"))
        if ok and m.topic == "xml-inbound":
            fields[f"{m.partition}-{m.offset}"] = (values["source"], values["seq"] and int(values["seq"]))
    rows = table(spark, sf001, "warehouse_rows").select(
        "insert_id", "property1", "ingest_date", "batch_id", "load_id", "loaded_at").collect()
    expected = sorted(((*r, *fields.get(r.insert_id, (None, None))) for r in rows), key=str)
    assert sorted(map(tuple, warehouse_reports.backfill_new_fields(spark, sf001).collect()), key=str) == expected
    assert any(r[-1] for r in expected)


def test_whole_numbers(spark):
    texts = [" +7\n", "-07", "7.0", "", "9223372036854775808", "7 7", "٧", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    assert [r[0] for r in df.select(whole_number(F.col("t"))).collect()] == [7, -7] + [None] * 6


def test_a_reloaded_range_replaces_its_own_rows_only(spark, tmp_path):
    at = dt.datetime(2026, 3, 1)
    log = [("k", f"<exampleXML><property1>{o}</property1></exampleXML>", "xml-inbound", p, o, at, 0)
           for p, o in [(0, 1), (0, 3), (0, 3), (0, 9), (1, 2)]]
    spark.createDataFrame(log, ENVELOPE).write.parquet(f"{tmp_path}/topic_log.parquet")
    loaded = [(i, "old", at.date(), 7, "run", at) for i in ("0-1", "0-1", "0-2", "0-5", "1-2", "00-3", None)]
    spark.createDataFrame(loaded, WAREHOUSE).write.parquet(f"{tmp_path}/warehouse_rows.parquet")
    got = warehouse_reports.backfill_offset_range(spark, str(tmp_path), partition=0, start=0, end=5).collect()
    assert sorted(((r["insert_id"], r["property1"]) for r in got), key=str) == sorted(
        [("0-1", "1"), ("0-3", "3"), ("0-5", "old"), ("1-2", "old"), ("00-3", "old"), (None, "old")], key=str)
