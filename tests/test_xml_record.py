"""The record rules, on hand-made payloads, through both parse tiers."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions.xml import render_record, root_tag, with_record
from tidemark.functions.xmlrecord import read_record

R = "exampleXML"

# (payload, accepted, property1); every payload is made up for the test.
CASES = [
    ("<exampleXML><property1>1</property1></exampleXML>", True, "1"),
    ("<exampleXML>\n  <property1>1</property1>\n</exampleXML>\n", True, "1"),
    ("<exampleXML/>", True, None),
    ("<exampleXML></exampleXML>", True, None),
    ("<exampleXML><property1/></exampleXML>", True, ""),
    ("<exampleXML><property1></property1></exampleXML>", True, ""),
    ("<exampleXML><property1> a </property1></exampleXML>", True, " a "),
    ("<exampleXML><property1>\t\n a \n</property1></exampleXML>", True, "\t\n a \n"),
    ("<exampleXML><property1>   </property1></exampleXML>", True, "   "),
    ("<exampleXML><property1>007</property1></exampleXML>", True, "007"),
    ("<exampleXML><property1>a</property1><property1>b</property1></exampleXML>", True, "b"),
    ("<exampleXML><z>9</z><property1>a</property1></exampleXML>", True, "a"),
    ('<exampleXML><property1 k="1">a</property1></exampleXML>', True, "a"),
    ('<exampleXML version="2"><property1>a</property1></exampleXML>', True, "a"),
    ("<exampleXML><property1>a&amp;&lt;&#233;&#x1F600;</property1></exampleXML>", True, "a&<é😀"),
    ("<exampleXML><property1>&quot;&apos;&gt;</property1></exampleXML>", True, "\"'>"),
    ("<exampleXML><property1><![CDATA[a<b]]></property1></exampleXML>", True, "a<b"),
    ("<exampleXML><property1>x<![CDATA[&]]>y</property1></exampleXML>", True, "x&y"),
    ('<?xml version="1.0"?><!-- c --><exampleXML><property1>a</property1></exampleXML>', True, "a"),
    ("<exampleXML><property1>a</property1></exampleXML><!-- after -->\n", True, "a"),
    ("<exampleXML><property1>a\r\nb</property1></exampleXML>", True, "a\nb"),
    ("<exampleXML><property1>a&#13;b</property1></exampleXML>", True, "a\rb"),
    ('<exampleXML xmlns=""><property1>a</property1></exampleXML>', True, "a"),
    ("<exampleXML><property1>" + "x" * 20000 + "</property1></exampleXML>", True, "x" * 20000),
    ("<other><property1>a</property1></other>", False, None),
    ("<exampleXml><property1>a</property1></exampleXml>", False, None),
    ('<exampleXML xmlns="urn:x"><property1>a</property1></exampleXML>', False, None),
    ('<n:exampleXML xmlns:n="urn:x"><property1>a</property1></n:exampleXML>', False, None),
    ("<exampleXML><property1>a</property1></exampleXML>junk", False, None),
    ("<exampleXML><property1>a</property1></exampleXML>\n--end of record--", False, None),
    ("<exampleXML><property1>a</property1></exampleXML><exampleXML/>", False, None),
    ("<exampleXML><property1>a</property1>", False, None),
    ("<exampleXML><property1>a</q></exampleXML>", False, None),
    ("<exampleXML><property1>a&b</property1></exampleXML>", False, None),
    ("<exampleXML><property1>a]]>b</property1></exampleXML>", False, None),
    ('<!DOCTYPE exampleXML [<!ENTITY e "v">]><exampleXML><property1>&e;</property1></exampleXML>', False, None),
    ("<!DOCTYPE exampleXML><exampleXML><property1>a</property1></exampleXML>", False, None),
    ("<exampleXML><property1>&e;</property1></exampleXML>", False, None),
    ("﻿<exampleXML><property1>a</property1></exampleXML>", False, None),
    ("junk", False, None),
    ("", False, None),
    ("   ", False, None),
    ("null", False, None),
    ('{"property1": "1"}', False, None),
]


@pytest.mark.parametrize("payload,accepted,value", CASES)
def test_reader(payload, accepted, value):
    ok, vals, _ = read_record(payload, R, ("property1",))
    assert ok == accepted
    assert (vals.get("property1") if ok else None) == value


def test_spark_parse_matches_cases(spark):
    rows = [(i, p) for i, (p, _, _) in enumerate(CASES)] + [(len(CASES), None)]
    df = spark.createDataFrame(rows, "i int, value string")
    out = {r.i: r for r in with_record(df).select("i", "record.*").collect()}
    for i, (_, accepted, value) in enumerate(CASES):
        assert out[i].accepted == accepted, CASES[i][0]
        assert (out[i].property1 if accepted else None) == value, CASES[i][0]
        assert out[i].reason == (None if accepted else "bad_xml")
    null_row = out[len(CASES)]
    assert null_row.accepted is False and null_row.reason == "null_payload"


def test_children_reported(spark):
    df = spark.createDataFrame(
        [("<exampleXML><source>a</source><property1>b</property1><seq>1</seq><seq>2</seq></exampleXML>",)],
        "value string")
    assert with_record(df).select("record.children").first()[0] == ["source", "seq"]


def test_root_tag(spark):
    df = spark.createDataFrame([("<?xml version='1.0'?><!-- c --><a:b x='1'>",), ("<r/>",), ("no tag",),
                                (None,), ("</x><y>",), ("< z>",)], "value string")
    got = [r[0] for r in df.select(root_tag(F.col("value"))).collect()]
    assert got == ["a:b", "r", None, None, "y", ""]


def test_render_round_trip(spark):
    values = ["a&b<c>", "  padded\t", "line\r\nbreak", "", None, "Ελλάδα 東京", "]]>"]
    df = spark.createDataFrame([(v,) for v in values], "v string").withColumn("xml", render_record(F.col("v")))
    back = with_record(df, payload="xml", out="r").select("v", "r.accepted", "r.property1").collect()
    for row in back:
        assert row.accepted
        assert row.property1 == row.v


def test_several_fields_and_another_root(spark):
    # Made-up records with two fields under a different root.
    rows = [("<reading><a>1</a><b> x </b><c/></reading>",), ("<reading><b>2</b></reading>",),
            ("<exampleXML><a>1</a></exampleXML>",), ("<reading/>",)]
    df = spark.createDataFrame(rows, "value string")
    got = [tuple(r) for r in with_record(df, root="reading", fields=("a", "b"))
           .select("record.accepted", "record.a", "record.b", "record.children").collect()]
    assert got == [(True, "1", " x ", ["c"]), (True, None, "2", []), (False, None, None, []),
                   (True, None, None, [])]


def test_strict_mode_over_the_cases(spark):
    from tidemark.operators.messages import require_accepted
    good = [(i, p) for i, (p, ok, _) in enumerate(CASES) if ok]
    df = spark.createDataFrame(good, "i int, value string")
    assert require_accepted(with_record(df), "payload", F.col("i")).count() == len(good)
    for i, (p, ok, _) in enumerate(CASES):
        if ok:
            continue
        bad = spark.createDataFrame([(i, p)], "i int, value string")
        with pytest.raises(Exception, match=f"rejected payload {i}"):
            require_accepted(with_record(bad), "payload", F.col("i")).count()
