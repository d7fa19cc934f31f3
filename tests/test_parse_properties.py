"""Generated payloads: the JVM fast tier and the exact reader never disagree."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.functions.xml import with_record
from tidemark.functions.xmlrecord import read_record

# Fragments that payloads are built from; all made up for the test.
_PIECES = list("ab 7\t\n\r&<>]\"'é東\x01") + ["&amp;", "&lt;", "]]>", "&#13;"]
_TEXT = st.lists(st.sampled_from(_PIECES), max_size=12).map("".join)
_WS = st.sampled_from(["", " ", "\n  ", "\r\n", "\t"])
_ROOT = st.sampled_from(["exampleXML", "exampleXML", "exampleXML", "other", "exampleXml"])


@st.composite
def payloads(draw):
    root = draw(_ROOT)
    body = draw(st.sampled_from(["text", "empty", "selfclose", "cdata", "none", "two"]))
    t = draw(_TEXT)
    inner = {
        "text": f"<property1>{t}</property1>",
        "empty": "<property1></property1>",
        "selfclose": "<property1/>",
        "cdata": f"<property1><![CDATA[{t}]]></property1>",
        "none": "",
        "two": f"<property1>x</property1><property1>{t}</property1>",
    }[body]
    head = draw(st.sampled_from(["", "<?xml version=\"1.0\"?>", "﻿", "<!-- c -->"]))
    tail = draw(st.sampled_from(["", "\n", "junk", "<!-- c -->", f"<{root}/>"]))
    ws = draw(_WS)
    return f"{head}{ws}<{root}>{ws}{inner}{ws}</{root}>{tail}"


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads(), min_size=1, max_size=40))
def test_fast_tier_agrees_with_reader(spark, batch):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(batch)], "i int, value string")
    got = {r.i: (r.accepted, r.property1) for r in with_record(df).select("i", "record.*").collect()}
    for i, p in enumerate(batch):
        ok, vals, _ = read_record(p)
        assert got[i] == (ok, vals.get("property1") if ok else None), repr(p)
