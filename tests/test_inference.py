"""Record definitions derived from documents, against plain Python."""

import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

from tidemark.operators.inference import infer_fields


def _infer(spark, *documents, **options):
    found = infer_fields(spark.createDataFrame([(d,) for d in documents], "value string"), "r", **options)
    return {r["path"]: tuple(r)[1:] for r in found.collect()}


def test_nesting_repeats_and_rejected_documents(spark):
    found = _infer(spark, "<r><a>1</a><g><n>x</n></g><g><n>y</n><n/></g></r>", "<r><g/><A>1.5</A></r>", "<r/>", None, "", "<r><z>1</z>",
                   "<other><z/></other>", "<r xmlns:p='u'><p:a> 2 </p:a><a>3</a></r>")
    assert found == {"a": ("bigint", 4, 2, 1, 0), "A": ("decimal", 4, 1, 0, 0), "g": ("struct", 4, 2, 1, 0), "g/n": ("string", 3, 2, 1, 0)}


def test_types(spark):
    texts = {"big": ["9223372036854775807", "-5", " 0\n"], "longer": ["9223372036854775808", "1"], "code": ["007", "12"], "plus": ["+1", "2"],
             "flag": ["true", "1"], "day": ["2025-02-28", ""], "no_day": ["2025-02-30", "2025-02-31"], "blank": ["", " \t"],
             "at": ["2026-03-04T05:06:07Z", "2026-03-04T05:06:07.25+01:00"], "local": ["2026-03-04T05:06:07", "x"], "cdata": ["<![CDATA[1]]>2", "&#51;"]}
    documents = ["<r>" + "".join(f"<{n}>{values[i]}</{n}>" for n, values in texts.items()) + "</r>" for i in (0, 1)]
    assert {path: row[0] for path, row in _infer(spark, *documents).items()} == {
        "big": "bigint", "longer": "decimal", "code": "string", "plus": "string", "flag": "boolean", "day": "date", "no_day": "string",
        "blank": "string", "at": "timestamp", "local": "string", "cdata": "bigint"}


def test_a_few_misfits_are_counted(spark):
    assert _infer(spark, "<r>" + "<a>1</a>" * 19 + "<a>n/a</a></r>") == {"a": ("bigint", 1, 1, 1, 1)}
    assert _infer(spark, "<r>" + "<a>1</a>" * 18 + "<a>n/a</a></r>") == {"a": ("string", 1, 1, 1, 0)}
    assert _infer(spark, "<r>" + "<a>1</a>" * 18 + "<a>n/a</a></r>", percent=90) == {"a": ("bigint", 1, 1, 1, 1)}


def test_no_documents(spark):
    assert _infer(spark, None) == {} and _infer(spark, "<r/>") == {}


def _kinds(text):
    """The types that ``text`` is a value of."""
    if re.fullmatch(r"-?(0|[1-9][0-9]*)", text) and -2 ** 63 <= int(text) < 2 ** 63:
        yield "bigint"
    if re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?", text):
        yield "decimal"
    if text in ("true", "false", "1", "0"):
        yield "boolean"
    try:
        if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            dt.date.fromisoformat(text)
            yield "date"
        if re.fullmatch(r"[0-9-]{10}T[0-9:]{8}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})", text):
            dt.datetime.fromisoformat(text)
            yield "timestamp"
    except ValueError:
        pass
