"""Typed fields, and files of many records read at any division."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.test_streaming import _local
from tidemark.functions.typed import misfit, typed
from tidemark.operators.documents import load_record_files
from tidemark.sources.record_files import scan_records

UTC = dt.timezone.utc
CASES = [
    ("bigint", {"7": 7, " +007\n": 7, "-9223372036854775808": -2 ** 63, "": None, " \t": None},
     ["9223372036854775808", "1.0", "1 2", "n/a", "٣", "1e3", "+", "\x0b1"]),
    ("decimal(12,3)", {"80": Decimal(80), "-0001.5000": Decimal("-1.5"), "999999999.999": Decimal("999999999.999"), "0.000": Decimal(0)},
     ["12,5", "1.2345", "1000000000", ".5", "5.", "", "NaN"][:5] + ["--1", "1.2.3"]),
    ("date", {"2024-02-29": dt.date(2024, 2, 29), " 2021-05-30 ": dt.date(2021, 5, 30)}, ["2025-02-30", "2025-2-3", "2025-02", "20250203"]),
    ("timestamp", {"2026-03-04T05:06:07Z": dt.datetime(2026, 3, 4, 5, 6, 7), "2026-03-04T05:06:07.25-05:30": dt.datetime(2026, 3, 4, 10, 36, 7, 250000)},
     ["2026-03-04T05:06:07", "2026-03-04 05:06:07Z", "2026-03-04T25:06:07Z", "2026-03-04T05:06:07.1234567Z", "2026-03-04"]),
    ("boolean", {"true": True, "0": False, " 1 ": True}, ["yes", "TRUE", "t", "2"]),
    ("string", {" a ": " a ", "": ""}, []),
]


@pytest.mark.parametrize("kind, good, bad", CASES)
def test_typed_values(spark, kind, good, bad):
    kind = T._parse_datatype_string(kind)
    rows = spark.createDataFrame([(x,) for x in [*good, *bad, None]], "x string").select("x", typed(F.col("x"), kind).alias("v"), misfit(F.col("x"), kind).alias("bad"))
    found = {r["x"]: (r["v"], r["bad"]) for r in rows.collect()}
    assert found == {x: (v, False) for x, v in good.items()} | dict.fromkeys(bad, (None, True)) | {None: (None, False)}


# Made-up files: a byte-order mark, look-alike tags, missing ends, cut-off files, empty records and text in several scripts.
FILES = {
    "a b+c%41.xml": "﻿<?xml version='1.0'?>\r\n<recs>\r\n" + "".join(f"<rec><n>{i}</n><t>é東{i}</t></rec>\r\n" for i in range(300)) + "</recs>",
    "odd.xml": "<recs><rec/><rec ><n>1</n></rec>junk<rec><n>2</n><rec><n>x</n></rec><rec\n/></rec><recs><recs/><rec><t>open<recs>more<record>and</recs><rec",
    "end.xml": "<recs><rec><n>5</n></rec><rec>",
    "none.xml": "<recs></recs>",
    "_hidden.xml": "<recs><rec></rec></recs>",
}


def expected():
    out = []
    for name, text in FILES.items():
        starts = [m.start() for m in re.finditer(r"<rec(?=[>/ \t\r\n])", text)]
        for at, following in zip(starts, [*starts[1:], len(text)]):
            body = text[at:following]
            ends = [i + n for i, n in ((body.find("</rec>"), 6), (body.find("</recs>"), 0)) if i >= 0]
            if not name.startswith("_"):
                out.append((name, len(text[:at].encode()), body[:min(ends, default=len(body))]))
    return sorted(out)


@pytest.mark.parametrize("part", ["700", "128m"])
def test_how_files_are_divided_changes_nothing(spark, scratch, part):
    os.makedirs(_local(f"{scratch}/in"))
    for name, text in FILES.items():
        with open(_local(f"{scratch}/in/{name}"), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", part)
    try:
        records = scan_records(spark, f"{scratch}/in", f"{scratch}/pieces", "rec", "recs")
        assert sorted(map(tuple, records.collect())) == expected()
        schema = T.StructType().add("n", T.IntegerType()).add("t", T.StringType())
        loaded = load_record_files(spark, f"{scratch}/in", f"{scratch}/out", "rec", "recs", schema)
        rejects = spark.read.parquet(f"{scratch}/out/rejects").collect()
        assert loaded.count() + len(rejects) == len(expected()) and {r["reason"] for r in rejects} == {"bad_xml", "bad_value"}
        assert loaded.where("path like 'a b%'").agg(F.sum("n")).first()[0] == sum(range(300))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
