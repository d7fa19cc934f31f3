import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm.warc import archive_pages, chunked, page_archive_audit, read_archives, records_of, unchunked, write_archives


def expected(rows):
    same = defaultdict(list)
    for i, html in rows:
        same[(html or "").encode()].append(i)
    out = []
    for payload, ids in same.items():
        for i in ids:
            revisit = len(payload) >= 1000 and i != max(ids)
            out.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", max(ids) if revisit else None))
    return sorted(out, key=str)


def test_given_pages(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html").collect()]
    assert sorted((tuple(r) for r in page_archive_audit(spark, sf001).collect()), key=str) == expected(rows)


def test_odd_pages(spark, scratch):
    # Made-up pages: record marks inside payloads, characters cut by segment ends, copies and repeated rows.
    rows = [(1, None), (2, ""), (3, "é€\U0001f600" * 40_000), (4, "WARC/1.1\r\nWARC-Type: x\r\n\r\n" * 9000), (5, "c" * 1000), (6, "c" * 1000),
            (7, "d" * 999), (8, "d" * 999), (9, "end WARC/1.1"), (10, "é€\U0001f600" * 40_000), (11, "f" * 200_000), (11, "f" * 200_000)]
    pages = spark.createDataFrame([(i, "http://a/\r\nWARC/1.1\r\n b" if i % 2 else None, h, "x") for i, h in rows],
                                  "page_id long, url string, html string, payload string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    assert sorted((tuple(r) for r in page_archive_audit(spark, scratch).collect()), key=str) == expected(rows)


def test_payloads_come_back_and_damage_is_found(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a", "g" * 5000), (2, "http://b", "short")], "page_id long, url string, html string")
    archive_pages(pages, f"{scratch}/whole")
    got = {r["target_uri"]: bytes(r["payload"]) for r in read_archives(spark, f"{scratch}/whole").collect()}
    assert got == {"http://a": b"g" * 5000, "http://b": b"short"}
    record = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nWARC-Segment-Number: 1\r\nContent-Length: 5\r\n\r\nabcde\r\n"
    spark.createDataFrame([(record,)], "value string").write.option("lineSep", "\r\n").text(f"{scratch}/cut")
    assert [(r["record_id"], r["payload"]) for r in read_archives(spark, f"{scratch}/cut").collect()] == [("urn:a", None)]


def record(version, name, block, kind="response", length=None):
    return (f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Target-URI: <http://a/WARC/1.0>\r\n"
            f"Content-Length: {len(block) if length is None else length}\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_archives_from_elsewhere(spark, scratch):
    """Both versions in one archive, payloads that hold whole records, other record types, and a wrong length."""
    page = b"HTTP/1.1 200 OK\r\nX-Crawler-Transfer-Encoding: chunked\r\n\r\n"  # kept by crawlers, already decoded
    inner = record("1.0", "inner", b"text") * 3 + b"WARC/1.1\r\nWARC/1."
    archive = b"".join([record("1.0", "info", b"software: x\r\n", "warcinfo"), record("1.0", "a", page + b"first"), record("1.1", "b", page + inner),
                        record("1.0", "cut", page, length=len(page) + 7), record("1.0", "huge", page, length=10 ** 15), record("1.1", "c", page)])
    for codec in ("none", "gzip"):
        (spark.createDataFrame([(archive,), (record("1.0", "d", page + b"last"),)], "value binary").coalesce(1)
         .selectExpr("cast(value as string)").write.option("lineSep", "\n").option("compression", codec).text(f"{scratch}/{codec}"))
        got = {r["record_id"]: r["payload"] and bytes(r["payload"]) for r in read_archives(spark, f"{scratch}/{codec}").collect()}
        assert got == {"urn:a": b"first", "urn:b": inner, "urn:cut": None, "urn:huge": None, "urn:c": b"", "urn:d": b"last"}


@given(st.lists(st.lists(st.sampled_from([b"WARC/1.", b"0\r\n", b"\r\n\r\n", b"Content-Length: 3", b"x"]), max_size=8).map(b"".join), max_size=6))
def test_records_end_where_their_length_says(blocks):
    archive = b"".join(record("1.0", i, block) for i, block in enumerate(blocks))
    assert [block for _, block in records_of([*archive.split(b"WARC/1."), None])] == blocks


def test_empty_table(spark, scratch):
    schema = "record_id string, target_uri string, payload binary, payload_digest string, refers_to string"
    write_archives(spark.createDataFrame([], schema), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


@given(st.binary(max_size=200), st.integers(1, 50))
def test_chunks_round_trip(payload, size):
    assert unchunked(chunked(payload, size)) == payload


@pytest.mark.parametrize("body", [b"", b"5\r\nab\r\n0\r\n\r\n", b"zz\r\n", b"2\r\nab"])
def test_broken_chunks(body):
    assert unchunked(body) is None
