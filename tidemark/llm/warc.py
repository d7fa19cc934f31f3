"""Write web pages to WARC archives and read them back, joining segmented records.

Long records are split: the first segment names the target, the continuation
records refer to it by its identifier and number themselves, and the last one
gives the total length. The reader groups segments by that identifier, orders
them by number, verifies the length and decodes the chunked transfer framing of
the HTTP response inside. Equal payloads are stored once; the others are revisit
records that refer to the one stored.

Archives are plain Spark text files split at the mark of a record start, so they
can live in any store and many tasks read a large archive. The reader takes
versions 1.0 and 1.1, also mixed. A record ends where its stated length says, so
one whose payload holds the mark, as archives from elsewhere may, is put together
again. Only an uncompressed archive larger than one scan partition can be split
inside such a record, which is then reported as damaged; compressed ones are never
split. The writer breaks its chunks so that no payload shows the mark.
"""

from __future__ import annotations

import re
from itertools import islice
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.session import new_work_dir

_MARK = b"WARC/1."
_START = "WARC/1.1\r\n"
_LONGEST = (1 << 31) - 1  # bytes that one value can hold
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PARSED = ("record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
           "origin string, segment int, total long, block binary")


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """HTTP chunked framing; a chunk also ends inside every ``WARC/`` so that the word never appears whole."""
    out = []
    for part in re.split(rb"(?<=WAR)(?=C/)", payload):
        for at in range(0, len(part), chunk_bytes):
            piece = part[at:at + chunk_bytes]
            out.append(b"%x\r\n%s\r\n" % (len(piece), piece))
    return b"".join(out) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """Undo chunked framing; null if it is broken."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = body[at:end].split(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9a-fA-F]+", size):
            return None
        n, at = int(size, 16), end + 2
        if not n:
            return b"".join(out)
        if body[at + n:at + n + 2] != b"\r\n":
            return None
        out.append(body[at:at + n])
        at += n + 2


def _record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("Content-Length", len(block))] if v is not None)
    return f"{_START}{head}\r\n".encode() + block + b"\r\n"  # the file's line separator adds the second line end


def _records(segment_bytes: int, chunk_bytes: int, date: str):
    def records(batches):
        for b in batches:
            out = []
            for rid, uri, payload, digest, refers in b[["record_id", "target_uri", "payload", "payload_digest", "refers_to"]].itertuples(index=False):
                uri = None if uri is None else quote(uri, safe="!#$%&'()*+,/:;=?@[]~")
                head = [("WARC-Type", "revisit" if refers else "response"), ("WARC-Record-ID", f"<{rid}>"), ("WARC-Date", date),
                        ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response")]
                if refers:
                    out.append(_record([*head, ("WARC-Profile", _PROFILE), ("WARC-Refers-To", f"<{refers}>")], _HTTP + b"\r\n"))
                    continue
                block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload, chunk_bytes)
                if len(block) <= segment_bytes:
                    out.append(_record(head, block))
                    continue
                out.append(_record([*head, ("WARC-Segment-Number", 1)], block[:segment_bytes]))
                for n, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
                    total = len(block) if at + segment_bytes >= len(block) else None
                    out.append(_record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{rid}:{n}>"), ("WARC-Date", date),
                                        ("WARC-Segment-Origin-ID", f"<{rid}>"), ("WARC-Segment-Number", n),
                                        ("WARC-Segment-Total-Length", total)], block[at:at + segment_bytes]))
            yield pd.DataFrame({"value": out})
    return records


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 64 << 10, chunk_bytes: int = 16 << 10,
                   date: str = "2026-03-01T00:00:00Z") -> None:
    """Write ``pages(record_id, target_uri, payload, payload_digest, refers_to)`` as gzipped WARC files.

    Rows with ``refers_to`` become revisit records without a payload.
    """
    (pages.mapInPandas(_records(segment_bytes, chunk_bytes, date), "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path))


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in lines}


def records_of(pieces):
    """Header fields and block of each record, from an archive cut at every record mark.

    ``pieces`` yields what follows each mark, in order, then ``None``. A record takes
    as many pieces as its length asks for. The block is null where no piece ends
    there; reading then goes on at the next mark.
    """
    held, starts = bytearray(), []  # the pieces not yet used, and where they start
    fields, begin = None, 0  # of the record at the first start
    for piece in pieces:
        if piece is not None:
            held += _MARK if starts else b""
            starts.append(len(held))
            held += piece
        while starts:
            if fields is None:
                begin = held.find(b"\r\n\r\n", starts[0]) + 4
                if begin < 4 and piece is not None and re.match(rb"[01]\r\n", held[starts[0]:starts[0] + 3]):
                    break  # the mark stands in a header line
                fields = _fields(bytes(held[starts[0]:begin])) if begin >= 4 else {}
            length = fields.get("content-length", "")
            end = begin + int(length) if length.isdecimal() and len(length) < 11 else _LONGEST
            known = "warc-record-id" in fields and end - begin < _LONGEST
            if known and end > len(held) and piece is not None:
                break
            # The record is whole if only line ends lie between its end and the next mark, or the end of what is held.
            after = next((i for i, at in enumerate(starts) if i and at - len(_MARK) >= end), len(starts))
            gap = held[end:starts[after] - len(_MARK) if after < len(starts) else len(held)]
            whole = known and end <= len(held) and not gap.strip(b"\r\n")
            if "warc-record-id" in fields:
                yield fields, bytes(held[begin:end]) if whole else None
            used = after if whole else 1
            cut = starts[used] if used < len(starts) else len(held)
            del held[:cut]
            starts, fields = [at - cut for at in starts[used:]], None


def _row(fields: dict[str, str], block: bytes | None) -> tuple:
    name = lambda k: fields[k].strip("<>") if k in fields else None
    number = lambda k: int(fields[k]) if fields.get(k, "").isdecimal() else None
    return (name("warc-record-id"), fields.get("warc-type"), name("warc-target-uri"), fields.get("warc-payload-digest"), name("warc-refers-to"),
            name("warc-segment-origin-id") or name("warc-record-id"), number("warc-segment-number"), number("warc-segment-total-length"), block)


def _parse(batches):
    """Records of the archives in one partition, whose pieces come file by file and in order."""
    def pieces():
        last = None
        for b in batches:
            for file, raw in zip(b["file"], b["value"]):
                if last not in (None, file):
                    yield None
                last = file
                yield raw
        yield None

    names = [c.split()[0] for c in _PARSED.split(", ")]
    rows = (_row(*r) for r in records_of(pieces()))
    while some := list(islice(rows, 200)):
        yield pd.DataFrame(some, columns=names).astype({"segment": "Int32", "total": "Int64"})


def _payloads(batches):
    for b in batches:
        payloads = []
        for kind, parts in zip(b["record_type"], b["blocks"]):
            head, _, body = b"".join(() if parts is None else parts).partition(b"\r\n\r\n")
            chunks = re.search(rb"(?im)^transfer-encoding:[^\r\n]*chunked", head)
            payloads.append(None if parts is None or kind == "revisit" else unchunked(body) if chunks else body)
        yield b.drop(columns="blocks").assign(payload=payloads)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit record of the WARC files under ``path``.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``payload_digest``
    (as written), ``refers_to`` and ``payload``, which is null for revisits and for
    damaged records: a missing segment, a wrong length or broken framing. Records
    written more than once with the same identifier come back as often. Records of
    other types, such as requests, are left out.
    """
    raw = spark.read.option("lineSep", _MARK.decode()).text(path).select(
        F.concat_ws(":", "_metadata.file_path", "_metadata.file_block_start").alias("file"), F.col("value").cast("binary"))
    records = raw.mapInPandas(_parse, _PARSED)
    facts = ["record_id", "record_type", "target_uri", "payload_digest", "refers_to"]
    first = F.col("segment") == 1
    # Repeated records bring equal segments: one of each number is joined, and the result repeated.
    joined = (records.where("segment is not null").groupBy("origin", "segment")
              .agg(*(F.min(c).alias(c) for c in [*facts, "total", "block"]), F.count("*").alias("copies"))
              .groupBy("origin").agg(
                  *(F.min(F.when(first, F.col(c))).alias(c) for c in facts), F.max("total").alias("total"), F.max("segment").alias("last"),
                  F.count("block").alias("found"), F.max(F.when(first, F.col("copies"))).alias("copies"),
                  F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"))
              .where("record_id is not null")
              .withColumn("length", F.expr("aggregate(parts, 0L, (n, p) -> n + octet_length(p.block))"))
              .withColumn("blocks", F.when((F.col("last") == F.col("found")) & (F.col("length") == F.col("total")), F.col("parts.block")))
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    whole = (records.where("segment is null").select(*facts, F.when(F.col("block").isNotNull(), F.array("block")).alias("blocks"))
             .union(joined.select(*facts, "blocks")).where("record_type in ('response', 'revisit')"))
    return whole.mapInPandas(_payloads, ", ".join(f"{c} string" for c in facts) + ", payload binary")


def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least_bytes: int = 1000) -> None:
    """Archive web pages; of equal payloads of at least ``least_bytes``, only the largest id's is stored.

    Null pages count as empty. Rows without an id are stored as responses of
    their own. Other columns are not read.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    stored_ids = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("payload_digest")
                  .agg(F.max("id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(":"), F.col("payload_digest"))
    write_archives(rows.join(stored_ids, "payload_digest", "left").select(
        name("id").alias("record_id"), "target_uri", "payload", "payload_digest",
        F.when(F.col("stored_id") != F.col("id"), name("stored_id")).alias("refers_to")), path)


def page_archive_audit(spark, data_dir: str) -> DataFrame:
    """Archive all web pages, read the archives back and report what each page's record holds."""
    path = f"{new_work_dir(spark, 'archives')}/warc"
    archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    page = lambda c: F.split_part(F.col(c), F.lit(":"), F.lit(3)).cast("long")
    records = stored(read_archives(spark, path).select(
        "record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest")), "archive-records")
    responses = records.where("record_type = 'response'")
    sources = responses.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(sources, "refers_to", "left")
    return responses.unionByName(revisits).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
