"""Kafka option mapping, start positions on an archive, and resuming from a ledger."""

import json

from pyspark.sql import functions as F
from tidemark.schemas import ENVELOPE
from tidemark.sources.topics import after_ends, end_offsets, from_positions, from_vector, kafka_options


def test_kafka_options():
    latest = kafka_options("t", "b:9092")
    assert latest == {"kafka.bootstrap.servers": "b:9092", "subscribe": "t", "startingOffsets": "latest"}
    group = kafka_options("t", "b:9092", starting="earliest", group_id="xml-count", max_offsets_per_trigger=5)
    assert group["kafka.group.id"] == "xml-count" and group["maxOffsetsPerTrigger"] == "5"
    assigned = kafka_options("t", "b:9092", starting={0: 100, 3: 0}, assign=True)
    assert json.loads(assigned["assign"]) == {"t": [0, 3]}
    assert json.loads(assigned["startingOffsets"]) == {"t": {"0": 100, "3": 0}}
    assert "subscribe" not in assigned


def _log(spark, rows):
    return spark.createDataFrame([(None, "v", "t", p, o, None, 0) for p, o in rows], ENVELOPE)


def test_start_positions_on_an_archive(spark):
    log = _log(spark, [(0, 5), (0, 100), (0, 101), (1, 7), (2, 0), (2, 9), (3, 0)])
    got = sorted((r.partition, r.offset) for r in from_vector(log, "0:100,1:200,3:0").collect())
    assert got == [(0, 100), (0, 101), (3, 0)]
    positions = spark.createDataFrame([("t", 2, 5)], "topic string, partition int, start_offset long")
    assert sorted((r.partition, r.offset) for r in from_positions(log, positions).collect()) == [(2, 9)]
    later = _log(spark, [(0, 101), (0, 102), (1, 8), (4, 1)])
    got = sorted((r.partition, r.offset) for r in after_ends(later, end_offsets(log)).collect())
    assert got == [(0, 102), (1, 8), (4, 1)]


def test_payloads_only(spark):
    from tidemark.operators.messages import payloads
    df = _log(spark, [(0, 1)])
    assert payloads(df).columns == ["value"] and payloads(df).first().value == "v"


def test_qualified_ids_and_plain_append(spark, scratch):
    from tidemark.functions.ids import insert_id, qualified_id
    from tidemark.streaming.sinks import append_batch
    df = _log(spark, [(3, 1042)])
    row = df.select(insert_id(F.col("partition"), F.col("offset")).alias("i"),
                    qualified_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("q")).first()
    assert (row.i, row.q) == ("3-1042", "t/3-1042")
    append_batch(df.select("partition", "offset"), f"{scratch}/t")
    append_batch(df.select("partition", "offset"), f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 2


def test_key_ties_break_by_binary_order(spark):
    from tidemark.operators import topic_log
    rows = [("a", 0, 1), ("B", 0, 2), ("a", 0, 3), ("B", 0, 4), (None, 0, 5), ("a", 0, 1)]
    df = spark.createDataFrame([(k, "v", "t", p, o, None, 0) for k, p, o in rows], ENVELOPE)
    skew = topic_log.key_skew(df).first()
    # Copies of offset 1 count once; 'B' sorts before 'a' in binary order.
    assert (skew.n_messages, skew.n_keys, skew.top_key, skew.top_key_share) == (5, 2, "B", 0.4)
    top = [(r.rank, r.key, r.n_messages) for r in topic_log.top_keys(df, 10).collect()]
    assert top == [(1, "B", 2), (2, "a", 2)]


def test_payload_lengths_count_code_points(spark):
    from tidemark.operators import topic_log
    values = ["東京", "é", "abc", None, "😀😀😀😀"]
    df = spark.createDataFrame([(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)], ENVELOPE)
    row = topic_log.payload_length_quantiles(df).first()
    # Lengths 2, 1, 3, 4 (the null payload is left out): median 2, upper percentiles 4.
    assert (row.n_payloads, row.p50, row.p90, row.p99) == (4, 2, 4, 4)


def test_conform_is_case_sensitive_and_typed(spark):
    from tidemark.operators.shape import conform, field_list_schema
    schema = field_list_schema("[{'name': 'insertId', 'type': 'STRING'}, {'name': 'property1', 'type': 'STRING'}, "
                               "{'name': 'ingest_date', 'type': 'DATE'}]")
    records = spark.createDataFrame([("0-1", "x", "y")], "InsertId string, property1 string, extra string")
    out = conform(records, schema)
    assert out.columns == ["insertId", "property1", "ingest_date"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "string", "date"]
    assert tuple(out.first()) == (None, "x", None)


def test_utc_date_ignores_the_session_time_zone(spark):
    import datetime as dt
    from tidemark.functions.times import utc_date
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("SELECT TIMESTAMP '2026-03-02 01:30:00 UTC' AS ts")
        assert df.select(utc_date(F.col("ts"))).first()[0] == dt.date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
