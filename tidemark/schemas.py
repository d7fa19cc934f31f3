"""Schemas shared by sources, operators and sinks."""

from pyspark.sql import types as T

# A topic message as Spark's Kafka source delivers it (key and value cast to
# strings), plus the timestamp type. Archived messages use the same columns.
ENVELOPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

POSITION = ["topic", "partition", "offset"]

REJECTS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("insertId", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

LEDGER = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
    T.StructField("n_messages", T.LongType()),
])

METRICS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("n_input", T.LongType()),
    T.StructField("n_parsed", T.LongType()),
    T.StructField("n_written", T.LongType()),
    T.StructField("n_rejected", T.LongType()),
    T.StructField("write_seconds", T.DoubleType()),
])

WAREHOUSE = T.StructType([
    T.StructField("insert_id", T.StringType()),
    T.StructField("property1", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

WHOLE_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("value", T.StringType()),
])
