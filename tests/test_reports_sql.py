"""Batch reports against their reference SQL on DuckDB, on the regular and the odd tables."""

import os

import pytest

from tests.helpers import duckdb_rows, spark_rows
from tidemark.plans import topic_reports


@pytest.mark.parametrize("bucket_size", [7, 1000])
def test_bucketed_windows_match_unbucketed_sql(spark, data_root, bucket_size):
    from tidemark.operators import topic_log
    from tidemark.plans.tables import table
    data_dir = os.path.join(data_root, "sf0.01")
    log = table(spark, data_dir, "topic_log")
    gaps = topic_log.offset_gaps(log, bucket_size=bucket_size)
    assert spark_rows(gaps) == duckdb_rows(data_dir, topic_reports.PARTITION_OFFSET_GAPS_SQL)
    late = topic_log.late_messages(log.where("topic = 'xml-inbound'"), bucket_size=bucket_size).drop("topic")
    assert spark_rows(late) == duckdb_rows(data_dir, topic_reports.LATE_MESSAGES_SQL)
