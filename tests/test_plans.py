"""Physical plan properties: Python only where XML is read, once; filters and pruning at the scan."""

import re

import pytest

from tidemark.plans import topic_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(topic_reports.property_value_counts(spark, sf001))
    scan = re.search(r"FileScan parquet \[([^\]]*)\].*?PushedFilters: \[([^\]]*)\]", plan)
    assert "EqualTo(topic,xml-inbound)" in scan.group(2)
    assert set(re.sub(r"#\d+L?", "", scan.group(1)).split(",")) == {"value", "topic", "partition", "offset"}


def test_vector_start_is_an_in_filter_at_the_scan(spark, sf001):
    plan = _plan(topic_reports.topic_from_offsets(spark, sf001))
    pushed = re.search(r"PushedFilters: \[([^\n]*)", plan).group(1)
    assert "EqualTo(topic,xml-inbound)" in pushed and "In(partit" in pushed
    assert "Exchange" not in plan and "Join" not in plan
