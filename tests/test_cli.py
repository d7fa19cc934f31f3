"""The command line: reports and topic jobs."""

import datetime as dt
import json
import os

import pytest

from tidemark.__main__ import main, reports
from tidemark.schemas import ENVELOPE
from tidemark.streaming import jobs


def test_lists_reports(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "partition_offset_gaps" in names and "parse_xml_tolerant" in names
    assert "declared_schema" not in names  # needs a table name, so it is not a report


def test_rejects_unknown_report():
    assert main(["no_such_report", "a", "b"]) == 2


def test_runs_a_report(spark, sf001, scratch):
    assert main(["partition_offset_ranges", sf001, scratch]) == 0
    out = spark.read.parquet(scratch)
    assert out.count() == reports()["partition_offset_ranges"](spark, sf001).count()
    assert os.path.basename(sf001) == "sf0.001"


def test_ingests_an_archived_topic(spark, scratch):
    at = dt.datetime(2026, 3, 1)
    rows = [("k", f"<exampleXML><property1>{i}</property1></exampleXML>", topic, 0, i, at, 0) for topic in ("a", "b") for i in range(4)]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(f"{scratch}/in")
    for _ in range(2):  # the second run finds nothing new
        assert main(["stream", "ingest", "--topic", "a", "--archive", f"{scratch}/in", "--out", f"{scratch}/out", "--checkpoint", f"{scratch}/ck",
                     "--start", "0:1", "--trigger-seconds", "0.5", "--idle-triggers", "1"]) == 0
    assert sorted(r.insertId for r in jobs.accepted_table(spark, f"{scratch}/out").collect()) == ["0-1", "0-2", "0-3"]


class _Report:
    input_rows = [1]


@pytest.mark.parametrize("argv", [["--archive", "a", "--group", "g"], ["--archive", "a", "--start", "latest"], ["--servers", "h", "--store", "s"]])
def test_refuses_options_that_do_not_go_together(argv):
    with pytest.raises(SystemExit):
        main(["stream", "ingest", "--topic", "t", "--out", "o", "--checkpoint", "c", *argv])
