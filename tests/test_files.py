"""Whole-file scans on a directory written here: exact text, hidden and empty files."""

import os

import pytest
from tidemark.sources.files import empty_files, scan_whole_files


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def _local(uri):
    return uri[len("file:"):] if uri.startswith("file:") else uri


def test_many_small_files_are_read_by_few_tasks(spark, scratch):
    """However many small files there are, a load runs and writes one part per core."""
    from tidemark.streaming import jobs
    from tidemark.streaming.ingest import read_output
    cores = spark.sparkContext.defaultParallelism
    n = 40 * cores
    rows = spark.range(0, n, 1, n).selectExpr("concat('<exampleXML><property1>', id, '</property1></exampleXML>') as value")
    rows.write.text(f"{scratch}/tree")
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    jobs.ingest_files(spark, f"{scratch}/tree", f"{scratch}/out", f"{scratch}/checkpoint")
    accepted = read_output(spark, f"{scratch}/out", "accepted")
    assert accepted.select("property1").distinct().count() == n
    assert len(accepted.inputFiles()) <= cores
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before


def test_a_task_reads_many_small_files(spark, scratch):
    import os
    from tidemark.sources import files
    root = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    os.makedirs(f"{root}/many")
    n = 40 * 4 * spark.sparkContext.defaultParallelism
    for i in range(n):
        with open(f"{root}/many/{i}.xml", "w") as fh:
            fh.write(str(i))
    found = files.scan_whole_files(spark, f"{scratch}/many")
    assert sorted(int(r["value"]) for r in found.collect()) == list(range(n))
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    with files.many_small_files(spark):
        assert int(spark.conf.get(name)) == 4 * spark.sparkContext.defaultParallelism < int(before)
    assert spark.conf.get(name) == before


def test_large_listings_are_fetched_as_one_text(spark, tmp_path, monkeypatch):
    for name, text in (("a +%20é.xml", "x"), ("b +%20é.xml", ""), ("c.xml", "")):
        (tmp_path / name).write_text(text)
    monkeypatch.setattr(type(spark.range(1)), "inputFiles", lambda files: pytest.fail("a call for each path"))
    assert {r["path"] for r in empty_files(spark, str(tmp_path)).collect()} == {"b +%20é.xml", "c.xml"}
