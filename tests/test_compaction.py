"""Merging small warehouse files: the same rows before, during and after, whatever stops or is repeated."""

import datetime as dt
from collections import Counter

import pytest

from tidemark.operators import compaction
from tidemark.operators.compaction import compact, read_table, superseded, write_load
from tidemark.schemas import WAREHOUSE

DAY = dt.date(2026, 3, 1)


def _rows(spark, ids, day=0):
    at = dt.datetime(2026, 3, 1 + day, 5)
    return spark.createDataFrame([(i, f"v{i}", at.date(), 0, "", at) for i in ids], WAREHOUSE)


def _table(spark, path):
    return Counter((r["insert_id"], r["ingest_date"], r["load_id"], r["batch_id"]) for r in read_table(spark, path).collect())


def _files(spark, path):
    """Files that readers use, by date."""
    live = compaction.live_generation(spark, path)
    merged, fresh = compaction._parts(spark, path, live, WAREHOUSE)
    files = (merged if fresh is None else merged.union(fresh)).select("ingest_date", "_file").distinct().collect()
    return Counter(r["ingest_date"] for r in files)


def _loaded(spark, path):
    for b in range(4):
        write_load(_rows(spark, ["a", None, None, f"b{b}"], day=b // 3), path, "run-0", b)
    return _table(spark, path)


def test_rows_stay_and_files_become_few(spark, scratch):
    rows = _loaded(spark, scratch)
    assert rows.total() == 16
    before = _files(spark, scratch)
    assert compact(spark, scratch) == before
    assert _table(spark, scratch) == rows and _files(spark, scratch) == {DAY: 1, DAY + dt.timedelta(1): 1}
    assert compact(spark, scratch) == {} and _table(spark, scratch) == rows
    write_load(_rows(spark, ["later"], day=1), scratch, "7", 9)  # an id that looks like a number
    rows = _table(spark, scratch)
    assert rows["later", DAY + dt.timedelta(1), "7", 9] == 1 and list(compact(spark, scratch)) == [DAY + dt.timedelta(1)]
    assert _table(spark, scratch) == rows
    assert not any(f"ingest_date={DAY}" in p for p in superseded(spark, scratch) if "/merged/" in p)


def test_a_replayed_batch_replaces_its_merged_rows(spark, scratch):
    rows = _loaded(spark, scratch)
    compact(spark, scratch)
    for _ in range(2):
        write_load(_rows(spark, ["a", None, None, "b1"]), scratch, "run-0", 1)
        assert _table(spark, scratch) == rows
    compact(spark, scratch)
    assert _table(spark, scratch) == rows
    write_load(_rows(spark, ["moved"], day=2), scratch, "run-0", 3)  # the batch held the only rows of its date
    compact(spark, scratch)
    assert {d for _, d, *_ in _table(spark, scratch)} == {DAY, DAY + dt.timedelta(2)}


@pytest.mark.parametrize("size, files", [(1, 3), (10 ** 9, 1)])
def test_files_are_packed_to_size(spark, scratch, size, files):
    _loaded(spark, scratch)
    compact(spark, scratch, file_bytes=size)
    assert _files(spark, scratch)[DAY] <= files


def test_a_crash_at_any_step_changes_nothing(spark, scratch, monkeypatch):
    rows = _loaded(spark, scratch)
    switch = compaction._switch

    def crash(*_):
        raise RuntimeError("made-up crash for the test")

    monkeypatch.setattr(compaction, "_switch", crash)  # all files are merged, but readers don't know yet
    with pytest.raises(RuntimeError):
        compact(spark, scratch)
    assert _table(spark, scratch) == rows
    # The switch itself was cut off: its rows are written, the success mark isn't.
    spark.createDataFrame([(DAY, "1-lost")], "ingest_date date, generation string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/live/1-lost")
    assert _table(spark, scratch) == rows
    monkeypatch.setattr(compaction, "_switch", switch)
    compact(spark, scratch)
    assert _table(spark, scratch) == rows


def test_empty_table(spark, scratch):
    assert read_table(spark, scratch).count() == 0 and compact(spark, scratch) == {} and superseded(spark, scratch) == []
