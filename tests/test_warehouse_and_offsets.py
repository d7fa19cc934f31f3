"""Warehouse maintenance laws and offset-vector reading, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidemark.operators import warehouse
from tidemark.schemas import WAREHOUSE

T0 = dt.datetime(2026, 3, 1, 0, 0)


def _table(spark, rows):
    return spark.createDataFrame(rows, WAREHOUSE)


def _row(i, p, b=1, load="run-a", at=T0):
    return (i, p, at.date(), b, load, at)


def test_merge_adds_only_new_ids_and_is_idempotent(spark):
    table = _table(spark, [_row("0-1", "a"), _row("0-1", "a"), _row(None, "z"), _row("0-2", "old")])
    acc = spark.createDataFrame([("0-2", "new"), ("0-3", "c")], "insertId string, property1 string")
    rows = warehouse.new_rows(acc, "merge", 0, F.lit(T0 + dt.timedelta(days=1)).cast("timestamp"))
    once = warehouse.merge_new(table, rows)
    twice = warehouse.merge_new(once, rows)
    assert sorted(r.insert_id or "" for r in once.collect()) == ["", "0-1", "0-1", "0-2", "0-3"]
    assert {r.property1 for r in once.where("insert_id = '0-2'").collect()} == {"old"}
    assert once.count() == twice.count()


def test_append_keeps_everything(spark):
    table = _table(spark, [_row("0-1", "a")])
    acc = spark.createDataFrame([("0-1", "b")], "insertId string, property1 string")
    out = warehouse.append(table, warehouse.new_rows(acc, "append", 0))
    assert sorted(r.property1 for r in out.collect()) == ["a", "b"]
    assert all(r.ingest_date == r.loaded_at.date() for r in out.collect())


def test_replace_range_touches_only_the_range(spark):
    table = _table(spark, [_row("0-4", "keep"), _row("0-5", "drop"), _row("0-9", "drop"), _row("0-10", "keep"),
                           _row("1-5", "keep"), _row(None, "keep"), _row("x-5", "keep"), _row("0-5", "drop")])
    acc = spark.createDataFrame([("0-5", "new"), ("0-7", "new")], "insertId string, property1 string")
    out = warehouse.replace_range(table, warehouse.new_rows(acc, "backfill", 0), 0, 5, 10)
    assert sorted((r.insert_id or "", r.property1) for r in out.collect()) == sorted(
        [("0-4", "keep"), ("0-10", "keep"), ("1-5", "keep"), ("", "keep"), ("x-5", "keep"),
         ("0-5", "new"), ("0-7", "new")])


def test_dedupe_picks_least_and_is_idempotent(spark):
    later = T0 + dt.timedelta(hours=1)
    table = _table(spark, [_row("0-1", "b", 2, at=later), _row("0-1", None, 1), _row("0-1", "a", 1),
                           _row(None, "n1"), _row(None, "n1")])
    once = warehouse.dedupe_insert_ids(table)
    assert sorted((r.insert_id or "", r.property1 or "") for r in once.collect()) == [("", "n1"), ("", "n1"), ("0-1", "")]
    assert sorted(map(tuple, warehouse.dedupe_insert_ids(once).collect()), key=str) == sorted(
        map(tuple, once.collect()), key=str)


def test_merge_into_a_table_twice_adds_once(spark, scratch):
    path = f"{scratch}/table"
    warehouse.append_into(path, _table(spark, [_row("0-1", "a"), _row(None, "z")]))
    acc = spark.createDataFrame([("0-1", "b"), ("0-2", "c")], "insertId string, property1 string")
    rows = warehouse.new_rows(acc, "merge", 0)
    assert warehouse.merge_into(spark, path, rows) == 1
    assert warehouse.merge_into(spark, path, rows) == 0
    got = sorted((r.insert_id or "", r.property1) for r in spark.read.parquet(path).collect())
    assert got == [("", "z"), ("0-1", "a"), ("0-2", "c")]
