"""Small helpers shared by the tests."""

import datetime as dt
import math

import duckdb

TABLES = ["topic_log", "xml_files", "offset_commits", "record_schemas", "warehouse_rows"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df):
    return df.columns, sorted((tuple(norm(v) for v in r) for r in df.collect()), key=sort_key)


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], sorted((tuple(norm(v) for v in r) for r in cur.fetchall()),
                                                   key=sort_key)
