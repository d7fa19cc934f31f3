"""Shaping records for a declared output table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How a declared field list reads: a list of {'name', 'type'} objects written
# like JSON with single quotes.
_FIELD_LIST = T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                        T.StructField("type", T.StringType())]))


def declared_fields(schemas: DataFrame) -> DataFrame:
    """One row per declared column: ``table_name``, 1-based ``position``, ``name``, ``type``."""
    parsed = schemas.select("table_name", F.from_json(
        "field_list", _FIELD_LIST, {"allowSingleQuotes": "true", "mode": "FAILFAST"}).alias("fields"))
    return parsed.select("table_name", F.posexplode("fields").alias("pos", "f")).select(
        "table_name", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.name").alias("name"), F.col("f.type").alias("type"))


def field_list_schema(field_list: str) -> T.StructType:
    """A ``StructType`` from one declared field list (a short parameter, read on the driver)."""
    fields = json.loads(field_list.replace("'", '"'))
    return T.StructType([T.StructField(f["name"], T._parse_datatype_string(f["type"].lower()))
                         for f in fields])


def conform(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the declared columns in declared order, cast to their types.

    A declared column takes the record column of the same name (exact,
    case-sensitive); one the records lack is a typed null.
    """
    have = set(records.columns)
    return records.select(*[
        (F.col(f"`{f.name}`").cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


def to_json_rows(records: DataFrame, fields=("property1", "insertId")) -> DataFrame:
    """Add ``json``: one JSON object per record with the given members, nulls written explicitly."""
    return records.withColumn("json", F.to_json(F.struct(*[F.col(f) for f in fields]),
                                                {"ignoreNullFields": "false"}))
