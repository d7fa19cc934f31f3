"""Typed values from the texts of record fields, strict about form and exact in value.

White space around a value is ignored and a blank text gives null; strings keep their
text as it is. A text that doesn't have its type's form, or that the type can't hold
exactly, is a misfit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHITE = " \t\r\n"
_FORMS = {
    T.ByteType: r"[+-]?[0-9]+", T.ShortType: r"[+-]?[0-9]+", T.IntegerType: r"[+-]?[0-9]+", T.LongType: r"[+-]?[0-9]+",
    T.DateType: r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    T.TimestampType: r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})",
    T.BooleanType: "true|false|1|0",
}


def _form(kind: T.DataType) -> str:
    if isinstance(kind, T.DecimalType):  # no more digits than it holds, but for zeros at either end
        return rf"(?=[+-]?[0-9]+(\.[0-9]+)?\z)[+-]?0*[0-9]{{0,{kind.precision - kind.scale}}}(\.[0-9]{{0,{kind.scale}}}0*)?"
    return _FORMS[type(kind)]


def typed(text: Column, kind: T.DataType) -> Column:
    """The value of ``text`` as ``kind``; null for null and blank texts and for misfits."""
    if isinstance(kind, T.StringType):
        return text
    value = F.btrim(text, F.lit(_WHITE))
    return F.when(value.rlike(rf"\A({_form(kind)})\z"), value.try_cast(kind))


def misfit(text: Column, kind: T.DataType) -> Column:
    """Whether ``text`` holds something that is no value of ``kind``; never null."""
    if isinstance(kind, T.StringType):
        return F.lit(False)
    return text.isNotNull() & (F.btrim(text, F.lit(_WHITE)) != "") & typed(text, kind).isNull()


def judged_fields(record: Column, kinds: dict[str, T.DataType]) -> dict[str, Column]:
    """``accepted``, ``reason`` and typed fields of a parsed ``record``, which a misfit in any field rejects as ``'bad_value'``."""
    bad = record["accepted"] & reduce(Column.__or__, (misfit(record[f], k) for f, k in kinds.items()), F.lit(False))
    return {"accepted": record["accepted"] & ~bad, "reason": F.when(bad, F.lit("bad_value")).otherwise(record["reason"]),
            **{f: typed(record[f], k) for f, k in kinds.items()}}
