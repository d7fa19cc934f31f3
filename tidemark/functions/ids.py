"""Message ids made from a message's log position."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def insert_id(partition: Column, offset: Column) -> Column:
    """``'<partition>-<offset>'`` in plain decimal, e.g. ``'3-1042'``.

    It uses the real partition and offset, so gaps in offsets show as gaps in
    ids. Unique within one topic only.
    """
    return F.concat_ws("-", partition.cast("string"), offset.cast("string"))


def qualified_id(topic: Column, partition: Column, offset: Column) -> Column:
    """An id unique across topics: ``'<topic>/<partition>-<offset>'``."""
    return F.concat(topic, F.lit("/"), insert_id(partition, offset))


_ID_FORM = r"^(0|[1-9][0-9]*)-(0|[1-9][0-9]*)\z"


def id_partition(insert_id_col: Column) -> Column:
    """Partition named by an id of the form ``'p-o'`` in plain decimals; null for any other form."""
    return F.when(insert_id_col.rlike(_ID_FORM),
                  F.regexp_extract(insert_id_col, _ID_FORM, 1).try_cast("int"))


def id_offset(insert_id_col: Column) -> Column:
    """Offset named by an id of the form ``'p-o'``; null for any other form."""
    return F.when(insert_id_col.rlike(_ID_FORM),
                  F.regexp_extract(insert_id_col, _ID_FORM, 2).try_cast("bigint"))
