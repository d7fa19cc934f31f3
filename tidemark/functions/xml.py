"""Column functions that turn XML payloads into records.

``with_record`` is the one parse used everywhere. It runs in two tiers:

* a JVM-side tier (one regular expression, inside whole-stage codegen) that
  settles the common shape exactly: optional white space, the root and one
  field element holding plain text;
* an Arrow-batched pandas UDF that runs the exact expat reader
  (:mod:`tidemark.functions.xmlrecord`) on every other payload.

Only the payloads the first tier cannot settle are shipped to Python: the UDF
receives null for all others. The UDF is marked non-deterministic so that
Catalyst never copies it into a pushed-down filter and parses a payload twice;
apply source filters *before* parsing so they still reach the scan.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import xmlrecord

# Ship the reader to executors inside the UDF itself.
cloudpickle.register_pickle_by_value(xmlrecord)

# XML white space, and the characters plain text may hold without escaping
# (no markup, no references, no ']' and no carriage return, which the parser
# would normalise, and none of the control characters XML forbids).
_WS = r"[ \t\r\n]*"
_PLAIN_CHAR = r"[^<&\]\r\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
# Marks a payload the fast tier settled; it cannot start a well-formed document.
_MARK = "\u0001"


def _slow_type(fields) -> T.StructType:
    return T.StructType(
        [T.StructField("accepted", T.BooleanType(), True)]
        + [T.StructField(f, T.StringType(), True) for f in fields]
        + [T.StructField("children", T.ArrayType(T.StringType(), False), True)]
    )


def _slow_tier(root: str, fields: tuple[str, ...]):
    """Pandas UDF running the exact reader on payloads the fast tier left open."""
    return F.pandas_udf(xmlrecord.batch_reader(root, fields), _slow_type(fields)).asNondeterministic()


def _fast_form(root: str, field: str) -> str:
    """The common shape: optional white space, the root, one field element of plain text."""
    r, f = re.escape(root), re.escape(field)
    return f"^{_WS}<{r}>{_WS}<{f}>({_PLAIN_CHAR}*+)</{f}>{_WS}</{r}>{_WS}\\z"


def with_record(df: DataFrame, payload: str = "value", out: str = "record",
                root: str = "exampleXML", fields=("property1",)) -> DataFrame:
    """Add column ``out``: ``struct<accepted, reason, <fields>, children>`` parsed from ``payload``.

    ``reason`` is null for accepted payloads, ``'null_payload'`` for a null
    payload and ``'bad_xml'`` for anything else that is rejected. ``children``
    lists the root's other direct child element names (empty on the fast tier,
    where there are none).

    The fast tier is one ``regexp_replace`` pass that both recognises the
    common shape and extracts its text (prefixed with a marker character);
    it is kept as a column so the regular expression runs once per row. The
    exact reader then runs once per payload the fast tier did not settle.
    """
    fields = tuple(fields)
    p = F.col(payload)
    fast_col, exact_col = f"__{out}_fast", f"__{out}_exact"
    fast = F.regexp_replace(p, _fast_form(root, fields[0]), _MARK + "$1") if fields else F.lit(None).cast("string")
    staged = df.withColumn(fast_col, fast)
    settled = F.coalesce(F.col(fast_col).startswith(_MARK) & ~p.startswith(_MARK), F.lit(False))
    staged = staged.withColumn(exact_col, _slow_tier(root, fields)(F.when(p.isNotNull() & ~settled, p)))
    slow = F.col(exact_col)
    slow_ok = F.coalesce(slow["accepted"], F.lit(False))
    no_children = F.array().cast(T.ArrayType(T.StringType(), False))
    cols = [
        F.when(p.isNull(), F.lit(False)).when(settled, F.lit(True)).otherwise(slow_ok).alias("accepted"),
        F.when(p.isNull(), F.lit("null_payload"))
        .when(settled | slow_ok, F.lit(None).cast("string"))
        .otherwise(F.lit("bad_xml")).alias("reason"),
    ]
    for f in fields:
        # The common shape holds the first field alone.
        text = F.substring(F.col(fast_col), 2, 1 << 30) if f == fields[0] else F.lit(None).cast("string")
        cols.append(F.when(settled, text).otherwise(slow[f]).alias(f))
    cols.append(F.when(p.isNull() | settled, no_children)
                .otherwise(F.coalesce(slow["children"], no_children)).alias("children"))
    return staged.withColumn(out, F.struct(*cols)).drop(fast_col, exact_col)


def any_namespace_record(payload: Column, roots, fields=("property1",)) -> Column:
    """``struct<accepted, <fields>, children>`` of a payload whose root may have any of the names ``roots``.

    Elements are known by their local names; prefixes and namespaces are ignored. All
    other rules are those of :func:`with_record`. Always runs the exact reader; a null
    payload gives nulls.
    """
    reader = xmlrecord.batch_reader(tuple(roots), tuple(fields), namespaces=False)
    return F.pandas_udf(reader, _slow_type(fields)).asNondeterministic()(payload)


def reject_cause(payload: Column, root: str = "exampleXML") -> Column:
    """Why a payload is rejected, as a short code (see :func:`tidemark.functions.xmlrecord.reject_cause`).

    Runs the exact reader in an Arrow-batched pandas UDF; apply it to rejected
    rows only.
    """
    return F.pandas_udf(xmlrecord.cause_reader(root), T.StringType())(payload)


def root_tag(payload: Column) -> Column:
    """Name in the payload's first start tag, or null when there is none.

    The first ``<`` followed by a character other than ``?``, ``!`` or ``/``
    opens the tag; the name runs to the next white space, ``/`` or ``>``.
    """
    tag = F.regexp_substr(payload, F.lit(r"<[^?!/][^ \t\r\n/>]*"))
    first = F.substring(tag, 2, 1)
    # A '<' followed by white space or '>' opens a tag with an empty name.
    return F.when(tag.isNull(), F.lit(None).cast("string")).when(
        F.regexp_like(first, F.lit(r"[ \t\r\n>]")), F.lit("")).otherwise(F.substring(tag, 2, 1 << 30))


def with_groups(df: DataFrame, head: T.StructType, group: str, rows: T.StructType, root: str,
                payload: str = "value") -> DataFrame:
    """Add ``reason``, ``head`` (struct) and ``rows`` (array of structs) read from nested documents.

    ``head`` declares the root's own fields and ``rows`` those of its repeated child
    ``group``; all are typed. ``reason`` is null for an accepted document, ``'bad_xml'``
    for a malformed one and ``'bad_value'`` where a text does not fit its declared type.
    """
    texts = T.ArrayType(T.StringType())
    read = F.pandas_udf(
        xmlrecord.group_reader(root, tuple(head.fieldNames()), group, tuple(rows.fieldNames())),
        T.StructType().add("accepted", T.BooleanType()).add("head", texts).add("rows", T.ArrayType(texts))
    ).asNondeterministic()
    document = df.withColumn("__document", read(F.col(payload)))

    def typed(values, schema):
        return F.struct(*[values[i].try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])

    def misfits(values, schema):
        checks = [values[i].isNotNull() & values[i].try_cast(f.dataType).isNull() for i, f in enumerate(schema.fields)]
        return reduce(Column.__or__, checks)

    own, repeated = F.col("__document.head"), F.col("__document.rows")
    reason = F.when(~F.col("__document.accepted"), "bad_xml").when(
        misfits(own, head) | F.exists(repeated, lambda r: misfits(r, rows)), "bad_value")
    return document.withColumns({"reason": reason, "head": typed(own, head),
                                 "rows": F.transform(repeated, lambda r: typed(r, rows))}).drop("__document")


def with_elements(df: DataFrame, root: str, payload: str = "value") -> DataFrame:
    """One row per element of every accepted payload: ``path``, ``place`` and ``text``.

    ``path`` joins the local names below the root by ``/`` (the root's own is empty), ``place`` counts the
    parent's children of that name from 1, and ``text`` is null for an element with children.
    """
    kind = "path array<string>, place array<int>, text array<string>"
    read = F.pandas_udf(xmlrecord.element_reader(root), kind).asNondeterministic()
    found = df.select(read(F.col(payload)).alias("found"))
    return found.select(F.inline(F.arrays_zip("found.path", "found.place", "found.text"))).toDF("path", "place", "text")


def element(name: str, value: Column) -> Column:
    """``value`` as the text of an XML element, or null when it is null."""
    return F.concat(F.lit(f"<{name}>"), escaped(value), F.lit(f"</{name}>"))


def escaped(value: Column) -> Column:
    """``value`` as XML text; carriage returns become references, which line-end normalisation keeps."""
    for char, ref in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;")]:
        value = F.replace(value, F.lit(char), F.lit(ref))
    return value


def render_record(value: Column, root: str = "exampleXML", field: str = "property1") -> Column:
    """Render one string field as an XML record, escaped as XML requires; a null value omits the element."""
    return F.when(value.isNull(), F.lit(f"<{root}/>")).otherwise(
        F.concat(F.lit(f"<{root}>"), element(field, value), F.lit(f"</{root}>")))
