"""Exact record reader for one XML payload, used on the rows the fast path cannot settle.

A payload is accepted when it is one well-formed XML 1.0 document: an optional
prolog (declaration, comments, processing instructions, white space) but no
document type declaration, exactly one root element with the expected name in
no namespace, and nothing after the root but white space and comments.

Each declared field takes the character content of the root's *last* direct
child of that name: character and entity references decoded, CDATA taken
literally, attributes ignored, white space kept. An empty element gives ''; a
missing one gives None. The names of the root's other direct children are
reported too, so callers can watch for schema drift.

This module is plain Python (the standard expat binding and pandas) so that
it can run inside Arrow-batched pandas UDFs on the executors; it is shipped
to them by value, so executors need nothing installed.
"""

from __future__ import annotations

import xml.parsers.expat as expat

_NS_SEP = "\x01"
_BOM = "﻿"


class _Reject(Exception):
    pass


class _RecordHandler:
    __slots__ = ("roots", "namespaces", "fields", "depth", "seen_root", "after_root",
                 "current", "buffer", "values", "children")

    def __init__(self, root, fields: tuple[str, ...], namespaces: bool = True):
        self.roots = (root,) if isinstance(root, str) else root
        self.namespaces = namespaces
        self.fields = fields
        self.depth = 0
        self.seen_root = False
        self.after_root = False
        self.current = None  # field being captured, while inside it
        self.buffer: list[str] = []
        self.values: dict[str, str] = {}
        self.children: list[str] = []

    def doctype(self, *args):
        raise _Reject("document type declaration")

    def pi(self, target, data):
        if self.after_root:
            raise _Reject("processing instruction after the root")

    def start(self, name, attrs):
        if not self.namespaces:
            name = name.rsplit(":", 1)[-1]
        if self.depth == 0:
            if self.seen_root or name not in self.roots:
                raise _Reject("wrong root")
            self.seen_root = True
        elif self.depth == 1:
            local = name.rsplit(_NS_SEP, 1)[-1]
            if name in self.fields:
                self.current = name
                self.buffer = []
            elif local not in self.children and local not in self.fields:
                self.children.append(local)
        self.depth += 1

    def end(self, name):
        if not self.namespaces:
            name = name.rsplit(":", 1)[-1]
        self.depth -= 1
        if self.depth == 1 and self.current is not None and name == self.current:
            self.values[self.current] = "".join(self.buffer)
            self.current = None
        elif self.depth == 0:
            self.after_root = True

    def chars(self, data):
        if self.current is not None:
            self.buffer.append(data)


class _GroupHandler(_RecordHandler):
    """Also collects the root's repeated children named ``group``, each with fields of its own."""

    def __init__(self, root: str, fields: tuple[str, ...], group: str, group_fields: tuple[str, ...]):
        super().__init__(root, fields)
        self.group = group
        self.group_fields = group_fields
        self.in_group = False
        self.rows: list[dict[str, str]] = []

    def start(self, name, attrs):
        if self.depth == 1:
            self.in_group = name == self.group
            if self.in_group:
                self.rows.append({})
        elif self.depth == 2 and self.in_group and name in self.group_fields:
            self.current = name
            self.buffer = []
        super().start(name, attrs)

    def end(self, name):
        if self.depth == 3 and self.in_group and name == self.current:
            self.rows[-1][name] = "".join(self.buffer)
            self.current = None
        super().end(name)


class _ElementHandler(_RecordHandler):
    """Notes every element: its path below the root, which child of that name it is, and its text if it has no children."""

    def __init__(self, root: str):
        super().__init__(root, ())
        self.open: list[tuple] = []  # path, place, children by name and text so far
        self.elements: list[tuple] = []

    def start(self, name, attrs):
        if not self.open:
            super().start(name, attrs)
            self.open.append(("", 1, {}, []))
            return
        path, _, children, _ = self.open[-1]
        local = name.rsplit(_NS_SEP, 1)[-1]
        children[local] = children.get(local, 0) + 1
        self.open.append((f"{path}/{local}" if path else local, children[local], {}, []))

    def end(self, name):
        path, place, children, text = self.open.pop()
        self.elements.append((path, place, None if children else "".join(text)))
        if not self.open:
            super().end(name)

    def chars(self, data):
        self.open[-1][3].append(data)


def _well_formed(payload, handler: _RecordHandler) -> bool:
    """Run ``handler`` over the payload; False when it is not one document by the rules above."""
    if payload is None or payload.startswith(_BOM):
        return False
    parser = expat.ParserCreate(namespace_separator=_NS_SEP if handler.namespaces else None)
    parser.buffer_text = True
    parser.StartDoctypeDeclHandler = handler.doctype
    parser.ProcessingInstructionHandler = handler.pi
    parser.StartElementHandler = handler.start
    parser.EndElementHandler = handler.end
    parser.CharacterDataHandler = handler.chars
    try:
        parser.Parse(payload, True)
    except (_Reject, expat.ExpatError, ValueError):
        return False
    return handler.seen_root


def read_record(payload, root="exampleXML", fields: tuple[str, ...] = ("property1",), namespaces: bool = True):
    """Return ``(accepted, values, children)`` for one payload.

    ``values`` maps each field to its text or None; ``children`` lists the
    local names of the root's other direct child elements in document order.
    A rejected payload returns ``(False, {}, [])``. ``root`` may be a tuple of allowed
    names. Without ``namespaces`` elements are known by their local names alone.
    """
    handler = _RecordHandler(root, tuple(fields), namespaces)
    if not _well_formed(payload, handler):
        return False, {}, []
    return True, {f: handler.values.get(f) for f in fields}, handler.children


def group_reader(root: str, fields: tuple[str, ...], group: str, group_fields: tuple[str, ...]):
    """A function from a pandas Series of payloads to their root fields and repeated groups.

    The DataFrame has ``accepted``, ``head`` (the root's field texts in order) and ``rows``
    (the same for each ``group`` element); a rejected payload has null for both.
    """
    import pandas as pd

    def read_batch(payloads):
        out = []
        for p in payloads:
            handler = _GroupHandler(root, fields, group, group_fields)
            if _well_formed(p, handler):
                out.append((True, [handler.values.get(f) for f in fields],
                            [[row.get(f) for f in group_fields] for row in handler.rows]))
            else:
                out.append((False, None, None))
        return pd.DataFrame(out, columns=["accepted", "head", "rows"])

    return read_batch


def element_reader(root: str):
    """A function from a pandas Series of payloads to the ``path``, ``place`` and ``text`` of all their elements.

    Each is a list with one entry per element, the root (path ``''``) included; null for a rejected payload.
    """
    import pandas as pd

    def read_batch(payloads):
        out = []
        for p in payloads:
            handler = _ElementHandler(root)
            out.append([list(column) for column in zip(*handler.elements)] if _well_formed(p, handler) else [None] * 3)
        return pd.DataFrame(out, columns=["path", "place", "text"])

    return read_batch


def batch_reader(root, fields: tuple[str, ...], namespaces: bool = True):
    """A function from a pandas Series of payloads to a DataFrame of parse results.

    Null inputs give all-null rows (the caller sends null for payloads it has
    already settled).
    """
    import pandas as pd

    def read_batch(payloads):
        accepted, children = [], []
        values = {f: [] for f in fields}
        for p in payloads:
            if p is None:
                accepted.append(None)
                children.append(None)
                for f in fields:
                    values[f].append(None)
                continue
            ok, vals, kids = read_record(p, root, fields, namespaces)
            accepted.append(ok)
            children.append(kids)
            for f in fields:
                values[f].append(vals.get(f))
        out = {"accepted": accepted}
        out.update(values)
        out["children"] = children
        return pd.DataFrame(out)

    return read_batch


_NAME_START = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ_:")


def reject_cause(payload, root: str = "exampleXML"):
    """Why a payload is not an accepted record, as a short code; None when it is accepted.

    Codes: ``null_payload``, ``empty``, ``byte_order_mark``, ``not_xml``,
    ``dtd``, ``wrong_root``, ``namespaced_root``, ``multiple_roots``,
    ``trailing_content``, ``truncated``, ``mismatched_tag``, ``bad_reference``
    and ``malformed`` for anything else.
    """
    if payload is None:
        return "null_payload"
    if not payload.strip():
        return "empty"
    if payload.startswith(_BOM):
        return "byte_order_mark"
    if not payload.lstrip().startswith("<"):
        return "not_xml"
    handler = _RecordHandler(root, ())
    parser = expat.ParserCreate(namespace_separator=_NS_SEP)
    parser.StartDoctypeDeclHandler = handler.doctype
    parser.ProcessingInstructionHandler = handler.pi
    parser.StartElementHandler = handler.start
    parser.EndElementHandler = handler.end
    try:
        parser.Parse(payload, True)
    except _Reject as r:
        reason = str(r)
        if reason == "wrong root":
            return "namespaced_root" if _root_name(payload, parser) == "ns" else "wrong_root"
        return "dtd" if reason.startswith("document type") else "trailing_content"
    except expat.ExpatError as e:
        message = expat.errors.messages[e.code]
        raw = payload.encode("utf-8")
        rest = raw[parser.ErrorByteIndex:].decode("utf-8", "ignore")
        near = raw[max(0, parser.ErrorByteIndex - 1):parser.ErrorByteIndex + 1]
        if message == expat.errors.XML_ERROR_JUNK_AFTER_DOC_ELEMENT:
            s = rest.lstrip()
            return "multiple_roots" if len(s) > 1 and s[0] == "<" and s[1] in _NAME_START else "trailing_content"
        if message == expat.errors.XML_ERROR_NO_ELEMENTS:
            return "truncated"
        if message == expat.errors.XML_ERROR_TAG_MISMATCH:
            return "mismatched_tag"
        if message == expat.errors.XML_ERROR_UNDEFINED_ENTITY or b"&" in near:
            return "bad_reference"
        return "malformed"
    return None if handler.seen_root else "malformed"


def _root_name(payload, parser):
    # The reader rejected the first element: tell a namespaced root from another name.
    p = expat.ParserCreate(namespace_separator=_NS_SEP)
    names = []

    def start(name, attrs):
        names.append(name)
        raise _Reject("stop")

    p.StartElementHandler = start
    try:
        p.Parse(payload, True)
    except (_Reject, expat.ExpatError):
        pass
    if names and _NS_SEP in names[0]:
        return "ns"
    return names[0] if names else None


def cause_reader(root: str):
    """A function from a pandas Series of payloads to a Series of reject causes."""
    import pandas as pd

    def read_causes(payloads):
        return pd.Series([reject_cause(p, root) for p in payloads], dtype=object)

    return read_causes
