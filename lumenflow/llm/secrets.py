"""Secret scanning that links the parts of multipart credentials.

Clear findings (assignments to secret-like names, access identifiers, long
hexadecimal strings) are reported as they stand. Weak candidates, such as a
bare 40-character key, a short password or a user name, are reported only when
an interval join finds all complementary parts near them in the same document:
an access identifier for a key; for a name or a password the other of the two
and an endpoint to log in to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.text import map_batches


class Part(NamedTuple):
    kind: str
    start: int
    end: int


# Clear findings: kind, pattern, and what a match must fulfil.
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CLEAR = ("assign", "access", "hex")

# Parts that say nothing alone.
KEY = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
# A quoted value ends at its quote, any other at a blank, quote, comma or semicolon.
LOGIN = re.compile(
    r"""(?ai:(?:\b(?P<name>user|username|login)|\b(?:pass|pwd)|password|passwd|secret|token|api_?key)["']?\x20{0,8}[:=]\x20{0,8})"""
    r"""(?:"(?P<double>[^"\r\n]{3,}+)"|'(?P<single>[^'\r\n]{3,}+)'|["']?(?P<bare>[^\s"',;]{3,}))"""
)
# A function call is code, not a value.
CALL = re.compile(r"[A-Za-z_][\w.]*\(")
# What takes a login: databases, queues and file servers, and web addresses that name a user.
ENDPOINT = re.compile(r"(?ai:\b(?:s?ftps?|ssh|jdbc:[a-z]{2,20}|postgres|postgresql|mysql|mongodb(?:\+srv)?|rediss?|amqps?)://|\bhttps?://(?=[^\s/@\"'<>]{1,200}@))[^\s\"'<>]{4,}")

# Weak parts -> the parts of which one each must stand near them.
COMPLEMENTS = {"key": ["access"], "name": ["password", "endpoint"], "password": ["name", "endpoint"]}
WEAK = ("key", "login")

# A quick test that every text with any of the parts above passes.
_HINT = r"(?i)passw|secret|token|api_?key|AKIA|[0-9a-f]{16}|(user|username|login|pass|pwd)[\"']? *[:=]"


def find_parts(text: str) -> dict[str, list[Part]]:
    """All parts of one text by kind, each kind from left to right without overlap."""
    parts = {
        "assign": [Part("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12],
        "access": [Part("access", *m.span()) for m in ACCESS.finditer(text)],
        "hex": [Part("hex", *m.span()) for m in HEX.finditer(text)],
    }
    if parts["access"]:
        parts["key"] = [Part("key", *m.span()) for m in KEY.finditer(text)]
    # A value that an assignment covers to its end is no weak part.
    covered = {p.end for p in parts["assign"]}
    parts |= {"name": [], "password": []}
    for m in LOGIN.finditer(text):
        if m.end(m.lastgroup) not in covered and not CALL.match(text, m.start(m.lastgroup)):
            parts["name" if m["name"] else "password"].append(Part("login", *m.span(m.lastgroup)))
    if parts["name"] and (parts["password"] or parts["assign"]):
        parts["endpoint"] = [Part("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    return parts


def link_parts(parts: dict[str, list[Part]], scope: int) -> list[Part]:
    """Interval join: weak parts with each of their complementary parts at most `scope` characters away."""
    # A password that is a clear finding complements a name as well.
    parts = parts | {"password": sorted(parts.get("password", []) + parts["assign"], key=lambda p: p.start)}
    linked = []
    for kind, others in COMPLEMENTS.items():
        weak = [p for p in parts.get(kind, []) if p.kind in WEAK]
        for other in others:
            # Both lists are ordered and free of overlaps: the first anchor that ends late enough decides.
            anchors = parts.get(other, [])
            at = np.searchsorted([a.end for a in anchors], [w.start - scope for w in weak])
            weak = [w for w, k in zip(weak, at, strict=True) if k < len(anchors) and anchors[k].start <= w.end + scope]
        linked += weak
    return sorted(linked, key=lambda p: p.start)


def scan_secrets(docs: DataFrame, *, scope: int = 500) -> DataFrame:
    """Add `secrets` to every row: kind, start and end (code points, end exclusive) of each span in `text`.

    Spans are ordered by start, then clear kinds before linked ones; spans of
    different kinds may overlap. Null and empty texts have none. Every row is
    scanned whole and on its own; a column named `secrets` is replaced.
    """
    docs = docs.drop("secrets")
    kind = "array<struct<kind: string, start: bigint, end: bigint>>"

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = list(_scan(batch.column("text"), scope))
        columns = {name: batch.column(name) for name in batch.schema.names}
        return pa.RecordBatch.from_pydict(columns | {"secrets": pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))})

    return map_batches(docs, scan, docs.withColumn("secrets", F.lit(None).cast(kind)).schema)


def _scan(texts: pa.Array, scope: int) -> Iterator[list[dict]]:
    hopeful = pc.match_substring_regex(texts, _HINT).fill_null(False).to_pylist()
    for text, look in zip(texts, hopeful, strict=True):
        yield _spans(text.as_py(), scope) if look else []


def _spans(text: str, scope: int) -> list[dict]:
    parts = find_parts(text)
    rank = {kind: k for k, kind in enumerate((*CLEAR, *WEAK))}
    found = [p for kind in CLEAR for p in parts[kind]] + link_parts(parts, scope)
    return [p._asdict() for p in sorted(found, key=lambda p: (p.start, rank[p.kind], p.end))]


def redact_secrets(docs: DataFrame, *, scope: int = 500, mask: str = "[REDACTED]") -> DataFrame:
    """Replace every secret span of `text` by `mask` and add `n_secrets`, the number of spans; overlapping spans become one mask.

    Null and empty texts stay as they are. Repeated rows are masked alike, and a column named `n_secrets` is replaced.
    """
    docs = docs.drop("n_secrets")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = list(_scan(batch.column("text"), scope))
        texts = [_masked(text, own, mask) if own else text for text, own in zip(batch.column("text").to_pylist(), spans, strict=True)]
        columns = {name: batch.column(name) for name in batch.schema.names}
        return pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.string()), "n_secrets": pa.array(map(len, spans), pa.int64())})

    return map_batches(docs, cut, docs.withColumn("n_secrets", F.lit(None).cast("long")).schema)


def _masked(text: str, spans: list[dict], mask: str) -> str:
    pieces, done = [], 0
    for span in spans:
        if span["start"] >= done:
            pieces += [text[done : span["start"]], mask]
        done = max(done, span["end"])
    return "".join([*pieces, text[done:]])
