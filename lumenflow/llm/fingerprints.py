"""Order-independent document fingerprints.

Each paragraph is hashed to a wide vector and a document is the sum of its
paragraphs' vectors modulo powers of two. Adding or removing a paragraph adds
or subtracts its vector, and the order of paragraphs does not matter. Eight
64-bit entries identify the multiset of paragraphs. The 128 entries of 32 bits
after them sum a random +1 or -1 for each neighbouring pair of words; the
distance of two such sums estimates how much of their wording two documents
share.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.text import NON_SPACE, map_batches, mix, windows, words

IDENTITY = 8  # entries modulo 2**64
WORDING = 128  # entries modulo 2**32
PAIRS_AT_ONCE = 1 << 14


class Vectors(NamedTuple):
    """One row per text; add or subtract rows to insert or delete paragraphs."""

    identity: np.ndarray
    wording: np.ndarray

    def hex(self) -> list[str]:
        big = np.concatenate([self.identity.astype(">u8").view(np.uint8), self.wording.astype(">u4").view(np.uint8)], axis=1)
        return [row.tobytes().hex() for row in big]


def fingerprint(texts: list[str | None]) -> Vectors:
    """Sum of the paragraph vectors of each text; paragraphs are its lines that aren't blank."""
    paragraphs = [[line for line in re.split(r"[\r\n]+", text or "") if line.strip()] for text in texts]
    flat = pa.array([line for own in paragraphs for line in own], pa.string())
    digests = b"".join(hashlib.blake2b(line.encode("utf-8", "surrogatepass")).digest() for own in paragraphs for line in own)
    each = np.frombuffer(digests, np.uint64).reshape(-1, IDENTITY)
    pairs, first = windows(words(flat, NON_SPACE), 2)
    at = np.r_[0, np.cumsum([len(own) for own in paragraphs])].astype(int)
    identity, wording = np.zeros((len(texts), IDENTITY), np.uint64), np.zeros((len(texts), WORDING), np.uint32)
    for text, (low, high) in enumerate(zip(at[:-1], at[1:], strict=True)):
        identity[text] = each[low:high].sum(axis=0, dtype=np.uint64)
        for start in range(first[low], first[high], PAIRS_AT_ONCE):
            own = pairs[start : min(start + PAIRS_AT_ONCE, first[high])]
            signs = np.unpackbits(np.stack([own, mix(own)], axis=1).view(np.uint8), axis=1)
            wording[text] += 2 * signs.sum(axis=0, dtype=np.uint32) - np.uint32(len(own))
    return Vectors(identity, wording)


def likeness(left: Vectors, right: Vectors) -> np.ndarray:
    """Estimated share of common wording, 0 to 1, row by row; 1 for equal fingerprints."""
    a, b = (v.wording.view(np.int32).astype(float) for v in (left, right))
    sizes = (a**2).sum(axis=1) + (b**2).sum(axis=1)
    shared = 1 - ((a - b) ** 2).sum(axis=1) / np.maximum(sizes, 1e-9)
    same = (left.identity == right.identity).all(axis=1) & (left.wording == right.wording).all(axis=1)
    return np.where(same, 1.0, np.clip(shared, 0, 1))


def fingerprint_texts(docs: DataFrame) -> DataFrame:
    """Add `fingerprint` (hexadecimal) of the whole `text` of each row; null and empty texts give all zeros."""
    docs = docs.drop("fingerprint")

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {name: batch.column(name) for name in batch.schema.names}
        return pa.RecordBatch.from_pydict(columns | {"fingerprint": pa.array(fingerprint(batch.column("text").to_pylist()).hex(), pa.string())})

    return map_batches(docs, add, docs.withColumn("fingerprint", F.lit("")).schema)


def order_ranges(docs: DataFrame, key: str, rows_per_range: int) -> list[tuple[int, int]]:
    """Smallest and largest key of disjoint ranges of about `rows_per_range` rows, in ascending order."""
    keys = docs.select(_sort_key(key).alias("key"))
    ranges = max(1, -(-keys.count() // rows_per_range))
    bounds = keys.repartitionByRange(ranges, "key").groupBy(F.spark_partition_id()).agg(F.min("key"), F.max("key"))
    return sorted((low, high) for _, low, high in bounds.collect())


def _sort_key(key: str):
    return F.coalesce(F.col(key), F.lit(-(1 << 63)))


def _position(value, bounds: list[int]):
    """How many of the ascending bounds are at most `value`: a coarse search, then one in the stretch it names."""
    step = max(1, int(len(bounds) ** 0.5))
    at_most = lambda x: x <= value
    coarse = F.size(F.filter(F.lit(bounds[::step]), at_most))
    stretch = F.slice(F.lit(bounds), (F.greatest(coarse, F.lit(1)) - 1) * step + 1, F.lit(step))
    return (F.greatest(coarse, F.lit(1)) - 1) * step + F.size(F.filter(stretch, at_most))


def compare_with_next(docs: DataFrame, *, rows_per_range: int = 4000) -> DataFrame:
    """Fingerprint each text, its successor and a mixture of both, to see how fingerprints follow edits.

    The successor is the next row in descending `doc_id` (null last; equal ids
    by text; after the last row the first). The edited text replaces the last
    half of a text (rounded down, in code points) by the successor's beginning
    of that length. Returns `doc_id`, `n_chars`, `edited_sha256`,
    `fingerprint`, `edited_fingerprint`, `near_edited` and `near_next`, one row
    for each row of `docs`; null texts count as empty.

    Rows are dealt out by ranges of ids. The first row of each range also goes
    to the end of the range before it, so no range needs another.
    """
    ranges = order_ranges(docs, "doc_id", rows_per_range)
    if not ranges:
        ranges = [(0, 0)]
    key = _sort_key("doc_id")
    own = _position(key, [low for low, _ in ranges]) - 1
    leads = key == F.element_at(F.lit([high for _, high in ranges]), own + 1)
    place = lambda at, guest: F.struct(at.alias("range"), F.lit(guest).alias("guest"))
    before = (own + 1) % len(ranges)  # ranges ascend, rows descend
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(F.when(leads, F.array(place(own, False), place(before, True))).otherwise(F.array(place(own, False)))).alias("at"))
    ordered = dealt.select("doc_id", "text", "at.*").repartition("range").sortWithinPartitions("range", "guest", F.desc_nulls_last("doc_id"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(_compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive in order; each is compared with the row after it, guests only serve as successors."""
    ids, texts, guests = [], [], []
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            ids, texts, guests = ids[-1:] + part.column("doc_id").to_pylist(), texts[-1:] + part.column("text").to_pylist(), guests[-1:] + part.column("guest").to_pylist()
            rows = [k for k in range(len(ids) - 1) if not guests[k]]
            if not rows:
                continue
            edited = [texts[k][: len(texts[k]) - len(texts[k]) // 2] + texts[k + 1][: len(texts[k]) // 2] for k in rows]
            whole, changed = fingerprint(texts), fingerprint(edited)
            mine, following = (Vectors(whole.identity[at], whole.wording[at]) for at in (np.array(rows), np.array(rows) + 1))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([ids[k] for k in rows], batch.schema.field("doc_id").type),
                    "n_chars": pa.array([len(texts[k]) for k in rows], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
                    "fingerprint": pa.array(mine.hex()),
                    "edited_fingerprint": pa.array(changed.hex()),
                    "near_edited": pa.array(likeness(mine, changed)),
                    "near_next": pa.array(likeness(mine, following)),
                }
            )
