"""Vectorised word splitting and hashing over Arrow string columns.

Texts are handled as the UTF-8 bytes Arrow already holds, a few megabytes at a
time, so whole columns are split and hashed without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 18
PART_BYTES = 1 << 22
BLANK = ord(" ")


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_words(seed: int, count: int) -> np.ndarray:
    """The same pseudo-random 64-bit integers in every process."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed * 1_000_003))


def byte_table(separators: str) -> np.ndarray:
    """For each byte its lower-case form, or BLANK for the ASCII characters that separate words."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[[ord(c) for c in separators]] = BLANK
    return table


# Words are runs of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC = byte_table("".join(chr(i) for i in range(128) if not chr(i).isalnum()))
# Words are runs of anything but blanks, tabs and line breaks.
NON_SPACE = byte_table(" \t\n\v\f\r")

_SYMBOLS = random_words(11, 256)
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: list[np.ndarray] = []


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""
    if not _powers or len(_powers[0]) < length:
        size = max(length, SLICE_BYTES + SLICE_BYTES // 4)
        inverse = pow(_BASE, -1, 1 << 64)
        _powers[:] = [np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)], dtype=np.uint64) for b in (_BASE, inverse)]
    return _powers[0], _powers[1]


class Words(NamedTuple):
    """All words of a column: word i of text t stands at first[t] + i."""

    hashes: np.ndarray
    lengths: np.ndarray
    first: np.ndarray  # one entry per text and the total at the end

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and, per text, where it begins (one more entry for the end); a null is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def words(texts: pa.Array, table: np.ndarray = ALPHANUMERIC) -> Words:
    """Split and hash every whole text of a string column; equal words have equal hashes."""
    data, at = raw_bytes(texts)
    breaks = np.zeros(len(data) + 1, bool)
    breaks[at] = True
    hashes, lengths, starts = [], [], []
    low = 0
    while low < len(data):
        high = _cut(data, breaks, table, low + SLICE_BYTES)
        folded = table[data[low:high]]
        inside = folded != BLANK
        edge = breaks[low : high + 1]
        before, after = np.r_[False, inside[:-1]], np.r_[inside[1:], False]
        start = np.flatnonzero(inside & (~before | edge[:-1]))
        end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_SYMBOLS[folded] * up[: high - low], out=sums[1:])
        hashes.append(mix((sums[end] - sums[start]) * down[start]))
        lengths.append((end - start).astype(np.int32))
        starts.append(start + low)
        low = high
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(len(at), np.int64))
    return Words(np.concatenate(hashes), np.concatenate(lengths), np.searchsorted(np.concatenate(starts), at))


def _cut(data: np.ndarray, breaks: np.ndarray, table: np.ndarray, wanted: int) -> int:
    """The first place from `wanted` on that lies between two words."""
    while wanted < len(data):
        stop = min(wanted + 4096, len(data))
        free = np.flatnonzero(breaks[wanted:stop] | (table[data[wanted:stop]] == BLANK))
        if len(free):
            return wanted + int(free[0])
        wanted = stop
    return len(data)


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and per text where its runs begin (one more entry for the end).

    A text of fewer words, but not none, has one run: all of its words.
    """
    count = np.diff(found.first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.r_[0, np.cumsum(runs)]
    at = np.repeat(found.first[:-1] - first[:-1], runs) + np.arange(first[-1])
    length = np.repeat(np.minimum(count, size), runs)
    out = length.astype(np.uint64)
    for k in range(size):
        use = k < length
        if use.all():
            out = mix(out * np.uint64(3) + found.hashes[at + k])
        else:
            out[use] = mix(out[use] * np.uint64(3) + found.hashes[at[use] + k])
    return out, first


def counts_per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of `flags` over each text's stretch first[t]..first[t + 1]."""
    total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
    return total[first[1:]] - total[first[:-1]]


def list_array(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list per text out of flat values."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values, kind))


def map_batches(df: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType | str) -> DataFrame:
    """Apply `transform` to the rows of `df`, a few megabytes at a time; tasks stay independent and nothing is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * PART_BYTES // max(batch.nbytes, PART_BYTES))
            for start in range(0, batch.num_rows, rows):
                yield transform(batch.slice(start, rows))

    return df.mapInArrow(run, schema)
