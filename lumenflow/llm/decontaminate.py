"""Benchmark decontamination by multi-pattern search over words.

Every run of `window` consecutive words of a benchmark item is a pattern. The
search keeps a shift table over hashed two-word blocks: a cursor looks at the
last block of the window it stands on and jumps as far as no pattern could
end. Where the shift is 0, the block's bucket names the patterns that end
with it, and comparing all their words confirms an occurrence. Many cursors
move at once, each over its own stretch of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.components import checkpointed
from lumenflow.llm.text import Words, counts_per_text, map_batches, mix, words

SHIFT_BITS = 18
STRETCH = 256  # words that one cursor covers
# Benchmark words held by one search step; a larger benchmark takes further steps.
PART_WORDS = 2_000_000


class Patterns(NamedTuple):
    """Patterns of one length, ordered by the hash of their last block."""

    length: int
    shifts: np.ndarray  # by the low bits of a block's hash
    blocks: np.ndarray  # last block of each pattern, sorted
    words: np.ndarray  # patterns x length
    items: list[list[int]]  # positions in the part's list of items


def _block(last: np.ndarray, previous: np.ndarray | None) -> np.ndarray:
    return last if previous is None else mix(previous * np.uint64(3) + last)


def build_patterns(texts: list[str | None], window: int) -> list[Patterns]:
    """One search table for each pattern length; items shorter than the window are one pattern."""
    found = words(pa.array(texts, pa.string()))
    by_length: dict[int, dict[bytes, list[int]]] = {}
    for item, (low, high) in enumerate(zip(found.first[:-1], found.first[1:], strict=True)):
        length = min(window, int(high - low))
        for at in range(low, high - length + 1) if length else ():
            owners = by_length.setdefault(length, {}).setdefault(found.hashes[at : at + length].tobytes(), [])
            if item not in owners[-1:]:
                owners.append(item)
    tables = []
    for length, patterns in sorted(by_length.items()):
        grid = np.frombuffer(b"".join(patterns), np.uint64).reshape(-1, length)
        width = min(2, length)
        shifts = np.full(1 << SHIFT_BITS, length - width + 1, np.int16)
        for end in range(width - 1, length):
            block = _block(grid[:, end], grid[:, end - 1] if width == 2 else None)
            np.minimum.at(shifts, _slot(block), length - 1 - end)
        last = _block(grid[:, -1], grid[:, -2] if width == 2 else None)
        order = np.argsort(last, kind="stable")
        owners = list(patterns.values())
        tables.append(Patterns(length, shifts, last[order], grid[order], [owners[i] for i in order]))
    return tables


def _slot(block: np.ndarray) -> np.ndarray:
    return (block & np.uint64((1 << SHIFT_BITS) - 1)).astype(np.int64)


def search(found: Words, table: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First word and pattern number of every occurrence in the texts."""
    length = table.length
    counts = np.diff(found.first)
    stretches = np.where(counts >= length, -(-(counts - length + 1) // STRETCH), 0)
    start = np.repeat(found.first[:-1], stretches)
    start += STRETCH * (np.arange(len(start)) - np.repeat(np.r_[0, np.cumsum(stretches)[:-1]], stretches))
    last = np.minimum(start + STRETCH, np.repeat(found.first[1:] - length + 1, stretches)) + length - 2
    at = start + length - 1  # the word that would end an occurrence
    hits_at, hits_pattern = [], []
    while len(at):
        block = _block(found.hashes[at], found.hashes[at - 1] if length > 1 else None)
        shift = table.shifts[_slot(block)].astype(np.int64)
        stop = np.flatnonzero(shift == 0)
        if len(stop):
            low = np.searchsorted(table.blocks, block[stop])
            ends = at[stop]
            while len(low):
                same = low < len(table.blocks)
                same[same] = table.blocks[low[same]] == block[stop][same]
                low, ends, stop = low[same], ends[same], stop[same]
                equal = np.ones(len(low), bool)
                for k in range(length):
                    equal &= found.hashes[ends - k] == table.words[low, length - 1 - k]
                hits_at.append(ends[equal] - length + 1)
                hits_pattern.append(low[equal])
                low = low + 1
            shift[shift == 0] = 1
        at = at + shift
        going = at <= last
        at, last = at[going], last[going]
    if not hits_at:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hits_at), np.concatenate(hits_pattern)


def benchmark_parts(benchmark: DataFrame, window: int, part_words: int) -> Iterator[tuple[list[str | None], list[Patterns]]]:
    """Item ids and search tables of the benchmark, in parts of about `part_words` words; at least one part."""
    ids: list[str | None] = []
    texts: list[str] = []
    size = 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").dropna(subset=["text"]).toLocalIterator():
        if size >= part_words:
            yield ids, build_patterns(texts, window)
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += text.count(" ") + 1
    yield ids, build_patterns(texts, window)


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, window: int = 13, one_in: int = 20, part_words: int = PART_WORDS) -> DataFrame:
    """Mark documents that hold passages of benchmark items.

    Words are lower-cased runs of ASCII letters, digits and non-ASCII
    characters. Adds `n_words`, `n_hit` (words inside an occurrence of any
    `window` consecutive item words), `hit_items` (ids of the items that
    occur) and `contaminated` (some words are hit, and at least one in
    `one_in`).

    The benchmark is held in memory in parts of `part_words` words, one at a
    time; each further part is one more pass over the documents, without a
    shuffle, which starts from a checkpoint of the pass before. Null and
    empty texts have no words and are clean; items without text are
    ignored, those without an id are searched but not listed; items with the
    same id count as one; repeated documents are each
    judged. Columns of `docs` with one of the added names are replaced.
    """
    state = docs.drop("n_words", "n_hit", "hit_items", "contaminated", "_hit_bits").withColumns(
        {
            "n_words": F.lit(None).cast("long"),
            "n_hit": F.lit(None).cast("long"),
            "hit_items": F.lit(None).cast("array<string>"),
            "_hit_bits": F.lit(None).cast("binary"),
        }
    )
    for number, (ids, tables) in enumerate(benchmark_parts(benchmark, window, part_words)):
        if number:  # steps of one stage run side by side, each with its part in memory
            state = checkpointed(state)
        state = map_batches(state, _search_step(ids, tables), state.schema)
    return state.drop("_hit_bits").withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def _search_step(ids: list[str | None], tables: list[Patterns]):
    """Add one part's occurrences to what earlier parts found; hit words are kept as one bit for each word."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = words(batch.column("text"))
        edges = np.zeros(len(found.hashes) + 1, np.int32)
        bits, lists = batch.column("_hit_bits").to_pylist(), [set(x or ()) for x in batch.column("hit_items").to_pylist()]
        for table in tables:
            at, pattern = search(found, table)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + table.length, -1)
            owner = np.searchsorted(found.first, at, side="right") - 1
            for text, number in set(zip(owner.tolist(), pattern.tolist(), strict=True)):
                lists[text].update(ids[i] for i in table.items[number] if ids[i] is not None)
        covered = np.cumsum(edges[:-1]) > 0
        hits = counts_per_text(covered, found.first)
        for text in np.flatnonzero((hits > 0) | np.array([x is not None for x in bits], bool)).tolist():
            own = np.packbits(covered[found.first[text] : found.first[text + 1]])
            if bits[text]:
                own |= np.frombuffer(bits[text], np.uint8)
            bits[text], hits[text] = own.tobytes(), np.bitwise_count(own).sum()
        columns = {name: batch.column(name) for name in batch.schema.names}
        columns |= {
            "n_words": pa.array(np.diff(found.first)),
            "n_hit": pa.array(hits),
            "hit_items": pa.array([sorted(x) for x in lists], pa.list_(pa.string())),
            "_hit_bits": pa.array(bits, pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)

    return step
