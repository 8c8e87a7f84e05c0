"""Mixing sources to target weights with a proportionate-fair schedule.

Each source's documents are packed into blocks of text. Counting from 0, block k
of a source with the share w of all weights may not start before slot k / w and
must be placed by slot (k + 1) / w; serving the earliest deadline first keeps
every source within one block of its share at every point of the mixture.

All blocks are scheduled, with release times and deadlines from the exact
weights. So that the schedule stays small, a large corpus has larger blocks,
not more of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Source = str | None


def exact_shares(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Weights as whole numbers, so that their shares add up to exactly one."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every source needs a positive weight")
    total = sum(weights.values())
    return {source: max(1, round(weight / total * (1 << 62))) for source, weight in weights.items()}


def schedule(shares: Mapping[Source, int], blocks: Mapping[Source, int]) -> dict[Source, list[int]]:
    """The slot of every block: of those released the one with the earliest deadline comes first.

    A source that has run out leaves its slots free, so the others keep their
    relative weights; slots for which nothing is released are passed over.
    """
    total = sum(shares.values())
    names = sorted(blocks, key=lambda source: (source is None, source or ""))
    share = [shares[source] for source in names]
    slots: list[list[int]] = [[] for _ in names]
    waiting = [(0, -(-total // share[k]), k) for k, source in enumerate(names) if blocks[source]]  # release, deadline, source
    heapq.heapify(waiting)
    ready: list[tuple[int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, due, k = heapq.heappop(waiting)
            heapq.heappush(ready, (due, k))
        _, k = heapq.heappop(ready)
        slots[k].append(slot)
        slot += 1
        if (done := len(slots[k])) < blocks[names[k]]:
            heapq.heappush(waiting, (done * total // share[k], -(-(done + 1) * total // share[k]), k))
    return dict(zip(names, slots, strict=True))


def source_sizes(docs: DataFrame) -> dict[Source, tuple[int, int]]:
    """Rows and characters of each source."""
    return {r["source"]: (r["rows"], r["chars"]) for r in docs.groupBy("source").agg(F.count("*").alias("rows"), F.sum(_size()).alias("chars")).collect()}


def tempered_weights(sizes: Mapping[Source, tuple[int, int]], temperature: float = 0.5) -> dict[Source, float]:
    """Weights that raise small sources: each one's characters to the power `temperature`."""
    return {source: float(chars) ** temperature for source, (_, chars) in sizes.items()}


def _size() -> Column:
    """Characters of a document; an empty one takes one, so that it has a place."""
    return F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).cast("long")


def mix_sources(docs: DataFrame, weights: Mapping[Source, float] | None = None, *, block_chars: int = 65_536, blocks: int = 200_000, rows_per_part: int = 2_000) -> DataFrame:
    """Place every document in a mixture in which each `source` keeps to its weight.

    Adds `block` (number of the source's block in which the document starts),
    `slot` (place of that block in the mixture), `place` (characters of the
    block before the document) and `balanced` (no source has run out yet, so
    the weights hold to within a block). Reading by `slot`, `place` gives the
    mixture. All rows stay, once each; after a source has run out the others
    go on at their relative weights. Without `weights`, small sources are
    raised: each weighs the square root of its text. A block has `block_chars`
    characters, or more if the texts would else fill over `blocks` of them.

    Within a source documents come in a fixed random order; a large source is
    ordered in many parts at once, and only the sizes of the parts are summed
    up. A null source is a source like others, null and empty texts take one
    character, and repeated rows follow each other. A source without a weight
    is an error, a weight without documents is ignored. Columns with one of
    the added names are replaced. An empty table gives an empty result.
    """
    docs = docs.drop("block", "slot", "place", "balanced")
    sizes = source_sizes(docs)
    if not sizes:
        return docs.withColumns({"block": F.lit(0).cast("long"), "slot": F.lit(0).cast("long"), "place": F.lit(0).cast("long"), "balanced": F.lit(True)})
    weights = tempered_weights(sizes) if weights is None else {s: w for s, w in weights.items() if s in sizes}
    if missing := [s for s in sizes if s not in weights]:
        raise ValueError(f"sources without a weight: {missing[:10]}")
    shares = exact_shares(weights)
    block_chars = max(block_chars, -(-sum(chars for _, chars in sizes.values()) // blocks))
    counts = {source: -(-chars // block_chars) for source, (_, chars) in sizes.items()}
    slots = schedule(shares, counts)
    # When the first block that a source no longer has would be released.
    balanced_until = min(n * sum(shares.values()) // shares[source] for source, n in counts.items())

    # One row for each source, with the slots of all its blocks.
    rows = [(source, -(-sizes[source][0] // rows_per_part), own) for source, own in slots.items()]
    sources = docs.sparkSession.createDataFrame(rows, "_source string, _parts long, _slots array<long>")
    same_source = F.col("source").eqNullSafe(F.col("_source"))

    draw = F.xxhash64("doc_id", "text")
    dealt = docs.withColumns({"_draw": draw, "_size": _size()}).join(F.broadcast(sources.drop("_slots")), same_source).drop("_source").withColumn("_part", F.pmod("_draw", "_parts"))
    before = Window.partitionBy("_source").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(F.col("source").alias("_source"), F.col("_part").alias("_of")).agg(F.sum("_size").alias("_total"))
    offsets = totals.select("_source", "_of", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("source", "_part").orderBy("_draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.sum("_size").over(inside), F.lit(0))
    placed = dealt.join(offsets, same_source & (F.col("_part") == F.col("_of"))).drop("_source").withColumn("_start", start)
    placed = placed.withColumns({"block": F.floor(F.col("_start") / block_chars), "place": F.col("_start") % block_chars})
    timed = placed.drop("_parts").join(F.broadcast(sources), same_source).withColumn("slot", F.get("_slots", F.col("block").cast("int")))
    return timed.select(*docs.columns, "block", "slot", "place", (F.col("slot") < balanced_until).alias("balanced"))
