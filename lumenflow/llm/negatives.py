"""Hard negatives for retrieval training: rows close to an anchor, but with another label.

How close a negative may be depends on the positive it is set against, so each
positive of an anchor opens a window of scores, and the windows overlap. Their
upper limits cut the scores into disjoint slots. Every task keeps the best rows
of each slot, which is all that any window can need from it; the best rows of a
window are then found among those of its own slot and of the slots below it.

Anchors and rows meet in blocks of bounded size, as products of matrices.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenflow.llm.components import checkpointed

SCORES_AT_ONCE = 1 << 21
ANCHORS_IN_A_BLOCK = 50_000
# Scores are whole numbers held as doubles on the way; larger ones end here.
LARGEST = float(1 << 62)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    block_rows: int = 250_000,
) -> DataFrame:
    """For each anchor and each of its positives the best rows of other labels within the positive's window.

    `vectors` has `vec_id`, `embedding` and `label`; rows for which `is_anchor`
    holds are the anchors. A score is the inner product of two vectors whose
    components are first multiplied by `scale` and rounded down. An anchor's
    positives are the `positives` other rows of its label with the highest
    scores. A negative's score must be `low` to `high` percent of the
    positive's; the best `negatives` of them are returned.

    Returns `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`,
    `positive_score` and `negative_score`. Higher scores come first, of equal
    ones the smaller `vec_id`. An anchor without positives gives no row, nor
    does a positive with an empty window, such as one with a negative score.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part. Of rows that share an id the smallest by label
    and vector counts. Shorter vectors are filled up with zeros, other columns
    are ignored, and an empty table gives an empty result. Scores are exact up
    to 2**53.
    """
    rows = checkpointed(_usable(vectors, is_anchor))
    total, anchors = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    # A block of rows grows with the root of their number until it is full, so small tables spread out, too.
    blocks = max(1, math.ceil(math.sqrt(total) / 10), math.ceil(total / block_rows)), max(1, math.ceil(anchors / ANCHORS_IN_A_BLOCK))
    sought = rows.where("anchor").select(F.col("id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor_vector"))

    same = _scored(rows, sought.withColumn("limits", F.array().cast("array<long>")), blocks, scale, positives)
    near = checkpointed(_ranked(same, positives, "anchor_id").select("anchor_id", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))

    # Upper limits of an anchor's windows, highest first, times 100.
    limits = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.col("positive_score") * high), asc=False).alias("limits"))
    other = _ranked(_scored(rows, sought.join(limits, "anchor_id"), blocks, scale, negatives), negatives, "anchor_id", "slot")
    windows = near.withColumnRenamed("rank", "window")
    fits = (F.col("slot") >= F.col("window")) & (100 * F.col("score")).between(low * F.col("positive_score"), high * F.col("positive_score"))
    best = _ranked(other.drop("rank").join(windows, "anchor_id").where(fits), negatives, "anchor_id", "window")
    return best.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _usable(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """One row for each id: `id`, `label`, `vector`, `anchor`."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    one = rows.groupBy("id").agg(F.min(F.struct("label", "embedding", "anchor")).alias("row"))
    return one.select("id", "row.label", F.col("row.embedding").alias("vector"), "row.anchor")


def _ranked(scored: DataFrame, k: int, *group: str) -> DataFrame:
    """The first `k` rows of each group by score, then by id, with their `rank`."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _scored(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], scale: int, k: int) -> DataFrame:
    """From each block of rows the best `k` for each anchor and slot: `anchor_id`, `slot`, `id`, `score`.

    An anchor without limits gets rows of its own label, in slot 0. Others get
    rows of other labels; slot s lies under exactly s of the anchor's limits.
    """

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(name: str, count: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(count)).cast("int")

    left = rows.select("id", "label", "vector", dealt("id", blocks[0]).alias("rows"), every(blocks[1]).alias("anchors"))
    right = anchors.select("anchor_id", "anchor_label", "anchor_vector", "limits", dealt("anchor_id", blocks[1]).alias("anchors"), every(blocks[0]).alias("rows"))

    def score(block: pa.Table, sought: pa.Table) -> pa.Table:
        # A side without rows comes without columns, too.
        found = best_of_block(block, sought, scale, k) if block.num_rows and sought.num_rows else [np.zeros(0)] * 4
        return pa.table([pa.array(c.astype(kind)) for c, kind in zip(found, ("i8", "i4", "i8", "i8"), strict=True)], ["anchor_id", "slot", "id", "score"])

    return left.groupBy("rows", "anchors").cogroup(right.groupBy("rows", "anchors")).applyInArrow(score, "anchor_id long, slot int, id long, score long")


def best_of_block(rows: pa.Table, anchors: pa.Table, scale: int, k: int) -> list[np.ndarray]:
    """Anchor, slot, id and score of the best `k` rows for each anchor and slot, see `_scored`."""
    rows = rows.sort_by("id")  # of equal scores the first column wins
    ids, names = rows["id"].to_numpy(), anchors["anchor_id"].to_numpy()
    labels = pa.concat_arrays([c for side in (rows["label"], anchors["anchor_label"]) for c in side.chunks]).dictionary_encode().indices.to_numpy()
    limits, count = _matrix(anchors["limits"], fill=-np.inf)
    vectors = rows["vector"], anchors["anchor_vector"]
    held, sought = (np.floor(_matrix(v, max(map(_width, vectors)))[0] * scale) for v in vectors)
    found: list[tuple[np.ndarray, ...]] = []
    step = max(1, SCORES_AT_ONCE // max(1, len(ids)))
    for low in range(0, len(names), step):
        part = slice(low, low + step)
        scores = np.clip(sought[part] @ held.T, -LARGEST, LARGEST)
        alike = labels[len(ids) :][part, None] == labels[None, : len(ids)]
        if limits.shape[1]:
            slot = (100 * scores[:, :, None] <= limits[part, None, :]).sum(axis=2)
            slot[alike] = 0
            slots = range(1, int(count.max()) + 1)
        else:
            slot = (alike & (names[part, None] != ids[None, :])) - 1
            slots = range(1)
        for s in slots:
            anchor, row = first_of_each(np.where(slot == s, scores, -np.inf), k)
            found.append((names[part][anchor], np.full(len(row), s), ids[row], scores[anchor, row]))
    return [np.concatenate(column) for column in zip(*found, strict=True)] if found else [np.zeros(0)] * 4


def first_of_each(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the `k` highest scores of each row; of equal ones the first, and none of minus infinity."""
    keep = scores > -np.inf
    if scores.shape[1] > k:
        last = np.partition(scores, -k, axis=1)[:, -k, None]
        above, equal = scores > last, scores == last
        keep &= above | (equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True)))
    return np.nonzero(keep)


def _width(lists: pa.ChunkedArray) -> int:
    return max((int(np.diff(c.offsets).max(initial=0)) for c in lists.chunks), default=0)


def _matrix(lists: pa.ChunkedArray, width: int | None = None, fill: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Lists of numbers as rows of a matrix, filled up to the longest, and the length of each."""
    sizes = np.concatenate([np.diff(c.offsets) for c in lists.chunks] or [np.zeros(0, int)])
    out = np.full((len(sizes), _width(lists) if width is None else width), fill)
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), at] = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in lists.chunks] or [np.zeros(0)])
    return out, sizes
