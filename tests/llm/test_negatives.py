"""Hard negatives against a plain version: ties, overlapping windows, many blocks, odd rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from lumenflow.llm.negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, anchor string, rank string"


def plain(rows: list[tuple], every: int, low: int = 30, high: int = 90) -> list[tuple]:
    usable = {}
    for vec, values, label, *_ in sorted((r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0], str(r[2]), r[1]), reverse=True):
        usable[vec] = ([math.floor(256 * x) for x in values], label)
    out = []
    for anchor in (a for a in usable if a % every == 0):
        score = {v: sum(a * b for a, b in zip(usable[anchor][0], values, strict=False)) for v, (values, _) in usable.items()}
        ranked = sorted(score, key=lambda v: (-score[v], v))
        for positive in [v for v in ranked if v != anchor and usable[v][1] == usable[anchor][1]][:5]:
            best = [v for v in ranked if usable[v][1] != usable[anchor][1] and low * score[positive] <= 100 * score[v] <= high * score[positive]][:10]
            out += [(anchor, positive, k, v, score[positive], score[v]) for k, v in enumerate(best, 1)]
    return sorted(out)


def mined(spark, rows: list[tuple], every: int, **options) -> list[tuple]:
    return sorted(map(tuple, mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0, **options).collect()))


@pytest.mark.parametrize("block_rows", [40, 250_000])
def test_like_one_anchor_at_a_time(spark, block_rows):
    draw = random.Random(5)
    # Few different components, so that many scores tie; a third of the rows are the same vector.
    rows = [(k, [1.0, 0.5, 0.25, 0.0] if k % 3 == 0 else [draw.choice((0.0, 0.25, 0.5, 1.0, -0.5)) for _ in range(4)], draw.randrange(4), "s", "a", "r") for k in range(400)]
    expected = plain(rows, 20)
    assert len(expected) > 200
    assert mined(spark, rows, 20, block_rows=block_rows) == expected


def test_odd_rows(spark):
    own = ("s", "a", "r")
    rows = [
        (0, [1.0, 1.0], 1, *own), (0, [1.0, 1.0], 1, *own), (0, [2.0, 1.0], 1, *own), (10, [1.0, 1.0], 2, *own),
        (1, [1.0, 1.0], 1, *own), (2, [0.5, 0.5, 3.0], 2, *own), (3, [0.5], 3, *own), (4, [], 3, *own),
        (None, [1.0, 1.0], 2, *own), (5, None, 2, *own), (6, [0.5, None], 2, *own), (7, [0.5, math.nan], 2, *own), (8, [0.5, math.inf], 2, *own), (9, [0.5, 0.5], None, *own),
    ]
    assert mined(spark, rows, 10) == plain(rows, 10) != []
    assert mined(spark, [], 10) == []
