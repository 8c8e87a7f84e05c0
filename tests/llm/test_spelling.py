"""Spelling variants against a plain version: every kind of difference, crowded halves, chains of forms, odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lumenflow.llm.spelling import document_words, group_variants
from tests.llm.models import UPPER


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain(counts: dict[str, int]) -> list[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_apart(v, w)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return sorted(((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()), key=str)


def grouped(spark, counts: list[tuple], **options) -> list[tuple]:
    return sorted(map(tuple, group_variants(spark.createDataFrame(counts, "word string, n long, form string, root string"), **options).collect()), key=str)


@pytest.mark.parametrize("block_words", [7, 20_000])
def test_like_comparing_all_words(spark, block_words):
    draw = random.Random(2)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(5, 10))) for _ in range(500)}
    # Many words share their first half.
    words |= {"common" + "".join(draw.choice("xyz") for _ in range(draw.randrange(4, 7))) for _ in range(150)}
    counts = {w: 5 ** draw.randrange(6) + draw.randrange(3) for w in words}
    expected = plain(counts)
    assert any(r[1] and r[1] != r[2] for r in expected)
    assert grouped(spark, [(w, n, "f", "r") for w, n in counts.items()], block_words=block_words) == expected


def test_odd_rows(spark):
    assert grouped(spark, []) == []
    long = "x" * 3_000
    rows = [(None, 9, None, None), ("", 9, None, None), ("letter", None, None, None), ("letter", 3, None, None), ("letter", 2, None, None), ("lettter", 99, None, None), (long, 5, None, None), (long[1:], 50, None, None)]
    assert grouped(spark, rows) == plain({"letter": 5, "lettter": 99, long: 5, long[1:]: 50})


def test_words_of_each_document(spark):
    texts = [(1, "Élan ÉLAN élan"), (1, "Élan ÉLAN élan"), (2, None), (3, ""), (4, "Don't x9y Œuvre naïve ÿÀ. \x00 áb"), (None, "word " * 50_000 + "Word")]
    expected = Counter()
    for doc, text in texts:
        own = Counter(w.translate(UPPER) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
        expected.update((doc, w, n) for w, n in own.items())
    rows = document_words(spark.createDataFrame([(*t, "w") for t in texts], "doc_id long, text string, word string"))
    assert Counter(map(tuple, rows.collect())) == expected
