"""Whole-table reports against plain versions, on the generated tables and on those with nulls and repeated rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lumenflow.llm import licenses, queries
from tests.llm import models


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


def documents(spark, root) -> list:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()


def test_license_labels(spark, root):
    expected = Counter()
    for doc, text in documents(spark, root):
        places = models.phrase_places(text, licenses.PHRASES)
        starts = [k for k, _ in places]
        expected[doc, len(models.plain_words(text)), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))] += 1
    found = queries.license_labels(spark, root).collect()
    assert Counter(tuple(r)[:6] for r in found) == expected
    for row in found:
        assert set(filter(None, row["base_labels"].split(","))) <= set(filter(None, row["labels"].split(",")))
        assert 0 <= row["score"] <= 1


def test_contaminated_documents(spark, root):
    items = spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").dropna(subset=["text"]).collect()
    expected = Counter()
    for doc, text in documents(spark, root):
        words, hit, names = models.contamination(text, items)
        expected[doc, words, hit, len(names), models.sha(",".join(names)), hit > 0 and 20 * hit >= words] += 1
    assert Counter(map(tuple, queries.contaminated_documents(spark, root).collect())) == expected


def test_near_duplicates(spark, root):
    expected = Counter((doc, n, component, doc == component) for doc, n, component in models.near_duplicates(documents(spark, root), 3, 85))
    assert Counter(map(tuple, queries.near_duplicates(spark, root).collect())) == expected


def test_document_secrets(spark, root):
    kinds = ("assign", "access", "hex")
    expected = Counter()
    for doc, text in documents(spark, root):
        spans = models.clear_secrets(text)
        expected[(doc, *(sum(k == kind for _, kind, _ in spans) for k in range(3)), models.sha(",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans)))] += 1
    assert Counter(tuple(r)[:5] for r in queries.document_secrets(spark, root).collect()) == expected


def test_url_verdicts(spark, root):
    expected = Counter()
    for page, url in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url").collect():
        expected[(page, *models.url_rule(url, queries.URL_RULES))] += 1
    found = queries.url_verdicts(spark, root).collect()
    assert Counter(tuple(r)[:4] for r in found) == expected
    assert all(r["verdict"] == queries.URL_RULES.get(r["rule"], r["verdict"]) for r in found)
    assert {r["verdict"] for r in found} == {"allow", "block"}


def test_document_fingerprints(spark, root):
    docs = sorted(((doc, text or "") for doc, text in documents(spark, root)), key=lambda d: (d[0] is None, -(d[0] or 0), d[1].encode()))
    expected = Counter()
    for (doc, text), (_, after) in zip(docs, [*docs[1:], docs[0]], strict=True):
        half = len(text) // 2
        expected[doc, len(text), models.sha(text[: len(text) - half] + after[:half])] += 1
    found = queries.document_fingerprints(spark, root).collect()
    assert Counter((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in found) == expected
    long = [r for r in found if r["n_chars"] > 500]
    assert sum(r["near_edited"] > r["near_next"] for r in long) > 0.95 * len(long)


def test_document_languages(spark, root):
    found = queries.document_languages(spark, root)
    assert found.count() == len(documents(spark, root))
    truth = spark.read.parquet(f"{root}/documents.parquet").where("lang is not null and text is not null").select("doc_id", "lang").dropDuplicates(["doc_id"])
    judged = found.where("held_out and lang_pred != 'und'").join(truth, "doc_id").agg(F.count("*"), F.sum((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert judged[1] >= 0.97 * judged[0]


def test_document_quality(spark, root):
    found = queries.document_quality(spark, root)
    assert found.count() == len(documents(spark, root))
    rows = found.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet").dropna(subset=["quality"]), "doc_id").select("quality", "score", "predicted").collect()
    good, poor = ([r["score"] for r in rows if r["quality"] == k] for k in (1, 0))
    assert sum((g > p) + (g == p) / 2 for g in good for p in poor) >= 0.9 * len(good) * len(poor)


def test_page_texts(spark, root):
    pages = {(r["page_id"], r["html"]) for r in spark.read.parquet(f"{root}/pages.parquet").select("page_id", "html").collect()}
    found = queries.page_texts(spark, root).collect()
    assert len({r["page_id"] for r in found}) == len({p for p, _ in pages})
    assert all(r["n_chars"] == len(r["text"]) and "<" not in r["text"][:1] for r in found)


def test_source_mixture(spark, root):
    rows = queries.source_mixture(spark, root).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(d for d, _ in documents(spark, root))
    owner = {}
    for r in rows:
        assert owner.setdefault(r["slot"], (r["source"], r["block"])) == (r["source"], r["block"])
