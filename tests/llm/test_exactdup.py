"""Exact duplicates: the registry over several files and runs, clashing digests, odd rows."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql import functions as F

from lumenflow.llm import exactdup, queries
from tests.llm.models import sha

SCHEMA = "doc_id long, text string, digest string, size long, _metadata string"


def grouped(rows: list[tuple]) -> list[tuple]:
    """Plain version: (doc_id, keep_id, group_size) of each row."""
    groups: dict[str, list] = {}
    for doc, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc)
    smallest = {text: min((d for d in docs if d is not None), default=None) for text, docs in groups.items()}
    return sorted(((doc, smallest[text], len(docs)) for text, docs in groups.items() for doc in docs), key=str)


def found(spark, path, registry, digest) -> tuple[list[tuple], int]:
    exactdup.register_texts(spark, path, registry, digest=digest, files_per_batch=2)
    rows = exactdup.find_copies(spark, path, registry, digest=digest).collect()
    return sorted((tuple(r)[:3] for r in rows), key=str), sum(r["kept"] for r in rows)


# With a digest of one byte, many different texts clash.
@pytest.mark.parametrize("digest", [exactdup.sha256, lambda text: F.substring(exactdup.sha256(text), 1, 1)], ids=["sha256", "one byte"])
def test_copies_are_found_however_late_they_arrive(spark, scratch, digest):
    path, registry = (f"{scratch}/{uuid.uuid4().hex}" for _ in range(2))
    first = [(k, f"text \t {k % 150}", "own", 7, "own") for k in range(50, 400)] + [(None, None, "own", 7, "own"), (None, "only here", None, None, None), (1000, "", None, None, None), (1000, "", None, None, None)]
    spark.createDataFrame(first, SCHEMA).repartition(3).write.parquet(path)
    assert found(spark, path, registry, digest) == (grouped(first), len({r[1] for r in grouped(first)}))
    second = [(k, f"text\n{k % 150}", "own", 7, "own") for k in range(50)] + [(500, "x " * 100_000, None, None, None), (499, "x  " * 100_000, None, None, None)]
    spark.createDataFrame(second, SCHEMA).write.mode("append").parquet(path)
    rows, kept = found(spark, path, registry, digest)
    assert rows == grouped(first + second)
    assert kept == len({r[1] for r in rows})


def test_an_empty_table_has_no_copies(spark, scratch):
    path, registry = (f"{scratch}/{uuid.uuid4().hex}" for _ in range(2))
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    assert found(spark, path, registry, exactdup.sha256) == ([], 0)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_exact_copies(spark, data_dir, name):
    docs = spark.read.parquet(f"{data_dir}/{name}/documents.parquet").select("doc_id", "text").collect()
    rows = queries.exact_copies(spark, f"{data_dir}/{name}").collect()
    assert sorted((tuple(r)[:3] for r in rows), key=str) == grouped(docs)
    texts = {doc: sha(re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc, text in docs}
    assert all(r["text_sha256"] == texts[r["doc_id"]] for r in rows if name != "odd")
