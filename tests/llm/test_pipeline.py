"""Each stage of the corpus pipeline on small rows with columns named like those the operators use."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

OWN = {"word_length": "own", "score": "own", "predicted": "own", "n_words": "own", "n_secrets": "own", "slot": "own", "text_sha256": None}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} string" for name in OWN)
WORDS = [f"word{k}" for k in range(400)]


def prose(seed: int, length: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(length))


@pytest.fixture
def root(spark, tmp_path) -> str:
    spark.createDataFrame([(k, int(k < 30), 0) for k in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(100, 20)), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def documents(spark, texts: dict[int, str | None]):
    rows = [(doc, text, "en", f"s{doc % 2}", len(text or ""), *OWN.values()) for doc, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def applied(spark, root, stage, texts: dict[int, str | None]) -> dict[int, str | None]:
    """Texts that the stage keeps; all other columns must be as before."""
    docs = documents(spark, texts)
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, root)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all(r[name] == value for r in rows for name, value in OWN.items())
    assert all(r["n_chars"] == len(r["text"] or "") for r in rows)
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_poor_documents_go(spark, root):
    texts = {k: prose(k) if k < 30 else "$$ 0 ## " * 20 for k in range(60)} | {70: prose(70), 71: "$$ 0 ## " * 20}
    assert set(applied(spark, root, "quality", texts)) == {*range(30), 70}


def test_one_of_near_copies_stays(spark, root):
    texts = {5: prose(1), 3: prose(1) + " end", 8: prose(2), 9: None, 10: ""}
    assert set(applied(spark, root, "near_duplicates", texts)) == {3, 8, 9, 10}


def test_benchmark_passages_go(spark, root):
    texts = {1: prose(1, 100) + " " + prose(100, 20), 2: prose(2), 3: None}
    assert set(applied(spark, root, "decontamination", texts)) == {2, 3}


def test_secrets_are_masked(spark, root):
    # A made-up credential.
    texts = {1: "a token = 0123456789abcdef0123 b", 2: prose(2), 3: None}
    assert applied(spark, root, "secrets", texts) == texts | {1: "a [REDACTED] b"}


def test_every_document_gets_a_place(spark, root):
    docs = documents(spark, {k: prose(k) if k else None for k in range(20)}).drop("slot")
    mixed = corpus_pipeline.mix(spark, docs, root)
    assert mixed.columns == [*docs.columns, *corpus_pipeline.ADDED]
    assert sorted(r["doc_id"] for r in mixed.collect()) == list(range(20))


def test_taken_column_names_are_an_error_before_the_first_stage(spark, root):
    documents(spark, {1: "a"}).write.parquet(f"{root}/documents.parquet")
    with pytest.raises(ValueError, match="slot"):
        corpus_pipeline.run(spark, root)
