"""Whole-table reports of the text operators, each taking (spark, root)."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.llm import decontaminate, exactdup, extraction, fingerprints, language, licenses, mixing, neardup, quality, secrets, urls
from lumenflow.session import state_root
from lumenflow.sources.tables import read_table, table_path

# Explicit decisions for hosts and paths; the longest that fits wins.
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = language.fit_language_model(docs.where(~held_out()))
    return language.identify_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document: how many, where, and which licences they name."""
    found = licenses.scan_licenses(read_table(spark, root, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(exact, lambda s: s["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _names(exact).alias("base_labels"),
        _names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )


def _names(spans: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, root, "labels").where(~held_out()))
    return quality.score_quality(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract_text(read_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a mixture that raises small sources."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "source", "slot", "place", "block", "balanced")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep every page by its url; pages labelled toxic or of low quality count against their hosts."""
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    outcomes = read_table(spark, root, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    judged = urls.filter_urls(read_table(spark, root, "pages").select("page_id", "url"), outcomes, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return neardup.find_near_duplicates(read_table(spark, root, "documents"), shingle=3, threshold=85)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is found in benchmark items."""
    found = decontaminate.find_contamination(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    items = F.sha2(F.array_join("hit_items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the clear kinds and the places of all."""
    found = secrets.scan_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    clear = F.filter("secrets", lambda s: s["kind"].isin(*secrets.CLEAR))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *[count(kind) for kind in secrets.CLEAR], F.sha2(places(clear), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, and how alike they are."""
    return fingerprints.compare_with_next(read_table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of all with the same text, and how many there are; the registry starts empty."""
    path, registry = table_path(root, "documents"), f"{state_root(spark)}/texts-{uuid.uuid4().hex}"
    exactdup.register_texts(spark, path, registry)
    found = exactdup.find_copies(spark, path, registry)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def held_out() -> Column:
    """One document in five, by a checksum of its id; models learn from the others."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
