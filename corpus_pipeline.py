"""From raw documents to a training mixture, one operator after the other.

run(spark, root) drops documents of low quality, keeps one document of each
group of near copies, drops documents that hold benchmark items, masks secrets
and places what is left in a mixture of its sources. Each stage is written as
Parquet and read again, so a lost executor or a failed stage costs no more
than that stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.llm.decontaminate import find_contamination
from lumenflow.llm.mixing import mix_sources
from lumenflow.llm.neardup import drop_near_duplicates
from lumenflow.llm.quality import fit_quality_model, score_quality
from lumenflow.llm.secrets import redact_secrets
from lumenflow.session import state_root
from lumenflow.sources.tables import read_table


# Columns that the last stage adds; documents may not have them already.
ADDED = ("block", "slot", "place", "balanced")


def beside_other_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a stage to `doc_id` and `text` alone and give the rows it keeps all columns of `docs`.

    The other columns travel in one that no operator knows, so none of them is
    lost or replaced, whatever their names.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    if not others:
        return stage(docs).select("doc_id", "text")
    kept = stage(docs.select("doc_id", "text", F.struct(*others).alias("_other_columns")))
    return kept.select(*[F.col("_other_columns")[c].alias(c) if c in others else F.col(c) for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the `labels` table, rejects.

    Null and empty texts are judged by their statistics, which are all 0, and
    repeated rows alike. Without labels every document stays.
    """
    model = fit_quality_model(docs.select("doc_id", "text"), read_table(spark, root, "labels"))
    return beside_other_columns(docs, lambda own: score_quality(own, model).where(F.col("predicted") == 1))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Of repeated rows one stays. Documents without words, null ones included,
    are like no other and all stay.
    """
    return beside_other_columns(docs, lambda own: drop_near_duplicates(own, shingle=5, threshold=80))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in items of the `benchmark` table.

    Null and empty texts are clean; repeated rows are judged alike.
    """
    return beside_other_columns(docs, lambda own: find_contamination(own, read_table(spark, root, "benchmark")).where(~F.col("contaminated")))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask secrets in the texts; `n_chars` follows where a text has changed. All rows stay, null and empty texts as they are."""
    masked = beside_other_columns(docs.withColumn("_before", F.xxhash64("text")), redact_secrets)
    if "n_chars" in docs.columns:
        changed = F.xxhash64("text") != F.col("_before")
        masked = masked.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return masked.select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document in a mixture that raises small sources.

    All rows stay. Null sources are a source of their own, and null and empty
    texts take up one character.
    """
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("mixture", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the `documents` table.

    Results of the stages stay in a new folder under the session's checkpoint
    folder, one Parquet table for each stage, for inspection. Other columns of
    `documents` are kept as they are; one named like a column that the mixture
    adds is an error before the first stage.
    """
    folder = f"{state_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    if taken := {c for c in docs.columns if c.lower() in ADDED}:
        raise ValueError(f"the mixture adds columns that documents already have: {', '.join(sorted(taken))}")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
