"""Dataset catalog views: summaries, search and access ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.functions.text import contains_ignore_case
from lumenflow.operators.positions import global_position


def catalog_summary(datasets: DataFrame) -> DataFrame:
    """Entries per type (and overall, type NULL), distinct owners and distinct tags.

    ``datasets`` has ``name, description, type, source, owner, tags array<string>``.
    A rollup over type gives the per-type rows and the total in one pass.
    """
    tagged = datasets.select("type", "owner", "name", F.explode_outer("tags").alias("tag"))
    return tagged.rollup("type").agg(
        F.count_distinct("name").alias("entries"),
        F.count_distinct("owner").alias("owners"),
        F.count_distinct("tag").alias("tags"),
    )


def search_datasets(datasets: DataFrame, term: str) -> DataFrame:
    """Entries whose name, description or any tag contains ``term``, ignoring case.

    A literal substring test (no wildcards); an empty term matches every entry.
    """
    if term == "":
        return datasets
    hit = (
        F.coalesce(contains_ignore_case("name", term), F.lit(False))
        | F.coalesce(contains_ignore_case("description", term), F.lit(False))
        | F.coalesce(F.exists("tags", lambda t: contains_ignore_case(t, term)), F.lit(False))
    )
    return datasets.where(hit)


def popular_datasets(accesses: DataFrame, k: int) -> DataFrame:
    """The ``k`` most accessed datasets of an access log (``dataset`` column).

    Ties are broken by dataset name so the top-k is deterministic.
    """
    counts = accesses.groupBy("dataset").agg(F.count(F.lit(1)).alias("accesses"))
    ranked = global_position(counts, [F.col("accesses").desc(), F.col("dataset").asc_nulls_last()])
    return ranked.where(F.col("position") <= k).select("position", "dataset", "accesses")
