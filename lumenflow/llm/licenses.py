"""Licence notices found by diagonal voting.

Every pair of neighbouring words of every document is joined with the places
where licence templates hold the same pair. Document position minus template
position names a diagonal; a copied notice puts many votes on one diagonal,
or on neighbouring ones where words were added or left out. Diagonals that lie
close are merged to candidate spans. Each is then verified against its
template: it counts if enough word pairs of the template stand in it, each
counted once and in the template's order, and none of the decisive ones lacks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenflow.llm.text import list_array, map_batches, windows, words

# Phrases that must stand word for word, each with its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Sentences that identify a licence even if a few words differ.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by 4 0": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
}

# Word pairs that tell a licence from its relatives; a notice that has one isn't recognised without it.
DECISIVE = ("by 4", "by nc", "by sa", "attribution noncommercial", "attribution sharealike", "apache license", "gnu general", "lesser general", "mozilla public")

SLACK = 3  # how far apart diagonals of one notice may lie
COVERAGE = 0.8  # share of a notice's word pairs that must be found


def template_positions(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row for each word pair of each template: where it stands and what the template asks for.

    `since` is the place of the last decisive pair before it, `final` that of the template's last one; -1 if there is none.
    """
    decisive = set(windows(words(pa.array(DECISIVE)), 2)[0].view(np.int64).tolist())
    rows = []
    for exact, group in ((True, phrases), (False, notices)):
        for text, label in group.items():
            found = words(pa.array([text]))
            if len(found.hashes) < 2:
                raise ValueError(f"a licence template needs two words at least: {text!r}")
            pairs = windows(found, 2)[0].view(np.int64).tolist()
            needed = [-1, *(k for k, pair in enumerate(pairs) if pair in decisive)]
            for place, pair in enumerate(pairs):
                rows.append((pair, f"{label}: {text}", label, exact, place, max(k for k in needed if k < place), needed[-1], len(pairs)))
    return spark.createDataFrame(rows, "pair long, template string, label string, exact boolean, place int, since int, final int, pairs int")


def _pairs_in_order() -> Column:
    """Most word pairs of the template that `votes` hold in its order, with every decisive one; 0 if one lacks.

    For each place of the template the longest such run that ends there is kept.
    """

    def extend(best: Column, vote: Column) -> Column:
        low = F.greatest(vote["since"], F.lit(0))
        before = F.coalesce(F.array_max(F.slice(best, low + 1, vote["place"] - low)), F.lit(0))
        run = F.when((vote["since"] < 0) | (before > 0), before + 1).otherwise(0)
        return F.transform(best, lambda b, k: F.when(k == vote["place"], F.greatest(b, run)).otherwise(b))

    # Places of one word run from the last to the first, so that it counts once.
    ordered = F.array_sort("votes")
    return F.aggregate(ordered, F.array_repeat(F.lit(0), F.col("pairs")), extend, lambda best: F.array_max(F.slice(best, F.greatest("final", F.lit(0)) + 1, F.col("pairs"))))


def _word_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = words(batch.column("text"))
    pairs, first = windows(found, 2)
    return pa.RecordBatch.from_pydict(
        {
            "_row": batch.column("_row"),
            "doc_id": batch.column("doc_id"),
            "n_words": pa.array(np.diff(found.first)),
            "pairs": list_array(pairs.view(np.int64), first, pa.int64()),
        }
    )


def scan_licenses(docs: DataFrame, *, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """Licence spans of every row of `docs`: `doc_id`, `n_words`, `spans`.

    A span has `label`, `exact` (a phrase, word for word), `start` (its first
    word, counted from 0) and `coverage` (share of the template found). Words
    are lower-cased runs of ASCII letters, digits and non-ASCII characters.

    Each row is scanned on its own, repeated ids and rows too; null or empty
    texts have no words and an empty list. Only `doc_id` and `text` are read.
    """
    templates = template_positions(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    kind = docs.schema["doc_id"].dataType.simpleString()
    pairs = map_batches(docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "text"), _word_pairs, f"_row long, doc_id {kind}, n_words long, pairs array<long>")
    # The templates are the fixed sentences above, a few hundred rows.
    votes = pairs.select("_row", "doc_id", "n_words", F.posexplode_outer("pairs").alias("at", "pair")).join(F.broadcast(templates), "pair", "left")
    # Pairs of no template go; the first one stays, so that every row keeps a place.
    votes = votes.where(F.col("template").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
    row = ["_row", "doc_id", "n_words"]
    template = ["template", "label", "exact", "final", "pairs"]
    order = Window.partitionBy("_row", "template").orderBy("diagonal")
    slack = F.when(F.col("exact"), 0).otherwise(SLACK)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > slack, F.lit(True))
    vote = F.struct("at", (-F.col("place")).alias("back"), "place", "since")
    bands = (
        votes.withColumn("diagonal", F.col("at") - F.col("place"))
        .withColumn("apart", apart.cast("int"))
        .withColumn("band", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*row, *template, "band")
        .agg(F.collect_list(F.when(F.col("place").isNotNull(), vote)).alias("votes"), F.min("diagonal").alias("start"))
    )
    enough = F.col("template").isNotNull() & (F.size("votes") >= F.when(F.col("exact"), F.col("pairs")).otherwise(COVERAGE * F.col("pairs")))
    bands = bands.withColumn("found", F.when(enough & F.col("exact"), F.col("pairs")).when(enough, _pairs_in_order()).otherwise(0))
    coverage = F.col("found") / F.col("pairs")
    found = enough & (coverage >= COVERAGE)
    span = F.struct("label", "exact", F.greatest("start", F.lit(0)).cast("long").alias("start"), coverage.alias("coverage"))
    return bands.groupBy(*row).agg(F.collect_list(F.when(found, span)).alias("spans")).drop("_row")
