"""Quality classification with a sparse ensemble of rules.

Small trees grown on text statistics supply conjunctive rules (each path from
a root); a logistic regression with a lasso penalty keeps the few rules that
help. The fitted ensemble is one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.text import NON_SPACE, counts_per_text, map_batches, raw_bytes, words

STATISTICS = (
    "log_words",
    "word_length",
    "distinct_share",
    "repeat_share",
    "upper_share",
    "digit_share",
    "symbol_share",
    "stop_share",
    "line_words",
)

_UPPER, _LETTER, _DIGIT, _STOP, _SYMBOL, _LINE = (1 << k for k in range(6))
_KINDS = np.zeros(256, np.uint8)
for _byte in range(256):
    _char = chr(_byte)
    if _byte >= 128 or _char.isalpha():
        _KINDS[_byte] = _LETTER | (_UPPER if "A" <= _char <= "Z" else 0)
    elif _char.isdigit():
        _KINDS[_byte] = _DIGIT
    elif _char in ".,;:?'\"()-":
        _KINDS[_byte] = _STOP
    elif _char == "\n":
        _KINDS[_byte] = _LINE
    elif not _char.isspace():
        _KINDS[_byte] = _SYMBOL


class RuleModel(NamedTuple):
    """Each rule is a list of (statistic, "<=" or ">", threshold) that must all hold."""

    rules: list[list[tuple[str, str, float]]]
    weights: list[float]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1 as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: list[tuple[str, str, float]]) -> Column:
    result = F.lit(True)
    for name, side, threshold in rule:
        result = result & ((F.col(name) <= threshold) if side == "<=" else (F.col(name) > threshold))
    return result


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The statistics of each whole text; all are 0 for a null or empty one."""
    data, at = raw_bytes(texts)
    kinds = _KINDS[data]
    count = {k: counts_per_text(kinds & k != 0, at) for k in (_UPPER, _LETTER, _DIGIT, _STOP, _SYMBOL, _LINE)}
    found = words(texts, NON_SPACE)
    n = np.diff(found.first)
    owner = found.owner()
    order = np.lexsort((found.hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (found.hashes[order][1:] != found.hashes[order][:-1]) | (owner[1:] != owner[:-1])
    again = np.zeros(len(order), bool)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1])
    some, bytes_ = np.maximum(n, 1), np.maximum(np.diff(at), 1)
    return {
        "log_words": np.log1p(n),
        "word_length": counts_per_text(found.lengths, found.first) / some,
        "distinct_share": counts_per_text(new, found.first) / some,
        "repeat_share": counts_per_text(again, found.first) / some,
        "upper_share": count[_UPPER] / np.maximum(count[_LETTER], 1),
        "digit_share": count[_DIGIT] / bytes_,
        "symbol_share": count[_SYMBOL] / bytes_,
        "stop_share": count[_STOP] / some,
        "line_words": n / (count[_LINE] + 1),
    }


def _add_statistics(batch: pa.RecordBatch) -> pa.RecordBatch:
    columns = {name: batch.column(name) for name in batch.schema.names}
    return pa.RecordBatch.from_pydict(columns | {name: pa.array(v, pa.float64()) for name, v in measure(batch.column("text")).items()})


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics of `text`; columns of those names are replaced."""
    docs = docs.drop(*STATISTICS)
    return map_batches(docs, _add_statistics, docs.withColumns({n: F.lit(None).cast("double") for n in STATISTICS}).schema)


def tree_rules(description: str) -> list[list[tuple[str, str, float]]]:
    """All paths from a root in the printed form of a tree or forest."""
    rules, path = [], []
    for indent, name, side, threshold in re.findall(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", description, re.M):
        while path and path[-1][0] >= len(indent):
            path.pop()
        path.append((len(indent), (STATISTICS[int(name)], side, float(threshold))))
        rules.append([step for _, step in path])
    return rules


def fit_quality_model(docs: DataFrame, labels: DataFrame, *, sample_rows: int = 20_000, trees: int = 12, depth: int = 3, lasso: float = 0.001, seed: int = 7) -> RuleModel:
    """Learn from documents with a 0/1 `quality` in `labels` (`doc_id`, `quality`).

    About `sample_rows` labelled rows are used, drawn evenly over all of them.
    A document with several labels takes the lowest. If only one label (or
    none) occurs, the model has no rules and always returns that label (or 0.5).
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("label"))
    share = min(1.0, sample_rows / max(1, known.count()))
    # The sample is bounded by sample_rows, so it can be sent to every task.
    drawn = F.broadcast(known.sample(share, seed).limit(2 * sample_rows))
    rows = with_statistics(docs.select("doc_id", "text").join(drawn, "doc_id")).select(F.array(*STATISTICS).alias("stats"), F.col("label").cast("double").alias("label"))
    # A few numbers for each sampled row: small enough to hold in two partitions while the trees grow.
    sample = rows.repartition(2).persist()
    try:
        seen = [r["label"] for r in sample.select("label").distinct().collect()]
        if len(seen) < 2:
            return RuleModel([], [], {0.0: -20.0, 1.0: 20.0}.get(seen[0], 0.0) if seen else 0.0)
        forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed).fit(sample.withColumn("features", array_to_vector("stats")))
        rules = list({str(rule): rule for rule in tree_rules(forest.toDebugString)}.values())
        named = sample.select("label", *[F.col("stats")[k].alias(name) for k, name in enumerate(STATISTICS)])
        marked = named.select("label", array_to_vector(F.array(*[holds(rule).cast("double") for rule in rules])).alias("features"))
        fitted = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=lasso, maxIter=60).fit(marked)
    finally:
        sample.unpersist()
    kept = [(rule, float(w)) for rule, w in zip(rules, fitted.coefficients, strict=True) if w]
    return RuleModel([r for r, _ in kept], [w for _, w in kept], float(fitted.intercept))


def score_quality(docs: DataFrame, model: RuleModel, *, threshold: float = 0.3) -> DataFrame:
    """Add `score` (0 to 1, higher: label 1 likelier) and `predicted` (1 if it reaches `threshold`).

    Null and empty texts are scored by their statistics, which are all 0.
    Columns of `docs` with one of the added names are replaced.
    """
    measured = with_statistics(docs.drop("score", "predicted"))
    scored = measured.withColumn("score", model.score())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int")).drop(*STATISTICS)
