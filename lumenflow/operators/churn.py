"""The chance that a customer buys nothing in the weeks to come.

Learned from the customers' own past: the same question is asked for the
weeks just before the run, where the answer is known.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenflow.functions.common import ntz_literal, parse_instant


def purchase_history(transactions: DataFrame, before: datetime) -> DataFrame:
    """Per customer: distinct ``purchases`` before an instant, and full ``weeks`` since the last."""
    dated = transactions.where(F.col("customer_id").isNotNull() & (F.col("transaction_date") < ntz_literal(before)))
    once = dated.groupBy("customer_id", "transaction_id").agg(F.max("transaction_date").alias("at"))
    idle = F.date_diff(F.lit(before.date()), F.max("at"))
    return once.groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"), F.floor(idle / 7).alias("weeks"))


def _features() -> list[Column]:
    return [F.log("purchases"), F.log1p(F.greatest("weeks", F.lit(0)))]


def churn_probabilities(transactions: DataFrame, as_of: str | datetime, weeks: int = 4) -> DataFrame:
    """``customer_id`` and ``churn_probability`` of every customer who bought before ``as_of``.

    A churner has no transaction in the ``weeks`` from ``as_of`` on. The model
    is a logistic regression on how often and how lately customers bought,
    fitted to what they did in the last ``weeks`` before ``as_of``. Customers
    with the same history count as one weighted row, so fitting costs the same
    however many there are. Without earlier customers to learn from, every
    chance is 0.5.
    """
    now = parse_instant(as_of)
    cut = now - timedelta(weeks=weeks)
    recent = transactions.where((F.col("transaction_date") >= ntz_literal(cut)) & (F.col("transaction_date") < ntz_literal(now)))
    stayed = recent.select("customer_id").distinct().withColumn("stayed", F.lit(True))
    known = purchase_history(transactions, cut).join(stayed, "customer_id", "left")
    outcome = F.col("stayed").isNull().cast("double").alias("label")
    examples = known.groupBy("purchases", "weeks", outcome).agg(F.count(F.lit(1)).cast("double").alias("customers"))
    examples = examples.select("label", "customers", array_to_vector(F.array(*_features())).alias("features")).persist()
    try:
        labels = [r["label"] for r in examples.select("label").distinct().collect()]
        if len(labels) == 2:
            model = LogisticRegression(weightCol="customers", regParam=1e-4).fit(examples)
            total = F.lit(float(model.intercept))
            for weight, feature in zip(model.coefficients, _features(), strict=True):
                total = total + F.lit(float(weight)) * feature
            chance = 1 / (1 + F.exp(-total))
        else:
            chance = F.lit(labels[0] if labels else 0.5)
    finally:
        examples.unpersist()
    return purchase_history(transactions, now).select("customer_id", chance.alias("churn_probability"))
