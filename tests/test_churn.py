"""Churn chances: learned from the past only, higher for rare and long-gone customers."""

import datetime as dt

from lumenflow.operators.churn import churn_probabilities

NOW = dt.datetime(2026, 2, 1)
SCHEMA = "transaction_id string, customer_id string, transaction_date timestamp_ntz"


def _rows(customer, *days_before):
    return [(f"{customer}-{d}", customer, NOW - dt.timedelta(days=d)) for d in days_before]


def _chances(spark, rows):
    result = churn_probabilities(spark.createDataFrame(rows, SCHEMA), NOW)
    return {r["customer_id"]: r["churn_probability"] for r in result.collect()}


def _history():
    """Made-up customers: every regular comes back, most who bought once do not."""
    rows = []
    for k in range(20):
        rows += _rows(f"regular{k}", 5, 20, 30, 37, 44, 51)
        rows += _rows(f"once{k}", 40 + k % 7, *([10] if k % 5 == 0 else []))
    return rows


def test_rare_customers_are_likelier_to_stay_away(spark):
    chances = _chances(spark, _history())
    assert len(chances) == 40 and all(0 <= p <= 1 for p in chances.values())
    assert chances["once1"] > 0.5 > chances["regular1"]


def test_later_rows_and_repeats_change_nothing(spark):
    rows = _history()
    later = [("later", "once1", NOW), ("new", "nobody", NOW + dt.timedelta(days=3))]
    unknown = [("x", None, NOW - dt.timedelta(days=3)), ("y", "undated", None)]
    assert _chances(spark, rows + later + unknown + rows[:30]) == _chances(spark, rows)


def test_without_a_past_to_learn_from(spark):
    assert _chances(spark, []) == {}
    assert _chances(spark, _rows("a", 3)) == {"a": 0.5}
    assert _chances(spark, _rows("a", 40)) == {"a": 1.0}
