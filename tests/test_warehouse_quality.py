import pytest
from pyspark.sql import functions as F

from lumenflow.plans import quality, quality_sql, warehouse, warehouse_sql
from tests.oracle import assert_same

CASES = [(warehouse, n, s) for n, s in sorted(warehouse_sql.ORACLES.items())] + [
    (quality, n, s) for n, s in sorted(quality_sql.ORACLES.items())
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, module, name, sql):
    assert_same(getattr(module, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, module, name, sql):
    assert_same(getattr(module, name)(spark, odd_dir), odd_dir, sql)


def test_sales_fact_keys_are_distinct(spark, sf001):
    fact = warehouse.sales_fact(spark, sf001)
    assert fact.where(F.col("sales_key").isNull()).count() == 0
    assert fact.select("sales_key").distinct().count() == fact.count()


def test_quality_scores_have_five_dimensions(spark, sf001):
    rows = {r["dimension"]: r for r in quality.customer_quality_scores(spark, sf001).collect()}
    assert set(rows) == {"completeness", "accuracy", "consistency", "timeliness", "validity"}
    assert all(0 <= r["score"] <= 100 for r in rows.values())
