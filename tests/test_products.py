"""Product states over time and sales margins at the costs of their day."""

import random
from datetime import datetime, timedelta

import pytest

from lumenflow.operators import products as ops
from lumenflow.plans import warehouse, warehouse_sql
from lumenflow.publishing import published_tables
from tests.oracle import assert_same, spark_rows

CASES = [
    (warehouse.product_history, warehouse_sql.PRODUCT_HISTORY_SQL),
    (warehouse.monthly_category_margins, warehouse_sql.MONTHLY_CATEGORY_MARGINS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), root, sql)


def test_history_of_one_busy_product_matches_a_walk(spark):
    """Made-up deliveries, most of them for one product, with copies and states that return."""
    rng = random.Random(5)
    start = datetime(2026, 1, 1)
    values = {(rng.choice(["a", "a", "a", "b"]), start + timedelta(minutes=rng.randrange(400))): rng.choice([None, "x", "y"])
              for _ in range(500)}
    rows = [(p, v, *[None] * 8, t) for (p, t), v in values.items()]
    columns = "product_id string, " + ", ".join(
        f"{c} {'decimal(18,2)' if c.endswith('price') else 'string'}" for c in ops.PRODUCT_VALUES) + ", updated_at timestamp_ntz"
    deliveries = spark.createDataFrame(rows + rows[::3], columns).repartition(7)
    products = spark.createDataFrame([("a", "x", *[None] * 8, start), ("c", None, *[None] * 8, start)], columns)

    want = []
    for product, first in (("a", ["x"]), ("b", []), ("c", [None])):
        states = [(value, None) for value in first]
        for value, at in sorted(((v, t) for (p, t), v in values.items() if p == product), key=lambda s: s[1]):
            if not states or states[-1][0] != value:
                states.append((value, at))
        ends = [at for _, at in states[1:]] + [None]
        want += [(product, value, at, end) for (value, at), end in zip(states, ends)]
    got = ops.product_history(products, deliveries).select("product_id", "product_name", "valid_from", "valid_to")
    assert {tuple(r) for r in got.collect()} == set(want) and got.count() == len(want)


def test_dimension_holds_last_states(spark, sf0001, scratch):
    history = warehouse.product_history(spark, sf0001, out_root=scratch)
    dimension = published_tables(spark, sf0001, "product_history", scratch)["dim_product"]
    last = history.where("valid_to is null").select("product_id", *ops.PRODUCT_VALUES)
    assert spark_rows(dimension.select("product_id", *ops.PRODUCT_VALUES)) == spark_rows(last)
    created = spark.read.parquet(f"{sf0001}/products.parquet").select("product_id", "created_at")
    assert created.join(dimension, ["product_id", "created_at"], "left_anti").where("created_at is not null").isEmpty()
