"""Results stay readable after later runs, appear all at once, and inputs don't mix."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from lumenflow.plans import customers, sales
from lumenflow.publishing import publication, published_runs, published_tables
from lumenflow.sinks import append_run_log, run_log, run_record
from tests.oracle import spark_rows


def test_results_outlive_later_runs(spark, sf0001, odd_dir):
    first = customers.customer_integration(spark, sf0001)
    before = spark_rows(first)
    again = customers.customer_integration(spark, sf0001)
    other = customers.customer_integration(spark, odd_dir)
    assert spark_rows(first) == before == spark_rows(again)
    assert spark_rows(other) != before
    assert spark_rows(published_tables(spark, sf0001, "customer_integration")["customer_dim"]) == before


def test_a_failed_run_publishes_nothing(spark, scratch):
    where = (spark, "/some/input", "job", "run", f"{scratch}/failed")
    with publication(*where) as run:
        run.write("one", spark.range(3))
        run.write("two", spark.range(4))
    with pytest.raises(ZeroDivisionError), publication(*where) as run:
        run.write("one", spark.range(5))
        1 / 0
    tables = published_tables(*where[:3], where[4])
    assert {name: df.count() for name, df in tables.items()} == {"one": 3, "two": 4}
    assert published_runs(*where[:3], where[4]).count() == 1
    with pytest.raises(LookupError):
        published_tables(*where[:3], where[4], run_id="another")


def test_sales_of_two_inputs_do_not_mix(spark, sf0001, odd_dir, scratch):
    out = f"{scratch}/two_inputs"
    for root in (sf0001, odd_dir):
        assert sales.sales_analytics(spark, root, out_root=out).first()["status"] == "success"
    for root in (sf0001, odd_dir):
        by_date = published_tables(spark, root, "sales_analytics", out)["sales_by_date"].drop("etl_execution_id", "etl_timestamp")
        assert by_date.count() == sales.sales_by_date(spark, root).count()


def test_customer_history(spark, sf0001, scratch):
    span = {"start": "2026-02-28 00:00:00", "end": "2026-03-01 12:00:00", "every_hours": 12}
    history = customers.customer_history(spark, sf0001, out_root=f"{scratch}/history", **span)
    dimensions = [(None, spark.read.parquet(f"{sf0001}/customer_dim.parquet"))]
    dimensions += [(as_of, run.dimension) for as_of, run in customers.missed_runs(spark, sf0001, **span, out_root=f"{scratch}/again", dimension=None)]
    columns = [c for c in history.columns if c not in ("valid_from", "valid_to")]
    states: dict[str, list] = {}
    for as_of, dimension in dimensions:
        for row in dimension.select(*columns).collect():
            own = states.setdefault(row["customer_id"], [])
            if not own or own[-1][0] != row:
                if own:
                    own[-1][2] = as_of
                own.append([row, as_of, None])
    expected = sorted((*map(str, row), str(since), str(until)) for own in states.values() for row, since, until in own)
    assert sum(len(own) > 1 for own in states.values()) > 10
    assert sorted(tuple(map(str, row)) for row in history.select(*columns, "valid_from", "valid_to").collect()) == expected


def test_jobs_that_end_together_all_reach_the_run_log(spark, scratch):
    log = f"{scratch}/shared/etl_run_log"
    # a record as earlier versions wrote it, made up for the test
    run_record(spark, "earlier", "2026-03-01 12:00:00", 1).write.parquet(log)
    records = [run_record(spark, f"run {i}", "2026-03-01 12:00:00", i) for i in range(24)]
    with ThreadPoolExecutor(8) as jobs:
        list(jobs.map(lambda record: append_run_log(record, log), records))
    logged = run_log(spark, log)
    assert sorted(r["execution_id"] for r in logged.collect()) == sorted(["earlier", *(f"run {i}" for i in range(24))])
