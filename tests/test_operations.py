import datetime as dt

from lumenflow.operators.catalog import catalog_summary, popular_datasets, search_datasets
from lumenflow.operators.operations import run_metrics

T = dt.datetime(2026, 3, 1, 12, 0)


def test_run_metrics_two_periods(spark):
    # made-up run log for the test
    rows = [
        ("sales", "r1", "completed", T - dt.timedelta(hours=2), T - dt.timedelta(hours=1), 100, 1000),
        ("sales", "r2", "failed", T - dt.timedelta(hours=5), T - dt.timedelta(hours=5, minutes=-30), None, 10),
        ("sales", "r3", "completed", T - dt.timedelta(hours=30), T - dt.timedelta(hours=29), 50, 500),
        ("crm", "r4", "running", T - dt.timedelta(minutes=5), T, 7, 70),
        ("crm", "r5", "completed", T - dt.timedelta(days=3), T - dt.timedelta(days=3), 1, 1),
    ]
    runs = spark.createDataFrame(rows, "pipeline string, run_id string, status string, started_at timestamp_ntz, "
                                       "finished_at timestamp_ntz, records bigint, bytes bigint")
    out = {r["pipeline"]: r for r in run_metrics(runs, "2026-03-01 12:00:00").collect()}
    sales = out["sales"]
    assert (sales["runs"], sales["runs_change"], sales["records"], sales["records_change"]) == (2, 1, 100, 50)
    assert sales["success_rate"] == 50.0 and sales["success_rate_change"] == -50.0
    assert sales["mean_duration_seconds"] == 2700.0
    assert out["crm"]["running_share"] == 100.0 and out["crm"]["success_rate"] is None
    assert out[None]["runs"] == 3


def test_catalog_views(spark):
    # made-up catalog entries for the test
    rows = [("orders", "Daily Orders", "table", "alice", ["sales", "Daily"]),
            ("clicks", "web clicks", "file", "bob", ["web"]),
            ("users", None, "table", "alice", [])]
    ds = spark.createDataFrame(rows, "name string, description string, type string, owner string, tags array<string>")
    summary = {r["type"]: r for r in catalog_summary(ds).collect()}
    assert summary["table"]["entries"] == 2 and summary["table"]["owners"] == 1 and summary["table"]["tags"] == 2
    assert summary[None]["entries"] == 3 and summary[None]["tags"] == 3
    assert sorted(r["name"] for r in search_datasets(ds, "DAILY").collect()) == ["orders"]
    assert sorted(r["name"] for r in search_datasets(ds, "we").collect()) == ["clicks"]
    assert search_datasets(ds, "").count() == 3
    assert search_datasets(ds, "%").count() == 0
    log = spark.createDataFrame([("a",), ("b",), ("a",), ("c",), ("b",), ("a",)], "dataset string")
    assert [(r["position"], r["dataset"], r["accesses"]) for r in popular_datasets(log, 2).orderBy("position").collect()] \
        == [(1, "a", 3), (2, "b", 2)]
