"""Customer extracts checked against plain-Python parsing of the same rows."""

import csv
import datetime as dt
import io
import json
import os
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lumenflow.operators.customers import clean_customers, dedupe_customers, upsert_customers
from lumenflow.plans import customers
from lumenflow.publishing import published_tables
from tests.oracle import spark_rows

AS_OF = dt.datetime(2026, 3, 1, 12, 0, 0)


def _crm_model(objects: pd.DataFrame) -> list[tuple]:
    rows = []
    cutoff = AS_OF - dt.timedelta(hours=24)
    for o in objects[objects.source_system == "crm"].itertuples():
        page = json.loads(o.body)
        for rec in page.get("records") or []:
            mod = rec.get("LastModifiedDate")
            t = dt.datetime.strptime(mod, "%Y-%m-%dT%H:%M:%S.%f%z").astimezone(dt.timezone.utc).replace(tzinfo=None)
            if t < cutoff:
                continue
            created = rec.get("CreatedDate")
            c = dt.datetime.strptime(created, "%Y-%m-%dT%H:%M:%S.%f%z").astimezone(dt.timezone.utc).replace(
                tzinfo=None) if created else None
            rows.append((rec.get("Id"), rec.get("FirstName"), rec.get("LastName"), rec.get("Email"), rec.get("Phone"),
                         rec.get("MailingStreet"), rec.get("MailingCity"), rec.get("MailingState"),
                         rec.get("MailingPostalCode"), rec.get("MailingCountry"), c, t))
    return rows


def _csv_model(objects: pd.DataFrame) -> list[tuple]:
    files = objects[objects.source_system == "file"].sort_values(["last_modified", "object_key"])
    if files.empty:
        return []
    body = files.iloc[-1].body
    out = []
    for rec in csv.DictReader(io.StringIO(body, newline="")):
        vals = [rec[k] if rec[k] != "" else None for k in
                ["customer_id", "first_name", "last_name", "email", "phone", "street", "city", "state",
                 "postal_code", "country"]]
        times = [dt.datetime.strptime(rec[k], "%Y-%m-%d %H:%M:%S") if rec[k] else None
                 for k in ["created_at", "updated_at"]]
        out.append(tuple(vals + times))
    return out


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crm_contacts_match_python_json(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = _sorted(tuple(r) for r in customers.crm_contacts_since(spark, root).collect())
    assert got == _sorted(_crm_model(pd.read_parquet(f"{root}/landed_objects.parquet")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_file_matches_python_csv(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = _sorted(tuple(r) for r in customers.latest_customer_file(spark, root).collect())
    assert got == _sorted(_csv_model(pd.read_parquet(f"{root}/landed_objects.parquet")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_db_extract_keeps_rows_after_the_run(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    db = pd.read_parquet(f"{root}/customer_db.parquet")
    want = db[db.updated_at >= pd.Timestamp("2026-02-28")]
    got = customers.changed_db_customers(spark, root)
    assert got.count() == len(want)
    assert got.columns[5] == "address"


def _staging_model(rows: pd.DataFrame) -> pd.DataFrame:
    def digits(v):
        return None if v is None else "".join(ch for ch in v if unicodedata.category(ch) == "Nd")

    out = rows.copy()
    out["email"] = out.email.map(lambda v: None if v is None else v.lower())
    out["phone"] = out.phone.map(digits)
    out["first_name"] = out.first_name.fillna("")
    out["last_name"] = out.last_name.fillna("")
    out["full_name"] = (out.first_name + " " + out.last_name).map(str.strip)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staging_cleans_like_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    deduped = customers.dedupe_customers(spark, root).toPandas()
    deduped = deduped.astype(object).where(deduped.notna(), None)
    want = _staging_model(deduped).set_index("customer_id")
    got = customers.customer_staging(spark, root).toPandas().set_index("customer_id")
    assert set(got.index) == set(want.index)
    for col in ["email", "phone", "first_name", "last_name", "full_name"]:
        assert got[col].to_dict() == want[col].to_dict(), col
    assert set(got.etl_execution_id) == {"customer_pipeline_20260301_120000"}


def test_survivor_prefers_file_then_crm_then_db(spark):
    # made-up customer rows for the test
    schema = ("customer_id string, first_name string, last_name string, email string, phone string, street string, "
              "city string, state string, postal_code string, country string, created_at timestamp_ntz, "
              "updated_at timestamp_ntz, source string, _pos_object string, _pos_row bigint")
    t = dt.datetime(2026, 2, 28, 6, 0)
    rows = [
        ("C1", "db", None, None, None, None, None, None, None, None, t, t + dt.timedelta(days=2), "postgres", None, None),
        ("C1", "crm", None, None, None, None, None, None, None, None, t, t + dt.timedelta(days=1), "salesforce", "p1", 0),
        ("C1", "file", None, None, None, None, None, None, None, None, t, t, "s3", "f", 3),
        ("C2", "crm-early", None, None, None, None, None, None, None, None, t, t, "salesforce", "p1", 5),
        ("C2", "crm-late-page", None, None, None, None, None, None, None, None, t, t, "salesforce", "p2", 0),
        ("C2", "db", None, None, None, None, None, None, None, None, t, t, "postgres", None, None),
        (None, "no id", None, None, None, None, None, None, None, None, t, t, "s3", "f", 9),
    ]
    got = {r["customer_id"]: r["first_name"] for r in dedupe_customers(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"C1": "file", "C2": "crm-late-page"}


def test_cleaning_edge_cases(spark):
    # made-up customer rows for the test
    df = spark.createDataFrame(
        [("C1", None, "Ng", "A@X.COM", "+1 (555) 010-0000", "s3"),
         ("C2", " Ann\t", "Lee\n", None, "n/a", "s3"),
         ("C3", "Zoë", None, "MiXeD@Ex.Com ", "５５５-0101", "s3")],
        "customer_id string, first_name string, last_name string, email string, phone string, source string",
    ).select("customer_id", "first_name", "last_name", "email", "phone", *[F.lit(None).cast("string").alias(c) for c in
             ["street", "city", "state", "postal_code", "country"]], "source",
             F.lit(None).cast("timestamp_ntz").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"))
    got = {r["customer_id"]: r for r in clean_customers(df, "run", "2026-03-01 12:00:00").collect()}
    assert (got["C1"]["email"], got["C1"]["phone"], got["C1"]["first_name"], got["C1"]["full_name"]) == (
        "a@x.com", "15550100000", "", "Ng")
    assert got["C2"]["phone"] == "" and got["C2"]["email"] is None and got["C2"]["full_name"] == "Ann\t Lee"
    assert got["C3"]["phone"] == "５５５0101" and got["C3"]["email"] == "mixed@ex.com " and got["C3"]["full_name"] == "Zoë"


def test_upsert_overwrites_with_null_and_keeps_created_and_segment(spark, sf001):
    dim = spark.read.parquet(f"{sf001}/customer_dim.parquet")
    one = dim.limit(1).collect()[0]
    staged = spark.createDataFrame([{**{c: one[c] for c in dim.columns if c != "segment"}, "email": None,
                                     "created_at": dt.datetime(2030, 1, 1)}],
                                   dim.drop("segment").schema)
    merged = upsert_customers(dim, staged)
    row = merged.where(F.col("customer_id") == one["customer_id"]).collect()[0]
    assert row["email"] is None and row["created_at"] == one["created_at"] and row["segment"] == one["segment"]
    assert merged.count() == dim.count()
    again = upsert_customers(merged, staged)
    assert spark_rows(again) == spark_rows(merged)


def test_pipeline_rerun_changes_nothing(spark, sf001, scratch):
    out = f"{scratch}/customer_job"
    dim1, rec1, _ = customers.run_customer_job(spark, sf001, out_root=out)
    assert rec1.collect()[0]["status"] == "success"
    first = spark_rows(dim1)
    staged = customers.customer_staging(spark, sf001)
    assert rec1.collect()[0]["records_processed"] == staged.count()
    dim_ids = {r[0] for r in spark.read.parquet(f"{sf001}/customer_dim.parquet").select("customer_id").collect()}
    staged_ids = {r[0] for r in staged.select("customer_id").collect()}
    assert dim1.count() == len(dim_ids | staged_ids)
    # the second run goes on from what the first has published
    published = published_tables(spark, sf001, "customer_integration", out)["customer_dim"]
    dim2 = customers.run_customer_job(spark, sf001, out_root=out, dimension=published).dimension
    assert spark_rows(dim2) == first == spark_rows(dim1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_overlap_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    conformed = customers.conformed_customer_sources(spark, root).toPandas()
    conformed = conformed[conformed.customer_id.notna()]
    survivors = {r["customer_id"]: r["source"] for r in customers.dedupe_customers(spark, root).collect()}
    got = {r["customer_id"]: r for r in customers.customer_source_overlap(spark, root).collect()}
    assert set(got) == set(survivors)
    for cid, rows in conformed.groupby("customer_id"):
        r = got[cid]
        assert r["candidates"] == len(rows)
        assert r["sources"] == sorted(set(rows.source))
        assert r["survivor"] == survivors[cid]
        emails = set(rows.email.where(rows.email.notna(), "\0"))
        phones = set(rows.phone.where(rows.phone.notna(), "\0"))
        assert r["conflicting"] == (len(emails) > 1 or len(phones) > 1)


def test_failed_customer_run_is_recorded(spark, sf0001, scratch, tmp_path):
    # a dimension exists but the sources do not: the run fails and says so
    root = str(tmp_path / "broken")
    spark.read.parquet(f"{sf0001}/customer_dim.parquet").write.parquet(f"{root}/customer_dim.parquet")
    out = f"{scratch}/customer_failed"
    dim, record, _ = customers.run_customer_job(spark, root, out_root=out)
    rec = record.first()
    assert rec["status"] == "failed" and rec["records_processed"] is None and rec["error"]
    assert dim.count() == spark.read.parquet(f"{sf0001}/customer_dim.parquet").count()
    assert spark.read.parquet(f"{out}/ops/etl_run_log").count() == 1
