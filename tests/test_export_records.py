"""Export records against Python's csv module: random quoting, chunks of any size, and what can't be loaded."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from lumenflow.plans import customers
from lumenflow.sources import exports
from lumenflow.sources.customers import exported_customers, read_latest_csv

TIMES = ("created_at", "updated_at")


def random_body(draw: random.Random, pieces: str | list[str], length: int) -> str:
    return "a,b" + draw.choice(("\n", "\r\n")) + "".join(draw.choice(pieces) for _ in range(draw.randrange(length)))


def parsed(text: str) -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


@pytest.mark.parametrize("lines", [2, 10_000])
def test_same_fields_as_the_csv_module(spark, monkeypatch, lines):
    monkeypatch.setattr(exports, "CHUNK_LINES", lines)
    draw = random.Random(lines)
    # Stray, doubled and unclosed quotes, and the characters the reader uses itself.
    bodies = [random_body(draw, ['"', '"', '""', ",", "a", " ", "\n", "\r\n", "\x01", "p", "m"], 40) for _ in range(600)]
    objects = spark.createDataFrame([(str(k), body) for k, body in enumerate(bodies)], "object_key string, body string")
    records = exports.export_records(exports.landed_lines(objects)).select("object_key", "record_no", exports.fields(F.col("record")).alias("fields"))
    found: dict[int, list] = {}
    for key, number, fields in sorted(records.collect(), key=lambda r: r["record_no"]):
        found.setdefault(int(key), []).append((number, fields))
    for k, body in enumerate(bodies):
        assert found.get(k, []) == list(enumerate(parsed(body))), body


def test_files_are_read_in_blocks(spark, tmp_path):
    draw = random.Random(8)
    path = tmp_path / "export.csv"
    body = "a,b\n" + "".join(f'{k},"line\n{draw.random()}, ""x"""\n' if k % 3 else f'{k},5" pipe\n' for k in range(3_000))
    path.write_text(body)
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, "8k")
        lines = exports.file_lines(spark, str(path))
        assert lines.select("chunk").distinct().count() > 10
        rows = exports.export_records(lines).select("record_no", exports.fields(F.col("record"))).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [f for _, f in sorted(rows)] == parsed(body)


def reason(names: list[str], fields: list[str], unclosed: bool) -> str | None:
    if unclosed:
        return "quote"
    if len(fields) != len(names):
        return "fields"
    row = dict(zip(names, fields, strict=True))
    if not row.get("customer_id"):
        return "customer_id"
    for name in TIMES:
        try:
            row.get(name) and dt.datetime.strptime(row[name], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return "time"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_customer_records(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    files = spark.read.parquet(f"{root}/landed_objects.parquet").where("source_system = 'file'").select("object_key", "body").collect()
    expected = []
    for key, body in files:
        names, *rows = parsed(body)
        expected += [(key, k, why) for k, row in enumerate(rows, 1) if (why := reason(names, row, False))]
    found = customers.rejected_customer_records(spark, root).collect()
    assert sorted(tuple(r)[:3] for r in found) == sorted(expected)


def landed(spark, body):
    return spark.createDataFrame([("a.csv", "file", body)], "object_key string, source_system string, body string").selectExpr("*", "timestamp_ntz'2026-01-01 00:00:00' AS last_modified", "1L AS size_bytes")


def test_stray_quotes_and_impossible_days_lose_no_record(spark, tmp_path):
    header = "customer_id,first_name,last_name,email,phone,street,city,state,postal_code,country,created_at,updated_at"
    # Made-up customers with a stray quote, a day that doesn't exist, a short record and an unclosed quote.
    body = "\r\n".join([header, 'C1,Ann,Li,,,5" pipe,,,,,,', "C2,Bo,Ray,,,,,,,,2026-02-30 10:00:00,2026-02-03 10:00:00", "C3,Cy", ",Di,,,,,,,,,,", 'C5,"Ed,,\r\nx'])
    rows = {r["customer_id"]: r for r in read_latest_csv(landed(spark, body)).collect()}
    assert set(rows) == {"C1", "C2", "C3", None, "C5"}
    assert rows["C1"]["street"] == '5" pipe'
    assert rows["C2"]["created_at"] is None and rows["C2"]["updated_at"].day == 3
    landed(spark, body).write.parquet(f"{tmp_path}/landed_objects.parquet")
    rejected = sorted(tuple(r)[1:] for r in customers.rejected_customer_records(spark, str(tmp_path)).collect())
    assert rejected == [(2, "time", "C2,Bo,Ray,,,,,,,,2026-02-30 10:00:00,2026-02-03 10:00:00"), (3, "fields", "C3,Cy"), (4, "customer_id", ",Di,,,,,,,,,,"), (5, "quote", 'C5,"Ed,,\r\nx')]


def test_an_empty_export_has_no_customers(spark):
    for body in ("", "\r\n\r\n"):
        assert exported_customers(exports.export_records(exports.landed_lines(landed(spark, body)))).collect() == []
