"""CSV exports are read by their header, and change jobs write the tables they change."""

import glob

import pytest

from lumenflow.plans import chat, customers
from lumenflow.sources.customers import read_latest_csv


def export(spark, body):
    return spark.createDataFrame([("a.csv", "file", body)], "object_key string, source_system string, body string").selectExpr("*", "timestamp_ntz'2026-01-01 00:00:00' AS last_modified")


def test_columns_by_name_and_quoted_line_breaks(spark):
    # Made-up customers: columns in another order, one unknown column, a line break and quotes in a field.
    header = "email,customer_id,extra,last_name,first_name,phone,street,city,state,postal_code,country,updated_at,created_at"
    body = header + '\r\na@x.org,C1,?,Li,Ann,5,"1 ""Old"" Rd\r\nFlat 2",Ulm,,01,DE,2026-01-02 00:00:00,2026-01-01 00:00:00\r\n\r\nb@x.org,C2,,Ray,Bo,,,,,,,,\r\n'
    rows = {r["customer_id"]: r for r in read_latest_csv(export(spark, body)).collect()}
    assert set(rows) == {"C1", "C2"}
    assert (rows["C1"]["email"], rows["C1"]["first_name"], rows["C1"]["postal_code"]) == ("a@x.org", "Ann", "01")
    assert rows["C1"]["street"].replace("\r", "") == '1 "Old" Rd\nFlat 2'
    assert rows["C1"]["updated_at"].day == 2 and rows["C2"]["updated_at"] is None


def test_missing_column_is_an_error(spark):
    with pytest.raises(ValueError, match="email"):
        read_latest_csv(export(spark, "customer_id,first_name\r\nC1,Ann\r\n"))


def written(spark, folder, job, table):
    (path,) = glob.glob(f"{folder}/{job}/*/run=*/{table}")
    return spark.read.parquet(path)


def test_change_jobs_write_their_tables(spark, sf0001, tmp_path):
    out = str(tmp_path)
    table = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet")
    signups = chat.register_users(spark, sf0001, out_root=out).where("accepted").count()
    assert written(spark, out, "register_users", "chat_accounts").count() == table("chat_accounts").count() + signups
    created = chat.create_chats(spark, sf0001, out_root=out).where("accepted").count()
    assert written(spark, out, "create_chats", "chats").count() == table("chats").count() + created
    sent = chat.append_messages(spark, sf0001, out_root=out).count()
    messages = written(spark, out, "append_messages", "chat_messages")
    assert messages.count() == table("chat_messages").count() + sent == messages.select("id").distinct().count()
    receipts = written(spark, out, "append_messages", "message_reads")
    assert receipts.count() == chat.record_receipts(spark, sf0001).count() + sent
    assert receipts.join(messages.select(messages["id"].alias("message_id")), "message_id", "left_anti").isEmpty()
    chat.cascade_delete(spark, sf0001, out_root=out)
    assert written(spark, out, "cascade_delete", "chat_members").where("user_id = 1").isEmpty()
    merged = customers.customer_dim_upsert(spark, sf0001, out_root=out)
    assert written(spark, out, "customer_dim_upsert", "customer_dim").count() == merged.count()
