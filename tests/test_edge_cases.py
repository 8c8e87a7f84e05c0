"""Hand-made edge cases the generated tables do not pin down."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from lumenflow.operators import chat as chat_ops
from lumenflow.operators import chat_changes as changes
from lumenflow.operators.sales import enrich_sales, sales_by_category, sales_by_segment
from lumenflow.operators.warehouse import customer_360, sales_trend, build_date_dim
from lumenflow.plans.customers import run_customer_job

T = dt.datetime(2026, 2, 20, 10, 0)
ACCOUNTS = ("id bigint, username string, email string, password string, first_name string, last_name string, "
            "avatar string, status string, last_seen timestamp_ntz, bio string, phone_number string, "
            "created_at timestamp_ntz, updated_at timestamp_ntz")
CHATS = ("id bigint, name string, is_group_chat boolean, group_admin_id bigint, last_message_id bigint, "
         "created_at timestamp_ntz, updated_at timestamp_ntz")
MESSAGES = "id bigint, content string, sender_id bigint, chat_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz"
REQUESTS = ("seq bigint, received_at timestamp_ntz, sid string, kind string, actor_id bigint, chat_id bigint, "
            "message_id bigint, target_user_id bigint, payload string")


def _chat_world(spark):
    # made-up chat data for the test: users 1..3, a named group (admin 1) and a direct chat
    accounts = spark.createDataFrame(
        [(1, "kara", "k@x", "h", "Kim", "Ra", None, "offline", T, None, "", T, T),
         (2, "bob", "b@x", "h", "Bo", "Bay", None, "offline", T, None, "555 0101", T, T),
         (3, "cy", "c@x", "h", None, "Cole", None, "away", T, None, None, T, T)], ACCOUNTS)
    chats = spark.createDataFrame(
        [(10, "Team", True, 1, 101, T, T), (20, None, False, None, 201, T, T + dt.timedelta(hours=1))], CHATS)
    members = spark.createDataFrame([(10, 1), (10, 2), (10, 3), (20, 2), (20, 3)], "chat_id bigint, user_id bigint")
    messages = spark.createDataFrame(
        [(100, "hi", 2, 10, T, T), (101, "last", 1, 10, T + dt.timedelta(minutes=5), T),
         (200, "yo", 2, 20, T, T), (201, "", 3, 20, T + dt.timedelta(minutes=1), T)], MESSAGES)
    return accounts, chats, members, messages


def _requests(spark, rows):
    return spark.createDataFrame(
        [(s, T + dt.timedelta(minutes=s), None, k, a, c, None, None, json.dumps(p) if p is not None else None)
         for s, k, a, c, p in rows], REQUESTS)


def test_unread_is_about_the_last_message_only(spark):
    accounts, chats, members, messages = _chat_world(spark)
    requests = _requests(spark, [(1, "mark_read", 3, None, {"messageId": 101, "userId": 3})])
    receipts = chat_ops.record_receipts(messages, accounts, requests)
    inbox = {(r["viewer_id"], r["chat_id"]): r for r in
             chat_ops.chat_inbox(chats, members, accounts, messages, receipts).collect()}
    assert inbox[(3, 10)]["unread"] is False      # read the last one, never the earlier one
    assert inbox[(2, 10)]["unread"] is True
    assert inbox[(1, 10)]["unread"] is False      # sender's own receipt
    assert inbox[(1, 10)]["read_count"] == 2
    assert inbox[(2, 20)]["position"] == 1 and inbox[(2, 10)]["position"] == 2


def test_same_receipt_twice_keeps_first_time(spark):
    accounts, chats, members, messages = _chat_world(spark)
    requests = _requests(spark, [(5, "mark_read", 3, None, {"messageId": 100, "userId": 3}),
                                 (7, "mark_read", 3, None, {"messageId": 100, "userId": 3}),
                                 (8, "mark_read", 3, None, {"messageId": 999, "userId": 3}),
                                 (9, "mark_read", 3, None, {"messageId": 100, "userId": 42})])
    receipts = chat_ops.record_receipts(messages, accounts, requests)
    got = receipts.where((F.col("message_id") == 100) & (F.col("user_id") == 3)).collect()
    assert len(got) == 1 and got[0]["read_at"] == T + dt.timedelta(minutes=5)
    assert receipts.count() == 4 + 1
    again = chat_ops.record_receipts(messages, accounts, requests.unionByName(requests))
    assert sorted(again.collect()) == sorted(receipts.collect())


def test_history_keeps_unknown_senders_and_counts_repeated_rows(spark):
    accounts, _, _, messages = _chat_world(spark)
    # made-up rows for the test: a message without sender or time, one of an unknown sender, one stored twice
    more = spark.createDataFrame([(300, None, None, None, None, T), (301, "?", 42, None, T, T), (100, "hi", 2, 10, T, T)], MESSAGES)
    messages = messages.unionByName(more)
    accounts = accounts.unionByName(accounts.where("id = 3"))
    requests = _requests(spark, [(1, "mark_read", 3, None, {"messageId": 100, "userId": 3})])
    history = chat_ops.message_history(messages, accounts, chat_ops.record_receipts(messages, accounts, requests))
    got = sorted((r["id"], r["sender_username"], r["read_count"], r["seen"], r["position"]) for r in history.collect())
    assert got == [(100, "bob", 2, True, 1), (100, "bob", 2, True, 2), (101, "kara", 1, False, 3), (200, "bob", 1, False, 1),
                   (201, "cy", 1, False, 2), (201, "cy", 1, False, 3), (300, None, 1, False, 2), (301, None, 1, False, 1)]


def test_named_group_matches_on_name_only(spark):
    accounts, chats, members, messages = _chat_world(spark)
    hits = {(r[0], r[1]) for r in chat_ops.search_chats(chats, members, accounts, "ka").collect()}
    # "kara" is a member of group 10, but the group is named "Team"
    assert (2, 10) not in hits and (3, 10) not in hits
    hits = {(r[0], r[1]) for r in chat_ops.search_chats(chats, members, accounts, "COLE").collect()}
    assert hits == {(2, 20)}   # the viewer's own name never matches


def test_labels(spark):
    accounts, chats, members, messages = _chat_world(spark)
    receipts = chat_ops.record_receipts(messages, accounts, _requests(spark, []))
    inbox = chat_ops.chat_inbox(chats, members, accounts, messages, receipts)
    labels = {(r[0], r[1]): r for r in chat_ops.chat_labels(inbox, members, accounts).collect()}
    assert labels[(2, 20)]["title"] == "Cole (cy)"
    assert labels[(3, 20)]["title"] == "Bo Bay (bob)"
    assert labels[(2, 20)]["preview"] == "No messages yet"
    assert labels[(1, 10)]["title"] == "Team" and labels[(1, 10)]["time"] == "10:05 AM"


def test_delete_admin_who_sent_last_message(spark):
    accounts, chats, members, messages = _chat_world(spark)
    receipts = chat_ops.record_receipts(messages, accounts, _requests(spark, []))
    out = changes.cascade_delete_account(accounts, chats, members, messages, receipts, 1)
    row = out["chats"].where("id = 10").first()
    assert row["group_admin_id"] is None and row["last_message_id"] is None
    assert out["chat_members"].where("user_id = 1").count() == 0
    assert out["message_reads"].where("message_id = 101 OR user_id = 1").count() == 0
    assert out["chats"].count() == 2


def test_membership_and_renames_are_admin_only(spark):
    accounts, chats, members, messages = _chat_world(spark)
    requests = _requests(spark, [
        (1, "add_member", 2, 10, {"chatId": 10, "userId": 1}),     # not the admin
        (2, "remove_member", 1, 10, {"chatId": 10, "userId": 3}),
        (3, "add_member", 1, 10, {"chatId": 10, "userId": 3}),     # the last command wins
        (4, "remove_member", 1, 10, {"chatId": 10, "userId": 2}),
        (5, "add_member", 1, 10, {"chatId": 10, "userId": 77}),    # unknown account
        (6, "rename_group", 1, 10, {"chatId": 10, "chatName": "Crew"}),
        (7, "rename_group", 2, 20, {"chatId": 20, "chatName": "Nope"}),
    ])
    pairs = {(r[0], r[1]) for r in changes.apply_membership(requests, chats, members, accounts).collect()}
    assert pairs == {(10, 1), (10, 3), (20, 2), (20, 3)}
    names = {r["chat_id"]: (r["name"], r["updated_at"]) for r in changes.rename_groups(requests, chats).collect()}
    assert names[10] == ("Crew", T + dt.timedelta(minutes=6)) and names[20][0] is None


def test_unknown_product_counts_under_null_category(spark):
    # made-up sales lines and dimensions for the test
    lines = spark.createDataFrame(
        [("t1", "c1", T, "card", "S1", "p1", 1, 10, 0, 10), ("t1", "c1", T, "card", "S1", "p-unknown", 1, 30, 0, 30)],
        "transaction_id string, customer_id string, transaction_date timestamp_ntz, payment_method string, "
        "store_id string, product_id string, quantity int, unit_price int, discount int, line_total int",
    ).withColumns({c: F.col(c).cast("decimal(18,2)") for c in ["unit_price", "discount", "line_total"]}) \
     .withColumn("total_amount", F.lit(40).cast("decimal(18,2)"))
    products = spark.createDataFrame([("p1", "Bag", "Home", "x", "y")],
                                     "product_id string, product_name string, category string, subcategory string, "
                                     "brand string")
    customers = spark.createDataFrame([("c1", "A", "B", "a@b", None)],
                                      "customer_id string, first_name string, last_name string, email string, "
                                      "segment string")
    enriched = enrich_sales(lines, products, customers)
    cats = {r["category"]: r["total_sales"] for r in sales_by_category(enriched).collect()}
    assert cats == {"Home": 10, None: 30}
    seg = sales_by_segment(enriched).first()
    assert (seg["transaction_count"], seg["avg_transaction_value"]) == (2, 20)


def test_view_averages_per_line_and_per_transaction(spark):
    # made-up fact lines and customers for the test
    fact = spark.createDataFrame(
        [("c1", "t1", T, "p1", 20260220, 10), ("c1", "t1", T, "p1", 20260220, 30)],
        "customer_id string, transaction_id string, transaction_date timestamp_ntz, product_id string, "
        "date_key int, line_total int").withColumn("line_total", F.col("line_total").cast("decimal(18,2)"))
    customers = spark.createDataFrame(
        [("c1", "A", "B", "e", "p", "ci", "st", "co"), ("c2", "N", "O", "e", "p", "ci", "st", "co")],
        "customer_id string, first_name string, last_name string, email string, phone string, city string, "
        "state string, country string")
    products = spark.createDataFrame([("p1", "Home")], "product_id string, category string")
    c360 = {r["customer_id"]: r for r in customer_360(customers, fact, products).collect()}
    assert (c360["c1"]["total_transactions"], c360["c1"]["avg_transaction_value"]) == (1, 20)
    assert (c360["c2"]["total_transactions"], c360["c2"]["categories_purchased"], c360["c2"]["total_spent"]) == (0, 0, None)
    trend = sales_trend(fact, build_date_dim(spark, "2026-02-01", "2026-02-28")).first()
    assert (trend["transaction_count"], trend["avg_transaction_value"]) == (1, 40)


def test_empty_staging_writes_nothing(spark, sf0001, scratch, tmp_path):
    # a landing area whose extracts are all older than the run: nothing is staged
    root = str(tmp_path / "quiet")
    for name in ["customer_db", "landed_objects", "customer_dim"]:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "customer_db":
            df = df.where(F.lit(False))
        if name == "landed_objects":
            df = df.where(F.col("source_system") == "none")
        df.write.parquet(f"{root}/{name}.parquet")
    out = f"{scratch}/quiet_job"
    dim, record, staged = run_customer_job(spark, root, out_root=out)
    rec = record.first()
    assert rec["status"] == "success" and rec["records_processed"] == 0
    assert dim.count() == spark.read.parquet(f"{sf0001}/customer_dim.parquet").count()
    assert staged is None and os.listdir(out) == ["ops"]
