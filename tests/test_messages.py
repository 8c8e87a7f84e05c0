"""Broker messages are events only if they hold one complete JSON object and nothing else."""

import pytest
from pyspark.sql import functions as F

from lumenflow.session import folder_name
from lumenflow.sources.broker import iso_instant, parse_events
from lumenflow.streaming.activity import read_messages

GOOD = '{"user_id": "u1", "event_type": "login"}'


@pytest.mark.parametrize(
    ("text", "user"),
    [(GOOD, "u1"), (GOOD + "\n", "u1"), ("\t" + GOOD + "\r\n", "u1"), (GOOD + GOOD, None), (GOOD + "}", None), (GOOD + "," + GOOD, None), (GOOD + "] x", None), (GOOD[:-1], None), ("null", None), ("[" + GOOD + "]", None), ("", None)],
)
def test_complete_objects(spark, text, user):
    messages = spark.createDataFrame([(text,)], "text string").select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"), F.col("text").cast("binary").alias("value"))
    assert parse_events(messages).first()["user_id"] == user


def test_time_with_a_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2026-01-01T00:00:00Z",), ("2026-01-01T00:00:00Z\n",)], "t string").select(iso_instant(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True, False]


def test_stream_reads_only_the_named_table(spark, sf0001, tmp_path):
    messages = spark.read.parquet(f"{sf0001}/activity_messages.parquet").limit(5)
    for name in ("messages.parquet", "messages.parquet_old"):
        messages.write.parquet(f"{tmp_path}/{name}")
    query = read_messages(spark, f"{tmp_path}/messages.parquet").writeStream.format("memory").queryName("only_named").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("only_named").count() == 5


def test_paths_never_share_a_folder():
    assert len({folder_name(p) for p in ("/data/eu-1", "/data/eu_1", "/other" + "/x" * 60, "/another" + "/x" * 60)}) == 4
    assert folder_name("/data/a/") == folder_name("/data/a")
