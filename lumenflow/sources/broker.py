"""Broker messages (key, value bytes, topic, partition, offset, timestamp) to events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenflow.schemas import EVENT_FIELDS

# Every field is read as text first; the event time is typed separately so a
# bad time nulls only that field.
EVENT_TEXT_SCHEMA = ", ".join(f"`{name}`: string" for name in EVENT_FIELDS)

# ISO-8601 date-time with a 'T', optional fraction up to microseconds, and a
# zone given as 'Z' or a numeric offset. Epoch seconds or zone-less text fail.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)\z"


def iso_instant(col: Column) -> Column:
    """An ISO-8601 instant with a zone, else NULL."""
    return F.when(col.rlike(ISO_INSTANT), F.try_to_timestamp(col))


def parse_events(messages: DataFrame) -> DataFrame:
    """Decode message values as UTF-8 JSON into the 13 event fields.

    A value that is not one complete JSON object gives NULL in every field;
    a missing member or JSON null gives NULL; strings keep their exact text.
    Adds ``partition``, ``offset`` and ``broker_time`` for ordering.
    """
    text = F.col("value").cast("string")
    # The parser stops after the first complete value, so the text is read as
    # the first element of an array that an empty object ends: only with one
    # complete object and nothing else has the array two elements.
    closed = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<struct<{EVENT_TEXT_SCHEMA}>>")
    # Decoding sits inside a generator (inline of a one-element array): later
    # filters on event fields cannot be pushed below it, so each message is
    # decoded exactly once instead of once per predicate that reads a field.
    decoded = messages.select(
        "partition", "offset", F.col("timestamp").alias("broker_time"),
        F.inline(F.array(F.struct(closed.alias("_read")))),
    )
    complete = (F.size("_read") == 2) & F.col("_read")[0].isNotNull()
    fields = []
    for name in EVENT_FIELDS:
        value = F.col("_read")[0][name]
        if name == "timestamp":
            value = iso_instant(value)
        fields.append(F.when(complete, value).alias(name))
    return decoded.select("partition", "offset", "broker_time", *fields)


def valid_events(parsed: DataFrame) -> DataFrame:
    """Events with both a user and an event type; '' values, NULL times and repeats pass."""
    return parsed.where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
