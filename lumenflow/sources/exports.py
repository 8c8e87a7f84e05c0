"""Delimited exports, read line by line on many tasks.

Whether a line break ends a record depends on all quotes before it. Exports
are therefore split into chunks of lines. What a chunk does to an open or a
closed quote is known without the text before it, so the chunks are scanned
side by side, and only one short row for each is put in order.

Quoting is read as spreadsheets and database tools write it, and as tolerantly
as they read it: a quote opens a quoted part only at the very start of a field
and is ordinary text elsewhere; inside, two quotes stand for one; what follows
the closing quote up to the next comma belongs to the field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHUNK_LINES = 10_000
QUOTE = '"'
# Stands for two quotes while the single quote that closes a field is looked for.
PAIR, MARK = "\u0001p", "\u0001"


def landed_lines(objects: DataFrame) -> DataFrame:
    """Lines of exports whose whole text is in `body`: `object_key`, `chunk`, `line_no`, `line`."""
    lines = objects.select("object_key", F.posexplode(F.split("body", "\n")).alias("line_no", "line"))
    return lines.select("object_key", F.floor(F.col("line_no") / CHUNK_LINES).alias("chunk"), F.col("line_no").cast("long"), "line")


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the export files under `path`, which may be of any size: each block of a file is read by its own task."""
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_path").alias("object_key"), F.col("_metadata.file_block_start").alias("chunk"), F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def _splits(text: Column) -> Column:
    return F.split(text, ",")


def _closes(part: Column) -> Column:
    """Whether text inside quotes holds a quote that is not doubled."""
    return F.contains(F.replace(part, F.lit(QUOTE * 2), F.lit("")), F.lit(QUOTE))


def _open_after(line: Column, open_before: bool) -> Column:
    """Whether a quoted part is open at the end of a line."""

    def step(is_open: Column, part: Column) -> Column:
        opens = F.startswith(part, F.lit(QUOTE)) & ~_closes(F.substr(part, F.lit(2)))
        return F.when(is_open, ~_closes(part)).otherwise(opens)

    scanned = F.aggregate(_splits(line), F.lit(open_before), step)
    return F.when(F.contains(line, F.lit(QUOTE)), scanned).otherwise(F.lit(open_before))


def _running(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Combine what each row does to the quote with all rows before it in its group.

    `known` is the state after a row where it doesn't depend on the state
    before, else null; then `turns` says whether the row reverses it.
    """
    until = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_turns", F.sum(F.col("turns").cast("int")).over(until))
    rows = rows.withColumn("_last", F.last(F.when(F.col("known").isNotNull(), F.struct("known", "_turns")), ignorenulls=True).over(until))
    since = F.when(F.col("_last").isNull(), F.col("_turns")).otherwise(F.col("_turns") - F.col("_last._turns"))
    turned = since % 2 == 1
    return rows.withColumns({"known": F.col("_last.known") != turned, "turns": turned & F.col("_last").isNull()}).drop("_turns", "_last")


def _given(before: Column) -> Column:
    """State after a row of `_running`, given the state before its group."""
    return F.coalesce("known", before != F.col("turns"))


def export_records(lines: DataFrame) -> DataFrame:
    """Records of exports: `object_key`, `record_no` (0 for the header), `record`, `open`.

    `lines` come from `landed_lines` or `file_lines`. Records end at a line
    feed, with or without a carriage return before it. A line break inside
    quotes belongs to its field, and an empty line is no record. `open` says
    that the export ended inside quotes. An empty export has no records.
    """
    chunk, group = ["object_key", "chunk"], ["object_key"]
    closed, opened = _open_after(F.col("line"), False), _open_after(F.col("line"), True)
    effect = lines.withColumns({"_closed": closed, "_opened": opened})
    effect = effect.withColumns({"known": F.when(F.col("_closed") == F.col("_opened"), F.col("_closed")), "turns": F.col("_closed") & ~F.col("_opened")}).drop("_closed", "_opened")
    scanned = _running(effect, chunk, "line_no")
    in_chunk = Window.partitionBy(*chunk).orderBy("line_no")
    until = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    filled = ~F.col("line").isin("", "\r")

    # Records that start in the chunk up to each line, if it begins outside or inside quotes.
    starts = {"_outside": False, "_inside": True}
    scanned = scanned.withColumns({name: ~F.coalesce(F.lag(_given(F.lit(state))).over(in_chunk), F.lit(state)) & filled for name, state in starts.items()})
    counted = scanned.withColumns({f"{name}_n": F.sum(F.col(name).cast("int")).over(until) for name in starts})

    # One row for each chunk, put in order within its export.
    ends = counted.groupBy(*chunk).agg(*[F.max_by(c, "line_no").alias(c) for c in ("known", "turns", "_outside_n", "_inside_n")])
    in_export = Window.partitionBy(*group).orderBy("chunk")
    ends = _running(ends, group, "chunk").withColumn("_begins_open", F.coalesce(F.lag(_given(F.lit(False))).over(in_export), F.lit(False)))
    held = F.when(F.col("_begins_open"), F.col("_inside_n")).otherwise(F.col("_outside_n"))
    before = F.coalesce(F.sum(held).over(in_export.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begins = ends.select(*chunk, "_begins_open", before.alias("_before"))

    placed = counted.join(begins, chunk)
    start = F.when(F.col("_begins_open"), F.col("_inside")).otherwise(F.col("_outside"))
    number = F.col("_before") + F.when(F.col("_begins_open"), F.col("_inside_n")).otherwise(F.col("_outside_n"))
    was_open = F.coalesce(F.lag(_given(F.col("_begins_open"))).over(in_chunk), F.col("_begins_open"))
    numbered = placed.select(*chunk, "line_no", "line", (number - 1).alias("record_no"), (start | was_open).alias("_belongs"), _given(F.col("_begins_open")).alias("_open"))
    whole = numbered.where("_belongs").groupBy("object_key", "record_no").agg(F.array_sort(F.collect_list(F.struct("chunk", "line_no", "line", "_open"))).alias("_lines"))
    text, still_open = F.array_join(F.col("_lines.line"), "\n"), F.element_at("_lines", -1)["_open"]
    text = F.when(still_open, text).otherwise(F.regexp_replace(text, "\r\\z", ""))
    return whole.select("object_key", F.col("record_no").cast("long"), text.alias("record"), still_open.alias("open"))


def _value(field: Column) -> Column:
    """A field as it was before it was written."""
    marked = F.replace(F.replace(F.substr(field, F.lit(2)), F.lit(MARK), F.lit(MARK + "m")), F.lit(QUOTE * 2), F.lit(PAIR))
    closing = F.instr(marked, QUOTE)
    inside = F.when(closing > 0, F.substr(marked, F.lit(1), closing - 1)).otherwise(marked)
    after = F.when(closing > 0, F.substr(marked, closing + 1)).otherwise(F.lit(""))

    def plain(text: Column, quotes: str) -> Column:
        return F.replace(F.replace(text, F.lit(PAIR), F.lit(quotes)), F.lit(MARK + "m"), F.lit(MARK))

    return F.when(F.startswith(field, F.lit(QUOTE)), F.concat(plain(inside, QUOTE), plain(after, QUOTE * 2))).otherwise(field)


def fields(record: Column) -> Column:
    """The fields of a record as an array of texts."""

    def step(state: Column, part: Column) -> Column:
        waiting = state["waiting"]
        text = F.when(waiting.isNull(), part).otherwise(F.concat(waiting, F.lit(","), part))
        opens = F.startswith(part, F.lit(QUOTE)) & ~_closes(F.substr(part, F.lit(2)))
        is_open = F.when(waiting.isNull(), opens).otherwise(~_closes(part))
        done = F.when(is_open, state["done"]).otherwise(F.concat(state["done"], F.array(text)))
        return F.struct(done.alias("done"), F.when(is_open, text).alias("waiting"))

    def end(state: Column) -> Column:
        whole = F.when(state["waiting"].isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(state["waiting"])))
        return F.transform(whole, _value)

    begin = F.struct(F.array().cast("array<string>").alias("done"), F.lit(None).cast("string").alias("waiting"))
    return F.when(F.contains(record, F.lit(QUOTE)), F.aggregate(_splits(record), begin, step, end)).otherwise(_splits(record))


def column_names() -> Column:
    """The names in a header's `record`, trimmed and in lower case, without a byte order mark."""
    return F.transform(fields(F.regexp_replace("record", "\\A\ufeff", "")), lambda name: F.lower(F.trim(name)))


def named_fields(records: DataFrame) -> DataFrame:
    """Records after the header with their `fields` and the header's `names`.

    The headers are one row for each export, so joining them shuffles no records while they are few.
    """
    headers = records.where("record_no = 0").select("object_key", column_names().alias("names"))
    return records.where("record_no > 0").join(headers, "object_key").withColumn("fields", fields(F.col("record")))


def field(name: str) -> Column:
    """The field below a column name; null if it is empty, missing, or the header lacks the name."""
    at = F.array_position("names", name).cast("int") - 1
    return F.when(at >= 0, F.nullif(F.get("fields", at), F.lit("")))
