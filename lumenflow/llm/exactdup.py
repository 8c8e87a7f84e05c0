"""Exact duplicates across a growing collection, found by a stream with keyed state.

The stream reads every file of a collection once and keeps, for each digest of
a text, how many rows had it and which of them stays: its identifier and the
place of its content (file and row). The state lies in RocksDB on the
executors' disks, with checkpoints in a shared folder, and never expires, so a
copy is found however much later it arrives, and new files cost only their own
rows. Wherever a digest was met again, the full texts are compared as well.

Only Spark's own expressions are used; no text passes through Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.llm.components import checkpointed

# State on disk, without the megabytes that each of its many small stores would otherwise reserve ahead.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Words of 64 bits in the filter that spares single texts the comparison: 2**20 rows at most, about 16 MB.
FILTER_WORDS = 1 << 20


def squeezed(text: Column) -> Column:
    """A text with each run of blanks, tabs and line breaks as one blank; a null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def register_texts(spark: SparkSession, path: str, registry: str, *, digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000) -> None:
    """Bring the registry up to date with the Parquet files under `path` (columns `doc_id`, `text`).

    Files that an earlier call has read are not read again. `registry` is a
    folder on shared storage; a call that was interrupted is finished by the
    next one. Each micro-batch writes the entries it has changed.
    """
    # A last character in brackets makes a glob of a full name, so that a single file can be read as a stream.
    source = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
    files = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    entries = _rows(files, digest).groupBy("digest").agg(F.min("row").alias("keep"), F.count(F.lit(1)).alias("size"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{registry}/entries/batch={batch}")

    with _disk_backed_state(spark):
        stream = entries.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{registry}/checkpoint").trigger(availableNow=True).start()
        stream.awaitTermination()


def _rows(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Each row's digest, text and `row`: identifier and place, so ordered that rows without identifier come last."""
    place = docs.metadataColumn("_metadata")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", place["file_path"].alias("file"), place["row_index"].alias("at"))
    return docs.select(row.alias("row"), squeezed(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))


@contextmanager
def _disk_backed_state(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def find_copies(spark: SparkSession, path: str, registry: str, *, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row for every document under `path`: `doc_id`, `keep_id`, `group_size`, `kept`, `digest`.

    Of equal texts (see `squeezed`) the row with the smallest `doc_id` stays.
    Of rows that also share the identifier the first in its file stays, and a
    row without identifier only if all are without. Null texts count as empty
    ones, which are equal to each other. Other columns of the files are not
    read, whatever their names; an empty table gives an empty result.

    `register_texts` must have read the same files with the same digest.
    Digests that different texts share are found by comparing the texts and
    settled by them.
    """
    rows = _rows(spark.read.parquet(path), digest)
    repeated = checkpointed(_repeated(spark, registry))
    clashing = _clashing(rows, repeated)
    found = rows.select("row", "digest").join(repeated, "digest", "left")
    if not clashing.isEmpty():
        apart = rows.join(clashing, "digest")
        by_text = apart.groupBy("digest", "text").agg(F.min("row").alias("keep"), F.count(F.lit(1)).alias("size"))
        settled = apart.join(by_text, ["digest", "text"]).select("digest", "row", "keep", "size")
        found = found.join(clashing, "digest", "left_anti").unionByName(settled)
    keep = F.coalesce("keep", "row")
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        keep["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("row")).alias("kept"),
        "digest",
    )


def _repeated(spark: SparkSession, registry: str) -> DataFrame:
    """The latest entry of each digest that was met more than once; its count only ever grows."""
    entries = spark.read.parquet(f"{registry}/entries").where("size > 1")
    return entries.groupBy("digest").agg(F.max_by("keep", "size").alias("keep"), F.max("size").alias("size"))


def _clashing(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Digests that different texts share, found by comparing the full texts of all rows whose digest was met again.

    A filter of bounded size first sets aside most texts whose digest is
    single. Of a digest's texts, each task passes on the smallest and the
    largest, which are equal if all are, so a large group is no burden.
    """
    place = F.pmod(F.xxhash64("digest"), F.lit(64 * FILTER_WORDS))
    word, bit = F.floor(place / 64).cast("int"), (place % 64).cast("int")
    bits = repeated.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    likely = rows.select("digest", "text", word.alias("word"), bit.alias("bit")).join(F.broadcast(bits), "word").where(F.getbit("bits", F.col("bit")) == 1)
    extremes = likely.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    return checkpointed(extremes.where("low != high").select("digest"))
