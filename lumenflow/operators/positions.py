"""Dense 1..n positions without funnelling rows through one task.

A window with an ORDER BY but no PARTITION BY sorts every row in a single
task; a window partitioned by a hot key does the same for that key. These
operators number rows the way a distributed sort does instead: rows are sorted
in parallel, each slice numbers its own rows, and a small table of slice sizes
(bounded by the number of slices, not by the data) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenflow.session import cut_lineage


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """Add ``name`` = 1..n of type ``kind`` following ``order`` over the whole DataFrame.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering is reproducible when a task is retried. The sorted rows are
    checkpointed first: the slice sizes and the numbered rows then read the
    very same slices, whatever adaptive execution would have coalesced in two
    separate evaluations of the sort.
    """
    ordered = cut_lineage(df.orderBy(*order))
    tagged = ordered.withColumn("_slice", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    sizes = tagged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    # One row per slice: the number of shuffle partitions bounds this table.
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_slice", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_slice")
    return numbered.withColumn(
        name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast(kind)
    ).drop("_slice", "_row", "_first", "_offset")


def position_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    coarse: Column,
    coarse_ascending: bool = True,
    coarse_nulls_last: bool = True,
    name: str = "position",
) -> DataFrame:
    """Add ``name`` = 1..n per ``keys`` following ``order``, safe for hot keys.

    ``coarse`` must be a coarsening of the leading sort key that never
    contradicts ``order`` (for example the hour of a timestamp ordered by
    that timestamp). Rows are numbered inside each (keys, coarse) bucket, so a
    key holding a third of all rows is still spread over many tasks; bucket
    sizes are summed per key to give each bucket its offset.

    A struct names the bucket. Structs are equal also where fields of both are
    NULL, so the offsets join on it and the numbered rows stay where they are.
    """
    bucketed = df.withColumn("_bucket", F.struct(*keys, coarse.alias("_coarse")))
    local = Window.partitionBy("_bucket").orderBy(*order)
    numbered = bucketed.withColumn("_local", F.row_number().over(local))
    coarse_col = F.col("_bucket._coarse")
    if coarse_ascending:
        bucket_order = coarse_col.asc_nulls_last() if coarse_nulls_last else coarse_col.asc_nulls_first()
    else:
        bucket_order = coarse_col.desc_nulls_last() if coarse_nulls_last else coarse_col.desc_nulls_first()
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*[F.col("_bucket")[k] for k in keys]).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return numbered.join(offsets, "_bucket").withColumn(
        name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_bucket", "_local", "_offset")
