"""Running maxima and neighbouring rows in a global order, computed in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenflow.session import cut_lineage


def sorted_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows in ranges of ``order`` that hold about equally many: adds ``_range`` and ``_row``, which grows along ``order``.

    The bounds come from a sample of the rows themselves, so a busy moment is
    cut into as many ranges as its rows need. Rows are built once for the
    sample and the sort, and the sorted rows are checkpointed.
    """
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = cut_lineage(rows.orderBy(*order))
    rows.unpersist()
    return ordered.withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})


def maxima_before(df: DataFrame, values: dict[str, str], order: Sequence[Column], overall: dict[str, str] | None = None) -> DataFrame:
    """For each ``name: value`` add ``name`` = greatest ``value`` among rows strictly earlier in ``order``, a total order.

    One window pass for each range of rows gives the running maxima inside
    it; a table with one row per range (as many as the sort has partitions)
    gives every range the maxima of all before it. Pass only the columns
    needed, since the rows are checkpointed. ``overall`` optionally maps a
    name to a column that holds the greatest ``value`` of the whole input.
    """
    rows = sorted_ranges(df, order)
    inside = Window.partitionBy("_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy("_range").agg(*[F.max(value).alias(f"_top_{name}") for name, value in values.items()])
    carried = tops.select(
        "_range",
        *[F.max(f"_top_{name}").over(earlier).alias(f"_carried_{name}") for name in values],
        *[F.max(f"_top_{name}").over(Window.partitionBy()).alias(column) for name, column in (overall or {}).items()],
    )
    joined = rows.withColumns({name: F.max(value).over(inside) for name, value in values.items()}).join(carried, "_range")
    whole = joined.withColumns({name: F.greatest(name, f"_carried_{name}") for name in values})
    return whole.drop("_range", "_row", *[f"_carried_{name}" for name in values])


def neighbour(rows: DataFrame, values: Sequence[str], name: str, following: bool = False) -> DataFrame:
    """Add ``name``: a struct of ``values`` of the row before (or ``following``) in the order of ``sorted_ranges``.

    Rows may have been filtered since; the neighbour is the nearest one left.
    Inside a range it comes from a window; across ranges from a table with one
    row per range. The first (or last) row of all has NULL.
    """
    step = F.lead if following else F.lag
    at_edge = F.min_by if following else F.max_by
    struct = F.struct(*values)
    edges = rows.groupBy("_range").agg(at_edge(struct, F.col("_row")).alias("_edge"))
    across = edges.select("_range", step("_edge").over(Window.orderBy("_range")).alias("_across"))
    inside = rows.withColumn(name, step(struct).over(Window.partitionBy("_range").orderBy("_row")))
    return inside.join(across, "_range").withColumn(name, F.coalesce(name, "_across")).drop("_across")


def max_before(df: DataFrame, value: str, order: Sequence[Column], name: str = "max_before", overall: str | None = None) -> DataFrame:
    """``maxima_before`` for one value; ``overall`` names the column for its greatest value."""
    return maxima_before(df, {name: value}, order, {name: overall} if overall else None)
