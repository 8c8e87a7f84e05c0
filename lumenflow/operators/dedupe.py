"""Keep one whole row per key, chosen by an explicit precedence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], precedence: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``precedence`` tuple.

    Written as a ``max_by`` aggregate instead of ``row_number`` over a window:
    the aggregate is combined map-side, so a key holding a third of all rows
    is reduced in every task before the shuffle rather than sorted in one.
    ``precedence`` should be NULL-free (wrap nullable parts in ``coalesce``)
    and end with something unique within a key so the survivor is
    deterministic.
    """
    value_cols = [c for c in df.columns if c not in keys]
    survivor = F.max_by(F.struct(*value_cols), F.struct(*precedence)).alias("_row")
    return df.groupBy(*keys).agg(survivor).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols]).select(
        *df.columns
    )
