"""Type-1 upsert (merge) of a change set into a keyed table, as a new snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    preserve: Sequence[str] = (),
    target_only: Sequence[str] = (),
) -> DataFrame:
    """Merge ``changes`` into ``target`` on ``key``; nothing is deleted.

    - key only in target: the row is unchanged;
    - key in both: every column takes the change's value, even NULL, except
      ``preserve`` columns, which keep the target's value;
    - key only in changes: the change row is inserted, with ``target_only``
      columns (and any column the changes lack) NULL.

    Presence decides, not ``coalesce``, so a NULL in a change really
    overwrites. The plan never shuffles the target: a run's changes are
    usually far smaller than the table, so the untouched rows are an anti
    join against the change keys and the preserved values a semi join, both
    of which adaptive execution broadcasts from the (measured) change side;
    only the changed rows meet the preserved columns. Applying the same
    changes twice gives the same table as applying them once.
    """
    columns = target.columns
    change_cols = set(changes.columns)
    change_keys = changes.select(key).distinct()
    untouched = target.join(change_keys, key, "left_anti")
    kept_cols = [c for c in columns if c != key and (c in preserve or c in target_only or c not in change_cols)]
    previous = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in kept_cols]).join(
        change_keys, key, "left_semi"
    ).withColumn("_in_t", F.lit(True))
    changed = changes.join(previous, key, "left")
    out = []
    for col in columns:
        if col == key:
            value = F.col(key)
        elif col in kept_cols:
            tv = F.col(f"_t_{col}")
            if col in preserve and col in change_cols:
                value = F.when(F.col("_in_t"), tv).otherwise(F.col(col))
            else:
                value = tv
        else:
            value = F.col(col)
        out.append(value.cast(target.schema[col].dataType).alias(col))
    return untouched.select(*columns).unionByName(changed.select(*out))
