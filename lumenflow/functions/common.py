"""Small shared column helpers: literals for instants, money rounding, stamps."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def parse_instant(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value).replace("T", " "))


def ntz_literal(value: str | datetime) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons push down as plain constants."""
    return F.lit(parse_instant(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


_EPOCH = datetime(1970, 1, 1)


def utc_literal(value: str | datetime) -> Column:
    """A TIMESTAMP literal for an instant given as UTC wall time (session zone ignored)."""
    delta = parse_instant(value) - _EPOCH
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def utc_wall(col: str | Column) -> Column:
    """UTC wall time (TIMESTAMP_NTZ) of an instant, whatever the session time zone."""
    column = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(column), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def midnight_days_before(as_of: str | datetime, days: int) -> datetime:
    """Midnight at the start of the calendar day ``days`` before ``as_of``."""
    moment = parse_instant(as_of)
    return datetime(moment.year, moment.month, moment.day) - timedelta(days=days)


def execution_id(pipeline: str, as_of: str | datetime) -> str:
    """Run identifier ``<pipeline>_pipeline_yyyyMMdd_HHmmss``."""
    return f"{pipeline}_pipeline_{parse_instant(as_of).strftime('%Y%m%d_%H%M%S')}"


def exact_sum(col: str | Column, type_: str = MONEY_TYPE) -> Column:
    """Sum of a decimal column, cast back to its stored type."""
    return F.sum(col).cast(type_)


def exact_mean(col: str | Column, scale: int = 2, type_: str = MONEY_TYPE) -> Column:
    """Mean of the non-NULL values, rounded half-up at ``scale`` places.

    Dividing an exact decimal sum by the count keeps 12 or more fraction
    digits before the single rounding step, so ties round as on paper.
    """
    column = F.col(col) if isinstance(col, str) else col
    total = F.sum(column.cast("decimal(28,2)"))
    return F.round(total / F.count(column).cast("decimal(20,0)"), scale).cast(type_)


def exact_int_mean(col: str | Column, scale: int = 2, type_: str = "decimal(10,2)") -> Column:
    """Mean of a whole-number column, rounded half-up at ``scale`` places."""
    column = F.col(col) if isinstance(col, str) else col
    total = F.sum(column.cast("bigint")).cast("decimal(20,0)")
    return F.round(total / F.count(column).cast("decimal(20,0)"), scale).cast(type_)
