"""Customer integration job and its stages over the input tables."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.config import CHURN_AS_OF, RUN_AS_OF
from lumenflow.functions.common import execution_id as make_execution_id
from lumenflow.functions.common import ntz_literal, parse_instant
from lumenflow.operators import customers as ops
from lumenflow.operators.churn import churn_probabilities
from lumenflow.publishing import publication
from lumenflow.session import cut_lineage_counted, warehouse_root
from lumenflow.sinks import append_run_log, publish_snapshot, run_record
from lumenflow.sources import customers as src
from lumenflow.sources.tables import read_table


def changed_db_customers(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Database customers changed since midnight of the day before the run."""
    return src.read_changed_since(read_table(spark, root, "customer_db"), as_of)


def crm_contacts_since(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """CRM contacts from all landed pages, modified within 24 hours before the run."""
    return src.read_crm_contacts(read_table(spark, root, "landed_objects"), as_of)


def latest_customer_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest customer CSV export in the landing area."""
    return src.read_latest_csv(read_table(spark, root, "landed_objects"))


def rejected_customer_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of all landed customer exports that can't be loaded, with their text and the reason."""
    return src.rejected_records(read_table(spark, root, "landed_objects"))


def _conformed(spark: SparkSession, root: str, as_of: str, landed_until: str | None = None) -> DataFrame:
    objects = read_table(spark, root, "landed_objects")
    if landed_until is not None:
        objects = objects.where(F.col("last_modified") <= ntz_literal(landed_until))
    return ops.conform_sources(
        src.read_changed_since(read_table(spark, root, "customer_db"), as_of),
        src.read_crm_contacts(objects, as_of, keep_position=True),
        src.read_latest_csv(objects, keep_position=True),
    )


def conformed_customer_sources(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """The three extracts under one schema, each row tagged with its source."""
    return ops.drop_positions(_conformed(spark, root, as_of))


def dedupe_customers(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """One surviving row per customer: file beats CRM beats database."""
    return ops.drop_positions(ops.dedupe_customers(_conformed(spark, root, as_of)))


def customer_staging(
    spark: SparkSession, root: str, as_of: str = RUN_AS_OF, landed_until: str | None = None
) -> DataFrame:
    """Deduplicated customers, cleaned and stamped, as written to staging.

    ``landed_until`` leaves out objects that landed later, for a run that is made up for.
    """
    survivors = ops.drop_positions(ops.dedupe_customers(_conformed(spark, root, as_of, landed_until)))
    return ops.clean_customers(survivors, make_execution_id("customer", as_of), as_of).select(*ops.STAGING_COLUMNS)


def customer_dim_upsert(spark: SparkSession, root: str, as_of: str = RUN_AS_OF, out_root: str | None = None) -> DataFrame:
    """Merge this run's staged customers into the dimension; returns the new snapshot as written.

    The staged rows are written first, since the merge reads them several times.
    """
    staged = publish_snapshot(spark, root, "customer_staging", {"staged": customer_staging(spark, root, as_of)}, out_root)["staged"]
    merged = ops.upsert_customers(read_table(spark, root, "customer_dim"), staged)
    return publish_snapshot(spark, root, "customer_dim_upsert", {"customer_dim": merged}, out_root)["customer_dim"]


class CustomerRun(NamedTuple):
    """What a run of the customer job leaves: the dimension, its run record and the customers it has merged, if any."""

    dimension: DataFrame
    record: DataFrame
    staged: DataFrame | None


def run_customer_job(
    spark: SparkSession,
    root: str,
    as_of: str = RUN_AS_OF,
    out_root: str | None = None,
    dimension: DataFrame | None = None,
    landed_until: str | None = None,
    job: str = "customer_integration",
) -> CustomerRun:
    """Run the whole customer job on ``dimension``, by default the input table.

    Steps: extract the three sources with declared string types, conform,
    deduplicate (NULL ids rejected), clean and stamp; then - only when rows
    remain - write the staging table, merge it into the dimension, and publish
    both together. What earlier runs have published stays as it is. The run
    record is appended to the run log either way.
    """
    out = (out_root or warehouse_root(spark) + "/lumenflow").rstrip("/")
    run_id = make_execution_id("customer", as_of)
    staged = None
    dimension = read_table(spark, root, "customer_dim") if dimension is None else dimension
    try:
        rows, records = cut_lineage_counted(customer_staging(spark, root, as_of, landed_until))
        if records > 0:
            with publication(spark, root, job, run_id, out_root) as run:
                staged = run.write("customer_data", rows)
                merged = run.write("customer_dim", ops.upsert_customers(dimension, staged))
            dimension = merged
        record = run_record(spark, run_id, as_of, records)
    except Exception as exc:  # a failed run is reported in the run log
        record = run_record(spark, run_id, as_of, None, f"{type(exc).__name__}: {exc}")
    append_run_log(record, f"{out}/ops/etl_run_log")
    return CustomerRun(dimension, record, staged)


def customer_integration(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """The whole customer job; returns the dimension after the run, and raises if the run failed (once it is logged)."""
    run = run_customer_job(spark, root, as_of)
    if error := run.record.first()["error"]:
        raise RuntimeError(f"the customer run failed: {error}")
    return run.dimension


def customer_run_summary(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """The whole customer job; returns its run record."""
    return run_customer_job(spark, root, as_of).record


def missed_runs(
    spark: SparkSession, root: str, start: str, end: str, every_hours: int, out_root: str | None, dimension: DataFrame | None
) -> Iterator[tuple[str, CustomerRun]]:
    """Make up for missed runs in order, each on the dimension the one before it left.

    Every run sees only what had landed by its time and publishes its own
    tables. A failed run stops the row with its error, once it is logged.
    """
    moment = parse_instant(start)
    while moment <= parse_instant(end):
        as_of = str(moment)
        run = run_customer_job(spark, root, as_of, out_root, dimension, landed_until=as_of, job="customer_catch_up")
        if error := run.record.first()["error"]:
            raise RuntimeError(f"the customer run of {as_of} failed: {error}")
        yield as_of, run
        dimension = run.dimension
        moment += timedelta(hours=every_hours)


def customer_catch_up(
    spark: SparkSession,
    root: str,
    start: str = "2026-02-28 00:00:00",
    end: str = RUN_AS_OF,
    every_hours: int = 6,
    out_root: str | None = None,
    dimension: DataFrame | None = None,
) -> DataFrame:
    """Make up for missed customer runs; returns the dimension after the last.

    To resume, pass the next run's time as ``start`` and as ``dimension`` what
    the last run has published:
    ``published_tables(spark, root, "customer_catch_up")["customer_dim"]``.
    """
    last = dimension if dimension is not None else read_table(spark, root, "customer_dim")
    for _, run in missed_runs(spark, root, start, end, every_hours, out_root, dimension):
        last = run.dimension
    return last


def customer_history(
    spark: SparkSession,
    root: str,
    start: str = "2026-02-28 00:00:00",
    end: str = RUN_AS_OF,
    every_hours: int = 6,
    out_root: str | None = None,
) -> DataFrame:
    """Every state of each customer over a row of missed runs, with the runs from and until which it held."""
    runs = missed_runs(spark, root, start, end, every_hours, out_root, None)
    changes = [(as_of, run.staged, run.dimension) for as_of, run in runs if run.staged is not None]
    return ops.dimension_history(read_table(spark, root, "customer_dim"), changes)


__all__ = [
    "changed_db_customers", "crm_contacts_since", "latest_customer_file",
    "conformed_customer_sources", "dedupe_customers", "customer_staging", "customer_dim_upsert",
    "run_customer_job", "customer_integration", "customer_run_summary",
    "customer_catch_up", "customer_history",
]


def customer_source_overlap(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Per customer in this run's extracts: competing rows, sources, survivor, conflicts."""
    return ops.source_overlap(_conformed(spark, root, as_of))


def customer_churn(spark: SparkSession, root: str, as_of: str = CHURN_AS_OF) -> DataFrame:
    """Per customer who has bought before: the chance that they buy nothing in the next four weeks."""
    return churn_probabilities(read_table(spark, root, "sales_transactions"), as_of)
