"""Sales analytics: recent lines, enrichment, four summaries and the whole job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.config import RUN_AS_OF
from lumenflow.functions.common import execution_id as make_execution_id
from lumenflow.operators import sales as ops
from lumenflow.publishing import publication
from lumenflow.session import cut_lineage, warehouse_root
from lumenflow.sinks import append_run_log, run_record, stamp_run
from lumenflow.sources.tables import read_table


def recent_sales_lines(spark: SparkSession, root: str, as_of: str = RUN_AS_OF, days: int = 30) -> DataFrame:
    """Transaction headers joined to items, from midnight ``days`` before the run."""
    return ops.recent_sales_lines(
        read_table(spark, root, "sales_transactions"), read_table(spark, root, "transaction_items"), as_of, days
    )


def enriched_sales(
    spark: SparkSession, root: str, as_of: str = RUN_AS_OF, days: int = 30,
    products: bool = True, customers: bool = True,
) -> DataFrame:
    """Recent lines with product and customer attributes (left joins).

    ``products=False`` / ``customers=False`` leave that dimension's columns
    NULL without joining it; the summaries use this to join only what they
    group or measure by.
    """
    return ops.enrich_sales(
        recent_sales_lines(spark, root, as_of, days),
        read_table(spark, root, "products") if products else None,
        read_table(spark, root, "customer_dim") if customers else None,
    )


def sales_by_category(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    return ops.sales_by_category(enriched_sales(spark, root, as_of, customers=False))


def sales_by_segment(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    return ops.sales_by_segment(enriched_sales(spark, root, as_of, products=False))


def sales_by_date(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    return ops.sales_by_date(enriched_sales(spark, root, as_of, products=False, customers=False))


def customer_purchase_frequency(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    return ops.customer_frequency(enriched_sales(spark, root, as_of, products=False))


def top_categories_30d(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """Which categories sold most in the last 30 days, ranked by total sales."""
    return ops.rank_categories(sales_by_category(spark, root, as_of))


def ordered_sales_reports(spark: SparkSession, root: str, as_of: str = RUN_AS_OF) -> DataFrame:
    """The segment, date and customer reports in reading order: best sellers first, days in sequence."""
    return ops.ordered_reports(cut_lineage(ops.summary_sets(enriched_sales(spark, root, as_of, products=False))))


SUMMARY_TABLES = ["sales_by_category", "sales_by_segment", "sales_by_date", "customer_purchase_frequency"]


def sales_analytics(
    spark: SparkSession, root: str, as_of: str = RUN_AS_OF, out_root: str | None = None, days: int = 30
) -> DataFrame:
    """The whole sales job; returns its run record.

    One scan of the enriched lines computes all four summaries and the line
    count (grouping sets). That small result is kept, so that each of the four
    tables reuses it instead of recomputing the join. The stamped summaries are
    published together (``published_tables(spark, root, "sales_analytics")``),
    and the run record is appended to the run log. Errors are recorded, not
    raised, and the caller's session is left running.
    """
    out = (out_root or warehouse_root(spark) + "/lumenflow").rstrip("/")
    run_id = make_execution_id("sales", as_of)
    try:
        sets = cut_lineage(ops.summary_sets(enriched_sales(spark, root, as_of, days)))
        with publication(spark, root, "sales_analytics", run_id, out_root) as run:
            for name in SUMMARY_TABLES:
                run.write(name, stamp_run(ops.split_summary(sets, name), run_id, as_of))
        total = sets.where(F.col("set_id") == "total").select("row_n").first()
        records = int(total["row_n"]) if total is not None else 0
        record = run_record(spark, run_id, as_of, records)
    except Exception as exc:  # a failed run is reported in the run log
        record = run_record(spark, run_id, as_of, None, f"{type(exc).__name__}: {exc}")
    append_run_log(record, f"{out}/ops/etl_run_log")
    return record
