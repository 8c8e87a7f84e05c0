"""Customer integration: conform three extracts, pick survivors, clean, stamp."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenflow.functions.common import ntz_literal
from lumenflow.functions.text import blank_if_null, digits_only, full_name, lower_email
from lumenflow.operators.dedupe import keep_last
from lumenflow.operators.upsert import merge_upsert
from lumenflow.schemas import CUSTOMER_COLUMNS, CUSTOMER_DIM_COLUMNS

# Source tags, and their precedence when one customer appears in several:
# the file export beats the CRM, which beats the database.
SOURCE_RANK = {"postgres": 1, "salesforce": 2, "s3": 3}

STAGING_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "street", "city", "state", "postal_code",
    "country", "full_name", "source", "created_at", "updated_at", "etl_execution_id", "etl_timestamp",
]

_POSITION_COLUMNS = ["_pos_object", "_pos_row"]


def conform_sources(db_rows: DataFrame, crm_rows: DataFrame, file_rows: DataFrame) -> DataFrame:
    """Bag union by column name, each row tagged with its source.

    ``address`` becomes ``street``. Position columns (CRM page key and record
    number, file record number) travel along for the survivor choice when the
    inputs carry them; an empty source simply contributes no rows.
    """
    db = db_rows.withColumnRenamed("address", "street")
    tagged = []
    for df, source, obj, row in [
        (db, "postgres", None, None),
        (crm_rows, "salesforce", "object_key", "record_no"),
        (file_rows, "s3", "object_key", "record_no"),
    ]:
        has_pos = obj is not None and obj in df.columns
        tagged.append(
            df.select(
                *[F.col(c) for c in CUSTOMER_COLUMNS],
                F.lit(source).alias("source"),
                (F.col(obj) if has_pos else F.lit(None).cast("string")).alias("_pos_object"),
                (F.col(row).cast("bigint") if has_pos else F.lit(None).cast("bigint")).alias("_pos_row"),
            )
        )
    union = tagged[0]
    for df in tagged[1:]:
        union = union.unionByName(df, allowMissingColumns=True)
    return union


def drop_positions(df: DataFrame) -> DataFrame:
    return df.drop(*_POSITION_COLUMNS)


def dedupe_customers(conformed: DataFrame) -> DataFrame:
    """One surviving whole row per ``customer_id`` (exact match); NULL ids are rejected.

    Survivor: highest-ranked source (file > CRM > database) whatever the
    change times say; within a source the greatest ``updated_at`` (NULL
    lowest), then the later page and record or the later file record.
    """
    rank = F.create_map(*[x for k, v in SOURCE_RANK.items() for x in (F.lit(k), F.lit(v))])[F.col("source")]
    precedence = [
        F.coalesce(rank, F.lit(0)),
        F.col("updated_at").isNotNull(),
        F.coalesce(F.col("updated_at"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")),
        F.coalesce(F.col("_pos_object"), F.lit("")),
        F.coalesce(F.col("_pos_row"), F.lit(-1)),
    ]
    survivors = keep_last(conformed.where(F.col("customer_id").isNotNull()), ["customer_id"], precedence)
    return survivors


def clean_customers(df: DataFrame, execution_id: str, as_of: str) -> DataFrame:
    """Staging form: lower-case email, digit-only phone, '' names, full name, run stamps."""
    return df.select(
        "customer_id",
        blank_if_null("first_name").alias("first_name"),
        blank_if_null("last_name").alias("last_name"),
        lower_email("email").alias("email"),
        digits_only("phone").alias("phone"),
        "street", "city", "state", "postal_code", "country",
        full_name("first_name", "last_name").alias("full_name"),
        "source", "created_at", "updated_at",
        F.lit(execution_id).alias("etl_execution_id"),
        ntz_literal(as_of).alias("etl_timestamp"),
    )


def upsert_customers(dimension: DataFrame, staged: DataFrame) -> DataFrame:
    """Type-1 upsert keyed on ``customer_id``: matches keep ``created_at`` and ``segment``."""
    return merge_upsert(
        dimension.select(*CUSTOMER_DIM_COLUMNS), staged, "customer_id", preserve=["created_at", "segment"]
    )


def dimension_history(first: DataFrame, runs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """States of each customer: the dimension's columns without the run stamps, ``valid_from`` and ``valid_to``.

    ``first`` is the dimension before the runs. Each run is given by its time,
    the customers it has merged and the dimension it left. A state lasts until
    a run changes any of its values; NULL is a value like others. Customers
    that no run has merged keep their one state and are never shuffled.
    """
    values = [c for c in CUSTOMER_DIM_COLUMNS if c not in ("etl_execution_id", "etl_timestamp")]
    never = F.lit(None).cast("timestamp_ntz")
    start = first.select(*values, never.alias("valid_from"))
    if not runs:
        return start.withColumn("valid_to", never)
    merged = [staged.select("customer_id") for _, staged, _ in runs]
    touched = reduce(DataFrame.unionByName, merged).distinct()
    seen = [start.join(touched, "customer_id", "left_semi")]
    seen += [left.join(ids, "customer_id", "left_semi").select(*values, ntz_literal(as_of).alias("valid_from")) for (as_of, _, left), ids in zip(runs, merged, strict=True)]
    order = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("valid_from"))
    state = F.struct(*values)
    changed = reduce(DataFrame.unionByName, seen).withColumn("_same", state.eqNullSafe(F.lag(state).over(order))).where("not _same")
    lasting = changed.drop("_same").withColumn("valid_to", F.lead("valid_from").over(order))
    return start.join(touched, "customer_id", "left_anti").withColumn("valid_to", never).unionByName(lasting)


def source_overlap(conformed: DataFrame) -> DataFrame:
    """Per customer: how many extract rows competed, from which sources, which won,
    and whether the competing rows disagree on email or phone.

    An audit of the source precedence (file beats CRM beats database): it
    shows where a lower-ranked, possibly newer, value was overridden. One
    aggregate per customer, combined map-side; the source list holds at most
    the three source names.
    """
    rank = F.create_map(*[x for k, v in SOURCE_RANK.items() for x in (F.lit(k), F.lit(v))])[F.col("source")]
    precedence = F.struct(
        F.coalesce(rank, F.lit(0)), F.col("updated_at").isNotNull(),
        F.coalesce(F.col("updated_at"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")),
        F.coalesce(F.col("_pos_object"), F.lit("")), F.coalesce(F.col("_pos_row"), F.lit(-1)),
    )
    grouped = conformed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.max_by("source", precedence).alias("survivor"),
        F.count_distinct(F.coalesce("email", F.lit("\u0000"))).alias("_emails"),
        F.count_distinct(F.coalesce("phone", F.lit("\u0000"))).alias("_phones"),
    )
    return grouped.select(
        "customer_id", F.col("candidates").cast("bigint"), "sources", "survivor",
        ((F.col("_emails") > 1) | (F.col("_phones") > 1)).alias("conflicting"),
    )
