"""The three customer extracts: database rows, CRM response pages, CSV exports.

Each reader returns the common customer columns with declared string types,
so identifiers, phones and postal codes keep leading zeros and layouts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.functions.common import midnight_days_before, ntz_literal, parse_instant, utc_wall
from lumenflow.schemas import CUSTOMER_COLUMNS
from lumenflow.session import cut_lineage
from lumenflow.sources.exports import column_names, export_records, field, landed_lines, named_fields

DB_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state",
    "postal_code", "country", "created_at", "updated_at",
]

# CRM contact fields and the common column each one becomes.
CRM_FIELDS = {
    "Id": "customer_id",
    "FirstName": "first_name",
    "LastName": "last_name",
    "Email": "email",
    "Phone": "phone",
    "MailingStreet": "street",
    "MailingCity": "city",
    "MailingState": "state",
    "MailingPostalCode": "postal_code",
    "MailingCountry": "country",
    "CreatedDate": "created_at",
    "LastModifiedDate": "updated_at",
}

CRM_PAGE_SCHEMA = (
    "totalSize bigint, done boolean, nextRecordsUrl string, records array<struct<"
    + ", ".join(f"{name}: string" for name in CRM_FIELDS)
    + ">>"
)


def read_changed_since(db: DataFrame, as_of: str, days: int = 1) -> DataFrame:
    """Database rows with ``updated_at`` at or after midnight ``days`` before the run.

    There is no upper bound, so rows changed after the run instant stay; NULL
    change times drop out. The comparison is on the bare column so the scan
    (Parquet or JDBC) receives it as a pushed filter.
    """
    cutoff = midnight_days_before(as_of, days)
    return db.select(*DB_COLUMNS).where(F.col("updated_at") >= ntz_literal(cutoff))


def crm_time(col: str) -> F.Column:
    """CRM times such as ``2026-02-28T09:15:02.000+0000`` as UTC wall time."""
    c = F.col(col)
    instant = F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssZ")),
    )
    return utc_wall(instant)


def crm_records(objects: DataFrame) -> DataFrame:
    """Every contact of every landed CRM page, with its page key and place in the page.

    All pages are read, not only the first; JSON escapes are decoded by the
    parser. Pages are spread over tasks by the scan, so the work grows with
    the number of pages, not with one driver loop.
    """
    pages = objects.where(F.col("source_system") == "crm").select(
        "object_key", F.from_json("body", CRM_PAGE_SCHEMA).alias("page")
    )
    records = pages.select("object_key", F.posexplode("page.records").alias("record_no", "r"))
    return records.select(
        "object_key", "record_no",
        *[F.col(f"r.{field}").alias(f"_{column}") for field, column in CRM_FIELDS.items()],
    )


def read_crm_contacts(objects: DataFrame, as_of: str, hours: int = 24, keep_position: bool = False) -> DataFrame:
    """CRM contacts modified within exactly ``hours`` before the run, renamed to common columns."""
    records = crm_records(objects)
    cutoff = parse_instant(as_of) - timedelta(hours=hours)
    typed = records.select(
        "object_key", "record_no",
        *[F.col(f"_{c}").alias(c) for c in CUSTOMER_COLUMNS if c not in ("created_at", "updated_at")],
        crm_time("_created_at").alias("created_at"),
        crm_time("_updated_at").alias("updated_at"),
    ).where(F.col("updated_at") >= ntz_literal(cutoff))
    cols = CUSTOMER_COLUMNS + (["object_key", "record_no"] if keep_position else [])
    return typed.select(*cols)


def newest_object(objects: DataFrame, source_system: str) -> DataFrame:
    """The single newest object of a source: greatest ``last_modified``, then key.

    The newest key is found from the listing columns only (an aggregate, no
    sort) and returned to the driver as one string, the way a path would be;
    the body is then read with a pushed-down equality filter on that key, so
    only the chosen object's body is scanned.
    """
    listing = objects.where(F.col("source_system") == source_system).select("object_key", "last_modified")
    newest = listing.agg(F.max_by("object_key", F.struct("last_modified", "object_key")).alias("k")).first()
    if newest is None or newest["k"] is None:
        return objects.where(F.lit(False)).select("object_key", "body")
    return objects.where(
        (F.col("source_system") == source_system) & (F.col("object_key") == F.lit(newest["k"]))
    ).select("object_key", "body")


def wall_time(text: F.Column) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ; other text, and days or times that don't exist, give NULL."""
    well_formed = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
    return F.when(well_formed, text.try_cast("timestamp_ntz"))


def read_latest_csv(objects: DataFrame, source_system: str = "file", keep_position: bool = False) -> DataFrame:
    """Rows of the newest CSV export; no date filter; empty when there is none.

    A header that lacks a customer column is an error. The export is split into
    records once, and they are kept for all later uses of the result.
    """
    records = cut_lineage(export_records(landed_lines(newest_object(objects, source_system))))
    header = records.where("record_no = 0").select(column_names().alias("names")).first()
    if header and (missing := set(CUSTOMER_COLUMNS) - set(header["names"])):
        raise ValueError(f"the newest export has no column {', '.join(sorted(missing))}")
    return exported_customers(records, keep_position)


def exported_customers(records: DataFrame, keep_position: bool = False) -> DataFrame:
    """Customers of the records of exports (see ``export_records``).

    Columns are found by their names in the header; others are ignored. Fields
    are kept as text exactly as written; an empty or missing one is NULL, as is
    a column that the header lacks. Only the two time columns are typed, from ``yyyy-MM-dd HH:mm:ss``.
    """
    rows = named_fields(records)
    times = ("created_at", "updated_at")
    position = ["object_key", "record_no"] if keep_position else []
    return rows.select(*[(wall_time(field(c)) if c in times else field(c)).alias(c) for c in CUSTOMER_COLUMNS], *position)


def rejected_records(objects: DataFrame, source_system: str = "file") -> DataFrame:
    """Records of all landed exports that can't be loaded, each with the first reason that applies.

    ``quote``: the export ends inside the record's quotes; ``fields``: it has
    more or fewer fields than the header; ``customer_id``: it names no
    customer; ``time``: a time is neither empty nor an existing one.
    """
    exports = objects.where(F.col("source_system") == source_system)
    rows = named_fields(cut_lineage(export_records(landed_lines(exports))))
    wrong_time = [field(c).isNotNull() & wall_time(field(c)).isNull() for c in ("created_at", "updated_at")]
    reason = (
        F.when(F.col("open"), "quote")
        .when(F.size("fields") != F.size("names"), "fields")
        .when(field("customer_id").isNull(), "customer_id")
        .when(wrong_time[0] | wrong_time[1], "time")
    )
    return rows.select("object_key", "record_no", reason.alias("reason"), "record").where(F.col("reason").isNotNull())
