"""Apply daily imports to the client dimension.

An import inserts new programs and updates client names. Any date range is applied in a single pass
over the feed, since only a program's first day and a client's last day affect the result.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.nulls import all_not_null
from cardledger.operators.joins import skew_lookup_join, not_in
from cardledger.operators.latest import get_latest_records
from cardledger.operators.versioning import build_bounded_version_history
from cardledger.plans.feed import get_latest_daily_imports
from cardledger.plans.programs import with_client_names
from cardledger.sources.schemas import PROGRAM_KEY


def imported_programs(
    feed_header: DataFrame,
    feed_detail: DataFrame,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Return each distinct program, currency and name imported in a date range, with its `first_day` and `last_day`.

    Omitting a date leaves that end of the range unbounded. Records with a null `client_id` are ignored.
    """
    imports = get_latest_daily_imports(feed_header)
    records = feed_detail.filter(all_not_null("client_id"))
    if first_date:
        imports = imports.filter(F.col("work_date") >= first_date)
    if last_date:
        imports = imports.filter(F.col("work_date") <= last_date)
    if first_date or last_date:
        # Literal bounds are pushed down to the scan, which then skips the row groups of all other days.
        min_header_id, max_header_id = imports.agg(
            F.min("header_id"), F.max("header_id")
        ).first()
        records = records.filter(
            F.col("header_id").between(min_header_id, max_header_id)
        )
    return (
        skew_lookup_join(records, imports, ["header_id"], "inner")
        .groupBy(*PROGRAM_KEY, "currency", "client_name")
        .agg(
            F.min("work_date").alias("first_day"), F.max("work_date").alias("last_day")
        )
    )


def find_new_programs(imported: DataFrame, client_dim: DataFrame) -> DataFrame:
    """Return the dimension rows to insert: one per currency and name seen on each new program's first day.

    Ids are compared as strings, so '07' differs from '7'. A null id in the dimension blocks all inserts.
    """
    key = "program_key"
    programs = imported.withColumns(
        {column: F.col(column).cast("string") for column in PROGRAM_KEY}
    )
    first_seen = programs.groupBy(*PROGRAM_KEY).agg(
        F.min("first_day").alias("first_day")
    )
    new_programs = not_in(
        first_seen.withColumn(key, _program_key()),
        client_dim.select(_program_key().alias(key)),
        key,
    )
    return skew_lookup_join(
        programs, new_programs, [*PROGRAM_KEY, "first_day"], "left_semi"
    ).select(client_dim.columns)


def refresh_client_names(client_dim: DataFrame, imported: DataFrame) -> DataFrame:
    """Update all rows of each imported client to the maximum `client_name` from that client's last day."""
    return with_client_names(
        client_dim,
        get_latest_records(imported, ["client_id"], ["last_day", "client_name"]),
    )


def sync_dimension(client_dim: DataFrame, imported: DataFrame) -> DataFrame:
    """Return the dimension with the imports applied. This is idempotent and never updates currencies."""
    return refresh_client_names(
        client_dim.unionByName(find_new_programs(imported, client_dim)), imported
    )


def find_pending_changes(client_dim: DataFrame, imported: DataFrame) -> DataFrame:
    """Return the rows that `sync_dimension` would add or rename, with the `change` and any `previous_name`."""
    existing = client_dim.withColumns(
        {"previous_name": F.col("client_name"), "change": F.lit("renamed")}
    )
    added = find_new_programs(imported, client_dim).withColumn("change", F.lit("added"))
    synced = refresh_client_names(
        existing.unionByName(added, allowMissingColumns=True), imported
    )
    return synced.filter(
        (F.col("change") == "added")
        | ~F.col("client_name").eqNullSafe(F.col("previous_name"))
    )


def build_name_history(feed_header: DataFrame, feed_detail: DataFrame) -> DataFrame:
    """Return every name the daily job has assigned to each client, with its validity range (SCD Type 2)."""
    clients = feed_detail.filter(all_not_null("client_id")).groupBy(
        "header_id", "client_id"
    )
    names = clients.agg(F.max("client_name").alias("client_name"))
    daily_names = skew_lookup_join(
        names, get_latest_daily_imports(feed_header), ["header_id"], "inner"
    )
    versions = build_bounded_version_history(
        daily_names, ["client_id"], "work_date", ["client_name"]
    )
    return versions.select(
        "client_id", "version_no", "client_name", "valid_from", "valid_to"
    )


def _program_key() -> Column:
    return F.concat("client_id", F.lit("-"), "subprogram_id")
