"""Cardholders' registered names and addresses: current snapshot, point-in-time lookups and version history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardledger.functions.nulls import all_not_null
from cardledger.operators.joins import skew_lookup_join
from cardledger.operators.latest import as_of_join
from cardledger.operators.narrowing import bloom_filter_by_keys
from cardledger.operators.versioning import build_version_history
from cardledger.plans.feed import (
    REGISTERED_PROFILE_COLUMNS,
    get_dated_imports,
    latest_profiles,
    with_work_date,
)
from cardledger.sinks.changelog import Changelog
from cardledger.sinks.tables import StoredTable
from cardledger.sources.schemas import PROFILE_COLUMNS, SCHEMAS

SNAPSHOT_SCHEMA = StructType(
    [
        SCHEMAS["feed_detail"][name]
        for name in ("proxy_number", "detail_id", *PROFILE_COLUMNS)
    ]
)


def split_at_cutoff(
    feed_detail: DataFrame, feed_header: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into the records from imports dated before `cutoff` and all remaining records."""
    earlier_imports = get_dated_imports(feed_header).filter(F.col("work_date") < cutoff)
    return tuple(
        skew_lookup_join(feed_detail, earlier_imports, ["header_id"], how)
        for how in ("left_semi", "left_anti")
    )


def profile_snapshot(spark: SparkSession, path: str) -> Changelog:
    """Return a handle to the table of each card's latest profile. The table need not exist yet."""
    return Changelog(StoredTable(spark, path, SNAPSHOT_SCHEMA), latest_profiles)


def find_profile_changes(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return each card's latest record if it changes the stored state, with `merge_action` 'inserted' or 'updated'.

    A record only supersedes stored rows with a lower `detail_id`, so imports can be merged in any order.
    Stored rows are pre-filtered to the cards in `records` to reduce the shuffle.
    """
    candidates = bloom_filter_by_keys(stored, records, ["proxy_number"])
    stored_ids = candidates.groupBy("proxy_number").agg(
        F.max("detail_id").alias("stored_id")
    )
    action = F.when(F.col("stored_id").isNull(), "inserted").when(
        F.col("detail_id") > F.col("stored_id"), "updated"
    )
    compared = (
        latest_profiles(records)
        .join(stored_ids, "proxy_number", "left")
        .withColumn("merge_action", action)
    )
    return compared.filter(all_not_null("merge_action")).drop("stored_id")


def merge_into_snapshot(
    spark: SparkSession, path: str, records: DataFrame
) -> DataFrame:
    """Upsert records into the snapshot by appending only the changed rows, creating the table if needed.

    An interrupted merge leaves the previous snapshot intact. Returns the full snapshot with each profile's
    `merge_action`: 'inserted', 'updated' or 'kept'.
    """
    snapshot = profile_snapshot(spark, path)
    changes = snapshot.add(find_profile_changes(snapshot.unmerged(), records))
    merged = snapshot.read().join(
        changes.select("proxy_number", "merge_action"), "proxy_number", "left"
    )
    return merged.fillna({"merge_action": "kept"})


def read_snapshot_with_delta(snapshot_path: str, feed_detail: DataFrame) -> DataFrame:
    """Return the snapshot plus all newer records: a smaller substitute for the feed with every card's latest record.

    The snapshot must already reflect every record up to its high-water mark (its maximum `detail_id`).
    """
    stored = profile_snapshot(feed_detail.sparkSession, snapshot_path).unmerged()
    (high_water_mark,) = stored.agg(F.max("detail_id")).first()
    delta = (
        feed_detail
        if high_water_mark is None
        else feed_detail.filter(F.col("detail_id") > high_water_mark)
    )
    return stored.unionByName(delta.select(SNAPSHOT_SCHEMA.names))


def build_profile_history(feed_detail: DataFrame) -> DataFrame:
    """Return every version of each card's profile. Reverting to an earlier address starts a new version."""
    versions = build_version_history(
        feed_detail.filter(all_not_null("proxy_number")),
        ["proxy_number"],
        "detail_id",
        PROFILE_COLUMNS,
    )
    return versions.withColumnsRenamed(
        {"valid_from": "from_detail_id", "valid_to": "to_detail_id"}
    )


def get_profiles_at_expiry(
    cards: DataFrame, feed_detail: DataFrame, feed_header: DataFrame
) -> DataFrame:
    """Return each card's latest record with a work date on or before its expiry, or nulls if there is none."""
    expiries = cards.select(
        "row_id",
        "proxy_number",
        F.col("expiration_date").cast("date").alias("as_of_date"),
    )
    history = with_work_date(feed_detail, feed_header).select(
        "proxy_number",
        F.col("work_date").alias("as_of_date"),
        "detail_id",
        "work_date",
        *PROFILE_COLUMNS
    )
    joined = as_of_join(
        expiries, history, ["proxy_number"], "as_of_date", ["detail_id"]
    )
    return joined.select(
        "row_id", "detail_id", "work_date", *PROFILE_COLUMNS
    ).withColumnsRenamed(REGISTERED_PROFILE_COLUMNS)
