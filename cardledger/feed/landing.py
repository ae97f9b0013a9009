"""Land raw feed records: deduplicate them, add their work date and quarantine the invalid ones."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardledger.functions.nulls import all_not_null
from cardledger.operators.joins import skew_lookup_join
from cardledger.operators.narrowing import find_candidate_duplicate_ids
from cardledger.operators.sizes import get_shuffle_partitions
from cardledger.plans.feed import with_work_date
from cardledger.sinks.scratch import materialize
from cardledger.sinks.tables import StoredTable
from cardledger.sources.schemas import PROGRAM_KEY, SCHEMAS

LOADED_AREA = "loaded"
QUARANTINE_AREA = "quarantine"
PARTITION_COLUMNS = ["area", "work_month"]
# Lower bound on the target records per file when splitting a month, to avoid small files.
MIN_FILE_RECORDS = 50_000

LANDED_SCHEMA = (
    StructType(list(SCHEMAS["feed_detail"]))
    .add("copies", "long")
    .add("work_date", "date")
    .add("outcome", "string")
    .add("area", "string")
    .add("work_month", "date")
)


def classify_records(feed_detail: DataFrame, feed_header: DataFrame) -> DataFrame:
    """Deduplicate records and add `copies`, `work_date`, `outcome` and the `PARTITION_COLUMNS`.

    `outcome` is 'loaded' or the rejection reason. A single shuffle co-locates duplicates and clusters each month
    into as few tasks as its size allows. Duplicates are identical, so a hash aggregate on all columns counts them.
    """
    outcome = (
        F.when(F.col("work_date").isNull(), "no_date")
        .when(~all_not_null(*PROGRAM_KEY), "no_program")
        .when(F.col("proxy_number").isNull(), "no_proxy")
        .otherwise(LOADED_AREA)
    )
    area = F.when(F.col("outcome") == LOADED_AREA, LOADED_AREA).otherwise(
        QUARANTINE_AREA
    )
    classified = with_work_date(feed_detail, feed_header).withColumn("outcome", outcome)
    with_partition_cols = classified.withColumns(
        {"area": area, "work_month": F.trunc("work_date", "month")}
    )
    salted = with_partition_cols.withColumn(
        "share", _month_salt(with_partition_cols)
    ).repartition("work_month", "share")
    return (
        salted.groupBy(*salted.columns).agg(F.count("*").alias("copies")).drop("share")
    )


def _month_salt(records: DataFrame) -> Column:
    """Return a salt that hashes each month's records by id into buckets of roughly the average task size."""
    # Safe to collect: one row per calendar month.
    month_counts = dict(records.groupBy("work_month").count().collect())
    bucket_size = max(
        sum(month_counts.values()) / get_shuffle_partitions(records), MIN_FILE_RECORDS
    )
    num_buckets = {
        month: math.ceil(count / bucket_size) for month, count in month_counts.items()
    }
    undated_buckets = num_buckets.pop(None, 1)
    buckets_by_month = F.map_from_arrays(
        F.lit(list(num_buckets)).cast("array<date>"), F.lit(list(num_buckets.values()))
    )
    return F.pmod(
        F.xxhash64("detail_id"),
        F.coalesce(buckets_by_month[F.col("work_month")], F.lit(undated_buckets)),
    )


class LandingZone:
    """The landed feed table, partitioned by `area` ('loaded' or 'quarantine') and `work_month`.

    Both areas are written together and committed by a single marker, so every record is in exactly one of them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, LANDED_SCHEMA, PARTITION_COLUMNS)

    def land(self, feed_detail: DataFrame, feed_header: DataFrame) -> DataFrame:
        """Append the records that are not stored yet to their month partitions, and return the appended records."""
        if self._table.exists():
            # Materializing the few duplicate ids gives Spark their size, so they are usually broadcast.
            landed_ids = materialize(
                find_candidate_duplicate_ids(feed_detail, self.records(), "detail_id"),
                "landed-ids",
            )
            feed_detail = skew_lookup_join(
                feed_detail, landed_ids, ["detail_id"], "left_anti"
            )
        return self._table.append(classify_records(feed_detail, feed_header))

    def records(self) -> DataFrame:
        """Return all landed records, both valid and quarantined."""
        return self._table.read()

    def loaded(self) -> DataFrame:
        """Return the valid records."""
        return (
            self.records().filter(F.col("area") == LOADED_AREA).drop("area", "outcome")
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined records, with the rejection reason in `outcome`."""
        return self.records().filter(F.col("area") == QUARANTINE_AREA).drop("area")
