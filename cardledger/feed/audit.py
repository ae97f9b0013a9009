"""Audit the feed for missing, duplicate and late daily imports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.money import coalesce_zero
from cardledger.plans.feed import get_dated_imports


def audit_imports(feed_header: DataFrame, feed_detail: DataFrame) -> DataFrame:
    """Return one row per date from the first import to the last, with the row counts the daily job reads and skips.

    An import is late if an import for a later date was loaded before it.
    """
    import_counts = feed_detail.groupBy("header_id").agg(
        F.count("*").alias("rows"), F.count_distinct("detail_id").alias("records")
    )
    imports = get_dated_imports(feed_header)
    daily_stats = (
        imports.join(import_counts, "header_id", "left")
        .groupBy("work_date")
        .agg(
            F.count("*").alias("header_count"),
            F.min("header_id").alias("first_header_id"),
            F.max("header_id").alias("header_id"),
            F.max_by("rows", "header_id").alias("rows_read"),
            F.max_by("records", "header_id").alias("records_read"),
            F.sum("rows").alias("rows"),
        )
    )
    date_range = imports.agg(
        F.sequence(F.min("work_date"), F.max("work_date")).alias("dates")
    )
    calendar = date_range.select(F.explode("dates").alias("work_date"))
    # An unpartitioned window is safe here: it has one row per calendar day, regardless of feed size.
    later_days = Window.orderBy(F.desc("work_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_late = F.min("first_header_id").over(later_days) < F.col("header_id")
    return calendar.join(daily_stats, "work_date", "left").select(
        "work_date",
        coalesce_zero("header_count").alias("header_count"),
        "header_id",
        coalesce_zero("rows_read").alias("rows_read"),
        coalesce_zero("records_read").alias("records_read"),
        (coalesce_zero("rows") - coalesce_zero("rows_read")).alias("rows_skipped"),
        is_late.eqNullSafe(True).alias("is_late"),
    )
