"""Month-end close: update the stored tables, then run the review queries against them."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.dimension.job import run_catch_up
from cardledger.functions.money import money_sum
from cardledger.functions.periods import Period, filter_by_period
from cardledger.monthly import job as monthly_job
from cardledger.monthly.environment import Environment
from cardledger.outcome import reported
from cardledger.registry import run_query
from cardledger.session import run_concurrently
from cardledger.sinks.versions import VersionedFolder
from cardledger.sources.warehouse import Warehouse

INPUTS = ["feed_header", *monthly_job.INPUT_TABLES]

# Registered queries run during a close, each mapped to a SQL expression for the amount affected per row.
REVIEW_QUERIES = {
    "client_statement": "previous_month_negative",
    "facts_to_cards_reconciliation": "detail_breakage - fact_breakage",
    "summaries_to_facts_reconciliation": "difference",
    "card_currency_mismatches": "breakage",
    "dimension_conflicts": "0",
}


@dataclass(frozen=True)
class MonthClose:
    """Result of a close: the output folder (one subfolder per query) and each query's `row_count` and `amount`."""

    folder: str
    summary: DataFrame


def close_month(
    warehouse: Warehouse,
    output_folder: str,
    run_date: date | None = None,
    environment: Environment = Environment.TEST,
    clock: datetime | None = None,
) -> MonthClose:
    """Close the reporting month for `run_date`, which defaults to today.

    Applies the feed to the stored dimension through the run date and backfills the period's facts and
    summaries. The review queries are read-only, and results that span all months are filtered to the period.
    The close is idempotent: rerunning it for the same month changes nothing and gives the same results.

    Raises:
        JobFailed: wraps the underlying cause, such as an input that does not match its declared schema.
    """
    spark, run_date = warehouse.spark, run_date or date.today()
    period = Period.for_run_date(run_date)

    def run_review_query(name: str, folder: str) -> DataFrame:
        result_df = run_query(name, warehouse, run_date)
        (
            filter_by_period(result_df, period)
            if "month_year" in result_df.columns
            else result_df
        ).write.parquet(f"{folder}/{name}")
        written_df = spark.read.schema(result_df.schema).parquet(f"{folder}/{name}")
        amount = money_sum(F.expr(REVIEW_QUERIES[name]))
        return written_df.agg(
            F.lit(name).alias("query_name"),
            F.count("*").alias("row_count"),
            amount.alias("amount"),
        )

    review_output = VersionedFolder(
        spark,
        f"{output_folder}/{Environment(environment)}/month_close/{period.folder_label}",
    )
    with reported(f"close of {period.folder_label}"):
        warehouse.check(*INPUTS)
        run_catch_up(warehouse, last_date=run_date)
        monthly_job.backfill_tables(
            warehouse, period, monthly_job.ReportOptions(clock=clock)
        )
        with review_output.publish() as folder:
            totals = run_concurrently(
                spark,
                *(partial(run_review_query, name, folder) for name in REVIEW_QUERIES),
            )
        return MonthClose(folder, reduce(DataFrame.unionByName, totals))
