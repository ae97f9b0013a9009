"""Daily client dimension sync job, and its backfill after an outage."""

from datetime import date

from pyspark.sql import DataFrame

from cardledger.dimension.sync import imported_programs, sync_dimension
from cardledger.outcome import reported
from cardledger.sinks.scratch import materialize
from cardledger.sources.warehouse import Warehouse


def run_daily_sync(warehouse: Warehouse, run_date: date | None = None) -> DataFrame:
    """Upsert one day's import (today's by default) into the stored client dimension and return the updated table.

    The dimension is unchanged if there is no import for that date.
    """
    run_date = run_date or date.today()
    return run_catch_up(warehouse, run_date, run_date)


def run_catch_up(
    warehouse: Warehouse, first_date: date | None = None, last_date: date | None = None
) -> DataFrame:
    """Backfill the stored client dimension over a date range and return the updated table.

    The result matches running the daily sync for each date. The overwrite is atomic, so a failed run is safe to retry.

    Raises:
        JobFailed: wraps the underlying error, such as an input that does not match its declared schema.
    """
    with reported(
        f"client sync from {first_date or 'the first import'} to {last_date or 'the last import'}"
    ):
        warehouse.check("feed_header", "feed_detail", "client_dim")
        feed_tables = warehouse.tables("feed_header", "feed_detail")
        incoming_programs = materialize(
            imported_programs(*feed_tables, first_date, last_date), "imported-programs"
        )
        return warehouse.stored("client_dim").replace(
            sync_dimension(warehouse.table("client_dim"), incoming_programs)
        )
