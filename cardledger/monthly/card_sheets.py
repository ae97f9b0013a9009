"""Card-level report detail: paginated sheets per currency and line items per report."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.dates import format_date
from cardledger.functions.periods import Period, filter_by_period
from cardledger.operators.joins import skew_many_to_many_join
from cardledger.operators.narrowing import bloom_filter_by_keys
from cardledger.operators.ordering import with_row_numbers
from cardledger.operators.sizes import can_broadcast
from cardledger.plans.cards import order_id
from cardledger.plans.feed import with_registered_profile
from cardledger.plans.programs import with_currency
from cardledger.plans.reports import explode_client_ids, live_reports
from cardledger.sinks.csv_files import write_pages
from cardledger.sinks.scratch import materialize
from cardledger.sinks.tables import StoredTable
from cardledger.sinks.versions import VersionedFolder

PAGE_SIZE = 250_000
SHEET_PREFIX = "CARD_DETAIL_"
LINE_ORDER = ["client_name", "row_id"]
LINE_COLUMNS = ["client_id", "client_name", "acct_ending", "value_load", "breakage"]

# Card timestamps are already stored in Eastern Time, so the suffix is only a label.
ZONE_SUFFIX = " ET"

# Maps each card sheet column to its header.
CARD_HEADINGS = {
    "client_id": "Client ID",
    "client_name": "Client Name",
    "acct_ending": "AcctEnding",
    "proxy_number": "Proxy",
    "date_created": "Date Created",
    "currency": "Currency",
    "value_load": "Load",
    "breakage": "Breakage",
    "expiration": "Expiration",
    "order_id": "Order ID",
    "order_program": "Order Program",
    "order_location": "Order Location",
    "first_name": "First Name",
    "last_name": "Last Name",
    "address1": "Original Address 1",
    "address2": "Original Address 2",
    "city": "Original City",
    "state_code": "Original State",
    "postal_code": "Original ZipCode",
    "country_code": "Original Country",
    "client_key": "Client Key",
    "client_unique_id": "Client Unique ID",
    "card_comment": "Comment",
    "payment_ref_no": "PaymentRefNo",
    "reg_first_name": "Registered FirstName",
    "reg_last_name": "Registered LastName",
    "reg_address1": "Registered Addr1",
    "reg_address2": "Registered Addr2",
    "reg_city": "Registered City",
    "reg_state_code": "Registered State",
    "reg_postal_code": "Registered Zip",
    "reg_country_code": "Registered Country",
}


def validate_page_size(page_size: int) -> None:
    """Raise `ValueError` if `page_size` is less than 1."""
    if page_size < 1:
        raise ValueError(f"the page size must be at least 1, not {page_size}")


def paginate(cards: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add `seq_no`, `page_no` and `page_name` within each month and `currency`, in `row_id` order.

    Pages are named 'USD', 'USD_2' and so on. Cards without a currency get pages named 'null'.
    """
    validate_page_size(page_size)
    numbered = with_row_numbers(cards, "seq_no", ["row_id"], ["month_year", "currency"])
    page_no = F.call_function("div", F.col("seq_no") - 1, F.lit(page_size)) + 1
    page_name = F.concat_ws(
        "_",
        F.coalesce("currency", F.lit("null")),
        F.when(page_no > 1, page_no.cast("string")),
    )
    return numbered.withColumns({"page_no": page_no, "page_name": page_name})


def build_card_sheet_rows(
    cards: DataFrame,
    client_dim: DataFrame,
    feed_detail: DataFrame,
    period: Period,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the period's cards with `row_id`, `sheet_name` and the card sheet columns."""
    period_cards = filter_by_period(cards, period)
    # Paginate and look up profiles on the key columns only, so the wide rows are joined just once.
    card_keys = period_cards.select("row_id", "month_year", "client_id", "proxy_number")
    if not can_broadcast(client_dim):
        # Materialize the keys so that detecting skewed clients does not need an extra scan of the cards.
        card_keys = materialize(card_keys, "card-keys")
    card_keys = materialize(
        with_currency(card_keys, client_dim, "row_id"), "card-currencies"
    )
    paginated = paginate(card_keys, page_size)
    enriched = with_registered_profile(
        paginated, bloom_filter_by_keys(feed_detail, card_keys, ["proxy_number"])
    )
    return (
        period_cards.join(enriched.drop("client_id", "proxy_number"), "row_id")
        .withColumns(
            {
                "sheet_name": F.concat(F.lit(SHEET_PREFIX), "page_name"),
                "date_created": F.concat(
                    format_date(F.col("create_date"), "/"), F.lit(ZONE_SUFFIX)
                ),
                "expiration": F.concat(
                    format_date(F.col("expiration_date"), "/"), F.lit(ZONE_SUFFIX)
                ),
                "order_id": order_id(),
                # The sheet layout includes these two columns, but no source table provides them.
                "order_program": F.lit(None).cast("string"),
                "order_location": F.lit(None).cast("string"),
            }
        )
        .select("row_id", "sheet_name", *CARD_HEADINGS)
    )


def with_line_numbers(sheet_rows: DataFrame) -> DataFrame:
    """Add each card's `line_no` within its sheet. Window partitions are bounded by the page size."""
    line_no = F.row_number().over(Window.partitionBy("sheet_name").orderBy(*LINE_ORDER))
    return sheet_rows.select(
        "row_id", "sheet_name", line_no.cast("bigint").alias("line_no"), *CARD_HEADINGS
    )


def get_card_headings(exclude_columns: Collection[str] = ()) -> dict[str, str]:
    """Return the headings minus `exclude_columns`. Unknown names raise, so a typo cannot expose a column."""
    unknown = sorted(set(exclude_columns) - set(CARD_HEADINGS))
    if unknown:
        raise ValueError(f"card sheets have no column {', '.join(unknown)}")
    return {
        column: heading
        for column, heading in CARD_HEADINGS.items()
        if column not in exclude_columns
    }


def write_card_sheets(
    sheet_rows: DataFrame, path: str, exclude_columns: Collection[str] = ()
) -> None:
    """Write one sorted file per sheet to a new folder, optionally excluding columns such as `client_key`."""
    write_pages(
        sheet_rows, get_card_headings(exclude_columns), LINE_ORDER, path, "sheet_name"
    )


def export_card_sheets(
    sheet_rows: DataFrame, output_folder: str, exclude_columns: Collection[str] = ()
) -> str:
    """Publish the sheets, replacing all pages from any previous run, and return their folder."""
    with VersionedFolder(sheet_rows.sparkSession, output_folder).publish() as path:
        write_card_sheets(sheet_rows, path, exclude_columns)
    return path


def report_lines(report_defs: DataFrame, cards: DataFrame, period: Period) -> DataFrame:
    """Return the period's cards for each active report's clients, with `line_no` in sheet order."""
    report_clients = explode_client_ids(live_reports(report_defs), "report_id")
    period_cards = filter_by_period(cards, period).select("row_id", *LINE_COLUMNS)
    lines = materialize(
        skew_many_to_many_join(
            period_cards, report_clients, ["client_id"], "row_id", "report_id"
        ),
        "report-cards",
    )
    numbered = with_row_numbers(lines, "line_no", LINE_ORDER, ["report_id"])
    return numbered.select("report_id", "row_id", "line_no", *LINE_COLUMNS)


def store_report_lines(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored report lines and return them as stored.

    The lines are sorted rather than partitioned by report. Large reports then span several files, small
    ones share a file, and Parquet statistics still allow data skipping when filtering on one report.
    """
    return StoredTable(lines.sparkSession, path, lines.schema).replace(
        lines.orderBy("report_id", "line_no")
    )


def read_report_lines(spark: SparkSession, path: str, report_id: str) -> DataFrame:
    """Return one report's stored lines in order."""
    lines = spark.read.parquet(VersionedFolder(spark, path).current())
    return lines.filter(F.col("report_id") == report_id).orderBy("line_no")
