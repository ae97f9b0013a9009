"""Schemas of the warehouse tables.

Beyond these schemas, jobs assume only the ID constraints noted below and that `month_year` is always a valid
month. Any other value may be null, any other key may have duplicates and any parent row may be missing.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PROGRAM_KEY = ["client_id", "subprogram_id"]
PROGRAM_MONTH_KEY = [*PROGRAM_KEY, "month_year"]
REPORT_MONTH_KEY = ["report_id", "month_year"]
PROFILE_COLUMNS = [
    "first_name",
    "last_name",
    "address1",
    "address2",
    "city",
    "state_code",
    "postal_code",
    "country_code",
]

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_FLAG = BooleanType()
_MONEY = DecimalType(19, 4)
_TIME = TimestampNTZType()
_PROFILE_TYPES = dict.fromkeys(PROFILE_COLUMNS, _TEXT)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    # One row per daily import from the card processor; header_id is unique.
    "feed_header": _build_schema(header_id=_LONG, work_of_date=_TIME),
    # One row per card profile record. A higher detail_id is newer; rows with the same detail_id are duplicates.
    "feed_detail": _build_schema(
        detail_id=_LONG,
        header_id=_LONG,
        client_id=_LONG,
        subprogram_id=_LONG,
        client_name=_TEXT,
        currency=_TEXT,
        proxy_number=_TEXT,
        **_PROFILE_TYPES,
    ),
    # Dimension of known programs. The IDs are numeric but stored as strings.
    "client_dim": _build_schema(
        client_id=_TEXT, subprogram_id=_TEXT, currency=_TEXT, client_name=_TEXT
    ),
    # Name records from the CRM system, zero or more per program.
    "program_names": _build_schema(
        client_id=_LONG, subprogram_id=_LONG, client_name=_TEXT, subprogram_name=_TEXT
    ),
    # One row per expired card as loaded; row_id is unique.
    "cards": _build_schema(
        row_id=_LONG,
        client_id=_LONG,
        subprogram_id=_LONG,
        month_year=_INT,
        client_name=_TEXT,
        acct_ending=_TEXT,
        proxy_number=_TEXT,
        create_date=_TIME,
        expiration_date=_TIME,
        value_load=_MONEY,
        breakage=_MONEY,
        address3=_TEXT,
        client_key=_TEXT,
        client_unique_id=_TEXT,
        card_comment=_TEXT,
        payment_ref_no=_TEXT,
        **_PROFILE_TYPES,
    ),
    # Monthly facts; the intended grain is one row per program and month.
    "program_month": _build_schema(
        client_id=_LONG,
        subprogram_id=_LONG,
        month_year=_INT,
        client_name=_TEXT,
        subprogram_name=_TEXT,
        total_cards=_LONG,
        total_load=_MONEY,
        breakage=_MONEY,
        insert_date=_TIME,
    ),
    # One row per customer; company_id is unique.
    "companies": _build_schema(company_id=_TEXT, company_name=_TEXT),
    # One row per revenue-share report; report_id is unique.
    "report_defs": _build_schema(
        report_id=_TEXT,
        company_id=_TEXT,
        report_name=_TEXT,
        vendor_id=_TEXT,
        remittance=_TEXT,
        client_share=DecimalType(5, 2),
        is_active=_FLAG,
        is_deleted=_FLAG,
        client_ids=_TEXT,
    ),
    # Monthly summaries; the intended grain is one row per report and month.
    "report_month": _build_schema(
        report_id=_TEXT,
        month_year=_INT,
        client_ids=_TEXT,
        client_names=_TEXT,
        currency=_TEXT,
        total_cards=_LONG,
        total_load=_MONEY,
        total_breakage=_MONEY,
        shared_reissue_count=_LONG,
        shared_reissue_total=_MONEY,
        client_reissue_count=_LONG,
        client_reissue_total=_MONEY,
        card_fee_deduction=_MONEY,
        unfunded_card_fee_deduction=_MONEY,
        additional_adjustments=_MONEY,
        current_month_breakage=_MONEY,
        breakage_owed=_MONEY,
    ),
    # One row per transaction on a report's account; transaction_id is unique.
    "ledger": _build_schema(
        transaction_id=_LONG,
        report_id=_TEXT,
        trans_by=_TEXT,
        transaction_date=_TIME,
        outstanding_balance=_MONEY,
    ),
    # Card orders exported as text from a legacy SQL system; export_line is unique.
    "legacy_orders": _build_schema(
        export_line=_LONG,
        order_no=_TEXT,
        order_guid=_TEXT,
        company_id=_TEXT,
        contact_name=_TEXT,
        currency=_TEXT,
        order_status=_TEXT,
        notes=_TEXT,
        card_count=_TEXT,
        order_amount=_TEXT,
        fee_rate=_TEXT,
        ordered_at=_TEXT,
        ship_date=_TEXT,
        is_rush=_TEXT,
        options_json=_TEXT,
        artwork=BinaryType(),
    ),
    # One row per card at the processor, expired or not; card_id is unique.
    "card_accounts": _build_schema(
        card_id=_LONG,
        proxy_number=_TEXT,
        client_id=_LONG,
        subprogram_id=_LONG,
        currency=_TEXT,
        create_date=_TIME,
        expiration_date=_TIME,
    ),
    # One row per card transaction, with a signed amount; rows with the same txn_id are duplicates.
    "card_transactions": _build_schema(
        txn_id=_LONG, card_id=_LONG, txn_time=_TIME, kind=_TEXT, amount=_MONEY
    ),
    # One row per card reissue, with its cost and who bears it; reissue_id is unique.
    "card_reissues": _build_schema(
        reissue_id=_LONG,
        card_id=_LONG,
        reissue_date=_TIME,
        cost_bearer=_TEXT,
        amount=_MONEY,
    ),
    # One row per change to a report's fees per expired card; fee_id is unique.
    "report_fees": _build_schema(
        fee_id=_LONG,
        report_id=_TEXT,
        valid_from=_TIME,
        card_fee=_MONEY,
        unfunded_card_fee=_MONEY,
    ),
    # One row per manual deduction (or credit, if negative) for a report and month; adjustment_id is unique.
    "report_adjustments": _build_schema(
        adjustment_id=_LONG, report_id=_TEXT, month_year=_INT, amount=_MONEY
    ),
}
