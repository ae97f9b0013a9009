"""Test built-in queries on small inputs against hand-calculated results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from cardledger.registry import discover_queries
from tests.support import bag, records, write_warehouse

TWO_CURRENCY_RECORDS = records(
    "client_id subprogram_id currency",
    ("1", "7", "CAD"),
    ("01", "8", "USD"),
    ("2", "7", "USD"),
)
REPORT_COLUMNS = (
    "report_id company_id vendor_id client_ids client_share is_active is_deleted"
)


@pytest.fixture
def check(spark, tmp_path, request):
    """Return a helper that runs a query on the given tables and compares some or all of its output columns.

    The query is looked up by test name, so tests using this fixture must be named ``test_<query_name>``.
    """

    def assert_query_result(expected, columns="", **tables):
        query = discover_queries()[request.node.name.removeprefix("test_")]
        assert bag(
            query(spark, write_warehouse(tmp_path, **tables)), columns
        ) == Counter(expected)

    return assert_query_result


def test_daily_client_sync_preview(check):
    check(
        [("01", "5", "New", "Old", "renamed"), ("1", "6", "New", None, "added")],
        "client_id subprogram_id client_name previous_name change",
        feed_header=records(
            "header_id work_of_date", (1, "2020-04-15"), (2, "2020-04-15 09:00:00")
        ),
        feed_detail=records(
            "header_id client_id subprogram_id client_name",
            (1, 3, 1, "Skipped"),
            (2, 1, 6, "New"),
            (2, 2, 1, "Same"),
        ),
        client_dim=records(
            "client_id subprogram_id client_name",
            ("01", "5", "Old"),
            ("2", "1", "Same"),
        ),
    )


def test_client_share_coverage(check):
    check(
        [
            (1, 30, 2, 110, 33, "overshared"),
            (2, 10, 1, 60, 6, "shared"),
            (3, 5, 0, 0, 0, "unlisted"),
        ],
        program_month=records(
            "client_id month_year breakage",
            (1, 22020, 10),
            (1, 22020, 20),
            (2, 22020, 10),
            (3, 22020, 5),
            (4, 12020, 9),
        ),
        report_defs=records(
            REPORT_COLUMNS,
            ("A", "C", "V", "1,2,02", 60, True, False),
            ("B", "C", "V", "1", 50, True, False),
            ("Gone", "C", "V", "3", 50, True, True),
        ),
    )


def test_unbooked_summaries(check):
    reasons = ["unknown_report", "not_live", "unknown_company", "no_vendor"]
    check(
        [*zip(reasons, reasons), ("fine", "no_amount"), ("fine", "unknown_currency")],
        "report_id reason",
        companies=records("company_id", ("C",)),
        report_defs=records(
            REPORT_COLUMNS,
            ("fine", "C", "V", "", 1, True, False),
            ("not_live", "C", "V", "", 1, None, False),
            ("unknown_company", "c", "V", "", 1, True, False),
            ("no_vendor", "C", None, "", 1, True, False),
        ),
        report_month=records(
            "report_id currency current_month_breakage",
            *((report_id, "USD", 5) for report_id in [*reasons, "fine"]),
            ("fine", "USD", None),
            ("fine", "MXN", 5),
            ("not_live", "USD", 0),
        ),
    )


def test_migration_column_losses(spark, tmp_path):
    orders = records(
        "export_line currency ship_date",
        (4, "USD", "0000-00-00"),
        (6, "EURO", "2019-02-29"),
        (9, "usd ", None),
    )
    losses_df = discover_queries()["migration_column_losses"](
        spark, write_warehouse(tmp_path, legacy_orders=orders)
    )
    assert bag(losses_df.filter("exported_values > 0")) == Counter(
        [("currency", "string", 3, 2, 6), ("ship_date", "date", 1, 1, 6)]
    )


def test_migration_control_totals(check):
    max_amount = "9" * 15 + ".9999"
    amounts = [
        " 1.00005 ",
        "-0.00005",
        max_amount + "4",
        max_amount + "5",
        "$12.00",
        "1e3",
        "",
        None,
    ]
    check(
        [
            ("USD", 8, 8, 1, 4, 3, Decimal(max_amount) + 1),
            ("too long", 1, 1, 0, 0, 1, 2),
            (None, 1, 1, 1, 0, 0, 0),
        ],
        legacy_orders=records(
            "export_line currency order_amount",
            *((line, "USD", amount) for line, amount in enumerate(amounts)),
            (20, "too long", "2"),
            (21, None, None),
        ),
    )


def test_conform_json(check):
    json_objects = [
        '{"channel": "w\\u00e9b", "shipping": {"days": 3}, "tags": [1, null]}',
        '{"channel": 7, "tags": "[]"}',
    ]
    non_object_kinds = {
        "[1]": "array",
        "null": "scalar",
        None: "missing",
        "{'a': 1}": "malformed",
    }
    check(
        [
            ("object", "wéb", 3, 2),
            *(
                (kind, None, None, None)
                for kind in ["object", *non_object_kinds.values()]
            ),
        ],
        "json_kind channel shipping_days tag_count",
        legacy_orders=records("options_json", *zip([*json_objects, *non_object_kinds])),
    )


def test_feed_import_audit(check):
    check(
        [
            (date(2020, 1, 1), 2, 3, 3, 2, 1, True),
            (date(2020, 1, 2), 0, None, 0, 0, 0, False),
            (date(2020, 1, 3), 1, 2, 0, 0, 0, False),
        ],
        feed_header=records(
            "header_id work_of_date",
            (1, "2020-01-01"),
            (2, "2020-01-03"),
            (3, "2020-01-01"),
            (4, None),
        ),
        feed_detail=records(
            "detail_id header_id", (10, 1), (11, 3), (11, 3), (12, 3), (13, 4)
        ),
    )


def test_carry_forward_history(check):
    check(
        [("R", 122019, None, None), ("R", 12020, 2, -6), ("R", 32020, 3, -7)],
        report_month=records(
            "report_id month_year",
            ("R", 122019),
            ("R", 12020),
            ("R", 12020),
            ("R", 32020),
        ),
        ledger=records(
            "transaction_id report_id trans_by transaction_date outstanding_balance",
            (1, "R", "Auto", "2020-01-01", 5),
            (2, "R", "Auto", "2020-01-01", 6),
            (3, "R", "Auto", "2020-01-01 00:00:01", -7),
            (4, "R", "auto", "2020-02-01", 8),
        ),
    )


def test_client_name_history(check):
    days = [date(2020, 1, day) for day in (1, 2, 3, 4)]
    check(
        [
            (1, 1, "b", days[0], days[2]),
            (1, 2, "B", days[2], days[3]),
            (1, 3, "b", days[3], None),
        ],
        feed_header=records("header_id work_of_date", *enumerate(map(str, days))),
        feed_detail=records(
            "header_id client_id client_name",
            (0, 1, "a"),
            (0, 1, "b"),
            (1, 1, "b"),
            (2, 1, "B"),
            (3, 1, "b"),
        ),
    )


def test_dimension_conflicts(check):
    check(
        [(1, 3, 1, 1, 2, 1)],
        client_dim=records(
            "client_id subprogram_id currency client_name",
            ("1", "7", "USD", "Acme"),
            ("01", "07", None, "acme "),
            (" 1", "x", "USD", None),
            ("2", "7", "USD", "Fine"),
            ("T", "7", "USD", "a"),
            ("T", "7", "CAD", "b"),
        ),
    )


def test_orphan_references(check):
    check(
        [
            ("feed_detail", 1, 0, 1, 1),
            ("cards", 4, 1, 2, 1),
            ("program_month", 2, 0, 1, 1),
            ("report_month", 0, 0, 0, 0),
            ("ledger", 2, 0, 1, 1),
            ("report_defs", 1, 1, 0, 0),
        ],
        client_dim=TWO_CURRENCY_RECORDS,
        feed_detail=records("header_id", (1,)),
        cards=records("client_id", (1,), (9,), (9,), (None,)),
        program_month=records("client_id subprogram_id", (1, 8), (2, 8)),
        report_defs=records("report_id", ("R",)),
        ledger=records("report_id", ("R",), ("r",)),
    )


def test_program_fact_gaps(check):
    check(
        [(1, 7, 102019, 102019, 1), (1, 7, 122019, 22020, 3)],
        client_dim=TWO_CURRENCY_RECORDS,
        program_month=records(
            "client_id subprogram_id month_year",
            (1, 7, 92019),
            (1, 7, 112019),
            (1, 7, 42020),
            (9, 9, 12019),
        ),
    )


def test_card_currency_mismatches(check):
    check(
        [(12020, "USD", "CAD", 2, 1, 10, 3)],
        client_dim=TWO_CURRENCY_RECORDS * 2,
        cards=records(
            "client_id subprogram_id month_year value_load breakage",
            (1, 7, 12020, 10, 3),
            (1, 7, 12020, None, None),
            (1, 8, 12020, 9, 9),
            (1, 9, 12020, 9, 9),
        ),
    )


def test_facts_to_cards_reconciliation(check):
    check(
        [(2, 1, 1, "differs"), (3, 2, 0, "no_cards"), (5, 0, 1, "no_fact")],
        "client_id fact_cards detail_cards finding",
        program_month=records(
            "client_id subprogram_id month_year total_cards breakage",
            (1, 1, 12020, 1, 5),
            (2, 1, 12020, 1, "5.0001"),
            (3, 1, 12020, 2, 5),
            (4, 1, 12020, 0, 0),
        ),
        cards=records(
            "client_id subprogram_id month_year breakage",
            *((client_id, 1, 12020, 5) for client_id in (1, 2, 5, None)),
        ),
    )


def test_summaries_to_facts_reconciliation(check):
    check(
        [("R", 12020, 2, 12, 7, 5), ("R", 22020, 0, 0, 0, 0)],
        report_month=records(
            "report_id month_year client_ids total_breakage",
            ("R", 12020, "1, 01,x", 10),
            ("R", 12020, "2", 2),
            ("R", 22020, None, None),
        ),
        program_month=records(
            "client_id month_year breakage", (1, 12020, 3), (1, 12020, 4), (1, 22020, 9)
        ),
    )


def test_payables_to_payments_reconciliation(check):
    check(
        [("C", None, 12020, 10, 4, 7, 1, -1)],
        companies=records("company_id", ("C",)),
        report_defs=records(
            REPORT_COLUMNS,
            ("R", "C", "V", "", 1, True, False),
            ("Idle", "C", "V", "", 1, False, False),
        ),
        report_month=records(
            "report_id month_year current_month_breakage breakage_owed",
            ("R", 12020, 10, 7),
            ("R", 12020, -4, -4),
            ("R", 12020, None, None),
            ("Idle", 12020, 9, 9),
        ),
    )


def test_order_breakage(check):
    check(
        [
            ("AB", 2, 5, datetime(2020, 1, 31)),
            ("AB ", 1, 0, None),
            ("", 1, 0, None),
            (None, 1, 1, None),
        ],
        "order_id card_count breakage first_expiration",
        cards=records(
            "address3 breakage expiration_date",
            ("AB_C_D", 2, "2020-02-29"),
            ("AB ", 3, "2020-01-31"),
            ("AB _C", None, None),
            ("_C", 0, None),
            (None, 1, None),
        ),
    )


def test_breakage_subtotals(check):
    check(
        [
            ("program", 1, 7, 3),
            ("program", 1, None, 4),
            ("program", 2, 7, 8),
            ("client", 1, None, 7),
            ("client", 2, None, 8),
            ("currency", None, None, 15),
        ],
        "row_level client_id subprogram_id breakage",
        client_dim=TWO_CURRENCY_RECORDS,
        cards=records(
            "month_year client_id subprogram_id breakage",
            *(
                (12020, *card)
                for card in [(1, 7, 1), (1, 7, 2), (1, None, 4), (2, 7, 8)]
            ),
        ),
    )


def test_top_clients_by_breakage(check):
    breakage_by_client = {
        1: 10,
        2: 40,
        3: 10,
        **{client_id: -client_id for client_id in range(4, 13)},
        99: 1000,
    }
    check(
        [
            (1, 2, Decimal("66.67")),
            (2, 1, Decimal("16.67")),
            (3, 3, Decimal("16.67")),
            *((n, n, None) for n in range(4, 11)),
        ],
        "rank_no client_id share_pct",
        client_dim=records(
            "client_id currency", *((str(client_id), "USD") for client_id in range(13))
        ),
        cards=records(
            "month_year client_id breakage",
            *((12020, *card) for card in breakage_by_client.items()),
        ),
    )


def test_breakage_by_issue_cohort(check):
    check(
        [
            (None, date(2020, 1, 1), 1, 2, 1, 20, 14, 14),
            (None, date(2020, 1, 1), 12, 1, 0, 0, 1, 15),
        ],
        cards=records(
            "create_date expiration_date value_load breakage",
            ("2020-01-31", "2020-02-01", 10, 10),
            ("2020-01-01", "2020-02-29", 10, 4),
            ("2020-01-05", "2021-01-04", 0, 1),
            ("2020-01-05", "2020-01-04", 9, 9),
            (None, "2020-01-04", 9, 9),
        ),
    )


def test_breakage_by_registered_region(check):
    check(
        [(2020, None, None, "TX", 2, 1, 5), (2019, None, None, None, 1, 1, 4)],
        feed_detail=records(
            "detail_id proxy_number state_code",
            (1, "p", "NY"),
            (2, "p", " tx "),
            (3, "q", None),
        ),
        cards=records(
            "month_year proxy_number state_code breakage",
            (12020, "p", "CA", 2),
            (22020, None, "Tx", 3),
            (122019, "q", "CA", 4),
            (12020, "p", "CA", 0),
        ),
    )


def test_program_report_history(check):
    facts = [(12019, 1), (122019, 10), (122019, None), (12020, 100)]
    check(
        [(12019, 1, 1, 1), (122019, 10, 11, 11), (12020, 100, 111, 101)],
        "month_year breakage breakage_to_date same_months_breakage",
        program_month=records(
            "client_id subprogram_id month_year breakage",
            *((1, 1, *fact) for fact in facts),
        ),
    )


def test_breakage_period_comparison(check):
    check(
        [
            (1, 12019, 1, None, None, None, None),
            (1, 122019, 10, None, None, None, None),
            (1, 12020, 100, 10, 1, 90, 99),
        ],
        program_month=records(
            "client_id month_year breakage",
            (1, 12019, 1),
            (1, 122019, 10),
            (1, 12020, 60),
            (1, 12020, 40),
        ),
    )
