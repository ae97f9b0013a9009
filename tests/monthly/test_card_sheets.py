from pathlib import Path

import pytest

from cardledger.functions.periods import Period
from cardledger.monthly import card_sheets
from tests.support import get_physical_plan, rows, read_csv_rows, table

PERIOD = Period(2020, 2)


@pytest.fixture
def cards(spark):
    # The cardholder keys (client_key) are synthetic.
    return table(
        spark,
        "cards",
        "row_id month_year client_id client_name proxy_number expiration_date client_key",
        (3, 22020, 1, "Zed", "p1", "2020-02-29 23:00", "K1"),
        (8, 22020, 1, "Abe", "p2", None, "K2"),
        (9, 22020, 1, "Abe", None, None, None),
        (20, 22020, 1, None, None, None, None),
        (21, 22020, 1, "Abe", None, None, None),
        (30, 22020, 99, "Unknown", None, None, None),
        (4, 12020, 1, "Earlier", "p1", None, None),
    )


def build_sheet_rows(cards, page_size):
    spark = cards.sparkSession
    client_dim = table(
        spark, "client_dim", "client_id currency", ("1", "CAD"), ("01", "USD")
    )
    feed_records = [
        (7, "p1", "Old", "Ann"),
        (9, "p1", None, "Bea"),
        (10, None, "Nowhere", "Nobody"),
    ]
    feed_detail = table(
        spark, "feed_detail", "detail_id proxy_number city first_name", *feed_records
    )
    return card_sheets.build_card_sheet_rows(
        cards, client_dim, feed_detail, PERIOD, page_size
    )


def test_cards_are_paginated_in_load_order_then_sorted_by_name(cards):
    lines = card_sheets.with_line_numbers(build_sheet_rows(cards, page_size=2)).orderBy(
        "row_id"
    )
    assert rows(
        lines, "row_id sheet_name line_no reg_first_name reg_city expiration"
    ) == [
        (3, "CARD_DETAIL_USD", 2, "Bea", None, "2020/02/29 ET"),
        (8, "CARD_DETAIL_USD", 1, None, None, None),
        (9, "CARD_DETAIL_USD_2", 2, None, None, None),
        (20, "CARD_DETAIL_USD_2", 1, None, None, None),
        (21, "CARD_DETAIL_USD_3", 1, None, None, None),
        (30, "CARD_DETAIL_null", 1, None, None, None),
    ]


def test_export_replaces_previous_pages_and_supports_excluding_columns(cards, tmp_path):
    first_export = Path(
        card_sheets.export_card_sheets(
            build_sheet_rows(cards, page_size=2), str(tmp_path)
        )
    )
    header, *lines = read_csv_rows(first_export / "sheet_name=CARD_DETAIL_USD")
    assert len(header) == 32 and [line[1] for line in lines] == ["Abe", "Zed"]

    second_export = Path(
        card_sheets.export_card_sheets(
            build_sheet_rows(cards, page_size=9), str(tmp_path), ["client_key"]
        )
    )
    assert {path.name.split("=")[1] for path in second_export.glob("sheet_name=*")} == {
        "CARD_DETAIL_USD",
        "CARD_DETAIL_null",
    }
    header, *lines = read_csv_rows(second_export / "sheet_name=CARD_DETAIL_USD")
    assert (
        len(header) == 31
        and "Client Key" not in header
        and not any("K1" in line for line in lines)
    )


def test_rejects_invalid_options(cards):
    with pytest.raises(ValueError, match="clientkey"):
        card_sheets.get_card_headings(["clientkey"])
    with pytest.raises(ValueError, match="page size"):
        build_sheet_rows(cards, page_size=0)


def test_reads_single_report_lines_in_order_with_predicate_pushdown(
    spark, cards, tmp_path
):
    report_records = [
        ("A", "1, 01,99", True, False),
        ("B", "99", True, False),
        ("C", "1", False, False),
    ]
    reports = table(
        spark,
        "report_defs",
        "report_id client_ids is_active is_deleted",
        *report_records
    )
    card_sheets.store_report_lines(
        card_sheets.report_lines(reports, cards, PERIOD), str(tmp_path)
    )
    first, second, inactive = (
        card_sheets.read_report_lines(spark, str(tmp_path), report_id)
        for report_id in "ABC"
    )
    assert rows(first, "line_no row_id") == list(enumerate([20, 8, 9, 21, 30, 3], 1))
    assert (rows(second, "row_id"), rows(inactive)) == ([(30,)], [])
    assert "EqualTo(report_id,A)" in get_physical_plan(first)
