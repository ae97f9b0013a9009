from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from cardledger.cards.handover import export_cards, import_cards
from cardledger.cards.holders import assign_holder_groups
from cardledger.cards.liability import build_liability_rollforward
from cardledger.cards.sampling import select_audit_sample
from cardledger.cards.sweep import audit_reported_cards, compute_sweep_balances
from cardledger.cards.validation import validate_cards
from cardledger.sources.warehouse import read_table
from tests.support import bag, rows, table


def test_export_import_round_trip_preserves_all_columns(spark, odd_folder, tmp_path):
    cards = read_table(spark, odd_folder, "cards")
    path = export_cards(cards, str(tmp_path))
    assert (Path(path) / "month_year=22020").is_dir()
    assert bag(import_cards(spark, path)) == bag(cards)


def test_validation_writes_each_card_unchanged_to_valid_or_quarantine(
    spark, odd_folder, tmp_path
):
    cards = read_table(spark, odd_folder, "cards")
    result = validate_cards(cards, str(tmp_path))
    assert bag(result.valid.drop("problems")) + bag(
        result.quarantine.drop("problems")
    ) == bag(cards)
    assert set(bag(result.valid, "problems")) == {("",)}
    assert ("",) not in bag(result.quarantine, "problems")


def test_audit_sampling_point_on_boundary_selects_earlier_card(spark):
    cards = table(
        spark, "cards", "row_id breakage", (1, 1), (2, 1), (3, 98), (4, 0), (5, -3)
    )
    sample = select_audit_sample(
        cards.selectExpr("*", "CAST(NULL AS STRING) AS currency")
    )
    assert sorted(rows(sample, "row_id running_breakage hits")) == [
        (1, 1, 1),
        (3, 100, 49),
    ]


def test_holder_ids_link_cards_only_within_their_scope(spark):
    # The holder IDs are synthetic test data.
    cards = table(
        spark,
        "cards",
        "row_id client_id client_key client_unique_id",
        (1, 1, "K", None),
        (2, 2, "K", "U"),
        (3, 2, None, "U"),
        (4, 3, "", "U"),
        (5, 3, "", "K"),
        (6, None, "000000000", "U"),
        (7, None, "000000000", "U"),
    )
    linked_rows = [(row_id, 1, 3) for row_id in (1, 2, 3)]
    assert bag(assign_holder_groups(cards)) == Counter(
        [*linked_rows, *((row_id, row_id, 1) for row_id in (4, 5, 6, 7))]
    )


@pytest.fixture
def processor(spark):
    """Return card processor accounts, transactions and an as-of date.

    Covers a card swept on 3 March, an overdrawn card, a card with no transactions and a card not yet swept.
    """
    accounts = table(
        spark,
        "card_accounts",
        "card_id proxy_number client_id expiration_date",
        (1, "p1", 8, "2020-01-31 23:59:59"),
        (2, "p2", 8, "2020-02-29"),
        (3, "p3", 9, "2020-02-01"),
        (4, "p4", 8, "2020-03-01"),
    )
    load_txn = (1, 1, "2019-12-05", "load", 100)
    transactions = table(
        spark,
        "card_transactions",
        "txn_id card_id txn_time kind amount",
        load_txn,
        load_txn,
        (2, 1, "2019-12-06", "load", -10),
        (3, 1, "2020-03-02 23:59:59", "purchase", -30),
        (4, 1, "2020-03-03", "refund", 5),
        (5, 1, None, "fee", -1),
        (6, 2, "2019-12-31", "fee", -2),
        (7, 4, "2020-04-15 23:59:59", "LOAD", 7),
        (8, 4, "2020-04-16", "load", 9),
        (9, 99, "2020-01-01", "load", 9),
    )
    return accounts, transactions, date(2020, 4, 15)


def test_sweep_balance_includes_only_transactions_before_sweep_date(processor):
    assert sorted(
        rows(
            compute_sweep_balances(*processor),
            "card_id month_year sweep_date value_load balance breakage",
        )
    ) == [
        (1, 12020, date(2020, 3, 3), 90, 60, 60),
        (2, 22020, date(2020, 4, 3), 0, -2, 0),
        (3, 22020, date(2020, 4, 3), 0, 0, 0),
    ]


def test_liability_rolls_forward_through_inactive_months_and_deducts_sweeps(processor):
    assert set(rows(build_liability_rollforward(*processor))) == {
        (8, None, 122019, 0, 90, 0, -2, 0, 0, 88),
        (8, None, 12020, 88, 0, 0, 0, 0, 0, 88),
        (8, None, 22020, 88, 0, 0, 0, 0, 0, 88),
        (8, None, 32020, 88, 0, -25, 0, 0, 60, 3),
        (8, None, 42020, 3, 0, 0, 0, 7, 0, 10),
    }


def test_reported_cards_are_reconciled_against_sweep_balances(spark, processor):
    cards = table(
        spark,
        "cards",
        "proxy_number month_year value_load breakage",
        ("p1", 12020, 90, "60.0001"),
        ("p2", 22020, None, 0),
        ("p2", 22020, 0, 0),
        ("p3", 12020, 0, 0),
        ("p4", 32020, 1, 1),
        ("0000000000000", 12020, 1, 1),
        (None, 12020, 1, 1),
    )
    findings = audit_reported_cards(
        cards, compute_sweep_balances(*processor), date(2020, 4, 15)
    )
    assert sorted(rows(findings, "proxy_number month_year finding")) == [
        ("p1", 12020, "amount_differs"),
        ("p2", 22020, "count_differs"),
        ("p3", 12020, "unsupported"),
        ("p3", 22020, "unreported"),
    ]
