from cardledger.operators.lists import explode_delimited_lists
from cardledger.operators.totals import with_total_rows
from tests.support import make_dataframe, rows


def test_zips_lists_by_position_and_drops_unpaired_items(spark):
    records = [
        (1, "1, 2,", "A,B, Inc."),
        (2, ",,", "A,B,C"),
        (3, None, "A"),
        (4, "", "A"),
        (5, ",", ","),
    ]
    summaries_df = make_dataframe(spark, "row int, ids string, names string", records)
    pairs = sorted(
        rows(
            explode_delimited_lists(
                summaries_df, ["row"], {"ids": "id", "names": "name"}
            )
        )
    )
    assert pairs == [
        (1, 1, "1", "A"),
        (1, 2, " 2", "B"),
        (2, 1, "", "A"),
        (2, 2, "", "B"),
        (5, 1, "", ""),
    ]


def test_separator_is_not_treated_as_regex(spark):
    exploded_df = explode_delimited_lists(
        make_dataframe(spark, "list string", [("a.b|c|",)]),
        [],
        {"list": "item"},
        separator="|",
    )
    assert rows(exploded_df) == [(1, "a.b"), (2, "c")]


def test_appends_blank_row_and_totals_after_details(spark):
    details = [("b", "USD", 1), ("a", "USD", 2), ("a", "USD", 2), ("c", None, None)]
    details = make_dataframe(
        spark, "name string, currency string, cards bigint", details
    )
    assert sorted(
        rows(
            with_total_rows(
                details, ["name", "currency"], "currency", ["cards"], "name"
            )
        )
    ) == [
        (1, "detail", "a", "USD", 2),
        (2, "detail", "a", "USD", 2),
        (3, "detail", "b", "USD", 1),
        (4, "detail", "c", None, None),
        (5, "blank", None, None, None),
        (6, "total", "Total", None, None),
        (7, "total", "Total", "USD", 5),
    ]


def test_empty_input_returns_only_blank_row(spark):
    details = make_dataframe(spark, "name string, currency string, cards bigint", [])
    assert rows(
        with_total_rows(details, ["currency"], "currency", ["cards"], "name")
    ) == [(1, "blank", None, None, None)]
