import itertools
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from cardledger.session import session_settings
from cardledger.sinks import csv_files
from cardledger.sinks.csv_files import write_csv, write_pages, write_sheet, write_sheets
from cardledger.sources.csv_files import read_csv
from tests.support import bag, make_dataframe, rows, read_csv_rows

SPECIAL_STRINGS = [
    "",
    " ",
    "a",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "\\N",
    "\0",
    "﻿",
    "é",
]


def round_trip(spark, df, folder: Path):
    write_csv(df, str(folder / "out"))
    return read_csv(spark, str(folder / "out"), df.schema)


def test_round_trip_preserves_special_character_combinations(spark, tmp_path):
    texts = [
        None,
        "null",
        "x" * 100_000,
        *("".join(parts) for parts in itertools.product(SPECIAL_STRINGS, repeat=3)),
    ]
    input_df = make_dataframe(
        spark,
        "id int, middle string, last string",
        [(n, text, text) for n, text in enumerate(texts)],
    )
    assert bag(round_trip(spark, input_df, tmp_path)) == bag(input_df)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.none() | st.text(), st.none() | st.text()), min_size=30))
def test_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, records):
    input_df = make_dataframe(spark, "first string, last string", records)
    assert bag(round_trip(spark, input_df, tmp_path_factory.mktemp("csv"))) == bag(
        input_df
    )


def test_round_trip_preserves_decimals_and_timestamps(spark, tmp_path):
    records = [
        (Decimal("-999999999999999.9999"), datetime(2019, 3, 10, 2, 30, 0, 1)),
        (Decimal("0.0001"), datetime(1, 1, 1)),
        (Decimal("0"), datetime(1582, 10, 10)),
        (None, datetime(9999, 12, 31, 23, 59, 59, 999999)),
        (None, None),
    ]
    input_df = make_dataframe(
        spark, "amount decimal(19,4), moment timestamp_ntz", records
    )
    assert bag(round_trip(spark, input_df, tmp_path)) == bag(input_df)


@pytest.mark.parametrize(
    "text", ["id,n\n1,x\n", "id,n\n1\n", "id,n\n1,2,3\n", "n,id\n1,2\n"]
)
def test_read_fails_when_record_or_header_does_not_match_schema(spark, tmp_path, text):
    # Synthetic, intentionally malformed files.
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("id int, n int")).collect()


def test_read_fails_on_short_record_even_if_missing_column_is_not_selected(
    spark, tmp_path
):
    (tmp_path / "short.csv").write_text("id,n\n1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("id int, n int")).select(
            "id"
        ).collect()


@pytest.fixture
def shuffled(spark):
    return make_dataframe(
        spark,
        "page string, place int, value int",
        [("ab"[n % 2], n * 37 % 500, n) for n in range(500)],
    )


def expected_page_rows(df, page=None):
    return [
        [str(value)]
        for row_page, _, value in sorted(rows(df), key=lambda row: row[1])
        if page in (None, row_page)
    ]


def test_sheet_preserves_sort_order_across_part_files(spark, shuffled, tmp_path):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_sheet(
            shuffled, {"value": "DOC. VALUE"}, ["place"], str(tmp_path / "sheet")
        )
    assert len(list((tmp_path / "sheet").glob("*.csv"))) > 1
    assert read_csv_rows(tmp_path / "sheet") == [
        ["DOC. VALUE"],
        *expected_page_rows(shuffled),
    ]


@pytest.mark.parametrize("write", [write_pages, write_sheets])
def test_partitioned_sheets_are_sorted_by_column_excluded_from_output(
    shuffled, tmp_path, write
):
    write(shuffled, {"value": "Value"}, ["place"], str(tmp_path / "out"), "page")
    for page in "ab":
        assert read_csv_rows(tmp_path / "out" / f"page={page}") == [
            ["Value"],
            *expected_page_rows(shuffled, page),
        ]


def test_writes_one_file_per_page_regardless_of_max_records_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_RECORDS_PER_FILE", 2)
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        write_pages(
            spark.range(9).selectExpr("id", "id % 2 AS page"),
            {"id": "Id"},
            ["id"],
            f"{tmp_path}/out",
            "page",
        )
    assert len(list(tmp_path.glob("out/page=*/*.csv"))) == 2


def test_empty_sheet_includes_header(shuffled, tmp_path):
    write_sheet(
        shuffled.limit(0), {"value": "Value"}, ["place"], str(tmp_path / "sheet")
    )
    assert read_csv_rows(tmp_path / "sheet") == [["Value"]]
