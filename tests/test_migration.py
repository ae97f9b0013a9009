"""Tests for table migration. The malformed values are intentional, synthetic test data."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from cardledger.migration.conform import (
    apply_defaults,
    conform_to_schema,
    find_constraint_violations,
)
from cardledger.migration.declarations import ColumnDeclaration, TableDeclaration
from cardledger.migration.job import run_migration
from cardledger.outcome import JobFailed
from cardledger.sinks.versions import VersionedFolder
from tests.support import bag, make_dataframe, rows

EXPECT_FLAGGED = object()


@pytest.mark.parametrize(
    ("declared", "expected"),
    [
        (
            {"source_type": "nvarchar", "length": 3},
            {"abc": "abc", " a ": " a ", "": "", "abc ": EXPECT_FLAGGED},
        ),
        ({"source_type": "[CLOB]"}, {"x" * 50_000: "x" * 50_000}),
        ({"source_type": "blob"}, {"Az": "417A", "": ""}),
        ({"source_type": "binary"}, {"Az": b"Az"}),
        (
            {"source_type": "bigint", "unsigned": True},
            {
                str(2**64 - 1): 2**64 - 1,
                str(2**64): EXPECT_FLAGGED,
                "-1": EXPECT_FLAGGED,
            },
        ),
        (
            {"source_type": "tinyint"},
            {
                " +4294967296 ": 2**32,
                "2.0": EXPECT_FLAGGED,
                "": EXPECT_FLAGGED,
                str(2**63): EXPECT_FLAGGED,
            },
        ),
        (
            {"source_type": "MONEY"},
            {
                "-1.00005": Decimal("-1.0001"),
                "1" + "0" * 15: EXPECT_FLAGGED,
                "$1": EXPECT_FLAGGED,
            },
        ),
        ({"source_type": "int", "unsigned": True}, {"1": 1, "-1": EXPECT_FLAGGED}),
        (
            {"source_type": "decimal", "precision": 65, "scale": 2},
            {
                "-15.505": Decimal("-15.51"),
                "1" * 40: EXPECT_FLAGGED,
                "9" * 36 + ".995": EXPECT_FLAGGED,
                "1e3": EXPECT_FLAGGED,
            },
        ),
        (
            {"source_type": "float8"},
            {"1.5e-2": 0.015, "1e999": EXPECT_FLAGGED, "NaN": EXPECT_FLAGGED},
        ),
        ({"source_type": "bit"}, {"1": True, " 0": False, "true": EXPECT_FLAGGED}),
        (
            {"source_type": "date"},
            {
                "2020-02-29": date(2020, 2, 29),
                "0000-00-00": None,
                "2019-02-29": EXPECT_FLAGGED,
            },
        ),
        (
            {"source_type": "datetime"},
            {
                "2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30),
                "0000-00-00 00:00:00": None,
                "2019-03-10": EXPECT_FLAGGED,
            },
        ),
    ],
    ids=lambda value: value.get("source_type", ""),
)
def test_values_are_converted_or_flagged(spark, declared, expected):
    expected = {**expected, None: None}
    source_df = make_dataframe(
        spark, "line int, `Doc. Value` string", enumerate(expected)
    )
    declaration = TableDeclaration(
        "line", [ColumnDeclaration("[Doc. Value]", **declared)]
    )
    assert rows(conform_to_schema(source_df, declaration)) == [
        (line, None, "Doc. Value") if value is EXPECT_FLAGGED else (line, value, "")
        for line, value in enumerate(expected.values())
    ]


def test_now_default_uses_one_current_timestamp_when_no_time_is_given(spark):
    declaration = TableDeclaration(
        "id", [ColumnDeclaration("loaded_at", "datetime", default="now")]
    )
    start_time = datetime.now()
    ((loaded_at,),) = bag(apply_defaults(spark.range(100), declaration), "loaded_at")
    assert start_time <= loaded_at <= datetime.now()


def test_composite_keys_compare_converted_values_and_nulls_are_not_duplicates(spark):
    columns = [
        ColumnDeclaration("a", "int"),
        ColumnDeclaration("b", "varchar", nullable=False),
    ]
    declaration = TableDeclaration(
        "line", columns, primary_key=["a", "b"], unique=[["b"]]
    )
    records = [
        (1, "1", "x"),
        (2, "001", "x"),
        (3, "1", "X"),
        (4, "one", "y"),
        (5, "2", None),
        (6, "2", None),
    ]
    violations = find_constraint_violations(
        make_dataframe(spark, "line int, a string, b string", records), declaration
    )
    assert bag(violations) == Counter(
        [(line, "primary_key_repeated", 2, "a,b") for line in (1, 2)]
        + [(line, "unique_repeated", 2, "b") for line in (1, 2)]
        + [(line, "primary_key_null", None, "a,b") for line in (4, 5, 6)]
        + [(line, "not_null", None, "b") for line in (5, 6)]
    )


def test_invalid_declarations_are_rejected():
    with pytest.raises(ValueError, match="geometry"):
        ColumnDeclaration("shape", "geometry")
    with pytest.raises(ValueError, match="nothing"):
        TableDeclaration("line", [], primary_key=["nothing"])


@pytest.fixture
def orders():
    return TableDeclaration.from_json(
        """{"position": "line", "primary_key": ["[No]"], "columns": [
            {"name": "key", "source_type": "int", "identity_start": 100},
            {"name": "`No`", "source_type": "int"},
            {"name": "options", "source_type": "json"},
            {"name": "state", "source_type": "enum", "default": "now"}
        ]}"""
    )


@pytest.fixture
def export(spark):
    records = [(50, "1", '{"k": 3}'), (7, "1", "{x"), (900, "2", None)]
    return make_dataframe(spark, "line bigint, `[No]` string, options string", records)


def test_migration_writes_typed_rows_and_violations_and_overwrites_atomically(
    spark, export, orders, tmp_path, stop_before_publishing
):
    def read_stored_rows():
        folder = VersionedFolder(spark, str(tmp_path)).current()
        columns = ["key", "No", "variant_get(options, '$.k', 'int')", "state", "errors"]
        return sorted(rows(spark.read.parquet(f"{folder}/rows").selectExpr(*columns)))

    expected = [
        (100, 1, None, "now", "options"),
        (101, 1, 3, "now", ""),
        (102, 2, None, "now", ""),
    ]
    migration = run_migration(export, orders, str(tmp_path))
    assert read_stored_rows() == expected
    assert sorted(rows(migration.violations, "line")) == [(7,), (50,)]

    with stop_before_publishing(str(tmp_path)):
        run_migration(export.limit(1), orders, str(tmp_path))
    assert read_stored_rows() == expected
    run_migration(export, orders, str(tmp_path))
    assert read_stored_rows() == expected


def test_rejects_preserve_raw_values_even_beyond_json_parser_limits(spark, tmp_path):
    oversized_json = '{"channel": "a", "n": ' + "7" * 1_200 + "}"
    declaration = TableDeclaration(
        "line", [ColumnDeclaration("options", "json"), ColumnDeclaration("day", "date")]
    )
    source_df = make_dataframe(
        spark,
        "line int, options string, day string",
        [(1, oversized_json, "2019-02-29"), (2, "{}", "0000-00-00")],
    )
    rejects = run_migration(source_df, declaration, str(tmp_path)).rejects
    assert sorted(rows(rejects)) == [
        (1, "day", "2019-02-29"),
        (1, "options", oversized_json),
    ]


def test_undeclared_column_fails_migration_before_any_write(export, orders, tmp_path):
    with pytest.raises(JobFailed, match="extra"):
        run_migration(
            export.selectExpr("*", "'x' AS extra"), orders, str(tmp_path / "target")
        )
    assert not (tmp_path / "target").exists()
