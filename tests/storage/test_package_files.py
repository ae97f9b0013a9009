import itertools
from contextlib import contextmanager

import pytest
from pyspark import TaskContext

from cardledger.session import session_settings
from cardledger.sinks import package_files
from cardledger.sinks.csv_files import write_package_part
from cardledger.sinks.package_files import PackageFolder
from cardledger.sinks.task_files import whole_file
from tests.support import bag, make_dataframe, read_csv_rows

# Synthetic edge cases for CSV quoting, escaping and encoding.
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
    "￿",
    "ÿ",
]


def add_sample_packages(spark, path):
    """Write two packages of 250 values each in descending order and return a DataFrame that reads them back."""
    values_df = make_dataframe(
        spark,
        "package string, place int, value int",
        [("AB"[n % 2], -n, n) for n in range(500)],
    )
    return PackageFolder(spark, str(path)).add_part(
        "values", values_df, {"value": "Value"}, ["place"]
    )


def assert_packages_complete(read_back_df, folder):
    assert bag(read_back_df) == {(str(n),): 1 for n in range(500)}
    for package, max_value in (("A", 498), ("B", 499)):
        expected = [["Value"], *([str(n)] for n in range(max_value, -1, -2))]
        assert read_csv_rows(folder / f"package={package}" / "part=values") == expected


def test_special_characters_round_trip_and_match_spark_csv_writer(spark, tmp_path):
    texts = [
        None,
        "null",
        "x" * 2_000_000,
        *("".join(parts) for parts in itertools.product(SPECIAL_STRINGS, repeat=3)),
    ]
    records = [("AB"[n % 2], text, str(n), text) for n, text in enumerate(texts)]
    input_df = make_dataframe(
        spark, "package string, first string, id string, last string", records
    )
    headings = {"first": "First, %", "id": "Id", "last": 'The "last"'}
    actual_dir = tmp_path / "with space %20"
    expected_dir = tmp_path / "spark"
    read_back_df = PackageFolder(spark, str(actual_dir)).add_part(
        "texts", input_df, headings, ["id"]
    )
    assert bag(read_back_df) == bag(input_df, "first id last")

    def read_headers_and_body(folder):
        parts = [
            path.read_bytes().partition(b"\n")
            for path in sorted(folder.glob("package=*/part=texts/*.csv"))
        ]
        return {header for header, _, _ in parts}, b"".join(
            body for _, _, body in parts
        )

    write_package_part(input_df, headings, ["id"], str(expected_dir), "texts")
    assert read_headers_and_body(actual_dir) == read_headers_and_body(expected_dir)


def test_round_trip_preserves_nul_before_delimiter_in_large_sheet(spark, tmp_path):
    text_expr = "concat(repeat('x', 40 + id % 8), char(0)) AS text"
    input_df = spark.range(40_000).selectExpr(
        "'A' AS package", text_expr, "string(id) AS id"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        folder = PackageFolder(spark, str(tmp_path / "out"))
        assert bag(
            folder.add_part("texts", input_df, {"text": "Text", "id": "Id"}, ["id"])
        ) == bag(input_df, "text id")


def test_large_sheet_is_split_across_tasks_and_files_in_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(package_files, "FILE_BYTES", 50)
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        assert_packages_complete(
            add_sample_packages(spark, tmp_path / "out"), tmp_path / "out"
        )
    task_ids = [
        path.name.split("-")[1]
        for path in tmp_path.glob("out/package=A/part=values/*.csv")
    ]
    assert 1 < len(set(task_ids)) < len(task_ids)


@pytest.mark.parametrize("file_was_finished", [False, True])
def test_task_retries_do_not_drop_or_duplicate_records(
    spark, tmp_path, monkeypatch, file_was_finished
):
    @contextmanager
    def fail_on_first_attempt(file_system, path):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        with whole_file(file_system, path) as stream:
            yield stream
            if is_first_attempt and not file_was_finished:
                raise OSError("executor lost")
        if is_first_attempt:
            raise OSError("executor lost")

    monkeypatch.setattr(package_files, "whole_file", fail_on_first_attempt)
    assert_packages_complete(
        add_sample_packages(spark, tmp_path / "out"), tmp_path / "out"
    )


def test_writes_same_sheets_to_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.packages.link./shared", tmp_path.as_uri()
    )
    assert_packages_complete(
        add_sample_packages(spark, "viewfs://packages/shared/out"), tmp_path / "out"
    )


@pytest.mark.parametrize("text", ["Other\n1\n", "Value\n1,2\n", "Value\n1"])
def test_read_fails_on_corrupt_file(spark, tmp_path, text):
    read_back_df = add_sample_packages(spark, tmp_path / "out")
    # Intentionally corrupt one file with synthetic content.
    next(tmp_path.glob("out/package=A/part=values/*.csv")).write_text(text)
    with pytest.raises(Exception, match="wrong header or is cut short|CSV parse error"):
        read_back_df.collect()


def test_empty_part_creates_no_package(spark, tmp_path):
    empty_df = make_dataframe(spark, "package string, value int", [])
    read_back_df = PackageFolder(spark, str(tmp_path / "out")).add_part(
        "values", empty_df, {"value": "Value"}, ["value"]
    )
    assert read_back_df.columns == ["value"] and read_back_df.isEmpty()
    assert not list(tmp_path.glob("out/*"))
