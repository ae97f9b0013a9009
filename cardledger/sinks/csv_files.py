"""Lossless CSV writers.

Files have a header and follow RFC 4180. Whitespace is preserved, null is an empty field and the empty string
is `""`. Each output is a folder of part files to be read in filename order; small outputs have a single part.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable on read, so cap the file size.
MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write rows as CSV to a new folder, partitioned by the `partition_by` columns."""
    rows.write.options(
        **CSV_FORMAT, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    ).partitionBy(*partition_by).csv(path)


def write_sheet(
    rows: DataFrame, headings: Mapping[str, str], order: Sequence[str], path: str
) -> None:
    """Write one sorted sheet. `headings` selects the columns and maps each to its CSV header."""
    write_csv(_apply_headings(rows.orderBy(*order), headings), path)


def write_sheets(
    rows: DataFrame,
    headings: Mapping[str, str],
    order: Sequence[str],
    path: str,
    sheet: str,
) -> None:
    """Write one sorted sheet per value of the `sheet` column in a single pass.

    Rows are range-partitioned, so a sheet that is too large for one task is split into multiple part files.
    """
    write_csv(
        _apply_headings(rows.orderBy(sheet, *order), {**headings, sheet: sheet}),
        path,
        [sheet],
    )


def write_pages(
    rows: DataFrame,
    headings: Mapping[str, str],
    order: Sequence[str],
    path: str,
    page: str,
) -> None:
    """Write one sorted file per value of the `page` column. Page size must be bounded."""
    pages = rows.repartition(page).sortWithinPartitions(page, *order)
    writer = _apply_headings(pages, {**headings, page: page}).write.options(
        **CSV_FORMAT, maxRecordsPerFile=0
    )
    writer.partitionBy(page).csv(path)


def write_package_part(
    rows: DataFrame,
    headings: Mapping[str, str],
    order: Sequence[str],
    path: str,
    part: str,
) -> None:
    """Append a sorted sheet named `part` to each `package` partition in a single pass."""
    # If `part` were a literal, Spark would prune it from the sort order and re-sort by the partition columns only.
    sorted_df = rows.withColumn("part", F.when(F.length("package") >= 0, part)).orderBy(
        "package", "part", *order
    )
    sheets = _apply_headings(
        sorted_df, {**headings, "package": "package", "part": "part"}
    )
    writer = sheets.write.options(**CSV_FORMAT, maxRecordsPerFile=MAX_RECORDS_PER_FILE)
    writer.mode("append").partitionBy("package", "part").csv(path)


def _apply_headings(rows: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    return rows.select(
        [F.col(column).alias(heading) for column, heading in headings.items()]
    )
