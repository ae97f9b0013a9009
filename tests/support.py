"""Test helpers for building small tables and comparing results."""

import csv
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardledger.sources.schemas import SCHEMAS


def make_arrow_table(table_name: str, records) -> pa.Table:
    """Build a warehouse Arrow table from dicts. Missing columns are null; decimals and timestamps may be strings."""
    schema = to_arrow_schema(SCHEMAS[table_name])

    def cast_value(column, value):
        data_type = schema.field(column).type
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        return (
            datetime.fromisoformat(value)
            if isinstance(value, str) and pa.types.is_timestamp(data_type)
            else value
        )

    return pa.Table.from_pylist(
        [
            {key: cast_value(key, value) for key, value in row.items()}
            for row in records
        ],
        schema,
    )


def records(columns: str, *tuples) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), values, strict=True)) for values in tuples]


def table(spark, table_name: str, columns: str = "", *tuples) -> DataFrame:
    """Build a DataFrame with a warehouse table's schema from tuples of values for the space-separated columns."""
    return spark.createDataFrame(
        make_arrow_table(table_name, records(columns, *tuples)), SCHEMAS[table_name]
    )


def make_dataframe(spark, schema_ddl: str, records) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema, spread over several partitions."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def write_warehouse(folder: Path, **tables) -> str:
    """Write every warehouse table as Parquet and return the folder. Tables are empty unless given as dict rows."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def rows(result: DataFrame, columns: str = "") -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order and optionally selecting space-separated columns."""
    return _to_tuples((result.select(columns.split()) if columns else result).toArrow())


def bag(result: DataFrame, columns: str = "") -> Counter:
    """Collect a DataFrame as a multiset of tuples for order-insensitive comparison."""
    return Counter(rows(result, columns))


def read_csv_rows(folder) -> list[list[str]]:
    """Read the header and rows of a CSV output folder in part-file order, without Spark."""
    parts = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as part:
            parts.append(list(csv.reader(part)))
    return [parts[0][0], *(record for part in parts for record in part[1:])]


def get_physical_plan(result: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def run_sql(query: str, folder) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in a warehouse folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_matches_sql(result: DataFrame, query: str, folder) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the result of a DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(query, folder)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows, expected_rows = (
        Counter(map(_round_floats, _to_tuples(arrow_table)))
        for arrow_table in (actual, expected)
    )
    assert (
        actual_rows == expected_rows
    ), f"extra: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def _to_tuples(result: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in result.columns)))


def _round_floats(row: tuple) -> tuple:
    # The offset moves round numbers off rounding boundaries, where nearly equal floats could round differently.
    return tuple(
        round(value + 1.234e-8, 6) if isinstance(value, float) else value
        for value in row
    )
